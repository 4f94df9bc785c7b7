"""Word hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. Words are hashed straight from the
column's UTF-8 buffer, in blocks, so a batch needs no Python object per word
and a long text needs little memory beyond itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 20
SLICE_BYTES = 8 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
    values[65:91] = values[97:123]
    values[list(SPACES)] = 0
    return values


_VALUE = _byte_values()
_INNER_VALUE = np.where(_VALUE == 0, mix(np.arange(256, dtype=np.uint64) + _STEP), _VALUE)
_IS_WORD = _VALUE != 0


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each row's start (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def _run_hashes(data: np.ndarray, begins: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash of each run of bytes, from one begin to the next, by ``values``."""
    hashes = np.empty(len(begins), np.uint64)
    at = 0
    while at < len(begins):
        end = max(at + 1, int(np.searchsorted(begins, begins[at] + BLOCK_BYTES)))
        low = begins[at]
        block = data[low:begins[end] if end < len(begins) else len(data)]
        powers = np.full(len(block), _STEP)
        powers[0] = 1
        sums = np.add.reduceat(values[block] * np.cumprod(powers), begins[at:end] - low)
        powers[1:] = _BACK
        hashes[at:end] = sums * np.cumprod(powers)[begins[at:end] - low]
        at = end
    return mix(hashes)


def word_starts(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Byte position of each word; a word ends with its row."""
    begins = _IS_WORD[data]
    if len(begins):
        before = begins[:-1].copy()
        before[rows[(rows > 0) & (rows < len(data))] - 1] = False
        begins[1:] &= ~before
    return np.flatnonzero(begins)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and each row's first word.

    The second array has one more entry than the column has rows.
    """
    data, rows = text_bytes(texts)
    begins = word_starts(data, rows)
    return _run_hashes(data, begins, _VALUE), np.searchsorted(begins, rows)


def word_prefix_hashes(texts: pa.Array, size: int) -> np.ndarray:
    """Hashes of the first ``size`` bytes of all words (shorter words whole)."""
    data, rows = text_bytes(texts)
    begins = word_starts(data, rows)
    ends = np.append(begins[1:], len(data))
    hashes, inside = np.zeros(len(begins), np.uint64), np.ones(len(begins), bool)
    for k in range(size):
        inside &= begins + k < ends
        value = _VALUE[data[np.minimum(begins + k, len(data) - 1)]]
        inside &= value != 0
        hashes = hashes * _STEP + np.where(inside, value, np.uint64(0))
    return mix(hashes + np.uint64(size))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """64-bit hashes of whole strings, A-Z as a-z (null and empty: 0)."""
    data, begins = text_bytes(strings)
    full = np.flatnonzero(np.diff(begins))
    hashes = np.zeros(len(begins) - 1, np.uint64)
    hashes[full] = _run_hashes(data, begins[full], _INNER_VALUE)
    return hashes


def line_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all lines, and each row's first line.

    Spaces around a line don't count; a line with nothing else has hash 0. A
    null text is one empty line.
    """
    lines = pc.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    hashes = string_hashes(pc.ascii_trim(lines.flatten(), characters=SPACES.decode()))
    return hashes, np.concatenate(([0], np.cumsum(pc.list_value_length(lines).to_numpy())))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the word sequences of one text, one for each window of ``size``
    words; a text with fewer words is one sequence, one without words has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        out = mix(out * _STEP + words[k:len(words) - size + 1 + k])
    return out


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``size`` bytes of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, rows = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(rows, rows[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
