"""Benchmark passages in documents, found by SimHash windows of the items' sizes.

1. Each benchmark item has a 64-bit SimHash fingerprint of its word shingles.
2. A document's windows of an item's size can be similar to it only if enough of
   their shingles occur in items of that size; other windows are passed over.
3. The fingerprints of the remaining windows are looked up in several tables, one
   for each block of bits. Two fingerprints within the radius are close on at
   least one block, so trying all close values of each block finds every item
   within the radius.
4. The shingles of window and item are compared exactly, counting repeated ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.words import mix, shingle_hashes, slices, word_hashes
from shopflow.tables import read_table

BLOCKS = 6
ITEMS_BYTES = 16 << 20
_BITS = np.arange(64, dtype=np.uint64)
_EDGES = [64 * k // BLOCKS for k in range(BLOCKS + 1)]


def fingerprint(shingles: np.ndarray) -> int:
    """SimHash of a bag of shingles: each bit is the majority of their hashes' bits."""
    votes = (mix(shingles)[:, None] >> _BITS & np.uint64(1)).sum(0)
    return int((np.uint64(1) << _BITS[2 * votes > len(shingles)]).sum(dtype=np.uint64))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of shingles (weight: occurrences)."""
    values, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = (np.bincount(p, minlength=len(values)) for p in (place[:len(a)], place[len(a):]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Places of the values that are in the sorted array ``known``."""
    marks = np.zeros(1 << 20, bool)
    marks[(known >> np.uint64(44)).astype(np.int64)] = True
    places = np.flatnonzero(marks[(values >> np.uint64(44)).astype(np.int64)])
    at = np.searchsorted(known, values[places])
    return places[known[np.minimum(at, len(known) - 1)] == values[places]]


@dataclass
class ItemIndex:
    """Fingerprints of items by blocks of bits, and their shingles by item size."""

    ids: list
    words: list[np.ndarray]
    size: int
    threshold: float
    radius: int
    shingles: list[np.ndarray] = field(init=False)
    by_words: dict[int, np.ndarray] = field(init=False)
    known: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.shingles = [shingle_hashes(w, self.size) for w in self.words]
        self.prints = [fingerprint(s) for s in self.shingles]
        lengths = np.array([len(w) for w in self.words])
        self.by_words = {int(n): np.unique(np.concatenate([s for s, w in zip(self.shingles, lengths, strict=True) if w == n])) for n in np.unique(lengths)}
        self.known = {size: np.unique(np.concatenate([s for n, s in self.by_words.items() if min(self.size, n) == size]))
                      for size in {min(self.size, n) for n in self.by_words}}
        self.tables = [dict() for _ in range(BLOCKS)]
        for i, p in enumerate(self.prints):
            for k, table in enumerate(self.tables):
                table.setdefault(self._block(p, k), []).append(i)
        near = self.radius // BLOCKS
        self.flips = [[sum(1 << b for b in flip) for r in range(near + 1) for flip in combinations(range(_EDGES[k + 1] - _EDGES[k]), r)] for k in range(BLOCKS)]
        self.cache: dict[int, list[int]] = {}

    @staticmethod
    def _block(value: int, k: int) -> int:
        return value >> _EDGES[k] & (1 << _EDGES[k + 1] - _EDGES[k]) - 1

    def within_radius(self, value: int) -> list[int]:
        """Items whose fingerprint differs in at most ``radius`` bits."""
        if value not in self.cache:
            if len(self.cache) > 100_000:
                self.cache.clear()
            found = {i for k, table in enumerate(self.tables) for flip in self.flips[k] for i in table.get(self._block(value, k) ^ flip, ())}
            self.cache[value] = sorted(i for i in found if (value ^ self.prints[i]).bit_count() <= self.radius)
        return self.cache[value]

    def candidates(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Numbers of the texts that have any shingle of an item."""
        found = [_among(shingle_hashes(words, size), known) for size, known in self.known.items()]
        return np.unique(np.searchsorted(rows, np.concatenate(found), "right") - 1) if found and len(words) else rows[:0]

    def search(self, words: np.ndarray) -> dict[int, tuple[float, int, int]]:
        """Best window for each item in a text: similarity, first word, words."""
        best: dict[int, tuple[float, int, int]] = {}
        for size, known in self.known.items():
            grams = shingle_hashes(words, size) if len(words) >= size else words[:0]
            places = _among(grams, known)
            if not len(places):
                continue
            for n, shingles in self.by_words.items():
                if min(self.size, n) != size:
                    continue
                at = places[np.isin(grams[places], shingles)]
                if not len(at):
                    continue
                width = n - size + 1
                # Windows near a known shingle, the last ones cut by the text's end.
                begins = np.unique(np.maximum(0, (at[:, None] - np.arange(width)).ravel()))
                shared = np.searchsorted(at, begins + width) - np.searchsorted(at, begins)
                for begin in begins[shared >= self.threshold * width]:
                    window = grams[begin:begin + width]
                    for i in self.within_radius(fingerprint(window)):
                        if best.get(i, (0,))[0] < 1:
                            score = similarity(window, self.shingles[i])
                            if score >= self.threshold and score > best.get(i, (0,))[0]:
                                best[i] = (score, int(begin), min(n, len(words) - int(begin)))
        return best


def _search(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, rows = word_hashes(batch.column("text"))
            out = [(d, index.ids[i], *hit) for d in index.candidates(words, rows)
                   for i, hit in sorted(index.search(words[rows[d]:rows[d + 1]]).items())]
            row, item, score, begin, count = zip(*out, strict=True) if out else ((),) * 5
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(score, pa.float64()),
                                   pa.array(begin, pa.int64()), pa.array(count, pa.int64())], ["doc_id", "item_id", "similarity", "first_word", "n_words"])
    return run


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", size: int = 5, threshold: float = 0.8, radius: int = 20, items_bytes: int = ITEMS_BYTES) -> DataFrame:
    """Documents that contain a passage like a benchmark item, with the best window.

    Returns ``doc_id``, ``item_id``, ``similarity``, ``first_word`` and
    ``n_words``: one row for each row of ``docs`` and item with a window that
    reaches ``threshold``. Items shorter than ``size`` words are one shingle.
    Null or empty texts and items match nothing. Items are taken in blocks of at
    most ``items_bytes`` of text, each with its own pass over ``docs``, so that a
    block's index fits every task however large the benchmark is.
    """
    items = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("text")).where("item_id is not null and text is not null").distinct()
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {read.schema['doc_id'].dataType.simpleString()}, item_id long, similarity double, first_word long, n_words long"
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = -(-total // items_bytes) or 1, None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        words, cuts = word_hashes(rows["text"].combine_chunks())
        kept = [(i, words[a:b]) for i, a, b in zip(rows["item_id"].to_pylist(), cuts[:-1], cuts[1:], strict=True) if b > a]
        index = ItemIndex([i for i, _ in kept], [w for _, w in kept], size, threshold, radius)
        part = read.mapInArrow(_search(index), schema)
        found = part if found is None else found.union(part)
    return found


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
