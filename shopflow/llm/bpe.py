"""Byte-level BPE encoding that runs the tokenizer once for each distinct word.

BPE never merges across the words that the tokenizer splits a text into, so a
text's ids are those of its words in order:

1. Texts are split into words, and packed: a pack holds some MB of texts, each as
   positions in the pack's list of distinct words.
2. The packs' words are dealt out by hash; each task encodes each distinct word
   once, and the ids go back to the packs in the order in which the words came.
3. Each pack's texts are put together from the ids by position.

Packs keep the shuffle small: a word travels once for each pack, not for each use.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.words import slices, string_hashes, text_bytes
from shopflow.tables import read_table

# How byte-level BPE vocabularies of this family split texts.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PACK_BYTES = 24 << 20
PART_BYTES = 32 << 20
MOST_PARTS = 1000
WORDS_IN_MEMORY = 500_000


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def added_tokens(tokenizer: str) -> dict[str, int]:
    return {t["content"]: t["id"] for t in json.loads(tokenizer)["added_tokens"]}


def split_words(text: str, special: regex.Pattern | None) -> list[str]:
    """Words of a text; strings of special tokens are words of their own."""
    if special is None or not special.search(text):
        return WORD.findall(text)
    return [w for i, part in enumerate(special.split(text)) for w in ([part] if i % 2 else WORD.findall(part))]


def _to_bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _from_bytes(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with bytes of one rank together, which compress well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _shrink(*parts: bytes) -> bytes:
    return _to_bytes(pa.record_batch([pa.array(parts, pa.large_binary())], ["part"]))


def _parts(data: bytes) -> list[bytes]:
    return _from_bytes(data)["part"].to_pylist()


def _pack(special: regex.Pattern | None, pack_bytes: int):
    def packed(ids: list, codes: list[np.ndarray], words: dict[str, int]) -> pa.RecordBatch:
        # Frequent words get low numbers, which compress well.
        used = np.concatenate(codes)
        order = np.argsort(-np.bincount(used, minlength=len(words)), kind="stable")
        rank = np.empty(len(words), np.uint32)
        rank[order] = np.arange(len(words))
        docs = pa.record_batch([pa.concat_arrays(ids), pa.array(map(len, codes), pa.int64())], ["doc_id", "n"])
        data, ends = text_bytes(pa.array(list(words), pa.string()).take(pa.array(order)))
        return pa.record_batch([pa.array([x], pa.binary()) for x in (_to_bytes(docs), _shrink(_planes(rank[used])), _shrink(_planes(np.diff(ends)), data.tobytes()))],
                               ["docs", "codes", "words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, codes, words, size = [], [], {}, 0
        for batch in slices(batches, "text"):
            ids.append(batch.column("doc_id"))
            for text in batch.column("text").to_pylist():
                codes.append(np.array([words.setdefault(w, len(words)) for w in split_words(text or "", special)], np.uint32))
            size += len(text_bytes(batch.column("text"))[0])
            if size >= pack_bytes:
                yield packed(ids, codes, words)
                ids, codes, words, size = [], [], {}, 0
        if ids:
            yield packed(ids, codes, words)
    return run


def _strings(data: bytes) -> pa.Array:
    lengths, text = _parts(data)
    ends = np.concatenate(([0], np.cumsum(_from_planes(lengths), dtype=np.int64)))
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(text))


def _dealt(words: pa.Array, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of a pack's words by part, and where each part begins."""
    part = string_hashes(words) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))


def _deal(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pack, data in zip(batch.column("pack"), batch.column("words"), strict=True):
                words = _strings(data.as_py())
                order, cuts = _dealt(words, parts)
                full = np.flatnonzero(np.diff(cuts))
                rows = []
                for k in full:
                    text, ends = text_bytes(words.take(pa.array(order[cuts[k]:cuts[k + 1]])))
                    rows.append(_shrink(_planes(np.diff(ends)), text.tobytes()))
                yield pa.record_batch([pa.array(full, pa.int32()), pa.array([pack.as_py()] * len(full), pa.int64()), pa.array(rows, pa.binary())], ["part", "pack", "words"])
    return run


def _encode(tokenizer: str, words_in_memory: int):
    """Encode the words of one part; ids of words that came before are remembered."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(tokenizer)
        model.no_truncation()
        model.no_padding()
        known: dict[str, bytes] = {}
        for batch in batches:
            out = []
            for data in batch.column("words"):
                words = _strings(data.as_py()).to_pylist()
                if len(known) > words_in_memory:
                    known.clear()
                new = [w for w in words if w not in known]
                for at in range(0, len(new), 20_000):
                    some = new[at:at + 20_000]
                    known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(some, model.encode_batch(some, add_special_tokens=False), strict=True))
                ids = [known[w] for w in words]
                out.append(_shrink(_planes(np.array([len(x) // 4 for x in ids])), _planes(np.frombuffer(b"".join(ids), "<u4"))))
            yield pa.record_batch([batch.column("pack"), batch.column("part"), pa.array(out, pa.binary())], ["pack", "part", "ids"])
    return run


def _assemble(parts: int, pieces: list[bytes] | None):
    """Put the texts of a pack together from its words' ids, and decode them if ``pieces`` are given."""
    def run(packs: pa.Table, encoded: pa.Table) -> pa.Table:
        order, _ = _dealt(_strings(packs["words"][0].as_py()), parts)
        found = [tuple(map(_from_planes, _parts(x.as_py()))) for x in encoded.sort_by("part")["ids"]] or [(np.zeros(0, "<u4"),) * 2]
        counts, flat = (np.concatenate(x) for x in zip(*found, strict=True))
        begins, lengths = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
        begins[order], lengths[order] = np.cumsum(counts, dtype=np.int64) - counts, counts
        docs, codes = _from_bytes(packs["docs"][0].as_py()), _from_planes(_parts(packs["codes"][0].as_py())[0])
        ends, ids, texts = np.cumsum([0, *docs["n"].to_pylist()]), [], []
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            n = lengths[codes[a:b]]
            places = np.repeat(begins[codes[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            ids.append(flat[places].tobytes())
            if pieces:
                texts.append(decoded(ids[-1], pieces))
        columns = {"doc_id": docs["doc_id"], "ids": pa.array(ids, pa.binary())}
        return pa.table(columns | ({"text": pa.array(texts, pa.string())} if pieces else {}))
    return run


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", with_decoded: bool = False,
                 pack_bytes: int = PACK_BYTES, part_bytes: int = PART_BYTES, words_in_memory: int = WORDS_IN_MEMORY) -> DataFrame:
    """Token ids of every text, as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the content of a byte-level BPE file of the tokenizers
    library. Returns ``doc_id`` and ``ids`` (binary), one row for each row of
    ``docs``; null and empty texts have no ids. ``with_decoded`` adds the ``text``
    that the ids stand for, as :func:`decode_ids` does, without another pass over
    them. An empty table gives an empty result.
    """
    added = added_tokens(tokenizer)
    special = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    parts = min(MOST_PARTS, -(-(read.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // part_bytes))
    # Both uses of the packs take all columns, so that Spark shuffles the packs once.
    packs = (read.mapInArrow(_pack(special, pack_bytes), "docs binary, codes binary, words binary")
             .select(F.monotonically_increasing_id().alias("pack"), "docs", "codes", "words").repartition("pack"))
    ids = (packs.mapInArrow(_deal(parts), "part int, pack long, words binary").repartition("part")
           .mapInArrow(_encode(tokenizer, words_in_memory), "pack long, part int, ids binary"))
    schema = f"doc_id {read.schema['doc_id'].dataType.simpleString()}, ids binary" + ", text string" * with_decoded
    return packs.groupBy("pack").cogroup(ids.groupBy("pack")).applyInArrow(
        _assemble(parts, piece_table(tokenizer) if with_decoded else None), schema)


def piece_table(tokenizer: str) -> list[bytes]:
    """Bytes of each id.

    The vocabulary writes printable Latin-1 characters as themselves and the other
    bytes, in order, as the characters from U+0100.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = json.loads(tokenizer)["model"]["vocab"]
    pieces = {i: bytes(byte[c] for c in piece) for piece, i in vocabulary.items() if all(c in byte for c in piece)}
    pieces |= {i: content.encode() for content, i in added_tokens(tokenizer).items()}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def decoded(ids: bytes, pieces: list[bytes]) -> str:
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """Add the ``text`` that the ids stand for (null ids: null).

    Ids are looked up in the vocabulary's table of pieces, which every task holds.
    Bytes that aren't UTF-8 become replacement characters.
    """
    pieces = piece_table(tokenizer)

    @F.pandas_udf("string")
    def text(ids):
        return ids.map(lambda x: None if x is None else decoded(x, pieces))

    return encoded.withColumn("text", text(ids_col))


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Number and digest of every text's ids, and digest of the text decoded from them."""
    encoded = encode_texts(docs, read_tokenizer(tokenizer_path), with_decoded=True)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token digests of every document, with the tokenizer in folder TOKENIZER_DIR."""
    return token_digests(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
