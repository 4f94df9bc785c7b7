"""Packing of tokenized documents into training sequences of one length.

Documents are cut into pieces of at most one sequence. Only the histogram of piece
lengths is packed, so the work doesn't grow with the corpus: lengths are placed from
the longest to the shortest, each into the packs that hold least so far, and packs of
the same make-up are one pattern with a count. Each piece then finds its place through
its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.bpe import WORD, added_tokens, piece_table, read_tokenizer
from shopflow.llm.graph import written
from shopflow.llm.words import slices
from shopflow.tables import read_table

SIZE = 1024
SLACK = 8


def shortest_pack_first(histogram: dict[int, int], size: int, slack: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces of a histogram of lengths (number of pieces by length).

    Each place is (length, first rank, end rank, copies, begin, step): the piece with
    the r-th rank from the first begins r // copies steps and r % copies lengths behind
    ``begin``, counted in tokens over all sequences in a row. Packs with at most
    ``slack`` free tokens are a sequence each. The others are laid end to end, so that
    a piece may run on into the next sequence.

    Each length splits one pattern and opens two at most, and a pattern holds at most
    sqrt(2 * size) lengths, so there are at most 3 * size * sqrt(2 * size) places.
    """
    packs: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and (shortest := min(packs, default=size)) + length <= size:
            members, n = packs[shortest].pop()
            used = min(left, n)
            if used < n:
                packs[shortest].append((members, n - used))
            elif not packs[shortest]:
                del packs[shortest]
            copies = members[-1][1] + 1 if members[-1][0] == length else 1
            packs.setdefault(shortest + length, []).append(([*(members if copies == 1 else members[:-1]), (length, copies)], used))
            left -= used
        fit = size // length
        for copies, n in ((fit, left // fit), (left % fit, 1)):
            if copies and n:
                packs.setdefault(length * copies, []).append(([(length, copies)], n))

    places, ranks, begin = [], dict.fromkeys(histogram, 0), 0
    for filled in sorted(packs, reverse=True):
        step = size if filled + slack >= size else filled
        for members, n in packs[filled]:
            offset = 0
            for length, copies in members:
                places.append((length, ranks[length], ranks[length] + copies * n, copies, begin + offset, step))
                ranks[length] += copies * n
                offset += length * copies
            begin += n * step
    return places


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level BPE file of the tokenizers library."""
    special = added_tokens(tokenizer)
    ranks = {piece: i for i, piece in enumerate(piece_table(tokenizer)) if i not in special.values()}
    return tiktoken.Encoding("pieces", pat_str=WORD.pattern, mergeable_ranks=ranks, special_tokens=special)


def _cut(tokenizer: str, size: int, end_id: int):
    """Tokenize texts and cut them; pieces are numbered within their task, by length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = text_encoder(tokenizer), np.zeros(size + 1, np.int64)
        for batch in slices(batches, "text"):
            ids = [np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), end_id) for text in batch.column("text").to_pylist()]
            tokens = np.array([len(x) for x in ids])
            pieces = -(-tokens // size)
            doc = np.repeat(np.arange(len(ids)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(tokens[doc] - start, size)
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=size + 1)
            number = np.empty(len(doc), np.int64)
            number[order] = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            number += seen[length]
            seen += counts
            ends = pa.py_buffer(np.append(0, np.cumsum(length * 4)).astype(np.int32))
            data = pa.BinaryArray.from_buffers(pa.binary(), len(doc), [None, ends, pa.py_buffer(np.concatenate(ids).astype("<u4"))])
            yield pa.record_batch([batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(tokens[doc]), pa.array(number), data],
                                  ["doc_id", "start", "length", "doc_tokens", "number", "ids"])
    return run


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SIZE, slack: int = SLACK, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document's tokens, with ``end_id`` behind them, into sequences of ``size``.

    ``tokenizer`` is the content of a byte-level BPE file of the tokenizers library
    whose ids follow the order of its merges. Returns a row for each piece: ``doc_id``,
    ``start`` (the document's tokens before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence, without gaps from 0) and ``ids``
    (little-endian unsigned 32-bit integers). A sequence has at most ``slack`` free
    tokens, but for the last ones. Null and empty texts consist of ``end_id``; repeated rows are packed each; an empty table gives an empty result.
    """
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = f"doc_id {read.schema['doc_id'].dataType.simpleString()}, start long, length long, doc_tokens long, number long, ids binary"
    pieces = written(read.mapInArrow(_cut(tokenizer, size, end_id), schema).withColumn("task", F.spark_partition_id()), "pieces")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = written(pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
                     .select("task", "length", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "piece_ranks")
    histogram = {r.length: r.n for r in firsts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = docs.sparkSession.createDataFrame(shortest_pack_first(histogram, size, slack),
                                               "length long, first long, end long, copies long, begin long, step long")
    rank = F.col("before") + F.col("number")
    placed = (pieces.join(firsts.drop("n"), ["task", "length"]).join(F.broadcast(places), "length").where((rank >= F.col("first")) & (rank < F.col("end")))
              .withColumn("at", F.expr("begin + (before + number - first) div copies * step + (before + number - first) % copies * length")))
    # A piece that runs on into the next sequence is cut there.
    parts = placed.withColumn("sequence_id", F.explode(F.expr(f"sequence(at div {size}, (at + length - 1) div {size})")))
    begin = F.greatest("at", F.col("sequence_id") * size)
    length = F.least(F.col("at") + F.col("length"), (F.col("sequence_id") + 1) * size) - begin
    skipped = begin - F.col("at")
    return parts.select("doc_id", (F.col("start") + skipped).alias("start"), length.alias("length"), "doc_tokens", "sequence_id", (begin % size).alias("offset"),
                        F.substring("ids", (skipped * 4 + 1).cast("int"), (length * 4).cast("int")).alias("ids"))


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens, with a checksum of their ids."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return (pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
