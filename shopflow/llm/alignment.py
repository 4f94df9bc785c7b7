"""Alignment of the tokens that two tokenizers cut the same texts into.

Both tokenizers say which characters a token covers. Where a token covers whole
characters, that is its place; tokens that hold only some bytes of a character are
placed by the bytes they decode to. Byte positions at which both tokenizers end a
token cut a text into groups, and two tokens that share a byte are linked. Links are
then rated by the number of documents that have them, over the whole corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.bpe import piece_table, read_tokenizer
from shopflow.llm.graph import written
from shopflow.llm.words import slices
from shopflow.tables import read_table

MOST_WORDS = 200_000
SLICE_BYTES = 2 << 20
BLOCK_SLICES = 8


def token_ends(spans: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte position where each token ends.

    ``spans`` are the ends of the characters that tokens touch, ``lengths`` the bytes
    they decode to. A token as long as its span ends with it; others end where their
    bytes do, counted from the last token that does.
    """
    cuts = np.diff(spans, prepend=0) == lengths
    last = np.maximum.accumulate(np.where(cuts, np.arange(1, len(spans) + 1), 0))
    behind = np.append(0, np.cumsum(lengths))
    return np.append(0, spans)[last] + behind[1:] - behind[last]


class Aligner:
    """Both tokenizers, and what they make of the words seen so far.

    Neither tokenizer has a token that goes on over a space after another character,
    so a text's tokens are those of its words, and each distinct word is aligned once.
    """

    def __init__(self, byte_level: str, pieces: bytes, most_words: int = MOST_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(byte_level)
        self.first.no_truncation()
        self.first.no_padding()
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.second.id_to_piece(i).replace("▁", " ") for i in range(self.second.vocab_size())]
        self.bytes = [piece_table(byte_level), [bytes([int(x[3:5], 16)]) if self.second.is_byte(i) else x.encode() for i, x in enumerate(names)]]
        self.lengths = [np.array(list(map(len, table))) for table in self.bytes]
        # Ids as text, with the mark that follows them inside a group's side and at its end.
        self.marked = [f"{i}{mark}" for table, marks in zip(self.bytes, (",|", ",;"), strict=True) for mark in marks for i in range(len(table))]
        self.word_break = re.compile(r"(?<=\S)(?= \s*\S)" if not any(re.search("[^ ] ", x) for x in names) else r"(?!)")
        self.most_words = most_words
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts, self.pairs = np.zeros((0, 4), np.int64), np.zeros(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Align new words, all in a row as one text; each begins with a space."""
        text = "".join(words)
        data = text.encode()
        first, second = self.first.encode(text, add_special_tokens=False), self.second.encode(text[1:], return_type="proto").pieces
        ids = [first.ids, [p.id for p in second]]
        if any(b"".join(map(table.__getitem__, x)) != data for table, x in zip(self.bytes, ids, strict=True)):
            # A tokenizer changes some word: halve the words until it is alone.
            for part in (words[:len(words) // 2], words[len(words) // 2:]) if len(words) > 1 else ():
                self.learn(part)
            if len(words) == 1:
                self.remember(words, np.zeros((1, 4), np.int64), [""], np.zeros(0, np.int64))
            return
        characters = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
        spans = [characters[[end for _, end in first.offsets]], np.array([p.end for p in second]) + 1]
        a, b = (np.array(x, np.int64) for x in ids)
        ends = [token_ends(x, lengths[i]) for x, lengths, i in zip(spans, self.lengths, (a, b), strict=True)]
        # Cuts of either tokenizer part the bytes into the overlaps of linked tokens.
        cuts, common = np.union1d(*ends), np.intersect1d(*ends, assume_unique=True)
        at_a, at_b = (np.searchsorted(x, cuts) for x in ends)
        begins = characters[np.cumsum([0, *map(len, words)])]
        stops = [np.searchsorted(x, begins, "right") for x in (*ends, common, cuts)]
        # Ids in the order of the groups, each with the mark that follows it.
        order = np.argsort(np.concatenate([2 * np.searchsorted(common, x) + side for side, x in enumerate(ends)]), kind="stable")
        codes = [i + np.isin(x, common, assume_unique=True) * len(lengths) for i, x, lengths in zip((a, b), ends, self.lengths, strict=True)]
        codes = np.concatenate([codes[0], codes[1] + 2 * len(self.lengths[0])])[order].tolist()
        marked, bounds = list(map(self.marked.__getitem__, codes)), (stops[0] + stops[1]).tolist()
        self.remember(words, np.stack([np.diff(x) for x in stops], 1), ["".join(marked[x:y])[:-1] for x, y in zip(bounds, bounds[1:], strict=False)],
                      a[at_a] * len(self.lengths[1]) + b[at_b])

    def remember(self, words: list[str], counts: np.ndarray, groups: list[str], pairs: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.groups += groups
        self.counts, self.pairs = np.concatenate([self.counts, counts]), np.concatenate([self.pairs, pairs])

    def align(self, texts: pa.Array) -> dict[str, pa.Array]:
        if len(self.known) > self.most_words:
            self.forget()
        words = [self.word_break.split(" " + text) if text else [] for text in texts.to_pylist()]
        new = [word for word in dict.fromkeys(chain.from_iterable(words)) if word not in self.known]
        # White space behind a word would join that of the next one.
        for word in [word for word in new if word[-1].isspace()]:
            self.learn([word])
        new = [word for word in new if not word[-1].isspace()]
        for begin in range(0, len(new), 20_000):
            self.learn(new[begin:begin + 20_000])
        ends = np.cumsum([0, *map(len, words)])
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, ends[-1])
        doc = np.repeat(np.arange(len(words)), np.diff(ends))
        changed = np.unique(doc[self.counts[at, 0] == 0])
        keep = ~np.isin(doc, changed)
        doc, at = doc[keep], at[keep]
        sums = np.vstack([np.zeros((1, 4), np.int64), np.cumsum(self.counts[at], axis=0)])
        ends = np.searchsorted(doc, np.arange(len(words) + 1))
        totals = sums[ends[1:]] - sums[ends[:-1]]
        groups = [";".join(map(self.groups.__getitem__, at[a:b].tolist())) for a, b in zip(ends, ends[1:], strict=False)]

        n_links = self.counts[:, 3]
        begins, links = np.cumsum(n_links) - n_links, n_links[at]
        pairs = self.pairs[np.repeat(begins[at] - np.cumsum(links) + links, links) + np.arange(links.sum())]
        # One number stands for a document and a pair of ids.
        width = len(self.lengths[1])
        keys = np.sort(np.repeat(doc, links) * (len(self.lengths[0]) * width) + pairs)
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        doc, pairs = np.divmod(keys[new], len(self.lengths[0]) * width)
        offsets = pa.array(np.searchsorted(doc, np.arange(len(words) + 1)), pa.int32())
        return {name: pa.array(totals[:, i]) for i, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))} | {
            "groups": pa.array(groups, pa.string()), "pairs": pa.ListArray.from_arrays(offsets, pa.array((pairs // width << 32) + pairs % width)),
            "times": pa.ListArray.from_arrays(offsets, pa.array(np.diff(new, append=len(keys)), pa.int32()))}


@lru_cache(maxsize=1)
def load_aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups and links of the tokens of a byte-level BPE and a sentencepiece model.

    ``byte_level`` is the content of a file of the tokenizers library, which gets the
    text with a space before it; ``pieces`` is that of a sentencepiece model that adds
    this space itself. Special tokens in a text are plain text.

    Returns a row for each row of ``docs``: ``doc_id``; ``n_a``, ``n_b`` (tokens),
    ``n_groups`` and ``n_links``; ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``;
    ``pairs``, the distinct linked ids as (first id << 32) + second id; ``times``, how
    often each is linked; and ``block``, a number that some MB of texts share. Null and
    empty texts have no tokens, nor have texts that either tokenizer changes.
    """
    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = load_aligner(byte_level, pieces), TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text", SLICE_BYTES)):
            columns = {"doc_id": batch.column("doc_id"), "block": pa.array(np.full(batch.num_rows, (task << 32) + number // BLOCK_SLICES))}
            yield pa.RecordBatch.from_pydict(columns | aligner.align(batch.column("text")))

    return read.mapInArrow(run, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, block long, n_a long, n_b long, n_groups long, n_links long, "
                                "groups string, pairs array<long>, times array<int>")


def _rate(docs: pa.Table, rated: pa.Table) -> pa.Table:
    """Sum up the links of one block's documents."""
    rated = rated.sort_by("pair")
    pairs = pc.list_flatten(docs["pairs"]).to_numpy()
    times = pc.list_flatten(docs["times"]).to_numpy().astype(np.int64)
    at = np.searchsorted(rated["pair"].to_numpy(), pairs)
    ends = np.cumsum(np.append(0, pc.list_value_length(docs["pairs"]).to_numpy()))
    for name, values in (("n_best", rated["best"]), ("count_sum", rated["count"])):
        sums = np.append(0, np.cumsum(values.to_numpy().astype(np.int64)[at] * times)) if len(at) else np.zeros(1, np.int64)
        docs = docs.append_column(name, pa.array(sums[ends[1:]] - sums[ends[:-1]]))
    return docs.drop_columns(["block", "pairs", "times"])


def rate_links(aligned: DataFrame) -> DataFrame:
    """Rate every document's links by how many documents of the corpus have them.

    ``aligned`` is a result of :func:`align_tokens`; its other columns stay. Adds
    ``n_best``, the links whose pair is the most common one of its first id (ties
    included), and ``count_sum``, the sum of the documents of each link's pair.
    Documents without links have 0. Counts travel to blocks of documents rather than
    links to counts, so a pair is shuffled once for each block that has it.
    """
    aligned = written(aligned, "aligned")
    linked = aligned.where("n_links > 0")
    pair = F.explode("pairs").alias("pair")
    counts = linked.select(pair).groupBy("pair").count()
    # An id is linked with no more ids than the other vocabulary has.
    best = F.col("count") == F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    rated = written(counts.select("pair", "count", best.cast("int").alias("best")), "link_counts")
    wanted = linked.select(F.col("block").alias("reader"), pair).distinct().join(rated, "pair")
    kept = [f for f in aligned.schema if f.name not in ("block", "pairs", "times")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", n_best long, count_sum long"
    sums = linked.groupBy("block").cogroup(wanted.groupBy("reader")).applyInArrow(_rate, schema)
    none = F.lit(0).cast("long")
    return sums.union(aligned.where("n_links = 0").select(*[f.name for f in kept], none, none))


def aligned_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of every document's tokens, with the two tokenizers in folder TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    aligned = align_tokens(read_table(spark, data_dir, "documents"), read_tokenizer(os.path.join(folder, "byte_bpe_50k.json")), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return (rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
