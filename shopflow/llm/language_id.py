"""Language identification with one Bloom filter table for all languages.

Each slot of the table is a bit mask with one bit for each language. Looking up
an n-gram in a few slots and combining them with AND gives all languages whose
frequent n-grams include it. A text's hits are counted for each language, less
those expected from the filter's false positives, and the largest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.samples import fold, outside_fold, sample_each
from shopflow.llm.words import mix, slices, text_bytes
from shopflow.tables import read_table

UNKNOWN = "und"
SLOT_BITS = 19
PROBES = 3
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[9:14] = 32


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams at every position, and each row's first one.

    The last three positions of a row belong to no n-gram of it and hold 0.
    """
    data, rows = text_bytes(texts)
    low = _LOWER[data]
    found = np.zeros(len(data), np.uint32)
    if len(data) > 3:
        found[:-3] = low[:-3] | low[1:-2] << np.uint32(8) | low[2:-1] << np.uint32(16) | low[3:] << np.uint32(24)
    for k in (1, 2, 3):
        found[np.maximum(rows[1:] - k, rows[:-1])[np.diff(rows) > 0]] = 0
    return found, rows


def _slots(found: np.ndarray) -> list[np.ndarray]:
    mixed = mix(found.astype(np.uint64) + np.uint64(1))
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return [((mixed >> np.uint64(k * SLOT_BITS)) & mask).astype(np.int64) for k in range(PROBES)]


@dataclass
class LanguageModel:
    """Filter table, languages by bit (64 at most a table) and false positive rates."""

    languages: list[str]
    tables: list[np.ndarray]
    false_rates: np.ndarray

    @classmethod
    def build(cls, frequent: dict[str, np.ndarray]) -> LanguageModel:
        languages = sorted(frequent)
        tables = [np.zeros(1 << SLOT_BITS, np.uint64) for _ in range(-(-len(languages) // 64))]
        rates = []
        for i, language in enumerate(languages):
            bit, table = np.uint64(1 << i % 64), tables[i // 64]
            for slots in _slots(frequent[language]):
                table[slots] |= bit
            rates.append(np.count_nonzero(table & bit) / len(table))
        return cls(languages, tables, np.array(rates) ** PROBES)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (its share of all languages' hits) of each text."""
        found, rows = grams(texts)
        real = found != 0
        slots = _slots(found)
        cuts, full = rows[:-1], np.diff(rows) > 0
        hits = np.zeros((len(texts), max(1, len(self.languages))))

        def count(flags: np.ndarray) -> np.ndarray:
            out = np.zeros(len(texts))
            if full.any():
                out[full] = np.add.reduceat(flags.astype(np.int64), cuts[full])
            return out

        total = count(real)
        for t, table in enumerate(self.tables):
            masks = table[slots[0]]
            for s in slots[1:]:
                masks &= table[s]
            masks[~real] = 0
            for i in range(64 * t, min(len(self.languages), 64 * t + 64)):
                rate = self.false_rates[i]
                hits[:, i] = np.maximum(0, (count(masks & np.uint64(1 << i % 64) != 0) - rate * total) / (1 - rate))
        best = hits.argmax(1)
        score = hits[np.arange(len(texts)), best] / np.maximum(hits.sum(1), 1e-9)
        names = [self.languages[b] if self.languages and any(map(str.isalpha, text.as_py() or "")) else UNKNOWN for b, text in zip(best, texts, strict=True)]
        return names, np.where(np.array(names, object) == UNKNOWN, 0.0, np.clip(score, 0, 1))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        langs = batch.column("lang").dictionary_encode()
        found, rows = grams(batch.column("text"))
        lang = np.repeat(langs.indices.to_numpy(), np.diff(rows)).astype(np.uint64)
        pairs, counts = np.unique((lang << np.uint64(32) | found)[found != 0], return_counts=True)
        yield pa.record_batch([langs.dictionary.take(pa.array(pairs >> np.uint64(32))), pa.array(pairs & np.uint64(0xFFFFFFFF)).cast(pa.int64()), pa.array(counts, pa.int64())],
                              ["lang", "gram", "n"])


def train_languages(docs: DataFrame, max_docs: int = 20000, grams_per_language: int = 4000) -> LanguageModel:
    """Learn each language's most frequent n-grams from about ``max_docs`` of its texts.

    A language with fewer texts is learnt from all of them, however rare it is.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows with a null are left out.
    """
    known = docs.where("doc_id is not null and lang is not null and text is not null")
    counts = (sample_each(known, "lang", ["doc_id", "text"], max_docs).select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    # The most frequent of each share of the n-grams first, so that no task ranks all of a language's.
    top = counts.withColumn("share", F.pmod(F.xxhash64("gram"), F.lit(64)))
    for keys in (("lang", "share"), ("lang",)):
        order = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("n"), "gram"))
        top = top.withColumn("k", order).where(F.col("k") <= grams_per_language)
    top = top.select("lang", "gram").toArrow()
    langs, values = np.array(top["lang"].to_pylist(), object), top["gram"].to_numpy()
    return LanguageModel.build({lang: values[langs == lang].astype(np.uint32) for lang in set(langs)})


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row.

    Texts that are null or have no letter are ``und`` with score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            names, scores = model.predict(batch.column("text"))
            yield pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return read.mapInArrow(run, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_languages(docs.where(outside_fold("doc_id", 5, 0)).select("doc_id", "text", "lang"))
    return predict_languages(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
