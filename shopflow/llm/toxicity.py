"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Few texts are confirmed as toxic, and the rest can't be taken for clean. The
classifier therefore minimises a risk that needs no clean examples: with the
share p of toxic texts, the risk on clean texts is that of all texts taken as
clean, less p times that of the toxic ones taken as clean. When this estimate
falls below zero the model is overfitting, and the step undoes it instead (the
non-negative risk estimator).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.samples import fold, outside_fold, sample_rows
from shopflow.llm.words import slices, word_hashes, word_prefix_hashes
from shopflow.tables import read_table

BUCKETS = 1 << 20
PREFIXES = (4, 5)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word and word beginning."""
    words, rows = word_hashes(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(rows))
    hashes = [words, *(word_prefix_hashes(texts, size) for size in PREFIXES)]
    return np.tile(row, len(hashes)), (np.concatenate(hashes) >> np.uint64(44)).astype(np.int64)


@dataclass
class ToxicityModel:
    """Weights of the few buckets that tell toxic texts apart."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        weight = np.zeros(BUCKETS)
        weight[self.buckets] = self.weights
        row, bucket = text_features(texts)
        used = weight[bucket] != 0
        seen = np.unique(row[used] * BUCKETS + bucket[used])
        logits = self.bias + np.bincount(seen // BUCKETS, weight[seen % BUCKETS], len(texts))
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit_positive_unlabelled(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                            features: int = 400, steps: int = 400, rate: float = 0.05, decay: float = 1e-3) -> ToxicityModel:
    """Fit a linear classifier on presence of buckets by the non-negative risk."""
    def frequency(texts: list[np.ndarray]) -> np.ndarray:
        return np.bincount(np.concatenate([np.zeros(0, np.int64), *texts]), minlength=BUCKETS) / max(1, len(texts))

    if not toxic or not unlabelled:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(max(prior, 1e-3))))
    p, u = frequency(toxic), frequency(unlabelled)
    gain = (p - u) / np.sqrt(p * (1 - p) / len(toxic) + u * (1 - u) / len(unlabelled) + 1 / len(toxic) ** 2)
    chosen = np.argsort(-gain, kind="stable")[:features]
    chosen = chosen[gain[chosen] > 3]
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))

    def matrix(texts: list[np.ndarray]) -> np.ndarray:
        out = np.zeros((len(texts), len(chosen) + 1), np.float32)
        out[:, -1] = 1
        for i, text in enumerate(texts):
            found = column[text]
            out[i, found[found >= 0]] = 1
        return out

    xp, xu = matrix(toxic), matrix(unlabelled)
    w = np.zeros(len(chosen) + 1)
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        w32 = w.astype(np.float32)
        sp, su = 1 / (1 + np.exp(-(xp @ w32))), 1 / (1 + np.exp(-(xu @ w32)))
        # Logistic losses: -log(s) as toxic, -log(1 - s) as clean.
        clean = -np.log(np.maximum(1 - su, 1e-9)).mean() + prior * np.log(np.maximum(1 - sp, 1e-9)).mean()
        g_clean = xu.T @ su / len(xu) - prior * (xp.T @ sp) / len(xp)
        g = prior * (xp.T @ (sp - 1)) / len(xp) + g_clean if clean >= 0 else -g_clean
        g[:-1] += decay * w[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(chosen, w[:-1], float(w[-1]))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        row, bucket = text_features(batch.column("text"))
        seen = np.unique(row * BUCKETS + bucket)
        cuts = np.searchsorted(seen, np.arange(batch.num_rows + 1) * BUCKETS)
        lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(seen % BUCKETS, pa.int32()))
        yield pa.record_batch([batch.column("toxic"), lists], ["toxic", "buckets"])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 4000, max_unlabelled: int = 12000) -> ToxicityModel:
    """Fit on at most ``max_toxic`` confirmed and ``max_unlabelled`` other texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``;
    both hold only rows to learn from. The share of toxic texts is taken from
    ``labels``.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = min(0.5, max(0.001, known.agg(F.avg("toxic")).first()[0] or 0.01))
    ids = (sample_rows(known.where("toxic = 1").select("doc_id"), "doc_id", max_toxic).withColumn("toxic", F.lit(1))
           .union(sample_rows(docs.select("doc_id").where("doc_id is not null"), "doc_id", max_unlabelled).withColumn("toxic", F.lit(0))))
    rows = docs.join(F.broadcast(ids), "doc_id").select("toxic", "text").mapInArrow(_features, "toxic int, buckets array<int>").toArrow()
    toxic, buckets = rows["toxic"].to_numpy(), rows["buckets"].combine_chunks()
    values, cuts = buckets.values.to_numpy(), buckets.offsets.to_numpy()
    texts = [values[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return fit_positive_unlabelled([t for t, y in zip(texts, toxic, strict=True) if y], [t for t, y in zip(texts, toxic, strict=True) if not y], prior)


def score_texts(docs: DataFrame, model, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` of every row, by any model with ``score``.

    Null texts are scored as empty ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.score(batch.column("text")), pa.float64())], ["doc_id", "score"])

    read = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return (read.mapInArrow(run, f"doc_id {read.schema['doc_id'].dataType.simpleString()}, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of training."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    learn = outside_fold("doc_id", 4, 2)
    model = train_toxicity(docs.where(learn).select("doc_id", "text"), labels.where(learn).select("doc_id", "toxic"))
    return score_texts(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
