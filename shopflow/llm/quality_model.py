"""Quality scores from passages, weighted by learned attention.

A text is a bag of passages of which only some may show its quality. Each passage
is described by its characters and words and encoded by a small layer; gated
attention, learned from labels of whole texts, weighs the passages, and the
weighted sum of their encodings gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.samples import fold, outside_fold, sample_rows
from shopflow.llm.toxicity import score_texts
from shopflow.llm.words import slices, text_bytes, word_hashes, word_starts
from shopflow.tables import read_table

PASSAGE_WORDS = 50
_CODES = np.arange(256)
# Kinds of bytes: upper case, digits, sentence marks, other ASCII signs, parts of other characters.
_SENTENCE = np.isin(_CODES, list(b".,;:!?'\"()-"))
_KINDS = [(_CODES >= 65) & (_CODES <= 90), (_CODES >= 48) & (_CODES <= 57), _SENTENCE,
          (_CODES > 32) & (_CODES < 127) & ~_SENTENCE & ~np.isin(_CODES, list(b"0123456789")) & ~((_CODES | 32 >= 97) & (_CODES | 32 <= 122)), _CODES >= 128]


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and each row's first passage.

    A text without words is one passage of zeros.
    """
    data, bytes_at = text_bytes(texts)
    begins = word_starts(data, bytes_at)
    hashes, rows = word_hashes(texts)
    counts = np.diff(rows)
    parts = np.maximum(1, -(-counts // PASSAGE_WORDS))
    firsts = np.concatenate(([0], np.cumsum(parts)))
    out = np.zeros((firsts[-1], len(_KINDS) + 6), np.float32)
    if not len(begins):
        return out, firsts
    within = np.arange(len(begins)) - np.repeat(rows[:-1], counts)
    passage = np.repeat(firsts[:-1], counts) + within // PASSAGE_WORDS
    cuts = np.flatnonzero(np.diff(passage, prepend=-1))
    full = passage[cuts]
    n_words = np.diff(np.append(cuts, len(begins)))
    n_bytes = np.diff(np.append(begins[cuts], len(data))).astype(float)
    for k, kind in enumerate(_KINDS):
        out[full, k] = np.add.reduceat(kind[data].astype(np.int32), begins[cuts]) / n_bytes
    k = len(_KINDS)
    order = np.lexsort((hashes, passage))
    new = np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(passage[order]) != 0))
    out[full, k] = np.add.reduceat(new.astype(np.int32), cuts) / n_words
    lengths = np.diff(np.append(begins, len(data)))
    out[full, k + 1] = np.minimum(n_bytes / n_words, 40) / 10
    out[full, k + 2] = np.add.reduceat((lengths <= 4).astype(np.int32), cuts) / n_words
    out[full, k + 3] = np.add.reduceat((lengths == 2).astype(np.int32), cuts) / n_words
    out[full, k + 4] = np.log1p(n_words) / 4
    out[:, k + 5] = np.repeat(np.log1p(counts) / 8, parts)
    return out, firsts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder ``e``, attention ``v`` with gate ``u`` and weights ``w``, classifier ``c``."""

    mean: np.ndarray
    scale: np.ndarray
    params: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, firsts: np.ndarray) -> dict[str, np.ndarray]:
        p, bag = self.params, np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        h = np.tanh(x @ p["e"])
        t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        a = (t * g) @ p["w"]
        a = np.exp(a - np.maximum.reduceat(a, firsts[:-1])[bag])
        a /= np.add.reduceat(a, firsts[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, firsts[:-1])
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "bag": bag, "s": _sigmoid(z @ p["c"][:-1] + p["c"][-1])}

    def inputs(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -5, 5)
        return np.hstack((x, np.ones((len(x), 1)))).astype(np.float32)

    def score(self, texts: pa.Array) -> np.ndarray:
        features, firsts = passages(texts)
        return self.forward(self.inputs(features), firsts)["s"].astype(float)


def fit_attention(features: np.ndarray, firsts: np.ndarray, labels: np.ndarray, hidden: int = 12, steps: int = 300,
                  rate: float = 0.02, decay: float = 1e-4, seed: int = 7) -> AttentionModel:
    """Fit the network by gradient descent on the texts' labels (0 or 1)."""
    rng = np.random.default_rng(seed)
    width = features.shape[1] + 1
    params = {"e": rng.normal(0, width ** -0.5, (width, hidden)), "v": rng.normal(0, 0.3, (hidden, 8)), "u": rng.normal(0, 0.3, (hidden, 8)),
              "w": rng.normal(0, 0.3, 8), "c": rng.normal(0, 0.3, hidden + 1)}
    params = {k: v.astype(np.float32) for k, v in params.items()}
    model = AttentionModel(features.mean(0) if len(features) else np.zeros(width - 1), features.std(0) + 1e-3 if len(features) else np.ones(width - 1), params)
    if not len(labels):
        return model
    x = model.inputs(features)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in params.items()}
    for step in range(1, steps + 1):
        f = model.forward(x, firsts)
        h, t, g, a, bag = (f[k] for k in ("h", "t", "g", "a", "bag"))
        error = ((f["s"] - labels) / len(labels)).astype(np.float32)
        dz = error[:, None] * params["c"][:-1]
        along = (h * dz[bag]).sum(1)
        da = a * (along - np.add.reduceat(a * along, firsts[:-1])[bag])
        dt, dg = da[:, None] * params["w"] * g * (1 - t * t), da[:, None] * params["w"] * t * g * (1 - g)
        dh = (a[:, None] * dz[bag] + dt @ params["v"].T + dg @ params["u"].T) * (1 - h * h)
        grads = {"e": x.T @ dh, "v": h.T @ dt, "u": h.T @ dg, "w": (t * g).T @ da, "c": np.append(f["z"].T @ error, error.sum())}
        for k, grad in grads.items():
            m, v = moments[k]
            grad = grad + decay * params[k]
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            params[k] -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        features, firsts = passages(batch.column("text"))
        flat = pa.ListArray.from_arrays(pa.array(firsts * features.shape[1], pa.int32()), pa.array(features.ravel(), pa.float32()))
        yield pa.record_batch([batch.column("quality"), flat], ["quality", "features"])


def train_quality(docs: DataFrame, labels: DataFrame, max_docs: int = 6000) -> AttentionModel:
    """Fit on at most ``max_docs`` labelled texts.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality``;
    both hold only rows to learn from.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = docs.join(F.broadcast(sample_rows(known, "doc_id", max_docs)), "doc_id").select("quality", "text").mapInArrow(_features, "quality int, features array<float>").toArrow()
    lists, width = rows["features"].combine_chunks(), len(_KINDS) + 6
    return fit_attention(lists.values.to_numpy().reshape(-1, width), lists.offsets.to_numpy() // width, rows["quality"].to_numpy())


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out of training."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    learn = outside_fold("doc_id", 5, 0)
    model = train_quality(docs.where(learn).select("doc_id", "text"), labels.where(learn).select("doc_id", "quality"))
    return score_texts(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
