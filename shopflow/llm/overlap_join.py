"""Similarity join of documents on word shingles, by overlap counts in inverted lists.

Two documents link when their shingle sets' Jaccard similarity reaches a
threshold; the result is the connected groups of linked documents.

1. Each set gets some keys, made of the minima of several hash functions over its
   shingles. Similar sets share a key with near certainty, others rarely do.
2. Documents that share keys form candidate clusters.
3. Within a cluster, each search counts how often other documents occur in the
   inverted lists of a document's shingles: short lists are merged, the longest
   are only probed by binary search for documents that can still reach the
   required overlap (DivideSkip), and those that reach it are links.

Searches stop as soon as every document outside a cluster's largest group has
been a query: no link can then be missing between groups. A cluster of thousands
of near copies so needs few searches, and no list of pairs ever exists. Between
the parts of a cluster that is too large for one task, every document outside its
largest group is a query in each part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.graph import components, written
from shopflow.llm.words import mix, shingle_hashes, slices, word_hashes
from shopflow.tables import read_table

KEYS = 40
MINIMA_PER_KEY = 10
SHINGLES_PER_TASK = 4_000_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    words, rows = word_hashes(texts)
    for start, end in zip(rows[:-1], rows[1:], strict=True):
        yield np.unique(shingle_hashes(words[start:end], size))


@lru_cache(maxsize=16)
def _bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash functions for minima, and which minima make up each key.

    No two keys use the same minimum, so that they miss independently.
    """
    rng = np.random.default_rng(percent)
    per_key = min(MINIMA_PER_KEY, max(1, int(math.log(0.32) / math.log(min(percent, 99) / 100))))
    factors = rng.integers(0, 1 << 63, (2, KEYS * per_key), np.uint64) * np.uint64(2) + np.uint64(1)
    return factors[0], factors[1], np.arange(KEYS * per_key).reshape(KEYS, per_key)


def set_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share one if they are similar enough.

    Equal sets share all keys. Two sets that just reach ``percent`` (32 or more)
    share none with a probability of at most two in ten million; above it, of far less.
    """
    if not len(shingles):
        return shingles
    flip, factor, chosen = _bands(percent)
    least = np.full(len(flip), (1 << 64) - 1, np.uint64)
    for at in range(0, len(shingles), 256):
        least = np.minimum(least, ((shingles[at:at + 256, None] ^ flip) * factor).min(0))
    places = np.arange(1, chosen.shape[1] + 1, dtype=np.uint64)
    return mix(mix(least[chosen] + places).sum(1, dtype=np.uint64) + np.arange(KEYS, dtype=np.uint64))


def search(query: int, lists: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Sets that are similar to one set, found in the inverted lists of its shingles.

    ``lists`` holds, for each shingle of the query, the sorted numbers of the
    sets that have it; ``sizes`` the size of every set.
    """
    need = -(-percent * len(lists) // 100)
    lists = sorted(lists, key=len)
    probe = min(need - 1, int(need / (0.01 * math.log(len(lists[-1]) + 1) * need + 1)))
    short, long = lists[:len(lists) - probe], lists[len(lists) - probe:]
    found, counts = np.unique(np.concatenate(short), return_counts=True)
    alive = counts >= need - probe
    found, counts = found[alive], counts[alive]
    for left, entries in zip(range(len(long) - 1, -1, -1), long, strict=True):
        at = np.searchsorted(entries, found)
        counts = counts + (entries[np.minimum(at, len(entries) - 1)] == found)
        alive = counts >= need - left
        found, counts = found[alive], counts[alive]
    similar = 100 * counts >= percent * (sizes[found] + sizes[query] - counts)
    return found[similar & (found != query)]


def group_sets(sets: list[np.ndarray], percent: int, queries: np.ndarray | None = None) -> np.ndarray:
    """Number of the first set in each set's group of linked sets.

    With ``queries`` (a mask), only links of those sets are looked for. Each of them
    is then searched, as its links to sets that aren't would be found no other way.
    """
    parent = np.arange(len(sets))
    all_searched = queries is None or queries.all()

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    seen: dict[bytes, int] = {}
    first = [seen.setdefault(s.tobytes(), i) for i, s in enumerate(sets)]
    kept = [i for i, f in enumerate(first) if f == i and len(sets[i])]
    wanted = {first[i] for i in (range(len(sets)) if queries is None else np.flatnonzero(queries))}
    if len(kept) > 1:
        sizes = np.array([len(sets[i]) for i in kept])
        shingles, place = np.unique(np.concatenate([sets[i] for i in kept]), return_inverse=True)
        order = np.argsort(place, kind="stable")
        entries = np.repeat(np.arange(len(kept)), sizes)[order]
        cuts = np.searchsorted(place[order], np.arange(len(shingles) + 1))
        begins = np.concatenate(([0], np.cumsum(sizes)))
        weight, largest = dict.fromkeys(kept, 1), kept[0]
        todo = [i for i in range(len(kept)) if kept[i] in wanted]
        while todo:
            waiting = []
            for i in todo:
                if all_searched and top(kept[i]) == largest:
                    waiting.append(i)
                    continue
                lists = [entries[cuts[p]:cuts[p + 1]] for p in place[begins[i]:begins[i + 1]]]
                for j in search(i, lists, sizes, percent):
                    a, b = sorted((top(kept[i]), top(kept[j])))
                    if a != b:
                        parent[b] = a
                        weight[a] += weight.pop(b)
                        largest = a if b == largest or weight[a] > weight[largest] else largest
            # Sets of the largest group need no search unless another outgrew it.
            todo = [i for i in waiting if top(kept[i]) != largest]
    return np.array([top(f) for f in first], np.int64)


def _profiles(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, keys = [], []
            for doc, shingles in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), size), strict=True):
                counts.append(len(shingles))
                keys.append(set_keys(shingles, percent).view(np.int64) if doc is not None else np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, keys)])
            keys = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()), keys],
                                  ["doc_id", "n_shingles", "keys"])
    return run


def _groups(size: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        clusters, ids = table["cluster"].to_numpy(), table["doc_id"].to_numpy()
        sets = [s for b in slices(iter(table.to_batches()), "text") for s in shingle_sets(b.column("text"), size)]
        queries = table["query"].to_numpy()
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(clusters)) + 1, [len(ids)]))
        first = np.concatenate([a + group_sets(sets[a:b], percent, queries[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        return pa.table({"a": ids, "b": ids[first]})
    return run


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                   percent: int = 80, shingles_per_task: int = SHINGLES_PER_TASK) -> DataFrame:
    """Groups of documents that are linked, directly or through others.

    ``docs`` needs a column of whole numbers as id and a text column; others are
    ignored. Documents link when ``100 * intersection >= percent * union`` of
    their sets of ``size``-word shingles (a shorter text is one shingle).

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in
    the group), one row for each row of ``docs``. Texts without words, or null,
    have no shingles and stay alone. Rows that share an id count as one document
    with all their links. Rows without an id are never linked and have a null
    component. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profiles = written(docs.mapInArrow(_profiles(size, percent), "doc_id long, n_shingles long, keys array<long>"),
                       "shingle_keys")
    keyed = profiles.select("doc_id", F.explode("keys").alias("key"))
    # Aggregated and joined, as a key that very many documents share can then be split over tasks.
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select("key", "first")
    clusters = components(keyed.join(shared, "key").where("first < doc_id").select("doc_id", "first"))

    sized = clusters.join(profiles.groupBy(F.col("doc_id").alias("node")).agg(F.sum("n_shingles").alias("n")), "node")
    totals = sized.groupBy("root").agg(F.ceil(F.sum("n") / shingles_per_task).alias("tasks"))
    placed = written(clusters.join(totals, "root").select(
        F.col("node").alias("doc_id"), F.col("root").alias("cluster"), "tasks"), "clusters")
    # Small clusters share a task; a large one is dealt over several, each of
    # which also gets the cluster's first document to link to.
    spread = F.when((F.col("tasks") > 1) & (F.col("doc_id") == F.col("cluster")), F.sequence(F.lit(0), F.col("tasks").cast("int") - 1)) \
        .otherwise(F.array(F.pmod(F.xxhash64("doc_id"), F.greatest("tasks", F.lit(1))).cast("int")))
    many = max(1, math.ceil((sized.agg(F.sum("n")).first()[0] or 0) / shingles_per_task * 4))
    unit = F.when(F.col("tasks") > 1, F.col("cluster")).otherwise(-1 - F.pmod(F.xxhash64("cluster"), F.lit(many)))
    # The table of clusters grows with the corpus, so it is never broadcast.
    texts = written(docs.join(placed.hint("merge"), "doc_id").withColumn("unit", unit), "cluster_texts")
    schema = "a long, b long"
    links = written(texts.withColumn("part", F.explode(spread)).withColumn("query", F.lit(True))
                    .groupBy("unit", "part").applyInArrow(_groups(size, percent), schema), "similar")
    found = components(links)
    if placed.where("tasks > 1").limit(1).count():
        links = links.union(_links_between_parts(texts.where("tasks > 1"), found, spread, size, percent, shingles_per_task))
        found = components(links)
    return (profiles.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")))


def _links_between_parts(texts: DataFrame, found: DataFrame, spread, size: int, percent: int, limit: int) -> DataFrame:
    """Links across the parts of large clusters.

    Documents outside a cluster's largest group are searched for in every part,
    in blocks; any link that is still missing has such a document at one end.
    """
    members = (texts.select("doc_id", "cluster").distinct().join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("root", F.coalesce("root", "doc_id")))
    sizes = members.groupBy("cluster", "root").count()
    largest = sizes.groupBy("cluster").agg(F.max_by("root", F.struct("count", "root")).alias("largest"))
    rest = written(members.join(largest, "cluster").where("root != largest").select("doc_id", "cluster"), "ungrouped")
    chars = texts.join(rest, ["doc_id", "cluster"]).groupBy("cluster").agg(
        F.ceil(F.sum(F.length("text")) / (5 * limit)).cast("int").alias("blocks"))
    queries = (texts.join(rest, ["doc_id", "cluster"]).join(chars, "cluster")
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("tasks").cast("int") - 1)))
               .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("blocks")).cast("int"))
               .select("doc_id", "text", "cluster", "part", "block", F.lit(True).alias("query")))
    others = (texts.join(chars, "cluster").withColumn("part", F.explode(spread))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("doc_id", "text", "cluster", "part", "block", F.lit(False).alias("query")))
    return written(queries.union(others).groupBy("cluster", "part", "block")
                   .applyInArrow(_groups(size, percent), "a long, b long"), "similar")


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"), size=3, percent=90)
