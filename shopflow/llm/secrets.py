"""Secret scan that tells live credentials from examples by who else has them.

Passwords in assignments, access keys and long hexadecimal strings are always
reported. Other long random-looking strings are reported only if they belong to
few owners: a string that many owners carry is a copied example or a checksum
of something public, one that a single owner has may be live.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.graph import written
from shopflow.llm.words import slices
from shopflow.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")

_SPAN = "struct<start:int,rank:int,end:int>"
_FOUND = f"doc_id long, repository string, owner string, spans array<{_SPAN}>, candidates array<struct<start:int,rank:int,end:int,value:long,live:boolean>>"
# A value that more owners have is a copied example.
MOST_OWNERS = 2


def looks_random(value: str) -> bool:
    """Letters and digits mixed, spread as in a generated string."""
    if not (re.search("[0-9]", value) and re.search("[A-Za-z]", value)):
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= 3


def find_spans(text: str) -> tuple[list[tuple], list[tuple]]:
    """Certain spans of a text, and all values that may be secrets.

    Spans are (start, rank of the kind, end); values add the string.
    """
    certain, values = [], []
    if "=" in text or ":" in text:
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 12:
                certain.append((m.start(), 0, m.end()))
                values.append((m.start(), 0, m.end(), m[2]))
    for rank, pattern in ((1, ACCESS), (2, HEX)):
        for m in pattern.finditer(text):
            certain.append((m.start(), rank, m.end()))
            values.append((m.start(), rank, m.end(), m[0]))
    certain.sort()
    for m in RANDOM.finditer(text):
        if looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, _, b in certain):
            values.append((m.start(), 3, m.end(), m[0]))
    return certain, values


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32())])
    value = pa.struct([*span, ("value", pa.int64()), ("live", pa.bool_())])
    for batch in slices(batches, "text"):
        spans, candidates = [], []
        for text in batch.column("text"):
            certain, values = find_spans(text.as_py() or "")
            spans.append([dict(zip(("start", "rank", "end"), s, strict=True)) for s in certain])
            candidates.append([{"start": s, "rank": r, "end": e, "value": xxhash.xxh3_64_intdigest(v.encode()) - (1 << 63), "live": looks_random(v)}
                               for s, r, e, v in values])
        yield pa.record_batch([*(batch.column(c) for c in ("doc_id", "repository", "owner")),
                               pa.array(spans, pa.list_(span)), pa.array(candidates, pa.list_(value))],
                              ["doc_id", "repository", "owner", "spans", "candidates"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str | None = None,
                 owner_col: str = "source", max_owners: int = MOST_OWNERS, max_repositories: int = 20) -> DataFrame:
    """Spans of secrets in every text, with the ownership of each value.

    Each value's distinct repositories and owners are counted over all of
    ``docs``. A value of at most ``max_owners`` owners and ``max_repositories``
    repositories that looks random is live; a value beyond that is an example.
    Without a column of repositories the number of owners decides alone, as an owner
    may copy one document many times.

    Returns ``doc_id``, ``spans`` (certain spans) and ``findings`` (every value:
    ``start``, ``rank`` in KINDS, ``end``, ``owners``, ``repositories`` and
    ``live``), one row for each row of ``docs``. Offsets count code points. Null
    texts have no spans; null owners or repositories are not counted.
    """
    repository = F.lit(None) if repository_col is None else F.col(repository_col)
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), repository.cast("string").alias("repository"),
                       F.col(owner_col).cast("string").alias("owner"), F.col(text_col).alias("text"))
    found = written(read.mapInArrow(_scan, _FOUND).withColumn("row", F.monotonically_increasing_id()), "secrets")
    values = found.select("row", "repository", "owner", F.explode("candidates").alias("c")).select("row", "repository", "owner", "c.*")
    # Written, so that the join below can split a value that very many texts hold.
    owned = written(values.groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")), "owners")
    judged = (values.join(owned, "value").groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
        "start", "rank", "end", "owners", "repositories",
        (F.col("live") & (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)).alias("live")))).alias("findings")))
    return found.join(judged, "row", "left").select("doc_id", "spans", F.coalesce("findings", F.array().cast(judged.schema["findings"].dataType)).alias("findings"))


def _listed(spans) -> F.Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, spans, and how many values look live or copied."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    count = {kind: F.size(F.array_remove(F.col("spans.rank"), i)).cast("long") for i, kind in enumerate(KINDS[:3])}
    added = F.transform(F.filter("findings", lambda f: (f["rank"] == 3) & f["live"]),
                        lambda f: F.struct(f["start"].alias("start"), f["rank"].alias("rank"), f["end"].alias("end")))
    return found.select(
        "doc_id", *[(F.size("spans") - n).alias(f"n_{kind}") for kind, n in count.items()], F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
        _listed(F.sort_array(F.concat("spans", added))).alias("spans"),
        F.size(F.filter("findings", lambda f: f["live"])).cast("long").alias("n_live"),
        F.size(F.filter("findings", lambda f: f["owners"] > MOST_OWNERS)).cast("long").alias("n_examples"))
