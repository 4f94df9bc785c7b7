"""Quality rules that compare a text's make-up with that of its language.

Two histograms describe a text: its kinds of characters, and how often it uses
the commonest words of each language. Both are compared with the averages of the
whole corpus for each language by the Jensen-Shannon distance (0: alike, 1: nothing
in common). Running text in any of the languages is near its reference; tables,
symbol noise, shouting and word lists are not. Everything here is Spark's own
functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.graph import written
from shopflow.tables import read_table

# The commonest words of running text in each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "on"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "que", "pour", "dans"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "por"),
}
ALL_WORDS = tuple(sorted({w for words in COMMON_WORDS.values() for w in words}))

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
# Kinds of characters other than letters; upper-case letters are one more kind, and all others the last.
KINDS = (r"\p{N}", r"[.,;:!?'\"()\-]", SYMBOLS)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE, -1), "")


def common_words(words: Column) -> Column:
    """The uses of words of ALL_WORDS, in a string that has spaces around each."""
    return F.concat(F.lit(" "), F.array_join(F.filter(words, lambda w: w.isin(*ALL_WORDS)), "  "), F.lit(" "))


def word_uses(common: Column) -> Column:
    """Uses of each of ALL_WORDS."""
    return F.array(*[((F.length(common) - F.length(F.replace(common, F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)).cast("int") for w in ALL_WORDS])


def _entropy(shares: Column) -> Column:
    return -F.aggregate(shares, F.lit(0.0), lambda a, p: a + p * F.log2(F.greatest(p, F.lit(1e-300))))


def shares_of(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: n / total)


def js_distance(shares: Column, entropy: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance of a distribution, with its entropy, and a reference."""
    middle = F.zip_with(shares, F.array(*map(F.lit, reference)), lambda p, q: (p + q) / 2)
    own = -sum(q * math.log2(q) for q in reference if q > 0)
    return F.sqrt(F.greatest(_entropy(middle) - (entropy + own) / 2, F.lit(0.0)))


def measure_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  with_row: bool = False) -> DataFrame:
    """Counts of every text on which the rules rest; see :func:`judge_quality`."""
    text, row = F.coalesce(text_col, F.lit("")), [F.struct("*").alias("row")] if with_row else []
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    keys = [*(["row"] if with_row else []), "doc_id", "lang"]
    read = docs.select(*row, F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), text.alias("text"),
                       words_of(text).alias("words"), lines.alias("lines"))
    hashes = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)))
    keys += ["n_words", "word_chars", "n_dup_lines"]
    split = read.select(
        *keys[:-3], F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("upper"), F.regexp_replace("text", r"[\p{L}\p{M}\s]+", "").alias("signs"),
        common_words(F.col("words")).alias("common"), hashes.alias("hashes"))
    # Most texts repeat no window; only the others are sorted.
    numbered = F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.sort_array(
        F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).otherwise(F.expr("array()"))
    counted = split.select(
        *keys, "upper", F.array(*[F.regexp_count("signs", F.lit(kind)) for kind in KINDS]).alias("signs"),
        word_uses(F.col("common")).alias("common"), numbered.alias("s"))
    same = F.filter("s", lambda x, k: F.coalesce(x["h"] == F.get("s", k + 1)["h"], F.lit(False))
                    | F.coalesce(x["h"] == F.get("s", k - 1)["h"], F.lit(False)))
    starts = counted.select(*keys, "upper", "signs", "common", F.sort_array(same["i"]).alias("starts"))
    # A start covers three words, or fewer if the next one begins earlier.
    covered = F.aggregate(F.transform("starts", lambda p, k: F.least(F.coalesce(F.get("starts", k + 1) - p, F.lit(3)), F.lit(3))),
                          F.lit(0), lambda a, x: a + x)
    signs = [F.get("signs", F.lit(i)) for i in range(len(KINDS))]
    return starts.select(
        *keys, F.get("signs", F.lit(KINDS.index(SYMBOLS))).cast("long").alias("n_symbols"), covered.cast("long").alias("n_repeat_words"),
        F.array("upper", *signs, F.greatest(F.col("word_chars") - F.col("upper") - sum(signs[1:], signs[0]), F.lit(0)).cast("int")).alias("kinds"),
        F.concat("common", F.array((F.col("n_words") - F.aggregate("common", F.lit(0), lambda a, x: a + x)).cast("int"))).alias("common"))


def language_references(measured: DataFrame, min_words: int = 50) -> dict[str, tuple[list[float], list[float]]]:
    """Average histograms of each language's texts (each text counts once).

    Covers every text of at least ``min_words`` words in the languages of
    COMMON_WORDS; at most one row for each of these reaches the driver.
    """
    n, m = len(KINDS) + 2, len(ALL_WORDS) + 1
    means = [F.avg(F.get("kinds", F.lit(i)) / F.col("word_chars")) for i in range(n)] + [F.avg(F.get("common", F.lit(i)) / F.col("n_words")) for i in range(m)]
    rows = measured.where(F.col("lang").isin(*COMMON_WORDS) & (F.col("n_words") >= min_words)).groupBy("lang").agg(*means).collect()
    return {r[0]: (list(r[1:n + 1]), list(r[n + 1:])) for r in rows}


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  with_row: bool = False, min_words: int = 50, max_repeated_percent: int = 50,
                  max_kinds_distance: float = 0.2, max_words_distance: float = 0.5) -> DataFrame:
    """Word, symbol and repetition counts of every text, and whether to keep it.

    ``base_failed``: fewer than ``min_words`` words (too short for a histogram to
    mean anything), or more than ``max_repeated_percent`` of the words in
    three-word windows that occur twice or more. Other texts are kept if both
    distances from the nearest language are within their limits. Where no text is
    in a known language, only the base rules hold.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kinds_distance``,
    ``words_distance`` and ``kept``, one row for each row of ``docs``;
    ``with_row`` adds all columns of ``docs`` as ``row``. Null and empty texts
    have no words and fail. An empty table gives an empty result.
    """
    measured = written(measure_texts(docs, id_col, text_col, lang_col, with_row), "text_measures")
    references = language_references(measured, min_words)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    rules = [*(["row"] if with_row else []), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    shares = measured.withColumn("base_failed", failed).select(
        *rules, shares_of(F.col("kinds"), F.greatest("word_chars", F.lit(1))).alias("kinds"),
        shares_of(F.col("common"), F.greatest("n_words", F.lit(1))).alias("common"))
    spread = shares.select("*", _entropy(F.col("kinds")).alias("e_kinds"), _entropy(F.col("common")).alias("e_common"))
    distances = spread.select(*rules, F.array(*[
        F.struct(js_distance(F.col("kinds"), F.col("e_kinds"), kinds).alias("kinds"), js_distance(F.col("common"), F.col("e_common"), common).alias("common"))
        for kinds, common in references.values()] or [F.struct(F.lit(0.0).alias("kinds"), F.lit(0.0).alias("common"))]).alias("d"))
    nearest = F.array_min(F.transform("d", lambda d: F.struct(
        F.greatest(d["kinds"] / max_kinds_distance, d["common"] / max_words_distance).alias("worst"), d["kinds"].alias("kinds"), d["common"].alias("common"))))
    return (distances.select(*rules, nearest.alias("near"))
            .select(*rules, F.col("near.kinds").alias("kinds_distance"), F.col("near.common").alias("words_distance"),
                    (~F.col("base_failed") & (F.col("near.worst") <= 1)).alias("kept")))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))
