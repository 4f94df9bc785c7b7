"""Text operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopflow.llm import bpe, chat_format, decontamination, language_id, line_dedup, overlap_join, quality_model, quality_rules, samples, secrets, toxicity, words

BASE = " ".join(f"word{i}" for i in range(60))
# Null and empty texts, repeated rows, ties, a missing id, and columns named like those of results.
ODD = [(1, BASE, "x"), (2, BASE + " more", "x"), (2, BASE + " more", "x"), (3, None, None), (4, "", "y"), (None, BASE, "z"),
       (5, "One\tWORD\n\none word \n", "y"), (6, " ".join(reversed(BASE.split())), "x"), (7, "é́ ſ 日本語 " * 4000, None)]
SCHEMA = "doc_id long, text string, n_lines string"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tokens(text):
    return (text or "").encode().lower().split()


def test_word_hashes_tell_words_apart():
    texts = ["The cat  sat", None, "", " the CAT\tsat", "a" * 3, BASE, "ends", "begins"]
    hashes, rows = words.word_hashes(pa.array(texts))
    flat = [w for t in texts for w in tokens(t)]
    assert list(np.diff(rows)) == [len(tokens(t)) for t in texts]
    assert len(set(zip(flat, hashes.tolist(), strict=True))) == len(set(flat)) == len(set(hashes.tolist()))


def brute_groups(rows, size, percent):
    sets, ids = {}, sorted({i for i, _ in rows if i is not None})
    for i, text in rows:
        w = tokens(text)
        sets.setdefault(i, {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return Counter((i, len(sets[i]), root.get(i)) for i, _ in rows)


@pytest.mark.parametrize("limit", [4_000_000, 60])
def test_similar_groups(spark, odd, limit):
    # A chain of edits links texts that are not similar themselves; a small limit deals it over several tasks.
    chain = [(10 + k, " ".join(f"w{i}" for i in range(3 * k, 3 * k + 50))) for k in range(8)]
    rows = [r[:2] for r in ODD] + chain
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(chain, "doc_id long, text string"))
    got = overlap_join.similar_groups(docs, size=3, percent=80, shingles_per_task=limit)
    assert Counter(map(tuple, got.collect())) == brute_groups(rows, 3, 80)


@pytest.mark.parametrize("percent", [32, 80, 90, 99])
def test_similar_sets_share_a_key(percent):
    # The product is the chance of sharing no key only if no minimum is used twice.
    _, _, chosen = overlap_join._bands(percent)
    assert len(np.unique(chosen)) == chosen.size
    assert (1 - (percent / 100) ** chosen.shape[1]) ** len(chosen) < 1e-6


def test_every_query_is_searched():
    # The last two are linked queries; only the last is similar to the first, which isn't searched.
    sets = [np.arange(k, k + 100, dtype=np.uint64) for k in (16, 0, 8)]
    assert overlap_join.group_sets(sets, 80, np.array([False, True, True])).tolist() == [0, 0, 0]


def test_split_cluster_keeps_links_between_parts(spark):
    # Two families of versions, joined only by documents 8 and 15, which are dealt to different tasks.
    begins = [0] * 8 + [8] + [24] * 6 + [16]
    rows = [(i, " ".join(f"w{k}" for k in range(begin, begin + 100)) + f" v{i}") for i, begin in enumerate(begins)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = overlap_join.similar_groups(docs, size=3, percent=80, shingles_per_task=800)
    assert Counter(map(tuple, got.collect())) == brute_groups(rows, 3, 80)


def test_search_equals_counting():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.choice(60, rng.integers(1, 50))).astype(np.uint64) for _ in range(80)]
    sizes = np.array([len(s) for s in sets])
    for i, s in enumerate(sets):
        lists = [np.array([j for j, other in enumerate(sets) if x in other]) for x in s]
        want = {j for j, o in enumerate(sets) if j != i and 10 * len(np.intersect1d(s, o)) >= 5 * len(np.union1d(s, o))}
        assert set(overlap_join.search(i, lists, sizes, 50).tolist()) == want


def test_common_lines(spark, odd):
    # Invented banner lines: the first is in three documents, in other case and spacing.
    docs = spark.createDataFrame([(1, "Top\nkept\nTOP ", "a"), (2, " top\n\nonly", None), (None, "tOP", "c"), (4, "É\né", "d"), (5, None, "e")], SCHEMA)
    got = {r.doc_id: r for r in line_dedup.drop_common_lines(docs, min_docs=3).collect()}
    assert [(got[i].text, got[i].n_lines, got[i].n_dropped) for i in (1, 2, None, 4, 5)] == [
        ("kept", 3, 2), ("\nonly", 3, 1), ("", 1, 1), ("É\né", 2, 0), ("", 1, 0)]
    assert line_dedup.drop_common_lines(odd).count() == len(ODD)


def test_chats_come_back_unchanged(spark):
    # Invented turns that hold the format's own markers and escapes.
    texts = ["</s>[INST] ok [/INST]", "plain", "a\\-b\\+c", "<s>user\n<", None, "", "\\", "x</s"]
    rows = [(c, t, role, text) for c in (1, None) for t, (role, text) in enumerate(zip(["user", "assistant", None, "a\nb"] * 2, texts, strict=True))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_chats(turns)
    back = formatted.select("conv_id", "exact", chat_format.parse(F.col("formatted")).alias("t"),
                            chat_format.scored_text(F.col("formatted"), F.col("loss_mask")).alias("scored")).collect()
    assert len(back) == 2
    for row in back:
        assert row.exact and [(t.role, t.text) for t in row.t] == [(r or "", x or "") for c, _, r, x in rows if c == row.conv_id]
        assert "".join(row.scored) == "".join(x or "" for c, _, r, x in rows if c == row.conv_id and r == "assistant")


def test_quality_counts(odd, spark):
    docs = odd.withColumn("lang", F.lit("en"))
    for row in quality_rules.judge_quality(docs, with_row=True).collect():
        text = row.row.text or ""
        w = [x.decode() for x in text.encode().split()]
        windows = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        covered = {p for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for p in (k, k + 1, k + 2)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
        assert row.base_failed == (len(w) < 50 or 2 * len(covered) > len(w)) and not (row.kept and row.base_failed)


def test_secret_spans(spark):
    # Invented credentials; the long mixed string is reported while few owners have it.
    token = "Zk3" + "q8Rt5Vw2Xy7Ab1Cd4Ef6"
    docs = spark.createDataFrame([(1, f'é password = "abcdefghijkl" {token}', "a"), (2, "deadbeefdeadbeef AKIA" + "Z" * 14, "b"), (3, None, None),
                                  *[(10 + k, "see " + token[::-1], f"o{k}") for k in range(5)]], "doc_id long, text string, source string")
    got = {r.doc_id: r for r in secrets.scan_secrets(docs).collect()}
    assert [tuple(s) for s in got[1].spans] == [(2, 0, 26)] and [tuple(s) for s in got[2].spans] == [(0, 2, 16), (17, 1, 35)]
    assert [f.live for f in got[1].findings if f["rank"] == 3] == [True] and [f.live for f in got[12].findings] == [False]
    assert got[3].spans == got[3].findings == []


def test_copies_of_one_owner_stay_live(spark):
    # An invented credential in many copies of one owner's document.
    rows = [(i, "see Zk3q8Rt5Vw2Xy7Ab1Cd4Ef6", "a") for i in range(25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert [f.live for r in secrets.scan_secrets(docs).collect() for f in r.findings] == [True] * 25
    named = secrets.scan_secrets(docs, repository_col="doc_id").collect()
    assert [f.live for r in named for f in r.findings] == [False] * 25


def test_benchmark_items_are_found(spark):
    items = spark.createDataFrame([(1, " ".join(BASE.split()[10:40])), (2, "tiny item"), (3, None), (4, "")], "item_id long, text string")
    edited = BASE.replace("word39", "other")
    docs = spark.createDataFrame([(1, BASE), (2, edited.upper()), (3, "a TINY\nitem here"), (4, None), (5, "word10 word11 word12 word13 word14"), (None, BASE)], "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_items(docs, items).collect()}
    assert set(got) == {(1, 1), (2, 1), (3, 2), (None, 1)}
    assert (got[1, 1].similarity, got[1, 1].first_word, got[1, 1].n_words) == (1.0, 10, 30)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, items, items_bytes=50).collect()} == set(got)


def test_fingerprint_lookup_finds_all_within_radius():
    rng = np.random.default_rng(5)
    index = decontamination.ItemIndex(list(range(200)), [rng.integers(0, 1 << 63, 20, np.uint64) for _ in range(200)], 5, 0.8, 20)
    for _ in range(50):
        value = index.prints[rng.integers(200)] ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 24), replace=False))
        assert index.within_radius(value) == [i for i, p in enumerate(index.prints) if (p ^ value).bit_count() <= 20]


def test_token_ids_equal_the_library(odd, spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(path)
    rows = [r[:2] for r in ODD] + [(20, "don't I'LL 123abc \r\n  <|endoftext|> x<|endoftext|>"), (21, "\x00 🙂!!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = Counter()
    for i, text in rows:
        ids = model.encode(text or "", add_special_tokens=False).ids
        want[i, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), sha(model.decode(ids, skip_special_tokens=False))] += 1
    assert Counter(map(tuple, bpe.token_digests(docs, path).collect())) == want


def test_models_on_held_out_rows(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang", F.length("text").alias("n"))
    quality = quality_model.quality_scores_job(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in quality]) > 0.95
    toxic = toxicity.toxicity_job(spark, sf001).join(labels, "doc_id").join(docs, "doc_id").where("held_out and lang = 'en'").collect()
    assert np.mean([r.predicted == r.toxic for r in toxic]) > 0.95
    langs = language_id.language_job(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in langs]) > 0.97


def test_rare_language_is_learnt(spark):
    rows = [(i, f"common words {i}", "en") for i in range(400)] + [(1000, "seltene Sprache", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.train_languages(docs, max_docs=20).languages == ["de", "en"]
    assert 5 < samples.sample_each(docs, "lang", ["doc_id"], 20).where("lang = 'en'").count() < 40


def test_models_take_odd_texts():
    texts = pa.array([r[1] for r in ODD] + ["!!! 123", "a"])
    model = language_id.LanguageModel.build({"en": np.unique(language_id.grams(pa.array([BASE]))[0][:-3])})
    names, scores = model.predict(texts)
    assert names[3] == names[4] == names[-2] == "und" and names[0] == "en" and ((scores >= 0) & (scores <= 1)).all()
    for fitted in (toxicity.fit_positive_unlabelled([], [], 0.1), quality_model.fit_attention(np.zeros((0, 11)), np.zeros(1, int), np.zeros(0))):
        assert ((s := fitted.score(texts)) >= 0).all() and (s <= 1).all() and len(s) == len(texts)


def test_empty_tables(spark, empty):
    docs = empty.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("s").alias("source"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (overlap_join.similar_groups(docs), line_dedup.drop_common_lines(docs), quality_rules.judge_quality(docs), secrets.scan_secrets(docs),
                   decontamination.find_items(docs, items), bpe.token_digests(docs, path)):
        assert result.count() == 0


def test_one_row_of_each_group_stays(spark):
    # Copies that share an id, copies without one, and rows that have no copy.
    import corpus_pipeline
    other, third = (" ".join(f"{w}{i}" for i in range(60)) for w in ("other", "third"))
    rows = [(2, BASE, "x"), (1, BASE, "x"), (1, BASE, "x"), (None, BASE, "x"), (None, other, "y"), (None, other, "y"), (1, third, "z"), (None, None, "n")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter(map(tuple, got.collect())) == Counter([(1, BASE, "x"), (None, other, "y"), (1, third, "z"), (None, None, "n")])


def test_pipeline_keeps_clean_documents(spark, sf0001):
    import corpus_pipeline
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    columns, ids = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, sf0001), name)
        kept = {r[0] for r in docs.select("doc_id").collect()}
        assert kept <= ids and len(kept) > 0.6 * len(ids) and (name == "bpe" or docs.columns == columns)
        ids = kept


def test_common_lines_equal_counting(spark):
    # Random documents of few different lines, in other case and spacing, with repeated ids.
    rng = np.random.default_rng(7)
    lines = ["Menu", " menu\t", "MENU", "", "  ", "É", "é", "next page", "Next page ", *(f"line {i}" for i in range(12))]
    rows = [(int(i % 35), "\n".join(rng.choice(lines, rng.integers(0, 9)))) for i in range(40)]
    holders = {}
    for i, text in rows:
        for line in text.split("\n"):
            holders.setdefault(line.strip(" \t\n\v\f\r").encode().lower(), set()).add(i)
    want = Counter()
    for i, text in rows:
        kept = [x for x in text.split("\n") if not (key := x.strip(" \t\n\v\f\r").encode().lower()) or len(holders[key]) < 6]
        want[i, "\n".join(kept), text.count("\n") + 1, text.count("\n") + 1 - len(kept)] += 1
    got = line_dedup.drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_docs=6)
    assert Counter(map(tuple, got.select("doc_id", "text", "n_lines", "n_dropped").collect())) == want
