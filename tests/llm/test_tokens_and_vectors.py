"""Packing, token alignment and whitening against plain versions, on rows made up for the tests."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopflow.llm import alignment, bpe, packing, whitening

TEXTS = ["The cat sat on  the mat.\n\n  It's 12:30 ", "é 日本語 🙂 ſ ﬁ", None, "", " ", "a", "The cat sat", "The cat sat", "x <|endoftext|> <s>", "▁ odd", "word " * 3000]
DOCS = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(1, TEXTS[1], "y"), (None, "no id", None)]


@pytest.fixture(scope="module")
def byte_level():
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string, length string").repartition(3)


# -- packing ------------------------------------------------------------------------

@settings(max_examples=80, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 40), max_size=20))
def test_packs_hold_every_piece_once_with_few_free_tokens(histogram):
    cells, ranks = [], defaultdict(list)
    for length, first, end, copies, begin, step in packing.shortest_pack_first(histogram, 64, 4):
        for turn in range(end - first):
            at = begin + turn // copies * step + turn % copies * length
            cells.append((at, at + length))
            ranks[length].append(first + turn)
    assert {length: sorted(x) for length, x in ranks.items()} == {length: list(range(n)) for length, n in histogram.items()}
    last = 0
    for at, end in sorted(cells):
        assert at == last or at - last <= 4 and at % 64 == 0
        last = end
    assert len(cells) == sum(histogram.values())


def test_packed_documents_come_back(docs, byte_level):
    from tokenizers import Tokenizer
    model = Tokenizer.from_str(byte_level)
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, byte_level, size=64).collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        parts[r.doc_id, r.doc_tokens].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 64
    for i, text, _ in DOCS:
        want = [*model.encode(text or "", add_special_tokens=False).ids, 0]
        copies = sum(d[:2] == (i, text) for d in DOCS)
        assert sorted(parts[i, len(want)]) == sorted((at, ids) for at, ids in _joined(parts[i, len(want)], want, copies))


def _joined(parts, want, copies):
    """The pieces themselves, if they cover the wanted ids ``copies`` times."""
    covered = Counter(place for at, ids in parts for place in range(at, at + len(ids)))
    assert covered == Counter(dict.fromkeys(range(len(want)), copies))
    return [(at, want[at:at + len(ids)]) for at, ids in parts]


# -- alignment ------------------------------------------------------------------------

def plain_alignment(texts, byte_level, pieces):
    """Groups and links of whole texts, by walking both token lists."""
    import sentencepiece
    from tokenizers import Tokenizer
    first, second = Tokenizer.from_str(byte_level), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    first.encode_special_tokens = True
    table, out = bpe.piece_table(byte_level), []
    for text in texts:
        out.append(("", []))
        if not text:
            continue
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        parts = [table[i] for i in a], [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b), strict=True)]
        if not b"".join(parts[0]) == b"".join(parts[1]) == (" " + text).encode():
            continue
        owners = [[i for i, part in zip(ids, side, strict=True) for _ in part] for ids, side in zip((range(len(a)), range(len(b))), parts, strict=True)]
        links = list(dict.fromkeys(zip(*owners, strict=True)))
        groups, ends = [([], [])], [np.cumsum([len(x) for x in side]).tolist() for side in parts]
        shared = set(ends[0]) & set(ends[1])
        for side, ids in enumerate((a, b)):
            at = 0
            for i, end in zip(ids, ends[side], strict=True):
                groups[at][side].append(str(i))
                if end in shared:
                    at += 1
                    if at == len(groups):
                        groups.append(([], []))
        out[-1] = ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups[:-1]), [(a[i], b[j]) for i, j in links]
    return out


def test_aligned_tokens_equal_a_walk_over_both(docs, byte_level, pieces):
    want = plain_alignment([text for _, text, _ in DOCS], byte_level, pieces)
    count = Counter(pair for _, links in want for pair in set(links))
    best = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    rows = Counter((i, groups, len(links), sum(count[x] == best[x[0]] for x in links), sum(count[x] for x in links))
                   for (i, _, _), (groups, links) in zip(DOCS, want, strict=True))
    got = alignment.rate_links(alignment.align_tokens(docs, byte_level, pieces)).collect()
    assert Counter((r.doc_id, r.groups, r.n_links, r.n_best, r.count_sum) for r in got) == rows
    assert all(r.n_groups == (r.groups.count(";") + 1 if r.groups else 0) for r in got)


def test_words_that_were_forgotten_are_aligned_again(byte_level, pieces):
    texts = pa.array([text or "" for text in TEXTS])
    aligner = alignment.Aligner(byte_level, pieces, most_words=3)
    assert aligner.align(texts) == aligner.align(texts) == alignment.Aligner(byte_level, pieces).align(texts)


def test_bytes_place_tokens_inside_characters():
    # A three-byte character cut in two tokens, both of which report its end.
    assert alignment.token_ends(np.array([2, 5, 5, 6]), np.array([2, 2, 1, 1])).tolist() == [2, 4, 5, 6]


# -- whitening ------------------------------------------------------------------------

@pytest.mark.parametrize("matrix", [np.diag([0.0, 1, 2]), np.eye(4), np.zeros((2, 2)), np.ones((5, 5)), np.diag([1e-9, 1, 1, 5]),
                                    np.cov(np.random.default_rng(0).standard_normal((40, 90)))])
def test_principal_axes(matrix):
    values, axes = whitening.principal_axes(matrix, len(matrix))
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1], atol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(len(matrix)), atol=1e-12) and np.allclose(axes * values @ axes.T, matrix, atol=1e-12)
    assert np.allclose(whitening.principal_axes(matrix, 2)[0], values[:2], atol=1e-12)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist()), (None, vectors[1].tolist())]
    bad = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] + [0.0] * 5), (903, [float("inf")] * 6), (904, [1.0]), (905, [])]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").repartition(5)
    got = whitening.whitened_components(table, 4).collect()
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = np.abs((x - x.mean(axis=0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1]))
    n, sums = len(x), x.sum(axis=0)
    expected = Counter((i, k + 1, int(((n * row - sums) ** 2).sum()), round(want[j, k], 6)) for j, ((i, _), row) in enumerate(zip(rows, x, strict=True)) for k in range(4))
    assert Counter((r.vec_id, r.component, r.deviation, round(abs(r.whitened), 6)) for r in got) == expected
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    assert np.allclose(sorted({r.explained for r in got}), (values / values.sum())[2:])


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whitened_components(table).count() == 0
    assert [r.deviation for r in whitening.whiten(table, whitening.fit_whitening(table)).collect()] == [0, 0]


def test_empty_tables(spark, byte_level, pieces):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, byte_level).count() == 0
    assert alignment.rate_links(alignment.align_tokens(docs, byte_level, pieces)).count() == 0
    assert whitening.whitened_components(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
