"""Operators against brute-force Python versions on random small inputs,
spread over random numbers of partitions."""

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopflow.operators.aggregates import share_remark
from shopflow.operators.cells import apply_edits
from shopflow.operators.relational import latest_by_key

FAST = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

names = st.sampled_from(["A", "B", "C", "D", "é", "北京"])


def brute_remark(cities):
    counts = Counter(cities)
    total = sum(counts.values())
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
    parts = [f"{c} {n * 100 // total}%" for c, n in top]
    if len(counts) > 2:
        parts.append(f"其他 {100 - sum(n * 100 // total for _, n in top)}%")
    return total, ",".join(parts)


@FAST
@given(rows=st.lists(st.tuples(st.sampled_from(["g1", "g2"]), names), min_size=1, max_size=40),
       parts=st.integers(1, 5))
def test_share_remark_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, city string").repartition(parts)
    got = {r["g"]: (r["total"], r["remark"]) for r in share_remark(df, ["g"], "city").collect()}
    groups = defaultdict(list)
    for g, c in rows:
        groups[g].append(c)
    assert got == {g: brute_remark(cs) for g, cs in groups.items()}


@FAST
@given(rows=st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 5), st.integers(0, 3)),
                     min_size=1, max_size=30),
       parts=st.integers(1, 5))
def test_latest_by_key_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame([(k, s, i, f"{k}/{s}/{i}") for k, s, i in rows],
                               "k string, seq int, idx int, v string").repartition(parts)
    got = {r["k"]: r["v"] for r in latest_by_key(df, ["k"], ["seq", "idx"]).collect()}
    want = {}
    for k, s, i in sorted(rows, key=lambda r: (r[1], r[2])):
        want[k] = f"{k}/{s}/{i}"
    assert got == want


cell = st.tuples(st.sampled_from(["r1", "r2"]), st.sampled_from(["info", "stats"]), st.sampled_from(["a", "b"]))


@FAST
@given(stored=st.lists(st.tuples(cell, st.integers(0, 20)), max_size=12, unique_by=lambda x: x),
       edits=st.lists(st.tuples(st.sampled_from(["put", "delete"]), cell, st.integers(0, 20)), max_size=12),
       parts=st.integers(1, 4))
def test_apply_edits_matches_sequential_replay(spark, stored, edits, parts):
    cells = spark.createDataFrame([(*c, ts, f"s{ts}") for c, ts in stored],
                                  "row_key string, family string, qualifier string, cell_ts long, value string")
    log = spark.createDataFrame(
        [(seq, ts, op, *c, (f"p{seq}" if op == "put" else None)) for seq, (op, c, ts) in enumerate(edits, 1)],
        "edit_seq long, edit_ts long, op string, row_key string, family string, qualifier string, value string")
    got = {(r["row_key"], r["family"], r["qualifier"]): (r["cell_ts"], r["value"])
           for r in apply_edits(cells.repartition(parts), log.repartition(parts)).collect()}
    versions = defaultdict(list)  # cell -> [(ts, order, value)]
    for c, ts in stored:
        versions[c].append((ts, -1, f"s{ts}"))
    for seq, (op, c, ts) in enumerate(edits, 1):
        if op == "put":
            versions[c].append((ts, seq, f"p{seq}"))
        else:
            versions[c] = []
    want = {c: (max(v)[0], max(v)[2]) for c, v in versions.items() if v}
    assert got == want


def brute_alerts(events, window_ms=300_000, slide_ms=5_000, min_accounts=3):
    """Every window enumerated explicitly; events are (mid, uid, itemid, evid, ts, offset)."""
    by_mid = defaultdict(list)
    for e in events:
        by_mid[e[0]].append(e)
    kept = {}
    for mid, evs in by_mid.items():
        lo = (min(e[4] for e in evs) // slide_ms) * slide_ms - window_ms
        hi = max(e[4] for e in evs)
        for start in range(lo, hi + slide_ms, slide_ms):
            inside = [e for e in evs if start <= e[4] < start + window_ms]
            if not inside or any(e[3] == "clickItem" for e in inside):
                continue
            uids = sorted({e[1] for e in inside if e[3] == "coupon" and e[1] is not None})
            if len(uids) < min_accounts:
                continue
            items = sorted({e[2] for e in inside if e[3] == "coupon" and e[2] is not None})
            kinds = [e[3] for e in sorted(inside, key=lambda e: (e[4], e[5])) if e[3] is not None]
            end = start + window_ms
            minute = end // 60_000
            if (mid, minute) not in kept or kept[(mid, minute)][0] < end:
                kept[(mid, minute)] = (end, uids, items, kinds)
    return {f"{m}-{minute}": v for (m, minute), v in kept.items()}


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(events=st.lists(st.tuples(st.sampled_from(["m1", "m2"]), st.sampled_from(["a", "b", "c", "d", None]),
                                 st.sampled_from(["i1", "i2", None]),
                                 st.sampled_from(["coupon", "coupon", "coupon", "clickItem", "addCart"]),
                                 st.integers(0, 900)),
                       min_size=1, max_size=25))
def test_coupon_alerts_match_every_window_enumerated(spark, events):
    from shopflow.plans.logs import coupon_alerts
    base = 3_600_000 * 1000 - 120_000  # close before a bucket boundary
    rows = [(mid, uid, item, evid, base + s * 1000, i) for i, (mid, uid, item, evid, s) in enumerate(events)]
    df = spark.createDataFrame(rows, "mid string, uid string, itemid string, evid string, ts long, msg_offset long")
    got = {r["doc_id"]: (r["ts"], r["uids"], r["item_ids"], r["events"])
           for r in coupon_alerts(df, bucket_ms=600_000).collect()}
    assert got == brute_alerts(rows)
