"""App-log parsing, daily actives and coupon alerts on records built here.

All device ids, accounts and messages below are made up for the test.
"""

import datetime as dt
import json

from shopflow.plans.logs import (
    coupon_alerts,
    daily_active_counts,
    daily_active_devices,
    log_rejects,
    parse_events,
)

RAW_SCHEMA = "msg_offset long, kafka_partition int, recv_ts timestamp, value string"
RECV = dt.datetime(2026, 3, 2)


def raw(spark, values):
    return spark.createDataFrame([(i, 0, RECV, v) for i, v in enumerate(values)], RAW_SCHEMA)


def test_validity_rules(spark):
    values = [
        '{"mid":"m1","ts":1000,"uid":"u"}',      # valid, numeric ts
        '{"mid":"m1","ts":"2000"}',              # valid, digit-string ts
        '{"mid":"","ts":1}',                     # empty mid
        '{"mid":5,"ts":1}',                      # numeric mid
        '{"mid":"m","ts":1.5}',                  # fractional ts
        '{"mid":"m","ts":"12a"}',                # not digits
        '{"mid":"m"',                            # truncated
        "", "null", "[1]", None,
        '{"ts":5}',                              # no mid
    ]
    events = parse_events(raw(spark, values))
    assert sorted(r["msg_offset"] for r in events.collect()) == [0, 1]
    rejects = log_rejects(raw(spark, []), raw(spark, values))
    assert sorted(r["msg_offset"] for r in rejects.collect()) == list(range(2, 12))


def test_daily_active_keeps_earliest_per_day(spark):
    day = 86_400_000
    values = [json.dumps({"mid": "d", "uid": "1", "ts": t}) for t in (50_000, 10_000, day, 10_000)]
    values.append(json.dumps({"mid": "D ", "ts": 5}))
    out = daily_active_devices(raw(spark, values)).orderBy("log_date", "mid").collect()
    assert [(r["log_date"], r["mid"], r["ts"], r["msg_offset"]) for r in out] == [
        ("1970-01-01", "D ", 5, 4), ("1970-01-01", "d", 10_000, 1), ("1970-01-02", "d", day, 2)]
    counts = {(r["log_date"], r["log_hour"]): r["devices"] for r in daily_active_counts(daily_active_devices(raw(spark, values))).collect()}
    assert counts == {("1970-01-01", None): 2, ("1970-01-01", "00"): 2, ("1970-01-02", None): 1, ("1970-01-02", "00"): 1}


def events_at(spark, items):
    """items: (seconds, uid, evid)"""
    base = 1_000_000 * 300_000  # a multiple of the window length
    values = [json.dumps({"mid": "m", "uid": u, "itemid": "i" + str(k), "evid": e, "ts": base + s * 1000})
              for k, (s, u, e) in enumerate(items)]
    return parse_events(raw(spark, values)), base


def test_alert_fires_and_is_throttled(spark):
    events, base = events_at(spark, [(0, "a", "coupon"), (10, "b", "coupon"), (20, "c", "coupon")])
    out = coupon_alerts(events).collect()
    # windows ending at t=25..300 s alert; one alert per minute survives
    assert len(out) == 6
    assert sorted(r["ts"] - base for r in out) == [55_000, 115_000, 175_000, 235_000, 295_000, 300_000]
    assert all(r["uids"] == ["a", "b", "c"] and r["events"] == ["coupon"] * 3 for r in out)


def test_alert_vetoed_by_click_and_needs_three_accounts(spark):
    clicked, _ = events_at(spark, [(0, "a", "coupon"), (10, "b", "coupon"), (15, "x", "clickItem"), (20, "c", "coupon")])
    assert coupon_alerts(clicked).count() == 0
    two, _ = events_at(spark, [(0, "a", "coupon"), (10, "b", "coupon"), (20, "a", "coupon")])
    assert coupon_alerts(two).count() == 0
    spread, _ = events_at(spark, [(0, "a", "coupon"), (150, "b", "coupon"), (300, "c", "coupon")])
    assert coupon_alerts(spread).count() == 0


def test_alert_after_click_leaves_window(spark):
    events, base = events_at(spark, [(0, "x", "clickItem"), (100, "a", "coupon"), (110, "b", "coupon"), (120, "c", "coupon")])
    out = coupon_alerts(events).collect()
    assert sorted(r["ts"] - base for r in out) == [355_000, 400_000]
    assert {tuple(r["events"]) for r in out} == {("coupon", "coupon", "coupon")}


def test_alerts_are_found_once_and_then_read(spark, sf0001):
    from shopflow.plans.logs import coupon_alerts_job
    files = coupon_alerts_job(spark, sf0001).inputFiles()
    assert files and not any("event_msgs" in f for f in files)
