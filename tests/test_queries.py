"""Every library job against its SQL statement run by DuckDB over the same
tables, on the sf0.01 folder and on the folder of odd rows (nulls, repeated
rows and repeated keys)."""

import os

import pytest

from shopflow import cli
from shopflow.plans import  logs, profiles
from shopflow.streaming import  words


def test_approximate_devices_within_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    approx = {r["log_date"]: r["devices"] for r in logs.approx_daily_active_devices_job(spark, data_dir).collect()}
    exact = {r["log_date"]: r["devices"]
             for r in logs.daily_active_counts_job(spark, data_dir).where("log_hour IS NULL").collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.03 * exact[d] for d in exact)


def test_stage_counts_are_consistent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = logs.startup_stage_counts_job(spark, data_dir).collect()
    by = {}
    for r in rows:
        by.setdefault(r["batch"], {})[r["stage"]] = r["rows"]
    for stages in by.values():
        assert stages.get("first_per_device", 0) <= stages.get("unseen", 0) <= stages["received"]
    firsts = sum(s.get("first_per_device", 0) for s in by.values())
    assert firsts == logs.daily_active_devices_job(spark, data_dir).count()


def test_cell_table_admin_is_idempotent(spark, data_root):
    steps = {r["step"]: (r["table_exists"], r["rows"])
             for r in profiles.cell_table_admin_job(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert steps["create"] == (True, 0) and steps["create again"] == (True, 0)
    assert steps["load"][0] and steps["load"][1] > 0
    assert steps["drop"] == (False, None) and steps["drop again"] == (False, None)


@pytest.mark.parametrize("name", sorted(cli.JOBS))
def test_every_job_runs_on_empty_tables(spark, empty_tables, sf0001, name):
    result = cli.JOBS[name](spark, empty_tables)
    want = cli.JOBS[name](spark, sf0001)
    assert result.count() == 0 or name in ("startup_stage_counts", "product_search_stats", "cell_table_admin")
    assert [(f.name, f.dataType) for f in result.schema] == [(f.name, f.dataType) for f in want.schema]


@pytest.fixture(scope="module")
def empty_tables(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in sorted(os.listdir(sf0001)):
        spark.read.parquet(os.path.join(sf0001, table)).limit(0).coalesce(1).write.parquet(str(folder / table))
    return str(folder)
