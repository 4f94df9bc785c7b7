"""Physical plans of the main pipelines: native operators only, no
Cartesian products, and filters and column pruning at the scan."""

import contextlib
import io
import os

import pytest

from shopflow.plans import changes, logs, users, visits

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    logs.daily_active_devices_job, changes.order_facts_job, logs.coupon_alerts_job,
    users.sale_details_job, users.user_dimension_job, visits.area_top_products_job,
])
def test_pipeline_plans_stay_native(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, node


def test_report_pushes_click_filter_and_prunes_dimensions(spark, data_root):
    text = plan_text(visits.area_top_products_job(spark, os.path.join(data_root, "sf0.001")))
    assert "Not(EqualTo(click_product_id,-1))" in text
    assert "ReadSchema: struct<city_id:bigint,city_name:string,area:string>" in text
    assert "ReadSchema: struct<product_id:bigint,product_name:string>" in text
    assert "WindowGroupLimit" in text


def test_log_parsing_reads_two_columns(spark, data_root):
    text = plan_text(logs.daily_active_devices_job(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<msg_offset:bigint,value:string>" in text


def test_change_entries_filtered_at_scan(spark, data_root):
    text = plan_text(changes.order_facts_job(spark, os.path.join(data_root, "sf0.001")))
    assert "EqualTo(table_name,order_info)" in text and "EqualTo(entry_type,ROWDATA)" in text
