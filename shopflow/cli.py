"""Command line: list the jobs, or run one over a data folder.

    python -m shopflow list
    python -m shopflow run area_top_products /data/shop --output /out/top_products
    spark-submit --py-files shopflow.zip shopflow/__main__.py run coupon_alerts /data/shop --output /out/alerts

    python -m shopflow run order_facts /data/shop --state /state --output /out/orders

A run writes the job's result as Parquet to ``--output`` (overwriting it) or,
without ``--output``, prints the first rows. With ``--state`` a streaming job keeps its
tables and checkpoints in that folder, and the next run takes only what is new.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans import changes, customers, discovery, journeys, logs, privacy, products, profiles, rings, sales, searchbox, users, visits
from shopflow.session import build_session
from shopflow.streaming import changes as change_streams
from shopflow.streaming import logs as log_streams
from shopflow.streaming import visits as visit_streams
from shopflow.streaming import replica, sessions, words

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "area_top_products": visits.area_top_products_job,
    "explode_order_products": visits.explode_order_products_job,
    "visit_archive": visits.visit_archive_write_job,
    "parse_event_logs": logs.parse_event_logs_job,
    "log_rejects": logs.log_rejects_job,
    "raw_log_ingest": log_streams.raw_log_ingest_job,
    "daily_active_devices": log_streams.daily_active_devices_stream_job,
    "daily_active_counts": logs.daily_active_counts_job,
    "daily_new_devices": logs.daily_new_devices_job,
    "approx_daily_active_devices": logs.approx_daily_active_devices_job,
    "startup_stage_counts": logs.startup_stage_counts_job,
    "device_day_activity": logs.device_day_activity_job,
    "explode_event_fields": logs.explode_event_fields_job,
    "coupon_alerts": log_streams.coupon_alerts_stream_job,
    "change_router": changes.change_router_job,
    "order_facts": change_streams.order_facts_stream_job,
    "order_status_current": changes.order_status_current_job,
    "gmv_totals": changes.gmv_totals_job,
    "province_gmv_daily": changes.province_gmv_daily_job,
    "user_dimension": change_streams.user_dimension_stream_job,
    "mean_order_amount": users.mean_order_amount_job,
    "sorted_orders": users.sorted_orders_job,
    "orders_with_known_user": users.orders_with_known_user_job,
    "user_lookup_with_fallback": users.user_lookup_with_fallback_job,
    "order_line_outer_match": users.order_line_outer_match_job,
    "order_line_interval_join": change_streams.order_line_interval_join_stream_job,
    "sale_details": change_streams.sale_details_stream_job,
    "prefixed_user_names": users.prefixed_user_names_job,
    "user_profile_to_cells": users.user_profile_to_cells_job,
    "cells_apply_edits": profiles.cells_apply_edits_job,
    "cells_point_reads": profiles.cells_point_reads_job,
    "cells_range_scan": profiles.cells_range_scan_job,
    "cells_filtered_scan": profiles.cells_filtered_scan_job,
    "cell_table_admin": profiles.cell_table_admin_job,
    "product_search": products.product_search_job,
    "product_search_page": products.product_search_page_job,
    "product_search_stats": products.product_search_stats_job,
    "product_search_facets": products.product_search_facets_job,
    "search_word_count": searchbox.search_word_count_job,
    "text_length": searchbox.text_length_job,
    "word_counts_tumbling": words.word_counts_tumbling_job,
    "word_counts_sliding": words.word_counts_sliding_job,
    "word_counts_sliding_incremental": words.word_counts_sliding_incremental_job,
    "sliding_window_rows": words.sliding_window_rows_job,
    "running_word_totals": words.running_word_totals_job,
    "stream_batch_transform": words.stream_batch_transform_job,
    "order_status_funnel": sales.order_status_funnel_job,
    "order_reconciliation": sales.order_reconciliation_job,
    "bought_together": sales.bought_together_job,
    "user_history": sales.user_history_job,
    "sku_sales_totals": change_streams.sku_sales_totals_job,
    "page_flow": journeys.page_flow_job,
    "category_funnel": journeys.category_funnel_job,
    "device_retention": journeys.device_retention_job,
    "alert_rate_by_area": journeys.alert_rate_by_area_job,
    "hot_products_by_session": visit_streams.hot_products_by_session_job,
    "buyer_profile": customers.buyer_profile_job,
    "customer_value": customers.customer_value_job,
    "coupon_abuse_rings": rings.coupon_abuse_rings_job,
    "search_conversion": discovery.search_conversion_job,
    "product_recommendations": discovery.product_recommendations_job,
    "app_sessions": sessions.app_sessions_job,
    "shop_replica": replica.shop_replica_job,
    "erase_deleted_users": privacy.erase_deleted_users_job,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding the <table>.parquet inputs")
    run.add_argument("--output", help="write the result here as Parquet (overwritten)")
    run.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    run.add_argument("--state", help="lasting folder in which streaming jobs go on where their last run ended")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    session = spark or build_session(app_name=f"shopflow-{args.job}")
    if args.state:
        session.conf.set("spark.shopflow.state", args.state)
    try:
        result = JOBS[args.job](session, args.data_dir)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    finally:
        if args.state:
            session.conf.unset("spark.shopflow.state")
    return 0
