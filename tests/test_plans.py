"""Physical plans: no Python evaluation, filters reach the scan, the
category dimension is broadcast, and ranks inside days do not use a window
over a whole day."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from conftest import data_dir
from trendline.catalog import QUERIES
from trendline.operators import ranking
from trendline.session import fresh_work_dir

SINKS = {"post_outbox", "validate_stored_snapshots", "merge_channel_current", "clustered_write", "daily_ingest", "refresh_categories",
         "ingest_json_landing", "load_named_tables", "scheduled_run_replay"}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(QUERIES) - SINKS))
def test_no_python_in_plans(spark, name):
    text = plan(QUERIES[name](spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_day_filter_reaches_the_scan(spark):
    df = QUERIES["weekly_top_categories"](spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(video_captured_at), GreaterThanOrEqual(video_captured_at" in text
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_growth_scans_only_needed_columns(spark):
    df = QUERIES["weekly_views_growth"](spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "channel_description" not in text


def test_day_ranks_come_from_a_range_partition(spark, monkeypatch):
    laid = []
    monkeypatch.setattr(ranking, "fresh_work_dir", lambda session, label: laid.append(fresh_work_dir(session, label)) or laid[-1])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small as they are here, they would become one
    try:
        QUERIES["daily_video_metrics"](spark, data_dir("sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # The rows were laid out by ranges of day and views: no two partitions overlap.
    parts = spark.read.parquet(laid[0]).groupBy("_pid").agg(
        F.min("video_captured_at").alias("low"), F.max("video_captured_at").alias("high")).orderBy("_pid").collect()
    assert len(parts) > 1 and all(a.high <= b.low for a, b in zip(parts, parts[1:]))


def test_tracking_keeps_only_the_columns_it_needs(spark, monkeypatch):
    kept = []
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda self, eager=True: kept.append(self.columns) or checkpoint(self, eager))
    QUERIES["tracked_channels"](spark, data_dir("sf0.001"))
    assert kept and all("channel_description" not in columns and len(columns) <= 6 for columns in kept)


def test_step_filters_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        text = plan(QUERIES["filter_language"](spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(video_captured_at,2024-03-31)" in text
    assert "EqualTo(default_audio_language,pl)" in text


@pytest.mark.parametrize("name", ["join_categories", "count_by_category", "category_leader_channels_weekly",
                                  "channel_category_mix"])
def test_category_dimension_is_broadcast(spark, name):
    assert "BroadcastHashJoin" in plan(QUERIES[name](spark, data_dir("sf0.001")))


def test_category_leader_reads_three_columns_and_shuffles_twice(spark):
    text = plan(QUERIES["category_leader_channels_weekly"](spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<channel_id:string,video_category_id:string,video_captured_at:date>" in text
    assert text.count("Exchange hashpartitioning") == 2
