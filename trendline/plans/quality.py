"""Data-quality checks over the stored snapshots and landed responses:
required-column violations, repeated loads, orphan channels and late
landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.functions.dates import utc_day
from trendline.operators.validation import any_null, null_columns
from trendline.sources import tables


def snapshot_violations(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Every stored row with a NULL in a required column, naming those columns.

    Sentinels such as '' or 0 are values. Repeated violating rows each give a
    row.
    """
    parts = []
    for name, df, key, day in (("videos", videos, "video_id", "video_captured_at"),
                               ("channels", channels, "channel_id", "updated_at")):
        cols = df.columns
        bad = df.where(any_null(cols))
        parts.append(bad.select(F.lit(name).alias("table_name"), F.col(key).alias("id"),
                                F.col(day).alias("day"), null_columns(cols).alias("null_columns")))
    return parts[0].unionByName(parts[1])


def duplicate_snapshot_report(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Per table and day: rows, distinct ids, exact duplicate rows and ids with
    more than one row.

    Rows are compared by two hashes of all their columns, so that long texts don't
    have to be shuffled.
    """
    parts = []
    for name, df, key, day in (("videos", videos, "video_id", "video_captured_at"),
                               ("channels", channels, "channel_id", "updated_at")):
        content = [*df.columns, *[F.col(c).isNull() for c in df.columns]]  # hashes pass over NULLs
        full = (df.select(day, key, F.xxhash64(*content).alias("_one"), F.xxhash64(F.lit(1), *content).alias("_two"))
                .groupBy(day, key, "_one", "_two").agg(F.count(F.lit(1)).alias("_n")))
        per_key = full.groupBy(day, key).agg(F.sum("_n").alias("_rows"),
                                             F.count(F.lit(1)).alias("_distinct_rows"))
        per_day = per_key.groupBy(day).agg(
            F.sum("_rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
            (F.sum("_rows") - F.sum("_distinct_rows")).cast("long").alias("exact_duplicates"),
            F.count(F.when(F.col("_rows") > 1, 1)).alias("repeated_keys"))
        parts.append(per_day.select(F.lit(name).alias("table_name"), F.col(day).alias("day"),
                                    "rows", "distinct_keys", "exact_duplicates", "repeated_keys"))
    return parts[0].unionByName(parts[1])


def orphan_chart_channels(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """(day, channel) pairs on the chart with no channel snapshot that day."""
    pairs = videos.groupBy("video_captured_at", "channel_id").agg(
        F.countDistinct("video_id").alias("videos"))
    snapped = channels.select("channel_id", F.col("updated_at").alias("video_captured_at")).distinct()
    orphans = pairs.join(snapped, ["video_captured_at", "channel_id"], "left_anti")
    known = channels.select("channel_id").distinct().withColumn("ever_snapshotted", F.lit(True))
    out = orphans.join(known, "channel_id", "left")
    return out.select("video_captured_at", "channel_id", "videos",
                      F.coalesce("ever_snapshotted", F.lit(False)).alias("ever_snapshotted"))


def late_landing_report(chart: DataFrame, channel: DataFrame) -> DataFrame:
    """Per source and capture day: responses, those fetched on a later UTC
    day, the largest delay in days, and empty responses."""
    def rows(df: DataFrame, source: str) -> DataFrame:
        delay = F.datediff(utc_day(F.col("fetched_at")), F.col("capture_date"))
        empty = F.col("items").isNull() | (F.size("items") == 0)
        return df.select(F.lit(source).alias("source"), "capture_date", delay.alias("_delay"),
                         empty.alias("_empty"))
    both = rows(chart, "chart").unionByName(rows(channel, "channel"))
    return both.groupBy("source", "capture_date").agg(
        F.count(F.lit(1)).alias("responses"), F.count(F.when(F.col("_delay") > 0, 1)).alias("late"),
        F.greatest(F.max("_delay"), F.lit(0)).cast("int").alias("max_delay_days"),
        F.count(F.when(F.col("_empty"), 1)).alias("empty"))


# Jobs over stored tables ---------------------------------------------------

def duplicate_snapshot_report_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_snapshot_report(tables.videos(spark, root), tables.channels(spark, root))


def orphan_chart_channels_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_chart_channels(tables.videos(spark, root), tables.channels(spark, root))


def late_landing_report_job(spark: SparkSession, root: str) -> DataFrame:
    return late_landing_report(tables.chart_responses(spark, root), tables.channel_responses(spark, root))
