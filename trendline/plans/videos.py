"""Video history: deduplicated snapshots, weekly most viewed, chart streaks,
day-over-day gains, chart entries, title changes, publication lag and
duration mix.

Every per-video window runs over rows already reduced to one per video and
day, so a window partition grows with a video's days on the chart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.functions.dates import DEFAULT_AS_OF, as_date, day_start_utc, hours_between
from trendline.functions.numbers import ratio
from trendline.operators.history import calendar_previous, day_streaks, with_previous
from trendline.operators.ranking import asc, desc, top_k, top_row_per_group
from trendline.plans.ingest import ingest_chart_videos
from trendline.sources import tables

DEDUP_PAYLOAD = ["channel_id", "video_category_id", "video_comments", "default_audio_language"]
DURATION_BOUNDS = (60, 1200, 3600)


def _lookup(categories: DataFrame) -> DataFrame:
    return categories.select(F.col("category_id").alias("video_category_id"), "category_name")


def snapshot_dedup(videos: DataFrame) -> DataFrame:
    """One row per video and capture day: the most viewed row (then most likes,
    NULL lowest, then smallest title) and how many rows the pair had."""
    best = top_row_per_group(videos, ["video_id", "video_captured_at"],
                             [desc("video_views"), desc("video_likes"), asc("video_title")],
                             DEDUP_PAYLOAD, [F.count(F.lit(1)).alias("rows_seen")])
    return best.select("video_id", "video_captured_at", "video_views", "rows_seen", "channel_id",
                       "video_category_id", "video_title", "video_likes", "video_comments",
                       "default_audio_language")


def weekly_top_videos(videos: DataFrame, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Most viewed videos of D-7..D-1 by their largest (cumulative) view count."""
    d = as_date(as_of)
    window = videos.where(F.col("video_captured_at").between(
        F.lit(d - dt.timedelta(days=7)), F.lit(d - dt.timedelta(days=1))))
    best = top_row_per_group(window, ["video_id"],
                             [desc("video_views"), desc("video_captured_at"), asc("video_title")],
                             ["channel_id"],
                             [F.countDistinct("video_captured_at").cast("int").alias("days_on_chart")])
    best = best.withColumnRenamed("video_views", "max_views")
    return top_k(best, [desc("max_views"), asc("video_id")], k).select(
        "rank", "video_id", "video_title", "channel_id", "max_views", "days_on_chart")


def video_days(videos: DataFrame) -> DataFrame:
    """One row per (video, capture day) with the day's largest view count."""
    return videos.groupBy("video_id", "video_captured_at").agg(
        F.max("video_views").alias("views"), F.count(F.lit(1)).alias("rows"))


def video_chart_runs(videos: DataFrame) -> DataFrame:
    """Streaks of consecutive calendar days each video spent on the chart."""
    days = day_streaks(video_days(videos), "video_id", "video_captured_at")
    runs = days.groupBy("video_id", "_streak").agg(
        F.min("video_captured_at").alias("run_start"), F.max("video_captured_at").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("days"), F.max("views").alias("peak_views"))
    return runs.select("video_id", "run_start", "run_end", "days", "peak_views")


def video_view_gains(videos: DataFrame) -> DataFrame:
    """Day-over-day view growth against the previous calendar day."""
    days = video_days(videos).drop("rows")
    prev = calendar_previous(days, "video_id", "video_captured_at", ["views"])
    gain = F.col("views") - F.col("prev_views")
    return prev.select("video_id", "video_captured_at", "views", "prev_views", gain.alias("gain"),
                       ratio(gain, F.col("prev_views")).alias("growth"))


def chart_entries_daily(videos: DataFrame) -> DataFrame:
    """Per capture day: videos entering for the first time, staying from the
    previous day, and returning after a gap."""
    days = video_days(videos)
    w = Window.partitionBy("video_id").orderBy("video_captured_at")
    prev = days.withColumn("_prev", F.lag("video_captured_at").over(w))
    new = F.col("_prev").isNull()
    stayed = F.col("_prev") == F.date_sub("video_captured_at", 1)
    return prev.groupBy("video_captured_at").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("videos"),
        F.count(F.when(new, 1)).alias("new_entries"),
        F.count(F.when(stayed, 1)).alias("stayed"),
        F.count(F.when(~new & ~stayed, 1)).alias("returned"))


def video_title_changes(videos: DataFrame) -> DataFrame:
    """Consecutive distinct (day, title) pairs of a video whose titles differ."""
    pairs = videos.select("video_id", "video_captured_at", "video_title").distinct()
    w = Window.partitionBy("video_id").orderBy("video_captured_at", "video_title")
    prev = pairs.withColumn("old_title", F.lag("video_title").over(w))
    changed = prev.where(F.col("old_title").isNotNull() & (F.col("old_title") != F.col("video_title")))
    return changed.select("video_id", F.col("video_captured_at").alias("changed_on"), "old_title",
                          F.col("video_title").alias("new_title"))


def publish_to_chart_lag(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Hours from publication to the first chart day (00:00 UTC), per category."""
    per_video = videos.groupBy("video_id").agg(
        F.min(F.struct("video_captured_at", "video_category_id")).alias("_first"),
        F.min("video_published").alias("published"))
    per_video = per_video.select(
        "video_id", "published", F.col("_first.video_captured_at").alias("first_day"),
        F.col("_first.video_category_id").alias("video_category_id"))
    named = per_video.join(_lookup(categories), "video_category_id", "left").withColumn(
        "category_name", F.coalesce("category_name", F.lit("unknown")))
    lag = hours_between(day_start_utc(F.col("first_day")), F.col("published"))
    return named.withColumn("lag", lag).groupBy("category_name").agg(
        F.count(F.lit(1)).alias("videos"), F.avg("lag").alias("avg_lag_hours"),
        F.max("lag").alias("max_lag_hours"), F.count(F.when(F.col("lag") < 24, 1)).alias("same_day"))


def duration_mix_by_category(videos: DataFrame, categories: DataFrame,
                             bounds: tuple[int, int, int] = DURATION_BOUNDS) -> DataFrame:
    """Share of live, short, medium, long and very long videos per category,
    each video counted once with its largest duration and latest category."""
    a, b, c = bounds
    per_video = videos.groupBy("video_id").agg(
        F.max("video_duration").alias("duration"),
        F.min(F.struct(F.bitwise_not(F.unix_date("video_captured_at")).alias("d"),
                       F.col("video_category_id").alias("id"))).alias("_latest"))
    named = per_video.withColumn("video_category_id", F.col("_latest.id")) \
        .join(_lookup(categories), "video_category_id", "left") \
        .withColumn("category_name", F.coalesce("category_name", F.lit("unknown")))
    dur = F.col("duration")
    bucket = (F.when(dur == 0, "live").when(dur < a, "short").when(dur < b, "medium")
              .when(dur < c, "long").otherwise("very_long"))
    counts = named.groupBy("category_name", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("videos"))
    total = F.sum("videos").over(Window.partitionBy("category_name"))
    return counts.select("category_name", "bucket", "videos", (F.col("videos") / total).alias("share"))


def video_category_changes(videos: DataFrame, new: DataFrame) -> DataFrame:
    """Days on which a video's category ids differ from those of its previous capture
    day, over the stored snapshots and ``new`` ones. Such a change moves a video
    between the categories of the daily report."""
    rows = videos.select("video_id", "video_captured_at", "video_category_id").unionByName(
        new.select("video_id", "video_captured_at", "video_category_id"))
    days = rows.groupBy("video_id", "video_captured_at").agg(F.sort_array(F.collect_set("video_category_id")).alias("ids"))
    before = with_previous(days, "video_id", "video_captured_at", ["ids"])
    return before.where("prev_ids != ids").select(
        "video_id", F.col("video_captured_at").alias("changed_on"), F.col("prev_day").alias("previous_day"),
        F.col("prev_ids").alias("old_category_ids"), F.col("ids").alias("new_category_ids"))


def chart_survival_by_category(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Chance that a run of chart days lasts longer than n days, per category and n.

    This is the product-limit estimate: runs that still last on the newest capture
    day count as long as they are seen, but not as ended.
    """
    days = videos.groupBy("video_id", "video_captured_at").agg(F.min("video_category_id").alias("id"))
    runs = day_streaks(days, "video_id", "video_captured_at").groupBy("video_id", "_streak").agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.max("video_captured_at").alias("end"),
        F.min(F.struct("video_captured_at", "id")).getField("id").alias("video_category_id"))
    newest = videos.agg(F.max("video_captured_at").alias("newest"))
    named = runs.crossJoin(F.broadcast(newest)).join(_lookup(categories), "video_category_id", "left").withColumn(
        "category_name", F.coalesce("category_name", F.lit("unknown")))
    lengths = named.groupBy("category_name", "days").agg(F.count(F.lit(1)).alias("runs"), F.count_if(F.col("end") < F.col("newest")).alias("ended"))
    # From here on one row per category and day number, no more than the history has days.
    every = lengths.groupBy("category_name").agg(F.max("days").alias("longest")).select(
        "category_name", F.explode(F.sequence(F.lit(1), "longest")).alias("day_number"))
    filled = every.join(lengths.withColumnRenamed("days", "day_number"), ["category_name", "day_number"], "left").fillna(0, ["runs", "ended"])
    order = Window.partitionBy("category_name").orderBy("day_number")
    counted = filled.withColumn("at_risk", F.sum("runs").over(order.rowsBetween(0, Window.unboundedFollowing)))
    lasting = F.product(1 - F.col("ended") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return counted.select("category_name", "day_number", "at_risk", "ended", lasting.alias("survival"))


# Jobs over stored tables ---------------------------------------------------

def video_category_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return video_category_changes(tables.videos(spark, root), ingest_chart_videos(tables.chart_responses(spark, root)))


def chart_survival_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return chart_survival_by_category(tables.videos(spark, root), tables.categories(spark, root))


def snapshot_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_dedup(tables.videos(spark, root))


def weekly_top_videos_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    return weekly_top_videos(tables.videos(spark, root), as_of, k)


def video_chart_runs_job(spark: SparkSession, root: str) -> DataFrame:
    return video_chart_runs(tables.videos(spark, root))


def video_view_gains_job(spark: SparkSession, root: str) -> DataFrame:
    return video_view_gains(tables.videos(spark, root))


def chart_entries_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return chart_entries_daily(tables.videos(spark, root))


def video_title_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return video_title_changes(tables.videos(spark, root))


def publish_to_chart_lag_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_to_chart_lag(tables.videos(spark, root), tables.categories(spark, root))


def duration_mix_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_mix_by_category(tables.videos(spark, root), tables.categories(spark, root))

