"""Dashboard tables: channel share of the chart per week, audio-language mix,
category engagement, and approximate reach and view quantiles for long
histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.functions.dates import week_start
from trendline.functions.numbers import ratio
from trendline.functions.text import WHITESPACE_CLASS
from trendline.operators.ranking import asc, desc, rank_within
from trendline.plans.videos import snapshot_dedup
from trendline.sources import tables

# log2 of the entries a distinct-count sketch keeps: exact up to as many, within 3 % beyond.
REACH_ENTRIES = 14
QUANTILE_ACCURACY = 10_000


def _lookup(categories: DataFrame) -> DataFrame:
    return categories.select(F.col("category_id").alias("video_category_id"), "category_name")


def channel_chart_share_weekly(videos: DataFrame) -> DataFrame:
    """Each channel's share of a Sunday week's chart rows, ranked in the week."""
    weekly = videos.withColumn("week_start", week_start(F.col("video_captured_at")))
    per_channel = weekly.groupBy("week_start", "channel_id").agg(
        F.count(F.lit(1)).alias("appearances"), F.countDistinct("video_id").alias("videos"))
    totals = per_channel.groupBy("week_start").agg(F.sum("appearances").alias("_week_rows"))
    shared = per_channel.join(totals, "week_start").withColumn(
        "share", F.col("appearances") / F.col("_week_rows").cast("double"))
    ranked = rank_within(shared, ["week_start"], [desc("appearances"), asc("channel_id")], "rank_in_week")
    return ranked.select("week_start", "channel_id", "appearances", "videos", "share", "rank_in_week")


def normalized_language(code) -> F.Column:
    """Trimmed, lower-cased, cut at the first '-'; empty or NULL becomes 'unknown'."""
    trimmed = F.regexp_replace(code, "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", "")
    base = F.substring_index(F.lower(trimmed), "-", 1)
    return F.when(base.isNull() | (base == ""), F.lit("unknown")).otherwise(base)


def language_mix_daily(videos: DataFrame) -> DataFrame:
    """Distinct videos per normalised audio language and day, with the exact
    'pl' count the daily report filters on and the share of the day."""
    rows = videos.select("video_captured_at", "video_id",
                         normalized_language(F.col("default_audio_language")).alias("language"),
                         (F.col("default_audio_language") == "pl").alias("_exact"))
    per_lang = rows.groupBy("video_captured_at", "language").agg(
        F.countDistinct("video_id").alias("videos"),
        F.countDistinct(F.when(F.col("_exact"), F.col("video_id"))).alias("exact_pl_videos"))
    per_day = rows.groupBy("video_captured_at").agg(F.countDistinct("video_id").alias("_day_videos"))
    out = per_lang.join(per_day, "video_captured_at")
    return out.select("video_captured_at", "language", "videos", "exact_pl_videos",
                      (F.col("videos") / F.col("_day_videos").cast("double")).alias("share"))


def category_engagement_weekly(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Likes and comments per view for each category name and Sunday week,
    over one deduplicated row per video and day."""
    rows = snapshot_dedup(videos).join(_lookup(categories), "video_category_id", "inner") \
        .withColumn("week_start", week_start(F.col("video_captured_at")))
    liked = F.col("video_likes").isNotNull()
    agg = rows.groupBy("week_start", "category_name").agg(
        F.countDistinct("video_id").alias("videos"),
        F.sum(F.when(liked, F.col("video_likes"))).alias("_likes"),
        F.sum(F.when(liked, F.col("video_views"))).alias("_liked_views"),
        F.sum("video_comments").alias("_comments"),
        F.sum("video_views").alias("_views"))
    return agg.select("week_start", "category_name", "videos",
                      ratio(F.col("_likes"), F.col("_liked_views")).alias("like_rate"),
                      ratio(F.col("_comments"), F.col("_views")).alias("comment_rate"))


def approx_weekly_reach(videos: DataFrame, entries: int = REACH_ENTRIES) -> DataFrame:
    """Distinct channels and videos per Sunday week from theta sketches.

    Sketches are merged map-side, so a week costs a bounded amount of shuffle
    whatever its size. Counts up to ``2 ** entries`` are exact.
    """
    distinct = lambda column: F.theta_sketch_estimate(F.theta_sketch_agg(column, entries)).cast("double")
    return videos.groupBy(week_start(F.col("video_captured_at")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"), distinct("channel_id").alias("channels"), distinct("video_id").alias("videos"))


def approx_view_quantiles(videos: DataFrame, categories: DataFrame,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of daily views per category and
    week; each estimate is a value of the group within 1/accuracy of rank."""
    rows = snapshot_dedup(videos).join(_lookup(categories), "video_category_id", "inner") \
        .withColumn("week_start", week_start(F.col("video_captured_at")))
    agg = rows.groupBy("week_start", "category_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("video_views", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("week_start", "category_name", "n",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# Jobs over stored tables ---------------------------------------------------

def channel_chart_share_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_chart_share_weekly(tables.videos(spark, root))


def language_mix_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return language_mix_daily(tables.videos(spark, root))


def category_engagement_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    return category_engagement_weekly(tables.videos(spark, root), tables.categories(spark, root))


def approx_weekly_reach_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_weekly_reach(tables.videos(spark, root))


def approx_view_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_view_quantiles(tables.videos(spark, root), tables.categories(spark, root))
