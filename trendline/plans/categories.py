"""Category popularity: weekly ranking, word-cloud weights, daily counts,
backfills over every run date and week-over-week change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.functions.dates import DEFAULT_AS_OF, as_date, days_before, week_start
from trendline.functions.numbers import ratio
from trendline.functions.text import display_label
from trendline.operators.ranking import asc, desc, rank_small, top_row_per_group
from trendline.sources import tables

CLOUD_CAPTION = "Najpopularniejsze kategorie na Polskim YT w tym tygodniu"


def _category_lookup(categories: DataFrame) -> DataFrame:
    # The dimension is keyed by id; its scan is small enough for Spark's
    # size-checked broadcast.
    return categories.select(F.col("category_id").alias("video_category_id"), "category_name")


def counts_by_category_id(videos: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows per category id between two capture days, both inclusive.

    Aggregating before the join keeps the shuffle at one row per id and task.
    """
    return (videos.where(F.col("video_captured_at").between(F.lit(start), F.lit(end)))
            .groupBy("video_category_id").agg(F.count(F.lit(1)).alias("occurrences")))


def weekly_top_categories(videos: DataFrame, categories: DataFrame,
                          as_of=DEFAULT_AS_OF, window_days: int = 7) -> DataFrame:
    """Chart appearances per category name over D-7..D-1, ranked.

    Unknown ids are dropped, ids sharing a name merge, and repeated rows count
    each time. Names compare as exact text.
    """
    d = as_date(as_of)
    per_id = counts_by_category_id(videos, d - dt.timedelta(days=window_days),
                                   d - dt.timedelta(days=1))
    per_name = (per_id.join(_category_lookup(categories), "video_category_id", "inner")
                .groupBy("category_name").agg(F.sum("occurrences").cast("long").alias("occurrences")))
    ranked = rank_small(per_name, [], [desc("occurrences"), asc("category_name")])
    return ranked.select("rank", "category_name", "occurrences")


def category_cloud_data(videos: DataFrame, categories: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Word-cloud weights: labels with '_' as spaces, the smallest count per label,
    weight relative to the largest count."""
    weekly = weekly_top_categories(videos, categories, as_of)
    labels = (weekly.withColumn("label", display_label(F.col("category_name")))
              .groupBy("label").agg(F.min("occurrences").alias("occurrences")))
    top = F.max("occurrences").over(Window.partitionBy())
    return labels.select("label", "occurrences",
                         (F.col("occurrences") / top.cast("double")).alias("weight"),
                         F.lit(CLOUD_CAPTION).alias("caption"))


def daily_category_counts(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Per capture day and category name (NULL for unknown ids): rows, distinct
    videos, and the sum of each video's largest view count in the group."""
    per_video = (videos.join(_category_lookup(categories), "video_category_id", "left")
                 .groupBy("video_captured_at", "category_name", "video_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.max("video_views").alias("v")))
    return (per_video.groupBy("video_captured_at", "category_name")
            .agg(F.sum("n").cast("long").alias("occurrences"),
                 F.count(F.lit(1)).alias("videos"),
                 F.sum("v").cast("long").alias("views")))


def matched_daily_counts(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Rows per (capture day, category name) for known categories only."""
    per_id = videos.groupBy("video_captured_at", "video_category_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    return (per_id.join(_category_lookup(categories), "video_category_id", "inner")
            .groupBy("video_captured_at", "category_name")
            .agg(F.sum("n").cast("long").alias("n")))


def weekly_categories_backfill(videos: DataFrame, categories: DataFrame,
                               first_as_of: dt.date, last_as_of: dt.date,
                               window_days: int = 7) -> DataFrame:
    """The weekly ranking for every run date in [first_as_of, last_as_of].

    Each day's per-name count is sent to the run dates whose window holds it
    (day+1 .. day+7) and summed there: a sliding-window sum over the small
    daily table, not a rescan of the history per run date.
    """
    daily = matched_daily_counts(videos, categories)
    offsets = F.sequence(F.lit(1), F.lit(window_days))
    spread = daily.select(
        F.explode(F.transform(offsets, lambda k: F.date_add(F.col("video_captured_at"), k))).alias("as_of"),
        "category_name", "n")
    weekly = (spread.where(F.col("as_of").between(F.lit(first_as_of), F.lit(last_as_of)))
              .groupBy("as_of", "category_name").agg(F.sum("n").cast("long").alias("occurrences")))
    ranked = rank_small(weekly, ["as_of"], [desc("occurrences"), asc("category_name")])
    return ranked.select("as_of", "rank", "category_name", "occurrences")


def category_week_over_week(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """For each Sunday run date: each name's appearances in the week D-7..D-1
    against the week before, with the change and the relative growth."""
    daily = matched_daily_counts(videos, categories)
    weekly = (daily.withColumn("week", week_start(F.col("video_captured_at")))
              .groupBy("week", "category_name").agg(F.sum("n").cast("long").alias("n")))
    this_week = weekly.select(F.date_add("week", 7).alias("as_of"), "category_name",
                              F.col("n").alias("this_week"))
    last_week = weekly.select(F.date_add("week", 14).alias("as_of"), "category_name",
                              F.col("n").alias("last_week"))
    both = this_week.join(last_week, ["as_of", "category_name"], "full")
    tw = F.coalesce("this_week", F.lit(0)).cast("long")
    lw = F.coalesce("last_week", F.lit(0)).cast("long")
    return both.select("as_of", "category_name", tw.alias("this_week"), lw.alias("last_week"),
                       (tw - lw).alias("change"), ratio(tw - lw, lw).alias("growth"))


def unknown_category_ids(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids on the chart that the dimension does not know."""
    unknown = videos.join(_category_lookup(categories), "video_category_id", "left_anti")
    return unknown.groupBy("video_category_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("video_id").alias("videos"),
        F.min("video_captured_at").alias("first_seen"), F.max("video_captured_at").alias("last_seen"))


def channel_categories(videos: DataFrame) -> DataFrame:
    """Which category ids each channel has charted in, with first and last day."""
    return videos.groupBy("channel_id", "video_category_id").agg(
        F.min("video_captured_at").alias("first_seen"), F.max("video_captured_at").alias("last_seen"),
        F.count(F.lit(1)).alias("appearances"))


def channel_category_mix(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Share of each channel's chart appearances per category name over the
    whole history; unknown ids form the 'unknown' name.

    The dimension is broadcast into the scan's tasks, and counts are
    combined map-side per (channel, name), so a channel holding a large
    share of the rows costs one row per task. The channel total is a window
    over those counts, at most one row per category name per channel.
    """
    named = (videos.select("channel_id", "video_category_id")
             .join(_category_lookup(categories), "video_category_id", "left")
             .withColumn("category_name", F.coalesce("category_name", F.lit("unknown"))))
    per_name = named.groupBy("channel_id", "category_name").agg(
        F.count(F.lit(1)).alias("appearances"))
    total = F.sum("appearances").over(Window.partitionBy("channel_id"))
    return per_name.select("channel_id", "category_name", "appearances",
                           (F.col("appearances") / total.cast("double")).alias("share"))


def category_leader_channels_weekly(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Per Sunday-to-Saturday week and category name, the channel with the
    most chart appearances (ties: smallest channel id), its appearances, its
    share of the category's appearances that week and how many channels
    charted in the category. Unknown category ids are left out.

    The dimension join is a broadcast (the dimension has a few dozen rows),
    so it happens in the scan's tasks and appearances are then counted per
    (week, name, channel) with a map-side combine; the leader is a
    min-of-struct aggregate, so a category dominated by one channel is
    never gathered into one task.
    """
    named = (videos.select(week_start(F.col("video_captured_at")).alias("week_start"),
                           "video_category_id", "channel_id")
             .join(_category_lookup(categories), "video_category_id", "inner")
             .groupBy("week_start", "category_name", "channel_id")
             .agg(F.count(F.lit(1)).alias("appearances")))
    leader = top_row_per_group(named, ["week_start", "category_name"],
                               [desc("appearances"), asc("channel_id")], [],
                               [F.sum("appearances").alias("_total"),
                                F.count(F.lit(1)).cast("int").alias("channels")])
    return leader.select("week_start", "category_name", "channel_id", "appearances",
                         (F.col("appearances") / F.col("_total").cast("double")).alias("share"),
                         "channels")


def category_rank_history(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Per capture day and category name (known ids only): chart appearances,
    the day's rank (most appearances first, ties by name), the rank on the
    previous calendar day (NULL when the name did not chart then) and how
    many places it climbed.

    Counts are combined map-side per (day, name) before ranking, so a day's
    window holds at most one row per category name; the previous day is a
    join on the shifted day.
    """
    daily = matched_daily_counts(videos, categories).withColumnRenamed("n", "appearances")
    ranked = rank_small(daily, ["video_captured_at"], [desc("appearances"), asc("category_name")],
                        "day_rank")
    prev = ranked.select(F.date_add("video_captured_at", 1).alias("video_captured_at"),
                         "category_name", F.col("day_rank").alias("prev_rank"))
    joined = ranked.join(prev, ["video_captured_at", "category_name"], "left")
    return joined.select("video_captured_at", "category_name", "appearances", "day_rank", "prev_rank",
                         (F.col("prev_rank") - F.col("day_rank")).cast("int").alias("climb"))


def polish_audio_share_by_category(videos: DataFrame, categories: DataFrame,
                                   language: str = "pl") -> DataFrame:
    """Per Sunday-to-Saturday week and category name (known ids only): the
    distinct videos that charted, those with a row whose audio language is
    exactly ``language``, and their share, showing where the daily report's
    language filter removes most candidates.

    The dimension is broadcast into the scan's tasks; each video is reduced
    to one row per (week, name) with a map-side combine before the counts.
    """
    rows = (videos.select(week_start(F.col("video_captured_at")).alias("week_start"),
                          "video_category_id", "video_id",
                          F.coalesce(F.col("default_audio_language") == language,
                                     F.lit(False)).alias("_match"))
            .join(_category_lookup(categories), "video_category_id", "inner"))
    per_video = rows.groupBy("week_start", "category_name", "video_id").agg(
        F.max(F.col("_match").cast("int")).alias("_match"))
    counts = per_video.groupBy("week_start", "category_name").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("_match").cast("long").alias("language_videos"))
    return counts.select("week_start", "category_name", "videos", "language_videos",
                         (F.col("language_videos") / F.col("videos").cast("double")).alias("share"))


# Jobs over stored tables ---------------------------------------------------

def weekly_top_categories_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return weekly_top_categories(tables.videos(spark, root), tables.categories(spark, root), as_of)


def category_cloud_data_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return category_cloud_data(tables.videos(spark, root), tables.categories(spark, root), as_of)


def daily_category_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_category_counts(tables.videos(spark, root), tables.categories(spark, root))


def weekly_categories_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """Every run date from the first capture day + 7 to the last capture day + 1."""
    videos = tables.videos(spark, root)
    lo, hi = videos.agg(F.min("video_captured_at"), F.max("video_captured_at")).first()
    if lo is None:
        lo = hi = dt.date(1970, 1, 1)
    return weekly_categories_backfill(videos, tables.categories(spark, root),
                                      lo + dt.timedelta(days=7), hi + dt.timedelta(days=1))


def category_week_over_week_job(spark: SparkSession, root: str) -> DataFrame:
    return category_week_over_week(tables.videos(spark, root), tables.categories(spark, root))


def unknown_category_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return unknown_category_ids(tables.videos(spark, root), tables.categories(spark, root))


def channel_category_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_category_mix(tables.videos(spark, root), tables.categories(spark, root))


def channel_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_categories(tables.videos(spark, root))


def category_leader_channels_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    return category_leader_channels_weekly(tables.videos(spark, root), tables.categories(spark, root))


def category_rank_history_job(spark: SparkSession, root: str) -> DataFrame:
    return category_rank_history(tables.videos(spark, root), tables.categories(spark, root))


def polish_audio_share_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return polish_audio_share_by_category(tables.videos(spark, root), tables.categories(spark, root))
