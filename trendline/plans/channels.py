"""Channel history: current state, daily leaderboard, uploads per week,
name validity intervals, attribute changes, daily growth and counter drops.

Every per-channel window runs over rows already reduced to one per channel
and day, so a window partition grows with a channel's number of snapshot
days, not with reruns or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.functions.dates import DEFAULT_AS_OF, as_date, week_start
from trendline.functions.numbers import ratio
from trendline.operators.history import calendar_previous, daily_max, with_previous
from trendline.operators.ranking import asc, desc, rank_within, top_row_per_group
from trendline.sources import tables

MARKET = "PL"
STATE_COLUMNS = ["channel_id", "updated_at", "channel_name", "channel_logo_url", "channel_market",
                 "total_views", "channel_subs", "channel_videos"]
STATE_ORDER = [desc("updated_at"), desc("total_views"), desc("channel_subs"), asc("channel_name")]


def latest_channel_snapshot(channels: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each channel's latest snapshot on or before the run date, with its row count."""
    upto = channels.where(F.col("updated_at") <= F.lit(as_date(as_of)))
    best = top_row_per_group(upto, ["channel_id"], STATE_ORDER,
                             ["channel_logo_url", "channel_market", "channel_videos"],
                             [F.count(F.lit(1)).alias("snapshots")])
    return best.select(*STATE_COLUMNS, "snapshots")


def channel_views_leaderboard(channels: DataFrame, market: str = MARKET) -> DataFrame:
    """Daily ranking of market channels by lifetime views, with the move since
    the previous calendar day."""
    daily = (channels.where(F.col("channel_market") == market)
             .groupBy("updated_at", "channel_id")
             .agg(F.max("total_views").alias("total_views"), F.min("channel_name").alias("channel_name")))
    ranked = rank_within(daily, ["updated_at"], [desc("total_views"), asc("channel_id")], "position")
    moved = calendar_previous(ranked, "channel_id", "updated_at", ["position"])
    return moved.select("updated_at", "channel_id", "channel_name", "total_views", "position",
                        (F.col("prev_position") - F.col("position")).cast("int").alias("position_change"))


def channel_uploads_weekly(channels: DataFrame) -> DataFrame:
    """Per channel and Sunday week: the video counter on the first and last
    snapshot day of the week and their difference."""
    daily = daily_max(channels, "channel_id", "updated_at", ["channel_videos"])
    weekly = (daily.withColumn("week_start", week_start(F.col("updated_at")))
              .groupBy("channel_id", "week_start")
              .agg(F.min(F.struct("updated_at", "channel_videos")).alias("_first"),
                   F.max(F.struct("updated_at", "channel_videos")).alias("_last"),
                   F.count(F.lit(1)).cast("int").alias("snapshot_days")))
    first, last = F.col("_first.channel_videos"), F.col("_last.channel_videos")
    return weekly.select("channel_id", "week_start", first.alias("first_count"),
                         last.alias("last_count"), (last - first).alias("uploads"), "snapshot_days")


def channel_name_history(channels: DataFrame) -> DataFrame:
    """Validity intervals of channel names: a run of consecutive snapshots
    (by day, then name) with the same name; a returning name opens a new run."""
    per_day = channels.groupBy("channel_id", "updated_at", "channel_name") \
        .agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("channel_id").orderBy("updated_at", "channel_name")
    marked = per_day.withColumn(
        "_new", F.coalesce(F.lag("channel_name").over(w) != F.col("channel_name"), F.lit(True)))
    runs = marked.withColumn("_run", F.sum(F.col("_new").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    grouped = runs.groupBy("channel_id", "_run").agg(
        F.min("updated_at").alias("valid_from"), F.first("channel_name").alias("channel_name"),
        F.sum("n").cast("long").alias("snapshot_rows"))
    wr = Window.partitionBy("channel_id").orderBy("_run")
    out = grouped.withColumn("valid_to", F.lead("valid_from").over(wr))
    return out.select("channel_id", "valid_from", "channel_name", "valid_to",
                      F.col("valid_to").isNull().alias("is_current"), "snapshot_rows")


def _value_set(column: str) -> F.Column:
    """Sorted distinct values of a day, NULL kept as a first element."""
    values = F.array_sort(F.collect_set(column))
    has_null = F.max(F.col(column).isNull().cast("int")) == 1
    return F.when(has_null, F.concat(F.array(F.lit(None).cast("string")), values)).otherwise(values)


def channel_attribute_changes(channels: DataFrame) -> DataFrame:
    """Days on which a channel's set of markets or logos differs from its
    previous snapshot day."""
    per_day = channels.groupBy("channel_id", "updated_at").agg(
        _value_set("channel_market").alias("market"), _value_set("channel_logo_url").alias("logo"))
    prev = with_previous(per_day, "channel_id", "updated_at", ["market", "logo"])
    parts = []
    for attr in ("market", "logo"):
        old, new = F.col(f"prev_{attr}"), F.col(attr)
        changed = prev.where(F.col("prev_day").isNotNull()
                             & (F.to_json(old) != F.to_json(new)))
        parts.append(changed.select("channel_id", "updated_at", F.lit(attr).alias("attribute"),
                                    old.alias("old_values"), new.alias("new_values")))
    return parts[0].unionByName(parts[1])


def channel_daily_growth(channels: DataFrame) -> DataFrame:
    """Views and subscribers gained since each channel's previous snapshot day."""
    daily = daily_max(channels, "channel_id", "updated_at", ["total_views", "channel_subs"])
    prev = with_previous(daily, "channel_id", "updated_at", ["total_views", "channel_subs"])
    return prev.select(
        "channel_id", "updated_at", "total_views", "channel_subs", "prev_day",
        F.datediff("updated_at", "prev_day").alias("days_between"),
        (F.col("total_views") - F.col("prev_total_views")).alias("views_gain"),
        (F.col("channel_subs") - F.col("prev_channel_subs")).alias("subs_gain"))


def counter_drops(channels: DataFrame) -> DataFrame:
    """Snapshot days on which a channel's lifetime views fell."""
    daily = daily_max(channels, "channel_id", "updated_at", ["total_views"],
                      [F.min("channel_name").alias("channel_name")])
    prev = with_previous(daily, "channel_id", "updated_at", ["total_views"])
    gain = F.col("total_views") - F.col("prev_total_views")
    drops = prev.where(gain < 0)
    return drops.select("channel_id", "updated_at", "channel_name", gain.alias("views_gain"),
                        ratio(-gain, F.col("prev_total_views")).alias("drop_share"))


def channel_chart_debuts(videos: DataFrame) -> DataFrame:
    """Each channel's first day on the chart, the video that brought it
    there (most viewed that day, then smallest id), and how many distinct
    days and videos it has charted with since.

    Rows are first reduced per (channel, day, video), combined map-side, so
    a channel holding a large share of the chart never lands whole in one
    task; the first-day pick is a min-of-struct aggregate.
    """
    per_video_day = videos.groupBy("channel_id", "video_captured_at", "video_id").agg(
        F.max("video_views").alias("video_views"))
    first = top_row_per_group(per_video_day, ["channel_id"],
                              [asc("video_captured_at"), desc("video_views"), asc("video_id")], [])
    reach = per_video_day.groupBy("channel_id").agg(
        F.countDistinct("video_captured_at").cast("int").alias("chart_days"),
        F.countDistinct("video_id").cast("int").alias("videos"))
    return first.join(reach, "channel_id").select(
        "channel_id", F.col("video_captured_at").alias("first_day"),
        F.col("video_id").alias("first_video_id"), F.col("video_views").alias("first_video_views"),
        "chart_days", "videos")


def fill_snapshot_gaps(channels: DataFrame) -> DataFrame:
    """Daily counters of each channel from its first to its last snapshot day.

    Days without a snapshot lie on the straight line between their neighbours, so
    that growth can be charted over any period.
    """
    counters = ["total_views", "channel_subs"]
    days = daily_max(channels, "channel_id", "updated_at", counters)
    order = Window.partitionBy("channel_id").orderBy("updated_at")
    ahead = days.select("*", F.lead("updated_at").over(order).alias("next_day"), *[F.lead(c).over(order).alias(f"next_{c}") for c in counters])
    until = F.coalesce(F.date_sub("next_day", 1), F.col("updated_at"))
    each = ahead.select("*", F.explode(F.sequence("updated_at", until)).alias("day"))
    gone = F.date_diff("day", "updated_at")
    between = lambda c: F.when(gone == 0, F.col(c).cast("double")).otherwise(
        F.col(c) + (F.col(f"next_{c}") - F.col(c)) * (gone / F.date_diff("next_day", "updated_at")))
    return each.select("channel_id", "day", *[between(c).alias(c) for c in counters], (gone == 0).alias("measured"))


# Jobs over stored tables ---------------------------------------------------

def fill_snapshot_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return fill_snapshot_gaps(tables.channels(spark, root))


def latest_channel_snapshot_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return latest_channel_snapshot(tables.channels(spark, root), as_of)


def channel_views_leaderboard_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_views_leaderboard(tables.channels(spark, root))


def channel_uploads_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_uploads_weekly(tables.channels(spark, root))


def channel_name_history_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_name_history(tables.channels(spark, root))


def channel_attribute_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_attribute_changes(tables.channels(spark, root))


def channel_daily_growth_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_daily_growth(tables.channels(spark, root))


def counter_drops_job(spark: SparkSession, root: str) -> DataFrame:
    return counter_drops(tables.channels(spark, root))


def channel_chart_debuts_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_chart_debuts(tables.videos(spark, root))
