"""Daily reports: yesterday's best Polish-audio video per category rendered as
posts, the same pick for every stored day, the raw enriched join behind it and
the per-day dashboard table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.functions.dates import DEFAULT_AS_OF, as_date, days_before
from trendline.functions.numbers import compact_views, ratio
from trendline.functions.text import (WATCH_URL_PREFIX, bold_text, category_hashtag,
                                      channel_hashtag, fold_diacritics)
from trendline.operators.ranking import (asc, desc, rank_small, rank_within, top_k,
                                         top_row_per_group)
from trendline.session import checkpoint_root
from trendline.sources import tables

POST_HEADER = "\n#YT_DAILY_TOP w kategorii "
POST_LIMIT = 6
POST_LANGUAGE = "pl"
ACCEPTED = 201


def _lookup(categories: DataFrame) -> DataFrame:
    return categories.select(F.col("category_id").alias("video_category_id"), "category_name")


def daily_candidates(videos: DataFrame, categories: DataFrame, language: str = POST_LANGUAGE) -> DataFrame:
    """Videos with the exact audio language code and a known category."""
    return (videos.where(F.col("default_audio_language") == language)
            .select("video_captured_at", "video_id", "channel_id", "video_category_id",
                    "video_title", "video_views")
            .join(_lookup(categories), "video_category_id", "inner"))


def best_per_category(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Most viewed row per key, ties lowest video_id then smallest title."""
    return top_row_per_group(candidates, keys,
                             [desc("video_views"), asc("video_id"), asc("video_title")],
                             ["channel_id"])


def post_text(category_name, video_title, video_views, channel_name, video_id):
    """The five-line daily post; the channel tag is left out when the name is unknown."""
    channel_tag = F.coalesce(F.concat(F.lit(" "), channel_hashtag(channel_name)), F.lit(""))
    return F.concat(F.lit(POST_HEADER), category_hashtag(category_name),
                    F.lit("\nFilm: "), bold_text(fold_diacritics(video_title)),
                    F.lit("\nViews: "), compact_views(video_views),
                    F.lit("\n#youtube #top"), channel_tag,
                    F.lit("\n" + WATCH_URL_PREFIX), video_id,
                    F.lit("\n" + " " * 8))


def failed_posts(receipts: DataFrame, as_of) -> DataFrame:
    """Videos with a daily_top receipt of the run day that was not accepted."""
    return (receipts.where((F.col("report") == "daily_top") & (F.col("as_of") == F.lit(as_date(as_of)))
                           & (F.col("status_code").isNull() | (F.col("status_code") != ACCEPTED)))
            .select("video_id").where(F.col("video_id").isNotNull()).distinct())


def latest_names(channels: DataFrame, wanted: DataFrame, as_of) -> DataFrame:
    """Name of each wanted channel on its latest snapshot not after ``as_of``,
    ties by smallest name. ``wanted`` is a bounded id list (at most a few rows)."""
    snaps = (channels.where(F.col("updated_at") <= F.lit(as_date(as_of)))
             .select("channel_id", "updated_at", "channel_name")
             .join(F.broadcast(wanted), "channel_id", "left_semi"))
    best = top_row_per_group(snaps, ["channel_id"], [desc("updated_at"), asc("channel_name")], [])
    return best.select("channel_id", "channel_name")


def daily_top_posts(videos: DataFrame, categories: DataFrame, channels: DataFrame,
                    receipts: DataFrame, as_of=DEFAULT_AS_OF, limit: int = POST_LIMIT) -> DataFrame:
    """Up to six posts: yesterday's best video per category, minus failed posts."""
    d = as_date(as_of)
    day = videos.where(F.col("video_captured_at") == days_before(d, 1))
    winners = best_per_category(daily_candidates(day, categories), ["category_name"])
    winners = winners.join(failed_posts(receipts, d), "video_id", "left_anti")
    chosen = top_k(winners, [desc("video_views"), asc("video_id"), asc("category_name")], limit)
    # At most ``limit`` rows: kept on the checkpoint folder so the name lookup
    # and the output read them instead of deriving the winners twice.
    checkpoint_root(videos.sparkSession)
    chosen = chosen.checkpoint(eager=True)
    names = latest_names(channels, chosen.select("channel_id").distinct(), d)
    out = chosen.join(F.broadcast(names), "channel_id", "left")
    return out.select(
        "rank", "category_name", "video_id", "video_title", "video_views", "channel_name",
        post_text(F.col("category_name"), F.col("video_title"), F.col("video_views"),
                  F.col("channel_name"), F.col("video_id")).alias("text"))


def names_as_of(events: DataFrame, channels: DataFrame, lookup_day: str) -> DataFrame:
    """Attach to each event row the channel name of the channel's latest
    snapshot on or before ``lookup_day`` (ties smallest name), NULL if none.

    An as-of join written as a union and a running ``last`` per channel: each
    channel's partition holds its snapshot days plus its events, so its size
    follows the channel's history, never a product of the two.
    """
    snaps = (channels.groupBy("channel_id", "updated_at")
             .agg(F.min("channel_name").alias("_snap_name"))
             .select("channel_id", F.col("updated_at").alias("_at"), F.lit(0).alias("_kind"),
                     "_snap_name"))
    ev = events.select("*", F.col(lookup_day).alias("_at"), F.lit(1).alias("_kind"))
    both = ev.unionByName(snaps, allowMissingColumns=True)
    w = Window.partitionBy("channel_id").orderBy("_at", "_kind") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = both.withColumn("channel_name", F.last("_snap_name", ignorenulls=True).over(w))
    return named.where(F.col("_kind") == 1).drop("_at", "_kind", "_snap_name")


def daily_top_backfill(videos: DataFrame, categories: DataFrame, channels: DataFrame) -> DataFrame:
    """For every capture day, the best Polish-audio video per category, ranked
    within the day, with the channel name as the next day's run would see it."""
    winners = best_per_category(daily_candidates(videos, categories),
                                ["video_captured_at", "category_name"])
    ranked = rank_small(winners, ["video_captured_at"], [desc("video_views"), asc("video_id"),
                                                         asc("category_name")], "day_rank")
    events = ranked.withColumn("_lookup", F.date_add("video_captured_at", 1))
    named = names_as_of(events, channels, "_lookup")
    return named.select("video_captured_at", "category_name", "day_rank", "video_id",
                        "video_title", "video_views", "channel_name")


def enriched_daily_videos(videos: DataFrame, categories: DataFrame, channels: DataFrame,
                          as_of=DEFAULT_AS_OF, language: str = POST_LANGUAGE) -> DataFrame:
    """One day's videos with their category and every snapshot of their channel.

    The channel join has no date condition, as the daily report's raw join
    does, so each video row repeats once per snapshot of its channel.
    """
    d = as_date(as_of)
    day = videos.where((F.col("video_captured_at") == days_before(d, 1))
                       & (F.col("default_audio_language") == language))
    chans = channels.select("channel_id", "channel_name", F.col("kind").alias("channel_kind"),
                            "total_views", "channel_market", "updated_at")
    # Only the day's channels take part in the join, not the whole history.
    chans = chans.join(day.select("channel_id").distinct(), "channel_id", "left_semi")
    joined = (day.join(_lookup(categories), "video_category_id", "left")
              .join(chans, "channel_id", "left"))
    return joined.select("video_id", "channel_id", "video_category_id", "category_name",
                         "video_title", "video_views", "video_captured_at", "channel_name",
                         "channel_kind", "total_views", "channel_market", "updated_at")


def daily_video_metrics(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Each day's charting videos, one row per video and day, ranked by views.

    The day ranking uses the range-partitioned exact rank, so a day with very
    many rows is spread over many tasks.
    """
    per_day = top_row_per_group(
        videos, ["video_captured_at", "video_id"],
        [desc("video_views"), desc("video_likes"), asc("video_title")],
        ["channel_id", "video_category_id", "video_comments", "video_duration"])
    named = per_day.join(_lookup(categories), "video_category_id", "left")
    ranked = rank_within(named, ["video_captured_at"], [desc("video_views"), asc("video_id")],
                         "views_rank")
    return ranked.select("video_captured_at", "video_id", "views_rank", "video_title",
                         "channel_id", "category_name", "video_views", "video_likes",
                         "video_comments", "video_duration",
                         ratio(F.col("video_likes"), F.col("video_views")).alias("like_rate"))


# Jobs over stored tables ---------------------------------------------------

def daily_top_posts_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return daily_top_posts(tables.videos(spark, root), tables.categories(spark, root),
                           tables.channels(spark, root), tables.post_receipts(spark, root), as_of)


def daily_top_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_top_backfill(tables.videos(spark, root), tables.categories(spark, root),
                              tables.channels(spark, root))


def enriched_daily_videos_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return enriched_daily_videos(tables.videos(spark, root), tables.categories(spark, root),
                                 tables.channels(spark, root), as_of)


def daily_video_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_video_metrics(tables.videos(spark, root), tables.categories(spark, root))
