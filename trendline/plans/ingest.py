"""Ingest: landed chart and channel responses become validated video and
channel snapshot rows, with rejects, tracking gaps and per-fetch quality.

The set of channels to snapshot grows day by day: every stored channel, the
channels charting that day, and every channel that got a valid snapshot on an
earlier landed day. ``resolve_tracking`` walks the landed days in order, as a
daily load does, carrying only the small set of newly tracked ids forward.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.functions.dates import week_start
from trendline.functions.parsing import counter_is_bad, duration_seconds, parse_counter, \
    parse_channel_published, parse_video_published
from trendline.session import checkpoint_root
from trendline.sources import tables
from trendline.sources.landed import (CHANNEL_COLUMNS, VIDEO_COLUMNS, chart_fetches, chart_items,
                                      flatten_channel_responses, flatten_chart_items,
                                      item_is_valid)

REGION = "PL"
CHART_SIZE = 100
LOOKUP = ["response_id", "requested_id", "capture_date"]  # tell channel lookups apart


def chart_candidates(chart: DataFrame, region: str = REGION) -> DataFrame:
    """Every element of the region's de-duplicated fetches, flattened, with reasons."""
    return flatten_chart_items(chart_items(chart_fetches(chart, region)))


def ingest_chart_videos(chart: DataFrame, region: str = REGION) -> DataFrame:
    """Valid video snapshot rows of the region's landed chart fetches."""
    rows = chart_candidates(chart, region)
    return rows.where(F.size("reasons") == 0).select(*VIDEO_COLUMNS)


def reject_chart_items(chart: DataFrame, region: str = REGION) -> DataFrame:
    """Chart elements that are NULL or give an invalid row, with the failing columns."""
    rows = chart_candidates(chart, region)
    return rows.where(F.size("reasons") > 0).select("response_id", "item_pos", "capture_date",
                                                    "video_id", "reasons")


def ingest_quality_by_response(chart: DataFrame) -> DataFrame:
    """Per landed chart fetch of any region: elements, NULL elements, valid and
    rejected items, and the earlier delivery it duplicates.

    Counting uses higher-order functions on each response's array, so no
    item is exploded or shuffled.
    """
    items = F.coalesce(F.col("items"), F.array())
    day = F.col("capture_date")
    total = F.size(items)
    nulls = F.size(F.filter(items, lambda x: x.isNull()))
    valid = F.size(F.filter(items, lambda x: item_is_valid(x, day)))
    first = F.min("response_id").over(Window.partitionBy("region", "capture_date", "etag"))
    out = chart.select("response_id", "region", "capture_date",
                       total.cast("int").alias("items_total"), nulls.cast("int").alias("items_null"),
                       valid.cast("int").alias("valid"), first.alias("_first"))
    return out.select("response_id", "region", "capture_date", "items_total", "items_null", "valid",
                      (F.col("items_total") - F.col("valid")).cast("int").alias("rejected"),
                      F.when(F.col("_first") != F.col("response_id"), F.col("_first")).alias("duplicate_of"))


def landed_chart_positions(chart: DataFrame, region: str = REGION, n: int = CHART_SIZE) -> DataFrame:
    """Best chart position of each video per capture day over the day's fetches."""
    items = chart_items(chart_fetches(chart, region))
    listed = items.where((F.col("item_pos") <= n) & F.col("item").isNotNull()
                         & F.col("item.id").isNotNull())
    return listed.groupBy("capture_date", F.col("item.id").alias("video_id")).agg(
        F.min("item_pos").alias("best_position"), F.countDistinct("response_id").alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"))


def _daily_positions(chart: DataFrame) -> DataFrame:
    """One row per region, listed video and capture day: best position, channel,
    largest readable view count, and the best position on the previous
    calendar day (NULL when not listed then).

    Items are reduced to one row per video and day before the previous-day
    join, which matches on the shifted day instead of sorting a window.
    """
    regions = chart.withColumn("region", F.upper("region"))
    first = regions.groupBy("region", "capture_date", "etag").agg(F.min("response_id").alias("response_id"))
    items = chart_items(regions.join(first.select("response_id"), "response_id", "left_semi"))
    listed = items.where(F.col("item").isNotNull() & F.col("item.id").isNotNull())
    per_day = listed.groupBy("region", F.col("item.id").alias("video_id"), "capture_date").agg(
        F.min("item_pos").alias("best_position"),
        F.min("item.snippet.channelId").alias("channel_id"),
        F.max(parse_counter(F.col("item.statistics.viewCount"))).alias("video_views"))
    prev = per_day.select("region", "video_id", F.date_add("capture_date", 1).alias("capture_date"),
                          F.col("best_position").alias("prev_position"))
    return per_day.join(prev, ["region", "video_id", "capture_date"], "left")


def video_peak_position_history(chart: DataFrame) -> DataFrame:
    """Per region, video and landed capture day: its best chart position, the views
    the chart reported for it that day (largest readable count), its best
    position on the previous calendar day (NULL when it was not listed) and
    how many places it climbed, to relate rank and views."""
    joined = _daily_positions(chart)
    return joined.select("region", "video_id", "capture_date", "best_position", "prev_position",
                         (F.col("prev_position") - F.col("best_position")).cast("int").alias("climb"),
                         "video_views")


def channel_rank_volatility(chart: DataFrame) -> DataFrame:
    """Per region, channel and Sunday-to-Saturday week of landed fetches: how many
    (video, day) listings it had, its best position, how many listings had a
    position the day before, and the mean number of places those moved (up
    or down), NULL when none did. Steady channels hold the top of the chart;
    volatile ones enter and fall away.

    Listings are reduced per video and day first and then combined map-side
    per (channel, week), so a channel with many listings costs one partial
    row per task.
    """
    rows = _daily_positions(chart).where(F.col("channel_id").isNotNull())
    move = F.abs(F.col("prev_position") - F.col("best_position"))
    return rows.groupBy("region", "channel_id", week_start(F.col("capture_date")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("best_position").alias("best_position"),
        F.count("prev_position").alias("moves"),
        F.avg(move).alias("mean_abs_move"))


def region_overlap_daily(chart: DataFrame) -> DataFrame:
    """Videos listed by the chart fetches of more than one region on the same
    capture day. Region codes are compared upper-cased ('pl' is 'PL');
    duplicate deliveries of a fetch count once."""
    upper = chart.withColumn("region", F.upper("region"))
    first = upper.groupBy("region", "capture_date", "etag").agg(F.min("response_id").alias("response_id"))
    fetches = upper.join(first, ["region", "capture_date", "etag", "response_id"], "left_semi")
    listed = chart_items(fetches).where(F.col("item").isNotNull() & F.col("item.id").isNotNull())
    per = listed.groupBy("capture_date", F.col("item.id").alias("video_id")).agg(
        F.array_sort(F.collect_set("region")).alias("regions"),
        F.min("item_pos").alias("best_position"))
    return per.where(F.size("regions") > 1).select(
        "capture_date", "video_id", "regions", F.size("regions").cast("int").alias("region_count"),
        "best_position")


def duration_seconds_report(chart: DataFrame, include_days: bool = False) -> DataFrame:
    """Seconds of every landed duration text, all regions and deliveries;
    ``include_days`` also counts the week and day part."""
    items = chart_items(chart).where(F.col("item").isNotNull())
    text = F.col("item.contentDetails.duration")
    return items.select("response_id", "item_pos", text.alias("duration"),
                        duration_seconds(text, include_days).alias("seconds"))


def parse_published_times(chart: DataFrame, channel: DataFrame) -> DataFrame:
    """Publication times of every landed video and channel element, in UTC."""
    v = chart_items(chart).where(F.col("item").isNotNull())
    c = channel.select("response_id", F.posexplode("items").alias("_pos", "item")) \
        .where(F.col("item").isNotNull())
    video_raw, channel_raw = F.col("item.snippet.publishedAt"), F.col("item.snippet.publishedAt")
    videos = v.select(F.lit("video").alias("source"), "response_id", "item_pos",
                      video_raw.alias("raw"), parse_video_published(video_raw).alias("published"))
    channels = c.select(F.lit("channel").alias("source"), "response_id",
                        (F.col("_pos") + 1).cast("int").alias("item_pos"),
                        channel_raw.alias("raw"), parse_channel_published(channel_raw).alias("published"))
    return videos.unionByName(channels)


def parse_counters(chart: DataFrame) -> DataFrame:
    """Integer view, like and comment counts of every landed chart element."""
    items = chart_items(chart).where(F.col("item").isNotNull())
    texts = [F.col(f"item.statistics.{k}") for k in ("viewCount", "likeCount", "commentCount")]
    bad = sum((counter_is_bad(t).cast("int") for t in texts[1:]), counter_is_bad(texts[0]).cast("int"))
    return items.select("response_id", "item_pos",
                        parse_counter(texts[0]).alias("views"), parse_counter(texts[1]).alias("likes"),
                        parse_counter(texts[2]).alias("comments"), bad.cast("int").alias("bad_counters"))


@dataclass
class Tracking:
    """Outcome of resolving which channels each landed day must snapshot."""
    tracked: DataFrame            # (capture_date, channel_id)
    tracked_responses: DataFrame  # flattened channel responses of tracked channels
    responses: DataFrame          # every flattened channel response


def landed_days(chart: DataFrame, region: str = REGION) -> list:
    """Capture days present in the region's chart responses, ascending."""
    rows = chart.where(F.col("region") == region).select("capture_date").distinct() \
        .orderBy("capture_date").collect()
    return [r[0] for r in rows]


def resolve_tracking(stored_channels: DataFrame, chart: DataFrame, channel: DataFrame,
                     region: str = REGION, days: list | None = None,
                     charting: DataFrame | None = None) -> Tracking:
    """Tracked channels and their responses for each landed chart day.

    tracked(d) = stored channel ids, plus ids charting validly on d, plus ids
    of valid snapshots accepted on landed days before d. ``charting`` may
    give the (capture_date, channel_id) pairs of valid chart rows already
    written; by default they are derived from ``chart``.

    Solved as a fixed point instead of a walk over the days: each id gets an
    activation day, the first day a valid snapshot of it was accepted, and a
    lookup of a non-stored id is accepted when that id charts that day or
    was activated on an earlier day. Rounds repeat until the accepted set
    stops growing; their number follows the longest chain of ids answering
    for other ids (two rounds when every answer names the id asked for), not
    the number of days. Only lookups of non-stored ids take part in the
    rounds; lookups of stored ids are always tracked.
    """
    spark = chart.sparkSession
    days = landed_days(chart, region) if days is None else sorted(days)
    responses = flatten_channel_responses(channel).withColumn("_valid", F.size("reasons") == 0)
    stored = stored_channels.select(F.col("channel_id").alias("requested_id")).distinct() \
        .withColumn("_stored", F.lit(True))
    on_days = responses.where(F.col("capture_date").isin(days)) if days else responses.limit(0)
    if charting is None:
        charting = ingest_chart_videos(chart, region).select(
            F.col("video_captured_at").alias("capture_date"), "channel_id").distinct()
    # The landed days' lookups (flagged by whether a stored channel asked)
    # and the charting pairs are read several times below, so they are kept, but
    # only with the columns that decide on tracking.
    checkpoint_root(spark)
    flagged = on_days.select(*LOOKUP, "channel_id", "_valid").join(stored, "requested_id", "left").withColumn(
        "_stored", F.coalesce("_stored", F.lit(False))).checkpoint(eager=True)
    charting = charting.checkpoint(eager=True)
    of_stored = flagged.where(F.col("_stored")).drop("_stored")
    of_others = flagged.where(~F.col("_stored")).drop("_stored")
    charted = charting.withColumnRenamed("channel_id", "requested_id")
    base_others = of_others.join(charted, ["capture_date", "requested_id"], "left_semi")
    stored_produced = of_stored.where(F.col("_valid")).select("channel_id", "capture_date")

    def activation(accepted_others: DataFrame) -> DataFrame:
        produced = accepted_others.where(F.col("_valid")).select("channel_id", "capture_date") \
            .unionByName(stored_produced)
        return produced.groupBy("channel_id").agg(F.min("capture_date").alias("_active_from"))

    def later_than_activation(accepted_others: DataFrame) -> DataFrame:
        active = activation(accepted_others).withColumnRenamed("channel_id", "requested_id")
        return of_others.join(active, "requested_id", "inner") \
            .where(F.col("capture_date") > F.col("_active_from")).drop("_active_from")

    accepted = base_others
    while True:
        later = later_than_activation(accepted)
        grown = accepted.unionByName(later).dropDuplicates(["response_id"])
        # Activation days can only move when a newly accepted valid answer
        # names another id than the one asked for; otherwise this round is
        # the fixed point.
        new = later.join(accepted.select("response_id"), "response_id", "left_anti")
        chains = new.where(F.col("_valid") & (F.col("channel_id") != F.col("requested_id"))).limit(1).count()
        if not chains:
            accepted = grown
            break
        accepted = grown.checkpoint(eager=True)
    active = activation(accepted)
    day_list = F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<date>")
    carried = active.select("channel_id", F.explode(
        F.filter(day_list, lambda d: d > F.col("_active_from"))).alias("capture_date"))
    every_day = stored_channels.select("channel_id").distinct().select(
        F.explode(day_list).alias("capture_date"), "channel_id")
    tracked = every_day.unionByName(charting.select("capture_date", "channel_id")) \
        .unionByName(carried.select("capture_date", "channel_id")).distinct()
    tracked_responses = responses.join(of_stored.unionByName(accepted).select(*LOOKUP).distinct(), LOOKUP, "left_semi")
    return Tracking(tracked, tracked_responses, responses)


def tracked_channels(channels: DataFrame, chart: DataFrame, channel: DataFrame,
                     region: str = REGION) -> DataFrame:
    return resolve_tracking(channels, chart, channel, region).tracked


def ingest_channel_snapshots(channels: DataFrame, chart: DataFrame, channel: DataFrame,
                             region: str = REGION, tracking: Tracking | None = None) -> DataFrame:
    """Valid channel snapshot rows from the lookups of tracked channels."""
    t = tracking or resolve_tracking(channels, chart, channel, region)
    return t.tracked_responses.where(F.col("_valid")).select(*CHANNEL_COLUMNS)


def reject_channel_items(channels: DataFrame, chart: DataFrame, channel: DataFrame,
                         region: str = REGION, tracking: Tracking | None = None) -> DataFrame:
    """Tracked lookups that give no valid snapshot, with the failing columns."""
    t = tracking or resolve_tracking(channels, chart, channel, region)
    return t.tracked_responses.where(~F.col("_valid")).select(
        "response_id", "requested_id", "capture_date", "reasons")


def missing_channel_responses(channels: DataFrame, chart: DataFrame, channel: DataFrame,
                              region: str = REGION, tracking: Tracking | None = None) -> DataFrame:
    """Tracked (day, channel) pairs with no landed lookup at all."""
    t = tracking or resolve_tracking(channels, chart, channel, region)
    asked = channel.select("capture_date", F.col("requested_id").alias("channel_id"))
    return t.tracked.join(asked, ["capture_date", "channel_id"], "left_anti")


def untracked_channel_responses(channels: DataFrame, chart: DataFrame, channel: DataFrame,
                                region: str = REGION, tracking: Tracking | None = None) -> DataFrame:
    """Landed lookups that no tracked channel asked for."""
    t = tracking or resolve_tracking(channels, chart, channel, region)
    used = t.tracked_responses.select("response_id")
    return channel.select("response_id", "requested_id", "capture_date").join(
        used, "response_id", "left_anti")


# Jobs over stored tables ---------------------------------------------------

def _landed(spark: SparkSession, root: str):
    return (tables.channels(spark, root), tables.chart_responses(spark, root),
            tables.channel_responses(spark, root))


def ingest_chart_videos_job(spark: SparkSession, root: str, region: str = REGION) -> DataFrame:
    return ingest_chart_videos(tables.chart_responses(spark, root), region)


def reject_chart_items_job(spark: SparkSession, root: str, region: str = REGION) -> DataFrame:
    return reject_chart_items(tables.chart_responses(spark, root), region)


def ingest_quality_by_response_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_quality_by_response(tables.chart_responses(spark, root))


def landed_chart_positions_job(spark: SparkSession, root: str, region: str = REGION) -> DataFrame:
    return landed_chart_positions(tables.chart_responses(spark, root), region)


def video_peak_position_history_job(spark: SparkSession, root: str) -> DataFrame:
    return video_peak_position_history(tables.chart_responses(spark, root))


def channel_rank_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    return channel_rank_volatility(tables.chart_responses(spark, root))


def region_overlap_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return region_overlap_daily(tables.chart_responses(spark, root))


def duration_seconds_job(spark: SparkSession, root: str) -> DataFrame:
    return duration_seconds_report(tables.chart_responses(spark, root))


def parse_published_times_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_published_times(tables.chart_responses(spark, root), tables.channel_responses(spark, root))


def parse_counters_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_counters(tables.chart_responses(spark, root))


def tracked_channels_job(spark: SparkSession, root: str, region: str = REGION) -> DataFrame:
    return tracked_channels(*_landed(spark, root), region)


def ingest_channel_snapshots_job(spark: SparkSession, root: str, region: str = REGION) -> DataFrame:
    return ingest_channel_snapshots(*_landed(spark, root), region)


def reject_channel_items_job(spark: SparkSession, root: str, region: str = REGION) -> DataFrame:
    return reject_channel_items(*_landed(spark, root), region)


def missing_channel_responses_job(spark: SparkSession, root: str, region: str = REGION) -> DataFrame:
    return missing_channel_responses(*_landed(spark, root), region)


def untracked_channel_responses_job(spark: SparkSession, root: str, region: str = REGION) -> DataFrame:
    return untracked_channel_responses(*_landed(spark, root), region)
