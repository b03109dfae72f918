"""The building blocks the reports compose, each runnable on its own over the
stored tables: landed-response scans and flattening, default filling, the
day, language, week and market filters, the category join, per-channel
counter lookups, market identities, the distinct channel ids an ingest day
starts from, category counts, run-date labels and the post text every
stored day's winners would get.

Each step is the code the reports use, exposed so it can be inspected,
timed and checked on its own. Apart from the chart size a fetch reads, which
is what the scan does, nothing is capped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.functions.dates import DEFAULT_AS_OF, as_date, days_before, utc_day
from trendline.operators.history import daily_max
from trendline.plans.daily import POST_LANGUAGE, daily_top_backfill, post_text
from trendline.plans.growth import MARKET, growth_endpoints, market_identities
from trendline.plans.ingest import CHART_SIZE, REGION, chart_candidates
from trendline.sources import tables
from trendline.sources.landed import (MARKET_NOT_SET, VIDEO_COLUMNS, chart_fetches, chart_items,
                                      flatten_channel_responses)

# Optional landed fields and the value a row gets when the field is absent:
# (column, path inside the item, default as stored).
CHART_DEFAULTS = [("default_language", ("snippet", "defaultLanguage"), ""),
                  ("default_audio_language", ("snippet", "defaultAudioLanguage"), ""),
                  ("video_likes", ("statistics", "likeCount"), "0"),
                  ("video_comments", ("statistics", "commentCount"), "0")]
CHANNEL_DEFAULTS = [("channel_market", ("snippet", "country"), MARKET_NOT_SET)]


def _size_or_zero(array_col: str):
    return F.when(F.col(array_col).isNull(), F.lit(0)).otherwise(F.size(array_col)).cast("int")


# Landed responses ----------------------------------------------------------

def scan_videos(chart: DataFrame, region: str = REGION, n: int = CHART_SIZE) -> DataFrame:
    """The first ``n`` elements of each of the region's chart fetches (a
    fetch delivered twice counts once), with their 1-based position."""
    items = chart_items(chart_fetches(chart, region)).where(F.col("item_pos") <= n)
    return items.select("response_id", "region", "capture_date", "fetched_at", "item_pos",
                        F.col("item")["id"].alias("video_id"), "item")


def scan_channels(responses: DataFrame) -> DataFrame:
    """Each landed channel lookup with its item count and first item, the one
    a snapshot is taken from."""
    first = F.try_element_at(F.col("items"), F.lit(1))
    return responses.select("response_id", "requested_id", "capture_date", "fetched_at",
                            _size_or_zero("items").alias("item_count"),
                            first["id"].alias("channel_id"), first.alias("item"))


def flatten_videos(chart: DataFrame, region: str = REGION) -> DataFrame:
    """Every element of the region's fetches as the 15 video columns, with
    the names of the columns that came out NULL or unparsable."""
    return chart_candidates(chart, region).select("response_id", "item_pos", *VIDEO_COLUMNS,
                                                  "reasons")


def flatten_channels(responses: DataFrame) -> DataFrame:
    """Every landed channel lookup as the 11 channel columns of its first
    item, with the failing column names."""
    return flatten_channel_responses(responses)


def _defaulted(item, specs) -> F.Column:
    """Array of (field, value) for each optional field absent from ``item``."""
    entries = []
    for name, (group, field), default in specs:
        absent = item.isNotNull() & item[group][field].isNull()
        entries.append(F.when(absent, F.struct(F.lit(name).alias("field"),
                                               F.lit(default).alias("value"))))
    return F.array_compact(F.array(*entries))


def fill_defaults(chart: DataFrame, responses: DataFrame, region: str = REGION) -> DataFrame:
    """One row per landed element and optional field that was absent and
    took its default: audio and metadata languages become '', missing like
    and comment counters 0, a missing channel market 'None'. NULL elements
    give no rows (they are rejected whole)."""
    items = chart_items(chart_fetches(chart, region))
    chart_rows = items.select(F.lit("chart").alias("source"), "response_id", "item_pos",
                              F.explode(_defaulted(F.col("item"), CHART_DEFAULTS)).alias("d"))
    first = F.try_element_at(F.col("items"), F.lit(1))
    channel_rows = responses.select(F.lit("channel").alias("source"), "response_id",
                                    F.lit(1).alias("item_pos"),
                                    F.explode(_defaulted(first, CHANNEL_DEFAULTS)).alias("d"))
    return chart_rows.unionByName(channel_rows).select(
        "source", "response_id", "item_pos", F.col("d.field").alias("field"),
        F.col("d.value").alias("value"))


def stamp_capture_date(chart: DataFrame, responses: DataFrame) -> DataFrame:
    """Every landed response with the day its rows are stamped with (its
    landing day, not the fetch time) beside the UTC day it was fetched."""
    def stamped(df: DataFrame, source: str) -> DataFrame:
        fetch_day = utc_day(F.col("fetched_at"))
        return df.select(F.lit(source).alias("source"), "response_id", "fetched_at",
                         F.col("capture_date").alias("stamped_day"), fetch_day.alias("fetch_day"),
                         F.datediff(fetch_day, F.col("capture_date")).alias("days_after"))
    return stamped(chart, "chart").unionByName(stamped(responses, "channel"))


# Filters ---------------------------------------------------------------------

def filter_day(videos: DataFrame, as_of=DEFAULT_AS_OF, lag: int = 1) -> DataFrame:
    """Video snapshots of the run date minus ``lag`` days (D-1 for the daily
    report); the day filter prunes the scan."""
    return videos.where(F.col("video_captured_at") == days_before(as_of, lag))


def filter_language(videos: DataFrame, as_of=DEFAULT_AS_OF, language: str = POST_LANGUAGE) -> DataFrame:
    """D-1 snapshots whose audio language code is exactly ``language``;
    regional variants such as 'pl-PL' and the empty code do not match."""
    return filter_day(videos, as_of).where(F.col("default_audio_language") == language)


def filter_trailing_week(videos: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Video snapshots from D-``days`` to D-1, both inclusive."""
    return videos.where(F.col("video_captured_at").between(days_before(as_of, days),
                                                           days_before(as_of, 1)))


def filter_market(channels: DataFrame, market: str = MARKET) -> DataFrame:
    """Channel snapshots whose market code is exactly ``market``."""
    return channels.where(F.col("channel_market") == market)


# Joins and aggregates ------------------------------------------------------

def join_categories(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Every video snapshot with its category name, NULL for unknown ids.

    Both keys are compared as text. The dimension is small, so Spark's
    size-checked broadcast keeps the large side where it is.
    """
    lookup = categories.select(F.col("category_id").cast("string").alias("_cid"), "category_name")
    joined = videos.join(lookup, videos["video_category_id"].cast("string") == F.col("_cid"), "left")
    return joined.select(*videos.columns, "category_name")


def count_by_category(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Chart appearances per category name over the whole history; ids that
    share a name merge and unknown ids form the NULL group.

    Rows are counted per id before the dimension join, so the shuffle carries
    one row per id and task whatever the table size.
    """
    per_id = videos.groupBy("video_category_id").agg(F.count(F.lit(1)).alias("n"))
    lookup = categories.select(F.col("category_id").alias("video_category_id"), "category_name")
    named = per_id.join(lookup, "video_category_id", "left")
    return named.groupBy("category_name").agg(F.sum("n").cast("long").alias("occurrences"))


def drop_null_labels(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """The category counts without the group of unknown ids."""
    return count_by_category(videos, categories).where(F.col("category_name").isNotNull())


def max_counter_on_day(channels: DataFrame) -> DataFrame:
    """Largest lifetime views and subscribers per channel and snapshot day,
    absorbing same-day duplicates."""
    return daily_max(channels, "channel_id", "updated_at", ["total_views", "channel_subs"],
                     [F.count(F.lit(1)).alias("snapshots")])


def lookup_endpoints(channels: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per channel with a snapshot on D-7 or D-1: both counters on each day
    (NULL where the day is missing) and their change, NULL unless both ends
    exist."""
    ends = growth_endpoints(channels, as_of, ["total_views", "channel_subs"])
    return ends.select(
        "channel_id", "total_views_start", "total_views_end",
        (F.col("total_views_end") - F.col("total_views_start")).alias("views_difference"),
        "channel_subs_start", "channel_subs_end",
        (F.col("channel_subs_end") - F.col("channel_subs_start")).alias("subs_difference"))


def channel_identities(channels: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct (id, name, logo) among the market's snapshots up to the run date."""
    return market_identities(channels, as_of)


def distinct_channels(videos: DataFrame, channels: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Channel ids an ingest of D-1 starts from: those with an earlier stored
    snapshot and those charting that day, each with where it was found."""
    day = days_before(as_of, 1)
    history = (channels.where(F.col("updated_at") < day).select("channel_id").distinct()
               .withColumn("in_history", F.lit(True)))
    charting = (videos.where(F.col("video_captured_at") == day).select("channel_id").distinct()
                .withColumn("on_chart", F.lit(True)))
    both = history.join(charting, "channel_id", "full")
    return both.select("channel_id", F.coalesce("in_history", F.lit(False)).alias("in_history"),
                       F.coalesce("on_chart", F.lit(False)).alias("on_chart"))


# Labels and texts ----------------------------------------------------------

def format_dates(videos: DataFrame) -> DataFrame:
    """For each stored capture day taken as a run date D: D-1 and D-7, the
    ISO text of D-1 used to pick the daily rows, and the 'dd.MM.yyyy -
    dd.MM.yyyy' label from D-7 to D used in weekly captions."""
    days = videos.groupBy(F.col("video_captured_at").alias("as_of")).agg(F.count(F.lit(1)).alias("rows"))
    d = F.col("as_of")
    label = F.concat_ws(" - ", F.date_format(F.date_sub(d, 7), "dd.MM.yyyy"),
                        F.date_format(d, "dd.MM.yyyy"))
    return days.select("as_of", F.date_sub(d, 1).alias("day_before"),
                       F.date_sub(d, 7).alias("week_before"),
                       F.date_format(F.date_sub(d, 1), "yyyy-MM-dd").alias("day_text"),
                       label.alias("range_label"))


def daily_post_text(videos: DataFrame, categories: DataFrame, channels: DataFrame) -> DataFrame:
    """The post each stored day's best Polish-audio video per category would
    get, ranked within its day, with the channel name the next day's run
    would see."""
    winners = daily_top_backfill(videos, categories, channels)
    return winners.select("video_captured_at", "day_rank", "category_name", "video_id",
                          post_text(F.col("category_name"), F.col("video_title"),
                                    F.col("video_views"), F.col("channel_name"),
                                    F.col("video_id")).alias("text"))


# Jobs over stored tables ---------------------------------------------------

def scan_videos_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_videos(tables.chart_responses(spark, root))


def scan_channels_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_channels(tables.channel_responses(spark, root))


def scan_table_job(spark: SparkSession, root: str, name: str = tables.VIDEOS) -> DataFrame:
    return tables.read_table(spark, root, name)


def flatten_videos_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_videos(tables.chart_responses(spark, root))


def flatten_channels_job(spark: SparkSession, root: str) -> DataFrame:
    return flatten_channels(tables.channel_responses(spark, root))


def fill_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    return fill_defaults(tables.chart_responses(spark, root), tables.channel_responses(spark, root))


def stamp_capture_date_job(spark: SparkSession, root: str) -> DataFrame:
    return stamp_capture_date(tables.chart_responses(spark, root),
                              tables.channel_responses(spark, root))


def filter_day_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return filter_day(tables.videos(spark, root), as_date(as_of))


def filter_language_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return filter_language(tables.videos(spark, root), as_date(as_of))


def filter_trailing_week_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return filter_trailing_week(tables.videos(spark, root), as_date(as_of))


def filter_market_job(spark: SparkSession, root: str) -> DataFrame:
    return filter_market(tables.channels(spark, root))


def join_categories_job(spark: SparkSession, root: str) -> DataFrame:
    return join_categories(tables.videos(spark, root), tables.categories(spark, root))


def count_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return count_by_category(tables.videos(spark, root), tables.categories(spark, root))


def drop_null_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return drop_null_labels(tables.videos(spark, root), tables.categories(spark, root))


def max_counter_on_day_job(spark: SparkSession, root: str) -> DataFrame:
    return max_counter_on_day(tables.channels(spark, root))


def lookup_endpoints_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return lookup_endpoints(tables.channels(spark, root), as_of)


def channel_identities_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return channel_identities(tables.channels(spark, root), as_of)


def distinct_channels_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return distinct_channels(tables.videos(spark, root), tables.channels(spark, root), as_of)


def format_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return format_dates(tables.videos(spark, root))


def daily_post_text_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_post_text(tables.videos(spark, root), tables.categories(spark, root),
                           tables.channels(spark, root))
