"""Landed API responses: chart fetches and channel lookups, flattened into
snapshot rows with the reasons a row is invalid.

Field extraction is written against an item ``Column``, so the same rules
serve an exploded item and a lambda variable inside a higher-order function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.functions.parsing import (duration_seconds, parse_channel_published,
                                         parse_counter, parse_video_published)
from trendline.operators.validation import failing_columns

VIDEO_COLUMNS = ["video_id", "kind", "live_broadcast", "channel_id", "video_category_id",
                 "video_title", "video_description", "default_language", "default_audio_language",
                 "video_published", "video_duration", "video_views", "video_likes",
                 "video_comments", "video_captured_at"]
CHANNEL_COLUMNS = ["channel_id", "channel_name", "kind", "channel_published", "channel_logo_url",
                   "total_views", "channel_market", "channel_subs", "channel_videos",
                   "channel_description", "updated_at"]
MARKET_NOT_SET = "None"


def _optional_counter(text: Column) -> Column:
    """Absent counters become 0; present text must be an integer."""
    return F.when(text.isNull(), F.lit(0).cast("long")).otherwise(parse_counter(text))


def video_fields(item: Column, capture_date: Column) -> dict[str, Column]:
    """The 15 video snapshot columns of one chart item."""
    snippet, stats = item["snippet"], item["statistics"]
    return {
        "video_id": item["id"],
        "kind": item["kind"],
        "live_broadcast": snippet["liveBroadcastContent"],
        "channel_id": snippet["channelId"],
        "video_category_id": snippet["categoryId"],
        "video_title": snippet["title"],
        "video_description": snippet["description"],
        "default_language": F.coalesce(snippet["defaultLanguage"], F.lit("")),
        "default_audio_language": F.coalesce(snippet["defaultAudioLanguage"], F.lit("")),
        "video_published": parse_video_published(snippet["publishedAt"]),
        "video_duration": duration_seconds(item["contentDetails"]["duration"]),
        "video_views": parse_counter(stats["viewCount"]),
        "video_likes": _optional_counter(stats["likeCount"]),
        "video_comments": _optional_counter(stats["commentCount"]),
        "video_captured_at": capture_date,
    }


def channel_fields(item: Column, capture_date: Column) -> dict[str, Column]:
    """The 11 channel snapshot columns of one channel item."""
    snippet, stats = item["snippet"], item["statistics"]
    return {
        "channel_id": item["id"],
        "channel_name": snippet["title"],
        "kind": item["kind"],
        "channel_published": parse_channel_published(snippet["publishedAt"]),
        "channel_logo_url": snippet["thumbnails"]["medium"]["url"],
        "total_views": parse_counter(stats["viewCount"]),
        "channel_market": F.coalesce(snippet["country"], F.lit(MARKET_NOT_SET)),
        "channel_subs": parse_counter(stats["subscriberCount"]),
        "channel_videos": parse_counter(stats["videoCount"]),
        "channel_description": snippet["description"],
        "updated_at": capture_date,
    }


def item_reasons(item: Column, fields: dict[str, Column]) -> Column:
    """['item'] for a NULL element, else the names of NULL or unparsable columns."""
    return F.when(item.isNull(), F.array(F.lit("item"))).otherwise(
        failing_columns([(name, value.isNull()) for name, value in fields.items()]))


def item_is_valid(item: Column, capture_date: Column) -> Column:
    """True when a chart item gives a row with no NULL column."""
    cond = item.isNotNull()
    for value in video_fields(item, capture_date).values():
        cond = cond & value.isNotNull()
    return cond


def chart_fetches(chart: DataFrame, region: str) -> DataFrame:
    """One region's chart responses with duplicate deliveries collapsed.

    Several responses with the same capture day and etag are one fetch
    delivered twice; the smallest response_id is kept.
    """
    of_region = chart.where(F.col("region") == region)
    first = of_region.groupBy("capture_date", "etag").agg(F.min("response_id").alias("response_id"))
    return of_region.join(first, ["capture_date", "etag", "response_id"], "left_semi")


def chart_items(chart: DataFrame) -> DataFrame:
    """One row per element of ``items`` with its 1-based position; NULL or
    empty arrays give none, NULL elements are kept."""
    return chart.select("response_id", "region", "capture_date", "fetched_at",
                        F.posexplode("items").alias("_pos", "item")) \
        .withColumn("item_pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


def flatten_chart_items(items: DataFrame) -> DataFrame:
    """Video columns plus ``reasons`` for every chart element."""
    fields = video_fields(F.col("item"), F.col("capture_date"))
    return items.select("response_id", "item_pos", "capture_date",
                        *[v.alias(k) for k, v in fields.items()],
                        item_reasons(F.col("item"), fields).alias("reasons"))


def flatten_channel_responses(responses: DataFrame) -> DataFrame:
    """Channel columns of each response's first item plus ``reasons``.

    A NULL or empty ``items`` or a NULL first element gives ['item'].
    """
    first = F.try_element_at(F.col("items"), F.lit(1))
    fields = channel_fields(first, F.col("capture_date"))
    return responses.select("response_id", "requested_id", "capture_date", "fetched_at",
                            *[v.alias(k) for k, v in fields.items()],
                            item_reasons(first, fields).alias("reasons"))
