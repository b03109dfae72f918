"""Text rendering over whole tables: compact view and tick labels, bold
titles, hashtags and wrapped chart labels, one row per distinct input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.functions.numbers import compact_ticks as ticks
from trendline.functions.numbers import compact_views as views
from trendline.functions.text import (bold_text, category_hashtag, channel_hashtag,
                                      fold_diacritics, words, wrap_label)
from trendline.sources import tables


def compact_views(videos: DataFrame) -> DataFrame:
    """Every distinct view count in the short form used by daily posts."""
    return videos.select("video_views").distinct().select(
        "video_views", views(F.col("video_views")).alias("label"))


def compact_ticks(channels: DataFrame) -> DataFrame:
    """Every distinct lifetime view count in the growth-chart axis form."""
    return channels.select("total_views").distinct().select(
        "total_views", ticks(F.col("total_views")).alias("label"))


def bold_titles(videos: DataFrame) -> DataFrame:
    """Every distinct title with Polish lower-case letters folded, then in bold."""
    folded = fold_diacritics(F.col("video_title"))
    return videos.select("video_title").distinct().select(
        "video_title", folded.alias("folded"), bold_text(folded).alias("bold"))


def hashtags(categories: DataFrame, channels: DataFrame) -> DataFrame:
    """Category and channel hashtags for every distinct known name."""
    cats = categories.select(F.col("category_name").alias("name")).distinct().select(
        F.lit("category").alias("kind"), "name", category_hashtag(F.col("name")).alias("hashtag"))
    chans = channels.select(F.col("channel_name").alias("name")).distinct().select(
        F.lit("channel").alias("kind"), "name", channel_hashtag(F.col("name")).alias("hashtag"))
    return cats.unionByName(chans)


def wrap_labels(channels: DataFrame) -> DataFrame:
    """Every distinct channel name as one word per line, with its word count."""
    return channels.select("channel_name").distinct().select(
        "channel_name", wrap_label(F.col("channel_name")).alias("label"),
        F.size(words(F.col("channel_name"))).cast("int").alias("words"))


def compact_views_job(spark: SparkSession, root: str) -> DataFrame:
    return compact_views(tables.videos(spark, root))


def compact_ticks_job(spark: SparkSession, root: str) -> DataFrame:
    return compact_ticks(tables.channels(spark, root))


def bold_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return bold_titles(tables.videos(spark, root))


def hashtags_job(spark: SparkSession, root: str) -> DataFrame:
    return hashtags(tables.categories(spark, root), tables.channels(spark, root))


def wrap_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return wrap_labels(tables.channels(spark, root))
