"""Stored tables, one Parquet dataset per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VIDEOS = "daily_top_videos"
CHANNELS = "channel_info"
CATEGORIES = "video_categories"
CHART_RESPONSES = "chart_responses"
CHANNEL_RESPONSES = "channel_responses"
POST_RECEIPTS = "post_receipts"
UPLOAD_RECEIPTS = "upload_receipts"
CATEGORY_RESPONSES = "category_responses"

# Partition columns by which writers lay tables out; they aren't part of a row.
LAYOUT_COLUMNS = ("origin", "bucket")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(root, name)).drop(*LAYOUT_COLUMNS)


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table as a stream of its rows, present and future.

    A pattern in place of the plain path lets the table be a single file too; its
    partition columns are then found by the folder above it.
    """
    schema = spark.read.parquet(table_path(root, name)).schema
    return (spark.readStream.schema(schema).option("basePath", root)
            .parquet(table_path(root, f"{{{name}}}")).drop(*LAYOUT_COLUMNS))


def videos(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, VIDEOS)


def channels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHANNELS)


def categories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATEGORIES)


def chart_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHART_RESPONSES)


def channel_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHANNEL_RESPONSES)


def post_receipts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, POST_RECEIPTS)


def upload_receipts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, UPLOAD_RECEIPTS)


def category_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATEGORY_RESPONSES)
