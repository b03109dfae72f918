"""The stored category dimension, kept up to date from landed category lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline import schemas
from trendline.session import fresh_work_dir
from trendline.sinks.keyed import KeyedTable
from trendline.sources import tables
from trendline.sources.categories import listed_categories


def category_table(spark: SparkSession, root: str) -> KeyedTable:
    """The dimension under ``root``, where the reports look for it."""
    return KeyedTable(spark, root, tables.CATEGORIES, "category_id", schemas.LISTED_CATEGORIES, buckets=1)


def refresh_categories(table: KeyedTable, responses: DataFrame, region: str = "PL") -> DataFrame:
    """Give each listed category its newest name and add new ones.

    Only a list newer than the one a stored name came from changes it, so
    repeated and late lists do no harm. Categories that newer lists leave out stay,
    since stored videos use them.
    """
    stored = table.read().select("category_id", F.col("listed_on").alias("_on"), F.col("listed_by").alias("_by"))
    newer = F.col("_on").isNull() | (F.struct("listed_on", "listed_by") > F.struct("_on", "_by"))
    table.upsert(listed_categories(responses, region).join(stored, "category_id", "left").where(newer))
    return table.read().drop("listed_by")


def refresh_categories_job(spark: SparkSession, root: str, region: str = "PL", store_root: str | None = None) -> DataFrame:
    """Refresh the dimension at ``store_root``, by default a new one; it starts from the one under ``root``."""
    table = category_table(spark, store_root or fresh_work_dir(spark, "categories"))
    table.create(tables.categories(spark, root).select("category_id", "category_name", "assignable", F.lit(None).cast("date").alias("listed_on"),
                                                       F.lit(None).cast("long").alias("listed_by")))
    return refresh_categories(table, tables.category_responses(spark, root), region)
