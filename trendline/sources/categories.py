"""Landed category lists: which name each category id has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.operators.ranking import asc, desc, top_row_per_group
from trendline.sources import tables


def listed_categories(responses: DataFrame, region: str = "PL") -> DataFrame:
    """The newest name of every category id in the region's lists.

    A list is newer by its capture day, then by its response id; when it arrived
    doesn't matter. Elements without an id or a title don't count; of several
    titles for an id in one list, the smallest does.
    """
    items = (responses.where(F.col("region") == region)
             .select(F.col("capture_date").alias("listed_on"), F.col("response_id").alias("listed_by"), F.explode("items").alias("item")))
    flat = items.select("listed_on", "listed_by", F.col("item.id").alias("category_id"),
                        F.col("item.snippet.title").alias("category_name"),
                        F.col("item.snippet.assignable").alias("assignable")).dropna(subset=["category_id", "category_name"])
    return top_row_per_group(flat, ["category_id"], [desc("listed_on"), desc("listed_by"), asc("category_name")], ["assignable"])


def scan_categories(responses: DataFrame, region: str = "PL") -> DataFrame:
    """The category dimension as the region's landed lists give it."""
    return listed_categories(responses, region).select("category_id", "category_name", "assignable")


def scan_categories_job(spark: SparkSession, root: str, region: str = "PL") -> DataFrame:
    return scan_categories(tables.category_responses(spark, root), region)
