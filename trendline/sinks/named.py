"""The project's tables under their configured names in the session's catalog.

Reports can then read a table by name, and Spark prunes its day partitions as it
does for a folder. The files lie in a folder of the caller's choice, so a later
session, whose catalog starts empty, can name them again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline import schemas
from trendline.functions.dates import DEFAULT_AS_OF
from trendline.operators.validation import any_null
from trendline.plans.categories import weekly_top_categories
from trendline.session import fresh_work_dir, path_exists, temporary_table
from trendline.sources import tables


@dataclass(frozen=True)
class TableNames:
    """A dataset and the names of its tables."""
    dataset: str = "video_trends"
    videos: str = "yt_daily_top_videos"
    channels: str = "yt_channel_info"
    categories: str = "categories_names"
    refused: str = "refused_rows"
    report: str = "weekly_top_categories"

    def full(self, name: str) -> str:
        return f"`{self.dataset}`.`{name}`"


REFUSED = T.StructType([T.StructField(n, T.StringType()) for n in ("row", "table_name")])


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, folder: str, partition: str | None = None) -> None:
    """Create a table by name if it doesn't exist; files that ``folder`` holds already become its rows."""
    if spark.catalog.tableExists(name.replace("`", "")):
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    by = f"PARTITIONED BY (`{partition}`)" if partition else ""
    filled = path_exists(spark, folder)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {by} LOCATION '{folder}'")
    if partition and filled:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def create_tables(spark: SparkSession, names: TableNames, folder: str) -> None:
    """The dataset and its tables, where they are absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{names.dataset}`")
    for name, schema, partition in ((names.videos, schemas.VIDEOS, schemas.VIDEO_DAY), (names.channels, schemas.CHANNELS, schemas.CHANNEL_DAY),
                                    (names.categories, schemas.CATEGORIES, None), (names.refused, REFUSED, "table_name")):
        ensure_table(spark, names.full(name), schema, f"{folder}/{name}", partition)


def _overwrite(rows: DataFrame, table: str) -> None:
    """Replace the partitions that ``rows`` touch, or a table without partitions."""
    spark = rows.sparkSession
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def load_history(rows: DataFrame, names: TableNames, name: str, schema: T.StructType, day: str | None = None) -> DataFrame:
    """Move ``rows`` into the table ``name``; each column is required, and a row that
    lacks one is kept as JSON in the table of refused rows.

    With ``day``, the days of ``rows`` are replaced, so the same history can be loaded
    again. Returns the rows loaded, read back by name, and those refused, by day.
    """
    spark, columns = rows.sparkSession, schema.fieldNames()
    rows, incomplete = rows.select(*columns), any_null(columns)
    refused = rows.where(incomplete).select(F.to_json(F.struct(*columns)).alias("row"), F.lit(name).alias("table_name"))
    with temporary_table(refused, "refused-rows") as held:
        if held.isEmpty():
            spark.sql(f"ALTER TABLE {names.full(names.refused)} DROP IF EXISTS PARTITION (table_name = '{name}')")
        _overwrite(held, names.full(names.refused))
    if not day:
        _overwrite(rows.where(~incomplete), names.full(name))
        return spark.createDataFrame([], "day date, rows_loaded long, rows_set_aside long")
    by_day = rows.groupBy(F.col(day).alias("day")).agg(F.count_if(incomplete).alias("rows_set_aside"), F.count_if(~incomplete).alias("whole")).collect()
    _overwrite(rows.where(~incomplete).repartition(day), names.full(name))
    for emptied in (r["day"] for r in by_day if not r["whole"] and r["day"]):  # an earlier history may have filled it
        spark.sql(f"ALTER TABLE {names.full(name)} DROP IF EXISTS PARTITION (`{day}` = DATE'{emptied}')")
    loaded = spark.table(names.full(name)).groupBy(F.col(day).alias("day")).agg(F.count("*").alias("rows_loaded"))
    held = spark.createDataFrame([(r["day"], r["rows_set_aside"]) for r in by_day], "day date, rows_set_aside long")  # one row a day
    return held.join(loaded, "day", "left").select("day", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"), "rows_set_aside")


def load_named_tables(spark: SparkSession, videos: DataFrame, channels: DataFrame, categories: DataFrame, folder: str,
                      names: TableNames = TableNames(), as_of=DEFAULT_AS_OF) -> DataFrame:
    """Create the tables by name and fill them; one row per snapshot table and day.

    The weekly category report is then made from the named tables and becomes one too.
    """
    create_tables(spark, names, folder)
    load_history(categories, names, names.categories, schemas.CATEGORIES)
    parts = [load_history(rows, names, name, schema, day).select(F.lit(name).alias("table_name"), "day", "rows_loaded", "rows_set_aside")
             for rows, name, schema, day in ((videos, names.videos, schemas.VIDEOS, schemas.VIDEO_DAY),
                                             (channels, names.channels, schemas.CHANNELS, schemas.CHANNEL_DAY))]
    report = weekly_top_categories(spark.table(names.full(names.videos)), spark.table(names.full(names.categories)), as_of)
    ensure_table(spark, names.full(names.report), report.schema, f"{folder}/{names.report}")
    _overwrite(report, names.full(names.report))
    return parts[0].unionByName(parts[1])


def load_named_tables_job(spark: SparkSession, root: str, names: TableNames = TableNames(), folder: str | None = None) -> DataFrame:
    return load_named_tables(spark, tables.videos(spark, root), tables.channels(spark, root), tables.categories(spark, root),
                             folder or fresh_work_dir(spark, "named_tables"), names)
