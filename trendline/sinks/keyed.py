"""A Parquet table with one row per key, updated in place by key.

Rows lie in partitions by a hash of their key. An update rewrites only the buckets
of the keys it brings, so its cost follows the update and not the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline.session import path_exists, temporary_table
from trendline.sources.tables import table_path

BUCKETS = 64


class KeyedTable:
    """The table ``name`` under ``root``; ``buckets`` is fixed once it has rows."""

    def __init__(self, spark: SparkSession, root: str, name: str, key: str, schema: T.StructType, buckets: int = BUCKETS):
        self.spark, self.key, self.schema, self.buckets = spark, key, schema, buckets
        self.path = table_path(root, name)

    def create(self, rows: DataFrame) -> bool:
        """Fill a table that doesn't exist yet; False if it does."""
        if path_exists(self.spark, self.path):
            return False
        self._write(rows, "errorifexists")
        return True

    def read(self) -> DataFrame:
        return self._rows().select(*self.schema.fieldNames())

    def upsert(self, rows: DataFrame) -> int:
        """Replace the rows that share a key with ``rows``, which has one row per
        key, and add the others; returns how many buckets were rewritten."""
        with temporary_table(rows.select(*self.schema.fieldNames()), "changed-rows") as changed:
            touched = [r[0] for r in changed.select(self._bucket()).distinct().collect()]  # no more than there are buckets
            if touched:
                kept = (self._rows().where(F.col("bucket").isin(touched)).join(changed.select(self.key), self.key, "left_anti")
                        .select(*self.schema.fieldNames()))
                with temporary_table(kept.unionByName(changed), "changed-buckets") as full:
                    self._write(full, "overwrite")
        return len(touched)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int").alias("bucket")

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField("bucket", T.IntegerType())])).parquet(self.path)

    def _write(self, rows: DataFrame, mode: str) -> None:
        (rows.select(*self.schema.fieldNames(), self._bucket()).repartition("bucket").write.mode(mode).partitionBy("bucket")
         .option("partitionOverwriteMode", "dynamic").parquet(self.path))
