"""A folder of Parquet tables, each partitioned by a day column and by the origin
of its rows.

The rows that a load derives from landed responses lie in partitions of their own,
beside those that were appended in other ways. Repeating the load of a day thus
overwrites only what loads wrote for that day, and every other row stays. Writes go
through Spark's commit protocol, so a lost executor's task is retried without
leaving partial files behind, and a write that was stopped can simply run again.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline.session import path_exists, temporary_table
from trendline.sources.tables import table_path

APPEND = "append"
REPLACE_DAY = "replace_day"
APPENDED, LOADED = "appended", "loaded"  # origins of rows


class SnapshotStore:
    """Day-partitioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, tuple[T.StructType, str]] = {}

    def path(self, name: str) -> str:
        """Where the reports look for the table too, so they can run over a store."""
        return table_path(self.root, name)

    def ensure(self, name: str, schema: T.StructType, day: str) -> None:
        """Create the table with its fixed schema if it does not exist."""
        self._schemas[name] = (schema, day)
        if not path_exists(self.spark, self.path(name)):
            empty = self.spark.createDataFrame([], schema)
            self._writer(empty, name, APPENDED).mode("ignore").parquet(self.path(name))

    def seed(self, name: str, rows: DataFrame, schema: T.StructType, day: str) -> None:
        """Create a table holding ``rows`` (used to start a store from an export)."""
        self._schemas[name] = (schema, day)
        self._writer(rows.select(*schema.fieldNames()), name, APPENDED).mode("overwrite").parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self._rows(name).select(*self._schemas[name][0].fieldNames())

    def loaded(self, name: str, days: Sequence) -> DataFrame:
        """What the latest load of each of ``days`` wrote."""
        schema, day = self._schemas[name]
        return self._rows(name).where((F.col("origin") == LOADED) & F.col(day).isin(list(days))).select(*schema.fieldNames())

    def before_loads(self, name: str, first_day) -> DataFrame:
        """The table without what loads wrote for ``first_day`` and later."""
        schema, day = self._schemas[name]
        later = (F.col("origin") == LOADED) & (F.col(day) >= F.lit(first_day))
        return self._rows(name).where(~later).select(*schema.fieldNames())

    def write(self, df: DataFrame, name: str, mode: str = APPEND, cluster_by: Sequence[str] = ()) -> None:
        """Append rows, or make them the whole content of the days they touch."""
        schema, day = self._schemas[name]
        rows = df.select(*schema.fieldNames())
        if mode == APPEND:
            self._writer(rows, name, APPENDED, cluster_by).mode("append").parquet(self.path(name))
        elif mode == REPLACE_DAY:
            days = [r[0] for r in rows.select(day).distinct().collect()]
            self._overwrite(rows, name, APPENDED, cluster_by)
            self._empty(name, [part for part in self._parts(name, days) if part[1] != APPENDED])
        else:
            raise ValueError(f"unknown write mode {mode!r}")

    def load(self, rows: DataFrame, name: str, days: Sequence, cluster_by: Sequence[str] = ()) -> None:
        """Make ``rows`` all that loads have written for ``days``, also for days
        without a row; appended rows of those days stay."""
        schema, day = self._schemas[name]
        seen = Observation()
        of_days = rows.select(*schema.fieldNames()).where(F.col(day).isin(list(days))).observe(
            seen, *[F.count_if(F.col(day) == F.lit(d)).alias(str(d)) for d in days])
        self._overwrite(of_days, name, LOADED, cluster_by)
        filled = seen.get
        self._empty(name, [part for part in self._parts(name, days) if part[1] == LOADED and not filled.get(str(part[0]))])

    def replace_days(self, rows: DataFrame, name: str, days: Sequence) -> None:
        """Make ``rows`` the whole content of ``days``, also of days without a row."""
        self.load(rows, name, days)
        self._empty(name, [part for part in self._parts(name, days) if part[1] != LOADED])

    def remove(self, name: str, key: str, gone: DataFrame, cluster_by: Sequence[str] = ()) -> DataFrame:
        """Delete every row whose ``key`` is in ``gone``; rewrites only the
        partitions that hold such rows.

        Returns ``day``, ``rows_before`` and ``rows_removed`` for every day that had rows.
        """
        schema, day = self._schemas[name]
        keys = gone.select(key).distinct().withColumn("_gone", F.lit(True))
        found = (self._rows(name).select(key, day, "origin").join(keys, key, "left").groupBy(day, "origin")
                 .agg(F.count("*").alias("before"), F.count("_gone").alias("removed")).collect())  # one row for each partition
        touched = [(r[day], r["origin"]) for r in found if r["removed"]]
        for origin in {o for _, o in touched}:
            days = [d for d, o in touched if o == origin]
            rest = self._rows(name).where((F.col("origin") == origin) & F.col(day).isin(days)).join(keys, key, "left_anti")
            with temporary_table(rest.select(*schema.fieldNames()), f"{name}-kept") as kept:
                self._overwrite(kept, name, origin, cluster_by)
        self._empty(name, [(r[day], r["origin"]) for r in found if r["removed"] == r["before"]])
        return (self.spark.createDataFrame([(r[day], r["before"], r["removed"]) for r in found], "day date, before long, removed long")
                .groupBy("day").agg(F.sum("before").alias("rows_before"), F.sum("removed").alias("rows_removed")))

    def _rows(self, name: str) -> DataFrame:
        schema, _ = self._schemas[name]
        return self.spark.read.schema(T.StructType([*schema.fields, T.StructField("origin", T.StringType())])).parquet(self.path(name))

    def _writer(self, rows: DataFrame, name: str, origin: str, cluster_by: Sequence[str] = ()):
        """Rows sorted inside each task, so that every file follows the table's declared clustering."""
        _, day = self._schemas[name]
        out = rows.sortWithinPartitions(day, *cluster_by) if cluster_by else rows
        return out.withColumn("origin", F.lit(origin)).write.partitionBy(day, "origin")

    def _overwrite(self, rows: DataFrame, name: str, origin: str, cluster_by: Sequence[str] = ()) -> None:
        (self._writer(rows, name, origin, cluster_by).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(self.path(name)))

    def _parts(self, name: str, days: Sequence) -> list[tuple]:
        """Day and origin of the partitions that hold rows of ``days``."""
        _, day = self._schemas[name]
        return [tuple(r) for r in self._rows(name).where(F.col(day).isin(list(days))).select(day, "origin").distinct().collect()]

    def _empty(self, name: str, parts: Iterable[tuple]) -> None:
        schema, day = self._schemas[name]
        without_day = T.StructType([f for f in schema.fields if f.name != day])
        for d, origin in parts:
            self.spark.createDataFrame([], without_day).write.mode("overwrite").parquet(f"{self.path(name)}/{day}={d}/origin={origin}")


def clustered_rewrite(source: DataFrame, target: str, day: str, cluster_by: Sequence[str],
                      partitions: int | None = None) -> None:
    """Rewrite a table partitioned by ``day`` with files ordered by ``cluster_by``.

    A range partition on (day, *cluster_by) gives each task a contiguous key
    range, so inside each day folder the files cover disjoint, ordered
    ranges and each file is sorted.
    """
    keys = [F.col(day)] + [F.col(c) for c in cluster_by]
    laid = source.repartitionByRange(partitions, *keys) if partitions else source.repartitionByRange(*keys)
    laid.sortWithinPartitions(*keys).write.mode("overwrite").partitionBy(day).parquet(target)
