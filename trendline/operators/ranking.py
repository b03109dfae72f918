"""Top rows per group and exact ranks, safe for very large groups.

``top_row_per_group`` is an aggregate, not a window: it folds each group to
one row with ``min(struct(...))``, which Spark combines map-side, so a key
holding a large share of all rows never lands in one task whole.

``rank_within`` numbers rows inside groups of any size with a range
partition, per-partition counts and prefix offsets, instead of a window that
would sort a whole group in one task. ``rank_small`` is the plain window form
for groups whose size is bounded by a dimension (categories, top-k lists).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendline.session import fresh_work_dir


@dataclass(frozen=True)
class Order:
    """One sort key: a column name, direction and where NULLs go."""
    column: str
    descending: bool = False
    nulls_first: bool | None = None  # default: first when ascending, last when descending

    def spark(self) -> Column:
        c = F.col(self.column)
        first = self.nulls_first if self.nulls_first is not None else not self.descending
        if self.descending:
            return c.desc_nulls_first() if first else c.desc_nulls_last()
        return c.asc_nulls_first() if first else c.asc_nulls_last()


def asc(column: str, nulls_first: bool | None = None) -> Order:
    return Order(column, False, nulls_first)


def desc(column: str, nulls_first: bool | None = None) -> Order:
    return Order(column, True, nulls_first)


def _min_key(order: Order, dtype: str) -> list[Column]:
    """Struct fields whose ascending minimum realises ``order``."""
    c = F.col(order.column)
    first = order.nulls_first if order.nulls_first is not None else not order.descending
    null_flag = c.isNotNull() if first else c.isNull()
    if not order.descending:
        return [null_flag, c]
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        flipped = F.bitwise_not(c)
    elif dtype == "date":
        flipped = F.bitwise_not(F.unix_date(c))
    elif dtype.startswith("timestamp"):
        flipped = F.bitwise_not(F.unix_micros(c))
    elif dtype in ("double", "float"):
        flipped = -c
    else:
        raise TypeError(f"descending order on {dtype} column {order.column!r} is not supported")
    return [null_flag, flipped]


def top_row_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Order],
                      payload: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the first row under ``order``, with ``payload`` columns.

    Rows tied on every order column are resolved by the payload values, so the
    choice is deterministic whatever the partitioning.
    """
    types = dict(df.dtypes)
    fields = []
    for i, o in enumerate(order):
        null_flag, value = _min_key(o, types[o.column])
        fields += [null_flag.alias(f"_o{i}n"), value.alias(f"_o{i}v")]
    names = list(dict.fromkeys([o.column for o in order] + list(payload)))
    fields += [F.col(n).alias(f"_p_{n}") for n in names if n not in keys]
    best = F.min(F.struct(*fields)).alias("_best")
    out = df.groupBy(*keys).agg(best, *extra_aggs)
    picked = [F.col(f"_best._p_{n}").alias(n) for n in names if n not in keys]
    rest = [c for c in out.columns if c not in set(keys) | {"_best"}]
    return out.select(*keys, *picked, *rest)


def rank_small(df: DataFrame, partition: Sequence[str], order: Sequence[Order],
               name: str = "rank") -> DataFrame:
    """row_number() for groups already bounded in size (a dimension or a top-k)."""
    w = Window.partitionBy(*partition).orderBy(*[o.spark() for o in order]) if partition \
        else Window.orderBy(*[o.spark() for o in order])
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Order],
                name: str = "rank") -> DataFrame:
    """Exact row_number() inside groups of any size.

    Rows are range-partitioned on (partition, order) and sorted inside each
    partition, so a big group spreads over many tasks. Each task's position of
    a row plus the count of the group's rows in earlier partitions gives its
    rank. The rows are laid out once and written to the shared work folder with
    their places, because Spark may lay out each use of a range partition
    differently. ``order`` must be a total order within a group for ranks to be
    stable across retries.
    """
    sort_cols = [F.col(c).asc_nulls_first() for c in partition] + [o.spark() for o in order]
    laid = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    tagged = (laid.withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    path = fresh_work_dir(df.sparkSession, "ranked")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    counts = tagged.groupBy(*partition, "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*partition).orderBy("_pid") \
        .rowsBetween(Window.unboundedPreceding, -1) if partition else \
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    keys = list(partition) + ["_pid"]
    ranked = tagged.join(offsets.select(*keys, "_offset", "_first"), keys, "inner")
    ranked = ranked.withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int"))
    return ranked.drop("_pid", "_pos", "_offset", "_first")


def exact_median(df: DataFrame, partition: Sequence[str], value: str) -> DataFrame:
    """Exact ``median`` of ``value`` and number of ``rows`` per group, for groups of any size.

    Of an even number of rows it is the mean of the two middle ones. Rows without a
    value don't count.
    """
    rows = df.where(F.col(value).isNotNull()).select(*partition, value)
    ranked = rank_within(rows, partition, [asc(value)], "_rank")
    sizes = ranked.groupBy(*partition).agg(F.count(F.lit(1)).alias("rows"))
    middle = ranked.join(sizes, list(partition)).where((2 * F.col("_rank")).between(F.col("rows"), F.col("rows") + 2))
    return middle.groupBy(*partition, "rows").agg(F.avg(F.col(value).cast("double")).alias("median"))


def top_k(df: DataFrame, order: Sequence[Order], k: int, name: str = "rank",
          start: int = 1) -> DataFrame:
    """The first ``k`` rows under ``order``, numbered from ``start``.

    Spark plans ``orderBy().limit()`` as a distributed take-ordered, so only
    ``k`` rows per task reach the final merge.
    """
    cols = [o.spark() for o in order]
    head = df.orderBy(*cols).limit(k)
    return head.withColumn(
        name, (F.row_number().over(Window.orderBy(*cols)) + (start - 1)).cast("int"))


def top_k_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Order],
                    k: int, name: str = "rank") -> DataFrame:
    """First ``k`` rows of each group; Spark inserts a group limit before the shuffle."""
    w = Window.partitionBy(*partition).orderBy(*[o.spark() for o in order])
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)
