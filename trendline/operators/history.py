"""Per-entity history helpers over snapshot tables: daily reduction,
previous-day lookups and streaks of consecutive days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_max(df: DataFrame, key: str, day: str, metrics: Sequence[str],
              extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per (key, day) with the largest value of each metric that day."""
    return df.groupBy(key, day).agg(*[F.max(m).alias(m) for m in metrics], *extra_aggs)


def with_previous(df: DataFrame, key: str, day: str, columns: Sequence[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add the previous snapshot day of the same key and its column values.

    ``df`` must hold one row per (key, day); the window per key is bounded by
    the key's number of snapshot days.
    """
    w = Window.partitionBy(key).orderBy(day)
    out = df.withColumn(f"{prefix}day", F.lag(day).over(w))
    for c in columns:
        out = out.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    return out


def calendar_previous(df: DataFrame, key: str, day: str, columns: Sequence[str],
                      prefix: str = "prev_") -> DataFrame:
    """Join each (key, day) row to the same key's row of the previous calendar day."""
    prev = df.select(F.col(key), F.date_add(F.col(day), 1).alias(day),
                     *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    return df.join(prev, [key, day], "left")


def day_streaks(df: DataFrame, key: str, day: str) -> DataFrame:
    """Add ``_streak``: a label shared by each maximal run of consecutive days.

    ``df`` must hold one row per (key, day). A day minus its position in the
    key's day order is constant along a run of consecutive days.
    """
    w = Window.partitionBy(key).orderBy(day)
    return df.withColumn("_streak", F.date_sub(F.col(day), F.row_number().over(w)))
