"""Required-column checks that name the failing columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failing_columns(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names whose check is true, in the given order."""
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]))


def null_columns(columns: Sequence[str]) -> Column:
    """Names of the NULL columns of a row, in column order."""
    return failing_columns([(c, F.col(c).isNull()) for c in columns])


def any_null(columns: Sequence[str]) -> Column:
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return cond


def split_valid(df: DataFrame, reasons: str = "reasons") -> tuple[DataFrame, DataFrame]:
    """Rows with an empty ``reasons`` array, and the others."""
    empty = F.size(F.col(reasons)) == 0
    return df.where(empty), df.where(~empty)
