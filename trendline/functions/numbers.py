"""Compact number labels for posts and chart axes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _compact(value: Column, units: tuple[str, str, str, str], decimals: int) -> Column:
    # Divide by 1000 while the magnitude is at least 1000, at most three
    # times; the unit is chosen before rounding.
    x0 = value.cast("double")
    steps = [x0]
    for _ in range(3):
        steps.append(steps[-1] / F.lit(1000.0))
    level = (F.when(F.abs(steps[0]) < 1000, 0)
             .when(F.abs(steps[1]) < 1000, 1)
             .when(F.abs(steps[2]) < 1000, 2)
             .otherwise(3))
    scaled = F.when(level == 0, steps[0]).when(level == 1, steps[1]) \
        .when(level == 2, steps[2]).otherwise(steps[3])
    unit = F.element_at(F.array(*[F.lit(u) for u in units]), level + 1)
    whole = F.floor(scaled) == scaled
    digits = F.when(whole, scaled.cast("long").cast("string")).otherwise(
        F.replace(F.format_number(scaled, decimals), F.lit(","), F.lit("")))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(digits, unit))


def compact_views(value: Column) -> Column:
    """999 -> '999', 1250 -> '1.2 k', 2000000 -> '2 M', 999999 -> '1000.0 k'."""
    return _compact(value, ("", " k", " M", " B"), 1)


def compact_ticks(value: Column) -> Column:
    """1500 -> '1.50k', 2000000 -> '2M', 12345 -> '12.35k'."""
    return _compact(value, ("", "k", "M", "B"), 2)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator, F.lit(0)).cast("double"))
