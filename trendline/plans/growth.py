"""Weekly channel growth: the top-five lists by views and subscribers gained
between D-7 and D-1, the chart rows behind them, percentage growth and a
backfill over every Sunday of the history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.functions.dates import DEFAULT_AS_OF, as_date, date_range_label
from trendline.functions.numbers import compact_ticks
from trendline.functions.text import wrap_label
from trendline.operators.ranking import asc, desc, top_k, top_k_per_group, top_row_per_group
from trendline.sources import tables

MARKET = "PL"
TOP = 5
METRICS = {"views": ("total_views", "views_difference"),
           "subs": ("channel_subs", "subs_difference")}
CAPTIONS = {"views": "Najwyższy tygodniowy wzrost wyświetleń na Polskim YT",
            "subs": "Najwyższy tygodniowy wzrost subskrybentów na Polskim YT"}
IDENTITY = ["channel_id", "channel_name", "channel_logo_url"]


def market_identities(channels: DataFrame, as_of, market: str = MARKET,
                      latest_identity: bool = False) -> DataFrame:
    """Distinct (id, name, logo) among snapshots of the market up to the run date.

    A renamed channel yields one identity per name and logo it had. With
    ``latest_identity`` each channel keeps only the name and logo of its
    latest market snapshot (ties: smallest name, then logo), picked by a
    map-side-combined aggregate.
    """
    snaps = channels.where((F.col("updated_at") <= F.lit(as_date(as_of)))
                           & (F.col("channel_market") == market))
    if latest_identity:
        return top_row_per_group(snaps, ["channel_id"],
                                 [desc("updated_at"), asc("channel_name"), asc("channel_logo_url")],
                                 []).select(*IDENTITY)
    return snaps.select(*IDENTITY).distinct()


def growth_endpoints(channels: DataFrame, as_of, metrics: list[str],
                     start_lag: int = 7, end_lag: int = 1) -> DataFrame:
    """Per channel, the largest value of each metric on D-start_lag and on
    D-end_lag, in any market; NULL when the channel has no snapshot that day.

    One conditional aggregate over the two days (partition-pruned) serves
    every metric.
    """
    d = as_date(as_of)
    start, end = d - dt.timedelta(days=start_lag), d - dt.timedelta(days=end_lag)
    day = F.col("updated_at")
    aggs = []
    for m in metrics:
        aggs.append(F.max(F.when(day == F.lit(end), F.col(m))).alias(f"{m}_end"))
        aggs.append(F.max(F.when(day == F.lit(start), F.col(m))).alias(f"{m}_start"))
    return channels.where(day.isin(F.lit(start), F.lit(end))).groupBy("channel_id").agg(*aggs)


def _growth_order(diff: str):
    return [desc(diff), asc("channel_id"), asc("channel_name"), asc("channel_logo_url")]


def _growth_candidates(channels: DataFrame, as_of, metrics: list[str],
                       latest_identity: bool = False) -> DataFrame:
    ends = growth_endpoints(channels, as_of, metrics)
    return market_identities(channels, as_of, latest_identity=latest_identity) \
        .join(ends, "channel_id", "left")


def weekly_growth(channels: DataFrame, as_of=DEFAULT_AS_OF, metric: str = "views",
                  k: int = TOP, latest_identity: bool = False) -> DataFrame:
    """Top ``k`` market identities by the metric gained between D-7 and D-1.

    By default a channel that changed name or logo can take one place per
    variant; ``latest_identity`` ranks each channel once.
    """
    column, diff = METRICS[metric]
    cands = _growth_candidates(channels, as_of, [column], latest_identity).withColumn(
        diff, F.col(f"{column}_end") - F.col(f"{column}_start"))
    return top_k(cands, _growth_order(diff), k).select("rank", *IDENTITY, diff)


def weekly_views_growth(channels: DataFrame, as_of=DEFAULT_AS_OF,
                        latest_identity: bool = False) -> DataFrame:
    return weekly_growth(channels, as_of, "views", latest_identity=latest_identity)


def weekly_subs_growth(channels: DataFrame, as_of=DEFAULT_AS_OF,
                       latest_identity: bool = False) -> DataFrame:
    return weekly_growth(channels, as_of, "subs", latest_identity=latest_identity)


def growth_chart_data(channels: DataFrame, as_of=DEFAULT_AS_OF, k: int = TOP) -> DataFrame:
    """Bar-chart rows for both metrics: bars from 0, wrapped labels, tick
    labels, the axis bound (1.15 x the largest value) and the caption."""
    cands = _growth_candidates(channels, as_of, [c for c, _ in METRICS.values()])
    parts = []
    for metric, (column, _) in METRICS.items():
        scored = cands.withColumn("value", F.col(f"{column}_end") - F.col(f"{column}_start"))
        top = top_k(scored, _growth_order("value"), k, start=0)
        parts.append(top.select(
            F.lit(metric).alias("metric"), "rank", wrap_label(F.col("channel_name")).alias("label"),
            "value", compact_ticks(F.col("value")).alias("value_label"), "channel_logo_url",
            F.concat(F.lit(CAPTIONS[metric] + " ("), date_range_label(as_of), F.lit(")")).alias("caption")))
    rows = parts[0].unionByName(parts[1])
    axis = F.max("value").over(Window.partitionBy("metric")) * F.lit(1.15)
    return rows.select("metric", "rank", "label", "value", "value_label", "channel_logo_url",
                       axis.alias("axis_max"), "caption")


def growth_percent(channels: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Percentage subscriber growth D-7 to D-1 for every channel seen in the market."""
    d = as_date(as_of)
    members = (channels.where((F.col("updated_at") <= F.lit(d)) & (F.col("channel_market") == MARKET))
               .select("channel_id").distinct())
    ends = growth_endpoints(channels, d, ["channel_subs"])
    j = members.join(ends, "channel_id", "left")
    start, end = F.col("channel_subs_start"), F.col("channel_subs_end")
    percent = F.try_divide(((end - start) * 100).cast("double"), F.nullif(start, F.lit(0)).cast("double"))
    return j.select("channel_id", start.alias("start_subs"), end.alias("end_subs"), percent.alias("percent"))


def weekly_growth_backfill(channels: DataFrame, sundays: list[dt.date], k: int = TOP) -> DataFrame:
    """Both top-five lists for each given Sunday run date, from snapshots up to it.

    Channels with both endpoints are ranked per (run date, metric) with a
    group limit applied before the shuffle. Identities lacking an endpoint
    rank after all others by identity; the few needed per run date come from
    the ten smallest identities eligible by then, found from per-first-Sunday
    lists instead of pairing every identity with every run date.
    """
    if not sundays:
        schema = ("as_of date, metric string, rank int, channel_id string, "
                  "channel_name string, channel_logo_url string, difference bigint")
        return channels.sparkSession.createDataFrame([], schema)
    first, last = min(sundays), max(sundays)
    runs = channels.sparkSession.createDataFrame([(s,) for s in sundays], "as_of date")
    daily = channels.groupBy("channel_id", "updated_at").agg(
        F.max("total_views").alias("views"), F.max("channel_subs").alias("subs"))
    ends = daily.select("channel_id", F.date_add("updated_at", 1).alias("as_of"),
                        F.col("views").alias("views_end"), F.col("subs").alias("subs_end"))
    starts = daily.select("channel_id", F.date_add("updated_at", 7).alias("as_of"),
                          F.col("views").alias("views_start"), F.col("subs").alias("subs_start"))
    in_range = F.col("as_of").between(F.lit(first), F.lit(last)) & (F.dayofweek("as_of") == 1)
    pairs = ends.where(in_range).join(starts.where(in_range), ["channel_id", "as_of"], "inner")
    identities = (channels.where(F.col("channel_market") == MARKET)
                  .groupBy(*IDENTITY).agg(F.min("updated_at").alias("first_seen")))
    scored = pairs.join(identities, "channel_id", "inner").where(F.col("first_seen") <= F.col("as_of"))
    found = []
    for metric in ("views", "subs"):
        m = scored.select("as_of", F.lit(metric).alias("metric"), *IDENTITY,
                          (F.col(f"{metric}_end") - F.col(f"{metric}_start")).alias("difference"))
        found.append(top_k_per_group(m, ["as_of", "metric"], _growth_order("difference"), k))
    # Identities without both endpoints: the ten smallest eligible per run date.
    first_run = identities.withColumn("first_run", F.next_day(F.date_sub("first_seen", 1), "Sun"))
    per_start = top_k_per_group(first_run, ["first_run"],
                                [asc("channel_id"), asc("channel_name"), asc("channel_logo_url")],
                                2 * k, "_r").drop("_r")
    eligible = per_start.join(F.broadcast(runs), F.col("first_run") <= F.col("as_of"), "inner")
    smallest = top_k_per_group(eligible, ["as_of"],
                               [asc("channel_id"), asc("channel_name"), asc("channel_logo_url")],
                               2 * k, "_r").drop("_r", "first_run", "first_seen")
    lacking = smallest.join(pairs.select("channel_id", "as_of"), ["channel_id", "as_of"], "left_anti")
    for metric in ("views", "subs"):
        found.append(lacking.select("as_of", F.lit(metric).alias("metric"), *IDENTITY,
                                    F.lit(None).cast("long").alias("difference"),
                                    F.lit(None).cast("int").alias("rank")))
    allrows = found[0].unionByName(found[1]).unionByName(found[2]).unionByName(found[3])
    ranked = top_k_per_group(allrows.drop("rank"), ["as_of", "metric"],
                             _growth_order("difference"), k)
    return ranked.select("as_of", "metric", "rank", *IDENTITY, "difference")


def backfill_sundays(channels: DataFrame) -> list[dt.date]:
    """Sundays D with D-7 on or after the first snapshot day and D-1 on or before the last."""
    lo, hi = channels.agg(F.min("updated_at"), F.max("updated_at")).first()
    if lo is None:
        return []
    d = lo + dt.timedelta(days=7)
    d += dt.timedelta(days=(6 - d.weekday()) % 7)
    out = []
    while d - dt.timedelta(days=1) <= hi:
        out.append(d)
        d += dt.timedelta(days=7)
    return out


# Jobs over stored tables ---------------------------------------------------

def weekly_views_growth_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return weekly_views_growth(tables.channels(spark, root), as_of)


def weekly_subs_growth_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return weekly_subs_growth(tables.channels(spark, root), as_of)


def growth_chart_data_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return growth_chart_data(tables.channels(spark, root), as_of)


def growth_percent_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return growth_percent(tables.channels(spark, root), as_of)


def weekly_growth_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    channels = tables.channels(spark, root)
    return weekly_growth_backfill(channels, backfill_sundays(channels))
