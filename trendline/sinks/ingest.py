"""The daily load: landed responses into the snapshot store.

For the given landed days (default: every capture day of the region's chart
responses) it writes valid video rows, then reads them back to learn which
channels charted, resolves the tracked channels day by day, and writes
their valid snapshots. Rejected items go to quarantine tables. A load replaces the
rows an earlier load of the same days wrote and keeps every other stored row, also
those appended in between, so running it again over the same days leaves the store
as after one run. It tracks the channels known before its first day. Reloading a day
also means reloading the landed days after it, whose tracked channels
depend on it; the streaming load does that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline import schemas
from trendline.plans.ingest import REGION, landed_days, resolve_tracking
from trendline.session import fresh_work_dir
from trendline.sinks.store import SnapshotStore
from trendline.sources import tables
from trendline.sources.landed import (CHANNEL_COLUMNS, VIDEO_COLUMNS, chart_fetches, chart_items,
                                      flatten_chart_items)

VIDEOS = "daily_top_videos"
CHANNELS = "channel_info"
CHART_REJECTS = "chart_rejects"
CHANNEL_REJECTS = "channel_rejects"


def ensure_tables(store: SnapshotStore) -> None:
    """Create the snapshot and quarantine tables with fixed schemas if absent."""
    store.ensure(VIDEOS, schemas.VIDEOS, schemas.VIDEO_DAY)
    store.ensure(CHANNELS, schemas.CHANNELS, schemas.CHANNEL_DAY)
    store.ensure(CHART_REJECTS, schemas.CHART_REJECTS, "capture_date")
    store.ensure(CHANNEL_REJECTS, schemas.CHANNEL_REJECTS, "capture_date")


class IngestRejected(ValueError):
    """A strict load found rejected items or tracked channels with no lookup."""


def _check_strict(store: SnapshotStore, chart: DataFrame, channel: DataFrame, region: str,
                  days: list, rejected: DataFrame) -> None:
    """Raise before anything is written when any landed item of ``days`` is
    rejected or any tracked channel has no valid lookup."""
    in_days = F.col("capture_date").isin(days)
    history = store.before_loads(CHANNELS, days[0]).select("channel_id").distinct()
    tracking = resolve_tracking(history, chart.where(in_days), channel, region, days)
    asked = channel.select("capture_date", F.col("requested_id").alias("channel_id"))
    missing = tracking.tracked.join(asked, ["capture_date", "channel_id"], "left_anti")
    problems = {
        "rejected chart items": rejected.limit(1).count(),
        "rejected channel lookups": tracking.tracked_responses.where(~F.col("_valid")).limit(1).count(),
        "tracked channels without a lookup": missing.limit(1).count(),
    }
    found = [name for name, n in problems.items() if n]
    if found:
        raise IngestRejected("strict load refused: " + ", ".join(found))


def _counts(df: DataFrame, day: str, name: str) -> DataFrame:
    return df.groupBy(F.col(day).alias("capture_date")).agg(F.count(F.lit(1)).alias(name))


def daily_ingest(store: SnapshotStore, chart: DataFrame, channel: DataFrame,
                 region: str = REGION, days: list | None = None, strict: bool = False) -> DataFrame:
    """Load landed days into ``store`` and report per day what was written,
    rejected and missing.

    With ``strict`` the load refuses (``IngestRejected``) before writing any
    row when an item is rejected or a tracked channel has no valid lookup;
    otherwise such rows go to quarantine and the rest is loaded.
    """
    ensure_tables(store)
    days = landed_days(chart, region) if days is None else sorted(days)
    if not days:
        return store.spark.createDataFrame(
            [], "capture_date date, videos_written bigint, videos_rejected bigint, "
                "channels_written bigint, channels_rejected bigint, channels_missing bigint")
    in_days = F.col("capture_date").isin(days)
    candidates = flatten_chart_items(chart_items(chart_fetches(chart.where(in_days), region)))
    valid = candidates.where(F.size("reasons") == 0).select(*VIDEO_COLUMNS)
    rejected = candidates.where(F.size("reasons") > 0)
    if strict:
        _check_strict(store, chart, channel, region, days, rejected)
    store.load(valid, VIDEOS, days, schemas.VIDEO_CLUSTERING)
    store.load(rejected, CHART_REJECTS, days)

    # Tracking reads the videos just written. The channel history leaves out
    # what loads wrote from these days on, so a rerun sees what the first run saw.
    written = store.loaded(VIDEOS, days)
    history = store.before_loads(CHANNELS, days[0]).select("channel_id").distinct()
    charted = written.select(F.lit(region).alias("region"),
                             F.col(schemas.VIDEO_DAY).alias("capture_date"), "channel_id")
    tracking = resolve_tracking(history, chart.where(in_days), channel, region, days,
                                charting=charted.select("capture_date", "channel_id").distinct())
    snapshots = tracking.tracked_responses.where(F.col("_valid")).select(*CHANNEL_COLUMNS)
    channel_rejects = tracking.tracked_responses.where(~F.col("_valid"))
    store.load(snapshots, CHANNELS, days)
    store.load(channel_rejects, CHANNEL_REJECTS, days)

    asked = channel.select("capture_date", F.col("requested_id").alias("channel_id"))
    missing = tracking.tracked.join(asked, ["capture_date", "channel_id"], "left_anti")
    parts = [
        _counts(written, schemas.VIDEO_DAY, "videos_written"),
        _counts(store.read(CHART_REJECTS).where(in_days), "capture_date", "videos_rejected"),
        _counts(store.loaded(CHANNELS, days), schemas.CHANNEL_DAY, "channels_written"),
        _counts(store.read(CHANNEL_REJECTS).where(in_days), "capture_date", "channels_rejected"),
        _counts(missing, "capture_date", "channels_missing"),
    ]
    base = store.spark.createDataFrame([(d,) for d in days], "capture_date date")
    out = base
    for p in parts:
        out = out.join(p, "capture_date", "left")
    cols = ["videos_written", "videos_rejected", "channels_written", "channels_rejected", "channels_missing"]
    return out.select("capture_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def daily_ingest_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load every landed day under ``root`` into the store at ``store_root``,
    by default a new one."""
    store = SnapshotStore(spark, store_root or fresh_work_dir(spark, "daily_ingest"))
    return daily_ingest(store, tables.chart_responses(spark, root), tables.channel_responses(spark, root))
