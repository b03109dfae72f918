"""The project's schedule: each day's load, and after it the reports that are due.

``run_day`` does what one date calls for and leaves the same tables and posts when
it is repeated, so a scheduler may call it once a day, and a backfill date by date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline import schemas
from trendline.functions.dates import as_date
from trendline.plans.ingest import REGION
from trendline.session import fresh_work_dir, temporary_table
from trendline.sinks.ingest import CHANNELS, VIDEOS, daily_ingest
from trendline.sinks.jobs import OUTBOX, outbox_rows
from trendline.sinks.store import SnapshotStore
from trendline.sources import tables

DAILY = ("daily_top",)
SUNDAYS = ("weekly_views_growth", "weekly_subs_growth", "weekly_categories")


def reports_due(day: dt.date) -> tuple[str, ...]:
    return DAILY + SUNDAYS if day.isoweekday() == 7 else DAILY


def run_day(store: SnapshotStore, root: str, day: dt.date, region: str = REGION) -> None:
    """Load the responses that were captured on ``day``, then publish the reports due
    from the tables as loaded by then, into the store's outbox.

    ``root`` holds the landed responses, the categories and the receipts; a response
    belongs to its capture day, however late it came. A day without responses
    still publishes.
    """
    spark = store.spark
    daily_ingest(store, tables.chart_responses(spark, root), tables.channel_responses(spark, root), region, [day])
    posts = outbox_rows(store.read(VIDEOS), tables.categories(spark, root), store.read(CHANNELS),
                        tables.post_receipts(spark, root), tables.upload_receipts(spark, root), day)
    store.ensure(OUTBOX, schemas.OUTBOX, "as_of")
    with temporary_table(posts.where(F.col("report").isin(*reports_due(day))), "posts-due") as due:
        store.replace_days(due, OUTBOX, [day])


def published(store: SnapshotStore, first: dt.date, last: dt.date) -> DataFrame:
    """The outbox's posts of some dates, with the media id that each one shows."""
    media = F.get_json_object("payload", "$.media.media_ids[0]")
    return store.read(OUTBOX).where(F.col("as_of").between(F.lit(first), F.lit(last))).select(
        "as_of", "report", "rank", "text", media.alias("media_id"))


def scheduled_run_replay(store: SnapshotStore, root: str, first: dt.date, last: dt.date) -> DataFrame:
    """Run every date from ``first`` to ``last`` in order; returns their posts."""
    for n in range((last - first).days + 1):
        run_day(store, root, first + dt.timedelta(days=n))
    return published(store, first, last)


def scheduled_run_replay_job(spark: SparkSession, root: str, first="2024-04-01", last="2024-04-08", store_root: str | None = None) -> DataFrame:
    """Replay the schedule into the store at ``store_root``; by default a new one
    that starts from the history under ``root``."""
    store = SnapshotStore(spark, store_root or fresh_work_dir(spark, "schedule"))
    if not store_root:
        store.seed(VIDEOS, tables.videos(spark, root), schemas.VIDEOS, schemas.VIDEO_DAY)
        store.seed(CHANNELS, tables.channels(spark, root), schemas.CHANNELS, schemas.CHANNEL_DAY)
    return scheduled_run_replay(store, root, as_date(first), as_date(last))
