"""The daily load from landed JSON documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline import schemas
from trendline.plans.ingest import REGION
from trendline.session import fresh_work_dir, temporary_table
from trendline.sinks.ingest import VIDEOS, daily_ingest
from trendline.sinks.store import SnapshotStore
from trendline.sources.documents import channel_documents, chart_documents

UNREADABLE = "unreadable_documents"


def ingest_json_landing(store: SnapshotStore, chart_folder: str, channel_folder: str, region: str = REGION,
                        landed_on: dt.date | None = None) -> DataFrame:
    """Load every day that the documents of the two folders hold into ``store``;
    returns the load's summary by day.

    Documents that can't be read go to the table ``unreadable_documents`` with
    their text, under the day ``landed_on`` (today by default), whose earlier
    entries they replace. Documents are parsed once, and the load reads the result.
    """
    chart, channel = chart_documents(store.spark, chart_folder), channel_documents(store.spark, channel_folder)
    day = landed_on or dt.date.today()
    store.ensure(UNREADABLE, schemas.UNREADABLE, "landed_on")
    broken = chart.unreadable.withColumn("source", F.lit("chart")).unionByName(channel.unreadable.withColumn("source", F.lit("channel")))
    store.load(broken.withColumn("landed_on", F.lit(day)), UNREADABLE, [day])
    with temporary_table(chart.responses, "chart-documents") as fetches, temporary_table(channel.responses, "channel-documents") as lookups:
        summary = daily_ingest(store, fetches, lookups, region)
        return store.spark.createDataFrame(summary.collect(), summary.schema)  # one row for each day


def ingest_json_landing_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the documents under ``root`` (folders ``chart`` and ``channel``) into the
    store at ``store_root``, by default a new one; returns its video rows of those days."""
    store = SnapshotStore(spark, store_root or fresh_work_dir(spark, "json_landing"))
    summary = ingest_json_landing(store, f"{root}/chart", f"{root}/channel")
    return store.loaded(VIDEOS, [r["capture_date"] for r in summary.collect()])
