"""The daily load as a stream over landed response folders.

Both landing folders (chart fetches and channel lookups) are watched. A
micro-batch is used only to learn which capture days received responses;
the load then rereads the landed folders for those days and replaces what was
loaded for them. Days after them are redone only if the channels snapshotted on a
changed day are others than before, since that alone changes which channels
later days track. While a batch is loaded, the store notes its first day, so that a
repeated batch redoes all days from there. ``foreachBatch`` may replay a batch after a failure; replacing whole
days makes that harmless, and the checkpoint keeps the file offsets, so a
restart resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trendline import schemas
from trendline.plans.ingest import REGION, landed_days
from trendline.session import temporary_table
from trendline.sinks.ingest import CHANNELS, daily_ingest, ensure_tables
from trendline.sinks.store import SnapshotStore


UNFINISHED = "unfinished_loads"
UNFINISHED_SCHEMA = T.StructType([T.StructField("first_day", T.DateType()), T.StructField("noted_on", T.DateType())])
NOTE = dt.date(1970, 1, 1)  # the only partition of that table


def landed_stream(spark: SparkSession, folder: str, schema: T.StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_stream_ingest(spark: SparkSession, chart_folder: str, channel_folder: str,
                        store: SnapshotStore, checkpoint: str, region: str = REGION,
                        files_per_batch: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the streaming load of both landing folders into ``store``."""
    chart_schema = spark.read.parquet(chart_folder).schema
    channel_schema = spark.read.parquet(channel_folder).schema
    days = (landed_stream(spark, chart_folder, chart_schema, files_per_batch).select("capture_date")
            .unionByName(landed_stream(spark, channel_folder, channel_schema, files_per_batch)
                         .select("capture_date")))

    def note(first: dt.date | None) -> None:
        rows = [(first, NOTE)] if first else []
        store.replace_days(spark.createDataFrame(rows, UNFINISHED_SCHEMA), UNFINISHED, [NOTE])

    def load(batch: DataFrame, batch_id: int) -> None:
        changed = {r[0] for r in batch.distinct().collect()}  # no more than the landed days
        chart = spark.read.schema(chart_schema).parquet(chart_folder)
        channel = spark.read.schema(channel_schema).parquet(channel_folder)
        ensure_tables(store)
        store.ensure(UNFINISHED, UNFINISHED_SCHEMA, "noted_on")
        stopped = store.read(UNFINISHED).agg(F.min("first_day")).first()[0]
        first = min([*changed, *([stopped] if stopped else [])], default=None)
        left = [d for d in landed_days(chart, region) if first and d >= first]
        if stopped:
            changed.update(left)
        note(first)
        while left:
            run = list(takewhile(changed.__contains__, left))  # changed days in a row load together
            if run:
                pairs = store.loaded(CHANNELS, run).select(schemas.CHANNEL_DAY, "channel_id").distinct()
                with temporary_table(pairs, "tracked-before") as before:
                    daily_ingest(store, chart, channel, region, run)
                    after = store.loaded(CHANNELS, run).select(schemas.CHANNEL_DAY, "channel_id").distinct()
                    same = before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
                if not same:
                    changed.update(left)
            left = left[max(1, len(run)):]
        note(None)

    writer = days.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
