"""Streaming jobs end equal to their batch forms, including after a stop
and restart from the checkpoint."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fixtures import CHANNELS, VIDEOS, frames
from landed import channel_item, channel_response, channel_schema, chart_item, chart_response, chart_schema
from trendline import schemas
from trendline.plans import categories
from trendline.sinks.ingest import CHANNELS as CHANNEL_TABLE, VIDEOS as VIDEO_TABLE, daily_ingest
from trendline.sinks.store import SnapshotStore
from trendline.streaming.categories import start_category_counts, windowed_category_counts
from trendline.streaming.ingest import start_stream_ingest


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _land(df, folder, n):
    rows = df.collect()
    for i in range(n):
        part = rows[i::n]
        df.sparkSession.createDataFrame(part, df.schema).coalesce(1).write.parquet(f"{folder}/batch={i:03d}")


def test_stream_category_counts_with_restart(spark, workdir):
    v, _, c, _ = frames(spark)
    folder, result, ckpt = (os.path.join(workdir, x) for x in ("in", "out", "ckpt"))
    _land(v, folder, 4)
    stream = spark.readStream.schema(schemas.VIDEOS).option("maxFilesPerTrigger", 1).parquet(folder)
    start_category_counts(stream, c, result, ckpt).awaitTermination()
    # More rows land later, including old days; the restarted query adds them once.
    late = spark.createDataFrame(VIDEOS[:3], schemas.VIDEOS)
    late.coalesce(1).write.parquet(f"{folder}/batch=late")
    stream = spark.readStream.schema(schemas.VIDEOS).option("maxFilesPerTrigger", 1).parquet(folder)
    start_category_counts(stream, c, result, ckpt).awaitTermination()
    got = _rows(spark.read.parquet(result))
    allrows = v.unionByName(late)
    assert got == _rows(windowed_category_counts(allrows, c))
    day = dt.date(2024, 1, 8)
    weekly = {(r["category_name"], r["occurrences"]) for r in
              categories.weekly_top_categories(allrows, c, day).collect()}
    assert {(r[1], r[2]) for r in got if r[0] == day} == weekly


def test_stream_ingest_with_restart_equals_batch(spark, workdir):
    d1, d2 = dt.date(2024, 1, 8), dt.date(2024, 1, 9)
    chart_rows = [chart_response(1, d1, [chart_item("n1", channel="c1"), chart_item("n2", channel="cN")]),
                  chart_response(2, d2, [chart_item("n3", channel="c2")])]
    channel_rows = [channel_response(10, "c1", d1, [channel_item("c1")]),
                    channel_response(11, "cN", d1, [channel_item("cN")], late_days=3),
                    channel_response(12, "cN", d2, [channel_item("cN", views="1001")])]
    v, ch, _, _ = frames(spark)
    chart_dir, channel_dir = os.path.join(workdir, "chart"), os.path.join(workdir, "channel")
    spark.createDataFrame(chart_rows, chart_schema(spark)).coalesce(1).write.parquet(f"{chart_dir}/batch=a")
    # The late d1 lookup lands after d2's responses.
    spark.createDataFrame([channel_rows[0], channel_rows[2]], channel_schema(spark)).coalesce(1) \
        .write.parquet(f"{channel_dir}/batch=a")
    store = SnapshotStore(spark, os.path.join(workdir, "store"))
    store.seed(VIDEO_TABLE, v, schemas.VIDEOS, schemas.VIDEO_DAY)
    store.seed(CHANNEL_TABLE, ch, schemas.CHANNELS, schemas.CHANNEL_DAY)
    ckpt = os.path.join(workdir, "ckpt")
    start_stream_ingest(spark, chart_dir, channel_dir, store, ckpt, files_per_batch=1).awaitTermination()
    spark.createDataFrame([channel_rows[1]], channel_schema(spark)).coalesce(1).write.parquet(f"{channel_dir}/batch=b")
    start_stream_ingest(spark, chart_dir, channel_dir, store, ckpt, files_per_batch=1).awaitTermination()

    batch = SnapshotStore(spark, os.path.join(workdir, "batch"))
    batch.seed(VIDEO_TABLE, v, schemas.VIDEOS, schemas.VIDEO_DAY)
    batch.seed(CHANNEL_TABLE, ch, schemas.CHANNELS, schemas.CHANNEL_DAY)
    daily_ingest(batch, spark.createDataFrame(chart_rows, chart_schema(spark)),
                 spark.createDataFrame(channel_rows, channel_schema(spark))).collect()
    assert _rows(store.read(VIDEO_TABLE)) == _rows(batch.read(VIDEO_TABLE))
    assert _rows(store.read(CHANNEL_TABLE)) == _rows(batch.read(CHANNEL_TABLE))
    assert store.read(CHANNEL_TABLE).where((F.col("channel_id") == "cN")).count() == 2
