"""Write jobs: append or replace snapshot days, the clustered rewrite, the
post outbox, the quarantine of schema violations and the current-state
channel table.

Each job writes under a folder it is given; the ``*_job`` forms take a fresh
folder under the session's shared checkpoint root when none is given, and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline import schemas
from trendline.functions.dates import DEFAULT_AS_OF, as_date, date_range_label
from trendline.operators.ranking import asc, desc, top_row_per_group
from trendline.plans import daily, growth
from trendline.plans.categories import CLOUD_CAPTION
from trendline.plans.channels import latest_channel_snapshot
from trendline.plans.ingest import ingest_channel_snapshots
from trendline.plans.posts import latest_media_ids
from trendline.plans.quality import snapshot_violations
from trendline.session import fresh_work_dir, temporary_table
from trendline.sinks.keyed import BUCKETS, KeyedTable
from trendline.sinks.store import APPEND, REPLACE_DAY, SnapshotStore, clustered_rewrite
from trendline.sources import tables

VIDEOS = "daily_top_videos"
CHANNELS = "channel_info"
OUTBOX = "post_outbox"
VIOLATIONS = "snapshot_violations"
CURRENT = "channel_current"


def append_snapshot(store: SnapshotStore, rows: DataFrame, mode: str = APPEND) -> DataFrame:
    """Write ingested video rows into the stored table; return the whole table.

    ``append`` keeps every stored and new row; ``replace_day`` rewrites only
    the capture days present in ``rows``.
    """
    store.ensure(VIDEOS, schemas.VIDEOS, schemas.VIDEO_DAY)
    store.write(rows, VIDEOS, mode, schemas.VIDEO_CLUSTERING)
    return store.read(VIDEOS)


def clustered_write(videos: DataFrame, target: str, partitions: int | None = None) -> DataFrame:
    """Rewrite the video table partitioned by capture day, files ordered by
    channel and category inside each day; return it read back."""
    clustered_rewrite(videos, target, schemas.VIDEO_DAY, schemas.VIDEO_CLUSTERING, partitions)
    spark = videos.sparkSession
    return spark.read.schema(schemas.VIDEOS).parquet(target).select(*schemas.VIDEOS.fieldNames())


def outbox_rows(videos: DataFrame, categories: DataFrame, channels: DataFrame,
                receipts: DataFrame, uploads: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The run's publishable posts of all four reports.

    Daily posts carry only their text. The three weekly posts carry their
    chart caption and, when the run day has an upload receipt with a media
    id, the latest such id.
    """
    d = as_date(as_of)
    spark = videos.sparkSession
    posts = daily.daily_top_posts(videos, categories, channels, receipts, d).select(
        F.lit("daily_top").alias("report"), "rank", "text")
    label = date_range_label(d)
    weekly = spark.createDataFrame(
        [("weekly_views_growth", growth.CAPTIONS["views"]),
         ("weekly_subs_growth", growth.CAPTIONS["subs"]),
         ("weekly_categories", CLOUD_CAPTION)], "report string, caption string")
    weekly = weekly.select("report", F.lit(1).alias("rank"), F.when(
        F.col("report") == "weekly_categories", F.col("caption")).otherwise(
        F.concat(F.col("caption"), F.lit(" ("), label, F.lit(")"))).alias("text"))
    media = latest_media_ids(uploads, d)
    rows = posts.withColumn("media_id", F.lit(None).cast("string")).unionByName(
        weekly.join(F.broadcast(media), "report", "left"))
    media_struct = F.when(F.col("media_id").isNotNull(),
                          F.struct(F.array(F.col("media_id")).alias("media_ids")))
    payload = F.to_json(F.struct(media_struct.alias("media"), F.col("text").alias("text")))
    return rows.select("report", F.lit(d).alias("as_of"), F.col("rank").cast("int").alias("rank"),
                       "text", payload.alias("payload"))


def post_outbox(store: SnapshotStore, rows: DataFrame) -> DataFrame:
    """Replace the run day's rows of the outbox, leaving other days untouched."""
    store.ensure(OUTBOX, schemas.OUTBOX, "as_of")
    store.write(rows, OUTBOX, REPLACE_DAY)
    out = store.read(OUTBOX)
    return out.select("report", "as_of", "rank", "text", "payload")


def quarantine_violations(store: SnapshotStore, videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Write rows breaking the required-column schemas to a quarantine table
    partitioned by day; the stored tables are not modified."""
    store.ensure(VIOLATIONS, schemas.VIOLATIONS, "day")
    store.write(snapshot_violations(videos, channels), VIOLATIONS, REPLACE_DAY)
    return store.read(VIOLATIONS).select("table_name", "id", "day", "null_columns")


def channel_current_table(spark: SparkSession, root: str, buckets: int = BUCKETS) -> KeyedTable:
    return KeyedTable(spark, root, CURRENT, "channel_id", schemas.CHANNEL_CURRENT, buckets)


def merge_channel_current(table: KeyedTable, snapshots: DataFrame) -> int:
    """Bring the channels of ``snapshots`` up to date, as if its days were applied
    one by one in ascending order.

    A channel takes its best row of its latest day and counts all its new rows. Days
    up to the one a channel already has were merged before and change nothing, so
    a repeated or interrupted merge can run again; days must come in order.
    Returns how many buckets were rewritten.
    """
    held = table.read().select("channel_id", F.col("updated_at").alias("_merged"), F.col("snapshots").alias("_prior"))
    new = snapshots.join(held, "channel_id", "left").where("_merged IS NULL OR updated_at > _merged")
    best = top_row_per_group(
        new, ["channel_id"], [desc("updated_at"), desc("total_views"), desc("channel_subs"), asc("channel_name")],
        ["channel_logo_url", "channel_market", "channel_videos"],
        [(F.count(F.lit(1)) + F.coalesce(F.max("_prior"), F.lit(0))).alias("snapshots")])
    return table.upsert(best)


def purge_gone_channels(store: SnapshotStore, lookups: DataFrame) -> DataFrame:
    """Delete the stored videos and snapshots of channels that are gone: looked up at
    least once, and never answered. Returns what each stored day lost."""
    answered = F.try_element_at("items", F.lit(1)).isNotNull()
    gone = (lookups.groupBy(F.col("requested_id").alias("channel_id")).agg(F.max(F.coalesce(answered, F.lit(False))).alias("answered"))
            .where("NOT answered").select("channel_id"))
    with temporary_table(gone, "gone-channels") as ids:
        videos = store.remove(VIDEOS, "channel_id", ids, schemas.VIDEO_CLUSTERING)
        channels = store.remove(CHANNELS, "channel_id", ids)
    return videos.select(F.lit("videos").alias("table_name"), "*").unionByName(channels.select(F.lit("channels").alias("table_name"), "*"))


# Jobs over stored tables ---------------------------------------------------

def clustered_write_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or f"{fresh_work_dir(spark, 'clustered_write')}/{VIDEOS}"
    return clustered_write(tables.videos(spark, root), target)


def post_outbox_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                    outbox_root: str | None = None) -> DataFrame:
    store = SnapshotStore(spark, outbox_root or fresh_work_dir(spark, "post_outbox"))
    rows = outbox_rows(tables.videos(spark, root), tables.categories(spark, root),
                       tables.channels(spark, root), tables.post_receipts(spark, root),
                       tables.upload_receipts(spark, root), as_of)
    return post_outbox(store, rows)


def validate_stored_snapshots_job(spark: SparkSession, root: str,
                                  quarantine_root: str | None = None) -> DataFrame:
    store = SnapshotStore(spark, quarantine_root or fresh_work_dir(spark, "quarantine"))
    return quarantine_violations(store, tables.videos(spark, root), tables.channels(spark, root))


def merge_channel_current_job(spark: SparkSession, root: str, start: dt.date = dt.date(2024, 3, 31),
                              table_root: str | None = None) -> DataFrame:
    """Current state of every channel after the landed days, kept at ``table_root``."""
    channels = tables.channels(spark, root)
    chart, landed = tables.chart_responses(spark, root), tables.channel_responses(spark, root)
    table = channel_current_table(spark, table_root or fresh_work_dir(spark, "channel_current"))
    table.create(latest_channel_snapshot(channels, start))
    merge_channel_current(table, ingest_channel_snapshots(channels, chart, landed))
    return table.read()
