"""Channels that pass a round number of views or subscribers, from a stream of
channel snapshots.

A round number is one digit followed by at least four zeros. Snapshots may come in
any order and late ones count, so a milestone can move to an earlier day, or go when
an earlier day turns out to be the channel's first.

The stream keeps the highest counters of each channel and day. A micro-batch notes
the days that it changed, as a file set of its own, unless an earlier day is known
to have reached as much; so notes grow with the milestones passed, not with the
snapshots. A repeated batch replaces its own notes. Offsets, state and notes lie in
one folder, and a restart goes on from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendline.session import fresh_work_dir, path_exists
from trendline.sources import tables

METRICS = {"views": "total_views", "subs": "channel_subs"}
MILESTONES = [digit * 10 ** zeros for zeros in range(4, 19) for digit in range(1, 10)]  # all that fit a long
NOTE = "channel_id string, metric string, day date, value long, channel_name string"


def daily_values(snapshots: DataFrame) -> DataFrame:
    """Each channel's highest counters and smallest name per day."""
    return snapshots.groupBy("channel_id", F.col("updated_at").alias("day")).agg(
        *[F.max(column).alias(metric) for metric, column in METRICS.items()], F.min("channel_name").alias("channel_name"))


def _by_metric(days: DataFrame) -> DataFrame:
    """One row per channel, metric and day; a counter of 0 is hidden and left out."""
    return (days.unpivot(["channel_id", "day", "channel_name"], list(METRICS), "metric", "value")
            .where("value > 0 AND day IS NOT NULL").select("channel_id", "metric", "day", "value", "channel_name"))


def _passed(days: DataFrame) -> Column:
    """The milestones that a day reached and no earlier one did; NULL on a first day."""
    earlier = Window.partitionBy("channel_id", "metric").orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    best = F.max("value").over(earlier)
    return F.when(best.isNotNull(), F.filter(F.lit(MILESTONES), lambda m: (m > best) & (m <= F.col("value"))))


def milestones(days: DataFrame) -> DataFrame:
    """Every milestone with the first day that reached it, from rows like ``NOTE``.

    What a channel had on its first day isn't passed. Several rows of one day count
    as one. The window holds one channel's days.
    """
    one = days.groupBy("channel_id", "metric", "day").agg(F.max("value").alias("value"), F.min("channel_name").alias("channel_name"))
    return one.withColumn("milestone", _passed(one)).select(
        "channel_id", "metric", F.explode("milestone").alias("milestone"), F.col("day").alias("passed_on"), "value", "channel_name")


def start_milestones(snapshots: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Start or resume the stream that keeps the milestones in ``folder`` current."""
    def note(batch: DataFrame, batch_id: int) -> None:
        changed = _by_metric(batch).withColumn("new", F.lit(True))
        # A repeated batch must not count what it noted when it was stopped.
        known = _notes(batch.sparkSession, folder).where(F.col("batch") < batch_id).drop("batch")
        both = changed.unionByName(known.withColumn("new", F.lit(False)))
        passed = both.withColumn("passed", _passed(both))
        (passed.where("new AND (passed IS NULL OR size(passed) > 0)").drop("new", "passed")
         .write.mode("overwrite").parquet(f"{folder}/notes/batch={batch_id}"))

    writer = daily_values(snapshots).writeStream.outputMode("update").option("checkpointLocation", f"{folder}/progress").foreachBatch(note)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")).start()


def _notes(spark: SparkSession, folder: str) -> DataFrame:
    schema = f"{NOTE}, batch long"
    if not path_exists(spark, f"{folder}/notes"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/notes")


def read_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """The milestones passed so far, one row for each channel, metric and milestone."""
    return milestones(_notes(spark, folder).drop("batch"))


def channel_milestones_job(spark: SparkSession, root: str) -> DataFrame:
    """Milestones of the stored channel snapshots, read as a stream to its present end."""
    folder = fresh_work_dir(spark, "channel_milestones")
    start_milestones(tables.stream_table(spark, root, tables.CHANNELS), folder).awaitTermination()
    return read_milestones(spark, folder)
