"""Seven-day category counts, sliding by one day, kept from a stream of
video snapshot rows.

Rows are joined to the (static) category dimension and counted per sliding
window of capture days. The aggregation state is one count per window and
category name, so it grows with the number of days, not with rows. Complete
mode keeps late rows counting; each micro-batch replaces the result table,
which makes a replayed batch harmless. The checkpoint holds offsets and
state, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendline.functions.dates import day_start_utc, utc_day

WINDOW = "7 days"
SLIDE = "1 day"


def windowed_category_counts(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Per window ending at D (exclusive) over D-7..D-1: matched rows per name.

    Works on a streaming or a static ``videos`` DataFrame.
    """
    lookup = categories.select(F.col("category_id").alias("video_category_id"), "category_name")
    ts = day_start_utc(F.col("video_captured_at")).alias("_ts")
    matched = videos.select("video_category_id", ts).join(lookup, "video_category_id", "inner")
    counts = matched.groupBy(F.window("_ts", WINDOW, SLIDE), "category_name").agg(
        F.count(F.lit(1)).alias("occurrences"))
    return counts.select(utc_day(F.col("window.end")).alias("window_end"), "category_name", "occurrences")


def start_category_counts(videos_stream: DataFrame, categories: DataFrame, result_path: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the streaming count; the result table at ``result_path`` is
    rewritten with the full current counts after every micro-batch."""
    counts = windowed_category_counts(videos_stream, categories)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint) \
        .foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
