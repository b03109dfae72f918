"""Post delivery: outcome statistics, posts to retry and media ids from
upload receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.functions.text import media_id
from trendline.operators.ranking import asc, desc, exact_median, top_row_per_group
from trendline.sources import tables

ACCEPTED = 201
RATE_LIMITED = 429


def post_delivery_stats(receipts: DataFrame) -> DataFrame:
    """Per report and run day: attempts, accepted, failed, timeouts, rate
    limits and distinct videos posted."""
    status = F.col("status_code")
    ok = status == ACCEPTED
    agg = receipts.groupBy("report", "as_of").agg(
        F.count(F.lit(1)).alias("attempts"), F.count(F.when(ok, 1)).alias("accepted"),
        F.count(F.when(status.isNull(), 1)).alias("timeouts"),
        F.count(F.when(status == RATE_LIMITED, 1)).alias("rate_limited"),
        F.countDistinct(F.when(ok, F.col("video_id"))).alias("videos_posted"))
    return agg.select("report", "as_of", "attempts", "accepted",
                      (F.col("attempts") - F.col("accepted")).alias("failed"),
                      "timeouts", "rate_limited", "videos_posted")


def posts_to_retry(receipts: DataFrame) -> DataFrame:
    """Daily-top videos with no accepted receipt on their run day, with the
    latest attempt's status and error."""
    daily = receipts.where((F.col("report") == "daily_top") & F.col("video_id").isNotNull())
    agg = daily.groupBy("as_of", "video_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("status_code") == ACCEPTED).cast("int")).alias("_ok"),
        F.max(F.struct("attempted_at", "receipt_id", "status_code", "error")).alias("_last"))
    pending = agg.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
    return pending.select("as_of", "video_id", "attempts",
                          F.col("_last.status_code").alias("last_status"),
                          F.col("_last.error").alias("last_error"))


def extract_media_ids(uploads: DataFrame) -> DataFrame:
    """The media id of each upload receipt, NULL where there is none."""
    return uploads.select("upload_id", "report", "as_of", media_id(F.col("receipt")).alias("media_id"))


def latest_media_ids(uploads: DataFrame, as_of) -> DataFrame:
    """Per report, the media id of the run day's latest upload that has one."""
    ids = extract_media_ids(uploads).where((F.col("as_of") == F.lit(as_of)) & F.col("media_id").isNotNull())
    return ids.groupBy("report").agg(F.max(F.struct("upload_id", "media_id")).alias("_m")) \
        .select("report", F.col("_m.media_id").alias("media_id"))


def _published(receipts: DataFrame) -> DataFrame:
    """Videos of the daily posts that went out, by run day."""
    return (receipts.where((F.col("report") == "daily_top") & (F.col("status_code") == ACCEPTED) & F.col("video_id").isNotNull())
            .select("as_of", "video_id").distinct())


def daily_post_audit(receipts: DataFrame, videos: DataFrame, categories: DataFrame, language: str = "pl") -> DataFrame:
    """Each published daily post beside the video that its category's report should
    have chosen the day before: the most viewed one with audio in ``language``."""
    posts = _published(receipts).withColumn("day", F.date_sub("as_of", 1))
    reported = posts.join(videos.select(F.col("video_captured_at").alias("day")).distinct(), "day", "left_semi")
    named = (videos.where(F.col("default_audio_language") == language)
             .join(posts.select(F.col("day").alias("video_captured_at")).distinct(), "video_captured_at", "left_semi")
             .join(categories.select(F.col("category_id").alias("video_category_id"), "category_name"), "video_category_id")
             .select(F.col("video_captured_at").alias("day"), "video_id", "video_views", "category_name"))
    best = top_row_per_group(named, ["day", "category_name"], [desc("video_views"), asc("video_id")], []).select(
        "day", "category_name", F.col("video_id").alias("best_video_id"), F.col("video_views").alias("best_views"))
    own = top_row_per_group(named.join(posts, ["day", "video_id"], "left_semi"), ["day", "video_id"],
                            [desc("video_views"), asc("category_name")], []).withColumnRenamed("video_views", "views")
    verdict = (F.when(F.col("views").isNull(), "ineligible").when(F.col("best_video_id") == F.col("video_id"), "best").otherwise("beaten"))
    return (reported.join(own, ["day", "video_id"], "left").join(best, ["day", "category_name"], "left")
            .select("as_of", "video_id", "category_name", "views", "best_video_id", "best_views", verdict.alias("verdict")))


def post_view_lift(receipts: DataFrame, videos: DataFrame) -> DataFrame:
    """Growth of each posted video from the day before its post to the day after,
    beside the median growth of the videos of its category without a post around then."""
    posts = _published(receipts)
    days = videos.groupBy("video_id", "video_captured_at").agg(F.max("video_views").alias("views"), F.min("video_category_id").alias("category"))
    before = days.select("video_id", F.date_add("video_captured_at", 1).alias("as_of"), F.col("views").alias("views_before"), "category")
    after = days.select("video_id", F.date_sub("video_captured_at", 1).alias("as_of"), F.col("views").alias("views_after"))
    growth = (before.where("views_before > 0").join(posts.select("as_of").distinct(), "as_of", "left_semi").join(after, ["video_id", "as_of"])
              .withColumn("growth", F.col("views_after") / F.col("views_before")))
    around = posts.select("video_id", F.explode(F.array(*[F.date_add("as_of", n) for n in (-1, 0, 1)])).alias("as_of")).distinct()
    peers = exact_median(growth.join(around, ["video_id", "as_of"], "left_anti"), ["as_of", "category"], "growth")
    return growth.join(posts, ["as_of", "video_id"]).join(peers, ["as_of", "category"], "left").select(
        "as_of", "video_id", "views_before", "views_after", "growth", F.coalesce("rows", F.lit(0)).alias("peers"), F.col("median").alias("peer_growth"))


# Jobs over stored tables ---------------------------------------------------

def post_delivery_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return post_delivery_stats(tables.post_receipts(spark, root))


def posts_to_retry_job(spark: SparkSession, root: str) -> DataFrame:
    return posts_to_retry(tables.post_receipts(spark, root))


def extract_media_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return extract_media_ids(tables.upload_receipts(spark, root))


def daily_post_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_post_audit(tables.post_receipts(spark, root), tables.videos(spark, root), tables.categories(spark, root))


def post_view_lift_job(spark: SparkSession, root: str) -> DataFrame:
    return post_view_lift(tables.post_receipts(spark, root), tables.videos(spark, root))
