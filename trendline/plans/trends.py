"""What moves on the chart: hashtags that gain or lose ground, the hours at which
successful videos appear, and each video's views one day ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.functions.dates import as_date, week_start
from trendline.operators.history import calendar_previous
from trendline.operators.ranking import exact_median
from trendline.operators.regression import fit_linear, weighted_sum
from trendline.plans.videos import video_days
from trendline.sources import tables

HASHTAG = r"#([\p{L}\p{Nd}_]+)"
TIME_ZONE = "Europe/Warsaw"
TRAIN_END = dt.date(2024, 2, 29)
MOST_GROWTH = 1.0  # logarithm; faster changes from day to day are corrections, not growth


def hashtags_in(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(HASHTAG), F.lit(1))


def trending_hashtags_weekly(videos: DataFrame) -> DataFrame:
    """Hashtags of the charting videos' titles and descriptions per Sunday week, with
    the share of the week's videos that carry each, and its share the week before:
    0 if no video carried it then, NULL if that week has no rows."""
    weekly = videos.select(week_start(F.col("video_captured_at")).alias("week_start"), "video_id", "video_title", "video_description")
    totals = weekly.groupBy("week_start").agg(F.count_distinct("video_id").alias("total"))
    tags = F.array_distinct(F.concat(*[F.transform(F.coalesce(hashtags_in(F.col(c)), F.array().cast("array<string>")), F.lower)
                                       for c in ("video_title", "video_description")]))
    counts = (weekly.select("week_start", "video_id", F.explode(tags).alias("hashtag")).distinct()
              .groupBy("week_start", "hashtag").agg(F.count("*").alias("videos")))
    shares = counts.join(totals, "week_start").withColumn("share", F.col("videos") / F.col("total")).drop("total")
    before = shares.select(F.date_add("week_start", 7).alias("week_start"), "hashtag", F.col("share").alias("previous"))
    weeks = totals.select(F.date_add("week_start", 7).alias("week_start"), F.lit(0.0).alias("none"))
    return (shares.join(before, ["week_start", "hashtag"], "left").join(weeks, "week_start", "left")
            .select("week_start", "hashtag", "videos", "share", F.coalesce("previous", "none").alias("previous_share")))


def local_time(ts: Column, zone: str = TIME_ZONE) -> Column:
    """Wall-clock time of an instant in ``zone``, whatever the session's own zone."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), ts.cast("timestamp_ntz"))


def publish_time_heatmap(videos: DataFrame, zone: str = TIME_ZONE) -> DataFrame:
    """Videos by the local weekday (1 is Monday) and hour of their publication, and the
    median of the most views each one reached."""
    each = videos.groupBy("video_id").agg(F.min("video_published").alias("published"), F.max("video_views").alias("peak_views"))
    local = local_time(F.col("published"), zone)
    placed = each.select((F.weekday(local) + 1).cast("int").alias("weekday"), F.hour(local).cast("int").alias("hour"), "peak_views")
    return exact_median(placed, ["weekday", "hour"], "peak_views").select(
        "weekday", "hour", F.col("rows").alias("videos"), F.col("median").alias("median_peak_views"))


def _growth(later: Column, earlier: Column) -> Column:
    """Logarithm of a day's growth, without the jumps that corrected counters make."""
    log = lambda c: F.ln(F.greatest(c, F.lit(1)).cast("double"))
    return F.greatest(F.least(log(later) - log(earlier), F.lit(MOST_GROWTH)), F.lit(-MOST_GROWTH))


def next_day_views_forecast(videos: DataFrame, train_end=TRAIN_END) -> DataFrame:
    """Each charting video's views one day ahead, for the days after ``train_end``.

    A video tends to keep its rate of growth, so the next day's growth is a linear
    function of the latest and the mean growth so far. Videos on their first day
    get the mean growth of such videos. Both are learned from days up to
    ``train_end``, and a forecast uses nothing captured after its day.
    """
    last = F.lit(as_date(train_end))
    days = video_days(videos).drop("rows")
    so_far = Window.partitionBy("video_id").orderBy("video_captured_at")
    known = (calendar_previous(days, "video_id", "video_captured_at", ["views"])
             .withColumn("grown", _growth(F.col("views"), F.col("prev_views")))
             .withColumn("mean_grown", F.avg("grown").over(so_far.rowsBetween(Window.unboundedPreceding, 0))))
    following = days.select("video_id", F.date_sub("video_captured_at", 1).alias("video_captured_at"), F.col("views").alias("actual_views"))
    rows = known.join(following, ["video_id", "video_captured_at"], "left")
    seen = rows.where((F.col("video_captured_at") < last) & F.col("actual_views").isNotNull())
    actual = _growth(F.col("actual_views"), F.col("views"))
    has_past = F.col("mean_grown").isNotNull()
    latest = F.coalesce("grown", "mean_grown")  # the day before may be missing
    features = [F.lit(1.0), latest, F.col("mean_grown")]
    steady, first = fit_linear(seen.where(has_past), features, actual), fit_linear(seen.where(~has_past), [F.lit(1.0)], actual)
    growth = F.when(has_past, weighted_sum(features, steady)).otherwise(F.lit(first[0]))
    return rows.where(F.col("video_captured_at") > last).select(
        "video_id", "video_captured_at", F.col("views").alias("last_views"),
        (F.greatest("views", F.lit(1)) * F.exp(growth)).alias("predicted_views"), "actual_views")


# Jobs over stored tables ---------------------------------------------------

def trending_hashtags_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    return trending_hashtags_weekly(tables.videos(spark, root))


def publish_time_heatmap_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_time_heatmap(tables.videos(spark, root))


def next_day_views_forecast_job(spark: SparkSession, root: str, train_end=TRAIN_END) -> DataFrame:
    return next_day_views_forecast(tables.videos(spark, root), train_end)
