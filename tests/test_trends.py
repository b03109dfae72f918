"""Hashtags, publication times, forecasts and category changes on small tables and
against plain rules."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import video
from trendline import schemas
from trendline.operators.ranking import exact_median
from trendline.plans import trends, videos
from trendline.sources import tables

D = dt.date


def _videos(spark, *rows, **columns):
    base = spark.createDataFrame([video(v, "c1", "10", title, "pl", 5, day) for v, title, day in rows], schemas.VIDEOS)
    return base.withColumns(columns)


def test_hashtag_shares_against_the_week_before(spark):
    rows = _videos(spark, ("a", "#Żółć x#b_1 #", D(2024, 1, 7)), ("a", "#żółć", D(2024, 1, 8)), ("b", "none", D(2024, 1, 9)),
                   ("a", "http://x/#B_1-c", D(2024, 1, 14)), ("c", "#new", D(2024, 1, 14)), ("c", "#new", D(2024, 1, 28)))
    got = {(r.week_start.day, r.hashtag): tuple(r)[2:] for r in trends.trending_hashtags_weekly(rows).collect()}
    assert got == {(7, "żółć"): (1, 0.5, None), (7, "b_1"): (1, 0.5, None), (14, "b_1"): (1, 0.5, 0.5), (14, "new"): (1, 0.5, 0.0),
                   (28, "new"): (1, 1.0, None)}


@pytest.mark.parametrize("utc,weekday,hour", [
    ("2024-03-31 00:59", 7, 1), ("2024-03-31 01:00", 7, 3),  # clocks go forward at 2
    ("2024-10-27 00:30", 7, 2), ("2024-10-27 01:30", 7, 2), ("2024-10-27 02:00", 7, 3), ("2024-12-31 23:30", 3, 0)])
@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_publication_hours_follow_local_clocks(spark, utc, weekday, hour, zone):
    published = F.timestamp_micros(F.lit(int(dt.datetime.fromisoformat(utc + "+00:00").timestamp()) * 1_000_000))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = trends.publish_time_heatmap(_videos(spark, ("a", "t", D(2024, 1, 7)), video_published=published)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in got] == [(weekday, hour, 1, 5.0)]


def test_exact_medians(spark):
    rng = random.Random(3)
    rows = [(k, rng.randrange(9)) for k in "abc" for _ in range({"a": 1, "b": 40, "c": 41}[k])] + [("d", None)]
    got = exact_median(spark.createDataFrame(rows, "k string, v long").repartition(3), ["k"], "v").collect()
    assert {(r.k, r.rows, r.median) for r in got} == {(k, n, statistics.median(v for x, v in rows if x == k)) for k, n in (("a", 1), ("b", 40), ("c", 41))}


def test_forecasts_halve_the_error_of_the_last_value(spark):
    rows = trends.next_day_views_forecast_job(spark, data_dir("sf0.01"))
    assert rows.where("video_captured_at <= DATE'2024-02-29' OR NOT predicted_views > 0 OR predicted_views = double('inf')").count() == 0
    error = lambda c: F.median(F.abs(F.col(c) - F.col("actual_views")) / F.col("actual_views"))
    model, last = rows.where("actual_views > 0").agg(error("predicted_views"), error("last_views")).first()
    assert model <= last / 2


def test_forecasts_use_nothing_captured_later(spark):
    every = tables.videos(spark, data_dir("sf0.001"))
    forecast = lambda v: {(r.video_id, r.video_captured_at): r.predicted_views for r in trends.next_day_views_forecast(v).collect()}
    early, full = forecast(every.where("video_captured_at <= DATE'2024-03-15'")), forecast(every)
    assert early and all(full[key] == pytest.approx(value) for key, value in early.items())


def test_category_changes(spark):
    rows = [("a", "10", 1), ("a", "10", 1), ("a", "20", 3), ("a", "20", 4), ("a", "10", 5), ("a", "20", 5), ("b", "10", 1), ("a", "20", 9)]
    frame = spark.createDataFrame([video(v, "c", c, "t", "pl", 1, D(2024, 1, d)) for v, c, d in rows], schemas.VIDEOS)
    got = videos.video_category_changes(frame.where("video_captured_at < DATE'2024-01-05'"), frame.where("video_captured_at >= DATE'2024-01-05'"))
    assert sorted((r.changed_on.day, r.previous_day.day, r.old_category_ids, r.new_category_ids) for r in got.collect()) == [
        (3, 1, ["10"], ["20"]), (5, 4, ["20"], ["10", "20"]), (9, 5, ["10", "20"], ["20"])]
