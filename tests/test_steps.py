"""Building-block queries without a SQL statement, checked against
brute-force readings of the same Parquet files and against the reports
that compose them."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, rows_of_spark
from conftest import data_dir
from landed import channel_item, channel_response, channel_schema, chart_item, chart_response, chart_schema
from trendline.plans import daily, ingest, steps
from trendline.sources import tables


def _records(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _expected_scan(root, region, n):
    """Positions of the first n elements of each region fetch, one delivery per (day, etag)."""
    rows = [r for r in _records(root, "chart_responses") if r["region"] == region]
    first = {}
    for r in rows:
        key = (r["capture_date"], r["etag"])
        first[key] = min(first.get(key, r["response_id"]), r["response_id"])
    out = []
    for r in rows:
        if first[(r["capture_date"], r["etag"])] != r["response_id"]:
            continue
        for pos, item in enumerate(r["items"] or [], start=1):
            if pos <= n:
                out.append((r["response_id"], pos, None if item is None else item["id"]))
    return out


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("n", [3, 100])
def test_scan_videos_reads_the_first_n_elements_of_each_fetch(spark, data, n):
    root = data_dir(data)
    got = steps.scan_videos(tables.chart_responses(spark, root), "PL", n) \
        .select("response_id", "item_pos", "video_id")
    assert_same_rows(rows_of_spark(got), _expected_scan(root, "PL", n))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_scan_channels_takes_the_first_item(spark, data):
    root = data_dir(data)
    expected = []
    for r in _records(root, "channel_responses"):
        items = r["items"] or []
        first = items[0] if items else None
        expected.append((r["response_id"], len(items), None if first is None else first["id"]))
    got = steps.scan_channels(tables.channel_responses(spark, root)) \
        .select("response_id", "item_count", "channel_id")
    assert_same_rows(rows_of_spark(got), expected)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_flatten_videos_valid_rows_are_the_ingested_rows(spark, data):
    chart = tables.chart_responses(spark, data_dir(data))
    flat = steps.flatten_videos(chart)
    valid = flat.where("size(reasons) = 0").select(*ingest.ingest_chart_videos(chart).columns)
    assert_same_rows(rows_of_spark(valid), rows_of_spark(ingest.ingest_chart_videos(chart)))
    assert flat.count() == len(_expected_scan(data_dir(data), "PL", 1 << 30))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_flatten_channels_gives_one_row_per_response(spark, data):
    root = data_dir(data)
    flat = steps.flatten_channels(tables.channel_responses(spark, root))
    assert flat.count() == len(_records(root, "channel_responses"))
    bad = flat.where("size(reasons) = 0 AND channel_id IS NULL").count()
    assert bad == 0


def test_daily_post_text_holds_every_daily_post(spark):
    root = data_dir("sf0.001")
    posts = daily.daily_top_posts_job(spark, root).select("video_id", "text")
    texts = steps.daily_post_text_job(spark, root) \
        .where("video_captured_at = DATE '2024-03-31'").select("video_id", "text")
    missing = posts.exceptAll(texts).count()
    assert posts.count() > 0
    assert missing == 0


def test_daily_post_text_has_one_post_per_day_and_category(spark):
    out = steps.daily_post_text_job(spark, data_dir("odd"))
    assert out.count() == out.select("video_captured_at", "category_name").distinct().count()
    assert out.where("text IS NULL").count() == 0


def test_fill_defaults_names_each_absent_field(spark):
    day = dt.date(2024, 4, 1)
    # Made-up responses: item 1 lacks both languages, item 2 both counters,
    # item 3 is NULL; the channel lookup has no country.
    chart = spark.createDataFrame([chart_response(1, day, [
        chart_item("v1", absent=["snippet.defaultLanguage", "snippet.defaultAudioLanguage"]),
        chart_item("v2", absent=["statistics.likeCount", "statistics.commentCount"]),
        None])], chart_schema(spark))
    channel = spark.createDataFrame([channel_response(10, "c1", day, [channel_item("c1", country=None)])],
                                    channel_schema(spark))
    got = sorted(tuple(r) for r in steps.fill_defaults(chart, channel).collect())
    assert got == [("channel", 10, 1, "channel_market", "None"),
                   ("chart", 1, 1, "default_audio_language", ""),
                   ("chart", 1, 1, "default_language", ""),
                   ("chart", 1, 2, "video_comments", "0"),
                   ("chart", 1, 2, "video_likes", "0")]
