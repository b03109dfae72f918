"""Ingest of landed responses: validation with named reasons, duplicate
deliveries, and the day-by-day tracked channel set against a plain loop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import CHANNELS
from landed import (channel_item, channel_response, channel_schema, chart_item, chart_response,
                    chart_schema)
from trendline import schemas
from trendline.plans import ingest
from trendline.sources import tables
from trendline.sources.landed import flatten_channel_responses

D1, D2, D3 = dt.date(2024, 4, 1), dt.date(2024, 4, 2), dt.date(2024, 4, 3)


def charts(spark):
    # Made-up chart fetches for the test; several items are malformed on purpose.
    rows = [
        chart_response(1, D1, [
            chart_item("ok1"),
            chart_item("opt", absent=["snippet.defaultLanguage", "snippet.defaultAudioLanguage",
                                      "statistics.likeCount", "statistics.commentCount"]),
            chart_item("noviews", absent=["statistics.viewCount"]),
            chart_item("badlikes", likes="12.3 tys."),
            chart_item("big", views="5000000000"),
            None,
            chart_item("offset", published="2024-04-01T10:00:00+02:00"),
            chart_item("pth", duration="PTH"),
        ]),
        chart_response(2, D1, [chart_item("dup")], etag="etag1"),  # second delivery of fetch 1
        chart_response(3, D2, None),
        chart_response(4, D2, []),
        chart_response(5, D2, [chart_item("x1", channel="cNew")], region="pl"),
        chart_response(6, D3, [chart_item("x2", channel="cNew")]),
    ]
    return spark.createDataFrame(rows, chart_schema(spark))


def test_chart_items_validated(spark):
    chart = charts(spark)
    valid = {r["video_id"]: r for r in ingest.ingest_chart_videos(chart).collect()}
    assert set(valid) == {"ok1", "opt", "big", "x2"}
    assert valid["opt"]["default_language"] == "" and valid["opt"]["video_likes"] == 0
    assert valid["big"]["video_views"] == 5000000000
    assert valid["ok1"]["video_duration"] == 65
    rejects = {(r["response_id"], r["item_pos"]): r["reasons"] for r in ingest.reject_chart_items(chart).collect()}
    assert rejects == {(1, 3): ["video_views"], (1, 4): ["video_likes"], (1, 6): ["item"],
                       (1, 7): ["video_published"], (1, 8): ["video_duration"]}


def test_quality_by_response(spark):
    rows = {r["response_id"]: r for r in ingest.ingest_quality_by_response(charts(spark)).collect()}
    assert (rows[1]["items_total"], rows[1]["items_null"], rows[1]["valid"], rows[1]["rejected"]) == (8, 1, 3, 5)
    assert rows[2]["duplicate_of"] == 1 and rows[1]["duplicate_of"] is None
    assert rows[3]["items_total"] == 0 and rows[4]["items_total"] == 0


def _tracking_loop(stored_ids, chart_days, charting, responses):
    """Plain-Python version: walk the days, carrying accepted snapshot ids."""
    carried, tracked, accepted = set(), set(), []
    for d in sorted(chart_days):
        today = set(stored_ids) | {c for day, c in charting if day == d} | carried
        tracked |= {(d, c) for c in today}
        got = [r for r in responses if r[2] == d and r[1] in today]
        accepted += got
        carried |= {r[3] for r in got if r[4]}
    return tracked, accepted


def test_tracking_against_plain_loop(spark):
    chart = spark.createDataFrame([
        chart_response(1, D1, [chart_item("v1", channel="cX")]),
        chart_response(2, D2, [chart_item("v2", channel="cY")]),
        chart_response(3, D3, [chart_item("v3", channel="c1")]),
    ], chart_schema(spark))
    resp_rows = [
        channel_response(10, "c1", D1, [channel_item("c1")]),
        channel_response(11, "cX", D1, [channel_item("cX")]),
        channel_response(12, "cX", D2, [channel_item("cX")]),             # tracked from an earlier snapshot
        channel_response(13, "cY", D2, [channel_item("cZ")]),             # answer names another id
        channel_response(14, "cZ", D3, [channel_item("cZ")]),             # tracked through cY's answer
        channel_response(15, "cY", D3, [channel_item("cY", hidden=True)]),  # cY answered as cZ: untracked
        channel_response(16, "cQ", D3, [channel_item("cQ")]),             # nobody asked for cQ
        channel_response(17, "cX", dt.date(2024, 4, 9), [channel_item("cX")]),  # no chart that day
        channel_response(18, "c2", D2, []),                               # empty answer: a reject
        channel_response(19, "c3", D3, [channel_item("c3", hidden=True)]),  # hidden subscribers
    ]
    channel = spark.createDataFrame(resp_rows, channel_schema(spark))
    stored = spark.createDataFrame(CHANNELS, schemas.CHANNELS)
    t = ingest.resolve_tracking(stored, chart, channel)
    got_tracked = {(r[0], r[1]) for r in t.tracked.collect()}
    got_resp = sorted(r["response_id"] for r in t.tracked_responses.collect())
    stored_ids = {c[0] for c in CHANNELS}
    flat = [(r["response_id"], r["requested_id"], r["capture_date"],
             (r["items"] or [None])[0]["id"] if r["items"] else None,
             bool(r["items"]) and r["items"][0]["statistics"]["subscriberCount"] is not None)
            for r in resp_rows]
    charting = [(D1, "cX"), (D2, "cY"), (D3, "c1")]
    exp_tracked, exp_acc = _tracking_loop(stored_ids, [D1, D2, D3], charting, flat)
    assert got_tracked == exp_tracked
    assert got_resp == sorted(r[0] for r in exp_acc)
    untracked = sorted(r[0] for r in ingest.untracked_channel_responses(stored, chart, channel, tracking=t).collect())
    assert untracked == sorted(r[0] for r in flat if r[0] not in set(got_resp))
    assert untracked == [15, 16, 17]
    missing = {(r[0], r[1]) for r in ingest.missing_channel_responses(stored, chart, channel, tracking=t).collect()}
    asked = {(r[2], r[1]) for r in flat}
    assert missing == {p for p in exp_tracked if p not in asked}
    rejects = {r["response_id"]: r["reasons"] for r in ingest.reject_channel_items(stored, chart, channel, tracking=t).collect()}
    assert rejects == {18: ["item"], 19: ["channel_subs"]}


def test_positions_collapse_duplicate_deliveries(spark):
    rows = {r["video_id"]: r for r in ingest.landed_chart_positions(charts(spark)).collect()}
    assert rows["ok1"]["best_position"] == 1 and rows["ok1"]["fetches"] == 1
    assert "dup" not in rows
    assert rows["pth"]["best_position"] == 8


def test_counter_report_counts_bad_counters(spark):
    rows = {(r["response_id"], r["item_pos"]): r for r in ingest.parse_counters(charts(spark)).collect()}
    assert rows[(1, 4)]["bad_counters"] == 1 and rows[(1, 4)]["likes"] is None
    assert rows[(1, 2)]["likes"] is None and rows[(1, 2)]["bad_counters"] == 0
    assert (1, 6) not in rows


def test_tracking_follows_chains_of_answers(spark):
    d4 = dt.date(2024, 4, 4)
    chart = spark.createDataFrame([
        chart_response(1, D1, [chart_item("v1", channel="cX")]),
        chart_response(2, D2, [chart_item("v2", channel="c1")]),
        chart_response(3, D3, [chart_item("v3", channel="c1")]),
        chart_response(4, d4, [chart_item("v4", channel="c1")]),
    ], chart_schema(spark))
    resp_rows = [
        channel_response(10, "cX", D1, [channel_item("cX")]),   # charting: tracked
        channel_response(11, "cX", D2, [channel_item("cY")]),   # tracked from D1, answers as cY
        channel_response(12, "cY", D3, [channel_item("cW")]),   # tracked through cY, answers as cW
        channel_response(13, "cW", d4, [channel_item("cW")]),   # tracked through cW
        channel_response(14, "cW", D3, [channel_item("cW")]),   # cW not yet tracked on D3
    ]
    channel = spark.createDataFrame(resp_rows, channel_schema(spark))
    stored = spark.createDataFrame(CHANNELS, schemas.CHANNELS)
    t = ingest.resolve_tracking(stored, chart, channel)
    flat = [(r["response_id"], r["requested_id"], r["capture_date"], r["items"][0]["id"], True) for r in resp_rows]
    charting = [(D1, "cX"), (D2, "c1"), (D3, "c1"), (d4, "c1")]
    exp_tracked, exp_acc = _tracking_loop({c[0] for c in CHANNELS}, [D1, D2, D3, d4], charting, flat)
    assert {(r[0], r[1]) for r in t.tracked.collect()} == exp_tracked
    assert sorted(r["response_id"] for r in t.tracked_responses.collect()) == sorted(r[0] for r in exp_acc)
    assert sorted(r[0] for r in exp_acc) == [10, 11, 12, 13]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_tracking_on_landed_tables_matches_plain_loop(spark, data):
    root = data_dir(data)
    stored = tables.channels(spark, root)
    chart, channel = tables.chart_responses(spark, root), tables.channel_responses(spark, root)
    t = ingest.resolve_tracking(stored, chart, channel)
    stored_ids = {r[0] for r in stored.select("channel_id").distinct().collect()}
    charting = {(r[0], r[1]) for r in ingest.ingest_chart_videos(chart)
                .select("video_captured_at", "channel_id").distinct().collect()}
    flat = [(r["response_id"], r["requested_id"], r["capture_date"], r["channel_id"], len(r["reasons"]) == 0)
            for r in flatten_channel_responses(channel).collect()]
    exp_tracked, exp_acc = _tracking_loop(stored_ids, ingest.landed_days(chart), charting, flat)
    assert {(r[0], r[1]) for r in t.tracked.collect()} == exp_tracked
    assert sorted(r["response_id"] for r in t.tracked_responses.collect()) == sorted(r[0] for r in exp_acc)
    assert len(exp_acc) > 0
