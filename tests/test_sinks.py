"""Writers: append versus replace-day, idempotent reruns, clustered layout,
the outbox and the current-state channel table."""

import datetime as dt
import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fixtures import CHANNELS, VIDEOS, frames
from landed import channel_item, channel_response, channel_schema, chart_item, chart_response, chart_schema
from trendline import schemas
from trendline.__main__ import main
from trendline.plans import channels as channel_plans
from trendline.sinks import jobs
from trendline.sinks.ingest import CHANNELS as CHANNEL_TABLE, VIDEOS as VIDEO_TABLE, IngestRejected, daily_ingest
from trendline.sinks.store import APPEND, REPLACE_DAY, SnapshotStore
from trendline.sources import tables


def _sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_append_and_replace_day(spark, workdir):
    v, _, _, _ = frames(spark)
    store = SnapshotStore(spark, workdir)
    store.seed(VIDEO_TABLE, v, schemas.VIDEOS, schemas.VIDEO_DAY)
    new = v.where(F.col("video_captured_at") == dt.date(2024, 1, 7))
    appended = jobs.append_snapshot(store, new, APPEND)
    assert appended.count() == len(VIDEOS) + new.count()
    store2 = SnapshotStore(spark, workdir + "/second")
    store2.seed(VIDEO_TABLE, v, schemas.VIDEOS, schemas.VIDEO_DAY)
    once = _sorted_rows(jobs.append_snapshot(store2, new.limit(2), REPLACE_DAY))
    twice = _sorted_rows(jobs.append_snapshot(store2, new.limit(2), REPLACE_DAY))
    assert once == twice
    days = {r[-1] for r in once}
    assert dt.date(2024, 1, 1) in days and sum(1 for r in once if r[-1] == dt.date(2024, 1, 7)) == 2


def test_clustered_write_keeps_rows_and_orders_files(spark, workdir):
    root = data_dir("odd")
    source = spark.read.parquet(f"{root}/daily_top_videos.parquet")
    target = os.path.join(workdir, "clustered")
    out = jobs.clustered_write(source, target, partitions=6)
    assert _sorted_rows(out) == _sorted_rows(source.select(*schemas.VIDEOS.fieldNames()))
    for day_dir in glob.glob(os.path.join(target, "video_captured_at=*")):
        ranges = []
        for f in sorted(glob.glob(os.path.join(day_dir, "*.parquet"))):
            t = pq.read_table(f, columns=["channel_id", "video_category_id"]).to_pylist()
            keys = [(r["channel_id"] or "", r["video_category_id"] or "") for r in t]
            assert keys == sorted(keys)
            if keys:
                ranges.append((keys[0], keys[-1]))
        ranges.sort()
        for a, b in zip(ranges, ranges[1:]):
            assert a[1] <= b[0]


def test_outbox_rerun_replaces_only_its_day(spark, workdir):
    v, ch, c, r = frames(spark)
    uploads = spark.createDataFrame(
        [(1, "weekly_categories", dt.date(2024, 1, 8), "Media(media_id=77, size=1)"),
         (2, "weekly_categories", dt.date(2024, 1, 8), "error"),
         (3, "weekly_views_growth", dt.date(2024, 1, 8), "Media(media_id=5,")],
        "upload_id bigint, report string, as_of date, receipt string")
    store = SnapshotStore(spark, workdir)
    first = jobs.post_outbox(store, jobs.outbox_rows(v, c, ch, r, uploads, dt.date(2024, 1, 8))).collect()
    jobs.post_outbox(store, jobs.outbox_rows(v, c, ch, r, uploads, dt.date(2024, 1, 9)))
    again = jobs.post_outbox(store, jobs.outbox_rows(v, c, ch, r, uploads, dt.date(2024, 1, 8)))
    day8 = [x for x in again.collect() if x["as_of"] == dt.date(2024, 1, 8)]
    assert sorted(map(tuple, day8)) == sorted(map(tuple, first))
    payloads = {x["report"]: json.loads(x["payload"]) for x in day8 if x["rank"] == 1}
    assert payloads["weekly_categories"]["media"] == {"media_ids": ["77"]}
    assert payloads["weekly_views_growth"]["media"] == {"media_ids": ["5"]}
    assert "media" not in payloads["weekly_subs_growth"]
    assert set(payloads["daily_top"]) == {"text"}
    assert {x["as_of"] for x in again.collect()} == {dt.date(2024, 1, 8), dt.date(2024, 1, 9)}


def _snapshot(channel, name, views, subs, day):
    return (channel, name, "youtube#channel", dt.datetime(2020, 1, 1), f"https://img/{channel}", views, "PL", subs, 11, "o", day)


def _current(spark, folder, ch):
    table = jobs.channel_current_table(spark, folder, buckets=8)
    table.create(channel_plans.latest_channel_snapshot(ch, dt.date(2024, 1, 7)))
    return table


def test_channel_merge_equals_latest_snapshot_and_replay_is_a_no_op(spark, workdir):
    _, ch, _, _ = frames(spark)
    d8, d9 = dt.date(2024, 1, 8), dt.date(2024, 1, 9)
    new = spark.createDataFrame([
        _snapshot("c1", "Kanal A2", 1700, 20, d8), _snapshot("c1", "Kanal A2", 1700, 19, d8), _snapshot("c7", "Nowy", 5, 1, d8),
        _snapshot("c1", "Kanal A3", 5, 1, d9), _snapshot("c2", "B", 7, 1, d8), _snapshot("c2", "C", 9, 1, d8)], schemas.CHANNELS)
    together, one_by_one = _current(spark, f"{workdir}/a", ch), _current(spark, f"{workdir}/b", ch)
    assert jobs.merge_channel_current(together, new) > 0
    for day in (d8, d9):
        jobs.merge_channel_current(one_by_one, new.where(F.col("updated_at") == day))
    expected = _sorted_rows(channel_plans.latest_channel_snapshot(ch.unionByName(new), d9).select(*schemas.CHANNEL_CURRENT.fieldNames()))
    assert _sorted_rows(together.read()) == _sorted_rows(one_by_one.read()) == expected
    assert jobs.merge_channel_current(together, new) == 0
    assert _sorted_rows(_current(spark, f"{workdir}/a", ch).read()) == expected


def _files(folder):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{folder}/**/part-*", recursive=True)}


def test_merging_one_channel_rewrites_one_bucket(spark, workdir):
    _, ch, _, _ = frames(spark)
    table = _current(spark, workdir, ch)
    before = _files(table.path)
    assert jobs.merge_channel_current(table, spark.createDataFrame([_snapshot("c1", "A", 1, 1, dt.date(2024, 1, 8))], schemas.CHANNELS)) == 1
    changed = {os.path.dirname(f) for f in set(_files(table.path).items()) ^ set(before.items()) for f in [f[0]]}
    assert len(changed) == 1 and len(before) > 1


def test_gone_channels_leave_and_other_days_stay_untouched(spark, workdir):
    v, ch, _, _ = frames(spark)
    store = SnapshotStore(spark, workdir)
    store.seed(VIDEO_TABLE, v, schemas.VIDEOS, schemas.VIDEO_DAY)
    store.seed(CHANNEL_TABLE, ch, schemas.CHANNELS, schemas.CHANNEL_DAY)
    day = dt.date(2024, 1, 8)
    lookups = spark.createDataFrame([
        channel_response(1, "c9", day, None), channel_response(2, "c9", day, [None]), channel_response(3, "c4", day, []),
        channel_response(4, "c1", day, []), channel_response(5, "c1", day, [channel_item("c1")])], channel_schema(spark))
    before = _files(workdir)
    lost = {(r.table_name, r.day): (r.rows_before, r.rows_removed) for r in jobs.purge_gone_channels(store, lookups).collect()}
    assert {k: n for k, n in lost.items() if n[1]} == {
        ("videos", dt.date(2024, 1, 7)): (7, 1), ("channels", dt.date(2024, 1, 2)): (1, 1), ("channels", dt.date(2024, 1, 7)): (6, 1)}
    assert _sorted_rows(store.read(VIDEO_TABLE)) == _sorted_rows(v.where("channel_id != 'c9'"))
    assert _sorted_rows(store.read(CHANNEL_TABLE)) == _sorted_rows(ch.where("channel_id != 'c4'"))
    after = _files(workdir)
    assert all("2024-01-07" in f or "2024-01-02" in f for f, _ in set(before.items()) ^ set(after.items()))
    assert jobs.purge_gone_channels(store, lookups).where("rows_removed > 0").count() == 0


def test_daily_ingest_rerun_leaves_tables_as_after_one_run(spark, workdir):
    d1, d2 = dt.date(2024, 1, 8), dt.date(2024, 1, 9)
    chart = spark.createDataFrame([
        chart_response(1, d1, [chart_item("n1", channel="c1"), chart_item("n2", channel="cN"), None]),
        chart_response(2, d2, [chart_item("n3", channel="c2")], late_days=2),
    ], chart_schema(spark))
    channel = spark.createDataFrame([
        channel_response(10, "c1", d1, [channel_item("c1")]),
        channel_response(11, "cN", d1, [channel_item("cN")]),
        channel_response(12, "cN", d2, [channel_item("cN", views="1001")]),
        channel_response(13, "c2", d2, None),
    ], channel_schema(spark))
    v, ch, _, _ = frames(spark)
    store = SnapshotStore(spark, workdir)
    store.seed(VIDEO_TABLE, v, schemas.VIDEOS, schemas.VIDEO_DAY)
    store.seed(CHANNEL_TABLE, ch, schemas.CHANNELS, schemas.CHANNEL_DAY)
    summary = {r["capture_date"]: tuple(r)[1:] for r in daily_ingest(store, chart, channel).collect()}
    stored_ids = {c[0] for c in CHANNELS}
    # d1: two videos, one NULL element; c1 and cN answered, the other stored ids did not.
    assert summary[d1] == (2, 1, 2, 0, len(stored_ids) - 1)
    # d2: cN is tracked from its d1 snapshot; c2's answer is empty.
    assert summary[d2] == (1, 0, 1, 1, len(stored_ids) + 1 - 2)
    videos_once, channels_once = _sorted_rows(store.read(VIDEO_TABLE)), _sorted_rows(store.read(CHANNEL_TABLE))
    daily_ingest(store, chart, channel)
    assert _sorted_rows(store.read(VIDEO_TABLE)) == videos_once
    assert _sorted_rows(store.read(CHANNEL_TABLE)) == channels_once
    assert len(videos_once) == len(VIDEOS) + 3 and len(channels_once) == len(CHANNELS) + 3


def _landed(spark, day, *videos):
    return (spark.createDataFrame([chart_response(1, day, [chart_item(v, channel="c1") for v in videos] or [None])], chart_schema(spark)),
            spark.createDataFrame([channel_response(10, "c1", day, [channel_item("c1")])], channel_schema(spark)))


def test_reload_keeps_rows_appended_after_the_first_load(spark, workdir):
    v, _, _, _ = frames(spark)
    store, day = SnapshotStore(spark, workdir), dt.date(2024, 1, 7)
    store.seed(VIDEO_TABLE, v, schemas.VIDEOS, schemas.VIDEO_DAY)
    daily_ingest(store, *_landed(spark, day, "n1", "n2"))
    jobs.append_snapshot(store, v.where("video_id = 'v9'").withColumn("video_captured_at", F.lit(day)))
    daily_ingest(store, *_landed(spark, day, "n1", "n3"))
    ids = sorted(r.video_id for r in store.read(VIDEO_TABLE).where(F.col("video_captured_at") == day).collect())
    assert ids == ["n1", "n3", "v1", "v2", "v3", "v4", "v5", "v6", "v7", "v9"]
    # A reload without a valid row empties only what loads wrote.
    daily_ingest(store, *_landed(spark, day))
    assert store.read(VIDEO_TABLE).count() == len(VIDEOS) + 1
    jobs.append_snapshot(store, v.where("video_id = 'v2'"), REPLACE_DAY)
    assert store.read(VIDEO_TABLE).where(F.col("video_captured_at") == day).count() == 1


@pytest.mark.parametrize("stop_at", range(4))
def test_a_load_that_was_stopped_can_run_again(spark, workdir, monkeypatch, stop_at):
    v, ch, _, _ = frames(spark)
    whole, stopped = (SnapshotStore(spark, f"{workdir}/{x}") for x in ("whole", "stopped"))
    landed = _landed(spark, dt.date(2024, 1, 7), "n1", "n2")
    for store in (whole, stopped):
        store.seed(VIDEO_TABLE, v, schemas.VIDEOS, schemas.VIDEO_DAY)
        store.seed(CHANNEL_TABLE, ch, schemas.CHANNELS, schemas.CHANNEL_DAY)
    report = _sorted_rows(daily_ingest(whole, *landed))
    load, calls = SnapshotStore.load, []

    def failing(self, *args):
        calls.append(args)
        if len(calls) == stop_at + 1:
            raise ConnectionError("stopped for the test")
        return load(self, *args)

    monkeypatch.setattr(SnapshotStore, "load", failing)
    with pytest.raises(ConnectionError):
        daily_ingest(stopped, *landed)
    monkeypatch.undo()
    assert _sorted_rows(daily_ingest(stopped, *landed)) == report
    for table in (VIDEO_TABLE, CHANNEL_TABLE):
        assert _sorted_rows(stopped.read(table)) == _sorted_rows(whole.read(table))


def test_violations_of_required_columns(spark, workdir):
    v, ch, _, _ = frames(spark)
    broken = v.withColumn("video_likes", F.when(F.col("video_id") != "v3", F.col("video_likes"))).withColumn(
        "video_title", F.when(F.col("video_id") != "v3", F.col("video_title")))
    got = jobs.quarantine_violations(SnapshotStore(spark, workdir), broken, ch.withColumn("channel_market", F.lit(None).cast("string")).limit(1))
    assert sorted(map(tuple, got.collect())) == [
        ("channels", "c1", dt.date(2024, 1, 1), ["channel_market"]), ("videos", "v3", dt.date(2024, 1, 7), ["video_title", "video_likes"])]


def test_strict_ingest_refuses_before_writing(spark, workdir):
    d1 = dt.date(2024, 1, 8)
    chart = spark.createDataFrame([
        chart_response(1, d1, [chart_item("n1", channel="c1"), None]),
    ], chart_schema(spark))
    channel = spark.createDataFrame([
        channel_response(10, "c1", d1, [channel_item("c1")]),
    ], channel_schema(spark))
    store = SnapshotStore(spark, workdir)
    try:
        daily_ingest(store, chart, channel, strict=True)
    except IngestRejected as err:
        assert "rejected chart items" in str(err)
    else:
        raise AssertionError("strict load accepted a NULL chart element")
    assert store.read(VIDEO_TABLE).count() == 0
    assert store.read(CHANNEL_TABLE).count() == 0


def test_strict_ingest_loads_a_clean_day(spark, workdir):
    d1 = dt.date(2024, 1, 8)
    chart = spark.createDataFrame([
        chart_response(1, d1, [chart_item("n1", channel="c1"), chart_item("n2", channel="c2")]),
    ], chart_schema(spark))
    channel = spark.createDataFrame([
        channel_response(10, "c1", d1, [channel_item("c1")]),
        channel_response(11, "c2", d1, [channel_item("c2")]),
    ], channel_schema(spark))
    store = SnapshotStore(spark, workdir)
    summary = [tuple(r) for r in daily_ingest(store, chart, channel, strict=True).collect()]
    assert summary == [(d1, 2, 0, 2, 0, 0)]


def test_report_of_the_next_day_reads_what_a_load_wrote(spark, workdir):
    day = dt.date(2024, 1, 8)
    landed, store, out = (os.path.join(workdir, x) for x in ("landed", "store", "out"))
    spark.createDataFrame([chart_response(1, day, [chart_item("n1", channel="c1", views="2500")])],
                          chart_schema(spark)).write.parquet(f"{landed}/chart_responses.parquet")
    spark.createDataFrame([channel_response(2, "c1", day, [channel_item("c1", name="Nowy", views="70", subs="8", videos="3")])],
                          channel_schema(spark)).write.parquet(f"{landed}/channel_responses.parquet")
    _, _, categories, receipts = frames(spark)
    categories.write.parquet(f"{store}/video_categories.parquet")
    receipts.write.parquet(f"{store}/post_receipts.parquet")
    main(["daily_ingest", landed, "--store", store, "--show", "1"])
    main(["daily_top_posts", store, "--as-of", "2024-01-09", "--out", out])
    post = spark.read.parquet(out).first()
    assert (post.video_id, post.video_views, post.channel_name) == ("n1", 2500, "Nowy")
    # Every column of the channel snapshot, by hand.
    assert tables.channels(spark, store).first().asDict() == {
        "channel_id": "c1", "channel_name": "Nowy", "kind": "youtube#channel",
        "channel_published": dt.datetime(2020, 1, 1), "channel_logo_url": "https://img/x", "total_views": 70,
        "channel_market": "PL", "channel_subs": 8, "channel_videos": 3, "channel_description": "opis",
        "updated_at": day}


def test_command_line_refuses_a_run_date_where_there_is_none(workdir):
    with pytest.raises(SystemExit):
        main(["daily_video_metrics", workdir, "--as-of", "2024-01-09"])
