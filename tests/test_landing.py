"""Landed JSON documents, category lists and the tables by name."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from fixtures import CHANNELS, VIDEOS, frames
from landed import channel_item, channel_response, chart_item, chart_response
from trendline.sinks import categories, named
from trendline.sinks.ingest import CHANNELS as CHANNEL_TABLE, VIDEOS as VIDEO_TABLE
from trendline.sinks.landing import UNREADABLE, ingest_json_landing
from trendline.sinks.store import SnapshotStore
from trendline.sources.documents import SEPARATOR, chart_documents

DAY = dt.date(2024, 4, 1)


def _json(response, **options):
    return json.dumps(response, default=lambda x: x.isoformat(), **options)


def _write(folder, *files):
    os.makedirs(folder)
    for i, text in enumerate(files):
        with open(f"{folder}/{i}.json", "w") as out:
            out.write(text)


def test_documents_in_any_form_and_broken_ones(spark, workdir):
    """Made-up documents, some of them deliberately cut off."""
    item = chart_item("v1", title="Żółć\nnowa", absent=["statistics.likeCount"])
    del item["statistics"]["commentCount"]
    one, two = chart_response(1, DAY, [item, None]), chart_response(2, DAY, [chart_item("v2")])
    two = {"unknown": {"a": [1]}, **dict(reversed(two.items()))}
    whole = [_json(one, ensure_ascii=False), _json(two, indent=2)]
    broken = [whole[0][:len(whole[0]) // 2], '{"response_id": 3}', "[]"]
    _write(f"{workdir}/chart", whole[0], "".join(f"{SEPARATOR}{d}\n" for d in [broken[0], whole[1], *broken[1:]]))
    _write(f"{workdir}/channel", _json(channel_response(9, "cA", DAY, [channel_item("cA")])))
    landed = chart_documents(spark, f"{workdir}/chart")
    assert sorted(r.document for r in landed.unreadable.collect()) == sorted(broken)
    assert sorted(r.response_id for r in landed.responses.collect()) == [1, 2]

    store = SnapshotStore(spark, f"{workdir}/store")
    for _ in range(2):
        summary = ingest_json_landing(store, f"{workdir}/chart", f"{workdir}/channel", landed_on=DAY).collect()
        assert [tuple(r) for r in summary] == [(DAY, 2, 1, 1, 0, 0)]
        got = {r.video_id: r for r in store.read(VIDEO_TABLE).collect()}
        assert (got["v1"].video_title, got["v1"].video_likes, got["v1"].video_comments, got["v2"].video_views) == ("Żółć\nnowa", 0, 0, 100)
        assert [r.channel_id for r in store.read(CHANNEL_TABLE).collect()] == ["cA"]
        assert sorted(r.document for r in store.read(UNREADABLE).collect()) == sorted(broken)


LISTS = ("response_id long, region string, capture_date date, items array<struct<id:string,snippet:struct<title:string,assignable:boolean>>>")


def _list(number, day, *names, region="PL"):
    return number, region, dt.date(2024, 4, day), [(i, (name, True)) if i else None for i, name in names]


def test_newest_list_names_each_category(spark, workdir):
    _, _, stored, _ = frames(spark)
    table = categories.category_table(spark, workdir)
    table.create(stored.select("*", F.lit(None).cast("date").alias("listed_on"), F.lit(None).cast("long").alias("listed_by")))
    first = [_list(7, 2, ("10", "Muzyka"), ("50", "Nowa")), _list(8, 1, ("10", "old"), ("20", "Gry")), _list(9, 3, ("10", "x"), region="pl")]
    later = [_list(3, 2, ("50", "older")), _list(10, 2, ("50", "b"), ("50", "a"), (None, None), ("51", None))]
    for lists in (first, first):
        got = {r.category_id: (r.category_name, r.listed_on) for r in categories.refresh_categories(table, spark.createDataFrame(lists, LISTS)).collect()}
        assert got == {"10": ("Muzyka", dt.date(2024, 4, 2)), "20": ("Gry", dt.date(2024, 4, 1)), "50": ("Nowa", dt.date(2024, 4, 2)),
                       "22": ("People & Blogs", None), "23": ("Comedy", None), "34": ("Comedy", None)}
    got = {r.category_id: r.category_name for r in categories.refresh_categories(table, spark.createDataFrame(later, LISTS)).collect()}
    assert (got["50"], got["10"], len(got)) == ("a", "Muzyka", 6)


def test_reports_read_tables_by_name(spark, workdir):
    v, ch, c, _ = frames(spark)
    v = v.withColumn("video_title", F.when(~F.col("video_id").isin("v8", "v2"), F.col("video_title")))
    names = named.TableNames(dataset="by_name")
    for _ in range(2):
        got = {(r.table_name, r.day): (r.rows_loaded, r.rows_set_aside) for r in
               named.load_named_tables(spark, v, ch, c, workdir, names, dt.date(2024, 1, 8)).collect()}
        assert got["yt_daily_top_videos", dt.date(2024, 1, 7)] == (6, 1)
        assert got["yt_daily_top_videos", dt.date(2024, 1, 4)] == (0, 1)
        assert sum(n for n, _ in got.values()) == len(VIDEOS) - 2 + len(CHANNELS)
        assert spark.table("by_name.refused_rows").count() == 2
        report = [tuple(r) for r in spark.table("by_name.weekly_top_categories").orderBy("rank").collect()]
        assert report == [(1, "Music", 2), (2, "People & Blogs", 2), (3, "Comedy", 1), (4, "Gaming", 1)]
    day = spark.table("by_name.yt_daily_top_videos").where("video_captured_at = DATE'2024-01-07'").select("video_id")
    assert "PartitionFilters: [isnotnull(video_captured_at" in day._jdf.queryExecution().executedPlan().toString()
    spark.sql("DROP TABLE by_name.yt_daily_top_videos")  # the files stay, as for a new session
    named.create_tables(spark, names, workdir)
    assert spark.table("by_name.yt_daily_top_videos").count() == len(VIDEOS) - 2
