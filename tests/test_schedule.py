"""The schedule: each report is due on its day and reads what was loaded before it."""

import datetime as dt

from fixtures import frames
from landed import channel_item, channel_response, channel_schema, chart_item, chart_response, chart_schema
from trendline import schemas
from trendline.sinks import schedule
from trendline.sinks.ingest import CHANNELS, VIDEOS
from trendline.sinks.store import SnapshotStore


def test_reports_due():
    assert schedule.reports_due(dt.date(2024, 1, 6)) == ("daily_top",)
    assert set(schedule.reports_due(dt.date(2024, 1, 7))) == {"daily_top", "weekly_views_growth", "weekly_subs_growth", "weekly_categories"}


def test_replay_publishes_from_the_loaded_tables_and_can_be_repeated(spark, workdir):
    sat, sun, mon = (dt.date(2024, 1, d) for d in (13, 14, 15))
    v, ch, categories, receipts = frames(spark)
    spark.createDataFrame([chart_response(1, sat, [chart_item("n1", channel="c1", title="Sobota", views="2500")], late_days=3),
                           chart_response(2, sun, [chart_item("n2", channel="c2", title="Niedziela")])],
                          chart_schema(spark)).write.parquet(f"{workdir}/chart_responses.parquet")
    spark.createDataFrame([channel_response(3, "c1", sat, [channel_item("c1", name="Po zmianie")])],
                          channel_schema(spark)).write.parquet(f"{workdir}/channel_responses.parquet")
    categories.write.parquet(f"{workdir}/video_categories.parquet")
    receipts.write.parquet(f"{workdir}/post_receipts.parquet")
    spark.createDataFrame([(1, "weekly_categories", sun, "Media(media_id=77, size=1)")], "upload_id long, report string, as_of date, receipt string") \
        .write.parquet(f"{workdir}/upload_receipts.parquet")
    store = SnapshotStore(spark, f"{workdir}/store")
    store.seed(VIDEOS, v, schemas.VIDEOS, schemas.VIDEO_DAY)
    store.seed(CHANNELS, ch, schemas.CHANNELS, schemas.CHANNEL_DAY)
    runs = []
    for _ in range(2):
        posts = schedule.scheduled_run_replay(store, workdir, sat, mon).collect()
        runs.append([sorted(map(repr, rows)) for rows in (posts, store.read(VIDEOS).collect(), store.read(CHANNELS).collect())])
    assert runs[0] == runs[1]
    assert {(p.as_of, p.report, p.media_id) for p in posts} == {
        (sun, "daily_top", None), (sun, "weekly_views_growth", None), (sun, "weekly_subs_growth", None), (sun, "weekly_categories", "77"),
        (mon, "daily_top", None)}
    daily = {p.as_of: p.text for p in posts if p.report == "daily_top"}
    assert "2.5 k" in daily[sun] and "Po_zmianie" in daily[sun] and "n2" in daily[mon]
