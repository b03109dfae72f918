"""Reports on small hand-built tables with known answers (run date 2024-01-08)."""

import datetime as dt

from fixtures import RECEIPTS_SCHEMA, frames
from trendline.plans import categories, daily, growth, videos

AS_OF = dt.date(2024, 1, 8)


def test_weekly_top_categories(spark):
    v, _, c, _ = frames(spark)
    rows = [tuple(r) for r in categories.weekly_top_categories(v, c, AS_OF).orderBy("rank").collect()]
    assert rows == [(1, "Music", 3), (2, "Comedy", 2), (3, "People & Blogs", 2), (4, "Gaming", 1)]


def test_daily_top_posts(spark):
    v, ch, c, r = frames(spark)
    out = daily.daily_top_posts(v, c, ch, r, AS_OF).orderBy("rank").collect()
    assert [(x["rank"], x["category_name"], x["video_id"], x["video_views"], x["channel_name"]) for x in out] == [
        (1, "People & Blogs", "v4", 2000000, "Kanal A"), (2, "Music", "v2", 1250, "Nowa B"),
        (3, "Comedy", "v7", 999, None)]
    assert out[1]["text"] == ("\n#YT_DAILY_TOP w kategorii #Music\nFilm: Ż𝗼𝗹𝗰 𝟭\nViews: 1.2 k\n"
                              "#youtube #top #Nowa_B\nhttps://www.youtube.com/watch?v=v2\n        ")
    assert "#top\nhttps" in out[2]["text"]


def test_failed_post_lets_the_next_candidate_in(spark):
    v, ch, c, _ = frames(spark)
    receipts = spark.createDataFrame(
        [(1, AS_OF, "daily_top", "v4", 500, dt.datetime(2024, 1, 8, 9), "boom"),
         (2, AS_OF, "daily_top", "v2", None, dt.datetime(2024, 1, 8, 9), "timeout"),
         (3, AS_OF, "daily_top", "v7", 201, dt.datetime(2024, 1, 8, 9), None)], RECEIPTS_SCHEMA)
    out = daily.daily_top_posts(v, c, ch, receipts, AS_OF).orderBy("rank").collect()
    assert [(x["rank"], x["video_id"]) for x in out] == [(1, "v7")]


def test_weekly_growth(spark):
    _, ch, _, _ = frames(spark)
    views = [(r["rank"], r["channel_id"], r["channel_name"], r["views_difference"])
             for r in growth.weekly_views_growth(ch, AS_OF).orderBy("rank").collect()]
    assert views == [(1, "c2", "Nowa B", 1000), (2, "c2", "Stara B", 1000), (3, "c1", "Kanal A", 600),
                     (4, "c3", "Kanal C", 300), (5, "c4", "Kanal D", None)]
    subs = [(r["rank"], r["channel_id"], r["channel_name"], r["subs_difference"])
            for r in growth.weekly_subs_growth(ch, AS_OF).orderBy("rank").collect()]
    assert subs == [(1, "c1", "Kanal A", 5), (2, "c3", "Kanal C", 2), (3, "c2", "Nowa B", -5),
                    (4, "c2", "Stara B", -5), (5, "c4", "Kanal D", None)]


def test_weekly_growth_latest_identity_ranks_each_channel_once(spark):
    _, ch, _, _ = frames(spark)
    views = [(r["rank"], r["channel_id"], r["channel_name"], r["views_difference"])
             for r in growth.weekly_views_growth(ch, AS_OF, latest_identity=True).orderBy("rank").collect()]
    assert views == [(1, "c2", "Nowa B", 1000), (2, "c1", "Kanal A", 600), (3, "c3", "Kanal C", 300),
                     (4, "c4", "Kanal D", None)]


def test_growth_chart_data(spark):
    _, ch, _, _ = frames(spark)
    rows = growth.growth_chart_data(ch, AS_OF).where("metric = 'views'").orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [0, 1, 2, 3, 4]
    assert rows[0]["label"] == "Nowa\nB" and rows[0]["value_label"] == "1k"
    assert rows[4]["value"] is None and rows[4]["value_label"] is None
    assert abs(rows[0]["axis_max"] - 1150.0) < 1e-9
    assert rows[0]["caption"].endswith("(01.01.2024 - 08.01.2024)")


def test_weekly_growth_backfill_matches_single_runs(spark):
    _, ch, _, _ = frames(spark)
    out = growth.weekly_growth_backfill(ch, [AS_OF - dt.timedelta(days=1)])
    assert out.count() == 0 or out.select("as_of").distinct().count() == 1
    single = growth.weekly_growth_backfill(ch, [dt.date(2024, 1, 7)])
    views = growth.weekly_views_growth(ch, dt.date(2024, 1, 7))
    got = sorted((r["rank"], r["channel_id"], r["channel_name"], r["difference"])
                 for r in single.where("metric = 'views'").collect())
    exp = sorted((r["rank"], r["channel_id"], r["channel_name"], r["views_difference"]) for r in views.collect())
    assert got == exp


def test_weekly_top_videos(spark):
    v, _, _, _ = frames(spark)
    rows = [(r["rank"], r["video_id"], r["max_views"])
            for r in videos.weekly_top_videos(v, AS_OF).orderBy("rank").collect()]
    assert rows == [(1, "v3", 5000000), (2, "v4", 2000000), (3, "v5", 2000000), (4, "v6", 7000), (5, "v2", 1250)]


def test_polish_audio_share_counts_missing_language_as_other(spark):
    # Made-up rows: video "a" has no audio language, "b" is Polish.
    v = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "1", "a", None), (dt.date(2024, 1, 2), "1", "b", "pl"),
         (dt.date(2024, 1, 2), "1", "b", "pl-PL"), (dt.date(2024, 1, 3), "2", "c", "pl")],
        "video_captured_at date, video_category_id string, video_id string, default_audio_language string")
    c = spark.createDataFrame([("1", "Film")], "category_id string, category_name string")
    only_missing = categories.polish_audio_share_by_category(v.where("video_id = 'a'"), c).collect()
    assert [tuple(r) for r in only_missing] == [(dt.date(2023, 12, 31), "Film", 1, 0, 0.0)]
    both = categories.polish_audio_share_by_category(v, c).collect()
    assert [tuple(r) for r in both] == [(dt.date(2023, 12, 31), "Film", 2, 1, 0.5)]
