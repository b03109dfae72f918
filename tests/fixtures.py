"""Small hand-built tables for golden tests. All names, ids and counts are
made up for the tests."""

import datetime as dt

from trendline import schemas

D = dt.date


def video(video_id, channel_id, category, title, audio, views, day, likes=1):
    return (video_id, "youtube#video", "none", channel_id, category, title, "opis", "", audio,
            dt.datetime(2023, 12, 1), 60, views, likes, 0, day)


VIDEOS = [
    video("v0", "c1", "10", "Stare", "pl", 9000000, D(2023, 12, 31)),
    video("v1", "c1", "10", "Hit", "pl", 100, D(2024, 1, 1)),
    video("v1", "c1", "10", "Hit", "pl", 1000, D(2024, 1, 7)),
    video("v2", "c2", "10", "Żółć 1", "pl", 1250, D(2024, 1, 7)),
    video("v3", "c3", "20", "Run", "en", 5000000, D(2024, 1, 7)),
    video("v4", "c1", "22", "Vlog", "pl", 2000000, D(2024, 1, 7)),
    video("v5", "c2", "22", "Remis", "pl", 2000000, D(2024, 1, 7)),
    video("v6", "c1", "99", "Brak", "pl", 7000, D(2024, 1, 7)),
    video("v7", "c9", "23", "Skecz", "pl", 999, D(2024, 1, 7)),
    video("v8", "c3", "34", "Film", "", 50, D(2024, 1, 4)),
    video("v9", "c1", "20", "Nowe", "pl", 8000000, D(2024, 1, 8)),
]


def channel(cid, name, market, views, subs, day):
    return (cid, name, "youtube#channel", dt.datetime(2020, 1, 1), f"https://img/{cid}", views, market,
            subs, 10, "opis", day)


CHANNELS = [
    channel("c1", "Kanal A", "PL", 1000, 10, D(2024, 1, 1)),
    channel("c1", "Kanal A", "PL", 1500, 15, D(2024, 1, 7)),
    channel("c1", "Kanal A", "PL", 1600, 14, D(2024, 1, 7)),
    channel("c2", "Stara B", "PL", 200, 50, D(2024, 1, 1)),
    channel("c2", "Nowa B", "PL", 1200, 45, D(2024, 1, 7)),
    channel("c3", "Kanal C", "PL", 100, 1, D(2024, 1, 1)),
    channel("c3", "Kanal C", "US", 400, 3, D(2024, 1, 7)),
    channel("c4", "Kanal D", "PL", 8000, 80, D(2024, 1, 2)),
    channel("c4", "Kanal D", "PL", 9000, 90, D(2024, 1, 7)),
    channel("c5", "Kanal E", "None", 0, 0, D(2024, 1, 1)),
    channel("c5", "Kanal E", "None", 99999, 999, D(2024, 1, 7)),
]

CATEGORIES = [("10", "Music", True), ("20", "Gaming", True), ("22", "People & Blogs", True),
              ("23", "Comedy", True), ("34", "Comedy", True)]

RECEIPTS_SCHEMA = ("receipt_id bigint, as_of date, report string, video_id string, status_code int, "
                   "attempted_at timestamp, error string")


def frames(spark):
    videos = spark.createDataFrame(VIDEOS, schemas.VIDEOS)
    channels = spark.createDataFrame(CHANNELS, schemas.CHANNELS)
    categories = spark.createDataFrame(CATEGORIES, "category_id string, category_name string, assignable boolean")
    receipts = spark.createDataFrame([], RECEIPTS_SCHEMA)
    return videos, channels, categories, receipts
