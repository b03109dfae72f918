"""Builders of small landed responses for ingest tests. Every id, title and
counter here is made up for the tests."""

import datetime as dt

from conftest import data_dir


def chart_schema(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/chart_responses.parquet").schema


def channel_schema(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/channel_responses.parquet").schema


def chart_item(vid, channel="cA", views="100", likes="5", comments="1", published="2024-04-01T10:00:00Z",
               duration="PT1M5S", audio="pl", category="10", title="Tytuł", **drop):
    item = {"kind": "youtube#video", "etag": "e", "id": vid,
            "snippet": {"publishedAt": published, "channelId": channel, "title": title,
                        "description": "opis", "channelTitle": "Kanał", "categoryId": category,
                        "liveBroadcastContent": "none", "defaultLanguage": "pl",
                        "defaultAudioLanguage": audio, "tags": ["a"]},
            "contentDetails": {"duration": duration, "definition": "hd"},
            "statistics": {"viewCount": views, "likeCount": likes, "favoriteCount": "0",
                           "commentCount": comments}}
    for path in drop.get("absent", []):
        parts = path.split(".")
        node = item
        for p in parts[:-1]:
            node = node[p]
        node[parts[-1]] = None
    return item


def chart_response(rid, day, items, region="PL", etag=None, late_days=0):
    fetched = dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=late_days)
    return {"response_id": rid, "region": region, "capture_date": day, "fetched_at": fetched,
            "etag": etag or f"etag{rid}", "items": items}


def channel_item(cid, name="Kanał", views="1000", subs="10", videos="3", country="PL",
                 published="2020-01-01T00:00:00Z", logo="https://img/x", hidden=False):
    return {"kind": "youtube#channel", "etag": "e", "id": cid,
            "snippet": {"title": name, "description": "opis", "customUrl": "@x", "publishedAt": published,
                        "thumbnails": {"default": {"url": logo}, "medium": {"url": logo}},
                        "country": country},
            "statistics": {"viewCount": views, "subscriberCount": None if hidden else subs,
                           "hiddenSubscriberCount": hidden, "videoCount": videos}}


def channel_response(rid, requested, day, items, late_days=0):
    fetched = dt.datetime.combine(day, dt.time(7)) + dt.timedelta(days=late_days)
    return {"response_id": rid, "requested_id": requested, "capture_date": day,
            "fetched_at": fetched, "items": items}
