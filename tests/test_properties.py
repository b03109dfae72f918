"""Results do not depend on input order or partitioning: each query gives the
same rows over the odd tables read as they are and reshuffled into another
number of partitions."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from trendline.plans import categories, channels, daily, dashboards, growth, steps, videos
from trendline.sources import tables

CASES = {
    "weekly_top_categories": lambda v, c, ch, r: categories.weekly_top_categories(v, c),
    "daily_top_posts": lambda v, c, ch, r: daily.daily_top_posts(v, c, ch, r),
    "daily_top_backfill": lambda v, c, ch, r: daily.daily_top_backfill(v, c, ch),
    "daily_video_metrics": lambda v, c, ch, r: daily.daily_video_metrics(v, c),
    "weekly_views_growth": lambda v, c, ch, r: growth.weekly_views_growth(ch),
    "weekly_growth_backfill": lambda v, c, ch, r: growth.weekly_growth_backfill(ch, growth.backfill_sundays(ch)),
    "latest_channel_snapshot": lambda v, c, ch, r: channels.latest_channel_snapshot(ch),
    "channel_views_leaderboard": lambda v, c, ch, r: channels.channel_views_leaderboard(ch),
    "channel_name_history": lambda v, c, ch, r: channels.channel_name_history(ch),
    "snapshot_dedup": lambda v, c, ch, r: videos.snapshot_dedup(v),
    "weekly_top_videos": lambda v, c, ch, r: videos.weekly_top_videos(v),
    "channel_chart_share_weekly": lambda v, c, ch, r: dashboards.channel_chart_share_weekly(v),
    "channel_category_mix": lambda v, c, ch, r: categories.channel_category_mix(v, c),
    "category_leader_channels_weekly": lambda v, c, ch, r: categories.category_leader_channels_weekly(v, c),
    "category_rank_history": lambda v, c, ch, r: categories.category_rank_history(v, c),
    "channel_chart_debuts": lambda v, c, ch, r: channels.channel_chart_debuts(v),
    "daily_post_text": lambda v, c, ch, r: steps.daily_post_text(v, c, ch),
    "weekly_views_growth_latest_identity": lambda v, c, ch, r: growth.weekly_views_growth(ch, latest_identity=True),
}


def _load(spark, shuffled: bool):
    root = data_dir("odd")
    frames = [tables.videos(spark, root), tables.categories(spark, root), tables.channels(spark, root),
              tables.post_receipts(spark, root)]
    if shuffled:
        frames = [f.orderBy(F.rand(17)).repartition(7) for f in frames]
    return frames


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_rows_under_reshuffling(spark, name):
    plain = CASES[name](*_load(spark, False))
    mixed = CASES[name](*_load(spark, True))
    key = repr
    assert sorted(map(tuple, plain.collect()), key=key) == sorted(map(tuple, mixed.collect()), key=key)
