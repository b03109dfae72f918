"""Every query of the library by name, as a function of (spark, root).

``root`` is a folder holding the stored tables, one ``<name>.parquet``
dataset each. Jobs that write take a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendline.plans import (categories, channels, daily, dashboards, growth, ingest, posts, quality,
                             rendering, steps, trends, videos)
from trendline.sinks import categories as dimension, ingest as loads, jobs, landing, named, schedule
from trendline.sources import categories as lists
from trendline.streaming import milestones

Job = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Job] = {
    # Reports
    "weekly_top_categories": categories.weekly_top_categories_job,
    "category_cloud_data": categories.category_cloud_data_job,
    "daily_top_posts": daily.daily_top_posts_job,
    "weekly_views_growth": growth.weekly_views_growth_job,
    "weekly_subs_growth": growth.weekly_subs_growth_job,
    "growth_chart_data": growth.growth_chart_data_job,
    "growth_percent": growth.growth_percent_job,
    "weekly_top_videos": videos.weekly_top_videos_job,
    "daily_video_metrics": daily.daily_video_metrics_job,
    "enriched_daily_videos": daily.enriched_daily_videos_job,
    # Backfills
    "daily_top_backfill": daily.daily_top_backfill_job,
    "weekly_categories_backfill": categories.weekly_categories_backfill_job,
    "weekly_growth_backfill": growth.weekly_growth_backfill_job,
    "category_week_over_week": categories.category_week_over_week_job,
    # Category, channel and video history
    "daily_category_counts": categories.daily_category_counts_job,
    "channel_categories": categories.channel_categories_job,
    "channel_category_mix": categories.channel_category_mix_job,
    "category_leader_channels_weekly": categories.category_leader_channels_weekly_job,
    "category_rank_history": categories.category_rank_history_job,
    "polish_audio_share_by_category": categories.polish_audio_share_by_category_job,
    "unknown_category_ids": categories.unknown_category_ids_job,
    "latest_channel_snapshot": channels.latest_channel_snapshot_job,
    "channel_views_leaderboard": channels.channel_views_leaderboard_job,
    "channel_uploads_weekly": channels.channel_uploads_weekly_job,
    "channel_name_history": channels.channel_name_history_job,
    "channel_attribute_changes": channels.channel_attribute_changes_job,
    "channel_daily_growth": channels.channel_daily_growth_job,
    "counter_drops": channels.counter_drops_job,
    "snapshot_dedup": videos.snapshot_dedup_job,
    "video_chart_runs": videos.video_chart_runs_job,
    "video_view_gains": videos.video_view_gains_job,
    "chart_entries_daily": videos.chart_entries_daily_job,
    "video_title_changes": videos.video_title_changes_job,
    "publish_to_chart_lag": videos.publish_to_chart_lag_job,
    "duration_mix_by_category": videos.duration_mix_by_category_job,
    "video_peak_position_history": ingest.video_peak_position_history_job,
    "channel_rank_volatility": ingest.channel_rank_volatility_job,
    "channel_chart_debuts": channels.channel_chart_debuts_job,
    "video_category_changes": videos.video_category_changes_job,
    "chart_survival_by_category": videos.chart_survival_by_category_job,
    "fill_snapshot_gaps": channels.fill_snapshot_gaps_job,
    # Trends
    "trending_hashtags_weekly": trends.trending_hashtags_weekly_job,
    "publish_time_heatmap": trends.publish_time_heatmap_job,
    "next_day_views_forecast": trends.next_day_views_forecast_job,
    # Dashboards
    "channel_chart_share_weekly": dashboards.channel_chart_share_weekly_job,
    "language_mix_daily": dashboards.language_mix_daily_job,
    "category_engagement_weekly": dashboards.category_engagement_weekly_job,
    "approx_weekly_reach": dashboards.approx_weekly_reach_job,
    "approx_view_quantiles": dashboards.approx_view_quantiles_job,
    "channel_milestones": milestones.channel_milestones_job,
    # Quality
    "duplicate_snapshot_report": quality.duplicate_snapshot_report_job,
    "orphan_chart_channels": quality.orphan_chart_channels_job,
    "late_landing_report": quality.late_landing_report_job,
    "validate_stored_snapshots": jobs.validate_stored_snapshots_job,
    # Ingest
    "ingest_chart_videos": ingest.ingest_chart_videos_job,
    "reject_chart_items": ingest.reject_chart_items_job,
    "ingest_quality_by_response": ingest.ingest_quality_by_response_job,
    "landed_chart_positions": ingest.landed_chart_positions_job,
    "region_overlap_daily": ingest.region_overlap_daily_job,
    "duration_seconds": ingest.duration_seconds_job,
    "parse_published_times": ingest.parse_published_times_job,
    "parse_counters": ingest.parse_counters_job,
    "tracked_channels": ingest.tracked_channels_job,
    "ingest_channel_snapshots": ingest.ingest_channel_snapshots_job,
    "reject_channel_items": ingest.reject_channel_items_job,
    "missing_channel_responses": ingest.missing_channel_responses_job,
    "untracked_channel_responses": ingest.untracked_channel_responses_job,
    "merge_channel_current": jobs.merge_channel_current_job,
    # Posts
    "post_delivery_stats": posts.post_delivery_stats_job,
    "posts_to_retry": posts.posts_to_retry_job,
    "daily_post_audit": posts.daily_post_audit_job,
    "post_view_lift": posts.post_view_lift_job,
    "extract_media_ids": posts.extract_media_ids_job,
    "post_outbox": jobs.post_outbox_job,
    # Rendering
    "compact_views": rendering.compact_views_job,
    "compact_ticks": rendering.compact_ticks_job,
    "bold_titles": rendering.bold_titles_job,
    "hashtags": rendering.hashtags_job,
    "wrap_labels": rendering.wrap_labels_job,
    # Building blocks of the reports
    "scan_videos": steps.scan_videos_job,
    "scan_channels": steps.scan_channels_job,
    "scan_table": steps.scan_table_job,
    "flatten_videos": steps.flatten_videos_job,
    "flatten_channels": steps.flatten_channels_job,
    "fill_defaults": steps.fill_defaults_job,
    "stamp_capture_date": steps.stamp_capture_date_job,
    "filter_day": steps.filter_day_job,
    "filter_language": steps.filter_language_job,
    "filter_trailing_week": steps.filter_trailing_week_job,
    "filter_market": steps.filter_market_job,
    "join_categories": steps.join_categories_job,
    "count_by_category": steps.count_by_category_job,
    "drop_null_labels": steps.drop_null_labels_job,
    "max_counter_on_day": steps.max_counter_on_day_job,
    "lookup_endpoints": steps.lookup_endpoints_job,
    "channel_identities": steps.channel_identities_job,
    "distinct_channels": steps.distinct_channels_job,
    "format_dates": steps.format_dates_job,
    "daily_post_text": steps.daily_post_text_job,
    # Loads and layout
    "scan_categories": lists.scan_categories_job,
    "refresh_categories": dimension.refresh_categories_job,
    "ingest_json_landing": landing.ingest_json_landing_job,
    "load_named_tables": named.load_named_tables_job,
    "scheduled_run_replay": schedule.scheduled_run_replay_job,
    "daily_ingest": loads.daily_ingest_job,
    "clustered_write": jobs.clustered_write_job,
}
