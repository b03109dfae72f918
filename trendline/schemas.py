"""Fixed schemas of the stored tables. Every snapshot column is required,
which Parquet does not enforce, so ingest validates rows explicitly."""

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DateType(), T.TimestampType()

VIDEOS = T.StructType([T.StructField(n, t) for n, t in [
    ("video_id", S), ("kind", S), ("live_broadcast", S), ("channel_id", S), ("video_category_id", S),
    ("video_title", S), ("video_description", S), ("default_language", S),
    ("default_audio_language", S), ("video_published", TS), ("video_duration", L),
    ("video_views", L), ("video_likes", L), ("video_comments", L), ("video_captured_at", D)]])

CHANNELS = T.StructType([T.StructField(n, t) for n, t in [
    ("channel_id", S), ("channel_name", S), ("kind", S), ("channel_published", TS),
    ("channel_logo_url", S), ("total_views", L), ("channel_market", S), ("channel_subs", L),
    ("channel_videos", L), ("channel_description", S), ("updated_at", D)]])

CHART_REJECTS = T.StructType([T.StructField(n, t) for n, t in [
    ("response_id", L), ("item_pos", T.IntegerType()), ("video_id", S),
    ("reasons", T.ArrayType(S)), ("capture_date", D)]])

CHANNEL_REJECTS = T.StructType([T.StructField(n, t) for n, t in [
    ("response_id", L), ("requested_id", S), ("reasons", T.ArrayType(S)), ("capture_date", D)]])

VIOLATIONS = T.StructType([T.StructField(n, t) for n, t in [
    ("table_name", S), ("id", S), ("null_columns", T.ArrayType(S)), ("day", D)]])

OUTBOX = T.StructType([T.StructField(n, t) for n, t in [
    ("report", S), ("rank", T.IntegerType()), ("text", S), ("payload", S), ("as_of", D)]])

CATEGORIES = T.StructType([T.StructField("category_id", S), T.StructField("category_name", S)])

# With the list that each name came from; NULL for one that no list named.
LISTED_CATEGORIES = T.StructType([T.StructField(n, t) for n, t in [
    ("category_id", S), ("category_name", S), ("assignable", T.BooleanType()), ("listed_on", D), ("listed_by", L)]])

CHANNEL_CURRENT = T.StructType([T.StructField(n, t) for n, t in [
    ("channel_id", S), ("updated_at", D), ("channel_name", S), ("channel_logo_url", S), ("channel_market", S),
    ("total_views", L), ("channel_subs", L), ("channel_videos", L), ("snapshots", L)]])

UNREADABLE = T.StructType([T.StructField(n, t) for n, t in [("source", S), ("document", S), ("landed_on", D)]])

# Declared layout of the video table: one folder per capture day, rows
# ordered by channel and category inside it.
VIDEO_DAY = "video_captured_at"
VIDEO_CLUSTERING = ["channel_id", "video_category_id"]
CHANNEL_DAY = "updated_at"
