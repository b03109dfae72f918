"""Reusable DataFrame operators: pick, rank, reduce and validate rows.

They take key, order and metric columns as arguments, so they work on any
snapshot table, not only the video and channel schemas."""
