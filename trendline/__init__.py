"""Spark-native analytics for daily video charts and channel snapshots.

The library turns landed chart and channel API responses into append-only
snapshot tables and computes the reports built on them: each day's best video
per category, weekly category popularity, weekly channel growth, chart-ready
tables and post texts, plus history, quality and dashboard queries.

Every job is a DataFrame plan; Catalyst picks joins and pushes filters and
column pruning down to the Parquet scans.
"""

__version__ = "0.1.0"
