"""Intermediate tables on shared storage, so that a lost executor costs a
task's work and not the whole lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trendline.session import fresh_work_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back."""
    path = fresh_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
