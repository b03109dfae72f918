"""Reading a corpus and drawing bounded, repeatable samples to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 1_000_000


def read_corpus(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds``. A NULL
    id has no fold and so never takes part in a fit."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows of a larger table, or all of a smaller one.

    Rows are taken by a hash of ``key``, so a retried task draws the same ones.
    """
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(STEPS)) < int(share * STEPS))


def sample_of_each(rows: DataFrame, column: str, key: str, size: int, most: int) -> DataFrame:
    """About ``size`` rows for each value of ``column``, or all of a rarer value.

    Only the ``most`` frequent values take part, so the sample has a bound.
    """
    shares = (rows.groupBy(column).count().orderBy(F.desc("count"), column).limit(most)
              .select(column, F.least(F.lit(1.0), F.lit(size) / F.col("count")).alias("_share")))
    draw = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(STEPS))
    return rows.join(F.broadcast(shares), column).where(draw < F.col("_share") * STEPS).select(*rows.columns)


def training_labels(labels: DataFrame, column: str, usable: Column, size: int) -> DataFrame:
    """A bounded sample of ``(doc_id, target)``; a document whose repeated
    label rows disagree, or whose label is neither 0 nor 1, is left out."""
    agreed = (labels.where(usable & F.col(column).isin(0, 1)).groupBy("doc_id")
              .agg(F.min(column).alias("target"), F.max(column).alias("_most"))
              .where(F.col("target") == F.col("_most")).select("doc_id", F.col("target").cast("double")))
    return bounded_sample(agreed, "doc_id", size)
