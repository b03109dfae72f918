"""Removal of boilerplate lines: lines that many different sites carry.

The sites of each distinct line are counted with HyperLogLog sketches, which
merge map-side, so a line on a third of all pages costs one small sketch per
task. Only lines whose estimate lies within the sketch's error of the threshold
get an exact distinct count. Everything runs as built-in column functions.

Defined results: a NULL text stays NULL, an empty text stays empty; a NULL site
counts for no line; blank lines, also those that hold tabs or a carriage return,
are never boilerplate, and such characters around a line don't tell it apart;
repeated rows are each cleaned alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm.sampling import read_corpus

PRECISION = 12  # log2 of a sketch's registers
ERROR = 3 * 1.04 / math.sqrt(1 << PRECISION)


BLANKS = " \t\r\v\f"


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _bare(line: Column) -> Column:
    return F.trim(line, F.lit(BLANKS))


def boilerplate_lines(docs: DataFrame, site: str, min_sites: int) -> DataFrame:
    """Hashes of the lines that ``min_sites`` or more distinct sites carry."""
    seen = (docs.select(F.col(site).alias("_site"), F.explode(F.array_distinct(
                F.transform(F.filter(_lines(F.col("text")), lambda x: _bare(x) != ""),
                            lambda x: F.xxhash64(_bare(x))))).alias("_line"))
            .where(F.col("_site").isNotNull()))
    counted = seen.groupBy("_line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("_site").cast("string"), F.lit(PRECISION))).alias("_sites"))
    low, high = math.floor(min_sites * (1 - ERROR)), math.ceil(min_sites * (1 + ERROR))
    near = counted.where(F.col("_sites").between(low, high)).select("_line")
    # Distinct first, so that a very common line joins once for each of its sites.
    exact = (seen.distinct().join(near, "_line", "left_semi")
             .groupBy("_line").count().where(F.col("count") >= min_sites))
    return counted.where(F.col("_sites") > high).select("_line").unionByName(exact.select("_line"))


def drop_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 10) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``lines_removed``.

    They go whatever their share of the text. Only a text without any line of
    its own is a copy of a widely copied document, not a page with boilerplate
    around its content; it stays whole, for near-duplicate removal to decide on.
    """
    keyed = docs.withColumn("_text_key", F.unhex(F.md5(F.col("text").cast("binary"))))
    found = keyed.select("_text_key", F.posexplode(F.transform(
        _lines(F.col("text")), lambda x: F.xxhash64(_bare(x)))).alias("_at", "_line"))
    marks = (found.join(boilerplate_lines(docs, site, min_sites), "_line", "left_semi")
             .groupBy("_text_key").agg(F.collect_set("_at").alias("_drop")))
    lines = _lines(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_drop"))
    cleaned = (keyed.join(marks, "_text_key", "left")
               .withColumn("_kept", F.when(F.col("_drop").isNotNull(), F.array_join(
                   F.transform(kept, lambda i: F.get(lines, i)), "\n")))
               .withColumn("_take", F.coalesce(F.col("_kept").rlike(r"\S"), F.lit(False))))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "lines_removed")]
    return cleaned.select(
        *others, F.when(F.col("_take"), F.col("_kept")).otherwise(F.col("text")).alias("text"),
        F.when(F.col("_take"), F.size("_drop")).otherwise(0).alias("lines_removed"))


def clean_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return drop_boilerplate(read_corpus(spark, root)).select("doc_id", "lines_removed", "text")
