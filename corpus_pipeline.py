"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, root)``; its result is written as
Parquet and read again as the next one's input. All but the last keep the
columns of ``documents``. ``root`` is the folder with the tables, of which the
stages also read ``benchmark``.

Rows without an id are treated like the others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm import decontamination, language_id, line_dedup, ngram_join, packing
from trendline.llm.sampling import read_corpus
from trendline.llm.staging import staged

LEAST_CERTAIN = 0.5  # score below which a text's language counts as unknown


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled ones are in."""
    model = language_id.learn(docs, F.lit(True))
    found = language_id.identify(docs.withColumn("text", F.col("text").cast("string")), model)
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_CERTAIN)
    return found.where(known).select(*docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.

    Different texts under one id, or without an id, count as different
    documents. Texts without a word are no copies of each other and stay.
    """
    groups = ngram_join.grouped_rows(docs, words=5, percent=80).where("n_shingles > 0")
    first = groups.groupBy("label").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key")).alias("first"))
    keyed = docs.withColumn("_row_key", ngram_join.row_key())
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    chosen = (keyed.where(has_words).join(first.select(F.col("first.row_key").alias("_row_key")), "_row_key", "left_semi")
              .dropDuplicates(["_row_key"]))
    return chosen.unionByName(keyed.where(~has_words)).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = decontamination.with_matches(docs, read_corpus(spark, root, "benchmark"))
    return found.where(F.size("matches") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids in sequences of 2048; ``TOKENIZER_DIR`` names the folder of rank files."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_shared_lines),
    ("near copies", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_corpus(spark, root)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
