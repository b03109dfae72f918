"""Responses landed as raw JSON documents, the form in which the source delivers them.

A landing folder holds text files of JSON documents. A file may hold one document
or many; in the latter case a record separator (the control character 0x1E, which
no JSON text contains) stands before each, so that documents may span lines and a
broken one can't swallow its neighbours.

Documents are parsed with a fixed schema whose leaves are text: counters keep what
was delivered, unknown fields are passed over, and absent ones read as NULL. A
document that isn't whole gives no row, not even from its readable part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "\x1e"
BROKEN = "_broken"

CHART_DOCUMENT = """response_id STRING, region STRING, capture_date STRING, fetched_at STRING, etag STRING, items ARRAY<STRUCT<
    kind STRING, id STRING, snippet STRUCT<publishedAt STRING, channelId STRING, title STRING, description STRING, categoryId STRING,
        liveBroadcastContent STRING, defaultLanguage STRING, defaultAudioLanguage STRING>,
    contentDetails STRUCT<duration STRING>, statistics STRUCT<viewCount STRING, likeCount STRING, commentCount STRING>>>"""

CHANNEL_DOCUMENT = """response_id STRING, requested_id STRING, capture_date STRING, fetched_at STRING, items ARRAY<STRUCT<
    kind STRING, id STRING, snippet STRUCT<title STRING, description STRING, publishedAt STRING,
        thumbnails STRUCT<medium STRUCT<url STRING>>, country STRING>,
    statistics STRUCT<viewCount STRING, subscriberCount STRING, videoCount STRING>>>"""


@dataclass(frozen=True)
class Landed:
    """Parsed responses, and the texts of the documents that gave none."""
    responses: DataFrame   # as the reader of landed tables gives them
    unreadable: DataFrame  # (document)


def _timestamp(text: Column) -> Column:
    return F.try_to_timestamp(text)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row per JSON document in the files of ``folder``."""
    return (spark.read.option("lineSep", SEPARATOR).text(folder).select(F.btrim("value", F.lit(" \t\r\n")).alias("document"))
            .where("document != ''"))


def parse_documents(documents: DataFrame, schema: str, required: list[str]) -> Landed:
    """Responses of the readable ``documents``. One that lacks a ``required`` field
    can't be placed and counts as unreadable too."""
    fields = T.StructType.fromDDL(schema)
    parsed = documents.select("document", F.from_json("document", T.StructType([*fields, T.StructField(BROKEN, T.StringType())]),
                                                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN}).alias("d"))
    casts = {"response_id": lambda c: c.try_cast("long"), "capture_date": lambda c: c.try_cast("date"), "fetched_at": _timestamp}
    typed = parsed.select("document", F.col(f"d.{BROKEN}").alias(BROKEN), *[
        casts.get(f.name, lambda c: c)(F.col(f"d.{f.name}")).alias(f.name) for f in fields])
    whole = F.col(BROKEN).isNull()
    for name in required:
        whole = whole & F.col(name).isNotNull()
    return Landed(typed.where(whole).select(*fields.names), typed.where(~whole).select("document"))


def chart_documents(spark: SparkSession, folder: str) -> Landed:
    return parse_documents(read_documents(spark, folder), CHART_DOCUMENT, ["response_id", "region", "capture_date", "etag"])


def channel_documents(spark: SparkSession, folder: str) -> Landed:
    return parse_documents(read_documents(spark, folder), CHANNEL_DOCUMENT, ["response_id", "requested_id", "capture_date"])
