"""Repeated passages, found by content-defined chunks.

A gear rolling hash over the bytes decides where a chunk ends: where it is lowest
among its neighbours. That depends on the nearby bytes alone, so a passage is cut
alike wherever it stands, but for its ends. From every cut, the chunks that
together reach ``least`` bytes form a stretch; stretches with the same digest are
copies, and all but the first of them are removed, which leaves every passage once.
Shorter coincidences, and short lines that many texts share, stay. A text shorter
than ``least`` is one stretch, so it goes if another text is the same.

Chunks end between characters, so what is left is text too.

Defined results: NULL and empty texts stay as they are; the first copy is the one
with the smallest document id (no id comes first) and position; rows with
different texts are different documents, also if they share an id or have none;
rows that repeat both id and text are one document, which comes back once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm import textscan
from trendline.llm.sampling import read_corpus

DOCUMENT = ["doc_id", "tag"]  # tell documents apart
NO_ID = -2**63
REACH = 16  # bytes to each side among which the hash is lowest where a chunk ends

_GEAR = np.random.default_rng(11).integers(0, 2**32, 256, dtype=np.uint32)


def gear(data: np.ndarray) -> np.ndarray:
    """The rolling hash at each byte: h = (h << 1) + gear[byte], in 32 bits.

    A byte leaves after 32 shifts, so the sum over the last 32 is built by doubling.
    """
    h = _GEAR[data]
    for shift in (1, 2, 4, 8, 16):
        moved = h[:-shift] << np.uint32(shift)
        h = h.copy()
        h[shift:] += moved
    return h


def boundaries(data: np.ndarray) -> np.ndarray:
    """Offsets at which the chunks of one text begin, and its end."""
    h = gear(data)
    lowest = np.pad(h, REACH, constant_values=np.iinfo(h.dtype).max)
    width, reach = 2 * REACH + 1, 1
    while reach * 2 <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if width > reach:
        lowest = np.minimum(lowest[:reach - width], lowest[width - reach:])
    cuts = np.flatnonzero(h == lowest[:len(h)]) + 1
    for _ in range(3):  # a character has up to three more bytes after its first
        cuts = cuts + ((np.append(data, 0)[np.minimum(cuts, len(data))] & 0xC0) == 0x80)
    return np.unique(np.concatenate([[0], cuts, [len(data)]]))


def stretches(cuts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs of chunks with ``least`` bytes, and of one up to the text's end."""
    if cuts[-1] < least:
        return cuts[:1], cuts[-1:]
    starts = cuts[cuts + least <= cuts[-1]]
    ends = cuts[np.searchsorted(cuts, starts + least)]
    if ends[-1] != cuts[-1]:
        starts, ends = np.append(starts, starts[-1]), np.append(ends, cuts[-1])
    return starts, ends


def _stretches(least: int):
    """Stretches by digest; ``place`` holds the text's tag above the offset, to keep the rows small."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in textscan.chunks(batch):
                found = [stretches(boundaries(data[a:b]), least) for a, b in zip(offsets[:-1], offsets[1:])]
                count = np.array([len(starts) for starts, _ in found])
                starts, ends = (np.concatenate(x) for x in zip(*found))
                begin = np.repeat(offsets[:-1], count)
                digests = textscan.Spans(data).hash(begin + starts, begin + ends)
                row = np.repeat(np.arange(len(count)), count)
                tags = part.column("tag").to_numpy().astype(np.int64)[row]
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(row)), "place": pa.array((tags << 32) | starts),
                    "size": pa.array((ends - starts).astype(np.int32)),
                    "digest": pa.array(digests.view(np.int64))}).filter(pa.array(ends > starts))
    return run


def _cut_out(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its copied stretches, and the merged ranges of bytes taken out."""
    for batch in batches:
        kept, removed = [], []
        for text, copied in zip(batch.column("text"), batch.column("copied")):
            if not copied.is_valid:
                kept.append(text.as_py())
                removed.append([])
                continue
            edges = np.sort(np.array([(c["start"], c["end"]) for c in copied.as_py()], np.int64), axis=0)
            new = np.append(True, edges[1:, 0] > edges[:-1, 1])  # sorting both sides alone keeps the union
            starts, ends = edges[new, 0], edges[np.append(new[1:], True), 1]
            data = text.as_py().encode()
            kept.append(b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)])).decode())
            removed.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())])
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "text": pa.array(kept, pa.string()),
            "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})


def remove_passages(docs: DataFrame, least: int = 112) -> DataFrame:
    """``(doc_id, text, removed)`` for every document: the text without passages
    that stand earlier too, and the ranges of bytes that were taken out."""
    # Without an id: the smallest number, so that joins and groups need no NULLs.
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.col("text").cast("string")).withColumn("tag", F.hash("text"))
    found = texts.mapInArrow(_stretches(least), "doc_id long, place long, size int, digest long")
    place = F.struct("doc_id", "place")
    copies = (found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    copied = (found.join(copies, "digest").where(place != F.col("first"))
              .select("doc_id", F.shiftright("place", 32).cast("int").alias("tag"), F.col("place").bitwiseAND(2**32 - 1).alias("start"), "size")
              .groupBy(*DOCUMENT).agg(F.collect_list(F.struct("start", (F.col("start") + F.col("size")).alias("end"))).alias("copied")))
    return (texts.dropDuplicates(DOCUMENT).join(copied, DOCUMENT, "left").select("doc_id", "text", "copied")
            .mapInArrow(_cut_out, "doc_id long, text string, removed array<struct<start:int,end:int>>")
            .withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID))))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return remove_passages(read_corpus(spark, root)).select("doc_id", size.alias("n_removed"), "removed", "text")
