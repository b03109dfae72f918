"""Removal of every long byte string that stands in more than one place.

A byte goes when a string of ``length`` bytes that covers it also starts anywhere
else. Each such string picks one anchor, the k-gram with the lowest hash inside
it, so equal strings pick equal anchors. Strings are therefore only compared
within an anchor's places:

* An anchor that stands once is unique, and so are all strings that picked it.
* Places with the same bytes around them are copies throughout.
* The other places are sorted by a suffix array, in which equal strings are
  neighbours. What all places of an anchor have in common is one symbol there.
* An anchor with more than ``CROWD`` different surroundings would make a suffix
  array too large for a task; its strings are counted by their hashes instead.

Defined results: NULL counts as empty; a text shorter than ``length`` is kept;
repeated rows are copies of each other, so both lose the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm import textscan
from trendline.llm.sampling import read_corpus
from trendline.llm.staging import staged
from trendline.llm.suffix_array import suffix_array

ANCHOR = 64  # bytes of an anchor
CROWD = 4_096
TEXT = ["text_key", "n_bytes"]  # tell texts apart
PLACE = [*TEXT, "first", "last", "at"]  # strings first..last of a text picked the anchor at `at`
_LOW = np.uint64(0xFFFFFFFF)


def picks(spans: textscan.Spans, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that pick the same anchor: first and last start, the anchor and its hash."""
    none = np.zeros(0, np.int64)
    if offsets[-1] < length:
        return none, none, none, none.astype(np.uint64)
    grams = spans.windows(ANCHOR)
    lowest = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
    width, reach = length - ANCHOR + 1, 1
    while reach * 2 <= width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if width > reach:
        lowest = np.minimum(lowest[:reach - width], lowest[width - reach:])
    anchor = (lowest & _LOW).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(anchor)]
    inside = np.arange(len(anchor)) + length <= ends
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1]) | (ends[1:] != ends[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    keep = inside[first]
    first, last = first[keep], last[keep]
    return first, last, anchor[first], grams[anchor[first]]


def _anchors(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in textscan.chunks(batch):
                spans = textscan.Spans(data)
                first, last, at, core = picks(spans, offsets, length)
                around = spans.hash(first, last + length) + textscan.mix((at - first).astype(np.uint64))
                row = np.searchsorted(offsets, first, "right") - 1
                begin = offsets[row]
                yield pa.record_batch({
                    "core": pa.array(core.view(np.int64)), "around": pa.array(around.view(np.int64)),
                    **{c: part.column(c).take(pa.array(row)) for c in TEXT},
                    **{c: pa.array((x - begin).astype(np.int32)) for c, x in (("first", first), ("last", last), ("at", at))}})
    return run


def _cut_out(length: int):
    """The bytes around each wanted place of a text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, size, text, places in zip(*(batch.column(c) for c in (*TEXT, "text", "places"))):
                data = text.as_py().encode()
                rows += [(p["core"], key.as_py(), size.as_py(), p["first"], p["last"], p["at"], p["single"],
                          data[p["first"]:p["last"] + length]) for p in places.as_py()]
            columns = list(zip(*rows)) or [[]] * 8
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()))],
                ["core", *PLACE, "single", "piece"])
    return run


def _common(a: bytes, b: bytes) -> int:
    """Length of the common start of two byte strings, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def _reach(sides: list[bytes]) -> np.ndarray:
    """How far each string agrees with the one most like it from its start."""
    order = sorted(range(len(sides)), key=sides.__getitem__)
    near = np.array([0, *(_common(sides[a], sides[b]) for a, b in zip(order, order[1:])), 0])
    out = np.zeros(len(sides), np.int64)
    out[order] = np.maximum(near[1:], near[:-1])
    return out


def repeated_in(pieces: list[bytes], at: list[int], strings: list[int], length: int) -> list[np.ndarray]:
    """For places of one anchor, at ``at`` in each piece: which of the first
    ``strings`` strings of each piece also stand in another one.

    Bytes past the point where a piece agrees with no other are left out of the
    suffix array: no string that reaches them can be repeated.
    """
    found = [np.zeros(n, bool) for n in strings]
    left = _reach([p[:a][::-1] for p, a in zip(pieces, at)])
    right = _reach([p[a:] for p, a in zip(pieces, at)])
    begin = np.array(at) - left
    count = np.minimum(np.array(strings), np.array(at) + right - length + 1) - begin
    used = np.flatnonzero(count > 0)
    if len(used) > 1:
        cut = [pieces[i][begin[i]:at[i] + right[i]] for i in used]
        for i, flags in zip(used, _repeated(cut, left[used].tolist(), count[used].tolist(), length)):
            found[i][begin[i]:begin[i] + len(flags)] = flags
    return found


def _repeated(pieces: list[bytes], at: list[int], strings: list[int], length: int) -> list[np.ndarray]:
    """``repeated_in`` for pieces without useless ends."""
    before = len(commonprefix([p[:a][::-1] for p, a in zip(pieces, at)]))
    after = len(commonprefix([p[a:] for p, a in zip(pieces, at)]))
    symbols, owner, start = [], [], []
    for i, (piece, a) in enumerate(zip(pieces, at)):
        left, right = piece[:a - before], piece[a + after:]
        codes = np.frombuffer(left + b"\0" + right + b"\0", np.uint8).astype(np.int64) + 2
        codes[len(left)], codes[-1] = 1, 0  # what all have in common; the end of a piece
        symbols.append(codes)
        owner.append(np.full(len(codes), i))
        start.append(np.where(np.arange(len(codes)) <= len(left), np.arange(len(codes)), -1))
    order = suffix_array(np.concatenate(symbols))
    owner, start = np.concatenate(owner)[order], np.concatenate(start)[order]
    offsets = np.cumsum([0, *map(len, pieces)])
    hashes = textscan.Spans(np.frombuffer(b"".join(pieces), np.uint8)).windows(length)
    count, shared = np.array(strings), np.array(at) - before
    found = np.zeros(count.sum(), bool)
    flags = np.cumsum(count) - count

    def compare(who: np.ndarray, begin: np.ndarray, turn: np.ndarray) -> None:
        """Mark neighbours of one turn whose strings at ``begin`` are equal."""
        valid = begin < count[who]
        who, begin, turn = who[valid], begin[valid], turn[valid]
        own = hashes[offsets[who] + begin]
        equal = np.zeros(len(own) + 1, bool)
        equal[1:-1] = (own[1:] == own[:-1]) & (turn[1:] == turn[:-1])
        marked = equal[1:] | equal[:-1]
        found[flags[who[marked]] + begin[marked]] = True

    lead = (start >= 0) & (start < shared[owner])
    compare(owner[lead], start[lead], np.zeros(lead.sum(), np.int64))
    by_core = owner[start == shared[owner]]
    steps = np.repeat(np.arange(before + 1), len(by_core))  # strings that begin in what all have in common
    who = np.tile(by_core, before + 1)
    compare(who, shared[who] + steps, steps)
    return np.split(found, flags[1:])


def _sort_places(length: int):
    """Repeated strings among the places of each anchor; the rows come sorted by anchor."""
    def runs(flags: np.ndarray) -> zip:
        edge = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
        return zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1)

    def solve(rows: list[dict]) -> list[tuple]:
        found = repeated_in([r["piece"] for r in rows], [r["at"] - r["first"] for r in rows],
                          [r["last"] - r["first"] + 1 for r in rows], length)
        return [(r["text_key"], r["n_bytes"], r["first"] + int(a), r["first"] + int(b))
                for r, flags in zip(rows, found) if r["single"] for a, b in runs(flags)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[dict] = []
        out: list[tuple] = []

        def done() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 4
            out.clear()
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.int32(), pa.int32(), pa.int32()))], [*TEXT, "first", "last"])

        for batch in batches:
            for row in batch.to_pylist():
                if group and row["core"] != group[0]["core"]:
                    out += solve(group)
                    group = []
                group.append(row)
            yield done()
        if group:
            out += solve(group)
        yield done()
    return run


def _strings(length: int):
    """Every string of a piece by its hash."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = textscan.Spans(np.frombuffer(row["piece"], np.uint8)).windows(length)
                n = len(hashes)
                yield pa.record_batch({
                    "string": pa.array(hashes.view(np.int64)), "text_key": pa.array([row["text_key"]] * n, pa.int64()),
                    "n_bytes": pa.array([row["n_bytes"]] * n, pa.int32()),
                    "first": pa.array(np.arange(n, dtype=np.int32) + row["first"])})
    return run


def repeated_strings(texts: DataFrame, length: int) -> DataFrame:
    """Where repeated strings start: ranges ``first`` to ``last`` for each of ``TEXT``."""
    found = texts.mapInArrow(_anchors(length), "core long, around long, text_key long, n_bytes int, "
                                               "first int, last int, at int")
    # Written first: Spark can split a very common anchor only if the join doesn't also aggregate.
    cores = staged(found.groupBy("core").agg(F.count("*").alias("n"), F.min("around").alias("low"), F.max("around").alias("high"))
                   .where("n > 1").select("core", (F.col("low") != F.col("high")).alias("differ")), "anchor-counts")
    places = staged(found.join(cores, "core"), "anchor-places")
    ranges = [*TEXT, "first", "last"]
    alike = places.where(~F.col("differ")).select(*ranges)

    around = staged(places.where("differ").groupBy("core", "around").agg(
        F.count("*").alias("n"), F.min(F.struct(*PLACE)).alias("place")), "anchor-surroundings")
    copied = places.where("differ").join(around.where("n > 1").select("core", "around"), ["core", "around"], "left_semi")
    open_cores = around.groupBy("core").agg(F.min("n").alias("fewest"), F.count("*").alias("members")).where("fewest = 1")
    wanted = (around.join(open_cores, "core").groupBy(F.col("place.text_key").alias("text_key"), F.col("place.n_bytes").alias("n_bytes"))
              .agg(F.collect_list(F.struct(
                  F.when(F.col("members") <= CROWD, F.col("core")).alias("core"), "place.first", "place.last", "place.at",
                  (F.col("n") == 1).alias("single"))).alias("places")))
    pieces = staged(texts.join(wanted, TEXT).dropDuplicates(TEXT).mapInArrow(
        _cut_out(length), "core long, text_key long, n_bytes int, first int, last int, at int, single boolean, piece binary"),
        "anchor-pieces")
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_suffix = (pieces.where("core IS NOT NULL").repartition(parts, "core").sortWithinPartitions("core")
                 .mapInArrow(_sort_places(length), "text_key long, n_bytes int, first int, last int"))
    strings = pieces.where("core IS NULL").mapInArrow(_strings(length), "string long, text_key long, n_bytes int, first int")
    counted = strings.groupBy("string").count().where("count > 1").select("string")
    by_hash = strings.join(counted, "string", "left_semi").select(*TEXT, "first", F.col("first").alias("last"))
    return alike.unionByName(copied.select(*ranges)).unionByName(by_suffix).unionByName(by_hash)


def _remove(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, spans = [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges")):
                data, merged = text.as_py().encode(), []
                for first, last in sorted((r["first"], r["last"] + length) for r in ranges.as_py() or []):
                    if merged and first <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], last)
                    else:
                        merged.append({"start": first, "end": last})
                edges = [0, *(x for s in merged for x in (s["start"], s["end"])), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append(merged)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"), "kept": pa.array(kept, pa.binary()),
                "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})
    return run


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """For every row of ``docs``: its ``kept`` bytes and the ``removed`` spans."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("text_key"),
                        F.octet_length(text).alias("n_bytes"))
    ranges = (repeated_strings(texts.select("text", *TEXT), length).distinct()
              .groupBy(*TEXT).agg(F.collect_list(F.struct("first", "last")).alias("ranges")))
    return texts.join(ranges, TEXT, "left").mapInArrow(
        _remove(length), "doc_id long, n_bytes int, kept binary, removed array<struct<start:int,end:int>>")


def unique_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that stand elsewhere too."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return remove_repeats(read_corpus(spark, root)).select(
        "doc_id", F.col("n_bytes").cast("long"), size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
