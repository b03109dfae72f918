"""Benchmark passages inside documents, found by SimHash over item-sized windows.

Each benchmark item has a SimHash of its weighted word shingles. Windows of the
same number of words slide over every document. Both count each distinct shingle
once, as the similarity does, so a copy has its item's fingerprint however often
the text repeats itself. A multi-index over the items'
fingerprints returns all items within ``RADIUS`` bits of a window: two such
fingerprints differ in few bits in at least one block, and each block's table
holds the items under all values that near. A candidate counts once the exact
weighted Jaccard similarity of the two shingle sets reaches the threshold.

A window needs at least the weight that the threshold asks for in shingles of
the benchmark, so only those windows are fingerprinted; this loses no match.

A shingle weighs less the larger the share of all items that hold it. Shares are
counted over the whole benchmark, so that a match doesn't depend on how many
passes the items take.

Defined results: NULL, empty and wordless texts hold no passage, and such items
match nothing; items or documents that repeat are each reported; a text shorter
than an item is compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm import textscan
from trendline.llm.sampling import read_corpus
from trendline.llm.staging import staged

BITS, BLOCK = 128, 16  # of a fingerprint and of a block of the index
RADIUS = 31
ITEMS = 2_000  # benchmark items held in memory at once; more take further passes
LEAST_SHARE = 1 / 1_000  # of all items; shingles in fewer of them weigh alike

IN_WORD = textscan.IS_LETTER.copy()
IN_WORD[ord("0"):ord("9") + 1] = True
_NEAR = np.array([sum(1 << b for b in bits) for n in range(RADIUS // (BITS // BLOCK) + 1)
                  for bits in combinations(range(BLOCK), n)], np.int64)

GRAIN = 1 << 20  # weights are multiples of 1 / GRAIN, so that their sums are exact in any order

MATCH = "array<struct<item_id:long,first_word:int,n_words:int,similarity:double>>"


def shingle_rows(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of each text, where each text's begin, and its number of words."""
    data, offsets = textscan.text_bytes(pc.utf8_lower(column))
    starts, ends, first = textscan.words(data, offsets, IN_WORD)
    return *textscan.shingles(textscan.Spans(data).hash(starts, ends), first, size), np.diff(first)


def _signs(grams: np.ndarray) -> np.ndarray:
    """The +1 and -1 that each shingle adds to the bits of a fingerprint."""
    wide = np.column_stack([grams, textscan.mix(grams + np.uint64(1))])
    return np.unpackbits(wide.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def _surplus(signed: np.ndarray, earlier: np.ndarray, later: np.ndarray, width: int, begins: np.ndarray) -> np.ndarray:
    """What repeated shingles add to the windows of ``width`` shingles at ``begins``.

    ``earlier`` and ``later`` are neighbouring places of the same shingle, of
    which ``signed`` has the weighted signs; a window with both counts it twice.
    """
    edges = np.concatenate([later - width + 1, earlier + 1])  # the windows with both begin between these
    order = np.argsort(edges, kind="stable")
    sums = np.zeros((len(edges) + 1, BITS))
    np.cumsum(np.concatenate([signed, -signed])[order], axis=0, out=sums[1:])
    return sums[np.searchsorted(edges[order], begins, "right")]


@dataclass
class Weights:
    """How much shingles count, by the share of a benchmark's items that hold them."""
    common: np.ndarray  # sorted hashes of the shingles that weigh less than the others
    weights: np.ndarray
    rare: float

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.full(len(grams), self.rare)
        at = np.minimum(np.searchsorted(self.common, grams), len(self.common) - 1)
        return np.where(self.common[at] == grams, self.weights[at], self.rare)


def _exact(weight: np.ndarray) -> np.ndarray:
    return np.rint(weight * GRAIN) / GRAIN


def weights_of(items: DataFrame, size: int) -> Weights:
    """Weights from all ``items``.

    Only shingles in more than ``LEAST_SHARE`` of the items reach the driver: no
    more than 1 / ``LEAST_SHARE`` times the shingles of an average item.
    """
    def held(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, _, _ in textscan.chunks(batch):
                grams, begin, _ = shingle_rows(piece.column("text"), size)
                sets = [np.unique(grams[b:e]) for b, e in zip(begin[:-1], begin[1:])]
                known, n = np.unique(np.concatenate([*sets, grams[:0]]), return_counts=True)
                used = sum(len(s) > 0 for s in sets)
                yield pa.record_batch({"gram": pa.array([None, *known.view(np.int64)], pa.int64()),
                                       "n": pa.array([used, *n], pa.int64())})

    counts = staged(items.select("text").mapInArrow(held, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")),
                    "benchmark-shingles")
    total = max(1, counts.where("gram IS NULL").agg(F.sum("n")).first()[0] or 0)
    least = max(1, total * LEAST_SHARE)
    common = counts.where(F.col("gram").isNotNull() & (F.col("n") > least)).toPandas().sort_values("gram")
    grams = common["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return Weights(grams[order], _exact(1 - np.log(common["n"].to_numpy(float)[order] / total)), float(_exact(1 - np.log(least / total))))


class Index:
    """The items of one part of a benchmark."""

    def __init__(self, ids: list[int], texts: list[str], size: int, weights: Weights):
        grams, begin, words = shingle_rows(pa.array(texts, pa.string()), size)
        sets = [np.unique(grams[b:e]) for b, e in zip(begin[:-1], begin[1:])]
        used = [i for i, s in enumerate(sets) if len(s)]
        self.ids, self.sets = [ids[i] for i in used], [sets[i] for i in used]
        self.words, self.weigh = words[used], weights
        self.known = np.unique(np.concatenate([*self.sets, grams[:0]]))
        self.totals = np.array([self.weigh(s).sum() for s in self.sets], float)
        bits = np.array([self.weigh(s) @ _signs(s).astype(np.float64) > 0 for s in self.sets], bool).reshape(-1, BITS)
        self.prints = np.packbits(bits, axis=1)
        self._tables = []
        for values in self.prints.copy().view(np.uint16).T.astype(np.int64):
            near = (values[:, None] ^ _NEAR).ravel()
            order = np.argsort(near, kind="stable")
            self._tables.append((np.searchsorted(near[order], np.arange((1 << BLOCK) + 1)), order // len(_NEAR)))

    def holds(self, grams: np.ndarray) -> np.ndarray:
        """Whether an item has each shingle."""
        if not len(self.known):
            return np.zeros(len(grams), bool)
        return self.known[np.minimum(np.searchsorted(self.known, grams), len(self.known) - 1)] == grams

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a fingerprint and an item no more than ``RADIUS`` bits apart."""
        rows, items = [], []
        for values, (begin, members) in zip(prints.view(np.uint16).T.astype(np.int64), self._tables):
            count = begin[values + 1] - begin[values]
            rows.append(np.repeat(np.arange(len(values)), count))
            items.append(members[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                                 + np.repeat(begin[values], count)])
        pairs = np.unique(np.concatenate(rows) * len(self.ids) + np.concatenate(items))
        row, item = np.divmod(pairs, len(self.ids))
        near = np.bitwise_count(prints[row] ^ self.prints[item]).sum(axis=1) <= RADIUS
        return row[near], item[near]

    def matches(self, grams: np.ndarray, weights: np.ndarray, found: np.ndarray, n_words: int, size: int,
                threshold: float) -> list[dict]:
        """The best window of one text for each item it holds."""
        shared = np.concatenate([[0], np.cumsum(weights * found)])
        length = np.minimum(self.words, n_words)
        begins, widths, wanted = [], [], []
        for words in np.unique(length):
            width = max(1, words - size + 1)
            least = threshold * self.totals[length == words].min() - 1e-6
            at = np.flatnonzero(shared[width:] - shared[:-width] >= least)
            begins.append(at)
            widths.append(np.full(len(at), width))
            wanted.append(np.full(len(at), words))
        begins, widths, wanted = map(np.concatenate, (begins, widths, wanted))
        best: dict[int, dict] = {}
        if len(begins):
            low, high = begins.min(), (begins + widths).max()
            sums = np.zeros((high - low + 1, BITS), np.float64)
            signed = _signs(grams[low:high]) * weights[low:high, None]
            np.cumsum(signed, axis=0, out=sums[1:])
            totals = sums[begins + widths - low] - sums[begins - low]
            order = np.argsort(grams[low:high], kind="stable")
            same = np.flatnonzero(grams[low:high][order[1:]] == grams[low:high][order[:-1]])
            earlier, later = order[same], order[same + 1]
            for width in np.unique(widths):
                near = later - earlier < width
                if near.any():
                    rows = widths == width
                    totals[rows] -= _surplus(signed[later[near]], earlier[near], later[near], width, begins[rows] - low)
            prints = np.packbits(totals > 0, axis=1)
            for row, item in zip(*self.within_radius(prints)):
                if length[item] != wanted[row]:
                    continue
                window = np.unique(grams[begins[row]:begins[row] + widths[row]])
                both = self.weigh(np.intersect1d(window, self.sets[item], assume_unique=True)).sum()
                alike = both / (self.weigh(window).sum() + self.totals[item] - both)
                if alike >= threshold and alike > best.get(item, {"similarity": 0})["similarity"]:
                    best[item] = {"item_id": self.ids[item], "first_word": int(begins[row]),
                                  "n_words": int(wanted[row]), "similarity": float(alike)}
        return [best[i] for i in sorted(best)]


def with_matches(docs: DataFrame, benchmark: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with ``matches``: the benchmark items found in each text.

    ``first_word`` and ``n_words`` say where, in words of letters and digits. The
    benchmark (``item_id``, ``text``) may have any size: each pass over the
    documents holds about ``ITEMS`` items, and its result is written before the
    next begins. An input column ``matches`` is replaced.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL")
    parts = max(1, -(-items.count() // ITEMS))
    weights = weights_of(items, size)
    rows = docs.drop("matches").withColumn("matches", F.lit(None).cast(MATCH))
    for part in range(parts):
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast(([r.item_id for r in held], [r.text for r in held], size, weights))

        def run(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = Index(*shared.value)
            for batch in batches:
                for piece, _, _ in textscan.chunks(batch):
                    grams, begin, words = shingle_rows(piece.column("text"), size)
                    weights, found = index.weigh(grams), index.holds(grams)
                    any_found = np.concatenate([[0], np.cumsum(found)])
                    out = piece.column("matches").to_pylist()
                    for i in np.flatnonzero(any_found[begin[1:]] > any_found[begin[:-1]]):
                        at = slice(begin[i], begin[i + 1])
                        more = index.matches(grams[at], weights[at], found[at], words[i], size, threshold)
                        out[i] = sorted((out[i] or []) + more, key=lambda m: (m["item_id"] is None, m["item_id"], m["first_word"]))
                    kept = piece.schema.get_field_index("matches")
                    yield piece.set_column(kept, piece.schema.field(kept), pa.array(
                        [x or [] for x in out], piece.schema.field(kept).type))

        rows = (staged(rows, "benchmark-pass") if part else rows).mapInArrow(run, rows.schema)
    return rows


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document and benchmark item of which it holds a passage."""
    docs = read_corpus(spark, root).select("doc_id", "text")
    return (with_matches(docs, read_corpus(spark, root, "benchmark"))
            .select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*"))
