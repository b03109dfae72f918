"""Documents whose sets of word n-grams are similar, grouped by links.

A size-aware similarity join. The n-grams of a set are ordered from rare to
frequent; two sets with the wanted Jaccard similarity then share at least k of
the first few. Small sets are found by enumerating all k-subsets of those first
n-grams, which makes very selective keys; large sets, where the subsets would be
too many, by scanning the inverted lists of single n-grams. The boundary between
them is the size at which the two costs, counted over the corpus, are lowest.

Groups of copies don't turn into all their pairs. Equal sets are one class. Each
inverted list first links its members to one centre, and a set meets the centre
it shares most lists with before the others. Only members of a list that are in
different groups after that are compared with each other. Candidates are left out
where the sketches of their sets rule out a link, before any text is moved; every
other one is verified on the whole sets, so the groups are those of the full join.

Defined results: a NULL, empty or wordless text has an empty set and is alone;
rows that repeat an id are separate members of one component; a NULL id never
names a component unless all its members have none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.llm import textscan
from trendline.llm.components import connected
from trendline.llm.sampling import read_corpus
from trendline.llm.staging import staged
from trendline.session import temporary_table

SUBSET = 2  # n-grams in an enumerated subset
FREQUENT = 200_000  # most frequent n-grams whose order is taken from counts
REPEATED = 3  # times an n-gram occurs in a batch before it counts as frequent
PAIR_COST = 4  # cost of comparing two sets, in index entries
LARGEST = 4096  # sets from this size on are always large
SKETCH = 8  # 64-bit words in the short sketch of a set
SLOTS = 1 << 24  # bits of the filter that keeps rows without a partner from being moved
MEMBERS = 4096  # of an inverted list that one task compares; longer lists are split
SAMPLED = 64  # one set in so many is looked at to find the long lists
LONGEST = 100_000  # long lists that are split at most; all others are shorter than these


@dataclass(frozen=True)
class Rule:
    """Two sets link when 100 * intersection >= percent * union."""
    words: int
    percent: int

    def __post_init__(self):
        if not 50 < self.percent <= 100:  # else sets that link might share too few n-grams for a subset
            raise ValueError(f"percent must be above 50 and at most 100, not {self.percent}")

    def needed(self, size):
        """Common n-grams that a set of ``size`` has with any set it links to, at least."""
        return -(-self.percent * size // 100)

    def prefix(self, size, shared: int):
        """Length of the ordered start in which two linked sets share ``shared`` n-grams."""
        return size - self.needed(size) + shared

    def may_link(self, bits: tuple[str, str], sizes: tuple[str, str]) -> Column:
        """False only for sets whose sketches differ in more bits than linked sets have n-grams apart."""
        differ = sum((F.bit_count(F.get(bits[0], F.lit(i)).bitwiseXOR(F.get(bits[1], F.lit(i)))) for i in range(SKETCH)), F.lit(0))
        return self.near(differ, F.col(sizes[0]) + F.col(sizes[1]))

    def near(self, differ, sizes):
        """Whether sets of ``sizes`` n-grams together may link with ``differ`` of them in only one."""
        return differ * (100 + self.percent) <= sizes * (100 - self.percent)


@dataclass
class Order:
    """Frequent n-grams with the log2 of their counts; all others come first."""
    keys: np.ndarray
    levels: np.ndarray
    boundary: int

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        """Sort keys: six bits of frequency, then the n-gram's own bits."""
        level = np.zeros(len(grams), np.uint64)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
            level = np.where(self.keys[at] == grams, self.levels[at], level)
        return (level << np.uint64(58)) | (grams >> np.uint64(6))


def _grams(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    lowered = textscan.LOWER[data]
    starts, ends, first = textscan.words(lowered, offsets)
    return textscan.shingles(textscan.Spans(lowered).hash(starts, ends), first, size)


def _profile(rule: Rule):
    """Counts of repeated n-grams (kind 0), set sizes (1) and all and distinct n-grams (2)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: dict[int, np.ndarray] = {}
            for _, data, offsets in textscan.chunks(batch):
                grams, begin = _grams(data, offsets, rule.words)
                for b, e in zip(begin[:-1], begin[1:]):
                    own = np.unique(grams[b:e])
                    sets[int(textscan.mix(own).sum(dtype=np.uint64))] = own
            sizes, times = np.unique([min(len(x), LARGEST) for x in sets.values()] or [0], return_counts=True)
            keys, n = np.unique(np.concatenate([*sets.values(), np.zeros(0, np.uint64)]), return_counts=True)
            often = n >= REPEATED
            kind = np.repeat([0, 1, 2], [often.sum(), len(sizes), 2])
            yield pa.record_batch({
                "kind": pa.array(kind.astype(np.int32)),
                "key": pa.array(np.concatenate([keys[often].view(np.int64), sizes, [0, 1]]).astype(np.int64)),
                "n": pa.array(np.concatenate([n[often], times, [n.sum(), len(n)]]).astype(np.int64))})
    return run


def corpus_order(texts: DataFrame, rule: Rule) -> Order:
    """Order of n-grams and size boundary, from counts over all ``texts``.

    The result never depends on them, only the number of candidates does. What
    reaches the driver is bounded by ``FREQUENT`` and ``LARGEST``.
    """
    counts = staged(texts.mapInArrow(_profile(rule), "kind int, key long, n long")
                    .groupBy("kind", "key").agg(F.sum("n").alias("n")), "ngram-counts")
    top = counts.where("kind = 0").orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow().to_pandas()
    keys = top["key"].to_numpy(np.int64).view(np.uint64)
    by_key = np.argsort(keys)
    levels = np.log2(np.maximum(top["n"].to_numpy(np.float64), 1)).astype(np.uint64)
    rest = counts.where("kind > 0").toArrow().to_pandas()
    total = dict(rest[rest["kind"] == 2][["key", "n"]].itertuples(index=False))
    length = total.get(0, 1) / max(total.get(1, 1), 1)  # of an inverted list, on average
    number = np.zeros(LARGEST + 1)
    sizes = rest[rest["kind"] == 1]
    number[sizes["key"].to_numpy(np.int64)] = sizes["n"]
    size = np.arange(LARGEST + 1)
    start = rule.prefix(size, SUBSET)
    enumerate_cost = np.cumsum(number * start * (start - 1) / 2)
    scan_cost = np.cumsum(number * rule.prefix(size, 1) * length * PAIR_COST)
    straddle = size * rule.percent // 100  # sets above this size may link to large ones
    cost = enumerate_cost + scan_cost[-1] - scan_cost[straddle]
    return Order(keys[by_key], levels[by_key], int(np.argmin(cost[:-1])))


def sketch(grams: np.ndarray, words: int = SKETCH) -> np.ndarray:
    """Parity of the number of distinct n-grams that fall on each bit."""
    odd = np.bincount((grams % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def long_sketch(grams: np.ndarray) -> np.ndarray:
    """A sketch with at least a bit for each n-gram; empty where the short one has as many."""
    words = SKETCH
    while 64 * words < len(grams):
        words *= 2
    return sketch(grams, words) if words > SKETCH else np.zeros(0, np.int64)


def distance(a: np.ndarray, b: np.ndarray) -> int:
    """Bits in which two sketches differ, in the width of the shorter."""
    words = min(len(a), len(b))
    folded = [np.bitwise_xor.reduce(x.reshape(-1, words)) for x in (a, b)]
    return int(np.bitwise_count((folded[0] ^ folded[1]).view(np.uint64)).sum())


def _index(rule: Rule, order: Order):
    """For each text its set's class and size, and the keys it is found by."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in textscan.chunks(batch):
                grams, begin = _grams(data, offsets, rule.words)
                grams = order(grams)
                classes, sizes, common, keys, bits, more = [], [], [], [], [], []
                for b, e in zip(begin[:-1], begin[1:]):
                    own = np.unique(grams[b:e])
                    n = len(own)
                    found = []
                    if 1 < n <= order.boundary:
                        start = own[:rule.prefix(n, SUBSET)]
                        i, j = np.triu_indices(len(start), 1)
                        found.append(textscan.mix(start[i] * np.uint64(3) + textscan.mix(start[j])) >> np.uint64(6))
                    if 100 * n > rule.percent * order.boundary and n > 1:
                        found.append(own[:rule.prefix(n, 1)])
                    classes.append(int(textscan.mix(own + np.uint64(n)).sum(dtype=np.uint64)))
                    sizes.append(n)
                    common.append(float((own >> np.uint64(58) > 0).mean()) if n else 0.0)
                    keys.append(np.concatenate(found) if found else own[:0])
                    bits.append(sketch(own))
                    more.append(long_sketch(own))
                ends = np.cumsum([0, *map(len, keys)])
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "row_key": part.column("row_key"), "set_id": pa.array(np.array(classes, np.uint64).view(np.int64)),
                    "n_shingles": pa.array(np.array(sizes, np.int64)), "common": pa.array(np.array(common, np.float32)),
                    "keys": textscan.lists(np.concatenate(keys).view(np.int64), ends),
                    "bits": textscan.lists(np.concatenate(bits), np.arange(len(bits) + 1) * SKETCH),
                    "more_bits": textscan.lists(np.concatenate(more), np.cumsum([0, *map(len, more)]))})
    return run


def _compare(rule: Rule, columns: list[str]):
    """Keep the pairs whose long sketches, where both have one, don't rule out a link."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for n, m, a, b in zip(*(batch.column(c) for c in ("n_a", "n_b", "more_a", "more_b"))):
                keep.append(not (a.is_valid and b.is_valid) or
                            rule.near(distance(a.values.to_numpy(), b.values.to_numpy()), n.as_py() + m.as_py()))
            yield batch.select(columns).filter(pa.array(keep, pa.bool_()))
    return run


def _verify(rule: Rule):
    """Keep the pairs whose whole sets meet the rule."""
    def sets(batch: pa.RecordBatch, column: str) -> Iterator[np.ndarray]:
        for _, data, offsets in textscan.chunks(batch, column):
            grams, begin = _grams(data, offsets, rule.words)
            yield from (np.unique(grams[b:e]) for b, e in zip(begin[:-1], begin[1:]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(sets(batch, "text_a"), sets(batch, "text_b")):
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= rule.percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def linked(pairs: DataFrame, texts: DataFrame, rule: Rule) -> DataFrame:
    """The candidate ``pairs`` (``a``, ``b``) that meet the rule."""
    return (pairs.join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInArrow(_verify(rule), "a long, b long"))


def row_key() -> Column:
    """Tells rows with different texts apart, also where they share an id or have none."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def grouped_rows(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, row_key, n_shingles, label)`` for every row of ``docs``; rows
    with shingles are of one group if their labels are equal."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), row_key().alias("row_key"))
    with ExitStack() as tables:  # what the groups are found with goes as soon as they are written
        return staged(_groups(texts, Rule(words, percent), lambda df, label: tables.enter_context(temporary_table(df, label))),
                      "ngram-groups")


def ends(pairs: DataFrame) -> DataFrame:
    """``set_id`` of every set in ``pairs``."""
    return pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()


def narrowed(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` without nearly all those that have no partner in ``keys``, a
    table of one of their columns.

    A Bloom filter of bounded size goes to the rows, so a join with ``keys``
    doesn't shuffle all of them for the few that it keeps.
    """
    slot = F.pmod(F.xxhash64(keys.columns[0]), F.lit(SLOTS))
    taken = (keys.select(slot.alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, CAST(_slot % 64 AS INT))")).alias("_taken")))
    return (rows.withColumn("_slot", slot).withColumn("_word", F.shiftright("_slot", 6)).join(F.broadcast(taken), "_word")
            .where(F.getbit("_taken", (F.col("_slot") % 64).cast("int")) == 1).select(*rows.columns))


def possible(pairs: DataFrame, index: DataFrame, rule: Rule) -> DataFrame:
    """The ``pairs`` that the long sketches of their sets leave open."""
    sets = narrowed(index.where(F.size("more_bits") > 0).select("set_id", "n_shingles", "more_bits"), ends(pairs)).dropDuplicates(["set_id"])
    end = lambda name: sets.toDF(name, f"n_{name}", f"more_{name}")
    return pairs.join(end("a"), "a", "left").join(end("b"), "b", "left").mapInArrow(_compare(rule, pairs.columns), pairs.schema)


def texts_of(sets: DataFrame, index: DataFrame, texts: DataFrame, kept: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``(set_id, text)`` with the text of one row for each of ``sets``."""
    rows = kept(index.join(sets, "set_id", "left_semi").groupBy("set_id").agg(F.min("row_key").alias("row_key")), "ngram-rows")
    return kept(narrowed(texts.select("row_key", "text"), rows.select("row_key")).join(rows, "row_key")
                .dropDuplicates(["row_key", "set_id"]).select("set_id", "text"), "ngram-texts")


def _groups(texts: DataFrame, rule: Rule, kept: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The result of ``grouped_rows``; ``kept`` writes a table that is needed until it is written."""
    order = corpus_order(texts.select("text"), rule)
    index = kept(texts.mapInArrow(
        _index(rule, order), "doc_id long, row_key long, set_id long, n_shingles long, common float, keys array<long>, bits array<long>, more_bits array<long>"), "ngram-index")

    # One member per class, spread over parts where a list is very long.
    lists = (index.where(F.size("keys") > 0).dropDuplicates(["set_id"])
             .select("set_id", F.col("n_shingles").cast("int").alias("n"), "common", F.explode("keys").alias("key"))
             .join(F.broadcast(kept(long_lists(index), "ngram-long-lists")), "key", "left").fillna(1, ["parts"]))
    split = F.col("parts") > 1
    first = [F.desc("common"), "set_id"]
    near = Window.partitionBy("key", "part").orderBy(*first)
    shared = kept(lists.withColumn("part", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))
                  .withColumn("centre", F.first(F.struct("set_id", "n")).over(near))
                  .withColumn("next", F.lead("set_id").over(near))
                  .where((F.col("set_id") != F.col("centre.set_id")) | F.col("next").isNotNull() | split)
                  .select("key", "set_id", "n", "common", "centre", "part", "parts"), "ngram-lists")
    centres = shared.where((F.col("set_id") == F.col("centre.set_id")) & split).withColumn(
        "centre", F.first(F.struct("set_id", "n")).over(Window.partitionBy("key").orderBy(*first)))
    fits = lambda n, m: 100 * F.least(n, m) >= rule.percent * F.greatest(n, m)
    often = Window.partitionBy("a").orderBy(F.desc("lists"), "b")
    sketches = index.where(F.size("keys") > 0).select("set_id", "bits").dropDuplicates(["set_id"])
    bits = lambda end: sketches.select(F.col("set_id").alias(end), F.col("bits").alias(f"bits_{end}"))
    close = kept(shared.unionByName(centres)
                 .where((F.col("set_id") != F.col("centre.set_id")) & fits(F.col("n"), F.col("centre.n")))
                 .groupBy(F.col("set_id").alias("a"), F.col("centre.set_id").alias("b"))
                 .agg(F.count("*").alias("lists"), F.first("n").alias("n_a"), F.first("centre.n").alias("n_b"))
                 .join(bits("a"), "a").join(bits("b"), "b").where(rule.may_link(("bits_a", "bits_b"), ("n_a", "n_b")))
                 .select("a", "b", "lists"), "ngram-close")
    pairs = kept(possible(close, index, rule).select("a", "b", (F.row_number().over(often) == 1).alias("closest")), "ngram-pairs")

    held = texts_of(ends(pairs), index, texts, kept)
    # Each set first meets the centre it shares most lists with; its other
    # centres can only add something where that left the two apart.
    links = kept(linked(pairs.where("closest"), held, rule), "ngram-links")
    labels = connected(links)
    label = lambda end: labels.select(F.col("node").alias(end), F.col("label").alias(f"label_{end}"))
    apart = kept(pairs.where("NOT closest").join(label("a"), "a", "left").join(label("b"), "b", "left")
                 .where(F.coalesce("label_a", "a") != F.coalesce("label_b", "b")).select("a", "b"), "ngram-apart")
    links = links.unionByName(kept(linked(apart, narrowed(held, ends(apart)), rule), "ngram-links"))
    labels = connected(links)

    # Lists whose members are still in different groups: compare across groups.
    grouped = shared.select("key", "set_id", "n", "part", "parts").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("label", F.coalesce("label", "set_id"))
    mixed = grouped.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    left = kept(grouped.join(mixed.select("key"), "key", "left_semi").join(sketches, "set_id"), "ngram-mixed")
    # Each part of a long list meets the whole list in a task of its own.
    right = left.select("key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                        *[F.col(c).alias(f"{c}_b") for c in ("set_id", "n", "label", "bits")])
    close = kept(left.join(right, ["key", "part"])
                  .where((F.col("label") < F.col("label_b")) & fits(F.col("n"), F.col("n_b")) & rule.may_link(("bits", "bits_b"), ("n", "n_b")))
                  .select(F.least("set_id", "set_id_b").alias("a"), F.greatest("set_id", "set_id_b").alias("b")).distinct()
                  .join(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti"), "ngram-close")
    across = kept(possible(close, index, rule), "ngram-across")
    if not across.isEmpty():
        more = kept(linked(across, texts_of(ends(across), index, texts, kept), rule), "ngram-links")
        labels = connected(links.unionByName(more))

    return index.select("doc_id", "row_key", "set_id", "n_shingles").join(
        labels.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "row_key", "n_shingles", F.coalesce("label", "set_id").alias("label"))


def long_lists(index: DataFrame) -> DataFrame:
    """``(key, parts)`` of the keys with the longest inverted lists.

    The parts only decide which tasks compare the members of a list, never the
    result, so a sample is enough to find them.
    """
    drawn = index.where(F.pmod(F.xxhash64("set_id"), F.lit(SAMPLED)) == 0).dropDuplicates(["set_id"])
    return (drawn.select(F.explode("keys").alias("key")).groupBy("key").agg((F.count("*") * SAMPLED).alias("n")).where(F.col("n") > MEMBERS)
            .orderBy(F.desc("n"), "key").limit(LONGEST).select("key", F.ceil(F.col("n") / MEMBERS).cast("int").alias("parts")))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links reach.
    """
    members = grouped_rows(docs, words, percent)
    smallest = members.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return members.join(smallest, "label", "left").select("doc_id", "n_shingles", F.when(
        F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return similar_groups(read_corpus(spark, root), words=4, percent=85)
