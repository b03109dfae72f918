"""Exact nearest vectors by inner product, with a vector-approximation file.

Every vector has a coarse approximation: the cell of each component and the
length of what the cells leave out. A first scan of the approximations finds each
query's k-th best lower bound over all of them; a second one keeps only the
vectors whose upper bound reaches it. Exact vectors are then read in the order of
their bounds: the k most promising first, and after them only those that could
still displace one.

The queries are a given share of all rows, so both sides are scanned in blocks.
What a scan gives back for a query doesn't grow with the number of blocks.

Defined results: vectors that are NULL, empty or hold a NULL or non-finite
component take no part, nor do rows without an id; only vectors of one length are
compared; a repeated row is a candidate for its copies; a score outside 64 bits
counts as the largest or smallest number of that size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.llm.sampling import read_corpus
from trendline.llm.staging import staged

CELL = 4  # width of a cell, in steps of the integer components
BLOCK = 2048  # vectors scanned at once
ROUNDING = 1e-12  # floating-point error of a bound, as a share of the lengths multiplied
LARGEST = 2**63 - 1


def _blocks(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors of one length, packed into matrices."""
    for frame in frames:
        for dims, part in frame.groupby(frame["vector"].map(len)):
            for at in range(0, len(part), BLOCK):
                rows = part.iloc[at:at + BLOCK]
                yield pd.DataFrame({"dims": [dims], "rows": [rows["row"].to_numpy(np.int64).tobytes()],
                                    "vectors": [np.stack(rows["vector"]).astype(np.int64).tobytes()]})


def _approximate(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The approximation file: cells, and the length of the rest, for each block."""
    for frame in _blocks(frames):
        for block in frame.itertuples():
            exact = np.frombuffer(block.vectors, np.int64).reshape(-1, block.dims)
            cells = exact // CELL
            rest = np.linalg.norm(exact - (cells + 0.5) * CELL, axis=1)
            yield pd.DataFrame({"c_dims": [block.dims], "c_rows": [block.rows],
                                "cells": [cells.tobytes()], "rest": [rest.tobytes()]})


def _bounds(pair) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows of a pair of blocks, and lower and upper bounds of their scores."""
    query, rows = np.frombuffer(pair.rows, np.int64), np.frombuffer(pair.c_rows, np.int64)
    vectors = np.frombuffer(pair.vectors, np.int64).reshape(-1, pair.dims).astype(float)
    centres = (np.frombuffer(pair.cells, np.int64).reshape(-1, pair.dims) + 0.5) * CELL
    middle = vectors @ centres.T
    margin = np.outer(np.linalg.norm(vectors, axis=1),
                      np.frombuffer(pair.rest) + ROUNDING * np.linalg.norm(centres, axis=1)) + ROUNDING
    lower, upper = middle - margin, middle + margin
    own = query[:, None] == rows[None, :]
    lower[own] = upper[own] = -np.inf
    return query, rows, lower, upper


def _same_length(frame: pd.DataFrame) -> pd.DataFrame:
    return frame[frame["dims"] == frame["c_dims"]]


def _merge(best: dict[int, np.ndarray], block: int, lower: np.ndarray, k: int) -> None:
    """Keep the ``k`` highest lower bounds of each query of a block."""
    if block in best:
        lower = np.concatenate([best[block], lower], axis=1)
    elif lower.shape[1] < k:
        lower = np.pad(lower, ((0, 0), (k - lower.shape[1], 0)), constant_values=-np.inf)
    best[block] = np.partition(lower, -k, axis=1)[:, -k:]


def _written(best: dict[int, np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame({"block": list(best), "best": [b.tobytes() for b in best.values()]})


def _first_scan(k: int):
    """The k best lower bounds of each query among the candidates of a partition."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, np.ndarray] = {}
        for frame in frames:
            for pair in _same_length(frame).itertuples():
                _merge(best, pair.block, _bounds(pair)[2], k)
        yield _written(best)
    return run


def _over_all(k: int):
    """The same over all partitions; the rows of a block come to one task, one after another."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, np.ndarray] = {}
        for frame in frames:
            for found in frame.itertuples():
                _merge(best, found.block, np.frombuffer(found.best).reshape(-1, k), k)
        yield _written(best)
    return run


def _second_scan(k: int):
    """Every vector whose upper bound reaches a query's k-th best lower bound."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in _same_length(frame).itertuples():
                query, rows, lower, upper = _bounds(pair)
                kth = np.frombuffer(pair.best).reshape(-1, k).min(axis=1)
                q, c = np.nonzero((upper >= kth[:, None]) & (upper > -np.inf))
                yield pd.DataFrame({"query": query[q], "row": rows[c], "upper": upper[q, c]})
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with the other rows.

    ``vectors`` has ``vec_id`` and an integer array ``vector``; equal scores are
    ranked by ``vec_id``.
    """
    table = staged(vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
                   .where("vec_id IS NOT NULL AND size(vector) > 0").withColumn("row", F.monotonically_increasing_id()),
                   "vectors")
    blocks = "dims int, rows binary, vectors binary"
    queries = staged(table.where(is_query).select("row", "vector").mapInPandas(_blocks, blocks)
                     .withColumn("block", F.monotonically_increasing_id()), "vector-queries")
    file = staged(table.select("row", "vector").mapInPandas(
        _approximate, "c_dims int, c_rows binary, cells binary, rest binary"), "vector-cells")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lowest = (file.crossJoin(queries).mapInPandas(_first_scan(k), "block long, best binary")
              .repartition(parts, "block").mapInPandas(_over_all(k), "block long, best binary"))
    asking = staged(queries.join(lowest, "block"), "vector-thresholds")
    turns = Window.partitionBy("query").orderBy(F.desc("upper"), "row")
    near = staged(file.crossJoin(asking).mapInPandas(_second_scan(k), "query long, row long, upper double")
                  .withColumn("turn", F.row_number().over(turns)), "vector-turns")

    asked = table.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"))

    def exact(pairs: DataFrame) -> DataFrame:
        product = F.aggregate(F.zip_with("asked", "vector", F.try_multiply), F.lit(0).cast("long"), F.try_add)
        beyond = F.when(F.col("upper") > 0, F.lit(LARGEST)).otherwise(F.lit(-LARGEST - 1))
        return pairs.join(table, "row").join(asked, "query").select(
            "query", "query_id", "vec_id", "row", F.coalesce(product, beyond).alias("score"))

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    first = staged(exact(near.where(F.col("turn") <= k)), "vector-scores")
    certain = first.groupBy("query").agg(F.min("score").alias("least"))
    others = exact(near.where(F.col("turn") > k).join(certain, "query").where("upper >= least"))
    return (first.unionByName(others).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Five nearest of all embeddings for every fiftieth, on components scaled to 1/256."""
    rows = read_corpus(spark, root, "embeddings")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(usable).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double"))).alias("vector"))
    return nearest(vectors, F.col("vec_id") % 50 == 0)
