"""A quality score from document statistics, by kernel ridge regression.

Random Fourier features approximate a Gaussian kernel over a few statistics of
each text (symbols, case, repetition, word and line lengths). Each partition of
the training rows sums its own normal equations; the sums are small matrices of
fixed size. Isotonic regression on rows the ridge fit didn't see turns its
output into the share of good documents at that score.

Defined results: a NULL text has the statistics, and so the score, of an empty
one; repeated rows score alike; without any usable label every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline.llm import textscan
from trendline.llm.sampling import fold, read_corpus, training_labels
from trendline.llm.staging import staged

FIT_ROWS = 20_000  # labelled documents used for the fit, about
FIT_PARTS = 16  # partial sums of the normal equations
FEATURES = 300  # random Fourier features
RIDGE = 1e-3  # penalty, as a share of the rows
PIECES = 200  # groups of equal size that the isotonic fit starts from, at most

_KINDS = ["upper", "digit", "symbol", "end", "space", "line"]
_KIND = np.full(256, -1)
_KIND[[b for b in range(128) if chr(b).isupper()]] = 0
_KIND[[b for b in range(128) if chr(b).isdigit()]] = 1
_KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
_KIND[[ord(c) for c in ".,;:"]] = 3
_KIND[[0x20, 0x09]] = 4
_KIND[[0x0A, 0x0D]] = 5


def _distinct(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct values in each row."""
    order = np.lexsort((values, rows))
    v, r = values[order], rows[order]
    new = np.ones(len(v), bool)
    new[1:] = (v[1:] != v[:-1]) | (r[1:] != r[:-1])
    return np.bincount(r[new], minlength=n)


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text."""
    n, size = len(offsets) - 1, np.diff(offsets)
    row = np.repeat(np.arange(n), size)
    kind = _KIND[data]
    seen = kind >= 0
    shares = np.bincount(row[seen] * len(_KINDS) + kind[seen], minlength=n * len(_KINDS)).reshape(n, -1)
    starts, ends, first = textscan.words(data, offsets)
    count = np.diff(first)
    per_word = np.maximum(count, 1)
    owner = np.repeat(np.arange(n), count)
    spans = textscan.Spans(data)
    hashes = spans.hash(starts, ends)
    length = ends - starts
    marked = (_KIND[data[ends - 1]] == 2) if len(ends) else np.zeros(0, bool)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    grams, begin = textscan.shingles(hashes, first, 4)
    grams_in = np.diff(begin)
    new_grams = _distinct(grams, np.repeat(np.arange(n), grams_in), n)
    mean = np.bincount(owner, length, n) / per_word
    spread = np.sqrt(np.maximum(np.bincount(owner, length.astype(float) ** 2, n) / per_word - mean**2, 0))
    return np.column_stack([
        shares / np.maximum(size, 1)[:, None], np.log1p(count), mean, spread,
        _distinct(hashes, owner, n) / per_word, new_grams / np.maximum(grams_in, 1),
        np.bincount(owner, marked, n) / per_word, np.bincount(owner, length == 1, n) / per_word,
        np.bincount(owner, again, n) / per_word])


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``text`` replaced by the array ``stats``."""
    kept = [c for c in docs.columns if c not in ("text", "stats")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in textscan.chunks(batch):
                stats = statistics(data, offsets)
                flat = textscan.lists(stats.ravel(), np.arange(len(stats) + 1) * stats.shape[1])
                yield pa.record_batch([*(part.column(c) for c in kept), flat], [*kept, "stats"])

    rows = docs.select(*kept, F.col("text").cast("string"))
    schema = rows.select(*kept).schema.add("stats", T.ArrayType(T.DoubleType()))
    return rows.mapInArrow(run, schema)


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # ridge outputs and the calibrated score at each
    score: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(z @ self.directions + self.phases)
        return np.column_stack([waves, np.ones(len(z))])

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        raw = self.features(stats) @ self.weights
        return np.clip(np.interp(raw, self.raw, self.score), 0, 1)


def isotonic(raw: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing fit of ``target`` on ``raw``: pool neighbours that fall."""
    groups: list[list[float]] = []  # sum of raw, sum of target, rows
    order = np.argsort(raw, kind="stable")
    for part in np.array_split(order, min(PIECES, len(order))):
        groups.append([raw[part].sum(), target[part].sum(), len(part)])
        while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
            last = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], last)]
    total, good, rows = np.array(groups).T
    return total / rows, good / rows


def fit(rows: DataFrame) -> Model | None:
    """Fit on ``rows`` (``doc_id``, ``stats``, ``target``), a bounded set; every
    fourth row, by a hash of its id, calibrates the score instead."""
    rows = staged(rows.repartition(FIT_PARTS, "doc_id"), "quality-fit")
    width = len((rows.select("stats").first() or [[]])[0])
    if not width:
        return None
    at = [F.get("stats", F.lit(i)) for i in range(width)]
    sums = rows.agg(*[F.avg(c) for c in at], *[F.stddev_pop(c) for c in at]).first()
    rng = np.random.default_rng(7)
    model = Model(np.array(sums[:width]), np.maximum(sums[width:], 1e-6),
                  rng.normal(0, 1 / np.sqrt(width), (width, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES),
                  np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    to_calibrate = F.pmod(F.xxhash64(F.lit("calibrate"), "doc_id"), F.lit(4)) == 0

    def equations(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for frame in frames:
            if len(frame):
                x = model.features(np.stack(frame["stats"]))
                total += x.T @ np.column_stack([x, frame["target"]])
        yield pd.DataFrame({"part": [total.tobytes()]})

    parts = rows.where(~to_calibrate).mapInPandas(equations, "part binary").collect()
    total = sum(np.frombuffer(p.part).reshape(FEATURES + 1, -1) for p in parts)
    if not total[-1, -2]:
        return model
    gram = total[:, :-1] + RIDGE * total[-1, -2] / FEATURES * np.eye(FEATURES + 1)
    model.weights = np.linalg.solve(gram, total[:, -1])
    held = rows.where(to_calibrate).select("stats", "target").toPandas()
    if len(held):
        raw = model.features(np.stack(held["stats"])) @ model.weights
        model.raw, model.score = isotonic(raw, held["target"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``score`` in place of its text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        if shared.value is None or not len(stats):
            return pd.Series(np.full(len(stats), 0.5))
        return pd.Series(shared.value(np.stack(stats)))

    return with_statistics(docs).withColumn("score", score("stats")).drop("stats")


def learn(docs: DataFrame, labels: DataFrame, usable: Column, column: str = "quality") -> Model | None:
    """A model from about ``FIT_ROWS`` of the ``labels`` that are ``usable``."""
    # The labels are a sample of bounded size, so they fit every executor.
    chosen = F.broadcast(training_labels(labels, column, usable, FIT_ROWS))
    return fit(with_statistics(docs.select("doc_id", "text").join(chosen, "doc_id")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; one fold in three is held out of the fit."""
    docs = read_corpus(spark, root).select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(True))
    model = learn(docs, read_corpus(spark, root, "labels"), ~held_out)
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
