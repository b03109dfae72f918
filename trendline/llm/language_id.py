"""Word-first language identification with backoff to shorter character n-grams.

Each known word scores by its log frequency in every language. A word no
language knows is scored by its character n-grams, longest first: the first
length of which any n-gram is known decides. A text's score is the mean over
its words.

The word and n-gram tables are learned from a bounded sample of labelled texts,
drawn for each language on its own, so that rare ones are learned too; all texts
are scored. Defined results: a text that is NULL or has no letter is
``und`` with score 0; repeated rows get the same answer each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendline.llm import textscan
from trendline.llm.sampling import fold, read_corpus, sample_of_each
from trendline.llm.staging import staged

LONGEST = 5  # characters of the longest n-gram
UNKNOWN = "und"
FIT_ROWS = 3_000  # labelled texts of each language that the tables are learned from, about
LANGUAGES = 1_000  # languages learned at most, the most frequent ones
TABLE_ROWS = 50_000  # words or n-grams of one length kept for each language
UNSEEN = 1.0  # decades below the rarest entry that an entry missing in one language scores


@dataclass
class Model:
    languages: list[str]
    keys: list[np.ndarray]  # by length of n-gram, words at 0: sorted hashes
    scores: list[np.ndarray]  # log10 frequency of each key in each language

    def look_up(self, order: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each hash in the table of ``order``, and whether it is there."""
        keys = self.keys[order]
        if not len(keys):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return at, keys[at] == hashes


class Text:
    """Words of one chunk of lower-cased text, with hashes of words and n-grams."""

    def __init__(self, column: pa.Array):
        data, offsets = textscan.text_bytes(column)
        self.starts, self.ends, _ = textscan.words(data, offsets, textscan.IS_LETTER)
        self.rows = np.searchsorted(offsets, self.starts, "right") - 1
        self._spans = textscan.Spans(data)
        self._chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))

    def words(self) -> np.ndarray:
        return self._spans.hash(self.starts, self.ends)

    def ngrams(self, order: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the n-grams inside ``words``, and the word each belongs to."""
        first = np.searchsorted(self._chars, self.starts[words])
        count = np.maximum(np.searchsorted(self._chars, self.ends[words]) - first - order + 1, 0)
        owner = np.repeat(np.arange(len(words)), count)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
        return self._spans.hash(self._chars[at], self._chars[at + order]), owner


def _counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and n-gram occurs in a batch, by language."""
    for batch in batches:
        for part, _, _ in textscan.chunks(batch):
            languages = part.column("lang").to_numpy(zero_copy_only=False)
            text = Text(pc.utf8_lower(part.column("text")))
            for order in range(LONGEST + 1):
                hashes, owner = (text.words(), np.arange(len(text.starts))) if order == 0 else \
                    text.ngrams(order, np.arange(len(text.starts)))
                spoken = languages[text.rows[owner]]
                for language in set(spoken):
                    keys, n = np.unique(hashes[spoken == language], return_counts=True)
                    yield pa.record_batch({"lang": pa.array([language] * len(keys), pa.string()),
                                           "length": pa.array(np.full(len(keys), order, np.int32)),
                                           "hash": pa.array(keys.view(np.int64)), "n": pa.array(n.astype(np.int64))})


def fit(texts: DataFrame) -> Model:
    """Learn the tables from ``texts`` (``text``, ``lang``), a bounded set.

    Only the most frequent entries of each language and length reach the driver,
    at most ``TABLE_ROWS``, so the model's size doesn't depend on the corpus.
    Entries that occur equally often stay or go together.
    """
    found = staged(texts.where("text IS NOT NULL AND lang IS NOT NULL")
                   .select(F.col("text").cast("string"), F.col("lang").cast("string"))
                   .mapInArrow(_counts, "lang string, length int, hash long, n long")
                   .groupBy("lang", "length", "hash").agg(F.sum("n").alias("n")), "word-counts")
    # The window runs over one row per distinct count, never over the entries;
    # ``least`` has one row per language and length, of a bounded sample.
    down = Window.partitionBy("lang", "length").orderBy(F.desc("n"))
    least = (found.groupBy("lang", "length", "n").agg(F.count("*").alias("entries"))
             .withColumn("above", F.sum("entries").over(down)).where(F.col("above") <= TABLE_ROWS)
             .groupBy("lang", "length").agg(F.min("n").alias("least")))
    top = found.join(F.broadcast(least), ["lang", "length"]).where("n >= least").select("lang", "length", "hash", "n").toArrow()
    top = top.to_pandas(strings_to_categorical=True)
    languages = sorted(top["lang"].cat.categories)
    top["lang"] = top["lang"].cat.set_categories(languages).cat.codes
    keys, scores = [], []
    for order in range(LONGEST + 1):
        rows = top[top["length"] == order]
        known, at = np.unique(rows["hash"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        n = np.zeros((len(known), len(languages)))
        n[at, rows["lang"].to_numpy()] = rows["n"]
        share = n / np.maximum(n.sum(axis=0), 1)
        rarest = np.log10(share[share > 0].min()) if len(rows) else 0
        keys.append(known)
        scores.append(np.where(share > 0, np.log10(np.maximum(share, 1e-300)), rarest - UNSEEN).astype(np.float32))
    return Model(languages, keys, scores)


def _word_scores(model: Model, text: Text) -> np.ndarray:
    """Score of every word in every language; 0 throughout for one without a trace."""
    out = np.zeros((len(text.starts), len(model.languages)), np.float32)
    at, known = model.look_up(0, text.words())
    out[known] = model.scores[0][at[known]]
    left = np.flatnonzero(~known)
    for order in range(LONGEST, 0, -1):
        if not len(left):
            break
        hashes, owner = text.ngrams(order, left)
        at, known = model.look_up(order, hashes)
        at, owner = at[known], owner[known]
        n = np.bincount(owner, minlength=len(left))
        for j in range(len(model.languages)):
            total = np.bincount(owner, model.scores[order][at, j], len(left))
            out[left, j] = total / np.maximum(n, 1)
        left = left[n == 0]
    return out


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and its ``score`` (0 to 1) for every row.

    Input columns of those two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    names = np.array([*model.languages, UNKNOWN])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part, _, _ in textscan.chunks(batch):
                text = Text(pc.utf8_lower(part.column("text")))
                scores = _word_scores(model, text)
                n = np.bincount(text.rows, minlength=part.num_rows)
                mean = np.stack([np.bincount(text.rows, scores[:, j], part.num_rows) for j in
                                 range(len(model.languages))] or [np.zeros(part.num_rows)], axis=1) / np.maximum(n, 1)[:, None]
                odds = np.exp((mean - mean.max(axis=1, keepdims=True)) * np.minimum(n, 10)[:, None])
                letters = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\p{L}"), False)
                said = letters.to_numpy(zero_copy_only=False) & bool(model.languages)
                best = np.where(said, mean.argmax(axis=1), len(model.languages))
                score = np.where(said, 1 / odds.sum(axis=1), 0.0)
                yield pa.record_batch([*part.columns, pa.array(names[best], pa.string()), pa.array(score)],
                                      [*part.schema.names, "lang_pred", "score"])

    rows = docs.select(*[F.col(f"`{c}`") for c in kept])
    fields = [*rows.schema.fields]
    schema = rows.schema.__class__(fields).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(run, schema)


def learn(docs: DataFrame, usable: Column) -> Model:
    """A model from about ``FIT_ROWS`` of the ``usable`` rows of ``docs`` in each language."""
    labelled = docs.where(usable & F.col("lang").isNotNull()).select("doc_id", "text", F.col("lang").cast("string"))
    return fit(sample_of_each(labelled, "lang", "doc_id", FIT_ROWS, LANGUAGES))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; one fold in four is held out of the fit."""
    docs = read_corpus(spark, root)
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(True))
    return (identify(docs.select("doc_id", "text"), learn(docs, ~held_out))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
