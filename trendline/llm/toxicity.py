"""Toxicity by a weighted lexicon, found in one pass over each folded text.

Folding undoes disguises: case, look-alike letters of other alphabets and digits
or signs that stand for letters. An Aho-Corasick automaton then finds all
lexicon terms (whole words and word beginnings) and exception phrases; a term
inside an exception phrase doesn't count. The sum of the weights, divided by the
square root of the number of words, gives the score.

Terms, weights and phrases are learned from a bounded sample of labelled texts.
Defined results: a NULL, empty or wordless text scores 0; repeated rows score
alike; without labels nothing is toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm.sampling import fold, read_corpus, training_labels
from trendline.llm.staging import staged

FIT_ROWS = 12_000  # labelled documents the lexicon is learned from, about
MOST_TERMS = 5_000
SHORTEST, LONGEST = 4, 8  # letters of a word beginning
EVIDENCE = 14.0  # log-likelihood gain of a term over chance: about one in a million
LEAST_SHARE = 0.8  # of the documents with a term that are toxic
LEAST_SAFE = 4  # harmless documents of the sample that hold an exception phrase

# Look-alike letters (Cyrillic, then Greek) and signs, with the Latin letters they stand for.
LOOK_ALIKES = dict(zip("аеорсухікјѕԁһӏ" "αεικνορτυχ" "013457@$", "aeopcyxikjsdhl" "aeiknoptux" "oleastas"))
_FOLD = str.maketrans({**LOOK_ALIKES, "\u200b": "", "\u200c": "", "\u200d": "", "\u00ad": ""})
_WORD = re.compile(r"[^\W\d_]+")


def folded(text: str | None) -> list[str]:
    """The words of a text as they are compared."""
    return _WORD.findall((text or "").lower().translate(_FOLD))


def _terms(words: Iterable[str]) -> set[str]:
    """A blank starts each term; a whole word also ends with one."""
    out = set()
    for word in set(words):
        out.add(f" {word} ")
        out.update(f" {word[:n]}" for n in range(SHORTEST, min(LONGEST, len(word)) + 1))
    return out


@dataclass
class Lexicon:
    weights: dict[str, float]
    phrases: list[str]  # in which a term is harmless
    middle: float = 1.0  # strength at which the score is 0.5

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.phrases:
            found.add_word(phrase, (len(phrase), None))
        found.make_automaton()
        return found if len(found) else None


def hits(automaton: ahocorasick.Automaton, words: list[str]) -> list[tuple[int, int, float]]:
    """Start, end and weight of the terms that lie in no exception phrase; of
    the terms that begin at one word, the heaviest."""
    best: dict[int, tuple[int, float]] = {}
    safe = []
    for end, (length, weight) in automaton.iter(f" {' '.join(words)} "):
        start = end - length + 1
        if weight is None:
            safe.append((start, end))
        elif start not in best or weight > best[start][1]:
            best[start] = (end, weight)
    return [(s, e, w) for s, (e, w) in best.items() if not any(a <= s and e <= b for a, b in safe)]


def strength(automaton: ahocorasick.Automaton | None, text: str | None) -> float:
    words = folded(text)
    if automaton is None or not words:
        return 0.0
    return sum(w for _, _, w in hits(automaton, words)) / len(words) ** 0.5


def _count_terms(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with each term, toxic ones apart, in one partition."""
    counts = {0: Counter(), 1: Counter()}
    for frame in frames:
        for text, target in zip(frame["text"], frame["target"]):
            counts[int(target)].update(_terms(folded(text)))
    for target, found in counts.items():
        if found:
            yield pd.DataFrame({"term": list(found), "toxic": target, "n": list(found.values())})


def _contexts(automaton: ahocorasick.Automaton):
    """Phrases of a term and one word beside it, with the documents that hold them."""
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, target in zip(frame["text"], frame["target"]):
                words = folded(text)
                line, seen = f" {' '.join(words)} ", set()
                for start, _, _ in hits(automaton, words):
                    end = line.index(" ", start + 1)
                    if start:
                        seen.add(line[line.rindex(" ", 0, start):end + 1])
                    if end + 1 < len(line):
                        seen.add(line[start:line.index(" ", end + 1) + 1])
                rows += [(phrase, int(target)) for phrase in seen]
            if rows:
                yield pd.DataFrame(rows, columns=["phrase", "toxic"])
    return run


def fit(rows: DataFrame) -> Lexicon:
    """Learn from ``rows`` (``text``, ``target``), a bounded set."""
    rows = staged(rows.select("text", "target"), "toxicity-fit")
    sizes = {int(r.target): r["count"] for r in rows.groupBy("target").count().collect()}
    if not sizes.get(1):
        return Lexicon({}, [])
    bad, good = F.sum(F.col("n") * F.col("toxic")), F.sum(F.col("n") * (1 - F.col("toxic")))
    # Shares of each class that hold the term, with half a document added.
    odds = F.log((F.col("bad") + 0.5) / (sizes[1] + 1)) - F.log((F.col("good") + 0.5) / (sizes.get(0, 0) + 1))
    # How much better the term's own share of toxic documents explains them than the overall one.
    held, overall = F.col("bad") + F.col("good"), sizes[1] / sum(sizes.values())
    gain = F.col("bad") * F.log(F.col("bad") / held / overall) + F.when(F.col("good") > 0, F.col("good") * F.log(
        F.col("good") / held / max(1 - overall, 1e-9))).otherwise(0)
    top = (rows.mapInPandas(_count_terms, "term string, toxic int, n long")
           .groupBy("term").agg(bad.alias("bad"), good.alias("good"))
           .where((F.col("bad") > 0) & (F.col("bad") >= LEAST_SHARE * held) & (gain >= EVIDENCE))
           .withColumn("weight", odds).where(F.col("weight") > 0)
           .orderBy(F.desc(F.col("weight") * F.sqrt("bad")), F.length("term"), "term").limit(MOST_TERMS).collect())
    lexicon = Lexicon({r.term: r.weight for r in top}, [])
    automaton = lexicon.automaton()
    if automaton is None:
        return lexicon
    phrases = (rows.mapInPandas(_contexts(automaton), "phrase string, toxic int").groupBy("phrase")
               .agg(F.count("*").alias("n"), F.max("toxic").alias("toxic"))
               .where((F.col("toxic") == 0) & (F.col("n") >= LEAST_SAFE))
               .orderBy(F.desc("n"), "phrase").limit(MOST_TERMS).collect())
    lexicon.phrases = [r.phrase for r in phrases]
    seen = _measured(rows, lexicon).select("target", "strength").toPandas().sort_values("strength")
    # The middle is where the fewest documents of the sample lie on the wrong side.
    toxic = seen["target"].to_numpy()
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum((1 - toxic)[::-1])[::-1], [0]])
    level = np.concatenate([[0], seen["strength"].to_numpy(), [seen["strength"].max() + 1]])
    cuts = np.flatnonzero(level[1:] > level[:-1])
    best = cuts[np.argmin(wrong[cuts])]
    lexicon.middle = float((level[best] + level[best + 1]) / 2)
    return lexicon


def _measured(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("double")
    def measure(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = shared.value.automaton()
        for part in texts:
            yield pd.Series([strength(automaton, t) for t in part], dtype=float)

    return docs.withColumn("strength", measure(F.col("text").cast("string")))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``strength`` (lexicon weight by length) and ``score`` (0 to 1)."""
    return _measured(docs, lexicon).withColumn(
        "score", F.col("strength") / (F.col("strength") + F.lit(max(lexicon.middle, 1e-9))))


def learn(docs: DataFrame, labels: DataFrame, usable: Column, column: str = "toxic") -> Lexicon:
    """A lexicon from about ``FIT_ROWS`` of the ``labels`` that are ``usable``."""
    # The labels are a sample of bounded size, so they fit every executor.
    chosen = F.broadcast(training_labels(labels, column, usable, FIT_ROWS))
    return fit(docs.select("doc_id", "text").join(chosen, "doc_id"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one fold in five is held out of the fit."""
    docs = read_corpus(spark, root).select("doc_id", "text")
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(True))
    lexicon = learn(docs, read_corpus(spark, root, "labels"), ~held_out)
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
