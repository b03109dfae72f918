"""Packing by an exact round trip; classifiers by accuracy on held-out rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendline.llm import decontamination, language_id, packing, quality, toxicity
from trendline.llm.sampling import fold, read_corpus, sample_of_each

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_pieces_hold_every_token_once(documents, prose):
    texts = [None, "", "a  b\n\n c !", "don't <|endoftext|> stop  now", " \x1c!\x1c x"] + [prose(n) for n in (3, 200, 900, 4000)]
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(documents(texts), RANKS, capacity=512).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        own = [p for p in pieces if p.doc_id == i]
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own])
        assert ids.tolist() == [*model.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        assert sum(n for _, n in own) <= 512


def test_packing_wastes_little(spark):
    totals = packing.pack(read_corpus(spark, ROOT), RANKS).agg(F.sum("length"), F.countDistinct("sequence_id")).first()
    assert totals[0] >= 0.98 * 2048 * totals[1]


def test_packing_of_odd_rows(odd_rows):
    assert packing.pack(odd_rows, RANKS).where("start = 0").count() == odd_rows.count()
    assert packing.pack(odd_rows.limit(0), RANKS).count() == 0


def _accuracy(scored, truth, column):
    rows = scored.where("held_out").join(truth, "doc_id")
    return rows.agg(F.avg((F.col(column) == F.col("truth")).cast("double"))).first()[0]


def test_languages_of_held_out_texts(spark):
    truth = read_corpus(spark, ROOT).select("doc_id", F.col("lang").alias("truth"))
    assert _accuracy(language_id.document_languages(spark, ROOT), truth, "lang_pred") > 0.97


def test_languages_of_odd_rows(odd_rows):
    model = language_id.learn(odd_rows, F.lit(True))
    got = language_id.identify(odd_rows, model)
    assert {r.doc_id for r in got.where("lang_pred = 'und'").collect()} == {1, 2, 3, 6}
    assert "label" in got.columns and got.count() == odd_rows.count()
    nothing = language_id.learn(odd_rows.limit(0), F.lit(True))
    assert {r.lang_pred for r in language_id.identify(odd_rows, nothing).collect()} == {"und"}


@pytest.mark.parametrize("name,job", [("quality", quality.document_quality), ("toxic", toxicity.document_toxicity)])
def test_labels_of_held_out_texts(spark, name, job):
    truth = read_corpus(spark, ROOT, "labels").select("doc_id", F.col(name).alias("truth"))
    assert _accuracy(job(spark, ROOT), truth, "predicted") > 0.94


def test_classifiers_of_odd_rows(spark, odd_rows):
    labels = spark.createDataFrame([(4, 1), (4, 0), (5, 1), (6, 0), (7, None), (None, 1), (8, 1), (8, 2)], "doc_id long, mark int")
    for usable in (F.lit(True), F.lit(False)):
        for module, score in ((quality, quality.score_quality), (toxicity, toxicity.score_toxicity)):
            got = score(odd_rows.select("doc_id", "text"), module.learn(odd_rows, labels, usable, "mark"))
            assert got.where("score BETWEEN 0 AND 1").count() == odd_rows.count()


def test_disguised_terms_and_exceptions():
    found = toxicity.Lexicon({" loser ": 2.0, " lost": 1.0}, [" sore loser "]).automaton()
    assert toxicity.strength(found, "L0SER") == toxicity.strength(found, "lоѕer") == 2.0
    assert toxicity.strength(found, "sore loser") == 0.0
    assert toxicity.strength(found, "a losers lostling b") == pytest.approx(1 / 2)


def test_isotonic_never_falls():
    rng = np.random.default_rng(1)
    raw = rng.normal(size=500)
    _, score = quality.isotonic(raw, (raw + rng.normal(size=500) > 0).astype(float))
    assert (np.diff(score) >= 0).all() and score[0] < 0.2 < 0.8 < score[-1]


def test_passages_of_a_benchmark(spark, documents, prose):
    items = [prose(n) for n in (3, 20, 40, 60)]
    edited = items[3].split()
    edited[30] = "other"
    texts = [f"{prose(100)} {items[2].upper()}, {prose(9)}", items[0], prose(50) + " " + " ".join(edited),
             prose(10) + items[1][:50] + prose(10), None, "", " ".join(items[1].split()[1:])]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    got = decontamination.with_matches(documents(texts), benchmark).orderBy("doc_id").collect()
    assert [[m.item_id for m in r.matches] for r in got] == [[2], [0], [3], [], [], [], [1]]
    assert got[0].matches[0].first_word == 100


def test_passages_that_repeat_themselves(spark, documents, prose):
    """Made-up items with unevenly repeated shingles, and a copy that repeats less."""
    cells = [" ".join(str(1 + i * j % 7) for j in range(10)) for i in range(10)]
    items = ["\n".join(cells), prose(20) + " ha" * 20, prose(12) + " " + "la di " * 30]
    texts = [f"{prose(30)} {item} {prose(30)}" for item in items] + [prose(9) + " " + items[1][:-15]]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = decontamination.with_matches(documents(texts), benchmark).orderBy("doc_id").collect()
    assert [[m.item_id for m in r.matches] for r in got] == [[0], [1], [2], [1]]
    assert [r.matches[0].similarity for r in got[:3]] == [1.0] * 3


def test_fingerprints_of_windows_count_each_shingle_once(monkeypatch):
    rng, seen = np.random.default_rng(3), []
    texts = [" ".join(rng.choice(list("abcde"), n)) for n in (9, 14, 30, 30)]
    index = decontamination.Index([0, 1, 2, 3], texts, 2, decontamination.Weights(np.zeros(0, np.uint64), np.zeros(0), 1.5))
    monkeypatch.setattr(index, "within_radius", lambda prints: seen.append(prints) or ((), ()))
    grams, _, words = decontamination.shingle_rows(pa.array([" ".join(texts)]), 2)
    index.matches(grams, index.weigh(grams), index.holds(grams), words[0], 2, 0.0)
    windows = [np.unique(grams[b:b + n]) for n in (8, 13, 29) for b in range(len(grams) - n + 1)]
    assert len(seen[0]) == len(windows)
    for got, window in zip(seen[0], windows):
        weight = index.weigh(window)
        assert (np.unpackbits(got) == (weight @ decontamination._signs(window).astype(float) > 0)).all()


def test_benchmark_in_several_passes(monkeypatch, spark, odd_rows):
    monkeypatch.setattr(decontamination, "ITEMS", 1)
    benchmark = odd_rows.select(F.col("doc_id").alias("item_id"), "text")
    got = decontamination.with_matches(odd_rows, benchmark)
    assert {m.item_id for r in got.where("doc_id = 4").collect() for m in r.matches} == {4, None}
    assert decontamination.with_matches(odd_rows, benchmark.limit(0)).where("size(matches) = 0").count() == odd_rows.count()


def test_matches_do_not_depend_on_the_number_of_passes(monkeypatch, spark, documents, prose):
    """Made-up items that share text, with copies edited to lie near the threshold."""
    rng, common = random.Random(4), prose(12)
    items = [common + " " + prose(40) for _ in range(12)]
    texts = []
    for item in items * 4:
        words = item.split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "edited"
        texts.append(prose(20) + " " + " ".join(words) + " " + prose(20))
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = []
    for most in (2_000, 3):
        monkeypatch.setattr(decontamination, "ITEMS", most)
        found.append(decontamination.with_matches(documents(texts), benchmark).orderBy("doc_id").collect())
    assert found[0] == found[1] and 12 < sum(len(r.matches) > 0 for r in found[0]) < 48


def test_rare_languages_are_learned(spark, prose):
    rows = [(i, "the cat and the dog", "en") for i in range(400)] + [(1000 + i, "kot i pies", "pl") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    drawn = sample_of_each(docs, "lang", "doc_id", 20, 10).groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in drawn}["pl"] == 3
    assert 5 < {r.lang: r["count"] for r in drawn}["en"] < 50


def test_folds_hold_rows_without_an_id_out(spark):
    assert spark.range(1).select(fold(F.lit(None), 3).isNull()).first()[0]
