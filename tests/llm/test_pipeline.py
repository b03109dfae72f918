"""Each stage of the corpus pipeline on small made-up documents."""

import os

import numpy as np
import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture()
def benchmark_root(spark, workdir, prose):
    text = prose(40)
    spark.createDataFrame([(7, text)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    return workdir, text


def test_unknown_languages_go(spark, documents, prose):
    docs = documents(["the cat sat on the mat"] * 30 + ["12 34 !!", None, ""])
    got = STAGES["language"](spark, docs, "")
    assert got.columns == docs.columns
    assert {r.doc_id for r in got.collect()} == set(range(30))


def test_shared_lines_go(spark, documents):
    docs = documents([f"own {i}\nshared by all" for i in range(20)] + [None, ""])
    got = {r.doc_id: r for r in STAGES["lines"](spark, docs, "").collect()}
    assert all((got[i].text, got[i].n_chars) == (f"own {i}", len(f"own {i}")) for i in range(20))
    assert (got[20].text, got[21].text) == (None, "")


def test_one_document_of_each_group_stays(spark, prose):
    one, two, three = prose(100), prose(100), prose(100)
    near = one.replace(" ", "  ", 3) + " end"
    rows = [(5, one), (3, near), (5, two), (4, two), (None, three), (None, three), (None, prose(90)), (6, None), (6, None), (7, "")]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, label string")
    got = [(r.doc_id, r.text) for r in STAGES["near copies"](spark, docs, "").collect()]
    assert len(got) == 7 and {(3, near), (4, two), (None, three), (7, "")} < set(got)
    assert got.count((6, None)) == 2
    assert STAGES["near copies"](spark, docs.limit(0), "").count() == 0


def test_benchmark_passages_go(spark, documents, prose, benchmark_root):
    root, text = benchmark_root
    docs = documents([prose(50), f"{prose(20)} {text} {prose(9)}", None, ""])
    assert {r.doc_id for r in STAGES["benchmark"](spark, docs, root).collect()} == {0, 2, 3}


@pytest.mark.parametrize("stage", ["language", "lines", "near copies", "benchmark", "packing"])
def test_stages_take_odd_and_empty_tables(spark, odd_rows, benchmark_root, stage):
    for docs in (odd_rows, odd_rows.limit(0)):
        got = STAGES[stage](spark, docs, benchmark_root[0])
        assert stage == "packing" or got.columns == docs.columns
        assert got.count() >= 0


def test_whole_pipeline(spark):
    pieces = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
