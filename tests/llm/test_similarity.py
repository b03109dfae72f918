"""Joins and deduplication against brute-force versions over small texts."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendline.llm import chunk_dedup, components, line_dedup, ngram_join, substring_dedup, vector_search
from trendline.llm.suffix_array import suffix_array


def _groups(texts, words, percent):
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group))]


@pytest.mark.parametrize("words,percent,members", [(4, 85, 4096), (5, 80, 4096), (1, 60, 4096), (4, 85, 2), (1, 60, 5)])
def test_groups_equal_all_pairs(spark, documents, prose, monkeypatch, words, percent, members):
    monkeypatch.setattr(ngram_join, "MEMBERS", members)  # a few members make a list long enough to be split
    monkeypatch.setattr(ngram_join, "SAMPLED", 64 if members == 4096 else 1)
    rng = random.Random(words)
    texts = [None, "", "One", "one", "one two"]
    for size in (6, 12, 30, 90, 300):
        for _ in range(4):
            base = prose(size).split()
            for edits in (0, 1, 1, 2, size // 20, size // 8):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = "changed"
                texts.append(" ".join(copy))
    got = ngram_join.similar_groups(documents(texts), words, percent).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == _groups(texts, words, percent)


def test_groups_of_odd_rows(odd_rows):
    got = ngram_join.similar_groups(odd_rows).collect()
    assert len(got) == odd_rows.count()
    assert {r.component_id for r in got if r.doc_id in (4, None)} == {4}
    assert ngram_join.similar_groups(odd_rows.limit(0)).count() == 0


def test_only_texts_that_may_link_are_moved(documents, prose, monkeypatch):
    moved, verify = [], ngram_join.linked
    monkeypatch.setattr(ngram_join, "linked", lambda pairs, texts, rule: moved.append(texts.count()) or verify(pairs, texts, rule))
    halves = [f"{half} {prose(60)}" for half in (prose(60) for _ in range(10)) for _ in range(2)]
    near = prose(100)
    got = ngram_join.similar_groups(documents([*halves, near, f"{near} end"])).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == [*range(20), 20, 20]
    assert max(moved) == 2


def test_long_texts_that_cannot_link_are_not_moved(documents, prose, monkeypatch):
    moved, verify = [], ngram_join.linked
    monkeypatch.setattr(ngram_join, "linked", lambda pairs, texts, rule: moved.append(texts.count()) or verify(pairs, texts, rule))
    halves = [f"{half} {prose(2500)}" for half in (prose(2500) for _ in range(3)) for _ in range(2)]
    near = prose(5000)
    got = ngram_join.similar_groups(documents([*halves, near, f"{near} {prose(900)}"])).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == [*range(6), 6, 6]
    assert max(moved) == 2


def test_rows_without_a_partner_are_left_out_before_a_join(spark):
    rows = spark.range(100_000).withColumn("more", F.lit("x"))
    got = ngram_join.narrowed(rows, spark.range(0, 100_000, 100))
    assert got.columns == rows.columns
    assert got.where("id % 100 = 0").count() == 1000
    assert got.count() < 1100


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    got = {r.node: r.label for r in components.connected(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_suffix_order():
    rng = random.Random(2)
    for _ in range(500):
        text = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randrange(40))]
        assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("crowd", [substring_dedup.CROWD, 1])
def test_repeated_strings_equal_counting(documents, prose, monkeypatch, crowd):
    monkeypatch.setattr(substring_dedup, "CROWD", crowd)
    rng = random.Random(3)
    shared = [prose(60) for _ in range(4)]
    texts = [None, "", "short", "ab" * 300, prose(50)] + ["é" * 150 + prose(3)] * 2
    for _ in range(60):
        part = rng.choice(shared)
        begin = rng.randrange(100)
        texts.append(prose(rng.randrange(12)) + part[begin:begin + rng.randrange(150, 300)] + prose(rng.randrange(12)))
    raw = [(t or "").encode() for t in texts]
    seen = {}
    for data in raw:
        for i in range(len(data) - 199):
            seen[data[i:i + 200]] = seen.get(data[i:i + 200], 0) + 1
    for row in substring_dedup.remove_repeats(documents(texts)).collect():
        data = raw[row.doc_id]
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 199):
            if seen[data[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert bytes(row.kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert sum(s.end - s.start for s in row.removed) == gone.sum()


def test_repeated_strings_of_odd_rows(odd_rows):
    got = substring_dedup.remove_repeats(odd_rows)
    assert got.count() == odd_rows.count()
    assert all(bytes(r.kept) == b"" for r in got.where("doc_id = 4 OR doc_id IS NULL").collect())
    assert substring_dedup.remove_repeats(odd_rows.limit(0)).count() == 0


def test_passages_survive_insertions(documents, prose):
    passage = prose(70)
    texts = [prose(90), prose(40) + " " + passage + " " + prose(40), passage + prose(30), None, "", prose(7) + passage]
    got = {r.doc_id: r for r in chunk_dedup.remove_passages(documents(texts)).collect()}
    assert {i for i, r in got.items() if r.removed} == {2, 5}
    assert all(got[i].text == texts[i] for i in (0, 1, 3, 4))
    for i in (2, 5):
        data = texts[i].encode()
        assert all(data[r.start:r.end].decode() in passage for r in got[i].removed)


def test_short_copies_and_passages_just_over_fifty_words(documents, prose):
    short = prose(9)
    passages = [prose(200).encode()[:306].decode() for _ in range(150)]
    texts = [short, prose(9), short] + [prose(20 + i % 9) + p + prose(20 + i % 7) for i, p in enumerate(passages * 2)]
    got = {r.doc_id: r for r in chunk_dedup.remove_passages(documents(texts)).collect()}
    assert {i for i, r in got.items() if r.removed} == {2, *range(153, 303)}
    assert (got[0].text, got[2].text) == (short, "")


def _without_copied_stretches(rows, least):
    """The same by a plain walk over the documents in their order."""
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        data, gone = text.encode(), set()
        starts, ends = chunk_dedup.stretches(chunk_dedup.boundaries(np.frombuffer(data, np.uint8)), least)
        for a, b in zip(starts, ends):
            if data[a:b] in seen:
                gone.update(range(a, b))
            elif b > a:
                seen.add(data[a:b])
        out[doc_id] = bytes(x for i, x in enumerate(data) if i not in gone).decode()
    return out


def test_what_is_left_equals_a_walk_over_the_documents(spark, prose):
    rng = random.Random(8)
    shared = [prose(60) + " żółć é " + prose(60) for _ in range(3)]
    rows = [(i, prose(rng.randrange(30)) + "".join(rng.choices(shared, k=rng.randrange(3))) + prose(rng.randrange(30))) for i in range(60)]
    got = chunk_dedup.remove_passages(spark.createDataFrame(rows, "doc_id long, text string"), least=80).collect()
    assert {r.doc_id: r.text for r in got} == _without_copied_stretches(rows, 80)


def test_documents_that_share_an_id_or_have_none(spark, prose):
    one, two, three = prose(80), prose(80), prose(80)
    rows = [(1, one), (1, two), (1, two), (None, three), (None, prose(80)), (2, two), (3, three)]
    got = chunk_dedup.remove_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 6
    assert sorted(r.text for r in got if r.doc_id == 1) == sorted([one, two])
    assert all(r.text for r in got if r.doc_id is None)
    assert [r.text for r in got if r.doc_id in (2, 3)] == ["", ""]


def test_chunks_cover_the_text(prose):
    for text in (b"", b"a", b"a" * 5000, prose(900).encode(), "żółć €😀".encode() * 300):
        cuts = chunk_dedup.boundaries(np.frombuffer(text, np.uint8))
        assert all(text[a:b].decode() for a, b in zip(cuts, cuts[1:]))
        assert cuts[0] == 0 and cuts[-1] == len(text) and (np.diff(cuts) > 0).all()


def test_passages_of_odd_rows(odd_rows):
    got = chunk_dedup.remove_passages(odd_rows)
    assert got.count() == odd_rows.distinct().count()
    assert chunk_dedup.remove_passages(odd_rows.limit(0)).count() == 0


def test_only_lines_of_many_sites_go(documents, prose):
    texts = [f"{prose(20)}\nAll pages say this\n{'few say this' if i < 9 else prose(3)}" for i in range(24)]
    texts += [None, "", "All pages say this"]
    rows = documents(texts)
    few = rows.withColumn("source", F.when(F.col("text").contains("few say"), F.concat(F.lit("f"), "doc_id"))
                          .otherwise(F.col("source")))
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(few, min_sites=10).collect()}
    assert all(got[i].lines_removed == 1 and "All pages" not in got[i].text for i in range(24))
    assert all("few say this" in got[i].text for i in range(9))
    assert (got[24].text, got[25].text, got[26].text) == (None, "", "All pages say this")


def test_shared_lines_go_from_short_pages(documents, prose):
    shared = [prose(20), prose(20)]
    texts = ["\n".join([shared[0], f"own {i}", shared[1]]) for i in range(12)] + ["\n \n".join(shared)]
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(documents(texts)).collect()}
    assert all((got[i].text, got[i].lines_removed) == (f"own {i}", 2) for i in range(12))
    assert (got[12].text, got[12].lines_removed) == (texts[12], 0)


def test_blank_lines_stay(documents):
    texts = [f"own {i}\r\n\r\nshared\r\n\t\r\nmore {i}" for i in range(12)]
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(documents(texts)).collect()}
    assert all(got[i].text == texts[i].replace("shared\r\n", "") for i in range(12))


def test_lines_equal_counting(documents):
    """Against plain counting of the sites of each line."""
    rng = random.Random(6)
    texts = ["\n".join(rng.choice(["", "  ", f"line {rng.randrange(40)}", f" line {rng.randrange(9)} "]) for _ in range(6)) for _ in range(120)]
    sites = {}
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            sites.setdefault(line.strip(), set()).add(i % 12)
    common = {line for line, held in sites.items() if line and len(held) >= 6}
    for row in line_dedup.drop_boilerplate(documents(texts), min_sites=6).collect():
        lines = texts[row.doc_id].split("\n")
        own = [x for x in lines if x.strip() not in common]
        assert row.text == ("\n".join(own) if any(map(str.strip, own)) else texts[row.doc_id])


def test_lines_of_odd_rows(odd_rows):
    got = line_dedup.drop_boilerplate(odd_rows, min_sites=2)
    assert got.count() == odd_rows.count() and set(odd_rows.columns) < set(got.columns)
    assert line_dedup.drop_boilerplate(odd_rows.limit(0)).count() == 0


def test_nearest_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-200, 200, (300, 12))
    vectors[50:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, []), (None, [1] * 12), (402, [1, 2])]
    got = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0)
    want = set()
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        best = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        want |= {(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want


def test_nearest_with_very_large_components(spark):
    rows = [(0, [1, 2]), (1, [3, 4]), (2, [25_600_000_000, 1]), (3, [-9, -9]), (4, [2**62, 0]), (5, [2**62, 0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = vector_search.nearest(vectors, F.col("vec_id").isin(0, 4), k=2).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 4, 2**62), (0, 2, 5, 2**62), (4, 1, 2, 2**63 - 1), (4, 2, 5, 2**63 - 1)]


def test_nearest_with_few_rows(spark):
    rows = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vector_search.nearest(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 11)]
    assert vector_search.nearest(rows.limit(0), F.col("vec_id") == 0).count() == 0
