"""Ranking and top-row operators against brute-force versions, on skewed
inputs where one key holds a third of the rows, at several partitionings."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from trendline.operators.ranking import asc, desc, rank_within, top_k_per_group, top_row_per_group


def _rows(n=3000, seed=5):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        g = "hot" if i % 3 == 0 else f"g{rng.randint(0, 40)}"
        v = rng.choice([None, rng.randint(-5, 50)]) if i % 17 == 0 else rng.randint(-5, 50)
        out.append((g, v, f"id{i:05d}", rng.choice(["a", "b", None])))
    return out


@pytest.mark.parametrize("parts", [1, 7])
def test_rank_within_equals_row_number(spark, parts):
    df = spark.createDataFrame(_rows(), "g string, v int, id string, t string").repartition(parts)
    got = {(r["g"], r["id"]): r["rank"] for r in
           rank_within(df, ["g"], [desc("v"), asc("id")], "rank").collect()}
    pdf = pd.DataFrame(_rows(), columns=["g", "v", "id", "t"])
    pdf["vn"] = pdf["v"].isna()
    pdf = pdf.sort_values(["g", "vn", "v", "id"], ascending=[True, True, False, True])
    pdf["rank"] = pdf.groupby("g").cumcount() + 1
    exp = {(g, i): r for g, i, r in zip(pdf["g"], pdf["id"], pdf["rank"])}
    assert got == exp


def test_rank_within_without_groups(spark):
    df = spark.createDataFrame([(i, f"k{i % 13}") for i in range(500)], "v int, k string").repartition(5)
    ranks = sorted(r["rank"] for r in rank_within(df, [], [desc("v")], "rank").collect())
    assert ranks == list(range(1, 501))


@pytest.mark.parametrize("parts", [1, 6])
def test_top_row_per_group_equals_sort(spark, parts):
    data = _rows(2000, 9)
    df = spark.createDataFrame(data, "g string, v int, id string, t string").repartition(parts)
    got = {r["g"]: (r["v"], r["id"], r["t"]) for r in
           top_row_per_group(df, ["g"], [desc("v"), asc("id")], ["t"]).collect()}
    best = {}
    for g, v, i, t in data:
        key = (v is None, -(v or 0), i)
        if g not in best or key < best[g][0]:
            best[g] = (key, (v, i, t))
    assert got == {g: b[1] for g, b in best.items()}


def test_top_k_per_group(spark):
    data = _rows(1500, 2)
    df = spark.createDataFrame(data, "g string, v int, id string, t string")
    got = top_k_per_group(df.where(F.col("v").isNotNull()), ["g"], [desc("v"), asc("id")], 3)
    counts = {r["g"]: r["count"] for r in got.groupBy("g").count().collect()}
    assert max(counts.values()) <= 3


def test_approx_reach_within_bounds_and_exact_when_small(spark):
    import datetime as dt
    from trendline import schemas
    from trendline.plans.dashboards import approx_weekly_reach
    rows = []
    start = dt.date(2024, 1, 7)
    for week, n in enumerate([5, 99, 150, 4000]):
        for i in range(n):
            day = start + dt.timedelta(days=7 * week + i % 7)
            rows.append((f"v{week}-{i}", "youtube#video", "none", f"c{week}-{i % 97}", "10", "t", "d", "", "pl",
                         dt.datetime(2024, 1, 1), 1, 1, 1, 1, day))
    videos = spark.createDataFrame(rows, schemas.VIDEOS)
    got = {r["week_start"]: r for r in approx_weekly_reach(videos).collect()}
    exact_v = {start + dt.timedelta(days=7 * w): n for w, n in enumerate([5, 99, 150, 4000])}
    for ws, n in exact_v.items():
        assert got[ws]["rows"] == n
        if n < 100:
            assert got[ws]["videos"] == n
        assert abs(got[ws]["videos"] - n) <= 0.05 * n
        true_channels = min(n, 97)
        assert abs(got[ws]["channels"] - true_channels) <= 0.05 * true_channels


def test_approx_quantiles_rank_within_one_percent(spark):
    import math
    from compare import duck
    from conftest import data_dir
    from trendline.catalog import QUERIES
    root = data_dir("sf0.01")
    got = QUERIES["approx_view_quantiles"](spark, root).collect()
    con = duck(root)
    groups = con.sql("""
        WITH d AS (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, video_captured_at
                           ORDER BY video_views DESC, video_likes DESC NULLS LAST, video_title) AS rn
                         FROM daily_top_videos) WHERE rn = 1)
        SELECT CAST(d.video_captured_at - CAST(dayofweek(d.video_captured_at) AS INTEGER) AS DATE) AS ws,
               c.category_name, list(d.video_views ORDER BY d.video_views) AS vals
        FROM d JOIN video_categories c ON d.video_category_id = c.category_id GROUP BY ALL""").fetchall()
    values = {(ws, name): vals for ws, name, vals in groups}
    assert len(values) == len(got)
    for r in got:
        vals = values[(r["week_start"], r["category_name"])]
        n = len(vals)
        assert r["n"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)


def test_every_rank_appears_once_with_a_payload(spark):
    df = spark.range(1_000_000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"), "id",
                                       F.repeat(F.lit("x"), 40).alias("payload"))
    ranked = rank_within(df, ["g"], [desc("v"), asc("id")], "rank")
    got = {r.g: (r.n, r.distinct, r.low, r.high) for r in ranked.groupBy("g").agg(
        F.count("*").alias("n"), F.countDistinct("rank").alias("distinct"), F.min("rank").alias("low"),
        F.max("rank").alias("high")).collect()}
    assert got == {g: (n, n, 1, n) for g, n in ((0, 333_334), (1, 333_333), (2, 333_333))}
