"""Exact quantiles, histograms and summary statistics against NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.functions.stats import describe, exact_quantiles, histogram


def values(spark, xs, name="v"):
    return spark.createDataFrame([(float(x),) for x in xs], f"{name} double")


def test_small_quantiles(spark):
    q = exact_quantiles(values(spark, [1, 2, 4, 10]), "v", [0.25, 0.5, 0.99]).collect()[0]
    assert q["p25"] == pytest.approx(1.75)
    assert q["p50"] == pytest.approx(3.0)
    assert q["p99"] == pytest.approx(9.82)


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g), float(x)) for g, x in zip(rng.integers(0, 4, 3000), rng.integers(0, 50, 3000))]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in range(4):
        xs = np.array([v for k, v in rows if k == g])
        for p in probs:
            assert got[g][f"p{int(round(p * 100))}"] == pytest.approx(np.quantile(xs, p))


def test_describe_empty_has_one_row(spark):
    r = describe(values(spark, []), "v").collect()
    assert len(r) == 1 and r[0]["count"] == 0 and r[0]["mean"] is None and r[0]["q50"] is None


def test_describe_matches_numpy(spark):
    xs = [3.5, 1.25, 8.0, 8.0, 2.0, 100.0]
    r = describe(values(spark, xs), "v").collect()[0]
    a = np.array(xs)
    assert r["count"] == 6
    assert r["mean"] == round(a.mean(), 2) and r["std"] == round(a.std(ddof=1), 2)
    assert r["q25"] == round(np.quantile(a, 0.25), 2) and r["q75"] == round(np.quantile(a, 0.75), 2)


@pytest.mark.parametrize("bins", [1, 7, 30])
def test_histogram_matches_numpy(spark, bins):
    rng = np.random.default_rng(bins)
    xs = np.concatenate([rng.exponential(30, 997), [0.0, 250.0, 250.0]])
    got = histogram(values(spark, xs), "v", bins).orderBy("bin").collect()
    counts, edges = np.histogram(xs, bins=bins)
    assert [r["n"] for r in got] == counts.tolist()
    assert [r["bin_lo"] for r in got] == pytest.approx(edges[:-1].tolist())
    assert got[-1]["bin_hi"] == pytest.approx(edges[-1])


def test_constant_histogram_is_widened(spark):
    got = histogram(values(spark, [5.0, 5.0, 5.0]), "v", 4).orderBy("bin").collect()
    counts, edges = np.histogram([5.0, 5.0, 5.0], bins=4)
    assert [r["n"] for r in got] == counts.tolist()
    assert got[0]["bin_lo"] == pytest.approx(4.5) and got[-1]["bin_hi"] == pytest.approx(5.5)


def test_capped_values_land_in_last_bin(spark):
    df = values(spark, [1, 2, 3, 35, 40]).select(F.least(F.col("v"), F.lit(30.0)).alias("v"))
    got = histogram(df, "v", 30).orderBy("bin").collect()
    assert got[-1]["n"] == 2 and sum(r["n"] for r in got) == 5


@pytest.mark.parametrize("size", [1, 2, 5, 23, 40_000])
def test_selected_quantiles_of_groups(spark, size):
    rng = np.random.default_rng(size)
    xs = np.where(rng.random(size) < 0.4, 7.0, np.round(rng.exponential(1000, size), 2))  # many ties
    rows = [("a", float(x)) for x in xs] + [(None, 1.0), (None, None), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = [0.0, 0.001, 0.25, 0.5, 0.62, 0.999, 1.0]
    got = {r["g"]: list(r)[1:] for r in exact_quantiles(df, "v", probs, ["g"], [f"q{i}" for i in range(len(probs))]).collect()}
    assert set(got) == {"a", None} and got[None] == [1.0] * len(probs)
    assert got["a"] == pytest.approx([np.quantile(xs, p) for p in probs])
