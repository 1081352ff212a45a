"""Quantile scores, segment rules and the distributed row number behind them."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.functions.ranking import global_row_number
from tillroll.operators import rfm

SEGMENT_CODES = {
    "Champions": "333 334 343 344 433 434 443 444",
    "Loyal Customers": "321 322 323 324 331 332 341 342 421 422 423 424 431 432 441 442",
    "Potential Loyalists": "212 213 214 222 223 224 232 233 234 242 243 244 312 313 314 412 413 414",
    "At Risk": "121 122 123 124 131 132 133 134 141 142 143 144 221 231 241",
    "Lost Customers": "111 112 113 114 211 311 411",
}


def metrics(spark, n, same=False):
    rows = [(f"{10000 + i}", 5 if same else i * 7 % 101, 3 if same else i % 13, None) for i in range(n)]
    df = spark.createDataFrame(rows, "CustomerID string, Recency bigint, Frequency bigint, Monetary decimal(28,2)")
    return df.withColumn("Monetary", (F.col("Frequency") * 10 + F.col("Recency")).cast("decimal(28,2)"))


@pytest.mark.parametrize(
    "n,sizes", [(6, [2, 1, 1, 2]), (7, [2, 2, 1, 2]), (150, [38, 37, 37, 38]), (1499, [375, 375, 374, 375])]
)
def test_bucket_sizes(spark, n, sizes):
    scored = rfm.rfm_scores(metrics(spark, n)).collect()
    counts = Counter(r["F_Score"] for r in scored)
    assert [counts[b] for b in (1, 2, 3, 4)] == sizes


def test_identical_metrics_break_ties_by_customer(spark):
    scored = rfm.rfm_scores(metrics(spark, 4, same=True)).orderBy("CustomerID").collect()
    assert [r["RFM_Segment_Code"] for r in scored] == ["411", "322", "233", "144"]


def test_single_customer_gets_bucket_one(spark):
    r = rfm.rfm_scores(metrics(spark, 1)).collect()[0]
    assert (r["R_Score"], r["F_Score"], r["M_Score"]) == (4, 1, 1)


def test_all_64_codes(spark):
    rows = [(int(c[0]), int(c[1]), int(c[2]), seg) for seg, codes in SEGMENT_CODES.items() for c in codes.split()]
    assert len(rows) == 64
    df = spark.createDataFrame(rows, "R_Score int, F_Score int, M_Score int, want string")
    got = df.withColumn("Segment", rfm.segment_label()).collect()
    assert all(r["Segment"] == r["want"] for r in got)


def test_distributed_row_number_equals_a_plain_sort(spark):
    df = spark.range(5000).select(
        (F.col("id") * 7919 % 97).alias("k"), F.col("id").cast("string").alias("id")
    )
    order = [F.col("k"), F.col("id")]
    small = global_row_number(df, order, "r")
    got = sorted((r["k"], r["id"], r["r"]) for r in small.collect())
    want = sorted((r["k"], r["id"]) for r in df.collect())
    assert [g[2] for g in got] == list(range(1, 5001))
    assert [(g[0], g[1]) for g in got] == want


def test_ranks_survive_timestamps_in_the_order(spark):
    df = spark.sql(
        "SELECT id, timestamp_ntz'2024-03-31 02:30:00' + make_interval(0, 0, 0, 0, id % 5, 0, 0) AS t "
        "FROM range(2000)"
    )
    numbered = global_row_number(df, [F.col("t"), F.col("id")], "r")
    rows = numbered.orderBy("r").collect()
    assert [r["r"] for r in rows] == list(range(1, 2001))
    assert [(r["t"], r["id"]) for r in rows] == sorted((r["t"], r["id"]) for r in rows)
