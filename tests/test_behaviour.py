"""Return rates, cohorts and baskets against hand-worked answers, and the outputs that jobs store."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

from tillroll.operators import behaviour
from tillroll.plans import jobs
from tillroll.sources.tables import CSV_OPTIONS, read_table

CLEAN = "InvoiceNo string, StockCode string, CustomerID string, InvoiceDate string"


def clean(spark, rows):
    return spark.createDataFrame(rows, CLEAN).selectExpr(
        "InvoiceNo", "StockCode", "CustomerID", "to_timestamp_ntz(InvoiceDate) AS InvoiceDate", "substr(InvoiceDate, 1, 7) AS YearMonth"
    )


def test_return_rates_count_copies_once_and_ignore_cancelled_sales(spark):
    line = lambda invoice, code, quantity: (invoice, code, "Lamp", quantity, None, None, None, None)
    rows = [line("1", "A", 10), line("1", "A", 10), line("C2", "A", -3), line("C3", "A", 5), line("c4", "A", 2), line(None, "B", -1)]
    raw = spark.createDataFrame(
        rows,
        "InvoiceNo string, StockCode string, Description string, Quantity bigint, InvoiceDate timestamp_ntz, "
        "UnitPrice decimal(18,4), CustomerID string, Country string",
    )
    got = {r["StockCode"]: tuple(r)[1:] for r in behaviour.product_return_rates(raw).collect()}
    assert got == {"A": (12, 3, 25.0), "B": (0, 1, None)}


def test_cohorts_keep_months_in_which_nobody_buys(spark):
    rows = [("1", "A", "x", "2023-11-30 23:59:59"), ("2", "A", "x", "2024-01-01 00:00:00"), ("3", "A", "y", "2024-01-05 10:00:00"), ("4", "A", "y", None)]
    got = sorted(tuple(r) for r in behaviour.cohort_retention(clean(spark, rows)).collect())
    assert got == [
        ("2023-11", "2023-11", 0, 1, 1, 100.0),
        ("2023-11", "2023-12", 1, 1, 0, 0.0),
        ("2023-11", "2024-01", 2, 1, 1, 100.0),
        ("2024-01", "2024-01", 0, 1, 1, 100.0),
    ]
    assert behaviour.cohort_retention(clean(spark, [])).collect() == []


def test_pairs_count_a_product_once_per_order(spark):
    rows = [("1", "A", "x", None), ("1", "A", "x", None), ("1", "B", "x", None), ("2", "A", "x", None), ("3", "C", "x", None), (None, "C", "x", None)]
    got = [tuple(r) for r in behaviour.bought_together(clean(spark, rows)).collect()]
    assert got == [("A", "B", 1, 2, 1, 0.5, 1.0, 1.5)]


def test_pairs_are_counted_in_portions_without_losing_any(spark):
    # Made-up orders: lines that come twice, codes that differ by case, a missing code or invoice, orders of one product.
    codes = [f"p{n}" for n in range(20)] + [f"P{n}" for n in range(20)] + [None]
    rows = [(None if n % 37 == 0 else str(n % 23), codes[n * n % 41], "1", "2024-01-01") for n in range(400)]
    rows += [*rows[:50], ("alone", "p1", "1", "2024-01-01"), ("unknown", None, "1", "2024-01-01")]
    baskets = {}
    for invoice, code, *_ in rows:
        if invoice is not None:
            baskets.setdefault(invoice, set()).update([code] if code else [])
    want = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    sold = Counter(code for basket in baskets.values() for code in basket)
    pairs = behaviour.bought_together(clean(spark, rows))
    got = {(r.ProductA, r.ProductB): (r.Orders, r.OrdersA, r.OrdersB, r.Lift) for r in pairs.collect()}
    assert got == {(a, b): (n, sold[a], sold[b], n * len(baskets) / (sold[a] * sold[b])) for (a, b), n in want.items()}
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Filter .*pmod\(xxhash64\(ProductA#", plan)) == behaviour.PORTIONS
    assert behaviour.bought_together(clean(spark, rows[:0])).count() == 0


def test_feed_and_published_tables_are_stored(spark, data_root, scratch_dir):
    rows = jobs.dashboard_feed(spark, f"{data_root}/sf0.001", scratch_dir)
    stored = spark.read.schema(rows.schema).options(**CSV_OPTIONS).csv(f"{scratch_dir}/feed").collect()
    assert Counter(stored) == Counter(rows.collect())
    assert list(dict.fromkeys(r["Category"] for r in stored)) == ["Revenue", "Customer", "Product", "Geography", "Forecast"]
    assert spark.read.parquet(f"{scratch_dir}/published/*/row_counts").count() == 3
