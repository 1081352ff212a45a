"""Approximate aggregates within their stated bounds; synthetic data and defects at their stated rates."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tillroll.operators import approx, rankings, reports
from tillroll.plans import jobs
from tillroll.sources import synth
from tillroll.sources.tables import read_table


def test_approx_counts_within_bounds(spark, data_root):
    clean = jobs.clean_lines(spark, f"{data_root}/sf0.01")
    exact = {r["YearMonth"]: r for r in reports.monthly_summary(clean).collect()}
    for r in approx.approx_monthly_customers(clean).collect():
        e = exact[r["YearMonth"]]
        for got, want in ((r["ApproxCustomers"], e["UniqueCustomers"]), (r["ApproxOrders"], e["TotalOrders"])):
            assert got == want if want < 100 else abs(got - want) <= 0.05 * want
        assert r["Revenue"] == e["MonthlyRevenue"]


def test_approx_quantile_rank_error(spark, data_root):
    clean = jobs.clean_lines(spark, f"{data_root}/sf0.01")
    vals = sorted(r["Revenue"] for r in clean.select("Revenue").collect())
    n = len(vals)
    got = approx.approx_revenue_quantiles(clean).orderBy("p").collect()
    assert [r["value"] for r in got] == sorted(r["value"] for r in got)
    for r in got:
        lo = sum(1 for v in vals if v < r["value"])
        hi = sum(1 for v in vals if v <= r["value"])
        target = r["p"] * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_approx_top_products_bounds(spark, data_root):
    clean = jobs.clean_lines(spark, f"{data_root}/sf0.01").repartition(7)
    total = float(clean.agg(F.sum("Revenue")).collect()[0][0])
    true = {r["Description"]: float(r["r"]) for r in clean.groupBy("Description").agg(F.sum("Revenue").alias("r")).collect()}
    twentieth = sorted(true.values(), reverse=True)[19]
    got = approx.approx_top_products(clean, k=200).collect()
    names = {r["Description"] for r in got}
    for r in got:
        assert abs(float(r["EstRevenue"]) - true[r["Description"]]) <= total / 201 + 0.01
        assert true[r["Description"]] >= twentieth - 0.002 * total
    for d, v in true.items():
        if v > twentieth + 0.002 * total:
            assert d in names
    exact = [r["Description"] for r in rankings.top_descriptions(clean).collect()]
    assert len(exact) == 20


def test_synthetic_shapes(spark, data_root):
    path = f"{data_root}/sf0.001"
    pool, mix = read_table(spark, path, "product_pool"), read_table(spark, path, "country_mix")
    a = synth.synth_transactions(spark, pool, mix, 20_000, seed=3)
    b = synth.synth_transactions(spark, pool, mix.repartition(3), 20_000, seed=3).repartition(5)
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert len(rows) == 20_000 and all(v is not None for r in rows for v in r)
    weights = {r["Country"]: r["Weight"] for r in mix.collect()}
    shares = Counter(r["Country"] for r in rows)
    for c, w in weights.items():
        assert abs(shares[c] / 20_000 - w) < 0.02
    peak = sum(1 for r in rows if r["InvoiceDate"].month >= 10) / 20_000
    assert 0.40 < peak < 0.50
    cancelled = len({r["InvoiceNo"] for r in rows if r["InvoiceNo"].startswith("C")})
    invoices = len({r["InvoiceNo"] for r in rows})
    assert 0.005 < cancelled / invoices < 0.04
    assert all(1 <= r["Quantity"] <= 49 and 10000 <= int(r["CustomerID"]) <= 11499 for r in rows)


def test_injected_defect_rates(spark, data_root):
    path = f"{data_root}/sf0.001"
    base = synth.synth_transactions(
        spark, read_table(spark, path, "product_pool"), read_table(spark, path, "country_mix"), 40_000, seed=1
    )
    out = synth.inject_defects(base, seed=9)
    again = synth.inject_defects(base.repartition(4), seed=9)
    assert Counter(out.collect()) == Counter(again.collect())
    n = out.count()
    copies = n - 40_000
    assert abs(copies / 40_000 - 0.03) < 0.005
    assert abs(out.where(F.col("CustomerID").isNull()).count() / n - 0.08) < 0.006
    assert abs(out.where(F.col("Description").isNull()).count() / n - 0.03) < 0.005
    assert abs(out.where(F.col("Quantity") < 0).count() / n - 0.04) < 0.005
    assert abs(out.where(F.col("UnitPrice") <= 0).count() / n - 0.02) < 0.005
