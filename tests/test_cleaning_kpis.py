"""Cleaning rules, KPI edge cases and laws that tie the reports together."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, kpis, reports
from tillroll.operators.cleaning import clean_transactions, drop_duplicate_lines
from tillroll.plans import jobs
from tillroll.schemas import RAW_LINE

D = decimal.Decimal


def raw(spark, rows):
    return spark.createDataFrame(rows, RAW_LINE)


def line(inv="1", code="A", desc="X", qty=1, ts=dt.datetime(2023, 1, 1, 10), price="1.00", cust="10000", country="UK"):
    return (inv, code, desc, qty, ts, None if price is None else D(price), cust, country)


def test_copies_and_fill_order(spark):
    rows = [line(desc=None), line(desc=None), line(desc="Unknown Product")]
    out = clean_transactions(raw(spark, rows)).collect()
    assert len(out) == 2 and all(r["Description"] == "Unknown Product" for r in out)


def test_lines_are_dealt_out_before_copies_are_dropped(spark):
    lines = raw(spark, [line(), line(), line(desc=None), line(desc=None), line(qty=2)])
    plan = drop_duplicate_lines(lines)._jdf.queryExecution().sparkPlan().toString()
    assert drop_duplicate_lines(lines).count() == 3
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.index("Exchange") :]


def test_more_lines_are_dealt_out_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 10)
    lines = raw(spark, [line(qty=n) for n in range(300)] * 2)
    distinct = drop_duplicate_lines(lines)
    assert distinct.rdd.getNumPartitions() == 60 and distinct.count() == 300


def test_cancellation_prefix(spark):
    rows = [line(inv="C1"), line(inv="c1"), line(inv=None)]
    out = sorted(str(r["InvoiceNo"]) for r in clean_transactions(raw(spark, rows)).collect())
    assert out == ["None", "c1"]


def test_nonpositive_and_missing_filters(spark):
    rows = [line(qty=0), line(qty=None), line(price="0"), line(price=None), line(cust=None), line(qty=2)]
    out = clean_transactions(raw(spark, rows)).collect()
    assert [r["Quantity"] for r in out] == [2]


def test_revenue_is_half_even_per_line(spark):
    rows = [line(qty=1, price="0.0050"), line(qty=1, price="0.0150", code="B")]
    out = {r["StockCode"]: r["Revenue"] for r in clean_transactions(raw(spark, rows)).collect()}
    assert out == {"A": D("0.00"), "B": D("0.02")}


def test_customer_summary_edges(spark):
    rows = [
        line(inv="1", ts=dt.datetime(2023, 1, 1, 23), country="B", price="10"),
        line(inv="1", ts=dt.datetime(2023, 1, 2, 1), country="A", price="30", code="Z"),
    ]
    c = kpis.customer_summary(clean_transactions(raw(spark, rows))).collect()[0]
    assert c["TotalOrders"] == 1 and c["TenureDays"] == 0 and c["Country"] == "A"
    assert c["AvgOrderValue"] == 40.0


def test_invoice_spanning_months_counts_once_per_month(spark):
    rows = [line(inv="9", ts=dt.datetime(2023, 1, 31)), line(inv="9", ts=dt.datetime(2023, 2, 1), cust="10001")]
    clean = clean_transactions(raw(spark, rows))
    months = {r["YearMonth"]: r["TotalOrders"] for r in reports.monthly_summary(clean).collect()}
    assert months == {"2023-01": 1, "2023-02": 1}
    assert kpis.kpi_summary(clean).collect()[0]["total_orders"] == 1


def test_order_value_and_line_mean(spark):
    rows = [line(inv="5", price="10"), line(inv="5", price="30", code="B")]
    clean = clean_transactions(raw(spark, rows))
    assert kpis.kpi_summary(clean).collect()[0]["avg_order_value"] == 40.0
    assert reports.monthly_summary(clean).collect()[0]["AvgOrderRevenue"] == 20.0
    assert reports.monthly_order_value(clean).collect()[0]["AvgOrderValue"] == 40.0


def test_midpoint_purchase_counts_in_first_half(spark):
    t0, t2 = dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 3)
    rows = [
        line(cust="1", ts=t0),
        line(cust="2", ts=dt.datetime(2023, 1, 2)),
        line(cust="2", ts=t2, code="B"),
        line(cust="3", ts=t2),
    ]
    k = kpis.kpi_summary(clean_transactions(raw(spark, rows))).collect()[0]
    assert k["customer_retention_rate"] == 50.0


def test_empty_input_kpis(spark):
    k = kpis.kpi_summary(clean_transactions(raw(spark, []))).collect()
    assert len(k) == 1
    k = k[0]
    assert (k["total_revenue"], k["total_orders"], k["total_customers"]) == (0, 0, 0)
    assert k["revenue_per_customer"] == 0 and k["repeat_purchase_rate"] == 0 and k["customer_retention_rate"] == 0
    assert k["avg_order_value"] is None and k["avg_monthly_growth_pct"] is None and k["monthly_revenue"] == {}


def test_growth_and_moving_average(spark):
    rows = [line(ts=dt.datetime(2023, 1, 5), price="100"), line(ts=dt.datetime(2023, 3, 5), price="150")]
    clean = clean_transactions(raw(spark, rows))
    g = kpis.monthly_growth(clean).collect()
    assert [(r["YearMonth"], r["GrowthPct"]) for r in g] == [("2023-03", pytest.approx(50.0))]
    rows = [line(ts=dt.datetime(2023, m, 5), price=p) for m, p in ((1, "1"), (2, "2"), (3, "6"))]
    ma = kpis.monthly_moving_average(clean_transactions(raw(spark, rows))).orderBy("YearMonth").collect()
    assert [r["MA3"] for r in ma] == [None, 3.0, None]


def test_funnel_adds_up(spark, data_root):
    funnel = {r["step"]: r["rows"] for r in jobs.cleaning_funnel(spark, f"{data_root}/odd").collect()}
    removed = sum(funnel[s] for s in ("duplicate", "missing_customer", "invalid_price", "nonpositive_quantity", "cancelled"))
    assert funnel["raw"] - removed == funnel["clean"]
    assert funnel["clean"] == jobs.clean_transactions(spark, f"{data_root}/odd").count()


def test_country_kpis_equal_slices(spark, data_root):
    path = f"{data_root}/sf0.001"
    by_country = {r["Country"]: r for r in jobs.kpis_by_country(spark, path).collect()}
    for country in sorted(by_country)[:3]:
        one = jobs.sliced_kpis(spark, path, countries=[country]).collect()[0]
        assert one.asDict() == {k: v for k, v in by_country[country].asDict().items() if k != "Country"}


def test_segment_slice_uses_all_lines_for_segments(spark, data_root):
    path = f"{data_root}/sf0.001"
    seg = jobs.sliced_kpis(spark, path, segments=["Champions"]).collect()[0]
    champions = jobs.rfm_segments(spark, path).where(F.col("Segment") == "Champions").count()
    assert seg["total_customers"] == champions
