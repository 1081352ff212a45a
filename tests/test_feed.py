"""The BI feed and the report figures agree with the queries they are built from."""

from __future__ import annotations

from collections import Counter

import pytest

from tillroll.operators import feed, forecast, kpis, rankings, rfm
from tillroll.plans import jobs


@pytest.fixture(scope="module")
def parts(spark, data_root):
    clean = jobs.clean_lines(spark, f"{data_root}/odd")
    series = forecast.monthly_series(clean)
    fit = forecast.forecast_fit(series)
    return {
        "clean": clean,
        "kpis": kpis.kpi_summary(clean),
        "rfm": rfm.rfm_segments(clean),
        "ahead": forecast.revenue_forecast(series, fit),
        "metrics": forecast.forecast_metrics(series, fit),
    }


def test_feed_blocks(parts):
    rows = feed.dashboard_feed(parts["clean"], parts["kpis"], parts["rfm"], parts["ahead"]).collect()
    assert len({(r["Period"], r["Metric"]) for r in rows}) == len(rows)
    by_cat = Counter(r["Category"] for r in rows)
    k = parts["kpis"].collect()[0]
    months = len(k["monthly_revenue"])
    segments = parts["rfm"].select("Segment").distinct().count()
    countries = parts["clean"].where("Country IS NOT NULL").select("Country").distinct().count()
    assert by_cat == {"Revenue": months + 2, "Customer": 6 + segments, "Product": 20, "Geography": countries, "Forecast": 6}
    value = {r["Metric"]: r["Value"] for r in rows if r["Period"] == "ALL"}
    assert value["Total Revenue"] == pytest.approx(float(k["total_revenue"]))
    assert value["Repeat Purchase Rate %"] == k["repeat_purchase_rate"]
    monthly = sum(r["Value"] for r in rows if r["Metric"] == "Monthly Revenue")
    dated = parts["clean"].where("YearMonth IS NOT NULL").agg({"Revenue": "sum"}).collect()[0][0]
    assert monthly == pytest.approx(float(dated), abs=0.01 * months)
    top = rankings.top_descriptions(parts["clean"], 20).collect()
    assert {f"Product Revenue: {r['Description']}" for r in top} == {r["Metric"] for r in rows if r["Category"] == "Product"}


def test_feed_without_inputs_has_zero_customer_rows(parts):
    rows = feed.dashboard_feed(parts["clean"]).collect()
    customer = {r["Metric"]: r["Value"] for r in rows if r["Category"] == "Customer"}
    assert customer == {label: 0.0 for label, _ in feed.CUSTOMER_KPIS}
    assert not any(r["Category"] == "Forecast" for r in rows)


def test_value_totals_never_mix_metrics(parts):
    f = feed.dashboard_feed(parts["clean"], parts["kpis"], parts["rfm"], parts["ahead"])
    totals = {(r["Category"], r["Metric"]): r for r in feed.feed_value_total(f).collect()}
    months = {r["Period"] for r in f.where("Metric = 'Monthly Revenue'").collect()}
    assert totals[("Revenue", "Monthly Revenue")]["Rows"] == len(months)
    one = feed.feed_value_total(f, periods=[sorted(months)[0]]).collect()
    assert [(r["Metric"], r["Rows"]) for r in one] == [("Monthly Revenue", 1)]


def test_report_figures(parts):
    r = feed.business_report_figures(parts["clean"], parts["kpis"], parts["rfm"], parts["metrics"], parts["ahead"]).collect()[0]
    leaders = rankings.revenue_leaders(parts["clean"]).collect()[0]
    assert (r["top_product"], r["top_country"]) == (leaders["top_description"], leaders["top_country"])
    shares = {x["Segment"]: x["Percent"] for x in rfm.segment_distribution(parts["rfm"]).collect()}
    assert r["segment_share"] == shares
    total = forecast.forecast_total(parts["ahead"]).collect()[0]
    assert (r["forecast_total"], r["forecast_first"], r["forecast_last"]) == (total["Total"], total["FirstPeriod"], total["LastPeriod"])
    m = parts["metrics"].collect()[0]
    assert (r["mae"], r["rmse"], r["r2"]) == (m["MAE"], m["RMSE"], m["R2"])
