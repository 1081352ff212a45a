"""The forecast model against its published golden series, and per-group fits against separate fits."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import forecast
from tillroll.schemas import TRANSACTIONS

# Published monthly revenue of 2022-01 .. 2023-12, the model's golden input.
GOLDEN_MONTHS = [
    16027.66, 16871.19, 19436.47, 17339.79, 17290.02, 17399.66,
    15958.98, 14536.56, 16379.57, 48330.09, 52543.31, 48959.55,
    19948.81, 15860.29, 17151.28, 19273.45, 15544.98, 19027.42,
    14970.64, 18034.43, 15182.36, 49407.18, 46941.11, 46385.06,
]
GOLDEN_FORECAST = [19577.15, 19699.76, 16618.66, 23529.88, 17205.12, 11709.56]


def month_lines(spark, values, start_year=2022, country=None):
    """One clean line per month carrying that month's revenue."""
    rows = []
    for i, v in enumerate(values):
        y, m = start_year + i // 12, i % 12 + 1
        ts = dt.datetime(y, m, 15, 10, 0)
        rows.append(("1", "A", "x", 1, ts, decimal.Decimal("1"), "10000", country or "A",
                     decimal.Decimal(f"{v:.2f}"), y, m, 15, "Monday", f"{y:04d}-{m:02d}"))
    return spark.createDataFrame(rows, TRANSACTIONS)


@pytest.fixture()
def golden(spark):
    series = forecast.monthly_series(month_lines(spark, GOLDEN_MONTHS))
    return series, forecast.forecast_fit(series)


def test_golden_coefficients(golden):
    _, fit = golden
    r = fit.collect()[0]
    assert r["n_train"] == 19
    assert r["b_TimeIndex"] == pytest.approx(68.0398, abs=1e-3)
    assert r["b_MonthSin"] == pytest.approx(8807.2614, abs=1e-3)
    assert r["b_MonthCos"] == pytest.approx(8658.1735, abs=1e-3)
    assert r["b_Quarter"] == pytest.approx(12352.2112, abs=1e-3)
    assert r["intercept"] == pytest.approx(-6309.8477, abs=1e-3)


def test_golden_metrics_and_forecast(golden):
    series, fit = golden
    m = forecast.forecast_metrics(series, fit).collect()[0]
    assert (m["MAE"], m["MSE"], m["RMSE"], m["R2"]) == (5206.12, 37131007.72, 6093.52, 0.84)
    ahead = forecast.revenue_forecast(series, fit).orderBy("YearMonth").collect()
    assert [r["YearMonth"] for r in ahead] == [f"2024-0{i}" for i in range(1, 7)]
    assert [r["ForecastRevenue"] for r in ahead] == GOLDEN_FORECAST
    assert [r["TimeIndex"] for r in ahead] == list(range(24, 30))
    total = forecast.forecast_total(forecast.revenue_forecast(series, fit)).collect()[0]
    assert (total["Total"], total["FirstPeriod"], total["LastPeriod"]) == (108340.13, "2024-01", "2024-06")


def test_split_is_chronological(golden):
    series, _ = golden
    splits = [r["Split"] for r in series.orderBy("TimeIndex").collect()]
    assert splits == ["train"] * 19 + ["test"] * 5


def test_gaps_are_not_filled(spark):
    lines = month_lines(spark, [100.0, 0.0, 150.0]).where(F.col("OrderMonth") != 2)
    rows = forecast.monthly_series(lines).orderBy("TimeIndex").collect()
    assert [(r["YearMonth"], r["TimeIndex"]) for r in rows] == [("2022-01", 0), ("2022-03", 1)]


def test_too_few_months_give_null_fit(spark):
    series = forecast.monthly_series(month_lines(spark, GOLDEN_MONTHS[:5]))
    fit = forecast.forecast_fit(series).collect()[0]
    assert fit["n_train"] == 4 and fit["intercept"] is None
    ahead = forecast.revenue_forecast(series, forecast.forecast_fit(series)).collect()
    assert len(ahead) == 6 and all(r["ForecastRevenue"] is None for r in ahead)


def test_falling_series_floors_forecast_not_test_predictions(spark):
    values = [10000.0 - 1200.0 * i for i in range(9)] + [100.0, 100.0, 100.0]
    series = forecast.monthly_series(month_lines(spark, values))
    fit = forecast.forecast_fit(series)
    ahead = forecast.revenue_forecast(series, fit).collect()
    assert all(r["ForecastRevenue"] == 0.0 for r in ahead)
    preds = forecast.actual_vs_predicted(series, fit).where("Split = 'test'").collect()
    assert any(r["Predicted"] < 0 for r in preds)


def test_grouped_fit_equals_separate_fits(spark):
    a = month_lines(spark, GOLDEN_MONTHS, country="A")
    b = month_lines(spark, [v * 0.5 + 1000 for v in GOLDEN_MONTHS[:20]], country="B")
    both = a.unionByName(b)
    by = ["Country"]
    series = forecast.monthly_series(both, by)
    grouped = forecast.revenue_forecast(series, forecast.forecast_fit(series, by), by)
    for country, lines in (("A", a), ("B", b)):
        s = forecast.monthly_series(lines)
        alone = forecast.revenue_forecast(s, forecast.forecast_fit(s)).orderBy("YearMonth").collect()
        mine = grouped.where(F.col("Country") == country).orderBy("YearMonth").collect()
        assert [r["ForecastRevenue"] for r in mine] == [r["ForecastRevenue"] for r in alone]
