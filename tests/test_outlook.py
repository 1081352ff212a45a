"""Demand forecasts beat last year's figures and never look ahead; segment changes keep their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators import outlook
from tillroll.plans import jobs


def test_demand_beats_the_same_month_a_year_earlier(spark, data_root, scratch_dir):
    demand = jobs.product_demand_forecast(spark, f"{data_root}/sf0.01", scratch_dir)
    sold = {(r[0], r[1]): r[2] for r in jobs.clean_lines(spark, f"{data_root}/sf0.01").where("YearMonth IS NOT NULL").groupBy("StockCode", "YearMonth").agg(F.sum("Quantity")).collect()}
    rows = demand.collect()
    test = [r for r in rows if r["Split"] == "test"]
    assert all(r["Units"] == sold.get((r["StockCode"], r["YearMonth"]), 0) for r in test)
    year_before = lambda month: f"{int(month[:4]) - 1}{month[4:]}"
    learned = sum((r["ForecastUnits"] - r["Units"]) ** 2 for r in test)
    repeated = sum((sold.get((r["StockCode"], year_before(r["YearMonth"])), 0) - r["Units"]) ** 2 for r in test)
    assert learned < repeated
    products, months = {k[0] for k in sold}, {r["YearMonth"] for r in rows}
    assert len(rows) == len(products) * len(months) and all(r["ForecastUnits"] >= 0 for r in rows)
    assert all(r["Units"] is None for r in rows if r["Split"] == "forecast")
    metrics = spark.read.json(f"{scratch_dir}/metrics").collect()[0]
    assert abs(metrics["MSE"] - learned / len(test)) < 1e-6 * metrics["MSE"]


def test_held_out_months_do_not_change_their_forecast(spark):
    sales = [("A", f"2023-{m:02d}", 10 * m) for m in range(1, 11)] + [("B", "2023-02", 5), ("C", "2023-10", 1)]
    make = lambda rows: outlook.product_demand_forecast(spark.createDataFrame(rows, "StockCode string, YearMonth string, Quantity bigint"))
    tests = lambda rows: {(r[0], r[1]): r["ForecastUnits"] for r in make(rows).where("Split = 'test'").collect()}
    first = tests(sales)
    assert first == tests([(code, month, n * 7 if month >= "2023-09" else n) for code, month, n in sales])
    # Ten months: eight to learn from, in which A sold 360 of 365 units. September was never seen, so it takes the mean.
    assert abs(first["A", "2023-09"] - 360 / 8) < 1e-9 and first["C", "2023-10"] == 0
    assert make([]).collect() == [] and {r["ForecastUnits"] for r in make(sales[:1]).where("Split = 'test'").collect()} == {0.0}
