"""Stored outputs follow their input: replaced tables, missing documents, empty texts and tables published again."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal as D

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillroll.operators import cleaning, feed, forecast, kpis, rankings, rfm
from tillroll.plans import jobs, run
from tillroll.schemas import RAW_LINE
from tillroll.sources import files
from tillroll.sources.tables import read_table, table_path
from tillroll.workspace import materialize


def replace_file(df, path):
    """Write ``df`` as the single Parquet file ``path``."""
    pq.write_table(df.toArrow(), path)


def test_csv_tells_empty_text_from_null(spark, scratch_dir):
    df = spark.createDataFrame([("", 1, ""), (None, 2, None), (" ", None, "NA"), ('""', 4, "\\N"), ("a\nb", 5, "null")], "t string, n int, u string")
    files.write_csv(df, f"{scratch_dir}/csv")
    back = files.read_optional(spark, f"{scratch_dir}/csv", df.schema, "csv")
    assert set(map(tuple, back.collect())) == set(map(tuple, df.collect()))


def test_a_replaced_landing_table_is_loaded_anew(spark, data_root, scratch_dir):
    landed = read_table(spark, f"{data_root}/sf0.001", "landing_rows")
    few = landed.where("LineNo < 40")
    counts = []
    for rows in (few, landed):
        replace_file(rows, table_path(scratch_dir, "landing_rows"))
        counts.append(jobs.landing_to_clean(spark, scratch_dir).count())
    assert counts[0] < counts[1] == jobs.landing_to_clean(spark, f"{data_root}/sf0.001").count()


def test_clean_lines_are_stored_until_the_lines_change(spark, data_root, scratch_dir):
    lines = read_table(spark, f"{data_root}/sf0.001", "invoice_lines")
    replace_file(lines.limit(500), table_path(scratch_dir, "invoice_lines"))
    first = jobs.stored_clean_lines(spark, scratch_dir)
    assert sorted(first.inputFiles()) == sorted(jobs.stored_clean_lines(spark, scratch_dir).inputFiles())
    replace_file(lines, table_path(scratch_dir, "invoice_lines"))
    assert jobs.stored_clean_lines(spark, scratch_dir).exceptAll(jobs.clean_lines(spark, scratch_dir)).isEmpty()
    assert jobs.stored_clean_lines(spark, scratch_dir).count() > first.count()


def test_report_reads_stored_documents_and_does_without_missing_ones(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    full = jobs.business_report_figures(spark, folder).first()
    assert full["total_revenue"] > 0 and full["r2"] is not None and full["forecast_first"] != "N/A"
    files.write_json(spark.sql("SELECT 7.5D AS MAE, 2.0D AS MSE, 1.0D AS RMSE, 0.5D AS R2"), f"{scratch_dir}/forecast_metrics")
    part = jobs.business_report_figures(spark, folder, scratch_dir).first()
    assert part["mae"] == 7.5 and part["total_revenue"] is None
    assert (part["forecast_total"], part["forecast_first"]) == (0.0, "N/A") and part["top_product"] == full["top_product"]


def test_publishing_again_switches_sql_to_the_new_version(spark, data_root, scratch_dir):
    clean = jobs.stored_clean_lines(spark, f"{data_root}/sf0.001")
    publish = lambda lines: files.publish_tables(spark, lines, kpis.customer_summary(lines), rfm.rfm_segments(lines), scratch_dir)
    old = {r.table_name: r.row_count for r in publish(clean.where("Quantity > 5")).collect()}
    reading = spark.table(f"{files.DATABASE}.transactions").select("Revenue")
    new = {r.table_name: r.row_count for r in publish(clean).collect()}
    assert new["transactions"] == clean.count() > old["transactions"] == reading.count()
    assert {name: spark.table(f"{files.DATABASE}.{name}").count() for name in files.PUBLISHED} == new
    assert [tuple(r) for r in publish(clean.limit(0)).collect()] == [("transactions", 0)] and publish(clean).count() == 3
    # A version that was not written to the end is never picked up.
    unfinished = f"{scratch_dir}/99999999999999999999-broken"
    os.makedirs(unfinished)
    clean.limit(1).withColumn("x", F.lit(1)).write.parquet(f"{unfinished}/transactions")
    assert files.register_tables(spark, scratch_dir)["transactions"].count() == new["transactions"]


def test_tasks_write_their_months_without_sorting(spark, scratch_dir):
    lines = spark.range(100).selectExpr("id", "concat('2024-0', 1 + id % 7) AS YearMonth")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    files.write_table(lines, scratch_dir, ["YearMonth"], as_dealt=True)
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = next(p for p in (runs.apply(i).physicalPlanDescription() for i in reversed(range(runs.size()))) if scratch_dir in p)
    assert "InsertIntoHadoopFs" in plan and "Sort" not in plan
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
    assert sorted(map(tuple, spark.read.parquet(scratch_dir).collect())) == sorted(map(tuple, lines.collect()))


def test_shares_of_lines_are_not_joined_to_large_ones(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 100)
    raw = spark.createDataFrame([(str(n), "S", None, 1, dt.datetime(2023, 1, 1), D("1.5"), "7", None) for n in range(700)], RAW_LINE)
    assert cleaning.placed_transactions(raw).rdd.getNumPartitions() == cleaning.drop_duplicate_lines(raw).rdd.getNumPartitions() == 7


def odd_clean_lines(spark):
    """Made-up lines, some without a customer, invoice, date or market; the one without a customer is the latest of all."""
    at = lambda month: dt.datetime(2023, month, 3, 12)
    market = lambda n: None if n % 5 == 0 else f"M{n % 4}"
    rows = [(None if n % 11 == 0 else str(n % 29), "S", f"A{n % 9}", 1 + n % 3, None if n % 13 == 0 else at(1 + n % 7), D("1.5"), str(n % 17), market(n)) for n in range(300)]
    lines = cleaning.clean_transactions(spark.createDataFrame(rows, RAW_LINE))
    last = lines.limit(1).withColumns({"CustomerID": F.lit(None).cast("string"), "InvoiceDate": F.lit(at(12)), "YearMonth": F.lit("2023-12")})
    return materialize(lines.unionByName(last))


def test_a_stored_customer_summary_gives_the_same_kpis_and_segments(spark):
    clean = odd_clean_lines(spark)
    customers = materialize(kpis.customer_summary(clean))
    assert kpis.kpi_summary(clean, customers=customers).collect() == kpis.kpi_summary(clean).collect()
    assert sorted(rfm.rfm_segments(clean, customers=customers).collect()) == sorted(rfm.rfm_segments(clean).collect())
    assert rfm.rfm_segments(clean, customers=customers).schema == rfm.rfm_segments(clean).schema


def test_sums_by_month_and_market_give_the_same_figures_as_the_lines(spark):
    for clean in (odd_clean_lines(spark), odd_clean_lines(spark).limit(0)):
        markets, customers = materialize(kpis.market_months(clean)), materialize(kpis.customer_summary(clean))
        for figures in (kpis.monthly_growth, kpis.monthly_moving_average, rankings.top_countries, forecast.monthly_series):
            got, want = figures(markets), figures(clean)
            assert got.collect() == want.collect() and got.schema == want.schema
        assert kpis.kpi_summary(clean, customers=customers, markets=markets).collect() == kpis.kpi_summary(clean).collect()
        assert rankings.revenue_leaders(rankings.description_totals(clean), markets).collect() == rankings.revenue_leaders(clean).collect()
        assert sorted(rfm.rfm_segments(markets, customers=customers).collect()) == sorted(rfm.rfm_segments(clean).collect())


def test_feed_totals_read_the_lines_once_for_their_products(spark, data_root):
    folder = f"{data_root}/sf0.001"
    totals = jobs.feed_value_total(spark, folder)
    assert totals._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    clean = jobs.clean_lines(spark, folder)
    series = forecast.monthly_series(clean)
    ahead = forecast.revenue_forecast(series, forecast.forecast_fit(series))
    whole = feed.feed_value_total(feed.dashboard_feed(clean, kpis.kpi_summary(clean), rfm.rfm_segments(clean), ahead))
    assert sorted(totals.collect()) == sorted(whole.collect())


def test_the_feed_counts_each_customers_orders_once(spark, data_root, scratch_dir):
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    before = max((runs.apply(i).executionId() for i in range(runs.size())), default=-1)
    assert jobs.dashboard_feed(spark, f"{data_root}/sf0.001", scratch_dir).count() > 0
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(i).physicalPlanDescription() for i in range(runs.size()) if runs.apply(i).executionId() > before]
    by_order = re.compile(r"hashpartitioning\(CustomerID#\d+, InvoiceNo#\d+")
    assert sum(bool(by_order.search(plan)) for plan in plans) == 1
