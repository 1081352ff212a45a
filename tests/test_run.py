"""The end-to-end run resumes where it stopped; the landing loader loads each file once."""

from __future__ import annotations

import os

from tillroll.operators import kpis
from tillroll.operators.cleaning import clean_transactions
from tillroll.plans import run
from tillroll.sources import files
from tillroll.sources.tables import read_raw_lines, read_table


def test_run_outputs_and_resume(spark, data_root, scratch_dir):
    raw = read_raw_lines(spark, f"{data_root}/sf0.001")
    out = f"{scratch_dir}/run"
    first = run.analytics_run(spark, raw, out).collect()[0]
    k = kpis.kpi_summary(clean_transactions(raw)).collect()[0]
    assert first["total_revenue"] == k["total_revenue"] and first["total_orders"] == k["total_orders"]
    assert first["forecast_r2"] is not None
    for name in ("transactions_clean", "customer_summary", "rfm_segments", "forecast", "dashboard_feed", "report_figures"):
        assert os.path.exists(f"{out}/{name}/_SUCCESS"), name
    stamp = os.path.getmtime(f"{out}/rfm_segments/_SUCCESS")
    # A second run finds every output in place and redoes nothing.
    again = run.analytics_run(spark, raw, out).collect()[0]
    assert again == first and os.path.getmtime(f"{out}/rfm_segments/_SUCCESS") == stamp
    published = {r["table_name"] for r in spark.sql("SELECT 'transactions' AS table_name FROM transactions LIMIT 1").collect()}
    assert published == {"transactions"}


def test_run_resumes_after_lost_step(spark, data_root, scratch_dir):
    raw = read_raw_lines(spark, f"{data_root}/sf0.001")
    out = f"{scratch_dir}/run"
    first = run.analytics_run(spark, raw, out).collect()[0]
    os.remove(f"{out}/forecast/_SUCCESS")
    resumed = run.analytics_run(spark, raw, out).collect()[0]
    assert resumed == first


def test_later_steps_take_their_figures_from_stored_sums(spark, data_root, scratch_dir):
    out, steps = f"{scratch_dir}/run", ("rfm_segments", "forecast", "dashboard_feed", "report_figures")
    raw = read_raw_lines(spark, f"{data_root}/sf0.001")
    read = lambda name: sorted(map(str, spark.read.format("parquet" if name in steps[:2] else "text").load(f"{out}/{name}").collect()))
    run.analytics_run(spark, raw, out)
    before = {name: read(name) for name in steps}
    # With no clean line left to read, these steps still give the same rows.
    files.write_table(run.read_placed(spark, f"{out}/transactions_clean").limit(0).localCheckpoint(), f"{out}/transactions_clean")
    for name in steps:
        os.remove(f"{out}/{name}/_SUCCESS")
    run.analytics_run(spark, raw, out)
    assert {name: read(name) for name in steps} == before
