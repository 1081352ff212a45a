"""Defined results for empty tables, missing documents, long fields and clock changes. All rows are made up."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.ranking import running_total
from tillroll.functions.timeparts import elapsed_micros, hour_start
from tillroll.operators import approx, feed, forecast
from tillroll.operators.cleaning import clean_transactions
from tillroll.plans import jobs
from tillroll.sources import files
from tillroll.sources.tables import CSV_OPTIONS, read_raw_lines


def landed(spark, *lines):
    rows = [("f.csv", i, line, None) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "SourceFile string, LineNo bigint, Line string, ReceivedAt timestamp_ntz")


def test_elapsed_time_ignores_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = spark.sql("SELECT timestamp_ntz'2024-03-31 02:30:00' AS a, timestamp_ntz'2024-03-31 04:00:00' AS b")
        r = df.select(elapsed_micros("a", "b").alias("m"), hour_start("a").cast("string").alias("h")).first()
        assert (r["m"], r["h"]) == (90 * 60 * 1_000_000, "2024-03-31 02:00:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_no_lines_give_no_forecast_and_null_quantiles(spark, data_root):
    none = clean_transactions(read_raw_lines(spark, f"{data_root}/sf0.001").limit(0))
    series = forecast.monthly_series(none)
    assert forecast.revenue_forecast(series, forecast.forecast_fit(series)).count() == 0
    quantiles = approx.approx_revenue_quantiles(none).collect()
    assert len(quantiles) == 7 and all(r["value"] is None for r in quantiles)


def test_a_missing_kpi_document_reads_as_nulls_and_shows_as_zero(spark, data_root, scratch_dir):
    record = jobs.read_metrics_json(spark, f"{data_root}/sf0.001", f"{scratch_dir}/absent")
    assert [set(r) for r in record.collect()] == [{None}]
    assert [r["Value"] for r in feed.customer_block(spark, record).collect()] == [0.0] * 6


def test_csv_keeps_line_breaks(spark, scratch_dir):
    df = spark.createDataFrame([("a\nb", 1), ('q"\r\n,', 2), (None, 3)], "t string, n int")
    files.write_csv(df, f"{scratch_dir}/csv")
    back = spark.read.schema(df.schema).options(**CSV_OPTIONS).csv(f"{scratch_dir}/csv")
    assert sorted(back.collect(), key=lambda r: r["n"]) == df.collect()


def test_running_total_matches_a_plain_sum(spark):
    df = spark.range(3000).select((F.col("id") * 7919 % 97).alias("k"), "id", (F.col("id") % 5).alias("w"))
    got = running_total(df, [F.col("k"), F.col("id")], F.col("w"), "before").collect()
    total = 0
    for r in sorted(got, key=lambda r: (r["k"], r["id"])):
        assert r["before"] == total
        total += r["w"]


@pytest.mark.parametrize("lost", ["published/*/row_counts", "customer_summary"])
def test_a_stopped_run_ends_complete_when_started_again(spark, data_root, lost):
    folder = f"{data_root}/sf0.001"
    first = jobs.analytics_run(spark, folder).collect()
    out = jobs.output_dir(spark, "analytics_run", resume=f"{folder} {jobs.source_mark(spark, folder + '/invoice_lines.parquet')}")
    os.remove(glob.glob(f"{out}/{lost}/_SUCCESS")[0])
    for name in files.PUBLISHED:
        spark.catalog.dropTempView(name)
    assert jobs.analytics_run(spark, folder).collect() == first
    for name in files.PUBLISHED:
        assert spark.table(name).count() == spark.table(f"{files.DATABASE}.{name}").count() > 0


def test_registered_jobs_store_their_outputs(spark, data_root, scratch_dir):
    folder = f"{data_root}/sf0.001"
    clean = jobs.clean_transactions(spark, folder, f"{scratch_dir}/clean")
    assert clean.columns == schemas.CLEAN_COLUMNS
    assert spark.read.parquet(f"{scratch_dir}/clean/customer_summary").count() > 0
    jobs.revenue_forecast(spark, folder, f"{scratch_dir}/ahead")
    assert files.read_record(spark, f"{scratch_dir}/ahead/forecast_metrics", schemas.FORECAST_METRICS).first()["R2"] is not None
