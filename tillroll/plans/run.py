"""The end-to-end run, the exploratory chart tables, and the incremental landing load.

``analytics_run`` runs the steps in order: clean, KPIs, chart tables, RFM,
forecast, BI feed with the published tables, report figures. Each step
writes its outputs under one folder and reads its inputs back from the
outputs of earlier steps, so the run cuts lineage at every step. A step
whose outputs exist (their ``_SUCCESS`` markers are present) is skipped, so
a rerun after a failure resumes at the failed step and ends with the same
outputs as an uninterrupted run. The first failing step raises and leaves
earlier outputs in place.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.operators import distributions, feed, forecast, kpis, quality, rankings, rfm
from tillroll.operators.cleaning import PLACE, clean_transactions, placed_transactions
from tillroll.sources import files, landing
from tillroll.sources.files import exists, read_optional, replace_parts, write_csv, write_json, write_metrics, write_table

CHART_TABLES = [
    "monthly_revenue",
    "top_descriptions",
    "top_countries",
    "order_frequency_histogram",
    "order_revenue_histogram",
    "correlation_matrix",
    "monthly_growth",
]


class Totals(NamedTuple):
    """Stored sums of the clean lines, from which most figures are taken without reading the lines again."""

    markets: DataFrame
    descriptions: DataFrame
    customers: DataFrame


def exploratory_tables(clean: DataFrame, out: str, totals: Totals | None = None) -> DataFrame:
    """Write the data behind the seven overview charts under ``out``; return (table_name, rows, path).

    With ``totals`` the lines are read for the invoice totals and the correlations alone.
    """
    spark = clean.sparkSession
    markets, descriptions, customers = totals or (clean, clean, None)
    tables = {
        "monthly_revenue": kpis.monthly_moving_average(markets),
        "top_descriptions": rankings.top_descriptions(descriptions, 20),
        "top_countries": rankings.top_countries(markets, 15),
        "order_frequency_histogram": distributions.order_frequency_histogram(clean, customers=customers),
        "order_revenue_histogram": distributions.order_revenue_histogram(clean),
        "correlation_matrix": distributions.correlation_matrix(clean),
        "monthly_growth": kpis.monthly_growth(markets),
    }
    index = []
    for name in CHART_TABLES:
        path = f"{out}/{name}"
        write_table(tables[name], path)
        index.append((name, path))
    parts = [
        spark.read.parquet(path).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.lit(path).alias("path")
        )
        for name, path in index
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def _done(spark: SparkSession, paths: list[str]) -> bool:
    return all(exists(spark, f"{p}/_SUCCESS") for p in paths)


def _step(spark: SparkSession, outputs: list[str], work: Callable[[], None]) -> None:
    if not _done(spark, outputs):
        work()


def read_placed(spark: SparkSession, path: str) -> DataFrame:
    """Clean lines stored in order, with the place of each."""
    return spark.read.schema(_PLACED_SCHEMA).parquet(path).select(*schemas.CLEAN_COLUMNS, PLACE)


def store_clean(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write the clean lines by month, the customer summary and the quality report; return the clean lines."""
    write_table(placed_transactions(raw), f"{out}/transactions_clean", ["YearMonth"], as_dealt=True)
    stored = read_placed(spark, f"{out}/transactions_clean").drop(PLACE)
    write_table(kpis.customer_summary(stored), f"{out}/customer_summary")
    write_table(quality.quality_report(raw, stored), f"{out}/quality_report")
    return stored


def store_forecast(series: DataFrame, out: str, horizon: int = 6) -> DataFrame:
    """Write the forecast of a monthly series and the model's accuracy; return the forecast."""
    fit = forecast.forecast_fit(series)
    write_table(forecast.revenue_forecast(series, fit, horizon=horizon), f"{out}/forecast")
    write_json(forecast.forecast_metrics(series, fit).coalesce(1), f"{out}/forecast_metrics")
    return series.sparkSession.read.schema(schemas.FORECAST).parquet(f"{out}/forecast")


def analytics_run(spark: SparkSession, raw: DataFrame, out: str, horizon: int = 6) -> DataFrame:
    """Every step from raw lines to published tables, feed and report figures; returns the key results."""
    p = {
        "clean": f"{out}/transactions_clean",
        "customers": f"{out}/customer_summary",
        "quality": f"{out}/quality_report",
        "markets": f"{out}/market_months",
        "descriptions": f"{out}/description_totals",
        "kpis": f"{out}/kpis_json",
        "kpis_csv": f"{out}/kpis_csv",
        "charts": f"{out}/charts",
        "rfm": f"{out}/rfm_segments",
        "forecast": f"{out}/forecast",
        "metrics": f"{out}/forecast_metrics",
        "feed": f"{out}/dashboard_feed",
        "published": f"{out}/published",
        "report": f"{out}/report_figures",
    }

    _step(spark, [p["clean"], p["customers"], p["quality"]], lambda: store_clean(spark, raw, out))
    placed = read_placed(spark, p["clean"])
    clean = placed.drop(PLACE)
    customers = spark.read.schema(schemas.CUSTOMER_SUMMARY).parquet(p["customers"])
    _step(spark, [p["markets"]], lambda: write_table(kpis.market_months(clean), p["markets"]))
    markets = spark.read.schema(schemas.MARKET_MONTHS).parquet(p["markets"])
    _step(spark, [p["descriptions"]], lambda: write_table(rankings.description_totals(clean), p["descriptions"]))
    descriptions = spark.read.schema(schemas.DESCRIPTION_TOTALS).parquet(p["descriptions"])

    _step(
        spark,
        [p["kpis"], p["kpis_csv"]],
        lambda: write_metrics(kpis.kpi_summary(clean, customers=customers, markets=markets), p["kpis"], p["kpis_csv"]),
    )
    _step(
        spark,
        [f"{p['charts']}/{n}" for n in CHART_TABLES],
        lambda: exploratory_tables(clean, p["charts"], Totals(markets, descriptions, customers)).collect(),
    )
    _step(spark, [p["rfm"]], lambda: write_table(rfm.rfm_segments(markets, customers=customers), p["rfm"]))
    segments = spark.read.schema(schemas.RFM_SEGMENTS).parquet(p["rfm"])

    _step(spark, [p["forecast"], p["metrics"]], lambda: store_forecast(forecast.monthly_series(markets), out, horizon))
    ahead = spark.read.schema(schemas.FORECAST).parquet(p["forecast"])
    kpi_record = files.read_record(spark, p["kpis"], schemas.KPI_RECORD)
    metrics = read_optional(spark, p["metrics"], schemas.FORECAST_METRICS, "json")

    _step(
        spark,
        [p["feed"]],
        lambda: write_csv(
            feed.feed_order(feed.dashboard_feed(descriptions, kpi_record, segments, ahead, markets)).coalesce(1), p["feed"]
        ),
    )
    if files.published_version(spark, p["published"]):
        files.register_tables(spark, p["published"])
    else:
        files.publish_tables(spark, placed, customers, segments, p["published"])
    _step(
        spark,
        [p["report"]],
        lambda: write_json(
            feed.business_report_figures(descriptions, kpi_record, segments, metrics, ahead, markets).coalesce(1), p["report"]
        ),
    )
    kpi_row = read_optional(spark, p["kpis"], schemas.KPI_RECORD, "json")
    r2 = read_optional(spark, p["metrics"], schemas.FORECAST_METRICS, "json").select(F.col("R2").alias("forecast_r2"))
    return kpi_row.select(
        "total_revenue", "total_orders", "total_customers", "avg_order_value", "repeat_purchase_rate"
    ).crossJoin(r2)


def load_landed_files(spark: SparkSession, landing_rows: DataFrame, out: str) -> DataFrame:
    """Load the landed files not loaded before and bring the clean table up to date.

    Each run takes the files missing from the ledger, writes their parsed
    lines and their quarantined lines under a new run number, rewrites the
    months of the clean table that those lines touch (copies, which share
    their month, are found across all files), and records the files in the
    ledger last. A run stopped before its ledger entry is redone under the
    same number, replacing its partial output, so no file is loaded twice or
    lost. Returns the clean table.
    """
    ledger = read_optional(spark, f"{out}/ledger", _LEDGER_SCHEMA)
    run_no = ledger.agg(F.coalesce(F.max("run"), F.lit(-1)).alias("r")).collect()[0]["r"] + 1
    done = ledger.select("SourceFile").distinct()
    todo = landing_rows.join(done, "SourceFile", "left_anti")
    part = f"run={run_no}"
    month = F.coalesce(F.date_format("InvoiceDate", "yyyy-MM"), F.lit("none"))
    write_table(landing.read_raw_csv(todo).withColumn(LINE_MONTH, month), f"{out}/raw/{part}", [LINE_MONTH])
    write_table(landing.quarantine(todo), f"{out}/quarantine/{part}")
    raw = spark.read.schema(_RAW_SCHEMA).option("basePath", f"{out}/raw").parquet(f"{out}/raw").where(F.col("run") <= run_no)
    touched = raw.where(F.col("run") == run_no).select(LINE_MONTH).distinct()
    lines = raw.join(touched, LINE_MONTH, "left_semi").select(*schemas.RAW_COLUMNS)
    replace_parts(clean_transactions(lines), f"{out}/clean", ["YearMonth"])
    write_table(todo.select("SourceFile").distinct(), f"{out}/ledger/{part}")
    return read_optional(spark, f"{out}/clean", schemas.TRANSACTIONS).select(*schemas.CLEAN_COLUMNS)


def import_csv_files(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Load whole CSV files whose quoted fields may hold line breaks; store invalid records with their reason."""
    records = landing.csv_records(spark, path)
    write_table(landing.quarantine(records).drop("LineNo"), f"{out}/quarantine")
    return spark.read.parquet(write_table(landing.read_raw_csv(records).drop("LineNo"), f"{out}/lines"))


LINE_MONTH = "LineMonth"
_PLACED_SCHEMA = T.StructType([*schemas.TRANSACTIONS, T.StructField(PLACE, T.LongType())])
_LEDGER_SCHEMA = T.StructType([T.StructField("SourceFile", T.StringType()), T.StructField("run", T.LongType())])
_RAW_SCHEMA = T.StructType(
    [
        T.StructField("SourceFile", T.StringType()),
        T.StructField("LineNo", T.LongType()),
        *[schemas.INVOICE_LINES[c] for c in schemas.RAW_COLUMNS],
        T.StructField("run", T.LongType()),
        T.StructField(LINE_MONTH, T.StringType()),
    ]
)
