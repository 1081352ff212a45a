"""Ready-to-run jobs: each takes a session and the folder holding the stored tables.

A job reads the tables it needs with their declared schemas, builds one
lazy plan from the operators and returns it; nothing is collected. Jobs
that must write (publishing, the full run, landing and streams) put their
files under the session's shared output folder (see
``tillroll.workspace``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    approx,
    behaviour,
    distributions,
    feed,
    forecast,
    kpis,
    lifetime,
    outlook,
    products,
    promotion,
    quality,
    rankings,
    reports,
    rfm,
)
from tillroll.operators import cleaning
from tillroll.operators.cleaning import clean_transactions as _clean
from tillroll.plans import run
from tillroll.sources import files, landing, synth
from tillroll import schemas
from tillroll.sources.tables import read_clean_table as reload_clean_table
from tillroll.sources.tables import read_invoice_lines, read_raw_lines, read_table, table_path
from tillroll.streaming import lines as streams
from tillroll.workspace import is_file, latest_version, materialize, new_version, output_dir, source_mark

# The reference time of the slow-mover report when the caller gives none is
# the current UTC time; jobs that must be repeatable pass one explicitly.
SLOW_MOVERS_AS_OF = "2025-01-01 00:00:00"


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean line table of ``data_dir``'s invoice lines."""
    return _clean(read_raw_lines(spark, data_dir))


def placed_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines as a table stored in order, with the place of each line, for jobs that read them many times.

    It is written by the first such job, and again after the invoice lines have changed.
    """
    mark = source_mark(spark, table_path(data_dir, "invoice_lines"))
    folder = output_dir(spark, "placed_lines", resume=f"{data_dir} {mark}")
    lines = lambda: cleaning.placed_transactions(read_raw_lines(spark, data_dir))
    return run.read_placed(spark, latest_version(spark, folder) or files.write_table(lines(), new_version(folder)))


def stored_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines read from that stored table."""
    return placed_clean_lines(spark, data_dir).drop(cleaning.PLACE)


def _progress_dir(spark, data_dir, table, job, base):
    """Folder of a job's progress over a table. Files added to a folder continue it; a single file written anew starts afresh."""
    path = table_path(data_dir, table)
    mark = f" {source_mark(spark, path)}" if is_file(spark, path) else ""
    return output_dir(spark, job, base, resume=f"{data_dir}{mark}")


def _customers(spark, data_dir):
    return kpis.customer_summary(clean_lines(spark, data_dir))


def _rfm(spark, data_dir):
    return rfm.rfm_segments(clean_lines(spark, data_dir))


def _series(spark, data_dir, by=None):
    return forecast.monthly_series(clean_lines(spark, data_dir), by)


def _forecast(spark, data_dir, by=None):
    series = _series(spark, data_dir, by)
    return forecast.revenue_forecast(series, forecast.forecast_fit(series, by), by)


# Cleaning, quality and loading.
def clean_transactions(spark: SparkSession, data_dir: str, base: str | None = None) -> DataFrame:
    """The clean table, stored by month next to the customer summary and the quality report."""
    return run.store_clean(spark, read_raw_lines(spark, data_dir), output_dir(spark, "clean", base))


def quality_report(spark, data_dir):
    return quality.quality_report(read_raw_lines(spark, data_dir), clean_lines(spark, data_dir))


def column_profile(spark, data_dir):
    return quality.column_profile(read_invoice_lines(spark, data_dir))


def cleaning_funnel(spark, data_dir):
    return quality.cleaning_funnel(read_raw_lines(spark, data_dir))


def quality_before_after(spark, data_dir):
    return quality.quality_before_after(read_raw_lines(spark, data_dir), clean_lines(spark, data_dir))


def constraint_violations(spark, data_dir):
    clean = clean_lines(spark, data_dir)
    return quality.constraint_violations(clean, kpis.customer_summary(clean), rfm.rfm_segments(clean))


def conform_transactions(spark, data_dir):
    return quality.conform_transactions(clean_lines(spark, data_dir))


def read_raw_csv(spark, data_dir, base: str | None = None):
    """The valid landed lines, stored as the raw line table next to the quarantined ones."""
    out = output_dir(spark, "raw_lines", base)
    rows = read_table(spark, data_dir, "landing_rows")
    files.write_table(landing.quarantine(rows), f"{out}/quarantine")
    return spark.read.parquet(files.write_table(landing.read_raw_csv(rows), f"{out}/lines"))


def landing_quarantine(spark, data_dir):
    return landing.quarantine(read_table(spark, data_dir, "landing_rows"))


def landing_to_clean(spark, data_dir, base: str | None = None):
    """Load the landed files (each once, bad lines quarantined) and return the clean table written by month."""
    out = _progress_dir(spark, data_dir, "landing_rows", "landing", base)
    return run.load_landed_files(spark, read_table(spark, data_dir, "landing_rows"), out)


def synth_transactions(spark, data_dir, n: int | None = None, seed: int = 42):
    """Synthetic lines shaped like the catalogue and markets; as many as the stored lines unless ``n`` is given."""
    if n is None:
        n = read_invoice_lines(spark, data_dir).count()
    return synth.synth_transactions(
        spark, read_table(spark, data_dir, "product_pool"), read_table(spark, data_dir, "country_mix"), n, seed
    )


def inject_defects(spark, data_dir, seed: int = 7):
    return synth.inject_defects(read_raw_lines(spark, data_dir), seed)


# KPIs and time series.
def kpi_summary(spark, data_dir, base: str | None = None):
    """The headline KPIs, stored as a JSON document and a one-row CSV and read back."""
    return write_metrics_json(spark, data_dir, base)


def kpis_by_country(spark, data_dir):
    return kpis.kpis_by_country(clean_lines(spark, data_dir))


def sliced_kpis(spark, data_dir, **filters):
    clean = clean_lines(spark, data_dir)
    segments = rfm.rfm_segments(clean) if filters.get("segments") is not None else None
    return kpis.sliced_kpis(clean, segments, **filters)


def customer_summary(spark, data_dir):
    return _customers(spark, data_dir)


def monthly_growth(spark, data_dir):
    return kpis.monthly_growth(clean_lines(spark, data_dir))


def monthly_moving_average(spark, data_dir):
    return kpis.monthly_moving_average(clean_lines(spark, data_dir))


def monthly_country_revenue(spark, data_dir):
    return reports.monthly_country_revenue(clean_lines(spark, data_dir))


# Rankings.
def top_products(spark, data_dir, n: int = 10):
    return rankings.top_products(clean_lines(spark, data_dir), n)


def top_descriptions(spark, data_dir, n: int = 20):
    return rankings.top_descriptions(clean_lines(spark, data_dir), n)


def top_countries(spark, data_dir, n: int = 10):
    return rankings.top_countries(clean_lines(spark, data_dir), n)


def top_customers(spark, data_dir, n: int = 10):
    return rankings.top_customers(_customers(spark, data_dir), n)


def top_product_details(spark, data_dir, n: int = 10):
    return rankings.top_product_details(clean_lines(spark, data_dir), n)


def top_champions(spark, data_dir, n: int = 10):
    return rankings.top_champions(_rfm(spark, data_dir), n)


def revenue_leaders(spark, data_dir):
    return rankings.revenue_leaders(clean_lines(spark, data_dir))


def top_product_revenue(spark, data_dir):
    return rankings.top_product_revenue(clean_lines(spark, data_dir))


# Distributions and statistics.
def order_frequency_histogram(spark, data_dir):
    return distributions.order_frequency_histogram(clean_lines(spark, data_dir))


def order_revenue_histogram(spark, data_dir):
    return distributions.order_revenue_histogram(clean_lines(spark, data_dir))


def line_revenue_histogram(spark, data_dir):
    return distributions.line_revenue_histogram(clean_lines(spark, data_dir))


def correlation_matrix(spark, data_dir):
    return distributions.correlation_matrix(clean_lines(spark, data_dir))


def describe_revenue(spark, data_dir):
    return distributions.describe_revenue(clean_lines(spark, data_dir))


def describe_rfm(spark, data_dir):
    return distributions.describe_rfm(_rfm(spark, data_dir))


# RFM segmentation.
def rfm_segments(spark, data_dir, base: str | None = None):
    """The segment table, stored and read back."""
    out = files.write_table(_rfm(spark, data_dir), output_dir(spark, "rfm_segments", base))
    return spark.read.schema(schemas.RFM_SEGMENTS).parquet(out)


def segment_distribution(spark, data_dir):
    return rfm.segment_distribution(_rfm(spark, data_dir))


def segment_revenue(spark, data_dir):
    return rfm.segment_revenue(_rfm(spark, data_dir))


def segment_box_stats(spark, data_dir):
    return distributions.segment_box_stats(_rfm(spark, data_dir))


def segment_scatter(spark, data_dir):
    return rfm.segment_scatter(_rfm(spark, data_dir))


def segment_profile(spark, data_dir):
    return rfm.segment_profile(_rfm(spark, data_dir))


def segment_by_country(spark, data_dir):
    clean = clean_lines(spark, data_dir)
    return rfm.segment_by_country(kpis.customer_summary(clean), rfm.rfm_segments(clean))


def champions_revenue_share(spark, data_dir):
    return rfm.champions_revenue_share(_rfm(spark, data_dir))


# Forecasting.
def forecast_features(spark, data_dir):
    return _series(spark, data_dir)


def forecast_fit(spark, data_dir):
    return forecast.forecast_fit(_series(spark, data_dir))


def forecast_metrics(spark, data_dir):
    series = _series(spark, data_dir)
    return forecast.forecast_metrics(series, forecast.forecast_fit(series))


def actual_vs_predicted(spark, data_dir):
    series = _series(spark, data_dir)
    return forecast.actual_vs_predicted(series, forecast.forecast_fit(series))


def revenue_forecast(spark, data_dir, base: str | None = None):
    """The forecast, stored next to the model's accuracy and read back."""
    return run.store_forecast(_series(spark, data_dir), output_dir(spark, "forecast", base))


def history_with_forecast(spark, data_dir):
    series = _series(spark, data_dir)
    ahead = forecast.revenue_forecast(series, forecast.forecast_fit(series))
    return forecast.history_with_forecast(series, ahead)


def forecast_total(spark, data_dir):
    return forecast.forecast_total(_forecast(spark, data_dir))


def forecast_vs_last_year(spark, data_dir):
    series = _series(spark, data_dir)
    ahead = forecast.revenue_forecast(series, forecast.forecast_fit(series))
    return forecast.forecast_vs_last_year(ahead, series)


def forecast_by_country(spark, data_dir):
    clean = clean_lines(spark, data_dir).where(F.col("Country").isNotNull())
    by = ["Country"]
    series = forecast.monthly_series(clean, by)
    return forecast.revenue_forecast(series, forecast.forecast_fit(series, by), by)


# SQL-style reports.
def customer_leaderboard(spark, data_dir):
    return reports.customer_leaderboard(clean_lines(spark, data_dir))


def product_leaderboard(spark, data_dir):
    return reports.product_leaderboard(clean_lines(spark, data_dir))


def monthly_summary(spark, data_dir):
    return reports.monthly_summary(clean_lines(spark, data_dir))


def country_summary(spark, data_dir):
    return reports.country_summary(clean_lines(spark, data_dir))


def customer_lifetime_value(spark, data_dir):
    clean = clean_lines(spark, data_dir)
    return reports.customer_lifetime_value(kpis.customer_summary(clean), rfm.rfm_segments(clean))


def repeat_customers(spark, data_dir):
    return reports.repeat_customers(_customers(spark, data_dir))


def monthly_order_value(spark, data_dir):
    return reports.monthly_order_value(clean_lines(spark, data_dir))


def segment_summary(spark, data_dir):
    return rfm.segment_summary(_rfm(spark, data_dir))


def weekday_summary(spark, data_dir):
    return reports.weekday_summary(clean_lines(spark, data_dir))


def slow_moving_products(spark, data_dir, as_of: str | None = SLOW_MOVERS_AS_OF):
    return reports.slow_moving_products(clean_lines(spark, data_dir), as_of)


# Buying behaviour.
def product_return_rates(spark, data_dir):
    return behaviour.product_return_rates(read_raw_lines(spark, data_dir))


def cohort_retention(spark, data_dir):
    return behaviour.cohort_retention(clean_lines(spark, data_dir))


def bought_together(spark, data_dir):
    return behaviour.bought_together(clean_lines(spark, data_dir))


# Outlook: coming demand, and customers on the move between segments.
def product_demand_forecast(spark, data_dir, base: str | None = None):
    """The demand forecast, stored next to its accuracy in the held-out months and read back."""
    out = output_dir(spark, "product_demand", base)
    demand = spark.read.parquet(files.write_table(outlook.product_demand_forecast(clean_lines(spark, data_dir)), f"{out}/forecast"))
    files.write_json(outlook.demand_metrics(demand).coalesce(1), f"{out}/metrics")
    return demand


def segment_changes(spark, data_dir):
    return outlook.segment_changes(clean_lines(spark, data_dir))


def predicted_customer_value(spark, data_dir, days: int = 180):
    return lifetime.predicted_customer_value(clean_lines(spark, data_dir), days)


# Products and prices.
def product_identity(spark, data_dir):
    return products.product_identity(read_raw_lines(spark, data_dir))


def price_sensitivity(spark, data_dir):
    return products.price_sensitivity(clean_lines(spark, data_dir))


def promotion_test(spark, data_dir, promoted: str = "CustomerID RLIKE '[13579]$'"):
    """The promotion's effect on customer KPIs; ``promoted`` is a condition on the customer summary, by default odd ids."""
    return promotion.promotion_test(_customers(spark, data_dir), F.expr(promoted))


# Approximate aggregates.
def approx_monthly_customers(spark, data_dir):
    return approx.approx_monthly_customers(clean_lines(spark, data_dir))


def approx_revenue_quantiles(spark, data_dir):
    return approx.approx_revenue_quantiles(clean_lines(spark, data_dir))


def approx_top_products(spark, data_dir):
    return approx.approx_top_products(clean_lines(spark, data_dir))


# BI feed and report figures.
def _stored_customers(clean):
    """The customer summary, stored: KPIs and segments take each customer's orders from it, so they are counted once."""
    return materialize(kpis.customer_summary(clean))


def _stored_markets(clean):
    """Revenue per month and market, stored: series, KPIs and the feed's months and markets are added up from it."""
    return materialize(kpis.market_months(clean))


def _feed(clean, markets, customers, segments):
    series = forecast.monthly_series(markets)
    ahead = forecast.revenue_forecast(series, forecast.forecast_fit(series))
    # Several blocks read the KPI record, each of them other columns, so it is worked out once and stored.
    record = materialize(kpis.kpi_summary(clean, customers=customers, markets=markets))
    return feed.dashboard_feed(clean, record, segments, ahead, markets)


def dashboard_feed(spark, data_dir, base: str | None = None):
    """The BI feed, stored as an ordered CSV file next to the published SQL tables."""
    out = output_dir(spark, "dashboard_feed", base)
    clean = stored_clean_lines(spark, data_dir)
    customers, markets = _stored_customers(clean), _stored_markets(clean)
    segments = materialize(rfm.rfm_segments(markets, customers=customers))
    rows = materialize(_feed(clean, markets, customers, segments))
    files.write_csv(feed.feed_order(rows).coalesce(1), f"{out}/feed")
    files.publish_tables(spark, placed_clean_lines(spark, data_dir), customers, segments, f"{out}/published")
    return rows


def feed_value_total(spark, data_dir, periods: list[str] | None = None):
    clean = stored_clean_lines(spark, data_dir)
    customers, markets = _stored_customers(clean), _stored_markets(clean)
    segments = rfm.rfm_segments(markets, customers=customers)
    return feed.feed_value_total(_feed(clean, markets, customers, segments), periods)


def business_report_figures(spark, data_dir, documents: str | None = None):
    """The figures of the business report, from stored documents; a missing one reads as empty.

    ``documents`` is a folder as the end-to-end run fills it, holding the KPI record (``kpis_json``), the model's accuracy
    (``forecast_metrics``) and the ``forecast``. Without it they are written first.
    """
    clean = stored_clean_lines(spark, data_dir)
    customers = _stored_customers(clean)
    if documents is None:
        documents = output_dir(spark, "report")
        files.write_metrics(kpis.kpi_summary(clean, customers=customers), f"{documents}/kpis_json")
        run.store_forecast(forecast.monthly_series(clean), documents)
    return feed.business_report_figures(
        clean,
        files.read_record(spark, f"{documents}/kpis_json", schemas.KPI_RECORD),
        rfm.rfm_segments(clean, customers=customers),
        files.read_optional(spark, f"{documents}/forecast_metrics", schemas.FORECAST_METRICS, "json"),
        files.read_optional(spark, f"{documents}/forecast", schemas.FORECAST),
    )


def table_row_counts(spark, data_dir):
    clean = clean_lines(spark, data_dir)
    return files.table_row_counts(
        {"transactions": clean, "customer_summary": kpis.customer_summary(clean), "rfm_segments": rfm.rfm_segments(clean)}
    )


def publish_tables(spark, data_dir, base: str | None = None):
    clean = placed_clean_lines(spark, data_dir)
    customers = _stored_customers(clean)
    segments = materialize(rfm.rfm_segments(clean, customers=customers))
    return files.publish_tables(spark, clean, customers, segments, output_dir(spark, "published", base))


# Streams over the invoice lines as they land: each call processes what has
# arrived since the last one over the same tables, and returns the table.
def stream_clean_lines(spark, data_dir, base: str | None = None):
    out = _progress_dir(spark, data_dir, "invoice_lines", "stream_clean_lines", base)
    return streams.stream_clean_lines(spark, table_path(data_dir, "invoice_lines"), out)


def stream_monthly_revenue(spark, data_dir, base: str | None = None):
    out = _progress_dir(spark, data_dir, "invoice_lines", "stream_monthly_revenue", base)
    return streams.stream_monthly_revenue(spark, table_path(data_dir, "invoice_lines"), out)


def stream_daily_revenue(spark, data_dir, base: str | None = None):
    out = _progress_dir(spark, data_dir, "invoice_lines", "stream_daily_revenue", base)
    return streams.stream_daily_revenue(spark, table_path(data_dir, "invoice_lines"), out)


def stream_customer_upsert(spark, data_dir, base: str | None = None):
    out = _progress_dir(spark, data_dir, "invoice_lines", "stream_customer_upsert", base)
    return streams.stream_customer_upsert(spark, table_path(data_dir, "invoice_lines"), out)


def stream_quality_monitor(spark, data_dir, base: str | None = None):
    out = _progress_dir(spark, data_dir, "invoice_lines", "stream_quality_monitor", base)
    return streams.stream_quality_monitor(spark, table_path(data_dir, "invoice_lines"), out)


# The end-to-end run, which resumes after a stop until the input changes, and the exploratory step.
def analytics_run(spark, data_dir, base: str | None = None):
    mark = source_mark(spark, table_path(data_dir, "invoice_lines"))
    return run.analytics_run(spark, read_raw_lines(spark, data_dir), output_dir(spark, "analytics_run", base, resume=f"{data_dir} {mark}"))


def exploratory_tables(spark, data_dir, base: str | None = None):
    clean = stored_clean_lines(spark, data_dir)
    return run.exploratory_tables(clean, output_dir(spark, "exploratory_tables", base))


# Single cleaning rules, each applied to the raw lines on its own.
def drop_duplicate_lines(spark, data_dir):
    return cleaning.drop_duplicate_lines(read_raw_lines(spark, data_dir))


def fill_missing_description(spark, data_dir):
    return cleaning.fill_missing_description(read_raw_lines(spark, data_dir))


def drop_missing_customer(spark, data_dir):
    return cleaning.drop_missing_customer(read_raw_lines(spark, data_dir))


def keep_positive_price(spark, data_dir):
    return cleaning.keep_positive_price(read_raw_lines(spark, data_dir))


def keep_positive_quantity(spark, data_dir):
    return cleaning.keep_positive_quantity(read_raw_lines(spark, data_dir))


def drop_cancelled_invoices(spark, data_dir):
    return cleaning.drop_cancelled_invoices(read_raw_lines(spark, data_dir))


def line_revenue(spark, data_dir):
    return cleaning.line_revenue(read_raw_lines(spark, data_dir))


def calendar_features(spark, data_dir):
    return cleaning.calendar_features(read_raw_lines(spark, data_dir))


# Single headline KPIs, each a one-row, one-column table.
def total_revenue(spark, data_dir):
    return kpis.total_revenue(clean_lines(spark, data_dir))


def total_orders(spark, data_dir):
    return kpis.total_orders(clean_lines(spark, data_dir))


def total_customers(spark, data_dir):
    return kpis.total_customers(clean_lines(spark, data_dir))


def avg_order_value(spark, data_dir):
    return kpis.avg_order_value(clean_lines(spark, data_dir))


def revenue_per_customer(spark, data_dir):
    return kpis.revenue_per_customer(clean_lines(spark, data_dir))


def repeat_purchase_rate(spark, data_dir):
    return kpis.repeat_purchase_rate(clean_lines(spark, data_dir))


def retention_rate(spark, data_dir):
    return kpis.retention_rate(clean_lines(spark, data_dir))


def avg_monthly_growth(spark, data_dir):
    return kpis.avg_monthly_growth(clean_lines(spark, data_dir))


def monthly_revenue(spark, data_dir):
    return kpis.monthly_revenue(clean_lines(spark, data_dir))


def rfm_metrics(spark, data_dir):
    return rfm.rfm_metrics(clean_lines(spark, data_dir))


def rfm_scores(spark, data_dir):
    return rfm.rfm_scores(rfm.rfm_metrics(clean_lines(spark, data_dir))).drop("Segment")


def chronological_split(spark, data_dir):
    return _series(spark, data_dir).select("YearMonth", "TimeIndex", "Split")


# The BI feed's blocks one by one, each built from only the inputs it needs.
def feed_revenue(spark, data_dir):
    clean = clean_lines(spark, data_dir)
    return feed.revenue_block(clean, kpis.kpi_summary(clean, with_months=False))


def feed_customer(spark, data_dir):
    clean = clean_lines(spark, data_dir)
    return feed.customer_block(spark, kpis.kpi_summary(clean, with_months=False), rfm.rfm_segments(clean))


def feed_product(spark, data_dir):
    return feed.product_block(clean_lines(spark, data_dir))


def feed_country(spark, data_dir):
    return feed.country_block(clean_lines(spark, data_dir))


def feed_forecast(spark, data_dir):
    return feed.forecast_block(spark, _forecast(spark, data_dir))


# File round trips: write with the sink, read back with the declared schema.
def write_csv(spark, data_dir, base: str | None = None):
    out = output_dir(spark, "clean_csv", base)
    files.write_csv(clean_lines(spark, data_dir), out)
    return reload_clean_table(spark, out, "csv")


def read_clean_table(spark, data_dir):
    """The clean table written (Parquet, by YearMonth) and reloaded with its declared schema."""
    out = output_dir(spark, "clean_table")
    files.write_table(clean_lines(spark, data_dir), out, ["YearMonth"])
    return reload_clean_table(spark, out)


def write_metrics_json(spark, data_dir, base: str | None = None):
    out = output_dir(spark, "kpis", base)
    files.write_metrics(kpis.kpi_summary(clean_lines(spark, data_dir)), f"{out}/json", f"{out}/csv")
    return files.read_optional(spark, f"{out}/json", schemas.KPI_RECORD, "json")


def read_metrics_json(spark, data_dir, path: str | None = None):
    """The KPI document at ``path``, by default one written for the purpose; a missing one reads as a record of nulls."""
    if path is None:
        path = output_dir(spark, "kpis")
        files.write_metrics(kpis.kpi_summary(clean_lines(spark, data_dir)), path)
    return files.read_record(spark, path, schemas.KPI_RECORD)


def read_optional_table(spark, data_dir, name: str = "invoice_lines"):
    """A stored table read with its schema, or an empty table of that schema when it is absent."""
    wanted = {"invoice_lines": schemas.INVOICE_LINES, "landing_rows": schemas.LANDING_ROWS}[name]
    return files.read_optional(spark, table_path(data_dir, name), wanted)
