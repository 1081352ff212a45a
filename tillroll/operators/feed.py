"""BI feed and business-report figures.

The feed is a long table of (Period, Metric, Value, Category). Blocks come
from the KPI record, the segments, the products, the markets and the
forecast; a missing input contributes an empty block. Every block is a
small aggregate, so the union is cheap however large the lines are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import half_even
from tillroll.operators.rankings import revenue_leaders, top_descriptions
from tillroll.operators.rfm import segment_distribution, segment_share_map
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.schemas import FEED

FEED_BLOCKS = ["Revenue", "Customer", "Product", "Geography", "Forecast"]

CUSTOMER_KPIS = [
    ("Total Customers", "total_customers"),
    ("Total Orders", "total_orders"),
    ("Avg Order Value", "avg_order_value"),
    ("Revenue per Customer", "revenue_per_customer"),
    ("Repeat Purchase Rate %", "repeat_purchase_rate"),
    ("Customer Retention Rate %", "customer_retention_rate"),
]


def _rows(df: DataFrame, period, metric, value, category: str) -> DataFrame:
    return df.select(
        period.alias("Period"),
        metric.alias("Metric"),
        half_even(value.cast("double")).alias("Value"),
        F.lit(category).alias("Category"),
    )


def _kpi_rows(kpis: DataFrame, pairs: list[tuple[str, str]], category: str, zero_if_absent: bool) -> DataFrame:
    value = (lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))) if zero_if_absent else (lambda c: F.col(c))
    stacked = F.explode(
        F.array(*[F.struct(F.lit(label).alias("m"), value(c).cast("double").alias("v")) for label, c in pairs])
    )
    return _rows(kpis.select(stacked.alias("_k")), F.lit("ALL"), F.col("_k.m"), F.col("_k.v"), category)


def _empty(spark) -> DataFrame:
    return spark.createDataFrame([], FEED)


def _missing_kpis(spark) -> DataFrame:
    # A missing KPI record reads as one record of absent values, shown as 0 where the feed defaults.
    columns = ["total_revenue", "avg_monthly_growth_pct"] + [c for _, c in CUSTOMER_KPIS]
    return spark.range(1).select(*[F.lit(None).cast("double").alias(c) for c in columns])


def revenue_block(clean: DataFrame, kpis: DataFrame | None = None) -> DataFrame:
    """'Monthly Revenue' per observed month, then 'Total Revenue' and 'Avg Monthly Growth %'."""
    kpis = kpis if kpis is not None else _missing_kpis(clean.sparkSession)
    months = clean.where(F.col("YearMonth").isNotNull()).groupBy("YearMonth").agg(F.sum("Revenue").alias("r"))
    return (
        _rows(months, F.col("YearMonth"), F.lit("Monthly Revenue"), F.col("r"), "Revenue")
        .unionByName(_kpi_rows(kpis, [("Total Revenue", "total_revenue")], "Revenue", True))
        .unionByName(_kpi_rows(kpis, [("Avg Monthly Growth %", "avg_monthly_growth_pct")], "Revenue", False))
    )


def customer_block(spark, kpis: DataFrame | None = None, rfm: DataFrame | None = None) -> DataFrame:
    """The six customer KPIs (0 if absent), then a 'Segment: <name>' count per present segment."""
    kpis = kpis if kpis is not None else _missing_kpis(spark)
    block = _kpi_rows(kpis, CUSTOMER_KPIS, "Customer", True)
    if rfm is not None:
        seg = segment_distribution(rfm)
        block = block.unionByName(
            _rows(seg, F.lit("ALL"), F.concat(F.lit("Segment: "), F.col("Segment")), F.col("Customers"), "Customer")
        )
    return block


def product_block(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` descriptions with the most revenue as 'Product Revenue: <Description>'."""
    products = top_descriptions(clean, n)
    label = F.concat(F.lit("Product Revenue: "), F.col("Description"))
    return _rows(products, F.lit("ALL"), label, F.col("Revenue"), "Product")


def country_block(clean: DataFrame) -> DataFrame:
    """Every non-null market as 'Country Revenue: <Country>'."""
    countries = clean.where(F.col("Country").isNotNull()).groupBy("Country").agg(F.sum("Revenue").alias("r"))
    label = F.concat(F.lit("Country Revenue: "), F.col("Country"))
    return _rows(countries, F.lit("ALL"), label, F.col("r"), "Geography")


def forecast_block(spark, forecast: DataFrame | None = None) -> DataFrame:
    """'Forecast Revenue' per forecast month; empty without a forecast."""
    if forecast is None:
        return _empty(spark)
    return _rows(forecast, F.col("YearMonth"), F.lit("Forecast Revenue"), F.col("ForecastRevenue"), "Forecast")


def dashboard_feed(
    clean: DataFrame,
    kpis: DataFrame | None = None,
    rfm: DataFrame | None = None,
    forecast: DataFrame | None = None,
    markets: DataFrame | None = None,
) -> DataFrame:
    """The five feed blocks stacked in order: Revenue, Customer, Product, Geography, Forecast.

    Months and markets are added up from ``markets``, the stored ``market_months`` of these lines, if there are any.
    ``clean`` is then read for its products alone, so the totals per description will do in its place.
    """
    spark = clean.sparkSession
    sold = clean if markets is None else markets
    blocks = [
        revenue_block(sold, kpis),
        customer_block(spark, kpis, rfm),
        product_block(clean),
        country_block(sold),
        forecast_block(spark, forecast),
    ]
    return reduce(DataFrame.unionByName, blocks)


def feed_order(feed: DataFrame) -> DataFrame:
    """The feed sorted by block as listed, then Period and Metric, for export."""
    block = F.array_position(F.array(*[F.lit(b) for b in FEED_BLOCKS]), F.col("Category"))
    return feed.orderBy(block, F.col("Period"), F.col("Metric"))


def feed_value_total(feed: DataFrame, periods: list[str] | None = None) -> DataFrame:
    """Sum of Value per (Category, Metric), never across metrics of different units."""
    chosen = feed if periods is None else feed.where(F.col("Period").isin(list(periods)))
    return chosen.groupBy("Category", "Metric").agg(
        half_even(F.sum("Value")).alias("Value"), F.count(F.lit(1)).alias("Rows")
    )


def business_report_figures(
    clean: DataFrame,
    kpis: DataFrame | None,
    rfm: DataFrame | None,
    metrics: DataFrame | None,
    forecast: DataFrame | None,
    markets: DataFrame | None = None,
) -> DataFrame:
    """One row with the figures the business report prints; a missing input reads as empty.

    ``clean`` and ``markets`` as in the feed.
    """
    spark = clean.sparkSession
    kpi_cols = [
        ("total_revenue", "decimal(28,2)"),
        ("total_orders", "bigint"),
        ("total_customers", "bigint"),
        ("avg_order_value", "double"),
        ("repeat_purchase_rate", "double"),
        ("customer_retention_rate", "double"),
    ]
    one = spark.range(1).select(F.lit(0).alias("_one"))
    if kpis is None:
        kpi_part = one.select(*[F.lit(None).cast(t).alias(c) for c, t in kpi_cols])
    else:
        kpi_part = one.join(kpis.select(*[F.col(c).cast(t).alias(c) for c, t in kpi_cols]), how="left").drop("_one")
    leaders = revenue_leaders(clean, markets).select(
        F.col("top_description").alias("top_product"),
        F.col("top_description_revenue").alias("top_product_revenue"),
        "top_country",
        "top_country_revenue",
    )
    if rfm is None:
        share = one.select(F.create_map().cast("map<string,double>").alias("segment_share"))
    else:
        share = segment_share_map(rfm).select(
            F.coalesce(F.col("segment_share"), F.create_map().cast("map<string,double>")).alias("segment_share")
        )
    if metrics is None:
        acc = one.select(*[F.lit(None).cast("double").alias(c) for c in ["mae", "rmse", "r2"]])
    else:
        acc = one.join(
            metrics.select(F.col("MAE").alias("mae"), F.col("RMSE").alias("rmse"), F.col("R2").alias("r2")),
            how="left",
        ).drop("_one")
    if forecast is None:
        fc = one.select(
            F.lit(0.0).alias("forecast_total"), F.lit("N/A").alias("forecast_first"), F.lit("N/A").alias("forecast_last")
        )
    else:
        fc = forecast.agg(
            half_even(F.coalesce(F.sum("ForecastRevenue"), F.lit(0.0))).alias("forecast_total"),
            F.coalesce(F.min("YearMonth"), F.lit("N/A")).alias("forecast_first"),
            F.coalesce(F.max("YearMonth"), F.lit("N/A")).alias("forecast_last"),
        )
    return kpi_part.crossJoin(leaders).crossJoin(share).crossJoin(acc).crossJoin(fc)


# Reference SQL (DuckDB) for the feed blocks computed from the clean lines alone.
FEED_COUNTRY_SQL = CLEAN_LINES_SQL + """
SELECT 'ALL' AS Period, 'Country Revenue: ' || Country AS Metric,
       round_even(CAST(sum(Revenue) AS DOUBLE) * 100, 0) / 100 AS Value, 'Geography' AS Category
FROM clean WHERE Country IS NOT NULL GROUP BY Country
"""

FEED_PRODUCT_SQL = CLEAN_LINES_SQL + """
SELECT 'ALL' AS Period, 'Product Revenue: ' || Description AS Metric,
       round_even(CAST(r AS DOUBLE) * 100, 0) / 100 AS Value, 'Product' AS Category
FROM (SELECT Description, sum(Revenue) AS r FROM clean GROUP BY Description ORDER BY r DESC, Description LIMIT 20)
"""
