"""The ten SQL-style business reports over clean lines and the customer tables.

Money in these reports is rounded half away from zero (``half_up``), as SQL
``ROUND`` does. Columns named ``AvgOrderRevenue`` or ``AvgOrderValue`` in the
monthly, country and weekday reports are means per *line*, as the reports
have always defined them; ``monthly_order_value`` gives the true revenue per
distinct invoice. Null group keys form their own group here.

Each report aggregates before it joins or ranks, so a join or a top-k only
ever touches one row per group.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_mean, half_up, ratio
from tillroll.functions.ranking import top_k
from tillroll.functions.timeparts import fractional_days
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.operators.kpis import CUSTOMER_SUMMARY_CTE, main_markets
from tillroll.operators.rfm import RFM_SEGMENTS_SQL



def _orders():
    """Distinct non-null invoices."""
    return F.count_distinct("InvoiceNo")


def _line_mean(col: str = "Revenue"):
    return half_up(exact_mean(col))


def customer_leaderboard(clean: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` customers by lifetime revenue with main market, orders, items and line mean.

    The main market is the customer's most frequent country (ties to the
    smallest name), the same rule as the customer summary, looked up for the
    ``n`` customers only.
    """
    per_customer = clean.groupBy("CustomerID").agg(
        F.sum("Revenue").alias("LifetimeRevenue"),
        _orders().alias("TotalOrders"),
        F.sum("Quantity").alias("TotalItemsBought"),
        _line_mean().alias("AvgOrderRevenue"),
        F.min("InvoiceDate").alias("FirstPurchase"),
        F.max("InvoiceDate").alias("LastPurchase"),
    )
    top = top_k(per_customer, n, [F.col("LifetimeRevenue").desc(), F.col("CustomerID").asc()])
    rest = [c for c in top.columns if c not in ("Rank", "CustomerID")]
    return top.join(main_markets(clean), "CustomerID", "left").select("Rank", "CustomerID", "Country", *rest).orderBy("Rank")


def product_leaderboard(clean: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` (StockCode, Description) groups by revenue, with orders, units and mean unit price."""
    per_product = clean.groupBy("StockCode", "Description").agg(
        F.sum("Revenue").alias("TotalRevenue"),
        _orders().alias("TotalOrders"),
        F.sum("Quantity").alias("TotalUnitsSold"),
        half_up(exact_mean("UnitPrice")).alias("AvgUnitPrice"),
    )
    return top_k(
        per_product,
        n,
        [F.col("TotalRevenue").desc(), F.col("StockCode").asc(), F.col("Description").asc()],
    )


def monthly_summary(clean: DataFrame) -> DataFrame:
    """Per YearMonth: distinct orders and customers, items sold, revenue and mean line revenue."""
    return (
        clean.groupBy("YearMonth")
        .agg(
            _orders().alias("TotalOrders"),
            F.count_distinct("CustomerID").alias("UniqueCustomers"),
            F.sum("Quantity").alias("TotalItemsSold"),
            F.sum("Revenue").alias("MonthlyRevenue"),
            _line_mean().alias("AvgOrderRevenue"),
        )
        .orderBy("YearMonth")
    )


def country_summary(clean: DataFrame) -> DataFrame:
    """Per line country: customers, orders, revenue, mean line revenue and share of all revenue.

    The grand total is a window over the (few) country groups, so the lines
    are scanned once.
    """
    per_country = clean.groupBy("Country").agg(
        F.count_distinct("CustomerID").alias("UniqueCustomers"),
        _orders().alias("TotalOrders"),
        F.sum("Revenue").alias("TotalRevenue"),
        _line_mean().alias("AvgOrderValue"),
    )
    total = F.sum("TotalRevenue").over(Window.partitionBy())
    return per_country.withColumn(
        "RevenueSharePct", half_up(ratio(F.col("TotalRevenue") * 100, total))
    ).orderBy(F.col("TotalRevenue").desc(), F.col("Country").asc())


def customer_lifetime_value(customers: DataFrame, rfm: DataFrame, n: int = 50) -> DataFrame:
    """Top ``n`` customers by past revenue with tenure, revenue per 30 days of tenure and segment."""
    top = top_k(
        customers, n, [F.col("TotalRevenue").desc(), F.col("CustomerID").asc()]
    )
    rate = F.when(
        F.col("TenureDays") > 0,
        half_up(F.col("TotalRevenue").cast("double") * 30.0 / F.col("TenureDays").cast("double")),
    ).otherwise(F.lit(0.0))
    # Only the n leaders' segments are needed: filter the RFM table by a broadcast of n ids first.
    segments = rfm.select("CustomerID", "Segment").join(F.broadcast(top.select("CustomerID")), "CustomerID", "left_semi")
    return (
        top.join(segments, "CustomerID", "left")
        .select(
            "Rank",
            "CustomerID",
            "Country",
            "TotalOrders",
            F.col("TotalRevenue").alias("CLV"),
            "AvgOrderValue",
            "TenureDays",
            rate.alias("MonthlyValueRate"),
            F.coalesce(F.col("Segment"), F.lit("Unscored")).alias("RFM_Segment"),
        )
        .orderBy("Rank")
    )


def repeat_customers(customers: DataFrame) -> DataFrame:
    """Every customer with more than one order, most orders first."""
    return (
        customers.where(F.col("TotalOrders") > 1)
        .select(
            "CustomerID",
            "Country",
            "TotalOrders",
            "TotalRevenue",
            "FirstPurchase",
            "LastPurchase",
            "TenureDays",
        )
        .orderBy(F.col("TotalOrders").desc(), F.col("CustomerID").asc())
    )


def monthly_order_value(clean: DataFrame) -> DataFrame:
    """Per YearMonth: distinct orders, revenue and revenue per distinct order."""
    return (
        clean.groupBy("YearMonth")
        .agg(_orders().alias("TotalOrders"), F.sum("Revenue").alias("TotalRevenue"))
        .withColumn("AvgOrderValue", half_up(ratio(F.col("TotalRevenue"), F.col("TotalOrders"))))
        .orderBy("YearMonth")
    )


def weekday_summary(clean: DataFrame) -> DataFrame:
    """Per weekday name of the invoice time: distinct orders, revenue and mean line revenue."""
    return (
        clean.groupBy("OrderDayOfWeek")
        .agg(
            _orders().alias("TotalOrders"),
            F.sum("Revenue").alias("TotalRevenue"),
            _line_mean().alias("AvgOrderValue"),
        )
        .orderBy(F.col("TotalRevenue").desc(), F.col("OrderDayOfWeek").asc())
    )


def monthly_country_revenue(clean: DataFrame) -> DataFrame:
    """Revenue, lines, distinct orders and distinct customers per (YearMonth, Country) cell."""
    return clean.groupBy("YearMonth", "Country").agg(
        F.sum("Revenue").alias("Revenue"),
        F.count(F.lit(1)).alias("Lines"),
        _orders().alias("Orders"),
        F.count_distinct("CustomerID").alias("Customers"),
    )


def utc_now_text() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def slow_moving_products(
    clean: DataFrame, as_of: str | None = None, min_days: float = 90.0, n: int = 30
) -> DataFrame:
    """The ``n`` stalest products not sold for more than ``min_days`` days before ``as_of``.

    ``as_of`` is a zone-less timestamp text; it defaults to the current UTC time.
    """
    ref = F.to_timestamp_ntz(F.lit(as_of or utc_now_text()))
    per_product = (
        clean.groupBy("StockCode", "Description")
        .agg(F.sum("Revenue").alias("TotalRevenue"), F.max("InvoiceDate").alias("LastSaleDate"))
        .withColumn("DaysSinceLastSale", fractional_days(F.col("LastSaleDate"), ref))
        .where(F.col("DaysSinceLastSale") > min_days)
    )
    return top_k(
        per_product,
        n,
        [F.col("DaysSinceLastSale").desc(), F.col("StockCode").asc(), F.col("Description").asc()],
    )


# Reference SQL (DuckDB) for the reports over clean lines.
MONTHLY_SUMMARY_SQL = CLEAN_LINES_SQL + """
SELECT YearMonth,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS UniqueCustomers,
       CAST(sum(Quantity) AS BIGINT) AS TotalItemsSold,
       CAST(sum(Revenue) AS DECIMAL(28,2)) AS MonthlyRevenue,
       round(CAST(sum(Revenue) AS DOUBLE) / count(Revenue) * 100) / 100 AS AvgOrderRevenue
FROM clean GROUP BY YearMonth ORDER BY YearMonth
"""

MONTHLY_ORDER_VALUE_SQL = CLEAN_LINES_SQL + """
SELECT YearMonth,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders,
       CAST(sum(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
       round(CAST(sum(Revenue) AS DOUBLE) / nullif(count(DISTINCT InvoiceNo), 0) * 100) / 100
         AS AvgOrderValue
FROM clean GROUP BY YearMonth ORDER BY YearMonth
"""

WEEKDAY_SUMMARY_SQL = CLEAN_LINES_SQL + """
SELECT OrderDayOfWeek,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders,
       CAST(sum(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
       round(CAST(sum(Revenue) AS DOUBLE) / count(Revenue) * 100) / 100 AS AvgOrderValue
FROM clean GROUP BY OrderDayOfWeek ORDER BY TotalRevenue DESC
"""

COUNTRY_SUMMARY_SQL = CLEAN_LINES_SQL + """
SELECT Country,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS UniqueCustomers,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders,
       CAST(sum(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
       round(CAST(sum(Revenue) AS DOUBLE) / count(Revenue) * 100) / 100 AS AvgOrderValue,
       round(CAST(sum(Revenue) * 100 AS DOUBLE)
             / nullif(CAST((SELECT sum(Revenue) FROM clean) AS DOUBLE), 0) * 100) / 100
         AS RevenueSharePct
FROM clean GROUP BY Country ORDER BY TotalRevenue DESC
"""

PRODUCT_LEADERBOARD_SQL = CLEAN_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY sum(Revenue) DESC, StockCode, Description) AS INTEGER) AS Rank,
       StockCode, Description,
       CAST(sum(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders,
       CAST(sum(Quantity) AS BIGINT) AS TotalUnitsSold,
       round(CAST(sum(UnitPrice) AS DOUBLE) / count(UnitPrice) * 100) / 100 AS AvgUnitPrice
FROM clean GROUP BY StockCode, Description
ORDER BY Rank LIMIT 20
"""

CUSTOMER_LEADERBOARD_SQL = CLEAN_LINES_SQL + """,
country_counts AS (
  SELECT CustomerID, Country, count(*) AS n FROM clean WHERE Country IS NOT NULL
  GROUP BY CustomerID, Country
), main_country AS (
  SELECT CustomerID, Country FROM (
    SELECT CustomerID, Country,
           row_number() OVER (PARTITION BY CustomerID ORDER BY n DESC, Country) AS k
    FROM country_counts) WHERE k = 1
), per_customer AS (
  SELECT CustomerID,
         CAST(sum(Revenue) AS DECIMAL(28,2)) AS LifetimeRevenue,
         CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders,
         CAST(sum(Quantity) AS BIGINT) AS TotalItemsBought,
         round(CAST(sum(Revenue) AS DOUBLE) / count(Revenue) * 100) / 100 AS AvgOrderRevenue,
         min(InvoiceDate) AS FirstPurchase, max(InvoiceDate) AS LastPurchase
  FROM clean GROUP BY CustomerID
)
SELECT CAST(row_number() OVER (ORDER BY p.LifetimeRevenue DESC, p.CustomerID) AS INTEGER) AS Rank,
       p.CustomerID, m.Country, p.LifetimeRevenue, p.TotalOrders, p.TotalItemsBought,
       p.AvgOrderRevenue, p.FirstPurchase, p.LastPurchase
FROM per_customer p LEFT JOIN main_country m USING (CustomerID)
ORDER BY Rank LIMIT 10
"""

SLOW_MOVING_PRODUCTS_SQL = CLEAN_LINES_SQL + """,
per_product AS (
  SELECT StockCode, Description, CAST(sum(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
         max(InvoiceDate) AS LastSaleDate,
         epoch_us(TIMESTAMP '2025-01-01 00:00:00' - max(InvoiceDate)) / 86400000000.0
           AS DaysSinceLastSale
  FROM clean GROUP BY StockCode, Description
)
SELECT CAST(row_number() OVER (ORDER BY DaysSinceLastSale DESC, StockCode, Description) AS INTEGER)
         AS Rank, StockCode, Description, TotalRevenue, LastSaleDate, DaysSinceLastSale
FROM per_product WHERE DaysSinceLastSale > 90
ORDER BY Rank LIMIT 30
"""

MONTHLY_COUNTRY_REVENUE_SQL = CLEAN_LINES_SQL + """
SELECT YearMonth, Country, CAST(sum(Revenue) AS DECIMAL(28,2)) AS Revenue,
       CAST(count(*) AS BIGINT) AS Lines,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Orders,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS Customers
FROM clean GROUP BY YearMonth, Country
"""

REPEAT_CUSTOMERS_SQL = CLEAN_LINES_SQL + CUSTOMER_SUMMARY_CTE + """
SELECT CustomerID, Country, TotalOrders, TotalRevenue, FirstPurchase, LastPurchase, TenureDays
FROM customer_summary WHERE TotalOrders > 1
"""

TOP_CUSTOMERS_SQL = CLEAN_LINES_SQL + CUSTOMER_SUMMARY_CTE + """
SELECT CAST(row_number() OVER (ORDER BY TotalRevenue DESC, CustomerID) AS INTEGER) AS Rank,
       CustomerID, TotalRevenue, TotalOrders, Country
FROM customer_summary ORDER BY Rank LIMIT 10
"""

CUSTOMER_LIFETIME_VALUE_SQL = RFM_SEGMENTS_SQL + CUSTOMER_SUMMARY_CTE + """
SELECT CAST(row_number() OVER (ORDER BY c.TotalRevenue DESC, c.CustomerID) AS INTEGER) AS Rank,
       c.CustomerID, c.Country, c.TotalOrders, c.TotalRevenue AS CLV, c.AvgOrderValue, c.TenureDays,
       CASE WHEN c.TenureDays > 0
            THEN round(CAST(c.TotalRevenue AS DOUBLE) * 30 / c.TenureDays * 100) / 100
            ELSE 0.0 END AS MonthlyValueRate,
       coalesce(r.Segment, 'Unscored') AS RFM_Segment
FROM customer_summary c LEFT JOIN rfm r USING (CustomerID)
ORDER BY Rank LIMIT 50
"""

SEGMENT_BY_COUNTRY_SQL = RFM_SEGMENTS_SQL + CUSTOMER_SUMMARY_CTE + """
SELECT c.Country, r.Segment, CAST(count(*) AS BIGINT) AS Customers,
       CAST(sum(r.Monetary) AS DECIMAL(28,2)) AS Revenue
FROM rfm r LEFT JOIN customer_summary c USING (CustomerID)
GROUP BY c.Country, r.Segment
"""
