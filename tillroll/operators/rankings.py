"""Top-k rankings of products, descriptions, markets and customers.

Every ranking sorts by revenue descending and breaks ties by the group key
ascending (strings by code point), so results never depend on partitioning.
Groups are summed with a partial-aggregated shuffle first; the top-k then
runs over one row per group (``TakeOrderedAndProject``), never over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import exact_mean, half_even
from tillroll.functions.ranking import top_k
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.schemas import MONEY_SUM


def _revenue_by(clean: DataFrame, keys: list[str]) -> DataFrame:
    return clean.groupBy(*keys).agg(F.sum("Revenue").cast(MONEY_SUM).alias("Revenue"))


def description_totals(clean: DataFrame) -> DataFrame:
    """Revenue per description, from which descriptions are ranked as they are from the lines."""
    return _revenue_by(clean, ["Description"])


def top_products(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` (StockCode, Description) groups with the most revenue."""
    keys = ["StockCode", "Description"]
    return top_k(_revenue_by(clean, keys), n, [F.col("Revenue").desc(), *map(F.col, keys)])


def top_descriptions(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` descriptions with the most revenue, grouped by description text alone."""
    return top_k(
        _revenue_by(clean, ["Description"]), n, [F.col("Revenue").desc(), F.col("Description")]
    )


def top_countries(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` markets with the most revenue; lines without a market are left out."""
    per_country = _revenue_by(clean.where(F.col("Country").isNotNull()), ["Country"])
    return top_k(per_country, n, [F.col("Revenue").desc(), F.col("Country")])


def top_customers(customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest lifetime revenue (from the customer summary)."""
    cols = customers.select("CustomerID", "TotalRevenue", "TotalOrders", "Country")
    return top_k(cols, n, [F.col("TotalRevenue").desc(), F.col("CustomerID")])


def top_product_details(clean: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` (StockCode, Description) groups with units sold and the unweighted mean unit price."""
    per_product = clean.groupBy("StockCode", "Description").agg(
        F.sum("Revenue").cast(MONEY_SUM).alias("TotalRevenue"),
        F.sum("Quantity").cast("bigint").alias("UnitsSold"),
        half_even(exact_mean("UnitPrice")).alias("AvgPrice"),
    )
    return top_k(
        per_product, n, [F.col("TotalRevenue").desc(), F.col("StockCode"), F.col("Description")]
    )


def top_champions(rfm: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` Champions with the highest monetary value, with all their RFM columns."""
    champions = rfm.where(F.col("Segment") == "Champions")
    return top_k(champions, n, [F.col("Monetary").desc(), F.col("CustomerID")])


def _leader(per_key: DataFrame, key: str, prefix: str) -> DataFrame:
    """The key with the largest revenue (ties to the smaller key) as one row; ('N/A', 0) if none.

    ``min_by`` over (-revenue, key) is a global aggregate with a partial step,
    and a global aggregate yields its one row even on empty input.
    """
    best = per_key.agg(
        F.min_by(F.struct(F.col(key), F.col("Revenue")), F.struct(-F.col("Revenue"), F.col(key))).alias("_b")
    )
    return best.select(
        F.coalesce(F.col("_b").getField(key), F.lit("N/A")).alias(prefix),
        F.coalesce(F.col("_b").getField("Revenue"), F.lit(0)).cast(MONEY_SUM).alias(f"{prefix}_revenue"),
    )


def revenue_leaders(clean: DataFrame, markets: DataFrame | None = None) -> DataFrame:
    """The best-selling description and the best market, each with its revenue.

    Markets are added up from ``markets``, the stored ``market_months`` of these lines, if there are any.
    """
    sold = clean if markets is None else markets
    desc = _leader(_revenue_by(clean, ["Description"]), "Description", "top_description")
    country = _leader(
        _revenue_by(sold.where(F.col("Country").isNotNull()), ["Country"]), "Country", "top_country"
    )
    return desc.crossJoin(country)


def top_product_revenue(clean: DataFrame) -> DataFrame:
    """The largest revenue total of any single description; null without lines."""
    return _revenue_by(clean, ["Description"]).agg(
        F.max("Revenue").cast(MONEY_SUM).alias("TopProductRevenue")
    )


# Reference SQL (DuckDB) for the rankings, over the clean-lines common table expression.
TOP_PRODUCTS_SQL = CLEAN_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, StockCode, Description) AS INTEGER) AS Rank,
       StockCode, Description, Revenue
FROM (SELECT StockCode, Description, CAST(sum(Revenue) AS DECIMAL(28,2)) AS Revenue
      FROM clean GROUP BY StockCode, Description)
ORDER BY Rank LIMIT 10
"""

TOP_DESCRIPTIONS_SQL = CLEAN_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, Description) AS INTEGER) AS Rank,
       Description, Revenue
FROM (SELECT Description, CAST(sum(Revenue) AS DECIMAL(28,2)) AS Revenue FROM clean GROUP BY Description)
ORDER BY Rank LIMIT 20
"""

TOP_COUNTRIES_SQL = CLEAN_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, Country) AS INTEGER) AS Rank, Country, Revenue
FROM (SELECT Country, CAST(sum(Revenue) AS DECIMAL(28,2)) AS Revenue
      FROM clean WHERE Country IS NOT NULL GROUP BY Country)
ORDER BY Rank LIMIT 10
"""

TOP_PRODUCT_DETAILS_SQL = CLEAN_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY TotalRevenue DESC, StockCode, Description) AS INTEGER) AS Rank,
       StockCode, Description, TotalRevenue, UnitsSold, AvgPrice
FROM (SELECT StockCode, Description, CAST(sum(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
             CAST(sum(Quantity) AS BIGINT) AS UnitsSold,
             round_even(CAST(sum(UnitPrice) AS DOUBLE) / count(UnitPrice) * 100, 0) / 100 AS AvgPrice
      FROM clean GROUP BY StockCode, Description)
ORDER BY Rank LIMIT 10
"""

REVENUE_LEADERS_SQL = CLEAN_LINES_SQL + """
, d AS (SELECT Description, sum(Revenue) AS r FROM clean GROUP BY Description),
c AS (SELECT Country, sum(Revenue) AS r FROM clean WHERE Country IS NOT NULL GROUP BY Country)
SELECT coalesce((SELECT Description FROM d ORDER BY r DESC, Description LIMIT 1), 'N/A') AS top_description,
       CAST(coalesce((SELECT r FROM d ORDER BY r DESC, Description LIMIT 1), 0) AS DECIMAL(28,2))
         AS top_description_revenue,
       coalesce((SELECT Country FROM c ORDER BY r DESC, Country LIMIT 1), 'N/A') AS top_country,
       CAST(coalesce((SELECT r FROM c ORDER BY r DESC, Country LIMIT 1), 0) AS DECIMAL(28,2))
         AS top_country_revenue
"""

TOP_PRODUCT_REVENUE_SQL = CLEAN_LINES_SQL + """
SELECT CAST(max(r) AS DECIMAL(28,2)) AS TopProductRevenue
FROM (SELECT sum(Revenue) AS r FROM clean GROUP BY Description)
"""
