"""Buying behaviour: which customers come back, which products sell together, which are returned."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import ratio
from tillroll.operators.cleaning import CLEAN_LINES_SQL, drop_duplicate_lines, is_cancelled
from tillroll.workspace import materialize

# Portions of the catalogue whose pairs are counted by different tasks, so that each holds the counts of one portion only.
PORTIONS = 8


def product_return_rates(raw: DataFrame) -> DataFrame:
    """Units sold and returned per product over the distinct raw lines; the rate is null without sales.

    Cancelled lines with a positive quantity are neither sold nor returned.
    """
    quantity = F.col("Quantity")
    units = (
        drop_duplicate_lines(raw)
        .groupBy("StockCode")
        .agg(
            F.coalesce(F.sum(F.when((quantity > 0) & ~is_cancelled(), quantity)), F.lit(0)).alias("SoldUnits"),
            F.coalesce(F.sum(F.when(quantity < 0, -quantity)), F.lit(0)).alias("ReturnedUnits"),
        )
    )
    return units.withColumn("ReturnRatePct", ratio(F.col("ReturnedUnits") * 100, F.col("SoldUnits")))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy in that month and in every later one, also where none does."""
    months = clean.where("InvoiceDate IS NOT NULL AND CustomerID IS NOT NULL").select("CustomerID", "YearMonth").distinct()
    # A customer has one row per month here, so the window holds a short list even for the largest account.
    cohort = F.min("YearMonth").over(Window.partitionBy("CustomerID"))
    active = materialize(
        months.withColumn("CohortMonth", cohort)
        .groupBy("CohortMonth", "YearMonth")
        .agg(F.count(F.lit(1)).alias("ActiveCustomers"))
    )
    first_day = lambda month: F.to_date(F.concat(month, F.lit("-01")))
    latest = active.agg(F.max("YearMonth").alias("_latest"))
    calendar = F.sequence(first_day(F.col("CohortMonth")), first_day(F.col("_latest")), F.expr("INTERVAL 1 MONTH"))
    grid = (
        active.where("YearMonth = CohortMonth")
        .crossJoin(F.broadcast(latest))
        .select("CohortMonth", F.col("ActiveCustomers").alias("CohortSize"), F.posexplode(calendar).alias("MonthsSince", "_day"))
        .withColumn("YearMonth", F.date_format("_day", "yyyy-MM"))
    )
    count = F.coalesce(F.col("ActiveCustomers"), F.lit(0))
    return grid.join(active, ["CohortMonth", "YearMonth"], "left").select(
        "CohortMonth",
        "YearMonth",
        "MonthsSince",
        "CohortSize",
        count.alias("ActiveCustomers"),
        ratio(count * 100, F.col("CohortSize")).alias("RetentionPct"),
    )


def bought_together(clean: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with both confidences and the lift.

    Each order becomes one row with its distinct products in order, so even the largest holds no more than the
    catalogue. A product pairs with those behind it. Pairs are counted in each task before they are shuffled; as a task
    would soon hold a count for most pairs of the catalogue, each of the ``PORTIONS`` of first products has tasks of its
    own. Tasks with fewer orders would hold less too, but each would shuffle its own counts of the common pairs.
    """
    basket = F.sort_array(F.collect_set("StockCode")).alias("Basket")
    orders = materialize(clean.where("InvoiceNo IS NOT NULL").groupBy("InvoiceNo").agg(basket).select("Basket"))
    firsts = orders.select("Basket", F.posexplode("Basket").alias("_at", "ProductA"))
    behind = F.slice("Basket", F.col("_at") + 2, F.size("Basket"))
    portion = F.pmod(F.xxhash64("ProductA"), F.lit(PORTIONS))
    portions = [firsts.where(portion == i).select("ProductA", F.explode(behind).alias("ProductB")) for i in range(PORTIONS)]
    pairs = reduce(DataFrame.unionByName, portions).groupBy("ProductA", "ProductB").agg(F.count(F.lit(1)).alias("Orders"))
    per_product = orders.select(F.explode("Basket").alias("StockCode")).groupBy("StockCode").agg(F.count(F.lit(1)).alias("n"))
    total = orders.agg(F.count(F.lit(1)).alias("_all"))
    counted = (
        pairs.join(per_product.select(F.col("StockCode").alias("ProductA"), F.col("n").alias("OrdersA")), "ProductA")
        .join(per_product.select(F.col("StockCode").alias("ProductB"), F.col("n").alias("OrdersB")), "ProductB")
        .crossJoin(F.broadcast(total))
    )
    both, a, b = (F.col(c).cast("double") for c in ("Orders", "OrdersA", "OrdersB"))
    return counted.select(
        "ProductA",
        "ProductB",
        "Orders",
        "OrdersA",
        "OrdersB",
        (both / a).alias("ConfidenceAB"),
        (both / b).alias("ConfidenceBA"),
        (both * F.col("_all") / (a * b)).alias("Lift"),
    )


# Reference SQL (DuckDB) for the three reports.
PRODUCT_RETURN_RATES_SQL = """
WITH lines AS (
  SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
  FROM invoice_lines
), units AS (
  SELECT StockCode,
         CAST(coalesce(sum(Quantity) FILTER (WHERE Quantity > 0 AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)), 0)
              AS BIGINT) AS SoldUnits,
         CAST(coalesce(-sum(Quantity) FILTER (WHERE Quantity < 0), 0) AS BIGINT) AS ReturnedUnits
  FROM lines GROUP BY StockCode
)
SELECT *, 100.0::DOUBLE * ReturnedUnits / nullif(SoldUnits, 0) AS ReturnRatePct FROM units
"""

COHORT_RETENTION_SQL = CLEAN_LINES_SQL + """,
firsts AS (SELECT CustomerID, min(date_trunc('month', InvoiceDate)) AS f FROM clean
           WHERE InvoiceDate IS NOT NULL GROUP BY CustomerID),
sizes AS (SELECT f, count(*) AS size FROM firsts GROUP BY f),
calendar AS (SELECT unnest(generate_series(min(f), (SELECT max(InvoiceDate) FROM clean), INTERVAL 1 MONTH)) AS m
             FROM firsts),
active AS (SELECT f, date_trunc('month', InvoiceDate) AS m, count(DISTINCT CustomerID) AS n
           FROM clean JOIN firsts USING (CustomerID) WHERE InvoiceDate IS NOT NULL GROUP BY ALL)
SELECT strftime(s.f, '%Y-%m'), strftime(c.m, '%Y-%m'), CAST(date_diff('month', s.f, c.m) AS INTEGER), s.size,
       coalesce(a.n, 0), 100.0::DOUBLE * coalesce(a.n, 0) / s.size
FROM sizes s JOIN calendar c ON c.m >= s.f LEFT JOIN active a ON a.f = s.f AND a.m = c.m
"""

BOUGHT_TOGETHER_SQL = CLEAN_LINES_SQL + """,
items AS (SELECT DISTINCT InvoiceNo, StockCode FROM clean WHERE InvoiceNo IS NOT NULL),
per AS (SELECT StockCode, count(*) AS n FROM items GROUP BY StockCode),
pairs AS (SELECT a.StockCode AS pa, b.StockCode AS pb, count(*) AS o
          FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY ALL)
SELECT pa, pb, o, x.n, y.n, o::DOUBLE / x.n, o::DOUBLE / y.n,
       o::DOUBLE * (SELECT count(DISTINCT InvoiceNo) FROM items) / (x.n::DOUBLE * y.n)
FROM pairs JOIN per x ON x.StockCode = pa JOIN per y ON y.StockCode = pb
"""
