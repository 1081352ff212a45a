"""Products across their stock codes and prices: one id per product, and how strongly sales react to the price."""

from __future__ import annotations

import re
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.components import components
from tillroll.functions.money import ratio
from tillroll.operators.cleaning import CLEAN_LINES_SQL, drop_duplicate_lines
from tillroll.workspace import materialize

# The characters that Unicode counts as white space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Folded descriptions that name no product.
NAMELESS = ["", "unknown product"]


def fold_name(text: str | None) -> str | None:
    """A description without differences of case, spacing and Unicode form."""
    if text is None:
        return None
    return WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", text).lower()).strip(" ")


def product_identity(raw: DataFrame) -> DataFrame:
    """The product behind every stock code: codes sold under the same description are one product, also over other codes.

    A product is named by its smallest code, and described by the folded description on most of its distinct lines (the
    smallest of equals). Null, empty and placeholder descriptions join nothing. Further lines can join products but never
    split one.
    """

    @F.arrow_udf("string")
    def folded(texts: pa.Array) -> pa.Array:
        return pa.array([fold_name(text) for text in texts.to_pylist()], pa.string())

    # Folding needs Python, so each code's descriptions are counted first and folded once.
    described = drop_duplicate_lines(raw).groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("lines"))
    names = materialize(described.select("StockCode", "lines", folded("Description").alias("name")))
    real = names.where(F.col("name").isNotNull() & ~F.col("name").isin(NAMELESS))
    first = real.groupBy("name").agg(F.min("StockCode").alias("b"))
    links = real.join(first, "name").select(F.col("StockCode").alias("a"), "b")
    joined = components(links).select(F.col("node").alias("StockCode"), "component")
    codes = names.select("StockCode").distinct().join(joined, "StockCode", "left")
    codes = materialize(codes.select("StockCode", F.coalesce("component", "StockCode").alias("ProductId")))
    sizes = codes.groupBy("ProductId").agg(F.count(F.lit(1)).alias("Codes"))
    used = real.join(codes, "StockCode").groupBy("ProductId", "name").agg(F.sum("lines").alias("lines"))
    best = used.groupBy("ProductId").agg(F.min_by("name", F.struct(-F.col("lines"), F.col("name"))).alias("ProductName"))
    return codes.join(sizes, "ProductId").join(best, "ProductId", "left").select("StockCode", "ProductId", "Codes", "ProductName")


def price_sensitivity(clean: DataFrame) -> DataFrame:
    """Price elasticity of every product: by how many percent a line's units change when the price is 1% higher.

    Slope of ln Quantity on ln UnitPrice within the months, so seasons and general price rises don't enter. The slope is
    null if no month has two prices, and its standard error also if the lines leave no degree of freedom. Lines of equal
    price and quantity are counted first, so even a bestseller's month is a short list.
    """
    sold = clean.where("YearMonth IS NOT NULL").groupBy("StockCode", "YearMonth", "UnitPrice", "Quantity").agg(F.count(F.lit(1)).alias("n"))
    month, n = Window.partitionBy("StockCode", "YearMonth"), F.col("n")

    def centred(column: str) -> Column:
        log = F.ln(F.col(column).cast("double"))
        differs = F.min(column).over(month) < F.max(column).over(month)
        return F.when(differs, log - F.sum(n * log).over(month) / F.sum(n).over(month)).otherwise(0.0)

    points = materialize(sold.select("StockCode", "YearMonth", "n", centred("UnitPrice").alias("x"), centred("Quantity").alias("y")))
    x, y = F.col("x"), F.col("y")
    fits = points.groupBy("StockCode").agg(
        F.sum(n).alias("Lines"), F.count_distinct("YearMonth").alias("months"), F.sum(n * x * x).alias("spread"), F.sum(n * x * y).alias("common")
    )
    fits = fits.withColumn("Elasticity", ratio(F.col("common"), F.col("spread")))
    missed = points.join(fits.where("Elasticity IS NOT NULL").select("StockCode", "Elasticity"), "StockCode")
    missed = missed.groupBy("StockCode").agg(F.sum(n * F.pow(y - F.col("Elasticity") * x, 2)).alias("missed"))
    error = F.sqrt(ratio(ratio(F.col("missed"), F.col("Lines") - F.col("months") - 1), F.col("spread")))
    return fits.join(missed, "StockCode", "left").select("StockCode", "Lines", "Elasticity", error.alias("StdError"))


# Reference SQL (DuckDB): the slope over lines centred in their months, and its error from the residuals themselves.
PRICE_SENSITIVITY_SQL = CLEAN_LINES_SQL + """,
logs AS (SELECT StockCode, YearMonth, UnitPrice, ln(UnitPrice::DOUBLE) AS x, ln(Quantity::DOUBLE) AS y
         FROM clean WHERE YearMonth IS NOT NULL),
centred AS (SELECT StockCode, YearMonth, x - avg(x) OVER m AS x, y - avg(y) OVER m AS y,
                   min(UnitPrice) OVER m < max(UnitPrice) OVER m AS varied
            FROM logs WINDOW m AS (PARTITION BY StockCode, YearMonth)),
slopes AS (SELECT StockCode, count(*) AS n, count(DISTINCT YearMonth) AS months, bool_or(varied) AS varied,
                  sum(x * x) FILTER (WHERE varied) AS s, sum(x * y) FILTER (WHERE varied) / nullif(sum(x * x) FILTER (WHERE varied), 0) AS b
           FROM centred GROUP BY StockCode),
rest AS (SELECT StockCode, sum((y - b * CASE WHEN c.varied THEN x ELSE 0 END) ** 2) AS r
         FROM centred c JOIN slopes USING (StockCode) GROUP BY StockCode)
SELECT StockCode, n, b, CASE WHEN b IS NOT NULL AND n - months - 1 > 0 THEN sqrt(r / (n - months - 1) / s) END
FROM slopes JOIN rest USING (StockCode)
"""
