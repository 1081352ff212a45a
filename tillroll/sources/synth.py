"""Seeded synthetic invoice lines for load tests, and a defect injector.

Every random draw is a hash of (seed, row identity, field tag) mapped to
[0, 1), so the same parameters give the same rows however Spark partitions
the work, and ``spark.range(n)`` spreads generation over the cluster.
Products are drawn from the catalogue by row number, markets by their share of
the weights; both are joined by key, so neither list has a size limit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.ranking import global_row_number, running_total
from tillroll.schemas import PRICE, RAW_COLUMNS
from tillroll.workspace import materialize

# Equal cells of [0, 1) that key the choice of a market by weight.
CELLS = 1024
_SCALE = float(1 << 53)


def uniform(seed: int, tag: str, *ident: Column) -> Column:
    """A deterministic draw in [0, 1) from a 64-bit hash of the seed, a tag and the row identity."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(tag), *ident)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / _SCALE


def _market_cells(country_mix: DataFrame) -> DataFrame:
    """Each market's share of [0, 1) as (_lo, _hi), once per cell that it touches.

    Weights are summed as decimals, so that neighbouring shares meet exactly.
    """
    weight = F.sum(F.col("Weight").cast("decimal(28,12)")).alias("_weight")
    markets = materialize(country_mix.groupBy("Country").agg(weight).where("Country IS NOT NULL AND _weight > 0"))
    total = markets.agg(F.sum("_weight").cast("double").alias("_all"))
    placed = running_total(markets, [F.col("Country")], F.col("_weight"), "_before").crossJoin(F.broadcast(total))
    shares = placed.select(
        "Country",
        (F.col("_before").cast("double") / F.col("_all")).alias("_lo"),
        ((F.col("_before") + F.col("_weight")).cast("double") / F.col("_all")).alias("_hi"),
    )
    first, last = F.floor(F.col("_lo") * CELLS), F.least(F.floor(F.col("_hi") * CELLS), F.lit(CELLS - 1))
    return shares.withColumn("_cell", F.explode(F.sequence(first, last)))


def synth_transactions(
    spark: SparkSession,
    product_pool: DataFrame,
    country_mix: DataFrame,
    n: int,
    seed: int = 42,
    start: str = "2022-01-01",
    end: str = "2023-12-31",
    first_invoice: int = 536365,
    customers: int = 1500,
    first_customer: int = 10000,
    cancel_rate: float = 0.02,
    peak_share: float = 0.30,
) -> DataFrame:
    """Exactly ``n`` synthetic lines in the eight raw columns, with no nulls."""
    products = materialize(product_pool.select("StockCode", "Description", "ListPrice"))
    pool_size = products.count()
    if pool_size == 0:
        raise ValueError("product_pool is empty")
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in products.columns]
    catalogue = global_row_number(products, filled, "_p").withColumn("_p", F.col("_p") - 1)
    days = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1
    invoice_pool = max(1, int(n * 0.45))
    rid = F.col("id")

    def u(tag: str) -> Column:
        return uniform(seed, tag, rid)

    base = spark.range(n).select(
        rid,
        F.floor(u("product") * pool_size).cast("bigint").alias("_p"),
        F.floor(u("invoice") * invoice_pool).cast("bigint").alias("_inv"),
        F.date_add(F.lit(start).cast("date"), F.floor(u("day") * days).cast("int")).alias("_day"),
        (u("peak") < peak_share).alias("_peak"),
        (F.lit(10) + F.floor(u("peak_month") * 3)).cast("int").alias("_pm"),
        (F.lit(1) + F.floor(u("peak_day") * 28)).cast("int").alias("_pd"),
        (F.lit(0.8) + F.lit(0.4) * u("price")).alias("_factor"),
        (F.lit(1) + F.floor(u("quantity") * 49)).cast("bigint").alias("Quantity"),
        (F.lit(first_customer) + F.floor(u("customer") * customers)).cast("bigint").cast("string").alias("CustomerID"),
        u("country").alias("_u"),
        F.floor(u("country") * CELLS).alias("_cell"),
    )
    cancelled = uniform(seed, "cancel", F.col("_inv")) < cancel_rate
    number = (F.lit(first_invoice) + F.col("_inv")).cast("string")
    day = F.when(F.col("_peak"), F.make_date(F.year("_day"), F.col("_pm"), F.col("_pd"))).otherwise(F.col("_day"))
    lines = base.join(catalogue, "_p").join(_market_cells(country_mix), "_cell").where("_lo <= _u AND _u < _hi")
    return lines.select(
        F.when(cancelled, F.concat(F.lit("C"), number)).otherwise(number).alias("InvoiceNo"),
        "StockCode",
        "Description",
        "Quantity",
        day.cast("timestamp_ntz").alias("InvoiceDate"),
        F.round(F.col("ListPrice").cast("double") * F.col("_factor"), 2).cast(PRICE).alias("UnitPrice"),
        "CustomerID",
        "Country",
    )


def inject_defects(
    df: DataFrame,
    seed: int = 7,
    missing_customer: float = 0.08,
    missing_description: float = 0.03,
    negated_quantity: float = 0.04,
    bad_price: float = 0.02,
    copies: float = 0.03,
    chunk_rows: int = 1_000_000,
) -> DataFrame:
    """Corrupt each row independently at the given rates, then append copies of ~``copies`` of the rows.

    A row's identity is its content plus its occurrence number among equal
    rows (equal rows are interchangeable, so numbering them in any order
    gives the same multiset), which keeps the result independent of
    partitioning without a global row number.
    """
    content = [F.col(c) for c in RAW_COLUMNS]
    # Equal rows are counted (partial aggregation, so a line copied very many
    # times is combined in every map task) and numbered 0..count-1 again. The
    # numbers of a large group are made in chunks spread over tasks, so no
    # task regenerates a whole hot group.
    grouped = df.select(*RAW_COLUMNS).groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    chunks = grouped.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / chunk_rows).cast("bigint")))
    ).repartition(*content, F.col("_chunk"))
    first = F.col("_chunk") * chunk_rows
    last = F.least(F.col("_n"), first + chunk_rows) - 1
    keyed = chunks.select(*RAW_COLUMNS, F.explode(F.sequence(first, last)).alias("_k"))
    ident = [*content, F.col("_k")]

    def u(tag: str) -> Column:
        return uniform(seed, tag, *ident)

    price = F.when(u("price_sign") < 0.5, F.lit(0)).otherwise(F.lit(-0.01)).cast(PRICE)
    corrupted = keyed.select(
        "InvoiceNo",
        "StockCode",
        F.when(u("description") < missing_description, F.lit(None)).otherwise(F.col("Description")).alias("Description"),
        F.when(u("quantity") < negated_quantity, -F.col("Quantity")).otherwise(F.col("Quantity")).alias("Quantity"),
        "InvoiceDate",
        F.when(u("price") < bad_price, price).otherwise(F.col("UnitPrice")).alias("UnitPrice"),
        F.when(u("customer") < missing_customer, F.lit(None)).otherwise(F.col("CustomerID")).alias("CustomerID"),
        "Country",
        (u("copy") < copies).alias("_copy"),
    )
    out = corrupted.drop("_copy")
    return out.unionByName(corrupted.where("_copy").drop("_copy"))
