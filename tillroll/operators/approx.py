"""Approximate aggregates with stated error bounds, for line tables too large for exact answers.

* ``approx_monthly_customers``: HyperLogLog++ distinct counts (relative
  standard error 1%); months whose estimate is small are recounted exactly,
  so counts below the threshold are always exact.
* ``approx_revenue_quantiles``: Greenwald-Khanna quantiles
  (``percentile_approx``) with rank error at most n / accuracy.
* ``approx_top_products``: a weighted Misra-Gries summary per partition
  (bounded by ``k`` counters), merged by a group-by. Each estimate
  undercounts the true sum by at most T / (k + 1), T the total revenue.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.ranking import top_k
from tillroll.schemas import MONEY_SUM
from tillroll.workspace import materialize

QUANTILE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_monthly_customers(
    clean: DataFrame, rsd: float = 0.01, exact_below: int = 200
) -> DataFrame:
    """Per YearMonth: exact revenue and estimated distinct customers and orders.

    Estimates under ``exact_below`` (set well above 100, beyond the sketch's
    error) are replaced by exact counts over those months only, found with a
    semi join on the few small months.
    """
    est = materialize(
        clean.groupBy("YearMonth").agg(
            F.sum("Revenue").cast(MONEY_SUM).alias("Revenue"),
            F.approx_count_distinct("CustomerID", rsd).alias("_c"),
            F.approx_count_distinct("InvoiceNo", rsd).alias("_o"),
        )
    )
    small = est.where((F.col("_c") < exact_below) | (F.col("_o") < exact_below)).select("YearMonth")
    if small.isEmpty():
        return est.select(
            "YearMonth", "Revenue", F.col("_c").alias("ApproxCustomers"), F.col("_o").alias("ApproxOrders")
        )
    exact = (
        clean.join(F.broadcast(small), clean["YearMonth"].eqNullSafe(small["YearMonth"]), "left_semi")
        .groupBy("YearMonth")
        .agg(
            F.count_distinct("CustomerID").alias("_ec"),
            F.count_distinct("InvoiceNo").alias("_eo"),
        )
    )
    joined = est.join(exact, est["YearMonth"].eqNullSafe(exact["YearMonth"]), "left").select(
        est["YearMonth"], "Revenue", "_c", "_o", "_ec", "_eo"
    )
    return joined.select(
        "YearMonth",
        "Revenue",
        F.when(F.col("_c") < exact_below, F.col("_ec")).otherwise(F.col("_c")).cast("bigint").alias("ApproxCustomers"),
        F.when(F.col("_o") < exact_below, F.col("_eo")).otherwise(F.col("_o")).cast("bigint").alias("ApproxOrders"),
    )


def approx_revenue_quantiles(
    clean: DataFrame, probs: list[float] | None = None, accuracy: int = 10_000
) -> DataFrame:
    """One row per probability with a Revenue value whose rank is within n / accuracy of p n."""
    probs = list(probs or QUANTILE_PROBS)
    q = clean.agg(F.percentile_approx("Revenue", probs, accuracy).alias("_q"))
    each = q.select("_q", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_i", "p"))
    return each.select("p", F.get("_q", F.col("_i")).cast("decimal(18,2)").alias("value"))


def _misra_gries(k: int):
    """Per-partition weighted Misra-Gries summary of (key, weight) batches, at most ``k`` counters."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="float64", index=pd.Index([], dtype=object))
        for batch in batches:
            sums = batch.groupby("key", sort=False, dropna=False)["w"].sum()
            counters = pd.concat([counters, sums]).groupby(level=0, sort=False, dropna=False).sum()
            if len(counters) > k:
                counters -= counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > 0]
        yield pd.DataFrame({"key": counters.index.astype(object), "est": counters.to_numpy()})

    return summarise


def approx_top_products(clean: DataFrame, n: int = 20, k: int = 5000) -> DataFrame:
    """Approximate top ``n`` descriptions by revenue from bounded per-partition summaries."""
    pairs = clean.select(F.col("Description").alias("key"), F.col("Revenue").cast("double").alias("w"))
    summaries = pairs.mapInPandas(_misra_gries(k), "key string, est double")
    merged = summaries.groupBy("key").agg(F.sum("est").alias("_est"))
    est = merged.select(
        F.col("key").alias("Description"), F.round(F.col("_est"), 2).cast(MONEY_SUM).alias("EstRevenue")
    )
    return top_k(est, n, [F.col("EstRevenue").desc(), F.col("Description")])
