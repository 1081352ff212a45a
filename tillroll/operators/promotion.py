"""Whether a promotion worked: customer KPIs with and without it, with bootstrap confidence intervals in one pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import ratio
from tillroll.workspace import materialize

REPLICATES = 4000
#: Customers are weighted in steps of this many, so that a step's weights fit into a few megabytes.
CUSTOMERS_AT_ONCE = 512
SUMS = ["customers", "cents", "orders", "repeaters"]


def _poisson_table() -> np.ndarray:
    """Poisson draws with mean 1 for every 16-bit number, each draw as often as its probability says."""
    chances = np.exp(-1) / np.cumprod(np.append(1.0, np.arange(1, 12)))
    return np.searchsorted(np.cumsum(chances), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)


def _weights(seeds: np.ndarray, replicates: int, draws: np.ndarray) -> np.ndarray:
    """How often each customer is drawn in each replicate; it depends on the customer's seed alone."""
    steps = np.arange(1, -(-replicates // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = seeds.astype(np.uint64)[:, None] + steps
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(factor)
    return draws[(bits ^ (bits >> np.uint64(31))).view(np.uint16)[:, :replicates]]


def resampled_sums(customers: DataFrame, replicates: int) -> DataFrame:
    """Sums per group and replicate, (promoted, replicate, SUMS); replicate -1 holds the sums of the customers as they are.

    Instead of drawing a group's customers one by one, each customer is drawn a Poisson number of times in every
    replicate. All replicates come from one pass, and each task passes on only its sums. These are whole numbers, so
    they don't depend on how customers are spread over tasks.
    """
    draws = _poisson_table()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, replicates + 1, len(SUMS)), np.int64)
        for batch in batches:
            promoted, seeds, values = batch.column("promoted").to_numpy(zero_copy_only=False), batch.column("seed").to_numpy(), np.column_stack([batch.column(c).to_numpy() for c in SUMS])
            for group in (0, 1):
                mine = np.flatnonzero(promoted == bool(group))
                for at in range(0, len(mine), CUSTOMERS_AT_ONCE):
                    some = mine[at : at + CUSTOMERS_AT_ONCE]
                    weights = np.hstack([np.ones((len(some), 1)), _weights(seeds[some], replicates, draws)])
                    totals[group] += (weights.T @ values[some].astype(np.float64)).astype(np.int64)
        for group in (0, 1):
            sums = [pa.array(column) for column in totals[group].T]
            yield pa.RecordBatch.from_arrays([pa.array([bool(group)] * (replicates + 1)), pa.array(range(-1, replicates)), *sums], ["promoted", "replicate", *SUMS])

    found = customers.mapInArrow(work, "promoted boolean, replicate long, " + ", ".join(f"{c} long" for c in SUMS))
    nobody = customers.sparkSession.range(1).select(F.lit(False).alias("promoted"), F.lit(-1).alias("replicate"), *(F.lit(0).alias(c) for c in SUMS))
    return found.unionByName(nobody).groupBy("promoted", "replicate").agg(*(F.sum(c).alias(c) for c in SUMS))


def promotion_test(customers: DataFrame, promoted: Column, replicates: int = REPLICATES) -> DataFrame:
    """Three KPIs of a customer summary without (A) and with (B) a promotion, and the 95% interval of their difference.

    ``promoted`` tells who had it; null counts as no. The interval holds the middle 95% of the differences between
    resampled groups. A value is null where its denominator is 0, and so is all that depends on it. Amounts are summed in
    whole cents.
    """
    whole = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    rows = customers.select(
        F.coalesce(promoted, F.lit(False)).alias("promoted"),
        F.xxhash64("CustomerID").alias("seed"),
        F.lit(1).cast("long").alias("customers"),
        F.coalesce(F.col("TotalRevenue") * 100, F.lit(0)).cast("long").alias("cents"),
        whole("TotalOrders").alias("orders"),
        F.coalesce(F.col("TotalOrders") > 1, F.lit(False)).cast("long").alias("repeaters"),
    )
    sums = materialize(resampled_sums(rows, replicates))
    kpis = F.explode(
        F.array(
            F.struct(F.lit("revenue_per_customer").alias("Kpi"), ratio(F.col("cents"), F.col("customers") * 100).alias("value")),
            F.struct(F.lit("avg_order_value").alias("Kpi"), ratio(F.col("cents"), F.col("orders") * 100).alias("value")),
            F.struct(F.lit("repeat_purchase_rate").alias("Kpi"), ratio(F.col("repeaters") * 100, F.col("customers")).alias("value")),
        )
    )
    values = sums.select("promoted", "replicate", kpis.alias("_k")).groupBy("_k.Kpi", "replicate").agg(
        F.max(F.when(~F.col("promoted"), F.col("_k.value"))).alias("a"), F.max(F.when(F.col("promoted"), F.col("_k.value"))).alias("b")
    )
    own, redrawn = F.col("replicate") == -1, F.when(F.col("replicate") >= 0, F.col("b") - F.col("a"))
    return values.groupBy("Kpi").agg(
        F.max(F.when(own, F.col("a"))).alias("ValueA"),
        F.max(F.when(own, F.col("b"))).alias("ValueB"),
        F.max(F.when(own, F.col("b") - F.col("a"))).alias("Difference"),
        F.percentile(redrawn, F.lit(0.025)).alias("CiLow"),
        F.percentile(redrawn, F.lit(0.975)).alias("CiHigh"),
    )
