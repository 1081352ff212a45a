"""Distributions behind the overview charts, and summary statistics.

Histograms return every bin with its edges and count, plus the chart's
marker statistics. Quantiles are exact (see ``tillroll.functions.stats``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.stats import (
    STAT_COLUMNS,
    capped_counts,
    describe,
    exact_quantiles,
    histogram_of_counts,
    mean_of_counts,
    quantiles_of_counts,
    value_counts,
)
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.operators.rfm import RFM_SEGMENTS_SQL
from tillroll.workspace import materialize

CORRELATION_VARIABLES = ["Quantity", "UnitPrice", "Revenue", "OrderYear", "OrderMonth", "OrderDay"]
RFM_METRICS = ["Recency", "Frequency", "Monetary"]


def _orders_per_customer(clean: DataFrame, customers: DataFrame | None) -> DataFrame:
    if customers is not None:
        return customers.select(F.col("TotalOrders").alias("v"))
    return clean.groupBy("CustomerID").agg(F.count_distinct("InvoiceNo").alias("v"))


def _invoice_totals(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("InvoiceNo").isNotNull())
        .groupBy("InvoiceNo")
        .agg(F.sum("Revenue").cast("double").alias("v"))
    )


def _with_marks(counts: DataFrame, bins: int, median: bool) -> DataFrame:
    hist = histogram_of_counts(counts, bins)
    marks = mean_of_counts(counts)
    if median:
        mid = quantiles_of_counts(counts, [0.5], ["median"]).agg(F.max("median").alias("median"))
        marks = marks.crossJoin(mid)
    return hist.crossJoin(F.broadcast(marks))


def order_frequency_histogram(
    clean: DataFrame, cap: int = 30, bins: int = 30, customers: DataFrame | None = None
) -> DataFrame:
    """Distinct orders per customer, capped at ``cap``, in ``bins`` bins; mean and median after capping.

    The orders are taken from ``customers``, the stored customer summary of these lines, if there is one.
    """
    counts = value_counts(_orders_per_customer(clean, customers), "v")
    limit = clean.sparkSession.range(1).select(F.lit(float(cap)).alias("q"))
    return _with_marks(materialize(capped_counts(counts, limit)), bins, median=True)


def _capped_histogram(values: DataFrame, bins: int, p: float) -> DataFrame:
    """Histogram of values capped at their exact ``p`` quantile, from one pass over ``values``."""
    counts = value_counts(values, "v")
    cap = quantiles_of_counts(counts, [p], ["q"])
    return _with_marks(materialize(capped_counts(counts, cap)), bins, median=False)


def order_revenue_histogram(clean: DataFrame, bins: int = 50, p: float = 0.99) -> DataFrame:
    """Invoice totals capped at their exact ``p`` quantile, in ``bins`` bins; capped mean."""
    return _capped_histogram(_invoice_totals(clean), bins, p)


def line_revenue_histogram(clean: DataFrame, bins: int = 60, p: float = 0.99) -> DataFrame:
    """Line revenue capped at its exact ``p`` quantile, in ``bins`` bins; capped mean."""
    return _capped_histogram(clean.select(F.col("Revenue").alias("v")), bins, p)


def _pair_corr(a: str, b: str) -> Column:
    """Pearson correlation over rows where both are non-null; null for a constant side or < 2 rows."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlation_matrix(clean: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """The pairs below the diagonal of the correlation matrix, in one aggregate over the lines."""
    names = list(variables or CORRELATION_VARIABLES)
    pairs = [(names[i], names[j]) for i in range(len(names)) for j in range(i)]
    one = clean.agg(*[_pair_corr(r, c).alias(f"{r}|{c}") for r, c in pairs])
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(r).alias("row_var"), F.lit(c).alias("col_var"), F.col(f"`{r}|{c}`").alias("corr"))
                for r, c in pairs
            ]
        )
    )
    return one.select(stacked.alias("_p")).select("_p.*")


def describe_revenue(clean: DataFrame) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of line revenue."""
    return describe(clean, "Revenue").select(*STAT_COLUMNS)


def _long_rfm(rfm: DataFrame) -> DataFrame:
    """One row per (customer, metric); values as exact decimals, so sums and means are repeatable."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("decimal(28,2)").alias("value")) for m in RFM_METRICS])
    )
    return rfm.select("Segment", stacked.alias("_m")).select("Segment", "_m.*")


def describe_rfm(rfm: DataFrame) -> DataFrame:
    """The eight summary statistics for each of Recency, Frequency and Monetary."""
    stats = describe(materialize(_long_rfm(rfm)), "value", by=["metric"])
    metrics = rfm.sparkSession.createDataFrame([(m,) for m in RFM_METRICS], "metric string")
    return metrics.join(stats, "metric", "left").select(
        "metric", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), *STAT_COLUMNS[1:]
    )


def segment_box_stats(rfm: DataFrame) -> DataFrame:
    """Box-plot figures per (metric, segment): quartiles, whiskers, outlier count, display order.

    The whiskers are the extreme values inside the fences, and the values
    outside the whiskers are exactly those outside the fences. There are as
    many groups as metrics times segment names, so their fences are broadcast.
    """
    keys = ["metric", "Segment"]
    values = materialize(_long_rfm(rfm).where(F.col("value").isNotNull()))
    quart = exact_quantiles(values, "value", [0.25, 0.5, 0.75], keys, ["Q1", "Median", "Q3"])
    fenced = quart.withColumns(
        {
            "_lo": F.col("Q1") - 1.5 * (F.col("Q3") - F.col("Q1")),
            "_hi": F.col("Q3") + 1.5 * (F.col("Q3") - F.col("Q1")),
        }
    )
    fenced = materialize(fenced)
    v = F.col("value").cast("double")
    inside = values.join(F.broadcast(fenced), keys).groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("WhiskerLow"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("WhiskerHigh"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("Outliers"),
    )
    table = fenced.join(inside, keys)
    sort_key = F.when(F.col("metric") == "Recency", -F.col("Median")).otherwise(F.col("Median"))
    pos = F.row_number().over(Window.partitionBy("metric").orderBy(sort_key, F.col("Segment")))
    return table.select(
        F.col("metric").alias("Metric"),
        "Segment",
        "Q1",
        "Median",
        "Q3",
        "WhiskerLow",
        "WhiskerHigh",
        F.col("Outliers").cast("bigint").alias("Outliers"),
        pos.cast("int").alias("Position"),
    )


def _r2_sql(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


def _describe_sql(value: str, source: str, label: str | None = None) -> str:
    v = f"CAST({value} AS DOUBLE)"
    r = _r2_sql
    head = f"'{label}' AS metric, " if label else ""
    return (
        f"SELECT {head}CAST(count({value}) AS BIGINT) AS count, "
        f"{r(f'CAST(sum({value}) AS DOUBLE) / nullif(count({value}), 0)')} AS mean, "
        f"{r(f'stddev_samp({v})')} AS std, {r(f'min({v})')} AS min, "
        f"{r(f'quantile_cont({v}, 0.25)')} AS q25, {r(f'quantile_cont({v}, 0.5)')} AS q50, "
        f"{r(f'quantile_cont({v}, 0.75)')} AS q75, {r(f'max({v})')} AS max FROM {source}"
    )


# Reference SQL (DuckDB) for the summary statistics.
DESCRIBE_REVENUE_SQL = CLEAN_LINES_SQL + _describe_sql("Revenue", "clean")
DESCRIBE_RFM_SQL = RFM_SEGMENTS_SQL + "\nUNION ALL ".join(_describe_sql(m, "rfm", m) for m in RFM_METRICS)


def _corr_sql() -> str:
    names = CORRELATION_VARIABLES
    parts = []
    for i in range(len(names)):
        for j in range(i):
            a, b = names[i], names[j]
            x = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN CAST({a} AS DOUBLE) END"
            y = f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN CAST({b} AS DOUBLE) END"
            parts.append(
                f"SELECT '{a}' AS row_var, '{b}' AS col_var, "
                f"CASE WHEN stddev_samp({x}) > 0 AND stddev_samp({y}) > 0 "
                f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END AS corr FROM clean"
            )
    return CLEAN_LINES_SQL + "\nUNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()

SEGMENT_BOX_STATS_SQL = RFM_SEGMENTS_SQL + """,
long AS (
  SELECT 'Recency' AS metric, Segment, CAST(Recency AS DOUBLE) AS v FROM rfm WHERE Recency IS NOT NULL
  UNION ALL SELECT 'Frequency', Segment, CAST(Frequency AS DOUBLE) FROM rfm WHERE Frequency IS NOT NULL
  UNION ALL SELECT 'Monetary', Segment, CAST(Monetary AS DOUBLE) FROM rfm WHERE Monetary IS NOT NULL
), q AS (
  SELECT metric, Segment, quantile_cont(v, 0.25) AS Q1, quantile_cont(v, 0.5) AS Median,
         quantile_cont(v, 0.75) AS Q3
  FROM long GROUP BY metric, Segment
), f AS (
  SELECT *, Q1 - 1.5 * (Q3 - Q1) AS lo, Q3 + 1.5 * (Q3 - Q1) AS hi FROM q
), w AS (
  SELECT f.metric, f.Segment, any_value(f.Q1) AS Q1, any_value(f.Median) AS Median, any_value(f.Q3) AS Q3,
         min(l.v) FILTER (WHERE l.v >= f.lo) AS WhiskerLow, max(l.v) FILTER (WHERE l.v <= f.hi) AS WhiskerHigh,
         CAST(count(*) FILTER (WHERE l.v < f.lo OR l.v > f.hi) AS BIGINT) AS Outliers
  FROM f JOIN long l USING (metric, Segment) GROUP BY f.metric, f.Segment
)
SELECT metric AS Metric, Segment, Q1, Median, Q3, WhiskerLow, WhiskerHigh, Outliers,
       CAST(row_number() OVER (PARTITION BY metric ORDER BY
            CASE WHEN metric = 'Recency' THEN -Median ELSE Median END, Segment) AS INTEGER) AS Position
FROM w
"""
