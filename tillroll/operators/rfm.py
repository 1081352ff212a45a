"""RFM segmentation: recency, frequency and monetary value per customer.

``rfm_metrics`` aggregates clean lines to one row per customer.
``rfm_scores`` ranks every metric over all customers (ascending, ties by
CustomerID) and cuts the ranks into ``q`` quantile buckets with the exact
integer rule max(1, ceil((r - 1) q / (n - 1))); ``ntile`` is not used, since
its bucket sizes differ whenever n is not a multiple of q. The ranks are
global row numbers computed range by range (see
``tillroll.functions.ranking``), so no single task holds all customers.
``rfm_segments`` names each customer's segment by the first matching rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import exact_mean, half_even, half_up, ratio
from tillroll.functions.ranking import global_row_number, top_k
from tillroll.functions.timeparts import whole_days
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.schemas import MONEY_SUM
from tillroll.workspace import materialize

SEGMENTS = ["Champions", "Loyal Customers", "Potential Loyalists", "At Risk", "Lost Customers"]


def rfm_metrics(clean: DataFrame, snapshot: str | None = None, customers: DataFrame | None = None) -> DataFrame:
    """CustomerID, Recency (whole days from last purchase to the snapshot), Frequency, Monetary.

    The snapshot defaults to the latest invoice time plus one day; it is a
    one-row aggregate joined to every customer by broadcast, taken from the
    stored per-customer table so that the lines are read once. ``customers``
    is the stored customer summary of these lines, if there is one: it already
    holds each customer's figures, and only the snapshot is read from the lines
    or, in their place, from their ``market_months``.
    """
    if customers is None:
        per_customer = clean.groupBy("CustomerID").agg(
            F.max("InvoiceDate").alias("_last"),
            F.count_distinct("InvoiceNo").cast("bigint").alias("Frequency"),
            F.sum("Revenue").cast(MONEY_SUM).alias("Monetary"),
        )
        dated = per_customer = materialize(per_customer) if snapshot is None else per_customer
    else:
        per_customer = customers.select(
            "CustomerID",
            F.col("LastPurchase").alias("_last"),
            F.col("TotalOrders").alias("Frequency"),
            F.col("TotalRevenue").cast(MONEY_SUM).alias("Monetary"),
        )
        dated = clean.select(F.col("InvoiceDate").alias("_last"))
    if snapshot is None:
        snap = dated.agg((F.max("_last") + F.expr("INTERVAL 1 DAY")).alias("_snap"))
    else:
        snap = clean.sparkSession.range(1).select(F.to_timestamp_ntz(F.lit(snapshot)).alias("_snap"))
    return per_customer.where(F.col("CustomerID").isNotNull()).crossJoin(F.broadcast(snap)).select(
        "CustomerID",
        whole_days(F.col("_last"), F.col("_snap")).alias("Recency"),
        "Frequency",
        "Monetary",
    )


def _sort_key(metric: str) -> Column:
    """Order of the customers by ``metric``: ascending, nulls first, ties by CustomerID."""
    value = F.col(metric).cast(MONEY_SUM)
    return F.struct(value.isNotNull().alias("known"), F.coalesce(value, F.lit(0).cast(MONEY_SUM)).alias("value"), "CustomerID")


def _cuts(metrics: DataFrame, names: list[str], n: int, q: int) -> DataFrame:
    """One row: for each metric, the sort keys of the last customers of buckets 1 to q - 1, in the column ``name``.

    The customers' keys for all metrics are sorted together, metric by metric, so one distributed sort of narrow rows
    serves all buckets. Rank r lies in bucket max(1, ceil((r - 1) q / (n - 1))), so bucket b ends at rank
    1 + floor(b (n - 1) / q).
    """
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("metric"), _sort_key(name).alias("key")) for i, name in enumerate(names)]))
    numbered = global_row_number(metrics.select(keys.alias("k")).select("k.*"), [F.col("metric"), F.col("key")], "rank")
    last = [1 + b * (n - 1) // q for b in range(1, q)]
    at = lambda i, rank: F.max(F.when((F.col("metric") == i) & (F.col("rank") == i * n + rank), F.col("key")))
    return numbered.agg(*[F.array(*[at(i, rank) for rank in last]).alias(f"_{name}") for i, name in enumerate(names)])


def segment_label(r: str = "R_Score", f: str = "F_Score", m: str = "M_Score"):
    """Segment name by the first matching rule (thresholds do not depend on q)."""
    R, Fq, M = F.col(r), F.col(f), F.col(m)
    return (
        F.when((R >= 3) & (Fq >= 3) & (M >= 3), "Champions")
        .when((R >= 3) & (Fq >= 2), "Loyal Customers")
        .when((R >= 2) & (M >= 2), "Potential Loyalists")
        .when((R <= 2) & (Fq >= 2), "At Risk")
        .otherwise("Lost Customers")
    )


def rfm_scores(metrics: DataFrame, q: int = 4, n: int | None = None) -> DataFrame:
    """Add R/F/M scores, their sum, the R-F-M code and the segment.

    ``n`` (the number of customers) is counted once if not given; the three
    metrics share it and one sort.
    """
    # The sort, the count and the scores read the per-customer table, so it is stored once.
    metrics, scores = materialize(metrics), {"Recency": "_rb", "Frequency": "F_Score", "Monetary": "M_Score"}
    if n is None:
        n = metrics.count()
    cuts = F.broadcast(_cuts(metrics, list(scores), n, q))
    bucket = lambda name: (1 + F.size(F.filter(f"_{name}", lambda cut: _sort_key(name) > cut))).cast("int")
    scored = metrics.crossJoin(cuts).withColumns({out: bucket(name) for name, out in scores.items()})
    scored = scored.withColumn("R_Score", (F.lit(q + 1) - F.col("_rb")).cast("int"))
    return scored.select(
        "CustomerID",
        "Recency",
        "Frequency",
        "Monetary",
        "R_Score",
        "F_Score",
        "M_Score",
        (F.col("R_Score") + F.col("F_Score") + F.col("M_Score")).cast("int").alias("RFM_Score"),
        F.concat(
            F.col("R_Score").cast("string"), F.col("F_Score").cast("string"), F.col("M_Score").cast("string")
        ).alias("RFM_Segment_Code"),
        segment_label().alias("Segment"),
    )


def rfm_segments(
    clean: DataFrame, q: int = 4, snapshot: str | None = None, customers: DataFrame | None = None
) -> DataFrame:
    """Metrics, scores and segment of every customer of the clean lines; ``customers`` as in ``rfm_metrics``."""
    return rfm_scores(rfm_metrics(clean, snapshot, customers), q)


def segment_distribution(rfm: DataFrame) -> DataFrame:
    """Customers per present segment and their percent share (half-even, 1 place)."""
    counts = rfm.groupBy("Segment").agg(F.count(F.lit(1)).alias("Customers"))
    total = rfm.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(F.broadcast(total)).select(
        "Segment", "Customers", half_even(ratio(F.col("Customers") * 100, F.col("_n")), 1).alias("Percent")
    )


def segment_revenue(rfm: DataFrame) -> DataFrame:
    """Total monetary value per segment, ranked from highest."""
    per_segment = rfm.groupBy("Segment").agg(F.sum("Monetary").cast(MONEY_SUM).alias("Revenue"))
    return top_k(per_segment, None, [F.col("Revenue").desc(), F.col("Segment")])


def segment_profile(rfm: DataFrame) -> DataFrame:
    """Per segment: customers, mean recency and frequency, revenue total and mean, and shares."""
    per_segment = rfm.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("Customers"),
        exact_mean("Recency").alias("AvgRecency"),
        exact_mean("Frequency").alias("AvgFrequency"),
        F.sum("Monetary").alias("_rev"),
        exact_mean("Monetary").alias("AvgRevenue"),
    )
    totals = rfm.agg(F.count(F.lit(1)).alias("_n"), F.sum("Monetary").alias("_t"))
    shaped = per_segment.crossJoin(F.broadcast(totals)).select(
        "Segment",
        "Customers",
        half_even(F.col("AvgRecency"), 1).alias("AvgRecency"),
        half_even(F.col("AvgFrequency"), 1).alias("AvgFrequency"),
        half_even(F.col("_rev").cast("double"), 1).alias("TotalRevenue"),
        half_even(F.col("AvgRevenue"), 1).alias("AvgRevenue"),
        half_even(ratio(F.col("_rev") * 100, F.col("_t")), 1).alias("RevenueShare"),
        half_even(ratio(F.col("Customers") * 100, F.col("_n")), 1).alias("CustomerShare"),
        F.col("_rev"),
    )
    ranked = top_k(shaped, None, [F.col("_rev").desc(), F.col("Segment")])
    return ranked.drop("_rev")


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: customers, mean recency / frequency / score (1 place), mean and total monetary value.

    Rounded half away from zero, as the SQL reports do.
    """
    return (
        rfm.groupBy("Segment")
        .agg(
            F.count(F.lit(1)).alias("CustomerCount"),
            half_up(exact_mean("Recency"), 1).alias("AvgRecencyDays"),
            half_up(exact_mean("Frequency"), 1).alias("AvgOrderFrequency"),
            half_up(exact_mean("Monetary")).alias("AvgMonetaryValue"),
            F.sum("Monetary").cast(MONEY_SUM).alias("TotalSegmentRevenue"),
            half_up(exact_mean("RFM_Score"), 1).alias("AvgRFMScore"),
        )
        .orderBy(F.col("TotalSegmentRevenue").desc(), F.col("Segment"))
    )


def segment_scatter(rfm: DataFrame, bin_width: str = "100.00") -> DataFrame:
    """Customers per (Segment, Frequency, monetary bin of ``bin_width``)."""
    w = F.lit(bin_width).cast("decimal(18,2)")
    binned = (F.floor(F.col("Monetary") / w) * w).cast(MONEY_SUM)
    return rfm.groupBy("Segment", "Frequency", binned.alias("MonetaryBin")).agg(
        F.count(F.lit(1)).alias("Customers")
    )


def segment_by_country(customers: DataFrame, rfm: DataFrame) -> DataFrame:
    """Customers and monetary value per (main market, segment).

    Both inputs have one row per customer, so this is a key-to-key join
    followed by a partial-aggregated group-by.
    """
    joined = rfm.select("CustomerID", "Segment", "Monetary").join(
        customers.select("CustomerID", "Country"), "CustomerID", "left"
    )
    return joined.groupBy("Country", "Segment").agg(
        F.count(F.lit(1)).alias("Customers"), F.sum("Monetary").cast(MONEY_SUM).alias("Revenue")
    )


def champions_revenue_share(rfm: DataFrame) -> DataFrame:
    """Percent of all monetary value held by Champions; 0 without Champions, null if the total is 0."""
    champ = F.sum(F.when(F.col("Segment") == "Champions", F.col("Monetary")))
    return rfm.agg(
        ratio(F.coalesce(champ, F.lit(0)) * 100, F.sum("Monetary")).alias("ChampionsSharePct")
    )


def segment_share_map(rfm: DataFrame) -> DataFrame:
    """One row with a map from each present segment to its percent of customers (1 place)."""
    dist = segment_distribution(rfm)
    return dist.agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("Segment", "Percent")))).alias(
            "segment_share"
        )
    )


# Reference SQL (DuckDB) for the RFM table and the segment shares, over the clean lines.
RFM_SEGMENTS_SQL = CLEAN_LINES_SQL + """,
per_customer AS (
  SELECT CustomerID, max(InvoiceDate) AS last_at,
         CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,
         CAST(sum(Revenue) AS DECIMAL(28,2)) AS Monetary
  FROM clean WHERE CustomerID IS NOT NULL GROUP BY CustomerID
), snap AS (SELECT max(InvoiceDate) + INTERVAL 1 DAY AS s FROM clean),
metrics AS (
  SELECT CustomerID,
         CAST(floor(date_diff('microsecond', last_at, s) / 86400000000.0) AS BIGINT) AS Recency,
         Frequency, Monetary
  FROM per_customer, snap
), ranked AS (
  SELECT *, count(*) OVER () AS n,
         row_number() OVER (ORDER BY Recency NULLS FIRST, CustomerID) AS rr,
         row_number() OVER (ORDER BY Frequency NULLS FIRST, CustomerID) AS rf,
         row_number() OVER (ORDER BY Monetary NULLS FIRST, CustomerID) AS rm
  FROM metrics
), scored AS (
  SELECT CustomerID, Recency, Frequency, Monetary,
         CAST(5 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rr - 1) * 4 + n - 2) // (n - 1)) END AS INTEGER)
           AS R_Score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rf - 1) * 4 + n - 2) // (n - 1)) END AS INTEGER)
           AS F_Score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rm - 1) * 4 + n - 2) // (n - 1)) END AS INTEGER)
           AS M_Score
  FROM ranked
), rfm AS (
  SELECT CustomerID, Recency, Frequency, Monetary, R_Score, F_Score, M_Score,
         CAST(R_Score + F_Score + M_Score AS INTEGER) AS RFM_Score,
         CAST(R_Score AS VARCHAR) || CAST(F_Score AS VARCHAR) || CAST(M_Score AS VARCHAR) AS RFM_Segment_Code,
         CASE WHEN R_Score >= 3 AND F_Score >= 3 AND M_Score >= 3 THEN 'Champions'
              WHEN R_Score >= 3 AND F_Score >= 2 THEN 'Loyal Customers'
              WHEN R_Score >= 2 AND M_Score >= 2 THEN 'Potential Loyalists'
              WHEN R_Score <= 2 AND F_Score >= 2 THEN 'At Risk'
              ELSE 'Lost Customers' END AS Segment
  FROM scored
)
"""

SEGMENT_DISTRIBUTION_SQL = RFM_SEGMENTS_SQL + """
SELECT Segment, CAST(count(*) AS BIGINT) AS Customers,
       round_even(count(*) * 100.0 / (SELECT count(*) FROM rfm) * 10, 0) / 10 AS Percent
FROM rfm GROUP BY Segment
"""

RFM_TABLE_SQL = RFM_SEGMENTS_SQL + "SELECT * FROM rfm"

SEGMENT_REVENUE_SQL = RFM_SEGMENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY Revenue DESC, Segment) AS INTEGER) AS Rank, Segment, Revenue
FROM (SELECT Segment, CAST(sum(Monetary) AS DECIMAL(28,2)) AS Revenue FROM rfm GROUP BY Segment)
"""

SEGMENT_SUMMARY_SQL = RFM_SEGMENTS_SQL + """
SELECT Segment, CAST(count(*) AS BIGINT) AS CustomerCount,
       round(CAST(sum(Recency) AS DOUBLE) / count(Recency) * 10) / 10 AS AvgRecencyDays,
       round(CAST(sum(Frequency) AS DOUBLE) / count(Frequency) * 10) / 10 AS AvgOrderFrequency,
       round(CAST(sum(Monetary) AS DOUBLE) / count(Monetary) * 100) / 100 AS AvgMonetaryValue,
       CAST(sum(Monetary) AS DECIMAL(28,2)) AS TotalSegmentRevenue,
       round(CAST(sum(RFM_Score) AS DOUBLE) / count(RFM_Score) * 10) / 10 AS AvgRFMScore
FROM rfm GROUP BY Segment
"""

SEGMENT_PROFILE_SQL = RFM_SEGMENTS_SQL + """,
per AS (SELECT Segment, count(*) AS Customers,
               CAST(sum(Recency) AS DOUBLE) / count(Recency) AS ar,
               CAST(sum(Frequency) AS DOUBLE) / count(Frequency) AS af,
               sum(Monetary) AS rev, CAST(sum(Monetary) AS DOUBLE) / count(Monetary) AS am
        FROM rfm GROUP BY Segment),
tot AS (SELECT count(*) AS n, sum(Monetary) AS t FROM rfm)
SELECT CAST(row_number() OVER (ORDER BY rev DESC, Segment) AS INTEGER) AS Rank, Segment,
       CAST(Customers AS BIGINT) AS Customers,
       round_even(ar * 10, 0) / 10 AS AvgRecency, round_even(af * 10, 0) / 10 AS AvgFrequency,
       round_even(CAST(rev AS DOUBLE) * 10, 0) / 10 AS TotalRevenue, round_even(am * 10, 0) / 10 AS AvgRevenue,
       round_even(CAST(rev * 100 AS DOUBLE) / nullif(CAST(t AS DOUBLE), 0) * 10, 0) / 10 AS RevenueShare,
       round_even(CAST(Customers * 100 AS DOUBLE) / nullif(n, 0) * 10, 0) / 10 AS CustomerShare
FROM per, tot
"""

SEGMENT_SCATTER_SQL = RFM_SEGMENTS_SQL + """
SELECT Segment, Frequency, CAST(floor(Monetary / 100.00) * 100.00 AS DECIMAL(28,2)) AS MonetaryBin,
       CAST(count(*) AS BIGINT) AS Customers
FROM rfm GROUP BY ALL
"""

CHAMPIONS_REVENUE_SHARE_SQL = RFM_SEGMENTS_SQL + """
SELECT CAST(coalesce(sum(Monetary) FILTER (WHERE Segment = 'Champions'), 0) * 100 AS DOUBLE)
         / nullif(CAST(sum(Monetary) AS DOUBLE), 0) AS ChampionsSharePct
FROM rfm
"""

TOP_CHAMPIONS_SQL = RFM_SEGMENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY Monetary DESC, CustomerID) AS INTEGER) AS Rank, *
FROM rfm WHERE Segment = 'Champions' ORDER BY Rank LIMIT 10
"""

RFM_METRICS_SQL = RFM_SEGMENTS_SQL + "SELECT CustomerID, Recency, Frequency, Monetary FROM metrics"
RFM_SCORES_SQL = RFM_SEGMENTS_SQL + (
    "SELECT CustomerID, Recency, Frequency, Monetary, R_Score, F_Score, M_Score, RFM_Score, RFM_Segment_Code FROM rfm"
)
