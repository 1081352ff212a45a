"""Headline KPIs, the customer summary and the monthly revenue series.

``kpi_summary`` takes optional grouping keys: with none it is the one
headline record; with ``by=["Country"]`` the same plan yields one record per
market, each computed on that market's lines alone. Every KPI is an
aggregate at its own grain (line, invoice, customer, month), so nothing is
collected per group and a hot customer or market only adds rows to an
already partial-aggregated shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import half_even, ratio
from tillroll.functions.timeparts import elapsed_micros, whole_days
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.schemas import MONEY_SUM
from tillroll.workspace import materialize

# Parts into which the customers of one group are dealt when its figures are joined to them.
SALTS = 64

KPI_COLUMNS = [
    "total_revenue",
    "total_orders",
    "total_customers",
    "avg_order_value",
    "revenue_per_customer",
    "repeat_purchase_rate",
    "customer_retention_rate",
    "avg_monthly_growth_pct",
]


def main_markets(clean: DataFrame) -> DataFrame:
    """Each customer's most frequent market: ties go to the smallest name, and it is null if no line names one.

    Lines are counted per customer and market first, so a large account reaches the choice as a few rows.
    """
    counts = clean.groupBy("CustomerID", "Country").agg((-F.count(F.lit(1))).alias("_n"))
    best = F.min(F.when(F.col("Country").isNotNull(), F.struct("_n", "Country")))
    return counts.groupBy("CustomerID").agg(best["Country"].alias("Country"))


def customer_summary(clean: DataFrame) -> DataFrame:
    """One row per customer: revenue, orders, items, first and last purchase, main market, order value, tenure."""
    known = clean.where(F.col("CustomerID").isNotNull())
    per_customer = (
        known.groupBy("CustomerID")
        .agg(
            F.sum("Revenue").alias("TotalRevenue"),
            F.count_distinct("InvoiceNo").alias("TotalOrders"),
            F.sum("Quantity").alias("TotalItems"),
            F.min("InvoiceDate").alias("FirstPurchase"),
            F.max("InvoiceDate").alias("LastPurchase"),
        )
        .join(main_markets(known), "CustomerID")
    )
    return per_customer.select(
        "CustomerID",
        "TotalRevenue",
        "TotalOrders",
        "TotalItems",
        "FirstPurchase",
        "LastPurchase",
        "Country",
        half_even(ratio(F.col("TotalRevenue"), F.col("TotalOrders"))).alias("AvgOrderValue"),
        whole_days("FirstPurchase", "LastPurchase").alias("TenureDays"),
    )


def market_months(clean: DataFrame) -> DataFrame:
    """Revenue per month and market, with the earliest (``FirstDate``) and the latest ``InvoiceDate``.

    Figures that only add up revenue by month or market, or look for the latest time, come out the same from this short
    table as from the lines: its columns have the same names, and lines without a month or a market have rows too.
    """
    date = F.col("InvoiceDate")
    return clean.groupBy("YearMonth", "Country").agg(
        F.sum("Revenue").cast(MONEY_SUM).alias("Revenue"), F.min(date).alias("FirstDate"), F.max(date).alias("InvoiceDate")
    )


def monthly_revenue(clean: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Revenue per observed (non-null) YearMonth, ascending; missing months are not filled."""
    by = list(by or [])
    return (
        clean.where(F.col("YearMonth").isNotNull())
        .groupBy(*by, "YearMonth")
        .agg(F.sum("Revenue").cast(MONEY_SUM).alias("Revenue"))
        .orderBy(*by, "YearMonth")
    )


def _growth(revenue: Column, prev: Column) -> Column:
    return (F.try_divide(revenue.cast("double"), prev.cast("double")) - 1.0) * 100.0


def monthly_growth(clean: DataFrame) -> DataFrame:
    """Growth against the previous observed month; the first month has no row."""
    months = monthly_revenue(clean)
    w = Window.orderBy("YearMonth")
    with_prev = months.withColumn("PrevRevenue", F.lag("Revenue").over(w))
    growth = _growth(F.col("Revenue"), F.col("PrevRevenue"))
    return (
        with_prev.where(F.col("PrevRevenue").isNotNull())
        .withColumn("GrowthPct", growth)
        .withColumn("NonNegative", F.col("GrowthPct") >= 0)
        .select("YearMonth", "Revenue", "PrevRevenue", "GrowthPct", "NonNegative")
        .orderBy("YearMonth")
    )


def monthly_moving_average(clean: DataFrame) -> DataFrame:
    """Centred three-month mean over observed months; null at both ends."""
    months = monthly_revenue(clean)
    w = Window.orderBy("YearMonth").rowsBetween(-1, 1)
    ma = F.when(
        F.count(F.lit(1)).over(w) == 3, F.sum("Revenue").over(w).cast("double") / 3.0
    )
    return months.withColumn("MA3", ma).select("YearMonth", "Revenue", "MA3").orderBy("YearMonth")


def _keyed_join(left: DataFrame, right: DataFrame, by: list[str]) -> DataFrame:
    if by:
        return left.join(right, by, "left")
    return left.crossJoin(right)


def _with_halves(customers: DataFrame, seen: DataFrame, by: list[str]) -> DataFrame:
    """Customers with ``_early`` and ``_late``: first seen by, last seen after, the middle of their group's time span.

    The span runs over the ``first`` and ``last`` times of ``seen``, which may include lines without a customer.
    A group's span is joined under several salts, so that the customers of one large group spread over many tasks.
    """
    bounds = seen.groupBy(*by).agg(F.min("first").alias("lo"), F.max("last").alias("hi"))
    known = customers.where(F.col("CustomerID").isNotNull())
    if by:
        salted = known.withColumn("_salt", F.pmod(F.xxhash64("CustomerID"), F.lit(SALTS)))
        spans = bounds.withColumn("_salt", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")))
        joined = salted.join(spans, [*by, "_salt"]).drop("_salt")
    else:
        joined = known.crossJoin(F.broadcast(bounds))
    span = elapsed_micros("lo", "hi")
    return joined.withColumns(
        {"_early": elapsed_micros("lo", "first") * 2 <= span, "_late": elapsed_micros("lo", "last") * 2 > span}
    )


def kpi_summary(
    clean: DataFrame,
    by: list[str] | None = None,
    with_months: bool = True,
    customers: DataFrame | None = None,
    markets: DataFrame | None = None,
) -> DataFrame:
    """Headline KPI record (one row, or one row per ``by`` group).

    total_revenue, total_orders, total_customers, avg_order_value (mean
    invoice total), revenue_per_customer, repeat_purchase_rate (percent of
    customers with more than one invoice), customer_retention_rate (percent
    of customers seen at or before the midpoint of the observed span who are
    seen after it too), avg_monthly_growth_pct (mean month-over-month growth
    over observed months) and, if ``with_months``, monthly_revenue as a map.
    Ratios are 0 when their denominator is 0; doubles are rounded half-even
    to 2 places.

    ``customers`` is the stored customer summary of these lines, if there is
    one. The headline record then takes each customer's orders from it
    instead of counting them again; ``clean`` should be stored too. With
    ``markets``, the stored ``market_months`` of these lines, next to it the
    lines are read for the invoice totals alone.
    """
    by = list(by or [])

    if by or customers is None:
        # One pass over the lines to the (customer, invoice, month) grain, stored
        # once; every KPI below is an aggregate of this much smaller table.
        grain = materialize(
            clean.groupBy(*by, "CustomerID", "InvoiceNo", "YearMonth").agg(
                F.sum("Revenue").alias("rev"),
                F.min("InvoiceDate").alias("first"),
                F.max("InvoiceDate").alias("last"),
            )
        )
        buyers = grain.groupBy(*by, "CustomerID").agg(
            F.count_distinct("InvoiceNo").alias("n_inv"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
        sold, seen = grain, buyers
    else:
        date, revenue = F.col("InvoiceDate"), F.col("Revenue").alias("rev")
        grain = clean.select("InvoiceNo", revenue)
        first = date if markets is None else F.col("FirstDate")
        sold = seen = (clean if markets is None else markets).select("YearMonth", revenue, first.alias("first"), date.alias("last"))
        buyers = customers.select(
            "CustomerID",
            F.col("TotalOrders").alias("n_inv"),
            F.col("FirstPurchase").alias("first"),
            F.col("LastPurchase").alias("last"),
        )
    months = sold.groupBy(*by, "YearMonth").agg(F.sum("rev").alias("rev"))
    observed = months.where(F.col("YearMonth").isNotNull())
    w = Window.partitionBy(*by).orderBy("YearMonth") if by else Window.orderBy("YearMonth")
    growth = observed.withColumn("g", _growth(F.col("rev"), F.lag("rev").over(w)))
    month_aggs = [F.avg("g").alias("_growth")]
    if with_months:
        month_aggs.append(
            F.map_from_entries(
                F.array_sort(F.collect_list(F.struct(F.col("YearMonth"), F.col("rev").cast("double"))))
            ).alias("monthly_revenue")
        )
    month_kpis = growth.groupBy(*by).agg(*month_aggs)
    revenue = months.groupBy(*by).agg(F.coalesce(F.sum("rev"), F.lit(0)).cast("decimal(28,2)").alias("total_revenue"))

    invoices = (
        grain.where(F.col("InvoiceNo").isNotNull())
        .groupBy(*by, "InvoiceNo")
        .agg(F.sum("rev").alias("inv_rev"))
    )
    invoice_kpis = invoices.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("inv_rev").alias("_inv_total"),
    )

    customer_kpis = _with_halves(buyers, seen, by).groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("n_inv") > 1).alias("_repeat"),
        F.count_if("_early").alias("_early"),
        F.count_if(F.col("_early") & F.col("_late")).alias("_retained"),
    )

    joined = _keyed_join(_keyed_join(_keyed_join(revenue, invoice_kpis, by), customer_kpis, by), month_kpis, by)

    def pct(num: str, den: str) -> Column:
        return half_even(F.coalesce(ratio(F.col(num) * 100, F.col(den)), F.lit(0.0)))

    out = joined.select(
        *by,
        F.col("total_revenue"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("total_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
        half_even(ratio(F.col("_inv_total"), F.col("total_orders"))).alias("avg_order_value"),
        half_even(F.coalesce(ratio(F.col("total_revenue"), F.col("total_customers")), F.lit(0.0))).alias(
            "revenue_per_customer"
        ),
        pct("_repeat", "total_customers").alias("repeat_purchase_rate"),
        pct("_retained", "_early").alias("customer_retention_rate"),
        half_even(F.col("_growth")).alias("avg_monthly_growth_pct"),
        *(
            [F.coalesce(F.col("monthly_revenue"), F.create_map().cast("map<string,double>")).alias("monthly_revenue")]
            if with_months
            else []
        ),
    )
    return out.orderBy(*by) if by else out


def _one(value: Column, name: str, clean: DataFrame) -> DataFrame:
    return clean.agg(value.alias(name))


def total_revenue(clean: DataFrame) -> DataFrame:
    """Revenue of all lines, 0 without lines."""
    return _one(F.coalesce(F.sum("Revenue"), F.lit(0)).cast("decimal(28,2)"), "total_revenue", clean)


def total_orders(clean: DataFrame) -> DataFrame:
    """Number of distinct invoices."""
    return _one(F.count_distinct("InvoiceNo"), "total_orders", clean)


def total_customers(clean: DataFrame) -> DataFrame:
    """Number of distinct customers."""
    return _one(F.count_distinct("CustomerID"), "total_customers", clean)


def avg_order_value(clean: DataFrame) -> DataFrame:
    """Mean invoice total, null without invoices."""
    mean = half_even(ratio(F.sum("Revenue"), F.count_distinct("InvoiceNo")))
    return _one(mean, "avg_order_value", clean.where(F.col("InvoiceNo").isNotNull()))


def revenue_per_customer(clean: DataFrame) -> DataFrame:
    """Revenue over distinct customers, 0 without customers."""
    mean = half_even(F.coalesce(ratio(F.sum("Revenue"), F.count_distinct("CustomerID")), F.lit(0.0)))
    return _one(mean, "revenue_per_customer", clean)


def repeat_purchase_rate(clean: DataFrame) -> DataFrame:
    """Percent of customers with more than one invoice, 0 without customers."""
    orders = clean.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID").agg(F.count_distinct("InvoiceNo").alias("n"))
    share = ratio(F.count_if(F.col("n") > 1) * 100, F.count(F.lit(1)))
    return _one(half_even(F.coalesce(share, F.lit(0.0))), "repeat_purchase_rate", orders)


def retention_rate(clean: DataFrame) -> DataFrame:
    """Percent of customers seen by the middle of the observed time span who are seen after it too, 0 without any."""
    customers = materialize(
        clean.groupBy("CustomerID").agg(F.min("InvoiceDate").alias("first"), F.max("InvoiceDate").alias("last"))
    )
    retained = ratio(F.count_if(F.col("_early") & F.col("_late")) * 100, F.count_if("_early"))
    share = half_even(F.coalesce(retained, F.lit(0.0)))
    return _one(share, "customer_retention_rate", _with_halves(customers, customers, []))


def avg_monthly_growth(clean: DataFrame) -> DataFrame:
    """Mean growth in percent from each observed month to the next, null with fewer than two."""
    return _one(half_even(F.avg("GrowthPct")), "avg_monthly_growth_pct", monthly_growth(clean))


def sliced_kpis(
    clean: DataFrame,
    rfm: DataFrame | None = None,
    *,
    years: list[int] | None = None,
    countries: list[str] | None = None,
    start: str | None = None,
    end: str | None = None,
    segments: list[str] | None = None,
    product_text: str | None = None,
) -> DataFrame:
    """Headline KPIs on the clean lines that pass every given filter (absent filters do not restrict).

    ``segments`` keeps lines of customers whose segment (from ``rfm``, built
    over all clean lines) is listed; it is a semi join, so the customer
    table is never collected.
    """
    sliced = clean
    if years is not None:
        sliced = sliced.where(F.col("OrderYear").isin(list(years)))
    if countries is not None:
        sliced = sliced.where(F.col("Country").isin(list(countries)))
    if start is not None:
        sliced = sliced.where(F.col("InvoiceDate") >= F.to_timestamp_ntz(F.lit(start)))
    if end is not None:
        sliced = sliced.where(F.col("InvoiceDate") <= F.to_timestamp_ntz(F.lit(end)))
    if product_text is not None:
        sliced = sliced.where(F.lower(F.col("Description")).contains(product_text.lower()))
    if segments is not None:
        if rfm is None:
            raise ValueError("a segment filter needs the rfm_segments table")
        chosen = rfm.where(F.col("Segment").isin(list(segments))).select("CustomerID")
        sliced = sliced.join(chosen, "CustomerID", "left_semi")
    return kpi_summary(sliced, with_months=False)


def kpis_by_country(clean: DataFrame) -> DataFrame:
    """The headline KPIs of every market, each on that market's lines alone."""
    return kpi_summary(clean.where(F.col("Country").isNotNull()), by=["Country"], with_months=False)


# Reference SQL (DuckDB). The customer summary as a common table expression
# ``customer_summary`` that follows the clean-lines expression.
CUSTOMER_SUMMARY_CTE = """,
country_counts AS (
  SELECT CustomerID, Country, count(*) AS n FROM clean WHERE Country IS NOT NULL
  GROUP BY CustomerID, Country
), main_country AS (
  SELECT CustomerID, Country FROM (
    SELECT CustomerID, Country,
           row_number() OVER (PARTITION BY CustomerID ORDER BY n DESC, Country) AS k
    FROM country_counts) WHERE k = 1
), customer_totals AS (
  SELECT CustomerID, CAST(sum(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
         CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS TotalOrders,
         CAST(sum(Quantity) AS BIGINT) AS TotalItems,
         min(InvoiceDate) AS FirstPurchase, max(InvoiceDate) AS LastPurchase
  FROM clean WHERE CustomerID IS NOT NULL GROUP BY CustomerID
), customer_summary AS (
  SELECT p.CustomerID, p.TotalRevenue, p.TotalOrders, p.TotalItems, p.FirstPurchase, p.LastPurchase,
         m.Country,
         round_even(CAST(p.TotalRevenue AS DOUBLE) / nullif(p.TotalOrders, 0) * 100, 0) / 100
           AS AvgOrderValue,
         CAST(floor(date_diff('microsecond', p.FirstPurchase, p.LastPurchase) / 86400000000.0)
              AS BIGINT) AS TenureDays
  FROM customer_totals p LEFT JOIN main_country m USING (CustomerID)
)
"""

CUSTOMER_SUMMARY_SQL = CLEAN_LINES_SQL + CUSTOMER_SUMMARY_CTE + "SELECT * FROM customer_summary"


def kpi_sql(by_country: bool) -> str:
    """Reference SQL (DuckDB) of the headline KPIs, whole or per market, without the month map."""
    g = "Country" if by_country else "'ALL'"
    where = "WHERE Country IS NOT NULL" if by_country else ""
    first = "g.grp AS Country, " if by_country else ""
    return CLEAN_LINES_SQL + f""",
base AS (SELECT {g} AS grp, * FROM clean {where}),
groups AS (SELECT DISTINCT grp FROM base UNION SELECT 'ALL' WHERE NOT {str(by_country).lower()}),
rev AS (SELECT grp, sum(Revenue) AS total_revenue FROM base GROUP BY grp),
inv AS (SELECT grp, InvoiceNo, sum(Revenue) AS r FROM base WHERE InvoiceNo IS NOT NULL GROUP BY grp, InvoiceNo),
invk AS (SELECT grp, count(*) AS total_orders, sum(r) AS inv_total FROM inv GROUP BY grp),
cust AS (SELECT grp, CustomerID, count(DISTINCT InvoiceNo) AS n_inv, min(InvoiceDate) AS f,
                max(InvoiceDate) AS l FROM base GROUP BY grp, CustomerID),
bounds AS (SELECT grp, min(f) AS lo, max(l) AS hi FROM cust GROUP BY grp),
flags AS (
  SELECT c.grp, c.CustomerID, c.n_inv,
         date_diff('microsecond', b.lo, c.f) * 2 <= date_diff('microsecond', b.lo, b.hi) AS early,
         date_diff('microsecond', b.lo, c.l) * 2 > date_diff('microsecond', b.lo, b.hi) AS late
  FROM cust c JOIN bounds b USING (grp) WHERE c.CustomerID IS NOT NULL
),
custk AS (SELECT grp, count(*) AS total_customers, count(*) FILTER (WHERE n_inv > 1) AS rep,
                 count(*) FILTER (WHERE early) AS early, count(*) FILTER (WHERE early AND late) AS kept
          FROM flags GROUP BY grp),
months AS (SELECT grp, YearMonth, sum(Revenue) AS r FROM base WHERE YearMonth IS NOT NULL GROUP BY grp, YearMonth),
growth AS (
  SELECT grp, avg((CAST(r AS DOUBLE) / nullif(CAST(p AS DOUBLE), 0) - 1) * 100) AS gr
  FROM (SELECT grp, r, lag(r) OVER (PARTITION BY grp ORDER BY YearMonth) AS p FROM months) GROUP BY grp
)
SELECT {first}CAST(coalesce(r.total_revenue, 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(coalesce(i.total_orders, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(c.total_customers, 0) AS BIGINT) AS total_customers,
       round_even(CAST(i.inv_total AS DOUBLE) / nullif(i.total_orders, 0) * 100, 0) / 100 AS avg_order_value,
       coalesce(round_even(CAST(r.total_revenue AS DOUBLE) / nullif(c.total_customers, 0) * 100, 0) / 100, 0.0)
         AS revenue_per_customer,
       coalesce(round_even(CAST(c.rep * 100 AS DOUBLE) / nullif(c.total_customers, 0) * 100, 0) / 100, 0.0)
         AS repeat_purchase_rate,
       coalesce(round_even(CAST(c.kept * 100 AS DOUBLE) / nullif(c.early, 0) * 100, 0) / 100, 0.0)
         AS customer_retention_rate,
       round_even(gr.gr * 100, 0) / 100 AS avg_monthly_growth_pct
FROM groups g LEFT JOIN rev r USING (grp) LEFT JOIN invk i USING (grp)
     LEFT JOIN custk c USING (grp) LEFT JOIN growth gr USING (grp)
"""


KPIS_BY_COUNTRY_SQL = kpi_sql(True)
SLICED_KPIS_SQL = kpi_sql(False)

MONTHLY_GROWTH_SQL = CLEAN_LINES_SQL + """,
months AS (
  SELECT YearMonth, CAST(sum(Revenue) AS DECIMAL(28,2)) AS Revenue
  FROM clean WHERE YearMonth IS NOT NULL GROUP BY YearMonth
), lagged AS (
  SELECT YearMonth, Revenue, lag(Revenue) OVER (ORDER BY YearMonth) AS PrevRevenue FROM months
)
SELECT YearMonth, Revenue, PrevRevenue,
       (CAST(Revenue AS DOUBLE) / nullif(CAST(PrevRevenue AS DOUBLE), 0) - 1) * 100 AS GrowthPct,
       (CAST(Revenue AS DOUBLE) / nullif(CAST(PrevRevenue AS DOUBLE), 0) - 1) * 100 >= 0 AS NonNegative
FROM lagged WHERE PrevRevenue IS NOT NULL ORDER BY YearMonth
"""

MONTHLY_MOVING_AVERAGE_SQL = CLEAN_LINES_SQL + """,
months AS (
  SELECT YearMonth, CAST(sum(Revenue) AS DECIMAL(28,2)) AS Revenue
  FROM clean WHERE YearMonth IS NOT NULL GROUP BY YearMonth
)
SELECT YearMonth, Revenue,
       CASE WHEN count(*) OVER w = 3 THEN CAST(sum(Revenue) OVER w AS DOUBLE) / 3 END AS MA3
FROM months
WINDOW w AS (ORDER BY YearMonth ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
ORDER BY YearMonth
"""

MONTHLY_REVENUE_SQL = CLEAN_LINES_SQL + """
SELECT YearMonth, CAST(sum(Revenue) AS DECIMAL(28,2)) AS Revenue
FROM clean WHERE YearMonth IS NOT NULL GROUP BY YearMonth
"""


def single_kpi_sql(column: str) -> str:
    """Reference SQL of one headline KPI as a one-row table."""
    return f"SELECT {column} FROM ({SLICED_KPIS_SQL})"
