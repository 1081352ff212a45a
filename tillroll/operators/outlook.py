"""Monthly demand per product, and which customers change their segment from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import ratio
from tillroll.functions.ranking import global_row_number, quantile_bucket
from tillroll.functions.timeparts import whole_days
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.operators.rfm import segment_label
from tillroll.schemas import MONEY_SUM
from tillroll.workspace import materialize


def _first_day(month: str):
    return F.to_date(F.concat(F.col(month), F.lit("-01")))


def _seasons(months: DataFrame, split: str, learned: str, wanted: str) -> DataFrame:
    """The ``wanted`` months with what the ``learned`` ones say: all units sold, and the mean of the same calendar month.

    A calendar month that was never observed takes the mean of all months.
    """
    seen = months.where(learned)
    total = seen.agg(F.sum("_units").alias("_total"), F.avg("_units").alias("_mean"))
    by_month = seen.groupBy(F.month("_day").alias("_month")).agg(F.avg("_units").alias("_season"))
    rows = months.where(wanted).withColumn("_month", F.month("_day")).join(by_month, "_month", "left")
    return rows.crossJoin(F.broadcast(total)).select(
        "_day", F.lit(split).alias("Split"), F.coalesce("_season", "_mean").alias("_season"), "_total"
    )


def product_demand_forecast(clean: DataFrame, horizon: int = 6, train_share: tuple[int, int] = (4, 5)) -> DataFrame:
    """Units per product in the held-out months and the ``horizon`` months after the last one, with their forecast.

    The model has one effect per product and one per calendar month: a product keeps its share of all units sold, and
    all products share the seasons. The held-out months are forecast from the first ``train_share`` of the months, the
    coming ones from all. Without a month to learn from, the forecast is 0.
    """
    units = materialize(
        clean.where("YearMonth IS NOT NULL").groupBy("StockCode", "YearMonth").agg(F.sum("Quantity").alias("_units"))
    )
    totals = units.groupBy("YearMonth").agg(F.sum("_units").alias("_units"))
    span = totals.agg(F.min("YearMonth").alias("_from"), F.max("YearMonth").alias("_to")).where("_from IS NOT NULL")
    last = F.add_months(_first_day("_to"), horizon)
    calendar = span.select(
        (F.months_between(_first_day("_to"), _first_day("_from")).cast("int") + 1).alias("_n"),
        F.posexplode(F.sequence(_first_day("_from"), last, F.expr("INTERVAL 1 MONTH"))).alias("_at", "_day"),
    )
    part, whole = train_share
    months = materialize(
        calendar.withColumn("YearMonth", F.date_format("_day", "yyyy-MM"))
        .join(totals, "YearMonth", "left")
        .withColumn("_units", F.when(F.col("_at") < F.col("_n"), F.coalesce("_units", F.lit(0))))
        .withColumn("_train", F.floor(F.col("_n") * part / whole))
    )
    outlook = _seasons(months, "test", "_at < _train", "_at >= _train AND _at < _n").unionByName(
        _seasons(months, "forecast", "_at < _n", "_at >= _n")
    )
    # A product's months and the calendar are both as long as the observed time, so they travel as short arrays.
    learned = months.where("_at < _train").select("YearMonth", F.lit(True).alias("_learned"))
    products = units.join(F.broadcast(learned), "YearMonth", "left").groupBy("StockCode").agg(
        F.coalesce(F.sum(F.when(F.col("_learned"), F.col("_units"))), F.lit(0)).alias("_train_units"),
        F.sum("_units").alias("_all_units"),
        F.map_from_entries(F.collect_list(F.struct("YearMonth", "_units"))).alias("_sold"),
    )
    ahead = outlook.agg(F.collect_list(F.struct("_day", "Split", "_season", "_total")).alias("_ahead"))
    rows = products.crossJoin(F.broadcast(ahead)).select("*", F.explode("_ahead").alias("_m")).select("*", "_m.*")
    month, test = F.date_format("_day", "yyyy-MM"), F.col("Split") == "test"
    share = ratio(F.when(test, F.col("_train_units")).otherwise(F.col("_all_units")), F.col("_total"))
    return rows.select(
        "StockCode",
        month.alias("YearMonth"),
        "Split",
        F.when(test, F.coalesce(F.try_element_at("_sold", month), F.lit(0))).cast("bigint").alias("Units"),
        F.coalesce(share * F.col("_season"), F.lit(0.0)).alias("ForecastUnits"),
    )


def demand_metrics(demand: DataFrame) -> DataFrame:
    """MAE, MSE, RMSE and R2 of the held-out months of a demand forecast; nulls without any."""
    units = F.col("Units").cast("double")
    error = F.col("ForecastUnits") - units
    figures = demand.where("Split = 'test'").agg(
        F.avg(F.abs(error)).alias("MAE"), F.avg(error * error).alias("MSE"), F.var_pop(units).alias("_spread")
    )
    return figures.select("MAE", "MSE", F.sqrt("MSE").alias("RMSE"), (1 - F.try_divide("MSE", "_spread")).alias("R2"))


def segment_changes(clean: DataFrame, q: int = 4) -> DataFrame:
    """Each customer's first segment and every later change, judged at each month's end on the lines until then.

    Lines are summed per customer and month before anything is ranked. The table that is ranked has one row per
    customer and month since the first purchase, since a customer who buys nothing can change too.
    """
    lines = clean.where("InvoiceDate IS NOT NULL AND CustomerID IS NOT NULL").select(
        "CustomerID", "InvoiceNo", "Revenue", "InvoiceDate", F.trunc("InvoiceDate", "month").alias("_day")
    )
    # An invoice counts from the first month in which the customer has a line of it.
    invoices = lines.groupBy("CustomerID", "InvoiceNo", "_day").agg(
        F.sum("Revenue").alias("_revenue"), F.max("InvoiceDate").alias("_last")
    )
    seen_before = F.lag("_day").over(Window.partitionBy("CustomerID", "InvoiceNo").orderBy("_day")).isNotNull()
    new = F.when(F.col("InvoiceNo").isNotNull() & ~F.col("_again"), 1).otherwise(0)
    active = materialize(
        invoices.withColumn("_again", seen_before)
        .groupBy("CustomerID", "_day")
        .agg(F.sum("_revenue").alias("_revenue"), F.sum(new).alias("_orders"), F.max("_last").alias("_last"))
    )
    end = active.agg(F.max("_day").alias("_end"))
    # Each active month stands for the months until the customer's next one.
    per_customer = Window.partitionBy("CustomerID").orderBy("_day")
    until = F.coalesce(F.add_months(F.lead("_day").over(per_customer), -1), F.col("_end"))
    totals = active.crossJoin(F.broadcast(end)).select(
        "CustomerID",
        "_last",
        F.sum("_orders").over(per_customer).alias("Frequency"),
        F.sum("_revenue").over(per_customer).cast(MONEY_SUM).alias("Monetary"),
        F.sequence("_day", until, F.expr("INTERVAL 1 MONTH")).alias("_days"),
    )
    states = totals.withColumn("_day", F.explode("_days")).drop("_days")
    states = states.withColumn("Recency", whole_days("_last", F.add_months("_day", 1).cast("timestamp_ntz")))
    scored = materialize(states)
    # One row per calendar month: how many customers it has, and how many rows the months before it have.
    sizes = scored.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    sizes = materialize(sizes.withColumn("_before", F.sum("_n").over(Window.orderBy("_day")) - F.col("_n")))
    scored = scored.join(F.broadcast(sizes), "_day")
    for metric, score in (("Recency", "_r"), ("Frequency", "F_Score"), ("Monetary", "M_Score")):
        numbered = global_row_number(scored, [F.col("_day"), F.col(metric), F.col("CustomerID")], "_row")
        scored = numbered.withColumn(score, quantile_bucket(F.col("_row") - F.col("_before"), F.col("_n"), q)).drop("_row")
    labelled = scored.withColumn("R_Score", q + 1 - F.col("_r")).select("CustomerID", "_day", segment_label().alias("Segment"))
    previous = labelled.withColumn("PreviousSegment", F.lag("Segment").over(per_customer))
    return previous.where("PreviousSegment IS NULL OR PreviousSegment != Segment").select(
        "CustomerID", F.date_format("_day", "yyyy-MM").alias("YearMonth"), "Segment", "PreviousSegment"
    )


# Reference SQL (DuckDB): every customer ranked anew over all lines before each month's end.
SEGMENT_CHANGES_SQL = CLEAN_LINES_SQL + """,
ends AS (
  SELECT unnest(generate_series(date_trunc('month', a), b, INTERVAL 1 MONTH)) AS m
  FROM (SELECT min(InvoiceDate) AS a, max(InvoiceDate) AS b FROM clean)
), metrics AS (
  SELECT m, CustomerID, count(DISTINCT InvoiceNo) AS f, sum(Revenue) AS v,
         floor(date_diff('microsecond', max(InvoiceDate), m + INTERVAL 1 MONTH) / 86400000000.0) AS r
  FROM ends JOIN clean ON InvoiceDate < m + INTERVAL 1 MONTH GROUP BY m, CustomerID
), ranked AS (
  SELECT m, CustomerID, count(*) OVER (PARTITION BY m) AS n,
         row_number() OVER (PARTITION BY m ORDER BY r, CustomerID) AS rr,
         row_number() OVER (PARTITION BY m ORDER BY f, CustomerID) AS rf,
         row_number() OVER (PARTITION BY m ORDER BY v, CustomerID) AS rm
  FROM metrics
), scored AS (
  SELECT m, CustomerID, 5 - greatest(1, coalesce(((rr - 1) * 4 + n - 2) // nullif(n - 1, 0), 1)) AS r,
         greatest(1, coalesce(((rf - 1) * 4 + n - 2) // nullif(n - 1, 0), 1)) AS f,
         greatest(1, coalesce(((rm - 1) * 4 + n - 2) // nullif(n - 1, 0), 1)) AS v
  FROM ranked
), named AS (
  SELECT m, CustomerID,
         CASE WHEN r >= 3 AND f >= 3 AND v >= 3 THEN 'Champions' WHEN r >= 3 AND f >= 2 THEN 'Loyal Customers'
              WHEN r >= 2 AND v >= 2 THEN 'Potential Loyalists' WHEN r <= 2 AND f >= 2 THEN 'At Risk'
              ELSE 'Lost Customers' END AS s
  FROM scored
)
SELECT CustomerID, strftime(m, '%Y-%m'), s, p
FROM (SELECT *, lag(s) OVER (PARTITION BY CustomerID ORDER BY m) AS p FROM named) WHERE p IS NULL OR p != s
"""
