"""Monthly revenue forecasting with a linear trend-and-season model.

The series is revenue per observed month, in order; ``TimeIndex`` is the
0-based position (calendar gaps are not filled). Predictors are TimeIndex,
MonthSin = sin(2 pi Month / 12), MonthCos = cos(2 pi Month / 12) and the
Quarter as a number. The first floor(0.8 n) months train an ordinary
least-squares fit with intercept; the rest are held out for testing, and
the forecast uses the training fit as it is.

Every function takes ``by``: grouping keys (for example ``["Country"]``)
that fit one independent model per group in the same plan. The fit reduces
each group's training months to means and covariances (one aggregate) and
solves the 4 x 4 normal equations by Gaussian elimination written as column
arithmetic, one projection per step. The covariance matrix is symmetric
positive semi-definite, so elimination needs no pivoting; a pivot that falls
below a relative tolerance marks collinear predictors and gives null
coefficients, as do fewer than ``min_train`` training months.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import half_even
from tillroll.operators.cleaning import CLEAN_LINES_SQL
from tillroll.workspace import materialize

PREDICTORS = ["TimeIndex", "MonthSin", "MonthCos", "Quarter"]
COEFFICIENTS = [f"b_{p}" for p in PREDICTORS]


def month_features(year_month: Column) -> dict[str, Column]:
    """Month, Quarter, MonthSin and MonthCos of a 'yyyy-MM' column."""
    month = F.substring(year_month, 6, 2).cast("int")
    angle = F.lit(2 * math.pi) * month.cast("double") / 12.0
    return {
        "Month": month,
        "Quarter": (F.floor((month - 1) / 3) + 1).cast("int"),
        "MonthSin": F.sin(angle),
        "MonthCos": F.cos(angle),
    }


def monthly_series(
    clean: DataFrame, by: list[str] | None = None, test_size: float = 0.2
) -> DataFrame:
    """One row per observed (group, month): revenue, TimeIndex, calendar predictors and the split.

    The window runs over months within a group, a table whose size is the
    number of months, never lines.
    """
    by = list(by or [])
    months = (
        clean.where(F.col("YearMonth").isNotNull())
        .groupBy(*by, "YearMonth")
        .agg(F.sum("Revenue").cast("double").alias("MonthlyRevenue"))
    )
    w = Window.partitionBy(*by).orderBy("YearMonth")
    whole = Window.partitionBy(*by)
    n = F.count(F.lit(1)).over(whole)
    n_train = F.floor(n * (1.0 - test_size)).cast("int")
    indexed = months.withColumns(
        {"TimeIndex": (F.row_number().over(w) - 1).cast("int"), "_ntrain": n_train}
    )
    series = indexed.withColumns(month_features(F.col("YearMonth"))).select(
        *by,
        "YearMonth",
        "MonthlyRevenue",
        "TimeIndex",
        "Month",
        "Quarter",
        "MonthSin",
        "MonthCos",
        F.when(F.col("TimeIndex") < F.col("_ntrain"), "train").otherwise("test").alias("Split"),
    )
    # The fit, the scoring and the forecast all read the series; it is stored once.
    return materialize(series)


def _solve(stats: DataFrame, by: list[str], k: int, tol: float) -> DataFrame:
    """Solve S b = c for each row, where S[i][j] is ``_s{i}{j}`` (i <= j) and c[i] is ``_c{i}``."""
    cur = stats
    a = {(i, j): f"_s{min(i, j)}{max(i, j)}" for i in range(k) for j in range(k)}
    c = {i: f"_c{i}" for i in range(k)}
    singular = F.lit(False)
    for p in range(k):
        piv = F.col(a[(p, p)])
        singular = singular | piv.isNull() | (piv <= F.lit(tol) * F.col(f"_d{p}"))
        new_cols: dict[str, Column] = {}
        for i in range(p + 1, k):
            factor = F.try_divide(F.col(a[(i, p)]), piv)
            for j in range(p + 1, k):
                new_cols[f"_a{p}_{i}{j}"] = F.col(a[(i, j)]) - factor * F.col(a[(p, j)])
            new_cols[f"_y{p}_{i}"] = F.col(c[i]) - factor * F.col(c[p])
        cur = cur.withColumns(new_cols)
        for i in range(p + 1, k):
            for j in range(p + 1, k):
                a[(i, j)] = f"_a{p}_{i}{j}"
            c[i] = f"_y{p}_{i}"
        cur = cur.withColumn("_singular", singular)
        singular = F.col("_singular")
    for i in reversed(range(k)):
        acc = F.col(c[i])
        for j in range(i + 1, k):
            acc = acc - F.col(a[(i, j)]) * F.col(f"_b{j}")
        cur = cur.withColumn(f"_b{i}", F.try_divide(acc, F.col(a[(i, i)])))
    return cur


def forecast_fit(
    series: DataFrame, by: list[str] | None = None, min_train: int = 5, tol: float = 1e-10
) -> DataFrame:
    """Slopes ``b_*``, ``intercept`` and ``n_train`` per group, from the training months."""
    by = list(by or [])
    k = len(PREDICTORS)
    train = series.where(F.col("Split") == "train").select(
        *by, *[F.col(p).cast("double").alias(p) for p in PREDICTORS], F.col("MonthlyRevenue").alias("_y")
    )
    aggs = [F.count(F.lit(1)).cast("int").alias("n_train"), F.avg("_y").alias("_my")]
    aggs += [F.avg(p).alias(f"_m{i}") for i, p in enumerate(PREDICTORS)]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.covar_pop(PREDICTORS[i], PREDICTORS[j]).alias(f"_s{i}{j}"))
        aggs.append(F.covar_pop(PREDICTORS[i], "_y").alias(f"_c{i}"))
    stats = train.groupBy(*by).agg(*aggs)
    stats = stats.withColumns({f"_d{i}": F.col(f"_s{i}{i}") for i in range(k)})
    solved = _solve(stats, by, k, tol)
    ok = (F.col("n_train") >= min_train) & ~F.col("_singular")
    intercept = F.col("_my")
    for i in range(k):
        intercept = intercept - F.col(f"_b{i}") * F.col(f"_m{i}")
    return solved.select(
        *by,
        *[F.when(ok, F.col(f"_b{i}")).alias(COEFFICIENTS[i]) for i in range(k)],
        F.when(ok, intercept).alias("intercept"),
        "n_train",
    )


def _prediction() -> Column:
    pred = F.col("intercept")
    for p, b in zip(PREDICTORS, COEFFICIENTS):
        pred = pred + F.col(b) * F.col(p).cast("double")
    return pred


def _join_fit(rows: DataFrame, fit: DataFrame, by: list[str]) -> DataFrame:
    # One fit row per group: a key join when grouped, a broadcast of one row otherwise.
    return rows.join(fit, by, "left") if by else rows.crossJoin(F.broadcast(fit))


def actual_vs_predicted(series: DataFrame, fit: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Every observed month's actual revenue and the training fit's unclipped prediction."""
    by = list(by or [])
    return _join_fit(series, fit, by).select(
        *by,
        "YearMonth",
        "TimeIndex",
        F.col("MonthlyRevenue").alias("Actual"),
        _prediction().alias("Predicted"),
        "Split",
    )


def forecast_metrics(series: DataFrame, fit: DataFrame, by: list[str] | None = None) -> DataFrame:
    """MAE, MSE, RMSE (2 places) and R-squared (4 places) of the fit on the test months."""
    by = list(by or [])
    scored = actual_vs_predicted(series, fit, by).where(F.col("Split") == "test")
    e = F.col("Actual") - F.col("Predicted")
    # With no keys this is a global aggregate, which keeps its one row without test months.
    agg = scored.groupBy(*by).agg(
        F.avg(F.abs(e)).alias("_mae"),
        F.avg(e * e).alias("_mse"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop("Actual") * F.count("Actual")).alias("_sst"),
    )
    return agg.select(
        *by,
        half_even(F.col("_mae")).alias("MAE"),
        half_even(F.col("_mse")).alias("MSE"),
        half_even(F.sqrt(F.col("_mse"))).alias("RMSE"),
        half_even(F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst")), 4).alias("R2"),
    )


FORECAST_COLUMNS = ["YearMonth", "TimeIndex", "Month", "Quarter", "MonthSin", "MonthCos", "ForecastRevenue"]


def revenue_forecast(
    series: DataFrame, fit: DataFrame, by: list[str] | None = None, horizon: int = 6
) -> DataFrame:
    """The ``horizon`` calendar months after each group's last observed month.

    TimeIndex continues from the number of observed months; the prediction
    is floored at 0 and rounded half-even to cents (null when the fit is).
    """
    by = list(by or [])
    last = series.groupBy(*by).agg(
        F.max("YearMonth").alias("_last"), F.count(F.lit(1)).cast("int").alias("_n")
    )
    ahead = last.select(*by, "_last", "_n", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"))
    ahead = ahead.where(F.col("_last").isNotNull())
    first_day = F.to_date(F.concat(F.col("_last"), F.lit("-01")))
    future = ahead.select(
        *by,
        F.date_format(F.add_months(first_day, F.col("_k")), "yyyy-MM").alias("YearMonth"),
        (F.col("_n") - 1 + F.col("_k")).cast("int").alias("TimeIndex"),
    ).withColumns(month_features(F.col("YearMonth")))
    pred = _prediction()
    return _join_fit(future, fit, by).select(
        *by,
        *FORECAST_COLUMNS[:-1],
        half_even(F.when(pred < 0, F.lit(0.0)).otherwise(pred)).alias("ForecastRevenue"),
    )


def history_with_forecast(series: DataFrame, forecast: DataFrame) -> DataFrame:
    """Observed months (Kind 'actual') followed by forecast months (Kind 'forecast')."""
    actual = series.select("YearMonth", F.lit("actual").alias("Kind"), F.col("MonthlyRevenue").alias("Revenue"))
    ahead = forecast.select(
        "YearMonth", F.lit("forecast").alias("Kind"), F.col("ForecastRevenue").alias("Revenue")
    )
    return actual.unionByName(ahead)


def forecast_total(forecast: DataFrame) -> DataFrame:
    """Sum of the rounded forecasts with the first and last period; 0 and 'N/A' if empty."""
    return forecast.agg(
        F.coalesce(F.sum("ForecastRevenue"), F.lit(0.0)).alias("Total"),
        F.coalesce(F.min("YearMonth"), F.lit("N/A")).alias("FirstPeriod"),
        F.coalesce(F.max("YearMonth"), F.lit("N/A")).alias("LastPeriod"),
    ).select(half_even(F.col("Total")).alias("Total"), "FirstPeriod", "LastPeriod")


def forecast_vs_last_year(forecast: DataFrame, series: DataFrame) -> DataFrame:
    """Each forecast month against the observed revenue of the same month a year earlier."""
    prior = series.select(
        F.col("YearMonth").alias("LastYearMonth"), F.col("MonthlyRevenue").alias("LastYearRevenue")
    )
    first_day = F.to_date(F.concat(F.col("YearMonth"), F.lit("-01")))
    keyed = forecast.select(
        "YearMonth",
        "ForecastRevenue",
        F.date_format(F.add_months(first_day, -12), "yyyy-MM").alias("LastYearMonth"),
    )
    joined = keyed.join(prior, "LastYearMonth", "left")
    change = (F.try_divide(F.col("ForecastRevenue"), F.col("LastYearRevenue")) - 1.0) * 100.0
    return joined.select(
        "YearMonth",
        "ForecastRevenue",
        "LastYearMonth",
        "LastYearRevenue",
        F.when(F.col("LastYearRevenue") != 0, change).alias("ChangePct"),
    )


# Reference SQL (DuckDB) for the monthly series with predictors and split.
FORECAST_FEATURES_SQL = CLEAN_LINES_SQL + """,
months AS (SELECT YearMonth, CAST(sum(Revenue) AS DOUBLE) AS MonthlyRevenue
           FROM clean WHERE YearMonth IS NOT NULL GROUP BY YearMonth),
indexed AS (SELECT *, CAST(row_number() OVER (ORDER BY YearMonth) - 1 AS INTEGER) AS TimeIndex,
                   count(*) OVER () AS n, CAST(substr(YearMonth, 6, 2) AS INTEGER) AS Month FROM months)
SELECT YearMonth, MonthlyRevenue, TimeIndex, Month,
       CAST((Month - 1) // 3 + 1 AS INTEGER) AS Quarter,
       sin(2 * pi() * Month / 12) AS MonthSin, cos(2 * pi() * Month / 12) AS MonthCos,
       CASE WHEN TimeIndex < floor(n * 0.8) THEN 'train' ELSE 'test' END AS Split
FROM indexed
"""

CHRONOLOGICAL_SPLIT_SQL = f"SELECT YearMonth, TimeIndex, Split FROM ({FORECAST_FEATURES_SQL})"


def forecast_sql(by_country: bool = False, horizon: int = 6, tol: float = 1e-10) -> dict[str, str]:
    """Reference SQL (DuckDB) for the forecast family, keyed by query name.

    The statements share one chain of common table expressions: the monthly
    series with predictors, the training means and covariances, one
    elimination step per predictor, and the fitted coefficients.
    """
    k = len(PREDICTORS)
    g = "Country" if by_country else "'ALL'"
    where = "AND Country IS NOT NULL" if by_country else ""
    xs = ["CAST(TimeIndex AS DOUBLE)", "MonthSin", "MonthCos", "CAST(Quarter AS DOUBLE)"]
    aggs = ["count(*) AS n_train", "avg(y) AS my"] + [f"avg(x{i}) AS m{i}" for i in range(k)]
    for i in range(k):
        aggs += [f"covar_pop(x{i}, x{j}) AS s{i}{j}" for j in range(i, k)] + [f"covar_pop(x{i}, y) AS c{i}"]
    a = {(i, j): f"s{min(i, j)}{max(i, j)}" for i in range(k) for j in range(k)}
    c = {i: f"c{i}" for i in range(k)}
    steps, prev, singular = [], "stats", "false"
    for p in range(k):
        piv = a[(p, p)]
        cols = []
        for i in range(p + 1, k):
            factor = f"(CASE WHEN {piv} = 0 THEN NULL ELSE {a[(i, p)]} / {piv} END)"
            cols += [f"{a[(i, j)]} - {factor} * {a[(p, j)]} AS a{p}_{i}{j}" for j in range(p + 1, k)]
            cols.append(f"{c[i]} - {factor} * {c[p]} AS y{p}_{i}")
        cols.append(f"({singular}) OR {piv} IS NULL OR {piv} <= {tol} * s{p}{p} AS sing{p}")
        steps.append(f"e{p} AS (SELECT *, {', '.join(cols)} FROM {prev})")
        for i in range(p + 1, k):
            for j in range(p + 1, k):
                a[(i, j)] = f"a{p}_{i}{j}"
            c[i] = f"y{p}_{i}"
        prev, singular = f"e{p}", f"sing{p}"
    for i in reversed(range(k)):
        acc = " - ".join([c[i]] + [f"{a[(i, j)]} * b{j}" for j in range(i + 1, k)])
        steps.append(f"r{i} AS (SELECT *, CASE WHEN {a[(i, i)]} = 0 THEN NULL ELSE ({acc}) / {a[(i, i)]} END AS b{i} FROM {prev})")
        prev = f"r{i}"
    ok = f"n_train >= 5 AND NOT {singular}"
    intercept = " - ".join(["my"] + [f"b{i} * m{i}" for i in range(k)])
    group_by = "GROUP BY g" if by_country else ""
    chain = CLEAN_LINES_SQL + f""",
months AS (SELECT {g} AS g, YearMonth, CAST(sum(Revenue) AS DOUBLE) AS y
           FROM clean WHERE YearMonth IS NOT NULL {where} GROUP BY ALL),
indexed AS (SELECT *, CAST(row_number() OVER (PARTITION BY g ORDER BY YearMonth) - 1 AS INTEGER) AS TimeIndex,
                   count(*) OVER (PARTITION BY g) AS n, CAST(substr(YearMonth, 6, 2) AS INTEGER) AS Month
            FROM months),
series AS (SELECT *, CAST((Month - 1) // 3 + 1 AS INTEGER) AS Quarter, sin(2 * pi() * Month / 12) AS MonthSin,
                  cos(2 * pi() * Month / 12) AS MonthCos,
                  CASE WHEN TimeIndex < floor(n * 0.8) THEN 'train' ELSE 'test' END AS Split
           FROM indexed),
stats AS (SELECT {"g, " if by_country else "'ALL' AS g, "}{", ".join(aggs)}
          FROM (SELECT g, y, {", ".join(f"{x} AS x{i}" for i, x in enumerate(xs))} FROM series WHERE Split = 'train')
          {group_by}),
{", ".join(steps)},
fit AS (SELECT g, {", ".join(f"CASE WHEN {ok} THEN b{i} END AS {COEFFICIENTS[i]}" for i in range(k))},
               CASE WHEN {ok} THEN {intercept} END AS intercept, CAST(n_train AS INTEGER) AS n_train FROM {prev}),
scored AS (SELECT s.*, f.intercept + {" + ".join(f"f.{COEFFICIENTS[i]} * {xs[i]}" for i in range(k))} AS Predicted
           FROM series s LEFT JOIN fit f USING (g)),
last AS (SELECT g, max(YearMonth) AS last_month, count(*) AS n FROM series GROUP BY g),
future AS (SELECT g, strftime(CAST(last_month || '-01' AS DATE) + to_months(CAST(h AS INTEGER)), '%Y-%m') AS YearMonth,
                  CAST(n - 1 + h AS INTEGER) AS TimeIndex
           FROM last, range(1, {horizon + 1}) t(h)),
future_x AS (SELECT *, CAST(substr(YearMonth, 6, 2) AS INTEGER) AS Month FROM future),
ahead AS (SELECT g, YearMonth, TimeIndex, Month, CAST((Month - 1) // 3 + 1 AS INTEGER) AS Quarter,
                 sin(2 * pi() * Month / 12) AS MonthSin, cos(2 * pi() * Month / 12) AS MonthCos
          FROM future_x),
forecast AS (SELECT a.*, round_even(CASE WHEN p < 0 THEN 0 ELSE p END * 100, 0) / 100 AS ForecastRevenue
             FROM (SELECT a.*, f.intercept + {" + ".join(f"f.{COEFFICIENTS[i]} * {xs[i].replace('TimeIndex', 'a.TimeIndex').replace('Quarter', 'a.Quarter').replace('MonthSin', 'a.MonthSin').replace('MonthCos', 'a.MonthCos')}" for i in range(k))} AS p
                   FROM ahead a LEFT JOIN fit f USING (g)) a)
"""
    cols = "YearMonth, TimeIndex, Month, Quarter, MonthSin, MonthCos, ForecastRevenue"
    if by_country:
        return {"forecast_by_country": chain + f"SELECT g AS Country, {cols} FROM forecast"}
    e = "(y - Predicted)"
    return {
        "forecast_fit": chain + f"SELECT {', '.join(COEFFICIENTS)}, intercept, n_train FROM fit",
        "actual_vs_predicted": chain + "SELECT YearMonth, TimeIndex, y AS Actual, Predicted, Split FROM scored",
        "forecast_metrics": chain
        + f"""SELECT round_even(avg(abs({e})) * 100, 0) / 100 AS MAE,
       round_even(avg({e} * {e}) * 100, 0) / 100 AS MSE,
       round_even(sqrt(avg({e} * {e})) * 100, 0) / 100 AS RMSE,
       round_even((1 - sum({e} * {e}) / nullif(var_pop(y) * count(y), 0)) * 10000, 0) / 10000 AS R2
FROM scored WHERE Split = 'test'""",
        "revenue_forecast": chain + f"SELECT {cols} FROM forecast",
        "history_with_forecast": chain
        + "SELECT YearMonth, 'actual' AS Kind, y AS Revenue FROM series "
        + "UNION ALL SELECT YearMonth, 'forecast', ForecastRevenue FROM forecast",
        "forecast_total": chain
        + """SELECT round_even(coalesce(sum(ForecastRevenue), 0) * 100, 0) / 100 AS Total,
       coalesce(min(YearMonth), 'N/A') AS FirstPeriod, coalesce(max(YearMonth), 'N/A') AS LastPeriod
FROM forecast""",
        "forecast_vs_last_year": chain
        + """SELECT f.YearMonth, f.ForecastRevenue,
       strftime(CAST(f.YearMonth || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m') AS LastYearMonth,
       s.y AS LastYearRevenue,
       CASE WHEN s.y <> 0 THEN (f.ForecastRevenue / s.y - 1) * 100 END AS ChangePct
FROM forecast f
LEFT JOIN series s ON s.YearMonth = strftime(CAST(f.YearMonth || '-01' AS DATE) - INTERVAL 12 MONTH, '%Y-%m')""",
    }


FORECAST_SQL = {**forecast_sql(False), **forecast_sql(True)}
