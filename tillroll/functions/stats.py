"""Exact quantiles, summary statistics and equal-width histograms from value counts.

Statistics of a whole column start from ``value_counts``: its distinct values with their multiplicities, computed in one
partial-aggregated pass over the input and stored once. Quantiles,
moments, capping and histogram bins are then computed on that table, which
is never larger than the input and usually far smaller (prices, order
counts and day counts repeat), so the input is read once however many
statistics are asked for.

Exact quantiles interpolate linearly between order statistics: for m sorted
values and probability p the position is p (m - 1). Spark's ``percentile``
keeps every distinct value of a group in one buffer. Here the counted values
of a whole column are numbered with a distributed running total. Quantiles
per group are selected without sorting: a mergeable sketch brackets each
wanted rank, and a second pass counts the values below and inside the
brackets, which settles them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import half_even, ratio
from tillroll.functions.ranking import running_total
from tillroll.workspace import materialize

VALUE, COUNT = "_v", "_c"


def value_counts(df: DataFrame, value: str) -> DataFrame:
    """Stored table of (``_v``, ``_c``): each non-null value of ``value`` and how often it occurs."""
    base = df.select(F.col(value).alias(VALUE)).where(F.col(VALUE).isNotNull())
    return materialize(base.groupBy(VALUE).agg(F.count(F.lit(1)).alias(COUNT)))


def quantiles_of_counts(counts: DataFrame, probs: list[float], names: list[str] | None = None) -> DataFrame:
    """One row with a double column per probability, from the value-count table of a whole column; no row if it is empty."""
    names = list(names or [f"p{int(round(p * 100))}" for p in probs])
    ranked = running_total(counts, [F.col(VALUE)], F.col(COUNT), "_before")
    size = F.broadcast(counts.agg(F.sum(COUNT).alias("_m")))
    up_to = F.col("_before") + F.col(COUNT)
    place = lambda p: F.lit(float(p)) * (F.col("_m") - 1)
    at = lambda rank: F.min(F.when(up_to > rank, F.col(VALUE).cast("double")))
    picked = [at(F.floor(place(p)) + step).alias(f"_{i}_{step}") for i, p in enumerate(probs) for step in (0, 1)]
    one = ranked.crossJoin(size).agg(F.first("_m").alias("_m"), *picked).where(F.col("_m") > 0)
    return one.select(*[_between(F.col(f"_{i}_0"), F.col(f"_{i}_1"), place(p)).alias(name) for i, (p, name) in enumerate(zip(probs, names))])


def _between(low: Column, high: Column, place: Column) -> Column:
    return low + (F.coalesce(high, low) - low) * (place - F.floor(place))


# Sketch error as 1 / accuracy of all ranks, evenly spaced quantiles read from a sketch, and groups that are broadcast.
_ACCURACY, _GRID, _MOST_GROUPS = 10_000, 1_000, 10_000


def exact_quantiles(
    df: DataFrame, value: str, probs: list[float], by: list[str] | None = None, names: list[str] | None = None
) -> DataFrame:
    """One row per ``by`` group with a double column per probability; nulls left out, empty groups absent.

    Reads ``df`` twice for groups, so store it first if it is costly.
    """
    if not by:
        return quantiles_of_counts(value_counts(df, value), probs, names)
    names = list(names or [f"p{int(round(p * 100))}" for p in probs])
    rows = df.select(*by, F.col(value).cast("double").alias(VALUE)).where(F.col(VALUE).isNotNull())
    grid = F.expr(f"percentile_approx({VALUE}, array({', '.join(f'{i / _GRID}D' for i in range(_GRID + 1))}), {_ACCURACY})")
    groups = materialize(rows.groupBy(*by).agg(F.count("*").alias("_m"), grid.alias("_grid")))
    rank = lambda p: F.floor(F.lit(float(p)) * (F.col("_m") - 1))

    def edge(p: float, side: int) -> Column:
        """A value surely below the wanted rank, or above the one after it; without limit near the ends."""
        share = (rank(p) + side) / F.col("_m") + side / _ACCURACY
        at = F.floor(share * _GRID).cast("int") + 2 * side
        return F.coalesce(F.when((at >= 0) & (at <= _GRID), F.get("_grid", at)), F.lit(side * float("inf")))

    brackets = F.array(*[F.struct(edge(p, -1).alias("low"), edge(p, 1).alias("high"), rank(p).alias("rank")) for p in probs])
    groups = groups.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(by)], "_m", brackets.alias("_b"))
    # Few groups go to every task. Many are joined by key, since then no few keys hold all rows.
    groups = F.broadcast(groups) if groups.count() <= _MOST_GROUPS else groups
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(by)]
    inside = F.exists("_b", lambda b: (F.col(VALUE) >= b["low"]) & (F.col(VALUE) <= b["high"]))
    below = [F.count_if(F.col(VALUE) < F.col("_b")[i]["low"]).alias(f"_below{i}") for i in range(len(probs))]
    counted = rows.join(groups, same).groupBy(*by, F.when(inside, F.col(VALUE)).alias("_in")).agg(
        F.count("*").alias(COUNT), F.first("_m").alias("_m"), F.first("_b").alias("_b"), *below
    )
    cut = F.posexplode(F.array(*[F.struct(F.col("_b")[i].alias("b"), F.col(f"_below{i}").alias("below")) for i in range(len(probs))])).alias("_i", "_cut")
    cuts = counted.select(*by, "_in", COUNT, "_m", cut)
    held = F.when((F.col("_in") >= F.col("_cut.b.low")) & (F.col("_in") <= F.col("_cut.b.high")), F.col(COUNT)).otherwise(0)
    group = Window.partitionBy(*by, "_i")
    up_to = F.sum("_cut.below").over(group) + F.sum(held).over(group.orderBy("_in").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    settled = cuts.withColumn("_held", held).withColumn("_up_to", up_to).where(F.col("_held") > 0)
    at = lambda step: F.min(F.when(F.col("_up_to") > F.col("_cut.b.rank") + step, F.col("_in")))
    chosen = settled.groupBy(*by, "_i").agg(F.first("_m").alias("_m"), at(0).alias("_low"), at(1).alias("_high"))
    return chosen.groupBy(*by).agg(
        *[
            F.max(F.when(F.col("_i") == i, _between(F.col("_low"), F.col("_high"), F.lit(float(p)) * (F.col("_m") - 1)))).alias(name)
            for i, (p, name) in enumerate(zip(probs, names))
        ]
    )


STAT_COLUMNS = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]


def describe(df: DataFrame, value: str, by: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of ``value`` (2 places), per ``by`` group.

    The mean is the exact sum over the count; the deviation is taken around
    that mean in a second pass. Without ``by`` there is exactly one row, also
    for empty input (count 0, the rest null), and ``df`` is read once.
    """
    by, quartiles, v = list(by or []), ["q25", "q50", "q75"], F.col(VALUE)
    if by:
        rows = df.select(*by, F.col(value).alias(VALUE)).where(v.isNotNull())
        first = rows.groupBy(*by).agg(
            F.count("*").alias("count"),
            ratio(F.sum(v), F.count("*")).alias("mean"),
            F.stddev_samp(v.cast("double")).alias("std"),
            F.min(v).cast("double").alias("min"),
            F.max(v).cast("double").alias("max"),
        )
        joined = first.join(exact_quantiles(df, value, [0.25, 0.5, 0.75], by, quartiles), by)
    else:
        counts, c = value_counts(df, value), F.col(COUNT)
        first = counts.agg(
            F.sum(c).alias("count"),
            ratio(F.sum(v * c), F.sum(c)).alias("mean"),
            F.min(v).cast("double").alias("min"),
            F.max(v).cast("double").alias("max"),
        )
        squares = F.sum(F.pow(v.cast("double") - F.col("mean"), 2) * c)
        spread = counts.crossJoin(first.select("mean")).agg(F.sqrt(F.try_divide(squares, F.sum(c) - 1)).alias("std"))
        # Global aggregates always have one row, so the statistics keep theirs on empty input.
        middle = quantiles_of_counts(counts, [0.25, 0.5, 0.75], quartiles).agg(*[F.max(q).alias(q) for q in quartiles])
        joined = first.crossJoin(spread).crossJoin(middle)
    std = F.when(F.col("count") >= 2, F.col("std"))
    return joined.select(
        *by,
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        half_even(F.col("mean")).alias("mean"),
        half_even(std).alias("std"),
        *[half_even(F.col(s)).alias(s) for s in STAT_COLUMNS[3:]],
    )


def _edge(i: Column, bins: int) -> Column:
    width = (F.col("_hi") - F.col("_lo")) / float(bins)
    return F.when(i >= bins, F.col("_hi")).otherwise(F.col("_lo") + i.cast("double") * width)


def histogram_of_counts(counts: DataFrame, bins: int) -> DataFrame:
    """Equal-width histogram of a value-count table from its smallest to its largest value.

    Bin k (1-based) covers [lo_k, hi_k); the last bin also holds its upper
    edge; a constant input is widened by 0.5 each way. Every bin is returned,
    empty ones with n = 0. The bin grid is as long as ``bins``.
    """
    spark = counts.sparkSession
    v = F.col(VALUE).cast("double")
    bounds = counts.agg(F.min(v).alias("_min"), F.max(v).alias("_max"))
    same = F.col("_min") == F.col("_max")
    bounds = bounds.select(
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).where(F.col("_lo").isNotNull())
    width = (F.col("_hi") - F.col("_lo")) / float(bins)
    raw = F.floor((v - F.col("_lo")) / width).cast("int")
    located = counts.crossJoin(F.broadcast(bounds)).withColumn(
        "_i", F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    )
    # Settle values that floating-point rounding put one bin off its edges.
    located = located.withColumn(
        "_i", F.when((F.col("_i") > 0) & (v < _edge(F.col("_i"), bins)), F.col("_i") - 1).otherwise(F.col("_i"))
    ).withColumn(
        "_i",
        F.when((F.col("_i") < bins - 1) & (v >= _edge(F.col("_i") + 1, bins)), F.col("_i") + 1).otherwise(
            F.col("_i")
        ),
    )
    filled = located.groupBy("_i").agg(F.sum(COUNT).alias("n"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("_i")).crossJoin(F.broadcast(bounds))
    return grid.join(filled, "_i", "left").select(
        (F.col("_i") + 1).cast("int").alias("bin"),
        _edge(F.col("_i"), bins).alias("bin_lo"),
        _edge(F.col("_i") + 1, bins).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def histogram(values: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width histogram of a column (see ``histogram_of_counts``)."""
    return histogram_of_counts(value_counts(values, value), bins)


def capped_counts(counts: DataFrame, cap: DataFrame) -> DataFrame:
    """A value-count table with values above ``cap`` (a one-row table with column ``q``) set to it."""
    v = F.col(VALUE).cast("double")
    joined = counts.crossJoin(F.broadcast(cap))
    return (
        joined.select(F.when(v > F.col("q"), F.col("q")).otherwise(v).alias(VALUE), F.col(COUNT))
        .groupBy(VALUE)
        .agg(F.sum(COUNT).alias(COUNT))
    )


def mean_of_counts(counts: DataFrame) -> DataFrame:
    """One row: the mean of a value-count table's values (null if empty)."""
    return counts.agg(ratio(F.sum(F.col(VALUE) * F.col(COUNT)), F.sum(COUNT)).alias("mean"))


__all__ = [
    "COUNT",
    "STAT_COLUMNS",
    "VALUE",
    "capped_counts",
    "describe",
    "exact_quantiles",
    "histogram",
    "histogram_of_counts",
    "mean_of_counts",
    "quantiles_of_counts",
    "value_counts",
]
