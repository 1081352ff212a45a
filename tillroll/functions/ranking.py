"""Ranking helpers: top-k with a rank column, and exact global running counts.

``running_total`` gives every row the sum of a weight over all rows before it
in a total order, without sending all rows through one task. The rows are
range-partitioned and sorted once and stored, which fixes each row's
partition and place; a table with one row per partition holds the weight of
the partitions before it. ``global_row_number`` is the same with every row
counting one, where the place in the partition already is the number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import materialize


def top_k(df: DataFrame, n: int | None, order: list[Column], rank_col: str = "Rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank column in front.

    ``orderBy`` next to ``limit`` plans as a distributed top-k
    (``TakeOrderedAndProject``); only the ``n`` survivors are ranked. Without
    ``n`` every row is ranked, which suits tables of a few groups.
    """
    head = df if n is None else df.orderBy(*order).limit(n)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns]).orderBy(rank_col)


def quantile_bucket(rank: Column, n: int | Column, q: int) -> Column:
    """Bucket 1..q of rank r in 1..n: max(1, ceil((r - 1) q / (n - 1))); 1 when n = 1.

    Computed in integers, so bucket sizes never depend on floating-point edges.
    """
    size = F.lit(n) if isinstance(n, int) else n
    b = F.floor(F.try_divide((rank - 1) * q + (size - 2), size - 1))
    return F.greatest(F.lit(1), b.cast("int")).cast("int")


def _placed(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` stored in ``order``, with each row's partition ``_pid`` and its place ``_at`` in it."""
    stored = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order))
    pid = F.spark_partition_id()
    return stored.withColumns({"_pid": pid, "_at": F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)})


def _before(placed: DataFrame, weight: Column) -> DataFrame:
    """Total weight of all partitions before each one: a row per partition."""
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = placed.groupBy("_pid").agg(F.sum(weight).alias("_s"))
    return sizes.select("_pid", (F.sum("_s").over(running) - F.col("_s")).alias("_off"))


def running_total(df: DataFrame, order: list[Column], weight: Column, out: str) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows strictly before each row in ``order``.

    ``order`` must be ascending, non-null expressions forming a total order
    (end with a unique key).
    """
    placed = _placed(df.withColumn("_w", weight), order)
    within = Window.partitionBy("_pid").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = placed.join(F.broadcast(_before(placed, F.col("_w"))), "_pid").withColumn(
        out, F.sum("_w").over(within) - F.col("_w") + F.col("_off")
    )
    return total.drop("_pid", "_at", "_off", "_w")


def global_row_number(df: DataFrame, order: list[Column], out: str = "RowNo") -> DataFrame:
    """Add ``out`` = row_number() over ``order`` (1-based), with one shuffle and no window over the rows."""
    return _numbered(_placed(df, order), out)


def number_places(df: DataFrame, place: str, out: str = "RowNo") -> DataFrame:
    """Turn ``place``, stored from ``monotonically_increasing_id`` over a sorted table, into row numbers without gaps.

    ``df`` must hold every row of that table, and only those. Nothing but the sizes of its parts is shuffled.
    """
    pid = F.shiftright(place, 33)
    return _numbered(df.withColumns({"_pid": pid, "_at": F.col(place) - F.shiftleft(pid, 33)}), out)


def _numbered(placed: DataFrame, out: str) -> DataFrame:
    numbered = placed.join(F.broadcast(_before(placed, F.lit(1).cast("bigint"))), "_pid")
    return numbered.withColumn(out, (F.col("_off") + F.col("_at") + 1).cast("bigint")).drop("_pid", "_at", "_off")
