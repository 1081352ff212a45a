"""Cleaning: raw invoice lines to the clean line table ("clean lines").

The rules run in this order:

1. ``drop_duplicate_lines``: rows equal in the eight raw columns (nulls equal) count once;
2. ``fill_missing_description``: a null description becomes ``Unknown Product``;
3. ``drop_missing_customer``: rows without a customer are dropped;
4. ``keep_positive_price``: only ``UnitPrice > 0`` stays (a missing price is dropped);
5. ``keep_positive_quantity``: only ``Quantity > 0`` stays (zero and missing are dropped);
6. ``drop_cancelled_invoices``: invoices starting with upper-case ``C`` are dropped;
   lower-case ``c`` and a missing invoice number stay;

then ``line_revenue`` and ``calendar_features`` derive the six new columns.

Rules 3-6 are functions of the de-duplication key, so Catalyst pushes them
below the de-duplication into the Parquet scan; the de-duplication is the
only shuffle. Because the fill runs after de-duplication, a filled row may
equal another row, and both stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_revenue as _line_revenue
from tillroll.schemas import CLEAN_COLUMNS, RAW_COLUMNS

UNKNOWN_PRODUCT = "Unknown Product"
# Lines that one task holds at most when copies are dropped: with the table grows the number of tasks, not their memory.
LINES_PER_TASK = 500_000
# A number that grows from line to line in the order of the raw columns, with gaps.
PLACE = "Place"


def tasks_for(lines: DataFrame) -> list[int]:
    """The number of tasks to deal ``lines`` out to; empty if one share for every core is small enough.

    Where no number is given, Spark joins shares until they fill its advisory size, which holds far more lines.
    """
    needed = -(-lines.count() // LINES_PER_TASK)
    return [needed] if needed > lines.sparkSession.sparkContext.defaultParallelism else []


def drop_duplicate_lines(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in the eight raw columns.

    The lines are dealt out by their values first, so that a task holds only
    the distinct lines of its share. De-duplicating before the shuffle would
    hold, and spill, nearly all lines of a large file, as few are copies.
    Copies of one line meet in one task, which keeps the first and passes
    over the others.
    """
    return df.select(*RAW_COLUMNS).repartition(*tasks_for(df), *RAW_COLUMNS).dropDuplicates()


def fill_missing_description(df: DataFrame) -> DataFrame:
    return df.withColumn("Description", F.coalesce(F.col("Description"), F.lit(UNKNOWN_PRODUCT)))


def drop_missing_customer(df: DataFrame) -> DataFrame:
    return df.where(F.col("CustomerID").isNotNull())


def keep_positive_price(df: DataFrame) -> DataFrame:
    return df.where(F.col("UnitPrice") > 0)


def keep_positive_quantity(df: DataFrame) -> DataFrame:
    return df.where(F.col("Quantity") > 0)


def is_cancelled(invoice: str = "InvoiceNo"):
    """True for invoice numbers starting with upper-case ``C``; false for null."""
    return F.coalesce(F.col(invoice).startswith("C"), F.lit(False))


def drop_cancelled_invoices(df: DataFrame) -> DataFrame:
    return df.where(~is_cancelled())


def line_revenue(df: DataFrame) -> DataFrame:
    """Revenue = Quantity x UnitPrice, rounded half-even to cents per line, before any sum."""
    return df.withColumn("Revenue", _line_revenue())


def calendar_features(df: DataFrame) -> DataFrame:
    """Date parts of InvoiceDate as stored (zone-less); null dates give null parts."""
    d = F.col("InvoiceDate")
    return df.withColumns(
        {
            "OrderYear": F.year(d).cast("int"),
            "OrderMonth": F.month(d).cast("int"),
            "OrderDay": F.dayofmonth(d).cast("int"),
            "OrderDayOfWeek": F.date_format(d, "EEEE"),
            "YearMonth": F.date_format(d, "yyyy-MM"),
        }
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """The clean line table: rules 1-6, then Revenue and the calendar fields."""
    return _clean_distinct(drop_duplicate_lines(raw))


def placed_transactions(raw: DataFrame) -> DataFrame:
    """The clean line table in the order of its raw columns, with each line's ``PLACE``, to be stored as it is.

    Every task gets one range of that order, so the shuffle that brings copies together sorts the table too.
    Descriptions are filled before it, with a mark that keeps a filled line apart from one that had that text.
    """
    lines = fill_missing_description(raw.select(*RAW_COLUMNS, F.col("Description").isNull().alias("_filled")))
    distinct = lines.repartitionByRange(*tasks_for(raw), *RAW_COLUMNS).dropDuplicates()
    return _clean_distinct(distinct.drop("_filled")).sortWithinPartitions(*RAW_COLUMNS).withColumn(PLACE, F.monotonically_increasing_id())


def _clean_distinct(lines: DataFrame) -> DataFrame:
    return (
        lines.transform(fill_missing_description)
        .transform(drop_missing_customer)
        .transform(keep_positive_price)
        .transform(keep_positive_quantity)
        .transform(drop_cancelled_invoices)
        .transform(line_revenue)
        .transform(calendar_features)
        .select(*CLEAN_COLUMNS)
    )


# Reference SQL (DuckDB) for the clean lines, as a common table expression that
# other reference queries extend with ", name AS (...) SELECT ...".
CLEAN_LINES_SQL = """
WITH clean AS (
  SELECT InvoiceNo, StockCode, coalesce(Description, 'Unknown Product') AS Description,
         Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
         CAST(round_even(Quantity * UnitPrice, 2) AS DECIMAL(18,2)) AS Revenue,
         CAST(year(InvoiceDate) AS INTEGER) AS OrderYear,
         CAST(month(InvoiceDate) AS INTEGER) AS OrderMonth,
         CAST(day(InvoiceDate) AS INTEGER) AS OrderDay,
         strftime(InvoiceDate, '%A') AS OrderDayOfWeek,
         strftime(InvoiceDate, '%Y-%m') AS YearMonth
  FROM (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
                        UnitPrice, CustomerID, Country
        FROM invoice_lines) AS d
  WHERE CustomerID IS NOT NULL AND UnitPrice > 0 AND Quantity > 0
    AND NOT coalesce(starts_with(InvoiceNo, 'C'), false)
)
"""

CLEAN_TRANSACTIONS_SQL = CLEAN_LINES_SQL + "SELECT * FROM clean"

# Reference SQL (DuckDB) for each rule on its own over the raw lines.
_RAW = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"
DROP_DUPLICATE_LINES_SQL = f"SELECT DISTINCT {_RAW} FROM invoice_lines"
FILL_MISSING_DESCRIPTION_SQL = (
    "SELECT InvoiceNo, StockCode, coalesce(Description, 'Unknown Product') AS Description, Quantity, "
    "InvoiceDate, UnitPrice, CustomerID, Country FROM invoice_lines"
)
DROP_MISSING_CUSTOMER_SQL = f"SELECT {_RAW} FROM invoice_lines WHERE CustomerID IS NOT NULL"
KEEP_POSITIVE_PRICE_SQL = f"SELECT {_RAW} FROM invoice_lines WHERE UnitPrice > 0"
KEEP_POSITIVE_QUANTITY_SQL = f"SELECT {_RAW} FROM invoice_lines WHERE Quantity > 0"
DROP_CANCELLED_INVOICES_SQL = (
    f"SELECT {_RAW} FROM invoice_lines WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false)"
)
LINE_REVENUE_SQL = (
    f"SELECT {_RAW}, CAST(round_even(Quantity * UnitPrice, 2) AS DECIMAL(18,2)) AS Revenue FROM invoice_lines"
)
CALENDAR_FEATURES_SQL = (
    f"SELECT {_RAW}, CAST(year(InvoiceDate) AS INTEGER) AS OrderYear, "
    "CAST(month(InvoiceDate) AS INTEGER) AS OrderMonth, CAST(day(InvoiceDate) AS INTEGER) AS OrderDay, "
    "strftime(InvoiceDate, '%A') AS OrderDayOfWeek, strftime(InvoiceDate, '%Y-%m') AS YearMonth "
    "FROM invoice_lines"
)
