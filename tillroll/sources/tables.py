"""Typed readers for the stored tables.

Each reader declares its schema, so the Parquet scan reads only the columns a
plan needs (``ReadSchema``) and receives its filters (``PushedFilters``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import schemas

# Headered, RFC-4180 quoted CSV that keeps text exactly: no trimming of
# leading or trailing blanks, and line breaks inside quotes belong to the text.
# Null is written as nothing and empty text as two quotes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}

# Spark tells the two apart on reading only if null has a mark of its own; the
# mark stands for an unquoted empty field and never appears in a file.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\0", "emptyValue": ""}

_SCHEMAS = {
    "invoice_lines": schemas.INVOICE_LINES,
    "landing_rows": schemas.LANDING_ROWS,
    "product_pool": schemas.PRODUCT_POOL,
    "country_mix": schemas.COUNTRY_MIX,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of ``data_dir`` with its declared schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine columns of the landed invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight raw columns of the invoice lines (load time left out)."""
    return read_invoice_lines(spark, data_dir).select(*schemas.RAW_COLUMNS)


def read_clean_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reload a written clean line table (Parquet, or headered CSV) with its declared 14 columns."""
    reader = spark.read.schema(schemas.TRANSACTIONS)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    return reader.format(fmt).load(path).select(*schemas.CLEAN_COLUMNS)
