"""Writers and readers for the jobs' outputs, and publishing tables for SQL.

Tables are Parquet, replaced on every write; the clean line table is
partitioned by ``YearMonth`` so month filters prune files. Published tables
are stored anew each time, and SQL then switches to the new version. CSV and JSON are
for exchange with BI tools. Readers of optional outputs return a typed,
empty table when the path does not exist, and raise on any other error.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import PLACE
from tillroll.operators.quality import conform_transactions
from tillroll.sources.tables import CSV_OPTIONS, CSV_READ_OPTIONS
from tillroll.workspace import latest_version, materialize, new_version


CSV_FILE_ROWS = 500_000
# Files that a task writes to at the same time: the months of five years.
OPEN_FILES = 60


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, as_dealt: bool = False) -> str:
    """Replace the Parquet table at ``path``.

    With ``as_dealt`` every task writes its own rows, to a file for each partition that it has rows of. That saves
    shuffling a table whose order goes with its partitions, as invoice numbers go with months. The files of a task are
    open together, so its rows need no sorting by partition, which would spill where a task reads many.
    """
    if partition_by and as_dealt:
        with _open_files(df.sparkSession, OPEN_FILES):
            df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    elif partition_by:
        _parts_writer(df, partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return path


@contextmanager
def _open_files(spark: SparkSession, most: int) -> Iterator[None]:
    """Let each task keep up to ``most`` files open while the block writes; rows of further partitions are sorted."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def replace_parts(df: DataFrame, path: str, partition_by: list[str]) -> str:
    """Replace only the partitions of the Parquet table at ``path`` that ``df`` has rows for."""
    _parts_writer(df, partition_by).option("partitionOverwriteMode", "dynamic").parquet(path)
    return path


def _parts_writer(df: DataFrame, partition_by: list[str]) -> DataFrameWriter:
    """Rows of one partition go to few tasks, and a large partition to several, so files are few and of even size."""
    return df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)


def write_csv(df: DataFrame, path: str) -> str:
    """Replace a headered CSV folder at ``path`` (RFC-4180 quoting).

    A file that may hold line breaks in quotes is read by one task, so files
    are kept to a bounded number of rows.
    """
    (
        df.write.mode("overwrite")
        .options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS)
        .csv(path)
    )
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Replace a JSON-lines folder at ``path``; map columns are kept as JSON objects."""
    df.write.mode("overwrite").json(path)
    return path


def write_metrics(record: DataFrame, json_path: str, csv_path: str | None = None) -> None:
    """A record as JSON (maps kept) and, if asked, as a one-row CSV without its map columns; it is worked out once."""
    record = materialize(record) if csv_path else record
    write_json(record.coalesce(1), json_path)
    if csv_path:
        flat = [f.name for f in record.schema.fields if not isinstance(f.dataType, T.MapType)]
        write_csv(record.select(*flat).coalesce(1), csv_path)


def _missing(err: AnalysisException) -> bool:
    return (err.getCondition() or "") == "PATH_NOT_FOUND"


def read_optional(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The table at ``path`` read with ``schema``; an empty table of that schema if the path is absent."""
    try:
        reader = spark.read.schema(schema)
        if fmt == "csv":
            return reader.options(**CSV_READ_OPTIONS).csv(path)
        if fmt == "json":
            return reader.json(path)
        return reader.parquet(path)
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], schema)
        raise


def read_record(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The one-row JSON document at ``path``; one row of nulls if it is absent."""
    if exists(spark, path):
        return spark.read.schema(schema).json(path)
    return spark.createDataFrame([(None,) * len(schema)], T.StructType([T.StructField(f.name, f.dataType) for f in schema]))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


DATABASE = "tillroll"
PUBLISHED = ["transactions", "customer_summary", "rfm_segments"]
ROW_COUNTS = "row_counts"


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each named table, one global count each, stacked."""
    counts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def publish_tables(
    spark: SparkSession, clean: DataFrame, customers: DataFrame, rfm: DataFrame, base: str
) -> DataFrame:
    """Store a new version of the three SQL tables under ``base``, switch SQL over to it, and return their row counts.

    ``transactions`` holds every clean line with its surrogate id and is
    partitioned by YearMonth. An empty customer table is skipped: not
    written and not counted. Earlier versions stay for queries that still
    read them, until their folders are deleted.
    """
    version = new_version(base)
    written = ["transactions"]
    # Without rows there are no month folders to tell the columns from, so an empty table is written as one file.
    months = None if clean.isEmpty() else ["YearMonth"]
    write_table(conform_transactions(clean), f"{version}/transactions", months, as_dealt=PLACE in clean.columns)
    for name, df in (("customer_summary", customers), ("rfm_segments", rfm)):
        if df.isEmpty():
            continue
        write_table(df, f"{version}/{name}")
        written.append(name)
    write_table(table_row_counts({name: spark.read.parquet(f"{version}/{name}") for name in written}), f"{version}/{ROW_COUNTS}")
    register_tables(spark, base)
    return spark.read.parquet(f"{version}/{ROW_COUNTS}")


def published_version(spark: SparkSession, base: str) -> str | None:
    """The folder of the newest complete version under ``base``; row counts are written last."""
    return latest_version(spark, base, ROW_COUNTS)


def register_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Make the newest tables published under ``base`` known to SQL: as views of the session and in the catalog.

    The catalog entries stand in the database ``tillroll``, last as long as the catalog does, and are views of the
    version's files. Altering a view is one step of the catalog, so readers find the old version or the new one, never
    a missing or half-written table.
    """
    version, tables = published_version(spark, base), {}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    for name in [n for n in PUBLISHED if version and exists(spark, f"{version}/{n}/_SUCCESS")]:
        tables[name] = spark.read.parquet(f"{version}/{name}")
        tables[name].createOrReplaceTempView(name)
        known = spark.catalog.tableExists(f"{DATABASE}.{name}")
        if known and spark.catalog.getTable(f"{DATABASE}.{name}").tableType != "VIEW":
            spark.sql(f"DROP TABLE {DATABASE}.{name}")
            known = False
        spark.sql(f"{'ALTER' if known else 'CREATE'} VIEW {DATABASE}.{name} AS SELECT * FROM parquet.`{version}/{name}`")
    return tables


def _row_counts_sql() -> str:
    from tillroll.operators.kpis import CUSTOMER_SUMMARY_CTE
    from tillroll.operators.rfm import RFM_SEGMENTS_SQL

    return RFM_SEGMENTS_SQL + CUSTOMER_SUMMARY_CTE + """
SELECT 'transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean
UNION ALL SELECT 'customer_summary', CAST(count(*) AS BIGINT) FROM customer_summary
UNION ALL SELECT 'rfm_segments', CAST(count(*) AS BIGINT) FROM rfm
"""


# Reference SQL (DuckDB) for the row counts of the three published tables.
TABLE_ROW_COUNTS_SQL = _row_counts_sql()
