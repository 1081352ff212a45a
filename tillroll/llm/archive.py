"""Content-addressed web archive.

A crawl repeats many payloads. The archive stores each distinct payload once, under its SHA-256 digest, and keeps
the exact WARC header block of every record apart from it. Reading joins the two and checks every payload against
its digest, so a damaged store is noticed instead of returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.workspace import output_dir

ORIGIN = "urn:record:"


@dataclass
class Archive:
    """Folders of the header table (record_id, header, address) and the payload table (address, payload)."""

    headers: str
    payloads: str


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column as 32 upper-case base-32 characters: five hexadecimal digits make four of them."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(revisit: Column, date: str) -> Column:
    """Header block of a record, with CRLF line ends and the closing empty line."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = F.regexp_replace("uri", r"[\r\n]+", "%0A")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit(f"<{ORIGIN}"), F.col("record_id").cast("string"), F.lit(">"))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", uri), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")), line("WARC-Refers-To", F.concat(F.lit(f"<{ORIGIN}"), F.col("response").cast("string"), F.lit(">"))))).otherwise(""),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("size").cast("string"))),
        F.lit("\r\n"),
    )


def write(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> Archive:
    """Archive `records` (record_id: long, uri: string, payload: binary) under `folder`.

    Among records with equal payloads of at least `least_bytes` bytes, that with the largest id is the response and
    the others revisit it; smaller payloads are all responses. A null payload counts as empty and a null uri leaves
    its header line out. Rows repeated with the same id are written alike. Other columns are ignored.
    """
    sealed = records.select("record_id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumn("address", F.sha2("payload", 256))
    sealed.select("address", "payload").dropDuplicates(["address"]).write.parquet(f"{folder}/payloads")
    known = sealed.select("record_id", "uri", F.unhex("address").alias("address"), base32_sha1(F.col("payload")).alias("sha1"), F.length("payload").alias("size"))
    responses = known.groupBy("address").agg(F.max("record_id").alias("response"))
    revisit = (F.col("size") >= least_bytes) & (F.col("record_id") != F.col("response"))
    known.join(responses, "address").select("record_id", _header(revisit, date).alias("header"), F.lower(F.hex("address")).alias("address")).write.parquet(f"{folder}/headers")
    return Archive(f"{folder}/headers", f"{folder}/payloads")


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1), F.lit(""))


def read(spark: SparkSession, archive: Archive) -> DataFrame:
    """Original records of an archive, rebuilt by joining headers with payloads.

    Gives record_id, header, payload, payload_bytes, payload_digest (base-32 SHA-1), record_type and refers_to, all
    taken from what is stored. A payload that does not match its address stops the job with an error.
    """
    payloads = spark.read.parquet(archive.payloads)
    damaged = F.raise_error(F.concat(F.lit("damaged payload at "), "address"))
    payloads = payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("address"), F.col("payload")).otherwise(damaged.cast("binary")))
    payloads = payloads.select("address", "payload", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    number = lambda field: F.regexp_extract(field, rf"{ORIGIN}(-?\d+)", 1).cast("long")
    headers = spark.read.parquet(archive.headers).select(
        number(_field("WARC-Record-ID")).alias("record_id"), "header", "address", _field("WARC-Type").alias("record_type"), F.when(_field("WARC-Refers-To").isNotNull(), number(_field("WARC-Refers-To"))).alias("refers_to")
    )
    return headers.join(payloads, "address").drop("address")


def page_records(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every crawled page and list the records as read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload"))
    stored = read(spark, write(pages, output_dir(spark, "archive", folder)))
    return stored.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
