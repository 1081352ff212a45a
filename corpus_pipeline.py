"""Corpus preparation: from raw documents to token ids, in stages that each write their result.

Every stage takes (spark, docs, sf_dir) and works on what the one before kept. `run` writes each result as Parquet
in the session's shared folder and reads it again, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, pieces, quality, simhash, toxicity
from tillroll.workspace import materialize, output_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are not predicted toxic, by a network fitted to the stored labels."""
    net = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.scorer(spark, net)("text") < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules, without the lines that are frequent in their source."""
    kept = quality.judged(docs).where("kept")
    own = {"text": F.col("text"), "n_chars": F.length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return kept.select(*(own.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id."""
    rows = _numbered(docs)
    groups = simhash.near_duplicates(_texts(rows)).select(F.col("doc_id").alias("row_id"), "component_id")
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id"))
    first = rows.select("row_id", "doc_id").join(groups, "row_id").groupBy("component_id").agg(smallest.alias("first")).select("first.row_id")
    return rows.join(first, "row_id", "left_semi").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark item."""
    rows = _numbered(docs)
    found = decontamination.leaks(_texts(rows), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return rows.join(found.select(F.col("doc_id").alias("row_id")).distinct(), "row_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return pieces.encoded(docs, pieces.shared_model(spark, pieces.default_model()))


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with a stored unique `row_id` to select them by, as a doc_id can be missing or stand in several rows."""
    return materialize(docs.withColumn("row_id", F.monotonically_increasing_id()))


def _texts(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("row_id").alias("doc_id"), "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_leaked),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the last result."""
    folder = output_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
