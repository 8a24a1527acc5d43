"""From raw documents to packed training sequences, one operator a stage.

Every stage takes (spark, docs, root) and returns the documents it keeps, with the
columns of ``docs``; the last returns the pieces of packed sequences. ``root`` is the
dataset folder, from which a stage reads further tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm import contamination, language, near_duplicates, packing, secrets
from fareway.session import scratch_path
from fareway.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter, null and empty ones included, and those in no language that was learned.

    Languages are learned from the labelled documents; without any, all documents with a letter stay.
    """
    network = language.fit(docs.select(F.col("doc_id").alias("key"), "text", "lang"), held_out=0.1)
    if not network.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct(*docs.columns).alias("doc"), language.detect(network, "text").alias("found"))
    return found.where((F.col("found.lang") != language.UNKNOWN) & (F.col("found.score") >= network.least)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of every group of near-duplicates, that with the least id.

    Rows are told apart by a number of their own, as ids can be null or repeated. Rows with a
    null or empty text all stay.
    """
    path = f"{scratch_path(spark, 'numbered')}/docs"
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "group_id")
    first = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = rows.select("row", "doc.doc_id").join(groups, "row").groupBy("group_id").agg(first.alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also an edited one. Null and empty texts hold none."""
    leaks = contamination.leaks_in(docs, read_table(spark, root, "benchmark"))
    return docs.where(F.size(leaks) == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by their kinds. Null and empty texts stay as they are."""
    clean = docs.withColumn("text", secrets.redacted("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack all documents into full sequences with every source's share; a null or empty text is its end token."""
    return packing.pack(docs)


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the dataset's documents, each written and read again."""
    docs, folder = read_table(spark, root, "documents"), scratch_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
