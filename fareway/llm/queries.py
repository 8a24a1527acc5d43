"""The operators of this package applied to the tables of a dataset folder.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages``
(page_id, url, html). Every function reads whole tables and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm import contamination, language, near_duplicates, neighbours, packing, paragraphs, quality, repeated_bytes, secrets, token_files, warc
from fareway.session import scratch_path
from fareway.sources.tables import read_table


def _fold(count: int) -> Column:
    """A row's fold, by the checksum of its ``doc_id`` as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(count))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written as archives without repeated payloads, and read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), path)
    return (warc.read_archives(spark, path, payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; the fold with remainder 2 of 4 is never learned from."""
    docs = read_table(spark, root, "documents")
    network = language.fit(docs.where(_fold(4) != 2).select(F.col("doc_id").alias("key"), "text", "lang"))
    found = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), language.detect(network, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document; the checksum covers the basic kinds only."""
    found = read_table(spark, root, "documents").select("doc_id", secrets.secrets_in("text").alias("found"))
    base = [rule.kind for rule in secrets.BASE_RULES]
    of = lambda kinds: F.filter("found", lambda s: s["kind"].isin(kinds))
    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *counts, F.sha2(listed(of(base)), 256).alias("base_sha256"), listed("found").alias("spans"))


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Place, size and checksum of every document's ids, read back from compressed token files."""
    path = scratch_path(spark, "tokens")
    token_files.write_tokens(read_table(spark, root, "documents"), path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs that several documents share."""
    return paragraphs.repeated_passages(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with the score of their alignment."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", F.explode(contamination.leaks_in(docs, read_table(spark, root, "benchmark"))).alias("leak"))
    return found.select("doc_id", "leak.*")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in training sequences of 4096 tokens."""
    return (packing.pack(read_table(spark, root, "documents"))
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document; the fold with remainder 0 of 5 is never learned from."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(_fold(5) != 0).select("doc_id", "quality")
    model = quality.fit(docs.select("doc_id", "text").join(labels, "doc_id").withColumnRenamed("doc_id", "key"))
    scored = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), quality.score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def repeated_byte_strings(spark: SparkSession, root: str) -> DataFrame:
    """What every document keeps without the byte strings that an earlier one holds."""
    found = repeated_bytes.without_repeated_bytes(read_table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
