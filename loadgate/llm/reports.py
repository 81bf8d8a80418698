"""Ready-made jobs: each runs one operator over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm import (cover_tree, graph_search, infilling, licenses, mixing, packing,
                          resampling, sharding, simhash, surrogates, token_files, toxicity,
                          vectors, warc)
from loadgate.llm.shared import staged
from loadgate.llm.tokens import default_tokenizer
from loadgate.sources.tables import read

# For tables anyone may see; real data needs a secret key of its own.
SURROGATE_KEY = "public sample"

# Phrases that always count, beside the signatures that the library knows.
LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2",
                   "cc by nc": "cc-by-nc"}


def token_file_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and digest each document's ids."""
    files = token_files.write_tokens(read(spark, data_dir, "documents"), default_tokenizer(), 2)
    return token_files.read_tokens(files, files.count()) \
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources in weights 5, 2, 1 takes."""
    documents = staged(read(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count("text").alias("size"),
        F.xxhash64("doc_id", "text").alias("key")), "document-sizes")
    targets = staged(mixing.source_targets(documents, [5, 2, 1]), "source-targets")
    return mixing.mix_sources(documents, targets, documents.count()) \
        .select("doc_id", "size", "source_size", "target",
                (F.col("copies") * F.col("size")).alias("taken"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 40 shards whose numbers of rows differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    documents = staged(read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64("doc_id", "text").alias("key")), "document-keys")
    return sharding.shuffle_into_shards(documents, "key", 40) \
        .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near copies among all documents by fingerprints of 3-word shingles."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=3, limit=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity; a third of the ids is held out from training."""
    documents = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(documents, read(spark, data_dir, "labels"), ~held_out)
    return documents.select("doc_id", held_out.alias("held_out"),
                            model.score(F.col("text")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def texts_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return read(spark, data_dir, "documents").withColumn(
        "text", surrogates.replace_personal_data(F.col("text"), SURROGATE_KEY))


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives without repeated payloads and read them back."""
    files = warc.write_archives(read(spark, data_dir, "pages"))
    return warc.read_archives(files, files.count()) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and digest each piece's ids."""
    return packing.pack(read(spark, data_dir, "documents"), default_tokenizer(), 1) \
        .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    return graph_search.nearest_neighbours(read(spark, data_dir, "embeddings"),
                                           F.col("vec_id") % 100 == 0, 10) \
        .withColumnRenamed("id", "vec_id")


def largest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding, in steps of 1/1024."""
    embeddings = read(spark, data_dir, "embeddings").where(vectors.usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long"))
    return cover_tree.largest_inner_products(embeddings.withColumn("embedding", whole),
                                             F.col("vec_id") % 100 == 0, 10) \
        .withColumnRenamed("id", "vec_id")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names, and where three set phrases stand."""
    found = read(spark, data_dir, "documents").select(
        "doc_id", licenses.scan_licenses(F.col("text"), LICENSE_PHRASES).alias("scan")) \
        .select("doc_id", "scan.*")
    phrases = F.filter("found", lambda d: d["kind"] == "phrase")
    listed = lambda rows: F.array_join(F.array_sort(F.array_distinct(rows["label"])), ",")
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(phrases["first"]).alias("first_word"),
                        F.array_max(phrases["first"]).alias("last_word"),
                        listed(phrases).alias("base_labels"), listed(F.col("found")).alias("labels"),
                        licenses.certainty(F.col("found")).alias("score"))


def infilling_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents to fill in the middle, restore them and digest both texts."""
    made = read(spark, data_dir, "documents").select(
        "doc_id", infilling.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made")) \
        .select("doc_id", "made.*")
    return made.select("doc_id", F.col("tokens").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infilling.restore(F.col("output"), F.col("form")), 256)
                       .alias("restored_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, those most like the benchmark's texts more often."""
    return resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
