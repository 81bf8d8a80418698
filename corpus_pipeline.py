"""From raw documents to packed training sequences.

Each stage takes what the one before kept, as a Parquet table:

1. toxicity: documents that the classifier finds toxic go;
2. near duplicates: one document of each group of near copies stays;
3. personal data: replaced by surrogates of the same kind;
4. mix: documents are left out or repeated until the sources have their target shares;
5. packing: documents that share words fill training sequences together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgate.llm import mixing, packing, simhash, surrogates, toxicity
from loadgate.llm.reports import SURROGATE_KEY
from loadgate.llm.shared import staged
from loadgate.llm.tokens import default_tokenizer
from loadgate.sources.tables import read

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn from all labels; leave out what scores ``TOXIC_FROM`` or more."""
    model = toxicity.train(docs, read(spark, sf_dir, "labels"), F.lit(True))
    return docs.where(model.score(F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, and one row of its copies."""
    # the hash tells rows apart that share an id
    marked = docs.select(F.struct("*").alias("row"), "text",
                         F.struct("doc_id", F.xxhash64(*docs.columns).alias("hash")).alias("id"))
    groups = simhash.near_duplicates(marked, shingle=3, limit=2, id_column="id")
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("id")).distinct()
    copy = F.row_number().over(Window.partitionBy("id").orderBy("id"))
    return marked.drop("text").join(kept, "id", "left_semi").withColumn("copy", copy) \
        .where("copy = 1").select("row.*")


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets in whole texts."""
    new = docs.withColumn("text", surrogates.replace_personal_data(F.col("text"), SURROGATE_KEY))
    return new.withColumn("n_chars", F.char_length("text").cast("long")) \
        if "n_chars" in docs.columns else new


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix asks for, in weights 5, 2, 1."""
    sized = docs.select(F.struct("*").alias("row"), "source",
                        mixing.word_count("text").alias("size"),
                        F.xxhash64("doc_id", "text").alias("key"))
    targets = staged(mixing.source_targets(sized, [5, 2, 1]), "source-targets")
    mix = mixing.mix_sources(sized, targets, docs.count())
    return mix.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))) \
        .select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack everything into sequences of 2048 tokens; one row for each piece, with its ids."""
    return packing.pack(docs, default_tokenizer(), end_id=1, spell_special=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name.replace('_', '-')}")
    return docs
