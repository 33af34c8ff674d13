"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, base)`` and works on everything its predecessor
kept; between stages the documents are written to the shared folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm import line_dedup, mixing, packing, quality, simhash
from vintage.llm.jobs import MAX_EPOCHS, MIX_WEIGHTS, tokenizer_description
from vintage.llm.text import word_count
from vintage.sources.tables import materialize, new_work_dir, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop lines that ten or more documents carry."""
    kept = line_dedup.drop_repeated_lines(docs, min_docs=10)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle=3, radius=2).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    # Packed into one column, the given ones cannot clash with those that mixing adds.
    packed = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("given")
    sized = docs.select(packed, "source", word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(sized, F.struct("given.doc_id", F.xxhash64("given.text")), MIX_WEIGHTS, MAX_EPOCHS)
    copies = mixed.where("copies > 0").select("given", F.explode(F.sequence(F.lit(1), "copies")))
    return copies.select(*(F.col("given").getField(c).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096."""
    return packing.pack(docs, tokenizer_description(), end_id=2, length=4096)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table under ``base``; returns the packed pieces."""
    folder = new_work_dir(spark, "pipeline")
    docs = read_table(spark, base, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, base), f"{folder}/{i}", spark)
    return docs
