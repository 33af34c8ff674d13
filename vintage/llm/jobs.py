"""Jobs over a folder of tables, one function ``(spark, base) -> DataFrame`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintage.llm import collocations, extraction, licenses, line_dedup, mixing, packing, quality, simhash, toxicity, url_rules
from vintage.llm.periodic_runs import with_runs
from vintage.llm.text import word_count
from vintage.sources.tables import materialize, new_work_dir, read_table

#: Mixing weights, taken in turn by the sources.
MIX_WEIGHTS = [1.0, 2.0, 3.0]
MAX_EPOCHS = 3


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    return quality.judge(docs).select("doc_id", "quality.*")


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document the mix takes, by capped water-filling."""
    docs = read_table(spark, base, "documents")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("_text"))
    sized = materialize(sized, f"{new_work_dir(spark, 'sizes')}/sizes", spark)
    mixed = mixing.mix(sized, F.struct("doc_id", "_text"), MIX_WEIGHTS, MAX_EPOCHS)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, base, "documents"), shingle=3, radius=2)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that each document loses because ten or more documents carry them."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs, min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_description() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names, read once."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens dealt into training sequences of 4096."""
    return packing.pack(read_table(spark, base, "documents"), tokenizer_description(), end_id=2, length=4096)


#: Rules of the page filter: host, path, verdict.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which rule decides on each page's address, and how."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    judged = url_rules.judge(read_table(spark, base, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """A calibrated toxicity score for every document; a quarter of the ids is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit(docs.join(labels, "doc_id"))
    scored = toxicity.score(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    texts = extraction.main_text(read_table(spark, base, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs its text has, the longest one, and digests of
    all runs and of the text without repetitions."""
    found = with_runs(docs.select("doc_id", "text"))
    # Of equally long runs the first counts, then the one with the smallest period.
    ranked = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    longest = F.array_max(ranked)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.select("doc_id", "runs", "collapsed", longest.alias("longest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def license_marks(spark: SparkSession, base: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return license_report(docs, licenses.build_index(docs))


def license_report(docs: DataFrame, index: licenses.Index) -> DataFrame:
    """Per document: places of the phrases that decide by themselves, their labels, all
    labels, and how complete the most complete notice is."""
    phrases = [mark.label for mark in licenses.PHRASES]
    found = docs.select("doc_id", licenses.scan(F.col("text"), index).alias("found")).select("doc_id", "found.*")
    by_phrase = F.filter("places", lambda place: place.label.isin(phrases))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{places}.label"))), ",")

    return found.withColumn("by_phrase", by_phrase).select(
        "doc_id",
        "n_words",
        F.size("by_phrase").cast("long").alias("n_base"),
        F.array_min("by_phrase.start").alias("first_word"),
        F.array_max("by_phrase.start").alias("last_word"),
        labels("by_phrase").alias("base_labels"),
        labels("places").alias("labels"),
        F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"),
    )


def strongest_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest collocations of each language over all documents."""
    return collocations.collocations(read_table(spark, base, "documents"), min_count=30, percent=80, most=2000)
