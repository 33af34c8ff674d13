"""Toxicity scores: gradient-boosted trees over dense features, isotonically calibrated.

The lexicon is learned with the model: word beginnings that occur far more often in
documents labelled toxic than in others.  Beginnings catch inflected forms.  A text
is then described by how densely the lexicon strikes, how close the strikes are to
second-person words, and by its capitals, exclamations and masked letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintage.llm.text import words
from vintage.sources.tables import materialize, new_work_dir

#: Labelled rows that a fit uses at most, chosen by a hash of their id.
MAX_ROWS = 12_000
LEXICON_SIZE = 1_000
#: Lengths of the word beginnings considered.
STEMS = range(4, 9)
#: Words that address the reader.
SECOND_PERSON = ["you", "your", "yourself", "du", "dich", "dir", "dein", "deine", "tu", "te", "toi", "ton", "vous", "votre", "usted", "ti", "tus"]
#: Characters between a strike and an address that still count as close.
NEAR = 40


@dataclass
class Model:
    lexicon: list[tuple[str, float]]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def learn_lexicon(rows: DataFrame) -> list[tuple[str, float]]:
    """Word beginnings with the log ratio of their document frequency in toxic and other
    rows.  Needs a tenfold ratio and five toxic documents (fewer below fifty, three at least)."""
    split = rows.select("toxic", F.explode(F.array_distinct(words(F.lower("text")))).alias("word"))
    split = split.where(F.length("word") >= min(STEMS)).withColumn("row", F.monotonically_increasing_id())
    stems = F.array_distinct(F.array(*(F.substring("word", 1, n) for n in STEMS)))
    counts = split.select("toxic", F.explode(stems).alias("stem")).groupBy("stem").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c")
    )
    totals = rows.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    toxic, clean = totals.t or 0, totals.n - (totals.t or 0)
    ratio = F.log(((F.col("t") + 0.5) / (toxic + 1)) / ((F.col("c") + 0.5) / (clean + 1)))
    best = counts.where(F.col("t") >= min(5, max(3, toxic // 10))).withColumn("ratio", ratio).where(F.col("ratio") >= float(np.log(10)))
    best = best.orderBy(F.desc(F.col("t") * F.col("ratio")), "stem").limit(LEXICON_SIZE)
    return [(row.stem, row.ratio) for row in best.collect()]


def features(docs: DataFrame, lexicon: list[tuple[str, float]]) -> DataFrame:
    """``docs`` with ``text`` replaced by ``features``, an array of doubles."""
    rest = [c for c in docs.columns if c not in ("text", "features")]
    given = docs.select(*(F.col(f"`{c}`") for c in rest), F.col("text").alias("features"))
    schema = given.withColumn("features", F.array(F.lit(0.0))).schema

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        matcher = ahocorasick.Automaton()
        for stem, weight in lexicon:
            matcher.add_word(" " + stem, (stem, weight))
        for word in SECOND_PERSON:
            matcher.add_word(f" {word} ", None)
        matcher.make_automaton()
        kinds = np.zeros(256, np.uint8)
        kinds[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
        kinds[[ord(c) for c in "*@$#0134578"]] = 2
        for batch in batches:
            rows = [describe(t.as_py() or "", matcher, kinds) for t in batch.column(len(rest))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(rest)], pa.array(rows, pa.list_(pa.float64()))], names=[*rest, "features"]
            )

    return given.mapInArrow(convert, schema)


def describe(text: str, matcher, kinds: np.ndarray) -> list[float]:
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    counts = np.bincount(raw, minlength=256)
    blanks = int(counts[32] + counts[9:14].sum())
    n_words, n_bytes = blanks + 1, max(len(raw), 1)
    strikes, addresses, weights, kinds_hit = {}, [], 0.0, set()
    for end, found in matcher.iter(" " + text.lower().replace("\n", " ") + " "):
        if found is None:
            addresses.append(end)
            continue
        start = end - len(found[0])
        if start not in strikes:  # the longest beginning of a word replaces shorter ones
            kinds_hit.add(found[0])
        strikes[start] = found[1]
    weights = sum(strikes.values())
    close = 0
    if strikes and addresses:
        at = np.array(addresses)
        close = sum(bool((np.abs(at - s) <= NEAR).any()) for s in strikes)
    form = kinds[raw]
    masked = int(((form[:-2] == 1) & (form[1:-1] == 2) & (form[2:] == 1)).sum()) if len(raw) > 2 else 0
    return [
        len(strikes) / n_words,
        float(len(strikes)),
        float(len(kinds_hit)),
        weights / n_words,
        weights / max(len(strikes), 1),
        close / n_words,
        float(counts[65:91].sum()) / n_bytes,
        float(counts[33] + counts[63]) / n_words,
        masked / n_words,
        float(np.log1p(n_words)),
    ]


def fit(labelled: DataFrame, seed: int = 7) -> Model:
    """Learn from ``doc_id``, ``text`` and ``toxic`` (0 or 1; other rows are ignored).

    At most about ``MAX_ROWS`` rows are used.  A quarter of them, kept from the lexicon
    and the trees, calibrates the scores.  Labels of one kind only give no trees, and
    every score is then their share of toxic rows.
    """
    spark = labelled.sparkSession
    known = labelled.where(F.col("toxic").isin(0, 1)).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic")
    share = MAX_ROWS / max(known.select("toxic").count(), 1)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000))
    rows = known.where(draw < int(share * 1_000_000)).withColumn("held", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.lit(4)) == 0)
    # A few small partitions: the trees pass over these rows again and again.
    rows = materialize(rows.repartition(8), f"{new_work_dir(spark, 'toxicity')}/rows", spark)
    shares = {(r.held, r.toxic): r["count"] for r in rows.groupBy("held", "toxic").count().collect()}
    toxic = sum(n for (_, y), n in shares.items() if y == 1)
    base_rate = toxic / max(sum(shares.values()), 1)
    if not shares.get((False, 1)) or not shares.get((False, 0)):
        return Model([], None, None, base_rate)
    lexicon = learn_lexicon(rows.where("not held"))
    described = features(rows, lexicon).withColumns({"features": array_to_vector("features"), "label": F.col("toxic").cast("double")})
    described = materialize(described.coalesce(4), f"{new_work_dir(spark, 'toxicity')}/features", spark)
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=seed).fit(described.where("not held"))
    if not shares.get((True, 1)) or not shares.get((True, 0)):
        return Model(lexicon, trees, None, base_rate)
    scored = trees.transform(described.where("held")).select("label", vector_to_array("probability")[1].alias("features"))
    return Model(lexicon, trees, IsotonicRegression().fit(scored), base_rate)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``text`` replaced by ``score``, the estimated chance of a toxic label."""
    rest = [c for c in docs.columns if c not in ("text", "score")]
    if model.trees is None:
        return docs.select(*(F.col(f"`{c}`") for c in rest), F.lit(model.base_rate).alias("score"))
    described = features(docs.select(*(F.col(f"`{c}`") for c in rest), "text"), model.lexicon)
    scored = model.trees.transform(described.withColumn("features", array_to_vector("features")))
    raw = vector_to_array("probability")[1]
    if model.calibration is None:
        return scored.select(*(F.col(f"`{c}`") for c in rest), raw.alias("score"))
    calibrated = model.calibration.transform(scored.select(*(F.col(f"`{c}`") for c in rest), raw.alias("features")))
    return calibrated.select(*(F.col(f"`{c}`") for c in rest), F.col("prediction").alias("score"))
