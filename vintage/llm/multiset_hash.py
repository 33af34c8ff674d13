"""Homomorphic multiset hashes of texts.

Every paragraph is hashed to a wide vector of small numbers, and a text's fingerprint
is their sum modulo a power of two.  The order of paragraphs does not matter, and a
paragraph is added or taken away by adding or subtracting its own fingerprint.  The
vector of a paragraph is itself a sum of +1/-1 vectors, one for the paragraph and one
for each run of three words, so what two texts share also shows: their fingerprints'
scalar product estimates how many runs they have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.llm.text import let, windows, words

#: Coordinates of a fingerprint, 64 from each hash, and the modulus they wrap at.
#: No single text has enough words to wrap, so likeness holds for repetitive ones too.
HASHES = 2
MODULUS = 1 << 32


def fingerprints(texts: DataFrame, column: str = "text") -> DataFrame:
    """``texts`` with ``column`` replaced by ``fingerprint``, an array of
    numbers from -MODULUS / 2 up to but not including MODULUS / 2.

    The other columns must be few and small: they travel with the sums.  Each row
    stands for itself, repeated rows included.  NULL and empty texts have one empty
    paragraph, which adds nothing.
    """
    rest = [c for c in texts.columns if c not in (column, "fingerprint")]
    keys = [F.col(f"`{c}`") for c in rest]
    # The row number only groups the rows of one task's output until they are summed.
    numbered = texts.withColumn("_row", F.monotonically_increasing_id())
    lines = numbered.select(*keys, "_row", F.explode(F.split(F.coalesce(column, F.lit("")), "\n")).alias("_line"))
    runs = let(words(F.col("_line")), lambda w: windows(w, 3, F.xxhash64))
    items = lines.select(*keys, "_row", F.explode(F.concat(F.array(F.xxhash64("_line")), runs)).alias("_h"), (F.col("_line") != "").alias("_filled"))
    pair = 0x0000000100000001
    sums = []
    for k in range(HASHES):
        value = F.col("_h") if k == 0 else F.xxhash64("_h", F.lit(k))
        for bit in range(32):
            counted = F.shiftrightunsigned(value, bit).bitwiseAND(F.lit(pair))
            sums.append(F.sum(F.when(F.col("_filled"), counted).otherwise(F.lit(0).cast("long"))).alias(f"_s{k}_{bit}"))
    total = F.sum(F.col("_filled").cast("long")).alias("_n")
    summed = items.groupBy(*keys, "_row").agg(total, *sums)
    packed = F.array(*(F.col(f"_s{k}_{bit}") for k in range(HASHES) for bit in range(32)))
    low = F.transform(packed, lambda s: 2 * s.bitwiseAND(F.lit(0xFFFFFFFF)) - F.col("_n"))
    high = F.transform(packed, lambda s: 2 * F.shiftrightunsigned(s, 32) - F.col("_n"))
    return summed.select(*keys, F.transform(F.concat(low, high), _wrap).alias("fingerprint"))


def _wrap(x: Column) -> Column:
    half = MODULUS // 2
    return (F.pmod(x + half, F.lit(MODULUS)) - half).cast("int")


def combine(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of both texts."""
    return F.zip_with(a, b, lambda x, y: _wrap(x.cast("long") + y))


def remove(a: Column, b: Column) -> Column:
    """Fingerprint of the first text without the paragraphs of the second."""
    return F.zip_with(a, b, lambda x, y: _wrap(x.cast("long") - y))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word runs that two texts have in common, from 0 to 1.
    Equal fingerprints give 1; the error is about 0.1."""
    start = F.struct(F.lit(0.0).alias("both"), F.lit(0.0).alias("all"))
    parts = F.zip_with(a, b, lambda x, y: F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")))
    sums = F.aggregate(
        parts,
        start,
        lambda s, p: F.struct(
            (s["both"] + 2 * p["x"] * p["y"]).alias("both"), (s["all"] + p["x"] * p["x"] + p["y"] * p["y"]).alias("all")
        ),
    )
    share = let(sums, lambda s: F.when(s["all"] > 0, s["both"] / s["all"]).otherwise(1.0))
    return F.when(a == b, F.lit(1.0)).otherwise(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)))


def digits(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits per coordinate."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(F.pmod(x.cast("long"), F.lit(MODULUS))), 8, "0")), "")
