"""Line deduplication with two Bloom filters.

A first pass over the texts marks the hash of every line in a filter of lines seen
once, and in a second filter when it was seen before.  Only lines found in the
second filter can repeat; they alone are shuffled, counted exactly by a 128-bit
digest, and removed where they occur in enough documents.  The filters have a fixed
size, so what each task receives never grows with the corpus; a fuller filter only
lets more lines through to the exact count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.sources.tables import materialize, new_work_dir

#: Bits of each filter, a power of two: 16 MB.
FILTER_BITS = 1 << 27
#: Bits of one segment, the unit in which tasks exchange what they marked.
SEGMENT_BITS = 1 << 16
BLANKS = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None) -> list[bytes]:
    """One digest per line, over the line without outer white space and in lower case
    (ASCII only); an empty line has an empty key."""
    lines = (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")
    return [xxhash.xxh3_128_digest(x) if (x := line.strip(BLANKS)) else b"" for line in lines]


def _places(digests: set[bytes] | list[bytes], bits: int) -> np.ndarray:
    """Two filter positions per digest."""
    halves = np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 2)
    return (halves & np.uint64(bits - 1)).astype(np.int64)


def repeated_filter(docs: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """The filter of lines seen in at least two rows of ``docs``, as packed bits."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            keys = [k for t in batch.column(0) for k in set(line_keys(t.as_py())) if k]
            if not keys:
                continue
            for places in _places(keys, bits).T:
                places, counts = np.unique(places, return_counts=True)
                at, bit = places >> 3, (1 << (places & 7)).astype(np.uint8)
                again = (counts > 1) | (once[at] & bit > 0)
                np.bitwise_or.at(twice, at[again], bit[again])
                np.bitwise_or.at(once, at, bit)
        step = min(SEGMENT_BITS, bits) // 8
        rows = [i for i in range(bits // 8 // step) if once[i * step : (i + 1) * step].any()]
        for start in range(0, len(rows), 64):
            part = rows[start : start + 64]
            cut = [[f[i * step : (i + 1) * step].tobytes() for i in part] for f in (once, twice)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), *(pa.array(c, pa.binary()) for c in cut)], names=["segment", "once", "twice"]
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by segment."""
        segment, once, twice = None, None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([twice.tobytes()], pa.binary())], names=["segment", "twice"]
            )

        for batch in batches:
            for i, a, b in zip(*(batch.column(c).to_pylist() for c in range(3))):
                a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
                if i != segment:
                    if segment is not None:
                        yield done()
                    segment, once, twice = i, a.copy(), b.copy()
                else:
                    twice |= b | (once & a)
                    once |= a
        if segment is not None:
            yield done()

    marked = docs.select("text").mapInArrow(mark, "segment int, once binary, twice binary")
    merged = marked.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment int, twice binary")
    found = np.zeros(bits // 8, np.uint8)
    step = min(SEGMENT_BITS, bits) // 8
    for row in merged.toLocalIterator():
        found[row.segment * step : (row.segment + 1) * step] = np.frombuffer(row.twice, np.uint8)
    return found


def text_id(text: Column) -> Column:
    """Equal texts, and only those, share this; they lose the same lines."""
    return F.md5(F.coalesce(text, F.lit("")).cast("binary"))


def suspects(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """Lines that may occur in several rows: ``key``, ``text_id``, the ``places`` of the
    line in that text, and ``n_docs``, the rows of one task with the text."""
    broadcast = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, bits))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = broadcast.value
        for batch in batches:
            found: dict[tuple[bytes, str], list] = {}
            for text, name in zip(batch.column(0), batch.column(1).to_pylist()):
                keys = line_keys(text.as_py())
                known = [k for k in set(keys) if k]
                if not known:
                    continue
                at = _places(known, bits)
                hit = ((twice[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=1)
                repeated = {k for k, h in zip(known, hit) if h}
                places: dict[bytes, list[int]] = {}
                for i, k in enumerate(keys):
                    if k in repeated:
                        places.setdefault(k, []).append(i)
                for k, where in places.items():
                    found.setdefault((k, name), [where, 0])[1] += 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([k for k, _ in found], pa.binary()),
                    pa.array([name for _, name in found], pa.string()),
                    pa.array([where for where, _ in found.values()], pa.list_(pa.int32())),
                    pa.array([n for _, n in found.values()], pa.int64()),
                ],
                names=["key", "text_id", "places", "n_docs"],
            )

    named = docs.select("text", text_id(F.col("text")).alias("text_id"))
    return named.mapInArrow(probe, "key binary, text_id string, places array<int>, n_docs long")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` without the lines whose key occurs in at least ``min_docs`` rows.

    Adds ``n_lines`` (before) and ``n_dropped``.  Other lines stay as they are,
    joined by a newline; empty lines are never dropped.  A text that loses all its
    lines becomes empty, a NULL text has one empty line and becomes empty.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lines")
    candidates = materialize(suspects(docs, bits), f"{folder}/suspects", spark)
    repeated = candidates.groupBy("key").agg(F.sum("n_docs").alias("n")).where(F.col("n") >= min_docs).select("key")
    repeated = materialize(repeated, f"{folder}/repeated", spark)
    # Tasks may have reported the same text more than once.
    lost = candidates.join(repeated, "key").groupBy("text_id", "key").agg(F.first("places").alias("places"))
    lost = lost.groupBy("text_id").agg(F.flatten(F.collect_list("places")).alias("_lost"))
    lost = materialize(lost, f"{folder}/lost", spark).withColumnRenamed("text_id", "_text_id")
    rest = docs.drop("n_lines", "n_dropped")
    joined = rest.join(lost, text_id(F.col("text")) == F.col("_text_id"), "left")
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    n_dropped = F.coalesce(F.size("_lost"), F.lit(0)).cast("long")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_lost"))
    joined = joined.withColumn("_lines", lines).withColumn("n_lines", F.size("_lines").cast("long"))
    text = F.when(F.col("_lost").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i)), "\n")
    )
    return joined.withColumn("n_dropped", F.when(F.col("_lost").isNull(), F.lit(0)).otherwise(n_dropped).cast("long")).withColumn(
        "text", text
    ).drop("_lost", "_text_id", "_lines")
