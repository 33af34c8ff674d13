"""Packing token runs into training sequences by cutting-stock column generation.

Documents longer than a sequence are cut at its length; what remains of them, and
every shorter document, is one piece.  The histogram of piece lengths (its size is
fixed by the sequence length, not by the corpus) goes to a linear program whose
columns are patterns, multisets of length classes that fit one sequence.  A knapsack
dynamic program finds the pattern that the current prices favour most until none
helps.  The rounded patterns are then dealt out to the ranked pieces of each class.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintage.llm.tokens import ChunkTokenizer
from vintage.sources.tables import materialize, new_work_dir

#: Sub-groups in which the pieces of one length class are ranked.
GROUPS = 1024


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of items that fits ``capacity`` at the highest total price."""
    value, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        worth = value[room - sizes[:fits]] + prices[:fits]
        best = int(worth.argmax())
        if worth[best] > value[room - 1]:
            value[room], chosen[room] = worth[best], best
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= int(sizes[chosen[room]])
    return float(value[capacity]), pattern


def cut_patterns(demand: dict[int, int], capacity: int, gap: float = 5e-4) -> list[tuple[dict[int, int], int]]:
    """Patterns ``({size: items}, times)`` that hold exactly ``demand`` (items per size).

    Column generation stops once the linear program is within ``gap`` of its bound.
    Whole multiples are taken from its solution; the few items left over are packed
    largest first, each where it leaves the least room.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), dtype=np.int64)
    if not len(sizes):
        return []
    need = np.array([demand[int(s)] for s in sizes], dtype=float)
    patterns = np.diag((capacity // sizes).astype(float))  # one column per basic pattern
    inverse = np.diag(1 / np.diag(patterns))
    for _ in range(20 * len(sizes)):
        worth, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if worth <= 1 + gap:
            break
        times, change = inverse @ need, inverse @ pattern
        ratios = np.where(change > 1e-9, np.maximum(times, 0) / np.where(change > 1e-9, change, 1), np.inf)
        leaves = int(ratios.argmin())
        patterns[:, leaves] = pattern
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    whole = np.floor(np.maximum(inverse @ need, 0) + 1e-6).astype(np.int64)
    left = need.astype(np.int64) - patterns.astype(np.int64) @ whole
    while (left < 0).any():  # rounding noise only
        over = int(np.argmax(left < 0))
        drop = int(np.argmax((patterns[over] > 0) & (whole > 0)))
        whole[drop] -= 1
        left += patterns[:, drop].astype(np.int64)
    found = [({int(s): int(n) for s, n in zip(sizes, patterns[:, j]) if n}, int(whole[j])) for j in range(len(sizes)) if whole[j]]
    return found + _pack_rest({int(s): int(n) for s, n in zip(sizes, left) if n}, capacity)


def _pack_rest(items: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Best fit, largest first; open sequences are grouped by the room they have left."""
    by_room: dict[int, list[Counter]] = {}
    for size in sorted(items, reverse=True):
        for _ in range(items[size]):
            room = min((r for r in by_room if r >= size), default=None)
            if room is None:
                target, room = Counter(), capacity
            else:
                target = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room]
            target[size] += 1
            by_room.setdefault(room - size, []).append(target)
    return [(dict(c), 1) for group in by_room.values() for c in group]


def pieces(docs: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """The pieces of every row of ``docs`` (``doc_id``, ``text``): ``start`` within the
    document's ids, ``length``, ``ids_crc32`` and ``doc_tokens``.  Each document ends
    with ``end_id``, so even an empty one has a piece."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkTokenizer.of(shared.value)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows, starts, sizes, sums, totals = [], [], [], [], []
            for i, text in enumerate(batch.column(1).cast(pa.binary())):
                ids = memoryview(encoder.ids(text.as_py() or b"") + end)
                for at in range(0, len(ids), 4 * length):
                    part = ids[at : at + 4 * length]
                    rows.append(i)
                    starts.append(at // 4)
                    sizes.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    totals.append(len(ids) // 4)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in (starts, sizes, sums, totals))],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    )


def _slots(patterns: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int]]:
    """Per pattern and class: the ranks served, the first sequence, items in each."""
    served: Counter = Counter()
    rows, sequence = [], 0
    for pattern, times in patterns:
        for size, items in pattern.items():
            rows.append((size, served[size], served[size] + items * times, sequence, items))
            served[size] += items * times
        sequence += times
    return rows


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, length: int = 4096, width: int = 16) -> DataFrame:
    """The pieces of all documents with ``sequence_id`` and gapless ``offset``.

    ``tokenizer`` is the description (JSON text) of a tokenizer that drops white
    space.  ``width`` is the span of a length class: the program treats a piece as
    its class's longest, so at most that much of a piece's room stays unused.  NULL
    texts count as empty.  An empty table gives no pieces.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "packing")
    cut = materialize(pieces(docs, tokenizer, end_id, length), f"{folder}/pieces", spark)
    size = F.ceil(F.col("length") / width).cast("int")
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(GROUPS)).cast("int")
    grouped = cut.withColumns({"_size": size, "_group": group})
    counts = materialize(grouped.groupBy("_size", "_group").agg(F.count("*").alias("n")), f"{folder}/counts", spark)
    # At most length / width rows, whatever the corpus holds.
    demand = {row["_size"]: row["n"] for row in counts.groupBy("_size").agg(F.sum("n").alias("n")).collect()}
    rows = _slots(cut_patterns(demand, length // width))
    runs = spark.createDataFrame(rows, "_size int, low long, high long, sequence long, items long")
    runs = runs.groupBy("_size").agg(F.collect_list(F.struct("low", "high", "sequence", "items")).alias("_runs"))
    earlier = Window.partitionBy("_size").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_size", "_group", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_base"))
    places = materialize(bases.join(runs, "_size"), f"{folder}/places", spark)
    within = Window.partitionBy("_size", "_group").orderBy("doc_id", "start", "ids_crc32")
    ranked = grouped.withColumn("_n", F.row_number().over(within) - 1).join(places, ["_size", "_group"])
    rank = F.col("_base") + F.col("_n")
    run = F.filter("_runs", lambda r: (r["low"] <= rank) & (rank < r["high"]))[0]
    dealt = ranked.withColumn("_run", run).withColumn("_rank", rank)
    sequence = F.col("_run.sequence") + F.floor((F.col("_rank") - F.col("_run.low")) / F.col("_run.items"))
    dealt = dealt.select(*cut.columns, sequence.cast("long").alias("sequence_id"), "_rank")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_rank").rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("_rank")
