"""SimHash near-duplicates: 64-bit fingerprints linked within a small Hamming distance.

Every text is read once for its fingerprint; from then on only distinct
fingerprints move.  Two fingerprints that differ in at most ``d`` bits agree
wholly on one of ``d + 1`` blocks of bits, so each fingerprint goes to one shard
per block value, and a BK-tree in each shard finds the neighbours: children hang
below their parent under the Hamming distance to it, and a search follows only
edges whose distance can still lie within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintage.llm.components import components
from vintage.sources.tables import materialize, new_work_dir

SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text: a bit is set when over half of the shingle hashes set it.
    A text shorter than a shingle counts as one shingle; one without words gives 0."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[k:] for k in range(shingle))) if len(tokens) >= shingle else [tokens]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), dtype=np.uint64)
    bits = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8)
        bits += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, column: str = "text") -> DataFrame:
    """``docs`` with ``column`` replaced by its ``fingerprint`` (a signed 64-bit long)."""
    rest = [c for c in docs.columns if c not in (column, "fingerprint")]
    given = docs.select(*(F.col(f"`{c}`") for c in rest), F.col(column).alias("fingerprint"))
    schema = given.select(*(F.col(f"`{c}`") for c in rest), F.lit(0).cast("long").alias("fingerprint")).schema

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(len(rest))], dtype=np.uint64)
            columns = [*batch.columns[: len(rest)], pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest, "fingerprint"])

    return given.mapInArrow(convert, schema)


class BKTree:
    """Fingerprints under the Hamming distance; each node is ``[value, {distance: child}]``."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = [value, {}]
            return
        node = self.root
        while distance := (value ^ node[0]).bit_count():
            child = node[1].get(distance)
            if child is None:
                node[1][distance] = [value, {}]
                return
            node = child

    def near(self, value: int, radius: int) -> list[int]:
        found, pending = [], [self.root] if self.root else []
        while pending:
            known, children = pending.pop()
            distance = (value ^ known).bit_count()
            if distance <= radius:
                found.append(known)
            for edge in range(max(1, distance - radius), distance + radius + 1):
                if edge in children:
                    pending.append(children[edge])
        return found


def spanning_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links within the radius that hold the values' connected groups together:
    at most one per value, however dense a group is."""
    tree, parent = BKTree(), {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for value in values:
        if value in parent:
            continue
        parent[value] = value
        for other in tree.near(value, radius):
            if top(other) != top(value):
                parent[top(other)] = top(value)
                links.append((value, other))
        tree.add(value)
    return links


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Pairs ``(a, b)`` of fingerprints that connect all that lie within ``radius`` bits.

    ``distinct`` has one column ``fingerprint`` without repeats.
    """
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    value = F.col("fingerprint")
    blocks = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned(value, low).bitwiseAND((1 << (high - low)) - 1).alias("bits"),
        )
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    shards = distinct.select("fingerprint", F.explode(F.array(*blocks)).alias("shard")).select("fingerprint", "shard.*")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive sorted by shard, so one tree at a time is in memory."""
        links: list[tuple[int, int]] = []
        key, values = None, []
        for batch in batches:
            columns = zip(*(batch.column(c).to_pylist() for c in range(3)))
            for fingerprint, block, bits in columns:
                if (block, bits) != key:
                    if len(values) > 1:
                        links += spanning_links(values, radius)
                    key, values = (block, bits), []
                values.append(fingerprint & 0xFFFFFFFFFFFFFFFF)
        if len(values) > 1:
            links += spanning_links(values, radius)
        pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    dealt = shards.repartition("block", "bits").sortWithinPartitions("block", "bits")
    return dealt.mapInArrow(search, "a long, b long")


def _groups(marked: DataFrame, radius: int, folder: str) -> DataFrame:
    """``fingerprint``, ``root`` (the smallest fingerprint of its group) and ``first``,
    the smallest document id with that fingerprint."""
    spark = marked.sparkSession
    nodes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), f"{folder}/nodes", spark)
    links = near_links(nodes.select("fingerprint"), radius)
    roots = materialize(components(links).withColumnRenamed("node", "fingerprint"), f"{folder}/roots", spark)
    return nodes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """One row per document: its ``doc_id``, ``fingerprint`` and ``component_id``, the
    smallest id among all documents reachable over links of at most ``radius`` bits.

    NULL and blank texts have fingerprint 0 and are linked like any other.  Rows with
    a NULL id take part; a group of such rows only has a NULL ``component_id``.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "simhash")
    marked = materialize(fingerprints(docs.select("doc_id", "text"), shingle), f"{folder}/marked", spark)
    groups = materialize(_groups(marked, radius, folder), f"{folder}/groups", spark)
    least = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(least, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: the one with the
    smallest id (NULL last), and of equal ids the one whose text digest is smallest.
    A row that repeats in id and text is kept once."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "simhash")
    text_id = F.md5(F.coalesce("text", F.lit(""))).alias("_text_id")
    marked = fingerprints(docs.select("doc_id", text_id, "text"), shingle)
    marked = materialize(marked, f"{folder}/marked", spark)
    roots = _groups(marked, radius, folder).select("fingerprint", "root")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_text_id")
    best = marked.groupBy("fingerprint").agg(F.min(order).alias("best")).join(roots, "fingerprint")
    best = best.groupBy("root").agg(F.min("best").alias("best"))

    def name(row: str) -> Column:
        return F.concat_ws(":", F.col(f"{row}doc_id").cast("string"), F.col(f"{row}_text_id"))

    winners = materialize(best.select(name("best.").alias("_row")), f"{folder}/winners", spark)
    # Packed into one column, the given ones cannot clash with those used here.
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_given"), "doc_id", text_id)
    kept = packed.select("_given", name("").alias("_row")).join(winners, "_row", "left_semi").dropDuplicates(["_row"])
    return kept.select(*(F.col("_given").getField(c).alias(c) for c in docs.columns))
