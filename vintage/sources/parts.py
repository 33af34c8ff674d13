"""Keyed tables kept as parts, so that a change costs what it changes.

Each change is written as a part of its own, and readers take the newest row of each key
over all parts.  Whenever ``FANOUT`` parts of one size have come together, they are joined
into one that replaces them, and those again later.  A row is so written once per size of
part, a number that grows with the logarithm of the number of changes.  Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vintage.operators.dedup import newest_per_key
from vintage.sources.tables import path_exists

#: Parts of one size that are joined into one.
FANOUT = 8
#: Rows that one task compares, few enough to be sorted in memory.
TASK_ROWS = 200_000


class Parts:
    """The table at ``path`` with the columns of ``schema``.  Of the rows of a key the one
    with the greatest ``(version, *tiebreak)`` counts, so a change made twice counts once."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], version: str, tiebreak: Sequence[str] = ()
    ) -> None:
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.version, self.tiebreak = keys, version, tiebreak

    def _current(self) -> list[tuple[int, int, str]]:
        """First and last change and folder of each complete part that no larger one replaces."""
        if not path_exists(self.spark, self.path):
            return []
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = (status.getPath().getName() for status in files.listStatus(root))
        found = sorted((int(a), -int(b), name) for name in names for a, b, _ in [name.split("-")])
        parts: list[tuple[int, int, str]] = []
        for first, last, name in found:
            folder = f"{self.path}/{name}"
            if (not parts or first > parts[-1][1]) and path_exists(self.spark, f"{folder}/_SUCCESS"):
                parts.append((first, -last, folder))
        return parts

    def rows(self) -> DataFrame:
        """The rows of all parts, among them some that newer ones replace."""
        folders = [folder for _, _, folder in self._current()]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def newest(self, rows: DataFrame, count: int | None = None) -> DataFrame:
        """The row of each key that counts.  With the ``count`` of ``rows``, they are dealt to as
        many tasks as it takes to sort them in memory, before they are compared."""
        rows = rows.select(*self.schema.fieldNames())
        if count is not None:
            rows = rows.repartition(count // TASK_ROWS + 1, *self.keys)
        return newest_per_key(rows, self.keys, self.version, self.tiebreak)

    def read(self) -> DataFrame:
        rows = self.rows()
        return self.newest(rows, rows.count())

    def _write(self, rows: DataFrame, first: int, last: int, count: int | None) -> DataFrame:
        folder = f"{self.path}/{first:09d}-{last:09d}-{uuid.uuid4().hex[:12]}"
        self.newest(rows, count).write.mode("errorifexists").parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def add(self, rows: DataFrame, count: int | None = None) -> tuple[int, DataFrame]:
        """Make ``rows`` the next change; returns its number and the newest row of each key in it.
        Give their ``count`` where they may be many."""
        parts = self._current()
        number = parts[-1][1] + 1 if parts else 0
        added = self._write(rows, number, number, count)
        size = 1
        while (number + 1) % (size * FANOUT) == 0:
            size *= FANOUT
        if size > 1:
            first = number + 1 - size
            joined = [folder for start, _, folder in self._current() if start >= first]
            rows = self.spark.read.schema(self.schema).parquet(*joined)
            self._write(rows, first, number, rows.count())
        return number, added
