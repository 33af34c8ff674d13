"""Tables kept as numbered snapshot folders: ``<root>/v000001``, ``<root>/v000002``...

A table that a job both reads and replaces (a cursor table, a serving table)
cannot be overwritten in place on plain Parquet.  Each replacement is written
as the next snapshot in a single write job; Spark's commit protocol makes the
folder appear complete (with ``_SUCCESS``) or not at all, so a reader always
takes the newest complete snapshot.  Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _versions(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Numbers of the complete snapshots, or of every folder begun."""
    jpath, fs = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not complete or fs.exists(success):
                out.append(int(name[1:]))
    return sorted(out)


def current(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest complete snapshot, or an empty table of ``schema``."""
    versions = _versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/v{versions[-1]:06d}")


def commit(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next snapshot and return it read back.

    A folder that a crashed write left unfinished keeps its number; the next write
    takes the one after it.
    """
    spark = df.sparkSession
    versions = _versions(spark, root, complete=False)
    path = f"{root}/v{(versions[-1] + 1 if versions else 1):06d}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
