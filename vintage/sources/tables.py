"""Reading and writing tables stored as Parquet under a base folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def register_tables(spark: SparkSession, base: str, names) -> None:
    """Expose tables under ``base`` to SQL as temporary views named after them."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty DataFrame of ``schema`` when no
    table exists there yet (create-if-absent without a catalog)."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without one gets a fresh temporary folder, set as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    import tempfile

    root = tempfile.mkdtemp(prefix="vintage-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, uniquely named folder under the work root for one run's tables."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: cuts the lineage, so a lost
    executor recomputes from the written table, and a lazy source read twice
    cannot give two different answers."""
    spark = spark or df.sparkSession
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


__all__ = [
    "table_path",
    "read_table",
    "read_or_empty",
    "register_tables",
    "path_exists",
    "work_root",
    "new_work_dir",
    "materialize",
]
