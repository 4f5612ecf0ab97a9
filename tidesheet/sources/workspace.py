"""Where jobs write their tables, and how they read the raw ones.

Written tables live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), so any executor can read them back and a lost
executor costs no data. In local mode with no such setting a temporary folder
is made and registered as the checkpoint folder; on a cluster a missing
setting is an error rather than a silent machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def workspace_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidesheet-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one written table; each run gets its own."""
    return f"{workspace_root(spark)}/tidesheet/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at a new ``path`` and return it read back.

    Reading the written files back cuts the lineage: later jobs start from the
    stored table instead of recomputing the plan that made it.
    """
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one parquet table ``{base_dir}/{name}.parquet``.

    With a declared ``schema`` no inference happens and the reader checks the
    files against it.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    df = reader.parquet(path)
    return spread(df, path)


# Inputs smaller than this are not worth spreading over the cores.
SPREAD_MIN_BYTES = 1 << 20


def spread(df: DataFrame, path: str) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as one file of one parquet row group is read by one task,
    leaving the other cores idle for the per-row parsing that follows. Large
    tables arrive in many splits and tiny lookup tables are not worth a
    shuffle; both pass through untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    p, fs, _ = _fs(df.sparkSession, path)
    if fs.getContentSummary(p).getLength() < SPREAD_MIN_BYTES:
        return df
    return df.repartition(cores)


# --- small versioned tables ---------------------------------------------------------
# Metadata tables (column metadata, column mappings) are rewritten whole on
# each change: a new version folder next to the old ones, readers take the
# newest complete one (the one with a _SUCCESS marker). A crash mid-write
# leaves an incomplete folder that readers skip. Old versions stay readable.

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def table_versions(spark: SparkSession, root: str) -> list[str]:
    p, fs, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        q = st.getPath()
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(q, "_SUCCESS")):
            out.append(q.toString())
    return sorted(out)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    versions = table_versions(spark, root)
    return spark.read.parquet(versions[-1]) if versions else None


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    import time

    path = f"{root}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    return write_table(df, path, partition_by)


def metadata_table_root(spark: SparkSession, name: str) -> str:
    return f"{workspace_root(spark)}/tidesheet/{name}"


def input_key(spark: SparkSession, *paths: str, extra: str = "") -> str:
    """A short key naming the current state of input files (path, size and
    modification time), so stored results of older inputs are never reused."""
    import hashlib

    parts = [extra]
    for path in paths:
        p, fs, _ = _fs(spark, path)
        st = fs.getFileStatus(p)
        parts.append(f"{path}|{st.getModificationTime()}|{fs.getContentSummary(p).getLength()}")
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]
