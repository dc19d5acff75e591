"""Versioned snapshot tables written from ``foreachBatch``.

Each micro-batch writes a complete new version of a small derived table into
a fresh folder named by its batch id; readers take the newest version whose
write finished. Nothing is overwritten or deleted, and a replayed batch
(after a restart) simply writes another attempt of the same batch id, whose
content Spark guarantees to be the same.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest completed version, or None if there is none yet."""
    root, fs = _fs(spark, table_dir)
    if not fs.exists(root):
        return None
    best = None
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if not name.startswith("v="):
            continue
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
        if not fs.exists(done):
            continue
        batch = int(name.split("=")[1].split("-")[0])
        if best is None or batch > best[0] or (batch == best[0] and name > best[1]):
            best = (batch, name, st.getPath().toString())
    return best[2] if best else None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = latest_version(spark, table_dir)
    return spark.read.parquet(path) if path else None


def write_version(df: DataFrame, table_dir: str, batch_id: int) -> str:
    path = f"{table_dir.rstrip('/')}/v={batch_id:010d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path
