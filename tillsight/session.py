"""Session helpers: a tuned SparkSession and the shared working folder.

Jobs that persist intermediate tables or cut lineage use the folder named by
``spark.checkpoint.dir``. On a cluster that folder must be shared storage and
is read from the session; only a local session without one gets a fresh
scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.tillsight.outputDir"

#: Paths filled since the innermost ``write_result`` began, each with its name in the catalog, if any.
_steps: ContextVar[list[tuple[str, str | None]] | None] = ContextVar("steps", default=None)


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app_name: str = "tillsight") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE is on so that joins whose side turns out small at run time become
    broadcast joins, skewed shuffle partitions are split, and small shuffle
    partitions are coalesced. ``master=None`` leaves the master to
    ``spark-submit``.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("TILLSIGHT_DRIVER_MEMORY", "16g"))
    )
    # Tasks already use every core; one BLAS thread per Python worker avoids oversubscription.
    for var in ("OMP_NUM_THREADS", "OPENBLAS_NUM_THREADS", "MKL_NUM_THREADS"):
        builder = builder.config(f"spark.executorEnv.{var}", "1")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a scratch one only for local sessions."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    scratch = tempfile.mkdtemp(prefix="tillsight-ckpt-")
    spark.sparkContext.setCheckpointDir(scratch)
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their result tables.

    ``spark.tillsight.outputDir`` wins when set; otherwise it is a folder beside
    the sessions' own checkpoint folders, so that a later session with the same
    checkpoint setting finds what an earlier one left.
    """
    conf = spark.conf.get(OUTPUT_DIR_CONF, None)
    if conf:
        return conf.rstrip("/")
    return checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0] + "/tillsight-tables"


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path for one written table (nothing is ever overwritten)."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new path and return a DataFrame reading it back.

    Reading the written table back cuts the lineage, so a lost executor only
    re-reads files instead of recomputing the whole upstream plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the output root as table ``name`` and return it read back."""
    path = new_table_path(df.sparkSession, name)
    if (steps := _steps.get()) is not None:
        steps.append((path, None))
    return write_parquet(df, path)


def write_buckets(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``write_table``, in buckets by ``key``: joins on the key then move the other side only."""
    spark, path = df.sparkSession, new_table_path(df.sparkSession, name)
    table = path.rpartition("/")[2].replace("-", "_")
    if (steps := _steps.get()) is not None:
        steps.append((path, table))
    df.write.bucketBy(shuffle_partitions(spark), key).option("path", path).saveAsTable(table)
    return spark.table(table)


def write_result(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``build()`` returns as table ``name``, then delete the tables that ``write_table`` wrote on the way.

    Jobs of many steps would otherwise fill the shared folder. Only paths made
    by this very call are deleted, also if it fails.
    """
    steps: list[tuple[str, str | None]] = []
    outer = _steps.set(steps)
    try:
        path = new_table_path(spark, name)
        result = write_parquet(build(), path)
    finally:
        _steps.reset(outer)
        for step, table in steps:
            if table:
                spark.sql(f"DROP TABLE IF EXISTS `{table}`")
            place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(step)
            place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
    if (around := _steps.get()) is not None:
        around.append((path, None))
    return result


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED_CONF = "spark.tillsight.pyFilesShipped"


def ship_package(spark: SparkSession) -> None:
    """Make the ``tillsight`` package importable in Python workers (once per session).

    Operators that run Python tasks (Arrow batches) call this; the package is
    zipped on the driver and distributed with ``addPyFile``.
    """
    if spark.conf.get(_SHIPPED_CONF, "false") == "true":
        return
    import shutil
    import tillsight
    pkg_dir = os.path.dirname(os.path.abspath(tillsight.__file__))
    staging = tempfile.mkdtemp(prefix="tillsight-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "tillsight"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="tillsight")
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_CONF, "true")
