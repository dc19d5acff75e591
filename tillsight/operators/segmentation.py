"""k sweeps: fit k-means for each k, score every k in one pass, keep the best.

The centres of each k are written under a state folder as soon as its restarts
are done, and the scores once all are, so a restarted sweep neither refits nor
rescores the k values already written.
"""

from __future__ import annotations

import hashlib
import json
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillsight.operators.kmeans import KMeansModel, assign, fit_many
from tillsight.operators.quality import all_metrics
from tillsight.session import checkpoint_dir, output_root

DEFAULT_KS = list(range(2, 11))


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Names, sizes and modification times of the files under ``paths``, hashed.

    Keys restart state to the exact input files, so replaced data is never
    matched with results computed from its predecessor.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            continue
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return hashlib.sha1(json.dumps(sorted(entries)).encode()).hexdigest()


def state_folder(spark: SparkSession, name: str, *parts) -> str:
    """A stable folder for one sweep's restart state, keyed by its inputs and settings."""
    tag = hashlib.sha1(json.dumps([str(p) for p in parts]).encode()).hexdigest()[:16]
    return f"{output_root(spark)}/{name}-{tag}"


def _saved(spark: SparkSession, state_dir: str, part: str) -> DataFrame | None:
    """A table of the restart state, or None before anything was written to it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{state_dir}/{part}")
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return None
    return spark.read.schema(_STATE_COLUMNS[part]).parquet(f"{state_dir}/{part}")


_STATE_COLUMNS = {
    "models": "k int, centers array<array<double>>, cost double",
    "done": "k int, batch string",
}


def _fit_or_read(points: DataFrame, ks: list[int], restarts: int, seed: int, max_iter: int,
                 state_dir: str | None) -> dict[int, KMeansModel]:
    """The best model per k: read where an earlier run wrote it, else fitted and written."""
    spark = points.sparkSession
    saved = _saved(spark, state_dir, "models") if state_dir else None
    rows = saved.filter(F.col("k").isin(ks)).collect() if saved is not None else []
    models = {r["k"]: KMeansModel(r["k"], 0, np.array(r["centers"]), r["cost"], converged=True) for r in rows}

    def save(model: KMeansModel) -> None:
        row = (model.k, model.centers.tolist(), float(model.cost))
        spark.createDataFrame([row], _STATE_COLUMNS["models"]).coalesce(1).write.mode("append").parquet(f"{state_dir}/models")

    missing = [k for k in ks if k not in models]
    if missing:
        models |= fit_many(points, missing, restarts, seed, max_iter, on_fitted=save if state_dir else None)
    return models


def sweep(points: DataFrame, ks: list[int] = DEFAULT_KS, restarts: int = 10, seed: int = 1337,
          state_dir: str | None = None, max_iter: int = 10_000,
          silhouette_sample: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit and score every k; return (metrics per k, labels of every k as ``labels`` array).

    ``points`` is (id, vec). Metrics hold silhouette, Davies–Bouldin,
    Calinski–Harabasz, cluster sizes and within-cluster cost per k. With a
    ``state_dir``, each k's centres are written there when its restarts are
    done; scores and labels follow together, tagged with a batch id, and count
    only once their ``done`` rows are written. A stopped sweep thus refits only
    the k values it had not finished. The exact
    silhouette is quadratic in the number of points; ``silhouette_sample``
    scores a hashed sample instead for very large inputs.
    """
    spark = points.sparkSession
    done = _saved(spark, state_dir, "done") if state_dir else None
    done_ks = {r["k"] for r in done.select("k").collect()} if done is not None else set()
    todo = [k for k in ks if k not in done_ks]
    table = labelled = None
    if todo:
        models = _fit_or_read(points, todo, restarts, seed, max_iter, state_dir)
        labelled = assign(points, [models[k].centers for k in todo])
        checkpoint_dir(spark)
        labelled = labelled.checkpoint(eager=True)
        d = len(models[todo[0]].centers[0])
        metrics = all_metrics(labelled, d, len(todo), silhouette_sample=silhouette_sample)
        sizes = (labelled.select(F.posexplode("labels").alias("run", "label"))
                         .groupBy("run", "label").agg(F.count(F.lit(1)).alias("n"))
                         .groupBy("run").agg(F.sort_array(F.collect_list(F.struct("label", "n"))).alias("s"))
                         .select("run", F.col("s.n").alias("cluster_sizes")))
        k_map = F.element_at(F.array(*[F.lit(k) for k in todo]), F.col("run") + 1)
        cost_map = F.element_at(F.array(*[F.lit(float(models[k].cost)) for k in todo]), F.col("run") + 1)
        table = (metrics.join(sizes, "run")
                        .select("run", k_map.cast("int").alias("k"), "n_points", "silhouette", "davies_bouldin",
                                "calinski_harabasz", "cluster_sizes", cost_map.alias("inertia")))
        if not state_dir:
            return table.drop("run"), labelled.select("id", "labels", F.array(*[F.lit(k) for k in todo]).alias("ks"))
        batch = uuid.uuid4().hex[:12]
        long = labelled.select("id", F.posexplode("labels").alias("run", "label")).withColumn("k", k_map.cast("int"))
        long.drop("run").withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("k").parquet(state_dir + "/labels")
        table.drop("run").withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("k").parquet(state_dir + "/metrics")
        spark.createDataFrame([(k, batch) for k in todo], "k int, batch string").coalesce(1) \
             .write.mode("append").parquet(state_dir + "/done")
    done = _saved(spark, state_dir, "done").filter(F.col("k").isin(ks))
    metrics = spark.read.parquet(state_dir + "/metrics").join(done, ["k", "batch"]).drop("batch")
    long = spark.read.parquet(state_dir + "/labels").join(F.broadcast(done), ["k", "batch"])
    labels = (long.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("k", "label"))).alias("s"))
                  .select("id", F.col("s.label").alias("labels"), F.col("s.k").alias("ks")))
    return metrics, labels


def best_k(metrics: DataFrame) -> int:
    """Highest silhouette; the smallest k wins ties; the other metrics play no part."""
    row = metrics.orderBy(F.desc_nulls_last("silhouette"), F.asc("k")).select("k").first()
    return int(row["k"])


def labels_for(labels: DataFrame, k: int) -> DataFrame:
    return labels.select(F.col("id"), F.element_at("labels", F.array_position("ks", F.lit(k)).cast("int")).alias("label"))
