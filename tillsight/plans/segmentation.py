"""Segmentation jobs: k sweeps over vectors, the chosen labels, their reports,
fixed-k fits, nearest-centroid labels and seed stability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillsight.operators.kmeans import assign, fit_many, fit_restarts
from tillsight.operators.quality import silhouette
from tillsight.operators.segmentation import DEFAULT_KS, best_k, files_fingerprint, labels_for, state_folder, sweep
from tillsight.operators.segments import cluster_profiles
from tillsight.plans.customers import load_customer_features
from tillsight.plans.vectors import load_standardized
from tillsight.session import checkpoint_dir, write_table
from tillsight.sources.sinks import write_labels_per_variant, write_small_csv
from tillsight.sources.tables import table_path


def input_version(spark: SparkSession, tables_dir: str) -> str:
    """Changes whenever the files of the invoice lines do."""
    return files_fingerprint(spark, [table_path(tables_dir, "invoice_lines")])


def feature_points(spark: SparkSession, tables_dir: str, features: DataFrame | None = None) -> DataFrame:
    """(id, vec) of standardized customer features, checkpointed for iterative fitting."""
    checkpoint_dir(spark)
    std = load_standardized(spark, tables_dir, features)
    return std.select(F.col("customer_id").alias("id"), F.col("features").alias("vec")).checkpoint(eager=True)


def segment_points(spark: SparkSession, points: DataFrame, variant: str, tables_dir: str,
                   ks: list[int] = DEFAULT_KS, restarts: int = 10, seed: int = 1337,
                   features: DataFrame | None = None) -> dict:
    """Sweep k over ``points``, keep the best k and write its metrics, labels and profile.

    The sweep's restart state is keyed by the tables' files, the variant and the
    settings, so a restarted sweep skips the k values it wrote. That holds for
    learned embeddings too: their models come from the same files.
    Silhouettes of different vector spaces are compared as they are when a
    variant is chosen later; they are not on a common scale.
    """
    state = state_folder(spark, f"sweep-{variant}", tables_dir, ks, restarts, seed, input_version(spark, tables_dir))
    metrics, labels = sweep(points, ks, restarts, seed, state)
    k = best_k(metrics)
    chosen = labels_for(labels, k).select(F.col("id").alias("customer_id"), F.col("label").cast("int"))
    chosen = write_table(chosen, f"labels-{variant}")
    metrics = metrics.withColumn("is_best", F.col("k") == k)
    write_small_csv(metrics.drop("cluster_sizes"), f"metrics-{variant}", ["k"])
    labelled = chosen.withColumn("variant", F.lit(variant))
    write_labels_per_variant(labelled, f"labels-{variant}-csv")
    feats = features if features is not None else load_customer_features(spark, tables_dir)
    write_table(cluster_profiles(feats, labelled), f"profile-{variant}")
    return {"k": k, "metrics": metrics, "labels": chosen}


def feature_segmentation(spark: SparkSession, tables_dir: str, ks: list[int] = DEFAULT_KS,
                         restarts: int = 10, seed: int = 1337) -> DataFrame:
    """Labels at the best k of a k-means sweep on standardized features."""
    feats = load_customer_features(spark, tables_dir)
    return segment_points(spark, feature_points(spark, tables_dir, feats), "features", tables_dir, ks, restarts, seed,
                          features=feats)["labels"]


def k_sweep_metrics(spark: SparkSession, tables_dir: str, ks: list[int] = DEFAULT_KS,
                    restarts: int = 10, seed: int = 1337) -> DataFrame:
    """Silhouette, Davies–Bouldin, Calinski–Harabasz, sizes and cost per k, with the best k marked."""
    feats = load_customer_features(spark, tables_dir)
    return segment_points(spark, feature_points(spark, tables_dir, feats), "features", tables_dir, ks, restarts, seed,
                          features=feats)["metrics"]


def kmeans_fixed_k(spark: SparkSession, tables_dir: str, k: int = 6, restarts: int = 10, seed: int = 1337) -> DataFrame:
    points = feature_points(spark, tables_dir)
    model = fit_many(points, [k], restarts, seed)[k]
    return assign(points, [model.centers]).select(F.col("id").alias("customer_id"),
                                                  F.col("labels")[0].alias("label"))


def seed_stability_for(points: DataFrame, variant: str, k: int, n_seeds: int) -> DataFrame:
    """Silhouette of single fits from ``n_seeds`` different random starts, all fitted and scored together."""
    centers = [model.centers for model in fit_restarts(points, [k], n_seeds)]
    labelled = assign(points, centers)
    checkpoint_dir(points.sparkSession)
    labelled = labelled.checkpoint(eager=True)
    d = centers[0].shape[1]
    sil = silhouette(labelled, d, n_seeds)
    return sil.select(F.lit(variant).alias("variant"), (F.col("run") + 1).alias("seed"), "silhouette")


def summarize_spread(per_seed: DataFrame) -> DataFrame:
    """Quartiles, 1.5·IQR whiskers (clamped to the data) and outliers per variant."""
    q = per_seed.groupBy("variant").agg(
        F.count(F.lit(1)).alias("n_seeds"),
        F.percentile("silhouette", 0.25).alias("q1"), F.percentile("silhouette", 0.5).alias("median"),
        F.percentile("silhouette", 0.75).alias("q3"))
    j = per_seed.join(q, "variant")
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    inside = (F.col("silhouette") >= lo) & (F.col("silhouette") <= hi)
    return j.groupBy("variant", "n_seeds", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("silhouette"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("silhouette"))).alias("whisker_high"),
        F.sort_array(F.collect_list(F.when(~inside, F.col("silhouette")))).alias("outliers"))
