"""Models fitted once and applied as they are: yesterday's segments and anomaly scores for today's customers.

Refitting moves the scale, renumbers segments and shifts scores, so results of
two runs can't be compared. Frozen models keep all of that still: they are
fitted on one export, saved, and later customers are scaled, labelled and scored
by them alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillsight.operators import autoencoder as ae
from tillsight.operators import isolation_forest as iforest
from tillsight.operators.features import FEATURE_COLUMNS
from tillsight.operators.kmeans import assign
from tillsight.operators.scaling import feature_matrix, fit_scaler
from tillsight.operators.segmentation import DEFAULT_KS, best_k, labels_for, sweep
from tillsight.plans.customers import legacy_customer_features, load_customer_features
from tillsight.session import checkpoint_dir, new_table_path, write_table

_STORED = "name string, shape array<int>, values array<double>"


@dataclass
class FrozenModels:
    """Scaling (mean and scale per feature), segment centres, isolation forest and autoencoder weights."""

    mean: np.ndarray
    scale: np.ndarray
    centers: np.ndarray
    trees: list[np.ndarray]
    sample_size: int
    weights: dict[str, np.ndarray]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write all numbers as one small table at a new path."""
        arrays = {"mean": self.mean, "scale": self.scale, "centers": self.centers, "sample_size": np.array([self.sample_size])}
        arrays |= {f"tree {i:04d}": tree for i, tree in enumerate(self.trees)} | {f"weight {name}": value for name, value in self.weights.items()}
        rows = [(name, list(value.shape), value.astype(float).ravel().tolist()) for name, value in arrays.items()]
        spark.createDataFrame(rows, _STORED).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FrozenModels:
        arrays = {row["name"]: np.array(row["values"], np.float64).reshape(row["shape"]) for row in spark.read.schema(_STORED).parquet(path).collect()}
        return cls(arrays["mean"], arrays["scale"], arrays["centers"], [arrays[name] for name in sorted(arrays) if name.startswith("tree ")],
                   int(arrays["sample_size"][0]), {name.removeprefix("weight "): value for name, value in arrays.items() if name.startswith("weight ")})

    def points(self, features: DataFrame) -> DataFrame:
        """(id, vec) of a customer feature table on the models' scale."""
        vector = F.array(*[(F.col("features")[i] - float(mean)) / float(scale) for i, (mean, scale) in enumerate(zip(self.mean, self.scale))])
        return feature_matrix(features).select(F.col("customer_id").alias("id"), vector.alias("vec"))


def fit_frozen_models(features: DataFrame, ks: list[int] = DEFAULT_KS, restarts: int = 10, seed: int = 1337) -> FrozenModels:
    """Fit scaler, segments at the best k, forest and autoencoder on a customer feature table."""
    scaler = {row["position"]: row for row in fit_scaler(feature_matrix(features)).collect()}
    models = FrozenModels(*[np.array([scaler[i + 1][name] for i in range(len(scaler))]) for name in ("mean", "scale")], np.zeros((0, 0)), [], 0, {})
    checkpoint_dir(features.sparkSession)
    points, d = models.points(features).checkpoint(), len(FEATURE_COLUMNS)
    metrics, labels = sweep(points, ks, restarts, seed)
    # Labels are a fixed point, so the means of their points are the centres.
    segments = labels_for(labels, best_k(metrics)).join(points, "id").groupBy("label").agg(*[F.avg(F.col("vec")[i]) for i in range(d)])
    models.centers = np.array([row[1:] for row in sorted(segments.collect())], np.float64)
    models.trees, models.sample_size = iforest.fit_forest(points, seed=seed)
    models.weights, _ = ae.fit_autoencoder(points, d, seed=seed)
    return models


def apply_frozen_models(features: DataFrame, models: FrozenModels) -> DataFrame:
    """``customer_id, label, if_score, ae_mse`` by saved models; nothing is fitted, so each customer's row depends on that customer alone."""
    points, d = models.points(features), len(FEATURE_COLUMNS)
    labels = assign(points, [models.centers]).select("id", F.col("labels")[0].alias("label"))
    scores = iforest.score(points, models.trees, models.sample_size, d).join(ae.reconstruction_error(points, models.weights, d), "id")
    return labels.join(scores, "id").withColumnRenamed("id", "customer_id")


def frozen_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers labelled and scored by models of the older export's customers, which are saved and read back."""
    path = new_table_path(spark, "frozen_models")
    fit_frozen_models(legacy_customer_features(spark, tables_dir)).save(spark, path)
    current = load_customer_features(spark, tables_dir)
    return write_table(apply_frozen_models(current, FrozenModels.load(spark, path)), "frozen_scores")
