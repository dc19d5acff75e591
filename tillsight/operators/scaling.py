"""Feature vectors, fitted standard scaling and nearest-centroid assignment.

Vectors are ``array<double>`` columns; scaling parameters are a small fitted
table applied through scalar subqueries, so applying them is a map-only job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillsight.operators.features import FEATURE_COLUMNS
from tillsight.operators.ranking import positions, value_range


def feature_matrix(features: DataFrame, cols: list[str] = FEATURE_COLUMNS, key: str = "customer_id") -> DataFrame:
    """Numeric feature vector per customer in a fixed order; customers lacking
    count, spend or recency are dropped and other nulls become 0."""
    required = [c for c in ("tx_count", "spend_sum", "recency_days") if c in cols]
    kept = features.dropna(subset=required)
    vec = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])
    return kept.select(key, vec.alias("features"))


def fit_scaler(matrix: DataFrame, names: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Mean and population standard deviation per position, in one aggregate.

    ``scale`` is the standard deviation, or 1 where it is 0, so that
    (x − mean)/scale maps a constant position to 0.
    """
    d = len(names)
    stats = matrix.agg(
        F.array(*[F.avg(F.col("features")[i]) for i in range(d)]).alias("m"),
        F.array(*[F.stddev_pop(F.col("features")[i]) for i in range(d)]).alias("s"),
    )
    rows = F.array(*[
        F.struct(F.lit(name).alias("feature"), F.lit(i + 1).alias("position"),
                 F.col("m")[i].alias("mean"), F.col("s")[i].alias("std_pop"))
        for i, name in enumerate(names)
    ])
    fit = stats.select(F.inline(rows))
    return fit.withColumn("scale", F.when(F.col("std_pop") == 0, F.lit(1.0)).otherwise(F.col("std_pop")))


def apply_scaler(matrix: DataFrame, fit: DataFrame, vec_col: str = "features", dim: int | None = None) -> DataFrame:
    """(x − mean)/scale per position, with the fitted parameters as one scalar subquery.

    The fitted table has one row per position (bounded by the vector width),
    which also gives the width when ``dim`` is not stated.
    """
    dim = dim if dim is not None else fit.count()
    ordered = fit.agg(F.sort_array(F.collect_list(F.struct("position", "mean", "scale"))).alias("p"))
    params = ordered.select("p").scalar()
    z = F.array(*[(F.col(vec_col)[i] - params[i]["mean"]) / params[i]["scale"] for i in range(dim)])
    return matrix.withColumn(vec_col, z)


def standardize(matrix: DataFrame) -> DataFrame:
    return apply_scaler(matrix, fit_scaler(matrix), dim=len(FEATURE_COLUMNS))


def tail_holdout(points: DataFrame, train_fraction: float = 0.8, key: str = "customer_id") -> DataFrame:
    """First ⌈train_fraction·n⌉ keys in ascending order train; the rest validate."""
    n = points.agg(F.count(F.lit(1))).scalar()
    cut = F.ceil(n * F.lit(train_fraction))
    pos = positions(points.select(key), [key], [value_range(F.col(key))])
    return pos.select(key, F.when(F.col("position") <= cut, "train").otherwise("validation").alias("split"))


def euclidean(vec: Column, centre: list[float]) -> Column:
    diffs = F.zip_with(vec, F.array(*[F.lit(float(c)) for c in centre]), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x))


def nearest_centroid(points: DataFrame, centroids: list[list[float]], vec_col: str = "features") -> DataFrame:
    """Label each point by its nearest centroid (ties to the lower number) with the distance.

    Centroids are model parameters, a list bounded by k, written into the
    expression; assignment is map-only.
    """
    dists = F.array(*[euclidean(F.col(vec_col), c) for c in centroids])
    return (points.withColumn("_d", dists)
                  .withColumn("distance", F.array_min("_d"))
                  .withColumn("label", (F.array_position("_d", F.col("distance")) - 1).cast("int"))
                  .drop("_d"))
