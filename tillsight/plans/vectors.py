"""Feature-vector jobs: the matrix, fitted scaling, standardized vectors,
the autoencoder's validation split and nearest-centroid assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.features import FEATURE_COLUMNS
from tillsight.operators.scaling import apply_scaler, feature_matrix, fit_scaler, nearest_centroid, tail_holdout
from tillsight.plans.customers import CUSTOMER_FEATURES_SQL, load_customer_features
from tillsight.session import write_table

_VEC = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0)" for c in FEATURE_COLUMNS)

FEATURE_MATRIX_SQL = f"""
SELECT customer_id, [{_VEC}] AS features FROM ({CUSTOMER_FEATURES_SQL}) f
WHERE tx_count IS NOT NULL AND spend_sum IS NOT NULL AND recency_days IS NOT NULL
"""

FEATURE_SCALER_FIT_SQL = f"""
WITH m AS ({FEATURE_MATRIX_SQL}),
l AS (SELECT customer_id, unnest(features) AS x, unnest(range(1, 7)) AS position FROM m),
s AS (SELECT position, avg(x) AS mean, stddev_pop(x) AS std_pop FROM l GROUP BY position)
SELECT ({[c for c in FEATURE_COLUMNS]})[position] AS feature, CAST(position AS INT) AS position, mean, std_pop,
       CASE WHEN std_pop = 0 THEN 1.0 ELSE std_pop END AS scale
FROM s
"""

STANDARDIZED_FEATURES_SQL = f"""
WITH m AS ({FEATURE_MATRIX_SQL}), f AS ({FEATURE_SCALER_FIT_SQL}),
l AS (SELECT customer_id, unnest(features) AS x, unnest(range(1, 7)) AS position FROM m)
SELECT customer_id, list((x - mean) / scale ORDER BY l.position) AS features
FROM l JOIN f ON l.position = f.position GROUP BY customer_id
"""

AUTOENCODER_TAIL_HOLDOUT_SQL = f"""
WITH s AS ({STANDARDIZED_FEATURES_SQL})
SELECT customer_id, CASE WHEN row_number() OVER (ORDER BY customer_id) <= ceil(0.8 * count(*) OVER ())
                         THEN 'train' ELSE 'validation' END AS split
FROM s
"""

NEAREST_CENTROID_LABELS_SQL = f"""
WITH s AS ({STANDARDIZED_FEATURES_SQL}),
c AS (SELECT CAST(row_number() OVER (ORDER BY customer_id) - 1 AS INT) AS label, features AS centre
      FROM s ORDER BY customer_id LIMIT 6),
d AS (SELECT s.customer_id, c.label, sqrt(list_sum(list_transform(list_zip(s.features, c.centre),
                                                              lambda t: (t[1] - t[2]) * (t[1] - t[2])))) AS distance
      FROM s, c)
SELECT customer_id, first(label ORDER BY distance, label) AS label, min(distance) AS distance
FROM d GROUP BY customer_id
"""


def load_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_matrix(load_customer_features(spark, tables_dir))


def load_standardized(spark: SparkSession, tables_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Standardized feature vectors (z per position, population σ), from ``features`` when given."""
    matrix = feature_matrix(features) if features is not None else load_feature_matrix(spark, tables_dir)
    return apply_scaler(matrix, fit_scaler(matrix), dim=len(FEATURE_COLUMNS))


def feature_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_feature_matrix(spark, tables_dir)


def feature_scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit scaling parameters and write them as a small table, kept apart from applying them."""
    return write_table(fit_scaler(load_feature_matrix(spark, tables_dir)), "feature_scaler")


def standardized_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_standardized(spark, tables_dir)


def autoencoder_tail_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tail_holdout(load_standardized(spark, tables_dir))


def nearest_centroid_labels(spark: SparkSession, tables_dir: str, n_centroids: int = 6) -> DataFrame:
    """Assign every customer to the nearest of stand-in centroids: the vectors of the
    ``n_centroids`` smallest customer ids (a bounded, ordered take)."""
    points = load_standardized(spark, tables_dir).cache()
    centres = [list(r.features) for r in points.orderBy("customer_id").limit(n_centroids).collect()]
    return nearest_centroid(points, centres).select("customer_id", "label", "distance")
