"""Cluster-quality jobs over saved feature segments and labelled embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillsight.operators.quality import all_metrics, calinski_harabasz, davies_bouldin, dims, sampled_silhouette, silhouette
from tillsight.plans.vectors import STANDARDIZED_FEATURES_SQL, load_standardized
from tillsight.session import checkpoint_dir
from tillsight.sources.tables import read_embeddings, read_segment_labels

_FEATURE_POINTS_SQL = f"""
SELECT customer_id AS id, features AS vec, label
FROM ({STANDARDIZED_FEATURES_SQL}) s
JOIN (SELECT DISTINCT customer_id, label FROM segment_labels WHERE variant = 'features') l USING (customer_id)
"""

_EMBEDDING_POINTS_SQL = """
SELECT vec_id AS id, CAST(embedding AS DOUBLE[]) AS vec, label FROM embeddings
WHERE label IS NOT NULL AND embedding IS NOT NULL
"""

_DIST = "sqrt(list_sum(list_transform(list_zip({a}, {b}), lambda t: (t[1] - t[2]) * (t[1] - t[2]))))"


def _metrics_sql(points_sql: str) -> str:
    """Brute-force definitions over all point pairs."""
    return f"""
WITH p AS ({points_sql}),
sz AS (SELECT label, count(*) AS size FROM p GROUP BY label),
k AS (SELECT count(*) AS n_points, count(DISTINCT label) AS n_labels FROM p),
pair AS (SELECT a.id, a.label AS own, b.label, sum({_DIST.format(a="a.vec", b="b.vec")}) AS s, count(*) AS c
         FROM p a JOIN p b ON a.id <> b.id GROUP BY a.id, a.label, b.label),
pt AS (SELECT p.id,
              (SELECT s / c FROM pair WHERE pair.id = p.id AND pair.label = p.label) AS a,
              (SELECT min(s / c) FROM pair WHERE pair.id = p.id AND pair.label <> p.label) AS b
       FROM p),
sil AS (SELECT avg(CASE WHEN a IS NULL THEN 0 WHEN greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette FROM pt),
dimn AS (SELECT max(len(vec)) AS d FROM p),
cen AS (SELECT label, count(*) AS n_j,
               list_transform(range(1, (SELECT d FROM dimn) + 1), lambda i: avg(vec[i])) AS c FROM p GROUP BY label),
cen2 AS (SELECT label, n_j, list(x ORDER BY i) AS c FROM (
           SELECT label, n_j, i, avg(v) AS x FROM (
             SELECT p.label, sz.size AS n_j, unnest(range(1, len(vec) + 1)) AS i, unnest(vec) AS v FROM p JOIN sz USING (label))
           GROUP BY label, n_j, i) GROUP BY label, n_j),
spread AS (SELECT p.label, avg({_DIST.format(a="p.vec", b="cen2.c")}) AS s,
                  sum(pow({_DIST.format(a="p.vec", b="cen2.c")}, 2)) AS w FROM p JOIN cen2 USING (label) GROUP BY p.label),
g AS (SELECT list(x ORDER BY i) AS c FROM (SELECT i, avg(v) AS x FROM (
        SELECT unnest(range(1, len(vec) + 1)) AS i, unnest(vec) AS v FROM p) GROUP BY i)),
r AS (SELECT a.label, max(CASE WHEN {_DIST.format(a="a.c", b="b.c")} = 0 THEN 0
                               ELSE (sa.s + sb.s) / {_DIST.format(a="a.c", b="b.c")} END) AS r
      FROM cen2 a JOIN cen2 b ON a.label <> b.label JOIN spread sa ON sa.label = a.label JOIN spread sb ON sb.label = b.label
      GROUP BY a.label),
ch AS (SELECT sum(n_j * pow({_DIST.format(a="cen2.c", b="g.c")}, 2)) AS bss, (SELECT sum(w) FROM spread) AS wss FROM cen2, g)
SELECT n_points, n_labels,
       CASE WHEN n_labels >= 2 AND n_labels < n_points THEN (SELECT silhouette FROM sil) END AS silhouette,
       CASE WHEN n_labels >= 2 AND n_labels < n_points THEN (SELECT avg(r) FROM r) END AS davies_bouldin,
       CASE WHEN n_labels >= 2 AND n_labels < n_points THEN
            (SELECT CASE WHEN wss = 0 THEN 1.0 ELSE (bss / (n_labels - 1)) / (wss / (n_points - n_labels)) END FROM ch) END
         AS calinski_harabasz
FROM k
"""


CLUSTER_QUALITY_METRICS_SQL = _metrics_sql(_FEATURE_POINTS_SQL)
SILHOUETTE_SCORE_SQL = f"SELECT n_points, n_labels, silhouette FROM ({CLUSTER_QUALITY_METRICS_SQL}) m"
DAVIES_BOULDIN_INDEX_SQL = f"SELECT n_points, n_labels, davies_bouldin FROM ({CLUSTER_QUALITY_METRICS_SQL}) m"
CALINSKI_HARABASZ_INDEX_SQL = f"SELECT n_points, n_labels, calinski_harabasz FROM ({CLUSTER_QUALITY_METRICS_SQL}) m"
EMBEDDING_CLUSTER_QUALITY_SQL = _metrics_sql(_EMBEDDING_POINTS_SQL)


ALL_SCORES = ["n_points", "n_labels", "silhouette", "davies_bouldin", "calinski_harabasz"]


def feature_segment_points(spark: SparkSession, tables_dir: str, variant: str = "features") -> DataFrame:
    """Standardized vectors of customers holding a saved label of ``variant``."""
    labels = read_segment_labels(spark, tables_dir).filter(F.col("variant") == variant)
    std = load_standardized(spark, tables_dir)
    return (std.join(labels.select("customer_id", "label"), "customer_id")
               .select(F.col("customer_id").alias("id"), F.col("features").alias("vec"),
                       F.array("label").alias("labels")))


def embedding_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    emb = read_embeddings(spark, tables_dir).filter(F.col("label").isNotNull() & F.col("embedding").isNotNull())
    return emb.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: x.cast("double")).alias("vec"),
                      F.array("label").alias("labels"))


def _fixed(points: DataFrame) -> DataFrame:
    """Points written once, as every score reads them several times."""
    checkpoint_dir(points.sparkSession)
    return points.checkpoint()


def _one_row(scores: DataFrame, *columns: str) -> DataFrame:
    """The scores of the only labeling; without any points, counts of 0 and null scores."""
    return scores.agg(*[(F.coalesce(F.max(c), F.lit(0)) if c.startswith("n_") else F.max(c)).alias(c) for c in columns])


def silhouette_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _fixed(feature_segment_points(spark, tables_dir))
    return _one_row(silhouette(pts, dims(pts)), "n_points", "n_labels", "silhouette")


def approx_silhouette(spark: SparkSession, tables_dir: str, sample_size: int = 5000) -> DataFrame:
    pts = _fixed(feature_segment_points(spark, tables_dir))
    return _one_row(sampled_silhouette(pts, dims(pts), sample_size), "n_points", "n_scored", "silhouette")


def davies_bouldin_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _fixed(feature_segment_points(spark, tables_dir))
    return _one_row(davies_bouldin(pts, dims(pts)), "n_points", "n_labels", "davies_bouldin")


def calinski_harabasz_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _fixed(feature_segment_points(spark, tables_dir))
    return _one_row(calinski_harabasz(pts, dims(pts)), "n_points", "n_labels", "calinski_harabasz")


def cluster_quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _fixed(feature_segment_points(spark, tables_dir))
    return _one_row(all_metrics(pts, dims(pts)), *ALL_SCORES)


def embedding_cluster_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _fixed(embedding_points(spark, tables_dir))
    return _one_row(all_metrics(pts, dims(pts)), *ALL_SCORES)
