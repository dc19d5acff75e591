"""Jobs over time: cohorts, monthly features, returns, product pairs and successive runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillsight.operators import history, products, run_comparisons
from tillsight.operators.cleaning import typed_lines
from tillsight.plans.lines import CLEAN_LINES_SQL, TYPED_LINES_SQL, load_clean_lines
from tillsight.session import new_table_path
from tillsight.sources.tables import read_invoice_lines, read_table

COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month FROM ({CLEAN_LINES_SQL}) c),
f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
g AS (SELECT cohort_month, cohort_size,
             CAST(unnest(generate_series(cohort_month + INTERVAL 1 MONTH, (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month
      FROM s),
a AS (SELECT cohort_month, month, count(*) AS n FROM m JOIN f USING (customer_id) GROUP BY cohort_month, month)
SELECT cohort_month, month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since, cohort_size,
       coalesce(n, 0) AS n_active, coalesce(n, 0) / cohort_size AS retention
FROM g LEFT JOIN a USING (cohort_month, month)
"""

MATCHED_RETURNS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (line_no) line_no, customer_id, regexp_replace(stock_code, '^\\s+|\\s+$', '', 'g') AS product,
                  invoice_ts AS return_ts, -quantity AS units, -quantity * price AS value
           FROM ({TYPED_LINES_SQL}) t
           WHERE starts_with(invoice_no, 'C') AND quantity < 0 AND price > 0 AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL),
s AS (SELECT customer_id, regexp_replace(stock_code, '^\\s+|\\s+$', '', 'g') AS product, invoice_ts, line_no FROM ({CLEAN_LINES_SQL}) c),
b AS (SELECT r.line_no, max({{'ts': s.invoice_ts, 'n': s.line_no}}) AS sale
      FROM r JOIN s ON s.customer_id = r.customer_id AND s.product = r.product AND s.invoice_ts <= r.return_ts GROUP BY r.line_no)
SELECT line_no, customer_id, product, return_ts, units, value, sale.n AS sale_line_no, sale.ts AS sale_ts,
       date_diff('microsecond', sale.ts, return_ts) / 86400e6 AS days_to_return
FROM r LEFT JOIN b USING (line_no)
"""

PRODUCT_AFFINITY_SQL = f"""
WITH h AS (SELECT DISTINCT customer_id, coalesce(invoice_no, '') AS invoice_no, regexp_replace(stock_code, '^\\s+|\\s+$', '', 'g') AS p
           FROM ({CLEAN_LINES_SQL}) c WHERE stock_code IS NOT NULL),
n AS (SELECT count(DISTINCT (customer_id, invoice_no)) AS n_baskets FROM h),
c AS (SELECT p, count(*) AS n FROM h GROUP BY p),
j AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS n_both FROM h a JOIN h b USING (customer_id, invoice_no)
      WHERE a.p < b.p GROUP BY a.p, b.p HAVING count(*) >= 5)
SELECT product_a, product_b, ca.n AS n_a, cb.n AS n_b, n_both, n_both / n_baskets AS support, n_both / ca.n AS a_to_b,
       n_both / cb.n AS b_to_a, n_both * n_baskets / (ca.n * cb.n) AS lift
FROM j JOIN c ca ON ca.p = product_a JOIN c cb ON cb.p = product_b, n
"""

SEGMENT_MIGRATION_SQL = """
WITH l AS (SELECT DISTINCT customer_id, run_at, label FROM segment_label_runs WHERE variant = 'features'),
p AS (SELECT run_at AS from_run, lead(run_at) OVER (ORDER BY run_at) AS to_run FROM (SELECT DISTINCT run_at FROM l)),
c AS (SELECT DISTINCT from_run, to_run, customer_id FROM p JOIN l ON run_at IN (from_run, to_run) WHERE to_run IS NOT NULL),
m AS (SELECT from_run, to_run, a.label AS from_label, b.label AS to_label, count(*) AS n_customers FROM c
      LEFT JOIN l a ON a.customer_id = c.customer_id AND a.run_at = from_run
      LEFT JOIN l b ON b.customer_id = c.customer_id AND b.run_at = to_run GROUP BY ALL)
SELECT *, n_customers / sum(n_customers) OVER (PARTITION BY from_run, to_run, from_label) AS share,
       from_label IS NOT NULL AND to_label IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM m o WHERE o.from_run = m.from_run AND o.from_label = m.from_label AND o.to_label IS NOT NULL
         AND (o.n_customers > m.n_customers OR (o.n_customers = m.n_customers AND o.to_label < m.to_label))) AS is_main
FROM m
"""


def monthly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.cohort_retention(load_clean_lines(spark, tables_dir))


def monthly_feature_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer feature table at each month's end, written with one folder per month."""
    features = history.monthly_features(load_clean_lines(spark, tables_dir))
    path = new_table_path(spark, "monthly_features")
    features.write.partitionBy("month").parquet(path)
    return spark.read.schema(features.schema).parquet(path).select(*features.columns)


def matched_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.match_returns(typed_lines(read_invoice_lines(spark, tables_dir)))


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products.product_affinity(load_clean_lines(spark, tables_dir))


def anomaly_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = read_table(spark, tables_dir, "anomaly_score_runs")
    return run_comparisons.score_drift(scores.withColumn("scored_at", F.col("scored_at").cast("timestamp_ntz")))


def _label_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = read_table(spark, tables_dir, "segment_label_runs")
    return labels.withColumn("run_at", F.col("run_at").cast("timestamp_ntz"))


def customer_segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_comparisons.segment_migration(_label_runs(spark, tables_dir))


def segment_run_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_comparisons.run_stability(_label_runs(spark, tables_dir))
