"""Customer jobs: baskets, the customer feature table, RFM ranks and variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillsight.operators.features import (
    FEATURE_COLUMNS, MONEY, customer_features, customer_features_exact, invoice_baskets,
)
from tillsight.plans.lines import CLEAN_LEGACY_LINES_SQL, CLEAN_LINES_SQL, load_clean_legacy_lines, load_clean_lines
from tillsight.session import checkpoint_dir, write_table

INVOICE_BASKETS_SQL = f"""
SELECT invoice_no, customer_id, count(stock_code) AS items_per_invoice
FROM ({CLEAN_LINES_SQL}) c GROUP BY invoice_no, customer_id
"""


def _features_sql(clean_sql: str, spend_expr: str, recent_first: bool = False) -> str:
    r_term = "r" if recent_first else "(1 - r)"
    return f"""
WITH c AS ({clean_sql}),
b AS (SELECT customer_id, invoice_no, count(stock_code) AS items FROM c GROUP BY customer_id, invoice_no),
cu AS (
  SELECT customer_id,
         count(DISTINCT invoice_no) + max(CASE WHEN invoice_no IS NULL THEN 1 ELSE 0 END) AS tx_count,
         coalesce(sum({spend_expr}), 0) AS spend_exact,
         sum(quantity) AS item_qty_sum,
         max(invoice_ts) AS last_ts
  FROM c GROUP BY customer_id),
f AS (
  SELECT cu.customer_id, tx_count, CAST(spend_exact AS DOUBLE) AS spend_sum, spend_exact, item_qty_sum,
         (epoch_us((SELECT max(invoice_ts) FROM c)) - epoch_us(last_ts)) / 86400e6 AS recency_days,
         coalesce((SELECT avg(items) FROM b WHERE b.customer_id = cu.customer_id), 0.0) AS basket_size_mean
  FROM cu),
rk AS (
  SELECT *,
    (count(*) OVER () + 1 - (rank() OVER (ORDER BY recency_days) + (count(*) OVER (PARTITION BY recency_days) - 1) / 2.0))
        / count(*) OVER () AS r,
    (rank() OVER (ORDER BY tx_count) + (count(*) OVER (PARTITION BY tx_count) - 1) / 2.0) / count(*) OVER () AS f,
    (rank() OVER (ORDER BY spend_exact) + (count(*) OVER (PARTITION BY spend_exact) - 1) / 2.0) / count(*) OVER () AS m
  FROM f)
SELECT customer_id, tx_count, spend_sum, item_qty_sum, recency_days, basket_size_mean,
       0.34 * {r_term} + 0.33 * f + 0.33 * m AS rfm_score, r AS r_rank, f AS f_rank, m AS m_rank
FROM rk
"""


CUSTOMER_FEATURES_WITH_RANKS_SQL = _features_sql(CLEAN_LINES_SQL, "quantity * CAST(price AS DECIMAL(20,4))")

CUSTOMER_FEATURES_SQL = f"""
SELECT customer_id, tx_count, spend_sum, item_qty_sum, recency_days, basket_size_mean, rfm_score
FROM ({CUSTOMER_FEATURES_WITH_RANKS_SQL}) x
"""

RFM_COMPONENT_RANKS_SQL = f"SELECT customer_id, r_rank, f_rank, m_rank FROM ({CUSTOMER_FEATURES_WITH_RANKS_SQL}) x"

RFM_RECENT_FIRST_SQL = f"""
SELECT customer_id, rfm_score FROM ({_features_sql(CLEAN_LINES_SQL, "quantity * CAST(price AS DECIMAL(20,4))", True)}) x
"""

LEGACY_CUSTOMER_FEATURES_SQL = f"""
SELECT customer_id, tx_count, spend_sum, item_qty_sum, recency_days, basket_size_mean, rfm_score
FROM ({_features_sql(CLEAN_LEGACY_LINES_SQL, "CAST(line_total AS DECIMAL(20,4))")}) x
"""


COMBINED_CUSTOMER_FEATURES_SQL = f"""
SELECT customer_id, tx_count, spend_sum, item_qty_sum, recency_days, basket_size_mean, rfm_score
FROM ({_features_sql(f"SELECT * FROM ({CLEAN_LINES_SQL}) a UNION ALL SELECT * FROM ({CLEAN_LEGACY_LINES_SQL}) b",
                     "CAST(line_total AS DECIMAL(20,4))")}) x
"""


def load_customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer features of the current export, checkpointed once because most
    reports read them in more than one pass."""
    checkpoint_dir(spark)
    return customer_features(load_clean_lines(spark, tables_dir)).checkpoint(eager=True)


def invoice_baskets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_baskets(load_clean_lines(spark, tables_dir))


def customer_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the customer feature table; return it as written (the write cuts the lineage)."""
    return write_table(customer_features(load_clean_lines(spark, tables_dir)), "customer_features")


def rfm_component_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three percentile ranks behind the RFM score, as the feature build computes them."""
    feats = customer_features_exact(load_clean_lines(spark, tables_dir), keep_ranks=True)
    return feats.select("customer_id", "r_rank", "f_rank", "m_rank")


def rfm_recent_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM score that rewards recent buyers: 0.34·r + 0.33·f + 0.33·m."""
    feats = customer_features(load_clean_lines(spark, tables_dir), favor_recent=True)
    return feats.select("customer_id", "rfm_score")


def combined_customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer features over the current and the older export together.

    Both exports hold the same customers and invoice numbers never repeat
    between them, so frequency, spend and recency span the whole history.
    Spend sums each line's total: computed for the current export, as
    supplied (nulls skipped) for the older one.
    """
    both = load_clean_lines(spark, tables_dir).unionByName(load_clean_legacy_lines(spark, tables_dir))
    feats = customer_features(both, spend=F.col("line_total").cast(MONEY))
    return write_table(feats.select("customer_id", *FEATURE_COLUMNS), "combined_customer_features")


def legacy_customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer features of the older export, summing its supplied line totals; written as a table."""
    clean = load_clean_legacy_lines(spark, tables_dir)
    feats = customer_features(clean, spend=F.col("line_total").cast(MONEY))
    return write_table(feats.select("customer_id", *FEATURE_COLUMNS), "legacy_customer_features")
