"""Ingest jobs: typed lines, clean lines, cleaning audit and headline counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillsight.operators.cleaning import clean_legacy_lines, clean_lines, clean_resolved, cleaning_audit, typed_lines
from tillsight.operators.features import MONEY, customer_features
from tillsight.operators.segmentation import files_fingerprint, state_folder
from tillsight.session import new_table_path, path_exists, write_parquet, write_table
from tillsight.sources.csv_exports import read_transactions_csv
from tillsight.sources.tables import read_invoice_lines, read_legacy_lines, table_path

# Quantities with fractions, exact so that equal spends stay equal.
FRACTION = "decimal(18,6)"

# Cleaning rules of the current export, stated in SQL.
TYPED_LINES_SQL = r"""
SELECT line_no,
       regexp_replace(invoice, '^\s+|\s+$', '', 'g') AS invoice_no,
       stock_code, description, quantity,
       coalesce(try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S'),
                try_strptime(invoice_date, '%m/%d/%Y %H:%M')) AS invoice_ts,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       CAST(round_even(TRY_CAST(regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18)), 0) AS BIGINT) AS customer_id,
       country,
       quantity * (CASE WHEN isnan(price) THEN NULL ELSE price END) AS line_total,
       loaded_at,
       starts_with(regexp_replace(invoice, '^\s+|\s+$', '', 'g'), 'C') AS is_cancelled
FROM invoice_lines
"""

CLEAN_LINES_SQL = f"""
SELECT line_no, invoice_no, stock_code, description, quantity, invoice_ts, price,
       customer_id, country, quantity * price AS line_total
FROM ({TYPED_LINES_SQL}) t
WHERE NOT coalesce(is_cancelled, false)
  AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL
  AND coalesce(quantity > 0, false) AND coalesce(price > 0, false)
"""

CLEANING_AUDIT_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE coalesce(is_cancelled, false)) AS c1,
         count(*) FILTER (WHERE NOT coalesce(is_cancelled, false)
                            AND (customer_id IS NULL OR invoice_ts IS NULL)) AS c2,
         count(*) FILTER (WHERE NOT coalesce(is_cancelled, false)
                            AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL
                            AND NOT (coalesce(quantity > 0, false) AND coalesce(price > 0, false))) AS c3
  FROM t)
SELECT 0 AS step, 'input' AS rule, 0::BIGINT AS rows_removed, n AS rows_left FROM c
UNION ALL SELECT 1, 'cancelled', c1, n - c1 FROM c
UNION ALL SELECT 2, 'missing_customer_or_time', c2, n - c1 - c2 FROM c
UNION ALL SELECT 3, 'non_positive_quantity_or_price', c3, n - c1 - c2 - c3 FROM c
"""

DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
       min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM ({CLEAN_LINES_SQL}) c
"""

CLEAN_LEGACY_LINES_SQL = r"""
SELECT line_no, invoice_no, stock_code, description, quantity, invoice_ts, price,
       customer_id, country, linetotal AS line_total
FROM (
  SELECT line_no,
         regexp_replace(invoiceno, '^\s+|\s+$', '', 'g') AS invoice_no,
         stockcode AS stock_code, description, quantity,
         coalesce(try_strptime(invoicedate, '%m/%d/%Y %H:%M'),
                  try_strptime(invoicedate, '%Y-%m-%d %H:%M:%S')) AS invoice_ts,
         unitprice AS price,
         CAST(round_even(TRY_CAST(customerid AS DECIMAL(38,18)), 0) AS BIGINT) AS customer_id,
         country, linetotal
  FROM legacy_lines) t
WHERE NOT coalesce(starts_with(invoice_no, 'C'), false)
  AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL
  AND coalesce(quantity > 0, false) AND coalesce(price > 0 AND NOT isnan(price), false)
"""


def _kept_lines(spark: SparkSession, tables_dir: str) -> str:
    """Folder that says where the clean lines of exactly these input files were written."""
    return state_folder(spark, "clean-lines", tables_dir, files_fingerprint(spark, [table_path(tables_dir, "invoice_lines")]))


def load_clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines of the current export: as ``ingest_invoice_lines`` wrote them, or cleaned anew if it hasn't run."""
    kept = _kept_lines(spark, tables_dir)
    if path_exists(spark, kept):
        for row in spark.read.schema("path string").parquet(kept).collect():
            if path_exists(spark, f"{row.path}/_SUCCESS"):
                return spark.read.parquet(row.path)
    return clean_lines(read_invoice_lines(spark, tables_dir))


def load_clean_legacy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_legacy_lines(read_legacy_lines(spark, tables_dir))


def summarize(clean: DataFrame) -> DataFrame:
    """Clean lines, distinct customers and the covered time range, in one aggregate."""
    return clean.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )


def ingest_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and clean the current export, write the clean lines that later jobs read, and print their headline counts."""
    path = new_table_path(spark, "clean_lines")
    written = write_parquet(clean_lines(read_invoice_lines(spark, tables_dir)), path)
    spark.createDataFrame([(path,)], "path string").coalesce(1).write.mode("append").parquet(_kept_lines(spark, tables_dir))
    row = summarize(written).first()
    print(f"clean lines: {row.n_lines}, customers: {row.n_customers}, "
          f"invoice time range: {row.first_ts} .. {row.last_ts}")
    return written


def typed_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line typed, nothing dropped, so bad values can be inspected."""
    return typed_lines(read_invoice_lines(spark, tables_dir))


def cleaning_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows removed by each cleaning rule, in rule order."""
    return cleaning_audit(read_invoice_lines(spark, tables_dir))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summarize(load_clean_lines(spark, tables_dir))


def ingest_legacy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve the older export's columns by alias, clean it and write the clean legacy lines."""
    return write_table(load_clean_legacy_lines(spark, tables_dir), "clean_legacy_lines")


def ingest_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Clean lines of a CSV export (a file or a folder of files), written, and the customer features that follow from them.

    ``line_no`` is a record's position in the export. Repeated records are kept.
    """
    clean = write_table(clean_resolved(read_transactions_csv(spark, path)), "clean_export_lines")
    spend = F.col("quantity").cast(FRACTION) * F.col("price").cast(MONEY)
    write_table(customer_features(clean, spend=spend.cast(MONEY)), "export_customer_features")
    return clean
