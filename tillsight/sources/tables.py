"""Typed readers for the input tables.

Each reader names the columns it needs so that Parquet scans only read those
(column pruning) and filters applied later are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INVOICE_LINE_COLUMNS = [
    "invoice", "stock_code", "description", "quantity", "invoice_date",
    "price", "customer_id", "country", "line_no", "loaded_at",
]

SCORES_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("if_score", T.DoubleType()),
    T.StructField("ae_mse", T.DoubleType()),
])

LABELS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("variant", T.StringType()),
    T.StructField("label", T.IntegerType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current invoice-line export with its declared column types."""
    return read_table(spark, tables_dir, "invoice_lines").select(*INVOICE_LINE_COLUMNS)


def read_legacy_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older export as stored; its column names are resolved by alias later."""
    return read_table(spark, tables_dir, "legacy_lines")


def read_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved per-customer anomaly scores, read with a fixed schema.

    Fails, naming them, when ``if_score`` or ``ae_mse`` is missing, so that no
    report silently runs on a score file of the wrong shape.
    """
    path = table_path(tables_dir, "anomaly_scores")
    found = spark.read.parquet(path).columns
    missing = [f.name for f in SCORES_SCHEMA.fields if f.name not in found]
    if missing:
        raise KeyError(f"score file {path} lacks required columns: {missing}")
    return spark.read.schema(SCORES_SCHEMA).parquet(path)


def read_distinct_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with exact repeats counted once."""
    return read_scores(spark, tables_dir).distinct()


def read_segment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved segment labels with exact repeats counted once."""
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(tables_dir, "segment_labels")).distinct()


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding", "label")
