"""Headered CSV exports: the format shop systems hand over.

An export is one file or a folder of files that continue each other in the
order of their names. Every column is read as text (no schema inference), bytes
that do not decode as UTF-8 (read as U+FFFD) are dropped, and the usual
spellings of a missing value become null. Header names are then resolved by
alias, either tolerantly (lower-cased and stripped) or exactly, and the result
has the raw layout the cleaning operators take.

A quoted field may hold line breaks, so only a reader that starts at the top of
a file can tell where records end: each file is one task. Large exports should
come as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import Window as W

from tillsight.session import write_table
from tillsight.sources.aliases import LINE_ALIASES, resolve_columns

# Text read as a missing value.
NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Exact header names per field, in priority order; the item description is
# the last resort for a stock code.
EXACT_ALIASES = {
    "customer": ["CustomerID", "Customer ID", "customerid"],
    "invoice": ["InvoiceNo", "Invoice", "Invoice No"],
    "date": ["InvoiceDate", "Invoice Date", "date", "Date"],
    "price": ["Price", "UnitPrice", "Unit Price"],
    "quantity": ["Quantity", "Qty", "quantity"],
    "stock": ["StockCode", "Stock Code", "SKU", "ProductCode", "Product Code", "Description"],
    "description": ["Description"],
}

LINE_TOTAL_NAMES = ["linetotal", "line total", "line_total"]

SCORE_ALIASES = {"customer_id": ["customer_id", "customerid"], "if_score": ["if_score"], "ae_mse": ["ae_mse"]}


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text; fails if the files of a folder have different headers."""
    raw = spark.read.options(header=True, multiLine=True, enforceSchema=False, escape='"', encoding="UTF-8").csv(path)
    kept = [F.regexp_replace(F.col(f"`{name}`"), "�", "").alias(name) for name in raw.columns]
    text = raw.select(*kept, F.col("_metadata.file_path").alias("_file"))
    return text.select(*[F.when(~F.col(f"`{name}`").isin(NULL_TOKENS), F.col(f"`{name}`")).alias(name) for name in raw.columns], "_file")


def with_record_numbers(text: DataFrame, name: str) -> DataFrame:
    """Add ``line_no``: the 1-based position of each record over all files, in the order of their names.

    A file's records get rising ids from the task that reads it. They are
    written once, so that the ids in use are those the file totals come from.
    """
    read = write_table(text.withColumn("_id", F.monotonically_increasing_id()), name)
    files = read.groupBy("_file").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    earlier = F.coalesce(F.sum("_n").over(W.orderBy("_file").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = files.select("_file", (earlier - F.col("_first") + 1).alias("_shift"))
    return read.join(starts, "_file").withColumn("line_no", F.col("_id") + F.col("_shift")).drop("_file", "_id", "_shift")


def read_transactions_csv(spark: SparkSession, path: str, exact: bool = False) -> DataFrame:
    """Raw lines from a CSV export, in the layout of the invoice-line table; quantities keep their fractions.

    ``exact=False`` resolves headers tolerantly, ``exact=True`` matches names
    exactly; missing fields are reported all at once. A supplied line total is
    kept as ``supplied_total``.
    """
    text = read_csv_text(spark, path)
    columns = text.drop("_file").columns
    found = resolve_columns(columns, EXACT_ALIASES if exact else LINE_ALIASES, exact=exact)
    more = resolve_columns(columns, {"supplied_total": LINE_TOTAL_NAMES, "country": ["country"]}, optional=("supplied_total", "country"))

    def field(name: str | None) -> F.Column:
        return F.col(f"`{name}`") if name else F.lit(None).cast("string")

    lines = text.select(
        "_file",
        field(found["invoice"]).alias("invoice"),
        field(found["stock"]).alias("stock_code"),
        field(found["description"] if found["description"] != found["stock"] else None).alias("description"),
        field(found["quantity"]).try_cast("double").alias("quantity"),
        field(found["date"]).alias("invoice_date"),
        field(found["price"]).try_cast("double").alias("price"),
        field(found["customer"]).alias("customer_id"),
        field(more["country"]).alias("country"),
        *([field(more["supplied_total"]).try_cast("double").alias("supplied_total")] if more["supplied_total"] else []),
    )
    return with_record_numbers(lines, "csv_lines")


def read_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Saved anomaly scores from a headered CSV, found by name; fails naming missing columns, or the path if it has no file."""
    text = read_csv_text(spark, path)
    found = resolve_columns(text.drop("_file").columns, SCORE_ALIASES, exact=True)
    kinds = {"customer_id": "bigint", "if_score": "double", "ae_mse": "double"}
    return text.select(*[F.col(f"`{found[name]}`").try_cast(kind).alias(name) for name, kind in kinds.items()])
