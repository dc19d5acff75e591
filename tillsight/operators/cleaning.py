"""Typing and cleaning of invoice-line exports.

Cleaning is a scan, a projection and filters only: no shuffle. Rules apply in
this order: cancelled invoices, missing customer or time, non-positive
quantity or price. Repeated lines are kept; a repeated line is a real line
until proven otherwise, and the reports count every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillsight.functions.columns import (
    is_positive, nan_to_null, parse_customer_id, parse_timestamp, starts_with_cancel, strip_ws,
)
from tillsight.sources.aliases import column_by_alias, resolve_columns

CLEAN_COLUMNS = [
    "line_no", "invoice_no", "stock_code", "description", "quantity",
    "invoice_ts", "price", "customer_id", "country", "line_total",
]

LINE_TOTAL_ALIASES = ["linetotal", "line total", "line_total"]


def typed_lines(raw: DataFrame) -> DataFrame:
    """Type every raw line of the current export without dropping any.

    Text that does not parse becomes null; NaN prices become null;
    ``is_cancelled`` marks invoices starting with upper-case ``C``.
    """
    invoice_no = strip_ws(F.col("invoice"))
    price = nan_to_null(F.col("price").cast("double"))
    return raw.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        invoice_no.alias("invoice_no"),
        F.col("stock_code"),
        F.col("description"),
        F.col("quantity").cast("bigint").alias("quantity"),
        parse_timestamp(F.col("invoice_date")).alias("invoice_ts"),
        price.alias("price"),
        parse_customer_id(F.col("customer_id")).alias("customer_id"),
        F.col("country"),
        (F.col("quantity") * price).alias("line_total"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        starts_with_cancel(invoice_no).alias("is_cancelled"),
    )


def _not_cancelled(invoice_no) -> F.Column:
    return ~F.coalesce(starts_with_cancel(invoice_no), F.lit(False))


def _has_keys() -> F.Column:
    return F.col("customer_id").isNotNull() & F.col("invoice_ts").isNotNull()


def _positive() -> F.Column:
    """Quantity and price above 0; null or NaN fails (only ever used where null means false)."""
    return is_positive(F.col("quantity")) & is_positive(F.col("price"))


def _positive_pushable() -> F.Column:
    """The same rule in a form Parquet scans can take as pushed filters: in a
    filter a null comparison already drops the row, and NaN is excluded explicitly."""
    return (F.col("quantity") > 0) & (F.col("price") > 0) & ~F.isnan(F.col("price"))


def clean_lines(raw: DataFrame) -> DataFrame:
    """Clean lines of the current export, in the column layout every later job reads."""
    typed = raw.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        strip_ws(F.col("invoice")).alias("invoice_no"),
        "stock_code", "description",
        F.col("quantity").cast("bigint").alias("quantity"),
        parse_timestamp(F.col("invoice_date")).alias("invoice_ts"),
        F.col("price").cast("double").alias("price"),
        parse_customer_id(F.col("customer_id")).alias("customer_id"),
        "country",
    )
    return apply_cleaning_rules(typed).withColumn(
        "line_total", F.col("quantity") * F.col("price")).select(*CLEAN_COLUMNS)


def apply_cleaning_rules(typed: DataFrame) -> DataFrame:
    """Drop cancelled invoices, lines without customer or time, and non-positive lines."""
    return typed.filter(_positive_pushable()).filter(_not_cancelled(F.col("invoice_no")) & _has_keys())


def _step(step: int, rule: str, removed, left) -> F.Column:
    return F.struct(F.lit(step).alias("step"), F.lit(rule).alias("rule"),
                    removed.alias("rows_removed"), left.alias("rows_left"))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows each cleaning rule removes, in rule order, from one pass over the export."""
    typed = raw.select(
        strip_ws(F.col("invoice")).alias("invoice_no"),
        parse_timestamp(F.col("invoice_date")).alias("invoice_ts"),
        parse_customer_id(F.col("customer_id")).alias("customer_id"),
        F.col("quantity"), F.col("price").cast("double").alias("price"),
    )
    cancelled = ~_not_cancelled(F.col("invoice_no"))
    missing = ~cancelled & ~_has_keys()
    bad_value = ~cancelled & _has_keys() & ~_positive()
    counts = typed.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(cancelled).alias("c1"),
        F.count_if(missing).alias("c2"),
        F.count_if(bad_value).alias("c3"),
    )
    steps = counts.select(F.inline(F.array(
        _step(0, "input", F.lit(0).cast("bigint"), F.col("n")),
        _step(1, "cancelled", F.col("c1"), F.col("n") - F.col("c1")),
        _step(2, "missing_customer_or_time", F.col("c2"), F.col("n") - F.col("c1") - F.col("c2")),
        _step(3, "non_positive_quantity_or_price", F.col("c3"),
              F.col("n") - F.col("c1") - F.col("c2") - F.col("c3")),
    )))
    return steps.select(F.col("step").cast("int"), "rule", "rows_removed", "rows_left")


def resolve_legacy(raw: DataFrame) -> DataFrame:
    """Map an export with other column names onto the standard raw layout by alias.

    A supplied line total is kept as ``supplied_total``; without one the
    column is null-typed and absent from the result.
    """
    m = resolve_columns(raw.columns)
    total = column_by_alias(raw, LINE_TOTAL_ALIASES)
    line_no = column_by_alias(raw, ["line_no"])
    cols = [
        (F.col(f"`{line_no}`") if line_no else F.monotonically_increasing_id()).cast("bigint").alias("line_no"),
        F.col(f"`{m['invoice']}`").cast("string").alias("invoice"),
        F.col(f"`{m['stock']}`").cast("string").alias("stock_code"),
        (F.col(f"`{m['description']}`").cast("string") if m["description"] else F.lit(None).cast("string")).alias("description"),
        F.col(f"`{m['quantity']}`").alias("quantity"),
        F.col(f"`{m['date']}`").cast("string").alias("invoice_date"),
        F.col(f"`{m['price']}`").cast("double").alias("price"),
        F.col(f"`{m['customer']}`").alias("customer_id"),
        (F.col("country") if "country" in raw.columns else F.lit(None).cast("string")).alias("country"),
    ]
    if total:
        cols.append(F.col(f"`{total}`").cast("double").alias("supplied_total"))
    return raw.select(*cols)


def clean_legacy_lines(raw: DataFrame) -> DataFrame:
    """Clean lines of an aliased export; a supplied line total is kept exactly as given."""
    return clean_resolved(resolve_legacy(raw))


def clean_resolved(resolved: DataFrame) -> DataFrame:
    """Clean lines of an export already in the raw layout (see ``resolve_legacy``); quantities keep their type."""
    has_total = "supplied_total" in resolved.columns
    typed = resolved.select(
        "line_no",
        strip_ws(F.col("invoice")).alias("invoice_no"),
        "stock_code", "description",
        "quantity",
        parse_timestamp(F.col("invoice_date")).alias("invoice_ts"),
        "price",
        parse_customer_id(F.col("customer_id")).alias("customer_id"),
        "country",
        *(["supplied_total"] if has_total else []),
    )
    cleaned = apply_cleaning_rules(typed)
    total = F.col("supplied_total") if has_total else F.col("quantity") * F.col("price")
    return cleaned.withColumn("line_total", total).select(*CLEAN_COLUMNS)
