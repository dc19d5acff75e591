"""Customers over time: retention by first-purchase month and the feature table at each month's end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tillsight.operators.features import line_amount, rfm_ranks, rfm_score
from tillsight.session import checkpoint_dir


def month_of(ts: str) -> Column:
    """First day of the month of a time."""
    return F.trunc(F.col(ts).cast("date"), "month")


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers who buy in each later month, months without buyers as 0."""
    active = clean.select("customer_id", month_of("invoice_ts").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counts = active.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n"))
    latest = counts.agg(F.max("month")).scalar()
    later = F.when(F.col("cohort_month") < latest,
                   F.sequence(F.add_months("cohort_month", 1), latest, F.expr("INTERVAL 1 MONTH")))
    cohorts = (counts.filter(F.col("month") == F.col("cohort_month"))
                     .select("cohort_month", F.col("n").alias("cohort_size"), F.explode(later).alias("month")))
    n_active = F.coalesce("n", F.lit(0)).cast("bigint")
    return cohorts.join(counts, ["cohort_month", "month"], "left").select(
        "cohort_month", "month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size", n_active.alias("n_active"), (n_active / F.col("cohort_size")).alias("retention"))


def monthly_rollup(clean: DataFrame) -> DataFrame:
    """Customer totals up to the end of each month that has a clean line, from a customer's first month on.

    Every total only ever adds up, so each line is aggregated once, into its
    own month, and the months are summed per customer.
    """
    month = month_of("invoice_ts")
    baskets = clean.groupBy("customer_id", "invoice_no", month.alias("month")).agg(
        F.count("stock_code").alias("items"), F.sum(line_amount()).alias("spend"),
        F.sum("quantity").alias("qty"), F.max("invoice_ts").alias("last_ts"))
    # An invoice that goes on in a later month is still one invoice.
    opened = F.min("month").over(Window.partitionBy("customer_id", "invoice_no")) == F.col("month")
    changes = baskets.withColumn("opened", opened.cast("bigint")).groupBy("customer_id", "month").agg(
        F.sum("opened").alias("opened"), F.sum("items").alias("items"), F.sum("spend").alias("spend"),
        F.sum("qty").alias("qty"), F.max("last_ts").alias("last_ts"))
    checkpoint_dir(clean.sparkSession)
    changes = changes.checkpoint()
    months = changes.agg(F.sort_array(F.collect_set("month"))).scalar()
    first = changes.groupBy("customer_id").agg(F.min("month").alias("first"))
    known = first.withColumn("months", months).select(
        "customer_id", F.explode(F.filter("months", lambda m: m >= F.col("first"))).alias("month"))
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(so_far)
    return known.join(changes, ["customer_id", "month"], "left").select(
        "month", "customer_id", total("opened").alias("tx_count"),
        F.coalesce(total("spend").cast("double"), F.lit(0.0)).alias("spend_sum"),
        total("qty").alias("item_qty_sum"), F.max("last_ts").over(so_far).alias("last_ts"),
        (total("items") / total("opened")).alias("basket_size_mean"))


def monthly_features(clean: DataFrame) -> DataFrame:
    """The customer feature table as it stood at the end of each month; ranks compare customers known by then."""
    rollup = monthly_rollup(clean).checkpoint()
    ends = rollup.groupBy("month").agg(F.max("last_ts").alias("end"))
    # One entry per calendar month.
    end = ends.agg(F.map_from_entries(F.collect_list(F.struct("month", "end")))).scalar()[F.col("month")]
    recency = F.timestamp_diff("MICROSECOND", F.col("last_ts"), end) / F.lit(86400e6)
    base = rollup.withColumn("recency_days", recency).drop("last_ts")
    ranked = base.join(rfm_ranks(base, group_cols=["month"]), ["month", "customer_id"])
    return ranked.select("month", "customer_id", "tx_count", "spend_sum", "item_qty_sum", "recency_days",
                         "basket_size_mean", rfm_score().alias("rfm_score"))
