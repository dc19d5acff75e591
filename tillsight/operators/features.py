"""Per-invoice baskets and per-customer recency / frequency / spend features.

Aggregation goes lines → (customer, invoice) baskets → customers. Both steps
aggregate partially on the map side before shuffling, so a wholesale customer
holding a large share of all lines sends at most one partial row per task.
Spend is summed as an exact decimal so that ties in spend are exact to the
cent when customers are ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillsight.operators.ranking import tie_average_percent_ranks
from tillsight.session import checkpoint_dir

FEATURE_COLUMNS = ["tx_count", "spend_sum", "item_qty_sum", "recency_days", "basket_size_mean", "rfm_score"]

# RFM weights for recency, frequency and monetary rank.
RFM_WEIGHTS = (0.34, 0.33, 0.33)

MONEY = "decimal(20,4)"


def invoice_baskets(clean: DataFrame) -> DataFrame:
    """Lines with a stock code per (invoice, customer); a null invoice is one group per customer."""
    return (clean.groupBy("invoice_no", "customer_id")
                 .agg(F.count("stock_code").alias("items_per_invoice")))


def line_amount(spend: Column | None = None) -> Column:
    """Per-line amount: quantity × price as an exact decimal unless given."""
    return spend if spend is not None else F.col("quantity") * F.col("price").cast(MONEY)


def basket_aggregates(clean: DataFrame, spend: Column | None = None) -> DataFrame:
    """Additive per-(customer, invoice) aggregates from which customer features follow."""
    return clean.groupBy("customer_id", "invoice_no").agg(
        F.count("stock_code").alias("items"),
        F.sum(line_amount(spend)).alias("spend"),
        F.sum("quantity").alias("qty"),
        F.max("invoice_ts").alias("last_ts"),
    )


def customer_rollup(clean: DataFrame, spend: Column | None = None) -> DataFrame:
    """Customer aggregates: invoices, exact spend, units, last purchase and mean basket size.

    ``spend`` is the per-line amount; by default quantity × price as an exact
    decimal. Null amounts are skipped and a customer whose amounts are all
    null spends 0.
    """
    return rollup_baskets(basket_aggregates(clean, spend))


def rollup_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.coalesce(F.sum("spend"), F.lit(0).cast(MONEY)).alias("spend_exact"),
        F.sum("qty").alias("item_qty_sum"),
        F.max("last_ts").alias("last_ts"),
        F.avg("items").alias("basket_size_mean"),
    )


def with_recency(rollup: DataFrame) -> DataFrame:
    """Fractional days from each customer's last purchase to the latest clean purchase of all.

    The anchor is the maximum over the customer rollup (equal to the maximum
    over clean lines), evaluated once as a scalar subquery.
    """
    anchor = rollup.agg(F.max("last_ts")).scalar()
    micros = F.timestamp_diff("MICROSECOND", F.col("last_ts"), anchor)
    return rollup.withColumn("recency_days", micros / F.lit(86400e6))


def rfm_ranks(features: DataFrame, key: str = "customer_id", group_cols: list[str] | None = None) -> DataFrame:
    """Percentile ranks r (recency, descending), f (tx_count) and m (spend) per customer, within each group."""
    return tie_average_percent_ranks(features, key, {
        "r_rank": ("recency_days", False),
        "f_rank": ("tx_count", True),
        "m_rank": ("spend_sum", True),
    }, group_cols)


def rfm_score(favor_recent: bool = False) -> Column:
    """Weighted sum of the three ranks; ``favor_recent`` turns the recency rank round."""
    wr, wf, wm = RFM_WEIGHTS
    r = F.col("r_rank") if favor_recent else (1 - F.col("r_rank"))
    return wr * r + wf * F.col("f_rank") + wm * F.col("m_rank")


def customer_features_exact(clean: DataFrame, spend: Column | None = None, favor_recent: bool = False,
                            keep_ranks: bool = False) -> DataFrame:
    """Customer feature table with the exact decimal spend kept as ``spend_exact``.

    ``rfm_score`` = 0.34·(1 − r) + 0.33·f + 0.33·m, where r ranks recency with
    the largest first. Because that rank already favours recent buyers,
    ``1 − r`` rewards stale ones; ``favor_recent=True`` uses r instead.
    """
    return features_from_rollup(customer_rollup(clean, spend), favor_recent, keep_ranks)


def features_from_rollup(rollup: DataFrame, favor_recent: bool = False, keep_ranks: bool = False) -> DataFrame:
    """Recency, ranks and RFM score from a customer rollup (see ``customer_rollup``)."""
    # The customer rollup is read by the recency anchor, the ranks and the final
    # join; checkpointing it (customer grain, far smaller than lines) keeps the
    # line-level scan and cleaning to a single pass.
    checkpoint_dir(rollup.sparkSession)
    rollup = rollup.checkpoint(eager=True)
    base = with_recency(rollup).select(
        "customer_id", "tx_count", "spend_exact",
        F.col("spend_exact").cast("double").alias("spend_sum"),
        "item_qty_sum", "recency_days",
        F.coalesce(F.col("basket_size_mean"), F.lit(0.0)).alias("basket_size_mean"),
    )
    ranks = rfm_ranks(base)
    out = base.join(ranks, "customer_id").withColumn("rfm_score", rfm_score(favor_recent))
    return out if keep_ranks else out.drop("r_rank", "f_rank", "m_rank")


def customer_features(clean: DataFrame, spend: Column | None = None, favor_recent: bool = False) -> DataFrame:
    """One row per customer: tx_count, spend_sum, item_qty_sum, recency_days, basket_size_mean, rfm_score."""
    return customer_features_exact(clean, spend, favor_recent).select("customer_id", *FEATURE_COLUMNS)
