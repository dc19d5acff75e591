"""Successive scoring and segmentation runs compared: score drift, segment migration, stability."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillsight.functions.columns import log_error
from tillsight.operators.ranking import add_earlier_ranges, exact_quantiles, value_range


def _run_pairs(rows: DataFrame, run_cols: list[str], within: list[str] | None = None) -> DataFrame:
    """Each run with the next one: columns ``from_...`` and ``to_...``, one row per pair."""
    within = within or []
    order = Window.partitionBy(*within).orderBy(*run_cols)
    runs = rows.select(*within, *run_cols).distinct()
    following = F.lead(F.struct(*run_cols)).over(order)
    return runs.withColumn("_next", following).filter("_next IS NOT NULL").select(
        *within, *[F.col(c).alias(f"from_{c}") for c in run_cols], *[F.col(f"_next.{c}").alias(f"to_{c}") for c in run_cols])


def _with_pairs(rows: DataFrame, pairs: DataFrame, run_cols: list[str], within: list[str] | None = None) -> DataFrame:
    """Each row once as part of the earlier run of a pair (``is_from``) and once as part of the later one."""
    side = lambda name: F.struct(F.lit(name == "from").alias("is_from"), *[F.col(f"{name}_{c}").alias(c) for c in run_cols])
    sides = pairs.select("*", F.inline(F.array(side("from"), side("to"))))
    # Two rows per run that was ever made, however many customers a run has.
    return rows.join(F.broadcast(sides), [*(within or []), *run_cols])


def score_drift(scores: DataFrame, q: float = 0.97) -> DataFrame:
    """Kolmogorov–Smirnov distance of successive scorings and how many flagged customers stay flagged.

    ``scores`` holds customer_id, scored_at, model_version, if_score and
    ae_mse. A customer is flagged from the run's q-quantile of the score up.
    """
    run, pair = ["scored_at", "model_version"], ["from_scored_at", "from_model_version", "to_scored_at", "to_model_version"]
    scores = scores.distinct()
    long = scores.select("customer_id", *run, F.inline(F.array(
        F.struct(F.lit("if_score").alias("score"), F.col("if_score").alias("value")),
        F.struct(F.lit("ae_log").alias("score"), log_error(F.col("ae_mse")).alias("value"))))).filter("value IS NOT NULL")
    # One threshold per run and score.
    cuts = exact_quantiles(long, "value", [q], [*run, "score"])
    cut = cuts.agg(F.map_from_entries(F.collect_list(F.struct(F.struct(*run, "score"), "value")))).scalar()
    long = long.withColumn("flagged", F.col("value") >= cut[F.struct(*run, "score")])
    pairs = _run_pairs(scores, run)
    rows = _with_pairs(long, pairs, run)

    keys = [*pair, "score"]
    counts = rows.groupBy(*keys, "value").agg(F.count_if("is_from").alias("n_from"), F.count_if(~F.col("is_from")).alias("n_to"))
    cut_up = counts.withColumn("_range", value_range(F.col("value")))
    earlier = add_earlier_ranges(cut_up, keys, ["_range"], {"n_from": "_from_before", "n_to": "_to_before"})
    up_to = Window.partitionBy(*keys, "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    steps = earlier.select(*keys, "n_from", "n_to", (F.col("_from_before") + F.sum("n_from").over(up_to)).alias("below_from"),
                           (F.col("_to_before") + F.sum("n_to").over(up_to)).alias("below_to"))
    sizes = counts.groupBy(*keys).agg(F.sum("n_from").alias("n_from"), F.sum("n_to").alias("n_to"))
    gap = F.abs(F.try_divide("below_from", "n_from") - F.try_divide("below_to", "n_to"))
    distance = (steps.drop("n_from", "n_to").join(F.broadcast(sizes), keys)
                     .groupBy(*keys).agg(F.max(gap).alias("ks"), F.first("n_from").alias("n_from"), F.first("n_to").alias("n_to")))

    customers = rows.filter("flagged").groupBy(*keys, "customer_id").agg(
        F.bool_or("is_from").alias("before"), F.bool_or(~F.col("is_from")).alias("after"))
    flags = customers.groupBy(*keys).agg(F.count_if("before").alias("n_flagged_from"), F.count_if("after").alias("n_flagged_to"),
                                         F.count_if(F.col("before") & F.col("after")).alias("n_flagged_both"))
    every = pairs.withColumn("score", F.explode(F.array(F.lit("if_score"), F.lit("ae_log"))))
    out = every.join(distance, keys, "left").join(flags, keys, "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    empty = (F.coalesce("n_from", F.lit(0)) == 0) | (F.coalesce("n_to", F.lit(0)) == 0)
    return out.select("from_scored_at", F.col("from_model_version").alias("from_version"),
                      "to_scored_at", F.col("to_model_version").alias("to_version"), "score",
                      count("n_from"), count("n_to"), F.when(~empty, F.col("ks")).alias("ks"),
                      count("n_flagged_from"), count("n_flagged_to"), count("n_flagged_both"))


def _labels_side_by_side(labels: DataFrame) -> DataFrame:
    """The label of each customer in both runs of every pair, null where a run lacks the customer."""
    labels = labels.select("customer_id", "run_at", "variant", "label").distinct()
    rows = _with_pairs(labels, _run_pairs(labels, ["run_at"], ["variant"]), ["run_at"], ["variant"])
    return rows.groupBy("variant", F.col("from_run_at").alias("from_run"), F.col("to_run_at").alias("to_run"), "customer_id").agg(
        F.max(F.when(F.col("is_from"), F.col("label"))).alias("from_label"),
        F.max(F.when(~F.col("is_from"), F.col("label"))).alias("to_label"))


def segment_migration(labels: DataFrame, variant: str = "features") -> DataFrame:
    """Customers per earlier and later segment of successive runs; ``is_main`` marks where most of a segment went."""
    both = _labels_side_by_side(labels.filter(F.col("variant") == variant))
    moves = both.groupBy("from_run", "to_run", "from_label", "to_label").agg(F.count(F.lit(1)).alias("n_customers"))
    origin = Window.partitionBy("from_run", "to_run", "from_label")
    largest = F.row_number().over(origin.orderBy(F.col("to_label").isNull(), F.desc("n_customers"), "to_label")) == 1
    return moves.select("from_run", "to_run", "from_label", "to_label", "n_customers",
                        (F.col("n_customers") / F.sum("n_customers").over(origin)).alias("share"),
                        (largest & F.col("from_label").isNotNull() & F.col("to_label").isNotNull()).alias("is_main"))


def run_stability(labels: DataFrame) -> DataFrame:
    """Adjusted Rand index of successive runs per variant over the customers that both label."""
    run = ["variant", "from_run", "to_run"]
    both = _labels_side_by_side(labels)
    shared = F.col("from_label").isNotNull() & F.col("to_label").isNotNull()
    cells = both.groupBy(*run, "from_label", "to_label").agg(F.count_if(shared).alias("n"))
    pairs = lambda n: n.cast("double") * (n - 1) / 2
    grouped = lambda label, name: (cells.groupBy(*run, label).agg(F.sum("n").alias("n"))
                                        .groupBy(*run).agg(F.sum(pairs(F.col("n"))).alias(name)))
    total = cells.groupBy(*run).agg(F.sum("n").alias("n_both"), F.sum(pairs(F.col("n"))).alias("same"))
    out = total.join(grouped("from_label", "a"), run).join(grouped("to_label", "b"), run)
    expected = F.col("a") * (F.col("b") / pairs(F.col("n_both")))
    spread = (F.col("a") + F.col("b")) / 2 - expected
    index = F.when(F.col("n_both") >= 2, F.when(spread == 0, 1.0).otherwise((F.col("same") - expected) / spread))
    return out.select(*run, "n_both", index.alias("adjusted_rand"))
