"""Business reports over saved segment labels and the customer feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillsight.operators.features import FEATURE_COLUMNS
from tillsight.operators.segments import cluster_profiles, impact_report, quiet_share, segment_sizes, spend_lift
from tillsight.plans.customers import CUSTOMER_FEATURES_SQL, load_customer_features
from tillsight.session import write_table
from tillsight.sources.sinks import write_labels_per_variant
from tillsight.sources.tables import read_segment_labels

_LABELS = "SELECT DISTINCT customer_id, variant, label FROM segment_labels"

SEGMENT_SIZES_SQL = f"""
WITH l AS ({_LABELS})
SELECT variant, label, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT customer_id) / (SELECT count(DISTINCT customer_id) FROM l l2 WHERE l2.variant = l.variant) AS share
FROM l GROUP BY variant, label
"""

SEGMENT_LABEL_EXPORT_SQL = f"SELECT variant, customer_id, label FROM ({_LABELS}) l"

_Z = f"WITH f AS ({CUSTOMER_FEATURES_SQL}), l AS ({_LABELS}), z AS (SELECT * FROM f JOIN l USING (customer_id))"

CLUSTER_PROFILES_SQL = f"""
{_Z},
m AS (SELECT variant, label, {", ".join(f"avg(CAST({c} AS DOUBLE)) AS {c}" for c in FEATURE_COLUMNS)}
      FROM z GROUP BY variant, label),
u AS (UNPIVOT m ON {", ".join(FEATURE_COLUMNS)} INTO NAME feature VALUE mean_value)
SELECT variant, label, feature, mean_value,
       CASE WHEN stddev_pop(mean_value) OVER w = 0 THEN NULL
            ELSE (mean_value - avg(mean_value) OVER w) / stddev_pop(mean_value) OVER w END AS z
FROM u WINDOW w AS (PARTITION BY variant, feature)
"""

SEGMENT_SPEND_LIFT_SQL = f"""
{_Z},
p AS (SELECT variant, label, count(*) AS n_customers, avg(spend_sum) AS mean_spend,
             avg(spend_sum) / (SELECT avg(spend_sum) FROM z z2 WHERE z2.variant = z.variant) AS lift
      FROM z GROUP BY variant, label)
SELECT variant, label, n_customers, mean_spend, lift,
       'S' || row_number() OVER (PARTITION BY variant ORDER BY lift DESC, label) AS segment
FROM p
"""

SEGMENT_QUIET_SHARE_SQL = f"""
{_Z},
c AS (SELECT variant, quantile_cont(recency_days, 0.75) AS cut FROM z GROUP BY variant),
q AS (SELECT z.*, c.cut, CAST(recency_days >= c.cut AS INT) AS quiet FROM z JOIN c USING (variant)),
b AS (SELECT variant, avg(quiet) AS baseline FROM q GROUP BY variant),
p AS (SELECT variant, label, avg(quiet) AS share_quiet, any_value(cut) AS cut FROM q GROUP BY variant, label)
SELECT variant, label, share_quiet,
       'S' || row_number() OVER (PARTITION BY variant ORDER BY share_quiet DESC, label) AS segment,
       cut, baseline
FROM p JOIN b USING (variant)
"""

SEGMENT_IMPACT_REPORT_SQL = f"""
WITH lift AS ({SEGMENT_SPEND_LIFT_SQL}), quiet AS ({SEGMENT_QUIET_SHARE_SQL})
SELECT lift.label, n_customers, mean_spend, lift, lift.segment AS lift_segment,
       share_quiet, quiet.segment AS quiet_segment, baseline AS baseline_quiet
FROM lift JOIN quiet USING (variant, label) WHERE variant = 'features'
"""


SEGMENT_CROSSWALK_SQL = f"""
WITH l AS ({_LABELS}),
c AS (SELECT customer_id,
             max(label) FILTER (WHERE variant = 'features') AS features_label,
             max(label) FILTER (WHERE variant = 'ae') AS ae_label,
             max(label) FILTER (WHERE variant = 'seq') AS seq_label
      FROM l GROUP BY customer_id)
SELECT features_label, ae_label, seq_label, count(*) AS n_customers FROM c GROUP BY ALL
"""


def segment_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per combination of their features, autoencoder and sequence labels.

    A customer missing from a variant has a null label there. Large counts
    off the main combinations show where the three segmentations disagree.
    """
    labels = read_segment_labels(spark, tables_dir)
    wide = labels.groupBy("customer_id").agg(*[
        F.max(F.when(F.col("variant") == v, F.col("label"))).alias(f"{v}_label") for v in ("features", "ae", "seq")])
    return wide.groupBy("features_label", "ae_label", "seq_label").agg(F.count(F.lit(1)).alias("n_customers"))


def segment_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_sizes(read_segment_labels(spark, tables_dir))


def segment_label_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one headered labels file per variant (customerid, label) and return the distinct labels."""
    labels = read_segment_labels(spark, tables_dir).select("variant", "customer_id", "label")
    written = write_table(labels, "segment_labels_distinct")
    write_labels_per_variant(written)
    return written


def cluster_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_profiles(load_customer_features(spark, tables_dir), read_segment_labels(spark, tables_dir))


def segment_spend_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_lift(load_customer_features(spark, tables_dir), read_segment_labels(spark, tables_dir))


def segment_quiet_share(spark: SparkSession, tables_dir: str, q: float = 0.75) -> DataFrame:
    return quiet_share(load_customer_features(spark, tables_dir), read_segment_labels(spark, tables_dir), q)


def segment_impact_report(spark: SparkSession, tables_dir: str, variant: str = "features") -> DataFrame:
    """Size, lift and quiet share per segment of one variant; writes the lift and quiet tables."""
    labels = read_segment_labels(spark, tables_dir).filter(F.col("variant") == variant)
    if labels.limit(1).count() == 0:
        raise ValueError(f"no segment labels for variant {variant!r}")
    feats = load_customer_features(spark, tables_dir)
    lift = write_table(spend_lift(feats, labels), "segment_lift")
    quiet = write_table(quiet_share(feats, labels), "segment_quiet_share")
    return impact_report(feats, labels, variant, lift, quiet)
