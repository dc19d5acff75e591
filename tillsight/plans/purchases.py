"""Jobs on purchase habits: reorders, unusual lines, the product catalogue and what segments buy, spend and rebuy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillsight.operators import purchases
from tillsight.operators.features import FEATURE_COLUMNS
from tillsight.operators.ranking import quantiles_by_name
from tillsight.plans.anomalies import FLAGGED_ANOMALIES_SQL, flagged_anomalies
from tillsight.plans.customers import CUSTOMER_FEATURES_SQL, load_customer_features
from tillsight.plans.lines import CLEAN_LEGACY_LINES_SQL, CLEAN_LINES_SQL, load_clean_legacy_lines, load_clean_lines
from tillsight.plans.vectors import STANDARDIZED_FEATURES_SQL, load_standardized
from tillsight.sources.tables import read_segment_labels, read_table

_PRODUCTS = f"""(SELECT * FROM (SELECT *, regexp_replace(stock_code, '^\\s+|\\s+$', '', 'g') AS product FROM ({CLEAN_LINES_SQL}) c) WHERE product <> '')"""

DUE_REORDERS_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, product, CAST(invoice_ts AS DATE) AS day FROM {_PRODUCTS}),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY customer_id, product ORDER BY day) AS gap FROM d),
p AS (SELECT customer_id, product, count(*) AS n_days, max(day) AS last_day, median(gap) AS usual_gap FROM g GROUP BY ALL HAVING count(*) >= 3),
s AS (SELECT *, CAST((SELECT max(CAST(invoice_ts AS DATE)) FROM ({CLEAN_LINES_SQL}) c) - last_day AS INT) AS days_since FROM p)
SELECT *, days_since / usual_gap AS overdue FROM s WHERE days_since >= usual_gap
"""

UNUSUAL_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT ON (line_no) * FROM {_PRODUCTS}),
q AS (SELECT product, quantile_cont(CAST(quantity AS DOUBLE), [0.25, 0.5, 0.75]) AS qq, quantile_cont(price, [0.25, 0.5, 0.75]) AS qp FROM l GROUP BY product),
f AS (SELECT *, greatest(pow(qq[3] / qq[1], 1.5), 2) AS fq, greatest(pow(qp[3] / qp[1], 1.5), 2) AS fp FROM q),
o AS (SELECT line_no, customer_id, product, quantity, price, qq[2] AS usual_quantity, qp[2] AS usual_price,
             quantity > qq[3] * fq OR quantity < qq[1] / fq AS odd_quantity, price > qp[3] * fp OR price < qp[1] / fp AS odd_price
      FROM l JOIN f USING (product))
SELECT * FROM o WHERE odd_quantity OR odd_price
"""

SEGMENT_FUTURE_VALUE_SQL = f"""
WITH l AS (SELECT DISTINCT variant, run_at, customer_id, label FROM segment_label_runs),
r AS (SELECT *, lead(run_at) OVER (PARTITION BY variant ORDER BY run_at) AS until FROM (SELECT DISTINCT variant, run_at FROM l)),
c AS (SELECT variant, l.run_at, l.customer_id, label, coalesce(sum(line_total), 0) AS spend, count(line_total) > 0 AS active
      FROM l JOIN r USING (variant, run_at)
      LEFT JOIN ({CLEAN_LINES_SQL}) i ON i.customer_id = l.customer_id AND invoice_ts >= l.run_at AND invoice_ts < until
      WHERE until IS NOT NULL GROUP BY ALL),
m AS (SELECT *, avg(spend) OVER (PARTITION BY variant, run_at) AS m, avg(spend) OVER (PARTITION BY variant, run_at, label) AS own FROM c),
e AS (SELECT variant, run_at, sum(pow(own - m, 2)) / nullif(sum(pow(spend - m, 2)), 0) AS explained FROM m GROUP BY ALL)
SELECT variant, run_at, label, count(*) AS n_customers, avg(CAST(active AS INT)) AS share_active, avg(spend) AS mean_spend,
       avg(spend) / nullif(any_value(m), 0) AS lift, any_value(explained) AS explained
FROM m JOIN e USING (variant, run_at) GROUP BY variant, run_at, label
"""

SEGMENT_PREFERENCES_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM segment_labels WHERE customer_id IN (SELECT customer_id FROM ({CLEAN_LINES_SQL}) c)),
h AS (SELECT DISTINCT customer_id, product FROM {_PRODUCTS}),
s AS (SELECT variant, label, count(*) AS n_segment FROM l GROUP BY ALL),
a AS (SELECT variant, sum(n_segment) AS n_all FROM s GROUP BY ALL),
b AS (SELECT variant, label, product, count(*) AS n_buyers FROM l JOIN h USING (customer_id) GROUP BY ALL),
t AS (SELECT *, sum(n_buyers) OVER (PARTITION BY variant, product) AS nb FROM b)
SELECT variant, label, product, n_segment, n_buyers, n_buyers / n_segment AS share, CAST(nb / n_all AS DOUBLE) AS share_all,
       CAST((n_buyers / n_segment) / (nb / n_all) AS DOUBLE) AS lift,
       CAST(row_number() OVER (PARTITION BY variant, label ORDER BY n_buyers * n_all - nb * n_segment DESC, product) AS INT) AS rank
FROM t JOIN s USING (variant, label) JOIN a USING (variant)
"""

HABIT_PROFILE_SQL = f"""
WITH p AS (SELECT DISTINCT customer_id, product, invoice_ts FROM {_PRODUCTS}),
c AS (SELECT customer_id, count(DISTINCT product) AS products, (count(*) - count(DISTINCT product)) / count(*) AS habit FROM p GROUP BY customer_id),
l AS (SELECT DISTINCT * FROM segment_labels),
m AS (SELECT *, avg(habit) OVER (PARTITION BY variant) AS m, avg(habit) OVER (PARTITION BY variant, label) AS own FROM l JOIN c USING (customer_id)),
e AS (SELECT variant, sum(pow(own - m, 2)) / nullif(sum(pow(habit - m, 2)), 0) AS explained FROM m GROUP BY variant)
SELECT variant, label, count(*) AS n_customers, avg(products) AS mean_products, avg(habit) AS mean_habit, any_value(explained) AS explained
FROM m JOIN e USING (variant) GROUP BY variant, label
"""

PRODUCT_CATALOG_SQL = f"""
WITH l AS (SELECT upper(regexp_replace(stock_code, '^\\s+|\\s+$', '', 'g')) AS product, description, price, invoice_ts
           FROM (SELECT * FROM ({CLEAN_LINES_SQL}) a UNION ALL SELECT * FROM ({CLEAN_LEGACY_LINES_SQL}) b)),
b AS (SELECT product, count(*) AS n_lines, median(price) AS usual_price, min(invoice_ts) AS first_sold, max(invoice_ts) AS last_sold
      FROM l WHERE product <> '' GROUP BY product),
s AS (SELECT product, trim(regexp_replace(nfc_normalize(description), '\\s+', ' ', 'g')) AS text FROM l),
t AS (SELECT product, text, count(*) AS n FROM s WHERE text <> '' GROUP BY product, text),
d AS (SELECT product, first(text ORDER BY n DESC, text) AS description, count(*) AS n_texts FROM t GROUP BY product)
SELECT product, description, coalesce(n_texts, 0) AS n_texts, n_lines, usual_price, first_sold, last_sold FROM b LEFT JOIN d USING (product)
"""

_FEATURES = ", ".join(f"'{name}'" for name in FEATURE_COLUMNS)
_VALUES = ", ".join(f"CAST({name} AS DOUBLE)" for name in FEATURE_COLUMNS)
_MEDIANS = ", ".join(f"median({name})" for name in FEATURE_COLUMNS)

ANOMALY_EXPLANATIONS_SQL = f"""
WITH f AS ({CUSTOMER_FEATURES_SQL}), t AS (SELECT [{_MEDIANS}] AS typical FROM f),
r AS (SELECT customer_id, if_flag, ae_flag, unnest([{_FEATURES}]) AS feature, unnest([{_VALUES}]) AS value, unnest(typical) AS typical,
             unnest(features) AS z, unnest(range(6)) AS place
      FROM ({FLAGGED_ANOMALIES_SQL}) a JOIN f USING (customer_id) JOIN ({STANDARDIZED_FEATURES_SQL}) s USING (customer_id), t)
SELECT customer_id, feature, if_flag, ae_flag, value, typical, z,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY abs(z) DESC, place) AS INT) AS rank
FROM r
"""


def due_reorders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers due to reorder a product they buy regularly, for reminders."""
    return purchases.due_reorders(load_clean_lines(spark, tables_dir))


def unusual_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typing errors, manual charges and bulk orders: lines far from usual for their product."""
    return purchases.unusual_lines(load_clean_lines(spark, tables_dir))


def segment_future_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether segments predict value: spend between a segmentation run and the next."""
    runs = read_table(spark, tables_dir, "segment_label_runs").withColumn("run_at", F.col("run_at").cast("timestamp_ntz"))
    return purchases.segment_future_value(runs, load_clean_lines(spark, tables_dir))


def segment_product_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products each segment's customers buy more often than customers at large."""
    return purchases.segment_preferences(read_segment_labels(spark, tables_dir), load_clean_lines(spark, tables_dir))


def habit_variety_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each segment's customers rebuy known products or try new ones."""
    return purchases.habit_profile(read_segment_labels(spark, tables_dir), load_clean_lines(spark, tables_dir))


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names, usual prices and selling periods of all products of both exports."""
    return purchases.product_catalog(load_clean_lines(spark, tables_dir).unionByName(load_clean_legacy_lines(spark, tables_dir)))


def anomaly_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features set each flagged customer apart, most telling first."""
    features = load_customer_features(spark, tables_dir)
    typical = quantiles_by_name(features, {name: name for name in FEATURE_COLUMNS}, 0.5)
    scaled = load_standardized(spark, tables_dir, features)
    flagged = flagged_anomalies(spark, tables_dir).select("customer_id", "if_flag", "ae_flag")
    rows = flagged.join(features, "customer_id").join(scaled, "customer_id").select("customer_id", "if_flag", "ae_flag", F.inline(F.array(*[
        F.struct(F.lit(i).alias("place"), F.lit(name).alias("feature"), F.col(name).cast("double").alias("value"), typical[name].alias("typical"),
                 F.col("features")[i].alias("z")) for i, name in enumerate(FEATURE_COLUMNS)])))
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.abs("z").desc(), "place"))
    return rows.select("customer_id", "feature", "if_flag", "ae_flag", "value", "typical", "z", place.alias("rank"))
