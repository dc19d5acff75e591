"""The re-engagement list: every customer's probability to buy again within 90 days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillsight.operators.features import FEATURE_COLUMNS
from tillsight.operators.history import monthly_features
from tillsight.operators.repurchase import BuyModel, fit_buy_model, judge, with_outcomes
from tillsight.operators.scaling import feature_matrix
from tillsight.plans.customers import load_customer_features
from tillsight.plans.lines import load_clean_lines
from tillsight.session import write_table

#: Share of the months that the test of the model learns from; later ones judge it.
EARLIER = 2 / 3


def _write_model(spark: SparkSession, model: BuyModel) -> None:
    """Scaling and coefficient per feature, so that customers can be scored without training."""
    rows = [(name, float(m), float(s), float(w)) for name, m, s, w in zip(FEATURE_COLUMNS, model.mean, model.scale, model.weights)]
    constant = None if model.constant is None else float(model.constant)
    write_table(spark.createDataFrame([(model.fitted, constant, float(model.intercept), rows)],
                                      "fitted boolean, constant double, intercept double, features array<struct<feature:string,mean:double,scale:double,weight:double>>"),
                "repurchase_model")


def repurchase_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from all past months who buys again, and say how likely each current customer does.

    The model is written, and so is a test on later months than it learnt from.
    """
    clean = load_clean_lines(spark, tables_dir)
    states = monthly_features(clean)
    vectors = states.select("month", "customer_id", F.array(*[F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in FEATURE_COLUMNS]).alias("features"))
    rows = write_table(with_outcomes(vectors, clean), "repurchase_states")
    model = fit_buy_model(rows, len(FEATURE_COLUMNS))
    _write_model(spark, model)

    months = [row[0] for row in rows.select("month").distinct().orderBy("month").collect()]
    if len(months) > 1:
        last = months[max(int(len(months) * EARLIER), 1) - 1]
        earlier = rows.filter(F.col("month") <= last)
        test = judge(fit_buy_model(earlier, len(FEATURE_COLUMNS)), rows.filter(F.col("month") > last), earlier.agg(F.avg("bought")).first()[0])
        write_table(test.withColumn("learnt_until", F.lit(last)), "repurchase_test")
    current = feature_matrix(load_customer_features(spark, tables_dir))
    return current.select("customer_id", model.probability(F.col("features")).alias("p_buy"))
