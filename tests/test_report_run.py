"""The learned variants and the whole report run, end to end on a small export; choices and summaries on made-up values."""

import csv
import glob

import numpy as np
import pytest

from tillsight.plans import embeddings
from tillsight.plans.segmentation import summarize_spread
from tillsight.session import OUTPUT_DIR_CONF


def test_spread_names_whiskers_and_outliers(spark):
    values = {"ae": [0.5, 0.52, 0.54, 0.56, 0.58, 0.9, 0.1], "seq": [0.3, 0.3]}
    rows = [(name, i, value) for name, found in values.items() for i, value in enumerate(found)]
    got = {r.variant: r for r in summarize_spread(spark.createDataFrame(rows, "variant string, seed int, silhouette double")).collect()}
    q1, median, q3 = np.quantile(values["ae"], [0.25, 0.5, 0.75])
    assert (got["ae"].q1, got["ae"].median, got["ae"].q3) == pytest.approx((q1, median, q3))
    assert (got["ae"].whisker_low, got["ae"].whisker_high, got["ae"].outliers, got["ae"].n_seeds) == (0.5, 0.58, [0.1, 0.9], 7)
    assert (got["seq"].whisker_low, got["seq"].whisker_high, got["seq"].outliers) == (0.3, 0.3, [])


def test_best_variant_by_silhouette_then_order():
    assert embeddings.best_variant({"seq": 0.4, "features": 0.3, "ae": 0.4}) == "ae"
    assert embeddings.best_variant({"seq": None, "ae": -0.2}) == "ae"
    assert embeddings.best_variant({"seq": None, "features": None}) == "features"


def test_report_run_produces_every_table(spark, sf0001, tmp_path):
    spark.conf.set(OUTPUT_DIR_CONF, str(tmp_path))
    try:
        got = {r.output: r.n_rows for r in embeddings.full_report_run(spark, sf0001).collect()}
        learned = embeddings.sequence_segmentation(spark, sf0001).toPandas()
    finally:
        spark.conf.unset(OUTPUT_DIR_CONF)
    assert len(got) == 18 and all(got.values())
    assert got["seed_stability"] == 3 and got["presented_labels"] == got["customer_features"] == got["anomaly_scores"] == len(learned)
    assert learned.customer_id.is_unique and learned.label.nunique() >= 2
    # Cleaned once: all later jobs read the lines that the first one wrote.
    assert len(glob.glob(f"{tmp_path}/clean_lines-*")) == 1
