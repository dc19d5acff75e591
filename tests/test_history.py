"""Jobs over time against SQL, earlier jobs and plain pandas on the dirty copy of the tables."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, run_sql
from tillsight.operators.features import customer_features
from tillsight.operators.run_comparisons import run_stability, score_drift
from tillsight.plans import history, lines


@pytest.mark.parametrize("job,sql", [
    (history.monthly_cohort_retention, history.COHORT_RETENTION_SQL),
    (history.matched_returns, history.MATCHED_RETURNS_SQL),
    (history.product_affinity, history.PRODUCT_AFFINITY_SQL),
    (history.customer_segment_migration, history.SEGMENT_MIGRATION_SQL),
], ids=lambda v: getattr(v, "__name__", ""))
def test_job_matches_sql(spark, odd, job, sql):
    expected = run_sql(odd, sql)
    assert len(expected)
    assert_same(job(spark, odd), expected)


def test_history_equals_features_of_the_lines_known_by_then(spark, odd):
    months = history.monthly_feature_history(spark, odd).toPandas()
    clean = lines.load_clean_lines(spark, odd)
    known = sorted(months.month.unique())
    for month in (known[len(known) // 2], known[-1]):
        end = (pd.Timestamp(month) + pd.offsets.MonthBegin(1)).to_pydatetime()
        expected = customer_features(clean.filter(F.col("invoice_ts") < F.lit(end).cast("timestamp_ntz"))).toPandas()
        got = months[months.month == month].drop(columns="month").set_index("customer_id").sort_index()
        expected = expected.set_index("customer_id").sort_index()[got.columns]
        assert list(got.index) == list(expected.index)
        assert np.allclose(got.astype(float), expected.astype(float), atol=1e-9)


def test_drift_against_plain_counting(spark, odd):
    got = history.anomaly_score_drift(spark, odd).toPandas()
    raw = run_sql(odd, "SELECT DISTINCT * FROM anomaly_score_runs")
    raw["ae_log"] = np.log10(np.maximum(raw.ae_mse, 2.220446049250313e-16))
    runs = sorted(set(zip(raw.scored_at, raw.model_version)))
    assert len(got) == 2 * (len(runs) - 1)
    part = {run: raw[(raw.scored_at == run[0]) & (raw.model_version == run[1])] for run in runs}
    for a, b in zip(runs, runs[1:]):
        for score in ("if_score", "ae_log"):
            x, y = part[a].dropna(subset=[score]), part[b].dropna(subset=[score])
            row = got[(got.from_scored_at == a[0]) & (got.from_version == a[1]) & (got.score == score)].iloc[0]
            at = np.union1d(x[score], y[score])
            ks = np.abs(np.searchsorted(np.sort(x[score]), at, "right") / len(x) - np.searchsorted(np.sort(y[score]), at, "right") / len(y)).max()
            flag = [set(p.customer_id[p[score] >= p[score].quantile(0.97)]) for p in (x, y)]
            assert (row.n_from, row.n_to) == (len(x), len(y)) and row.ks == pytest.approx(ks)
            assert (row.n_flagged_from, row.n_flagged_to, row.n_flagged_both) == (len(flag[0]), len(flag[1]), len(flag[0] & flag[1]))


def test_drift_to_a_run_without_scores(spark):
    df = spark.createDataFrame([(1, "a", "v", 0.5, None), (1, "b", "v", 0.5, 1.0)],
                               "customer_id long, scored_at string, model_version string, if_score double, ae_mse double")
    rows = {r.score: r for r in score_drift(df).collect()}
    assert rows["if_score"].ks == 0 and rows["if_score"].n_flagged_both == 1
    assert rows["ae_log"].ks is None and rows["ae_log"].n_from == 0 and rows["ae_log"].n_flagged_both == 0


def test_stability_of_regrouped_customers(spark):
    first, second = [0, 0, 0, 1, 1, 1], [2, 2, 1, 1, 3, 3]
    rows = [(i, run, v, lab) for v, later in (("same", [5, 5, 5, 4, 4, 4]), ("moved", second))
            for run, labels in (("1", first), ("2", later)) for i, lab in enumerate(labels)]
    rows += [(99, "1", "same", 0), (7, "1", "lone", 0), (7, "2", "lone", 0)]
    df = spark.createDataFrame(rows, "customer_id long, run_at string, variant string, label int")
    got = {r.variant: r for r in run_stability(df).collect()}
    assert got["same"].adjusted_rand == 1 and got["same"].n_both == 6
    # 2 pairs stay together, of 6 and 3; by chance 6 * 3 / 15
    assert got["moved"].adjusted_rand == pytest.approx((2 - 1.2) / (4.5 - 1.2))
    assert got["lone"].adjusted_rand is None and got["lone"].n_both == 1
