"""Saved models give a customer the same label and scores whoever else is scored."""

import os
import subprocess
import sys

import numpy as np

from tillsight.operators.features import FEATURE_COLUMNS
from tillsight.plans.frozen_models import FrozenModels, apply_frozen_models, fit_frozen_models, frozen_model_scoring


def customers(spark, n, shift=0.0):
    """Made-up customers in two groups far apart."""
    random = np.random.default_rng(5)
    rows = [(i, *[float(value) for value in random.normal(size=6) + (i % 2) * 40 + shift]) for i in range(n)]
    return spark.createDataFrame(rows, ["customer_id", *FEATURE_COLUMNS])


def test_frozen_models_score_customers_one_by_one(spark, tmp_path):
    known = customers(spark, 120)
    models = fit_frozen_models(known, ks=[2, 3], restarts=2)
    models.save(spark, str(tmp_path / "models"))
    read = FrozenModels.load(spark, str(tmp_path / "models"))
    got = apply_frozen_models(known, read).toPandas().set_index("customer_id").sort_index()
    assert len(models.centers) == 2 and got.groupby(got.index % 2).label.nunique().tolist() == [1, 1]
    alone = apply_frozen_models(known.filter("customer_id = 7"), read).first()
    assert alone.label == got.label[7] and np.allclose([alone.if_score, alone.ae_mse], [got.if_score[7], got.ae_mse[7]])
    far = apply_frozen_models(customers(spark, 120, shift=500.0), read).toPandas()
    assert far.if_score.min() > got.if_score.median() and far.ae_mse.min() > got.ae_mse.max()


def test_current_customers_are_scored_by_older_ones(spark, sf0001):
    got = frozen_model_scoring(spark, sf0001).toPandas()
    assert got.customer_id.is_unique and got.notna().all().all() and got.if_score.between(0, 1).all()


FIT = """
import sys
import numpy as np
from tillsight.operators import autoencoder, federated
from tillsight.session import build_session
federated.SHARD_ROWS = 20
spark = build_session(f"local[{sys.argv[1]}]", int(sys.argv[1]))
points = spark.createDataFrame([(i, np.random.default_rng(i).normal(size=3).tolist()) for i in range(300)], "id long, vec array<double>")
weights, _ = autoencoder.fit_autoencoder(points, 3, epochs=10, seed=2)
np.savez(sys.argv[2], **weights)
"""


def test_training_gives_the_same_model_on_two_and_on_four_cores(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    for cores in ("2", "4"):
        subprocess.run([sys.executable, "-c", FIT, cores, str(tmp_path / cores)], check=True, timeout=300, env=os.environ | {"PYTHONPATH": root, "TILLSIGHT_DRIVER_MEMORY": "2g"})
    two, four = (np.load(tmp_path / f"{cores}.npz") for cores in ("2", "4"))
    assert all(np.allclose(two[name], four[name], rtol=1e-9, atol=1e-12) for name in two.files)
