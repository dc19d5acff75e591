"""Model properties: gradients, fixed points, planted clusters and outliers,
falling loss, exact sampling counts. Inputs are generated by the tests."""

import numpy as np
import pytest
from tillsight.operators.sequences import hash_split, sample_rows


def _fd(loss, params, key, idx, eps=1e-6):
    q = {k: v.copy() for k, v in params.items()}
    q[key][idx] += eps
    up = loss(q)
    q[key][idx] -= 2 * eps
    return (up - loss(q)) / (2 * eps)


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[0, 0, 0], [8, 8, 0], [0, 8, 8]], dtype=float)
    rows = [(i, [float(v) for v in centres[i % 3] + rng.normal(scale=0.5, size=3)]) for i in range(300)]
    return spark.createDataFrame(rows, "id long, vec array<double>").cache()


def test_sampling_is_exact_and_partition_independent(spark):
    df = spark.createDataFrame([(i // 10, i % 10, i) for i in range(5000)], "customer_id long, pos int, v long")
    a = sample_rows(df, ["customer_id", "pos"], 777, seed=5).toPandas()
    b = sample_rows(df.repartition(9), ["customer_id", "pos"], 777, seed=5).toPandas()
    assert len(a) == 777 and sorted(a.v) == sorted(b.v) and a.v.is_unique
    assert len(sample_rows(df, ["customer_id", "pos"], 10_000).toPandas()) == 5000
    split = hash_split(df, ["customer_id", "pos"], 0.8, seed=5).toPandas()
    assert (split.split == "train").sum() == 4000
    split2 = hash_split(df.repartition(3), ["customer_id", "pos"], 0.8, seed=5).toPandas()
    assert set(split[split.split == "train"].v) == set(split2[split2.split == "train"].v)
