"""Cluster-quality values on four labelled points built by the test."""

import numpy as np
import pytest
from tillsight.operators.scaling import fit_scaler


@pytest.fixture()
def points(spark):
    return spark.createDataFrame([(1, [0.0], [0]), (2, [2.0], [0]), (3, [6.0], [1]), (4, [10.0], [1])],
                                 "id long, vec array<double>, labels array<int>")


def test_population_std(spark):
    m = spark.createDataFrame([(1, [0.0]), (2, [2.0]), (3, [6.0]), (4, [10.0])], "customer_id long, features array<double>")
    assert fit_scaler(m, ["x"]).first().std_pop == pytest.approx(3.840573, abs=1e-6)
