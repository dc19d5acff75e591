"""The repurchase model on made-up customers, against a direct minimisation and worked outcomes."""

import datetime as dt

import numpy as np
import pytest

from tillsight.operators.repurchase import fit_buy_model, with_outcomes
from tillsight.plans.repurchase import repurchase_probability


def test_fit_reaches_the_minimum(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(400, 3)) * [1, 50, 0] + [5, 0, 2]
    y = (random.random(400) < 1 / (1 + np.exp(-(x[:, 0] - 5) * 2 + x[:, 1] / 50))).astype(float)
    rows = spark.createDataFrame([(row.tolist(), float(bought)) for row, bought in zip(x, y)], "features array<double>, bought double")
    model = fit_buy_model(rows, 3)
    z = (x - x.mean(0)) / np.where(x.std(0) > 1e-12, x.std(0), 1)
    b = np.zeros(4)
    for _ in range(20_000):  # plain gradient descent
        p = 1 / (1 + np.exp(-(b[0] + z @ b[1:])))
        b -= 0.5 * np.append((p - y).mean(), z.T @ (p - y) / 400 + 0.01 * b[1:])
    assert np.allclose(np.append(model.intercept, model.weights), b, atol=1e-6)
    got = [r[0] for r in rows.select(model.probability(rows.features)).collect()]
    assert np.allclose(got, 1 / (1 + np.exp(-(b[0] + z @ b[1:]))), atol=1e-6)


def test_equal_or_no_outcomes(spark):
    rows = spark.createDataFrame([([1.0], 1.0), ([2.0], 1.0)], "features array<double>, bought double")
    assert rows.select(fit_buy_model(rows, 1).probability(rows.features)).first()[0] == 1.0
    none = fit_buy_model(rows.filter("false"), 1)
    assert rows.select(none.probability(rows.features)).first()[0] is None


def test_outcomes_look_ninety_days_ahead(spark):
    day = lambda month, day, hour=0: dt.datetime(2021, month, day, hour)
    bought = [(1, day(1, 5)), (1, day(2, 1)), (2, day(1, 5)), (2, day(5, 2)), (3, day(1, 9)), (3, day(5, 1, 23)), (4, day(6, 1))]
    clean = spark.createDataFrame(bought, "customer_id long, invoice_ts timestamp_ntz")
    states = spark.createDataFrame([(dt.date(2021, month, 1), c) for month in (1, 2, 3) for c in (1, 2, 3)], "month date, customer_id long")
    got = {(r.month.month, r.customer_id): r.bought for r in with_outcomes(states, clean).collect()}
    # From 1 February until 2 May, and from 1 March until 30 May; what follows 1 April isn't known for 90 days.
    assert got == {(1, 1): 1, (1, 2): 0, (1, 3): 1, (2, 1): 0, (2, 2): 1, (2, 3): 1}


def test_every_customer_gets_a_probability(spark, odd):
    got = repurchase_probability(spark, odd).toPandas()
    assert len(got) > 200 and got.customer_id.is_unique and got.p_buy.between(0, 1).all() and got.p_buy.std() > 0.05
