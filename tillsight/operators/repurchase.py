"""Who buys again: a logistic regression on past customer states.

Each state is a customer's features at a month's end. What happened next is
known for all but the latest, so they teach how likely a state leads to a
purchase. Fitting takes Newton steps: Spark sums gradient and curvature over all
states, a few dozen numbers, and the driver solves for the next weights.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from tillsight.operators.history import month_of

#: Days within which a purchase counts.
HORIZON_DAYS = 90
#: Weight of the squared coefficients beside the mean log loss.
PENALTY = 0.005
#: Largest slope at which the minimum counts as found.
FLAT = 1e-9


def with_outcomes(states: DataFrame, clean: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Monthly states whose next ``days`` days the lines cover, with ``bought``: 1 if the customer bought then, else 0.

    ``states`` has ``month, customer_id``. A customer's first purchase of each
    month is enough to tell, so lines are reduced to these before they meet states.
    """
    firsts = clean.groupBy("customer_id", month_of("invoice_ts").alias("at")).agg(F.min("invoice_ts").alias("first_ts"))
    both = states.withColumn("at", F.add_months("month", 1)).unionByName(firsts, allowMissingColumns=True)
    from_then = Window.partitionBy("customer_id").orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    end = F.col("at").cast("timestamp_ntz") + F.make_dt_interval(F.lit(days))
    latest = clean.agg(F.max("invoice_ts")).scalar()
    known = both.withColumn("next_ts", F.min("first_ts").over(from_then)).filter(F.col("month").isNotNull())
    return known.filter(end <= latest).withColumn("bought", F.coalesce(F.col("next_ts") < end, F.lit(False)).cast("double")).drop("at", "first_ts", "next_ts")


@dataclass
class BuyModel:
    """Scaling and coefficients; ``constant`` replaces them where all outcomes were equal (null without any)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    intercept: float
    constant: float | None = None
    fitted: bool = True

    def probability(self, vector: Column) -> Column:
        if not self.fitted:
            return F.lit(self.constant).cast("double")
        score = F.lit(float(self.intercept))
        for i, (mean, scale, weight) in enumerate(zip(self.mean, self.scale, self.weights)):
            score = score + (vector[i] - float(mean)) / float(scale) * float(weight)
        return 1 / (1 + F.exp(-score))


def _sums(rows: DataFrame, z: list[Column], intercept: float, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean log loss, its gradient and its curvature in (intercept, weights), from one aggregate."""
    terms = [F.lit(1.0), *z]
    score = sum((x * float(w) for x, w in zip(z, weights)), F.lit(float(intercept)))
    scored = rows.select("bought", F.array(*terms).alias("x"), score.alias("s")).withColumn("p", 1 / (1 + F.exp(-F.col("s"))))
    size = len(terms)
    x, p, pairs = F.col("x"), F.col("p"), [(i, j) for i in range(size) for j in range(i + 1)]
    # log(1 + exp(s)) - bought * s, in a form that can't overflow.
    loss = F.greatest("s", F.lit(0.0)) + F.log1p(F.exp(-F.abs("s"))) - F.col("bought") * F.col("s")
    row = scored.agg(F.avg(loss), *[F.avg((p - F.col("bought")) * x[i]) for i in range(size)], *[F.avg(p * (1 - p) * x[i] * x[j]) for i, j in pairs]).first()
    curvature = np.zeros((size, size))
    for (i, j), value in zip(pairs, row[1 + size :]):
        curvature[i, j] = curvature[j, i] = value
    return row[0], np.array(row[1 : 1 + size]), curvature


def fit_buy_model(rows: DataFrame, d: int, penalty: float = PENALTY, most_steps: int = 100) -> BuyModel:
    """The unique minimum of mean log loss + ``penalty`` · |weights|² over ``features, bought``; read ``rows`` from a written table."""
    vector = F.col("features")
    found = rows.agg(F.min("bought"), F.max("bought"), *[F.avg(vector[i]) for i in range(d)], *[F.stddev_pop(vector[i]) for i in range(d)]).first()
    if found[0] is None or found[0] == found[1]:
        return BuyModel(np.zeros(d), np.ones(d), np.zeros(d), 0.0, found[0], fitted=False)
    mean, scale = np.array(found[2 : 2 + d]), np.array([value or 1.0 for value in found[2 + d :]])
    z = [(vector[i] - float(mean[i])) / float(scale[i]) for i in range(d)]
    ridge = np.append(0.0, np.full(d, 2 * penalty))

    def at(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss, slope, curvature = _sums(rows, z, b[0], b[1:])
        return loss + penalty * float(b[1:] @ b[1:]), slope + ridge * b, curvature + np.diag(ridge)

    now = np.zeros(d + 1)
    loss, slope, curvature = at(now)
    for _ in range(most_steps):
        if abs(slope).max() <= FLAT:
            return BuyModel(mean, scale, now[1:], float(now[0]))
        step, share = np.linalg.solve(curvature, slope), 1.0
        ahead = at(now - step)
        while ahead[0] > loss + 1e-12 and share > 1e-6:
            share /= 2
            ahead = at(now - share * step)
        now, (loss, slope, curvature) = now - share * step, ahead
    raise RuntimeError(f"no minimum after {most_steps} steps")


def judge(model: BuyModel, rows: DataFrame, usual: float | None) -> DataFrame:
    """One row on other states: how many, the model's mean log loss, and that of always expecting the share ``usual``."""
    def loss(p: Column) -> Column:
        sure = F.least(F.greatest(p, F.lit(1e-12)), F.lit(1 - 1e-12))
        return F.avg(-F.col("bought") * F.log(sure) - (1 - F.col("bought")) * F.log(1 - sure))

    return rows.agg(F.count("*").alias("n_states"), F.avg("bought").alias("share_bought"), loss(model.probability(F.col("features"))).alias("log_loss"),
                    loss(F.lit(usual).cast("double")).alias("usual_log_loss"))
