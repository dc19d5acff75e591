"""Ranks, positions and quantiles against plain pandas and NumPy on values built by the test."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tillsight.functions.columns import parse_timestamp
from tillsight.operators.ranking import exact_quantiles, positions, tie_average_percent_ranks, value_range
from tillsight.operators.sequences import last_windows
from tillsight.plans import lines


def test_ranks_with_ties(spark):
    rows = [(i, float(i % 7), float(i % 3)) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, a double, b double").repartition(5)
    got = tie_average_percent_ranks(df, "k", {"ra": ("a", True), "rb": ("b", False)}).toPandas()
    p = pd.DataFrame(rows, columns=["k", "a", "b"])
    exp = pd.DataFrame({"k": p.k, "ra": p.a.rank(pct=True), "rb": p.b.rank(ascending=False, pct=True)})
    merged = got.merge(exp, on="k", suffixes=("", "_e"))
    assert len(merged) == 400
    assert (merged.ra - merged.ra_e).abs().max() < 1e-12 and (merged.rb - merged.rb_e).abs().max() < 1e-12


def test_positions_and_quantiles(spark):
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.integers(-15, 15, size=400), rng.normal(scale=1e6, size=100)]).astype(float)
    df = spark.createDataFrame([(i, float(v), int(i % 4)) for i, v in enumerate(vals)], "k long, v double, g int")
    ranges = [value_range(F.col("v")), F.col("v"), value_range(F.col("k"))]
    pos = positions(df, ["v", "k"], ranges, group_cols=["g"], sum_col="v").toPandas()
    assert len(pos) == 500
    for _, part in pos.groupby("g"):
        part = part.sort_values(["v", "k"])
        assert list(part.position) == list(range(1, len(part) + 1))
        assert np.allclose(part.running_sum.to_numpy(), np.cumsum(part.v.to_numpy()))
    q = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.97, 1.0]).toPandas().sort_values("q")
    assert np.allclose(q.value.to_numpy(), np.quantile(vals, [0.0, 0.25, 0.5, 0.97, 1.0]))


def test_value_ranges_rise_with_the_value(spark):
    vals = [float("-inf"), -1e300, -2.0, -1e-320, 0.0, 5e-324, 1.0, 1.5, 1e300, float("inf"), float("nan")]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v double")
    got = [r.r for r in df.select("i", value_range(F.col("v")).alias("r")).orderBy("i").collect()]
    assert got == sorted(got) and len(set(got)) == 10


def test_last_window_of_a_long_history(spark):
    ids = spark.range(1, 5001).select(F.lit(7).cast("long").alias("customer_id"), F.col("id").cast("int").alias("pos"),
                                      F.col("id").cast("int").alias("token_id"))
    one = spark.createDataFrame([(8, 1, 2)], "customer_id long, pos int, token_id int")
    got = {r.customer_id: r.window for r in last_windows(ids.unionByName(one)).collect()}
    assert got == {7: list(range(4951, 5001)), 8: [0] * 49 + [2]}


def test_clean_lines_do_not_depend_on_partitioning(spark, sf0001):
    a = lines.load_clean_lines(spark, sf0001).toPandas()
    b = lines.load_clean_lines(spark, sf0001).repartition(7)
    assert_same(b, a)


def test_wall_clock_times_keep_their_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    texts = ["2022-03-13 02:30:00", "3/13/2022 2:30", "2/30/2022 2:30", "2022-02-30 02:30:00", "soon", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select("i", parse_timestamp(F.col("t")).cast("string").alias("ts")).orderBy("i").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.ts for r in got] == ["2022-03-13 02:30:00"] * 2 + [None] * 4
