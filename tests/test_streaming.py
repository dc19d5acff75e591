"""Stream jobs over arrival files built by the test end equal to the batch jobs,
including lines that arrive after later days were already counted."""

import datetime as dt
import os

import pytest

from tests.compare import assert_same
from tests.fixtures import dirty_lines
from tillsight.operators.cleaning import clean_lines
from tillsight.operators.features import FEATURE_COLUMNS, customer_features
from tillsight.streaming import jobs


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("arrivals")
    lines = dirty_lines()
    # made-up load times: three nightly loads, the last one carrying a late line for 1 January
    loads = [dt.datetime(2021, 1, d, 2, 0) for d in (2, 3, 5)]
    lines["loaded_at"] = [loads[0] if i < 5 else loads[1] if i < 12 else loads[2] for i in range(len(lines))]
    lines.loc[len(lines)] = {**lines.iloc[0].to_dict(), "line_no": 99, "loaded_at": loads[2]}
    for i, load in enumerate(loads):
        part = lines[lines.loaded_at == load]
        os.makedirs(root / f"part-{i}")
        part.to_parquet(root / f"part-{i}" / "data.parquet", index=False, coerce_timestamps="us")
    raw = spark.read.parquet(*[str(root / f"part-{i}") for i in range(3)])
    return str(root) + "/*", raw


def _dirs(tmp_path):
    return str(tmp_path / "table"), str(tmp_path / "ckpt")


def test_stream_clean_lines(spark, arrivals, tmp_path):
    src, raw = arrivals
    got = jobs.stream_clean_lines(spark, src, raw.schema, *_dirs(tmp_path))
    assert_same(got, clean_lines(raw).toPandas())


def test_stream_customer_features(spark, arrivals, tmp_path):
    src, raw = arrivals
    got = jobs.stream_customer_features(spark, src, raw.schema, *_dirs(tmp_path))
    expected = customer_features(clean_lines(raw)).select("customer_id", *FEATURE_COLUMNS).toPandas()
    assert_same(got, expected)
