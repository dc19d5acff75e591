"""One customer holding a third of all lines (made-up lines built by the test):
positions, windows and features stay exact."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.fixtures import write_tables
from tillsight.operators import ranking
from tillsight.operators.sequences import build_vocabulary, encode_tokens, next_token_windows
from tillsight.plans import customers, sequences


@pytest.fixture(scope="module")
def skewed(tmp_path_factory):
    rng = np.random.default_rng(9)
    n = 3000
    cust = np.where(np.arange(n) % 3 == 0, 11873, rng.integers(12000, 12100, size=n))
    base = dt.datetime(2022, 1, 3, 8, 0)
    ts = [base + dt.timedelta(minutes=int(m)) for m in rng.integers(0, 60 * 24 * 300, size=n)]
    df = pd.DataFrame({
        "invoice": [f"{100000 + int(i // 4)}" for i in range(n)],
        "stock_code": [f"{20000 + int(x)}" for x in rng.integers(0, 40, size=n)],
        "description": "ITEM", "quantity": rng.integers(1, 10, size=n).astype("int64"),
        "invoice_date": [t.strftime("%Y-%m-%d %H:%M:%S") for t in ts],
        "price": rng.integers(50, 500, size=n) / 100.0,
        "customer_id": [f"{c}.0" for c in cust], "country": "United Kingdom",
        "line_no": np.arange(n, dtype="int64"), "loaded_at": base,
    })
    return write_tables(str(tmp_path_factory.mktemp("skew")), invoice_lines=df), df


def test_hot_customer(spark, skewed):
    folder, df = skewed
    seqs = sequences.customer_sku_sequences(spark, folder).toPandas()
    feats = customers.load_customer_features(spark, folder).toPandas().set_index("customer_id")
    enc = encode_tokens(sequences.load_sequences(spark, folder),
                        build_vocabulary(sequences.load_sequences(spark, folder)))
    windows = next_token_windows(enc, seq_len=50, chunk=100).toPandas()
    df = df.assign(cid=df.customer_id.str.slice(0, 5).astype(int), ts=pd.to_datetime(df.invoice_date))
    hot = df[df.cid == 11873].sort_values(["ts", "line_no"])
    got = seqs[seqs.customer_id == 11873].sort_values("pos")
    assert list(got.pos) == list(range(1, len(hot) + 1))
    assert list(got.token) == list(hot.stock_code)
    spend = (df.quantity * df.price).groupby(df.cid).sum()
    assert np.allclose(feats.loc[spend.index, "spend_sum"], spend.values)
    assert feats.loc[11873, "tx_count"] == df[df.cid == 11873].invoice.nunique()
    hot_w = windows[windows.customer_id == 11873]
    assert len(hot_w) == len(hot) - 2 and hot_w.pos.is_unique
    row = hot_w[hot_w.pos == 150].iloc[0]
    assert list(row.context) == list(enc.filter("customer_id = 11873 and pos >= 100 and pos < 150")
                                     .orderBy("pos").toPandas().token_id)


def test_more_lines_make_more_tasks(spark, skewed, monkeypatch):
    monkeypatch.setattr(ranking, "TASK_ROWS", 100)
    seqs = sequences.load_sequences(spark, skewed[0])
    per_task = seqs.groupBy(F.spark_partition_id().alias("task")).count().toPandas()["count"]
    assert per_task.sum() == 3000 and len(per_task) >= 25 and per_task.max() < 300
    ids = seqs.select("customer_id", "pos", F.col("token").cast("int").alias("token_id"))
    windows = next_token_windows(ids, seq_len=50, chunk=100)
    assert windows.select(F.spark_partition_id()).distinct().count() >= 15
