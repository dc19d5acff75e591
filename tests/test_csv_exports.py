"""CSV exports with aliased headers, doubled quotes, undecodable bytes and supplied totals.

The file contents are made up for the test.
"""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.operators.cleaning import clean_resolved
from tillsight.operators.features import MONEY, customer_features
from tillsight.plans.lines import ingest_export_files
from tillsight.sources.aliases import MissingColumns
from tillsight.sources.csv_exports import read_scores_csv, read_transactions_csv

CSV = (
    b'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,LineTotal\n'
    b'1001,A,"Mug, ""large""",2,12/1/2020 8:26,5.00,13085.0,United Kingdom,10.00\n'
    b'1001,B\xff,Bowl,1,12/1/2020 8:26,10.00,13085.0,United Kingdom,NA\n'
    b'1002,A,Mug,1,2020-12-02 09:00:00,5.00,4.5,France,5.00\n'
    b'C1003,A,Mug,1,2020-12-02 09:00:00,5.00,13085.0,United Kingdom,5.00\n'
    b'1004,A,Mug,1,2020-12-02 09:00:00,NaN,13085.0,United Kingdom,5.00\n'
)


@pytest.fixture()
def export(tmp_path):
    p = tmp_path / "export.csv"
    p.write_bytes(CSV)
    return str(p)


def test_read_and_clean(spark, export):
    raw = read_transactions_csv(spark, export)
    rows = raw.orderBy("line_no").collect()
    assert rows[0].description == 'Mug, "large"'
    assert rows[1].stock_code == "B" and rows[1].supplied_total is None
    clean = clean_resolved(raw).orderBy("line_no").toPandas()
    assert list(clean.invoice_no) == ["1001", "1001", "1002"]
    assert list(clean.customer_id) == [13085, 13085, 4]
    feats = customer_features(clean_resolved(raw), spend=F.col("line_total").cast(MONEY))
    got = {r.customer_id: r.spend_sum for r in feats.collect()}
    assert got == {13085: 10.0, 4: 5.0}


def test_exact_headers(spark, export, tmp_path):
    assert read_transactions_csv(spark, export, exact=True).count() == 5
    bad = tmp_path / "bad.csv"
    bad.write_text("invoice,qty\n1,2\n")
    with pytest.raises(KeyError):
        read_transactions_csv(spark, str(bad), exact=True)


def test_scores_csv(spark, tmp_path):
    p = tmp_path / "scores.csv"
    p.write_text("customerid,if_score,ae_mse\n1,0.5,0.1\n2,0.7,\n")
    df = read_scores_csv(spark, str(p)).orderBy("customer_id").collect()
    assert df[1].ae_mse is None and df[0].if_score == 0.5
    q = tmp_path / "noscore.csv"
    q.write_text("customerid,if_score\n1,0.5\n")
    with pytest.raises(KeyError, match="ae_mse"):
        read_scores_csv(spark, str(q))


HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
RECORDS = [
    '1001,A,"Mug, ""large""\nblue\r\n",0.5,2020-12-01 08:26:00,5.00,13085.0,France\n',
    'C1002,A,Mug,1,2020-12-01 08:26:00,5.00,13085.0,France\n',
    '1003," B ",NULL,2.25,2020-12-02 09:00:00,4.00,13085.0,n/a\n',
    '1003," B ",NULL,2.25,2020-12-02 09:00:00,4.00,13085.0,n/a\n',
    '1004,C,nanx,1,12/3/2020 9:00,1.00,7.0,France\n',
]


@pytest.mark.parametrize("files", [[5], [1, 4], [0, 2, 0, 1, 2]])
def test_line_numbers_follow_the_files_however_records_are_split(spark, tmp_path, files):
    rest = list(RECORDS)
    for i, n in enumerate(files):
        (tmp_path / f"part-{i}.csv").write_bytes((HEADER + "".join(rest[:n])).encode())
        rest = rest[n:]
    got = [tuple(r) for r in ingest_export_files(spark, str(tmp_path)).orderBy("line_no")
           .select("line_no", "stock_code", "description", "quantity", "country", "line_total").collect()]
    assert got == [(1, "A", 'Mug, "large"\nblue\r\n', 0.5, "France", 2.5), (3, " B ", None, 2.25, None, 9.0), (4, " B ", None, 2.25, None, 9.0),
                   (5, "C", "nanx", 1.0, "France", 1.0)]


def test_files_of_an_export_need_one_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + RECORDS[1])
    (tmp_path / "b.csv").write_text(HEADER.replace("Price,Customer ID", "Customer ID,Price") + RECORDS[1])
    with pytest.raises(Exception, match="header"):
        ingest_export_files(spark, str(tmp_path)).count()


def test_missing_columns_are_named_with_what_would_supply_them(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Invoice,Quantity\n1,2\n")
    with pytest.raises(MissingColumns, match="price") as error:
        ingest_export_files(spark, str(tmp_path))
    assert set(error.value.accepted) == {"date", "customer", "stock", "price"} and "unitprice" in error.value.accepted["price"]
