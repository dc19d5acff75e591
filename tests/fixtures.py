"""Small invoice-line tables built by the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

# Invoice, StockCode, Description, Quantity, InvoiceDate, Price, Customer ID: a dirty export in
# miniature. The first eight rows survive cleaning; they include a repeated line, a lower-case
# cancellation prefix, a missing stock code and a customer number that rounds half to even.
DIRTY_ROWS = [
    ("1001", "B", "Bowl", 1, "2021-01-01 09:00:00", 10.0, "1.0"),
    ("1001", "A", "Mug", 2, "2021-01-01 09:00:00", 5.0, "1.0"),
    ("1002", "A", "Mug", 4, "2021-01-04 09:00:00", 5.0, "1.0"),
    ("1002", "D", "Plate", 1, "2021-01-04 09:00:00", 20.0, "1.0"),
    ("1003", "A", "Mug", 2, "2021-01-02 21:00:00", 5.0, "2.0"),
    ("1003", "A", "Mug", 2, "2021-01-02 21:00:00", 5.0, "2.0"),
    ("1004", "B", "Bowl", 2, "2021-01-01 09:00:00", 10.0, "3.0"),
    ("c1005", None, "Unknown", 1, "2021-01-04 09:00:00", 100.0, "4.5"),
    ("C1006", "A", "Mug", 1, "2021-01-09 09:00:00", 5.0, "1.0"),
    (" C1007", "A", "Mug", 1, "2021-01-02 09:00:00", 5.0, "2.0"),
    ("1008", "A", "Mug", -1, "2021-01-02 09:00:00", 5.0, "2.0"),
    ("1009", "A", "Mug", 1, "2021-01-02 09:00:00", 0.0, "2.0"),
    ("1010", "A", "Mug", 1, "2021-01-02 09:00:00", 5.0, None),
    ("1011", "A", "Mug", 1, "not a date", 5.0, "3.0"),
    ("1012", "A", "Mug", 1, "2021-01-02 09:00:00", 5.0, "abc"),
    ("1013", "A", "Mug", 1, "1/2/2021 9:00", float("nan"), "3"),
    ("1014", "A", "Mug", None, "2/30/2021 9:00", 5.0, " 5.0 "),
]


def dirty_lines() -> pd.DataFrame:
    rows = []
    for i, (inv, sku, desc, qty, date, price, cust) in enumerate(DIRTY_ROWS):
        rows.append({"invoice": inv, "stock_code": sku, "description": desc, "quantity": qty,
                     "invoice_date": date, "price": price, "customer_id": cust, "country": "United Kingdom",
                     "line_no": i, "loaded_at": dt.datetime(2021, 1, 10, 2, 0)})
    df = pd.DataFrame(rows)
    df["quantity"] = df["quantity"].astype("Int64")
    return df


def write_tables(folder: str, **tables: pd.DataFrame) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, df in tables.items():
        df.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False, coerce_timestamps="us")
    return folder


def scores_frame() -> pd.DataFrame:
    return pd.DataFrame({"customer_id": [1, 2, 3, 4], "if_score": [0.4, 0.5, 0.6, 0.8],
                         "ae_mse": [0.0, 0.01, 1.0, 100.0]})


def labels_frame() -> pd.DataFrame:
    df = pd.DataFrame({"customer_id": [1, 4, 2, 3, 3], "variant": ["features"] * 5, "label": [0, 0, 1, 1, 1]})
    return df.astype({"label": "int32"})
