"""Jobs on purchase habits against SQL statements of their results, and against worked values (all made up for the tests)."""

import datetime as dt

import pytest

from tests.compare import assert_same, run_sql
from tillsight.operators import purchases as ops
from tillsight.plans import purchases

CASES = [
    (purchases.due_reorders, purchases.DUE_REORDERS_SQL),
    (purchases.unusual_invoice_lines, purchases.UNUSUAL_LINES_SQL),
    (purchases.segment_future_value, purchases.SEGMENT_FUTURE_VALUE_SQL),
    (purchases.segment_product_preferences, purchases.SEGMENT_PREFERENCES_SQL),
    (purchases.habit_variety_profile, purchases.HABIT_PROFILE_SQL),
    (purchases.product_catalog, purchases.PRODUCT_CATALOG_SQL),
    (purchases.anomaly_explanations, purchases.ANOMALY_EXPLANATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_statement(spark, odd, job, sql):
    assert_same(job(spark, odd), run_sql(odd, sql), rel=1e-8, abs_=1e-8)


def lines(spark, rows):
    """Clean lines from (customer, code, day of 2021, quantity, price, description)."""
    made = [(i, f"{100 + i}", code, text, quantity, dt.datetime(2021, 1, 1, 9) + dt.timedelta(days=day), price, customer, "France", quantity * price)
            for i, (customer, code, day, quantity, price, text) in enumerate(rows)]
    return spark.createDataFrame(made, "line_no long, invoice_no string, stock_code string, description string, quantity long, invoice_ts timestamp_ntz, "
                                       "price double, customer_id long, country string, line_total double")


def test_reorders_are_due_from_the_usual_gap_on(spark):
    days = {(1, "A"): [0, 10, 20], (1, " B "): [0, 1, 29], (2, "A"): [0, 30], (3, "C"): [0, 2, 4, 14], (4, "A"): [5, 5, 15, 20]}
    clean = lines(spark, [(customer, code, day, 1, 1.0, None) for (customer, code), found in days.items() for day in found])
    got = {(r.customer_id, r.product): (r.n_days, r.usual_gap, r.days_since, r.overdue) for r in ops.due_reorders(clean).collect()}
    assert got == {(1, "A"): (3, 10, 10, 1), (3, "C"): (4, 2, 16, 8), (4, "A"): (3, 7.5, 10, 10 / 7.5)}


def test_values_on_the_limit_are_usual(spark):
    clean = lines(spark, [(1, "A", 0, quantity, price, None) for quantity, price in [(10, 1.0)] * 20 + [(20, 1.0), (21, 1.0), (5, 1.0), (4, 1.0), (10, 3.0)]])
    got = {(r.quantity, r.price): (r.odd_quantity, r.odd_price) for r in ops.unusual_lines(clean).collect()}
    assert got == {(21, 1.0): (True, False), (4, 1.0): (True, False), (10, 3.0): (False, True)}


def test_catalogue_joins_spellings_of_codes_and_texts(spark):
    clean = lines(spark, [(1, "10a", 0, 1, 1.0, "CAFÉ  MUG"), (1, "10A ", 3, 1, 2.0, "CAFÉ MUG"), (1, "10A", 1, 1, 4.0, "A MUG"), (1, "", 1, 1, 4.0, "x")])
    row, = ops.product_catalog(clean).collect()
    assert (row.product, row.description, row.n_texts, row.n_lines, row.usual_price) == ("10A", "CAFÉ MUG", 2, 3, 2.0)


def test_segments_that_decide_what_is_spent_explain_all_of_it(spark):
    runs = [("v", dt.datetime(2021, 1, month), customer, customer % 2) for month in (1, 20) for customer in (1, 2, 3, 4, 4)]
    clean = lines(spark, [(1, "A", 2, 1, 8.0, None), (3, "A", 2, 2, 4.0, None), (2, "A", 18, 1, 2.0, None), (4, "B", 18, 1, 2.0, None), (4, "B", 19, 9, 9.0, None)])
    got = {r.label: r for r in ops.segment_future_value(spark.createDataFrame(runs, "variant string, run_at timestamp_ntz, customer_id long, label int"), clean).collect()}
    assert [(got[i].n_customers, got[i].share_active, got[i].mean_spend, got[i].lift, got[i].explained) for i in (0, 1)] == [(2, 1, 2, 0.4, 1), (2, 1, 8, 1.6, 1)]
