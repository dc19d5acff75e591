"""Worked expected values on a tiny dirty export built by the test."""

import math

import pytest

from tests.fixtures import dirty_lines, labels_frame, scores_frame, write_tables
from tillsight.operators.sequences import (
    build_vocabulary, customer_sequences, encode_tokens, last_windows, next_token_windows,
)
from tillsight.plans import customers, lines, segment_reports


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("tiny")), invoice_lines=dirty_lines(),
                        anomaly_scores=scores_frame(), segment_labels=labels_frame())


def test_cleaning_keeps_eight_rows(spark, tiny):
    clean = lines.load_clean_lines(spark, tiny).toPandas()
    assert len(clean) == 8
    assert sorted(clean.customer_id.unique()) == [1, 2, 3, 4]
    assert "c1005" in set(clean.invoice_no)


def test_typed_lines_keep_every_row(spark, tiny):
    typed = lines.typed_invoice_lines(spark, tiny).toPandas().sort_values("line_no")
    assert len(typed) == 17
    assert typed.customer_id.iloc[16] == 5
    assert typed.invoice_ts.isna().iloc[16]
    assert typed.price.isna().iloc[15]
    assert typed.is_cancelled.iloc[9]


def test_audit(spark, tiny):
    audit = lines.cleaning_audit_job(spark, tiny).toPandas().sort_values("step")
    assert list(audit.rows_removed) == [0, 2, 4, 3]
    assert list(audit.rows_left) == [17, 15, 11, 8]


def test_customer_features(spark, tiny):
    f = customers.load_customer_features(spark, tiny).toPandas().set_index("customer_id").sort_index()
    assert list(f.tx_count) == [2, 1, 1, 1]
    assert list(f.spend_sum) == [60, 20, 20, 100]
    assert list(f.item_qty_sum) == [8, 4, 2, 1]
    assert list(f.recency_days) == [0.0, 1.5, 3.0, 0.0]
    assert list(f.basket_size_mean) == [2.0, 2.0, 1.0, 0.0]
    assert f.rfm_score.round(6).tolist() == [0.62, 0.45875, 0.54375, 0.5375]


def test_recent_first(spark, tiny):
    r = customers.rfm_recent_first(spark, tiny).toPandas().set_index("customer_id").sort_index()
    assert r.rfm_score.round(6).tolist() == [0.875, 0.45875, 0.37375, 0.7925]


def test_sequences_vocabulary_windows(spark, tiny):
    seqs = customer_sequences(lines.load_clean_lines(spark, tiny))
    got = seqs.toPandas().sort_values(["customer_id", "pos"]).groupby("customer_id").token.apply(list).to_dict()
    assert got == {1: ["B", "A", "A", "D"], 2: ["A", "A"], 3: ["B"], 4: ["nan"]}
    vocab = build_vocabulary(seqs, min_count=2).toPandas()
    assert dict(zip(vocab.token, vocab.token_id)) == {"A": 2, "B": 3}
    enc = encode_tokens(seqs, build_vocabulary(seqs, min_count=2))
    w = next_token_windows(enc, seq_len=3).toPandas().sort_values("pos")
    assert [list(c) for c in w.context] == [[0, 3, 2], [3, 2, 2]] and list(w.target) == [2, 1]
    last = last_windows(enc, seq_len=3).toPandas().set_index("customer_id").sort_index()
    assert [list(x) for x in last.window] == [[2, 2, 1], [0, 2, 2], [0, 0, 3], [0, 0, 1]]


def test_segment_lift_and_quiet(spark, tiny):
    lift = segment_reports.segment_spend_lift(spark, tiny).toPandas().set_index("label").sort_index()
    assert lift.lift.round(9).tolist() == [1.6, 0.4] and list(lift.segment) == ["S1", "S2"]
    quiet = segment_reports.segment_quiet_share(spark, tiny).toPandas().set_index("label").sort_index()
    assert quiet.cut.iloc[0] == pytest.approx(1.875)
    assert quiet.share_quiet.tolist() == [0.0, 0.5] and list(quiet.segment) == ["S2", "S1"]
    assert quiet.baseline.iloc[0] == pytest.approx(0.25)


def test_alias_resolution_reports_every_missing_column():
    from tillsight.sources.aliases import resolve_columns
    with pytest.raises(KeyError) as err:
        resolve_columns(["InvoiceNo", "Qty"])
    for field in ("date", "customer", "stock", "price"):
        assert field in str(err.value)
    m = resolve_columns([" Invoice No ", "Date", "Cust ID", "SKU", "Qty", "Unit Price"])
    assert m["invoice"] == " Invoice No " and m["description"] is None and not math.isnan(0)


def test_impact_report_needs_labels(spark, tiny):
    report = segment_reports.segment_impact_report(spark, tiny).toPandas().set_index("label").sort_index()
    assert list(report.lift_segment) == ["S1", "S2"] and list(report.quiet_segment) == ["S2", "S1"]
    with pytest.raises(ValueError, match="seq"):
        segment_reports.segment_impact_report(spark, tiny, variant="seq")
