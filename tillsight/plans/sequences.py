"""Sequence jobs: token sequences, vocabulary, encoding, training windows,
sampling, the train/validation split and workload summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.sequences import (
    build_vocabulary, customer_sequences, encode_tokens, hash_split, last_windows, next_token_windows,
    sample_rows, sequence_summary, vocabulary_coverage,
)
from tillsight.plans.lines import CLEAN_LINES_SQL, load_clean_lines
from tillsight.session import write_table

CUSTOMER_SKU_SEQUENCES_SQL = rf"""
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY invoice_ts, line_no) AS INT) AS pos,
       coalesce(regexp_replace(stock_code, '^\s+|\s+$', '', 'g'), 'nan') AS token
FROM ({CLEAN_LINES_SQL}) c
"""

SKU_VOCABULARY_SQL = f"""
WITH s AS ({CUSTOMER_SKU_SEQUENCES_SQL}),
g AS (SELECT token, row_number() OVER (ORDER BY customer_id, pos) AS seen FROM s),
t AS (SELECT token, count(*) AS n, min(seen) AS first FROM g GROUP BY token HAVING count(*) >= 5)
SELECT token, CAST(row_number() OVER (ORDER BY n DESC, first) + 1 AS INT) AS token_id, n
FROM t ORDER BY n DESC, first LIMIT 2000
"""

ENCODED_SEQUENCES_SQL = f"""
WITH s AS ({CUSTOMER_SKU_SEQUENCES_SQL}), v AS ({SKU_VOCABULARY_SQL})
SELECT customer_id, pos, CAST(coalesce(token_id, 1) AS INT) AS token_id FROM s LEFT JOIN v USING (token)
"""

_PAD50 = "list_concat(list_transform(range(50 - len({x})), lambda i: 0), {x})"

NEXT_SKU_WINDOWS_SQL = f"""
WITH e AS ({ENCODED_SEQUENCES_SQL}),
w AS (SELECT customer_id, pos, token_id,
             list(token_id) OVER (PARTITION BY customer_id ORDER BY pos ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS ctx
      FROM e)
SELECT customer_id, pos, {_PAD50.format(x="ctx")} AS context, token_id AS target FROM w WHERE pos >= 3
"""

LAST_SKU_WINDOWS_SQL = f"""
WITH e AS ({ENCODED_SEQUENCES_SQL}),
n AS (SELECT customer_id, max(pos) AS n FROM e GROUP BY customer_id),
t AS (SELECT e.customer_id, list(token_id ORDER BY pos) AS ids FROM e JOIN n USING (customer_id)
      WHERE pos > n - 50 GROUP BY e.customer_id)
SELECT customer_id, {_PAD50.format(x="ids")} AS window FROM t
"""

SEQUENCE_SUMMARY_SQL = f"""
WITH s AS ({CUSTOMER_SKU_SEQUENCES_SQL}),
l AS (SELECT customer_id, max(pos) AS len FROM s GROUP BY customer_id)
SELECT count(*) AS n_customers, CAST(sum(len) AS BIGINT) AS n_tokens, CAST(max(len) AS BIGINT) AS longest,
       (SELECT min(customer_id) FROM l WHERE len = (SELECT max(len) FROM l)) AS longest_customer,
       CAST(sum(greatest(len - 2, 0)) AS BIGINT) AS n_windows
FROM l
"""

VOCABULARY_COVERAGE_SQL = f"""
WITH s AS ({CUSTOMER_SKU_SEQUENCES_SQL}), v AS ({SKU_VOCABULARY_SQL})
SELECT (SELECT count(*) FROM v) AS vocab_size, (SELECT count(DISTINCT token) FROM s) AS n_distinct_tokens,
       count(*) AS n_tokens, count(*) FILTER (WHERE v.token IS NULL) AS n_unknown,
       (count(*) - count(*) FILTER (WHERE v.token IS NULL)) / count(*) AS coverage
FROM s LEFT JOIN v USING (token)
"""


def load_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_sequences(load_clean_lines(spark, tables_dir))


def load_encoded(spark: SparkSession, tables_dir: str, min_count: int = 5, max_vocab: int = 2000) -> DataFrame:
    """Encoded sequences; the sequences are written once so both the vocabulary and
    the encoding read them instead of recomputing the ordering."""
    seqs = write_table(load_sequences(spark, tables_dir), "customer_sequences")
    return encode_tokens(seqs, build_vocabulary(seqs, min_count, max_vocab))


def customer_sku_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_sequences(spark, tables_dir)


def sku_vocabulary(spark: SparkSession, tables_dir: str, min_count: int = 5, max_vocab: int = 2000) -> DataFrame:
    return build_vocabulary(write_table(load_sequences(spark, tables_dir), "customer_sequences"), min_count, max_vocab)


def encoded_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_encoded(spark, tables_dir)


def next_sku_windows(spark: SparkSession, tables_dir: str, seq_len: int = 50) -> DataFrame:
    """Next-purchase training examples; fails when no customer has three or more tokens."""
    windows = next_token_windows(load_encoded(spark, tables_dir), seq_len)
    if windows.limit(1).count() == 0:
        raise RuntimeError("no sequence is long enough to give a training example")
    return windows


def last_sku_windows(spark: SparkSession, tables_dir: str, seq_len: int = 50) -> DataFrame:
    return last_windows(load_encoded(spark, tables_dir), seq_len)


def sample_training_windows(spark: SparkSession, tables_dir: str, cap: int = 200_000, seed: int = 1337) -> DataFrame:
    """At most ``cap`` training windows, chosen by seeded hash; all of them when there are fewer."""
    windows = write_table(next_sku_windows(spark, tables_dir), "next_sku_windows")
    return sample_rows(windows, ["customer_id", "pos"], cap, seed)


def window_train_holdout(spark: SparkSession, tables_dir: str, seed: int = 1337, train_fraction: float = 0.8) -> DataFrame:
    """Exactly ⌊0.8·N⌋ windows train; windows, not customers, are shuffled."""
    windows = write_table(next_sku_windows(spark, tables_dir).select("customer_id", "pos"), "window_keys")
    return hash_split(windows, ["customer_id", "pos"], train_fraction, seed).select("customer_id", "pos", "split")


def sequence_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequence_summary(load_sequences(spark, tables_dir))


def vocabulary_coverage_job(spark: SparkSession, tables_dir: str, min_count: int = 5, max_vocab: int = 2000) -> DataFrame:
    seqs = write_table(load_sequences(spark, tables_dir), "customer_sequences")
    return vocabulary_coverage(seqs, build_vocabulary(seqs, min_count, max_vocab))
