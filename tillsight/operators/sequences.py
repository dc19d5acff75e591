"""Purchase sequences for the next-purchase model.

Sequences stay in long form (customer_id, pos, token). Numbering positions
and building context windows never puts a whole customer into one task: a
wholesale customer with a large share of all lines is split by day
(positions) or into fixed-size position chunks with a small halo
(windows). Sampling and train/validation splits select rows by a seeded hash,
so they do not depend on how the input is partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from tillsight.functions.columns import strip_ws
from tillsight.operators.ranking import in_bounded_tasks, positions

PAD_ID = 0
UNKNOWN_ID = 1
FIRST_ID = 2
#: Token of a line without a stock code.
NO_CODE = "nan"


def customer_sequences(clean: DataFrame, order_cols: tuple[str, ...] = ("invoice_ts", "line_no"),
                       null_token: str = NO_CODE) -> DataFrame:
    """One token per clean line, numbered 1..n per customer in purchase order."""
    tokens = clean.select("customer_id", *order_cols,
                          F.coalesce(strip_ws(F.col("stock_code")), F.lit(null_token)).alias("token"))
    day = F.coalesce(F.unix_date(F.to_date(order_cols[0])), F.lit(-2 ** 31))
    numbered = positions(tokens, list(order_cols), [day], group_cols=["customer_id"], position_col="pos", n_rows=clean.count())
    return numbered.select("customer_id", F.col("pos").cast("int").alias("pos"), "token")


def build_vocabulary(seqs: DataFrame, min_count: int = 5, max_vocab: int = 2000) -> DataFrame:
    """Tokens seen at least ``min_count`` times, most frequent first, ties by first appearance
    in (customer_id, pos) order, capped at ``max_vocab``; ids start at 2 (0 pads, 1 is unknown)."""
    # Finding the first appearance sorts the rows of each task.
    dealt = in_bounded_tasks(seqs, seqs.count(), "customer_id", "pos")
    stats = dealt.groupBy("token").agg(F.count(F.lit(1)).alias("n"),
                                       F.min(F.struct("customer_id", "pos")).alias("_first"))
    order = [F.desc("n"), F.asc("_first")]
    kept = stats.filter(F.col("n") >= min_count).orderBy(*order).limit(max_vocab)
    w = Window.orderBy(*order)
    return kept.select("token", (F.row_number().over(w) + (FIRST_ID - 1)).cast("int").alias("token_id"), "n")


def encode_tokens(seqs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Map tokens to ids, unknown tokens to 1. The vocabulary is capped, so it is broadcast."""
    joined = seqs.join(F.broadcast(vocab.select("token", "token_id")), "token", "left")
    return joined.select("customer_id", "pos", F.coalesce("token_id", F.lit(UNKNOWN_ID)).cast("int").alias("token_id"))


def left_pad(ids: F.Column, length: int) -> F.Column:
    """Pad with 0 on the left to ``length``; longer arrays keep their last ``length`` ids."""
    return F.slice(F.concat(F.array_repeat(F.lit(PAD_ID), length), ids), -length, length)


def next_token_windows(encoded: DataFrame, seq_len: int = 50, chunk: int = 4096, min_context: int = 2) -> DataFrame:
    """Context of up to ``seq_len`` previous ids (at least ``min_context``) and the next id.

    Positions are cut into chunks of ``chunk``; each chunk also receives the
    last ``seq_len`` rows of the previous chunk, so every window group holds
    at most ``chunk + seq_len`` rows however long a customer's history is.
    """
    chunk = max(chunk, seq_len)
    base = encoded.select("customer_id", "pos", "token_id",
                          F.floor((F.col("pos") - 1) / chunk).alias("chunk"), F.lit(True).alias("home"))
    halo = (base.filter(F.pmod(F.col("pos") - 1, F.lit(chunk)) >= chunk - seq_len)
                .withColumn("chunk", F.col("chunk") + 1).withColumn("home", F.lit(False)))
    w = Window.partitionBy("customer_id", "chunk").orderBy("pos").rowsBetween(-seq_len, -1)
    rows = in_bounded_tasks(base.unionByName(halo), encoded.count(), "customer_id", "chunk")
    ctx = rows.withColumn("_ctx", F.collect_list("token_id").over(w))
    out = ctx.filter(F.col("home") & (F.col("pos") >= min_context + 1))
    return out.select("customer_id", "pos", left_pad(F.col("_ctx"), seq_len).alias("context"),
                      F.col("token_id").alias("target"))


def last_windows(encoded: DataFrame, seq_len: int = 50) -> DataFrame:
    """Each customer's last ``seq_len`` ids in order, left-padded; one-token customers included.

    Each task keeps at most ``seq_len`` rows of a customer before the shuffle.
    """
    latest = Window.partitionBy("customer_id").orderBy(F.desc("pos"))
    chunks = encoded.withColumn("_chunk", F.floor(F.col("pos") / 4096))
    dealt = in_bounded_tasks(chunks, encoded.count(), "customer_id", "_chunk")
    tail = dealt.withColumn("_age", F.row_number().over(latest)).filter(F.col("_age") <= seq_len)
    grouped = tail.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("pos", "token_id"))).alias("_s"))
    return grouped.select("customer_id", left_pad(F.col("_s.token_id"), seq_len).alias("window"))


def sequence_summary(seqs: DataFrame) -> DataFrame:
    lengths = seqs.groupBy("customer_id").agg(F.max("pos").cast("bigint").alias("len"))
    return lengths.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("len").alias("n_tokens"),
        F.max("len").alias("longest"),
        F.min(F.struct((-F.col("len")).alias("l"), F.col("customer_id").alias("c")))["c"].alias("longest_customer"),
        F.sum(F.greatest(F.col("len") - 2, F.lit(0))).cast("bigint").alias("n_windows"),
    )


def vocabulary_coverage(seqs: DataFrame, vocab: DataFrame) -> DataFrame:
    known = seqs.join(F.broadcast(vocab.select("token", F.lit(True).alias("_k"))), "token", "left")
    stats = known.agg(F.count(F.lit(1)).alias("n_tokens"), F.count_if(F.col("_k").isNull()).alias("n_unknown"))
    vocab_size = vocab.agg(F.count(F.lit(1))).scalar()
    distinct = seqs.agg(F.count_distinct("token")).scalar()
    return stats.select(vocab_size.alias("vocab_size"), distinct.alias("n_distinct_tokens"), "n_tokens", "n_unknown",
                        F.try_divide(F.col("n_tokens") - F.col("n_unknown"), F.col("n_tokens")).alias("coverage"))


# ---- seeded selection -------------------------------------------------------------------------

_TWO63 = 2 ** 63


def hash_key(df: DataFrame, key_cols: list[str], seed: int) -> F.Column:
    """A seeded 64-bit hash of the row key, uniform over the signed long range."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])


def _threshold(p: float) -> int:
    """Signed hash value below which a fraction p of uniform hashes fall."""
    return int(max(-_TWO63, min(_TWO63 - 1, -_TWO63 + p * 2 ** 64)))


def _le(h: str, key_cols: list[str], cut) -> F.Column:
    """Lexicographic (h, key...) <= cut."""
    cols = [h, *key_cols]
    vals = [cut[c] for c in cols]
    expr = F.col(cols[-1]) <= F.lit(vals[-1])
    for c, v in zip(reversed(cols[:-1]), reversed(vals[:-1])):
        expr = (F.col(c) < F.lit(v)) | ((F.col(c) == F.lit(v)) & expr)
    return expr


def kth_smallest_hash_key(keyed: DataFrame, key_cols: list[str], k: int, n: int):
    """The k-th smallest (h, key...) among ``n`` rows without sorting them all.

    The hash is uniform, so the k-th value lies in a narrow band around the
    fraction k/n. One counting pass finds the rows below the band; only the
    band (about 12·√n rows) is numbered, distributed, to locate the k-th key.
    """
    f = k / n
    delta = 6 * math.sqrt(max(f * (1 - f), 1.0 / n) / n) + 2.0 / n
    while True:
        lo_p, hi_p = max(0.0, f - delta), min(1.0, f + delta)
        lo_t, hi_t = _threshold(lo_p), _threshold(hi_p)
        below = (F.col("_h") < lo_t) if lo_p > 0 else F.lit(False)
        inside = ~below & ((F.col("_h") <= hi_t) if hi_p < 1 else F.lit(True))
        c = keyed.agg(F.count_if(below).alias("lo"), F.count_if(inside).alias("band")).first()
        if c["lo"] < k <= c["lo"] + c["band"]:
            band = keyed.filter(inside)
            pos = positions(band, ["_h", *key_cols], [F.shiftright("_h", 40)])
            return pos.filter(F.col("position") == k - c["lo"]).select("_h", *key_cols).first()
        delta *= 4


def sample_rows(df: DataFrame, key_cols: list[str], cap: int, seed: int = 1337) -> DataFrame:
    """Exactly min(cap, N) rows, each with the same chance, chosen by the smallest seeded hashes."""
    keyed = df.withColumn("_h", hash_key(df, key_cols, seed))
    n = keyed.count()
    if n <= cap:
        return df
    cut = kth_smallest_hash_key(keyed, key_cols, cap, n)
    return keyed.filter(_le("_h", key_cols, cut)).drop("_h")


def hash_split(df: DataFrame, key_cols: list[str], train_fraction: float = 0.8, seed: int = 1337) -> DataFrame:
    """'train' for exactly ⌊train_fraction·N⌋ rows (smallest seeded hashes), 'validation' for the rest."""
    keyed = df.withColumn("_h", hash_key(df, key_cols, seed))
    n = keyed.count()
    k = int(math.floor(train_fraction * n))
    if k == 0:
        return keyed.withColumn("split", F.lit("validation")).drop("_h")
    if k >= n:
        return keyed.withColumn("split", F.lit("train")).drop("_h")
    cut = kth_smallest_hash_key(keyed, key_cols, k, n)
    return keyed.withColumn("split", F.when(_le("_h", key_cols, cut), "train").otherwise("validation")).drop("_h")
