"""Learned-embedding jobs: the next-purchase model, its customer embeddings and
segments, training histories, seed stability, the presented variant and the
end-to-end report run."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillsight.operators import anomaly_reports as ar
from tillsight.operators import autoencoder as ae
from tillsight.operators import sequence_model as sm
from tillsight.operators.segmentation import state_folder
from tillsight.operators.sequences import (
    NO_CODE, PAD_ID, UNKNOWN_ID, build_vocabulary, encode_tokens, hash_split, last_windows, next_token_windows, sample_rows,
)
from tillsight.plans.anomaly_scoring import FEATURE_DIM, trained_autoencoder
from tillsight.plans.segmentation import feature_points, input_version, seed_stability_for, segment_points, summarize_spread
from tillsight.operators.segments import impact_report
from tillsight.plans.sequences import load_sequences
from tillsight.session import write_table

VARIANT_ORDER = ["features", "ae", "seq"]


def sequence_inputs(spark: SparkSession, tables_dir: str, seq_len: int = 50, min_count: int = 5,
                    max_vocab: int = 2000, cap: int | None = None, seed: int = 1337):
    """(training windows with split, last windows, vocabulary).

    Every window trains unless ``cap`` asks for a seeded sample of that size.
    """
    seqs = write_table(load_sequences(spark, tables_dir), "customer_sequences")
    vocab = write_table(build_vocabulary(seqs, min_count, max_vocab), "sku_vocabulary")
    encoded = write_table(encode_tokens(seqs, vocab), "encoded_sequences")
    windows = write_table(next_token_windows(encoded, seq_len), "next_sku_windows")
    if windows.limit(1).count() == 0:
        raise RuntimeError("no sequence is long enough to give a training example")
    sampled = windows if cap is None else sample_rows(windows, ["customer_id", "pos"], cap, seed)
    split = hash_split(sampled, ["customer_id", "pos"], 0.8, seed)
    last = last_windows(encoded, seq_len)
    return split, last, vocab


_TRAINED: dict[tuple, tuple] = {}


def trained_sequence_model(spark: SparkSession, tables_dir: str, epochs: int = 10, patience: int = 3,
                           cap: int | None = None, seed: int = 1337):
    """Last windows, weights, history and vocabulary of the next-purchase model, fitted once per settings and input files.

    Later jobs reuse it; another session goes on where this one stopped.
    """
    key = (id(spark), input_version(spark, tables_dir), epochs, patience, cap, seed)
    if key not in _TRAINED:
        split, last, vocab = sequence_inputs(spark, tables_dir, cap=cap, seed=seed)
        split = write_table(split, "training_windows")
        last = write_table(last, "last_windows")
        store = state_folder(spark, "sequence-model", tables_dir, *key[1:])
        weights, hist = sm.fit_sequence_model(split, vocab.count() + 2, epochs=epochs, patience=patience, seed=seed, store=store)
        _TRAINED[key] = (last, weights, hist, vocab)
    return _TRAINED[key]


def sequence_embeddings(spark: SparkSession, tables_dir: str, epochs: int = 10, patience: int = 3) -> DataFrame:
    last, weights, _, _ = trained_sequence_model(spark, tables_dir, epochs, patience)
    return sm.embed_windows(last, weights)


def next_sku_recommendations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The stock codes each customer is likeliest to buy next, with their probabilities."""
    last, weights, _, vocab = trained_sequence_model(spark, tables_dir)
    # Lines without a stock code are learnt from, but can't be recommended.
    nothing = [row[0] for row in vocab.filter(F.col("token") == NO_CODE).select("token_id").collect()]
    likely = sm.likeliest_next(last, weights, n, (PAD_ID, UNKNOWN_ID, *nothing))
    return likely.join(vocab.select(F.col("token_id").alias("id"), F.col("token").alias("stock_code")), "id").select(
        "customer_id", "rank", "stock_code", "probability")


_EMBEDDED: dict[tuple, DataFrame] = {}


def embedded_points(spark: SparkSession, tables_dir: str, variant: str) -> DataFrame:
    """(id, vec) of a learned embedding, written once per session and reused by later jobs."""
    key = (id(spark), input_version(spark, tables_dir), variant)
    if key not in _EMBEDDED:
        if variant == "ae":
            points, weights, _ = trained_autoencoder(spark, tables_dir)
            emb = ae.embed(points, weights, FEATURE_DIM).select("id", F.col("embedding").alias("vec"))
        else:
            emb = sequence_embeddings(spark, tables_dir).select(F.col("customer_id").alias("id"),
                                                                F.col("embedding").alias("vec"))
        _EMBEDDED[key] = write_table(emb, f"{variant}_embeddings")
    return _EMBEDDED[key]


def sequence_segmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sweep k-means over the 64-value sequence embeddings; write labels, metrics and profile."""
    points = embedded_points(spark, tables_dir, "seq")
    return segment_points(spark, points, "seq", tables_dir)["labels"]


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-epoch loss of both networks (accuracy for the next-purchase model)."""
    _, _, ae_hist = trained_autoencoder(spark, tables_dir)
    _, _, seq_hist, _ = trained_sequence_model(spark, tables_dir)
    rows = [("autoencoder", r["epoch"], r["loss"], r.get("val_loss"), None, None) for r in ae_hist.rows]
    rows += [("sequence", r["epoch"], r["loss"], r.get("val_loss"), r.get("accuracy"), r.get("val_accuracy"))
             for r in seq_hist.rows]
    return spark.createDataFrame(rows, "model string, epoch int, loss double, val_loss double, "
                                       "accuracy double, val_accuracy double")


def variant_points(spark: SparkSession, tables_dir: str, variants: list[str] = VARIANT_ORDER) -> dict[str, DataFrame]:
    """(id, vec) per variant: standardized features, autoencoder and sequence embeddings."""
    out = {}
    for name in variants:
        out[name] = feature_points(spark, tables_dir) if name == "features" else embedded_points(spark, tables_dir, name)
    return out


def seed_stability(spark: SparkSession, tables_dir: str, k: int = 6, n_seeds: int = 10,
                   variants: list[str] = VARIANT_ORDER) -> DataFrame:
    """Silhouette spread over k-means seeds per variant: quartiles, whiskers, outliers."""
    per_seed = None
    for name, points in variant_points(spark, tables_dir, variants).items():
        s = seed_stability_for(points, name, k, n_seeds)
        per_seed = s if per_seed is None else per_seed.unionByName(s)
    return summarize_spread(write_table(per_seed, "seed_silhouettes"))


def best_variant(silhouettes: dict[str, float | None]) -> str:
    """The variant with the highest silhouette; those without one come last, ties go to features, ae, seq in this order."""
    return max(sorted(silhouettes, key=VARIANT_ORDER.index), key=lambda name: -math.inf if silhouettes[name] is None else silhouettes[name])


def best_variant_labels(spark: SparkSession, tables_dir: str, variants: list[str] = VARIANT_ORDER) -> DataFrame:
    """Labels of the variant whose best-k silhouette is highest (ties: features, ae, seq).

    The silhouettes come from different vector spaces and are compared as they are.
    """
    results = {name: segment_points(spark, pts, name, tables_dir)
               for name, pts in variant_points(spark, tables_dir, variants).items()}
    if not results:
        raise RuntimeError("no segmentation variant is available")
    chosen = best_variant({name: r["metrics"].filter(F.col("k") == r["k"]).select("silhouette").first()[0] for name, r in results.items()})
    return results[chosen]["labels"].withColumn("variant", F.lit(chosen))


def full_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage end to end; returns one row per produced table with its row count."""
    from tillsight.plans import anomaly_scoring, customers, lines, reports
    outputs: list[tuple[str, DataFrame]] = [
        ("clean_lines", lines.ingest_invoice_lines(spark, tables_dir)),
        ("customer_features", customers.customer_features_job(spark, tables_dir)),
        ("daily_line_counts", reports.daily_line_counts_job(spark, tables_dir)),
        ("top_skus", reports.top_skus(spark, tables_dir)),
        ("clipped_feature_histograms", reports.clipped_feature_histograms(spark, tables_dir)),
        ("price_quantity_hexbin", reports.price_quantity_hexbin(spark, tables_dir)),
        ("pareto_spend_curve", reports.pareto_spend_curve(spark, tables_dir)),
        ("pareto_top_share", reports.pareto_top_share(spark, tables_dir)),
    ]
    presented = best_variant_labels(spark, tables_dir)
    variant = presented.select("variant").first()[0]
    outputs.append(("presented_labels", presented))
    scores = anomaly_scoring.anomaly_scoring(spark, tables_dir)
    outputs.append(("anomaly_scores", scores))
    feats = customers.load_customer_features(spark, tables_dir)
    pairs = ar.scored_pairs(scores)
    th = ar.exact_thresholds(pairs)
    outputs += [
        ("segment_impact_report", impact_report(feats, presented, variant)),
        ("anomaly_agreement", ar.agreement(pairs, *th)),
        ("anomaly_agreement_hexbin", ar.agreement_cells(pairs)),
        ("reconstruction_error_tail", ar.error_tail(pairs)),
        ("forest_score_histogram", ar.score_histogram(scores)),
        ("anomaly_cumulative_spend", ar.anomaly_cumulative_spend(scores, feats)),
        ("training_history", training_history(spark, tables_dir)),
        ("seed_stability", seed_stability(spark, tables_dir)),
    ]
    written = [(name, write_table(df, f"report-{name}").count()) for name, df in outputs]
    return spark.createDataFrame(written, "output string, n_rows bigint")
