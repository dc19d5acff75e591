"""Jobs whose output is not fixed to one answer, checked by their stated properties:
rank-error bounds, fixed points, brute-force scores, exact round trips and
held-out accuracy."""

import glob
import os

import numpy as np
import pandas as pd
import pytest
from tillsight.operators.features import FEATURE_COLUMNS
from tillsight.plans import quality, segment_reports, segmentation, sequences, vectors
from tillsight.session import output_root


def _fixed_point(points: pd.DataFrame, labels: pd.DataFrame) -> bool:
    m = points.merge(labels, on="customer_id")
    x = np.stack(m.features.to_numpy())
    lab = m.label.to_numpy()
    ks = np.unique(lab)
    means = np.stack([x[lab == j].mean(0) for j in ks])
    d = ((x[:, None] - means[None]) ** 2).sum(-1)
    own = d[np.arange(len(x)), np.searchsorted(ks, lab)]
    return bool((own <= d.min(1) + 1e-9).all())


def test_kmeans_fixed_k(spark, sf0001):
    labels = segmentation.kmeans_fixed_k(spark, sf0001, k=4).toPandas()
    std = vectors.standardized_features(spark, sf0001).toPandas()
    assert sorted(labels.label.unique()) == [0, 1, 2, 3] and len(labels) == len(std)
    assert _fixed_point(std, labels)


def test_feature_segmentation_is_consistent(spark, sf0001):
    labels = segmentation.feature_segmentation(spark, sf0001, ks=[2, 3, 4], restarts=3).toPandas()
    metrics = segmentation.k_sweep_metrics(spark, sf0001, ks=[2, 3, 4], restarts=3).toPandas()
    k = labels.label.nunique()
    best = metrics.sort_values(["silhouette", "k"], ascending=[False, True]).iloc[0]
    assert best.k == k and bool(metrics.set_index("k").loc[k, "is_best"])
    std = vectors.standardized_features(spark, sf0001).toPandas()
    assert _fixed_point(std, labels)
    x = np.stack(std.merge(labels, on="customer_id").features.to_numpy())
    lab = std.merge(labels, on="customer_id").label.to_numpy()
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        a = d[i, own].sum() / max(own.sum() - 1, 1)
        b = min(d[i, lab == j].mean() for j in set(lab) if j != lab[i])
        s.append(0.0 if own.sum() == 1 else (b - a) / max(a, b))
    assert best.silhouette == pytest.approx(np.mean(s), abs=1e-9)


def test_label_files_round_trip(spark, sf0001):
    root = output_root(spark).replace("file://", "").replace("file:", "")
    before = set(glob.glob(root + "/segment_labels-*"))
    exported = segment_reports.segment_label_export(spark, sf0001).toPandas()
    written = [p for p in glob.glob(root + "/segment_labels-*") if p not in before]
    assert len(written) == 1
    for variant, part in exported.groupby("variant"):
        files = glob.glob(os.path.join(written[0], f"variant={variant}", "*.csv"))
        back = pd.concat([pd.read_csv(f) for f in files])
        assert list(back.columns) == ["customerid", "label"]
        assert sorted(zip(back.customerid, back.label)) == sorted(zip(part.customer_id, part.label))


def test_sampling_and_split_counts(spark, sf0001):
    windows = sequences.next_sku_windows(spark, sf0001).count()
    assert sequences.sample_training_windows(spark, sf0001, cap=500).count() == min(500, windows)
    split = sequences.window_train_holdout(spark, sf0001).toPandas()
    assert len(split) == windows and (split.split == "train").sum() == int(0.8 * windows)


def test_sweep_restart_reads_written_k(spark, sf0001, tmp_path, monkeypatch):
    from tillsight.operators import segmentation as seg
    points = segmentation.feature_points(spark, sf0001)
    state = str(tmp_path / "state")
    first, _ = seg.sweep(points, [2, 3], restarts=2, state_dir=state)
    fitted = []
    real_fit = seg.fit_many
    monkeypatch.setattr(seg, "fit_many", lambda pts, ks, *a, **kw: fitted.append(list(ks)) or real_fit(pts, ks, *a, **kw))
    again, labels = seg.sweep(points, [2, 3, 4], restarts=2, state_dir=state)
    assert fitted == [[4]]
    a = first.toPandas().set_index("k").sort_index()
    b = again.toPandas().set_index("k").sort_index()
    assert list(b.index) == [2, 3, 4]
    assert np.allclose(a.silhouette, b.loc[[2, 3], "silhouette"])
    assert labels.count() == points.count()


def test_stopped_sweep_fits_only_unfinished_k_in_a_later_session(spark, sf0001, tmp_path, monkeypatch):
    from tillsight.operators import segmentation as seg
    from tillsight.session import output_root
    points = segmentation.feature_points(spark, sf0001)
    before = spark.sparkContext.getCheckpointDir()
    real_fit, real_metrics = seg.fit_many, seg.all_metrics
    fitted = []

    def stop(*args, **kw):
        raise KeyboardInterrupt

    try:
        spark.sparkContext.setCheckpointDir(str(tmp_path))
        root = output_root(spark)
        monkeypatch.setattr(seg, "all_metrics", stop)
        with pytest.raises(KeyboardInterrupt):
            seg.sweep(points, [2, 3], restarts=2, state_dir=seg.state_folder(spark, "sweep", "same input"))
        # a new session makes a new checkpoint folder under the same setting
        spark.sparkContext.setCheckpointDir(str(tmp_path))
        assert output_root(spark) == root
        monkeypatch.setattr(seg, "all_metrics", real_metrics)
        monkeypatch.setattr(seg, "fit_many", lambda pts, ks, *a, **kw: fitted.append(list(ks)) or real_fit(pts, ks, *a, **kw))
        metrics, _ = seg.sweep(points, [2, 3, 4], restarts=2, state_dir=seg.state_folder(spark, "sweep", "same input"))
        assert fitted == [[4]] and sorted(r.k for r in metrics.collect()) == [2, 3, 4]
    finally:
        spark.sparkContext.setCheckpointDir(before.rsplit("/", 1)[0])


def test_approx_silhouette_close_to_exact(spark, sf001):
    exact = quality.silhouette_score(spark, sf001).first()
    # a deliberately tiny sample only has to land near the exact value; the default sample scores all here
    est = quality.approx_silhouette(spark, sf001, sample_size=150).first()
    assert est.n_points == exact.n_points and 0 < est.n_scored < est.n_points
    assert abs(est.silhouette - exact.silhouette) <= 0.07
    full = quality.approx_silhouette(spark, sf001).first()
    assert full.n_scored == full.n_points and full.silhouette == pytest.approx(exact.silhouette)
