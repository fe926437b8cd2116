"""Training, evaluation and bundles, checked against brute force and exact solutions."""

import itertools
import math

import numpy as np
import pytest
from stancemeter.operators.scoring import StanceModel, score_comments
from stancemeter.plans import model_jobs


def brute_auc(points):
    pos = [s for label, s in points if label == 1]
    neg = [s for label, s in points if label == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def _exact_logistic(x, y, reg):
    """Newton's method on the regularized objective; constant terms get weight 0."""
    n, d = x.shape
    s = x.std(axis=0, ddof=1)
    live = s > 0
    xb = np.hstack([x[:, live], np.ones((n, 1))])
    penalty = np.append(reg * s[live] ** 2, 0.0)
    theta = np.zeros(xb.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ theta))
        grad = xb.T @ (p - y) / n + penalty * theta
        hess = (xb.T * (p * (1 - p))) @ xb / n + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    w = np.zeros(d)
    w[live] = theta[:-1]
    return w, theta[-1]


def test_empty_vocabulary_is_an_error(spark, tmp_dir):
    comments = spark.createDataFrame([("a", "hello there")], "id string, body string")
    labels = spark.createDataFrame([("a", "0", "0", "1")], "Input_id string, labeldem string, labelgop string, labeldjt string")
    with pytest.raises(model_jobs.EmptyVocabularyError):
        model_jobs.train(spark, comments, labels, f"{tmp_dir}/bundle")


def _toy_model(spark):
    weights = spark.createDataFrame(
        [("a", 0.5, -0.25), ("b", -1.0, 0.75)], "term string, w_positive double, w_negative double"
    )
    return StanceModel(["a", "b"], weights, {"positive": -0.5, "negative": 0.25})


def test_training_summary(spark, sf01, tmp_dir):
    from stancemeter.plans import inputs

    result = model_jobs.train(spark, inputs.comments(spark, sf01), inputs.labels(spark, sf01), f"{tmp_dir}/b")
    rows = {r.target: r for r in result.summary.collect()}
    for r in rows.values():
        assert r.train_rows + r.test_rows == r.labelled_rows
        assert 0.5 < r.test_auc <= 1.0
    assert rows["positive"].vocabulary_size == len(result.model.vocabulary)
