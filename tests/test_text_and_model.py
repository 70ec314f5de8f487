"""Text features, metrics and the classifier against worked examples and brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from voxstar.operators import  sketches


def _reviews(spark, texts, labels=None):
    labels = labels or ["positive"] * len(texts)
    return spark.createDataFrame([(i + 1, t, s) for i, (t, s) in enumerate(zip(texts, labels))],
                                 "ReviewID bigint, ReviewText string, Sentiment string")


def test_heavy_hitters_against_exact_counts(spark):
    # A skewed term stream made up for this test: one very hot term, a few warm ones, a long tail.
    words = ["hot"] * 3000 + [f"warm{i}" for i in range(20) for _ in range(100 - i)] + \
        [f"tail{i}" for i in range(4000)]
    df = spark.createDataFrame([(w,) for w in words], "term string").repartition(6)
    exact = {}
    for w in words:
        exact[w] = exact.get(w, 0) + 1
    total = len(words)
    k, eps = 10, 0.01
    got = {r.term: r.approx_count for r in sketches.heavy_hitters(df, k=k, epsilon=eps).collect()}
    kth = sorted(exact.values(), reverse=True)[k - 1]
    assert len(got) == k
    for term, value in got.items():
        assert abs(exact[term] - value) <= eps * total
        assert exact[term] >= kth - eps * total
    for term, value in exact.items():
        if value > kth + eps * total:
            assert term in got


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
