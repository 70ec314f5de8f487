"""Estimated effects, product partners and doubtful labels against plain Python."""

from __future__ import annotations

import os

import numpy as np
import pytest
from voxstar.operators.rating_drivers import factor_effects
from voxstar.operators.recommendations import also_liked
from voxstar.plans.warehouse_sql import ALSO_LIKED_PRODUCTS_SQL

from compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("wide_from", [0, 3])
def test_wide_accounts_do_not_change_the_partners(spark, data_root, wide_from):
    folder = os.path.join(data_root, "odd")
    names, rows = duckdb_rows(folder, ALSO_LIKED_PRODUCTS_SQL)
    assert_same_rows(also_liked(spark.read.parquet(f"{folder}/feedback_fact.parquet"), wide_from=wide_from), names, rows)


def _exact_effects(rows, n_factors):
    levels = sorted({(i, r[i]) for r in rows for i in range(n_factors)}, key=str)
    x = np.array([[float(r[i] == level) for i, level in levels] + [1.0] for r in rows])
    penalty = np.diag([1.0] * len(levels) + [0.0])
    solved = np.linalg.solve(x.T @ x + penalty, x.T @ np.array([r[-1] for r in rows], float))
    return dict(zip(levels, solved)), solved[-1]


def test_effects_minimise_the_penalised_errors(spark):
    random = np.random.default_rng(5)
    rows = [(["a", "", None, "null", "=a"][random.integers(5)], int(random.integers(3)), int(random.integers(1, 6))) for _ in range(300)]
    df = spark.createDataFrame([*rows, ("unrated", 0, None)], "shop string, size int, rating int")
    got = {(r["factor"], r["level"]): (r["effect"], r["n_ratings"]) for r in factor_effects(df, ["shop", "size"], "rating").collect()}
    effects, constant = _exact_effects(rows, 2)
    assert len(got) == len(effects) + 1
    assert got["constant", None] == (pytest.approx(constant, abs=1e-8), 300)
    for (i, level), effect in effects.items():
        key = ("shop", level) if i == 0 else ("size", str(level))
        assert got[key] == (pytest.approx(effect, abs=1e-8), sum(r[i] == level for r in rows))


def test_effects_of_equal_ratings_single_levels_and_no_ratings(spark):
    schema = "shop string, size int, rating int"
    same = factor_effects(spark.createDataFrame([("a", 1, 4), ("b", 1, 4)], schema), ["shop", "size"], "rating").collect()
    assert {(r["factor"], r["level"], round(r["effect"], 9)) for r in same} == {
        ("shop", "a", 0.0), ("shop", "b", 0.0), ("size", "1", 0.0), ("constant", None, 4.0)}
    assert factor_effects(spark.createDataFrame([("a", 1, None)], schema), ["shop", "size"], "rating").isEmpty()
