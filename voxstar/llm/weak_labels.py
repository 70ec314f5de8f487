"""Accuracies of overlapping labelling rules, estimated without true labels.

Each rule says of a document that it is good, bad, or nothing. Documents with the same
answers are counted together, so what is fitted is a small table: with ``r`` rules it has at
most ``3 ** r`` rows, however many documents there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAD, SILENT, GOOD = 0, 1, 2


def pack(votes: list[int]) -> int:
    """The votes of all rules as one number in base 3."""
    number = 0
    for vote in votes:
        number = 3 * number + vote
    return number


def unpack(numbers: np.ndarray, rules: int) -> np.ndarray:
    return np.stack([numbers // 3 ** (rules - 1 - k) % 3 for k in range(rules)], axis=1)


def fit(votes: np.ndarray, counts: np.ndarray, rounds: int = 200, strength: float = 5.0) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation: the chance that each vote pattern is good, and the rules' tables.

    ``tables[c, r, v]`` is the estimated chance that rule ``r`` votes ``v`` on a document of class
    ``c`` (0 bad, 1 good). At the start a document is bad if any rule says so, and a prior
    worth ``strength`` documents on which rules are mostly right keeps the classes from swapping.
    """
    rules = votes.shape[1]
    good = np.where((votes == BAD).any(axis=1), 0.1, 0.9)
    prior = strength * np.array([[0.5, 0.45, 0.05], [0.01, 0.49, 0.5]])
    shown = np.stack([votes == v for v in (BAD, SILENT, GOOD)], axis=2)
    tables = np.empty((2, rules, 3))
    for _ in range(rounds):
        shares = np.empty(2)
        for c, weight in enumerate(((1 - good) * counts, good * counts)):
            shares[c] = weight.sum() + strength
            found = np.einsum("p,prv->rv", weight, shown) + prior[c]
            tables[c] = found / found.sum(axis=1, keepdims=True)
        logs = np.log(shares / shares.sum()) + np.einsum("prv,crv->pc", shown, np.log(tables))
        latest = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -700, 700)))
        if np.abs(latest - good).max() < 1e-9:
            break
        good = latest
    return good, tables


def posteriors(patterns: DataFrame, rules: int) -> DataFrame:
    """``votes`` and ``p_good`` for each vote pattern in the column ``votes`` of a table of documents."""
    found = patterns.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).orderBy("votes").collect()
    numbers = np.array([r["votes"] for r in found], np.int64)
    good, _ = fit(unpack(numbers, rules), np.array([r["n"] for r in found], float)) if found else (numbers, None)
    return patterns.sparkSession.createDataFrame(list(zip(numbers.tolist(), map(float, good), strict=True)), "votes long, p_good double")
