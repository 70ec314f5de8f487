"""First-row-wins loads, numbering, the writing flow and CSV round trips."""

from __future__ import annotations

import datetime as dt
import os

from voxstar.operators.dedup import first_per_key


def test_first_per_key_survives_a_hot_key_and_any_partitioning(spark):
    rows = [(42 if i % 3 else i, i % 17, f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, o int, v string")
    one = first_per_key(df.repartition(1), "k", ["o", "v"], ["v"]).collect()
    many = first_per_key(df.repartition(9, "o"), "k", ["o", "v"], ["v"]).collect()
    assert sorted(one) == sorted(many)
    hot = [r for r in one if r.k == 42][0]
    assert hot.v == min((f"v{i}" for i in range(3000) if i % 3 and i % 17 == 0))
