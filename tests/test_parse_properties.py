"""The text-to-type parsers against plain Python versions of the same rules, on generated
strings mixing digits, signs, dots, spaces and missing tokens."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from voxstar.functions import parse

SPACE = "".join(parse.WHITESPACE)
INT_RE = re.compile(r"-?[0-9]+(\.0+)?")
MONEY_RE = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")
DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def python_integer(text, bits=64):
    if text is None or text in parse.MISSING_TOKENS or text == "":
        return None
    t = text.strip(SPACE)
    if not INT_RE.fullmatch(t):
        return None
    value = int(t.split(".")[0])
    limit = 1 << (bits - 1)
    return value if -limit <= value < limit else None


def python_money(text):
    if text is None:
        return None
    t = text.strip(SPACE)
    if not MONEY_RE.fullmatch(t):
        return None
    value = decimal.Decimal(t)
    return value.quantize(decimal.Decimal("0.01")) if abs(value) < decimal.Decimal("100000000") else None


def python_date(text):
    if text is None:
        return None
    t = text.strip(SPACE)
    if not DATE_RE.fullmatch(t) or t.startswith("0000"):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


pieces = st.sampled_from(["0", "1", "7", "9", "00", "-", ".", ".0", ".00", ".5", " ", " ", "　", "\t",
                          "NA", "None", "x", "$", ",", "2024", "-02-", "-13-", "29", "31", "30",
                          "9223372036854775807", "9223372036854775808", "99999999", "100000000"])
texts = st.one_of(st.none(), st.lists(pieces, min_size=0, max_size=6).map("".join))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_parsers_agree_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(parse.parse_integer(F.col("s"), "bigint").alias("i"),
                     parse.parse_integer(F.col("s"), "int").alias("j"),
                     parse.parse_money(F.col("s")).alias("m"),
                     parse.parse_iso_date(F.col("s")).alias("d")).collect()
    for value, row in zip(values, rows):
        assert row.i == python_integer(value), value
        assert row.j == python_integer(value, 32), value
        assert row.m == python_money(value), value
        assert row.d == python_date(value), value
