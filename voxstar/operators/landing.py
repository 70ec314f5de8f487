"""Typing and validation of landed feedback records.

A landed record keeps every CSV field as text. :func:`typed_landing` types it with the
declared wide schema and lists the fields that held a value that could not be typed.
:func:`quarantine_reasons` applies the raw tables' constraints to one record at a time,
so a record's fate never depends on another record and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import holds_value, is_missing, parse_integer, parse_iso_date, parse_money, present
from ..schemas import (
    DATE_FIELDS, INT_FIELDS, LANDING_FIELDS, LANDING_ORDER, LONG_FIELDS, MAX_TEXT_LENGTH,
    MONEY_FIELDS, landing_field_type,
)

TYPED_FIELDS = sorted(LONG_FIELDS + INT_FIELDS + DATE_FIELDS + MONEY_FIELDS)


def typed_value(name: str, raw: Column) -> Column:
    """The typed value of one landed field."""
    if name in LONG_FIELDS or name in INT_FIELDS:
        return parse_integer(raw, landing_field_type(name))
    if name in DATE_FIELDS:
        return parse_iso_date(raw)
    if name in MONEY_FIELDS:
        return parse_money(raw)
    return present(raw)


def without_nulls(items: list[Column]) -> Column:
    """An array of the non-NULL items, in order (array_except keeps whole-stage codegen)."""
    return F.array_except(F.array(*items), F.array(F.lit(None).cast("string")))


def bad_flag(raw: Column, typed: Column) -> Column:
    """The cell held a value that could not be typed (never NULL)."""
    return holds_value(raw) & typed.isNull()


def typed_landing(landing: DataFrame, keep_text: bool = False) -> DataFrame:
    """Type every landed record (copies included) and add ``bad_fields``.

    Also adds one boolean ``<field>__bad`` per typed field; the constraint checks read
    those small flags instead of searching ``bad_fields``, which keeps the generated
    code of a downstream filter compact. With ``keep_text`` the original texts stay
    available as ``<field>__text`` for profiling jobs.
    """
    raw_cols = {f: F.col(f) for f in LANDING_FIELDS}
    typed_cols = {f: typed_value(f, raw_cols[f]) for f in LANDING_FIELDS}
    out = [F.col("src_file"), F.col("src_line").cast("bigint").alias("src_line"),
           F.col("arrived_at").cast("timestamp_ntz").alias("arrived_at")]
    out += [typed_cols[f].alias(f) for f in LANDING_FIELDS]
    out += [bad_flag(raw_cols[f], typed_cols[f]).alias(f + "__bad") for f in TYPED_FIELDS]
    if keep_text:
        out += [raw_cols[f].alias(f + "__text") for f in LANDING_FIELDS]
    flagged = landing.select(*out)
    names = [F.when(F.col(f + "__bad"), F.lit(f)) for f in TYPED_FIELDS]
    return flagged.withColumn("bad_fields", without_nulls(names))


def _reason_flags() -> list[tuple[str, Column]]:
    """(reason, condition) for every raw-table constraint, over typed columns and the
    ``<field>__bad`` flags; conditions are never NULL."""
    rating = F.col("Rating")
    flags = [("missing_key", F.col("FeedbackID").isNull()),
             ("rating_range", rating.isNotNull() & ((rating < 1) | (rating > 5)))]
    flags += [("bad_" + name, F.col(name + "__bad"))
              for name in TYPED_FIELDS if name not in DATE_FIELDS]
    flags += [("too_long_" + name, F.coalesce(F.length(F.col(name)) > limit, F.lit(False)))
              for name, limit in MAX_TEXT_LENGTH.items()]
    return flags


def quarantine_reasons(typed: DataFrame) -> Column:
    """Every constraint of the raw tables that a typed record breaks, as reason codes."""
    return without_nulls([F.when(cond, F.lit(reason)) for reason, cond in _reason_flags()])


def breaks_delivery() -> Column:
    """True when a typed record breaks a constraint other than having a key, or holds an untypeable date."""
    broken = F.lit(False)
    for cond in [cond for reason, cond in _reason_flags() if reason != "missing_key"] + [F.col(f + "__bad") for f in DATE_FIELDS]:
        broken = broken | cond
    return broken


def is_accepted() -> Column:
    """True when a typed record breaks no constraint."""
    rejected = F.lit(False)
    for _, cond in _reason_flags():
        rejected = rejected | cond
    return ~rejected


def with_reasons(typed: DataFrame) -> DataFrame:
    return typed.withColumn("reasons", quarantine_reasons(typed))


def judged_records(landing: DataFrame) -> DataFrame:
    """Landed records typed, with the ``reasons`` to reject them: for several uses of stored or cached records."""
    return with_reasons(typed_landing(landing)).select("src_file", "src_line", "arrived_at", *LANDING_FIELDS, "reasons")


def rejections(judged: DataFrame) -> DataFrame:
    """One row per (src_file, src_line, reason) of a rejected record; copies add nothing."""
    return judged.select("src_file", "src_line", F.explode("reasons").alias("reason")).dropDuplicates(["src_file", "src_line", "reason"])


def accepted_records(typed: DataFrame) -> DataFrame:
    """Typed records that break no constraint (copies of a record are all kept)."""
    return typed.where(is_accepted())


def quarantine(typed: DataFrame) -> DataFrame:
    """One row per (src_file, src_line, reason) of a rejected record; copies add nothing."""
    return (with_reasons(typed)
            .where(~is_accepted())
            .select("src_file", "src_line", F.explode("reasons").alias("reason"))
            .dropDuplicates(["src_file", "src_line", "reason"]))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per landed record: re-delivered copies are identical, so any copy will do."""
    return df.dropDuplicates(["src_file", "src_line"])


def landing_order(prefix: str = "") -> list[str]:
    return [prefix + c for c in LANDING_ORDER]


TYPED_COLUMNS = ["src_file", "src_line", "arrived_at"] + LANDING_FIELDS + ["bad_fields"]


def typed_columns(typed: DataFrame) -> DataFrame:
    """The typed record as readers see it: provenance, the 25 typed fields, bad_fields."""
    return typed.select(*TYPED_COLUMNS)
