"""The raw layer: Feedback, Customer and Category, each loaded first-row-wins.

The three loads are independent: a landed record can add a customer even when its
feedback key was already claimed, exactly as three separate insert-if-absent passes
over the same records would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import LANDING_ORDER, RAW_TABLES
from .dedup import first_per_key, new_keys_only, skipped_records


def raw_rows(accepted: DataFrame, table: str, only: Column | None = None, columns: list[str] | None = None) -> DataFrame:
    """First row per key, in landing order, of one raw table (among rows meeting ``only``).

    Name the ``columns`` that are needed if they are not all: the others are then not shuffled.
    """
    key, own = RAW_TABLES[table]
    columns = columns or own
    return first_per_key(accepted, key, LANDING_ORDER, columns, only=only).select(*columns)


def incremental_raw_rows(accepted: DataFrame, stored: DataFrame, table: str,
                         with_source: bool = False) -> DataFrame:
    """Rows a load of ``accepted`` adds to a stored raw table: new keys only, first row wins.

    ``with_source`` keeps the winning record's ``src_file`` and ``src_line``, so the load's
    skip report can be derived from what was written.
    """
    key, columns = RAW_TABLES[table]
    firsts = first_per_key(accepted, key, LANDING_ORDER, columns, keep_order=with_source)
    extra = ["src_file", "src_line"] if with_source else []
    return new_keys_only(firsts, stored, key).select(*columns, *extra)


def skipped_against(accepted: DataFrame, written: dict[str, DataFrame]) -> DataFrame:
    """Skip report of one load given the rows it wrote (with their source records): every
    accepted record with a key that is not the record written for that key."""
    def keyed(rows: dict[str, DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, [rows[table].select(F.lit(table).alias("table_name"), "src_file", "src_line", F.col(key).cast("bigint").alias("key_value"))
                                        for table, (key, _) in RAW_TABLES.items()])

    keys = F.array(*[F.struct(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value")) for table, (key, _) in RAW_TABLES.items()])
    claimed = accepted.select("src_file", "src_line", F.explode(keys).alias("claim")).select("claim.table_name", "src_file", "src_line", "claim.key_value")
    return claimed.where("key_value is not null").distinct().join(keyed(written), ["table_name", "src_file", "src_line", "key_value"], "left_anti")


def skip_report(accepted: DataFrame) -> DataFrame:
    """Every accepted record whose key an earlier record already claimed, per raw table."""
    parts = []
    for table, (key, _) in RAW_TABLES.items():
        skipped = skipped_records(accepted, key, LANDING_ORDER, ["src_file", "src_line"])
        parts.append(skipped.select(F.lit(table).alias("table_name"), "src_file", "src_line",
                                    F.col(key).cast("bigint").alias("key_value")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def all_raw_rows(typed: DataFrame, only: Column | None = None, with_source: bool = False) -> dict[str, DataFrame]:
    """All three raw tables from one pass over the typed records.

    Each record becomes one (table, key) candidate per raw table that carries only that
    table's columns (the others are NULL); a single first-row-wins aggregate over (table, key) keeps the first accepted
    candidate, and the result is split by table. Three consumers of the split share one
    scan, one typing pass and one shuffle (Spark reuses the identical exchange).
    ``with_source`` adds the winning record's ``src_file`` and ``src_line``.
    """
    return split_by_table(first_rows(typed, only), with_source)


def first_rows(typed: DataFrame, only: Column | None = None) -> DataFrame:
    """(_table, _key, _first): the first row per key of all three raw tables, for :func:`split_by_table`.

    Written as SQL expressions: building the many columns one call at a time takes longer than a small load.
    """
    payload_cols = list(dict.fromkeys(c for _, cols in RAW_TABLES.values() for c in cols))
    candidates = ", ".join(f"struct('{table}' as _table, cast({key} as bigint) as _key)" for table, (key, _) in RAW_TABLES.items())
    owners = {c: ", ".join(f"'{t}'" for t, (_, cols) in RAW_TABLES.items() if c in cols) for c in payload_cols}
    keep = F.lit(True) if only is None else only
    exploded = typed.select(F.expr(f"explode(array({candidates})) as _c"), keep.alias("_keep"), *LANDING_ORDER, *payload_cols) \
        .selectExpr("_c._table", "_c._key", "_keep", *LANDING_ORDER,
                    *[f"case when _c._table in ({tables}) then {c} end as {c}" for c, tables in owners.items()])
    # The table name also rides inside the struct: splitting on it (rather than on the
    # grouping column, which Catalyst would push below the aggregate) keeps the three
    # branches identical, so their shuffle is computed once and reused.
    packed = f"case when _keep then struct(_table as _t, {', '.join(LANDING_ORDER + payload_cols)}) end"
    return exploded.groupBy("_table", "_key").agg(F.expr(f"min({packed}) as _first")).where("_key is not null and _first is not null")


def split_by_table(firsts: DataFrame, with_source: bool = False) -> dict[str, DataFrame]:
    """The rows of each raw table among those that :func:`first_rows` found."""
    return {table: firsts.where(f"_first._t = '{table}'").selectExpr(*[f"_first.{c}" for c in columns + ["src_file", "src_line"] * with_source])
            for table, (_, columns) in RAW_TABLES.items()}
