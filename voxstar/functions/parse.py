"""Column expressions that type landed CSV text.

Every parser is a plain Catalyst expression (a regex test plus ``try_cast``), so typing
runs inside whole-stage code generation with no Python in the loop. The expressions are
kept small on purpose: a landed record has 25 fields, and a generated method that grows
too large is no longer compiled to machine code by the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell texts that mean "no value", besides NULL and the empty string.
MISSING_TOKENS = ["NA", "N/A", "null", "NULL", "None", "NaN"]

# Unicode white space: tab, LF, VT, FF, CR, space, NEL, no-break space, ogham space mark,
# the en quad to hair space range, line and paragraph separators, narrow no-break space,
# medium mathematical space and ideographic space.
WHITESPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")

# One pattern finds a value within white space, so each cell is scanned once. \z and not $, which would
# also match before a final line break.
_SPACE = f"[{WHITESPACE}]*+"
_INTEGER_TEXT = rf"^{_SPACE}(-?[0-9]++)(?:\.0+)?{_SPACE}\z"
_MONEY_TEXT = rf"^{_SPACE}(-?[0-9]++(?:\.[0-9]{{1,2}})?){_SPACE}\z"
_DATE_TEXT = rf"^{_SPACE}((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}){_SPACE}\z"


def is_missing(c: Column) -> Column:
    """True when a landed cell holds no value: NULL, empty or a missing-value token."""
    return c.isNull() | c.isin("", *MISSING_TOKENS)


def holds_value(c: Column) -> Column:
    """True when a landed cell holds a value (never NULL itself)."""
    return c.isNotNull() & ~c.isin("", *MISSING_TOKENS)


def trim_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(c, F.lit(WHITESPACE))


def present(c: Column) -> Column:
    """The cell text, or NULL when the cell is missing."""
    return F.when(~c.isin("", *MISSING_TOKENS), c)


def parse_integer(c: Column, target: T.DataType | str) -> Column:
    """Text like ``42``, `` 42`` or ``42.0`` as an integer; anything else (or overflow) is NULL.

    Missing tokens never match the digit pattern, so they need no separate test. Where the pattern
    finds nothing it gives an empty text, which no cast accepts.
    """
    return F.regexp_extract(c, _INTEGER_TEXT, 1).try_cast(target)


def parse_money(c: Column, target: T.DataType = T.DecimalType(10, 2)) -> Column:
    """Text like ``-12.5`` as a decimal; currency signs, commas and overflow give NULL."""
    return F.regexp_extract(c, _MONEY_TEXT, 1).try_cast(target)


def parse_iso_date(c: Column) -> Column:
    """Text ``YYYY-MM-DD`` naming a real calendar date (year 1 or later); else NULL."""
    return F.regexp_extract(c, _DATE_TEXT, 1).try_cast("date")


def clamp(c: Column, low: int, high: int) -> Column:
    """Clamp to [low, high]; NULL stays NULL (``least``/``greatest`` would not keep it)."""
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)
