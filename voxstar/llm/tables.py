"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import stored

#: The white space that separates words: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = "\t\n\x0b\x0c\r "


def spare(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores in front as it takes to differ from the columns of ``df``."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        found.append(name)
    return found


def text_key(text: str = "text") -> Column:
    """Tells apart documents that repeat a ``doc_id``; null counts as empty text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))
