"""Quality rules whose votes are weighed against each other.

Instead of rejecting a document that fails any rule, each rule votes for it, against it, or
abstains. :mod:`voxstar.llm.weak_labels` estimates how far each rule can be trusted, and a
document is kept if it is probably good given all votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .weak_labels import BAD, GOOD, SILENT, pack, posteriors

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SPACE = b"\t\n\x0b\x0c\r "
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))


def _repeated_words(ids: np.ndarray) -> int:
    """Words that lie in a window of :data:`WINDOW` words which occurs more than once."""
    n = len(ids) - WINDOW + 1
    if n < 2:
        return 0
    codes, width = ids, 1
    while width < WINDOW:  # codes of windows of twice the width, exact
        codes = codes[:-width] * np.int64(len(ids) + 1) + codes[width:]
        codes = np.unique(codes, return_inverse=True)[1].astype(np.int64)
        width *= 2
    repeated = np.bincount(codes)[codes] > 1
    edges = np.zeros(len(ids) + 1, np.int64)
    edges[:n] += repeated
    edges[WINDOW:] -= repeated
    return int((np.cumsum(edges[:-1]) > 0).sum())


def measure(text: str | None) -> tuple[dict[str, int], list[int]]:
    """The statistics of a text and the votes of the rules on it; null counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    seen: set[bytes] = set()
    dup_lines = 0
    for line in raw.split(b"\n"):
        if line in seen:
            dup_lines += 1
        elif line.strip():
            seen.add(line)
    n = len(words)
    stats = {"n_words": n, "word_chars": len(text) - (len(raw) - len(raw.translate(None, _SPACE))),
             "n_symbols": len(raw) - len(raw.translate(None, SYMBOLS)), "n_dup_lines": dup_lines, "n_repeat_words": _repeated_words(ids)}
    if not n:
        return stats, [BAD] + [SILENT] * (len(RULES) - 1)
    upper, lower = len(raw) - len(raw.translate(None, _UPPER)), len(raw) - len(raw.translate(None, _LOWER))
    stats_more = {
        "symbols": stats["n_symbols"] / n, "repeats": stats["n_repeat_words"] / n, "dup_lines": dup_lines / (raw.count(b"\n") + 1),
        "upper": upper / max(1, upper + lower), "exclaims": raw.count(b"!") / n, "stutter": float((ids[1:] == ids[:-1]).sum()) / n,
        "length": stats["word_chars"] / n, "marks": (len(raw) - len(raw.translate(None, b".,;:?"))) / n,
    }
    return stats, [rule(stats_more) for rule in RULES.values()]


def _against(name: str, least: float):
    """A rule that votes against values from ``least`` on and is silent otherwise."""
    return lambda x: BAD if x[name] >= least else SILENT


def _prose(x: dict[str, float]) -> int:
    """Votes for text that is punctuated like sentences and has none of the marks of junk."""
    plain = x["symbols"] < 0.05 and x["upper"] < 0.15 and x["exclaims"] < 0.05 and x["stutter"] < 0.05
    return GOOD if plain and 0.02 <= x["marks"] <= 0.5 else SILENT


#: The rules by what they look at. Shares are per word, except upper case (per letter) and lines (per line).
RULES = {
    "symbols": _against("symbols", 0.2),
    "repeated passages": _against("repeats", 0.3),
    "repeated lines": _against("dup_lines", 0.3),
    "capitals": _against("upper", 0.4),
    "exclamation marks": _against("exclaims", 0.25),
    "stuttering words": _against("stutter", 0.2),
    "word length": lambda x: SILENT if 2 <= x["length"] <= 20 else BAD,
    "prose": _prose,
}


def _measured(columns: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table, rows = pa.Table.from_batches([batch]), [measure(t.as_py()) for t in batch.column("_text")]
            out = [table.column(c).combine_chunks() for c in columns]
            out += [pa.array([stats[s] for stats, _ in rows], pa.int64()) for s in STATS]
            out.append(pa.array([pack(votes) for _, votes in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays(out, names=[*columns, *STATS, "votes"])
    return run


def vote(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs``, the statistics of the whole ``text``, and ``votes``, all rules' votes in one number."""
    fields = [docs.schema[c] for c in keep] + [T.StructField(c, T.LongType()) for c in [*STATS, "votes"]]
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(_measured(keep), T.StructType(fields))


def judge(voted: DataFrame, least: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``p_good`` and ``kept`` to the result of :func:`vote`.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated windows; such a
    document is not kept. Of the others those are kept that are good with a probability of
    ``least`` at least. ``voted`` is read twice: to count the votes, and to apply them.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (voted.join(F.broadcast(posteriors(voted, len(RULES))), "votes")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("p_good") >= least)))


def keep_good(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, with their own columns only.

    An empty table stays empty, and documents with null or empty text go.
    """
    own = docs.select(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(docs.columns)], F.col("text"))
    judged = judge(vote(own, own.columns[:-1]), least).where("kept")
    return judged.select(*[F.col(f"c{k}").alias(c) for k, c in enumerate(docs.columns)])
