"""Document fingerprints from prefix polynomial hashes.

The prefix hash ``P[i]`` of a text is the sum of ``(c_j + 1) * B**j`` over its first ``i``
code points, modulo a prime. Any span ``[i, j)`` has the hash ``(P[j] - P[i]) * B**-i``, so two
spans are compared in constant time, and the longest common extension of two positions is
found by binary search. Two primes together make 62-bit hashes.

A fingerprint keeps what is needed to compare two texts without reading them again:
their length and whole hash, prefix hashes at evenly spaced checkpoints, and the smallest
hashes among all spans of :data:`SPAN` code points.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRIMES = (2147483647, 2147483629)
BASE = 1_000_003
SPAN = 12
CHECKPOINTS = 64
SMALLEST = 64


class _Powers:
    """Powers of the base and of its inverse for each prime, grown to the longest text seen."""

    def __init__(self) -> None:
        self.tables = [(np.ones(1, np.uint64), np.ones(1, np.uint64)) for _ in PRIMES]

    def up_to(self, n: int) -> list[tuple[np.ndarray, np.ndarray]]:
        if len(self.tables[0][0]) < n:
            for k, p in enumerate(PRIMES):
                grown = []
                for table, base in zip(self.tables[k], (BASE, pow(BASE, -1, p)), strict=True):
                    while len(table) < n:
                        table = np.concatenate([table, table * np.uint64(pow(base, len(table), p)) % np.uint64(p)])
                    grown.append(table)
                self.tables[k] = tuple(grown)
        return self.tables


_POWERS = _Powers()


class PrefixHashes:
    """The prefix hashes of one text."""

    def __init__(self, text: str | None) -> None:
        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.n = len(codes)
        self.powers = _POWERS.up_to(self.n + 1)
        self.sums = []
        for (powers, _), p in zip(self.powers, PRIMES, strict=True):
            sums = np.zeros(self.n + 1, np.uint64)
            np.cumsum(codes * powers[: self.n] % np.uint64(p), out=sums[1:])
            self.sums.append(sums % np.uint64(p))

    def span(self, start, stop, prime: int = 0):
        """Hash of the code points from ``start`` up to ``stop`` (numbers or arrays) for one prime."""
        p, sums = np.uint64(PRIMES[prime]), self.sums[prime]
        return (sums[stop] + p - sums[start]) % p * self.powers[prime][1][start] % p

    def same(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether both texts have the same ``length`` code points at the given starts."""
        return all(self.span(start, start + length, k) == other.span(other_start, other_start + length, k)
                   for k in range(len(PRIMES)))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points from the two starts on are equal."""
        low, high = 0, min(self.n - start, other.n - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


def _step(n: int) -> int:
    """Distance of the checkpoints: the smallest power of two that needs no more than :data:`CHECKPOINTS`."""
    step = 1
    while n // step > CHECKPOINTS:
        step *= 2
    return step


def fingerprint(text: str | None) -> bytes:
    """The fingerprint of a text; equal texts have equal fingerprints, null counts as empty.

    Layout: length (8 bytes), whole hash (8), then 4 bytes for each checkpoint and for each
    of the smallest span hashes.
    """
    hashes = PrefixHashes(text)
    whole = int(hashes.sums[0][-1]) << 31 | int(hashes.sums[1][-1])
    checkpoints = hashes.sums[0][_step(hashes.n):: _step(hashes.n)]
    if hashes.n >= SPAN:
        starts = np.arange(hashes.n - SPAN + 1)
        spans = hashes.span(starts, starts + SPAN) * np.uint64(2654435761) % np.uint64(PRIMES[1])
        few = spans
        if len(spans) > 16 * SMALLEST:
            # Repeated spans take several places, so look further until enough differ.
            take = 4 * SMALLEST
            while len(np.unique(few := np.partition(spans, take)[:take])) < SMALLEST and 4 * take < len(spans):
                take *= 4
            if len(np.unique(few)) < SMALLEST:
                few = spans
        smallest = np.unique(few)[:SMALLEST]
    else:
        smallest = np.empty(0, np.uint64)
    return (np.array([hashes.n, whole], np.uint64).tobytes()
            + checkpoints.astype(np.uint32).tobytes() + smallest.astype(np.uint32).tobytes())


def _parts(mark: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    n, whole = np.frombuffer(mark[:16], np.uint64).tolist()
    values = np.frombuffer(mark[16:], np.uint32)
    checkpoints = n // _step(n)
    return n, whole, values[:checkpoints], values[checkpoints:]


def likeness(one: bytes, other: bytes) -> float:
    """How alike two fingerprinted texts are, from 0 (nothing shared) to 1 (equal).

    The larger of two shares: the common beginning, found by binary search over the
    checkpoints that both texts have, and the estimated share of common spans.
    """
    (n, whole, marks, spans), (m, other_whole, other_marks, other_spans) = _parts(one), _parts(other)
    if (n, whole) == (m, other_whole):
        return 1.0
    step = max(_step(n), _step(m))
    marks, other_marks = marks[step // _step(n) - 1:: step // _step(n)], other_marks[step // _step(m) - 1:: step // _step(m)]
    low, high = 0, min(len(marks), len(other_marks))
    while low < high:
        middle = (low + high + 1) // 2
        if marks[middle - 1] == other_marks[middle - 1]:
            low = middle
        else:
            high = middle - 1
    common = low * step / max(n, m)
    if not len(spans) or not len(other_spans):
        return common
    both = np.union1d(spans, other_spans)
    if max(len(spans), len(other_spans)) == SMALLEST:
        both = both[:SMALLEST]
    shared = np.isin(both, spans) & np.isin(both, other_spans)
    jaccard = shared.sum() / len(both)
    return min(1.0, max(common, float(2 * jaccard / (1 + jaccard))))


def in_order_with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents out by ranges of ``doc_id``, each range followed by the first document of the next.

    Adds ``range_no`` and ``is_guest``; rows of a range are together in one partition, in
    ascending ``doc_id`` (ties by text), the guest last. A null ``doc_id`` comes first. Only
    the ranges' bounds reach the driver, and the text is shuffled once.
    """
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    rows = docs.select("doc_id", "text", place.alias("place"))
    shares = [k / parts for k in range(1, parts)] or [0.5]
    bounds = sorted(set(rows.where("doc_id is not null").agg(F.percentile_approx("place", shares, 10 * parts)).first()[0] or ()))
    if bounds:
        rows = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol="place", outputCol="range_no").transform(rows)
    else:
        rows = rows.withColumn("range_no", F.lit(0.0))
    firsts = sorted(rows.groupBy("range_no").agg(F.min("place")).collect())
    before = [(no, first, firsts[k - 1][0]) for k, (no, first) in enumerate(firsts)]
    heads = docs.sparkSession.createDataFrame(before, "range_no double, first double, range_before double")
    homes = F.when(F.col("place") == F.col("first"), F.array(
        F.struct("range_no", F.lit(False).alias("is_guest")),
        F.struct(F.col("range_before").alias("range_no"), F.lit(True).alias("is_guest")))
    ).otherwise(F.array(F.struct("range_no", F.lit(False).alias("is_guest"))))
    return (rows.join(F.broadcast(heads), "range_no")
            .select("doc_id", "text", F.explode(homes).alias("home"))
            .select("home.range_no", "home.is_guest", "doc_id", "text")
            .repartition(parts, "range_no")
            .sortWithinPartitions("range_no", "is_guest", "doc_id", "text"))


def _edited(text: str, following: str) -> str:
    k = len(text) // 4
    return text[: len(text) - k] + following[:k]


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_text", pa.string()),
                     ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                     ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None  # range, id, text and fingerprint of the document that waits for its successor
    for batch in batches:
        out = []
        for no, guest, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            text = text or ""
            if guest and (held is None or held[0] != no):
                continue  # further documents with the same first id
            mark = fingerprint(text)
            if held is not None and held[0] == no:
                edited = _edited(held[2], text)
                edited_mark = fingerprint(edited)
                out.append((held[1], len(held[2]), edited, base64.b64encode(held[3]).decode(), base64.b64encode(edited_mark).decode(),
                            likeness(held[3], edited_mark), likeness(held[3], mark)))
            held = None if guest else (no, doc_id, text, mark)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), _RESULT, strict=True)], schema=_RESULT)


def fingerprint_with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint each document and compare it with an edited copy and with the next document.

    The next document is the one with the next larger ``doc_id``, after the last the first.
    The edited copy has its last quarter replaced by the beginning of the next document.
    Returns ``doc_id``, ``n_chars``, ``edited_text``, both fingerprints (base64) and the
    likeness of the document to its edited copy and to the next document. Null text counts as
    empty, a single document follows itself, and rows that repeat a ``doc_id`` follow each
    other. Other columns are ignored; an empty table gives an empty result.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return in_order_with_next(docs, parts).mapInArrow(
        _compare, "doc_id long, n_chars long, edited_text string, fingerprint string, "
                  "edited_fingerprint string, near_edited double, near_next double")
