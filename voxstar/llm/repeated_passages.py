"""Removal of passages that an earlier document already holds.

Every string of :data:`LENGTH` bytes that starts in a document is a window. The windows of all documents
are sorted by one digit after the other, the most significant first, and only as deep as a window is long. After each
pass, windows that share their digits so far with no other document are done; groups that are
equal in all digits are the repeated windows.

Windows do not travel one by one. The first digit is the window's anchor: of the shorter strings in
it, the one with the smallest hash. Neighbouring windows mostly have the same anchor, and
such a run travels as one row. The second digit is the hash of the run's whole text, which settles all windows of
passages that are copied as they are. Only runs with an anchor in common but different texts, as at the ends of
a copied passage, are taken apart for the last digit, the window itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored, text_key

LENGTH = 50
_GAP = b"\xff"  # no byte of UTF-8: stands between texts
_PIECE = 4_000_000
_SECTION = 1 << 17
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes (8 or more) from each place on."""
    n, found = len(data) - size + 1, np.uint64(size)
    for start in [*range(0, size - 8, 8), size - 8]:
        found = (np.ndarray((n,), "<u8", data, start, (1,)) ^ found) * _MIX[0]
        found ^= found >> np.uint64(32)
    return found * _MIX[1]


def runs(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: its hash, the first window's place, and how many windows.

    The anchor depends on nothing but the window's bytes. Windows over a gap between texts are left out.
    """
    size = max(8, 2 * length // 5)
    width = length - size + 1
    found = []
    for first in range(0, len(data) - length + 1, _SECTION):
        part = data[first: first + _SECTION + length - 1]
        hashes = _hashes(part, size)
        # The smallest hash with its place, over 1, 2, 4, ... neighbours and at last over all of a window.
        least, reach = hashes >> np.uint64(18) << np.uint64(18) | np.arange(len(hashes), dtype=np.uint64), 1
        while 2 * reach <= width:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        least = np.minimum(least[: len(least) - (width - reach)], least[width - reach:])
        gaps = np.concatenate([[0], np.cumsum(part == _GAP[0])])
        whole = gaps[length:] == gaps[:-length]
        starts = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])]))
        counts = np.diff(np.append(starts, len(least)))
        starts, counts = starts[whole[starts]], counts[whole[starts]]
        found.append((hashes[(least[starts] & np.uint64(2**18 - 1)).astype(np.int64)], starts + first, counts))
    return tuple(map(np.concatenate, zip(*found, strict=True))) if found else (np.empty(0, np.uint64), *np.empty((2, 0), np.int64))


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """The texts (last column) in lists of about :data:`_PIECE` bytes, each with the place of its first text."""
    held, size, first = [], 0, 0
    for k, text in enumerate(batch.column(batch.num_columns - 1)):
        held.append(text.as_py())
        size += len(held[-1])
        if size >= _PIECE:
            yield first, held
            held, size, first = [], 0, k + 1
    yield first, held


def _anchored(texts: DataFrame, length: int, with_text: bool) -> DataFrame:
    """The runs of all texts: ``anchor`` and ``doc_id``; ``with_text`` adds the hash of the ``run``, ``text_key`` and ``place``.

    ``place`` holds where the run starts, times ``length``, plus its number of windows, which is always smaller.
    One number takes less room on its way than two.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, held in _pieces(batch):
                data = _GAP.join(held)
                anchors, starts, counts = runs(np.frombuffer(data, np.uint8), length)
                begins = np.cumsum([0, *(len(t) + 1 for t in held)])[:-1]
                row = np.searchsorted(begins, starts, "right") - 1
                columns = {"anchor": pa.array(anchors.view(np.int64)), "doc_id": batch.column(0).take(pa.array(row + first))}
                if with_text:
                    ends = (starts + counts + length - 1).tolist()
                    hashes = (xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends, strict=True))
                    columns |= {"run": pa.array(np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)), "text_key": batch.column(1).take(pa.array(row + first)),
                                "place": pa.array((starts - begins[row]) * length + counts)}
                yield pa.RecordBatch.from_pydict(columns)

    more = ", run long, text_key long, place long" if with_text else ""
    return texts.where("doc_id is not null").mapInArrow(find, "anchor long, doc_id long" + more)


def _cut_out(length: int):
    """The text of each run listed with a document."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, key, listed, text in zip(*batch.columns, strict=True):
                data, listed = text.as_py(), listed.values
                starts, windows = listed.field("start").to_pylist(), listed.field("windows").to_pylist()
                texts = [data[a: a + n + length - 1] for a, n in zip(starts, windows, strict=True)]
                yield pa.RecordBatch.from_arrays([listed.field("anchor"), pa.repeat(doc_id, len(texts)), pa.repeat(key, len(texts)), listed.field("start"),
                                                  listed.field("windows"), pa.array(texts, pa.binary())], names=["anchor", "doc_id", "text_key", "start", "windows", "piece"])
    return cut


def _with_text(texts: DataFrame, runs: DataFrame, columns: list[str], how: str) -> DataFrame:
    """The texts, each with the list of its ``runs``."""
    listed = runs.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.collect_list(F.struct(*columns)).alias("runs"))
    return texts.join(listed, (F.col("doc_id") == F.col("_id")) & (F.col("text_key") == F.col("_key")), how).select("doc_id", "text_key", "runs", "text")


def repeated_windows(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Windows that also start in a document with a smaller ``doc_id``: ``doc_id``, ``text_key``, and ``windows`` of them from ``start`` on.

    ``texts`` has ``doc_id``, ``text_key``, which tells apart rows that repeat a ``doc_id``, and ``text`` as bytes.
    """
    # First digit: anchors in more than one document.
    shared = (_anchored(texts, length, False).groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
              .where("least != most").select("anchor"))
    live = stored(_anchored(texts, length, True).join(stored(shared, "shared-anchors"), "anchor").select(
        "anchor", "doc_id", "run", "text_key", F.floor(F.col("place") / length).cast("int").alias("start"), (F.col("place") % length).cast("int").alias("windows")), "shared-runs")
    # Second digit: runs as a whole. Those left in their first document may still hold windows of other runs.
    kinds = live.groupBy("anchor", "run").agg(F.min("doc_id").alias("least"))
    several = kinds.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("several"))
    sorted_out = stored(live.join(kinds.join(several, "anchor"), ["anchor", "run"]).where("doc_id > least or several")
                        .select("anchor", "doc_id", "text_key", "start", "windows", (F.col("doc_id") > F.col("least")).alias("repeated")), "sorted-runs")
    # Last digit: the windows themselves, sorted among those with the same anchor.
    pieces = (_with_text(texts, sorted_out.where("not repeated"), ["anchor", "start", "windows"], "inner")
              .mapInArrow(_cut_out(length), "anchor long, doc_id long, text_key long, start int, windows int, piece binary").repartition("anchor"))
    windows = pieces.select("anchor", "doc_id", "text_key", "start", "piece", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("k")).select(
        "anchor", F.xxhash64(F.substring("piece", F.col("k") + 1, F.lit(length))).alias("window"), "doc_id", "text_key", (F.col("start") + F.col("k")).alias("start"))
    first = F.min("doc_id").over(Window.partitionBy("anchor", "window"))
    single = windows.withColumn("least", first).where("doc_id > least").select("doc_id", "text_key", "start", F.lit(1).alias("windows"))
    return sorted_out.where("repeated").select("doc_id", "text_key", "start", "windows").union(stored(single, "repeated-windows"))


def _kept(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, spans = [], [], [], []
            for listed, text in zip(batch.column(2), batch.column(3), strict=True):
                data = text.as_py()
                gone = np.zeros(len(data) + 1, np.int32)
                if listed.is_valid:
                    start = listed.values.field("start").to_numpy()
                    np.add.at(gone, start, 1)
                    np.add.at(gone, start + listed.values.field("windows").to_numpy() + length - 1, -1)
                gone = np.cumsum(gone) > 0
                kept.append(np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes() if gone.any() else data)
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return cut


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte that lies in a window of ``length`` bytes (20 or more) found in a document with a smaller ``doc_id``.

    Texts are compared as UTF-8, and as they are before anything is removed. Returns per row ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and ``kept``, the remaining bytes, which may begin or
    end within a character. Null text counts as empty. Rows with a null ``doc_id`` take no part and stay whole;
    rows that repeat a ``doc_id`` are not compared with each other. Other columns are ignored.
    """
    ids = docs.where("doc_id is not null").groupBy("doc_id").count()
    key = F.lit(0).cast("long") if ids.where("count > 1").isEmpty() else text_key()
    texts = docs.select("doc_id", key.alias("text_key"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return _with_text(texts, repeated_windows(texts, length), ["start", "windows"], "left").mapInArrow(
        _kept(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
