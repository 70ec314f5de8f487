"""Score texts with a language model learned from the corpus: context-tree weighting.

Each byte is predicted bit by bit. For every bit there is a tree of contexts, from no context to
the last :data:`DEPTH` bytes, and each context has a Krichevsky-Trofimov estimate from the bits
that followed it. A context's weight says how much better its own estimate did on the training
texts than those of its longer contexts; mixing all depths by these weights gives the
probability of the next bit, and so a code length for each byte.

Contexts are counted over all training texts, and all of them take part. No task holds the whole
tree: the contexts that end in the same :data:`NEAR` bytes are weighed together, and only the
shorter ones, of which there are few in any corpus, are known to all tasks. Texts are scored in
chunks, each joined with the probabilities of the bytes that occur in it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

DEPTH = 5
#: Contexts of this length and longer ones are weighed apart from the shorter ones.
NEAR = 3
#: Counts of so many of the most frequent words go along with each task; others are looked up by a join.
FREQUENT_WORDS = 200_000
_END = 255  # no byte of UTF-8: stands before each text and ends it
_PIECE = 4_000_000
_SCORED = 1_000_000
_REMEMBERED = 100_000
_CHUNK = 32_000_000
_GRAMS = 250_000
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def lowered(text: str | None) -> bytes:
    """UTF-8 bytes of a text with ``A``-``Z`` lower-cased; null counts as empty."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LOWER)


def codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each byte and end of the texts, with the bytes before it; and where each text starts.

    The lowest 8 bits are the byte itself, the next 8 the one before it, and so on.
    """
    gap = bytes([_END]) * DEPTH
    data = np.frombuffer(gap + b"".join(t + gap for t in texts), np.uint8)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
    chosen = data != _END
    ends = np.cumsum([DEPTH + len(t) for t in texts])
    chosen[ends] = True
    wide = data.astype(np.uint64)
    found = wide.copy()
    for k in range(1, DEPTH + 1):
        found[k:] |= wide[:-k] << np.uint64(8 * k)
    return found[chosen], starts


def _pieces(texts: Iterator[tuple], enough: int) -> Iterator[list[tuple]]:
    """Rows whose last field is a text's bytes, in lists of about ``enough`` bytes."""
    held, size = [], 0
    for row in texts:
        held.append(row)
        size += len(row[-1])
        if size >= enough:
            yield held
            held, size = [], 0
    if held:
        yield held


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        ends = size + np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(first + ends // _CHUNK), *batch.columns], names=["chunk", "doc_id", "held_out", "text"])
        size = int(ends[-1]) if len(ends) else size


def word_key(word: bytes) -> int:
    """A 64-bit key of a word; the end of a text is the empty word."""
    return xxhash.xxh64_intdigest(word) - 2**63


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((chunk.as_py(), held.as_py(), lowered(text.as_py())) for batch in batches for chunk, held, text in zip(*batch.columns, strict=True))
    for chunk, own in groupby(rows, lambda row: row[0]):
        words, keys, counts = Counter(), [], []
        for piece in _pieces(own, _PIECE):
            for held_out in (False, True):
                texts = [text for _, held, text in piece if held == held_out]
                if not texts:
                    continue
                found, n = np.unique(codes(texts)[0], return_counts=True)
                keys.append(found)
                counts.append(n * (not held_out))
                if not held_out:
                    words[b""] += len(texts)
                    for text in texts:
                        words.update(text.split())
        found, n = _summed(keys, counts)
        both = np.concatenate([found.astype(np.int64), np.fromiter(map(word_key, words), np.int64, len(words))])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(both)) >= len(found)), pa.array(np.full(len(both), chunk)), pa.array(both),
                                          pa.array(np.concatenate([n, np.fromiter(words.values(), np.int64, len(words))]))], names=["is_word", "chunk", "key", "n"])


def count(texts: DataFrame) -> DataFrame:
    """How often each word (``is_word``) and each byte after its context occurs in the training texts of each ``chunk``.

    Bytes that occur after their context only in texts that are ``held_out`` count 0.
    """
    return texts.select("chunk", "held_out", "text").mapInArrow(_count, "is_word boolean, chunk long, key long, n long")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x of 0.5 or more, by Stirling's series at x + 6."""
    y, product = x + 6, x
    for k in range(1, 6):
        product = product * (x + k)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(product)


def _bits(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the 8 bits of each byte, a row each: the context with the bits before, and whether the bit is 1."""
    byte, bit = grams & np.uint64(255), np.arange(8, dtype=np.uint64)[:, None]
    return grams - byte | np.uint64(1) << bit | byte >> np.uint64(8) - bit, (byte >> np.uint64(7) - bit & np.uint64(1)).astype(bool)


def _weigh(keys: np.ndarray, ones: np.ndarray, zeros: np.ndarray, longer: np.ndarray | None, depths: range) -> tuple[tuple, list[tuple]]:
    """Weigh contexts from the longest of ``depths`` to the shortest.

    ``longer`` is the logarithmic probability by contexts longer than these. Returns the shortest contexts
    with their ``ones``, ``zeros`` and logarithmic probability, and for each depth where the contexts before
    it are found, whether they occur in training texts, their estimate for a 1, and its share.
    """
    levels = []
    for depth in depths:
        keys, at = np.unique(keys & np.uint64(2 ** (8 * depth + 8) - 1), return_inverse=True)
        ones, zeros = np.bincount(at, ones, len(keys)), np.bincount(at, zeros, len(keys))
        weighted = estimate = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)
        share = np.ones(len(keys))
        if longer is not None:
            longer = np.bincount(at, longer, len(keys))
            share = 1 / (1 + np.exp(np.minimum(longer - estimate, 700)))
            weighted = np.logaddexp(estimate, longer) - math.log(2)
        levels.append((at, ones + zeros > 0, (ones + 0.5) / (ones + zeros + 1), share))
        longer = weighted
    return (keys, ones, zeros, longer), levels


def _mixed(levels: list[tuple], unknown: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Predictions mixed from the shortest contexts to the longest: the sum so far, the share left, and the last estimate.

    Contexts that do not occur in training texts predict as the next shorter ones, the shortest as ``unknown``.
    """
    n = len(levels[-1][1])
    total, left, last = np.zeros(n), np.ones(n), np.full(n, unknown)
    for at, seen, one, share in reversed(levels):
        total = np.where(seen, total + left * share * one, total)
        left, last = np.where(seen, left * (1 - share), left), np.where(seen, one, last)
        total, left, last = total[at], left[at], last[at]
    return total, left, last


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and counts of sorted groups, about :data:`_GRAMS` at a time and no group in two parts."""
    held, size, enough = [], 0, _GRAMS
    for batch in batches:
        held.append([column.to_numpy() for column in batch.columns])
        size += batch.num_rows
        if size >= enough:
            groups, keys, counts = map(np.concatenate, zip(*held, strict=True))
            end = int(np.searchsorted(groups, groups[-1]))
            if end:
                yield keys[:end].astype(np.uint64), counts[:end]
            held, size = [[groups[end:], keys[end:], counts[end:]]], size - end
            enough = max(_GRAMS, 2 * size)
    if size:
        _, keys, counts = map(np.concatenate, zip(*held, strict=True))
        yield keys.astype(np.uint64), counts


def _weigh_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "bits", "ones", "zeros", "longer"]
    for grams, counts in _whole_groups(batches):
        nodes, is_one = _bits(grams)
        (keys, *sums), levels = _weigh(nodes.ravel(), (is_one * counts).ravel(), (~is_one * counts).ravel(), None, range(DEPTH, NEAR - 1, -1))
        total, left, last = _mixed(levels, math.nan)
        one = (total + left * last).reshape(nodes.shape)
        bits = np.where(is_one, one, 1 - one).astype(np.float32).T.ravel()
        none = pa.nulls(len(grams), pa.float64())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(bits) + 1, 8, dtype=np.int32)), pa.array(bits))
        yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), lists, none, none, none], names=names)
        shorter, at = np.unique(keys & np.uint64(2 ** (8 * NEAR) - 1), return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(shorter.astype(np.int64)), pa.nulls(len(shorter), pa.list_(pa.float32())),
                                          *[pa.array(np.bincount(at, x, len(shorter))) for x in sums]], names=names)


def log_probabilities(counts: DataFrame) -> DataFrame:
    """log10 of the probability (``log``) of each byte after the bytes before it, ``key``, learned from how often (``n``) each occurs."""
    group = F.expr(f"shiftright(key, 8) & {2 ** (8 * NEAR) - 1}").alias("group")
    counts = counts.groupBy("key").agg(F.sum("n").alias("n")).select(group, "key", "n").repartition("group").sortWithinPartitions("group")
    weighed = stored(counts.mapInArrow(_weigh_long, "key long, bits array<float>, ones double, zeros double, longer double"), "contexts")
    short = (weighed.where("bits is null").groupBy("key").agg(*[F.sum(c).alias(c) for c in ("ones", "zeros", "longer")])
             .toArrow().sort_by("key"))
    # Keys of two bytes and the bits of a third: at most 2**24, however large the corpus.
    keys, *sums = [short.column(c).to_numpy() for c in ("key", "ones", "zeros", "longer")]
    keys = keys.astype(np.uint64)
    shared = counts.sparkSession.sparkContext.broadcast((keys, *_mixed(_weigh(keys, *sums, range(NEAR - 1, -1, -1))[1], 0.5)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, total, left, last = shared.value
        for batch in batches:
            nodes, is_one = _bits(batch.column(0).to_numpy().astype(np.uint64))
            at = np.searchsorted(keys, nodes & np.uint64(2 ** (8 * NEAR) - 1))
            longer = batch.column(1).flatten().to_numpy().reshape(-1, 8).T.astype(float)
            longer = np.where(np.isnan(longer), np.where(is_one, last[at], 1 - last[at]), longer)
            found = np.where(is_one, total[at], 1 - left[at] - total[at]) + left[at] * longer
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.log10(np.clip(found, 1e-9, 1 - 1e-9)).sum(axis=0).astype(np.float32))], names=["key", "log"])

    return weighed.where("bits is not null").select("key", "bits").mapInArrow(run, "key long, log float")


class _Scores:
    """log10 probabilities of bytes after their contexts, found by a hashed place or else by search."""

    BITS = 21

    def __init__(self, keys: np.ndarray, logs: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.logs = keys[order], logs[order]
        self.at = np.zeros(2**self.BITS, np.int32)
        self.at[self._places(self.keys)] = np.arange(len(keys), dtype=np.int32)

    def _places(self, grams: np.ndarray) -> np.ndarray:
        return (grams * _MIX >> np.uint64(64 - self.BITS)).astype(np.int64)

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        at = self.at[self._places(grams)]
        others = np.flatnonzero(self.keys[at] != grams)
        at[others] = np.searchsorted(self.keys, grams[others])
        return self.logs[at].astype(float)


class _Words(dict):
    """log10(count + 1) of words, or -1 for those that are not among the frequent ones."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray) -> None:
        super().__init__()
        self.keys_, self.logs = keys, np.log10(counts + 1.0)

    def __missing__(self, word: bytes) -> float:
        key = word_key(word)
        at = np.searchsorted(self.keys_, key)
        found = float(self.logs[at]) if at < len(self.keys_) and self.keys_[at] == key else -1.0
        if len(self) > _REMEMBERED:
            self.clear()
        self[word] = found
        return found


def score(docs: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows of ``docs`` that are not ``held_out`` and score all of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (of them those
    in training texts), ``train_tokens``, ``base_score`` (log10 probability by the frequency of
    words, with one added to each count), ``score`` (log10 probability of the text by context-tree
    weighting), and ``bits_per_byte``, its code length by bytes, the end included. Null text counts
    as empty, a null ``held_out`` as false; each repeated row is scored. Without training texts every
    bit has probability one half.
    """
    spark = docs.sparkSession
    held_out = F.coalesce(held_out, F.lit(False))
    texts = stored(docs.select("doc_id", held_out.alias("held_out"), "text")
                   .mapInArrow(_chunked, "chunk long, doc_id long, held_out boolean, text string"), "chunks", compression="zstd")
    counts = stored(count(texts), "counts")
    words = stored(counts.where("is_word").groupBy("key").agg(F.sum("n").alias("n")), "words")
    grams = counts.where("not is_word").select("chunk", "key", "n")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    frequent = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast((frequent.column("key").to_numpy(), frequent.column("n").to_numpy()))
    names = ["doc_id", "held_out", "n_tokens", "frequent", "logs", "score", "bits_per_byte", "rare"]
    kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]

    def run(own: pa.Table, found: pa.Table) -> pa.Table:
        scores, known = _Scores(found.column("key").to_numpy().astype(np.uint64), found.column("log").to_numpy()), _Words(*shared.value)
        rows = ((doc_id.as_py(), held.as_py(), lowered(text.as_py())) for doc_id, held, text in zip(*map(own.column, ("doc_id", "held_out", "text")), strict=True))
        scored = []
        for piece in _pieces(rows, _SCORED):
            texts = [row[-1] for row in piece]
            found, starts = codes(texts)
            sums = np.add.reduceat(scores(found), starts)
            base, n_tokens, n_known, rare = [], [], [], []
            for text in texts:
                words = [*text.split(), b""]
                logs = np.fromiter(map(known.__getitem__, words), float, len(words))
                missing = np.flatnonzero(logs < 0)
                base.append(float(logs.sum()) + len(missing))
                n_tokens.append(len(words))
                n_known.append(len(words) - len(missing))
                rare.append([word_key(words[k]) for k in missing])
            columns = [[r[0] for r in piece], [r[1] for r in piece], n_tokens, n_known, base, sums, -sums * math.log2(10) / [len(t) + 1 for t in texts], rare]
            scored.append(pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names))
        return pa.Table.from_batches(scored, pa.schema(list(zip(names, kinds, strict=True))))

    logs = grams.select("chunk", "key").join(log_probabilities(grams), "key")
    scored = texts.groupBy("chunk").cogroup(logs.groupBy("chunk")).applyInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, frequent long, logs double, score double, bits_per_byte double, rare array<long>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    others = (scored.select("row", F.explode("rare").alias("key")).join(words, "key")
              .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count(F.lit(1)).alias("known")))
    logs = F.col("logs") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * math.log10(total["n"] + total["v"] + 1)
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total["n"]).cast("long").alias("train_tokens"), logs.alias("base_score"), "score", "bits_per_byte")
