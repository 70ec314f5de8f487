"""Byte-level BPE: texts to token ids and back, by the ranks of an existing vocabulary.

The text is split into words by a pattern, and the bytes of each distinct word are merged pair
by pair, lowest rank first. Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How the vocabulary's words are split off a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: A task remembers the tokens of so many distinct words before it starts anew.
REMEMBERED = 300_000


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The rank of each token of a vocabulary file: base64 bytes and a number on each line."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of one word.

    ``stop[i]`` is where the piece that starts at ``i`` ends, 0 once it was merged into the
    one before it. The heap holds the joined pairs by rank, then position, so a long word
    takes time in proportion to its length times the logarithm of that.
    """
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    stop, before = list(range(1, n + 1)), list(range(-1, n))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(word[i: i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = stop[i]
        if not middle or middle >= n or stop[middle] != end:
            continue  # one of its pieces has been merged meanwhile
        stop[i], stop[middle] = end, 0
        if end < n:
            before[end] = i
            if (rank := ranks.get(word[i: stop[end]])) is not None:
                heapq.heappush(heap, (rank, i, stop[end]))
        if i and (rank := ranks.get(word[before[i]: end])) is not None:
            heapq.heappush(heap, (rank, before[i], end))
    tokens, i = [], 0
    while i < n:
        tokens.append(ranks[word[i: stop[i]]])
        i = stop[i]
    return tokens


class _Known(dict):
    """Tokens by word, merged when first asked for."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> list[int]:
        self[word] = tokens = merge(word.encode("utf-8", "surrogatepass"), self.ranks)
        return tokens


def _lists(rows: Iterator[np.ndarray], kind: pa.DataType) -> pa.Array:
    rows = list(rows)
    offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *rows]), kind))


def encode(docs: DataFrame, keep: list[str], ranks_path: str | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``ids``, the tokens of the whole ``text``.

    Null text counts as empty and has no tokens. Text that spells a special token is ordinary text.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = regex.compile(PATTERN).findall, _Known(ranks.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, rows = batch.slice(start, 256), []
                for text in part.column(len(keep)):
                    words = split(text.as_py() or "")
                    rows.append(np.fromiter(chain.from_iterable(map(known.__getitem__, words)), np.int32))
                    if len(known) > REMEMBERED:
                        known.clear()
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], _lists(rows, pa.int32())], names=[*keep, "ids"])

    fields = [docs.schema[c] for c in keep] + [T.StructField("ids", T.ArrayType(T.IntegerType(), False))]
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(run, T.StructType(fields))


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``bytes``, the text that the column ``ids`` stands for in UTF-8; null ids stand for no text."""
    ranks = read_ranks(ranks_path)
    tokens = encoded.sparkSession.sparkContext.broadcast([t for t, _ in sorted(ranks.items(), key=lambda item: item[1])])
    names = encoded.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = tokens.value.__getitem__
        for batch in batches:
            ids = batch.column(names.index("ids"))
            texts = [b"".join(map(piece, row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else ())) for row in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*names, "bytes"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("bytes", T.BinaryType())]))
