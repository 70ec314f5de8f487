"""Near-duplicate documents: MinHash signatures, then exact Jaccard similarity.

Texts are compared by their sets of word 5-grams. Each of :data:`TREES` trees gives a text a
signature of :data:`DEPTH` minimum hashes; texts with a common prefix are candidates. Prefixes have
two fixed lengths: the whole signature finds the closest texts, and the longest prefix with the
wanted recall at the threshold (:func:`shortest_prefix`) finds the others.

A prefix held by many texts is not expanded into all pairs. Its texts are compared with
the most central one. Those which that leaves outside the main class of a prefix are then joined
exactly: two similar sets share one of their rarest 5-grams (:func:`_share_rare_grams`), so even
in a large family of copies a text meets only those it may resemble. The links within a class are
counted last, as sums over blocks of its texts, so no pair becomes a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import spare, stored, text_key

GRAM = 5
TREES = 20
DEPTH = 8
#: The links of a class are counted in blocks of about so many texts, and so many 5-grams.
BLOCK_TEXTS = 1024
BLOCK_GRAMS = 2_000_000
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1, 2**63, TREES * DEPTH, np.uint64) | np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, TREES * DEPTH, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shortest_prefix(threshold: float, recall: float) -> int:
    """The longest prefix by which a pair at the threshold still meets in some tree with probability ``recall``."""
    for length in range(DEPTH, 1, -1):
        if 1 - (1 - threshold**length) ** TREES >= recall:
            return length
    return 1


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(31))) * _MIX
    return codes ^ (codes >> np.uint64(29))


def grams(text: str | None) -> np.ndarray:
    """Sorted 32-bit hashes of the word 5-grams of a text; of all words together if there are fewer, none without words."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(GRAM, len(words))
    total = np.zeros(max(0, len(words) - width + 1) if words else 0, np.uint64)
    for k in range(width):
        total = _mixed(total + codes[k: k + len(total)])
    return np.unique((total >> np.uint64(32)).astype(np.uint32))


def signature(found: np.ndarray, short: int) -> tuple[list[int], list[int]]:
    """For each tree the hashed prefix of ``short`` minimum hashes, and that of all."""
    lowest = np.full(TREES * DEPTH, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 2048):
        part = found[start: start + 2048].astype(np.uint64)
        lowest = np.minimum(lowest, ((part[None, :] * _FACTORS[:, None] + _OFFSETS[:, None]) >> np.uint64(24)).min(axis=1))
    trees, key, keys = lowest.reshape(TREES, DEPTH), np.arange(TREES, dtype=np.uint64), {}
    for k in range(DEPTH):
        key = _mixed(key + trees[:, k])
        keys[k + 1] = key.astype(np.int64).tolist()
    return keys[short], keys[DEPTH]


def _signed(short: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, prefixes = [], []
            for text in batch.column(2):
                found = grams(text.as_py())
                nodes.append(xxhash.xxh64_intdigest(found.tobytes()) - 2**63)
                prefixes.append([k for keys in signature(found, short) for k in keys] if len(found) else [])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(nodes, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
                                             names=["doc_id", "text_key", "node", "prefixes"])
    return run


def _grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [grams(t.as_py()).view(np.int32) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["node", "grams"])


def _jaccard(threshold: float):
    """Similarity of two sets; 0 for those of too different sizes to reach ``threshold``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one, other = one.values.to_numpy(), other.values.to_numpy()
                total, near = len(one) + len(other), min(len(one), len(other)) >= threshold * max(len(one), len(other)) - 1e-9
                both = total - len(np.unique(np.concatenate([one, other]))) if near else 0
                found.append(both / (total - both) if total else 1.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())], names=["node", "other", "jaccard"])
    return run


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs of nodes whose sets of 5-grams are similar enough."""
    rows = (pairs.join(sets, "node").withColumnRenamed("grams", "one")
            .join(sets.select(F.col("node").alias("other"), F.col("grams").alias("two")), "other")
            .select("node", "other", "one", "two"))
    return rows.mapInArrow(_jaccard(threshold), "node long, other long, jaccard double").where(F.col("jaccard") >= threshold)


def _share_rare_grams(some: DataFrame, all_: DataFrame, threshold: float) -> DataFrame:
    """Pairs of a node of ``some`` and one of ``all_``, in different components, that may be similar enough.

    With their 5-grams in one order, two sets that have ``o`` of them in common share one among the
    first ``size - o + 1`` of each. The order is by frequency, so few sets meet that are not similar.
    ``all_`` has ``node``, ``component`` and ``grams``; ``some`` has ``node``.
    """
    spread = all_.select("node", "component", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    often = spread.groupBy("gram").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    place = Window.partitionBy("node").orderBy("often", "gram")
    # Grams that only one set has come first in its order, but lead nowhere.
    shared = spread.join(often, "gram")
    ranked = shared.withColumn("rank", F.row_number().over(place))
    alone = F.col("size") - F.count(F.lit(1)).over(Window.partitionBy("node"))
    ranked = stored(ranked.withColumn("rank", F.col("rank") + alone).where(F.col("rank") <= F.col("size") - F.ceil(threshold * F.col("size")) + 1), "rare")
    one = ranked.join(some, "node", "left_semi")
    other = ranked.select("gram", *[F.col(c).alias(f"{c}_2") for c in ("node", "component", "size", "rank")])
    common = F.ceil(threshold / (1 + threshold) * (F.col("size") + F.col("size_2")) - 1e-9)
    meet = ((one["gram"] == other["gram"]) & (F.col("component") != F.col("component_2"))
            & (F.col("rank") <= F.col("size") - common + 1) & (F.col("rank_2") <= F.col("size_2") - common + 1))
    return one.join(other, meet).select(F.greatest("node", "node_2").alias("node"), F.least("node", "node_2").alias("other")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of the links ``node``-``other``.

    Alternates two steps that hang each node's neighbours on the smallest of them; the number
    of links never grows, and no node's neighbours are gathered in one place.
    """
    edges = stored(links.select(F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low"))
                   .where("high != low").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
        larger = (both.join(lowest, "node").where("other > node")
                  .select(F.col("other").alias("high"), F.least("node", "lowest").alias("low")).distinct())
        lowest = larger.groupBy("high").agg(F.min("low").alias("lowest"))
        smaller = (larger.join(lowest, "high")
                   .select(F.explode(F.array(F.struct(F.col("high"), F.col("lowest").alias("low")),
                                             F.struct(F.col("low").alias("high"), F.col("lowest").alias("low")))).alias("e"))
                   .select("e.*").where("high != low").distinct())
        edges = stored(smaller, "links")
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == before:
            stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            return stars.union(stars.select("component", "component").distinct())
        before = after


def _linked(docs: DataFrame, threshold: float, recall: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents with their ``node``, the verified links of different texts, and the sets of 5-grams compared."""
    short = shortest_prefix(threshold, recall)
    signed = stored(docs.select("doc_id", text_key().alias("text_key"), "text")
                    .mapInArrow(_signed(short), "doc_id long, text_key long, node long, prefixes array<long>"), "signed")
    texts = signed.groupBy("node").agg(F.first(F.struct("doc_id", "text_key", "prefixes")).alias("t")).select("node", "t.*")
    entries = stored(texts.select("node", "doc_id", "text_key", F.posexplode("prefixes").alias("tree", "prefix")), "prefixes")
    # A prefix is led by the text that meets most others over all trees: the original of its copies.
    crowded = stored(entries.join(entries.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), ["tree", "prefix"]), "crowded")
    meetings = crowded.groupBy("node").agg(F.sum("n").alias("meetings"))
    leaders = (crowded.join(meetings, "node").groupBy("tree", "prefix").agg(F.max(F.struct("meetings", "node")).alias("most"))
               .select("tree", "prefix", F.col("most.node").alias("leader")))
    shared = stored(crowded.drop("n").join(leaders, ["tree", "prefix"]), "shared")

    wanted = shared.select("node", "doc_id", "text_key").distinct()
    sets = stored(docs.select(F.col("doc_id").alias("_id"), text_key().alias("_key"), "text")
                  .join(wanted, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_key") == F.col("text_key")))
                  .select("node", "text").mapInArrow(_grams_of, "node long, grams array<int>"), "grams")
    first = shared.where("node != leader").select("node", F.col("leader").alias("other")).distinct()
    links = stored(_similar(first, sets, threshold), "similar")

    # What the first comparison left apart: prefixes whose texts are not all in one class.
    placed = (shared.where(F.col("tree") < TREES).join(components(links), "node", "left")
              .select("tree", "prefix", "node", F.coalesce("component", "node").alias("component")))
    sizes = placed.groupBy("tree", "prefix", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = (sizes.groupBy("tree", "prefix").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count(F.lit(1)).alias("classes"))
             .where("classes > 1"))
    placed = stored(placed.join(mixed.drop("classes"), ["tree", "prefix"]).groupBy("node", "component")
                    .agg(F.max(F.col("component") != F.col("main")).alias("apart")), "mixed")
    rest = (_share_rare_grams(placed.where("apart").select("node"), placed.join(sets, "node"), threshold)
            .join(first.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")), ["node", "other"], "left_anti"))
    links = stored(links.union(_similar(rest, sets, threshold)).distinct(), "similar")
    return signed, links, sets


def _links_of(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``n_links``: how many others of its ``component`` each node is similar to."""
    def run(group: pa.Table) -> pa.Table:
        nodes, block = group.column("node").to_numpy(), group.column("block").to_numpy()
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        grams = group.column("grams").combine_chunks()
        sizes = grams.value_lengths().to_numpy()
        _, column, often = np.unique(grams.flatten().to_numpy(), return_inverse=True, return_counts=True)
        # Grams of a single text are in no intersection.
        common = often[column] > 1
        owner, column = np.repeat(np.arange(len(nodes)), sizes)[common], (np.cumsum(often > 1) - 1)[column[common]]
        order = np.argsort(column)
        owner, column, n = owner[order], column[order], int((often > 1).sum())
        one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
        both = np.zeros((len(one), len(other)))
        for start in range(0, n, 4096):
            own = slice(*np.searchsorted(column, [start, start + 4096]))
            has = np.zeros((len(nodes), min(4096, n - start)), np.float32)
            has[owner[own], column[own] - start] = 1
            both += has[one] @ has[other].T
        similar = both / (sizes[one][:, None] + sizes[other] - both) >= threshold
        found = np.zeros(len(nodes), np.int64)
        found[one] += similar.sum(axis=1)
        if low == high:
            found -= 1  # itself
        else:
            found[other] += similar.sum(axis=0)
        return pa.table({"node": nodes, "n_links": found})

    sizes = sets.select("node", F.size("grams").alias("size")).distinct()
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_GRAMS)).alias("blocks")
    totals = members.join(sizes, "node").groupBy("component").agg(F.count(F.lit(1)).alias("n"), blocks)
    placed = stored(members.join(totals, "component").withColumn("block", F.pmod("node", "blocks")), "blocks")
    spread = (placed.where("n > 2").join(sets, "node").dropDuplicates(["node"])
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "block", "grams"))
    counted = spread.groupBy("component", "low", "high").applyInArrow(run, "node long, n_links long")
    return (counted.union(placed.where("n = 2").select("node", F.lit(1).cast("long")))
            .groupBy("node").agg(F.sum("n_links").alias("n_links")))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Group documents whose sets of word 5-grams have a Jaccard similarity of ``threshold`` or more.

    Returns one row per document: ``doc_id``, ``text_key``, ``text_id`` (the smallest ``doc_id``
    with the same set of 5-grams), ``class_id`` (the smallest ``doc_id`` that can be reached over
    links) and ``n_links``, to how many different texts of its class its text is similar. Documents
    without words count as copies of each other, and so do rows that repeat a document.
    """
    signed, links, sets = _linked(docs, threshold, recall)
    members = stored(components(links), "members")
    named = (signed.groupBy("node").agg(F.min("doc_id").alias("text_id"))
             .join(members, "node", "left").join(_links_of(members, sets, threshold), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    classes = named.groupBy("component").agg(F.min("text_id").alias("class_id"))
    named = named.join(classes, "component").select("node", "text_id", "class_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    return signed.select("doc_id", "text_key", "node").join(named, "node").select("doc_id", "text_key", "text_id", "class_id", "n_links")


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest ``doc_id`` of each class stays.

    Rows with a null ``doc_id`` stay only in classes without any other; repeated rows become one.
    Different texts under one ``doc_id``, or without any, are different documents.
    """
    signed, links, _ = _linked(docs, threshold, recall)
    id_, key = spare(docs, "_id", "_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    found = (signed.join(components(links), "node", "left").groupBy(F.coalesce("component", "node").alias("component")).agg(first)
             .select(F.col("first.doc_id").alias(id_), F.col("first.text_key").alias(key)))
    kept = docs.join(found, F.col("doc_id").eqNullSafe(F.col(id_)) & (text_key() == F.col(key)))
    return kept.dropDuplicates([id_, key]).select(*[docs[c] for c in docs.columns])
