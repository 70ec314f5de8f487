"""How the vocabularies of text sources differ from each other, language by language.

Each source has a smoothed share for every term that its language keeps, in billionths. Two
sources differ by the sum of ``(p - q)**2 / (p + q)`` over all these terms. Most terms are missing in most
sources, where they have the same small share, the source's baseline. Sums are therefore kept per source as a
row over its peers: each of its terms looks up, in an index by term, which peers have it too, and adds
to their places in the row what differs from the baselines. No pair of entries is ever written out.

Terms are dealt out to slices of bounded size, and the rows of all slices are added up.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

UNIT = 1_000_000_000
#: About so many entries (a term in a source) are compared by one task at a time.
SLICE = 200_000
_HELD = 300_000
#: Letters, lower-cased from A to Z, and all bytes beyond ASCII stay; other bytes separate terms.
_TERMS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found, held = defaultdict(lambda: (Counter(), Counter())), 0

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (terms, docs) in found.items():
            names = [b"", *terms]  # the empty term stands for the source itself
            columns = [pa.array([lang] * len(names)), pa.array([source] * len(names)), pa.array(names, pa.binary()).cast(pa.string()),
                       pa.array([0, *terms.values()], pa.int64()), pa.array([0, *map(docs.__getitem__, terms)], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])
        found.clear()

    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            terms, docs = found[lang.as_py(), source.as_py()]
            words = text.as_py().translate(_TERMS).split()
            held -= len(terms)
            terms.update(words)
            docs.update(set(words))
            held += len(terms)
            if held > _HELD:
                yield from flush()
                held = 0
    yield from flush()


def _share(n: str, total: str) -> Column:
    """The smoothed share of a term that occurs ``n`` times among ``total``, in billionths from 1 on."""
    return F.expr(f"1 + cast({UNIT} * cast({n} + 2 as decimal(28, 0)) div ({total} + 2 * kept_terms) as bigint)")


def term_shares(docs: DataFrame, min_docs: int = 10) -> tuple[DataFrame, DataFrame]:
    """Two stored tables: the terms of each source, and the sources.

    The first has ``lang``, ``source``, ``term``, its share there (``p``) and in the whole language (``q``), for terms in
    at least ``min_docs`` documents of the language. The second has ``lang``, ``source``, ``baseline`` (the share of
    a term that the source lacks) and ``kept_terms`` of the language.
    """
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = (rows.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
              .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    term = Window.partitionBy("lang", "term")
    counts = stored(counts.select("lang", "source", "term", "n", F.sum("n").over(term).alias("n_lang"), F.sum("docs").over(term).alias("docs"),
                                  (F.min("source").over(term) == F.col("source")).alias("is_first"))
                    .where((F.col("docs") >= min_docs) | (F.col("term") == "")), "term-counts")
    sources = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if(F.col("is_first") & (F.col("term") != "")).alias("firsts"))
    lang = Window.partitionBy("lang")
    sources = stored(sources.select("lang", "source", "total", F.sum("total").over(lang).alias("total_lang"), F.sum("firsts").over(lang).alias("kept_terms")), "sources")
    shares = counts.where("term != ''").join(sources, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total").alias("p"), _share("n_lang", "total_lang").alias("q"))
    return stored(shares, "term-shares"), sources.select(
        "lang", "source", F.when(F.col("kept_terms") > 0, _share("0", "total")).otherwise(1).alias("baseline"), "kept_terms")


def _apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _rows(terms: pa.Table, names: pa.Array, baseline: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each source its row over all peers: what its own terms add against baselines, and the correction for terms that both have."""
    source, p = pc.index_in(terms.column("source"), names).to_numpy(), terms.column("p").to_numpy()
    term = terms.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.argsort(term, kind="stable")
    term, source, p = term[order], source[order], p[order]
    starts = np.searchsorted(term, np.arange(term.max(initial=-1) + 2))
    for own in range(len(names)):
        mine, low = np.flatnonzero(source == own), _apart(baseline[own], baseline)
        alone, both = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
        for value, times in zip(*np.unique(p[mine], return_counts=True), strict=True):
            alone += times * (_apart(value, baseline) - low)
        # The places in the index of all entries that share a term with this source.
        sizes = starts[term[mine] + 1] - starts[term[mine]]
        places = np.arange(sizes.sum()) + np.repeat(starts[term[mine]] - np.cumsum(sizes) + sizes, sizes)
        peer, here, there = source[places], np.repeat(p[mine], sizes), p[places]
        np.add.at(both, peer, _apart(here, there) - _apart(here, baseline[peer]) - _apart(baseline[own], there) + low[peer])
        yield own, alone, both


def divergence(shares: DataFrame, sources: DataFrame, slice_size: int = SLICE) -> DataFrame:
    """``lang``, ``source``, ``item`` (each other source of the language) and ``value``, how far the two are apart."""
    slices = max(1, -(-shares.count() // slice_size))
    dealt = shares.select("lang", F.pmod(F.xxhash64("term"), F.lit(slices)).alias("slice"), "source", "term", "p")
    peers = sources.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<long>")))

    def run(key: tuple, terms: pa.Table, peers: pa.Table) -> pa.Table:
        names = peers.column("source").combine_chunks()
        parts = [pa.table({"lang": pa.repeat(key[0], len(names)), "source": pa.repeat(names[own], len(names)), "item": names, "alone": alone, "both": both})
                 for own, alone, both in _rows(terms, names, peers.column("baseline").to_numpy())]
        return pa.concat_tables(parts)

    added = dealt.groupBy("lang", "slice").cogroup(peers.groupBy("lang", "slice")).applyInArrow(
        run, "lang string, source string, item string, alone long, both long").where("source != item")
    ways = F.explode(F.array(F.struct("source", "item", (F.col("alone") + F.col("both")).alias("value")),
                             F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("alone").alias("value"))))
    sums = added.select("lang", ways.alias("way")).groupBy("lang", "way.source", "way.item").agg(F.sum("way.value").alias("value"))
    low = sources.select("lang", "source", "baseline", "kept_terms")
    other = sources.select("lang", F.col("source").alias("item"), F.col("baseline").alias("other"))
    base = F.expr("(baseline - other) * (baseline - other) div (baseline + other) * kept_terms")
    return sums.join(low, ["lang", "source"]).join(other, ["lang", "item"]).select("lang", "source", "item", (F.col("value") + base).alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each source.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, the largest value first, ties by item).
    In part ``pair`` the items are all other sources of the language. In part ``term`` they are the ``top_terms`` terms
    that are more frequent in the source than in the language as a whole, by how far the two shares are apart.

    Null text, language and source count as empty; repeated rows count again. A source without
    kept terms has pairs only, a language with one source has none, and an empty table gives an
    empty result. Other columns are ignored.
    """
    shares, sources = term_shares(docs, min_docs)
    pairs = divergence(shares, sources).withColumn("part", F.lit("pair"))
    marks = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"), F.lit("term").alias("part"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", F.row_number().over(best)).select(columns)
            .union(marks.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms).select(columns)))
