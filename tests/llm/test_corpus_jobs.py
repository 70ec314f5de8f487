"""The corpus jobs over whole tables, compared with plain Python versions."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from voxstar.llm import fill_in_middle, jobs, repeated_passages, source_divergence

TABLES = ["sf0.001", "odd"]


def sha(data) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else bytes(data)).hexdigest()


def documents(spark, data_root, tables) -> list:
    return spark.read.parquet(os.path.join(data_root, tables, "documents.parquet")).collect()


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """A table made up for the tests: shared passages, null and empty cells, marks, long lines, a repeated id and other columns."""
    passage = "a passage of more than fifty bytes which several documents share, é included. "
    texts = [None, "", passage, "x" + passage + "y", "x" + passage[:60], passage[10:] + passage, "z" * 3000, "z" * 200, "one\n\ntwo <S> three", "a\nb\nc", "\n" * 40, "word " * 20_000,
             "long line " * 3000 + "\nend", passage[30:] + "q" + passage[:-25]]
    rows = [(k, t, "en" if k % 4 else None, "s" + str(k % 3) if k % 5 else None, 3) for k, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    rows += [rows[3], (5, "another text with " + passage, "en", "s1", None), (None, passage, "en", "s9", None), (None, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, windows int").write.parquet(folder + "/documents.parquet")
    return os.path.split(folder)


def folders(data_root, made_up) -> list[tuple[str, str]]:
    return [(data_root, name) for name in TABLES] + [made_up]


def rearranged(doc_id, text) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha(f"7:{'' if doc_id is None else doc_id}")
    h1, h2, _, h4 = (int(digest[8 * k: 8 * k + 8], 16) for k in range(4))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return doc_id, len(lines), "plain", None, None, sha(text), sha(text)
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h4 % 100 < 50 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc_id, len(lines), form, len(prefix), len(middle), sha(output), sha(text)


def test_rearranged_documents(spark, data_root, made_up):
    for root, name in folders(data_root, made_up):
        got = jobs.fill_in_middle_examples(spark, os.path.join(root, name)).collect()
        assert Counter(map(tuple, got)) == Counter(rearranged(d.doc_id, d.text) for d in documents(spark, root, name))


def test_share_of_rearranged_texts(spark):
    docs = spark.createDataFrame([(k, "a\nb\nc\nd") for k in range(400)], "doc_id long, text string")
    forms = Counter(r.form for r in fill_in_middle.fill_in_middle(docs, percent=50, spm_percent=0).collect())
    assert set(forms) == {"plain", "psm"} and 150 < forms["plain"] < 250


def without_passages(docs: list, length: int = 50) -> Counter:
    first = {}
    for d in docs:
        data = (d.text or "").encode()
        if d.doc_id is not None:
            for k in range(len(data) - length + 1):
                window = data[k: k + length]
                first[window] = min(first.get(window, d.doc_id), d.doc_id)
    found = Counter()
    for d in docs:
        data = (d.text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if d.doc_id is not None and first[data[k: k + length]] < d.doc_id:
                gone[k: k + length] = b"\1" * length
        found[d.doc_id, len(data), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(b for b, g in zip(data, gone, strict=True) if not g))] += 1
    return found


def test_documents_without_repeated_passages(spark, data_root, made_up):
    for root, name in folders(data_root, made_up):
        got = jobs.repeated_passage_removal(spark, os.path.join(root, name)).collect()
        assert Counter(map(tuple, got)) == without_passages(documents(spark, root, name))


@pytest.mark.parametrize("length", [20, 33])
def test_passages_of_other_lengths(spark, made_up, length):
    docs = spark.read.parquet(os.path.join(*made_up, "documents.parquet"))
    got = repeated_passages.drop_repeated_passages(docs, length).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert Counter(map(tuple, got)) == without_passages(docs.collect(), length)


def audited(docs: list, min_docs: int = 10, top: int = 10) -> Counter:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for d in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (d.text or "").translate(lower))
        counts[d.lang or "", d.source or ""].update(terms)
        holders[d.lang or ""].update(set(terms))
    rows = Counter()
    for lang, found in holders.items():
        kept = [t for t, n in found.items() if n >= min_docs]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        whole = sum(groups.values(), Counter())

        def shares(group):
            total = sum(group[t] for t in kept)
            return {t: 1 + 10**9 * (group[t] + 2) // (total + 2 * len(kept)) for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(c) for s, c in groups.items()}, shares(whole)
        for s in groups:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            marks = [(-apart(p[s][t], q[t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                rows.update((lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(items, 1))
    return rows


def test_audited_sources(spark, data_root, made_up):
    for root, name in folders(data_root, made_up):
        got = jobs.source_vocabulary_audit(spark, os.path.join(root, name)).collect()
        assert Counter(map(tuple, got)) == audited(documents(spark, root, name))


def test_sums_over_slices_of_terms(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    shares, sources = source_divergence.term_shares(docs, 2)
    got = source_divergence.divergence(shares, sources, slice_size=50).collect()
    expected = {(r[0], r[1], r[3], r[4]) for r in audited(docs.collect(), 2) if r[2] == "pair"}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_empty_tables(spark, made_up):
    none = spark.read.parquet(os.path.join(*made_up, "documents.parquet")).where("false")
    for operator in (fill_in_middle.fill_in_middle, repeated_passages.drop_repeated_passages, source_divergence.audit_sources):
        assert operator(none).count() == 0
