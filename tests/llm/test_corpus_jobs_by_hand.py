"""The corpus jobs whose results do not depend on a model, compared with plain Python over whole tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import pytest

from voxstar.llm import byte_pairs, jobs, source_mixing

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    rows = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "text").collect()
    found = {r.doc_id: r.text or "" for r in sorted(rows, key=lambda r: r.doc_id)}
    assert len(found) == len(rows)
    return found


def test_fingerprints(spark, folder, texts):
    rows = jobs.document_fingerprints(spark, folder).collect()
    ids = list(texts)
    after = dict(zip(ids, ids[1:] + ids[:1], strict=True))
    edited = {k: t[: len(t) - len(t) // 4] + texts[after[k]][: len(t) // 4] for k, t in texts.items()}
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in rows} == {k: (len(t), sha(edited[k])) for k, t in texts.items()}
    marks = {(texts[r.doc_id], r.fingerprint) for r in rows} | {(edited[r.doc_id], r.edited_fingerprint) for r in rows}
    assert len(marks) == len({t for t, _ in marks}) == len({m for _, m in marks})
    for r in rows:
        assert 0 <= r.near_next <= 1 and (r.near_edited == 1 if edited[r.doc_id] == texts[r.doc_id] else 0 <= r.near_edited < 1)
    long = [r.near_edited for r in rows if r.n_chars > 200]
    assert sum(long) / len(long) > 0.5 > 0.2 > sum(r.near_next for r in rows) / len(rows)


def test_shared_lines(spark, folder, texts):
    strip = " \t\n\x0b\x0c\r"
    key = lambda line: line.strip(strip).translate(LOWER)
    holders = defaultdict(set)
    for k, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(k)
    expected = {}
    for k, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3 or max(holders[key(line)]) == k]
        expected[k] = len(lines), len(lines) - len(kept), sha("\n".join(kept))
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in jobs.shared_line_removal(spark, folder).collect()} == expected


def test_text_statistics(spark, folder, texts):
    rows = jobs.document_quality(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k: k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_classes_of_near_duplicates(spark, folder, texts):
    sets = defaultdict(list)
    for k, text in texts.items():
        words = WORD.findall(text)
        sets[frozenset(tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4)))].append(k)
    top = {s: min(ids) for s, ids in sets.items()}
    root, links = {k: k for k in top.values()}, Counter()
    for one, other in combinations(sets, 2):
        if min(len(one), len(other)) >= 0.8 * max(len(one), len(other)) and len(one & other) >= 0.8 * len(one | other):
            links.update((top[one], top[other]))
            low, high = sorted((root[top[one]], root[top[other]]))
            root = {k: low if r == high else r for k, r in root.items()}
    expected = {k: (top[s], root[top[s]], links[top[s]]) for s, ids in sets.items() for k in ids}
    assert {r.doc_id: (r.text_id, r.class_id, r.n_links) for r in jobs.near_duplicate_documents(spark, folder).collect()} == expected


def test_tokens_and_their_totals(spark, folder, texts):
    import tiktoken

    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs.read_ranks(), special_tokens={})
    ids = {k: library.encode_ordinary(t) for k, t in texts.items()}
    assert {tuple(r) for r in jobs.token_round_trip(spark, folder).collect()} == {
        (k, len(own), sha(",".join(map(str, own))), sha(texts[k])) for k, own in ids.items()}
    assert {r.n_tokens: r.n_docs for r in jobs.token_length_histogram(spark, folder).collect()} == Counter(map(len, ids.values()))


def test_archived_pages(spark, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(folder + "/pages.parquet").select("page_id", "html").collect()]
    first = {}
    for page_id, data in pages:
        first[data] = min(first.get(data, page_id), page_id)
    revisits = {(k, data) for k, data in pages if len(data) >= 100 and first[data] != k}
    expected = Counter((k, len(data), sha(data), *(("revisit", first[data]) if (k, data) in revisits else ("response", None))) for k, data in pages)
    assert Counter(map(tuple, jobs.page_archive(spark, folder).collect())) == expected


def test_places_in_the_mix(spark, folder, texts):
    docs = spark.read.parquet(folder + "/documents.parquet")
    sources = {r.doc_id: r.source or "" for r in docs.select("doc_id", "source").collect()}
    assert {r.doc_id for r in jobs.source_schedule(spark, folder).collect()} == set(texts)
    # Small blocks, so that sources run out one after another.
    weights = {s: 1 + k % 3 for k, s in enumerate(sorted(set(sources.values())))}
    own, slots = defaultdict(list), defaultdict(set)
    for r in source_mixing.schedule(docs, weights, block_chars=3000).collect():
        assert (r.source, r.size) == (sources[r.doc_id], len(texts[r.doc_id]))
        assert r.block == r.start // 3000 and r.release <= r.slot < r.deadline
        own[r.source].append((r.start, r.size, r.block, r.slot))
        slots[r.slot].add((r.source, r.block))
    assert all(len(blocks) == 1 for blocks in slots.values())
    for rows in own.values():
        rows.sort()
        assert [start for start, *_ in rows] == [0, *accumulate(size for _, size, *_ in rows)][:-1]
        places = sorted({(block, slot) for *_, block, slot in rows})
        assert [slot for _, slot in places] == sorted({slot for _, slot in places})


def test_word_scores_beside_the_language_model(spark, folder, texts):
    tokens = {k: [*WORD.findall(t.translate(LOWER)), None] for k, t in texts.items()}
    held_out = {k: zlib.crc32(str(k).encode()) % 7 == 2 for k in texts}
    counts = Counter(w for k, own in tokens.items() if not held_out[k] for w in own)
    total = sum(counts.values())
    rows = jobs.language_model_scores(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0
