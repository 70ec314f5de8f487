"""Corpus operators on small rows, compared with plain Python versions; odd rows included."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxstar.llm import byte_pairs, fingerprints, language_model, line_dedup, near_duplicates, repeated_passages
from voxstar.llm import quality_classifier, quality_rules, source_mixing, token_lengths, weak_labels, web_archive
from voxstar.session import work_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long"


def prose(seed: int, words: int = 60) -> str:
    """Invented sentences, made up for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ke", "lo", "mi", "tu"]) for _ in range(rng.randint(1, 4))) + ("." if k % 9 == 8 else "") for k in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, short, long and repeated rows, a repeated id, and a column whose name operators also use."""
    texts = [None, "", "one", prose(1), prose(1), prose(2), "a\n\n" + prose(3), "é" * 50_000, "x" * 30_000, "! " * 500]
    rows = [(k, t, None if k % 3 else "en", "a" if k % 2 else None, None, 7) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (3, prose(4), None, None, None, None), (None, prose(5), None, "b", 1, 1)], SCHEMA)


@pytest.fixture(scope="module")
def none(odd):
    return odd.where("false")


def test_prefix_hashes_find_common_extensions():
    one, other = fingerprints.PrefixHashes("xxabcdefgh"), fingerprints.PrefixHashes("abcdefzz")
    assert one.common_extension(2, other, 0) == 6
    assert one.same(2, other, 0, 6) and not one.same(2, other, 0, 7)
    assert one.common_extension(0, other, 0) == 0
    assert fingerprints.PrefixHashes(None).n == 0


def test_likeness_follows_what_texts_share():
    text = prose(1, 400)
    marks = [fingerprints.fingerprint(t) for t in (text, text[: len(text) // 2] + prose(9, 400)[: len(text) // 2], "é" + text, "QWRT" * 300)]
    assert fingerprints.likeness(marks[0], marks[0]) == 1
    assert 0.35 < fingerprints.likeness(marks[0], marks[1]) < 0.8
    assert fingerprints.likeness(marks[0], marks[2]) > 0.9
    assert fingerprints.likeness(marks[0], marks[3]) < 0.1


@pytest.mark.parametrize("parts", [1, 4])
def test_each_document_meets_the_next(spark, parts):
    docs = spark.createDataFrame([(k * 3, chr(97 + k) * 8) for k in range(9)], "doc_id long, text string")
    found = {r.doc_id: r.edited_text for r in fingerprints.fingerprint_with_next(docs, parts).collect()}
    assert found == {k * 3: chr(97 + k) * 6 + chr(97 + (k + 1) % 9) * 2 for k in range(9)}


def test_fingerprints_of_odd_rows(odd, none):
    rows = fingerprints.fingerprint_with_next(odd, 3).collect()
    assert len(rows) == 13 and all(0 <= r.near_next <= 1 for r in rows)
    assert len({r.fingerprint for r in rows if r.n_chars == 0}) == 1
    assert fingerprints.fingerprint_with_next(none, 3).count() == 0


def test_shared_lines_stay_in_the_last_document(spark, odd, none):
    line = "This line is long enough to count"
    texts = {1: f"{line}\nown", 2: f" {line.upper()}\t\n{line}", 3: f"x\n{line}\ny\n{line}", 4: "short\nshort", 5: "short", 6: "short"}
    texts |= {7: "\n".join(["k"] * 130 + [line]), 0: None}
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_shared_lines(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert got == {0: ("", 1, 0), 1: ("own", 2, 1), 2: ("", 2, 2), 3: ("x\ny", 4, 2), 4: ("short\nshort", 2, 0), 5: ("short", 1, 0), 6: ("short", 1, 0),
                   7: (texts[7], 131, 0)}
    result = line_dedup.drop_shared_lines(odd)
    assert result.count() == 13 and result.columns == [*odd.columns, "n_lines", "n_dropped"]
    assert line_dedup.drop_shared_lines(none).count() == 0


def test_repeated_windows_are_counted_once():
    words = [f"w{k}" for k in range(12)]
    stats, _ = quality_rules.measure(" ".join([*words, "z", *words[:9], "q"]) + "\nsame #$\nsame #$\n \n ")
    assert stats == {"n_words": 27, "word_chars": sum(map(len, [*words, *words[:9]])) + 2 + 12, "n_symbols": 4, "n_dup_lines": 1, "n_repeat_words": 18}


def test_rules_learn_from_each_other():
    rng = np.random.default_rng(3)
    truth = rng.random(4000) < 0.8
    votes = np.stack([np.where(rng.random(4000) < 0.4, weak_labels.SILENT, np.where(rng.random(4000) < right, truth, ~truth) * 2)
                      for right in (0.95, 0.9, 0.9, 0.85)], axis=1)
    good, _ = weak_labels.fit(votes, np.ones(4000))
    assert ((good > 0.5) == truth).mean() > 0.93
    assert (weak_labels.unpack(np.array([weak_labels.pack(list(v)) for v in votes]), 4) == votes).all()


def test_quality_rules_keep_prose_and_drop_junk(spark, odd, none):
    docs = [(k, prose(k)) for k in range(40)] + [(100 + k, " ".join(w + "###" for w in prose(k).split())) for k in range(8)]
    kept = {r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert kept == set(range(40))
    judged = quality_rules.keep_good(odd)
    assert judged.columns == odd.columns and 0 < judged.count() < 13
    assert quality_rules.keep_good(none).count() == 0


def test_learned_quality_holds_on_other_documents(spark, odd, none):
    make = lambda first: [(first + k, prose(first + k)) for k in range(60)] + [(first + 500 + k, prose(first + k).upper().replace(" ", "!! ")) for k in range(20)]
    weights = quality_classifier.train(spark.createDataFrame(make(0), "doc_id long, text string"))
    scored = quality_classifier.score(spark.createDataFrame(make(1000), "doc_id long, text string"), weights, ["doc_id"]).collect()
    assert all((r.quality > 0.5) == (r.doc_id < 1500) for r in scored)
    assert quality_classifier.score(odd, weights, ["doc_id"]).count() == 13
    assert quality_classifier.classify(none, ["doc_id"]).count() == 0


def test_near_duplicates_equal_all_pairs(spark, odd, none):
    rng, texts = random.Random(5), []
    for family in range(4):
        base = prose(family, 120).split()
        for _ in range(25):
            words = list(base)
            for _ in range(rng.randint(0, 6)):
                words[rng.randrange(120)] = f"new{rng.random()}"
            texts.append(" ".join(words))
    docs = [(k, t) for k, t in enumerate([*texts, texts[7]])]
    sets = [set(near_duplicates.grams(t).tolist()) for _, t in docs]
    group = list(range(len(docs)))
    for a in range(len(docs)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = near_duplicates.near_duplicates(frame).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(group))
    assert {r.doc_id for r in near_duplicates.keep_one_of_each(frame).collect()} == set(group)
    kept = near_duplicates.keep_one_of_each(odd)
    assert kept.columns == odd.columns and near_duplicates.near_duplicates(odd).count() == 13
    assert near_duplicates.keep_one_of_each(none).count() == 0


@pytest.mark.parametrize("block", [1024, 9])
def test_links_are_counted_between_all_texts_of_a_class(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rng, texts = random.Random(8), [prose(70, 120), prose(70, 120) + " end"]
    for _ in range(30):
        words = prose(71, 120).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(120)] = f"new{rng.random()}"
        texts.append(" ".join(words))
    texts = [*dict.fromkeys(texts)]
    sets = [set(near_duplicates.grams(t).tolist()) for t in texts]
    wanted = {k: sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for k, a in enumerate(sets)}
    docs = [*enumerate(texts), (5, texts[5])]
    found = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in found} == wanted and max(wanted.values()) > 9


def test_unrelated_documents_stay_without_ids_of_their_own(spark):
    near = prose(1, 120) + " end"
    docs = [(None, prose(2)), (None, prose(3)), (None, prose(3)), (7, prose(4)), (7, prose(1, 120)), (8, near), (None, near), (9, prose(5))]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [docs[k] for k in (0, 1, 3, 4, 7)]))


def test_prefixes_are_shortened_only_as_needed():
    assert near_duplicates.shortest_prefix(0.8, 0.999) == 5
    assert near_duplicates.shortest_prefix(0.95, 0.999) == 8


def test_tokens_equal_the_library_and_decode_to_the_text(spark, odd, none):
    import tiktoken

    ranks = byte_pairs.read_ranks()
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["".join(rng.choice("abcdeé ß'st漢🙂\n\t0129 <|>") for _ in range(rng.randint(0, 200))) for _ in range(300)]
    texts += ["a" * 3000, "<|endoftext|>", "   x", None, "".join(rng.choice("ethinosar") for _ in range(2000))]
    rows = byte_pairs.decode(byte_pairs.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"])).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text) and bytes(row.bytes).decode() == text
    assert byte_pairs.encode(odd, ["size", "doc_id"]).count() == 13
    assert byte_pairs.encode(none, ["doc_id"]).count() == 0


def test_token_totals_under_every_limit(spark):
    lengths = [0, 3, 3, 5, 5000, 9000, 9000]
    frame = spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens int")
    found = {r.n_tokens: r for r in token_lengths.length_histogram(frame).collect()}
    assert set(found) == set(lengths)
    for limit, row in found.items():
        fits = [n for n in lengths if n <= limit]
        assert (row.n_docs, row.docs_longer, row.docs_within, row.tokens_within) == (lengths.count(limit), 7 - len(fits), len(fits), sum(fits))
        assert row.tokens_truncated == sum(min(n, limit) for n in lengths) and math.isclose(row.share_within, len(fits) / 7)
    assert token_lengths.length_histogram(frame.where("false")).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    page = "<p>" + "same page " * 20 + "</p>"
    rows = [(1, "http://a/\n x", page), (2, None, page), (3, "u", None), (4, "u", "tiny"), (5, "u", "tiny"), (6, "u", "é\r\n\r\n" * 90_000), (7, "v", page), (None, "w", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = work_root(spark, "archive-test")
    index = web_archive.write_archive(pages, folder)
    found = {r.page_id: r for r in web_archive.read_archive(index).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        data, row = (html or "").encode(), found[page_id]
        first = 1 if page_id in (2, 7) else None
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(data), hashlib.sha256(data).hexdigest(), first)
        assert row.record_type == ("revisit" if first else "response") and (first or bytes(row.payload) == data)
    assert {r.page_id for r in web_archive.read_records(index.where("page_id in (4, 6)")).collect()} == {4, 6}
    assert web_archive.read_archive(web_archive.write_archive(pages.where("false"), folder)).count() == 0


def test_sources_stay_within_one_block_of_their_share():
    weights = [5, 3, 1, 1]
    slots = source_mixing.period(weights)
    assert sorted(s for own in slots for s in own) == list(range(10))
    for own, weight in zip(slots, weights, strict=True):
        assert all(abs(sum(s < t for s in own) - t * weight / 10) < 1 for t in range(11))


def test_mixing_places_every_document_once(spark, odd, none):
    docs = spark.createDataFrame([(k, "x" * 10, "big" if k % 4 else "small") for k in range(400)], "doc_id long, text string, source string")
    rows = source_mixing.schedule(docs, {"big": 1, "small": 1}, block_chars=100).orderBy("slot", "start").collect()
    assert len(rows) == 400 and all(r.release <= r.slot < r.deadline for r in rows)
    assert 90 <= sum(r.source == "small" for r in rows[:200]) <= 110
    mixed = source_mixing.mix(odd)
    assert mixed.columns == odd.columns and mixed.count() == 13
    assert mixed.exceptAll(odd).count() == 0
    assert source_mixing.mix(none).count() == 0


def test_context_trees_predict_held_out_text(spark, odd, none):
    # Texts made up of common phrases, so that what precedes a word tells something about it.
    texts = [" ".join(prose(random.Random(k * 1000 + i).randrange(40), 8) for i in range(20)) for k in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = language_model.score(docs, F.col("doc_id") % 6 == 2).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == 120 and len(held) == 20
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    words = [[*language_model.lowered(text).split(), b""] for text in texts]
    seen = [w for k, own in enumerate(words) if k % 6 != 2 for w in own]
    for r in held[:3]:
        base = sum(math.log10((seen.count(w) + 1) / (len(seen) + len(set(seen)) + 1)) for w in words[r.doc_id])
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.train_tokens == len(seen)
    assert language_model.score(odd, F.lit(False)).count() == 13
    assert language_model.score(none, F.lit(None).cast("boolean")).count() == 0


def counted(texts: list[bytes], more: np.ndarray) -> dict[int, int]:
    """How often each byte occurs after its context, and 0 for those in ``more`` that do not."""
    found, counts = np.unique(language_model.codes(texts)[0], return_counts=True)
    return dict.fromkeys(more.tolist(), 0) | dict(zip(found.tolist(), counts.tolist(), strict=True))


def test_probabilities_of_a_byte_sum_to_one(spark):
    for context in (0, 0xFFFFFFFFFF, int.from_bytes(b"arbac", "little")):
        grams = np.uint64(context << 8) + np.arange(256, dtype=np.uint64)
        counts = spark.createDataFrame(list(counted([b"abracadabra", b"abacus"], grams).items()), "key long, n long")
        logs = {r.key: r.log for r in language_model.log_probabilities(counts).collect()}
        assert math.isclose(sum(10 ** logs[g] for g in grams.tolist()), 1, rel_tol=1e-5)


def test_every_context_counts_even_if_seen_once(spark):
    counts = counted([prose(1, 30).encode(), b"seen only once"], language_model.codes([b"seen only twice", b"\xc3\xa9"])[0])
    tree: dict[tuple, list[int]] = {}
    for gram, n in counts.items():
        for bit in range(8):
            for depth in range(language_model.DEPTH + 1):
                place = (bit, (gram & 255) >> (8 - bit), *(gram >> 8 * k & 255 for k in range(1, depth + 1)))
                tree.setdefault(place, [0, 0])[gram >> (7 - bit) & 1] += n
    tree = {place: own for place, own in tree.items() if sum(own)}
    estimate = {p: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi) for p, (a, b) in tree.items()}
    longer, weighted = dict.fromkeys(tree, 0.0), {}
    for place in sorted(tree, key=len, reverse=True):
        deepest = len(place) == language_model.DEPTH + 2
        weighted[place] = estimate[place] if deepest else np.logaddexp(estimate[place], longer[place]) - math.log(2)
        if len(place) > 2:
            longer[place[:-1]] += weighted[place]

    def one(place: tuple, context: list[int]) -> float:
        own = (tree[place][1] + 0.5) / (sum(tree[place]) + 1)
        if not context or (*place, context[0]) not in tree:
            return own
        share = 1 / (1 + math.exp(longer[place] - estimate[place]))
        return share * own + (1 - share) * one((*place, context[0]), context[1:])

    rows = language_model.log_probabilities(spark.createDataFrame(list(counts.items()), "key long, n long")).collect()
    assert len(rows) == len(counts)
    for row in rows:
        log, context = 0.0, [row.key >> 8 * k & 255 for k in range(1, language_model.DEPTH + 1)]
        for bit in range(8):
            place = (bit, (row.key & 255) >> (8 - bit))
            found = one(place, context) if place in tree else 0.5
            log += math.log10(found if row.key >> (7 - bit) & 1 else 1 - found)
        assert math.isclose(row.log, log, rel_tol=1e-4, abs_tol=1e-5)


def test_pipeline_stages_keep_the_columns(spark, odd):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = odd.drop("size")
    for name, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs, os.devnull).columns == docs.columns, name


def test_tokens_keep_the_order_of_the_mix(spark, scratch):
    pipeline = pytest.importorskip("corpus_pipeline")
    # Lengths differ widely, so the files do too, and are not read back in the order of their names.
    docs = spark.createDataFrame([(k, "word " * (20 + k % 7 * 900), None, "big" if k % 4 else "small", 0) for k in range(300)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    wanted = [r.doc_id for r in source_mixing.schedule(docs).orderBy("slot", "start").collect()]
    pipeline.mixed_sources(spark, docs, os.devnull).write.parquet(f"{scratch}/mixed")
    made = pipeline.tokens(spark, spark.read.parquet(f"{scratch}/mixed"), os.devnull)
    assert [r.doc_id for r in made.collect()] == wanted
    made.write.parquet(f"{scratch}/tokens")
    assert [r.doc_id for r in spark.read.parquet(f"{scratch}/tokens").orderBy("position").collect()] == wanted


def test_columns_named_like_those_of_a_join_are_kept(odd):
    docs = odd.select("*", *[F.lit(k).alias(c) for k, c in enumerate(["_id", "_key", "_source", "_bits", "_dropped", "position", "n_lines"])])
    for kept in (near_duplicates.keep_one_of_each(docs), source_mixing.mix(docs)):
        assert kept.columns == docs.columns and {tuple(r)[6:] for r in kept.collect()} == {(0, 1, 2, 3, 4, 5, 6)}
    lines = line_dedup.drop_shared_lines(docs)
    assert lines.columns == [*docs.columns[:-1], "n_lines", "n_dropped"] and {tuple(r)[6:12] for r in lines.collect()} == {(0, 1, 2, 3, 4, 5)}


def test_a_very_small_share_of_hashes_is_still_drawn(spark):
    hashes = [-2**63, -2**63 + 10**9, -2**63 + 2 * 10**9, 0, 2**63 - 1]
    rows = spark.createDataFrame([(h,) for h in hashes], "h long")
    count = lambda share: rows.where(quality_classifier.drawn(F.col("h"), share)).count()
    assert (count(1e-10), count(0.5), count(1.0)) == (2, 4, 5)


def test_runs_travel_with_one_number_for_place_and_windows(spark):
    texts = {k: bytes(97 + (k * j * j + j // 7) % 26 for j in range(40 + 37 * k)) for k in range(8)}
    rows = spark.createDataFrame([(k, 0, bytearray(text)) for k, text in texts.items()], "doc_id long, text_key long, text binary")
    found = {k: [] for k in texts}
    for row in repeated_passages._anchored(rows, 50, True).select("doc_id", "place").collect():
        first, windows = divmod(row.place, 50)
        found[row.doc_id] += range(first, first + windows)
    assert {k: sorted(places) for k, places in found.items()} == {k: list(range(max(0, len(text) - 49))) for k, text in texts.items()}
