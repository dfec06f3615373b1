"""Text operators against plain Python versions, on made-up texts."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import bpe, fingerprints, licenses, mixing, near_texts, quality, repeated_lines, token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text, n):
    w = words(text)
    return frozenset(tuple(w[k : k + n]) for k in range(max(len(w) - n + 1, 1))) if w else frozenset()


@pytest.mark.parametrize("n, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(corpus, corpus_rows, n, percent):
    got = sorted(map(tuple, near_texts.near_duplicates(corpus, n, percent).collect()), key=repr)
    sets = [shingles(r[1], n) for r in corpus_rows]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min((r[0] for r, h in zip(corpus_rows, group) if h == g and r[0] is not None), default=None) for g in group}
    exp = [(r[0], len(s), names[g], r[0] == names[g]) for r, s, g in zip(corpus_rows, sets, group)]
    assert got == sorted(exp, key=repr)


def test_encoding_matches_the_tokenizer(corpus, corpus_rows):
    path = bpe.tokenizer_path()
    definition, own = bpe.word_tokenizer(path), Tokenizer.from_file(path)
    # A small lexicon, so that most words are merged.
    encoded = bpe.encode_documents(corpus, definition, bpe.frequent_word_lexicon(corpus, definition, most=200))
    got = bpe.decode_documents(encoded, definition).collect()
    exp = [own.encode(r[1] or "", add_special_tokens=False).ids for r in corpus_rows]
    key = lambda r: (str(r[0]), r[1])
    assert sorted(((r.doc_id, r.ids, r.text) for r in got), key=key) == sorted(
        ((r[0], ids, own.decode(ids, skip_special_tokens=False)) for r, ids in zip(corpus_rows, exp)), key=key
    )


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 5, 5, 9, 1000]
    hist = token_counts.length_histogram(spark.createDataFrame([(x,) for x in [*lengths, None]], "n_tokens long"))
    rows = hist.collect()
    every = [*lengths, 0]
    for r in rows:
        assert r.docs == every.count(r.n_tokens)
        assert r.truncated_total == sum(min(x, r.n_tokens) for x in every)
        assert r.tokens_at_least == sum(x for x in every if x >= r.n_tokens)
        assert math.isclose(r.quantile, sum(x <= r.n_tokens for x in every) / len(every))
    assert dict(map(tuple, token_counts.totals_at(hist, [4, 2000]).collect())) == {4: 19, 2000: sum(every)}


def test_mix_meets_targets_and_repeats(corpus, corpus_rows):
    got = [r.asDict() for r in mixing.plan_mix(corpus).collect()]
    assert got and sorted(map(repr, got)) == sorted(repr(r.asDict()) for r in mixing.plan_mix(corpus.repartition(5)).collect())
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in got)
    total = sum(len(words(r[1])) for r in corpus_rows)
    targets = {(r["source_size"], r["target"]) for r in got}
    assert math.isclose(sum(t for _, t in targets), total)
    for size, target in targets:
        assert target <= 3 * size + 1e-6
        assert abs(sum(r["taken"] for r in got if r["source_size"] == size) - target) <= 33
    mixed = mixing.mixed_documents(corpus)
    assert mixed.columns == corpus.columns
    assert mixed.select(F.sum(mixing.count_words(F.col("text")))).first()[0] == sum(r["taken"] for r in got)


def test_highest_quotients_match_one_by_one(spark):
    r = np.random.default_rng(3)
    for n in (1, 2, 7):
        weights, seats = [int(x) for x in r.integers(0, 1000, n)], int(r.integers(0, 60))
        parties = spark.createDataFrame([("g", k, w, seats) for k, w in enumerate(weights)], "g string, k int, w long, seats long")
        got = {x.k: x.quota for x in mixing.apportion(parties, ["g"], ["k"], "w", "seats").collect()}
        exp = dict.fromkeys(range(n), 0)
        for _ in range(seats if sum(weights) else 0):
            exp[max(exp, key=lambda k: (weights[k] / (2 * exp[k] + 1), -k))] += 1
        assert got == exp


def test_repeated_passages_go_and_no_word_is_lost(corpus, corpus_rows):
    got = repeated_lines.without_repeated_lines(corpus).collect()
    lines = lambda text: [x for x in (text or "").split("\n") if words(x)]
    assert len(got) == len(corpus_rows)
    assert {x for r in got for x in WORD.findall(r.text or "")} == {x for r in corpus_rows for x in WORD.findall(r[1] or "")}
    seen, rows = set(), {}
    for r in got:
        rows[r.doc_id, r.text] = lines(r.text)  # rows that repeat are one document
    for text in rows.values():
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                if sum(len(words(x)) for x in text[a:b]) >= 50:
                    assert tuple(text[a:b]) not in seen
                    seen.add(tuple(text[a:b]))
                    break
    before = {(r[0], r[1]) for r in corpus_rows}
    assert all((r.doc_id, r.text) in before for r in got if not r.words_deleted)
    assert any(r.words_deleted for r in got)


def test_words_go_only_and_always_where_they_repeat(corpus, corpus_rows):
    """Only runs of 25 words that occurred before may go; none of 50 may stay whole."""
    kept = {(r.doc_id, r.text_hash): r for r in repeated_lines.words_to_keep(corpus).collect()}
    docs = corpus.select("doc_id", "text", F.xxhash64("text").alias("h")).where("text is not null").distinct().collect()
    seen = {25: set(), 50: set()}
    for d in sorted(docs, key=lambda d: (d.doc_id is not None, d.doc_id or 0, d.h)):
        text, r = WORD.findall(d.text), kept.get((d.doc_id, d.h))
        stays = set(range(len(text))) if r is None else {k for a, b in [*r.kept, (r.rest, len(text))] for k in range(a, b)}
        may_go = set()
        for size, runs in seen.items():
            for k in range(len(text) - size + 1):
                run = tuple(text[k : k + size])
                if run in runs:
                    may_go |= set(range(k, k + size))
                    assert size < 50 or not stays.issuperset(range(k, k + size))
                runs.add(run)
        assert stays | may_go == set(range(len(text)))


def test_grams_are_chosen_as_one_by_one():
    r = np.random.default_rng(5)
    texts = [None, [], *([int(x) for x in r.integers(-1, 2, n)] for n in (2, 3, 4, 9, 40))]
    text, place, gram = repeated_lines.chosen_grams(pa.array(texts, pa.list_(pa.int32())), 3, 4)
    exp = []
    for k, words in enumerate(texts):
        starts = range(len(words or []) - 2)
        exp += [(k, n) for n in sorted({min(starts[i : i + 4], key=lambda n: (words[n], n)) for i in starts})]
    assert list(zip(text.tolist(), place.tolist())) == exp
    runs = [tuple(texts[k][n : n + 3]) for k, n in exp]
    assert len(set(runs)) == len(set(gram.tolist())) == len(set(zip(runs, gram.tolist()))) < len(runs)


def test_passages_that_occur_often_are_not_joined(spark):
    """A made-up passage in many texts: occurrences are held against the first one in one pass."""
    passage = " ".join(f"p{k}" for k in range(60))
    docs = spark.createDataFrame([(k, f"a{k} {passage} b{k}") for k in range(50)], "doc_id long, text string")
    kept = repeated_lines.words_to_keep(docs)
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "gram" in line]
    assert sorted((r.doc_id, [tuple(x) for x in r.kept], r.rest) for r in kept.collect()) == [(k, [(0, 1)], 61) for k in range(1, 50)]


def test_passage_inside_lines_goes(spark):
    passage = " ".join(f"p{k}" for k in range(51))
    rows = [(1, f"one two {passage} three\nfour"), (2, f"  five\tsix {passage} seven  eight\nnine"), (3, f"ten {passage.replace(' p30 ', chr(10) + 'p30 ')} eleven")]
    got = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, rows[0][1], 0), (2, "  five\tsix seven  eight\nnine", 51), (3, "ten\neleven", 51)]


def test_fingerprints_follow_the_next_document(corpus_rows, corpus):
    # Ids that repeat leave their order to the text's hash, so only unique ones are compared.
    rows = list({r[0]: r[1] or "" for r in corpus_rows if r[0] is not None}.items())
    unique = corpus.where("doc_id is not null").dropDuplicates(["doc_id"])
    got = {r.doc_id: r for r in fingerprints.fingerprint_edits(unique).collect()}
    rows.sort(reverse=True)
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        prints = fingerprints.fingerprints([text, edited, after])
        assert (got[i].n_chars, got[i].fingerprint, got[i].edited_fingerprint) == (len(text), *prints[:2])
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i].near_next <= 1 and (text != edited or got[i].near_edited == 1)


def test_edit_distance_matches_table():
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            old, row = row, [i] + [0] * len(b)
            for j, y in enumerate(b, 1):
                row[j] = min(old[j] + 1, row[j - 1] + 1, old[j - 1] + (x != y))
        return row[-1]

    r = np.random.default_rng(1)
    texts = ["".join(r.choice(list("ABab+"), r.integers(0, 65))) for _ in range(80)]
    assert fingerprints.edit_distances(texts[:40], texts[40:]).tolist() == [plain(a, b) for a, b in zip(texts[:40], texts[40:])]


def test_licenses_are_found_in_place(spark, corpus):
    notice = "permission is hereby GRANTED, free of charge; to any person obtaining a copy of this software and documentation files"
    rows = [(1, "word " * 90 + "Released under the MIT License. " + "word " * 50), (2, "the license of a person"), (3, notice + " x " + notice), (4, None), (5, "")]
    got = sorted((r.doc_id, r.license, r.first_word, r.last_word) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, "MIT", 90, 94), (3, "MIT", 0, 18), (3, "MIT", 20, 38)]
    assert licenses.find_licenses(corpus).count() == 0


def test_licenses_that_differ_in_a_word(spark):
    gnu = "it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or any later version"
    cases = [
        ("Licensed under the BSD License", "LicenseRef-BSD"), ("Licensed under the Foo License", None), ("Licensed under the MIT License", "MIT"),
        ("Licensed under CC BY 4.0", "CC-BY-4.0"), ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"), ("Licensed under CC BY-SA 3.0", "CC-BY-SA-3.0"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "CC-BY-NC-4.0"),
        ("This work by A. B. is licensed under a Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
        (gnu.format("General", 2), "GPL-2.0"), (gnu.format("General", 3), "GPL-3.0"), (gnu.format("Lesser General", 2.1), "LGPL-2.1"),
        ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
        ("Licensed under the terms of the MIT License", "MIT"), ("Released under the terms of the MIT license", "MIT"), ("SPDX-License-Identifier: MIT", "MIT"),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"), ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "GPL-3.0"),
        (licenses._BSD, "LicenseRef-BSD"), (licenses._BSD_2, "BSD-2-Clause"), (licenses._BSD_3, "BSD-3-Clause"),
        (licenses._MIT.replace("Software", "Program").replace("permit", "kindly permit all"), "MIT"),
    ]
    for around in ("", "some words "):
        docs = spark.createDataFrame([(k, around + text + " " + around) for k, (text, _) in enumerate(cases)], "doc_id long, text string")
        got = sorted((r.doc_id, r.license) for r in licenses.find_licenses(docs).collect())
        assert got == [(k, name) for k, (_, name) in enumerate(cases) if name]


def test_quality_on_held_out_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = quality.quality_scores(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in scores) >= 0.97 * len(scores)


def test_quality_takes_odd_rows(spark, corpus, corpus_rows):
    one_class = spark.createDataFrame([(1, 1), (2, 1), (3, None)], "doc_id long, quality int")
    assert {r.score for r in quality.score_quality(corpus, one_class).collect()} == {1.0}
    labels = spark.createDataFrame([(k, k % 2) for k in range(30)], "doc_id long, quality int")
    got = quality.score_quality(corpus, labels).collect()
    assert len(got) == len(corpus_rows) and all(0 <= r.score <= 1 for r in got)
    assert quality.keep_good(corpus, one_class).count() == len(corpus_rows)


def test_crowded_places_are_compared_in_tiles(spark, monkeypatch):
    """Made-up variants of one text, many of them just below the threshold."""
    monkeypatch.setattr(near_texts, "_TILE", 4)
    r = random.Random(3)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for i in range(60):
        own = list(base)
        for k in r.sample(range(120), r.choice([0, 2, 3, 4, 5])):
            own[k] = f"x{r.randrange(10**6)}"
        rows.append((i, " ".join(own)))
    sets = [shingles(t, 3) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = near_texts.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 3, 85).collect()
    assert {x.doc_id: x.component_id for x in got} == dict(enumerate(group))
    assert 1 < len(set(group)) < 60
