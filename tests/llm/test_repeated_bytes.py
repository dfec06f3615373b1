"""Suffix arrays and the removal of repeated strings against plain Python, on made-up texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from cartwheel.llm import repeated_bytes
from cartwheel.llm.suffix_array import common_prefixes, suffix_array


def test_suffix_array_matches_sorting():
    r = np.random.default_rng(1)
    texts = [r.integers(0, (2, 3, 5, 256)[k % 4], r.integers(0, 60)).astype(np.uint8).tobytes() for k in range(400)]
    for text in [*texts, b"ab" * 300 + b"a" * 200 + b"ba" * 100, bytes(500)]:
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda k: text[k:])
        shared = common_prefixes(data, order)
        for a, b in zip(order[:-1], order[1:]):
            n = int(shared[b])
            assert text[a : a + n] == text[b : b + n] and text[a + n : a + n + 1] != text[b + n : b + n + 1]


def expected(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    times = Counter(t[k : k + length] for _, t in data for k in range(len(t) - length + 1))
    for i, t in data:
        gone = [False] * len(t)
        for k in range(len(t) - length + 1):
            if times[t[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        yield i, len(t), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()


def found(spark, rows, length):
    docs = spark.createDataFrame([(*r, b"x", 1) for r in rows], "doc_id long, text string, kept binary, times int").repartition(3)
    return sorted(
        ((r.doc_id, r.n_bytes, r.n_bytes - len(r.kept), len(r.removed), hashlib.sha256(r.kept).hexdigest()) for r in repeated_bytes.without_repeated_strings(docs, length).collect()),
        key=repr,
    )


@pytest.mark.parametrize("length, crowded", [(40, 2000), (40, 2), (400, 2000)])
def test_removal_matches_plain_python(spark, monkeypatch, length, crowded):
    monkeypatch.setattr(repeated_bytes, "_MOST_PIECES", crowded)
    r = random.Random(length)
    new = lambda n: "".join(r.choices("abcdé \n", k=n))
    common, passage = new(length * 5 // 8), new(length * 2)
    texts = [new(r.randrange(length * 4)) for _ in range(30)]
    texts += [new(r.randrange(length)) + common + new(r.randrange(length)) for _ in range(20)]
    # Copies of parts of one passage, so that strings match in some pairs only.
    for _ in range(20):
        a = r.randrange(length)
        texts.append(new(r.randrange(99)) + passage[a : a + r.randrange(length // 2, length * 3 // 2)] + new(r.randrange(99)))
    texts += [texts[0] + "é", texts[40], None, "", "a" * length * 3, "ab" * length * 2, new(50) + "ab" * length]
    rows = [*enumerate(texts), (3, texts[3]), (None, texts[5]), (None, "x" * (length + 1))]
    assert found(spark, rows, length) == sorted(expected(rows, length), key=repr)


def test_long_text_and_none(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "_AT_ONCE", 256)
    r = random.Random(5)
    text = "".join(r.choices("abcdef", k=3000))
    rows = [(1, text), (2, "x" + text[100:1500] + "y" + text[90:190])]
    assert found(spark, rows, 40) == sorted(expected(rows, 40), key=repr)
    assert found(spark, [], 40) == []
