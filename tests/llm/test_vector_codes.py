"""Vector codes against plain loops, on made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from cartwheel.llm import vector_codes
from cartwheel.llm.vector_codes import part_ranges


def expected(rows, parts=8, size=16, rounds=6):
    kept = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: r[:2])
    kept = [r for r in kept if len(r[1]) == len(kept[0][1])]
    cuts = part_ranges(len(kept[0][1]), parts)
    cut = lambda v: [tuple(v[r.start : r.stop]) for r in cuts]
    books = [[cut(v)[p] for _, v, _ in kept[:size]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda e: (away(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for _, v, _ in kept:
                own[nearest(cut(v)[p], book)].append(cut(v)[p])
            books[p] = [tuple(sum(c) // len(o) for c in zip(*o)) if o else e for o, e in zip(own, book)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = []
    for i, v, label in kept:
        at = [nearest(part, book) for part, book in zip(cut(v), books)]
        found.append((i, "".join(f"{e:02x}" for e in at), sum(away(part, book[e]) for part, book, e in zip(cut(v), books, at)), label))
    totals = {}
    for *_, error, label in found:
        totals[label] = totals.get(label, 0) + error
    return [(i, code, error, totals[label], digest) for i, code, error, label in found]


@pytest.mark.parametrize("width, n", [(16, 300), (19, 40), (8, 7)])
def test_codes_match_plain_loops(spark, tmp_path, width, n):
    r = np.random.default_rng(width)
    x = (r.normal(size=(n, width)) * 0.2).astype(np.float32).tolist()
    rows = [(k, v, [None, 1, 2][k % 3]) for k, v in enumerate(x)]
    rows += [rows[3], (4, x[0], 1), (500, None, 1), (501, [None] * width, 1), (502, [float("nan")] * width, None), (503, [float("-inf")] * width, 2), (504, [0.5], 2), (505, [0.0] * width, 2)]
    data = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<float>, label int, error string")
    data.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, vector_codes.vector_codes(spark, str(tmp_path)).collect())) == sorted(expected(rows))


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert vector_codes.compress(none)[0].collect() == []
