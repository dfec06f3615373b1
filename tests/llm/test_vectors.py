"""Embedding near-duplicates against all pairs, on made-up vectors."""

import numpy as np

from cartwheel.llm.components import connected_components
from cartwheel.llm.near_vectors import near_vectors


def test_links_match_all_pairs(spark):
    r = np.random.default_rng(5)
    x = r.normal(size=(300, 24))
    x[100:200] = x[:100] + r.normal(size=(100, 24)) * 0.25
    x[200:220] = x[0]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0]]
    rows = [(k, v) for k, v in enumerate([*x.tolist(), *odd])]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, key string")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    found, true = sum(got[k].n_links for k in range(300)), int(near.sum()) - 300
    assert 0.98 * true <= found <= true
    assert all(got[k].n_links <= near[k].sum() - 1 for k in range(300))
    assert all(got[k].component_id == 0 for k in range(200, 220))
    assert all(got[k].n_links == 0 and got[k].kept and got[k].component_id == k for k in range(300, len(rows)))


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 60)] + [(3, 3), (8, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {k: 100 for k in range(100, 141)} | {k: 7 for k in range(7, 60)}
