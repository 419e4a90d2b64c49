"""Near-duplicate embeddings against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from orchard.llm import embeddings
from orchard.llm.components import connected_components
from orchard.llm.embeddings import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(2)
    centre = rng.standard_normal((12, 16))
    noise = rng.standard_normal((300, 16)) * rng.choice([0.0, 0.1, 0.14, 1.0], (300, 1))
    vectors = (centre[rng.integers(0, 12, 300)] + noise).astype(np.float32)
    labels = rng.integers(0, 2, 300)
    rows = [(i, v.tolist(), int(k), "x") for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    rows += [(1000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(2000 + i, vectors[0].tolist(), None, "x") for i in range(2)]
    found = {r[0]: tuple(r[1:]) for r in link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}

    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = np.arange(300)
    for _ in range(300):
        component = np.minimum(component, np.where(linked, component, 300).min(axis=1))
    for i in range(300):
        assert found[i] == (linked[i].sum(), component[i], component[i] == i)
    assert linked.any() and all(found[r[0]] == (0, r[0], True) for r in rows[300:])


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(60)]
    star = [(500, i) for i in range(100, 180)]
    links = spark.createDataFrame([*path, *star, (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys([*range(100, 180), 500], 100)}
