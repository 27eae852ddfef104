"""Near-duplicate embeddings against all pairs, with vectors that can't be compared."""

from __future__ import annotations

import math

import numpy as np

from marketlake.llm.near_vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    vectors = (centres[rng.integers(0, 40, 300)] + rng.normal(size=(300, 24)) * 0.1).astype(np.float32)
    vectors[10] = vectors[11] = vectors[12]
    labels = rng.integers(0, 2, 300)
    odd = [(300, None, 0), (301, [0.0] * 24, 0), (302, [math.nan] * 24, 0), (303, [None, 1.0], 1), (304, vectors[0].tolist(), None), (305, [], 1), (306, [2.0], 1)]
    rows = [(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(vectors, labels, strict=True))] + odd
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    assert [found[i].n_links for i in range(300)] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[found[i].component_id].kept for i in found)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(300, 307))
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
