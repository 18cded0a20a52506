"""Vector groups against all pairs."""

import numpy as np

from starforge.llm import vector_groups


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_groups, "CELL_ROWS", 20)
    monkeypatch.setattr(vector_groups, "TILE_ROWS", 16)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(900, 24))
    near = base[:300] + rng.normal(size=(300, 24)) * 0.22  # made-up neighbours on both sides of the bound
    vectors = np.concatenate([base, near, base[:40], np.repeat(base[:1], 60, 0)]).astype(np.float32)
    labels = [int(i) for i in np.concatenate([np.arange(900) % 3, np.arange(300) % 3, np.arange(40) % 3, np.zeros(60)])]
    rows = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(vectors, labels))]
    odd = [(None, 0), ([], 0), ([0.0] * 24, 0), ([float("nan")] * 24, 0), ([float("inf")] + [1.0] * 23, 0), ([None] * 24, 0), (rows[0][1], None), ([1.0, 2.0], 0), ([2.0, 4.0], 0)]
    rows += [(len(rows) + i, v, l) for i, (v, l) in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.id: (r.n_links, r.component) for r in vector_groups.near_duplicate_vectors(table).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(linked, False)
    found, real = sum(got[i][0] for i in range(len(vectors))), int(linked.sum())
    assert 0.98 * real <= found <= real and all(got[i][0] <= linked[i].sum() for i in range(len(vectors)))
    n = len(vectors)
    assert [got[n + i] for i in range(7)] == [(0, n + i) for i in range(7)]
    assert got[n + 7] == got[n + 8] == (1, n + 7)
    assert vector_groups.near_duplicate_vectors(table.limit(0)).count() == 0
