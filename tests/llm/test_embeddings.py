import numpy as np
import pytest

from moodlens.llm import embeddings


def test_keys_grow_with_the_vectors():
    usual = np.array([0.12])
    assert embeddings.tables_for(0, usual) == embeddings.tables_for(500_000, usual) == (16, 8)
    tables, bits = embeddings.tables_for(10**9, usual)
    assert 10**9 / 2**bits <= embeddings.TILE and tables < 100


@pytest.mark.parametrize("tile, like", [(2048, 1), (7, 1), (2048, 8_000_000)])
def test_matches_brute_force(spark, monkeypatch, tile, like):
    """Also with small tiles, and with the longer keys that `like` vectors would get."""
    layout = embeddings.tables_for(like, np.array([0.12]))
    monkeypatch.setattr(embeddings, "TILE", tile)
    monkeypatch.setattr(embeddings, "tables_for", lambda n, apart: layout)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 24))
    rows = [(i, (base[i % 40] + rng.standard_normal(24) * 0.15 * (i % 3)).tolist(), i % 2) for i in range(240)]
    nan, inf = float("nan"), float("inf")
    rows += [(900 + i, v, 0) for i, v in enumerate([None, [0.0] * 24, [nan] + [1.0] * 23, [inf] * 24, [None] + [1.0] * 23, [], [1.0], [2.0], rows[0][1]])]
    rows += [(990, rows[0][1], None), (991, rows[0][1], None), (None, rows[2][1], 0), rows[4], (992, [x * 1e-200 for x in rows[6][1]], 0), (7000, [-0.0] * 24, 0)]
    good = lambda v: v and all(x is not None and np.isfinite(x) for x in v) and any(v)
    n = len(rows)
    near = np.zeros((n, n), bool)
    for i in range(n):
        for j in range(i):
            (_, v, a), (_, w, b) = rows[i], rows[j]
            if a is not None and a == b and good(v) and good(w) and len(v) == len(w):
                v, w = np.array(v) / max(map(abs, v)), np.array(w) / max(map(abs, w))
                near[i, j] = near[j, i] = v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93
    low = [10**9 if r[0] is None else r[0] for r in rows]
    for _ in range(n):
        low = [min([low[i], *(low[j] for j in np.flatnonzero(near[i]))]) for i in range(n)]
    want = sorted((r[0] or -1, int(near[i].sum()), low[i]) for i, r in enumerate(rows))
    got = embeddings.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    found = sorted((r.vec_id or -1, r.n_links, r.component_id) for r in got)
    assert sum(x == y for x, y in zip(found, want)) >= 0.98 * n and len(found) == n
    assert sum(r.n_links for r in got) >= 0.99 * near.sum()
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_vectors_that_share_a_direction(spark):
    """Vectors with a mean cosine of 0.8 keep their links, though their codes differ in more bits."""
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    base = unit(np.sqrt(0.8) * np.eye(64)[:1] + np.sqrt(0.2) * unit(rng.standard_normal((1000, 64))))
    near = unit(base + rng.uniform(0.3, 0.39, (1000, 1)) * unit(rng.standard_normal((1000, 64))))
    vectors = np.vstack([base, near]).astype(np.float32)
    exact = unit(vectors.astype(float))
    want = (exact @ exact.T >= 0.93).sum() - len(exact)
    rows = [(i, v, 1) for i, v in enumerate(vectors.tolist())]
    got = embeddings.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert want > 1000 and 0.99 * want <= sum(r.n_links for r in got) <= want


def test_one_vector(spark):
    one = spark.createDataFrame([(3, [1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int")
    assert [tuple(r) for r in embeddings.linked_vectors(one).collect()] == [(3, 0, 3, True)]


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embeddings.linked_vectors(none).count() == 0
