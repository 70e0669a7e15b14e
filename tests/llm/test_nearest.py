import numpy as np

from redeemkit.llm import nearest


def brute_force(rows, queries, k=5):
    vectors = {i: np.floor(256 * np.array(v, np.float64)).astype(int) for i, v in rows if v and None not in v and np.isfinite(v).all()}
    out = {}
    for q in queries & set(vectors):
        best = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:k]
        out |= {(q, rank): (i, -score) for rank, (score, i) in enumerate(best, 1)}
    return out


def check(table, rows, queries):
    vectors = table(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest_vectors(vectors.filter(vectors.vec_id.isin(*queries)), vectors).collect()
    exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == brute_force(exact, queries)
    assert len(found) == len({(r.query_id, r.rank) for r in found})


def test_equals_brute_force_over_blocks(table, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 10)
    values = np.random.default_rng(0).normal(size=(450, 6)).astype(np.float32)
    values[200:260] = values[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    rows += [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, [0.0] * 6)]
    check(table, rows, {*range(0, 450, 11), 230, 900, 901, 904})


def test_fewer_candidates_than_ranks(table):
    check(table, [(1, [1.0, -2.0]), (2, [0.5, 0.5]), (3, None)], {1, 3})
    empty = table([], "vec_id long, embedding array<float>")
    assert nearest.nearest_vectors(empty, empty).count() == 0


def test_stops_early_when_one_vector_leads():
    vectors = np.zeros((5000, 3))
    vectors[:6] = 100
    found = list(nearest.top_scores(np.array([-1]), np.array([[1.0, 1.0, 1.0]]), np.arange(5000), vectors, 5))
    assert found == [(-1, i, 300) for i in range(5)]


def test_missing_and_repeated_ids(table):
    rows = [(1, [1.0, 0.0]), (2, [3.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (None, [9.0, 9.0]), (None, [8.0, 0.0]), (3, [0.0, 1.0]), (3, [1.0, 0.0])]
    vectors = table(rows, "vec_id long, embedding array<float>")
    best = lambda query: sorted((r.rank, r.vec_id, r.score) for r in nearest.nearest_vectors(vectors.filter(query), vectors, 2).collect())
    assert best("vec_id = 1") == [(1, 2, 3 * 256**2), (2, 2, 2 * 256**2)]
    assert best("vec_id = 3") == [(1, 1, 0), (1, 2, 3 * 256**2), (2, 2, 0), (2, 2, 2 * 256**2)]
