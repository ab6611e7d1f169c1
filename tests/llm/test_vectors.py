"""Vector search and grouping against all pairs, on made-up vectors with odd rows among them."""

import numpy as np

from apura.llm import topk, vectordup

NAN, INF = float("nan"), float("inf")


def made_up(n, copies):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(0, 0.2, 24).tolist(), i % 3) for i in range(n)]
    base = np.array(rows[7][1])
    rows += [(1000 + i, (base + rng.normal(0, s, 24)).tolist(), 1) for i, s in enumerate(np.linspace(0, 0.12, copies))]
    rows += [(2000 + 50 * i, rows[7][1], 1) for i in range(60)]
    odd = [None, [], [0.0] * 24, [NAN] + [0.1] * 23, [INF] + [0.1] * 23, [None] + [0.1] * 23]
    rows += [(5000 + 50 * i, v, 1) for i, v in enumerate(odd)]
    return [*rows, (None, rows[7][1], 1), (6000, rows[7][1], None), (6001, [5.0, 1.0], 2)]


def clean(v):
    return v and all(x is not None and np.isfinite(x) for x in v)


def test_search_equals_all_pairs(spark):
    rows = made_up(400, 30)
    got = topk.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")).collect()
    ids = np.array([i for i, v, _ in rows if i is not None and clean(v)])
    whole = np.floor(np.array([v + [0.0] * (24 - len(v)) for i, v, _ in rows if i is not None and clean(v)]) * 256).astype(int)
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        best = sorted((-int(whole[q] @ v), int(i)) for i, v in zip(ids, whole, strict=True) if i != ids[q])[:5]
        want += [(int(ids[q]), k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_search_of_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.5]), (3, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in topk.nearest_vectors(table).collect()] == [(0, 1, 3, 256 * 128 + 128 * 128)]
    assert topk.nearest_vectors(table.limit(0)).count() == 0


def test_search_with_one_longer_vector_equals_all_pairs(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(0, 0.3, 40 if i == 7 else 24).tolist()) for i in range(600)]
    got = topk.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole = np.floor(np.array([v + [0.0] * (40 - len(v)) for _, v in rows]) * 256).astype(int)
    want = []
    for q in range(0, 600, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want


def test_search_of_large_components_is_exact(spark):
    """Scores beyond 2**53, which floating point can't hold, with neighbours that differ in the last digits."""
    rng = np.random.default_rng(8)
    rows = [(i, [float(100_000 + x) for x in rng.integers(0, 3, 24)] + [float(rng.integers(-500_000, 500_000))]) for i in range(300)]
    got = topk.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole = [[int(x * 256) for x in v] for _, v in rows]
    want = []
    for q in range(0, 300, 50):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in enumerate(whole) if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want and max(r.score for r in got) > 1 << 53


def test_groups_equal_all_pairs(spark):
    rows = made_up(400, 120)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectordup.link_vectors(table).collect()}
    assert len(got) == len(rows)
    fit = [(i, np.array(v + [0.0] * (24 - len(v))), y) for i, v, y in rows if clean(v) and any(v) and y is not None]
    unit = np.array([v / np.linalg.norm(v) for _, v, _ in fit])
    near = (unit @ unit.T >= 0.93) & (np.array([y for *_, y in fit])[:, None] == np.array([y for *_, y in fit]))
    np.fill_diagonal(near, False)
    found = sum(got[i].n_links for i, *_ in fit)
    assert 0.97 * near.sum() <= found <= near.sum()
    for k, (i, *_) in enumerate(fit):
        assert got[i].n_links <= near[k].sum()
        if not near[k].any():
            assert got[i].component_id == i and got[i].kept
    assert got[1000].component_id == 7 and not got[1000].kept and got[7].kept
    assert all(got[i].n_links == 0 and got[i].kept for i in (5000, 5050, 5100, 5150, 5200, 5250, 6000))
    assert vectordup.link_vectors(table.limit(0)).count() == 0


def test_groups_of_chains_equal_all_pairs(spark):
    # Made-up chains: each vector is similar to the one before and after it only, in ids dealt at random.
    rng, length, step = np.random.default_rng(4), 7, np.radians(13)
    ids, rows, want = rng.permutation(60 * length).tolist(), [], {}
    for chain in range(60):
        across = np.linalg.qr(rng.normal(size=(48, 2)))[0]
        members = ids[chain * length : (chain + 1) * length]
        rows += [(i, (across @ [np.cos(k * step), np.sin(k * step)]).tolist(), 0) for k, i in enumerate(members)]
        want |= dict.fromkeys(members, min(members))
    unit = np.array([v for _, v, _ in rows])
    assert (unit @ unit.T >= 0.93).sum() == 60 * (length + 2 * (length - 1))
    got = vectordup.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.component_id for r in got} == want
    assert sum(r.kept for r in got) == 60
