import numpy as np

from adsift.llm import nearest, queries


def brute_force(ids, points, query, k=10):
    far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
    far[query] = np.inf
    order = np.lexsort((ids, far))[:min(k, len(ids) - 1)]
    return [(int(ids[i]), float(far[i])) for i in order]


def test_rotation_keeps_lengths_and_finds_the_own_axis():
    units = np.random.default_rng(1).normal(size=(50, 12))
    turned = nearest._hadamard(np.pad(units, ((0, 0), (0, 4))))
    assert np.allclose(np.linalg.norm(turned, axis=1), np.linalg.norm(units, axis=1))
    axes = nearest.closest_axes(units, 0, 32)
    assert all(sorted(a) == list(range(32)) for a in axes.tolist())
    assert (nearest.closest_axes(-units, 0, 1)[:, 0] ^ 1 == axes[:, 0]).all()


def test_many_equal_vectors_give_the_smallest_ids(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BUCKET_ROWS", 7)
    rows = [(i, [1.0, 2.0, 0.5, 0.25], "x") for i in range(50, 0, -1)]
    rows += [(99, None, "x"), (98, [0.0] * 4, "x"), (97, [float("nan")] * 4, "x"), (None, [1.0] * 4, "x"), (96, [1.0], "x")]
    data = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score string")
    got = nearest.nearest(data, data.where("vec_id in (3, 40, 98, 99)"), k=4).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(q, rank, v, 0.0) for q, found in ((3, (1, 2, 4, 5)), (40, (1, 2, 3, 4)))
                                       for rank, v in enumerate(found, 1)]


def test_few_and_no_candidates(spark):
    data = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.8, 0.1])], "vec_id bigint, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in nearest.nearest(data, data.where("vec_id = 0"), probes=4).collect()] == [(0, 1)]
    assert nearest.nearest(data.limit(0), data.limit(0)).collect() == []


def test_all_candidates_are_found_where_buckets_hold_too_few(spark):
    rng = np.random.default_rng(3)
    few = rng.normal(size=(9, 64))
    cluster = np.concatenate([-few[:1], few[:1] + 0.01 * rng.normal(size=(300, 64))])
    for points, asked in ((few, range(9)), (cluster, [0, 1])):
        data = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
        got = nearest.nearest(data, data.where(data.vec_id.isin(*asked))).orderBy("query_id", "rank").collect()
        want = {q: brute_force(np.arange(len(points)), points, q) for q in asked}
        assert [(r.query_id, r.rank, r.vec_id) for r in got] == [
            (q, rank, v) for q in asked for rank, (v, _) in enumerate(want[q], 1)]


def test_recall_on_all_embeddings(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    ids, points = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    got = {}
    for r in queries.nearest_vectors(spark, f"{data_root}/sf0.1").orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    queried = np.flatnonzero(ids % 100 == 0)
    assert set(got) == set(ids[queried].tolist())
    hits = 0
    for q in queried:
        want, found = brute_force(ids, points, q), got[ids[q]]
        assert [rank for rank, _, _ in found] == list(range(1, 11))
        for _, v, score in found:
            assert score == np.sqrt(((points[ids == v][0] - points[q]) ** 2).sum())
        hits += len({v for v, _ in want} & {v for _, v, _ in found})
    assert hits >= 0.9 * 10 * len(queried)
