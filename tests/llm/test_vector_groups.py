import math
import random

import numpy as np
import pytest

from adsift.llm import queries, vector_groups


def brute_force(rows, cosine=0.93):
    """(id, vector, label) rows to {id: (links, smallest id of the component)}."""
    def unit(v):
        if v is None or not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        return np.array(v, np.float64) / np.linalg.norm(np.array(v, np.float64))

    units = [(i, unit(v), label) for i, v, label in rows]
    near = {i: {j for j, w, other in units if j != i and w is not None and u is not None and len(u) == len(w)
                and label == other and label is not None and u @ w >= cosine} for i, u, label in units}
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(near[i]), min(seen))
    return out


def made_up_vectors(n, seed=3):
    """A third of all vectors are near copies of one; others form chains, pairs or nothing."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, 16))
    for i in range(n):
        if i % 3 == 0:
            base[i] = base[0] + rng.normal(size=16) * 0.12
        elif i % 7 == 0:
            base[i] = base[i - 1] + rng.normal(size=16) * 0.25
        elif i % 11 == 0:
            base[i] = base[i - 2]
    return [(i, np.float32(v).tolist(), i % 2) for i, v in enumerate(base)]


@pytest.mark.parametrize("leaf_rows, block_rows", [(4000, 1500), (40, 20)])
def test_links_and_components_match_brute_force(spark, monkeypatch, leaf_rows, block_rows):
    monkeypatch.setattr(vector_groups, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", block_rows)
    one = made_up_vectors(2)[1][1]
    odd = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, one, None),
           (9005, [float("inf")] + one[1:], 1), (9006, [None] + one[1:], 1), (9007, one[:3], 1), (9008, [], 0)]
    rows = made_up_vectors(600) + odd
    random.Random(1).shuffle(rows)
    data = spark.createDataFrame([(*r, "x") for r in rows], "vec_id int, embedding array<float>, label int, n string")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_groups.vector_groups(data, trees=10).collect()}
    assert got == brute_force(rows)


def test_empty_table(spark):
    data = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert vector_groups.vector_groups(data).collect() == []


def test_all_embeddings(spark, sf):
    rows = spark.read.parquet(f"{sf}/embeddings.parquet").collect()
    want = brute_force([(r.vec_id, r.embedding, r.label) for r in rows])
    got = queries.vector_near_duplicates(spark, sf).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
