import numpy as np
import pytest

from tidemark.llm import vector_dedup
from tidemark.llm.vector_dedup import near_vectors


def vectors():
    rng = np.random.default_rng(3)
    rows = []
    for i in range(60):
        base = rng.normal(size=16)
        for noise in (0, 0, 0.03, 0.05, 0.1):
            rows.append((base + rng.normal(size=16) * noise, i % 3 if i else None))
    hub = rng.normal(size=16)
    rows += [(hub + rng.normal(size=16) * 0.2, 1) for _ in range(60)]
    rows = [(j, (x * rng.uniform(0.5, 9)).astype(np.float32).tolist() if j % 2 else x.astype(np.float32).tolist(), l)
            for j, (x, l) in enumerate(rows)]
    return rows + [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [], 1), (905, [1.0, 2.0], 1),
                   (906, [float("inf")] * 16, 1), (907, [-1.0, 0.0], 2), (908, [-1.0, -0.0], 2)]


def brute_force(rows):
    good = [(i, np.array(v, float), l) for i, v, l in rows
            if v and l is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    links, parent = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    n = 0
    for k, (i, x, l) in enumerate(good):
        for j, y, m in good[k + 1:]:
            if l == m and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93:
                links[i] += 1
                links[j] += 1
                n += 1
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    return links, {i: find(i) for i in parent}, n


@pytest.mark.parametrize("cell", [2000, 10])
def test_finds_what_brute_force_finds(spark, monkeypatch, cell):
    monkeypatch.setattr(vector_dedup, "CELL_VECTORS", cell)
    rows = vectors()
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, item int")
    got = near_vectors(df).collect()
    links, group, _ = brute_force(rows)
    assert len(got) == len(rows)
    assert all(r.n_links <= links[r.vec_id] for r in got)
    assert sum(r.n_links for r in got) >= 0.97 * sum(links.values())
    assert sum(r.component_id == group[r.vec_id] for r in got) >= 0.97 * len(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_long_text_labels(spark):
    label = "a label of more than sixty-four bytes " * 3
    rows = [(1, [1.0, 2.0], label), (2, [1.0, 2.0], label), (3, [1.0, 2.0], label + "x"), (4, [2.0, 4.1], label)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string")
    assert {r.vec_id: r.component_id for r in near_vectors(df).collect()} == {1: 1, 2: 1, 3: 3, 4: 1}
