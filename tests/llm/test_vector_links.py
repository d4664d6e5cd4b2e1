"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest

from scrutin.llm import vector_links as vl


def slow_links(rows, least=0.95):
    """(n_links, smallest reachable id) of each row, by comparing all."""
    good = [i for i, (_, v) in enumerate(rows) if v is not None and len(v) == 16 and all(p is not None and np.isfinite(p) for p in v) and any(v)]
    x = np.array([rows[i][1] for i in good], dtype="float32").astype("float64")
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = {i: [good[k] for k in np.flatnonzero(x @ x[n] >= least) if good[k] != i] for n, i in enumerate(good)}
    out, seen = [(0, r[0]) for r in rows], set()
    for i in good:
        if i in seen:
            continue
        group, todo = {i}, [i]
        while todo:
            todo += (new := set(near[todo.pop()]) - group)
            group |= new
        seen |= group
        least_id = min((rows[j][0] for j in group if rows[j][0] is not None), default=None)
        for j in group:
            out[j] = (len(near[j]), least_id)
    return out


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, near copies in groups of several sizes, one group of a third of all, and odd rows."""
    rng = np.random.default_rng(12)
    base = rng.normal(size=(1200, 16))
    copies = [base[i] * rng.uniform(0.1, 9) + rng.normal(size=16) * s for i, n in enumerate([900, 60, 60, 9, 5, 3, 2, 2]) for s in rng.uniform(0, 0.25, n)]
    rows = [(i * 7 % 5003, [float(np.float32(p)) for p in v]) for i, v in enumerate([*base, *copies])]
    return rows + [(9001, None), (9002, [0.0] * 16), (9003, [1.0] * 15 + [None]), (9004, [float("nan")] * 16), (9005, [1.0, 2.0]), (9006, []),
                   (9007, [1e38] * 16), (9008, [1e-38] * 16), (9009, [float("inf")] + [1.0] * 15)]


@pytest.mark.parametrize("cell,block,extra", [(250, 4096, []), (20, 64, []), (600, 50, []), (20, 4096, [(None, [1.0] * 16), (7, [1.0] * 16), (7, [1.0] * 16)])])
def test_links_equal_brute_force(spark, vectors, monkeypatch, cell, block, extra):
    monkeypatch.setattr(vl, "CELL_ROWS", cell)
    monkeypatch.setattr(vl, "BLOCK_ROWS", block)
    rows = vectors + extra
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, id int, root string").repartition(4)
    got = sorted(map(str, ((r[0], r[1], r[2]) for r in vl.link_vectors(table, recall=1.0).collect())))
    assert got == sorted(str((r[0], *s)) for r, s in zip(rows, slow_links(rows)))


def test_recall_at_the_default_target(spark, vectors):
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = sum(r["n_links"] for r in vl.link_vectors(table).collect())
    assert found >= 0.98 * sum(n for n, _ in slow_links(vectors))


def test_no_usable_rows(spark):
    table = spark.createDataFrame([(3, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vl.link_vectors(table).collect()] == [(3, 0, 3, True)]
    assert vl.link_vectors(table.limit(0)).count() == 0
