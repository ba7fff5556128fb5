"""Codes and whitening of small made-up vectors, against plain numpy over all rows."""

import numpy as np
import pytest

from isolake.llm import vector_codes, whitening

SCHEMA = "vec_id long, vector array<float>, row string, code int"
ODD = [None, [], [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] + [0.0] * 7]


def _rows(n, width, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, width)) * 3
    x = (centres[rng.integers(0, 5, n)] + rng.normal(size=(n, width)) * 0.3).astype(np.float32)
    return [(i, v.tolist(), None, i) for i, v in enumerate(x)] + [(0, x[1].tolist(), "again", None)]


def _codes(rows, parts, entries, rounds, scale):
    x = np.floor(np.array([r[1] for r in rows], np.float64) * scale).astype(np.int64)
    first = {}
    for r, v in sorted(zip(rows, x), key=lambda p: (p[0][0], p[0][1])):
        first.setdefault(r[0], v)
    books = [np.stack(p) for p in zip(*[np.split(first[i], parts) for i in sorted(first)[:entries]])]
    cut = np.split(x, parts, axis=1)
    away = lambda p, b: ((p[:, None] - b[None]) ** 2).sum(2)
    for _ in range(rounds):
        for p, b in zip(cut, books):
            near = away(p, b).argmin(1)
            for e in set(near):
                b[e] = p[near == e].sum(0) // (near == e).sum()
    codes = np.stack([away(p, b).argmin(1) for p, b in zip(cut, books)], axis=1)
    error = sum(away(p, b).min(1) for p, b in zip(cut, books))
    return sorted((r[0], r[2] or "", c.tolist(), int(e)) for r, c, e in zip(rows, codes, error)), books


@pytest.mark.parametrize("n, entries, scale", [(900, 16, 4096), (900, 5, 4), (3, 16, 4096)])
def test_codes_equal_plain_clustering(spark, n, entries, scale):
    rows = _rows(n, 8)
    odd = [(1000 + i, v, None, None) for i, v in enumerate(ODD) if v != []]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    found, books = vector_codes.encode_vectors(df, "vec_id", "vector", parts=2, entries=entries, rounds=4, scale=scale)
    want, want_books = _codes(rows, 2, entries, 4, scale)
    assert all((a == b).all() for a, b in zip(books, want_books))
    assert sorted((r.row.vec_id, r.row.row or "", r.code, r.error) for r in found.collect()) == want


def test_no_vectors_give_no_codes_and_no_directions(spark):
    df = spark.createDataFrame([(1, None, None, None)], SCHEMA)
    assert vector_codes.encode_vectors(df, "vec_id", "vector")[0].collect() == []
    assert whitening.whiten(df, "vector").collect() == []


def test_balls_hold_their_points():
    points = np.random.default_rng(2).integers(-50, 50, (700, 3))
    balls = vector_codes.build_balls(points)
    assert sorted(balls.order) == list(range(700)) and balls.end[-1] - balls.first[-1] == 700
    for k in range(len(balls.first)):
        held = points[balls.order[balls.first[k] : balls.end[k]]]
        assert (held.sum(0) == balls.total[k]).all()
        assert np.linalg.norm(held - balls.centre[k], axis=1).max() <= balls.radius[k] + 1e-9


@pytest.mark.parametrize("rank", [0, 2, 6])
def test_rank_one_updates_follow_the_scatter(rank):
    rng = np.random.default_rng(rank)
    x = rng.normal(size=(80, 6)) * [100, 1, 10, 1, 0.1, 5] + 7
    x[:, rank:] = 3
    x[40:60] = x[:20]
    halves = [whitening.Spectrum.of_none(6) for _ in range(2)]
    for i, row in enumerate(x):
        halves[i % 2].add(row)
    halves[0].join(halves[1])
    s, away = halves[0], x - x.mean(0)
    assert np.allclose(s.mean, x.mean(0)) and np.allclose(s.vectors.T @ s.vectors, np.eye(6))
    assert np.allclose(s.vectors * s.values @ s.vectors.T, away.T @ away, atol=1e-5)


def test_whitened_vectors_equal_a_plain_decomposition(spark):
    rows = _rows(400, 8)
    odd = [(1000 + i, v, None, None) for i, v in enumerate(ODD) if v != []]
    out = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), "vector", components=3)
    assert whitening.identity_error(out).first()[0] < 1e-9
    got = sorted(out.collect(), key=lambda r: (r.row.vec_id, r.row.row or ""))
    x = np.floor(np.array([r[1] for r in sorted(rows, key=lambda r: (r[0], r[2] or ""))], np.float64) * 1024).astype(np.int64) + 100_000
    away = x - x.mean(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = away @ vectors[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    have = np.array([r.whitened for r in got])
    assert np.allclose(have * np.sign(have[5]), want * np.sign(want[5]), atol=1e-9)
    assert np.allclose(got[0].explained, values[::-1][:3] / values.sum())
    assert [r.deviation for r in got] == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist() and {r.n for r in got} == {len(x)}


def test_equal_vectors_have_no_directions(spark):
    out = whitening.whiten(spark.createDataFrame([(i, [1.5] * 4, None, None) for i in range(3)], SCHEMA), "vector", components=2)
    assert {(tuple(r.whitened), r.deviation) for r in out.collect()} == {((0.0, 0.0), 0)}
    assert whitening.identity_error(out).first()[0] == 0
