"""Vector search against comparing all vectors, on made-up ones."""

from __future__ import annotations

import numpy as np
import pytest
from comparing import data_dir

from taxlens.llm.vector_search import BITS, CodeIndex, binary_codes, learn_rotation, nearest_vectors, probe_limits

SCHEMA = "vec_id long, embedding array<float>, label int, score string, vector string"


def _true(ids, vectors, count=10):
    vectors = np.asarray(vectors, np.float32).astype(np.float64)
    out = {}
    for i, query in zip(ids, vectors):
        if i % 100 == 0:
            far = np.sqrt(((vectors - query) ** 2).sum(1))
            order = [k for k in np.lexsort((ids, far)) if ids[k] != i][:count]
            out[int(i)] = [(int(ids[k]), far[k]) for k in order]
    return out


def _check(rows, expected, least):
    """Ranks, scores and order hold; returns nothing but fails below the ``least`` share of true neighbours."""
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    hits = 0
    for query, near in expected.items():
        got = found.get(query, [])
        assert got == sorted(got, key=lambda g: (g[1], g[0])) and len({i for i, _ in got}) == len(got) and query not in dict(got)
        hits += len({i for i, _ in near} & {i for i, _ in got})
        for i, score in got:
            assert dict(near).get(i, score) == pytest.approx(score, abs=1e-12)
    assert hits >= least * sum(map(len, expected.values()))


def test_recall_on_made_up_clusters_and_copies(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 32))[rng.integers(0, 30, 4000)] + 0.3 * rng.normal(size=(4000, 32))
    vectors[::3] = vectors[0]  # one vector holds a third of all rows
    ids = rng.permutation(4000)
    rows = [(int(i), v.tolist(), 1, "s", None) for i, v in zip(ids, vectors)]
    odd = [(5000, None), (5100, []), (5200, [0.0] * 32), (5300, [None] * 32), (5400, [float("nan")] * 32), (5500, [1.0] * 5), (None, [1.0] * 32)]
    table = spark.createDataFrame([*rows, *[(i, v, None, None, None) for i, v in odd]], SCHEMA).repartition(3)
    _check(nearest_vectors(table, table.filter("vec_id % 100 = 0")).collect(), _true(ids, vectors), 0.9)


def test_recall_on_stored_vectors(spark):
    table = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet")
    stored = table.collect()
    _check(nearest_vectors(table, table.filter("vec_id % 100 = 0")).collect(),
           _true(np.array([r.vec_id for r in stored]), [r.embedding for r in stored]), 0.9)


def test_few_and_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(empty, empty).collect() == []
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, None, None), (1, [1.0, 3.0], 1, None, None), (2, [1.0, 3.0], 1, None, None)], SCHEMA)
    assert [tuple(r) for r in nearest_vectors(few, few.filter("vec_id = 0")).orderBy("rank").collect()] == [(0, 1, 1, 3.0), (0, 2, 2, 3.0)]


def test_index_finds_every_code_within_the_radius():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(2000, 40))
    codes = binary_codes(vectors, *learn_rotation(vectors))
    index = CodeIndex(codes)
    for radius in (0, 3, 9, 14, 40):
        assert sum(limit + 1 for limit in probe_limits(radius, 5)) == radius + 1
        for code in codes[:20]:
            far = BITS[codes ^ code].sum(1, dtype=int)
            assert index.within(code, radius).tolist() == np.flatnonzero(far <= radius).tolist()
