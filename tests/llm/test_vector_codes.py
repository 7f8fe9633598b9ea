"""Vector codes against plain k-means on made-up vectors, odd ones included."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from taxlens.llm.vector_codes import compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string, vector string"


def _plain(rows):
    """Codes, errors and codebook hash by comparing each part with every entry."""
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    parts = [[[math.floor(256 * float(np.float32(x))) for x in r[1][p:p + 2]] for p in range(0, 32, 2)] for r in kept]
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0], parts[i]))[:64]
    books = [[parts[i][p] for i in first] for p in range(16)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min((gap(part, e), k) for k, e in enumerate(books[p])) for p, part in enumerate(row)] for row in parts]
    for _ in range(2):
        members = defaultdict(list)
        for row, found in zip(parts, assign()):
            for p, (_, k) in enumerate(found):
                members[p, k].append(row[p])
        for (p, k), group in members.items():
            books[p][k] = [sum(c) // len(group) for c in zip(*group)]
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    errors = defaultdict(int)
    found = [(r[0], r[2], "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for r, f in zip(kept, assign())]
    for _, label, _, error in found:
        errors[label] += error
    return sorted((i, code, error, errors[label], digest) for i, label, code, error in found)


@pytest.mark.parametrize("count", [5, 400])
def test_codes_equal_plain_k_means(spark, count):
    rng = np.random.default_rng(count)
    vectors = np.round(rng.normal(0, 0.1, (count, 32)), 2)
    rows = [(int(i) * 7 % 1009, v.tolist(), [None, 1, 1, 2][i % 4], "c", None) for i, v in enumerate(vectors)]
    rows += [rows[1], rows[1], (2000, None, 1, None, None), (2001, [], 1, None, None), (2002, [None] * 32, 1, None, None),
             (2003, [float("nan")] * 32, 2, None, None), (2004, [float("-inf")] + [0.0] * 31, 2, None, None), (2005, [0.0] * 32, 3, None, None)]
    result = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert result.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, result.collect())) == _plain(rows)


def test_rings_find_the_nearest_entry_from_any_start():
    rng = np.random.default_rng(5)
    parts, book = rng.integers(-9, 9, (3000, 3)), rng.integers(-9, 9, (40, 3))
    every = ((parts[:, None] - book[None]) ** 2).sum(2)
    best, distance = nearest_entries(parts, rng.integers(0, 40, 3000), book)
    assert (best == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_empty_table_and_vectors_of_other_lengths(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, [0.5] * 16, 1, None, None), (2, [0.5] * 32, 1, None, None), (3, [1e30] * 16, 1, None, None)]
    result = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.error) for r in result) == [(1, 0), (3, 0)]
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, [0.5] * 15, 1, None, None)], SCHEMA))


def test_groups_of_any_size_keep_all_rows(spark):
    from pyspark.sql import functions as F

    from taxlens.llm.hot_keys import join_group_values

    rows = spark.range(6000).select("id", F.when(F.col("id") < 4000, F.lit("hot")).when(F.col("id") < 5990, F.col("id").cast("string")).alias("key"))
    groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.min("id").alias("least"))
    found = {r.id: r.least for r in join_group_values(rows, groups, "key").collect()}
    assert found == {i: 0 if i < 4000 else i if i < 5990 else 5990 for i in range(6000)}
