"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation is learned that brings the vectors close to the corners of a cube; the signs
after it are a vector's code. Codes are cut into substrings and every substring has an
index from its value to the rows. If two codes differ in few bits, they differ in fewer
still in one of the substrings, so looking up the values near the query's in each index finds
every code within a radius. What is found is ranked by the distance of the vectors
themselves. The radius is measured: it covers the true neighbours of some sample queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxlens.llm.vector_codes import usable

NEAREST = 10
# Rows that the rotation is learned from, and queries whose true neighbours set the radius.
LEARNED_ROWS, SAMPLE_QUERIES = 4096, 64
# Share of the true neighbours of the sample queries that the radius must cover.
COVERED = 0.97
SUBSTRING_BITS = 8
SMALL_BLOCK, LARGE_BLOCK, FEW_BLOCKS = 1 << 13, 1 << 19, 64
BITS = np.array([bin(v).count("1") for v in range(1 << SUBSTRING_BITS)], np.uint8)


def learn_rotation(vectors: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the vectors, and the rotation that brings them closest to their own signs."""
    mean = vectors.mean(0)
    centred = vectors - mean
    rotation = np.linalg.svd(np.random.default_rng(0).normal(size=(vectors.shape[1],) * 2))[0]
    for _ in range(rounds):
        turned = centred @ rotation
        left, _, right = np.linalg.svd(np.where(turned > 0, 1.0, -1.0).T @ centred)
        rotation = (left @ right).T
    return mean, rotation


def binary_codes(vectors: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Signs of the turned vectors, one byte for each substring of eight bits."""
    return np.packbits((vectors - mean) @ rotation > 0, axis=1)


def probe_limits(radius: int, substrings: int) -> list[int]:
    """How many bits to allow in each substring so that no code within ``radius`` is missed.

    A code that exceeds every limit differs in at least the sum of (limit + 1) bits, which is radius + 1.
    """
    return [(radius + 1 + k) // substrings - 1 for k in range(substrings)]


class CodeIndex:
    """For each substring of the codes, the rows in order of its value."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.rows = [np.argsort(part, kind="stable") for part in codes.T]
        self.ends = [np.cumsum(np.bincount(part, minlength=len(BITS))) for part in codes.T]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        for value, limit, rows, ends in zip(code, probe_limits(radius, len(code)), self.rows, self.ends, strict=True):
            near = np.flatnonzero(BITS[np.arange(len(BITS)) ^ value] <= limit) if limit >= 0 else ()
            for v in near:
                found[rows[ends[v - 1] if v else 0:ends[v]]] = True
        rows = np.flatnonzero(found)
        return rows[BITS[self.codes[rows] ^ code].sum(1, dtype=np.int64) <= radius]


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _closest(query: np.ndarray, own: int, ids: np.ndarray, vectors: np.ndarray, squares: np.ndarray, rows: np.ndarray, count: int):
    """The ``count`` nearest of ``rows`` to a query and their distances; ties go to smaller ids."""
    rows = rows[ids[rows] != own]
    rough = squares[rows] - 2 * (vectors[rows] @ query)
    if len(rows) > count:
        # The rough distance only sorts out; rounding must not cost a row its place.
        bound = np.partition(rough, count - 1)[count - 1]
        rows = rows[rough <= bound + 1e-9 * (1 + abs(bound) + query @ query)]
    if len(rows) > 16 * count:
        # Many rows at one distance: only their smallest ids can count.
        exact = ((vectors[rows] - query) ** 2).sum(1)
        rows = rows[np.lexsort((ids[rows], exact))[:count]]
    exact = np.sqrt(((vectors[rows] - query) ** 2).sum(1))
    best = np.lexsort((ids[rows], exact))[:count]
    return rows[best], exact[best]


def _search_block(block: pa.Table, mean: np.ndarray, rotation: np.ndarray, radius: int, count: int) -> pa.Table:
    """The nearest rows of a block for each query that was sent to it."""
    is_query = block.column("is_query").to_numpy()
    ids, vectors = block.column("vec_id").to_numpy(), _matrix(block.column("vector"), block.num_rows)
    queries, asked = vectors[is_query], ids[is_query]
    ids, vectors = ids[~is_query], vectors[~is_query]
    out: list[tuple] = []
    if len(ids) and len(asked):
        index, squares = CodeIndex(binary_codes(vectors, mean, rotation)), (vectors ** 2).sum(1)
        for own, query, code in zip(asked.tolist(), queries, binary_codes(queries, mean, rotation), strict=True):
            near, within = index.within(code, radius), radius
            while len(near) < min(len(ids), count + 1):  # a query far from all others
                within += SUBSTRING_BITS
                near = index.within(code, within)
            rows, scores = _closest(query, own, ids, vectors, squares, near, count)
            out.append((np.full(len(rows), own), ids[rows], scores))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def _true_neighbours(batches: Iterator[pa.RecordBatch], asked: np.ndarray, queries: np.ndarray, count: int) -> Iterator[pa.RecordBatch]:
    """The nearest rows of each batch to the sample queries, by comparing all."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), batch.num_rows)
        squares, every = (vectors ** 2).sum(1), np.arange(len(ids))
        for own, query in zip(asked.tolist(), queries, strict=True):
            rows, scores = _closest(query, own, ids, vectors, squares, every, count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), own)), pa.array(ids[rows]), pa.array(scores), batch.column("vector").take(pa.array(rows))],
                ["query_id", "vec_id", "score", "vector"])


def _best(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest rows of each query with their rank."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def covering_radius(rows: DataFrame, queries: DataFrame, mean: np.ndarray, rotation: np.ndarray, count: int) -> int:
    """The number of bits within which the codes of most true neighbours of some queries lie."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_QUERIES).collect()
    if not sample:
        return 0
    asked, vectors = np.array([r["vec_id"] for r in sample]), np.array([r["vector"] for r in sample], np.float64)
    task = partial(_true_neighbours, asked=asked, queries=vectors, count=count)
    true = _best(rows.select("vec_id", "vector").mapInArrow(task, "query_id long, vec_id long, score double, vector array<float>"), count).collect()
    if not true:
        return 0
    codes = dict(zip(asked.tolist(), binary_codes(vectors, mean, rotation), strict=True))
    near = binary_codes(np.array([r["vector"] for r in true], np.float64), mean, rotation)
    bits = BITS[near ^ np.array([codes[r["query_id"]] for r in true])].sum(1, dtype=np.int64)
    return int(np.quantile(bits, COVERED, method="higher"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", count: int = NEAREST) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` to each row of ``queries``, by Euclidean distance.

    Both tables have an integer ``vec_id`` and an ``embedding``; a row with the query's own id is
    no neighbour of it. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the exact
    distance of the vectors as given). Ties go to the smaller id.

    The result is approximate: neighbours whose codes lie outside the radius are missed, about 3
    in 100. Vectors take no part if they are null, zero, hold null or non-finite components, or
    differ in length from most. Repeated rows are all found; queries with one id count once. An
    empty table gives an empty result.

    Rows are dealt to blocks and each block gets all queries, in parts of half a million at most,
    so a task holds one block and one part. Vectors without any structure have wide radii, and
    then most rows of a block are looked at for each query.
    """
    def read(table: DataFrame) -> DataFrame:
        return table.filter(usable(vector) & F.exists(vector, lambda x: x != 0)).select(
            F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<float>").alias("vector")).filter("vec_id is not null")

    rows, asked = read(vectors), read(queries).dropDuplicates(["vec_id"])
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return rows.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0D as score")
    length, total = lengths
    rows, asked = rows.filter(F.size("vector") == length), asked.filter(F.size("vector") == length)
    one_in = -(-total // LEARNED_ROWS)
    learned = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(one_in)) == 0).limit(2 * LEARNED_ROWS).select("vector").collect()
    mean, rotation = learn_rotation(np.array([r["vector"] for r in learned] or [[0.0] * length], np.float64))
    radius = covering_radius(rows, asked, mean, rotation, count)
    blocks = max(min(FEW_BLOCKS, -(-total // SMALL_BLOCK)), -(-total // LARGE_BLOCK))
    parts = -(-max(asked.count(), 1) // LARGE_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    row = F.xxhash64(F.monotonically_increasing_id())
    base = rows.select("vec_id", "vector", F.lit(False).alias("is_query"), F.pmod(row, F.lit(blocks)).cast("int").alias("block"), every(parts).alias("part"))
    sent = asked.select("vec_id", "vector", F.lit(True).alias("is_query"), every(blocks).alias("block"),
                        F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"))
    search = partial(_search_block, mean=mean, rotation=rotation, radius=radius, count=count)
    found = base.unionByName(sent).groupBy("block", "part").applyInArrow(lambda block: search(block), "query_id long, vec_id long, score double")
    return _best(found, count).select("query_id", "rank", "vec_id", "score")
