"""Compress vectors to one byte per part, with codebooks learned by ball k-means.

A vector is cut into equal parts, and each part position has a codebook of its own. The
parts assigned to an entry form a ball around it. Only entries within twice the ball's
radius can take a part over. Parts nearer to their entry than half the way to the next one
are the stable core and are not compared at all. The others lie in rings: a part in the
n-th ring is compared with the n nearest entries and no more. All sums are of integers, so
results do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.llm.hot_keys import join_group_values
from taxlens.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
# Scaled components are held within this bound, so that no distance leaves 64 bits.
LARGEST = 1 << 24
ROWS_AT_ONCE = 1 << 15
ITEMS = "array<int>"


def usable(vector: str) -> F.Column:
    """Whether a vector has components and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def nearest_entries(parts: np.ndarray, codes: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` to each part and its squared distance; ties go to the lower index.

    ``codes`` names an entry for each part to start from. Any will do, but a near one
    leaves little to compare.
    """
    between = ((book[:, None] - book[None]) ** 2).sum(2)
    best, distance = codes.copy(), ((parts - book[codes]) ** 2).sum(1)
    radius = np.zeros(len(book), np.int64)
    np.maximum.at(radius, codes, distance)
    # Neighbours of each ball from near to far; its own entry comes first and the rest is out of reach.
    reach = np.where(between <= 4 * radius[:, None], between, np.iinfo(np.int64).max)
    np.fill_diagonal(reach, -1)
    order = np.argsort(reach, axis=1, kind="stable")
    reach = np.take_along_axis(reach, order, axis=1)
    outside, limit = np.arange(len(parts)), 4 * distance
    for ring in range(1, len(book)):
        outside = outside[reach[codes[outside], ring] <= limit[outside]]
        if not len(outside):
            break
        entry = order[codes[outside], ring]
        new = ((parts[outside] - book[entry]) ** 2).sum(1)
        better = (new < distance[outside]) | ((new == distance[outside]) & (entry < best[outside]))
        best[outside[better]], distance[outside[better]] = entry[better], new[better]
    return best, distance


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined to tables of some thousand rows, so that balls are well filled."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= ROWS_AT_ONCE:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1).astype(np.int64)


def _assigned(table: pa.Table, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts (row, part, component), their entries and squared distances."""
    rows = table.num_rows
    parts = _matrix(table.column("vector"), rows).reshape(rows, len(books), -1)
    old = _matrix(table.column("codes"), rows) if "codes" in table.column_names else np.zeros((rows, len(books)), np.int64)
    found = [nearest_entries(parts[:, p], old[:, p], books[p]) for p in range(len(books))]
    return parts, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def _lists(values: np.ndarray) -> pa.Array:
    flat = pa.array(values.astype(np.int32).ravel())
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), flat)


def _with_codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for table in _tables(batches):
        _, codes, _ = _assigned(table, books)
        yield from table.append_column("codes", _lists(codes)).to_batches()


def _with_errors(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    for table in _tables(batches):
        _, codes, distances = _assigned(table, books)
        text = codes.astype(np.uint8).tobytes().hex()
        width = 2 * codes.shape[1]
        yield from (table.select(["vec_id", "label"])
                    .append_column("code", pa.array([text[i:i + width] for i in range(0, len(text), width)], pa.string()))
                    .append_column("error", pa.array(distances.sum(1))).to_batches())


def _part_sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per task, one row for each entry in use: its place, the number of its parts and their sums."""
    positions, entries, width = books.shape
    sums = np.zeros((positions * entries, width + 1), np.int64)
    for table in _tables(batches):
        parts, codes, _ = _assigned(table, books)
        for p in range(positions):
            order = np.argsort(codes[:, p], kind="stable")
            used, firsts = np.unique(codes[order, p], return_index=True)
            sums[p * entries + used, 1:] += np.add.reduceat(parts[order, p], firsts, axis=0)
            sums[p * entries + used, 0] += np.diff(np.append(firsts, len(order)))
    used = np.flatnonzero(sums[:, 0])
    if len(used):
        columns = [pa.array(used.astype(np.int32)), *[pa.array(sums[used, k].copy()) for k in range(width + 1)]]
        yield pa.RecordBatch.from_arrays(columns, ["entry", *[f"s{k}" for k in range(width + 1)]])


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries lie at the floored mean of their parts; unused ones stay."""
    names = [f"s{k}" for k in range(books.shape[2] + 1)]
    task: Callable = partial(_part_sums, books=books)
    sums = rows.mapInArrow(task, "entry int, " + ", ".join(f"{n} long" for n in names))
    moved = books.reshape(-1, books.shape[2]).copy()
    for row in sums.groupBy("entry").agg(*[F.sum(n).alias(n) for n in names]).collect():  # at most one row per entry
        moved[row["entry"]] = [row[n] // row["s0"] for n in names[1:]]
    return moved.reshape(books.shape)


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Code every vector by the nearest codebook entry of each of its parts.

    Components count as floor(256 x). Codebooks start from the vectors with the ``entries``
    smallest ids (all, if there are fewer) and move ``rounds`` times to the floored means of
    their parts. Returns ``vec_id``, ``code`` (two hex digits for each part), ``error`` (squared
    distance to the coded vector), ``label_error`` (sum over the rows of a label, nulls
    together) and ``codebooks_sha256`` (of all final components, in order).

    Left out are vectors that are null, empty, hold null or non-finite components, or differ in
    length from the first one. That length must be a multiple of ``parts``. Components beyond
    65,536 count as that bound. Repeated rows and ids are coded like any others; of rows with
    one id, the least vector is first. An empty table gives an empty result. The driver holds
    the codebooks alone, whose size is fixed.
    """
    scaled = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    rows = vectors.filter(usable(vector)).select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), scaled.alias("vector"))
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    if not first:
        empty = "cast(null as string) as code", "0L as error", "0L as label_error", "'' as codebooks_sha256"
        return rows.selectExpr("vec_id", *empty)
    length = len(first[0]["vector"])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    start = np.array([r["vector"] for r in first if len(r["vector"]) == length], np.int64)
    books = np.ascontiguousarray(start.reshape(len(start), parts, -1).transpose(1, 0, 2))
    rows = rows.filter(F.size("vector") == length)
    kinds = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}"
    coded = materialize(rows.mapInArrow(partial(_with_codes, books=books), f"{kinds}, vector {ITEMS}, codes {ITEMS}"), "vector-codes")
    for _ in range(rounds):
        books = _moved(coded, books)
    final = materialize(coded.mapInArrow(partial(_with_errors, books=books), f"{kinds}, code string, error long"), "vector-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = final.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("rows"))
    return join_group_values(final, totals, "label").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
