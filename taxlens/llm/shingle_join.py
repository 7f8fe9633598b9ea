"""Link documents whose word n-gram sets overlap, by a blocked sparse matrix product.

Documents are the rows of an incidence matrix and n-grams its columns; the product of the
matrix with its transpose counts shared n-grams. Only tiles where a link is possible are
multiplied: rows meet in a tile when the first columns of several random column orders
agree, with so many orders that a linked pair misses every tile once in a billion. Pairs
are discarded first whose sizes, or whose sizes and parities, rule out a link: a row has a
bit for each of a few hundred column groups, set if it has an odd number of n-grams there, so
two rows differ in at least as many n-grams as bits. Overlaps are then added up column block
by column block, and a pair is dropped once the rest can't reach the bound.

Rows with equal sets are one row of the matrix. A tile of a few rows is multiplied at once.
A larger one is not expanded into all its pairs: its rows are compared to a few of them,
linked rows are merged, and tiles that hold a single component are done. Rounds with more
rows to compare to follow until all tiles are done.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxlens.llm.text_arrays import is_space, mixed, small_pieces, span_hashes, spans, text_bytes, windows
from taxlens.session import materialize

WORDS = 5
PERCENT = 80
MISSED = 1e-9
# The product is made over 2 to this power column blocks, for so many pairs at once.
BLOCK_BITS = 2
PAIRS_AT_ONCE = 1000
# Column groups whose parity is kept, 64 to a number.
PARITY_WORDS = 8
# Rows that all others of a tile are compared to: one at first, then so many times more each round.
# A tile with at most SMALL_TILE times as many rows left is finished at once.
MORE_HEADS = 16
SMALL_TILE = 8


def tile_shape(percent: int) -> tuple[int, int]:
    """Column orders per tile key, and tile keys per row, for links from ``percent`` up."""
    orders = 6 if percent >= 88 else 4
    return orders, ceil(log(MISSED) / log(1 - (percent / 100) ** orders))


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of all texts end to end, and where each text begins."""
    data, bounds = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends = spans(~is_space(data), bounds)
    firsts = np.searchsorted(starts, bounds)
    hashes = span_hashes(data, starts, ends)
    grams, at = windows(hashes, firsts, width)
    text = np.searchsorted(firsts, at, "right") - 1
    # Fewer words than an n-gram has: the whole sequence is one.
    sizes = np.diff(firsts)
    for n in range(1, width):
        short = np.flatnonzero(sizes == n)
        if len(short):
            whole = mixed(sum(hashes[firsts[short] + k] * np.uint64(2 * k + 3) for k in range(n)) + np.uint64(n))
            grams, text = np.append(grams, whole), np.append(text, short)
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(bounds)))


def _tile_keys(grams: np.ndarray, bounds: np.ndarray, orders: int, keys: int) -> np.ndarray:
    """Tile keys of every row that has columns; zeros for the others."""
    filled = np.flatnonzero(np.diff(bounds))
    found = np.zeros((len(bounds) - 1, keys), np.uint64)
    if not len(filled):
        return found
    seeds = mixed(np.arange(1, 2 * orders * keys + 1, dtype=np.uint64)).astype(np.uint32)
    short, turned = (grams >> np.uint64(32)).astype(np.uint32), np.empty(len(grams), np.uint32)
    for key in range(keys):
        total = np.full(len(filled), key, np.uint64)
        for k in range(key * orders, (key + 1) * orders):
            np.bitwise_xor(short, seeds[2 * k], out=turned)
            np.multiply(turned, seeds[2 * k + 1] | np.uint32(1), out=turned)
            total = mixed(total * np.uint64(31) + np.minimum.reduceat(turned, bounds[filled]))
        found[filled, key] = total
    return found


def _parities(grams: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Whether each text has an odd number of n-grams in each column group."""
    groups, n = 64 * PARITY_WORDS, len(bounds) - 1
    cell = np.repeat(np.arange(n), np.diff(bounds)) * groups + (grams % np.uint64(groups)).astype(np.int64)
    odd = np.bincount(cell, minlength=n * groups).astype(np.uint8) & 1
    return pa.ListArray.from_arrays(pa.array(np.arange(0, n * PARITY_WORDS + 1, PARITY_WORDS, dtype=np.int32)), pa.array(np.packbits(odd).view(np.int64)))


def _describe(width: int, orders: int, keys: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, "text"):
            grams, bounds = _shingles(piece.column("text"), width)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(x, dtype=np.uint64)]) for x in (mixed(grams), mixed(grams ^ np.uint64(0x5DEECE66D)))]
            one, other = ((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums)
            tiles = _tile_keys(grams, bounds, orders, keys)
            yield pa.RecordBatch.from_arrays(
                [*[piece.column(c) for c in ("row", "doc_id", "content")], pa.array(np.diff(bounds).astype(np.int64)), pa.array(one), pa.array(other),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, tiles.size + 1, keys, dtype=np.int32)), pa.array(tiles.ravel().view(np.int64))),
                 _parities(grams, bounds)],
                names=["row", "doc_id", "content", "n_shingles", "set_a", "set_b", "tiles", "odd"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in small_pieces(batches, "text"):
            grams, bounds = _shingles(piece.column("text"), width)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(grams.view(np.int64)))
            yield pa.RecordBatch.from_arrays([piece.column("node"), lists], names=["node", "grams"])
    return run


def _overlap_reaches(percent: int):
    """Keep pairs whose overlap, added up over column blocks, reaches the bound that follows from their sizes."""
    def parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair number, column and key (both in one number, so that all pairs merge at once) of each entry."""
        sizes = column.value_lengths().to_numpy()
        pair, gram = np.repeat(np.arange(len(sizes)), sizes), column.flatten().to_numpy().view(np.uint64)
        block = (gram >> np.uint64(64 - BLOCK_BITS)).astype(np.int64)
        return pair, block, pair.astype(np.uint64) << np.uint64(54) | gram >> np.uint64(10)

    def reaches(one: pa.Array, other: pa.Array) -> np.ndarray:
        (pair_a, block_a, key_a), (pair_b, block_b, key_b) = parts(one), parts(other)
        n, blocks = len(one), 1 << BLOCK_BITS
        left_a, left_b = (np.bincount(p * blocks + b, minlength=n * blocks).reshape(n, blocks)[:, ::-1].cumsum(1)[:, ::-1]
                          for p, b in ((pair_a, block_a), (pair_b, block_b)))
        # 100 x shared >= percent x (|a| + |b| - shared)
        needed = -(-percent * (left_a[:, 0] + left_b[:, 0]) // (100 + percent))
        shared = np.zeros(n, np.int64)
        for k in range(blocks):
            alive = shared + np.minimum(left_a[:, k], left_b[:, k]) >= needed
            columns, entries = key_a[(block_a == k) & alive[pair_a]], (block_b == k) & alive[pair_b]
            if len(columns):
                at = np.searchsorted(columns, key_b[entries])
                equal = columns[np.minimum(at, len(columns) - 1)] == key_b[entries]
                shared += np.bincount(pair_b[entries][equal], minlength=n)
        return shared >= needed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAIRS_AT_ONCE):
                part = batch.slice(at, PAIRS_AT_ONCE)
                linked = pa.array(reaches(part.column("one"), part.column("other")))
                yield pa.RecordBatch.from_arrays([part.column(c).filter(linked) for c in ("low", "high")], names=["low", "high"])
    return run


def _possible_pairs(tiles: DataFrame, hubs: DataFrame, percent: int) -> DataFrame:
    """Each row with each hub of its tiles that it may be linked to; once, however many tiles they share."""
    met = F.collect_list("tile").over(Window.partitionBy("node"))
    other = hubs.select("tile", F.col("node").alias("hub"), F.col("root").alias("hub_root"), F.col("n_shingles").alias("hub_size"), F.col("odd").alias("hub_odd"), met.alias("hub_met"))
    fits = 100 * F.least("n_shingles", "hub_size") >= percent * F.greatest("n_shingles", "hub_size")
    differing = sum(F.bit_count(F.col("odd")[k].bitwiseXOR(F.col("hub_odd")[k])) for k in range(PARITY_WORDS))
    # Linked sets differ in at most (100 - percent) / (100 + percent) of their sizes' sum.
    fits &= (100 + percent) * differing <= (100 - percent) * (F.col("n_shingles") + F.col("hub_size"))
    first = F.col("tile") == F.array_min(F.array_intersect("met", "hub_met"))
    return tiles.withColumn("met", met).join(other, "tile").filter((F.col("root") != F.col("hub_root")) & fits & first)


def _linked(tiles: DataFrame, hubs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Edges (low, high) between the roots of linked rows, each row compared to the hubs of its tiles."""
    up = F.col("node") < F.col("hub")
    pairs = _possible_pairs(tiles, hubs, percent).select(
        F.least("node", "hub").alias("one_node"), F.greatest("node", "hub").alias("other_node"),
        F.when(up, F.col("root")).otherwise(F.col("hub_root")).alias("low"), F.when(up, F.col("hub_root")).otherwise(F.col("root")).alias("high")).distinct()
    one, two = (sets.select(F.col("node").alias(f"{g}_node"), F.col("grams").alias(g)) for g in ("one", "other"))
    return pairs.join(one, "one_node").join(two, "other_node").select("low", "high", "one", "other").mapInArrow(
        _overlap_reaches(percent), "low long, high long").distinct()


def _merge(roots: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hang every root on its smallest neighbour; returns the roots and the edges left between different ones.

    Repeated until no edge is left, this brings each component to one root. The graph shrinks by itself.
    """
    both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
    parents = materialize(both.groupBy("low").agg(F.least(F.min("high"), F.col("low")).alias("parent")), "parents")
    up = parents.select(F.col("low").alias("root"), "parent")
    roots = materialize(roots.join(up, "root", "left").select("node", F.coalesce("parent", "root").alias("root"), "n_shingles", "odd"), "roots")
    low, high = (parents.select(F.col("low").alias(c), F.col("parent").alias(f"{c}_parent")) for c in ("low", "high"))
    left = edges.join(low, "low").join(high, "high").filter("low_parent != high_parent").select(
        F.least("low_parent", "high_parent").alias("low"), F.greatest("low_parent", "high_parent").alias("high"))
    return roots, materialize(left.distinct(), "edges")


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of documents whose sets of ``words``-word n-grams have a Jaccard similarity of ``percent`` or more.

    ASCII letters are compared in lower case. A text with fewer words is a single n-gram;
    one without words, or null, has none and is linked with nothing. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest doc_id of the
    component, itself included) and ``kept``: whether it is the one to keep of its
    component (of repeated rows with the smallest id, exactly one), and ``content``, the
    xxhash64 of the text, which with ``doc_id`` finds the row again. Other columns are
    ignored; an empty table gives an empty result.
    """
    orders, keys = tile_shape(percent)
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("content"))
    kind = chosen.schema["doc_id"].dataType.simpleString()
    rows = materialize(
        chosen.select(F.monotonically_increasing_id().alias("row"), "*").mapInArrow(
            _describe(words, orders, keys), f"row long, doc_id {kind}, content long, n_shingles long, set_a long, set_b long, tiles array<long>, odd array<long>"), "rows")

    # One node per distinct set: the first row that has it.
    same = ["n_shingles", "set_a", "set_b"]
    nodes = materialize(rows.filter("n_shingles > 0").groupBy(*same).agg(F.min("row").alias("node"), F.min("odd").alias("odd")), "nodes")
    firsts = rows.join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
    tiles = firsts.select(F.col("row").alias("node"), F.explode("tiles").alias("tile"))
    shared = tiles.groupBy("tile").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("tile")
    tiles = materialize(tiles.join(shared, "tile"), "tiles")

    wanted = firsts.join(tiles.select(F.col("node").alias("row")).distinct(), "row", "left_semi").select(
        F.col("row").alias("node"), F.col("doc_id").alias("id"), F.col("content").alias("key"))
    texts = chosen.join(wanted, (F.col("content") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id")))
    sets = materialize(texts.select("node", "text").mapInArrow(_sets(words), "node long, grams array<long>").dropDuplicates(["node"]), "sets")

    met = tiles.select("node").distinct()
    roots = materialize(nodes.join(met, "node").select("node", F.col("node").alias("root"), "n_shingles", "odd"), "roots")
    heads = 1
    while not tiles.isEmpty():
        placed = tiles.join(roots, "node")
        several = placed.groupBy("tile").agg(F.count(F.lit(1)).alias("n"), F.min("root").alias("a"), F.max("root").alias("b")).filter("a != b")
        tiles = materialize(placed.join(several.select("tile", "n"), "tile"), "tiles")
        slot = F.when(F.col("n") <= SMALL_TILE * heads, F.col("node")).otherwise(F.pmod(F.xxhash64("node"), F.lit(heads)))
        head = F.min(F.struct("node", "root", "n_shingles", "odd"))
        hubs = materialize(tiles.groupBy("tile", slot.alias("slot")).agg(head.alias("hub")).select("tile", "hub.*"), "hubs")
        edges = materialize(_linked(tiles, hubs, sets, percent), "links")
        # All links found so far are merged before more rows are compared, so that no linked rows meet again.
        while not edges.isEmpty():
            roots, edges = _merge(roots, edges)
        # A row that all others of its tile were compared to is done there.
        tiles = materialize(tiles.join(hubs.select("tile", "node"), ["tile", "node"], "left_anti").select("tile", "node"), "tiles")
        heads *= MORE_HEADS

    of_set = nodes.join(roots.select("node", "root"), "node", "left").select(*same, F.coalesce("root", "node").alias("root"))
    joined = rows.drop("tiles", "odd").join(of_set, same, "left").withColumn("root", F.coalesce("root", -1 - F.col("row")))
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("row").alias("row"))
    best = joined.groupBy("root").agg(F.min(rank).alias("first"))
    return joined.join(best, "root").select("doc_id", "n_shingles", F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"), "content")
