"""Exact deduplication by naming text blocks with integers.

Each text is cut into blocks of a fixed size. All blocks are sorted, and equal blocks get
the same integer name. Adjacent names are then paired and the pairs named in the same way,
until every document is left with one name. Two texts have the same name if and only if
they are equal: no hash is involved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlens.session import materialize

BLOCK_BYTES = 1024
WHITE_SPACE = "[ \\t-\\r]+"

_NAMED = ("row long, doc_id {id}, sha binary, blocks long, left_blocks long, pos long, part int, local long, "
          "first binary, last binary, names long")


def _name_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the distinct keys of one sorted partition; the last row out describes the partition."""
    part = TaskContext.get().partitionId()
    first = last = None
    names = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column("key")
        new = np.ones(len(keys), dtype=bool)
        new[1:] = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        new[0] = names == 0 or keys[0].as_py() != last
        local = names - 1 + np.cumsum(new)
        names = int(local[-1]) + 1
        first = keys[0].as_py() if first is None else first
        last = keys[-1].as_py()
        kept = [batch.column(c) for c in ("row", "doc_id", "sha", "blocks", "left_blocks", "pos")]
        n = len(keys)
        yield _batch([*kept, pa.array(np.full(n, part, np.int32)), pa.array(local.astype(np.int64)),
                      pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.int64())])
        kind = batch.column("doc_id").type
    if first is not None:
        yield _batch([pa.nulls(1, pa.int64()), pa.nulls(1, kind), pa.nulls(1, pa.binary()), *[pa.nulls(1, pa.int64())] * 3,
                      pa.array([part], pa.int32()), pa.nulls(1, pa.int64()), pa.array([first], pa.binary()),
                      pa.array([last], pa.binary()), pa.array([names], pa.int64())])


def _batch(columns: list[pa.Array]) -> pa.RecordBatch:
    names = ["row", "doc_id", "sha", "blocks", "left_blocks", "pos", "part", "local", "first", "last", "names"]
    return pa.RecordBatch.from_arrays(columns, names=names)


def _named(keyed: DataFrame) -> DataFrame:
    """Replace the ``key`` of each row by an integer that only equal keys share.

    Rows are sorted by key and row, so the copies of a frequent block spread over many
    partitions. Only the first and last key of each partition reach the driver; they tell
    where a run of equal keys goes on in the next partition.
    """
    spark = keyed.sparkSession
    ranged = keyed.repartitionByRange("key", "row", "pos").sortWithinPartitions("key", "row", "pos")
    schema = _NAMED.format(id=keyed.schema["doc_id"].dataType.simpleString())
    done = materialize(ranged.mapInArrow(_name_sorted, schema), "names")
    offsets, total, last = [], 0, None
    for edge in done.filter("names is not null").select("part", "first", "last", "names").orderBy("part").collect():
        total -= bytes(edge["first"]) == last
        offsets.append((edge["part"], total))
        total += edge["names"]
        last = bytes(edge["last"])
    bases = spark.createDataFrame(offsets, "part int, base long")
    rows = done.filter("names is null").join(bases, "part")
    return rows.select("row", "doc_id", "sha", "blocks", "left_blocks", "pos", (F.col("base") + F.col("local")).alias("name"))


def normal_bytes(text: str) -> Column:
    """The text in UTF-8 with each run of white space as one space; null is empty."""
    return F.encode(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " "), "UTF-8")


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are equal once each run of white space is one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest doc_id of the group),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text). A null text
    counts as empty. Null ids sort last. Of repeated rows with the same id exactly one is
    kept. Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    whole = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), normal_bytes(text).alias("bytes"))
    counted = whole.select("row", "doc_id", "bytes", F.unhex(F.sha2("bytes", 256)).alias("sha"),
                           F.greatest(F.ceil(F.length("bytes") / F.lit(block_bytes)), F.lit(1)).alias("blocks"))
    blocks = counted.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("pos")).select(
        "row", "doc_id", F.when(F.col("pos") == 0, F.col("sha")).alias("sha"), "blocks",
        F.col("blocks").alias("left_blocks"), "pos",
        F.substring("bytes", (F.col("pos") * block_bytes + 1).cast("int"), F.lit(block_bytes)).alias("key"))
    named = _named(blocks)
    finished = []
    while True:
        finished.append(named.filter("left_blocks = 1"))
        rest = named.filter("left_blocks > 1")
        if rest.isEmpty():
            break
        side = lambda odd: F.max(F.when(F.col("pos") % 2 == odd, F.col("name")))
        pairs = rest.groupBy("row", "doc_id", "blocks", "left_blocks", F.floor(F.col("pos") / 2).alias("half")).agg(
            F.max("sha").alias("sha"), side(0).alias("left"), side(1).alias("right"))
        named = _named(pairs.select(
            "row", "doc_id", "sha", "blocks", F.ceil(F.col("left_blocks") / 2).alias("left_blocks"), F.col("half").alias("pos"),
            F.concat_ws(":", "left", "right").cast("binary").alias("key")))
    identity = finished[0]
    for level in finished[1:]:
        identity = identity.unionByName(level)
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("row").alias("row"))
    groups = identity.groupBy("blocks", "name").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("group_size"))
    return identity.join(groups, ["blocks", "name"]).select(
        "doc_id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))
