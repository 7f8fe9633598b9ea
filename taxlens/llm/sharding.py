"""Contiguous shards whose largest one is as small as possible.

Groups of equal texts stay whole. In their order, the smallest capacity with which a
greedy filling needs no more than the given number of shards is found by binary search.
The search runs on summaries of the running totals: first over coarse bins of the whole
table, then over finer bins only where a cut can still fall, until the cuts are exact.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.llm.ordering import running_totals
from taxlens.session import materialize

SHARDS = 8
BINS = 8192


def _bins(ends: DataFrame, ranges: list[tuple[int, int]], bins: int) -> list[tuple[int, int]]:
    """Smallest and largest group end in each bin of the given ranges of running totals."""
    found = []
    for low, high in ranges:
        width = max(1, -(-(high - low) // bins))
        rows = (
            ends.filter((F.col("end") > low) & (F.col("end") <= high))
            .groupBy(F.floor((F.col("end") - low - 1) / width).alias("bin"))
            .agg(F.min("end").alias("first"), F.max("end").alias("last"))
        )
        found += [(r["first"], r["last"]) for r in rows.collect()]
    return sorted(found)


def _cuts(known: list[tuple[int, int]], capacity: int, shards: int, high: bool) -> list[int]:
    """Greedy shard ends; inside a bin, where only its edges are known, the highest or lowest possible."""
    cuts, at = [], 0
    firsts = [first for first, _ in known]
    for _ in range(shards):
        reach = at + capacity
        k = bisect_right(firsts, reach) - 1
        if k >= 0:
            first, last = known[k]
            at = max(at, last if last <= reach else reach if high else first)
        cuts.append(at)
    return cuts


def _smallest(known: list[tuple[int, int]], total: int, shards: int, high: bool) -> int:
    low, top = -(-total // shards), total
    while low < top:
        middle = (low + top) // 2
        if _cuts(known, middle, shards, high)[-1] >= total:
            top = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(ends: DataFrame, total: int, shards: int, bins: int = BINS) -> list[int]:
    """Running totals at which the shards end, for the smallest feasible capacity.

    ``ends`` has one row per group: the running total ``end`` after it. At most
    ``bins`` rows per shard come to the driver in each pass.
    """
    known = _bins(ends, [(0, total)], bins)
    while True:
        least, most = _smallest(known, total, shards, True), _smallest(known, total, shards, False)
        lowest, highest = _cuts(known, least, shards, False), _cuts(known, most, shards, True)
        wanted = [any(first <= high and last >= low for low, high in zip(lowest, highest, strict=True)) for first, last in known]
        if lowest == highest or not any(w and b[0] < b[1] for w, b in zip(wanted, known, strict=True)):
            return _cuts(known, most, shards, False)
        ranges = [(run[0][0] - 1, run[-1][1]) for is_open, run in
                  ((w, [b for b, _ in pairs]) for w, pairs in groupby(zip(known, wanted, strict=True), key=lambda x: x[1])) if is_open]
        inside = lambda b: any(low < b[0] and b[1] <= high for low, high in ranges)
        known = sorted([b for b in known if not inside(b)] + _bins(ends, ranges, bins))


def balanced_shards(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal documents to contiguous shards of nearly equal bytes; equal texts share a shard.

    Groups are ordered by their smallest doc_id (null ids last). Returns one row per input
    row: ``doc_id``, ``size`` (UTF-8 bytes + 1; null text: 1), ``text_crc32``, ``law``
    ('bytes'), ``shard``, ``slot`` (place in the shard, from 0) and ``grown_shard`` (null:
    this law promises nothing about more shards). Repeated rows each get their own slot.
    Other columns are ignored; an empty table gives an empty result.
    """
    content = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    digest = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), content.alias("bytes"))
        .select("row", "doc_id", (F.length("bytes") + 1).cast("long").alias("size"), F.crc32("bytes").alias("text_crc32"),
                F.unhex(F.sha2("bytes", 256)).alias("content")), "digest")
    groups = digest.groupBy("content").agg(F.min("doc_id").alias("lead"))
    order = [F.col("lead").asc_nulls_last(), F.col("content"), F.col("doc_id").asc_nulls_last(), F.col("row")]
    placed = materialize(running_totals(digest.join(groups, "content"), order, "size"), "placed")
    ends = materialize(placed.groupBy("content").agg(F.max(F.col("before") + F.col("size")).alias("end")).select("end"), "ends")
    total = ends.agg(F.max("end")).first()[0] or 0
    cuts = minimax_cuts(ends, total, shards)[:-1] if total else []
    shard = sum((F.when(F.col("before") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    dealt = placed.withColumn("shard", shard.cast("int"))
    starts = dealt.groupBy("shard").agg(F.min("index").alias("start"))
    return dealt.join(starts, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("index") - F.col("start")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
