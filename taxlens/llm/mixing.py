"""Mix sources to target weights with integer block quotas.

The mix is a sequence of blocks of equal length in words. Each next block goes to the
source with the highest quotient target / (2 x blocks so far + 1), so any stretch of the
sequence, and with it each output shard, holds the sources in their target shares. A
source's blocks are then taken from its documents in a seeded order, starting at a seeded
block and going round as often as its quota asks.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.llm.ordering import running_totals
from taxlens.session import materialize

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
SHARDS = 8
LARGEST_BLOCK = 1024
WORD = "[^ \\t-\\r]+"


def capped_targets(sizes: list[int], weights: list[float], most: float = MOST_REPEATS) -> list[float]:
    """Share all words by weight; no source gets more than ``most`` times its size."""
    targets, left = [0.0] * len(sizes), float(sum(sizes))
    free = {i for i, size in enumerate(sizes) if size > 0}
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] > most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def block_quotas(targets: list[float], blocks: int) -> list[int]:
    """Give ``blocks`` blocks to sources by highest quotients target / (2n + 1).

    All quotients above a level are counted at once; only the last few are drawn singly.
    """
    total = sum(targets)
    if not total or not blocks:
        return [0] * len(targets)
    start = max(0, blocks - len(targets))
    quotas = [max(0, int(start * t / total - 0.5)) for t in targets]
    heap = [(-t / (2 * q + 1), i) for i, (t, q) in enumerate(zip(targets, quotas, strict=True)) if t > 0]
    heapq.heapify(heap)
    for _ in range(blocks - sum(quotas)):
        _, i = heap[0]
        quotas[i] += 1
        heapq.heapreplace(heap, (-targets[i] / (2 * quotas[i] + 1), i))
    return quotas


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes, in total and for each output shard.

    Sources, sorted by name with null last, weigh ``weights`` in turn and share the words
    of the whole table; a target stops at three times its source's size and the excess is
    shared again. A block has 1,024 words, or a thousandth of the smallest source if that is
    less. Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` (repeats counted, at most three times the size),
    ``taken_by_shard`` and ``content`` (xxhash64 of the text). All but two documents of a source are taken whole or not at all
    in a round. Documents without words have size 0 and are never taken. The driver holds
    one row per source. Other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    sized = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(text).alias("content"))
    order = [F.col("source").asc_nulls_last(), F.xxhash64(F.col("doc_id"), F.lit(seed)), F.col("doc_id"), F.col("row")]
    placed = materialize(running_totals(sized, order, "size", within=["source"]), "streams")
    sizes = sorted(placed.groupBy("source").agg(F.sum("size").alias("size")).collect(),
                   key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-32-be")))
    words = [r["size"] for r in sizes]
    targets = capped_targets(words, [weights[i % len(weights)] for i in range(len(words))])
    block = max(1, min(LARGEST_BLOCK, min((w for w in words if w), default=1) // 1000))
    steps = [block_quotas(targets, round(sum(words) * (k + 1) / shards / block)) for k in range(shards)]
    quotas = [(r["source"], r["size"], t, [min(s[i] * block, MOST_REPEATS * r["size"]) for s in steps], block)
              for i, (r, t) in enumerate(zip(sizes, targets, strict=True))]
    table = spark.createDataFrame(quotas, "source string, source_size long, target double, ends array<long>, block long")
    first = F.when(F.col("source_size") > 0, F.pmod(F.xxhash64("source", F.lit(seed)), F.ceil(F.col("source_size") / F.col("block"))) * F.col("block"))
    # Words of [0, x) that a round-and-round reading from `first` has met after `n` words.
    met = lambda x, n: (F.floor((F.col("first") + n) / F.col("source_size")) * x
                        + F.least(x, F.pmod(F.col("first") + n, F.col("source_size"))) - F.least(x, F.col("first")))
    upto = F.transform("ends", lambda n: met(F.col("before") + F.col("size"), n) - met(F.col("before"), n))
    joined = placed.join(table, placed["source"].eqNullSafe(table["source"])).drop(table["source"])
    taken = joined.withColumn("first", first).withColumn(
        "upto", F.when(F.col("size") > 0, upto).otherwise(F.array_repeat(F.lit(0).cast("long"), shards)))
    return taken.select(
        "doc_id", "size", "source_size", "target", F.element_at("upto", -1).alias("taken"),
        F.transform("upto", lambda n, k: n - F.when(k > 0, F.get("upto", k - 1)).otherwise(0)).alias("taken_by_shard"), "content")
