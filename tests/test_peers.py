"""Peer counts against counting all pairs, with ties, nulls and one large industry."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from taxlens.functions.peers import peer_counts


def test_peer_counts_equal_pairwise_counting(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(1500):
        industry = "hot" if i < 1200 else [None, "a", "b"][i % 3]
        amount = None if i % 11 == 0 else int(rng.integers(-50, 50)) if i % 2 else int(rng.integers(10**12))
        rows.append((i, industry, amount, None if i % 7 == 0 else float(rng.integers(9)) / 7, bool(i % 5)))
    df = spark.createDataFrame(rows, "id long, industry string, amount long, ratio double, member boolean").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    member = F.col("member")
    got = peer_counts(df, {"g_amount": ("amount", member), "g_ratio": ("ratio", F.lit(True))}, {"n": F.count_if(member)}, by=("industry",), key=("id",))
    groups = {None: []} | {g: [r for r in rows if r[1] == g] for g in {"hot", "a", "b"}}
    above = lambda row, place, pool: sum(p[place] is not None and row[place] is not None and p[place] > row[place] for p in pool)
    want = {r[0]: (above(r, 2, [p for p in groups[r[1]] if p[4]]), above(r, 3, groups[r[1]]), sum(p[4] for p in groups[r[1]]) if r[1] else None) for r in rows}
    assert {r.id: (r.g_amount, r.g_ratio, r.n) for r in got.collect()} == want
