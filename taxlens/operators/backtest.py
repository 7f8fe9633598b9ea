"""Does the credit score predict? Past scores against what the enterprises did afterwards."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxlens import config
from taxlens.functions.columns import as_date
from taxlens.functions.peers import peer_counts

DATES = (dt.date(2018, 10, 1), dt.date(2019, 1, 1), dt.date(2019, 4, 1), dt.date(2019, 7, 1))
OUTCOME_DAYS = 90


def scored_cases(scores: DataFrame, lines: DataFrame, dates, days: int = OUTCOME_DAYS) -> DataFrame:
    """One row per enterprise and date: its thirteen scores, I1 first, and whether it ``stopped``.

    An enterprise has stopped if it has no invoice line of any kind in the ``days`` from the date on.
    """
    order = F.create_map(*[F.lit(v) for pair in zip(config.INDICATORS, range(13)) for v in pair])
    wide = scores.groupBy("ent_tax_id", "as_of").agg(F.array_sort(F.collect_list(F.struct(order[F.col("indicator")].alias("k"), "score"))).alias("s"))
    day = F.col("receipt_date")
    after = [F.struct(F.lit(as_date(d)).alias("as_of"), F.count_if((day >= F.lit(as_date(d))) & (day < F.date_add(F.lit(as_date(d)), days))).alias("n")) for d in dates]
    active = lines.groupBy("ent_tax_id").agg(F.array(*after).alias("after")).select("ent_tax_id", F.inline("after")).where("n > 0").drop("n")
    return wide.join(active.withColumn("active", F.lit(True)), ["ent_tax_id", "as_of"], "left").select(
        "ent_tax_id", "as_of", F.col("s.score").alias("scores"), F.col("active").isNull().alias("stopped"))


def _total(scores: Column | str, weights: Column) -> Column:
    return F.aggregate(F.zip_with(scores, weights, lambda s, w: s * w), F.lit(0.0), lambda a, x: a + x)


def stop_rates(cases: DataFrame, weights: DataFrame) -> DataFrame:
    """Enterprises per date, loan product and score band of ten points, and how many of them stopped.

    Products with equal weights are scored once.
    """
    sheets = weights.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct(
        F.substring("indicator", 2, 2).cast("int").alias("k"), "weight"))).alias("w")).select("product_id", F.col("w.weight").alias("weights"))
    sheets = sheets.groupBy("weights").agg(F.collect_list("product_id").alias("products"))
    # One array of all sheets (a few loan products) goes to every case.
    every = sheets.agg(F.collect_list(F.struct("weights", "products")).alias("sheets"))
    scored = cases.withColumn("one", F.lit(1)).join(F.broadcast(every.withColumn("one", F.lit(1))), "one").select(
        "as_of", "stopped", "scores", F.inline("sheets"))
    band = (F.floor(F.round(_total("scores", F.col("weights")), 2) / 10) * 10).cast("int")
    bands = scored.groupBy("as_of", "products", band.alias("band")).agg(F.count(F.lit(1)).alias("enterprises"), F.count_if("stopped").alias("stopped"))
    return bands.select("as_of", F.explode("products").alias("product_id"), "band", "enterprises", "stopped",
                        F.round(F.col("stopped") / F.col("enterprises"), 4).alias("stop_rate"))


def separation(cases: DataFrame, candidates: list[list[float]]) -> list[float]:
    """For each list of weights, the share of (lasting, stopped) pairs that it puts in this order; ties count half."""
    lasting, names = ~F.col("stopped"), [f"t{k}" for k in range(len(candidates))]
    totals = [F.round(_total("scores", F.array(*map(F.lit, w))), 9).alias(n) for n, w in zip(names, candidates)]
    df = cases.select("ent_tax_id", "as_of", "stopped", F.lit(1).alias("everyone"), *totals)
    df = df.select("*", *[(-F.col(n)).alias(f"minus_{n}") for n in names])
    values = {f"above_{n}": (n, lasting) for n in names} | {f"below_{n}": (f"minus_{n}", lasting) for n in names}
    counted = peer_counts(df, values, {"lasting": F.count_if(lasting)}, by=("everyone",), key=("ent_tax_id", "as_of")).where("stopped")
    # Above and equal, half of the latter: (above + all - below) / 2.
    ordered = counted.agg(*[F.avg((F.col(f"above_{n}") + F.col("lasting") - F.col(f"below_{n}")) / 2 / F.col("lasting")) for n in names])
    return list(ordered.first())


def _least_squares(products: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Weights, none negative, that solve the normal equations best (coordinate descent)."""
    weights, diagonal = np.zeros(len(targets)), products.diagonal()
    for _ in range(2000):
        for i in np.flatnonzero(diagonal > 0):
            weights[i] = max(0.0, weights[i] + (targets[i] - products[i] @ weights) / diagonal[i])
    return weights


def fit_weights(cases: DataFrame) -> DataFrame:
    """One weight per indicator, none negative and all adding up to 1, and their ``quality``.

    The weights fit lasting (1) and stopped (0) by least squares, which needs the sums of
    products of the scores only: one pass over the cases. Scores have two decimals, so these
    sums are of whole numbers and the same tables always give the same weights. The fit,
    equal weights and their mean are then compared by the share of pairs in the right order,
    and the best of them is returned. Without both outcomes all weights are equal.
    """
    count = len(config.INDICATORS)
    equal = [1.0 / count] * count
    cents = F.transform("scores", lambda s: F.round(s * 100).cast("long"))
    rows = cases.select(F.concat(cents, F.array(F.lit(1).cast("long"), (~F.col("stopped")).cast("long"))).alias("x"))
    pairs = [(i, j) for i in range(count + 2) for j in range(i, count + 2)]
    found = rows.agg(*[F.sum((F.col("x")[i] * F.col("x")[j]).cast("decimal(20,0)")) for i, j in pairs]).first()
    sums = np.zeros((count + 2, count + 2))
    for (i, j), value in zip(pairs, found):
        sums[i, j] = sums[j, i] = float(value or 0)
    total, lasting = sums[count, count], sums[count + 1, count + 1]
    weights, quality = equal, None
    if 0 < lasting < total:
        spread = sums - np.outer(sums[count], sums[count]) / total
        fitted = _least_squares(spread[:count, :count], spread[:count, count + 1])
        fitted = np.round(fitted / fitted.sum(), 6).tolist() if fitted.sum() > 0 else equal
        fitted = [w / sum(fitted) for w in fitted]
        candidates = [fitted, equal, [(a + b) / 2 for a, b in zip(fitted, equal)]]
        qualities = separation(cases, candidates)
        best = max(range(3), key=lambda k: qualities[k])
        weights, quality = candidates[best], qualities[best]
    return cases.sparkSession.createDataFrame(
        [(i, w, quality) for i, w in zip(config.INDICATORS, weights)], "indicator string, weight double, quality double")
