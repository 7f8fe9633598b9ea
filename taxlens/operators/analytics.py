"""Portfolio and dashboard analytics: data-sufficiency funnel, approximate counts and quantiles,
and resolution of re-registered tax ids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens import config
from taxlens.functions.columns import add_months, as_date, first_of_month
from taxlens.session import materialize


def portfolio_funnel(lines: DataFrame, filings: DataFrame, today=config.DEFAULT_TODAY,
                     growth_bar: float = config.THRESHOLDS.funnel_growth) -> DataFrame:
    """Enterprises passing each of nine data-sufficiency stages (one row per stage)."""
    m = first_of_month(as_date(today))
    y1, y2 = add_months(m, -12), add_months(m, -24)
    d = F.col("receipt_date")
    mon = F.date_format(d, "yyyy-MM")
    per = lines.groupBy("ent_tax_id").agg(
        F.lit(True).alias("s1"),
        F.max(((d >= F.lit(y1)) & (d < F.lit(m))).cast("int")).alias("__y1_any"),
        F.count_distinct(F.when((d >= F.lit(y2)) & (d < F.lit(m)), mon)).alias("__m2"),
        F.count_distinct(F.when((d >= F.lit(y1)) & (d < F.lit(m)), mon)).alias("__m1"),
        F.sum(F.when((d >= F.lit(y1)) & (d < F.lit(m)), F.col("amount"))).alias("__a1"),
        F.sum(F.when((d >= F.lit(y2)) & (d < F.lit(y1)), F.col("amount"))).alias("__a0"),
    )
    filers = filings.select("ent_tax_id").distinct().withColumn("s5", F.lit(True))
    df = per.join(filers, "ent_tax_id", "full")
    s1 = F.coalesce(F.col("s1"), F.lit(False))
    s2 = F.coalesce(F.col("__y1_any") == 1, F.lit(False))
    s3 = F.coalesce(F.col("__m2") >= 20, F.lit(False))
    s4 = F.coalesce(F.col("__m1") >= 10, F.lit(False))
    s5 = F.coalesce(F.col("s5"), F.lit(False))
    s7 = s3 & s5
    rising = F.coalesce(F.col("__a1") > F.col("__a0"), F.lit(False))
    growth = F.try_divide(F.col("__a1") - F.col("__a0"), F.col("__a0"))
    grows = F.coalesce((F.col("__a0") != 0) & (growth > F.lit(growth_bar)), F.lit(False))
    stages = [s1, s2, s3, s4, s5, s1 & s5, s7, s7 & rising, s7 & grows]
    counts = df.agg(*[F.count_if(s).alias(f"c{i}") for i, s in enumerate(stages, start=1)])
    stack = "stack(9, " + ", ".join(f"{i}, c{i}" for i in range(1, 10)) + ") as (stage, enterprises)"
    return counts.select(F.expr(stack)).select(F.col("stage").cast("int"), F.col("enterprises").cast("long"))


def approx_customer_counts(monthly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-null buyer names per (seller, month), with relative error ``rsd``.

    A sketch grows with the names it has seen, so the many groups of few buyers take little memory.
    """
    # Sketches skip empty strings, but not their hashes.
    name = F.when(F.col("buy_ent_nm").isNotNull(), F.xxhash64("buy_ent_nm"))
    size = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    return monthly.groupBy("ent_tax_id", "receipt_mon").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(name, F.lit(size))).alias("approx_buyers"))


def industry_sales_quantiles(sales_rank: DataFrame, profile: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of Y1 sales per industry over enterprises with Y1 sales."""
    df = sales_rank.where(F.col("sales_y1").isNotNull()).join(profile.select("ent_tax_id", "indu_cd"), "ent_tax_id")
    q = F.percentile_approx("sales_y1", [0.25, 0.5, 0.75], accuracy)
    out = df.groupBy("indu_cd").agg(F.count(F.lit(1)).alias("peers"), q.alias("__q"))
    return out.select("indu_cd", "peers", *[F.col("__q")[i].cast("decimal(28,2)").alias(n)
                                            for i, n in enumerate(("q25", "q50", "q75"))])


def tax_id_closure(moves: DataFrame) -> DataFrame:
    """Final id of every re-registered id by pointer doubling; ids that never settle (cycles) get nulls.

    Each round joins the pointer table with itself, doubling the hops covered, so a
    chain of length L settles in about log2(L) rounds. The number of unsettled rows
    falls every round while any chain is still settling; when it stops falling, what
    remains cannot reach an id that moved nowhere.
    """
    olds = moves.select(F.col("old_tax_id").alias("__o")).distinct()
    cur = moves.select("old_tax_id", F.col("new_tax_id").alias("target"), F.lit(1).alias("hops"))

    def mark(df):
        return df.join(olds, df["target"] == olds["__o"], "left").withColumn(
            "settled", F.col("__o").isNull()).drop("__o")

    cur = materialize(mark(cur), "moves")
    open_rows = cur.where(~F.col("settled")).count()
    while open_rows:
        nxt = cur.select(F.col("old_tax_id").alias("__k"), F.col("target").alias("__t"), F.col("hops").alias("__h"),
                         F.col("settled").alias("__s"))
        step = cur.join(nxt, (~cur["settled"]) & (cur["target"] == nxt["__k"]), "left")
        step = step.select(
            "old_tax_id",
            F.when(F.col("__k").isNotNull(), F.col("__t")).otherwise(F.col("target")).alias("target"),
            F.when(F.col("__k").isNotNull(), F.col("hops") + F.col("__h")).otherwise(F.col("hops")).alias("hops"),
        )
        step = materialize(mark(step), "moves")
        still = step.where(~F.col("settled")).count()
        cur = step
        if still >= open_rows:
            break
        open_rows = still
    return cur.select(
        "old_tax_id",
        F.when(F.col("settled"), F.col("target")).alias("final_tax_id"),
        F.when(F.col("settled"), F.col("hops")).cast("int").alias("hops"),
    )
