"""Indicator table, curve scores, weighted scorecard and score history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens import config
from taxlens.functions.columns import as_date
from taxlens.operators import indicators as ind


def indicator_long(monthly, profile, purchases, filings, input_tax, lines, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """(ent_tax_id, indicator, raw) for every indicator value that exists (raw may be null)."""
    parts = [
        ("I1", ind.industry_growth(monthly, profile, as_of), "growth"),
        ("I2", ind.sales_rank(monthly, profile, as_of), "pct"),
        ("I3", ind.supplier_count_rank(purchases, profile, as_of), "pct"),
        ("I4", ind.customer_count_rank(monthly, profile, as_of), "pct"),
        ("I5", ind.vat_paid_rank(filings, profile, as_of), "pct"),
        ("I6", ind.tax_burden_rank(monthly, filings, profile, as_of), "pct"),
        ("I7", ind.gross_margin_rank(monthly, input_tax, profile, as_of), "pct"),
        ("I8", ind.stable_suppliers(purchases, as_of), "stable_cnt"),
        ("I9", ind.stable_customers(monthly, as_of), "stable_cnt"),
        ("I10", ind.invoice_gaps(monthly, profile, as_of), "gap_cnt"),
        ("I11", ind.sales_growth(monthly, as_of), "growth"),
        ("I12", ind.main_product_growth(lines, profile, as_of), "growth"),
        ("I13", ind.vat_growth(filings, as_of), "growth"),
    ]
    # A union instead of thirteen joins: one exchange into the final join with the profile.
    frames = [df.select("ent_tax_id", F.lit(i).alias("indicator"), F.col(c).cast("double").alias("raw"))
              for i, df, c in parts]
    out = frames[0]
    for fr in frames[1:]:
        out = out.unionByName(fr)
    return out


def indicator_table(long: DataFrame, profile: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """One row per (profile enterprise, as_of, indicator); absent or null becomes x = 0, missing = true."""
    grid = profile.select("ent_tax_id", F.explode(F.array(*[F.lit(i) for i in config.INDICATORS])).alias("indicator"))
    t = grid.join(long, ["ent_tax_id", "indicator"], "left")
    return t.select(
        "ent_tax_id",
        F.lit(as_date(as_of)).alias("as_of"),
        "indicator",
        F.coalesce(F.col("raw"), F.lit(0.0)).alias("x"),
        F.col("raw").isNull().alias("missing"),
    )


def curve(indicator, x):
    """The fixed scoring curve of each indicator, before clamping."""
    e = F.exp
    return (
        F.when(indicator == "I1", 100 * (1 - e(-5.5 * (x + 0.2))))
        .when(indicator.isin("I2", "I3", "I4", "I5", "I6", "I7"), 100 * (1 - x))
        .when(indicator.isin("I8", "I9"), 10 * x)
        .when(indicator == "I10", 50 * (2 - x))
        .when(indicator == "I11", 100 * (1 - e(-8 * x)))
        .when(indicator == "I12", 100 * (1 - e(-4.5 * x)))
        .when(indicator == "I13", 100 * (1 - e(-11 * x)))
    )


def indicator_scores(table: DataFrame) -> DataFrame:
    """score = curve(x) clamped to [0, 100] and rounded to 2 places (x is never null here)."""
    raw = curve(F.col("indicator"), F.col("x"))
    score = F.round(F.least(F.lit(100.0), F.greatest(F.lit(0.0), raw)), 2)
    return table.select("ent_tax_id", "as_of", "indicator", "x", score.alias("score"))


def weights_frame(spark: SparkSession, weights: dict | None = None) -> DataFrame:
    """Indicator weights with their section; default is equal weights of 1/13."""
    w = dict(config.Weights().weights)
    if weights:
        w.update(weights)
    section_of = {i: s for s, ids in config.SECTIONS.items() for i in ids}
    rows = [(i, section_of[i], float(w[i])) for i in config.INDICATORS]
    return spark.createDataFrame(rows, "indicator string, section string, weight double")


def scorecard(scores: DataFrame, weights: DataFrame) -> DataFrame:
    """Section subtotals and total of weight x score, each rounded to 2 places from unrounded points."""
    pts = scores.join(F.broadcast(weights), "indicator").withColumn("points", F.col("weight") * F.col("score"))
    aggs = [
        F.round(F.sum(F.when(F.col("section") == s, F.col("points")).otherwise(F.lit(0.0))), 2).alias(s)
        for s in config.SECTIONS
    ]
    return pts.groupBy("ent_tax_id", "as_of").agg(*aggs, F.round(F.sum("points"), 2).alias("total"))


def score_weights(sheets: DataFrame, requests: DataFrame, today) -> DataFrame:
    """Weights per loan product and indicator from each product's sheet in force.

    The sheet in force has the latest ``valid_from`` up to today. Of an indicator saved
    twice the last load counts, then the larger weight; a missing one weighs 0. Products
    without a sheet weigh all indicators alike.
    """
    names = [F.struct(F.lit(name).alias("indicator"), F.lit(section).alias("section")) for section, group in config.SECTIONS.items() for name in group]
    products = sheets.select("product_id").unionByName(requests.select("product_id")).filter("product_id is not null").distinct()
    valid = sheets.filter(F.col("valid_from") <= F.lit(as_date(today)))
    last = valid.groupBy("product_id").agg(F.max("valid_from").alias("valid_from"))
    chosen = valid.join(last, ["product_id", "valid_from"]).groupBy("product_id", "indicator").agg(
        F.max_by("weight", F.struct("loaded_at", "weight")).alias("weight"))
    rows = products.join(last.select("product_id", F.lit(True).alias("has_sheet")), "product_id", "left").select("*", F.inline(F.array(*names)))
    return rows.join(chosen, ["product_id", "indicator"], "left").select(
        "product_id", "indicator", "section",
        F.when(F.col("has_sheet"), F.coalesce(F.col("weight").cast("double"), F.lit(0.0))).otherwise(F.lit(1.0 / len(names))).alias("weight"))


def score_history_rows(scores: DataFrame, card: DataFrame, profile: DataFrame, run_ts) -> DataFrame:
    """One wide row per enterprise for a run: name without '?', score_1..score_13 and total."""
    wide = scores.groupBy("ent_tax_id").pivot("indicator", list(config.INDICATORS)).agg(F.first("score"))
    names = profile.select("ent_tax_id", F.regexp_replace("ent_nm", r"\?", "").alias("ent_nm"))
    ts = run_ts if isinstance(run_ts, dt.datetime) else dt.datetime.fromisoformat(str(run_ts))
    out = wide.join(card.select("ent_tax_id", "total"), "ent_tax_id").join(names, "ent_tax_id", "left")
    return out.select(
        F.lit(ts).cast("timestamp").alias("run_ts"), "ent_tax_id", "ent_nm",
        *[F.col(i).alias(f"score_{k}") for k, i in enumerate(config.INDICATORS, start=1)],
        "total",
    )
