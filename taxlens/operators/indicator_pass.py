"""All thirteen indicators for every enterprise at one or more scoring dates, in one plan.

The single-indicator operators in :mod:`taxlens.operators.indicators` each scan and
shuffle their inputs separately. Scoring needs all of them, so this pass computes the
same values with the scoring date as a column:

* each fact table is scanned once and aggregated per (enterprise, as_of) with
  conditional sums, combining map-side before the exchange;
* the facts meet the profile in one chain of joins keyed by (enterprise, as_of),
  all hash-partitioned the same way;
* the facts, one row per enterprise and date, are written once; industry statistics and
  all six peer ranks are counted from them, without a task that holds an industry.

Several dates (the screening run needs two) multiply the fact rows by the number of
dates through a literal array, never through a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxlens import config
from taxlens.functions.columns import YearWindows, decimal_growth, round_half_up_int, round_ratio, valid_sale
from taxlens.functions.peers import peer_counts
from taxlens.operators.warehouse import vat_filings

KEY = ("ent_tax_id", "as_of")
PEERS = ("indu_cd", "as_of")


def _with_dates(df: DataFrame, dates) -> DataFrame:
    """Every row at every date, with the bounds of the two years before the date as days and as 'yyyy-MM' months."""
    years = [YearWindows(d) for d in dates]
    return df.select("*", F.inline(F.array(*[
        F.struct(F.lit(y.as_of).alias("as_of"), F.lit(y.y1_start).alias("__y1_start"), F.lit(y.y0_start).alias("__y0_start"),
                 F.lit(y.mon_end).alias("__mon_end"), F.lit(y.mon_y1).alias("__mon_y1"), F.lit(y.mon_y0).alias("__mon_y0"))
        for y in years])))


def _in_y1_mon(c: Column) -> Column:
    return (c >= F.col("__mon_y1")) & (c < F.col("__mon_end"))


def _in_y0_mon(c: Column) -> Column:
    return (c >= F.col("__mon_y0")) & (c < F.col("__mon_y1"))


def _in_y1_date(c: Column) -> Column:
    return (c >= F.col("__y1_start")) & (c < F.col("as_of"))


def _in_y0_date(c: Column) -> Column:
    return (c >= F.col("__y0_start")) & (c < F.col("__y1_start"))


def _monthly_facts(monthly: DataFrame, dates):
    m = _with_dates(monthly, dates)
    mon = F.col("receipt_mon")
    m = m.where(_in_y1_mon(mon) | _in_y0_mon(mon)).withColumn("__y1", _in_y1_mon(mon))
    facts = m.groupBy(*KEY).agg(
        F.sum(F.when(F.col("__y1"), F.col("amount"))).cast("decimal(28,2)").alias("sales_y1"),
        F.sum(F.when(~F.col("__y1"), F.col("amount"))).cast("decimal(28,2)").alias("sales_y0"),
        F.max(F.when(F.col("__y1"), 1)).alias("has_s1"),
        F.max(F.when(~F.col("__y1"), 1)).alias("has_s0"),
        F.count_distinct(F.when(F.col("__y1"), F.col("buy_ent_nm"))).alias("customers_y1"),
        F.collect_set(F.when(F.col("__y1"), mon)).alias("present"),
    )
    buyers = (
        m.where(F.col("buy_ent_nm").isNotNull())
        .groupBy(*KEY, "__y1", "buy_ent_nm").agg(F.sum("amount").alias("amt"))
    )
    w = Window.partitionBy(*KEY, "__y1").orderBy(F.col("amt").desc_nulls_last(), F.col("buy_ent_nm").asc())
    top = buyers.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= 10)
    stable_buyers = (
        top.groupBy(*KEY, "buy_ent_nm").agg(F.count(F.lit(1)).alias("__years"))
        .groupBy(*KEY).agg(F.sum(F.when(F.col("__years") == 2, 1).otherwise(0)).alias("stable_buyers"))
    )
    return facts, stable_buyers


def _purchase_facts(purchases: DataFrame, dates):
    p = _with_dates(purchases, dates).where(_in_y1_mon(F.col("deduct_period")))
    facts = p.groupBy(*KEY).agg(F.count_distinct("sale_ent_id").alias("suppliers_y1"), F.lit(1).alias("has_pur"))
    rows = p.where(F.col("sale_ent_id").isNotNull()).withColumn("bucket", F.floor(F.month("receipt_date") / 3))
    per = rows.groupBy(*KEY, "sale_ent_id").agg(F.sum("amount").alias("amt"), F.count_distinct("bucket").alias("nb"))
    w = Window.partitionBy(*KEY).orderBy(F.col("amt").desc_nulls_last(), F.col("sale_ent_id").asc())
    top = per.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= 10)
    buckets = rows.groupBy(*KEY).agg(F.count_distinct("bucket").alias("buckets"))
    stable = top.join(buckets, list(KEY)).groupBy(*KEY).agg(
        F.sum(F.when(F.col("nb") == F.col("buckets"), 1).otherwise(0)).alias("stable_suppliers"))
    return facts, stable


def _vat_facts(filings: DataFrame, dates) -> DataFrame:
    f = _with_dates(vat_filings(filings), dates)
    end = F.col("end_date")
    f = f.where(_in_y1_date(end) | _in_y0_date(end))
    return f.groupBy(*KEY).agg(
        F.sum(F.when(_in_y1_date(end), F.col("tax_amt"))).cast("decimal(28,2)").alias("vat_y1"),
        F.sum(F.when(_in_y0_date(end), F.col("tax_amt"))).cast("decimal(28,2)").alias("vat_y0"),
        F.max(F.when(_in_y1_date(end), 1)).alias("has_vat1"),
    )


def _cost_facts(input_tax: DataFrame, dates) -> DataFrame:
    c = _with_dates(input_tax.where(F.col("item_no") == "12"), dates).where(_in_y1_date(F.col("end_date")))
    return c.groupBy(*KEY).agg(F.sum("amount").cast("decimal(28,2)").alias("cost"))


def _product_facts(lines: DataFrame, dates) -> DataFrame:
    d = F.col("receipt_date")
    rows = _with_dates(lines.where(valid_sale(F.col("receipt_flg"))), dates).where(_in_y1_date(d) | _in_y0_date(d))
    return rows.groupBy(*KEY, F.substring("tax_code", 1, 7).alias("p7")).agg(
        F.sum(F.when(_in_y1_date(d), F.col("amount"))).cast("decimal(28,2)").alias("prod_y1"),
        F.sum(F.when(_in_y0_date(d), F.col("amount"))).cast("decimal(28,2)").alias("prod_y0"),
    )


def indicator_facts(monthly, profile, purchases, filings, input_tax, lines, dates) -> DataFrame:
    """One row per (profile enterprise, as_of) with every fact the indicators need.

    A profile with an ``as_of`` of its own holds for that date only; any other for all dates.
    """
    mf, stable_buyers = _monthly_facts(monthly, dates)
    pf, stable_sup = _purchase_facts(purchases, dates)
    base = profile if "as_of" in profile.columns else _with_dates(profile, dates)
    base = base.select(*KEY, "indu_cd", "indu_ent_cnt", F.substring("pro_tax_cd", 1, 7).alias("p7"))
    out = (
        base.join(mf, list(KEY), "left").join(stable_buyers, list(KEY), "left")
        .join(pf, list(KEY), "left").join(stable_sup, list(KEY), "left")
        .join(_vat_facts(filings, dates), list(KEY), "left")
        .join(_cost_facts(input_tax, dates), list(KEY), "left")
        .join(_product_facts(lines, dates), [*KEY, "p7"], "left")
    )
    return out


def _pct_rank(g: Column, n: Column):
    return round_ratio(g + 1, n, 4), round_half_up_int(F.col("indu_ent_cnt") * (g + 1), n)


def indicator_values(facts: DataFrame) -> DataFrame:
    """The thirteen raw indicator values per (enterprise, as_of), null where absent."""
    df = facts.select(
        "*",
        F.coalesce("suppliers_y1", F.lit(0)).cast("long").alias("__sup"),
        F.coalesce("customers_y1", F.lit(0)).cast("long").alias("__cus"),
        F.when(F.col("has_vat1").isNotNull(), F.col("vat_y1")).alias("__vat"),
        F.when(F.col("sales_y1").isNotNull() & (F.col("sales_y1") != 0),
               F.try_divide(F.coalesce(F.col("vat_y1"), F.lit(0)).cast("decimal(28,2)"), F.col("sales_y1")).cast("double")
               ).alias("__burden"),
        F.when(F.col("sales_y1").isNull() | (F.col("sales_y1") == 0), F.lit(None).cast("double"))
        .when(F.coalesce(F.col("cost"), F.lit(0)) == 0, F.lit(0.0))
        .otherwise(F.try_divide(F.col("sales_y1") - F.col("cost"), F.col("sales_y1")).cast("double")).alias("__margin"),
    )
    peer2 = F.col("sales_y1").isNotNull()
    peer3 = F.col("__sup") >= 1
    peer4 = F.col("__cus") > 0
    peer5 = F.col("has_vat1").isNotNull()
    def6 = F.col("__burden").isNotNull()
    def7 = F.col("__margin").isNotNull()
    other7 = def7 & (F.col("__margin") != 0)
    df = peer_counts(
        df,
        {"__g2": ("sales_y1", peer2), "__g3": ("__sup", peer3), "__g4": ("__cus", peer4), "__g5": ("__vat", peer5),
         "__g6": ("__burden", def6), "__g7": ("__margin", other7)},
        {"__s1": F.sum("sales_y1"), "__s0": F.sum("sales_y0"), "__a1": F.count("has_s1"), "__a0": F.count("has_s0"),
         "__n2": F.count_if(peer2), "__n3": F.count_if(peer3), "__n4": F.count_if(peer4), "__n5": F.count_if(peer5),
         "__n6": F.count_if(def6 & (F.col("__burden") > 0)), "__nz7": F.count_if(other7)},
        by=PEERS, key=KEY)
    # I1: industry sales per active enterprise, Y1 against Y0.
    avg1 = F.col("__s1").cast("double") / F.col("__a1")
    avg0 = F.col("__s0").cast("double") / F.col("__a0")
    i1 = F.when((F.col("__a0") > 0) & (F.col("__a1") > 0) & F.col("__s0").isNotNull() & (F.col("__s0") != 0),
                F.round((avg1 - avg0) / avg0, 4))

    g4 = F.when(peer4, F.col("__g4")).otherwise(F.col("__n4"))
    i6_ok = def6 & (F.col("__n6") > 0)
    calendar = F.transform(
        F.sequence(F.lit(0), F.lit(11)),
        lambda i: F.date_format(F.add_months(F.trunc(F.add_months("as_of", -12), "month"), i), "yyyy-MM"))
    gaps = F.array_except(calendar, F.coalesce(F.col("present"), F.array().cast("array<string>")))
    has_years = F.col("has_s1").isNotNull() | F.col("has_s0").isNotNull()
    values = {
        "I1": i1,
        "I2": round_ratio(F.col("__g2") + 1, F.col("__n2"), 4),
        "I3": F.when(peer3, round_ratio(F.col("__g3") + 1, F.col("__n3"), 4)).otherwise(F.lit(1.0)),
        "I4": round_ratio(g4 + 1, F.col("__n4"), 4),
        "I5": F.when(F.col("__vat") == 0, F.lit(1.0)).otherwise(round_ratio(F.col("__g5") + 1, F.col("__n5"), 4)),
        "I6": F.when(i6_ok, F.when(F.col("__burden") == 0, F.lit(1.0))
                     .otherwise(round_ratio(F.col("__g6") + 1, F.col("__n6"), 4))),
        "I7": F.when(def7, F.when(F.col("__margin") == 0, F.lit(1.0))
                     .otherwise(round_ratio(F.col("__g7") + 1, F.col("__nz7"), 4))),
        "I8": F.when(F.col("has_pur").isNotNull(), F.coalesce(F.col("stable_suppliers"), F.lit(0))),
        "I9": F.when(has_years, F.coalesce(F.col("stable_buyers"), F.lit(0))),
        "I10": F.size(gaps),
        "I11": decimal_growth(F.col("sales_y1"), F.col("sales_y0")),
        "I12": decimal_growth(F.col("prod_y1"), F.col("prod_y0")),
        "I13": decimal_growth(F.col("vat_y1"), F.col("vat_y0")),
    }
    return df.select(*KEY, *[v.cast("double").alias(k) for k, v in values.items()])


def indicator_table(values: DataFrame) -> DataFrame:
    """Long form (ent_tax_id, as_of, indicator, x, missing): null becomes x = 0 with missing = true."""
    stack = "stack(13, " + ", ".join(f"'{i}', `{i}`" for i in config.INDICATORS) + ") as (indicator, raw)"
    long = values.select(*KEY, F.expr(stack))
    return long.select(*KEY, "indicator", F.coalesce(F.col("raw"), F.lit(0.0)).alias("x"),
                       F.col("raw").isNull().alias("missing"))


def indicator_table_at(monthly, profile, purchases, filings, input_tax, lines, dates) -> DataFrame:
    """The indicator table of every profile enterprise at each date in ``dates``."""
    facts = indicator_facts(monthly, profile, purchases, filings, input_tax, lines, dates)
    return indicator_table(indicator_values(facts))
