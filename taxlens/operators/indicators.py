"""The thirteen credit indicators, computed for every enterprise at once.

Each function takes the conformed tables and an ``as_of`` date and returns one row per
enterprise. Y1 is ``[as_of - 1 year, as_of)`` and Y0 the year before; months are
compared as 'yyyy-MM' text, dates as dates. Every indicator aggregates its facts per
enterprise first (map-side combine) and only then joins the profile, so the skew of a
hot seller never reaches a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxlens import config
from taxlens.functions.columns import YearWindows, decimal_growth, round_half_up_int, round_ratio, valid_sale
from taxlens.functions.peers import peer_counts
from taxlens.operators.warehouse import vat_filings

PROFILE_KEYS = ("ent_tax_id", "indu_cd", "indu_ent_cnt")


def _profile(profile: DataFrame) -> DataFrame:
    return profile.select(*PROFILE_KEYS)


def yearly_sales(monthly: DataFrame, as_of) -> DataFrame:
    """Per enterprise with rows in Y1 or Y0: y1, y0 summed amounts (null for an empty year)."""
    yw = YearWindows(as_of)
    mon = F.col("receipt_mon")
    return (
        monthly.where(yw.in_y1y0_mon(mon))
        .groupBy("ent_tax_id")
        .agg(
            F.sum(F.when(yw.in_y1_mon(mon), F.col("amount"))).cast("decimal(28,2)").alias("y1"),
            F.sum(F.when(yw.in_y0_mon(mon), F.col("amount"))).cast("decimal(28,2)").alias("y0"),
        )
    )


def yearly_vat(filings: DataFrame, as_of) -> DataFrame:
    """Per enterprise with VAT rows ending in Y1 or Y0: VAT paid in each year."""
    yw = YearWindows(as_of)
    end = F.col("end_date")
    rows = vat_filings(filings).where(yw.in_y1y0_date(end))
    return rows.groupBy("ent_tax_id").agg(
        F.sum(F.when(yw.in_y1_date(end), F.col("tax_amt"))).cast("decimal(28,2)").alias("y1"),
        F.sum(F.when(yw.in_y0_date(end), F.col("tax_amt"))).cast("decimal(28,2)").alias("y0"),
        F.max(F.when(yw.in_y1_date(end), F.lit(True))).alias("has_y1"),
    )


def _rank_cols(pct_num, pct_den, rank_num, rank_den):
    return (
        round_ratio(pct_num, pct_den, 4).alias("pct"),
        round_half_up_int(F.col("indu_ent_cnt") * rank_num, rank_den).alias("rank"),
    )


# I1 ------------------------------------------------------------------------

def industry_growth(monthly: DataFrame, profile: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Industry Y1 sales and Y0 -> Y1 growth of sales per active enterprise."""
    yw = YearWindows(as_of)
    mon = F.col("receipt_mon")
    per_ent = (
        monthly.where(yw.in_y1y0_mon(mon))
        .groupBy("ent_tax_id")
        .agg(
            F.sum(F.when(yw.in_y1_mon(mon), F.col("amount"))).alias("s1"),
            F.sum(F.when(yw.in_y0_mon(mon), F.col("amount"))).alias("s0"),
            F.max(F.when(yw.in_y1_mon(mon), 1)).alias("a1"),
            F.max(F.when(yw.in_y0_mon(mon), 1)).alias("a0"),
        )
    )
    prof = profile.select("ent_tax_id", "indu_cd")
    per_indu = (
        per_ent.join(prof, "ent_tax_id")
        .groupBy("indu_cd")
        .agg(
            F.sum("s1").cast("decimal(28,2)").alias("s1"),
            F.sum("s0").cast("decimal(28,2)").alias("s0"),
            F.count("a1").alias("a1"),
            F.count("a0").alias("a0"),
        )
    )
    avg1 = F.col("s1").cast("double") / F.col("a1")
    avg0 = F.col("s0").cast("double") / F.col("a0")
    growth = F.when(
        (F.col("a0") > 0) & (F.col("a1") > 0) & F.col("s0").isNotNull() & (F.col("s0") != 0),
        F.round((avg1 - avg0) / avg0, 4),
    )
    per_indu = per_indu.select("indu_cd", F.col("s1").alias("indu_sales_y1"), growth.alias("growth"))
    return prof.join(per_indu, "indu_cd", "left").select("ent_tax_id", "indu_cd", "indu_sales_y1", "growth")


# I2 ------------------------------------------------------------------------

def sales_rank(monthly: DataFrame, profile: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Peer rank of Y1 sales; an enterprise without Y1 rows ranks as if nobody were greater."""
    yw = YearWindows(as_of)
    y1 = (
        monthly.where(yw.in_y1_mon(F.col("receipt_mon")))
        .groupBy("ent_tax_id").agg(F.sum("amount").cast("decimal(28,2)").alias("sales_y1"))
    )
    df = _profile(profile).join(y1, "ent_tax_id", "left")
    peer = F.col("sales_y1").isNotNull()
    df = peer_counts(df, {"__g": ("sales_y1", peer)}, {"__n": F.count_if(peer)})
    return df.select("ent_tax_id", "sales_y1", *_rank_cols(F.col("__g") + 1, F.col("__n"), F.col("__g") + 1, F.col("__n")))


# I3 ------------------------------------------------------------------------

def supplier_counts(purchases: DataFrame, as_of) -> DataFrame:
    """Distinct non-null suppliers of valid Y1 purchases per enterprise."""
    yw = YearWindows(as_of)
    return (
        purchases.where(yw.in_y1_mon(F.col("deduct_period")))
        .groupBy("ent_tax_id")
        .agg(F.count_distinct("sale_ent_id").alias("suppliers_y1"))
    )


def supplier_count_rank(valid_purchases: DataFrame, profile: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Peer rank of distinct Y1 suppliers; with none, pct = 1 and rank = the industry population."""
    df = _profile(profile).join(supplier_counts(valid_purchases, as_of), "ent_tax_id", "left")
    df = df.withColumn("suppliers_y1", F.coalesce("suppliers_y1", F.lit(0)).cast("long"))
    peer = F.col("suppliers_y1") >= 1
    df = peer_counts(df, {"__g": ("suppliers_y1", peer)}, {"__n": F.count_if(peer)})
    pct, rank = _rank_cols(F.col("__g") + 1, F.col("__n"), F.col("__g") + 1, F.col("__n"))
    return df.select(
        "ent_tax_id", "suppliers_y1",
        F.when(peer, pct).otherwise(F.lit(1.0)).alias("pct"),
        F.when(peer, rank).otherwise(F.col("indu_ent_cnt")).cast("long").alias("rank"),
    )


# I4 ------------------------------------------------------------------------

def customer_count_rank(monthly: DataFrame, profile: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Peer rank of distinct Y1 buyer names; without buyers, g counts every peer."""
    yw = YearWindows(as_of)
    y1 = (
        monthly.where(yw.in_y1_mon(F.col("receipt_mon")))
        .groupBy("ent_tax_id").agg(F.count_distinct("buy_ent_nm").alias("customers_y1"))
    )
    df = _profile(profile).join(y1, "ent_tax_id", "left")
    df = df.withColumn("customers_y1", F.coalesce("customers_y1", F.lit(0)).cast("long"))
    peer = F.col("customers_y1") > 0
    df = peer_counts(df, {"__g": ("customers_y1", peer)}, {"__n": F.count_if(peer)})
    g = F.when(peer, F.col("__g")).otherwise(F.col("__n"))
    return df.select("ent_tax_id", "customers_y1", *_rank_cols(g + 1, F.col("__n"), g + 1, F.col("__n")))


# I5 ------------------------------------------------------------------------

def vat_paid_rank(filings: DataFrame, profile: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Peer rank of Y1 VAT paid; zero VAT forces pct = 1 but keeps its rank."""
    vat = yearly_vat(filings, as_of).where(F.col("has_y1")).select("ent_tax_id", F.col("y1").alias("vat_y1"), "has_y1")
    df = _profile(profile).join(vat, "ent_tax_id", "left")
    peer = F.col("has_y1").isNotNull()
    df = peer_counts(df, {"__g": ("vat_y1", peer)}, {"__n": F.count_if(peer)})
    pct, rank = _rank_cols(F.col("__g") + 1, F.col("__n"), F.col("__g") + 1, F.col("__n"))
    return df.select(
        "ent_tax_id", "vat_y1",
        F.when(F.col("vat_y1") == 0, F.lit(1.0)).otherwise(pct).alias("pct"),
        rank,
    )


# I6 ------------------------------------------------------------------------

def tax_burden_rank(monthly: DataFrame, filings: DataFrame, profile: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Peer rank of Y1 VAT / Y1 sales; n counts positive burdens only; zero forces pct = 1."""
    sales = yearly_sales(monthly, as_of).select("ent_tax_id", F.col("y1").alias("sales"))
    vat = yearly_vat(filings, as_of).select("ent_tax_id", F.col("y1").alias("vat"))
    burden = F.try_divide(F.coalesce(F.col("vat"), F.lit(0)).cast("decimal(28,2)"), F.col("sales")).cast("double")
    df = (
        _profile(profile).join(sales, "ent_tax_id", "left").join(vat, "ent_tax_id", "left")
        .withColumn("burden", F.when(F.col("sales").isNotNull() & (F.col("sales") != 0), burden))
    )
    defined = F.col("burden").isNotNull()
    df = peer_counts(df, {"__g": ("burden", defined)}, {"__n": F.count_if(defined & (F.col("burden") > 0))})
    pct, rank = _rank_cols(F.col("__g") + 1, F.col("__n"), F.col("__g") + 1, F.col("__n"))
    ok = defined & (F.col("__n") > 0)
    return df.select(
        "ent_tax_id", "burden",
        F.when(ok, F.when(F.col("burden") == 0, F.lit(1.0)).otherwise(pct)).alias("pct"),
        F.when(ok, rank).alias("rank"),
    )


# I7 ------------------------------------------------------------------------

def yearly_cost(input_tax: DataFrame, as_of) -> DataFrame:
    """Y1 deductible input total (item 12) per enterprise."""
    yw = YearWindows(as_of)
    return (
        input_tax.where((F.col("item_no") == "12") & yw.in_y1_date(F.col("end_date")))
        .groupBy("ent_tax_id").agg(F.sum("amount").cast("decimal(28,2)").alias("cost"))
    )


def gross_margins(monthly: DataFrame, input_tax: DataFrame, as_of) -> DataFrame:
    """margin = (sales - cost) / sales, 0 when cost is missing or 0, null without non-zero sales."""
    sales = yearly_sales(monthly, as_of).select("ent_tax_id", F.col("y1").alias("sales"))
    cost = yearly_cost(input_tax, as_of)
    ratio = F.try_divide((F.col("sales") - F.col("cost")), F.col("sales")).cast("double")
    margin = F.when(F.col("sales").isNull() | (F.col("sales") == 0), F.lit(None).cast("double")).when(
        F.coalesce(F.col("cost"), F.lit(0)) == 0, F.lit(0.0)
    ).otherwise(ratio)
    return sales.join(cost, "ent_tax_id", "left").select("ent_tax_id", margin.alias("margin"))


def gross_margin_rank(monthly: DataFrame, input_tax: DataFrame, profile: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Peer rank of gross margin: g and pct over non-zero margins, rank over positive ones."""
    df = _profile(profile).join(gross_margins(monthly, input_tax, as_of), "ent_tax_id", "left")
    defined = F.col("margin").isNotNull()
    other = defined & (F.col("margin") != 0)
    df = peer_counts(df, {"__g": ("margin", other)}, {"__nz": F.count_if(other), "__np": F.count_if(defined & (F.col("margin") > 0))})
    pct = round_ratio(F.col("__g") + 1, F.col("__nz"), 4)
    rank = round_half_up_int(F.col("indu_ent_cnt") * (F.col("__g") + 1), F.col("__np"))
    return df.select(
        "ent_tax_id", "margin",
        F.when(defined, F.when(F.col("margin") == 0, F.lit(1.0)).otherwise(pct)).alias("pct"),
        F.when(defined, rank).alias("rank"),
    )


# I8 ------------------------------------------------------------------------

def top_supplier_amounts(valid_purchases: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Per (enterprise, supplier) of valid Y1 purchases: amount, bucket count and top-k rank."""
    yw = YearWindows(as_of)
    rows = valid_purchases.where(yw.in_y1_mon(F.col("deduct_period")) & F.col("sale_ent_id").isNotNull())
    rows = rows.withColumn("bucket", F.floor(F.month("receipt_date") / 3))
    per = rows.groupBy("ent_tax_id", "sale_ent_id").agg(
        F.sum("amount").alias("amount"), F.count_distinct("bucket").alias("sup_buckets")
    )
    w = Window.partitionBy("ent_tax_id").orderBy(F.col("amount").desc_nulls_last(), F.col("sale_ent_id").asc())
    return per.withColumn("rank_no", F.row_number().over(w)), rows


def stable_suppliers(valid_purchases: DataFrame, as_of=config.DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Top-k Y1 suppliers present in every bucket (floor(month / 3)) in which the enterprise bought."""
    yw = YearWindows(as_of)
    per, rows = top_supplier_amounts(valid_purchases, as_of, k)
    top = per.where(F.col("rank_no") <= k)
    buckets = rows.groupBy("ent_tax_id").agg(F.count_distinct("bucket").alias("buckets"))
    ents = valid_purchases.where(yw.in_y1_mon(F.col("deduct_period"))).select("ent_tax_id").distinct()
    agg = top.join(buckets, "ent_tax_id").groupBy("ent_tax_id").agg(
        F.count(F.lit(1)).alias("top_cnt"),
        F.sum(F.when(F.col("sup_buckets") == F.col("buckets"), 1).otherwise(0)).alias("stable_cnt"),
        F.first("buckets").alias("buckets"),
    )
    return ents.join(agg, "ent_tax_id", "left").join(buckets.withColumnRenamed("buckets", "__b"), "ent_tax_id", "left").select(
        "ent_tax_id",
        F.coalesce("top_cnt", F.lit(0)).cast("long").alias("top_cnt"),
        F.coalesce("__b", F.lit(0)).cast("long").alias("buckets"),
        F.coalesce("stable_cnt", F.lit(0)).cast("long").alias("stable_cnt"),
    )


# I9 ------------------------------------------------------------------------

def yearly_top_buyers(monthly: DataFrame, as_of, k: int = 10) -> DataFrame:
    """Top-k non-null buyer names per enterprise and year ('Y1', 'Y0'), ties by smaller name."""
    yw = YearWindows(as_of)
    mon = F.col("receipt_mon")
    rows = monthly.where(yw.in_y1y0_mon(mon) & F.col("buy_ent_nm").isNotNull()).withColumn(
        "year", F.when(yw.in_y1_mon(mon), "Y1").otherwise("Y0")
    )
    per = rows.groupBy("ent_tax_id", "year", "buy_ent_nm").agg(F.sum("amount").alias("amount"))
    w = Window.partitionBy("ent_tax_id", "year").orderBy(F.col("amount").desc_nulls_last(), F.col("buy_ent_nm").asc())
    return per.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k)


def stable_customers(monthly: DataFrame, as_of=config.DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Buyers in the top k of both Y1 and Y0; display = Y1 list size + 100 x Y0 list size."""
    yw = YearWindows(as_of)
    top = yearly_top_buyers(monthly, as_of, k)
    per_buyer = top.groupBy("ent_tax_id", "buy_ent_nm").agg(
        F.max(F.when(F.col("year") == "Y1", 1).otherwise(0)).alias("in1"),
        F.max(F.when(F.col("year") == "Y0", 1).otherwise(0)).alias("in0"),
    )
    agg = per_buyer.groupBy("ent_tax_id").agg(
        F.sum(F.col("in1") * F.col("in0")).alias("stable_cnt"),
        (F.sum("in1") + F.lit(100) * F.sum("in0")).alias("display"),
    )
    ents = monthly.where(yw.in_y1y0_mon(F.col("receipt_mon"))).select("ent_tax_id").distinct()
    return ents.join(agg, "ent_tax_id", "left").select(
        "ent_tax_id",
        F.coalesce("stable_cnt", F.lit(0)).cast("long").alias("stable_cnt"),
        F.coalesce("display", F.lit(0)).cast("long").alias("display"),
    )


# I10 -----------------------------------------------------------------------

def invoice_gaps(monthly: DataFrame, profile: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Y1 months without any monthly summary row, ascending and joined by '，'."""
    yw = YearWindows(as_of)
    calendar = F.array(*[F.lit(m) for m in yw.months_y1()])
    present = (
        monthly.where(yw.in_y1_mon(F.col("receipt_mon")))
        .groupBy("ent_tax_id").agg(F.collect_set("receipt_mon").alias("__present"))
    )
    gaps = F.array_except(calendar, F.coalesce(F.col("__present"), F.array().cast("array<string>")))
    return (
        profile.select("ent_tax_id").join(present, "ent_tax_id", "left")
        .withColumn("__gaps", gaps)
        .select(
            "ent_tax_id",
            F.size("__gaps").cast("long").alias("gap_cnt"),
            F.array_join("__gaps", config.GAP_MONTH_SEPARATOR).alias("gap_months"),
        )
    )


# I11-I13 -------------------------------------------------------------------

def sales_growth(monthly: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Y1 and Y0 sales and round((y1 - y0) / y0, 4)."""
    ys = yearly_sales(monthly, as_of)
    return ys.select("ent_tax_id", "y1", "y0", decimal_growth(F.col("y1"), F.col("y0")).alias("growth"))


def main_product_growth(lines: DataFrame, profile: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Growth of valid sales whose 7-character code prefix is the main product's."""
    yw = YearWindows(as_of)
    d = F.col("receipt_date")
    per = (
        lines.where(valid_sale(F.col("receipt_flg")) & yw.in_y1y0_date(d))
        .select("ent_tax_id", F.substring("tax_code", 1, 7).alias("p7"), "amount", d)
        .groupBy("ent_tax_id", "p7")
        .agg(
            F.sum(F.when(yw.in_y1_date(d), F.col("amount"))).alias("y1"),
            F.sum(F.when(yw.in_y0_date(d), F.col("amount"))).alias("y0"),
        )
    )
    prof = profile.select("ent_tax_id", F.substring("pro_tax_cd", 1, 7).alias("p7"))
    out = prof.join(per, ["ent_tax_id", "p7"], "left").select(
        "ent_tax_id", F.col("y1").cast("decimal(28,2)").alias("y1"), F.col("y0").cast("decimal(28,2)").alias("y0")
    )
    return out.withColumn("growth", decimal_growth(F.col("y1"), F.col("y0")))


def vat_growth(filings: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Y1 and Y0 VAT paid and round((y1 - y0) / y0, 4)."""
    yv = yearly_vat(filings, as_of)
    return yv.select("ent_tax_id", "y1", "y0", decimal_growth(F.col("y1"), F.col("y0")).alias("growth"))
