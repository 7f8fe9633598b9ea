"""Report datasets: counterparty tables with totals, trading facts and the credit dossier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxlens import config
from taxlens.functions.columns import YearWindows, add_months, as_date, money_wan
from taxlens.operators import indicators as ind

TABLE_COLUMNS = ("ent_tax_id", "rank_no", "counterparty", "amount_wan", "share")


def _share(amount, whole):
    """round(100 x amount / whole, 2) formatted as '12.34%'."""
    pct = F.round(F.try_divide(amount * F.lit(100), whole), 2).cast("decimal(38,2)")
    return F.concat(pct.cast("string"), F.lit("%"))


def counterparty_table(amounts: DataFrame, k: int = 10) -> DataFrame:
    """Top-k rows of (ent_tax_id, counterparty, amount) plus a '合计' total row (rank_no 0).

    Unnamed counterparties are never listed, but shares use the enterprise's whole amount,
    theirs included; the total row uses the unrounded sum of the listed amounts.
    """
    return listed_with_total(*_ranked_and_whole(amounts, k))


def _ranked_and_whole(amounts: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    w = Window.partitionBy("ent_tax_id").orderBy(F.col("amount").desc_nulls_last(), F.col("counterparty").asc())
    whole = amounts.groupBy("ent_tax_id").agg(F.sum("amount").alias("__whole"))
    named = amounts.where(F.col("counterparty").isNotNull())
    return named.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= k), whole


def listed_with_total(ranked: DataFrame, whole: DataFrame) -> DataFrame:
    """Listed rows (with rank_no) and a total row over them, shares against ``__whole``."""
    ranked = ranked.join(whole, "ent_tax_id")
    rows = ranked.select(
        "ent_tax_id", F.col("rank_no").cast("int").alias("rank_no"), "counterparty",
        money_wan(F.col("amount")).alias("amount_wan"), _share(F.col("amount"), F.col("__whole")).alias("share"),
    )
    total = ranked.groupBy("ent_tax_id").agg(F.sum("amount").alias("amount"), F.first("__whole").alias("__whole"))
    total = total.select(
        "ent_tax_id", F.lit(0).alias("rank_no"), F.lit(config.TOTAL_LABEL).alias("counterparty"),
        money_wan(F.col("amount")).alias("amount_wan"), _share(F.col("amount"), F.col("__whole")).alias("share"),
    )
    return rows.unionByName(total).select(*TABLE_COLUMNS)


def supplier_amounts(valid_purchases: DataFrame, as_of) -> DataFrame:
    yw = YearWindows(as_of)
    return (
        valid_purchases.where(yw.in_y1_mon(F.col("deduct_period")))
        .groupBy("ent_tax_id", F.col("sale_ent_id").alias("counterparty"))
        .agg(F.sum("amount").alias("amount"))
    )


def customer_amounts(monthly: DataFrame, as_of) -> DataFrame:
    yw = YearWindows(as_of)
    return (
        monthly.where(yw.in_y1_mon(F.col("receipt_mon")))
        .groupBy("ent_tax_id", F.col("buy_ent_nm").alias("counterparty"))
        .agg(F.sum("amount").alias("amount"))
    )


def top_suppliers(valid_purchases: DataFrame, as_of=config.DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Largest suppliers of valid Y1 purchases, with shares and a total row."""
    return counterparty_table(supplier_amounts(valid_purchases, as_of), k)


def top_customers(monthly: DataFrame, as_of=config.DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Largest Y1 buyers, with shares and a total row."""
    return counterparty_table(customer_amounts(monthly, as_of), k)


def _stable_table(amounts: DataFrame, stable: DataFrame, k: int) -> DataFrame:
    ranked, whole = _ranked_and_whole(amounts, k)
    kept = ranked.join(stable, ["ent_tax_id", "counterparty"], "left_semi")
    return listed_with_total(kept, whole)


def stable_supplier_table(valid_purchases: DataFrame, as_of=config.DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The stable suppliers of indicator 8 with their table rows and a total row."""
    per, rows = ind.top_supplier_amounts(valid_purchases, as_of, k)
    buckets = rows.groupBy("ent_tax_id").agg(F.count_distinct("bucket").alias("buckets"))
    stable = (
        per.where(F.col("rank_no") <= k).join(buckets, "ent_tax_id")
        .where(F.col("sup_buckets") == F.col("buckets"))
        .select("ent_tax_id", F.col("sale_ent_id").alias("counterparty"))
    )
    return _stable_table(supplier_amounts(valid_purchases, as_of), stable, k)


def stable_customer_table(monthly: DataFrame, as_of=config.DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The stable buyers of indicator 9 with their Y1 table rows and a total row."""
    top = ind.yearly_top_buyers(monthly, as_of, k)
    both = (
        top.groupBy("ent_tax_id", "buy_ent_nm").agg(F.count_distinct("year").alias("__years"))
        .where(F.col("__years") == 2)
        .select("ent_tax_id", F.col("buy_ent_nm").alias("counterparty"))
    )
    return _stable_table(customer_amounts(monthly, as_of), both, k)


def trading_summary(monthly, valid_purchases, filings, input_tax, profile, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """One row of Y1 trading facts per profile enterprise; money in units of 10,000 yuan."""
    yw = YearWindows(as_of)
    sup = supplier_amounts(valid_purchases, as_of).groupBy("ent_tax_id").agg(
        F.count(F.lit(1)).alias("supplier_cnt"), money_wan(F.sum("amount")).alias("purchases_wan")
    )
    cus = monthly.where(yw.in_y1_mon(F.col("receipt_mon"))).groupBy("ent_tax_id").agg(
        F.count_distinct("buy_ent_nm").alias("buyer_cnt"), money_wan(F.sum("amount")).alias("sales_wan")
    )
    vat = (
        filings.where(F.col("item_nm").contains(config.VAT_MARK) & yw.in_y1_date(F.col("end_date")))
        .groupBy("ent_tax_id")
        .agg(F.count_distinct("begin_date", "end_date").alias("vat_periods"), money_wan(F.sum("tax_amt")).alias("vat_wan"))
    )
    margin = ind.gross_margins(monthly, input_tax, as_of)
    return (
        profile.select("ent_tax_id", "ent_nm", "indu_nm", "pro_nm")
        .join(sup, "ent_tax_id", "left").join(cus, "ent_tax_id", "left")
        .join(vat, "ent_tax_id", "left").join(margin, "ent_tax_id", "left")
        .select("ent_tax_id", "ent_nm", "indu_nm", "pro_nm", F.col("supplier_cnt").cast("long"), "purchases_wan",
                F.col("buyer_cnt").cast("long"), "sales_wan", F.col("vat_periods").cast("long"), "vat_wan", "margin")
    )


def two_year_amounts(monthly, lines, filings, profile, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Y1 and Y0 sales, main-product sales and VAT in units of 10,000 yuan."""
    s = ind.sales_growth(monthly, as_of).select("ent_tax_id", F.col("y1").alias("s1"), F.col("y0").alias("s0"))
    p = ind.main_product_growth(lines, profile, as_of).select("ent_tax_id", F.col("y1").alias("p1"), F.col("y0").alias("p0"))
    v = ind.vat_growth(filings, as_of).select("ent_tax_id", F.col("y1").alias("v1"), F.col("y0").alias("v0"))
    out = profile.select("ent_tax_id").join(s, "ent_tax_id", "left").join(p, "ent_tax_id", "left").join(v, "ent_tax_id", "left")
    names = {"s1": "sales_y1_wan", "s0": "sales_y0_wan", "p1": "product_y1_wan", "p0": "product_y0_wan",
             "v1": "vat_y1_wan", "v0": "vat_y0_wan"}
    return out.select("ent_tax_id", *[money_wan(F.col(c)).alias(n) for c, n in names.items()])


def enterprise_names(lines: DataFrame) -> DataFrame:
    """Name lookup: the greatest ent_nm per seller id."""
    return lines.groupBy("ent_tax_id").agg(F.max("ent_nm").alias("__name"))


def name_counterparties(table: DataFrame, names: DataFrame) -> DataFrame:
    """Replace counterparty tax ids by known names, with control characters removed."""
    lookup = names.select(F.col("ent_tax_id").alias("__id"), "__name")
    out = table.join(lookup, (table["counterparty"] == lookup["__id"]) & (table["rank_no"] != 0), "left")
    clean = F.regexp_replace(F.col("__name"), r"[\x00-\x1F\x7F]", "")
    return out.select(
        "ent_tax_id", "rank_no",
        F.when(F.col("__name").isNotNull(), clean).otherwise(F.col("counterparty")).alias("counterparty"),
        "amount_wan", "share",
    )


def _table_array(table: DataFrame, name: str) -> DataFrame:
    """Collect an enterprise's table rows into one ordered array (at most k + 1 rows)."""
    return table.groupBy("ent_tax_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.when(F.col("rank_no") == 0, F.lit(10 ** 6)).otherwise(F.col("rank_no")).alias("pos"),
            "rank_no", "counterparty", "amount_wan", "share",
        ))).alias(name),
        F.count(F.lit(1)).alias(f"{name}_rows"),
    )


def gap_months_text(gap_months) -> object:
    """Months such as '2019-03,2019-10' as '2019年3月，2019年10月'."""
    return F.regexp_replace(F.regexp_replace(gap_months, r"(\d{4})-0?(\d{1,2})", "$1年$2月"), r"\s*[,，、]\s*", "，")


def report_wording(profile, ranks: dict, summary, gaps, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Ready-made report phrases per enterprise.

    ``ranks`` holds the rank tables 'sales', 'supplier', 'buyer', 'margin', 'vat' and
    'burden' (ent_tax_id, rank, pct). The VAT phrases stay empty unless VAT was paid.
    """
    day = as_date(as_of)
    out = profile.select("ent_tax_id")
    for name, table in ranks.items():
        out = out.join(table.select("ent_tax_id", F.col("rank").alias(f"{name}_rank"), F.col("pct").alias(f"{name}_share")), "ent_tax_id", "left")
    out = out.join(summary.select("ent_tax_id", "vat_wan"), "ent_tax_id", "left").join(gaps, "ent_tax_id", "left")
    rank = lambda name: F.coalesce(F.col(f"{name}_rank"), F.lit(0)).cast("long")
    number = lambda name: F.round(F.coalesce(F.col(f"{name}_share"), F.lit(0.0)) * 100, 2)
    percent = lambda name: F.concat(F.regexp_replace(F.format_string("%.2f", number(name)), r"(\.\d)0$", "$1"), F.lit("%"))
    place = lambda name: F.concat(F.lit("在本地该行业排名第"), rank(name).cast("string"), F.lit("位，处于该行业前"), percent(name))
    paid = F.coalesce(F.col("vat_wan") > 0, F.lit(False))
    some = F.coalesce(F.col("gap_cnt") > 0, F.lit(False))
    return out.select(
        "ent_tax_id", F.lit(f"{add_months(day, -12).isoformat()}-{day.isoformat()}").alias("period"),
        *[c for name in ("sales", "supplier", "buyer", "margin") for c in (rank(name).alias(f"{name}_rank"), percent(name).alias(f"{name}_pct"))],
        F.when(paid, F.concat(F.lit("，"), place("vat"))).otherwise("").alias("vat_text"),
        F.when(paid, place("burden")).otherwise("").alias("burden_text"),
        F.when(some, F.format_string("有%d次", F.col("gap_cnt"))).otherwise("无").alias("gap_count"),
        F.when(some, F.concat(F.lit("分别是"), gap_months_text(F.col("gap_months")), F.lit("。"))).otherwise("").alias("gap_text"),
    )


def credit_dossier(applications, profile, scores, card, facts, amounts, gaps,
                   suppliers, customers, stable_sup, stable_cus) -> DataFrame:
    """Full report content per application, as columns and one JSON document.

    Wording rules: VAT ranks are shown only when VAT was paid; 'top ten' is said only
    with at least ten counterparties; a table holding only its total row is omitted;
    gap months are spelled out.
    """
    score_arr = scores.groupBy("ent_tax_id").agg(
        F.sort_array(F.collect_list(F.struct(
            F.expr("cast(substring(indicator, 2) as int)").alias("pos"), "indicator", "x", "score"
        ))).alias("scores")
    )
    tabs = [_table_array(suppliers, "suppliers"), _table_array(customers, "customers"),
            _table_array(stable_sup, "stable_suppliers"), _table_array(stable_cus, "stable_customers")]
    base = (
        applications.select("seria_id", "ent_tax_id", "product_id", "loan_amt", "ent_real_address",
                            "ent_business_staff", "ent_business_phone")
        .join(profile.select("ent_tax_id", "ent_nm", "indu_nm", "pro_nm", "indu_ent_cnt"), "ent_tax_id", "left")
        .join(card, "ent_tax_id", "left").join(score_arr, "ent_tax_id", "left")
        .join(facts.drop("ent_nm", "indu_nm", "pro_nm"), "ent_tax_id", "left")
        .join(amounts, "ent_tax_id", "left").join(gaps, "ent_tax_id", "left")
    )
    for t in tabs:
        base = base.join(t, "ent_tax_id", "left")
    out = base
    for name in ("suppliers", "customers", "stable_suppliers", "stable_customers"):
        # A table with only its total row says nothing and is left out.
        out = out.withColumn(name, F.when(F.col(f"{name}_rows") > 1, F.col(name)))
    out = (
        out.withColumn("show_vat_rank", F.coalesce(F.col("vat_wan") > 0, F.lit(False)))
        .withColumn("supplier_heading",
                    F.when(F.col("supplier_cnt") >= 10, F.lit("前十大供应商")).otherwise(F.lit("主要供应商")))
        .withColumn("customer_heading",
                    F.when(F.col("buyer_cnt") >= 10, F.lit("前十大客户")).otherwise(F.lit("主要客户")))
        .withColumn("gap_text", F.when(F.col("gap_cnt") > 0,
                                       F.format_string("近一年断档%d个月：%s", F.col("gap_cnt"), gap_months_text(F.col("gap_months"))))
                    .otherwise(F.lit("近一年无断档")))
    )
    cols = [c for c in out.columns if not c.endswith("_rows")]
    out = out.select(*cols)
    return out.withColumn("report_json", F.to_json(F.struct(*[F.col(c) for c in cols])))
