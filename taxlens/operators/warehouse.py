"""Conformed warehouse tables: current invoice lines, monthly summary, profile, filings, purchases.

These are the shared inputs of every indicator. Each is one shuffle at most:
dedupe windows partition by the line key (never by seller, which can be hot),
and aggregates combine map-side before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxlens import config
from taxlens.functions.columns import (
    add_months,
    as_date,
    first_of_month,
    normalise_buyer,
    round_half_up_int,
    valid_purchase,
    valid_sale,
)
from taxlens.functions.dedupe import first_per_key

LINE_KEY = ("invoice_code", "invoice_no", "line_no")
LINE_COLUMNS = (
    "invoice_code", "invoice_no", "line_no", "special_flg", "receipt_flg", "ent_tax_id", "ent_nm",
    "buy_tax_id", "buy_ent_nm", "receipt_date", "goods_nm", "amount", "tax_rate", "tax_amt",
    "ttl_amount", "tax_code", "loaded_at",
)


# The line columns the analytic jobs read; the dedupe can be restricted to them.
ANALYTIC_COLUMNS = ("ent_tax_id", "ent_nm", "receipt_flg", "buy_ent_nm", "receipt_date", "amount", "ttl_amount",
                    "tax_code")

# The line columns a monthly summary reads, and those that settle ties between versions of a line before
# them. Versions that are equal in all of these count the same, so the other columns need not be moved.
SUMMARY_COLUMNS = (*LINE_KEY, "special_flg", "receipt_flg", "ent_tax_id", "ent_nm", "buy_tax_id", "buy_ent_nm",
                   "receipt_date", "amount", "loaded_at")


def remap_tax_ids(lines: DataFrame, moves: DataFrame, column: str = "ent_tax_id") -> DataFrame:
    """Replace an old seller id by its new id, one hop (a new id that is itself old is kept).

    ``moves`` holds one row per old id. The join is left to the optimizer: AQE
    broadcasts it when its measured size is small and shuffles otherwise.
    """
    m = moves.select(F.col("old_tax_id").alias("__old"), F.col("new_tax_id").alias("__new"))
    out = lines.join(m, lines[column] == m["__old"], "left")
    return out.withColumn(column, F.coalesce(F.col("__new"), F.col(column))).drop("__old", "__new")


def current_receipt_lines(receipt_lines: DataFrame, tax_id_moves: DataFrame, columns=LINE_COLUMNS) -> DataFrame:
    """Newest version of every invoice line, with re-registered seller ids remapped one hop.

    Per (invoice_code, invoice_no, line_no): latest loaded_at wins; on a tie the larger
    receipt_flg (null lowest), then the larger amount, then the remaining ``columns``, so
    the result never depends on row order. Exact repeats collapse to one row.

    With a subset of ``columns`` only those are read and returned: rows still tied
    after ordering on them are equal in every returned column, so the pick is the same.
    """
    keep = [c for c in LINE_COLUMNS if c in set(columns) | set(LINE_KEY)]
    rest = [F.col(c).asc_nulls_first() for c in keep if c not in ("loaded_at", "receipt_flg", "amount") + LINE_KEY]
    order = [F.col("loaded_at").desc_nulls_last()]
    if "receipt_flg" in keep:
        order.append(F.col("receipt_flg").desc_nulls_last())
    if "amount" in keep:
        order.append(F.col("amount").desc_nulls_last())
    newest = first_per_key(receipt_lines.select(*keep, *(["loaded_at"] if "loaded_at" not in keep else [])),
                           LINE_KEY, [*order, *rest])
    out = remap_tax_ids(newest, tax_id_moves) if "ent_tax_id" in keep else newest
    return out.select(*[c for c in LINE_COLUMNS if c in columns])


def monthly_sales_summary(lines: DataFrame) -> DataFrame:
    """Valid sales summed per (seller, normalised buyer name, 'yyyy-MM' month).

    Valid means receipt_flg '0' or '1'. The buyer name loses line feeds, tabs and
    ASCII spaces; null stays its own group and '' is a name.
    """
    return (
        lines.where(valid_sale(F.col("receipt_flg")))
        .select(
            "ent_tax_id",
            normalise_buyer(F.col("buy_ent_nm")).alias("buy_ent_nm"),
            F.date_format("receipt_date", "yyyy-MM").alias("receipt_mon"),
            "amount",
        )
        .groupBy("ent_tax_id", "buy_ent_nm", "receipt_mon")
        .agg(F.sum("amount").cast("decimal(28,2)").alias("amount"))
    )


def profile_window_start(today) -> "object":
    """First day of the month before today's month, minus two years."""
    last_month = add_months(first_of_month(as_date(today)), -1)
    return add_months(last_month, -24)


def enterprise_profile(lines: DataFrame, tax_code_names: DataFrame, today=config.DEFAULT_TODAY,
                       market_size: int = config.MARKET_SIZE) -> DataFrame:
    """Industry, main product, name and scaled industry population of every seller.

    Uses lines dated on or after :func:`profile_window_start`, any flag. The industry is
    the 5-character code prefix with the largest ttl_amount, the main product the
    7-character prefix, chosen independently, ties to the smaller prefix. Codes that are
    null or shorter than 2 bytes count as the unknown code.
    """
    recent = lines.where(F.col("receipt_date") >= F.lit(profile_window_start(today)))
    sums = recent.groupBy("ent_tax_id", code_prefix()).agg(F.sum("ttl_amount").alias("amt"), F.max("ent_nm").alias("nm"))
    prof = main_codes(sums, ["ent_tax_id"])
    labels = tax_code_names.select("pro_tax_cd", "pro_tax_nm")
    prof = (
        prof.join(labels.withColumnRenamed("pro_tax_cd", "indu_cd").withColumnRenamed("pro_tax_nm", "indu_nm"),
                  "indu_cd", "left")
        .join(labels.withColumnRenamed("pro_tax_nm", "pro_nm"), "pro_tax_cd", "left")
    )
    return industry_population(prof, market_size).select(
        "ent_tax_id", "ent_nm", "indu_cd", "indu_nm", "pro_tax_cd", "pro_nm", "indu_ent_cnt"
    )


def code_prefix():
    """The product prefix of a line's tax code, unknown where the code is null or too short."""
    code = F.when(
        F.col("tax_code").isNull() | (F.octet_length("tax_code") < 2), F.lit(config.UNKNOWN_TAX_CODE)
    ).otherwise(F.col("tax_code"))
    return F.substring(code, 1, 7).alias("prefix")


def main_codes(sums: DataFrame, key: list[str]) -> DataFrame:
    """Industry, main product and name per ``key`` from amounts per key and product prefix."""
    # The 5-prefix sums are re-aggregated from the 7-prefix sums.
    sums = sums.withColumns({"pro": F.concat("prefix", F.lit("0" * 12)), "indu": F.concat(F.substring("prefix", 1, 5), F.lit("0" * 14))})
    # The largest amount wins, ties to the smaller prefix: the minimum of (-amount, prefix).
    best_pro = sums.groupBy(*key).agg(
        F.min_by("pro", F.struct(-F.col("amt"), F.col("pro"))).alias("pro_tax_cd"),
        F.max("nm").alias("ent_nm"),
    )
    per_indu = sums.groupBy(*key, "indu").agg(F.sum("amt").alias("amt"))
    best_indu = per_indu.groupBy(*key).agg(
        F.min_by("indu", F.struct(-F.col("amt"), F.col("indu"))).alias("indu_cd"))
    return best_pro.join(best_indu, key)


def profiles_at(lines: DataFrame, dates) -> DataFrame:
    """What each seller's profile was at each of ``dates``, from the lines before that date alone.

    The lines are read and summed once for all dates.
    """
    spans = [(as_date(d), profile_window_start(d)) for d in dates]
    used = lines.where((F.col("receipt_date") >= F.lit(min(s for _, s in spans))) & (F.col("receipt_date") < F.lit(max(d for d, _ in spans))))
    at = []
    for date, start in spans:
        inside = (F.col("receipt_date") >= F.lit(start)) & (F.col("receipt_date") < F.lit(date))
        at.append(F.struct(F.lit(date).alias("as_of"), F.sum(F.when(inside, F.col("ttl_amount"))).alias("amt"),
                           F.max(F.when(inside, F.col("ent_nm"))).alias("nm"), F.count_if(inside).alias("n")))
    sums = used.groupBy("ent_tax_id", code_prefix()).agg(F.array(*at).alias("at")).select("ent_tax_id", "prefix", F.inline("at"))
    return industry_population(main_codes(sums.where("n > 0"), ["ent_tax_id", "as_of"]), by=("as_of",))


def industry_population(profile: DataFrame, market_size: int = config.MARKET_SIZE, by: tuple = ()) -> DataFrame:
    """indu_ent_cnt = round(market_size x enterprises in the industry / all enterprises), half up.

    The per-industry counts are one small aggregate; the grand total is a window over
    that aggregate (one row per industry), never over the enterprises.
    """
    per = profile.groupBy(*by, "indu_cd").agg(F.count(F.lit(1)).alias("__n"))
    per = per.withColumn("__all", F.sum("__n").over(Window.partitionBy(*by)))
    per = per.select(*by, "indu_cd", round_half_up_int(F.lit(market_size) * F.col("__n"), F.col("__all")).alias("indu_ent_cnt"))
    return profile.drop("indu_ent_cnt").join(per, [*by, "indu_cd"], "left")


# ---------------------------------------------------------------------------
# Filings and purchases


def parse_period(begin_txt, end_txt):
    """(begin_date, end_date) from the six digit runs of the two period texts, else nulls.

    One pattern takes the text apart: runs looked up one by one would each read it again.
    """
    txt = F.concat_ws(" ", begin_txt, end_txt)
    date, other = [r"(\d{1,4})", r"(\d{1,2})", r"(\d{1,2})"], [r"\d+"] * 3

    def mk(runs: list[str]):
        pattern = r"^\D*" + r"\D+".join(runs) + r"\D*$"
        # Zeros before a year don't count, and make it the four digits that a date needs.
        return F.when(txt.rlike(pattern), F.regexp_replace(txt, pattern, "000$1-$2-$3").try_cast("date"))

    return mk(date + other), mk(other + date)


def cycle_type(begin, end):
    """'monthly', 'quarterly' (month + 2, years ignored), 'annual' or 'notknow'."""
    return (
        F.when((F.year(begin) == F.year(end)) & (F.month(begin) == F.month(end)), "monthly")
        .when(F.month(begin) + 2 == F.month(end), "quarterly")
        .when((F.year(begin) == F.year(end)) & (F.month(begin) == 1) & (F.dayofmonth(begin) == 1)
              & (F.month(end) == 12) & (F.dayofmonth(end) == 31), "annual")
        .otherwise("notknow")
    )


FILING_KEY = ("ent_tax_id", "seq", "item_nm", "period")


def with_period(tax_filings: DataFrame) -> DataFrame:
    """Add ``period``: the parsed dates, so that every spelling of a period is one key, or the texts that can't be parsed."""
    begin, end = parse_period(F.col("begin_txt"), F.col("end_txt"))
    texts = F.concat(F.coalesce("begin_txt", F.lit("")), F.lit("|"), F.coalesce("end_txt", F.lit("")))
    return tax_filings.withColumn("period", F.coalesce(F.concat(begin, F.lit("/"), end), texts))


def first_filings(tax_filings: DataFrame) -> DataFrame:
    """One row per filing key: the earliest load wins; ties keep the smaller tax_amt (null last), then the earlier filing.

    Loads that differ in the spelling of the period alone are told apart by its texts.
    """
    order = [F.col(c).asc_nulls_last() for c in ("loaded_at", "tax_amt", "filed_on", "begin_txt", "end_txt")]
    return first_per_key(with_period(tax_filings), FILING_KEY, order).drop("period")


def split_filing_periods(filings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed, rejected): parsed rows gain begin_date, end_date and cycle_typ."""
    b, e = parse_period(F.col("begin_txt"), F.col("end_txt"))
    parsed = filings.withColumn("begin_date", b).withColumn("end_date", e)
    good = parsed.where(F.col("begin_date").isNotNull() & F.col("end_date").isNotNull())
    bad = parsed.where(F.col("begin_date").isNull() | F.col("end_date").isNull()).select(
        "ent_tax_id", "seq", "item_nm", "begin_txt", "end_txt", "filed_on", "tax_amt", "loaded_at", F.lit("bad_period").alias("reason")
    )
    good = good.withColumn("cycle_typ", cycle_type(F.col("begin_date"), F.col("end_date")))
    return good, bad


CLEAN_FILING_COLUMNS = ("ent_tax_id", "seq", "item_nm", "filed_on", "begin_date", "end_date", "cycle_typ", "tax_amt")


def clean_filings(tax_filings: DataFrame) -> DataFrame:
    """Deduplicated filing index (first load wins) with parsed periods and cycle type."""
    good, _ = split_filing_periods(first_filings(tax_filings))
    return good.select(*CLEAN_FILING_COLUMNS)


def clean_filings_with_rejects(tax_filings: DataFrame) -> tuple[DataFrame, DataFrame]:
    good, bad = split_filing_periods(first_filings(tax_filings))
    return good.select(*CLEAN_FILING_COLUMNS), bad


PURCHASE_COLUMNS = (
    "ent_tax_id", "deduct_period", "detail_no", "receipt_no", "receipt_id", "receipt_date", "amount",
    "tax_amt", "sale_ent_id", "deduct_date", "deduct_flg",
)


def clean_purchases(purchase_lines: DataFrame) -> DataFrame:
    """Distinct purchase lines (earliest load kept) with a ``valid`` flag.

    A purchase is valid when deduct_flg is not null and not '*'.
    """
    return (
        purchase_lines.groupBy(*PURCHASE_COLUMNS)
        .agg(F.min("loaded_at").alias("loaded_at"))
        .withColumn("valid", valid_purchase(F.col("deduct_flg")))
    )


def valid_purchases(purchase_lines: DataFrame) -> DataFrame:
    """Distinct valid purchase lines."""
    return (
        purchase_lines.where(valid_purchase(F.col("deduct_flg")))
        .select(*PURCHASE_COLUMNS)
        .dropDuplicates()
    )


def vat_filings(filings: DataFrame) -> DataFrame:
    """Filings whose form name contains the VAT mark."""
    return filings.where(F.col("item_nm").contains(config.VAT_MARK))
