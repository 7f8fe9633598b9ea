"""Post-loan monitoring: watchlist, graded warning signals and alerts, for all borrowers at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens import config
from taxlens.functions.columns import YearWindows, add_months, as_date, round_half_up_int, round_ratio, valid_sale
from taxlens.functions.peers import peer_counts

T = config.THRESHOLDS


def _grade_above(value, limits):
    g1, g2, g3 = limits
    return F.when(value > g3, 3).when(value > g2, 2).when(value > g1, 1).otherwise(0)


def _grade_below(value, limits):
    g1, g2, g3 = limits
    return F.when(value < g3, 3).when(value < g2, 2).when(value < g1, 1).otherwise(0)


def borrowers(loans: DataFrame, applications: DataFrame) -> DataFrame:
    """Enterprises of applications that were funded."""
    funded = loans.select(F.col("apply_id").alias("seria_id")).distinct()
    return applications.join(funded, "seria_id", "left_semi").select("ent_tax_id").distinct()


def watchlist(loans, applications, pushes, collections, today=config.DEFAULT_TODAY, days: int = T.watch_days) -> DataFrame:
    """Borrowers collected after their last push and within ``days`` of today (never-pushed left out)."""
    since = dt.datetime.combine(as_date(today), dt.time()) - dt.timedelta(days=days)
    last_col = collections.groupBy(F.col("taxcode").alias("ent_tax_id")).agg(
        F.max("last_collection_date").alias("last_collection"))
    last_push = pushes.groupBy("ent_tax_id").agg(F.max("push_time").alias("last_push"))
    return (
        borrowers(loans, applications).join(last_col, "ent_tax_id").join(last_push, "ent_tax_id")
        .where((F.col("last_collection") > F.col("last_push")) & (F.col("last_collection") > F.lit(since)))
        .select("ent_tax_id", "last_collection", "last_push")
    )


def active_loans(loans: DataFrame, applications: DataFrame, today=config.DEFAULT_TODAY) -> DataFrame:
    """Loans ending after today, with the enterprise of their application."""
    apps = applications.select(F.col("seria_id").alias("apply_id"), "ent_tax_id")
    return (
        loans.where(F.col("invest_end_date") > F.lit(as_date(today)))
        .join(apps, "apply_id", "left")
        .select("invest_id", "apply_id", "ent_tax_id", "invest_end_date")
    )


def buyer_exposure(monthly: DataFrame, loans: DataFrame, pending: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Buyers to whom at least two borrowers or applicants sold in the last year, and how much depends on them.

    ``top_share`` is the largest share that the buyer has in one such enterprise's whole sales,
    those to unnamed buyers included.
    """
    enterprises = loans.select("ent_tax_id", F.lit(1).alias("funded")).unionByName(pending.select("ent_tax_id", F.lit(0).alias("funded")))
    enterprises = enterprises.where("ent_tax_id is not null").groupBy("ent_tax_id").agg(F.max("funded").alias("funded"))
    year = monthly.where(YearWindows(as_of).in_y1_mon(F.col("receipt_mon"))).join(enterprises, "ent_tax_id")
    sold = year.groupBy("ent_tax_id", "funded", "buy_ent_nm").agg(F.sum("amount").alias("amount"))
    whole = year.groupBy("ent_tax_id").agg(F.sum("amount").alias("whole"))
    named = sold.where("buy_ent_nm <> '' and amount > 0").join(whole, "ent_tax_id")
    share = F.when(F.col("whole") > 0, F.round(F.col("amount").cast("double") / F.col("whole").cast("double"), 4))
    return named.groupBy("buy_ent_nm").agg(
        F.count(F.lit(1)).alias("enterprises"), F.sum("funded").alias("funded"), F.sum("amount").cast("decimal(28,2)").alias("amount"),
        F.max(share).alias("top_share")).where("enterprises > 1")


def inactivity_grade(lines: DataFrame, today=config.DEFAULT_TODAY) -> DataFrame:
    """Days since each seller's last invoice of any flag, graded at > 60, 90, 120."""
    t = as_date(today)
    out = lines.groupBy("ent_tax_id").agg(F.max("receipt_date").alias("last_date"))
    days = F.datediff(F.lit(t), F.col("last_date"))
    return out.select("ent_tax_id", "last_date", days.cast("int").alias("days"),
                      _grade_above(days, T.inactivity_days).cast("int").alias("grade"))


def sales_momentum(lines: DataFrame, today=config.DEFAULT_TODAY) -> DataFrame:
    """Valid sales since today - 30 (no upper bound) against [today - 60, today - 30)."""
    t = as_date(today)
    d = F.col("receipt_date")
    a, b = t - dt.timedelta(days=30), t - dt.timedelta(days=60)
    out = lines.where(valid_sale(F.col("receipt_flg"))).groupBy("ent_tax_id").agg(
        F.sum(F.when(d >= F.lit(a), F.col("amount"))).alias("cur"),
        F.sum(F.when((d >= F.lit(b)) & (d < F.lit(a)), F.col("amount"))).alias("prev"),
    )
    cur = F.coalesce(F.col("cur"), F.lit(0)).cast("decimal(28,2)")
    prev = F.coalesce(F.col("prev"), F.lit(0)).cast("decimal(28,2)")
    return out.select("ent_tax_id", cur.alias("cur"), prev.alias("prev"),
                      (cur + prev).cast("decimal(28,2)").alias("total"), (cur - prev).cast("decimal(28,2)").alias("diff"))


def _decline(rows: DataFrame, today) -> DataFrame:
    t = as_date(today)
    d = F.col("receipt_date")
    start = t - dt.timedelta(days=90)
    b0, b1 = add_months(start, -12), add_months(t, -12)
    return rows.groupBy("ent_tax_id").agg(
        F.sum(F.when(d >= F.lit(start), F.col("amount"))).alias("cur"),
        F.sum(F.when((d >= F.lit(b0)) & (d < F.lit(b1)), F.col("amount"))).alias("base"),
    )


def _decline_grade(df: DataFrame) -> DataFrame:
    cur = F.coalesce(F.col("cur"), F.lit(0)).cast("decimal(28,2)")
    base = F.col("base").cast("decimal(28,2)")
    pct = F.when(base.isNotNull() & (base != 0),
                 F.round(F.try_divide((cur - base) * F.lit(100), base), 2).cast("double"))
    df = df.select("ent_tax_id", cur.alias("cur"), base.alias("base"), pct.alias("pct"))
    return df.select("ent_tax_id", "cur", "base", "pct",
                     F.when(F.col("pct").isNull(), 0).otherwise(_grade_below(F.col("pct"), T.decline_pct)).cast("int").alias("grade"),
                     F.col("pct").isNull().alias("missing"))


def sales_decline(lines: DataFrame, today=config.DEFAULT_TODAY) -> DataFrame:
    """Percent change of the last 90 days' valid sales against the same days a year earlier."""
    return _decline_grade(_decline(lines.where(valid_sale(F.col("receipt_flg"))), today))


def main_product_decline(lines: DataFrame, profile: DataFrame, today=config.DEFAULT_TODAY) -> DataFrame:
    """:func:`sales_decline` restricted to the main product's 7-character code prefix."""
    t = as_date(today)
    d = F.col("receipt_date")
    start = t - dt.timedelta(days=90)
    b0 = add_months(start, -12)
    rows = lines.where(valid_sale(F.col("receipt_flg")) & (d >= F.lit(b0)))
    per = (
        rows.withColumn("p7", F.substring("tax_code", 1, 7))
        .groupBy("ent_tax_id", "p7")
        .agg(F.sum(F.when(d >= F.lit(start), F.col("amount"))).alias("cur"),
             F.sum(F.when((d >= F.lit(b0)) & (d < F.lit(add_months(t, -12))), F.col("amount"))).alias("base"))
    )
    prof = profile.select("ent_tax_id", F.substring("pro_tax_cd", 1, 7).alias("p7"))
    return _decline_grade(prof.join(per, ["ent_tax_id", "p7"], "left"))


def rank_decline(lines: DataFrame, profile: DataFrame, today=config.DEFAULT_TODAY) -> DataFrame:
    """Peer sales rank in the last 90 days against the 90 days before; graded by the rise of rank."""
    t = as_date(today)
    d = F.col("receipt_date")
    p0, p1 = t - dt.timedelta(days=180), t - dt.timedelta(days=90)
    amt = F.when(valid_sale(F.col("receipt_flg")), F.col("amount")).otherwise(F.lit(0))
    rows = lines.where((d >= F.lit(p0)) & (d < F.lit(t))).withColumn("period", F.when(d >= F.lit(p1), "now").otherwise("before"))
    per = rows.groupBy("ent_tax_id", "period").agg(F.sum(amt).alias("value"))
    prof = profile.select("ent_tax_id", "indu_cd", "indu_ent_cnt")
    periods = prof.withColumn("period", F.explode(F.array(F.lit("now"), F.lit("before"))))
    df = periods.join(per, ["ent_tax_id", "period"], "left")
    peer = F.col("value").isNotNull()
    df = peer_counts(df, {"__g": ("value", peer)}, {"__n": F.count_if(peer)}, by=("indu_cd", "period"), key=("ent_tax_id", "period"))
    df = df.select(
        "ent_tax_id", "period",
        round_half_up_int(F.col("indu_ent_cnt") * (F.col("__g") + 1), F.col("__n")).alias("rank"),
        round_ratio(F.lit(100) * (F.col("__g") + 1), F.col("__n"), 2).alias("pct"),
    )
    wide = df.groupBy("ent_tax_id").pivot("period", ["now", "before"]).agg(F.first("rank").alias("rank"), F.first("pct").alias("pct"))
    rn, rb = F.col("now_rank"), F.col("before_rank")
    change = F.when(rb.isNotNull() & (rb != 0),
                    F.round(F.try_divide((rn - rb).cast("decimal(20,0)") * F.lit(100), rb.cast("decimal(20,0)")), 2).cast("double"))
    return wide.select(
        "ent_tax_id", rn.cast("long").alias("rank_now"), rb.cast("long").alias("rank_before"),
        F.col("now_pct").alias("pct_now"), F.col("before_pct").alias("pct_before"), change.alias("change"),
    ).withColumn("grade", F.when(F.col("change").isNull(), 0).otherwise(_grade_above(F.col("change"), T.rank_rise_pct)).cast("int"))


SIGNALS = ("inactivity", "sales", "product", "rank")


def risk_alerts(watch: DataFrame, inactivity: DataFrame, sales: DataFrame, product: DataFrame, rank: DataFrame) -> DataFrame:
    """One row per watched borrower whose greatest grade is above 0, with the sections that fired."""
    out = watch.select("ent_tax_id")
    for name, df in zip(SIGNALS, (inactivity, sales, product, rank)):
        out = out.join(df.select("ent_tax_id", F.col("grade").alias(name)), "ent_tax_id", "left")
    grades = [F.coalesce(F.col(n), F.lit(0)).cast("int") for n in SIGNALS]
    out = out.select("ent_tax_id", *[g.alias(n) for g, n in zip(grades, SIGNALS)])
    out = out.withColumn("max_grade", F.greatest(*[F.col(n) for n in SIGNALS]))
    sections = F.concat_ws(",", *[F.when(F.col(n) > 0, F.lit(n)) for n in SIGNALS])
    return out.where(F.col("max_grade") > 0).withColumn("sections", sections)


def alert_messages(alerts: DataFrame, momentum: DataFrame, sales: DataFrame) -> DataFrame:
    """Alert text per borrower, holding only the sections that fired; momentum is shown with sales."""
    m = momentum.select("ent_tax_id", F.col("cur").alias("m_cur"), F.col("prev").alias("m_prev"))
    s = sales.select("ent_tax_id", F.col("pct").alias("s_pct"))
    df = alerts.join(m, "ent_tax_id", "left").join(s, "ent_tax_id", "left")
    parts = [
        F.when(F.col("inactivity") > 0, F.format_string("inactivity grade %d", F.col("inactivity"))),
        F.when(F.col("sales") > 0, F.format_string("sales grade %d (%.2f%%; last 30 days %s, 30 before %s)",
                                                   F.col("sales"), F.col("s_pct"), F.col("m_cur"), F.col("m_prev"))),
        F.when(F.col("product") > 0, F.format_string("main product grade %d", F.col("product"))),
        F.when(F.col("rank") > 0, F.format_string("industry rank grade %d", F.col("rank"))),
    ]
    return df.select("ent_tax_id", "max_grade", F.concat_ws("; ", *parts).alias("message"))


def industry_risk_board(watch: DataFrame, alerts: DataFrame, profile: DataFrame) -> DataFrame:
    """Watched borrowers per (industry, greatest grade); a borrower without an alert counts at 0."""
    g = alerts.select("ent_tax_id", "max_grade")
    df = watch.select("ent_tax_id").join(g, "ent_tax_id", "left").join(profile.select("ent_tax_id", "indu_cd"), "ent_tax_id", "left")
    return df.groupBy("indu_cd", F.coalesce(F.col("max_grade"), F.lit(0)).cast("int").alias("max_grade")).agg(
        F.count(F.lit(1)).alias("borrowers"))
