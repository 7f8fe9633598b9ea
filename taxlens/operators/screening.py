"""Loan application screening: pending list, continuity and freshness gates, decisions, events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens import config
from taxlens.functions.columns import add_months, as_date, first_of_month

APPLICATION_COLUMNS = (
    "seria_id", "ent_tax_id", "product_id", "apply_status", "apply_status_memo", "update_time",
    "ent_real_address", "loan_amt", "ent_business_staff", "ent_business_phone",
)


def pending_applications(applications: DataFrame) -> DataFrame:
    """Applications with status '2' or null, flagged (never dropped) when address or amount is missing."""
    return applications.where(F.col("apply_status").isNull() | (F.col("apply_status") == "2")).select(
        "seria_id", "ent_tax_id", "product_id",
        (F.col("ent_real_address").isNull() | (F.trim("ent_real_address") == "")).alias("missing_address"),
        F.col("loan_amt").isNull().alias("missing_amount"),
    )


def continuity_gate(pending: DataFrame, lines: DataFrame, today=config.DEFAULT_TODAY,
                    min_months: int = config.THRESHOLDS.min_active_months) -> DataFrame:
    """Invoice continuity over the 12 full months before today's month, any flag."""
    m = first_of_month(as_date(today))
    start = add_months(m, -12)
    d = F.col("receipt_date")
    per_ent = lines.groupBy("ent_tax_id").agg(
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
        F.count_distinct(F.when((d >= F.lit(start)) & (d < F.lit(m)), F.date_format(d, "yyyy-MM"))).alias("months"),
    )
    out = pending.select("seria_id", "ent_tax_id").join(per_ent, "ent_tax_id", "left")
    outcome = (
        F.when(F.col("first_date").isNull(), "no_invoices")
        .when(F.col("months") < min_months, "refuse")
        .otherwise("pass")
    )
    return out.select("seria_id", "ent_tax_id", "first_date", "last_date",
                      F.coalesce(F.col("months"), F.lit(0)).cast("long").alias("months"), outcome.alias("outcome"))


def freshness_gate(continuity: DataFrame, filings: DataFrame, today=config.DEFAULT_TODAY,
                   max_age: int = config.THRESHOLDS.small_taxpayer_max_age_days) -> DataFrame:
    """Filing freshness for continuity passes; picks the scoring date ``as_of``.

    e = last end_date of the enterprise's VAT returns. e at the end of the month before
    last gives as_of = first of last month; e at the end of last month, or a latest
    filing that is a small-taxpayer form at most ``max_age`` days old, gives as_of =
    first of this month; anything else is stale.
    """
    t = as_date(today)
    m = first_of_month(t)
    end_before_last = add_months(m, -1) - dt.timedelta(days=1)
    end_last = m - dt.timedelta(days=1)
    per_ent = filings.groupBy("ent_tax_id").agg(
        F.max(F.when(F.col("item_nm").contains(config.VAT_RETURN_MARK), F.col("end_date"))).alias("last_vat_end"),
        F.max(F.struct("end_date", "filed_on", "item_nm")).alias("__latest"),
    )
    passed = continuity.where(F.col("outcome") == "pass").select("seria_id", "ent_tax_id")
    out = passed.join(per_ent, "ent_tax_id", "left")
    e = F.col("last_vat_end")
    small = F.coalesce(F.col("__latest.item_nm").contains(config.SMALL_TAXPAYER_MARK), F.lit(False))
    as_of = (
        F.when(e == F.lit(end_before_last), F.lit(add_months(m, -1)))
        .when(e == F.lit(end_last), F.lit(m))
        .when(small & (F.datediff(F.lit(t), e) <= max_age), F.lit(m))
    )
    return out.select("seria_id", "ent_tax_id", "last_vat_end", as_of.alias("as_of"),
                      F.when(as_of.isNotNull(), "pass").otherwise("stale").alias("outcome"))


def candidate_as_of(today=config.DEFAULT_TODAY) -> list[dt.date]:
    """The two scoring dates a freshness pass can choose."""
    m = first_of_month(as_date(today))
    return [add_months(m, -1), m]


def loan_decisions(pending: DataFrame, continuity: DataFrame, freshness: DataFrame, card: DataFrame,
                   cutoff: float = config.THRESHOLDS.score_cutoff) -> DataFrame:
    """The first failing gate decides; otherwise push when total > cutoff."""
    c = continuity.select("seria_id", F.col("outcome").alias("__cont"))
    f = freshness.select("seria_id", F.col("outcome").alias("__fresh"), "as_of")
    out = (
        pending.select("seria_id", "ent_tax_id").join(c, "seria_id", "left").join(f, "seria_id", "left")
        .join(card.select("ent_tax_id", "as_of", "total"), ["ent_tax_id", "as_of"], "left")
    )
    outcome = (
        F.when(F.col("__cont") == "no_invoices", "no_data")
        .when(F.col("__cont") == "refuse", "gaps")
        .when(F.col("__fresh") == "stale", "stale")
        .when(F.col("total") > cutoff, "push")
        .otherwise("low_score")
    )
    out = out.withColumn("outcome", outcome)
    status = F.lit(None).cast("string")
    reason = F.lit(None).cast("string")
    for name, (st, rs, _) in config.OUTCOME_STATUS.items():
        status = F.when(F.col("outcome") == name, F.lit(st)).otherwise(status)
        reason = F.when(F.col("outcome") == name, F.lit(rs)).otherwise(reason)
    return out.select("seria_id", "ent_tax_id", "as_of", "total", "outcome",
                      status.alias("new_status"), reason.cast("string").alias("reason"))


def apply_decisions(applications: DataFrame, decisions: DataFrame, run_ts) -> dict[str, DataFrame]:
    """Applications after the run plus audit, refusal and push events.

    Event ids hash (seria_id, new status, run_ts), so re-running with the same run_ts
    produces the same ids and an insert-if-new sink stores nothing twice.
    """
    ts = run_ts if isinstance(run_ts, dt.datetime) else dt.datetime.fromisoformat(str(run_ts))
    d = decisions.where(F.col("new_status").isNotNull()).select("seria_id", "new_status", "reason", "outcome")
    joined = applications.join(d, "seria_id", "left")
    changed = F.col("new_status").isNotNull()
    updated = joined.select(
        "seria_id", "ent_tax_id", "product_id",
        F.when(changed, F.col("new_status")).otherwise(F.col("apply_status")).alias("apply_status"),
        F.when(changed, F.col("reason")).otherwise(F.col("apply_status_memo")).alias("apply_status_memo"),
        F.when(changed, F.lit(ts).cast("timestamp")).otherwise(F.col("update_time")).alias("update_time"),
        "ent_real_address", "loan_amt", "ent_business_staff", "ent_business_phone",
    )
    code = F.lit(None).cast("string")
    for name, (_, _, cd) in config.OUTCOME_STATUS.items():
        code = F.when(F.col("outcome") == name, F.lit(cd)).otherwise(code)
    ev = joined.where(changed)
    audit = ev.select(
        F.md5(F.concat_ws("|", "seria_id", "new_status", F.lit(ts.isoformat()))).alias("event_id"),
        "new_status", F.col("seria_id").alias("apply_id"), F.col("apply_status").alias("old_status"),
        F.lit("screening").alias("actor"), F.lit(ts).cast("timestamp").alias("event_ts"),
        code.alias("code"), F.col("reason").alias("memo"),
    )
    refusals = ev.where(F.col("outcome") != "push").select(
        F.lit(ts).cast("timestamp").alias("refused_at"), "seria_id", "ent_tax_id", "reason"
    )
    pushes = ev.where(F.col("outcome") == "push").select(
        "seria_id", "ent_tax_id", F.lit(ts).cast("timestamp").alias("push_time")
    )
    return {"applications": updated, "audit": audit, "refusals": refusals, "pushes": pushes}


def screening_summary(decisions: DataFrame) -> DataFrame:
    """Applications and the sorted distinct enterprises per outcome."""
    return decisions.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("applications"),
        F.sort_array(F.collect_set("ent_tax_id")).alias("enterprises"),
    )
