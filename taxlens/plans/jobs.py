"""Runnable jobs: each reads the warehouse under ``root`` and returns its result DataFrame.

Every job has the signature ``job(spark, root, **params)`` so a scheduler can call
it by name; the parameters default to the sample warehouse's run date.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens import config
from taxlens.operators import analytics, backtest, delivery, indicator_pass, invoices, logs, monitoring, reconciliation, reports, screening
from taxlens.operators import indicators as ind
from taxlens.operators import scorecard as scorecard_ops
from taxlens.operators import warehouse as wh
from taxlens.functions.columns import as_date
from taxlens.plans.context import RunContext
from taxlens.session import materialize
from taxlens.sources import month_store
from taxlens.sources.tables import Warehouse, newest_version, stored_table, write_version


# Warehouse ------------------------------------------------------------------

def current_receipt_lines(spark: SparkSession, root: str) -> DataFrame:
    src = Warehouse(spark, root)
    return wh.current_receipt_lines(src.receipt_lines, src.tax_id_moves)


def monthly_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return RunContext(spark, root).monthly


def enterprise_profile(spark: SparkSession, root: str, today=config.DEFAULT_TODAY) -> DataFrame:
    return RunContext(spark, root, today).profile


def clean_filings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicated filing index; with ``out_dir`` the rows whose period cannot be read go to its quarantine."""
    good, bad = wh.clean_filings_with_rejects(Warehouse(spark, root).tax_filings)
    if out_dir:
        bad.write.mode("overwrite").parquet(os.path.join(out_dir, "filing_quarantine"))
    return good


def clean_purchases(spark: SparkSession, root: str) -> DataFrame:
    return wh.clean_purchases(Warehouse(spark, root).purchase_lines)


def vat_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    src = Warehouse(spark, root)
    lines = wh.current_receipt_lines(src.receipt_lines, src.tax_id_moves, [*wh.ANALYTIC_COLUMNS, "tax_amt"])
    return reconciliation.vat_reconciliation(wh.clean_filings(src.tax_filings), lines, src.input_tax_items)


# Indicators -----------------------------------------------------------------

def industry_growth(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, root)
    return ind.industry_growth(ctx.monthly, ctx.profile, as_of)


def sales_rank(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, root)
    return ind.sales_rank(ctx.monthly, ctx.profile, as_of)


def supplier_count_rank(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, root)
    return ind.supplier_count_rank(ctx.purchases, ctx.profile, as_of)


def customer_count_rank(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, root)
    return ind.customer_count_rank(ctx.monthly, ctx.profile, as_of)


def vat_paid_rank(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, root)
    return ind.vat_paid_rank(ctx.filings, ctx.profile, as_of)


def tax_burden_rank(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, root)
    return ind.tax_burden_rank(ctx.monthly, ctx.filings, ctx.profile, as_of)


def gross_margin_rank(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, root)
    return ind.gross_margin_rank(ctx.monthly, ctx.input_tax, ctx.profile, as_of)


def stable_suppliers(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return ind.stable_suppliers(RunContext(spark, root).purchases, as_of)


def stable_customers(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return ind.stable_customers(RunContext(spark, root).monthly, as_of)


def invoice_gaps(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, root)
    return ind.invoice_gaps(ctx.monthly, ctx.profile, as_of)


def sales_growth(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return ind.sales_growth(RunContext(spark, root).monthly, as_of)


def main_product_growth(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, root)
    return ind.main_product_growth(ctx.lines, ctx.profile, as_of)


def vat_growth(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return ind.vat_growth(RunContext(spark, root).filings, as_of)


# Scorecard --------------------------------------------------------------------

def _table(ctx: RunContext, as_of) -> DataFrame:
    return _tables(ctx, [as_of])


def _tables(ctx: RunContext, dates) -> DataFrame:
    """Indicator table of every enterprise at each scoring date, from one fused pass."""
    return indicator_pass.indicator_table_at(ctx.monthly, ctx.profile, ctx.purchases, ctx.filings, ctx.input_tax,
                                             ctx.lines, dates)


def indicator_table(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return _table(RunContext(spark, root), as_of)


def indicator_scores(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return scorecard_ops.indicator_scores(indicator_table(spark, root, as_of))


def scorecard(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF, weights: dict | None = None,
              product_id: str | None = None) -> DataFrame:
    """Section subtotals and total per enterprise, by equal weights, the given ones or those of a loan product."""
    if product_id is None:
        table = scorecard_ops.weights_frame(spark, weights)
    else:
        table = score_weights(spark, root).where(F.col("product_id") == product_id).drop("product_id")
    return scorecard_ops.scorecard(indicator_scores(spark, root, as_of), table)


def score_history_append(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF, run_ts=None,
                         history_path: str | None = None) -> DataFrame:
    """This run's wide score rows; with ``history_path``, the history is rewritten with them (idempotent)."""
    ctx = RunContext(spark, root, shared=bool(history_path))
    run_ts = run_ts or dt.datetime.combine(config.DEFAULT_TODAY, dt.time())
    scores = scorecard_ops.indicator_scores(_table(ctx, as_of))
    card = scorecard_ops.scorecard(scores, scorecard_ops.weights_frame(spark))
    rows = scorecard_ops.score_history_rows(scores, card, ctx.profile, run_ts)
    if history_path:
        write_score_history(spark, rows, history_path)
    return rows


def write_score_history(spark: SparkSession, rows: DataFrame, history_path: str) -> None:
    """Replace this run's partition of the history (partitioned by run_ts), leaving other runs alone."""
    rows.withColumn("run", F.date_format("run_ts", "yyyyMMddHHmmssSSSSSS")).write.mode("overwrite").partitionBy(
        "run").option("partitionOverwriteMode", "dynamic").parquet(history_path)


def score_weights(spark: SparkSession, root: str, today=config.DEFAULT_TODAY) -> DataFrame:
    """The indicator weights in force for every loan product."""
    s = Warehouse(spark, root)
    return scorecard_ops.score_weights(s.weight_sheets, s.loan_requests, today)


def _cases(spark: SparkSession, root: str, dates) -> DataFrame:
    """Indicator scores of every enterprise at past dates, and whether it stopped invoicing afterwards."""
    ctx = RunContext(spark, root, shared=True)
    table = indicator_pass.indicator_table_at(ctx.monthly, wh.profiles_at(ctx.lines, dates), ctx.purchases, ctx.filings,
                                              ctx.input_tax, ctx.lines, dates)
    return materialize(backtest.scored_cases(scorecard_ops.indicator_scores(table), ctx.lines, dates), "scored-cases")


def score_backtest(spark: SparkSession, root: str, dates=backtest.DATES, today=config.DEFAULT_TODAY) -> DataFrame:
    """How many enterprises of each score band stopped invoicing, per past date and loan product."""
    return backtest.stop_rates(_cases(spark, root, dates), score_weights(spark, root, today))


def fit_score_weights(spark: SparkSession, root: str, dates=backtest.DATES) -> DataFrame:
    """Indicator weights that separate lasting enterprises from those that stopped invoicing."""
    return backtest.fit_weights(_cases(spark, root, dates))


# Reports ----------------------------------------------------------------------

def report_wording(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Industry positions, VAT wording and gap months of every enterprise, as reports print them."""
    ctx = RunContext(spark, root, shared=True)
    ranks = {
        "sales": ind.sales_rank(ctx.monthly, ctx.profile, as_of),
        "supplier": ind.supplier_count_rank(ctx.purchases, ctx.profile, as_of),
        "buyer": ind.customer_count_rank(ctx.monthly, ctx.profile, as_of),
        "margin": ind.gross_margin_rank(ctx.monthly, ctx.input_tax, ctx.profile, as_of),
        "vat": ind.vat_paid_rank(ctx.filings, ctx.profile, as_of),
        "burden": ind.tax_burden_rank(ctx.monthly, ctx.filings, ctx.profile, as_of),
    }
    summary = reports.trading_summary(ctx.monthly, ctx.purchases, ctx.filings, ctx.input_tax, ctx.profile, as_of)
    return reports.report_wording(ctx.profile, ranks, summary, ind.invoice_gaps(ctx.monthly, ctx.profile, as_of), as_of)



def top_suppliers(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    return reports.top_suppliers(RunContext(spark, root).purchases, as_of, k)


def top_customers(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    return reports.top_customers(RunContext(spark, root).monthly, as_of, k)


def stable_supplier_table(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return reports.stable_supplier_table(RunContext(spark, root).purchases, as_of)


def stable_customer_table(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    return reports.stable_customer_table(RunContext(spark, root).monthly, as_of)


def trading_summary(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.trading_summary(ctx.monthly, ctx.purchases, ctx.filings, ctx.input_tax, ctx.profile, as_of)


def two_year_amounts(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.two_year_amounts(ctx.monthly, ctx.lines, ctx.filings, ctx.profile, as_of)


def name_counterparties(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, root)
    return reports.name_counterparties(reports.top_suppliers(ctx.purchases, as_of), reports.enterprise_names(ctx.lines))


def credit_dossier(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Report content for every application of a profiled enterprise, scored at ``as_of``."""
    ctx = RunContext(spark, root, shared=True)
    return _dossier(ctx, as_of, ctx.src.loan_requests)


def _dossier(ctx: RunContext, as_of, applications: DataFrame, scores: DataFrame | None = None) -> DataFrame:
    """Dossier rows of ``applications`` at ``as_of``; ``scores`` may hold indicator scores already
    computed for several dates (the rows of ``as_of`` are used)."""
    if scores is None:
        scores = scorecard_ops.indicator_scores(_table(ctx, as_of))
    else:
        scores = scores.where(F.col("as_of") == F.lit(as_date(as_of)))
    card = scorecard_ops.scorecard(scores, scorecard_ops.weights_frame(ctx.spark)).drop("as_of")
    # Scores compare an applicant with all enterprises; the tables of its report hold its own rows only.
    applicants = applications.select("ent_tax_id")
    profile, monthly, purchases, filings, lines = (table.join(applicants, "ent_tax_id", "left_semi") for table in (
        ctx.profile, ctx.monthly, ctx.purchases, ctx.filings, ctx.lines))
    return reports.credit_dossier(
        applications, profile, scores, card,
        reports.trading_summary(monthly, purchases, filings, ctx.input_tax, profile, as_of),
        reports.two_year_amounts(monthly, lines, filings, profile, as_of),
        ind.invoice_gaps(monthly, profile, as_of),
        reports.name_counterparties(reports.top_suppliers(purchases, as_of), ctx.names),
        reports.top_customers(monthly, as_of),
        reports.name_counterparties(reports.stable_supplier_table(purchases, as_of), ctx.names),
        reports.stable_customer_table(monthly, as_of),
    )


# Screening --------------------------------------------------------------------

def pending_applications(spark: SparkSession, root: str) -> DataFrame:
    return screening.pending_applications(Warehouse(spark, root).loan_requests)


def continuity_gate(spark: SparkSession, root: str, today=config.DEFAULT_TODAY) -> DataFrame:
    ctx = RunContext(spark, root, today)
    return screening.continuity_gate(screening.pending_applications(ctx.src.loan_requests), ctx.lines, today)


def freshness_gate(spark: SparkSession, root: str, today=config.DEFAULT_TODAY) -> DataFrame:
    ctx = RunContext(spark, root, today)
    cont = screening.continuity_gate(screening.pending_applications(ctx.src.loan_requests), ctx.lines, today)
    return screening.freshness_gate(cont, ctx.filings, today)


def scorecards_at(ctx: RunContext, dates, weights: dict | None = None) -> DataFrame:
    """Scorecards of every enterprise at each of the given scoring dates, as one table."""
    scores = scorecard_ops.indicator_scores(_tables(ctx, dates))
    return scorecard_ops.scorecard(scores, scorecard_ops.weights_frame(ctx.spark, weights))


def _decisions(ctx: RunContext, today, cutoff, scores: DataFrame | None = None):
    """(decisions, scorecards at both candidate dates); ``scores`` reuses indicator scores of those dates."""
    pending = screening.pending_applications(ctx.src.loan_requests)
    cont = screening.continuity_gate(pending, ctx.lines, today)
    fresh = screening.freshness_gate(cont, ctx.filings, today)
    if scores is None:
        cards = scorecards_at(ctx, screening.candidate_as_of(today))
    else:
        cards = scorecard_ops.scorecard(scores, scorecard_ops.weights_frame(ctx.spark))
    return screening.loan_decisions(pending, cont, fresh, cards, cutoff), cards


def loan_decisions(spark: SparkSession, root: str, today=config.DEFAULT_TODAY,
                   cutoff: float = config.THRESHOLDS.score_cutoff) -> DataFrame:
    return _decisions(RunContext(spark, root, today, shared=True), today, cutoff)[0]


def apply_decisions(spark: SparkSession, root: str, today=config.DEFAULT_TODAY, run_ts=None,
                    out_dir: str | None = None) -> DataFrame:
    """Applications after the run; with ``out_dir`` the updated table and event tables are written."""
    ctx = RunContext(spark, root, today, shared=True)
    run_ts = run_ts or dt.datetime.combine(as_date(today), dt.time())
    decisions = _decisions(ctx, today, config.THRESHOLDS.score_cutoff)[0]
    outputs = screening.apply_decisions(ctx.src.loan_requests, decisions, run_ts)
    if out_dir:
        write_screening_outputs(outputs, out_dir)
    return outputs["applications"]


def write_screening_outputs(outputs: dict, out_dir: str) -> None:
    """Write the application snapshot and insert-if-new the audit, refusal and push events."""
    outputs["applications"].write.mode("overwrite").parquet(os.path.join(out_dir, "applications"))
    for name, key in (("audit", ["event_id"]), ("refusals", ["seria_id", "refused_at"]), ("pushes", ["seria_id", "push_time"])):
        path = os.path.join(out_dir, name)
        new = outputs[name]
        stored = stored_table(new.sparkSession, path)
        if stored is not None:
            new = invoices.join_null_safe(new, stored, key, "left_anti")
        new.write.mode("append").parquet(path)


def screening_summary(spark: SparkSession, root: str, today=config.DEFAULT_TODAY) -> DataFrame:
    return screening.screening_summary(loan_decisions(spark, root, today))


def loan_screening_run(spark: SparkSession, root: str, today=config.DEFAULT_TODAY, run_ts=None,
                       out_dir: str | None = None) -> DataFrame:
    """Pending applications to decisions; with ``out_dir`` also score history, applications and events."""
    ctx = RunContext(spark, root, today, shared=True)
    decisions, cards = _decisions(ctx, today, config.THRESHOLDS.score_cutoff)
    if out_dir:
        run_ts = run_ts or dt.datetime.combine(as_date(today), dt.time())
        decisions = materialize(decisions, "decisions")
        write_screening_outputs(screening.apply_decisions(ctx.src.loan_requests, decisions, run_ts), out_dir)
        for d in screening.candidate_as_of(today):
            scores = scorecard_ops.indicator_scores(_table(ctx, d))
            card = scorecard_ops.scorecard(scores, scorecard_ops.weights_frame(spark))
            rows = scorecard_ops.score_history_rows(scores, card, ctx.profile, run_ts)
            write_score_history(spark, rows, os.path.join(out_dir, "score_history", f"as_of={d.isoformat()}"))
    return decisions


# Monitoring -------------------------------------------------------------------

def watchlist(spark: SparkSession, root: str, today=config.DEFAULT_TODAY) -> DataFrame:
    s = Warehouse(spark, root)
    return monitoring.watchlist(s.loan_funds, s.loan_requests, s.report_pushes, s.collect_runs, today)


def active_loans(spark: SparkSession, root: str, today=config.DEFAULT_TODAY) -> DataFrame:
    s = Warehouse(spark, root)
    return monitoring.active_loans(s.loan_funds, s.loan_requests, today)


def buyer_exposure(spark: SparkSession, root: str, today=config.DEFAULT_TODAY, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Buyers on whom several borrowers and applicants depend."""
    ctx = RunContext(spark, root, today)
    return monitoring.buyer_exposure(ctx.monthly, active_loans(spark, root, today), pending_applications(spark, root), as_of)


def inactivity_grade(spark: SparkSession, root: str, today=config.DEFAULT_TODAY) -> DataFrame:
    return monitoring.inactivity_grade(RunContext(spark, root, today).lines, today)


def sales_momentum(spark: SparkSession, root: str, today=config.DEFAULT_TODAY) -> DataFrame:
    return monitoring.sales_momentum(RunContext(spark, root, today).lines, today)


def sales_decline(spark: SparkSession, root: str, today=config.DEFAULT_TODAY) -> DataFrame:
    return monitoring.sales_decline(RunContext(spark, root, today).lines, today)


def main_product_decline(spark: SparkSession, root: str, today=config.DEFAULT_TODAY) -> DataFrame:
    ctx = RunContext(spark, root, today)
    return monitoring.main_product_decline(ctx.lines, ctx.profile, today)


def rank_decline(spark: SparkSession, root: str, today=config.DEFAULT_TODAY) -> DataFrame:
    ctx = RunContext(spark, root, today)
    return monitoring.rank_decline(ctx.lines, ctx.profile, today)


def _alerts(ctx: RunContext, today):
    s = ctx.src
    watch = monitoring.watchlist(s.loan_funds, s.loan_requests, s.report_pushes, s.collect_runs, today)
    # All signals but the rank among peers need the lines of borrowers only.
    lines = ctx.lines.join(monitoring.borrowers(s.loan_funds, s.loan_requests), "ent_tax_id", "left_semi")
    alerts = monitoring.risk_alerts(
        watch,
        monitoring.inactivity_grade(lines, today),
        monitoring.sales_decline(lines, today),
        monitoring.main_product_decline(lines, ctx.profile, today),
        monitoring.rank_decline(ctx.lines, ctx.profile, today),
    )
    return watch, alerts


def risk_alerts(spark: SparkSession, root: str, today=config.DEFAULT_TODAY) -> DataFrame:
    return _alerts(RunContext(spark, root, today), today)[1]


def industry_risk_board(spark: SparkSession, root: str, today=config.DEFAULT_TODAY) -> DataFrame:
    ctx = RunContext(spark, root, today)
    watch, alerts = _alerts(ctx, today)
    return monitoring.industry_risk_board(watch, alerts, ctx.profile)


def post_loan_monitoring(spark: SparkSession, root: str, today=config.DEFAULT_TODAY,
                         out_dir: str | None = None) -> DataFrame:
    """All alerts; with ``out_dir`` the alert table and one message per borrower are written."""
    ctx = RunContext(spark, root, today, shared=bool(out_dir))
    _, alerts = _alerts(ctx, today)
    if out_dir:
        alerts = materialize(alerts, "alerts")
        alerts.write.mode("overwrite").parquet(os.path.join(out_dir, "alerts"))
        msgs = monitoring.alert_messages(alerts, monitoring.sales_momentum(ctx.lines, today),
                                         monitoring.sales_decline(ctx.lines, today))
        msgs.write.mode("overwrite").parquet(os.path.join(out_dir, "alert_messages"))
    return alerts


# Collector logs -----------------------------------------------------------------

def log_files_in_window(spark: SparkSession, root: str, today=config.DEFAULT_TODAY, since=None) -> DataFrame:
    return logs.log_files_in_window(Warehouse(spark, root).collector_log, today, since)


def log_visits(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_visits(Warehouse(spark, root).collector_log)


def sales_visit_status(spark: SparkSession, root: str) -> DataFrame:
    return logs.sales_visit_status(log_visits(spark, root))


def filing_visit_status(spark: SparkSession, root: str) -> DataFrame:
    return logs.filing_visit_status(log_visits(spark, root))


def collection_failures(spark: SparkSession, root: str) -> DataFrame:
    """Enterprises whose data collection is failing now, for each kind of collection."""
    return logs.collection_failures(logs.classified_visits(Warehouse(spark, root).collector_log))


def collector_log_job(spark: SparkSession, root: str, today=config.DEFAULT_TODAY, since=None,
                      store_path: str | None = None) -> DataFrame:
    """Classify the window's visits and insert-if-new into the visit store (when given).

    Each run writes a new version of the store; a store that can't be read stops the run and stays as it is.
    """
    lines = logs.log_files_in_window(Warehouse(spark, root).collector_log, today, since)
    new = logs.classified_visits(lines)
    if not store_path:
        return new
    stored, number = newest_version(spark, store_path)
    return write_version(logs.insert_new_visits(stored, new), store_path, number + 1)


# Invoice loading ----------------------------------------------------------------

def landing_archive_roles(spark: SparkSession, root: str) -> DataFrame:
    return invoices.archive_roles(Warehouse(spark, root).landing_records)


def landing_rejects(spark: SparkSession, root: str) -> DataFrame:
    return invoices.landing_rejects(Warehouse(spark, root).landing_records)


def conform_layout_a(spark: SparkSession, root: str) -> DataFrame:
    return invoices.conform_layout_a(Warehouse(spark, root).landing_records)


def conform_layout_b(spark: SparkSession, root: str) -> DataFrame:
    return invoices.conform_layout_b(Warehouse(spark, root).landing_records)


def daily_invoice_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merged line table; with ``out_dir`` also the quarantine, the new line snapshot and the summary."""
    s = Warehouse(spark, root)
    merged = invoices.daily_invoice_load(s.landing_records, s.receipt_lines, s.tax_id_moves)
    if out_dir:
        invoices.landing_rejects(s.landing_records).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
        merged = materialize(merged, "receipt_lines")
        merged.write.mode("overwrite").parquet(os.path.join(out_dir, "receipt_lines"))
        wh.monthly_sales_summary(merged).write.mode("overwrite").parquet(os.path.join(out_dir, "monthly_sales"))
    return merged


def monthly_sales_incremental(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Summary refreshed for the enterprise-months the landing batch touched.

    With ``store_path`` the summary is kept there by month, and only touched months are written.
    """
    s = Warehouse(spark, root)
    before = wh.current_receipt_lines(s.receipt_lines, s.tax_id_moves)
    stored = month_store.read_months(spark, store_path) if store_path else None
    if stored is None:
        stored = wh.monthly_sales_summary(before)
        if store_path:
            stored = materialize(stored, "monthly")
            month_store.refresh_months(stored, stored, store_path)
    landing = invoices.landing_as_lines(invoices.conformed_lines(s.landing_records))
    merged = wh.remap_tax_ids(invoices.merge_lines(s.receipt_lines, landing), s.tax_id_moves)
    keys = landing.select(*wh.LINE_KEY).distinct()
    touched = invoices.touched_months(before, merged, keys)
    if not store_path:
        return invoices.refresh_monthly(stored, merged, touched, wh.monthly_sales_summary)
    touched = materialize(touched, "touched-months")
    months = touched.select("receipt_mon").distinct()
    part = invoices.join_null_safe(stored, months, ["receipt_mon"], "left_semi")
    month_store.refresh_months(invoices.refresh_monthly(part, merged, touched, wh.monthly_sales_summary), months, store_path)
    return month_store.read_months(spark, store_path)


# Analytics ----------------------------------------------------------------------

def portfolio_funnel(spark: SparkSession, root: str, today=config.DEFAULT_TODAY) -> DataFrame:
    ctx = RunContext(spark, root, today)
    return analytics.portfolio_funnel(ctx.lines, ctx.filings, today)


def approx_customer_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_customer_counts(RunContext(spark, root).monthly)


def industry_sales_quantiles(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    ctx = RunContext(spark, root)
    return analytics.industry_sales_quantiles(ind.sales_rank(ctx.monthly, ctx.profile, as_of), ctx.profile)


def tax_id_closure(spark: SparkSession, root: str) -> DataFrame:
    return analytics.tax_id_closure(Warehouse(spark, root).tax_id_moves)


# Report delivery ------------------------------------------------------------------

DEFAULT_BANK = "bank"


def _all_reports(ctx: RunContext, today, as_of) -> DataFrame:
    """Analysis and score reports of every application, and a post-loan report per alert."""
    created = dt.datetime.combine(as_date(today), dt.time())
    apps = delivery.application_reports(_dossier(ctx, as_of, ctx.src.loan_requests), created)
    _, alerts = _alerts(ctx, today)
    return apps.unionByName(delivery.alert_reports(alerts, ctx.names, created))


def select_reports(spark: SparkSession, root: str, today=config.DEFAULT_TODAY, as_of=config.DEFAULT_AS_OF,
                   latest: bool = True) -> DataFrame:
    return delivery.select_reports(_all_reports(RunContext(spark, root, today, shared=True), today, as_of), latest)


def seal_reports(spark: SparkSession, root: str, secret: str, today=config.DEFAULT_TODAY, as_of=config.DEFAULT_AS_OF,
                 bank: str = DEFAULT_BANK, mode: str = "GCM") -> DataFrame:
    """The chosen reports sealed with the secret shared with the bank, stored once so that all readers see the same nonces."""
    return materialize(delivery.seal_reports(select_reports(spark, root, today, as_of), bank, secret, today, mode), "sealed")


SCORED_OUTCOMES = ("push", "low_score")


def _scored_reports(ctx: RunContext, today) -> tuple[DataFrame, DataFrame]:
    """(decisions, reports of every application that passed the gates and was scored), each at its chosen date.

    The indicator scores of both candidate dates are computed once and serve both the
    decisions and the dossiers.
    """
    scores = ctx._keep(scorecard_ops.indicator_scores(_tables(ctx, screening.candidate_as_of(today))), "scores")
    decisions = ctx._keep(_decisions(ctx, today, config.THRESHOLDS.score_cutoff, scores)[0], "decisions")
    created = dt.datetime.combine(as_date(today), dt.time())
    apps = ctx.src.loan_requests
    out = None
    for d in screening.candidate_as_of(today):
        scored = decisions.where(F.col("outcome").isin(*SCORED_OUTCOMES) & (F.col("as_of") == F.lit(d)))
        chosen = apps.join(scored.select("seria_id"), "seria_id", "left_semi")
        part = delivery.application_reports(_dossier(ctx, d, chosen, scores), created)
        out = part if out is None else out.unionByName(part)
    return decisions, out


def _pushed(decisions: DataFrame, made: DataFrame) -> DataFrame:
    """The reports of pushed applications: only these are sealed and delivered."""
    pushed = decisions.where(F.col("outcome") == "push").select(F.col("seria_id").alias("apply_id"))
    return made.join(pushed, "apply_id", "left_semi")


def report_catalog(spark: SparkSession, root: str, secret: str, today=config.DEFAULT_TODAY,
                   bank: str = DEFAULT_BANK) -> DataFrame:
    """Catalog rows of every scored application's reports; pushed ones carry their delivery details."""
    ctx = RunContext(spark, root, today, shared=True)
    decisions, made = _scored_reports(ctx, today)
    made = ctx._keep(made)
    sealed = ctx._keep(delivery.seal_reports(_pushed(decisions, made), bank, secret, today))
    return delivery.report_catalog(ctx.src.loan_requests, made, sealed, bank)


def credit_report_run(spark: SparkSession, root: str, secret: str, today=config.DEFAULT_TODAY, bank: str = DEFAULT_BANK,
                      out_dir: str | None = None) -> DataFrame:
    """Report run: content for every scored application, sealing per bank for the pushed ones,
    the catalog of all and the manifest of what was sealed.

    With ``out_dir`` the reports, the sealed files (bank / stage / date / enterprise),
    the manifest and the catalog are written there, at the paths that the catalog names. Returns the catalog.
    """
    ctx = RunContext(spark, root, today, shared=True)
    decisions, made = _scored_reports(ctx, today)
    made = ctx._keep(made)
    # Sealing draws random nonces: materialise once so files, manifest and catalog agree.
    sealed = ctx._keep(delivery.seal_reports(_pushed(decisions, made), bank, secret, today))
    catalog = delivery.report_catalog(ctx.src.loan_requests, made, sealed, bank)
    if out_dir:
        delivery.write_reports(made, os.path.join(out_dir, delivery.REPORT_FOLDER))
        delivery.write_sealed(sealed, os.path.join(out_dir, delivery.SEALED_FOLDER))
        delivery.delivery_manifest(sealed).write.mode("overwrite").parquet(os.path.join(out_dir, "manifest"))
        catalog.write.mode("overwrite").parquet(os.path.join(out_dir, "catalog"))
    return catalog
