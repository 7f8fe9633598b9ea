"""Plan checks: no Python evaluation outside file decoding and no Cartesian or nested-loop joins.

(Single-partition steps do occur, but only over tiny inputs: the final step of a global
count, and the market total over one row per industry.)
"""

from __future__ import annotations

import pytest

from taxlens.operators import indicator_pass, reports
from taxlens.operators.analytics import approx_customer_counts
from taxlens.plans import jobs
from taxlens.sources.tables import Warehouse

from comparing import data_dir

JOBS = ["current_receipt_lines", "monthly_sales_summary", "enterprise_profile", "indicator_table", "scorecard",
        "top_customers", "stable_customer_table", "trading_summary", "loan_decisions", "risk_alerts",
        "rank_decline", "log_visits", "daily_invoice_load", "portfolio_funnel", "credit_dossier"]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_job_plan_stays_in_the_jvm_and_partitioned(spark, name):
    plan = _plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"


@pytest.mark.parametrize("name", ["report_wording", "credit_dossier", "select_reports"])
def test_reports_derive_the_invoice_lines_once(spark, name):
    files = getattr(jobs, name)(spark, data_dir("sf0.001")).inputFiles()
    assert not [f for f in files if "receipt_lines.parquet" in f]


def test_report_tables_read_the_rows_of_applicants_only(spark, monkeypatch):
    read, top_customers = [], reports.top_customers
    monkeypatch.setattr(reports, "top_customers", lambda monthly, *rest: read.append(monthly) or top_customers(monthly, *rest))
    jobs.credit_dossier(spark, data_dir("sf0.001"))
    applicants = {r[0] for r in Warehouse(spark, data_dir("sf0.001")).loan_requests.select("ent_tax_id").collect()}
    found = {r[0] for r in read[0].select("ent_tax_id").distinct().collect()}
    assert found and found <= applicants


def test_bounds_of_scored_years_are_not_computed_per_row(spark):
    monthly = spark.createDataFrame([("A", "x", "2018-12", 1), ("A", "x", "2017-12", 2), ("A", "x", "2019-01", 4)],
                                    "ent_tax_id string, buy_ent_nm string, receipt_mon string, amount int")
    facts, _ = indicator_pass._monthly_facts(monthly, ["2019-01-01", "2019-02-01"])
    assert {(str(r.as_of), r.sales_y1, r.sales_y0) for r in facts.collect()} == {("2019-01-01", 1, 2), ("2019-02-01", 5, 2)}
    assert not [call for call in ("date_format", "add_months") if call in _plan_text(facts)]


def test_approximate_counts_hold_few_groups_at_a_time(spark):
    rows = [("A", "2019-01", name) for name in ("x", "y", "", None)] + [("A", "2019-02", None), (None, "2019-01", "x"), (None, "2019-01", "x")]
    counts = approx_customer_counts(spark.createDataFrame(rows, "ent_tax_id string, receipt_mon string, buy_ent_nm string"))
    assert {tuple(r) for r in counts.collect()} == {("A", "2019-01", 3), ("A", "2019-02", 0), (None, "2019-01", 1)}
    # This aggregation goes over to sorting when it has many groups.
    assert "ObjectHashAggregate" in _plan_text(counts)
