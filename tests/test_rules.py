"""Hand-computed cases for thresholds, ties and edge rules, on small frames built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from taxlens.operators import analytics, indicators, logs, monitoring, reconciliation, reports, screening, warehouse
from taxlens.operators import scorecard as sc

D = Decimal


def _profile(spark, ents, indu="I", cnt=1000):
    rows = [(e, e, indu, None, "P" + e, None, cnt) for e in ents]
    return spark.createDataFrame(rows, "ent_tax_id string, ent_nm string, indu_cd string, indu_nm string, "
                                       "pro_tax_cd string, pro_nm string, indu_ent_cnt long")


def _monthly(spark, rows):
    return spark.createDataFrame([(e, b, m, D(a)) for e, b, m, a in rows],
                                 "ent_tax_id string, buy_ent_nm string, receipt_mon string, amount decimal(28,2)")


def test_sales_rank_ties_and_population(spark):
    mon = _monthly(spark, [("a", "x", "2019-01", "300"), ("b", "x", "2019-01", "200"),
                           ("c", "x", "2019-01", "200"), ("d", "x", "2019-01", "100")])
    prof = _profile(spark, ["a", "b", "c", "d", "e"])
    got = {r.ent_tax_id: (r.pct, r.rank) for r in indicators.sales_rank(mon, prof, "2019-10-01").collect()}
    assert got["a"] == (0.25, 250)
    assert got["b"] == (0.5, 500) and got["c"] == (0.5, 500)
    assert got["d"] == (1.0, 1000)
    # No Y1 rows: nobody is greater, and the enterprise is not a peer itself.
    assert got["e"] == (0.25, 250)


def test_gross_margin_pct_over_non_zero_peers(spark):
    mon = _monthly(spark, [(e, "x", "2019-01", "100") for e in "abcd"])
    cost = spark.createDataFrame(
        [(e, dt.date(2019, 1, 1), dt.date(2019, 1, 31), "12", "t", 1, D(c), None, dt.datetime(2019, 2, 1))
         for e, c in (("a", "60"), ("b", "80"), ("d", "110"))],
        "ent_tax_id string, begin_date date, end_date date, item_no string, item_nm string, cnt int, "
        "amount decimal(18,2), tax_amt decimal(18,2), loaded_at timestamp")
    got = {r.ent_tax_id: r for r in indicators.gross_margin_rank(mon, cost, _profile(spark, "abcd"), "2019-10-01").collect()}
    assert [round(got[e].margin, 4) for e in "abcd"] == [0.4, 0.2, 0.0, -0.1]
    assert [got[e].pct for e in "abcd"] == [0.3333, 0.6667, 1.0, 1.0]


def test_stable_supplier_buckets(spark):
    rows = []
    for m in range(1, 13):
        rows.append(("e", "2019-0%d" % min(m, 9), str(m), "r", "i", dt.date(2019, m, 5), D("10"), D("1"), "S1",
                     None, "", dt.datetime(2019, 12, 1)))
    # Only buys in March: present in one bucket of five.
    rows.append(("e", "2019-03", "99", "r", "i", dt.date(2019, 3, 5), D("5"), D("1"), "S2", None, "",
                 dt.datetime(2019, 12, 1)))
    pur = spark.createDataFrame(rows, "ent_tax_id string, deduct_period string, detail_no string, receipt_no string, "
                                      "receipt_id string, receipt_date date, amount decimal(18,2), tax_amt decimal(18,2), "
                                      "sale_ent_id string, deduct_date date, deduct_flg string, loaded_at timestamp")
    r = indicators.stable_suppliers(warehouse.valid_purchases(pur), "2019-10-01").collect()[0]
    assert (r.top_cnt, r.buckets, r.stable_cnt) == (2, 5, 1)


def test_curves_and_clamps(spark):
    rows = [("e", "I1", 0.1), ("e", "I11", 0.1), ("e", "I12", 0.1), ("e", "I13", 0.1),
            ("g0", "I10", 0.0), ("g1", "I10", 1.0), ("g2", "I10", 2.0), ("g3", "I10", 3.0), ("p", "I2", 1.5)]
    t = spark.createDataFrame(rows, "ent_tax_id string, indicator string, x double").withColumn("as_of", F.lit(dt.date(2019, 10, 1)))
    got = {(r.ent_tax_id, r.indicator): r.score for r in sc.indicator_scores(t).collect()}
    assert [got[("e", i)] for i in ("I1", "I11", "I12", "I13")] == [80.80, 55.07, 36.24, 66.71]
    assert [got[(g, "I10")] for g in ("g0", "g1", "g2", "g3")] == [100.0, 50.0, 0.0, 0.0]
    assert got[("p", "I2")] == 0.0


def test_scorecard_subtotals_add_up(spark):
    rows = [("e", i, 0.0, float(10 * k)) for k, i in enumerate(["I%d" % n for n in range(1, 14)], start=1)]
    scores = spark.createDataFrame(rows, "ent_tax_id string, indicator string, x double, score double").withColumn(
        "as_of", F.lit(dt.date(2019, 10, 1)))
    r = sc.scorecard(scores, sc.weights_frame(spark)).collect()[0]
    assert abs(r.industry + r.standing + r.stability + r.growth - r.total) <= 0.02
    assert 0 <= r.total <= 100


def _lines(spark, rows):
    return spark.createDataFrame(
        [(e, "n", f, "b", d, D(a), D(a), "1010101000000000000") for e, f, d, a in rows],
        "ent_tax_id string, ent_nm string, receipt_flg string, buy_ent_nm string, receipt_date date, "
        "amount decimal(18,2), ttl_amount decimal(18,2), tax_code string")


def test_continuity_nine_refuses_ten_passes(spark):
    rows = [("nine", "3", dt.date(2019, m, 1), "1") for m in range(1, 10)]
    rows += [("ten", "0", dt.date(2018, 12, 1), "1")] + [("ten", "0", dt.date(2019, m, 1), "1") for m in range(1, 10)]
    pend = spark.createDataFrame([("s1", "nine", "p"), ("s2", "ten", "p"), ("s3", "none", "p")],
                                 "seria_id string, ent_tax_id string, product_id string")
    got = {r.ent_tax_id: r.outcome for r in screening.continuity_gate(pend, _lines(spark, rows), "2019-10-10").collect()}
    assert got == {"nine": "refuse", "ten": "pass", "none": "no_invoices"}


@pytest.mark.parametrize("today, outcome", [("2019-07-14", "pass"), ("2019-07-15", "stale")])
def test_freshness_small_taxpayer_105_days(spark, today, outcome):
    cont = spark.createDataFrame([("s", "e", "pass")], "seria_id string, ent_tax_id string, outcome string")
    fil = spark.createDataFrame(
        [("e", "1", "增值税纳税申报表（小规模纳税人适用）", dt.date(2019, 4, 10), dt.date(2019, 1, 1), dt.date(2019, 3, 31),
          "quarterly", D("1"))],
        "ent_tax_id string, seq string, item_nm string, filed_on date, begin_date date, end_date date, "
        "cycle_typ string, tax_amt decimal(18,2)")
    assert screening.freshness_gate(cont, fil, today).collect()[0].outcome == outcome


def test_cutoff_is_strict(spark):
    pend = spark.createDataFrame([("a", "A", "p"), ("b", "B", "p")], "seria_id string, ent_tax_id string, product_id string")
    cont = spark.createDataFrame([("a", "pass"), ("b", "pass")], "seria_id string, outcome string")
    fresh = spark.createDataFrame([("a", "pass", dt.date(2019, 10, 1)), ("b", "pass", dt.date(2019, 10, 1))],
                                  "seria_id string, outcome string, as_of date")
    card = spark.createDataFrame([("A", dt.date(2019, 10, 1), 40.00), ("B", dt.date(2019, 10, 1), 40.01)],
                                 "ent_tax_id string, as_of date, total double")
    got = {r.seria_id: r.new_status for r in screening.loan_decisions(pend, cont, fresh, card).collect()}
    assert got == {"a": "14", "b": "6"}


def test_inactivity_grades(spark):
    today = dt.date(2019, 10, 10)
    rows = [(str(d), "0", today - dt.timedelta(days=d), "1") for d in (60, 61, 91, 121)]
    got = {r.ent_tax_id: r.grade for r in monitoring.inactivity_grade(_lines(spark, rows), today).collect()}
    assert got == {"60": 0, "61": 1, "91": 2, "121": 3}


def test_decline_grades(spark):
    today = dt.date(2019, 10, 10)
    rows = []
    for name, cur in (("a", "80.00"), ("b", "79.99"), ("c", "69.99"), ("d", "49.99")):
        rows.append((name, "0", dt.date(2019, 9, 1), cur))
        rows.append((name, "0", dt.date(2018, 9, 1), "100"))
    got = {r.ent_tax_id: (r.pct, r.grade) for r in monitoring.sales_decline(_lines(spark, rows), today).collect()}
    assert got == {"a": (-20.0, 0), "b": (-20.01, 1), "c": (-30.01, 2), "d": (-50.01, 3)}


def test_period_cycles_and_rejects(spark):
    rows = [("e", "1", "f", dt.date(2019, 8, 1), b, e, D("1"), dt.datetime(2019, 8, 1))
            for b, e in (("2019-07-01", "2019-07-31"), ("2019-04-01", "2019-06-30"), ("2018-01-01", "2018-12-31"),
                         ("2018-11-01", "2019-01-31"), ("2019年01月01日", "2019年01月31日"), ("20190101", "20190131"))]
    df = spark.createDataFrame(rows, "ent_tax_id string, seq string, item_nm string, filed_on date, begin_txt string, "
                                     "end_txt string, tax_amt decimal(18,2), loaded_at timestamp")
    good, bad = warehouse.clean_filings_with_rejects(df)
    assert sorted(r.cycle_typ for r in good.collect()) == ["annual", "monthly", "monthly", "notknow", "quarterly"]
    assert bad.count() == 1


def test_periods_are_read_by_one_pattern_per_date(spark):
    rows = [("2019-01-01", "2019-03-31"), ("2019年1月1日", "至2019年3月31日"), ("19-1-1", "2019-02-30"), ("2019-001-01", "2019-01-31"),
            ("20190-1-1", "2019-1-31"), ("2019-01-01 2019-01-31", None), ("2019-01-01", "2019-01"), ("2019-01-01 7", "2019-01-31"), (None, None)]
    begin, end = warehouse.parse_period(F.col("b"), F.col("e"))
    dates = spark.createDataFrame(rows, "b string, e string").select(begin.cast("string").alias("begin"), end.cast("string").alias("end"))
    quarter, month_end = ("2019-01-01", "2019-03-31"), "2019-01-31"
    assert [tuple(r) for r in dates.collect()] == [
        quarter, quarter, ("0019-01-01", None), (None, month_end), (None, month_end), ("2019-01-01", month_end), (None, None), (None, None), (None, None)]
    plan = dates._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("regexp_") + plan.count("rlike") <= 4


def test_one_filing_per_period_however_it_is_spelled(spark):
    spellings = [("2019-07-01", "2019-07-31"), ("2019年07月01日", "2019年07月31日"), ("2019/7/1", "2019/7/31")]
    rows = [("e", "1", "f", dt.date(2019, 8, 1), b, e, D(k), dt.datetime(2019, 8, 3 - k)) for k, (b, e) in enumerate(spellings)]
    rows += [("e", "1", "f", None, bad, "", None, dt.datetime(2019, 8, 1)) for bad in ("soon", "soon", "later")]
    df = spark.createDataFrame(rows, "ent_tax_id string, seq string, item_nm string, filed_on date, begin_txt string, "
                                     "end_txt string, tax_amt decimal(18,2), loaded_at timestamp")
    good, bad = warehouse.clean_filings_with_rejects(df)
    assert [(r.begin_date, r.tax_amt) for r in good.collect()] == [(dt.date(2019, 7, 1), D(2))]
    assert sorted(r.begin_txt for r in bad.collect()) == ["later", "soon"]


def test_overlapping_periods_count_their_invoices_in_full(spark):
    day = lambda d: dt.date(2019, 7, d)
    daily = spark.createDataFrame([("e", day(d), D(10) ** (d - 1)) for d in (1, 2, 3)] + [("f", day(2), D(7))], "ent_tax_id string, day date, amount decimal(18,2)")
    periods = [("e", day(1), day(2)), ("e", day(2), day(3)), ("e", day(2), day(2)), ("e", day(4), day(9)), ("e", day(3), day(1)), ("g", day(1), day(3))]
    got = reconciliation.sums_in_periods(daily, spark.createDataFrame(periods, "ent_tax_id string, begin_date date, end_date date"))
    assert {tuple(r)[:3]: r.total for r in got.collect()} == dict(zip(periods, map(D, (11, 110, 10, 0, 0, 0))))


def test_shares_count_unnamed_buyers_in_the_whole(spark):
    rows = [("e", "a", "2019-01", D(60)), ("e", None, "2019-02", D(40)), ("e", "b", "2019-03", D(100)), ("f", None, "2019-03", D(5))]
    monthly = spark.createDataFrame(rows, "ent_tax_id string, buy_ent_nm string, receipt_mon string, amount decimal(28,2)")
    got = {(r.rank_no, r.counterparty, r.share) for r in reports.top_customers(monthly).collect()}
    assert got == {(1, "b", "50.00%"), (2, "a", "30.00%"), (0, "合计", "80.00%")}


def test_rank_decline_over_two_quarters(spark):
    before, now = dt.date(2019, 5, 1), dt.date(2019, 8, 1)
    sales = {"a": (400, 100), "b": (300, 400), "c": (200, 300), "d": (100, 200)}
    rows = [(e, "0", day, str(v)) for e, pair in sales.items() for day, v in zip((before, now), pair)]
    profile = spark.createDataFrame([(e, "i", 4) for e in [*sales, "none"]], "ent_tax_id string, indu_cd string, indu_ent_cnt long")
    got = {r.ent_tax_id: (r.rank_before, r.rank_now, r.pct_now, r.change, r.grade) for r in monitoring.rank_decline(_lines(spark, rows), profile).collect()}
    assert {e: got[e] for e in sales} == {"a": (1, 4, 100.0, 300.0, 3), "b": (2, 1, 25.0, -50.0, 0), "c": (3, 2, 50.0, -33.33, 0), "d": (4, 3, 75.0, -25.0, 0)}


def test_alerts_name_the_sections_that_fired(spark):
    grades = lambda **found: spark.createDataFrame(list(found.items()), "ent_tax_id string, grade int")
    watch = spark.createDataFrame([("x",), ("y",), ("z",)], "ent_tax_id string")
    got = monitoring.risk_alerts(watch, grades(x=0, y=0), grades(x=2, other=3), grades(x=0, z=0), grades(x=1, y=0)).collect()
    assert [(r.ent_tax_id, r.max_grade, r.sections) for r in got] == [("x", 2, "sales,rank")]


def test_collection_failures_since_the_last_other_visit(spark):
    at = lambda h: dt.datetime(2019, 10, 1, h)
    rows = [("sales", "a", at(1), "采集成功", None), ("sales", "a", at(2), "登录失败", "e2"), ("sales", "a", at(3), None, None),
            ("sales", "a", at(4), "登录失败", "e4"), ("sales", "a", at(5), "登录失败", None), ("sales", "a", None, "采集成功", None),
            ("shenbao", "a", at(1), "登录失败", "x"), ("sales", "b", at(1), "登录失败", "x"), ("sales", "b", at(2), "已采集成功", None)]
    df = spark.createDataFrame(rows, "kind string, ent_tax_id string, visit_time timestamp, visit_status string, error_des string")
    assert {tuple(r) for r in logs.collection_failures(df).collect()} == {
        ("sales", "a", 2, at(4), at(5), None, at(1)), ("shenbao", "a", 1, at(1), at(1), "x", None)}


def test_log_visit_sample(spark):
    # A made-up collector log for the test.
    lines = ["[服务器时间:2019-07-01 09:30:00 123]", "2019-07-01 09:30:01 timeout", "910000000000000001，校验失败",
             "---------End-----910000000000000001.1---------End",
             "910000000000000002，成功采集", "---------End-----910000000000000002---------End"]
    df = spark.createDataFrame([("20190701/sales_1/collector.log", i + 1, t) for i, t in enumerate(lines)],
                               "log_file string, line_no int, line string")
    got = {r.ent_tax_id: r for r in logs.sales_visit_status(logs.log_visits(df)).collect()}
    first = got["910000000000000001"]
    assert (str(first.visit_time), first.visit_status, first.error_des) == ("2019-07-01 09:30:00", "校验失败", lines[1])
    second = got["910000000000000002"]
    assert second.visit_time is None and second.visit_status == "成功采集" and second.error_des is None


def test_tax_id_closure_chains_and_cycles(spark):
    moves = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("y", "x")],
                                  "old_tax_id string, new_tax_id string")
    got = {r.old_tax_id: (r.final_tax_id, r.hops) for r in analytics.tax_id_closure(moves).collect()}
    assert got == {"a": ("d", 3), "b": ("d", 2), "c": ("d", 1), "x": (None, None), "y": (None, None)}


def test_current_lines_ignore_order_and_are_idempotent(spark):
    import os

    from comparing import data_dir

    src = spark.read.parquet(os.path.join(data_dir("odd"), "receipt_lines.parquet"))
    moves = spark.createDataFrame([], "old_tax_id string, new_tax_id string")
    once = warehouse.current_receipt_lines(src, moves)
    shuffled = warehouse.current_receipt_lines(src.repartition(7, F.rand(3)), moves)
    twice = warehouse.current_receipt_lines(once, moves)
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0
    assert once.exceptAll(twice).count() == 0 and twice.count() == once.count()


def test_visit_store_is_insert_if_new(spark):
    schema = "kind string, ent_tax_id string, visit_time timestamp, visit_status string, error_des string"
    stored = spark.createDataFrame([("sales", "e", None, "old", None)], schema)
    new = spark.createDataFrame([("sales", "e", None, "new", None), ("sales", "f", None, "x", None)], schema)
    merged = logs.insert_new_visits(stored, new)
    again = logs.insert_new_visits(merged, new)
    assert sorted((r.ent_tax_id, r.visit_status) for r in again.collect()) == [("e", "old"), ("f", "x")]
