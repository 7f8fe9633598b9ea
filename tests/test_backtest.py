"""Backtest and weight fitting against single-date scoring and counting of all pairs."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxlens import config
from taxlens.operators import backtest, indicator_pass, scorecard, warehouse
from taxlens.plans import jobs
from taxlens.plans.context import RunContext

from comparing import data_dir


def test_backtest_equals_scoring_one_date_at_a_time(spark):
    root, date = data_dir("sf0.001"), dt.date(2019, 4, 1)
    ctx = RunContext(spark, root, shared=True)
    past = ctx.lines.where(F.col("receipt_date") < F.lit(date))
    profile = warehouse.enterprise_profile(past, ctx.src.tax_code_names, date)
    table = indicator_pass.indicator_table_at(ctx.monthly, profile, ctx.purchases, ctx.filings, ctx.input_tax, ctx.lines, [date])
    scores = {}
    for r in scorecard.indicator_scores(table).collect():
        scores.setdefault(r.ent_tax_id, {})[r.indicator] = r.score
    later = {r[0] for r in ctx.lines.where(F.col("receipt_date").between(date, date + dt.timedelta(days=89))).select("ent_tax_id").distinct().collect()}
    want = Counter()
    weights = {}
    for r in jobs.score_weights(spark, root).collect():
        weights.setdefault(r.product_id, {})[r.indicator] = r.weight
    for product, sheet in weights.items():
        for ent, found in scores.items():
            band = math.floor(round(sum(sheet[i] * found[i] for i in config.INDICATORS), 2) / 10) * 10
            want[product, band, "all"] += 1
            want[product, band, "stopped"] += ent not in later
    rows = [r for r in jobs.score_backtest(spark, root, dates=(dt.date(2019, 1, 1), date)).collect() if r.as_of == date]
    got = Counter({(r.product_id, r.band, k): v for r in rows for k, v in (("all", r.enterprises), ("stopped", r.stopped))})
    assert +got == +want and len({r.product_id for r in rows}) == len(weights)


def _pairs_in_order(cases, weights):
    totals = [(round(sum(s * w for s, w in zip(scores, weights)), 9), stopped) for _, _, scores, stopped in cases]
    found = [(a > b) + (a == b) / 2 for a, s in totals if not s for b, t in totals if t]
    return sum(found) / len(found)


def test_fitted_weights_separate_made_up_cases(spark):
    rng = np.random.default_rng(8)
    cases = []
    for i in range(400):
        scores = np.round(rng.uniform(0, 100, 13)).tolist()
        cases.append((f"e{i}", dt.date(2019, 1, 1), scores, bool(scores[2] + scores[5] / 2 + rng.normal(0, 10) < 60)))
    schema = "ent_tax_id string, as_of date, scores array<double>, stopped boolean"
    rows = backtest.fit_weights(spark.createDataFrame(cases, schema)).collect()
    weights = [r.weight for r in rows]
    assert [r.indicator for r in rows] == list(config.INDICATORS)
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1, abs=1e-9) and max(weights) == weights[2]
    assert rows[0].quality == pytest.approx(_pairs_in_order(cases, weights), abs=1e-9)
    assert rows[0].quality > _pairs_in_order(cases, [1 / 13] * 13) + 0.1
    lasting = [(*c[:3], False) for c in cases]
    assert {(round(r.weight, 9), r.quality) for r in backtest.fit_weights(spark.createDataFrame(lasting, schema)).collect()} == {(round(1 / 13, 9), None)}
