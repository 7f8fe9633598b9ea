"""The fused indicator pass equals the thirteen single-indicator operators, at every date."""

from __future__ import annotations

import datetime as dt

import pytest

from taxlens.operators import indicator_pass
from taxlens.operators import scorecard as sc
from taxlens.plans.context import RunContext

from comparing import assert_same_rows, data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_fused_pass_matches_single_indicators(spark, sf):
    ctx = RunContext(spark, data_dir(sf))
    dates = [dt.date(2019, 9, 1), dt.date(2019, 10, 1)]
    fused = indicator_pass.indicator_table_at(ctx.monthly, ctx.profile, ctx.purchases, ctx.filings, ctx.input_tax,
                                              ctx.lines, dates)
    expected = []
    for d in dates:
        long = sc.indicator_long(ctx.monthly, ctx.profile, ctx.purchases, ctx.filings, ctx.input_tax, ctx.lines, d)
        expected += [r.asDict() for r in sc.indicator_table(long, ctx.profile, d).collect()]
    assert_same_rows(fused, expected, ["ent_tax_id", "as_of", "indicator", "x", "missing"])
