"""The invoice load keeps its batches small on disk without touching the stored lines."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from taxlens.operators import warehouse as wh
from taxlens.streaming import loads

# Invoice lines made up for the test.
DAY = dt.date(2019, 10, 1)


def _line(no, amount, loaded, *source):
    money = Decimal(amount)
    return ("C", no, 1, "0", "0", "E", "Seller", None, "Buyer", DAY, "goods", money, Decimal(0), Decimal(0), money, "1", loaded, *source)


def test_compaction_writes_loaded_lines_only(spark, tmp_path):
    state = str(tmp_path)
    early, late = dt.datetime(2019, 10, 2), dt.datetime(2019, 10, 3)
    stored = spark.createDataFrame([(_line("1", 1, early)), (_line("2", 2, early))], loads.LANDING_LINE_SCHEMA[:len(wh.LINE_COLUMNS)])
    for batch, amount in enumerate((10, 20)):
        lines = [_line("2", amount, late, late.date(), batch + 1, "m")]
        spark.createDataFrame(lines, loads.LANDING_LINE_SCHEMA).write.parquet(f"{state}/lines/batch_id={batch}")
        os.makedirs(f"{state}/_offsets/commits", exist_ok=True)
        (tmp_path / "_offsets" / "commits" / str(batch)).touch()
    moves = spark.createDataFrame([], "old_tax_id string, new_tax_id string")
    before = loads.merged_invoice_lines(spark, state, stored, moves).collect()
    assert loads.compact_invoice_lines(spark, state) == 1
    assert [r.invoice_no for r in spark.read.parquet(f"{state}/base/upto=1").collect()] == ["2"]
    after = loads.merged_invoice_lines(spark, state, stored, moves).collect()
    assert sorted(before) == sorted(after)
    assert sorted((r.invoice_no, int(r.amount)) for r in after) == [("1", 1), ("2", 20)]


def test_summary_columns_keep_the_same_versions(spark, tmp_path):
    early, late = dt.datetime(2019, 10, 2), dt.datetime(2019, 10, 3)
    line, names = _line("1", 1, early), wh.LINE_COLUMNS
    def changed(**values):
        return tuple(values.get(name, value) for name, value in zip(names, line))
    # Versions that only differ where ties are settled, repeated rows, and lines without a key.
    stored = [line, line, changed(special_flg="1", ent_tax_id="D"), changed(ent_nm=None, receipt_date=dt.date(2019, 9, 1)),
              changed(goods_nm="a", tax_code=None), changed(buy_tax_id="B", buy_ent_nm=None), changed(invoice_no="2", amount=None),
              *[changed(invoice_code=None, invoice_no=None, line_no=None, ent_tax_id=e, goods_nm=g) for e, g in (("F", "a"), ("E", "b"), (None, "c"))]]
    stored = spark.createDataFrame(stored, loads.LANDING_LINE_SCHEMA[:len(names)])
    moves = spark.createDataFrame([("E", "N")], "old_tax_id string, new_tax_id string")
    def both():
        whole, some = (loads.merged_invoice_lines(spark, str(tmp_path), stored, moves, columns=c) for c in (names, wh.SUMMARY_COLUMNS))
        assert some.columns == [*wh.SUMMARY_COLUMNS]
        return [sorted(df.select(*wh.SUMMARY_COLUMNS).collect(), key=str) for df in (whole, some)]
    whole, some = both()
    assert whole == some and len(some) == 3
    arrived = [(*changed(invoice_no="2", goods_nm=g, special_flg=f, loaded_at=late), late.date(), 1, "m") for g, f in (("a", "1"), ("b", "0"))]
    spark.createDataFrame(arrived, loads.LANDING_LINE_SCHEMA).write.parquet(f"{tmp_path}/lines/batch_id=0")
    whole, some = both()
    assert whole == some and [r.special_flg for r in some if r.invoice_no == "2"] == ["0"]


def test_summary_refresh_shuffles_keys_that_grow_with_the_lines(spark, tmp_path, monkeypatch):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    stored = spark.createDataFrame([_line("1", 1, dt.datetime(2019, 10, 2))], loads.LANDING_LINE_SCHEMA[:len(wh.LINE_COLUMNS)])
    moves = spark.createDataFrame([], "old_tax_id string, new_tax_id string")
    spark.createDataFrame([(DAY, "a.zip", "XXFP.txt", 1, [""])], loads.LANDING_SCHEMA).write.parquet(landing)
    plans, materialize = [], loads.materialize

    def stored_once(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, name)

    monkeypatch.setattr(loads, "materialize", stored_once)
    loads.start_invoice_load(spark, landing, state, stored, moves).awaitTermination()
    joins = [line for plan in plans for line in plan.splitlines() if "Join" in line and ("__o_invoice_no" in line or "__o_ent_tax_id" in line)]
    assert joins and not [line for line in joins if "Broadcast" in line]
    # Long texts that the summary has no use for stay in the store.
    moved = [line for plan in plans for line in plan.splitlines() if "Scan" not in line]
    assert moved and not [line for line in moved if "goods_nm" in line]
    assert [(r.ent_tax_id, r.receipt_mon, int(r.amount)) for r in loads.stored_monthly_summary(spark, state).collect()] == [("E", "2019-10", 1)]


def _record(day, member, rec_no, width, **fields):
    """An upload record made up for the test, with the given fields (f1, f2, ...)."""
    return (day, "a.zip", member, rec_no, [fields.get(f"f{i}", "") for i in range(1, width + 1)])
