"""Months are replaced one by one, and the stored refresh of the sales summary equals the plain one."""

from __future__ import annotations

from taxlens.plans import jobs
from taxlens.sources.month_store import read_months, refresh_months

from comparing import assert_same_rows, data_dir


def test_only_listed_months_change(spark, tmp_path):
    table = lambda *rows: spark.createDataFrame(list(rows), "receipt_mon string, amount int")
    store = str(tmp_path / "store")
    assert read_months(spark, store) is None
    first = table(("2019-01", 1), ("2019-02", 2), ("2019-03", 3), (None, 4))
    refresh_months(first, first, store)
    refresh_months(table(("2019-02", 20), ("2019-02", 21)), table(("2019-02", 0), ("2019-03", 0)), store)
    # Rows of a refresh that was broken off before it reached the log do not count.
    table(("2019-01", 99)).write.parquet(f"{store}/rows/refresh=unfinished")
    assert sorted(tuple(r) for r in read_months(spark, store).fillna("none").collect()) == [("2019-01", 1), ("2019-02", 20), ("2019-02", 21), ("none", 4)]


def test_stored_summary_equals_the_plain_refresh(spark, tmp_path):
    root, store = data_dir("sf0.001"), str(tmp_path / "summary")
    want = jobs.monthly_sales_incremental(spark, root)
    for _ in range(2):  # a repeated load changes nothing
        assert_same_rows(jobs.monthly_sales_incremental(spark, root, store), [r.asDict() for r in want.collect()], want.columns)
