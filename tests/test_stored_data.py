"""Stores keep what they hold: versions, unreadable stores and bad values."""

from __future__ import annotations

import datetime as dt

import pytest

from taxlens.operators import logs, scorecard
from taxlens.plans import jobs
from taxlens.sources.tables import newest_version, stored_table, write_version


def test_versions_replace_nothing(spark, tmp_path):
    store = str(tmp_path / "store")
    assert newest_version(spark, store) == (None, 0)
    write_version(spark.range(3), store, 1)
    stored, number = newest_version(spark, store)
    write_version(stored.union(spark.range(2)), store, number + 1)
    assert newest_version(spark, store)[0].count() == 5
    assert spark.read.parquet(f"{store}/version=1").count() == 3


def test_an_unreadable_store_raises_and_stays(spark, tmp_path):
    path = tmp_path / "audit"
    path.mkdir()
    (path / "part-0.parquet").write_text("damaged for the test")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        stored_table(spark, str(path)).count()
    assert (path / "part-0.parquet").read_text() == "damaged for the test"


def test_screening_events_are_not_repeated(spark, tmp_path):
    day = dt.datetime(2019, 10, 10)
    events = spark.createDataFrame([("e1", "s1", day, day), (None, None, day, day)], "event_id string, seria_id string, refused_at timestamp, push_time timestamp")
    outputs = {name: events for name in ("applications", "audit", "refusals", "pushes")}
    for _ in range(2):
        jobs.write_screening_outputs(outputs, str(tmp_path))
    assert all(spark.read.parquet(str(tmp_path / name)).count() == 2 for name in outputs)


def test_odd_log_lines_give_nulls(spark):
    # Log lines made up for the test: an impossible time, and a path without folders.
    rows = [("20191009/sales_h/c.log", 1, "[服务器时间:2019-13-45 10:00:00 001]"), ("20191009/sales_h/c.log", 2, "---------End-----ABC123.1---------End"),
            ("loose.log", 1, "---------End-----ABC123.1---------End")]
    visits = logs.log_visits(spark.createDataFrame(rows, "log_file string, line_no int, line string"))
    assert [r.visit_time for r in visits.collect()] == [None, None]
    assert logs.sales_visit_status(visits).count() == 1


def test_weights_of_the_sheet_in_force(spark):
    d, t = dt.date, dt.datetime
    sheets = spark.createDataFrame([("P", "I1", 0.5, d(2019, 1, 1), t(2019, 1, 1)), ("P", "I1", 0.2, d(2019, 5, 1), t(2019, 5, 1)),
                                    ("P", "I1", 0.3, d(2019, 5, 1), t(2019, 6, 1)), ("P", "I2", 0.9, d(2020, 1, 1), t(2019, 6, 1))],
                                   "product_id string, indicator string, weight double, valid_from date, loaded_at timestamp")
    requests = spark.createDataFrame([("Q",), (None,)], "product_id string")
    found = {(r.product_id, r.indicator): r.weight for r in scorecard.score_weights(sheets, requests, d(2019, 10, 10)).collect()}
    assert len(found) == 26 and found["P", "I1"] == 0.3 and found["P", "I2"] == 0.0
    assert found["Q", "I13"] == pytest.approx(1 / 13)
