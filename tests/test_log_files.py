"""Log files in dated folders read back as numbered lines, then as visits."""

from __future__ import annotations

import datetime as dt

from taxlens.operators import logs
from taxlens.sources.log_files import read_log_files
from taxlens.streaming import loads

# A made-up collector log for the test: one visit with a failure, one that succeeded.
VISITS = (
    "[服务器时间:2019-10-09 09:30:00 123]\r\n"
    "2019-10-09 09:30:01 timeout\r\n"
    "910000000000000001，校验失败\r\n"
    "---------End-----910000000000000001.1---------End\r\n"
    "[服务器时间:2019-10-09 10:00:00 456]\r\n"
    "2019-10-09 10:00:01 info\r\n"
    "910000000000000002，成功校验\r\n"
    "---------End-----910000000000000002.1---------End\r\n"
)


def test_lines_are_numbered_per_file_within_the_window(spark, tmp_path):
    for day in ("20191008", "20191009", "20191010"):
        d = tmp_path / day / "sales_001"
        d.mkdir(parents=True)
        (d / "collector.log").write_bytes(VISITS.encode("utf-8"))
    lines = read_log_files(spark, str(tmp_path), dt.date(2019, 10, 10))
    got = sorted((r.log_file, r.line_no, r.line) for r in lines.collect())
    assert [g[0] for g in got] == ["20191009/sales_001/collector.log"] * 8
    assert [g[1] for g in got] == list(range(1, 9))
    assert got[2][2] == "910000000000000001，校验失败"
    visits = {r.ent_tax_id: r for r in logs.sales_visit_status(logs.log_visits(lines)).collect()}
    assert visits["910000000000000001"].visit_status == "校验失败"
    assert visits["910000000000000001"].error_des == "2019-10-09 09:30:01 timeout"
    assert visits["910000000000000002"].visit_status == "成功校验"
    since = read_log_files(spark, str(tmp_path), dt.date(2019, 10, 10), since=dt.date(2019, 10, 8))
    assert since.select("log_file").distinct().count() == 2


def test_a_later_load_stores_only_new_visits(spark, tmp_path):
    source, state = str(tmp_path / "logs"), str(tmp_path / "state")
    later = VISITS + VISITS.replace("2019-10-09 10:00:00", "2019-10-10 10:00:00")  # made up as well
    for day, text in (("20191009", VISITS), ("20191010", later)):
        lines = [(f"{day}/sales_001/collector.log", n, line) for n, line in enumerate(text.split("\r\n")[:-1], 1)]
        spark.createDataFrame(lines, loads.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        loads.start_log_load(spark, source, state).awaitTermination()
    got = sorted((r.ent_tax_id, str(r.visit_time)) for r in loads.stored_visits(spark, state).collect())
    assert got == [("910000000000000001", "2019-10-09 09:30:00"), ("910000000000000002", "2019-10-09 10:00:00"),
                   ("910000000000000002", "2019-10-10 10:00:00")]
