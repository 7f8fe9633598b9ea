"""Collector logs: dated file window, visits, and visit status classification.

A log file is an ordered sequence of lines, so every window partitions by file and
orders by line number; nothing relies on storage order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxlens import config
from taxlens.functions.columns import as_date

END_MARK = "---------End"
# End, dashes, the enterprise id, an optional '.n' visit counter, dashes, End.
END_PATTERN = r"End-+([A-Za-z0-9]+)(?:\.[0-9])?-+End"
# Server time stamp: '[服务器时间:yyyy-MM-dd HH:mm:ss nnn]'.
STAMP_PATTERN = r"\[服务器时间:(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) \d{3}\]"
# A status phrase: runs of 4 or more CJK ideographs or '，', '。', '！', ' ', '='.
PHRASE_PATTERN = r"[一-龥，。！ =]{4,}"

# Status phrases of invoice-collection visits, matched exactly.
SALES_PHRASES = (
    "，成功校验", "成功校验", "，成功采集",
    "，校验失败", "，采集失败", "，备份失败",
    "已经成功校验，不再重复校验", "已经成功采集，不再重复采集",
    "服务器拒绝校验，暂缓校验。", "服务器拒绝采集，暂缓采集。",
)
# Sales failures whose error text is the line two before the end line.
SALES_FAILURES = ("，校验失败", "，采集失败", "，备份失败")
# Substrings of the previous line that mark a finished sales run.
SALES_FINISHED = ("结束校验税务目录", "结束采集税务目录")

# Status phrases of filing-collection visits, matched exactly.
FILING_PHRASES = (
    "，申报数据校验成功", "，申报数据备份成功", "成功校验",
    "，申报数据校验失败", "，申报数据备份失败", "，校验失败",
    "已经成功校验申报数据，不再重复校验",
    "本地配置拒绝备份申报数据，暂缓备份。", "服务器拒绝校验，暂缓校验。",
    "服务器拒绝校验申报数据，暂缓校验。", "服务器拒绝备份申报数据，暂缓备份。",
)
# Filing failures: whole error line, and those losing the first 20 characters.
FILING_FAILURES_WHOLE = ("，校验失败",)
FILING_FAILURES_CUT = ("，申报数据校验失败", "，申报数据备份失败")
FILING_FINISHED = ("结束校验税务目录", "结束备份税务目录")


def folder_date(path):
    """The leading 8 digits of a log path read as yyyyMMdd, else null."""
    return F.try_to_date(F.regexp_extract(path, r"^(\d{8})", 1), "yyyyMMdd")


def log_files_in_window(log: DataFrame, today=config.DEFAULT_TODAY, since=None) -> DataFrame:
    """Lines of files in folders dated in [since, today); since defaults to yesterday."""
    t = as_date(today)
    s = as_date(since) if since is not None else t - dt.timedelta(days=1)
    d = folder_date(F.col("log_file"))
    # Paths begin with the day, so a plain range on them reaches the scan.
    near = (F.col("log_file") >= s.strftime("%Y%m%d")) & (F.col("log_file") < t.strftime("%Y%m%d"))
    return log.where(near & (d >= F.lit(s)) & (d < F.lit(t))).select("log_file", "line_no", "line")


def log_visits(lines: DataFrame) -> DataFrame:
    """One row per visit end line, with its enterprise, server time, phrase and the two lines before.

    The visit time is the last stamp since the previous visit end; it is carried
    together with the segment number, so a stamp never leaks into a later visit.
    """
    w = Window.partitionBy("log_file").orderBy("line_no")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ent = F.regexp_extract("line", END_PATTERN, 1)
    is_end = F.col("line").contains(END_MARK) & (ent != "")
    stamp = F.regexp_extract("line", STAMP_PATTERN, 1)
    df = lines.select(
        "log_file", "line_no", "line",
        is_end.alias("__end"),
        F.when(is_end, ent).alias("ent_tax_id"),
        F.when(stamp != "", stamp).alias("__stamp"),
    )
    ends_before = F.coalesce(
        F.sum(F.col("__end").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    df = df.withColumn("__seg", ends_before)
    df = df.withColumn("__last", F.last(F.when(F.col("__stamp").isNotNull(), F.struct("__seg", "__stamp")),
                                        ignorenulls=True).over(run))
    df = df.withColumn("prev1", F.lag("line", 1).over(w)).withColumn("prev2", F.lag("line", 2).over(w))
    visits = df.where("__end")
    phrases = F.regexp_extract_all(F.col("prev1"), F.lit(PHRASE_PATTERN), 0)
    return visits.select(
        "log_file", "line_no", "ent_tax_id",
        F.when(F.col("__last.__seg") == F.col("__seg"),
               F.try_to_timestamp(F.col("__last.__stamp"), F.lit("yyyy-MM-dd HH:mm:ss"))).alias("visit_time"),
        F.when(F.size(phrases) > 0, F.element_at(phrases, -1)).alias("phrase"),
        "prev1", "prev2",
    )


def _strip_lead(c):
    return F.regexp_replace(c, "^，", "")


def _classify(visits: DataFrame, phrases, finished, failures_whole, failures_cut) -> DataFrame:
    ph = F.col("phrase")
    status = F.when(ph.isin(*phrases), _strip_lead(ph))
    for mark in finished:
        status = status.when(F.col("prev1").contains(mark), F.lit(mark[:4]))
    status = status.when(ph.isNull(), F.lit(None).cast("string")).otherwise(ph)
    error = F.when(ph.isin(*failures_whole), F.col("prev2"))
    if failures_cut:
        error = error.when(ph.isin(*failures_cut), F.expr("substring(prev2, 21)"))
    out = visits.select("log_file", "line_no", "ent_tax_id", "visit_time",
                        status.alias("visit_status"), error.alias("error_des"))
    return first_visit_per_key(out)


def first_visit_per_key(visits: DataFrame) -> DataFrame:
    """One row per (ent_tax_id, visit_time), the first by log_file then line_no (null time is a key)."""
    w = Window.partitionBy("ent_tax_id", "visit_time").orderBy("log_file", "line_no")
    return (
        visits.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
        .select("ent_tax_id", "visit_time", "visit_status", "error_des")
    )


def second_segment(path):
    return F.try_element_at(F.split(path, "/"), F.lit(2))


def sales_visit_status(visits: DataFrame) -> DataFrame:
    """Statuses of invoice-collection visits (files whose second path segment starts with 'sales')."""
    v = visits.where(second_segment(F.col("log_file")).startswith("sales"))
    return _classify(v, SALES_PHRASES, SALES_FINISHED, SALES_FAILURES, ())


def filing_visit_status(visits: DataFrame) -> DataFrame:
    """Statuses of filing-collection visits (second path segment starts with 'shenbao')."""
    v = visits.where(second_segment(F.col("log_file")).startswith("shenbao"))
    return _classify(v, FILING_PHRASES, FILING_FINISHED, FILING_FAILURES_WHOLE, FILING_FAILURES_CUT)


VISIT_KEY = ("kind", "ent_tax_id", "visit_time")


def classified_visits(lines: DataFrame) -> DataFrame:
    """Both kinds of visit statuses of the given lines, tagged 'sales' or 'shenbao'."""
    v = log_visits(lines)
    return sales_visit_status(v).withColumn("kind", F.lit("sales")).unionByName(
        filing_visit_status(v).withColumn("kind", F.lit("shenbao"))
    ).select("kind", "ent_tax_id", "visit_time", "visit_status", "error_des")


def collection_failures(visits: DataFrame) -> DataFrame:
    """One row per kind and enterprise whose latest visit failed: since when, how often and with what error.

    ``failures`` are the failed visits after the latest one that did not fail. Both steps
    combine before they shuffle, so an enterprise with very many visits fills no task.
    """
    key = ["kind", "ent_tax_id"]
    status = F.coalesce("visit_status", F.lit(""))
    dated = visits.where("visit_time is not null").withColumn("failed", status.endswith("失败"))
    last = dated.groupBy(*key).agg(F.max(F.when(~F.col("failed"), F.col("visit_time"))).alias("last_other"),
                                   F.max(F.when(status.contains("成功"), F.col("visit_time"))).alias("last_success"))
    open_ones = dated.where("failed").join(last, key).where("last_other is null or visit_time > last_other")
    return open_ones.groupBy(*key).agg(
        F.count(F.lit(1)).alias("failures"), F.min("visit_time").alias("failing_since"), F.max("visit_time").alias("last_failure"),
        F.max_by("error_des", "visit_time").alias("last_error"), F.max("last_success").alias("last_success"))


def insert_new_visits(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """Stored visits plus new ones whose (kind, ent_tax_id, visit_time) is not stored yet."""
    if stored is None:
        return new
    keys = stored.select(*[F.col(k).alias(f"__s_{k}") for k in VISIT_KEY])
    fresh = new.join(keys, [F.col(k).eqNullSafe(F.col(f"__s_{k}")) for k in VISIT_KEY], "left_anti")
    return stored.unionByName(fresh)
