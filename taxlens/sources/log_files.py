"""Collector log files to numbered lines.

Logs sit under ``<root>/<yyyyMMdd>/<kind>_<host>/collector.log``. A daily run reads
the folders dated from a start day (yesterday by default) up to, not including,
today, whose logs may still be growing. Lines are numbered from 1 within a file by
``posexplode``, never by partition order, so the visit windows that follow see the
lines in file order.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions.columns import as_date
from taxlens.sources.tables import child_names

LOG_LINE_SCHEMA = "log_file string, line_no int, line string"


def read_log_files(spark: SparkSession, root: str, today, since=None) -> DataFrame:
    """Lines of the log files in date folders in [since, today): ``log_file`` is the path below ``root``."""
    t = as_date(today)
    s = as_date(since) if since is not None else t - dt.timedelta(days=1)
    days = sorted(n for n in child_names(spark, root)
                  if re.fullmatch(r"20\d{6}", n) and s.strftime("%Y%m%d") <= n < t.strftime("%Y%m%d"))
    if not days:
        return spark.createDataFrame([], LOG_LINE_SCHEMA)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{root.rstrip('/')}/{d}" for d in days])
    bare = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root).strip("/")
    rel = F.regexp_extract("path", r"^.*?/" + re.escape(bare) + r"/(.*)$", 1)
    pieces = F.split(F.decode(F.col("content"), "UTF-8"), r"\r\n|\r|\n")
    per_file = files.select(rel.alias("log_file"), pieces.alias("pieces"))
    lines = per_file.select("log_file", F.size("pieces").alias("__n"),
                            F.posexplode("pieces").alias("pos", "line"))
    # A file that ends with a line break leaves one empty piece after it: not a line.
    trailing = (F.col("pos") == F.col("__n") - 1) & (F.col("line") == "")
    return lines.where(~trailing).select("log_file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
