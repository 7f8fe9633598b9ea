"""A table kept by month, of which a refresh writes only the months that changed.

Nothing is overwritten: a refresh adds a folder with the new rows of its months, and then
one entry per month to the log, which makes them count. Each month is read from the last
refresh that the log names for it, so a refresh that was broken off changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.sources.tables import stored_table

ROWS, LOG = "rows", "log"


def _last_refresh(log: DataFrame, month: str) -> DataFrame:
    return log.groupBy(month).agg(F.max_by("refresh", "number").alias("refresh"))


def read_months(spark: SparkSession, store: str, month: str = "receipt_mon") -> DataFrame | None:
    """The table as of the last refresh, or None for a new store."""
    log = stored_table(spark, os.path.join(store, LOG))
    if log is None:
        return None
    # One row per month, so it is small enough to be sent to all tasks.
    rows = spark.read.option("basePath", os.path.join(store, ROWS)).parquet(os.path.join(store, ROWS))
    last = F.broadcast(_last_refresh(log, month))
    return rows.join(last, (rows["refresh"] == last["refresh"]) & rows[month].eqNullSafe(last[month]), "left_semi").drop("refresh")


def refresh_months(rows: DataFrame, months: DataFrame, store: str, month: str = "receipt_mon") -> None:
    """Replace the listed ``months`` by their ``rows``; a month without rows becomes empty."""
    spark = rows.sparkSession
    refresh = uuid.uuid4().hex
    log = stored_table(spark, os.path.join(store, LOG))
    number = 1 + (log.agg(F.max("number")).first()[0] if log is not None else 0)
    rows.write.parquet(os.path.join(store, ROWS, f"refresh={refresh}"))
    entries = months.select(month).distinct().select(month, F.lit(number).alias("number"), F.lit(refresh).alias("refresh"))
    entries.coalesce(1).write.mode("append").parquet(os.path.join(store, LOG))
