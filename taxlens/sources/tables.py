"""Reading and writing warehouse tables as Parquet.

Tables live in one folder as ``<root>/<name>.parquet``. Writers never overwrite a
path that is being read: a new snapshot is written beside it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

TABLES = (
    "receipt_lines",
    "landing_records",
    "purchase_lines",
    "tax_filings",
    "input_tax_items",
    "tax_code_names",
    "tax_id_moves",
    "loan_requests",
    "loan_funds",
    "report_pushes",
    "collect_runs",
    "collector_log",
    "filing_pages",
    "weight_sheets",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; wall-clock timestamps are read as session timestamps."""
    df = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    return as_session_timestamps(df)


def as_session_timestamps(df: DataFrame) -> DataFrame:
    """Cast TIMESTAMP_NTZ columns to TIMESTAMP (the session time zone is UTC, so values keep)."""
    ntz = {f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)}
    if not ntz:
        return df
    return df.select(*[F.col(c).cast("timestamp").alias(c) if c in ntz else F.col(c) for c in df.columns])


class Warehouse:
    """Lazy access to the source tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path`` (optionally partitioned) and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None where nothing is stored yet; a table that can't be read raises."""
    return spark.read.parquet(path) if child_names(spark, path) else None


def newest_version(spark: SparkSession, store: str) -> tuple[DataFrame | None, int]:
    """The last completely written version of a store and its number; (None, 0) for a new store."""
    found = [int(n.split("=")[1]) for n in child_names(spark, store) if n.startswith("version=")]
    done = [n for n in found if "_SUCCESS" in child_names(spark, os.path.join(store, f"version={n}"))]
    if not done:
        return None, max(found, default=0)
    return spark.read.parquet(os.path.join(store, f"version={max(done)}")), max(found)


def write_version(df: DataFrame, store: str, number: int) -> DataFrame:
    """Write a new version beside the older ones, which stay as they are, and read it back."""
    path = os.path.join(store, f"version={number}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Read an operational table (applications, loans, pushes) over JDBC in parallel.

    The read is split into ``partitions`` ranges of ``partition_column`` between
    ``lower`` and ``upper`` so that no single task pulls the whole table; rows outside
    the range still arrive, in the first and last ranges.
    """
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10000) -> None:
    """Append rows to an operational table in batches (one connection per task, not per row)."""
    df.write.option("batchsize", batch_size).jdbc(url, table, mode="append", properties=properties or {})


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` on any Hadoop file system ([] when absent).

    One directory listing on the driver: used to pick dated folders before a scan, so
    that a scan never lists the whole tree below them.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]
