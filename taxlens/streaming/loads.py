"""Incremental loads as Structured Streaming jobs over folders where uploads arrive.

Each load reads a folder of Parquet files as a file stream and handles every
micro-batch in ``foreachBatch``. The state of a load lives under one state folder:

* ``_offsets/``   the stream checkpoint (which files were taken, batch by batch);
* ``<table>/batch_id=N/``  what batch N added, written with overwrite so that a
  batch replayed after a crash replaces its own earlier, possibly partial, output.

Because every batch's output is keyed by its batch id and the stored view is
computed from all batch outputs with an order that does not depend on batch
boundaries, a stopped and restarted load ends in the same table as one run over
all input. No watermark is used: an invoice can be resent at any age.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from taxlens.operators import invoices, logs
from taxlens.operators import warehouse as wh
from taxlens.session import materialize
from taxlens.sources.tables import child_names

LANDING_SCHEMA = StructType([
    StructField("batch_day", DateType()),
    StructField("archive", StringType()),
    StructField("member", StringType()),
    StructField("rec_no", IntegerType()),
    StructField("fields", ArrayType(StringType())),
])

FILING_SCHEMA = StructType([
    StructField("ent_tax_id", StringType()),
    StructField("seq", StringType()),
    StructField("item_nm", StringType()),
    StructField("filed_on", DateType()),
    StructField("begin_txt", StringType()),
    StructField("end_txt", StringType()),
    StructField("tax_amt", DecimalType(18, 2)),
    StructField("loaded_at", TimestampType()),
])

LOG_SCHEMA = StructType([
    StructField("log_file", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

SUMMARY_SCHEMA = StructType([
    StructField("ent_tax_id", StringType()),
    StructField("buy_ent_nm", StringType()),
    StructField("amount", DecimalType(28, 2)),
    StructField("receipt_mon", StringType()),
])


def _batch_path(state_dir: str, table: str, batch_id: int) -> str:
    return os.path.join(state_dir, table, f"batch_id={batch_id}")


def _exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (its _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _has_batches(spark: SparkSession, state_dir: str, table: str) -> bool:
    return any(n.startswith("batch_id=") for n in child_names(spark, os.path.join(state_dir, table)))


def _batches(spark: SparkSession, state_dir: str, table: str, schema: StructType, below: int | None = None,
             above: int | None = None):
    """Rows added by batches with ``above`` < batch_id < ``below`` (either bound optional); None when none exist."""
    if not _has_batches(spark, state_dir, table):
        return None
    with_batch = StructType([*schema.fields, StructField("batch_id", LongType())])
    df = spark.read.schema(with_batch).parquet(os.path.join(state_dir, table))
    if below is not None:
        df = df.where(F.col("batch_id") < below)
    if above is not None:
        df = df.where(F.col("batch_id") > above)
    return df.drop("batch_id")


def _stream(spark: SparkSession, source_dir: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _start(df: DataFrame, handler, state_dir: str, once: bool, name: str) -> StreamingQuery:
    writer = df.writeStream.queryName(name).foreachBatch(handler).option(
        "checkpointLocation", os.path.join(state_dir, "_offsets"))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


# Invoice lines and the monthly summary ------------------------------------------------------------

LANDING_LINE_SCHEMA = StructType([
    StructField("invoice_code", StringType()), StructField("invoice_no", StringType()),
    StructField("line_no", IntegerType()), StructField("special_flg", StringType()),
    StructField("receipt_flg", StringType()), StructField("ent_tax_id", StringType()),
    StructField("ent_nm", StringType()), StructField("buy_tax_id", StringType()),
    StructField("buy_ent_nm", StringType()), StructField("receipt_date", DateType()),
    StructField("goods_nm", StringType()), StructField("amount", DecimalType(18, 2)),
    StructField("tax_rate", DecimalType(5, 2)), StructField("tax_amt", DecimalType(18, 2)),
    StructField("ttl_amount", DecimalType(18, 2)), StructField("tax_code", StringType()),
    StructField("loaded_at", TimestampType()), StructField("_batch_day", DateType()),
    StructField("_rec_no", IntegerType()), StructField("_member", StringType()),
])


def _compacted(spark: SparkSession, state_dir: str):
    """(newest compacted lines of many batches, last batch id they hold), or (None, -1)."""
    done = [int(n.split("=", 1)[1]) for n in child_names(spark, os.path.join(state_dir, "base"))
            if n.startswith("upto=") and _exists(spark, os.path.join(state_dir, "base", n))]
    if not done:
        return None, -1
    upto = max(done)
    base = spark.read.schema(LANDING_LINE_SCHEMA).parquet(os.path.join(state_dir, "base", f"upto={upto}"))
    return base, upto


def _loaded_lines(spark: SparkSession, state_dir: str, below: int | None = None) -> DataFrame | None:
    """Lines that batches (those before ``below``) have brought, compacted ones included; None when there are none."""
    base, upto = _compacted(spark, state_dir)
    if base is not None and below is not None and below <= upto:
        raise ValueError(f"state before batch {below} was compacted away (base holds batches up to {upto})")
    added = _batches(spark, state_dir, "lines", LANDING_LINE_SCHEMA, below, above=upto if base is not None else None)
    if base is None or added is None:
        return added if base is None else base
    return base.unionByName(added)


def merged_invoice_lines(spark: SparkSession, state_dir: str, receipt_lines: DataFrame, tax_id_moves: DataFrame,
                         below: int | None = None, keys: DataFrame | None = None, columns=wh.LINE_COLUMNS) -> DataFrame:
    """Current line table: ``receipt_lines`` merged with every committed batch (or those before ``below``).

    With ``keys``, only lines with those keys are merged: the versions of other keys
    cannot change the winner of these, so the merge window sees just the batch's keys.
    ``columns`` are those that ``merge_lines`` reads and returns.
    """
    added = _loaded_lines(spark, state_dir, below)
    if keys is not None:
        receipt_lines = invoices.join_null_safe(receipt_lines, keys, wh.LINE_KEY, "left_semi")
        added = invoices.join_null_safe(added, keys, wh.LINE_KEY, "left_semi") if added is not None else None
    if added is None:
        return wh.current_receipt_lines(receipt_lines, tax_id_moves, columns)
    merged = invoices.merge_lines(receipt_lines, added, columns=columns)
    return wh.remap_tax_ids(merged, tax_id_moves).select(*columns)


def compact_invoice_lines(spark: SparkSession, state_dir: str) -> int:
    """Fold the committed batch outputs into one snapshot with one row per line key; returns the last batch id it holds.

    Reads stay proportional to the stored lines and the keys that were loaded, instead of
    growing with every batch. The stored lines, which are many more, are not written again.
    Only batches the stream has committed are folded, so a batch being replayed is never
    inside a snapshot. Earlier snapshots and batch outputs are left in place (a reader may
    still use them).
    """
    upto = _compacted(spark, state_dir)[1]
    committed = [int(n) for n in child_names(spark, os.path.join(state_dir, "_offsets", "commits")) if n.isdigit()]
    last = max(committed, default=-1)
    lines = _loaded_lines(spark, state_dir, below=last + 1) if last > upto else None
    if lines is None:
        return upto
    invoices.newest_lines(lines).write.mode("overwrite").parquet(os.path.join(state_dir, "base", f"upto={last}"))
    return last


def stored_monthly_summary(spark: SparkSession, state_dir: str) -> DataFrame:
    """The monthly summary kept by the load (placeholder rows left out)."""
    df = spark.read.schema(SUMMARY_SCHEMA).parquet(os.path.join(state_dir, "summary"))
    return df.where(F.col("ent_tax_id").isNotNull()).select("ent_tax_id", "buy_ent_nm", "receipt_mon", "amount")


def _init_summary(spark: SparkSession, state_dir: str, receipt_lines: DataFrame, tax_id_moves: DataFrame) -> None:
    """Write the summary of the stored lines, unless a committed summary is already there."""
    path = os.path.join(state_dir, "summary")
    if _exists(spark, path):
        return
    start = wh.monthly_sales_summary(merged_invoice_lines(spark, state_dir, receipt_lines, tax_id_moves,
                                                          columns=wh.SUMMARY_COLUMNS))
    start.write.mode("overwrite").partitionBy("receipt_mon").parquet(path)


def _keys_in_groups(spark: SparkSession, state_dir: str, receipt_lines: DataFrame, tax_id_moves: DataFrame,
                    below: int, groups: DataFrame) -> DataFrame:
    """Line keys with any version (stored, compacted or from batches before ``below``) whose remapped
    seller and month fall in ``groups`` (ent_tax_id, receipt_mon)."""
    cols = [*wh.LINE_KEY, "ent_tax_id", "receipt_date"]
    versions = receipt_lines.select(*cols)
    added = _loaded_lines(spark, state_dir, below)
    if added is not None:
        versions = versions.unionByName(added.select(*cols))
    versions = wh.remap_tax_ids(versions, tax_id_moves).withColumn(
        "receipt_mon", F.date_format("receipt_date", "yyyy-MM"))
    hit = invoices.join_null_safe(versions, groups, ["ent_tax_id", "receipt_mon"], "left_semi")
    return hit.select(*wh.LINE_KEY).distinct()


def _refresh_summary(spark: SparkSession, state_dir: str, batch_id: int,
                     receipt_lines: DataFrame, tax_id_moves: DataFrame) -> None:
    """Recompute the enterprise-months batch ``batch_id`` touched and rewrite only their month partitions.

    Replaying a batch recomputes the same groups from the same committed lines, so the
    rewrite is idempotent. Every rewritten month gets one placeholder row (null enterprise),
    so that the dynamic overwrite also replaces the old rows of a month left without any group.

    Line keys and enterprise-months grow with the lines and are joined many times. They are stored
    once, and the merge hint keeps Spark from sending them through the driver for each join.
    """
    batch_lines = spark.read.schema(LANDING_LINE_SCHEMA).parquet(_batch_path(state_dir, "lines", batch_id))
    keys = materialize(batch_lines.select(*wh.LINE_KEY).distinct(), "batch-keys").hint("merge")

    def merged(below: int, keys: DataFrame) -> DataFrame:
        return merged_invoice_lines(spark, state_dir, receipt_lines, tax_id_moves, below, keys, wh.SUMMARY_COLUMNS)

    before, after_keys = merged(batch_id, keys), merged(batch_id + 1, keys)
    touched = materialize(invoices.touched_months(before, after_keys, keys), "touched-months").hint("merge")
    # Only keys with a version in a touched group can have their winner there: merge just those.
    hit = materialize(_keys_in_groups(spark, state_dir, receipt_lines, tax_id_moves, batch_id + 1, touched),
                      "touched-keys").hint("merge")
    after = merged(batch_id + 1, hit)
    months = materialize(touched.select("receipt_mon").distinct(), "months")
    stored = invoices.join_null_safe(stored_monthly_summary(spark, state_dir), months, ["receipt_mon"], "left_semi")
    # Materialise before writing: the output replaces partitions this plan reads.
    refreshed = materialize(invoices.refresh_monthly(stored, after, touched, wh.monthly_sales_summary), "summary-refresh")
    placeholders = months.select(
        F.lit(None).cast("string").alias("ent_tax_id"), F.lit(None).cast("string").alias("buy_ent_nm"),
        "receipt_mon", F.lit(None).cast("decimal(28,2)").alias("amount"))
    out = refreshed.select("ent_tax_id", "buy_ent_nm", "receipt_mon", "amount").unionByName(placeholders)
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("receipt_mon").parquet(
        os.path.join(state_dir, "summary"))


def _whole_archives(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """The batch's records with what earlier batches brought of the same archives.

    Headers and lines of an archive may arrive in different batches; its lines are
    conformed again from all records seen so far, and merging them twice changes nothing.
    Files that hold no upload day of the batch are skipped by their statistics, so a batch
    does not read all that was ever loaded.
    """
    earlier = _batches(spark, state_dir, "records", LANDING_SCHEMA, below=batch_id)
    if earlier is None:
        return batch
    first, last = batch.agg(F.min("batch_day"), F.max("batch_day")).first()
    earlier = earlier.where(F.col("batch_day").between(F.lit(first), F.lit(last)) | F.col("batch_day").isNull())
    touched = batch.select(*invoices.ARCHIVE).distinct()
    return batch.unionByName(invoices.join_null_safe(earlier, touched, invoices.ARCHIVE, "left_semi"))


def start_invoice_load(spark: SparkSession, landing_dir: str, state_dir: str, receipt_lines: DataFrame,
                       tax_id_moves: DataFrame, max_files: int | None = None, once: bool = True,
                       keep_summary: bool = True) -> StreamingQuery:
    """Start the continuous invoice load over landing records arriving in ``landing_dir``.

    Each micro-batch quarantines its rejects, conforms both export layouts and adds
    its lines as batch output; the line table is ``merged_invoice_lines``. With
    ``keep_summary`` the monthly summary is refreshed for the touched months.
    ``once`` processes what has arrived and stops (a scheduled run); otherwise the
    load polls every minute.
    """
    if keep_summary:
        _init_summary(spark, state_dir, receipt_lines, tax_id_moves)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            invoices.landing_rejects(batch).write.mode("overwrite").parquet(
                _batch_path(state_dir, "rejects", batch_id))
            batch.write.mode("overwrite").parquet(_batch_path(state_dir, "records", batch_id))
            # Both layouts read the headers and the lines of these records, so they are put together once.
            records = materialize(invoices.with_roles(_whole_archives(spark, state_dir, batch, batch_id)), "archive-records")
            lines = invoices.landing_as_lines(invoices.conformed_lines(records))
            lines.write.mode("overwrite").parquet(_batch_path(state_dir, "lines", batch_id))
            if keep_summary:
                _refresh_summary(spark, state_dir, batch_id, receipt_lines, tax_id_moves)
        finally:
            batch.unpersist()

    return _start(_stream(spark, landing_dir, LANDING_SCHEMA, max_files), handle, state_dir, once, "invoice_load")


# Filings ------------------------------------------------------------------------------------------

def stored_filings(spark: SparkSession, state_dir: str) -> DataFrame:
    """The filing index kept by the load, with parsed periods, as ``clean_filings`` returns it."""
    raw = _batches(spark, state_dir, "filings", FILING_SCHEMA)
    if raw is None:
        raw = spark.createDataFrame([], FILING_SCHEMA)
    return wh.clean_filings(raw)


def start_filing_load(spark: SparkSession, source_dir: str, state_dir: str, max_files: int | None = None,
                      once: bool = True) -> StreamingQuery:
    """Start the insert-if-new filing load over filing rows arriving in ``source_dir`` in load order.

    Within a batch the earliest load of a key wins; a key stored with an earlier load
    time is ignored. Loads of the same instant are all stored, and the stored view picks
    among them as the batch job does. Rows with unreadable periods go to ``rejects``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        first = wh.first_filings(batch)
        stored = _batches(spark, state_dir, "filings", FILING_SCHEMA, below=batch_id)
        if stored is not None:
            keys = wh.with_period(stored).select(*[F.col(k).alias(f"__s_{k}") for k in wh.FILING_KEY], F.col("loaded_at").alias("__s_time"))
            same = [F.col(k).eqNullSafe(F.col(f"__s_{k}")) for k in wh.FILING_KEY]
            first = wh.with_period(first).join(keys, [*same, F.col("__s_time") < F.col("loaded_at")], "left_anti")
        first = first.select(*FILING_SCHEMA.fieldNames()).persist()
        try:
            first.write.mode("overwrite").parquet(_batch_path(state_dir, "filings", batch_id))
            _, bad = wh.split_filing_periods(first)
            bad.write.mode("overwrite").parquet(_batch_path(state_dir, "rejects", batch_id))
        finally:
            first.unpersist()

    return _start(_stream(spark, source_dir, FILING_SCHEMA, max_files), handle, state_dir, once, "filing_load")


# Collector logs -----------------------------------------------------------------------------------

VISIT_SCHEMA = StructType([
    StructField("kind", StringType()), StructField("ent_tax_id", StringType()),
    StructField("visit_time", TimestampType()), StructField("visit_status", StringType()),
    StructField("error_des", StringType()),
])


def stored_visits(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every visit the log load has stored."""
    df = _batches(spark, state_dir, "visits", VISIT_SCHEMA)
    return df if df is not None else spark.createDataFrame([], VISIT_SCHEMA)


def start_log_load(spark: SparkSession, source_dir: str, state_dir: str, max_files: int | None = None,
                   once: bool = True) -> StreamingQuery:
    """Start the visit load over collector log files arriving whole in ``source_dir``.

    A log file must sit in one Parquet file so that a batch sees all its lines.
    Visits whose (kind, enterprise, time) is stored by an earlier batch are ignored.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        new = logs.classified_visits(batch)
        stored = _batches(spark, state_dir, "visits", VISIT_SCHEMA, below=batch_id)
        if stored is not None:
            keys = stored.select(*[F.col(k).alias(f"__s_{k}") for k in logs.VISIT_KEY])
            new = new.join(keys, [F.col(k).eqNullSafe(F.col(f"__s_{k}")) for k in logs.VISIT_KEY], "left_anti")
        new.select(*VISIT_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
            _batch_path(state_dir, "visits", batch_id))

    return _start(_stream(spark, source_dir, LOG_SCHEMA, max_files), handle, state_dir, once, "log_load")
