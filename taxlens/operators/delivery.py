"""Report delivery: pick reports, seal them per bank, list digests and catalog what was made.

A report is a row: (ent_tax_id, ent_nm, kind, apply_id, created_at, payload). The
payload is the report content as text (the dossier or alert as JSON). Sealing uses
Spark's own ``aes_encrypt``; every step is a column expression over report rows, so
the whole delivery is one pass over the reports with no driver-side loop.

Kinds and where they are delivered:

* ``analysis`` — the credit dossier of an application (report type '1'), pre-loan;
* ``score``    — the scorecard of an application (report type '0'), pre-loan;
* ``post_loan`` — an early-warning alert on a borrower, post-loan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Report type codes of the catalog, and the delivery stage of each kind.
REPORT_TYPE = {"analysis": "1", "score": "0"}
STAGE = {"analysis": "pre_loan", "score": "pre_loan", "post_loan": "post_loan"}

# Output folders of a report run, and the folder levels of sealed files.
REPORT_FOLDER, SEALED_FOLDER = "reports", "sealed"
SEALED_LAYOUT = ("bank_nm", "stage", "run_date", "folder")

REPORT_COLUMNS = ("ent_tax_id", "ent_nm", "kind", "apply_id", "created_at", "payload")


def _by_kind(mapping: dict, kind: Column) -> Column:
    out = F.lit(None).cast("string")
    for k, v in mapping.items():
        out = F.when(kind == k, F.lit(v)).otherwise(out)
    return out


def application_reports(dossier: DataFrame, created_at) -> DataFrame:
    """An analysis report and a score report for every application of the dossier."""
    base = dossier.select(
        "ent_tax_id", "ent_nm", F.col("seria_id").alias("apply_id"),
        F.lit(created_at).cast("timestamp").alias("created_at"), "report_json",
        F.to_json(F.struct("ent_tax_id", "ent_nm", "industry", "standing", "stability", "growth", "total",
                           "scores")).alias("score_json"),
    )
    analysis = base.select("ent_tax_id", "ent_nm", F.lit("analysis").alias("kind"), "apply_id", "created_at",
                           F.col("report_json").alias("payload"))
    score = base.select("ent_tax_id", "ent_nm", F.lit("score").alias("kind"), "apply_id", "created_at",
                        F.col("score_json").alias("payload"))
    return analysis.unionByName(score)


def alert_reports(alerts: DataFrame, names: DataFrame, created_at) -> DataFrame:
    """A post-loan report per alert; ``names`` maps ent_tax_id to a name (its second column)."""
    named = names.select("ent_tax_id", F.col(names.columns[1]).alias("__report_nm"))
    return alerts.join(named, "ent_tax_id", "left").select(
        "ent_tax_id", F.coalesce("__report_nm", "ent_tax_id").alias("ent_nm"), F.lit("post_loan").alias("kind"),
        F.lit(None).cast("string").alias("apply_id"), F.lit(created_at).cast("timestamp").alias("created_at"),
        F.to_json(F.struct(*alerts.columns)).alias("payload"),
    )


def select_reports(reports: DataFrame, latest: bool = True) -> DataFrame:
    """The newest report per (enterprise, kind), or every report when ``latest`` is False.

    Ties on time keep the greatest application id, so the choice is repeatable.
    """
    if not latest:
        return reports.select(*REPORT_COLUMNS)
    w = Window.partitionBy("ent_tax_id", "kind").orderBy(F.col("created_at").desc_nulls_last(),
                                                         F.col("apply_id").desc_nulls_last())
    return reports.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").select(*REPORT_COLUMNS)


def report_key(ent_nm: Column, bank: Column, secret: Column) -> Column:
    """Per enterprise and bank: the first 16 hex characters of md5(name + bank + secret), as AES-128 key bytes."""
    return F.substring(F.md5(F.concat(ent_nm, bank, secret)), 1, 16).cast("binary")


def _no_breaks(c: Column) -> Column:
    return F.regexp_replace(c, "[\r\n]", "")


def seal_reports(reports: DataFrame, bank: str, secret: str, run_date, mode: str = "GCM") -> DataFrame:
    """Encrypt each payload with its enterprise-and-bank key and lay it out by bank, stage, date and enterprise.

    ``mode`` 'GCM' (default) is authenticated encryption with a random nonce. 'ECB'
    reproduces the older deliveries: a block-aligned payload gets no padding block,
    which, blocks being independent in ECB, is Spark's output less its last block.
    """
    bank_c, secret_c = F.lit(bank), F.lit(secret)
    key = report_key(F.col("ent_nm"), bank_c, secret_c)
    plain = F.col("payload").cast("binary")
    ct = F.aes_encrypt(plain, key, F.lit(mode), F.lit("DEFAULT"))
    if mode.upper() == "ECB":
        aligned = (F.octet_length(plain) % 16) == 0
        ct = F.when(aligned, F.substring(ct, 1, F.octet_length(ct) - 16)).otherwise(ct)
    day = F.date_format(F.lit(run_date).cast("date"), "yyyy-MM-dd")
    stage = _by_kind(STAGE, F.col("kind"))
    suffix = F.when(F.col("kind") == "post_loan", F.lit("_post_loan")).otherwise(F.lit(""))
    key_material = F.concat(F.col("ent_nm"), bank_c, secret_c).cast("binary")
    sealed = reports.select(
        bank_c.alias("bank_nm"), stage.alias("stage"), day.alias("run_date"), "ent_tax_id", "ent_nm", "kind",
        "apply_id", "created_at",
        F.concat(F.col("ent_nm"), suffix).alias("folder"),
        F.concat_ws("_", "ent_nm", F.date_format(F.lit(run_date).cast("date"), "yyyyMMdd"), "kind").alias("report_name"),
        F.octet_length(plain).cast("long").alias("plain_size"),
        F.md5(F.concat(key_material, plain)).alias("plain_md5"),
        _no_breaks(F.base64(ct)).alias("sealed"),
        F.lit(mode.upper()).alias("mode"),
        key_material.alias("__km"), plain.alias("__plain"),
    )
    # The ciphertext digest reads the sealed column, never the cipher expression again
    # (a second evaluation would draw a new nonce).
    return sealed.withColumn("sealed_size", F.length("sealed").cast("long")).withColumn(
        "sealed_md5", F.md5(F.concat("__km", "__plain", F.col("sealed").cast("binary")))).drop("__km", "__plain")


def open_sealed(sealed: DataFrame, secret: str) -> DataFrame:
    """Decrypt sealed rows back to their payload text (the check that a delivery can be opened)."""
    key = report_key(F.col("ent_nm"), F.col("bank_nm"), F.lit(secret))
    ct = F.unbase64("sealed")
    # An aligned ECB payload was sealed without its padding block: put the block back
    # (the encryption of an empty input is exactly one full padding block).
    pad_block = F.aes_encrypt(F.lit(b"").cast("binary"), key, F.lit("ECB"), F.lit("DEFAULT"))
    ecb_ct = F.when((F.col("plain_size") % 16) == 0, F.concat(ct, pad_block)).otherwise(ct)
    ct = F.when(F.col("mode") == "ECB", ecb_ct).otherwise(ct)
    plain = F.aes_decrypt(ct, key, F.col("mode"), F.lit("DEFAULT"))
    return sealed.select("bank_nm", "stage", "ent_tax_id", "kind", "apply_id", plain.cast("string").alias("payload"))


def write_sealed(sealed: DataFrame, root: str) -> None:
    """Write sealed reports under ``root`` laid out as bank / stage / date / enterprise folders.

    Each date folder then gets an empty ``_<date>_OK`` marker, written after its reports,
    that tells a receiver the folder is complete (the leading underscore keeps Spark
    readers from taking it for data). The folders are few (banks x stages x run dates),
    so their list is the only thing brought to the driver.
    """
    sealed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *SEALED_LAYOUT).parquet(root)
    spark = sealed.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for r in sealed.select("bank_nm", "stage", "run_date").distinct().collect():
        marker = jvm.org.apache.hadoop.fs.Path(
            f"{root.rstrip('/')}/bank_nm={r.bank_nm}/stage={r.stage}/run_date={r.run_date}/_{r.run_date}_OK")
        marker.getFileSystem(conf).create(marker, True).close()


def write_reports(made: DataFrame, root: str) -> None:
    """Write report contents under ``root``, one folder per stage and kind."""
    made.withColumn("stage", _by_kind(STAGE, F.col("kind"))).write.mode("overwrite").partitionBy("stage", "kind").parquet(root)


def delivery_manifest(sealed: DataFrame) -> DataFrame:
    """Digest list: report name, plaintext digest and ciphertext digest per sealed report.

    Digests are cumulative as in the older check files: the plaintext digest covers
    the key material then the payload, and the ciphertext digest covers those then the
    base64 ciphertext, so a receiver holding the key material can verify both.
    """
    return sealed.select(
        "bank_nm", "stage", "run_date", "ent_tax_id", "ent_nm", "kind", "apply_id",
        F.concat("report_name", F.lit(".enc")).alias("file_name"), "plain_md5", "sealed_md5",
        "plain_size", "sealed_size",
    )


def report_catalog(applications: DataFrame, reports: DataFrame, sealed: DataFrame | None, bank_id: str,
                   report_root: str = REPORT_FOLDER, sealed_root: str = SEALED_FOLDER) -> DataFrame:
    """A row per application and report type with product, path, size and time; pushed ones add delivery details.

    Paths are the folders that :func:`write_reports` and :func:`write_sealed` write.
    """
    kinds = reports.where(F.col("kind").isin(*REPORT_TYPE)).join(
        applications.select(F.col("seria_id").alias("apply_id"), "product_id"), "apply_id")
    cat = kinds.select(
        "apply_id", F.col("ent_nm").alias("ent_name"), F.lit(bank_id).alias("bank_id"), "product_id",
        _by_kind(REPORT_TYPE, F.col("kind")).alias("report_type"), "kind",
        F.concat(F.lit(f"{report_root}/stage=pre_loan/kind="), "kind").alias("path"),
        F.lit("json").alias("format"), F.octet_length("payload").cast("long").alias("size"), "created_at",
    )
    if sealed is None:
        return cat.select(*cat.columns, F.lit(None).cast("string").alias("dest_file_path"),
                          F.lit(None).cast("long").alias("dest_file_size"),
                          F.lit(None).cast("timestamp").alias("push_time")).drop("kind")
    dest = sealed.select(
        "apply_id", "kind",
        F.concat_ws("/", F.lit(sealed_root), *[F.concat(F.lit(f"{c}="), c) for c in SEALED_LAYOUT]).alias("dest_file_path"),
        F.col("sealed_size").alias("dest_file_size"), F.col("created_at").alias("push_time"),
    )
    return cat.join(dest, ["apply_id", "kind"], "left").drop("kind")
