"""Sealing round trips, digests recomputed in Python, newest-report choice and catalog rows."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from taxlens.operators import delivery

# Made-up secret and reports for the test; payload lengths cover block-aligned and unaligned text.
SECRET = "test-secret"
T0 = dt.datetime(2019, 10, 10)
REPORTS = [
    ("E1", "甲公司", "analysis", "A1", T0, '{"a": 1}'),
    ("E1", "甲公司", "score", "A1", T0, "x" * 32),
    ("E1", "甲公司", "analysis", "A0", T0 - dt.timedelta(days=3), '{"old": true}'),
    ("E2", "乙公司", "post_loan", None, T0, "y" * 16),
    ("E3", "", "analysis", "A3", T0, ""),
]


@pytest.fixture()
def reports(spark):
    return spark.createDataFrame(REPORTS, "ent_tax_id string, ent_nm string, kind string, apply_id string, "
                                          "created_at timestamp, payload string")


def test_select_keeps_newest_per_enterprise_and_kind(reports):
    got = {(r.ent_tax_id, r.kind): r.apply_id for r in delivery.select_reports(reports).collect()}
    assert got == {("E1", "analysis"): "A1", ("E1", "score"): "A1", ("E2", "post_loan"): None,
                   ("E3", "analysis"): "A3"}
    assert delivery.select_reports(reports, latest=False).count() == len(REPORTS)


@pytest.mark.parametrize("mode", ["GCM", "ECB"])
def test_sealed_reports_open_to_their_payload(reports, mode):
    sealed = delivery.seal_reports(reports, "bankA", SECRET, dt.date(2019, 10, 10), mode).persist()
    opened = {(r.ent_tax_id, r.kind, r.apply_id): r.payload for r in delivery.open_sealed(sealed, SECRET).collect()}
    assert opened == {(e, k, a): p for e, _, k, a, _, p in REPORTS}
    assert sealed.where(F.col("sealed").contains("\n")).count() == 0
    sealed.unpersist()


def test_ecb_drops_padding_only_for_aligned_payloads(reports):
    sealed = {(r.ent_tax_id, r.kind, r.apply_id): r for r in
              delivery.seal_reports(reports, "bankA", SECRET, dt.date(2019, 10, 10), "ECB").collect()}
    import base64

    for e, _, k, a, _, p in REPORTS:
        n = len(base64.b64decode(sealed[(e, k, a)].sealed))
        size = len(p.encode())
        assert n == (size if size % 16 == 0 else (size // 16 + 1) * 16)


def test_manifest_digests_are_cumulative(reports):
    sealed = delivery.seal_reports(reports, "bankA", SECRET, dt.date(2019, 10, 10)).persist()
    man = {(r.ent_tax_id, r.kind, r.apply_id): r for r in delivery.delivery_manifest(sealed).collect()}
    ct = {(r.ent_tax_id, r.kind, r.apply_id): r.sealed for r in sealed.collect()}
    for e, name, k, a, _, p in REPORTS:
        km = (name + "bankA" + SECRET).encode()
        m = hashlib.md5(km + p.encode())
        assert man[(e, k, a)].plain_md5 == m.hexdigest()
        m.update(ct[(e, k, a)].encode())
        assert man[(e, k, a)].sealed_md5 == m.hexdigest()
        assert man[(e, k, a)].file_name.endswith(".enc")
    sealed.unpersist()


def test_catalog_has_a_row_per_application_and_type(spark, reports, tmp_path):
    apps = spark.createDataFrame([("A1", "P1"), ("A0", "P1"), ("A3", "P2")], "seria_id string, product_id string")
    made = delivery.select_reports(reports)
    sealed = delivery.seal_reports(made.where("ent_tax_id = 'E1'"), "bankA", SECRET, dt.date(2019, 10, 10))
    rows = {(r.apply_id, r.report_type): r for r in delivery.report_catalog(apps, made, sealed, "bankA").collect()}
    assert set(rows) == {("A1", "1"), ("A1", "0"), ("A3", "1")}
    # Both paths lead to folders that a report run writes.
    delivery.write_reports(made, str(tmp_path / delivery.REPORT_FOLDER))
    delivery.write_sealed(sealed, str(tmp_path / delivery.SEALED_FOLDER))
    assert (tmp_path / rows[("A1", "1")].path).is_dir()
    assert (tmp_path / rows[("A1", "1")].dest_file_path).is_dir()
    assert rows[("A1", "0")].size == 32
    assert rows[("A3", "1")].dest_file_path is None and rows[("A3", "1")].push_time is None


def test_written_deliveries_are_laid_out_with_a_marker_per_date(spark, reports, tmp_path):
    sealed = delivery.seal_reports(reports, "bankA", SECRET, dt.date(2019, 10, 10)).persist()
    delivery.write_sealed(sealed, str(tmp_path))
    day = tmp_path / "bank_nm=bankA" / "stage=pre_loan" / "run_date=2019-10-10"
    assert (day / "_2019-10-10_OK").exists()
    assert (day / "folder=甲公司").is_dir()
    assert (tmp_path / "bank_nm=bankA" / "stage=post_loan" / "run_date=2019-10-10" / "_2019-10-10_OK").exists()
    back = spark.read.parquet(str(tmp_path))
    assert back.count() == len(REPORTS)
    sealed.unpersist()
