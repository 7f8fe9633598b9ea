"""The test-data folder, and comparers of Spark results with expected records."""

from __future__ import annotations

import datetime
import decimal
import math
import os


def data_dir(sf: str) -> str:
    """The folder of one scale factor under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if type(v).__name__ == "NaTType":
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, (datetime.date, datetime.datetime)) and isinstance(b, (datetime.date, datetime.datetime)):
        if type(a) is not type(b):
            a, b = (x if isinstance(x, datetime.datetime) else datetime.datetime.combine(x, datetime.time()) for x in (a, b))
        return a == b
    return a == b


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, expected_records, columns=None, tol=1e-6):
    """Compare a Spark result with expected records (dicts) as multisets, floats within ``tol``."""
    columns = columns or spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns)
    want = rows_of(expected_records, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, x, y in zip(columns, g, w):
            assert _close(x, y, tol), f"column {c}: {x!r} != {y!r} in {g} vs {w}"


def duckdb_records(sql: str, root: str, tables):
    """Run ``sql`` in DuckDB over the Parquet tables of ``root`` registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    df = con.execute(sql).fetchdf()
    return df.to_dict("records")
