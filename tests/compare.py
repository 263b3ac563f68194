"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Sequence

import duckdb

TABLES = [
    "companies",
    "statement_lines",
    "trade_prints",
    "report_messages",
    "filings",
    "watchlist",
]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    return a == b


def _sort_key(row: Sequence, idx: Sequence[int]):
    out = []
    for i in idx:
        v = row[i]
        out.append((v is None, str(v) if not isinstance(v, (int, float)) else v if v == v else "nan"))
    return tuple(out)


def assert_same_rows(
    spark_df,
    duck: tuple[list[str], list[tuple]],
    keys: Sequence[str] | None = None,
    rel: float = 1e-9,
    ordered: bool = False,
) -> None:
    """Assert the Spark DataFrame and the DuckDB result hold the same rows (by column name)."""
    dcols, drows = duck
    scols = spark_df.columns
    assert sorted(scols) == sorted(dcols), f"columns differ: {scols} vs {dcols}"
    srows = [tuple(_norm(r[c]) for c in dcols) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} duckdb {len(drows)}"
    if not ordered:
        idx = [dcols.index(k) for k in (keys or dcols)]
        srows.sort(key=lambda r: _sort_key(r, idx))
        drows.sort(key=lambda r: _sort_key(r, idx))
    mismatches = []
    for s, d in zip(srows, drows):
        for c, a, b in zip(dcols, s, d):
            if not _same(a, b, rel):
                mismatches.append((c, a, b, s[: min(3, len(s))]))
    assert not mismatches, f"{len(mismatches)} cells differ, first: {mismatches[:5]}"
