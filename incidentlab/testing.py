"""Helpers to compare a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

TABLES = ("incident_reports", "intake_feed", "scoring_requests", "gazetteer")


def duckdb_rows(sql: str, tables_dir: str):
    """Run ``sql`` in DuckDB with each table of ``tables_dir`` as a view."""
    import duckdb
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def rows_match(a, b, digits: int = 6, rel: float = 1e-9) -> tuple[bool, str]:
    """Multiset comparison with a relative tolerance on floats."""
    na, nb = normalise(a, digits), normalise(b, digits)
    if len(na) != len(nb):
        return False, f"row counts differ: {len(na)} vs {len(nb)}"
    for ra, rb in zip(na, nb):
        if len(ra) != len(rb):
            return False, f"widths differ: {ra} vs {rb}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -digits):
                    return False, f"{ra} vs {rb}"
            elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=10 ** -digits):
                    return False, f"{ra} vs {rb}"
            elif x != y:
                return False, f"{ra} vs {rb}"
    return True, ""
