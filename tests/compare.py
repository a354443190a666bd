"""Compare a Spark result with the rows of a DuckDB statement over the same extracts."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("mode_stats", "player_daily", "cohort_base", "retention_ref", "game_sources")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "__int__") and not isinstance(v, (int, float, str)) and v is not None:
        try:
            return int(v)
        except (TypeError, ValueError):
            return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, str(v))
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff_rows(spark_rows, duck_rows, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two row lists, as a list of messages (empty when equal)."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        extra_a = sorted(set(a) - set(b), key=_key)[:limit]
        extra_b = sorted(set(b) - set(a), key=_key)[:limit]
        return [f"row counts differ: spark {len(a)} vs sql {len(b)}",
                f"only spark: {extra_a}", f"only sql: {extra_b}"]
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    out = []
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            out.append(f"spark {ra} != sql {rb}")
            if len(out) >= limit:
                break
    return out


def compare(df, sql: str, source_dir: str, ordered: bool = False) -> list[str]:
    con = duck(source_dir)
    rows_sql = con.execute(sql).fetchall()
    cols_sql = [d[0] for d in con.description]
    if [c.lower() for c in cols_sql] != [c.lower() for c in df.columns]:
        return [f"columns differ: spark {df.columns} vs sql {cols_sql}"]
    return diff_rows([tuple(r) for r in df.collect()], rows_sql, ordered)
