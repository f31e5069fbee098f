"""Comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("studies", "sheet_cells", "lims_results", "acceptance_limits", "global_limits")


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def mismatches(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], limit: int = 5) -> list[str]:
    """Differences between two results (same column set, rows matched on keys)."""
    problems = []
    if set(got.columns) != set(want.columns):
        return [f"columns differ: got {sorted(got.columns)} want {sorted(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row count: got {len(got)} want {len(want)}")
    def keyed(df):
        out = {}
        for rec in df.to_dict("records"):
            out[tuple(_norm(rec[k]) if not isinstance(_norm(rec[k]), list) else tuple(_norm(rec[k])) for k in keys)] = rec
        return out
    g, w = keyed(got), keyed(want)
    if len(g) != len(got):
        problems.append("duplicate keys in result")
    missing = [k for k in w if k not in g]
    extra = [k for k in g if k not in w]
    if missing:
        problems.append(f"{len(missing)} keys missing, e.g. {missing[:3]}")
    if extra:
        problems.append(f"{len(extra)} unexpected keys, e.g. {extra[:3]}")
    n = 0
    for k in w:
        if k in g:
            for c in want.columns:
                if not _same(g[k][c], w[k][c]):
                    problems.append(f"{k} {c}: got {g[k][c]!r} want {w[k][c]!r}")
                    n += 1
                    break
        if n >= limit:
            break
    return problems
