"""The raw tables as DuckDB views, and results as comparable multisets."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["cliente", "producto", "venta", "casamatriz", "casahija", "cambios"]


def duck(root: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root / (t + '.parquet')}'")
    return con


def _hashable(row) -> tuple:
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def rows_of(df) -> Counter:
    return Counter(_hashable(r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.execute(sql)
    return [d[0] for d in rel.description], Counter(_hashable(r) for r in rel.fetchall())
