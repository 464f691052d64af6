"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables.

Used by the test suite: each SQL statement kept beside a job states what the job
returns, and the two results must agree as multisets of rows.
"""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame

from crease.sources.tables import table_path


def duckdb_rows(root: str, sql: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    rel = con.sql(sql)
    columns = list(rel.columns)
    return columns, rel.fetchall()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, Decimal):
        return float(f"{float(value):.{digits}g}") if value != 0 else 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    return value


def compare(df: DataFrame, root: str, sql: str, tables: list[str], digits: int = 9) -> list[str]:
    """Differences between ``df`` and ``sql`` (empty when they agree)."""
    columns, expected = duckdb_rows(root, sql, tables)
    problems = []
    if [c.lower() for c in columns] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark {df.columns} duckdb {columns}")
        return problems
    got = Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    if got != want:
        missing = list((want - got).elements())[:5]
        extra = list((got - want).elements())[:5]
        problems.append(f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
                        f"missing {missing}; extra {extra}")
    return problems
