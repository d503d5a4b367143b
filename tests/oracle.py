"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import os
import tempfile

import duckdb

TABLES = ("accounts", "cards", "savings_accounts", "landing_files")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_to_duck(con: duckdb.DuckDBPyConnection, df, name: str) -> None:
    """Register a Spark DataFrame in DuckDB by writing it to a fresh Parquet folder."""
    out = tempfile.mkdtemp(prefix=f"spark-{name}-", dir="/tmp")
    df.write.mode("overwrite").parquet(out)
    con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{out}/*.parquet')")


def diff_counts(con: duckdb.DuckDBPyConnection, left: str, right_sql: str, cols: str = "*") -> tuple[int, int, int, int]:
    """(rows in left, rows in right, left minus right, right minus left) as multisets."""
    n_l = con.sql(f"SELECT count(*) FROM {left}").fetchall()[0][0]
    n_r = con.sql(f"SELECT count(*) FROM ({right_sql})").fetchall()[0][0]
    l_minus = con.sql(f"SELECT count(*) FROM (SELECT {cols} FROM {left} EXCEPT ALL SELECT {cols} FROM ({right_sql}))").fetchall()[0][0]
    r_minus = con.sql(f"SELECT count(*) FROM (SELECT {cols} FROM ({right_sql}) EXCEPT ALL SELECT {cols} FROM {left})").fetchall()[0][0]
    return n_l, n_r, l_minus, r_minus
