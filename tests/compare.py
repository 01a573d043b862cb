"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import datetime as dt
import decimal

import duckdb

TABLES = ["user_visit_action", "user_info", "product_info", "task"]


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in row) for row in df.collect()), key=_key)


def sql_rows(con, sql):
    return sorted((tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()), key=_key)


def sql_columns(con, sql):
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def assert_same(df, con, sql):
    assert df.columns == sql_columns(con, sql)
    got, want = spark_rows(df), sql_rows(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
