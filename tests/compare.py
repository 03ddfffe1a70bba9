"""Order-insensitive comparison of Spark rows with DuckDB rows."""

import math
from decimal import Decimal

import duckdb


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return round(f, places) if abs(f) < 1e12 else float(f"{f:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def normalise(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in ["loan_history", "history_text", "applications"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, data_dir: str, sql: str):
    cols, expected = duck_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = normalise([tuple(r) for r in spark_df.collect()])
    want = normalise(expected)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
