"""Run reference SQL in DuckDB over a data folder and compare it with a Spark result.

Both results go through Arrow and are reduced to sorted tuples of plain Python
values: timestamps as epoch microseconds, dates as ISO text, doubles to ten
significant digits, decimals as integer text and lists as tuples.
"""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa

TABLES = ["contests", "sample_ids", "teams", "uploads", "upload_records", "documents"]


def duckdb_table(data_dir: str, sql: str) -> pa.Table:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).to_arrow_table()


def _plain(v):
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v) or v == 0:
            return v
        return float(f"{v:.10g}")
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if type(v).__name__ == "Decimal":
        return str(v)
    return v


def rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    cols = []
    for name in columns:
        col = table.column(name)
        if pa.types.is_timestamp(col.type):
            col = col.cast(pa.timestamp("us", tz="UTC")).cast(pa.int64())
        cols.append([_plain(v) for v in col.to_pylist()])
    return sorted(zip(*cols), key=repr) if cols else []


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    expected = duckdb_table(data_dir, sql)
    assert sorted(expected.column_names) == sorted(spark_df.columns)
    got = rows(spark_df.toArrow(), spark_df.columns)
    want = rows(expected, spark_df.columns)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:3]
