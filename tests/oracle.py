"""Comparison of a job's result with its SQL statement run by DuckDB over the same tables.

The Spark result is written to Parquet and both sides are compared inside DuckDB as
multisets (``EXCEPT ALL`` both ways), with doubles rounded to 8 places.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
from pyspark.sql import types as T

TABLES = ["raw_posts", "topic_messages", "post_archive", "interaction_stats", "minute_posts",
          "minute_hashtags", "topic_config", "stop_words"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _select_list(schema: T.StructType) -> str:
    cols = []
    for f in schema.fields:
        q = f'"{f.name}"'
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(f"round({q}::DOUBLE, 8) AS {q}")
        elif isinstance(f.dataType, T.TimestampType):
            cols.append(f"{q}::TIMESTAMPTZ AS {q}")
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)):
            cols.append(f"{q}::BIGINT AS {q}")
        else:
            cols.append(q)
    return ", ".join(cols)


def compare(df, sql: str, tables_dir: str) -> tuple[int, int, list, list]:
    out = tempfile.mkdtemp(prefix="oracle-")
    df.write.mode("overwrite").parquet(f"{out}/got")
    con = duck(tables_dir)
    sel = _select_list(df.schema)
    con.execute(f"CREATE TEMP TABLE got AS SELECT {sel} FROM read_parquet('{out}/got/*.parquet')")
    con.execute(f"CREATE TEMP TABLE want AS SELECT {sel} FROM ({sql})")
    n_got = con.execute("SELECT count(*) FROM got").fetchone()[0]
    n_want = con.execute("SELECT count(*) FROM want").fetchone()[0]
    extra = con.execute("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM want) LIMIT 5").fetchall()
    missing = con.execute("SELECT * FROM (SELECT * FROM want EXCEPT ALL SELECT * FROM got) LIMIT 5").fetchall()
    return n_got, n_want, extra, missing


def assert_matches(df, sql: str, tables_dir: str):
    n_got, n_want, extra, missing = compare(df, sql, tables_dir)
    assert n_got == n_want and not extra and not missing, \
        f"{n_got} rows, oracle {n_want}; unexpected {extra[:3]}; missing {missing[:3]}"
