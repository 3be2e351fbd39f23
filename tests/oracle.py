"""Compare a Spark job's rows with the rows of its reference SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = [
    "sale_receipts",
    "locations",
    "barcodes",
    "peripheral_activities",
    "card_holders",
    "card_links",
    "app_users",
    "app_activity",
    "subscriptions",
    "household_segments",
    "account_clubs",
    "pass_cards",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_for(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, int):
        return v
    return v


def _num(v):
    if isinstance(v, str):
        try:
            return format(Decimal(v).normalize(), "f")
        except Exception:
            return v
    return v


def normalize_rows(rows, columns) -> Counter:
    out = Counter()
    for r in rows:
        out[tuple(_num(norm(x)) for x in r)] += 1
    return out


def spark_rows(df):
    return [tuple(r) for r in df.collect()], df.columns


def sql_rows(con, sql: str, columns):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rows], names


def compare(df, con, sql: str, show: int = 5) -> tuple[bool, str]:
    """Equal multisets of rows, column by column in the Spark order."""
    srows, cols = spark_rows(df)
    qrows, qnames = sql_rows(con, sql, cols)
    if sorted(qnames) != sorted(cols):
        return False, f"columns differ: spark={cols} sql={qnames}"
    a, b = normalize_rows(srows, cols), normalize_rows(qrows, cols)
    if a == b:
        return True, f"{sum(a.values())} rows"
    only_spark = list((a - b).elements())[:show]
    only_sql = list((b - a).elements())[:show]
    return False, (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\n"
        f"columns {cols}\nonly in spark: {only_spark}\nonly in sql: {only_sql}"
    )
