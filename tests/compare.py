"""Helpers that compare a Spark result with a DuckDB reference result.

Rows are compared as multisets after normalising values: doubles are
rounded to 9 significant digits, lists become tuples, dates and timestamps
become ISO strings, and NaN equals NaN. Doubles on either side of a rounding
border are equal if they agree to a billionth.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("ratings", "movies", "genre_vocab", "tags", "links", "rating_lines", "movie_lines")


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return str(value)
        return float(f"{value:.9g}") if value != 0 else 0.0
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def agree_but_for_rounding(left: list[tuple], right: list[tuple]) -> bool:
    """Whether rows whose rounded values differ are the same rows with doubles that agree to a billionth."""

    def order(row):
        doubles = [v for v in row if isinstance(v, float) and math.isfinite(v)]
        return [str(norm(v)) for v in row if not isinstance(v, float)], doubles

    def agree(a, b):
        return math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else norm(a) == norm(b)

    pairs = zip(sorted(left, key=order), sorted(right, key=order))
    return len(left) == len(right) and all(agree(a, b) for x, y in pairs for a, b in zip(x, y))


def duckdb_rows(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    out = rel.fetchall()
    index = [names.index(c) for c in columns]
    return [tuple(r[i] for i in index) for r in out]


def compare(df, folder: str, sql: str) -> tuple[bool, str]:
    """Compare a Spark DataFrame with the DuckDB result of ``sql`` on ``folder``."""
    columns = df.columns
    found, wanted = df.collect(), duckdb_rows(folder, sql, columns)
    spark_rows, ref_rows = rows_of(found), rows_of(wanted)
    unmatched = [[r for r in rows if spark_rows[k := tuple(map(norm, r))] != ref_rows[k]] for rows in (found, wanted)]
    if agree_but_for_rounding(*unmatched):
        return True, f"{sum(spark_rows.values())} rows"
    extra = list((spark_rows - ref_rows).items())[:3]
    missing = list((ref_rows - spark_rows).items())[:3]
    return False, (
        f"spark {sum(spark_rows.values())} rows, reference {sum(ref_rows.values())}; "
        f"only in spark {extra}; only in reference {missing}"
    )
