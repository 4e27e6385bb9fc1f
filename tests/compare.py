"""Comparing Spark results with reference SQL run by DuckDB, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("posts", "corpus_files", "number_lines", "observation_lines", "handoff_lines", "track_terms")


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        v = float(v) if v != v.to_integral_value() else int(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


# Doubles may differ by the order in which they were added up. Squared deviations lose more
# digits than that where the mean is large against the spread.
CLOSE = 1e-12
SPREAD_CLOSE = 1e-6
SPREADS = {"variance", "stddev", "deviation", "m2"}


def _is_spread(column: str, row) -> bool:
    return column.lower() in SPREADS or (column == "value" and bool(SPREADS.intersection(x for x in row if isinstance(x, str))))


def _pairs(got: list, want: list):
    """Rows that belong together: equal in all but their doubles, in order of those."""
    doubles = {i for r in got + want for i, x in enumerate(r) if isinstance(x, float)}
    plain = lambda r: tuple(x for i, x in enumerate(r) if i not in doubles)
    order = lambda r: (repr(plain(r)), [(x is not None, isinstance(x, str), 0 if isinstance(x, str) else x or 0) for x in (r[i] for i in sorted(doubles))])
    return zip(sorted(got, key=order), sorted(want, key=order))


def _same(columns: list[str], a: tuple, b: tuple) -> bool:
    for column, x, y in zip(columns, a, b):
        if isinstance(x, (int, float)) and isinstance(y, (int, float)) and float in (type(x), type(y)):
            close = SPREAD_CLOSE if _is_spread(column, a) else CLOSE
            if not math.isclose(x, y, rel_tol=close, abs_tol=close):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(columns: list[str], got, want) -> None:
    """Both hold the same rows, in any order."""
    got, want = ([tuple(_norm(x) for x in r) for r in rows] for rows in (got, want))
    assert len(got) == len(want)
    wrong = [(a, b) for a, b in _pairs(got, want) if not _same(columns, a, b)]
    assert not wrong, f"{len(wrong)} rows differ, e.g. {wrong[:3]}"


def duckdb_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, sql: str, base_dir: str) -> None:
    cols, expected = duckdb_rows(sql, base_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    assert_same_rows(cols, spark_df.collect(), expected)
