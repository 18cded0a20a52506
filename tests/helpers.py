"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt

from starforge.plans.context import render_sql

LOADED_AT = dt.datetime(2027, 1, 1)
AS_OF = dt.date(2027, 1, 1)


def normalized(rows):
    def cell(x):
        return round(x, 6) if isinstance(x, float) else x

    return sorted(
        (tuple(cell(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r)
    )


def assert_matches_sql(df, con, sql):
    """``df`` equals the DuckDB statement as a multiset, with the same column names."""
    result = con.execute(render_sql(sql, LOADED_AT, AS_OF))
    expected_cols = [c[0] for c in result.description]
    expected = normalized(result.fetchall())
    got = normalized(df.collect())
    assert df.columns == expected_cols
    assert len(got) == len(expected)
    assert got == expected


def rows_of(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str) if cols else sorted(
        (tuple(r) for r in df.collect()), key=str
    )
