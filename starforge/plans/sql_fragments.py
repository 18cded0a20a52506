"""DuckDB expressions that restate the cleansing rules, for the DuckDB statements of each result.

These statements run on DuckDB over the raw extracts registered as views
under their table names. ``trim(x, ' ')`` removes spaces only, as Spark's
``trim`` does, and every pattern is anchored at both ends.
"""

from __future__ import annotations


def unsigned_id(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({x}, ' '), '^[0-9]+$') "
        f"THEN TRY_CAST(trim({x}, ' ') AS BIGINT) END"
    )


def whole_number(x: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({x}, ' '), '^-?[0-9]+$') "
        f"THEN TRY_CAST(trim({x}, ' ') AS BIGINT) END"
    )


def iso_date(x: str) -> str:
    head = f"substring(trim({x}, ' '), 1, 10)"
    return (
        f"CASE WHEN regexp_matches({head}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({head}, '%Y-%m-%d') AS DATE) END"
    )


def exact_iso_date(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"
    )


def compact_date(x: str, trim_leading: bool = False) -> str:
    t = f"trim({x}, ' ')" if trim_leading else f"rtrim({x}, ' ')"
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{8}}$') "
        f"THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END"
    )


def strip_cr(x: str) -> str:
    return f"regexp_replace({x}, '\\r *$', '')"
