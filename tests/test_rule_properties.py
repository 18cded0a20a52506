"""Column rules against plain-Python statements of the same rules, on generated values."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.functions import derive_unit_price, parse_compact_date, parse_iso_date, parse_whole_number, repair_sales_amount

INT64 = (-(2**63), 2**63 - 1)


def py_whole(x):
    if x is None:
        return None
    t = x.strip(" ")
    if re.fullmatch(r"-?[0-9]+", t) is None:
        return None
    v = int(t)
    return v if INT64[0] <= v <= INT64[1] else None


def py_compact(x):
    if x is None:
        return None
    t = x.rstrip(" ")
    if re.fullmatch(r"[0-9]{8}", t) is None:
        return None
    try:
        return dt.date(int(t[:4]), int(t[4:6]), int(t[6:]))
    except ValueError:
        return None


def py_iso(x):
    if x is None:
        return None
    t = x.strip(" ")[:10]
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t) is None:
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


def mul(a, b):
    if a is None or b is None:
        return None
    v = a * b
    return v if INT64[0] <= v <= INT64[1] else None


def py_repair(s, q, p):
    ap = None if p is None else (abs(p) if abs(p) <= INT64[1] else None)
    expected = mul(q, ap)
    bad = s is None or s <= 0 or (expected is not None and s != expected)
    sales = expected if bad else s
    if p is None or p <= 0:
        if s is None or q is None or q == 0:
            price = None
        else:
            price = abs(s) // abs(q) * (1 if (s >= 0) == (q > 0) else -1)
            if not INT64[0] <= price <= INT64[1]:
                price = None
    else:
        price = p
    return sales, price


text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789- .\r", max_size=12),
    st.integers(min_value=-(2**64), max_value=2**64).map(str),
    st.dates(min_value=dt.date(1, 1, 1)).map(lambda d: d.strftime("%Y%m%d")),
    st.dates(min_value=dt.date(1, 1, 1)).map(lambda d: d.isoformat() + st_suffix(d)),
)


def st_suffix(d):
    return [" ", "", "\r", " 00:00:00", "x"][d.day % 5]


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(text, min_size=1, max_size=60))
def test_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = df.select(
        parse_whole_number(F.col("x")), parse_compact_date(F.col("x")), parse_iso_date(F.col("x"))
    ).collect()
    for v, row in zip(values, got):
        assert tuple(row) == (py_whole(v), py_compact(v), py_iso(v)), v


small = st.one_of(st.none(), st.integers(min_value=-1000, max_value=1000))


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(small, small, small), min_size=1, max_size=60))
def test_measure_repair_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "s bigint, q bigint, p bigint")
    got = df.select(
        repair_sales_amount(F.col("s"), F.col("q"), F.col("p")), derive_unit_price(F.col("s"), F.col("q"), F.col("p"))
    ).collect()
    for r, row in zip(rows, got):
        assert tuple(row) == py_repair(*r), r
