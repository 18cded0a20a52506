"""Distributed ordering operators against plain windows, including a hot key."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.operators import distinct
from starforge.operators.neighbors import shift_within_keys
from starforge.operators.positions import position_rows
from starforge.operators.running import running_sum
from starforge.operators.surrogate import assign_surrogate_key


def _hot_rows(spark):
    # Made-up versions: key 'HOT' holds most rows, some starts missing, others spread over keys.
    rows = [("HOT", i % 97 if i % 13 else None, i) for i in range(3000)]
    rows += [(f"K{i % 40}", i % 11, 10_000 + i) for i in range(400)]
    rows += [(None, i, 20_000 + i) for i in range(5)]
    return spark.createDataFrame(rows, "k string, start int, id int").repartition(7)


def test_shift_matches_lead_and_lag(spark):
    df = _hot_rows(spark)
    order = [F.col("start").asc_nulls_first(), F.col("id").asc()]
    w = Window.partitionBy("k").orderBy(*order)
    for step, fn in ((1, F.lead), (-1, F.lag)):
        want = sorted(map(tuple, df.select("k", "start", "id", fn("start").over(w).alias("n")).collect()), key=str)
        got = sorted(map(tuple, shift_within_keys(df, ["k"], order, "start", "n", step).collect()), key=str)
        assert got == want


def test_hot_key_spans_partitions(spark):
    # Adaptive execution would merge these few rows into one partition; keep the 8 range partitions.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        df = _hot_rows(spark)
        positioned = position_rows(df, [F.col("k").asc_nulls_first(), F.col("start"), F.col("id")], "test")
        parts = positioned.where(F.col("k") == "HOT").select("__part").distinct().count()
        order = [F.col("start").asc_nulls_first(), F.col("id").asc()]
        w = Window.partitionBy("k").orderBy(*order)
        want = sorted(map(tuple, df.select("k", "start", "id", F.lead("start").over(w).alias("n")).collect()), key=str)
        got = sorted(map(tuple, shift_within_keys(df, ["k"], order, "start", "n", 1).collect()), key=str)
    finally:
        spark.conf.set(key, "true")
    assert parts > 1
    assert got == want


def test_copies_of_one_row_span_partitions(spark):
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        # Half of all rows are one row.
        df = spark.range(8000).select(F.when(F.col("id") < 4000, 7).otherwise(F.col("id")).alias("k"), F.lit(1).alias("start"))
        positioned = position_rows(df, [F.col("k"), F.col("start")], "test")
        sizes = [r["count"] for r in positioned.where("k = 7").groupBy("__part").count().collect()]
        numbers = [tuple(r) for r in assign_surrogate_key(df, [F.col("k")], "n").orderBy("n").select("n", "k").collect()]
        following = shift_within_keys(df, ["k"], [F.col("start")], "start", "next").where("next IS NOT NULL").count()
    finally:
        spark.conf.set(key, "true")
    assert len(sizes) > 1 and max(sizes) < 3000
    assert numbers == [(i + 1, 7 if i < 4000 else i) for i in range(8000)]
    assert following == 3999


def test_surrogate_keys_and_running_sum_match_windows(spark):
    df = _hot_rows(spark)
    order = [F.col("k").asc_nulls_first(), F.col("start").asc_nulls_first(), F.col("id").asc()]
    w = Window.orderBy(*order)
    want = sorted(
        map(tuple, df.select("k", "start", "id", F.row_number().over(w).cast("bigint").alias("n"),
                             F.sum("id").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s")).collect()),
        key=str,
    )
    keyed = assign_surrogate_key(df, order, "n")
    summed = running_sum(keyed, order, "id", "s")
    got = sorted(map(tuple, summed.select("k", "start", "id", "n", "s").collect()), key=str)
    assert got == want


def test_table_helpers(spark):
    import datetime as dt

    from starforge.functions import fill_missing, null_after
    from starforge.operators.checks import check_primary_key, check_unique_grain, distinct_values
    from starforge.operators.table_ops import add_load_timestamp, drop_null_keys, sort_report, trim_columns

    # Made-up rows with repeats, NULLs and padded text.
    df = spark.createDataFrame(
        [(1, " a ", 5), (1, "b", None), (2, "c", -3), (None, " d", 7)], "k int, s string, v int"
    )
    assert [r.s for r in sort_report(trim_columns(df, ["s"]), [F.col("s")]).collect()] == ["a", "b", "c", "d"]
    assert sorted(r.k for r in drop_null_keys(df, ["k"]).collect()) == [1, 1, 2]
    assert sorted((r.k, r.row_count) for r in check_primary_key(df, ["k"]).collect() if r.k) == [(1, 2)]
    assert check_primary_key(df, ["k"]).where("k IS NULL").count() == 1
    assert [(r.k, r.row_count) for r in check_unique_grain(df, ["k"]).collect()] == [(1, 2)]
    assert distinct_values(df, F.col("k")).count() == 3
    filled = df.select(fill_missing(F.col("v"), 0).alias("v")).collect()
    assert sorted(r.v for r in filled) == [-3, 0, 5, 7]
    dates = spark.createDataFrame([(dt.date(2027, 1, 2),), (dt.date(1900, 1, 1),)], "d date")
    kept = [r[0] for r in dates.select(null_after(F.col("d"), F.lit("2027-01-01").cast("date"))).collect()]
    assert kept == [None, dt.date(1900, 1, 1)]
    stamped = add_load_timestamp(df, dt.datetime(2027, 1, 1))
    assert dict(stamped.dtypes)["dwh_create_date"] == "timestamp_ntz"


def test_different_values_are_counted_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 50)
    # Made-up rows with missing groups, values and measures.
    rows = [(i % 3 or None, str(i % 17) if i % 5 else None, i % 11 if i % 7 else None, i if i % 4 else None) for i in range(600)]
    df = spark.createDataFrame(rows, "g int, a string, b bigint, total bigint")
    want = df.groupBy("g").agg(F.countDistinct("a"), F.countDistinct("b"), F.sum("total")).collect()
    for small in (True, False):
        got = distinct.count_different(df, ["g"], {"a": "a", "b": "b"}, {"total": F.sum("total")}, 600, small)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want), key=str)
