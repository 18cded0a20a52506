"""Large CSV files read by many tasks give the rows of a single reader."""

import os
import random
import tempfile

import pytest

from starforge.schemas import raw_schema
from starforge.sources.csv_extracts import read_csv_extract, write_csv_extract

SHARE = "spark.sql.files.maxPartitionBytes"


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def small_shares(spark):
    before = spark.conf.get(SHARE)
    spark.conf.set(SHARE, "700")
    yield
    spark.conf.set(SHARE, before)


def made_up_rows(n):
    """Made-up locations whose fields hold line breaks, quotes, commas and spaces; some fields span several tasks' shares."""
    rng = random.Random(7)
    parts = ["DE", "\n", '"', ",", " ", "\r", "Zürich", "\n\n", '""', "a,b\n"]
    rows = []
    for i in range(n):
        country = "".join(rng.choices(parts, k=rng.randint(0, 6)))
        if i % 97 == 5:
            country = "line\n" * 500
        rows.append((f"CK-{i}", country or None))
    return rows


def test_many_tasks_read_what_one_reads(spark, work, small_shares):
    rows = made_up_rows(600)
    path = os.path.join(work, "loc")
    write_csv_extract(spark.createDataFrame(rows, raw_schema("erp_loc_a101")).repartition(3), path)
    read = read_csv_extract(spark, path, "erp_loc_a101")
    assert read.rdd.getNumPartitions() > 10
    assert read.schema == raw_schema("erp_loc_a101")
    assert sorted(map(tuple, read.collect()), key=str) == sorted(rows, key=str)


def test_lines_without_breaks_blank_lines_and_no_last_line_end(spark, work, small_shares):
    path = os.path.join(work, "loc.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("cid,cntry\n" + "\n".join(f"CK-{i},DE\r\n" if i % 10 == 0 else f"CK-{i}," for i in range(500)))
    read = read_csv_extract(spark, path, "erp_loc_a101")
    expected = [(f"CK-{i}", "DE\r" if i % 10 == 0 else None) for i in range(500)]
    assert sorted(map(tuple, read.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("text", ["cid,country\n" + "CK-1,DE\n" * 200, "cid,cntry\n" + "CK-1,DE\n" * 200 + "CK-2,DE,extra\n"])
def test_wrong_headers_and_field_counts_fail(spark, work, small_shares, text):
    path = os.path.join(work, "bad.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    with pytest.raises(Exception, match="header|MALFORMED|malformed"):
        read_csv_extract(spark, path, "erp_loc_a101").collect()
