"""Archives written and read back, filters on headers, and archives of other tools."""

import gzip
import hashlib

import pytest

from starforge.llm import queries, warc


@pytest.fixture
def pages(spark, tmp_path):
    long = "<p>é</p>" * 40
    rows = [(5, "http://a/5", long), (3, None, long), (9, "http://b/\r\nX: 1", long), (1, "u", None), (2, "u", ""), (4, "u", "short"), (6, "u", "short"), (7, "u", "y\r\n\r\n" * 90_000)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    return {r[0]: (r[2] or "").encode() for r in rows}


def test_round_trip_with_revisits(spark, tmp_path, pages):
    rows = {r.page_id: r for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in rows.items()} == {i: (len(p), hashlib.sha256(p).hexdigest()) for i, p in pages.items()}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {5: 3, 9: 3}


def test_filters_decide_on_headers(spark, tmp_path, pages, monkeypatch):
    warc.register(spark)
    records = queries.page_records(spark.read.parquet(f"{tmp_path}/pages.parquet"))
    records.write.format("warc").mode("append").save(f"{tmp_path}/out")
    read = spark.read.format("warc").load(f"{tmp_path}/out")
    assert read.where("record_type = 'revisit'").count() == 2
    assert read.where("record_type != 'revisit' AND target_uri LIKE 'u%' AND payload_bytes > 4").count() == 3
    reader = warc.WarcReader(f"{tmp_path}/out")
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit")])) == []
    opened = []
    monkeypatch.setattr(warc, "_payload", lambda kind, block: opened.append(kind) or (0, None))
    assert sum(b.num_rows for p in reader.partitions() for b in reader.read(p)) == 2
    assert opened == ["revisit", "revisit"]


@pytest.mark.parametrize("zipped", [False, True])
def test_archives_without_lengths(spark, tmp_path, zipped):
    # Made-up archive as other tools write it.
    record = lambda kind, body: f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <{kind}>\r\nContent-Length: {len(body)}\r\n\r\n{body}\r\n\r\n".encode()
    parts = [record("warcinfo", "software: x"), record("response", "HTTP/1.1 200 OK\r\nA: b\r\n\r\n<p>hello</p>"), record("metadata", "")]
    (tmp_path / ("x.warc.gz" if zipped else "x.warc")).write_bytes(b"".join(gzip.compress(p) if zipped else p for p in parts))
    warc.register(spark)
    rows = spark.read.format("warc").load(str(tmp_path)).collect()
    assert [(r.record_type, bytes(r.payload)) for r in rows] == [("warcinfo", b"software: x"), ("response", b"<p>hello</p>"), ("metadata", b"")]
