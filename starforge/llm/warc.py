"""WARC archives as a Spark data source: ``spark.read.format("warc").load(folder)``.

A partition is a set of whole files. Of each record only the headers are
decompressed at first; filters on record type and other header fields are
decided on them, and the payloads of other records are never decompressed.
Archives written here store each record's compressed length in its gzip header,
so the reader jumps over them; archives from elsewhere are read in sequence.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualNullSafe, EqualTo, Filter, In, InputPartition, IsNotNull,
    IsNull, Not, StringContains, StringEndsWith, StringStartsWith, WriterCommitMessage,
)

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
# Header of each text column.
_HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
_PARTITION_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20


def register(spark: SparkSession) -> None:
    """Make the ``warc`` format known to the session and let filters reach it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _store(path: str) -> tuple[pa.fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return pa.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pa.fs.FileSystem.from_uri(path)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("WARC archives are only added to; use mode('append') and a new folder")
        return WarcWriter(self.options["path"])


@dataclass
class Files(InputPartition):
    paths: list[str] = field(default_factory=list)
    size: int = 0

    def __post_init__(self) -> None:
        super().__init__(self.paths)


class WarcReader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self.path = path
        self.tests: list[Callable[[dict], bool]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            test = _header_test(f)
            if test is None:
                yield f
            else:
                self.tests.append(test)

    def partitions(self) -> list[Files]:
        """Small files together, up to 128 MB a partition, the largest first."""
        store, root = _store(self.path)
        found = store.get_file_info(pa.fs.FileSelector(root)) if store.get_file_info(root).type == pa.fs.FileType.Directory else [store.get_file_info(root)]
        plan: list[Files] = []
        for info in sorted(found, key=lambda i: (-i.size if i.size else 0, i.path)):
            if info.type == pa.fs.FileType.File and info.path.endswith((".warc", ".warc.gz")):
                if not plan or plan[-1].size + info.size > _PARTITION_BYTES:
                    plan.append(Files())
                plan[-1].paths.append(info.path)
                plan[-1].size += info.size
        return plan or [Files()]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, rows, held = _store(self.path)[0], [], 0
        schema = pa.schema([(n, pa.string()) for n in _HEADERS] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for head, block in _records(file, path.endswith(".gz")):
                    row = {name: head.get(key.lower()) for name, key in _HEADERS.items()}
                    if all(test(row) for test in self.tests):
                        row["payload_bytes"], row["payload"] = _payload(row["record_type"], block())
                        rows.append(row)
                        held += len(row["payload"] or b"")
                        if held > _BATCH_BYTES or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


def _header_test(f: Filter) -> Callable[[dict], bool] | None:
    """The filter as a test of a record's header columns, or None if it needs anything else."""
    if isinstance(f, Not):
        if isinstance(f.child, (EqualTo, In)) and (test := _header_test(f.child)):
            name = f.child.attribute[0]
            return lambda row: row[name] is not None and not test(row)
        return None
    name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
    if name not in _HEADERS:
        return None
    value = getattr(f, "value", None)
    tests = {
        EqualTo: lambda x: x is not None and x == value,
        EqualNullSafe: lambda x: x == value,
        In: lambda x: x is not None and x in value,
        IsNull: lambda x: x is None,
        IsNotNull: lambda x: x is not None,
        StringStartsWith: lambda x: x is not None and x.startswith(value),
        StringEndsWith: lambda x: x is not None and x.endswith(value),
        StringContains: lambda x: x is not None and value in x,
    }
    test = tests.get(type(f))
    return test and (lambda row: test(row[name]))


def _records(file: pa.NativeFile, zipped: bool) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Each record's headers, with lower-case names, and a function that gets its block."""
    start = file.read(28) if zipped else b""
    file.seek(0)
    if _skip_length(start) is None:
        stream = gzip.GzipFile(fileobj=file) if zipped else io.BufferedReader(file)
        yield from _sequential(stream)
        return
    while len(start := file.read(28)) == 28:
        size = _skip_length(start)
        if size is None:
            raise ValueError("a record lacks the length that the file's first record has")
        member = file.read(size - 28)
        unzip = zlib.decompressobj(-15)
        text = unzip.decompress(member[:-8], 4096)
        while b"\r\n\r\n" not in text:
            text += unzip.decompress(unzip.unconsumed_tail, 4096)
        head, rest = text.split(b"\r\n\r\n", 1)
        headers = _parse(head)
        yield headers, lambda: (rest + unzip.decompress(unzip.unconsumed_tail))[: int(headers["content-length"])]


def _skip_length(start: bytes) -> int | None:
    """The length of a gzip member that states it in the field ``sl``, 28 bytes of header included."""
    return struct.unpack("<I", start[16:20])[0] if len(start) == 28 and start[3] & 4 and start[12:14] == b"sl" else None


def _sequential(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    while line := stream.readline():
        if not line.strip():
            continue
        lines = [line]
        while (line := stream.readline()).strip():
            lines.append(line)
        headers = _parse(b"".join(lines))
        left = int(headers["content-length"])
        taken: list[bytes] = []

        def block() -> bytes:
            taken.append(stream.read(left))
            return taken[0]

        yield headers, block
        while not taken and left:
            skipped = len(stream.read(min(left, 1 << 20)))
            left = left - skipped if skipped else 0


def _parse(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode(errors="replace").splitlines()[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _payload(record_type: str | None, block: bytes) -> tuple[int, bytes | None]:
    """Length and bytes of what an HTTP record carries; a revisit states the length only."""
    if record_type not in ("response", "revisit") or not block.startswith(b"HTTP/"):
        return len(block), block
    head, _, body = block.partition(b"\r\n\r\n")
    if record_type == "response":
        return len(body), body
    return int(_parse(head).get("content-length", 0)), None


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """Writes one archive for each task; it gets its final name when the whole job has succeeded."""

    def __init__(self, path: str) -> None:
        self.path = path
        self.date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, root = _store(self.path)
        store.create_dir(root, recursive=True)
        path = f"{root}/part-{uuid.uuid4().hex}.warc.gz.unfinished"
        with store.open_output_stream(path, compression=None) as file:
            for batch in batches:
                for row in range(batch.num_rows):
                    file.write(_member(_record({n: batch.column(n)[row].as_py() for n in batch.schema.names}, self.date)))
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        for message in filter(None, messages):
            _store(self.path)[0].move(message.path, message.path.removesuffix(".unfinished"))

    def abort(self, messages: list[Written | None]) -> None:
        for message in filter(None, messages):
            _store(self.path)[0].delete_file(message.path)


def _record(row: dict, date: str) -> bytes:
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    fields = {key: row[name] for name, key in _HEADERS.items()} | {"WARC-Date": date, "Content-Type": "application/http; msgtype=response"}
    if row["record_type"] == "revisit":
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = [f"{key}: {' '.join(value.split())}" for key, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(http) + len(payload)}"])
    return head.encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """A gzip member with the extra field ``sl``: compressed and plain length, and 4 bytes that are free."""
    zipper = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = zipper.compress(record) + zipper.flush()
    extra = b"sl" + struct.pack("<HIII", 12, 28 + len(body) + 8, len(record) & 0xFFFFFFFF, 0)
    return b"\x1f\x8b\x08\x04" + bytes(5) + b"\xff" + struct.pack("<H", len(extra)) + extra + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
