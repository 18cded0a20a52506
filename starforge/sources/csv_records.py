"""Records of large CSV files, read in parallel although fields may hold line breaks.

A task that starts in the middle of a file can't see whether it starts inside a
quoted field. So the quotes of every part of a file are counted first: a part
starts inside a field exactly if an odd number of quotes lies before it. Each
task then joins the lines of its part to records. A record that runs over the
end of a part comes in pieces, which are put together afterwards.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PIECES = "record string, path string, start long, whole boolean, opens boolean"


def read_records(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """One row (``record``) per record of the CSV files at ``path``; header lines are checked and left out.

    Files are UTF-8 with LF line ends, and every quote belongs to a quoted
    field. Empty lines between records are no records.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start")
    )
    inside = _parts_starting_inside_a_field(lines)
    pieces = lines.mapInArrow(_joiner(inside, header), _PIECES)
    whole = pieces.where("whole").select("record")
    # Without a record that crosses parts, the files need not be read again for the pieces.
    return whole.unionByName(_put_together(pieces.where("NOT whole"))) if inside else whole


def _parts_starting_inside_a_field(lines: DataFrame) -> set[tuple[str, int]]:
    """File parts with an odd number of quotes before them: at most one entry per part that Spark plans."""
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("path", "start").agg(quotes).withColumn("before", F.sum("quotes").over(before))
    return {(r.path, r.start) for r in parts.where(F.col("before") % 2 == 1).select("path", "start").collect()}


def _joiner(inside: set[tuple[str, int]], header: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, continued, expect_header = None, [], False, False
        for batch in batches:
            for lines, here in _by_part(batch):
                if here != part:
                    if held:
                        yield _rows(["\n".join(held)], part, False, not continued)
                    # The first record of a part may have begun in an earlier one.
                    part, held, continued, expect_header = here, [], here in inside, here[1] == 0
                odd = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False) % 2
                open_after = (np.cumsum(odd) + (bool(held) or continued)) % 2 == 1
                ends = np.flatnonzero(~open_after)
                texts = lines.to_pylist()
                records, begin = [], 0
                for end in ends.tolist():
                    record = "\n".join([*held, *texts[begin : end + 1]])
                    held, begin = [], end + 1
                    if continued:
                        yield _rows([record], part, False, False)
                        continued = False
                    elif expect_header:
                        _check_header(record, header, part[0])
                        expect_header = False
                    elif record:
                        records.append(record)
                held.extend(texts[begin:])
                yield _rows(records, part, True, False)
        if held:
            yield _rows(["\n".join(held)], part, False, not continued)

    return join


def _by_part(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, tuple[str, int]]]:
    """The lines of a batch, split where another part of a file begins."""
    lines, paths, starts = batch.columns
    if not len(lines):
        return
    path_changes = pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False)
    changes = path_changes | (np.diff(starts.to_numpy(zero_copy_only=False)) != 0)
    edges = [0, *(np.flatnonzero(changes) + 1).tolist(), len(lines)]
    for begin, end in zip(edges, edges[1:]):
        yield lines[begin:end], (paths[begin].as_py(), starts[begin].as_py())


def _rows(records: list[str], part: tuple[str, int], whole: bool, opens: bool) -> pa.RecordBatch:
    n = len(records)
    columns = [pa.array(records, pa.string()), pa.array([part[0]] * n, pa.string()), pa.array([part[1]] * n, pa.int64())]
    flags = [pa.array([whole] * n, pa.bool_()), pa.array([opens] * n, pa.bool_())]
    return pa.RecordBatch.from_arrays(columns + flags, ["record", "path", "start", "whole", "opens"])


def _check_header(record: str, header: list[str], path: str) -> None:
    found = next(csv.reader([record]), [])
    if [name.lower() for name in found] != [name.lower() for name in header]:
        raise ValueError(f"the header of {path} is {found}, not {header}")


def _put_together(pieces: DataFrame) -> DataFrame:
    """Records made of their pieces: one that opens a record and those of later parts up to the next such piece."""
    order = Window.partitionBy("path").orderBy("start", "opens")
    numbered = pieces.withColumn("number", F.sum(F.col("opens").cast("int")).over(order))
    grouped = numbered.groupBy("path", "number").agg(F.sort_array(F.collect_list(F.struct("start", "record"))).alias("pieces"))
    return grouped.select(F.array_join("pieces.record", "\n").alias("record"))
