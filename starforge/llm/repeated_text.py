"""Passages that occur earlier in the corpus, found by refining buckets of suffixes.

A string of ``WINDOW`` bytes repeats if it also starts earlier. Sorting every
suffix of a corpus to see that would shuffle many times its size, so the
distributed part sorts few of them: of each window it takes the suffix whose
first ``GRAM`` bytes hash lowest, which is the same one wherever the window
occurs. These suffixes are range-partitioned by bucket (their first bytes) and
by all the text that windows around them can touch. Where that text is equal,
all later occurrences are repeats. Only the first occurrence of each different
text in a shared bucket is looked at in full: there the buckets of short
strings are refined by the buckets at later offsets until they tell apart
whole windows. Buckets too large for one task are not gathered: their windows
are hashed, and each hash's earliest place is an aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.surrogate import assign_surrogate_key
from starforge.session import materialize

WINDOW = 100
GRAM = 24
# How far before a chosen suffix a window that chose it can start.
_REACH = WINDOW - GRAM
# Bytes of text hashed at once.
_CHUNK = 1 << 19
# Surroundings compared in one group; the windows of buckets with more are hashed instead.
GROUP_ROWS = 8192
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` (24) bytes from each position on."""
    codes = _BYTE_CODES[data]
    by_size = {1: codes}
    for size in (1, 2, 4, 8):
        half = by_size[size]
        by_size[2 * size] = half[:-size] * (_MIX + np.uint64(2 * size)) + half[size:]
    last = by_size[8][16:]
    hashes = by_size[16][: len(last)] * (_MIX + np.uint64(24)) + last
    return (hashes ^ (hashes >> np.uint64(31))) * _MIX


def chosen_suffixes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions chosen by any window of the texts between ``bounds`` in ``data``, and their hashes."""
    hashes = _gram_hashes(data)
    lowest = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= _REACH + 1:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    rest = _REACH + 1 - width
    lowest = np.minimum(lowest[: len(lowest) - rest], lowest[rest:])
    whole = np.zeros(len(data) + 1, np.int32)
    has_window = np.diff(bounds) >= WINDOW
    np.add.at(whole, bounds[:-1][has_window], 1)
    np.add.at(whole, bounds[1:][has_window] - WINDOW + 1, -1)
    at = (lowest[np.cumsum(whole)[: len(lowest)] > 0] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    at = at[np.concatenate([[True], at[1:] != at[:-1]])] if len(at) else at
    return at, hashes[at].view(np.int64)


def _suffix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py().encode() for text in batch.column(1)]
        sizes = np.array([len(t) for t in texts], np.int64)
        first = 0
        while first < len(texts):
            end = first + 1
            total = sizes[first]
            while end < len(texts) and total + sizes[end] <= _CHUNK:
                total += sizes[end]
                end += 1
            data = b"".join(texts[first:end])
            bounds = np.concatenate([[0], np.cumsum(sizes[first:end])])
            at, gram = chosen_suffixes(np.frombuffer(data, np.uint8), bounds)
            row = np.searchsorted(bounds, at, "right") - 1
            start, stop = np.maximum(at - _REACH, bounds[row]), np.minimum(at + WINDOW, bounds[row + 1])
            digest, left = xxhash.xxh3_64_intdigest, at - start
            around = [digest(data[a:b], n) for a, b, n in zip(start.tolist(), stop.tolist(), left.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row + first)),
                    pa.array(sizes[row + first].astype(np.int32)),
                    pa.array((at - bounds[row]).astype(np.int32)),
                    pa.array(gram),
                    pa.array(np.array(around, np.uint64).view(np.int64)),
                ],
                ["id", "size", "at", "gram", "around"],
            )
            first = end


def _sorted_into_kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one range of the sorted suffixes, those that matter: ``repeated`` ones and others to compare in full.

    The first and last bucket may go on in the neighbouring ranges, so their
    first rows are always compared in full; nothing else crosses a border.
    """
    whole = [batch for batch in batches if batch.num_rows]
    if not whole:
        return
    table = pa.Table.from_batches(whole).combine_chunks()
    gram, around, size, at = (table[c].to_numpy() for c in ("gram", "around", "size", "at"))
    ids = table["id"].to_numpy()
    new_gram = np.concatenate([[True], gram[1:] != gram[:-1]])
    new_text = new_gram | np.concatenate([[True], around[1:] != around[:-1]])
    first = np.maximum.accumulate(np.where(new_text, np.arange(len(gram)), 0))
    repeated = (at != at[first]) | (size != size[first]) | (ids != ids[first])
    bucket = np.cumsum(new_gram) - 1
    texts = np.bincount(bucket[new_text])
    shared = texts > 1
    shared[[0, -1]] = True
    wanted = np.flatnonzero(repeated | (new_text & shared[bucket]))
    for start in range(0, len(wanted), 1 << 16):
        rows = wanted[start : start + (1 << 16)]
        yield pa.RecordBatch.from_arrays(
            [*(table[c].combine_chunks().take(pa.array(rows)) for c in ("id", "size", "at", "gram")), pa.array(repeated[rows])],
            ["id", "size", "at", "gram", "repeated"],
        )


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each listed suffix."""
    for batch in batches:
        rows, ats, grams, texts = [], [], [], []
        for row, (text, found) in enumerate(zip(batch.column(1), batch.column(2))):
            data = text.as_py().encode()
            for x in found.as_py():
                rows.append(row)
                ats.append(x["at"])
                grams.append(x["gram"])
                texts.append(data[max(0, x["at"] - _REACH) : x["at"] + WINDOW])
            if row == batch.num_rows - 1 or len(rows) >= 1 << 14:
                taken = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(taken), batch.column(3).take(taken), pa.array(ats, pa.int32()), pa.array(grams, pa.int64()), pa.array(texts, pa.binary())],
                    ["id", "size", "at", "gram", "around"],
                )
                rows, ats, grams, texts = [], [], [], []


def _choosing_windows(around: bytes, left: int) -> range:
    """Starts of the windows in ``around`` that choose the suffix at ``left``; every window chooses one."""
    ranks = _gram_hashes(np.frombuffer(around, np.uint8)) >> np.uint64(32)
    before, after = np.flatnonzero(ranks[:left] <= ranks[left]), np.flatnonzero(ranks[left + 1 :] < ranks[left])
    first = max(left - _REACH, int(before[-1]) + 1 if len(before) else 0)
    last = min(left, len(around) - WINDOW, left + int(after[0]) - _REACH if len(after) else left)
    return range(first, last + 1)


def _hashed_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place and hash of each window that chose one of the listed suffixes."""
    for batch in _surroundings(batches):
        rows, starts, hashes = [], [], []
        for row, (at, around) in enumerate(zip(batch.column(2).to_pylist(), batch.column(4).to_pylist())):
            left = min(at, _REACH)
            for i in _choosing_windows(around, left):
                rows.append(row)
                starts.append(at - left + i)
                hashes.append(xxhash.xxh3_128_digest(around[i : i + WINDOW]))
            if row == batch.num_rows - 1 or len(rows) >= 1 << 16:
                taken = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(taken), batch.column(1).take(taken), pa.array(starts, pa.int32()), pa.array(hashes, pa.binary())],
                    ["id", "size", "start", "window"],
                )
                rows, starts, hashes = [], [], []


def window_buckets(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Those of ``starts`` whose windows occur twice or more in ``data``, with equal numbers for equal windows.

    Positions begin in the bucket of their first ``GRAM`` bytes. Buckets are
    refined by sorting on the pair of a position's bucket and the bucket at a
    later offset; the refined numbers serve the next step, and positions alone
    in their bucket leave.
    """
    grams = np.unique(_gram_hashes(data), return_inverse=True)[1].astype(np.uint64)
    bucket = grams[starts]
    for offset in (*range(GRAM, WINDOW - GRAM, GRAM), WINDOW - GRAM):
        pair = bucket << np.uint64(32) | grams[starts + offset]
        _, bucket, members = np.unique(pair, return_inverse=True, return_counts=True)
        several = members[bucket] > 1
        starts, bucket = starts[several], bucket[several].astype(np.uint64)
    return starts, bucket.astype(np.int64)


def _later_windows(group: pa.Table) -> pa.Table:
    """Ranges covered by windows of a group that also start earlier."""
    group = group.sort_by([("id", "ascending"), ("size", "ascending"), ("at", "ascending")]).combine_chunks()
    ids, size, at = (group[c].to_numpy() for c in ("id", "size", "at"))
    around = group["around"].to_pylist()
    lengths = np.array([len(a) for a in around], np.int64)
    begins = np.cumsum(lengths) - lengths
    counts = lengths - WINDOW + 1
    row = np.repeat(np.arange(len(around)), counts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = begins[row] + offset
    starts, bucket = window_buckets(np.frombuffer(b"".join(around), np.uint8), places)
    chosen = np.searchsorted(places, starts)
    row, offset = row[chosen], offset[chosen]
    document = np.cumsum(np.concatenate([[False], (ids[1:] != ids[:-1]) | (size[1:] != size[:-1])]))
    start = np.maximum(at[row] - _REACH, 0) + offset
    order = document[row] << 32 | start
    earliest = np.full(bucket.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, bucket, order)
    later = order > earliest[bucket]
    row, start = row[later], start[later]
    # Neighbouring windows of a row make one range.
    breaks = np.flatnonzero((np.diff(row) != 0) | (np.diff(start) != 1))
    heads, tails = np.concatenate([[0], breaks + 1]), np.concatenate([breaks, [len(row) - 1]])
    if not len(row):
        heads = tails = np.empty(0, np.int64)
    return pa.table(
        {
            "id": group["id"].take(pa.array(row[heads])),
            "size": pa.array(size[row[heads]], pa.int32()),
            "start": pa.array(start[heads], pa.int32()),
            "stop": pa.array(start[tails] + WINDOW, pa.int32()),
        }
    )


def _later_crowded_windows(suffixes: DataFrame, id_type: str) -> DataFrame:
    """Windows that chose one of the suffixes and also start earlier, found without gathering equal ones.

    The minimum combines before its shuffle, and the join only streams past it,
    so a window's occurrences can be spread over tasks.
    """
    windows = materialize(suffixes.mapInArrow(_hashed_windows, f"id {id_type}, size int, start int, window binary"), "crowded-windows")
    place = F.struct("id", "size", "start")
    earliest = windows.groupBy("window").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = windows.join(earliest.drop("n"), "window").where(place > F.col("earliest"))
    return later.select("id", "size", "start", (F.col("start") + WINDOW).alias("stop"))


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_rows: int = GROUP_ROWS) -> DataFrame:
    """``(id, size, ranges)``: the byte ranges of each text covered by windows that also start earlier.

    Earlier means in a row of a smaller id or further left in the same text.
    Ranges may overlap and touch. Only texts with a range have a row; ``size``
    is the text's length in bytes. See :func:`remove_repeats` for odd rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        F.col("id").isNotNull() & (F.octet_length("text") >= WINDOW)
    )
    order = ["gram", "around", "id", "size", "at"]
    found = materialize(
        texts.mapInArrow(_suffix_rows, f"id {id_type}, size int, at int, gram bigint, around bigint")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_sorted_into_kinds, f"id {id_type}, size int, at int, gram bigint, repeated boolean"),
        "shared-suffixes",
    )
    compare = found.where(~F.col("repeated"))
    per_gram = compare.groupBy("gram").agg(F.count(F.lit(1)).alias("n"))
    total, largest = per_gram.agg(F.sum("n"), F.max("n")).first()
    sized = texts.withColumn("size", F.octet_length("text"))

    def listed(suffixes: DataFrame) -> DataFrame:
        wanted = suffixes.groupBy("id", "size").agg(F.collect_list(F.struct("at", "gram")).alias("found"))
        return sized.join(wanted, ["id", "size"]).select("id", "text", "found", "size")

    crowded = None
    if (largest or 0) > group_rows:
        # Written first, so the planner knows that it is small and leaves the suffixes where they are.
        grams = materialize(per_gram.where(F.col("n") > group_rows).select("gram"), "crowded-buckets")
        crowded = _later_crowded_windows(listed(compare.join(grams, "gram", "left_semi")), id_type)
        compare = compare.join(grams, "gram", "left_anti")
    around = listed(compare).mapInArrow(_surroundings, f"id {id_type}, size int, at int, gram bigint, around binary")
    groups = (total or 0) // group_rows + 1
    later = around.groupBy(F.pmod(F.xxhash64("gram"), F.lit(groups)).alias("group")).applyInArrow(
        _later_windows, f"id {id_type}, size int, start int, stop int"
    )
    if crowded is not None:
        later = later.unionByName(crowded)
    whole = found.where("repeated").select(
        "id",
        "size",
        F.greatest(F.col("at") - _REACH, F.lit(0)).alias("start"),
        F.least(F.col("at") + WINDOW, "size").alias("stop"),
    )
    ranges = whole.unionByName(later)
    return ranges.groupBy("id", "size").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """Cut from each text every byte covered by a 100-byte string that also starts earlier.

    Returns ``(row, kept, n_bytes, removed)`` per document: ``row`` holds the
    columns of ``docs`` but the text, ``kept`` the bytes left in order, and
    ``removed`` the maximal removed ranges. With ``whole_characters``, a
    character that loses some of its bytes goes entirely, so ``kept`` is valid
    UTF-8.

    A NULL text counts as empty. A row without an id has no place in the order:
    it stays whole and makes nothing else a repeat. Rows that share their id
    and text count as one document and get the same ranges; different texts of
    one id are documents of their own, in the order of their digests.
    """
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"), F.col(text_col).alias("text"), F.octet_length(text_col).alias("size")
    ).withColumn("id", F.col("row").getField(id_col))
    rows = _tell_texts_apart(rows)
    ranges = repeated_ranges(rows.select("id", "text"), "id", "text")
    joined = rows.join(ranges, ["id", "size"], "left").select("row", "text", "ranges")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, ranges in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode()
                spans = _merged([(r["start"], r["stop"]) for r in ranges.as_py() or ()])
                edges = [0, *(edge for span in spans for edge in span), len(data)]
                left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                kept.append(left.decode(errors="ignore").encode() if whole_characters and spans else left)
                sizes.append(len(data))
                removed.append([{"start": a, "stop": b} for a, b in spans])
            span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            columns = [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, span)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "kept", "n_bytes", "removed"])

    row_type = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(cut, f"row {row_type}, kept binary, n_bytes bigint, removed array<struct<start:int,stop:int>>")


def _tell_texts_apart(rows: DataFrame) -> DataFrame:
    """``rows`` as they are if no id repeats, else with new ids in the order of the old ones, one for each text of an id."""
    if rows.where("id IS NOT NULL").groupBy("id").count().where("count > 1").isEmpty():
        return rows
    marked = rows.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    texts = marked.where("id IS NOT NULL").select("id", "digest").distinct()
    numbered = assign_surrogate_key(texts, [F.col("id"), F.col("digest")], "number")
    return marked.join(numbered, ["id", "digest"], "left").select("row", "text", "size", F.col("number").alias("id"))


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged
