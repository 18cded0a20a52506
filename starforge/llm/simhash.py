"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Every pair of distinct fingerprints within the radius is found. They are laid
out in tiles: with a radius of ``r`` bits, two fingerprints agree on at least
one of ``r + 1`` blocks of bits, so only tiles of an equal block meet, and of
those only tiles whose population counts differ by ``r`` or less. Two tiles
are compared in full with an exclusive-or and a bit count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.graph import connected_components
from starforge.session import materialize

# Most fingerprints of a tile; larger sets of equal block and population count are cut up.
TILE_ROWS = 1024
# Fingerprint pairs compared at once in a task.
_PAIRS_AT_ONCE = 1 << 19


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text as a signed number.

    Words are what ASCII white space separates, with A to Z lower-cased. Each
    run of ``shingle_words`` words, repeats included, is hashed with XXH64
    (seed 42); a bit is set if it is set in over half of the hashes. A text of
    fewer words has one shingle of all of them; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), 42) for run in runs], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        octets = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every row, from its whole text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["id", "fingerprint"])
            # Batches of long texts would otherwise stay with the worker.
            del batch
            pa.default_memory_pool().release_unused()

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(hashed, f"id {source.schema['id'].dataType.simpleString()}, fingerprint bigint")


def similar_fingerprints(prints: DataFrame, radius: int = 2, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``fingerprint`` within ``radius`` bits of each other.

    The links keep every connection, but not every pair: of a set of tiles
    compared at once, each fingerprint is linked to the smallest one that it
    reaches, so a large group of similar values gives few rows.
    """
    blocks = radius + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    keys = [
        F.struct(
            F.lit(i).alias("block"),
            F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1).alias("bits"),
        )
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    routed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select(
        "fingerprint", "key.block", "key.bits"
    )
    shared = routed.groupBy("block", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    part = F.pmod(F.xxhash64("fingerprint"), F.ceil(F.col("n") / tile_rows))
    tiles = (
        routed.join(shared, ["block", "bits"])
        .groupBy("block", "bits", F.bit_count("fingerprint").alias("ones"), part.alias("part"))
        .agg(F.collect_list("fingerprint").alias("tile"))
    )
    tiles = materialize(tiles, "fingerprint-tiles")
    a, b = tiles.alias("a"), tiles.alias("b")
    near = F.col("b.ones").between(F.col("a.ones"), F.col("a.ones") + radius)
    ordered = (F.col("a.ones") < F.col("b.ones")) | (F.col("a.part") < F.col("b.part"))
    itself = (F.col("a.ones") == F.col("b.ones")) & (F.col("a.part") == F.col("b.part")) & (F.size("a.tile") > 1)
    same_key = (F.col("a.block") == F.col("b.block")) & (F.col("a.bits") == F.col("b.bits"))
    pairs = a.join(b, same_key & near & (ordered | itself)).select(F.col("a.tile").alias("a"), F.col("b.tile").alias("b"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in _close_pairs(batch.column(0), batch.column(1), radius):
                node, root = spanning_links(left, right)
                yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(root)], ["a", "b"])

    return pairs.mapInArrow(compared, "a bigint, b bigint").distinct()


def _close_pairs(a: pa.ListArray, b: pa.ListArray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Values of tiles ``a[i]`` and ``b[i]`` within ``radius`` bits, for runs of rows of bounded work."""
    a_at, b_at = (np.asarray(x.offsets, np.int64) for x in (a, b))
    a_values, b_values = (x.values.to_numpy(zero_copy_only=False) for x in (a, b))
    widths = np.diff(b_at)
    work = np.concatenate([[0], np.cumsum(np.diff(a_at) * widths)])
    row = 0
    while row < len(widths):
        end = max(row + 1, int(np.searchsorted(work, work[row] + _PAIRS_AT_ONCE, "right")) - 1)
        # One entry for each value of a's tiles, repeated for each value of the tile beside it.
        width = np.repeat(widths[row:end], np.diff(a_at[row : end + 1]))
        left = np.repeat(np.arange(a_at[row], a_at[end]), width)
        first = np.repeat(np.cumsum(width) - width, width)
        right = np.arange(len(left)) - first + np.repeat(np.repeat(b_at[row:end], np.diff(a_at[row : end + 1])), width)
        close = np.bitwise_count((a_values[left] ^ b_values[right]).view(np.uint64)) <= radius
        yield a_values[left[close]], b_values[right[close]]
        row = end


def spanning_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of each value to the smallest one that it reaches by the given links, itself left out."""
    values, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[a], root[b])
        lowered = root.copy()
        np.minimum.at(lowered, root[a], low)
        np.minimum.at(lowered, root[b], low)
        lowered = lowered[lowered]
        if np.array_equal(lowered, root):
            break
        root = lowered
    other = root != np.arange(len(values))
    return values[other], values[root[other]]


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """One row ``(id, fingerprint, component)`` per document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component`` is the smallest id that a document reaches by links, its own
    included. A NULL text counts as empty; all texts without words share one
    fingerprint. A row without an id belongs to the group of its text but never
    names it, rows that repeat an id each get a result, and no other column is
    read.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    # Copies meet here, so only distinct fingerprints are compared.
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = connected_components(similar_fingerprints(firsts, radius), "a", "b")
    groups = firsts.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group")
    )
    names = groups.groupBy("group").agg(F.min("first_id").alias("component"))
    return prints.join(groups.join(names, "group").select("fingerprint", "component"), "fingerprint").select(
        "id", "fingerprint", "component"
    )


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` without near duplicates: of each group exactly one row stays, one of the smallest id.

    Every row is judged by its own text, also if others share its id. Rows
    without an id come last, so such a row stays only if its whole group has
    none. All columns stay.
    """
    ids = docs.groupBy(F.col(id_col).alias("id")).count()
    if ids.where("count > 1 OR id IS NULL").isEmpty():
        groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, radius)
        extra = groups.where(F.col("id") != F.col("component")).select(F.col("id").alias(id_col))
        return docs.join(extra, id_col, "left_anti").select(docs.columns)
    # Written once, so that each row keeps its number.
    rows = materialize(docs.select(F.struct("*").alias("row")), "rows").withColumn("number", F.monotonically_increasing_id())
    own_id = F.col("row").getField(id_col)
    keys = F.struct(own_id.isNull().alias("unnamed"), own_id.alias("id"), "number")
    groups = near_duplicate_groups(rows.select(keys.alias("key"), F.col("row").getField(text_col).alias("text")), "key", "text", shingle_words, radius)
    kept = groups.where(F.col("id.number") == F.col("component.number")).select("id.number")
    return rows.join(kept, "number", "left_semi").select("row.*")
