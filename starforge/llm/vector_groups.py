"""Near-duplicate vectors by an inverted multi-index.

Vectors are split in halves, each with a codebook of its own; the pairs of
nearest codes form a grid of cells. A vector is compared with all vectors of
the cells nearest to it, taken in order of distance for as far as is needed to
meet the target recall at the similarity that counts. Every candidate is then
verified by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.simhash import spanning_links
from starforge.operators.graph import connected_components
from starforge.session import materialize

# Vectors that the codebooks are fitted on, those with the lowest hashes.
SAMPLE_ROWS = 10_000
# Cells are made so many that one of them holds about this many vectors.
CELL_ROWS = 512
# Vectors compared at once on either side.
TILE_ROWS = 512


@dataclass
class MultiIndex:
    """Two codebooks, and how many cells of their grid to visit."""

    books: tuple[np.ndarray, np.ndarray]
    visits: int = 1

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """The first ``visits`` cells of each unit vector in order of distance, its own first.

        Of the codes in order of distance, the i-th and j-th can only make one
        of the first n cells if i times j is at most n, so only those pairs are
        ranked.
        """
        width = self.books[0].shape[1]
        padded = np.zeros((len(vectors), 2 * width))
        padded[:, : vectors.shape[1]] = vectors[:, : 2 * width]
        order, distance = [], []
        for half, book in zip((padded[:, :width], padded[:, width:]), self.books):
            away = (half**2).sum(1)[:, None] - 2 * half @ book.T + (book**2).sum(1)
            order.append(np.argsort(away, 1, kind="stable"))
            distance.append(np.take_along_axis(away, order[-1], 1))
        codes = len(self.books[0])
        pairs = np.array([(i, j) for i in range(min(codes, self.visits)) for j in range(min(codes, self.visits // (i + 1)))])
        total = distance[0][:, pairs[:, 0]] + distance[1][:, pairs[:, 1]]
        first = np.argsort(total, 1, kind="stable")[:, : self.visits]
        return np.take_along_axis(order[0][:, pairs[:, 0]] * codes + order[1][:, pairs[:, 1]], first, 1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safely for very large and small values."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _codebook(points: np.ndarray, codes: int, rng: np.random.Generator) -> np.ndarray:
    book = points[rng.choice(len(points), codes, replace=len(points) < codes)]
    for _ in range(12):
        nearest = np.argmin((book**2).sum(1) - 2 * points @ book.T, 1)
        sizes = np.bincount(nearest, minlength=codes)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, points)
        book = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], book)
    return book


def fit_index(sample: np.ndarray, codes: int, similarity: float, recall: float) -> MultiIndex:
    """Codebooks from unit vectors, and the visits that find neighbours at just ``similarity`` with ``recall``.

    The neighbours are made: each sample is turned by the angle that still
    counts in a random direction. Real neighbours are nearer, so they are found
    more often. A pair is found if either of the two visits the other's cell.
    """
    rng = np.random.default_rng(5)
    width = (sample.shape[1] + 1) // 2
    padded = np.zeros((len(sample), 2 * width))
    padded[:, : sample.shape[1]] = sample
    index = MultiIndex((_codebook(padded[:, :width], codes, rng), _codebook(padded[:, width:], codes, rng)), codes * codes)
    some = padded[:500]
    turn = rng.normal(size=some.shape)
    turn = turn - (turn * some).sum(1, keepdims=True) * some
    turned = similarity * some + np.sqrt(1 - similarity**2) * turn / np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
    there, back = index.nearest_cells(some), index.nearest_cells(turned)
    needed = np.minimum(np.argmax(there == back[:, :1], 1), np.argmax(back == there[:, :1], 1)) + 1
    index.visits = int(np.quantile(needed, recall, method="higher"))
    return index


def similar_vectors(vectors: DataFrame, similarity: float, recall: float = 0.99) -> DataFrame:
    """Links between the different vectors of a ``label`` with a cosine of ``similarity`` or more, summed up.

    ``vectors`` holds ``(id, label, vector, copies)`` with finite vectors other
    than zero. The result is ``(id, others, root)``: wherever tiles of vectors
    are compared, each linked vector has a row with the copies of those it is
    linked to there and one vector that it reaches. Every pair counts in one
    place only, so ``others`` adds up over a vector's rows.
    """
    sampled = vectors.orderBy(F.xxhash64("vector"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].to_pylist()
    if not sampled:
        return vectors.select("id", F.col("copies").alias("others"), F.col("id").alias("root")).limit(0)
    longest = max(map(len, sampled))
    sample = unit(np.array([v + [0.0] * (longest - len(v)) for v in sampled], float))
    per_label = vectors.groupBy("label").count().agg(F.max("count")).first()[0]
    codes = int(np.clip(np.ceil(np.sqrt(per_label / CELL_ROWS)), 1, 256))
    index = fit_index(sample, codes, similarity, recall)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One call for each length that occurs, which is nearly always one.
            lengths = pc.list_value_length(batch.column(3)).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                cells = index.nearest_cells(unit(_matrix(part.column(3)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(cells))], ["id", "label", "copies", "vector", "cells"])

    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in ("id", "label"))
    vector_type = vectors.schema["vector"].dataType.simpleString()
    cells = materialize(
        vectors.select("id", "label", F.col("copies").cast("bigint"), "vector").mapInArrow(
            placed, f"id {id_type}, label {label_type}, copies bigint, vector {vector_type}, cells array<int>"
        ),
        "vector-cells",
    )
    key = ["label", "dimensions", "cell"]
    visits = cells.select("*", F.size("vector").alias("dimensions"), F.posexplode("cells").alias("rank", "cell"))
    parts = visits.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("parts"))
    tiles = (
        visits.join(parts, key)
        .groupBy(*key, (F.col("rank") == 0).alias("home"), F.pmod(F.xxhash64("id"), "parts").alias("part"))
        .agg(F.collect_list(F.struct("id", "copies", "vector", "cells")).alias("tile"))
    )
    tiles = materialize(tiles, "vector-tiles")
    homes = tiles.where("home").select(*key, F.col("part").alias("home_part"), F.col("tile").alias("a"))
    guests = tiles.select(*key, "home", "part", F.col("tile").alias("b"))
    itself = F.col("home") & (F.col("part") == F.col("home_part"))
    pairs = homes.join(guests, key).where(~F.col("home") | (F.col("part") >= F.col("home_part"))).select("a", "b", "cell", itself.alias("itself"))

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, cell, same in zip(*batch.columns[:2], batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                (left, visited, a_copies), (right, b_cells, b_copies) = map(_tile, (a, b))
                near = left @ right.T >= similarity
                if same:
                    np.fill_diagonal(near, False)
                # A pair that also meets in the guest's own cell counts in the smaller of the two.
                own = b_cells[:, 0]
                for smaller in np.unique(own[own < cell]):
                    near[np.ix_((visited == smaller).any(1), own == smaller)] = False
                at, to = np.nonzero(near)
                ids, others = a.values.field("id"), near @ b_copies
                if not same:
                    ids, others = pa.concat_arrays([ids, b.values.field("id")]), np.concatenate([others, near.T @ a_copies])
                    to = to + len(left)
                root = np.arange(len(ids))
                linked, reached = spanning_links(at, to)
                root[linked] = reached
                some = np.flatnonzero(others)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(some)), pa.array(others[some]), ids.take(pa.array(root[some]))], ["id", "others", "root"])

    return pairs.mapInArrow(verified, f"id {id_type}, others bigint, root {id_type}")


def _tile(rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tile's unit vectors, the cells that each visits, and how many rows each stands for."""
    vectors, cells, copies = (rows.values.field(name) for name in ("vector", "cells", "copies"))
    return unit(_matrix(vectors)), cells.flatten().to_numpy().reshape(len(cells), -1), copies.to_numpy()


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def near_duplicate_vectors(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", similarity: float = 0.93
) -> DataFrame:
    """``(id, n_links, component)`` per row: how many other rows it is linked to, and the smallest id it reaches.

    Rows link if their labels are equal and their cosine is ``similarity`` or
    more. Rows with no label or id, and vectors that are NULL, empty, zero or
    hold a NULL or a non-finite component, link with nothing. Equal vectors are
    compared once for all their rows, whose links count all copies.
    """
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", fine) & F.exists("vector", lambda x: x != 0)
    different = materialize(
        rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "vectors"
    )
    links = materialize(similar_vectors(different.select(F.col("first_id").alias("id"), "label", "vector", "copies"), similarity), "vector-links")
    others = links.groupBy(F.col("id").alias("first_id")).agg(F.sum("others").alias("others"))
    groups = connected_components(links, "id", "root").withColumnRenamed("node", "first_id")
    known = different.join(others, "first_id", "left").join(groups, "first_id", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "first_id").alias("component")
    )
    linked = rows.where(usable).join(known, ["label", "vector"]).select("id", "n_links", "component")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component"))
    return linked.unionByName(alone)
