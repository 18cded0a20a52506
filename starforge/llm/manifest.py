"""A Merkle manifest of a dataset, with a proof for every row.

Rows of one group (say, a language) form a tree in the order of their ids:
every eight consecutive nodes are hashed into one until a single node is left.
The groups' top nodes form a last tree in the same way, whose top is the root
of the dataset. A row's proof holds, for each step up to the root, the digests
that stand before and after its own, so anyone who knows the root can check one
row without the others.

Proofs are found by pointer jumping. Every node starts with the digests beside
it and a pointer to its parent. Joining the nodes with themselves appends to
each what its pointer's target holds and moves the pointer there, which doubles
the distance: a tree of ten levels needs four joins. Only inner nodes take part,
a seventh of the rows; the rows of a run share their parent's path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.positions import PART, POS, position_rows
from starforge.operators.surrogate import assign_surrogate_key
from starforge.session import discard, materialize

FAN_OUT = 8
_BYTES = 32
_TOP = -1
_NODE = "struct<tree: bigint, level: int, place: bigint>"
_STEPS = "array<struct<before: binary, after: binary>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 in hex over ``values``: each as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` (hex) leads to with the digests of ``proof``; the true root only if nothing was changed."""
    hashed = lambda digest, step: F.sha2(F.concat(_hex(step["before"]), digest, _hex(step["after"])), 256)
    return F.aggregate(proof, leaf, hashed)


def proof_digest(proof: Column) -> Column:
    """SHA-256 in hex over all digests of ``proof``, from the row up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(_hex(s["before"]), _hex(s["after"]))), ""), 256)


def prove_rows(rows: DataFrame, leaf: str, group: str, order_by: str) -> DataFrame:
    """Each of ``rows`` in ``row``, with its group's ``subroot``, the ``root`` (both hex) and its ``proof``.

    ``leaf`` names the column with a row's digest in hex, ``group`` a column of
    text, whose trees stand in the order of their bytes, NULL first, and
    ``order_by`` the order of rows within a group, NULL first. Rows that are
    equal in it follow their digests, so repeated rows each have a place and the
    root depends on the rows alone. ``rows`` may have any other columns. A table
    without rows has no root and gives no rows.
    """
    keyed = rows.select(
        F.struct("*").alias("row"),
        F.unhex(leaf).alias("digest"),
        # Never NULL, and NULL groups come first.
        F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("")).alias("group"),
    )
    order = [F.col("group"), F.col(f"row.`{order_by}`").asc_nulls_first(), F.col("digest")]
    placed = position_rows(keyed, order, "manifest-rows")
    spans, groups = _group_spans(placed)
    n_groups, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()

    bottom = _bottom_runs(placed, spans)
    discard(placed)
    nodes = bottom.select("tree", "place", "size", "digest")
    runs, tops = _grow(nodes, 1, -(-largest // FAN_OUT))
    roots = tops.select(F.lit(_TOP).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(n_groups).cast("bigint").alias("size"), "digest")
    top_runs, root = _grow(roots, 0, n_groups)
    found = root.select(_hex(F.col("digest"))).first()

    height = len(runs) + len(top_runs)
    paths = _paths(runs, top_runs, height) if height else None
    own = _node(F.col("tree"), F.lit(1), F.col("place"), F.ceil(F.col("size") / FAN_OUT))
    if paths is None:
        shared = bottom.withColumn("steps", F.array().cast(_STEPS))
    else:
        shared = bottom.withColumn("node", own).join(paths.select("node", "steps"), "node", "left")
    subroots = tops.select("tree", _hex(F.col("digest")).alias("subroot"))
    beside = F.when(F.col("size") > 1, F.array(_siblings(F.col("run"), F.col("at")))).otherwise(F.array().cast(_STEPS))
    return (
        shared.join(subroots, "tree")
        .select("size", "run", "steps", "subroot", F.posexplode("rows").alias("at", "row"))
        .select(
            "row",
            "subroot",
            F.lit(found and found[0]).cast("string").alias("root"),
            F.concat(beside, F.coalesce("steps", F.array().cast(_STEPS))).alias("proof"),
        )
    )


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _siblings(run: Column, at: Column) -> Column:
    """The digests of ``run`` (joined) before and after the one at place ``at``."""
    before = F.substring(run, F.lit(1), at * _BYTES)
    after = F.substring(run, at * _BYTES + _BYTES + 1, F.lit(FAN_OUT * _BYTES))
    return F.struct(before.alias("before"), after.alias("after"))


def _group_spans(placed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What to add to a row's position in its partition to get its place in its group; and the groups with their sizes."""
    parts = materialize(placed.groupBy("group", PART).agg(F.min(POS).alias("first"), F.count(F.lit(1)).alias("n")), "manifest-parts")
    sizes = parts.groupBy("group").agg(F.sum("n").alias("size"))
    groups = materialize(assign_surrogate_key(sizes, [F.col("group")], "number"), "manifest-groups")
    # One row per partition in each group.
    earlier = F.sum("n").over(Window.partitionBy("group").orderBy(PART).rowsBetween(Window.unboundedPreceding, -1))
    spans = parts.withColumn("shift", F.coalesce(earlier, F.lit(0)) - F.col("first")).join(groups, "group")
    return materialize(spans.select("group", PART, "shift", "size", (F.col("number") - 1).alias("tree")), "manifest-spans"), groups


def _bottom_runs(placed: DataFrame, spans: DataFrame) -> DataFrame:
    """Runs of rows with their digests joined; the row of a group of one is a top node as it is."""
    members = F.array_sort(F.collect_list(F.struct("at", "digest", "row")))
    place = F.col(POS) + F.col("shift")
    runs = (
        placed.join(spans, ["group", PART])
        .select("tree", "size", F.floor(place / FAN_OUT).alias("place"), (place % FAN_OUT).alias("at"), "digest", "row")
        .groupBy("tree", "size", "place")
        .agg(members.alias("members"))
        .withColumn("run", _joined(F.col("members")))
    )
    digest = F.when(F.col("size") > 1, _hashed(F.col("run"))).otherwise(F.col("run"))
    return materialize(runs.select("tree", "size", "place", "run", digest.alias("digest"), F.col("members.row").alias("rows")), "manifest-runs")


def _joined(members: Column) -> Column:
    return F.unhex(F.array_join(F.transform(members, lambda m: F.hex(m["digest"])), ""))


def _hashed(run: Column) -> Column:
    return F.unhex(F.sha2(_hex(run), 256))


def _grow(nodes: DataFrame, level: int, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The runs of each level above ``nodes`` and every tree's top node; ``largest`` is the size of the widest tree.

    ``nodes`` at level 1 carry the sizes of their trees' rows, at level 0 their own number.
    """
    if level:
        nodes = nodes.withColumn("size", F.ceil(F.col("size") / FAN_OUT))
    runs, tops = [], nodes.where("size = 1").select("tree", "digest")
    while largest > 1:
        members = F.array_sort(F.collect_list(F.struct("place", "digest")))
        run = materialize(
            nodes.where("size > 1")
            .groupBy("tree", "size", F.floor(F.col("place") / FAN_OUT).alias("above"))
            .agg(members.alias("members"))
            .select("tree", "size", "above", F.lit(level).alias("level"), _joined(F.col("members")).alias("run")),
            "manifest-level",
        )
        runs.append(run)
        level, largest = level + 1, -(-largest // FAN_OUT)
        nodes = run.select("tree", F.col("above").alias("place"), F.ceil(F.col("size") / FAN_OUT).alias("size"), _hashed(F.col("run")).alias("digest"))
        tops = tops.unionByName(nodes.where("size = 1").select("tree", "digest"))
    return runs, materialize(tops, "manifest-tops")


def _node(tree: Column, level: Column, place: Column, size: Column) -> Column:
    """A node's name; the top of a group's tree goes by its name in the tree of groups."""
    inner = F.struct(tree.alias("tree"), level.cast("int").alias("level"), place.cast("bigint").alias("place"))
    in_top = F.struct(F.lit(_TOP).cast("bigint").alias("tree"), F.lit(0).alias("level"), tree.alias("place"))
    return F.when((size == 1) & (tree != _TOP), in_top).otherwise(inner).cast(_NODE)


def _paths(runs: list[DataFrame], top_runs: list[DataFrame], height: int) -> DataFrame:
    """Every inner node but the root with the digests beside it on all its way to the root."""
    size = F.col("size")
    parent = _node(F.col("tree"), F.col("level") + 1, F.col("above"), F.ceil(size / FAN_OUT))
    root = F.struct(F.lit(_TOP).cast("bigint").alias("tree"), F.lit(len(top_runs)).alias("level"), F.lit(0).cast("bigint").alias("place"))
    links = None
    for run in runs + top_runs:
        members = F.sequence(F.lit(0), (F.octet_length("run") / _BYTES).cast("int") - 1)
        level = run.withColumn("at", F.explode(members)).select(
            _node(F.col("tree"), F.col("level"), F.col("above") * FAN_OUT + F.col("at"), size).alias("node"),
            F.when(parent != root, parent).alias("pointer"),
            F.array(_siblings(F.col("run"), F.col("at"))).cast(_STEPS).alias("steps"),
        )
        links = level if links is None else links.unionByName(level)
    paths = materialize(links, "manifest-paths")
    distance = 1
    while distance < height:
        # Only nodes this far above others are pointed at.
        ahead = paths.where((F.col("node.tree") == _TOP) | (F.col("node.level") > distance)).select(
            F.col("node").alias("pointer"), F.col("pointer").alias("next"), F.col("steps").alias("more")
        )
        jumped = paths.join(ahead, "pointer").select("node", F.col("next").alias("pointer"), F.concat("steps", "more").alias("steps"))
        longer = materialize(jumped.unionByName(paths.where("pointer IS NULL")), "manifest-paths")
        discard(paths)
        paths, distance = longer, 2 * distance
    return paths
