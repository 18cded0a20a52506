"""Manifest roots and proofs against a plain recursive version."""

import hashlib
import random

from pyspark.sql import functions as F

from starforge.llm import manifest


def H(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values):
    return H("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The top node and each leaf's digests beside it on the way there."""
    level, where, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for proof, at in zip(proofs, where):
            first = at // 8 * 8
            proof += level[first:at] + level[at + 1 : first + 8]
        level = [H("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
        where = [at // 8 for at in where]
    return level[0], proofs


def plain_manifest(rows):
    """Per row of (id, group, text): leaf, subroot, root and the digest of its proof."""
    order = lambda group: (group is not None, (group or "").encode())
    groups = sorted({g for _, g, _ in rows}, key=order)
    trees = {}
    for group in groups:
        members = sorted(((i is not None, i or 0), plain_leaf(i, group, text)) for i, g, text in rows if g == group)
        trees[group] = members, *plain_tree([leaf for _, leaf in members])
    root, above = plain_tree([trees[g][1] for g in groups])
    return sorted(
        (leaf, subroot, root, H("".join(own + above[n])))
        for n, g in enumerate(groups)
        for members, subroot, proofs in [trees[g]]
        for (_, leaf), own in zip(members, proofs)
    )


def prove(spark, rows):
    df = spark.createDataFrame(rows, "id long, grp string, text string").withColumns({"root": F.lit("own"), "size": F.lit(1)})
    proved = manifest.prove_rows(df.withColumn("leaf", manifest.row_digest(F.col("id"), F.col("grp"), F.col("text"))), "leaf", "grp", "id")
    return proved.select(
        "row.leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof"),
        manifest.fold(F.col("row.leaf"), F.col("proof")).alias("folded"),
    )


def check(spark, rows):
    got = prove(spark, rows).collect()
    assert sorted(tuple(r)[:4] for r in got) == plain_manifest(rows)
    assert all(r.folded == r.root for r in got)


def test_proofs_match_plain_version(spark):
    # Made-up rows: one large group, groups of one to nine, missing values, repeated ids and rows.
    rng = random.Random(2)
    rows = [(i, "en", f"text {i}") for i in rng.sample(range(10_000), 600)]
    rows += [(i, f"g{n}", "É" * i) for n in range(1, 12) for i in range(n)]
    rows += [(5, None, None), (None, None, "x"), (5, "en", "same"), (5, "en", "same"), (5, "en", "other"), (-3, "", "")]
    check(spark, rows)


def test_small_tables(spark):
    check(spark, [(1, "en", "only")])
    check(spark, [(1, "en", "a"), (2, "en", "b")])
    check(spark, [(1, "en", "a"), (2, "de", "b")])
    check(spark, [(i, "en", "a") for i in range(9)])
    assert prove(spark, []).collect() == []


def test_changed_row_misses_the_root(spark):
    df = spark.createDataFrame([(i, "en", f"Text {i}") for i in range(70)], "id long, grp string, text string")
    leaves = df.withColumn("leaf", manifest.row_digest(F.col("id"), F.col("grp"), F.col("text")))
    proved = manifest.prove_rows(leaves, "leaf", "grp", "id")
    changed = manifest.row_digest(F.col("row.id"), F.col("row.grp"), F.lower("row.text"))
    assert proved.where(manifest.fold(changed, F.col("proof")) == F.col("root")).count() == 0
