"""SimHash groups against a comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from starforge.llm import simhash


def plain_fingerprint(text):
    words = []
    for word in "".join(c if c not in " \t\n\x0b\x0c\r" else " " for c in text or "").split(" "):
        if word:
            words.append("".join(c.lower() if "A" <= c <= "Z" else c for c in word))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(prints, radius):
    """Smallest id reachable from each id."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= radius and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def test_groups_match_all_pairs(spark):
    # Made-up texts: random words, copies with one word changed, exact copies, odd and empty ones.
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(60)) for _ in range(12)]
    texts += [t.replace(" ", "\n", 1) + " end" for t in texts[:6]] + texts[:4]
    texts += [t.upper() for t in texts[:2]] + ["", None, " \t\r\n", "one", "ONE", "one two", "é É é", "x " * 70_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fingerprint", F.lit("own"))
    got = {r.id: (r.fingerprint % 2**64, r.component) for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: p for i, (p, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == groups_by_all_pairs(prints, 2)


def test_small_tiles_lose_no_link(spark):
    # Made-up fingerprints: one dense family around a centre and scattered values.
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    values = {centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for _ in range(300)} | {rng.getrandbits(63) for _ in range(200)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.similar_fingerprints(prints, radius=2, tile_rows=16)
    component = {v: v for v in values}
    for r in simhash.connected_components(links, "a", "b").collect():
        component[r.node] = r.component
    assert component == groups_by_all_pairs({v: v for v in values}, 2)


def test_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (9, "A b c d")], "doc_id long, text string")
    assert sorted((r.id is None, r.id or 0, r.component) for r in simhash.near_duplicate_groups(docs).collect()) == [
        (False, 4, 4), (False, 4, 4), (False, 9, 4), (True, 0, 4),
    ]
    assert [r.doc_id for r in simhash.keep_one_per_group(docs).collect()].count(9) == 0
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    # Made-up rows: a repeated row, one id on two texts, near copies under other ids and without any.
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(40))
    a, b, c, d = (text() for _ in range(4))
    rows = [(1, a, "x"), (1, a, "x"), (3, a, "y"), (3, b, "y"), (None, b, "z"), (None, c, "z"), (None, c, "z"), (5, d, "v"), (5, d, "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number string")
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    got = [tuple(r) for r in kept.collect()]
    assert sorted((r[1] for r in got)) == sorted([a, b, c, d])
    assert {r[:2] for r in got} == {(1, a), (3, b), (None, c), (5, d)}
