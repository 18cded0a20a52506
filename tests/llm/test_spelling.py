"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from pyspark.sql import functions as F

from starforge.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(words):
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    rows = []
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.append((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return sorted(rows)


def test_groups_match_all_pairs(spark):
    # Made-up words of few letters, so that many are anagrams or one edit apart; some accented, some rare or short.
    rng = random.Random(4)
    stems = ["".join(rng.choice("aeinrté") for _ in range(rng.randint(4, 9))) for _ in range(60)]
    words = []
    for stem in stems:
        words += [stem] * rng.choice((3, 9, 40, 90))
        for _ in range(8):
            at, letter = rng.randrange(len(stem)), rng.choice("aeinrtéÿÀz")
            changed = rng.choice((stem[:at] + stem[at + 1 :], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1 :]))
            words += [changed] * rng.choice((1, 3, 5, 20))
    words += [None, "", "x", "zzzzz" * 2000, "zzzzz" * 2000, "zzzzz" * 2000]
    df = spark.createDataFrame([(w, "own") for w in words], "word string, form string")
    got = spelling.group_spellings(df).collect()
    assert sorted(map(tuple, got)) == plain_groups(words)


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "word string")).collect() == []


def test_letter_runs(spark):
    texts = spark.createDataFrame([("It's ÉTÉ, naïve-Ärger ×2 Łódź",), (None,), ("",), ("123 ?",)], "text string")
    got = [r[0] for r in texts.select(spelling.letter_runs(F.col("text"))).collect()]
    assert got == [["it", "s", "ÉtÉ", "naïve", "Ärger", "×", "ód"], [], [], []]
