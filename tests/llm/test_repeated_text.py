"""Removed passages against a plain scan of all 100-byte strings."""

import random

from starforge.llm import repeated_text


def plain_removal(texts):
    """Kept bytes and removed ranges of each text, in order of their ids."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        starts = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(data, gone) if not g), sum(gone), starts))
    return out


def made_up_texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(60)]
    for n in (99, 100, 101, 180, 400):  # passages around the length that counts, in new surroundings
        passage = (" ".join(word() for _ in range(150)))[:n]
        texts += [word() + passage + word(), passage, word() * 9 + passage, passage + " " + passage]
    texts += texts[:8] + [t[:150] + "X" + t[150:] for t in texts[:20]]
    return texts + [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 300, "x y z " * 2000, "a" * 120, texts[3] * 3]


def check(rows, texts):
    got = {r.row.doc_id: (bytes(r.kept), sum(s.stop - s.start for s in r.removed), len(r.removed)) for r in rows}
    assert [got[i] for i in range(len(texts))] == plain_removal(texts)


def test_equals_plain_scan(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "own", i) for i, t in enumerate(texts)], "doc_id long, text string, ranges string, size long")
    check(repeated_text.remove_repeats(docs.repartition(5)).collect(), texts)


def test_crowded_buckets_are_split_without_loss(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ranges = repeated_text.repeated_ranges
    monkeypatch.setattr(repeated_text, "repeated_ranges", lambda *a: ranges(*a, group_rows=3))
    check(repeated_text.remove_repeats(docs).collect(), texts)


def test_no_task_gathers_a_passage_that_many_texts_share(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=8))
    passage = " ".join(word() for _ in range(40))
    texts = [f"{' '.join(word() for _ in range(20))} {passage} {' '.join(word() for _ in range(20))}" for _ in range(200)]
    ranges, compare = repeated_text.repeated_ranges, repeated_text._later_windows

    def small_groups_only(group):
        assert group.num_rows < 100
        return compare(group)

    monkeypatch.setattr(repeated_text, "_later_windows", small_groups_only)
    monkeypatch.setattr(repeated_text, "repeated_ranges", lambda *a: ranges(*a, group_rows=20))
    check(repeated_text.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect(), texts)


def test_odd_rows(spark):
    # Made-up rows without an id, with a repeated id, and text cut inside a character.
    text = "é" * 30 + "".join(map(chr, range(200, 300)))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, "e" + text[1:]), (None, None)], "doc_id long, text string")
    rows = repeated_text.remove_repeats(docs, whole_characters=True).collect()
    assert sorted((r.row.doc_id or 0, len(r.removed)) for r in rows) == [(0, 0), (0, 0), (1, 0), (1, 0), (2, 1)]
    assert all(bytes(r.kept).decode() is not None for r in rows)
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_texts_that_share_an_id_are_judged_apart(spark):
    # Made-up texts of equal length; one id has two of them, and a row is repeated.
    rng = random.Random(5)
    a, b, c = ("".join(rng.choices("abcdefgh ", k=300)) for _ in range(3))
    rows = [(0, a), (1, a), (1, b), (2, b), (2, c), (2, c), (None, c)]
    got = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = sorted(((r.row.doc_id is None, r.row.doc_id or 0, bytes(r.kept).decode()) for r in got))
    assert kept == sorted([(False, 0, a), (False, 1, ""), (False, 1, b), (False, 2, ""), (False, 2, c), (False, 2, c), (True, 0, c)])
