"""Language identification: slopes against differences, held-out accuracy and odd rows."""

import random

import numpy as np

from starforge.llm import language_id

# Syllables of four made-up languages.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ren", "sol"],
    "bb": ["sch", "ein", "ung", "ach", "tz"],
    "cc": ["été", "eau", "que", "oi", "la"],
    "dd": ["ción", "ñar", "los", "el", "ue"],
}


def made_up_text(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(words))


def test_slopes_match_differences():
    rng = np.random.default_rng(0)
    model = language_id.fit([("a", "xyz"), ("b", "zzx")], passes=1)
    steps, labels = rng.integers(97, 100, (9, 5)), np.array([0, 1, 1, 0, 1])
    weights = rng.random((9, 5)).astype(np.float32)

    def loss():
        chances = model.chances(steps.T)
        return -(np.log(chances[:, labels, np.arange(5)].astype(float)) * weights).sum()

    slopes = language_id._slopes(model, steps, labels, weights)
    parts = [model.forwards.inputs, model.forwards.states, model.backwards.inputs, model.backwards.states, model.weights, model.bias]
    for part, slope in zip(parts, slopes):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        value, change = part[at], 1e-2
        part[at] = value + change
        above = loss()
        part[at] = value - change
        below = loss()
        part[at] = value
        assert abs((above - below) / (2 * change) - slope[at]) < 0.02 * abs(slope[at]) + 1e-3


def test_unseen_texts_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, lang, made_up_text(rng, lang, rng.randint(3, 90))) for i, lang in enumerate(list(SYLLABLES) * 100)]
    learnt = spark.createDataFrame(rows[:300] + [(None, None, "x"), (7, "aa", None), (8, "aa", "123")], "doc_id long, lang string, text string")
    model = language_id.train(learnt)
    assert model.languages == list(SYLLABLES)
    long_text = made_up_text(rng, "cc", 300_000)
    odd = [(1000, "aa", None), (1001, "aa", ""), (1002, "aa", " 12 ?\n"), (None, None, long_text), (3, "bb", long_text), (3, "bb", long_text)]
    unseen = spark.createDataFrame(rows[300:] + odd, "doc_id long, score string, text string")
    got = language_id.identify(unseen, model).collect()
    assert all(0 <= r.score <= 1 for r in got) and len(got) == 106
    truth = {i: lang for i, lang, _ in rows}
    assert sum(r.lang == truth[r.id] for r in got if r.id is not None and 300 <= r.id < 1000) >= 98
    assert [r.lang for r in sorted(got, key=lambda r: r.id or 0) if (r.id or 0) >= 1000] == ["und"] * 3
    assert [r.lang for r in got if r.id in (None, 3)] == ["cc"] * 3


def test_positions_show_a_change_of_language():
    rng = random.Random(2)
    model = language_id.fit([(lang, made_up_text(rng, lang, 40)) for lang in list(SYLLABLES) * 60])
    text = made_up_text(rng, "aa", 60) + " " + made_up_text(rng, "bb", 60)
    labels = model.label_bytes(text)
    assert len(labels) == len(text.encode())
    assert labels[:150].count("aa") > 140 and labels[-150:].count("bb") > 140


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, "some text")], "doc_id long, lang string, text string")
    model = language_id.train(docs)
    assert [tuple(r) for r in language_id.identify(docs, model).collect()] == [(1, "und", 0.0)]
    assert language_id.identify(docs.limit(0), model).count() == 0
