"""Raked weights against a plain fit, and the drawn sample against its targets."""

import itertools
import random

from pyspark.sql import functions as F

from starforge.llm import mixing, queries


def test_weights_equal_plain_fit(spark):
    rng = random.Random(4)
    tokens = {c: rng.randint(1, 500) for c in itertools.product("abc", "xy", "pqr") if rng.random() < 0.9}
    shares = [{"a": 0.5, "b": 0.3, "c": 0.2}, {"x": 0.6, "y": 0.4}, {"p": 0.2, "q": 0.2, "r": 0.6}]
    weights = dict(tokens)
    for _, (i, share) in itertools.product(range(200), enumerate(shares)):
        totals = {v: sum(w for c, w in weights.items() if c[i] == v) for v in share}
        weights = {c: w * share[c[i]] / totals[c[i]] for c, w in weights.items()}
    cells = spark.createDataFrame([(*c, n) for c, n in tokens.items()], "s string, l string, t string, tokens long")
    targets = {n: spark.createDataFrame(list(x.items()), f"{n} string, share double") for n, x in zip("slt", shares)}
    for r in mixing.rake(cells, targets, tolerance=1e-7, rounds=60).collect():
        assert abs(r.weight - weights[r.s, r.l, r.t]) < 1e-5


def test_sample_meets_targets_and_repeats(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "if(id % 10 < 7, 'big', 'small') AS source", "if(id % 3 = 0, 'en', null) AS lang", "1 AS tokens")
    columns = {"source": F.col("source"), "lang": F.col("lang")}
    draw = lambda: mixing.sample_to_targets(docs, columns, F.lit(10), {"source": {"big": 1, "small": 1}, "lang": {"en": 1, "": 1}}, keep=0.3)
    sampled = draw().where("sampled")
    n = sampled.count()
    assert abs(n / 40_000 - 0.3) < 0.01
    assert abs(sampled.where("source = 'big'").count() / n - 0.5) < 0.02 and abs(sampled.where("lang = 'en'").count() / n - 0.5) < 0.02
    assert sampled.select("row.doc_id").exceptAll(draw().where("sampled").select("row.doc_id")).count() == 0


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "", "a"), (2, "word word", "a"), (2, "word word", "a")], "doc_id long, text string, source string")
    topic = {"source": F.col("source"), "topic": mixing.topic_of(F.col("text"))}
    rows = mixing.sample_to_targets(docs, topic, F.regexp_count("text", F.lit(r"\S+")), keep=1.0).collect()
    assert sorted((r.row.doc_id or 0, r.tokens, r.sampled) for r in rows) == [(0, 0, False), (1, 0, False), (2, 2, True), (2, 2, True)]
    assert mixing.sample_to_targets(docs.limit(0), topic, F.lit(1)).count() == 0


def test_topics_ignore_case_and_tokens_ignore_the_script(spark):
    # Made-up texts of equal length.
    texts = ["RELEASED UNDER a licence", "Some software for cooks.", "Тихий вечер у моря, дом."]
    docs = spark.createDataFrame([(i, t, "web", "xx") for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
    got = {r.row.doc_id: (r.topic, r.tokens) for r in queries.balance(docs).collect()}
    assert got == {0: ("software", 6), 1: ("software", 6), 2: ("general", 6)}
