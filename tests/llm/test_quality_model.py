"""The quality model on made-up good and bad texts."""

import random

import numpy as np

from starforge.llm import quality_model


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("aeilnorst", k=rng.randint(2, 8)))
    good = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(rng.randint(3, 20))) + "."
    bad = lambda: rng.choice([lambda: " ".join(word() + "***" for _ in range(80)), lambda: "buy now! " * 60, lambda: " | ".join(word() for _ in range(90))])()
    quality = [int(rng.random() < 0.8) for _ in range(1200)]
    docs = spark.createDataFrame([(i, good() if q else bad()) for i, q in enumerate(quality)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, q in enumerate(quality) if i % 3 == 0], "doc_id long, quality int")
    model = quality_model.train(docs.where("doc_id < 900"), labels.where("doc_id < 900"))
    scores = {r.id: r.score for r in quality_model.score_documents(docs.where("doc_id >= 900"), model).collect()}
    assert sum((s >= 0.3) == quality[i] for i, s in scores.items()) / len(scores) > 0.95
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "x" * 300_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality_model.score_documents(odd, model).collect())
    none = quality_model.train(docs.limit(0), labels.limit(0))
    assert {r.score for r in quality_model.score_documents(odd, none).collect()} == {0.5}


def test_bad_texts_are_caught_without_bad_labels(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("aeilnorst", k=rng.randint(2, 8)))
    good = lambda: ". ".join(" ".join(word() for _ in range(9)).capitalize() for _ in range(rng.randint(3, 20))) + "."
    bad = lambda: " | ".join(word() for _ in range(90))
    quality = [int(rng.random() < 0.75) for _ in range(2000)]
    docs = spark.createDataFrame([(i, good() if q else bad()) for i, q in enumerate(quality)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i, q in enumerate(quality) if q and i % 2], "doc_id long, quality int")
    copies = docs.where("doc_id = 1").crossJoin(spark.range(3000).select())  # one id on very many rows
    model = quality_model.train(docs.where("doc_id < 1500").unionByName(copies), labels.where("doc_id < 1500"))
    scores = {r.id: r.score for r in quality_model.score_documents(docs.where("doc_id >= 1500"), model).collect()}
    caught = [scores[i] < 0.3 for i, q in enumerate(quality) if i >= 1500 and not q]
    left = [scores[i] >= 0.3 for i, q in enumerate(quality) if i >= 1500 and q]
    assert sum(caught) / len(caught) >= 0.9 and sum(left) / len(left) >= 0.95


def test_prior_comes_from_positives_and_unlabelled_text():
    rng = np.random.default_rng(4)
    for share in (0.3, 0.6, 0.9):
        drawn = lambda n, good: rng.normal(np.where(good, 2.0, -2.0)[:, None], 1.0, (n, 3))
        prior = quality_model.estimate_prior(drawn(3000, np.ones(3000, bool)), drawn(4000, rng.random(4000) < share))
        assert abs(prior - share) < 0.06
