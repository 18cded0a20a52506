"""The whole pipeline on made-up documents with copies, junk, shared passages and odd rows."""

import random

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    rng = random.Random(9)
    prose = lambda n=8: "\n".join(" ".join("".join(rng.choices("aeiklmnosté", k=5)) for _ in range(12)) + "." for _ in range(n))
    texts = [prose() for _ in range(20)]
    passage = prose(3)
    texts += [texts[0], texts[1].upper().replace("É", "é"), "*** $$$ " * 40, "", None, prose() + "\n" + passage, passage + "\n" + prose()]
    docs = spark.createDataFrame([(i, t, rng.choice(["en", None]), "s", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    seen = {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before, docs = docs, stage(spark, docs, str(tmp_path))
        if k < 4:
            assert docs.columns == before.columns
        docs.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        seen[k] = {r.doc_id: r for r in docs.collect()}
    assert set(seen[0]) == set(range(22)) | {25, 26}
    assert set(seen[1]) == set(range(20)) | {25, 26}
    assert passage in seen[2][25].text and passage not in seen[2][26].text and seen[2][26].n_chars == len(seen[2][26].text)
    assert set(seen[3]) < set(seen[2]) and set(seen[4]) == set(seen[3])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(seen[4])
