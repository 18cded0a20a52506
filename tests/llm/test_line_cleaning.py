"""Text statistics against a plain count, and the line rules on made-up pages."""

import random
import re

from pyspark.sql import functions as F

from starforge.llm import line_cleaning


def plain_counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_counts_match_plain_count(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a", "b", "é", "🙂", " ", "\n", "\t", "\x0b", "\r", "#", " "]) for _ in range(rng.randint(0, 300))) for _ in range(80)]
    texts += [None, "", "a b c a b c a", "x " * 9000, "\n\n", " lead", "a\na\n a"]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    either_way = line_cleaning.assess_documents(docs).unionByName(line_cleaning.assess_documents(docs, packed_windows=20))
    for r in either_way.collect():
        counts = plain_counts(texts[r.row.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


def test_lines_fail_by_rule_and_documents_by_loss(spark):
    # Made-up page text.
    rng = random.Random(6)
    prose = "\n".join(" ".join("".join(rng.choices("aeiklmnost", k=5)) for _ in range(12)) + "." for _ in range(10))
    frame = "Home | News | Sport | Weather | Shop\nThis site uses cookies.\n*** $$$ ### !!!"
    docs = spark.createDataFrame([(1, prose + "\n" + frame), (2, "\n".join([prose[:400]] + [frame] * 12)), (None, prose)], "doc_id long, text string")
    got = {r.row.doc_id: r for r in line_cleaning.assess_documents(docs).collect()}
    assert got[1].kept and got[1].clean_text == prose
    assert not got[2].kept and got[None].kept and got[None].lost == 0
    assert line_cleaning.assess_documents(docs.limit(0)).count() == 0


def passing(spark, lines):
    table = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    return [lines[r.i] for r in table.where(line_cleaning.line_passes(F.col("line"))).orderBy("i").collect()]


def test_sentences_pass_whatever_their_length_and_topic(spark):
    # Made-up lines.
    article = "The company changed its privacy policy after readers complained that they had to click here and there to find the terms of use. " + "More text follows. " * 9
    text = ["It.", "And.", "Les.", "Be. To.", '"No."', '"Why?" "Go!"', "Wait...", "Oh, no, no.", article, ""]
    frame = ["Read our privacy policy", "Click here to read more", "We use cookies. Accept all cookies?", "...", ". . . . .", "* * *", "Chapter 1 .......... 12", "{}[]();x=1;"]
    assert passing(spark, text + frame) == text


def test_rows_of_links_fail_by_any_separator(spark):
    # Made-up lines.
    links = [f" {mark} ".join(["Home", "News", "Sport", "Weather"]) for mark in ("|", "»", "›", ">", "·", "•", "/", "::")]
    links += ["Home|News|Sport|Weather", "Home»News»Sport»Weather", "Sign up for our newsletter", "Skip to main content"]
    text = ["«Oui», «Non», «Si».", "El col·legi, la pel·lícula i la col·lecció.", "The form says either/or, and/or and he/she in one line."]
    assert passing(spark, links + text) == text
