"""Groups of spelling variants: words one edit apart, each led to its most frequent form.

A word's letters, regardless of their order, form a set in which a letter's
second occurrence is an element of its own. One inserted or deleted letter
changes this set by one element, one replaced letter by two. The letters are
dealt to six parts. Two sets that differ in two elements agree in all but two
parts, so signatures made of every choice of four parts find each such pair by
an equality join, and of every choice of five parts where a letter is missing.
Words that share a signature are then compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.session import discard, materialize

PARTS = 6


def letter_runs(text: Column) -> Column:
    """Maximal runs of Latin letters of a text, A to Z in lower case; none for NULL."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lowered, F.lit("([a-z\\u00C0-\\u00FF]+)"), F.lit(1)), F.array().cast("array<string>"))


def group_spellings(words: DataFrame, word: str = "word", min_length: int = 5, min_count: int = 3, dominance: int = 2) -> DataFrame:
    """Every distinct word of ``min_length`` letters or more that occurs ``min_count`` times or more, with its form.

    ``words`` has one row per occurrence; NULL is no word, other columns are
    ignored. Returns ``word``, its count ``n``, the number ``n_near`` of words one
    edit apart, and ``form``, the most frequent of those (the first in code-point
    order among equals) if it occurs ``dominance`` times as often as the word,
    with its count ``form_n``. ``root`` is where following forms ends, the word
    itself if it has none. A table without words gives no rows.
    """
    counted = words.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    known = materialize(counted.where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    near = near_words(known)
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    )
    dominant = -F.col("best.rank") >= dominance * F.col("n")
    formed = materialize(
        known.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(dominant, F.col("best.form")).alias("form"),
            F.when(dominant, -F.col("best.rank")).alias("form_n"),
        ),
        "word-forms",
    )
    discard(known)
    roots = _follow(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def near_words(known: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for every ordered pair of ``known``'s distinct words that one edit turns into each other."""
    signed = known.select("word", "n", F.char_length("word").alias("length"), *_letter_parts(F.col("word")))
    replaced = _signed(signed, 2, F.col("length"))
    a, b = replaced.alias("a"), replaced.alias("b")
    same_length = a.join(b, (F.col("a.signature") == F.col("b.signature")) & (F.col("a.word") < F.col("b.word")) & _one_edit())
    a, b = _signed(signed, 1, F.col("length")).alias("a"), _signed(signed, 1, F.col("length") - 1).alias("b")
    longer = a.join(b, (F.col("a.signature") == F.col("b.signature")) & _one_edit())
    # A pair can share several signatures.
    pair = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in "ab" for c in ("word", "n")]
    pairs = same_length.select(*pair).unionByName(longer.select(*pair)).distinct()
    sides = F.array(*(F.struct(F.col(f"{x}_word").alias("word"), F.col(f"{y}_word").alias("near"), F.col(f"{y}_n").alias("near_n")) for x, y in ("ab", "ba")))
    return pairs.select(F.explode(sides).alias("pair")).select("pair.*")


def _letter_parts(word: Column) -> list[Column]:
    """A word's letters in order of the alphabet, dealt to parts by their code points."""
    letters = F.array_sort(F.regexp_extract_all(word, F.lit("(?s)(.)"), F.lit(1)))
    dealt = lambda part: F.array_join(F.filter(letters, lambda c: F.ascii(c) % PARTS == part), "")
    return [dealt(part).alias(f"part{part}") for part in range(PARTS)]


def _signed(words: DataFrame, left_out: int, length: Column) -> DataFrame:
    """A row for each choice of parts without ``left_out`` of them, signed with ``length``.

    An edit touches at most one half of a word, so ``ends`` holds the hashes of
    its first and last letters, half of ``length`` each: one of the two is equal.
    """
    half = F.floor(length / 2).cast("int")
    first, last = F.hash(F.substring("word", F.lit(1), half)), F.hash(F.substring("word", -half, half))
    chosen = combinations(range(PARTS), PARTS - left_out)
    signatures = F.array(*(F.xxhash64(F.lit(str(parts)), length, *(f"part{p}" for p in parts)) for parts in chosen))
    ends = F.shiftleft(first.cast("bigint"), 32).bitwiseOR(last.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))
    return words.select("word", "n", ends.alias("ends"), F.explode(signatures).alias("signature"))


def _one_edit() -> Column:
    differing = F.col("a.ends").bitwiseXOR(F.col("b.ends"))
    touched = (F.shiftright(differing, 32) == 0) | (differing.bitwiseAND(F.lit(0xFFFFFFFF)) == 0)
    return touched & (F.levenshtein("a.word", "b.word", 1) == 1)


def _follow(forms: DataFrame) -> DataFrame:
    """Where each word's chain of forms ends; the steps taken double with each round.

    Counts rise along a chain, so it has no circle.
    """
    roots = materialize(forms.withColumn("moved", F.lit(True)), "word-roots")
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = [F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")]
        moved = materialize(roots.drop("moved").join(onward, "root", "left").select("word", *further), "word-roots")
        discard(roots)
        roots = moved
    return roots.drop("moved")
