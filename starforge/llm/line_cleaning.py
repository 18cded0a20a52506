"""Cleaning documents line by line, then rejecting those that lose too much.

Everything is a built-in expression over one row, so a job reads the texts once
and shuffles nothing.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACES = r"[\x20\x09-\x0D]+"
# Marks counted as symbols of a text.
_SYMBOLS = "#*$%&|<>"
# A line fails if more than this share of its visible characters is punctuation or symbols.
MAX_PUNCTUATION = 0.2
# Lines with fewer such marks are never mostly punctuation.
MIN_MARKS = 3
# Marks that end sentences and quotes belong to text; they count only where three more follow.
_TEXT_MARKS = "[.!?…。！？\"'“”„‘’‚«»‹›「」『』]"
_MARK = rf"[^\p{{L}}\p{{M}}\p{{N}}\s{_TEXT_MARKS[1:]}|{_TEXT_MARKS}(?=(?:\s*{_TEXT_MARKS}){{3}})"
_NO_WORDS = r"^\s*+[^\p{L}\p{N}\s][^\p{L}\p{N}]*+$"
# A line is navigation if it holds at least three separators and one for every so many words.
WORDS_PER_SEPARATOR = 5
_SEPARATOR = r"[|•]|(?<=[\p{L}\p{N}])[»›](?=[\p{L}\p{N}])|(?<!\S)(?:[»›>·/]|::)(?!\S)"
# Phrases of pages around a text rather than of the text.
BOILERPLATE = (
    "accept (?:all )?cookies", "uses? cookies", "cookie policy", "privacy policy", "terms of (?:use|service)", "all rights reserved",
    "enable javascript", "lorem ipsum", "click here", "skip to (?:main )?content", "subscribe to our", "sign up for our",
)
# Each phrase holds one of these, which are faster to look for.
_PHRASE_PARTS = ("cookie", "privacy p", "terms of", "ll rights", "javascript", "lorem ips", "click h", "skip to", "ibe to our", "up for our")
# A line fails for its phrases if they make up this share of its characters.
MIN_PHRASES = 0.3
# A document is rejected if lines with more than this share of its visible characters fail.
MAX_LOST = 0.3


def split_words(text: Column) -> Column:
    """Words are what ASCII white space separates; NULL has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _SPACES), lambda word: word != "")


def _visible(text: Column) -> Column:
    return F.char_length(F.translate(text, " \t\n\x0b\f\r", ""))


def line_passes(line: Column) -> Column:
    """Whether a line holds text: not mostly punctuation, no row of links, not much of it phrases of a page's frame."""
    # Most lines are settled by the first, cheap condition of each rule; no count stands twice in a condition.
    needed = lambda visible: F.greatest(F.lit(MIN_MARKS - 1), MAX_PUNCTUATION * visible)
    others = F.char_length(F.regexp_replace(line, "[A-Za-z0-9 ]++", ""))
    many_others = others > needed(F.char_length(F.replace(line, F.lit(" "), F.lit(""))))
    punctuation = (many_others & (F.regexp_count(line, F.lit(_MARK)) > needed(_visible(line)))) | line.rlike(_NO_WORDS)

    separators, words = F.regexp_count(line, F.lit(_SEPARATOR)), F.regexp_count(line, F.lit(r"\S+"))
    navigation = line.rlike("[|•»›>·/:]") & (separators >= F.greatest(F.lit(3), words / (WORDS_PER_SEPARATOR + 1)))

    def is_framed(lower: Column) -> Column:
        some_phrase = reduce(or_, (lower.contains(part) for part in _PHRASE_PARTS))
        rest = F.char_length(F.regexp_replace(lower, "|".join(BOILERPLATE), ""))
        return some_phrase & (rest <= (1 - MIN_PHRASES) * F.char_length(lower))

    # An array of one, so that the line is put in lower case once.
    framed = F.exists(F.array(F.lower(line)), is_framed)
    return ~(navigation | punctuation | framed)


# Bits that hold a window's place when windows are sorted by hash and place in one number.
_PLACE_BITS = 24


def _repeated_windows(hashes: Column, packed: Column) -> Column:
    """Places, in order, of windows that occur twice or more; ``packed`` are their sorted hashes with places."""
    place = lambda window: window.bitwiseAND((1 << _PLACE_BITS) - 1).cast("int")

    def same(window: Column, other: Column) -> Column:
        near = F.shiftrightunsigned(window.bitwiseXOR(other), _PLACE_BITS) == 0
        return F.coalesce(near & (F.get(hashes, place(window)) == F.get(hashes, place(other))), F.lit(False))

    again = F.filter(packed, lambda w, i: same(w, F.get(packed, i - 1)) | same(w, F.get(packed, i + 1)))
    return F.sort_array(F.transform(again, place))


def _repeated_windows_of_long(sorted_windows: Column) -> Column:
    """The same for texts with more windows than such a number can place, from pairs of hash and place."""
    same = lambda w, other: F.coalesce(w["hash"] == F.get(sorted_windows, other)["hash"], F.lit(False))
    again = F.filter(sorted_windows, lambda w, i: same(w, i - 1) | same(w, i + 1))
    return F.sort_array(F.transform(again, lambda w: w["place"]))


def assess_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", packed_windows: int = 1 << _PLACE_BITS) -> DataFrame:
    """``docs`` as ``row`` with its counts, its cleaned text and the verdict.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` describe the whole text. ``base_failed`` marks texts
    under 50 words and those with over half of their words in repeated windows
    of three words. ``clean_text`` holds the lines that pass
    :func:`line_passes`, blank ones included; ``lost`` is the share of visible
    characters in the others. ``kept`` is true for texts that pass the base
    rules and lose at most :data:`MAX_LOST`.

    Texts with more than ``packed_windows`` windows of words are counted in a way
    that takes more memory, with the same result.

    A NULL or empty text has no words and fails. Each row gives one row
    whatever its other columns hold.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(text_col).alias("text"))
    rows = rows.select("row", text.alias("text"), split_words(text).alias("words"), F.split(text, "\n").alias("lines"))
    words = F.col("words")
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    starts = F.when(F.size("words") >= 3, F.sequence(F.lit(0), F.size("words") - 3)).otherwise(F.array().cast("array<int>"))
    rows = rows.select(
        "row",
        "text",
        F.size("words").cast("bigint").alias("n_words"),
        F.array_join("words", "").alias("letters"),
        F.transform(starts, window).alias("hashes"),
        F.transform(F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda line: F.xxhash64(line)).alias("full_lines"),
        F.filter("lines", line_passes).alias("passed"),
    )
    long = F.size("hashes") > packed_windows
    rows = rows.select(
        "row",
        "n_words",
        F.char_length("letters").cast("bigint").alias("word_chars"),
        (F.char_length("letters") - F.char_length(F.translate("letters", _SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("full_lines") - F.size(F.array_distinct("full_lines"))).cast("bigint").alias("n_dup_lines"),
        "hashes",
        F.when(~long, F.sort_array(F.transform("hashes", lambda h, i: F.shiftleft(h, _PLACE_BITS).bitwiseOR(i.cast("bigint"))))).alias("packed"),
        F.when(long, F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))).alias("pairs"),
        F.array_join("passed", "\n").alias("clean_text"),
    )
    again = F.coalesce(_repeated_windows(F.col("hashes"), F.col("packed")), _repeated_windows_of_long(F.col("pairs")))
    rows = rows.withColumn("again", again).drop("hashes", "packed", "pairs")
    reach = F.transform("again", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("again", i + 1) - at, F.lit(3))).cast("bigint"))
    rows = rows.withColumn("n_repeat_words", F.aggregate(reach, F.lit(0).cast("bigint"), lambda total, n: total + n))
    rows = rows.withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    rows = rows.withColumn("lost", F.coalesce(1 - _visible(F.col("clean_text")) / F.nullif("word_chars", F.lit(0)), F.lit(0.0)))
    rows = rows.withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= MAX_LOST)).drop("again")
    # One row from one row: the planner doesn't push a caller's filter below this, where it would repeat all the work above.
    return rows.select(F.inline(F.array(F.struct(*rows.columns))))
