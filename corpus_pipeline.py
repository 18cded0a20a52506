"""From raw documents to token ids: clean, deduplicate, balance and encode a corpus.

Each stage works on all that the one before it kept and returns the columns of
the documents table; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import line_cleaning, queries, repeated_text, simhash
from starforge.session import discard, materialize


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are not text, and documents that fail the quality rules."""
    kept = line_cleaning.assess_documents(docs).where("kept")
    return _with_text(kept, docs.columns, F.col("clean_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, by fingerprints of three-word shingles within two bits."""
    return simhash.keep_one_per_group(docs, shingle_words=3, radius=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that earlier documents hold; documents without any text left go."""
    cut = repeated_text.remove_repeats(docs, whole_characters=True)
    return _with_text(cut, docs.columns, F.col("kept").cast("string")).where(F.trim("text") != "")


def sample_balanced(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares."""
    return queries.balance(docs).where("sampled").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids, with digests of the ids and of what they decode to."""
    return queries.token_digests(docs)


def _with_text(rows: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The documents in ``row`` with a new text and its length."""
    new = {"text": text, "n_chars": F.char_length(text).cast("bigint")}
    return rows.select(*(new.get(c, F.col("row").getField(c)).alias(c) for c in columns))


STAGES = [
    ("quality rules", clean_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing to target weights", sample_balanced),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``, writing the result of each before the next reads it."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        discard(docs)
        docs = result
    return docs
