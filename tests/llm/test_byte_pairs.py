"""Prefix encoding against the tiktoken library, and edits against encoding anew."""

import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm import byte_pairs


@pytest.fixture(scope="module")
def rank_file():
    return byte_pairs.read_rank_file()


@pytest.fixture(scope="module")
def reference(rank_file):
    ranks = byte_pairs.load_vocabulary(rank_file).ranks
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


# Made-up texts: repeats, symbols, scripts, white space of every kind and a very long word.
TEXTS = ["", None, "a", " " * 300 + "x", "don't we'll I'M 'tis", "aaaa" * 500, "\x1c\x1d\x85 　 x", "Ünï çödé 漢字仮名 🙂🙂 1234567 ½²", "<|endoftext|>",
         "".join(random.Random(1).choice("ab cdeé\n\t.,!<|>0189") for _ in range(20_000)), "==----==" * 99, "z" * 40_000]


def test_ids_equal_library_and_decode_to_the_text(spark, rank_file, reference):
    docs = spark.createDataFrame([(i % 9 or None, i, t) for i, t in enumerate(TEXTS)], "doc_id long, ids long, text string")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, rank_file, id_col="ids"), rank_file).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = TEXTS[r.id] or ""
        assert r.ids == reference.encode_ordinary(text), text[:50]
        assert bytes(r.data) == text.encode()
    assert byte_pairs.encode_texts(docs.limit(0), rank_file).count() == 0


def test_large_batches_are_handed_on_in_parts(spark, rank_file, monkeypatch):
    # The functions that tasks run, applied to one batch of 10 MB.
    docs = spark.createDataFrame([], "doc_id long, text string, id long, ids array<int>")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, function, schema: function)
    encode, decode = byte_pairs.encode_texts(docs, rank_file), byte_pairs.decode_ids(docs, rank_file)
    texts = [f"{i} " + "word " * 2_000 for i in range(1_000)]
    parts = list(encode(iter([pa.record_batch({"id": pa.array(range(1_000)), "text": pa.array(texts)})])))
    whole = pa.Table.from_batches(parts).combine_chunks().to_batches()
    back = list(decode(iter(whole)))
    assert max(p.num_rows for p in parts) <= 100 and max(p.num_rows for p in back) <= 200
    assert [data.decode() for p in back for data in p["data"].to_pylist()] == texts


def test_every_character_class_splits_like_the_library(rank_file, reference):
    encode = byte_pairs.Splitter(byte_pairs.load_vocabulary(rank_file), byte_pairs.SPLIT_PATTERN).encode
    for start in range(0, 0x30000, 64):
        text = "".join(f"a{chr(c)}1 {chr(c)}" for c in range(start, start + 64) if not 0xD800 <= c < 0xE000)
        assert encode(text).tolist() == reference.encode_ordinary(text), hex(start)


@settings(max_examples=300, deadline=None)
@given(st.text("a b\n\t'st.é ", max_size=30))
def test_white_space_splits_like_the_library(rank_file, reference, text):
    encode = byte_pairs.Splitter(byte_pairs.load_vocabulary(rank_file), byte_pairs.SPLIT_PATTERN).encode
    assert encode(text).tolist() == reference.encode_ordinary(text)


@settings(max_examples=150, deadline=None)
@given(st.text("ab the.é ", max_size=300), st.text("xthe é", max_size=20), st.data())
def test_edits_equal_encoding_anew(rank_file, text, new, draw):
    vocabulary, data = byte_pairs.load_vocabulary(rank_file), text.encode()
    start = draw.draw(st.integers(0, len(data)))
    stop = draw.draw(st.integers(start, len(data)))
    edited = byte_pairs.Prefixes(vocabulary, data)
    edited.replace(start, stop, new.encode())
    edited.append(b" end")
    fresh = byte_pairs.Prefixes(vocabulary, data[:start] + new.encode() + data[stop:] + b" end")
    assert (edited.data, edited.last) == (fresh.data, fresh.last)
    assert fresh.ids() == vocabulary._merge(fresh.data, below=len(vocabulary.tokens))
