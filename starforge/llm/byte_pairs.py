"""Byte-level BPE by dynamic programming over prefixes, with exact appends and edits.

Each prefix of a byte string has exactly one last token that its encoding can
end with. Those last tokens are found from left to right: a vocabulary entry
that ends at a position is the one if it may stand beside the last token of
the prefix before it. The table of last tokens holds the encoding of every
prefix at once, so added bytes only extend it, and an edit only changes it
until it agrees with the old table again.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of the public byte-level vocabularies: pieces are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Entries of a task's lookup tables before they start anew.
_CACHED = 120_000
# Bytes of a batch whose results a task works out before it hands them on.
_BYTES_AT_ONCE = 1_000_000


class Vocabulary:
    """Tokens by rank, with the last merge that forms each of them."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        # The two tokens that merge into a token, and the token that two others merge into.
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, token in enumerate(self.tokens):
            if len(token) > 1:
                parts = self._merge(token, below=rank)
                if len(parts) == 2:
                    self.halves[rank] = (parts[0], parts[1])
                    self.merged[parts[0], parts[1]] = rank
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.finder.add_word(token.decode("latin-1"), (len(token), rank))
        self.finder.make_automaton()
        # For each token, which others may follow it, as far as that was asked.
        self._after: list[dict[int, bool]] = [{} for _ in self.tokens]
        self._asked = 0

    def _merge(self, data: bytes, below: int) -> list[int]:
        """``data`` after all merges into tokens of ranks under ``below``."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while True:
            best = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))) if len(parts) > 1 else (below, 0)
            if best[0] >= below:
                return [self.ranks[p] for p in parts]
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]

    def may_follow(self, a: int, b: int) -> bool:
        """Whether token ``b`` can stand right after token ``a`` in an encoding.

        Merges run by rank, the leftmost first among equals. They are undone
        here from the last one back: if the tokens that touch at the border
        could have merged before the merge just undone, they would have.
        """
        if self._asked == 4 * _CACHED:
            self.forget()
        self._asked += 1
        known = self._after[a][b] = (a, b) not in self.merged and self._border_holds(a, b)
        return known

    def forget(self) -> None:
        """Drop the answers about neighbouring tokens; they are worked out anew when asked for."""
        self._asked = 0
        for answers in self._after:
            answers.clear()

    def last_tokens(self, data: bytes, last: list[int], stop: Callable[[int], bool] | None = None) -> None:
        """Add the last token of each prefix of ``data`` that is longer than ``last``, until ``stop`` says so."""
        after, found = self._after, len(last)
        # Latin-1 has one character for each byte. Matches come by their end, the longest first.
        for at, (size, token) in self.finder.iter(data.decode("latin-1"), max(0, found - self.longest)):
            if at < found:
                continue
            if at >= size:
                before = last[at - size]
                fits = after[before].get(token)
                if not (fits or (fits is None and self.may_follow(before, token))):
                    continue
            last.append(token)
            found += 1
            if stop is not None and stop(found):
                return

    def tokens_until(self, last: list[int], end: int) -> list[int]:
        """The encoding of the first ``end`` bytes, from the last tokens of their prefixes."""
        found = []
        while end:
            found.append(last[end - 1])
            end -= len(self.tokens[found[-1]])
        return found[::-1]

    def _border_holds(self, a: int, b: int) -> bool:
        while True:
            split_a, split_b = self.halves.get(a), self.halves.get(b)
            if split_a is None and split_b is None:
                return True
            if split_b is None or (split_a is not None and a > b):
                undone, a = a, split_a[1]
                crossing = self.merged.get((a, b))
                if crossing is not None and crossing < undone:
                    return False
            else:
                undone, b = b, split_b[0]
                crossing = self.merged.get((a, b))
                if crossing is not None and crossing <= undone:
                    return False

    def encode(self, data: bytes) -> list[int]:
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        last: list[int] = []
        self.last_tokens(data, last)
        return self.tokens_until(last, len(data))


class Prefixes:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b"") -> None:
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; nothing before them is looked at again."""
        self.data += data
        self.vocabulary.last_tokens(self.data, self.last)

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Put ``data`` in place of the bytes from ``start`` to ``stop``."""
        old, shift = self.last, len(data) - (stop - start)
        self.data = self.data[:start] + data + self.data[stop:]
        self.last = old[:start]
        agreed = 0

        def settled(end: int) -> bool:
            """As many equal entries in a row as the longest token has bytes decide all later ones."""
            nonlocal agreed
            same = end - shift > stop and self.last[-1] == old[end - shift - 1]
            agreed = agreed + 1 if same else 0
            return agreed == self.vocabulary.longest

        self.vocabulary.last_tokens(self.data, self.last, settled)
        self.last += old[len(self.last) - shift :]

    def ids(self, end: int | None = None) -> list[int]:
        """The encoding of the first ``end`` bytes, all of them by default."""
        return self.vocabulary.tokens_until(self.last, len(self.data) if end is None else end)


class Splitter(dict):
    """Encodes texts piece by piece, looking up what it has met before.

    A space before a visible character always starts a piece, so texts are cut
    there first and the ids of each such stretch are kept, four bytes an id: keys are stretches
    without that space. Once full, the table starts anew and takes over what is
    still in use from the one before.
    """

    def __init__(self, vocabulary: Vocabulary, pattern: str) -> None:
        super().__init__()
        self.vocabulary = vocabulary
        self.earlier: dict[str, bytes] = {}
        self.encode_piece = functools.lru_cache(_CACHED)(lambda piece: array("i", vocabulary.encode(piece.encode())).tobytes())
        self.pieces = regex.compile(pattern).findall
        self.loose_space = regex.compile(r" (?:\s|$)").search
        self.starts = regex.compile(r"(?= \S)", regex.V1).split

    def __missing__(self, stretch: str) -> bytes:
        ids = self.earlier.get(stretch) or self.encode_pieces(" " + stretch)
        if len(stretch) < 100:
            if len(self) >= _CACHED:
                self.earlier = dict(self)
                self.clear()
            self[stretch] = ids
        return ids

    def forget(self) -> None:
        """Drop all tables but the vocabulary."""
        self.clear()
        self.earlier = {}
        self.encode_piece.cache_clear()
        self.vocabulary.forget()

    def encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self.encode_piece, self.pieces(text)))

    def encode(self, text: str) -> np.ndarray:
        if self.loose_space(text) is None:
            first, *rest = text.split(" ")
        else:
            first, *rest = self.starts(text)
            rest = [stretch[1:] for stretch in rest]
        return np.frombuffer(self.encode_pieces(first) + b"".join(map(self.__getitem__, rest)), np.int32)


def _ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


@functools.lru_cache(2)
def load_vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(_ranks(rank_file))


@functools.lru_cache(2)
def _splitter(rank_file: bytes, pattern: str) -> Splitter:
    return Splitter(load_vocabulary(rank_file), pattern)


def read_rank_file(path: str | None = None) -> bytes:
    """The lines "base64 token, rank" of a vocabulary; by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that results are handed on before they add up in memory."""
    for batch in batches:
        rows = max(1, batch.num_rows * _BYTES_AT_ONCE // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def encode_texts(docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``(id, ids)``: the token ids of each row's whole text, without special tokens.

    A NULL text counts as empty and gives no ids. Each row gives one row,
    whether or not its id is NULL or repeats; other columns are not read.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = _splitter(rank_file, pattern)
        for batch in _in_parts(batches):
            rows = [splitter.encode(text.as_py() or "") for text in batch.column(1)]
            offsets = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["id", "ids"])
        # The process goes on to other tasks, which need the memory.
        splitter.forget()
        # The worker may wait for other tasks long after this one.
        pa.default_memory_pool().release_unused()

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(encoded, f"id {source.schema['id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``(id, ids)`` rows with ``data``, the bytes that the ids stand for."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in _ranks(rank_file).items()}.__getitem__
        for batch in _in_parts(batches):
            data = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(data, pa.binary())], ["id", "ids", "data"])

    source = encoded.select("id", "ids")
    return source.mapInArrow(decoded, f"id {source.schema['id'].dataType.simpleString()}, ids array<int>, data binary")
