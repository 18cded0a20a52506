"""Language of texts by a bidirectional gated recurrent network over their bytes.

One gated unit reads a text's bytes forwards and one backwards. From both of
their states at a byte follow the chances of each language there, so every
position of a text has a label, and their mean over all positions labels the
text. The network is trained with numpy by backpropagation through time on
excerpts of labelled texts.

Texts are read in stretches of 128 bytes, at whose ends the states start anew,
so many stretches are computed together and memory doesn't grow with a text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Most excerpts of one language that a model is fitted on.
SAMPLE_EXCERPTS = 1_000
STRETCH = 128
UNKNOWN = "und"
_STATES = 8
# Stretches computed together: their states stay in a core's cache.
_BLOCK = 2048


@dataclass
class Reader:
    """One direction's gated unit: what each byte and the last state add to update gate, reset gate and candidate.

    Arrays have the stretches in their last dimension, which numpy runs through fastest.
    """

    inputs: np.ndarray
    states: np.ndarray

    def read(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """The state after each of ``steps`` (step, stretch), as (step, state, stretch); ``trace`` collects what training needs."""
        width = steps.shape[1]
        h, out = np.zeros((_STATES, width), np.float32), np.empty((len(steps), _STATES, width), np.float32)
        rows, recur = np.empty((width, 3 * _STATES), np.float32), np.ascontiguousarray(self.states.T)
        for t, now in enumerate(steps.astype(np.intp)):
            given = np.ascontiguousarray(np.take(self.inputs, now, 0, out=rows, mode="clip").T)
            kept = recur @ h
            gates = given[: 2 * _STATES]
            gates += kept[: 2 * _STATES]
            # The logistic function of twice the sum.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            update, reset = gates[:_STATES], gates[_STATES:]
            candidate = given[2 * _STATES :]
            candidate += reset * kept[2 * _STATES :]
            np.tanh(candidate, out=candidate)
            if trace is not None:
                trace.append((h, update, reset, candidate, kept[2 * _STATES :]))
            np.subtract(h, candidate, out=out[t])
            out[t] *= update
            out[t] += candidate
            h = out[t]
        return out

    def gradients(self, steps: np.ndarray, trace: list, on_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagation through time of the slopes ``on_states``, as slopes of ``inputs`` and ``states``."""
        slope_inputs, slope_states = np.zeros_like(self.inputs), np.zeros_like(self.states)
        ahead = 0.0
        for t in range(len(steps) - 1, -1, -1):
            before, update, reset, candidate, kept = trace[t]
            slope = on_states[t] + ahead
            on_candidate = slope * (1 - update) * (1 - candidate**2)
            on_update = slope * (before - candidate) * 2 * update * (1 - update)
            on_reset = on_candidate * kept * 2 * reset * (1 - reset)
            np.add.at(slope_inputs, steps[t], np.concatenate([on_update, on_reset, on_candidate]).T)
            on_kept = np.concatenate([on_update, on_reset, on_candidate * reset])
            slope_states += before @ on_kept.T
            ahead = slope * update + self.states @ on_kept
        return slope_inputs, slope_states


@dataclass
class LanguageModel:
    """Readers in both directions and what their states say about each language."""

    languages: list[str]
    forwards: Reader
    backwards: Reader
    weights: np.ndarray
    bias: np.ndarray

    def chances(self, stretches: np.ndarray) -> np.ndarray:
        """Each language's chance at every byte of ``stretches`` (stretch, step), as (step, language, stretch)."""
        steps = stretches.T
        ahead, back = self.forwards.read(steps), self.backwards.read(steps[::-1])[::-1]
        return _shares(self.weights[:, :_STATES] @ ahead + self.weights[:, _STATES:] @ back + self.bias)

    def label_bytes(self, text: str) -> list[str]:
        """The likeliest language at each byte of a text."""
        stretches, n = cut(text)
        if not n:
            return []
        best = self.chances(stretches).argmax(1).T.ravel()[:n]
        return [self.languages[k] for k in best]

    def pooled(self, texts: Iterable[str]) -> np.ndarray:
        """The mean chances of each language over all bytes of each whole text; zeros for an empty one."""
        sums, lengths = [], []
        waiting: list[tuple[int, np.ndarray, np.ndarray]] = []
        held = 0

        def add_up(full_only: bool) -> None:
            nonlocal waiting, held
            owners, stretches, sizes = (np.concatenate(part) for part in zip(*waiting))
            end = len(owners) // _BLOCK * _BLOCK if full_only else len(owners)
            for start in range(0, end, _BLOCK):
                block = slice(start, min(start + _BLOCK, end))
                chances = self.chances(stretches[block])
                last = sizes[block] < STRETCH
                if last.any():
                    chances[:, :, last] *= (np.arange(STRETCH)[:, None] < sizes[block][last])[:, None]
                np.add.at(totals, owners[block], chances.sum(0).T)
            waiting = [(owners[end:], stretches[end:], sizes[end:])]
            held = len(owners) - end

        texts = list(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for owner, text in enumerate(texts):
            stretches, n = cut(text)
            lengths.append(n)
            if n:
                sizes = np.full(len(stretches), STRETCH)
                sizes[-1] = n - STRETCH * (len(stretches) - 1)
                waiting.append((np.full(len(stretches), owner), stretches, sizes))
                held += len(stretches)
            if held >= 4 * _BLOCK:
                add_up(full_only=True)
        if held:
            add_up(full_only=False)
        return totals / np.maximum(1, lengths)[:, None]


def cut(text: str) -> tuple[np.ndarray, int]:
    """A text's bytes in rows of ``STRETCH``, the last filled up with spaces, and their number."""
    data = text.encode("utf-8", "replace")
    rows = -(-len(data) // STRETCH)
    return np.frombuffer(data.ljust(rows * STRETCH), np.uint8).reshape(rows, STRETCH), len(data)


def _shares(scores: np.ndarray) -> np.ndarray:
    """Chances from the scores of each language; states lie between -1 and 1, so the scores are small."""
    np.exp(scores, out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def fit(excerpts: list[tuple[str, str]], passes: int = 12, batch: int = 128, rate: float = 0.02, seed: int = 1) -> LanguageModel:
    """Train on ``(language, text)`` pairs, each text up to its first ``STRETCH`` bytes; every language weighs the same."""
    languages = sorted({language for language, _ in excerpts})
    kept = [(languages.index(language), *cut(text)) for language, text in excerpts]
    kept = [(label, rows[0], min(n, STRETCH)) for label, rows, n in kept if n]
    rng = np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    reader = lambda: Reader(draw(256, 3 * _STATES), draw(_STATES, 3 * _STATES))
    model = LanguageModel(languages, reader(), reader(), draw(len(languages), 2 * _STATES), np.zeros((len(languages), 1), np.float32))
    if len(languages) < 2 or not kept:
        return model
    labels, stretches = np.array([k[0] for k in kept]), np.array([k[1] for k in kept])
    weights = (np.arange(STRETCH)[:, None] < np.array([k[2] for k in kept])).astype(np.float32)
    weights *= (1 / np.bincount(labels, minlength=len(languages)))[labels]
    weights *= len(labels) / weights.sum()
    parts = [model.forwards.inputs, model.forwards.states, model.backwards.inputs, model.backwards.states, model.weights, model.bias]
    momenta, spreads = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    step, last = 0, passes * -(-len(labels) // batch)
    for _ in range(passes):
        order = rng.permutation(len(labels))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            step += 1
            slopes = _slopes(model, stretches[rows].T, labels[rows], weights[:, rows] / len(rows))
            for part, slope, momentum, spread in zip(parts, slopes, momenta, spreads):
                slope = np.clip(slope, -1, 1)
                momentum += 0.1 * (slope - momentum)
                spread += 0.01 * (slope**2 - spread)
                size = rate * (1 - step / (last + 1))
                part -= size * (momentum / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return model


def _slopes(model: LanguageModel, steps: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """The slopes of the weighted log loss at all positions, in the order of the model's parts."""
    traces: tuple[list, list] = [], []
    ahead = model.forwards.read(steps, traces[0])
    back = model.backwards.read(steps[::-1], traces[1])[::-1]
    states = np.concatenate([ahead, back], 1)
    wrong = _shares(model.weights @ states + model.bias)
    wrong[:, labels, np.arange(len(labels))] -= 1
    wrong *= weights[:, None]
    on_states = model.weights.T @ wrong
    return [
        *model.forwards.gradients(steps, traces[0], on_states[:, :_STATES]),
        *model.backwards.gradients(steps[::-1], traces[1], on_states[::-1, _STATES:]),
        np.tensordot(wrong, states, ([0, 2], [0, 2])),
        wrong.sum((0, 2))[:, None],
    ]


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE_EXCERPTS) -> LanguageModel:
    """Fit a model on an excerpt each of at most ``sample`` texts of every language in ``docs``.

    Rows without a text with a letter, or without a language, teach nothing. The
    texts with the lowest hashes of their ids and the places of their excerpts
    follow from the rows alone.
    """
    drawn = F.xxhash64(F.col(id_col), F.char_length(text_col))
    start = F.pmod(drawn, F.greatest(F.lit(1), F.char_length(text_col) - STRETCH)).cast("int") + 1
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike("\\p{L}")).select(
        F.col(lang_col).alias("lang"), drawn.alias("drawn"), F.substring(F.col(text_col), start, F.lit(STRETCH)).alias("excerpt")
    )
    # Only about twice as many rows as wanted reach the task that picks the lowest hashes, whatever a language's share.
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    chance = F.col("drawn") / F.lit(2.0**64) + 0.5
    few = labelled.join(counts, "lang").where(chance * F.col("n") <= 2 * sample + 100)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "excerpt"))
    rows = few.withColumn("place", place).where(F.col("place") <= sample).orderBy("lang", "place").collect()
    return fit([(r.lang, r.excerpt) for r in rows])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lang, score)`` for every row by its whole text alone.

    ``score`` is the mean chance of the language over the text's bytes. A NULL
    text and one without a letter get ``und`` and 0, as do all if the model knows
    no language.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            readable = np.array(batch.column(1).to_pylist(), bool)
            texts = (text.as_py() if wanted else "" for text, wanted in zip(batch.column(2), readable))
            chances = np.column_stack([model.pooled(texts), np.zeros(batch.num_rows)])
            best = np.where(readable, chances.argmax(1), len(names) - 1)
            scores = np.clip(chances[np.arange(len(best)), best], 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(scores)], ["id", "lang", "score"])

    readable = F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False)) if model.languages else F.lit(False)
    source = docs.select(F.col(id_col).alias("id"), readable.alias("readable"), F.col(text_col).alias("text"))
    return source.mapInArrow(labelled, f"id {source.schema['id'].dataType.simpleString()}, lang string, score double")
