"""Toxicity classifier: a bidirectional recurrent network over overlapping windows of words.

A few insults make a long text toxic, so the network never averages over whole documents.  It reads
windows of ``WINDOW`` words, each starting ``STRIDE`` words after the last, and a document's score
is that of its worst window.  A word enters as a learned vector of its own plus the sum of learned
vectors of its character n-grams, which also catch inflected and unseen forms.  Two gated recurrent
layers read the window from either end, attention weighs their states, and a logistic output gives
the window's score.

Training labels belong to whole documents.  It starts from random windows and then takes each
document's worst window under the network so far, for clean documents too.

Defined results: a text without letters, NULL included, scores 0; if the training rows hold fewer
than two labels, every text scores 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.text import Words, by_slices

WINDOW, STRIDE = 32, 16
NGRAMS = (3, 4)
BUCKETS = 1 << 15
DIMENSIONS = 8
HIDDEN = 8
#: Documents with this score or more count as toxic.
TOXIC_SCORE = 0.7

Weights = dict[str, np.ndarray]


def initial_weights(seed: int) -> Weights:
    random = np.random.default_rng(seed)
    shapes = {"letters": (DIMENSIONS, BUCKETS + 1), "words": (DIMENSIONS, BUCKETS),
              "enter": (2, 2 * DIMENSIONS, 3 * HIDDEN), "recur": (2, HIDDEN, 3 * HIDDEN),
              "enter_bias": (2, 1, 3 * HIDDEN), "focus": (2, HIDDEN), "out": (2, HIDDEN), "out_bias": (1,)}
    weights = {name: random.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
    for name in ("letters", "words"):
        weights[name][:] = 0  # what training never met says nothing
    return weights


def word_inputs(weights: Weights, words: Words) -> np.ndarray:
    """Each word's input: the sum of its n-gram vectors, then its own vector."""
    found = list(words.ngrams(NGRAMS, BUCKETS))
    letters = [np.add.reduceat(sum(v[buckets] for buckets in found), words.starts) for v in weights["letters"]]
    return np.concatenate([np.stack(letters, 1), weights["words"][:, words.hashes() % BUCKETS].T], 1)


def windows(docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows over words of the given (ascending) texts: word numbers by step, and texts.

    Every word is in some window, and neighbouring words in a common one.  Steps after the end of a
    text hold the number of words as padding.
    """
    first = np.flatnonzero(np.diff(docs, prepend=-1))
    length = np.diff(first, append=len(docs))
    count = np.maximum(1, -(-(length - WINDOW) // STRIDE) + 1)
    owner = np.repeat(np.arange(len(first)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = number * STRIDE + np.arange(WINDOW)[:, None]
    return np.where(at < length[owner], first[owner] + at, len(docs)), docs[first[owner]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def read_windows(weights: Weights, inputs: np.ndarray, places: np.ndarray, trace: list | None = None) -> tuple:
    """Each window's log odds; ``trace`` receives what the backward pass needs of every step."""
    entered = np.zeros((2, len(inputs) + 1, 3 * HIDDEN), np.float32)
    entered[:, :-1] = inputs @ weights["enter"] + weights["enter_bias"]
    steps, count = places.shape
    inside = (places < len(inputs)).astype(np.float32)
    state = np.zeros((2, count, HIDDEN), np.float32)
    focus, out = np.zeros((2, steps, count), np.float32)
    for t in range(steps):
        ends = (t, steps - 1 - t)  # one layer reads forwards, the other backwards
        x = np.stack([entered[side][places[end]] for side, end in enumerate(ends)])
        here = np.stack([inside[end] for end in ends])[:, :, None]
        past = state @ weights["recur"]
        gates = sigmoid(x[..., :2 * HIDDEN] + past[..., :2 * HIDDEN])
        keep, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
        fresh = np.tanh(x[..., 2 * HIDDEN:] + reset * past[..., 2 * HIDDEN:])
        before, state = state, (fresh + keep * (state - fresh)) * here
        for side, end in enumerate(ends):
            focus[end] += state[side] @ weights["focus"][side]
            out[end] += state[side] @ weights["out"][side]
        if trace is not None:
            trace.append((ends, here, before, keep, reset, fresh, past[..., 2 * HIDDEN:], state))
    attention = np.exp(focus - focus.max(axis=0)) * inside
    attention /= attention.sum(axis=0)
    return (attention * out).sum(axis=0) + weights["out_bias"], attention, out


def slopes(weights: Weights, words: Words, places: np.ndarray, wanted: np.ndarray) -> Weights:
    """Gradient of the mean logistic loss over windows that share no word."""
    inputs, trace = word_inputs(weights, words), []
    odds, attention, out = read_windows(weights, inputs, places, trace)
    error = (sigmoid(odds) - wanted) / len(wanted)
    to_out = error * attention
    to_focus = attention * error * (out - (attention * out).sum(axis=0))
    slope = {name: np.zeros_like(value) for name, value in weights.items()}
    slope["out_bias"][:] = error.sum()
    entered = np.zeros((2, len(inputs) + 1, 3 * HIDDEN), np.float32)
    carried = np.zeros((2, places.shape[1], HIDDEN), np.float32)
    for ends, here, before, keep, reset, fresh, past, state in reversed(trace):
        for side, end in enumerate(ends):
            slope["focus"][side] += to_focus[end] @ state[side]
            slope["out"][side] += to_out[end] @ state[side]
            carried[side] += (np.outer(to_focus[end], weights["focus"][side])
                              + np.outer(to_out[end], weights["out"][side]))
        carried *= here
        to_fresh = carried * (1 - keep) * (1 - fresh ** 2)
        to_keep = carried * (before - fresh) * keep * (1 - keep)
        to_reset = to_fresh * past * reset * (1 - reset)
        to_past = np.concatenate([to_keep, to_reset, to_fresh * reset], axis=2)
        for side, end in enumerate(ends):
            entered[side, places[end]] = np.concatenate([to_keep, to_reset, to_fresh], axis=2)[side]
        slope["recur"] += before.swapaxes(1, 2) @ to_past
        carried = carried * keep + to_past @ weights["recur"].swapaxes(1, 2)
    entered = entered[:, :-1]
    slope["enter"] = inputs.T @ entered
    slope["enter_bias"] = entered.sum(axis=1, keepdims=True)
    to_inputs = (entered @ weights["enter"].swapaxes(1, 2)).sum(axis=0)
    spread = np.repeat(to_inputs[:, :DIMENSIONS], words.ends - words.starts, axis=0)
    for buckets in words.ngrams(NGRAMS, BUCKETS):
        for d in range(DIMENSIONS):
            slope["letters"][d] += np.bincount(buckets, spread[:, d], BUCKETS + 1)
    slope["letters"][:, BUCKETS] = 0
    own = words.hashes() % BUCKETS
    for d in range(DIMENSIONS):
        slope["words"][d] = np.bincount(own, to_inputs[:, DIMENSIONS + d], BUCKETS)
    return slope


@dataclass
class ToxicityModel:
    weights: Weights | None

    def score(self, texts: list[str]) -> np.ndarray:
        """The score of each text's worst window."""
        scores = np.zeros(len(texts))
        words = Words(texts)
        if len(words) and self.weights:
            places, owner = windows(words.docs)
            odds = read_windows(self.weights, word_inputs(self.weights, words), places)[0]
            np.maximum.at(scores, owner, sigmoid(odds))
        return scores


def train(sample: pd.DataFrame, steps: int = 500, warm_up: int = 150, batch_windows: int = 128,
          rate: float = 0.05, seed: int = 7) -> ToxicityModel:
    """Fit the network to texts labelled 0 or 1 (columns ``text`` and ``label``)."""
    random = np.random.default_rng(seed)
    labels = sample["label"].to_numpy(dtype=int)
    of_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, of_label)):
        return ToxicityModel(None)
    model = ToxicityModel(initial_weights(seed))
    tokens = [text.split() for text in sample["text"]]
    parts = [[" ".join(t[at:at + WINDOW]) for at in range(0, max(1, len(t) - STRIDE), STRIDE)] for t in tokens]
    first_part = np.cumsum([0, *map(len, parts)])
    flat = [part for text in parts for part in text]
    worst = None
    squares = {name: np.full_like(value, 1e-8) for name, value in model.weights.items()}
    for step in range(steps):
        if step >= warm_up and (step - warm_up) % 50 == 0:
            scores = by_slices(flat, model.score)
            worst = [int(np.argmax(scores[a:b])) for a, b in zip(first_part, first_part[1:])]
        chosen = np.concatenate([random.choice(rows, batch_windows // 2) for rows in of_label])
        texts = [parts[i][worst[i] if worst and (labels[i] or random.random() < 0.7)
                          else random.integers(len(parts[i]))] for i in chosen]
        words = Words(texts)
        if not len(words):
            continue
        places, owner = windows(words.docs)
        once = np.unique(owner, return_index=True)[1]  # splitting at "'" may make a second window
        slope = slopes(model.weights, words, places[:, once], labels[chosen][owner[once]])
        for name, value in model.weights.items():
            squares[name] += slope[name] ** 2
            value -= rate * slope[name] / np.sqrt(squares[name])
    return model


def toxicity_column(spark: SparkSession, model: ToxicityModel, text: str = "text") -> Column:
    """How toxic a text's worst passage is, from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(by_slices(texts.tolist(), shared.value.score))

    return toxicity(text)
