"""Language identification, word by word, with a linear-chain conditional random field.

Texts that switch language are common on the web, so every word gets its own label.  A word's
evidence is the sum of learned weights of its prefixes, suffixes and inner n-grams and of its
relative frequency in each language's lexicon; learned transitions say how likely the language
changes between two words.  Forward-backward gives each word's label probabilities, and a
document's language is the one expected to hold most of its words.

Defined results: a text that is NULL or has no letter is ``und`` with score 0; without training
rows every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.text import Words, by_slices

UNDETERMINED = "und"
NGRAMS = (2, 3, 4)
BUCKETS = 1 << 17
LEXICON = 1 << 17
#: Steps of the chain that are worked off side by side.
BLOCK = 128


@dataclass
class LanguageModel:
    languages: list[str]
    ngrams: np.ndarray       #: for each language the weight of each hashed n-gram
    lexicon: np.ndarray      #: log relative frequency of each hashed word in each language
    lexicon_weight: float
    transitions: np.ndarray  #: weight of a change from one language to another

    def evidence(self, words: Words) -> np.ndarray:
        """Each word's weight for each language."""
        found = list(words.ngrams(NGRAMS, BUCKETS))
        ngrams = [np.add.reduceat(sum(weights[buckets] for buckets in found), words.starts)
                  for weights in self.ngrams]
        return np.stack(ngrams, axis=1) + self.lexicon_weight * self.lexicon[words.hashes() % LEXICON]


def forward_backward(evidence: np.ndarray, transitions: np.ndarray,
                     first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward probabilities of a chain of words, up to a factor for each word.

    All texts of a batch form one chain; ``first`` marks the words at which a new text starts and
    the past is forgotten.  The chain is cut into blocks that advance side by side: products of
    their transition matrices carry the state from block to block, so the result is exact however
    long a text is.
    """
    n, k = evidence.shape
    blocks = -(-n // BLOCK)

    def by_step(values: np.ndarray, padding: float) -> np.ndarray:
        """Rows of the chain as (step, block, value)."""
        padded = np.full((blocks * BLOCK, values.shape[1]), padding)
        padded[:n] = values
        return np.ascontiguousarray(padded.reshape(blocks, BLOCK, -1).swapaxes(0, 1))

    weight = by_step(np.exp(evidence - evidence.max(axis=1, keepdims=True)) + 1e-12, 1.0)
    restart = by_step(first[:, None], 1.0) > 0  # also after the end, so that padding says nothing
    change = np.exp(transitions)

    def move(state: np.ndarray, change: np.ndarray, restart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """States after a change of label, divided by their former sums; and those sums."""
        both = state.reshape(-1, k) @ np.hstack([change, np.ones((k, k))])
        moved = (both[:, :k] / both[:, k:]).reshape(state.shape)
        return np.where(restart, 1.0, moved), both[:, k].reshape(state.shape[:-1])

    # What each block makes of every label it could start from.
    product, scale = np.tile(np.eye(k), (blocks, 1, 1)), np.zeros((blocks, k))
    for t in range(BLOCK):
        product, total = move(product, change, restart[t][:, None])
        product *= weight[t][:, None]
        scale += np.log(total)
    product *= np.exp(scale - scale.max(axis=1, keepdims=True))[:, :, None]
    enter, leave = np.ones((blocks, k)), np.ones((blocks, k))
    for b in range(1, blocks):
        state = enter[b - 1] @ product[b - 1]
        enter[b] = state / state.sum()
    for b in range(blocks - 2, -1, -1):
        state = product[b + 1] @ leave[b + 1]
        leave[b] = state / state.sum()

    forward, backward = np.empty_like(weight), np.empty_like(weight)
    state = enter
    for t in range(BLOCK):
        forward[t] = state = move(state, change, restart[t])[0] * weight[t]
    state = leave
    for t in range(BLOCK - 1, -1, -1):
        backward[t] = state
        state = move(weight[t] * state, change.T, restart[t])[0]
    return tuple(x.swapaxes(0, 1).reshape(-1, k)[:n] for x in (forward, backward))


def label_probabilities(evidence: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> np.ndarray:
    forward, backward = forward_backward(evidence, transitions, first)
    joint = forward * backward
    return joint / joint.sum(axis=1, keepdims=True)


def train(sample: pd.DataFrame, epochs: int = 4, run_words: int = 60, runs_per_text: int = 4,
          batch_runs: int = 200, rate: float = 0.3, seed: int = 7) -> LanguageModel:
    """Fit the field to texts of one language each (columns ``text`` and ``label``).

    Whole training texts never switch, so runs of up to ``run_words`` words from
    ``runs_per_text`` random texts are spliced into one chain: the transitions learn from the seams.
    """
    languages = sorted(sample["label"].unique())
    k = len(languages)
    model = LanguageModel(languages, np.zeros((k, BUCKETS + 1), np.float32),
                          np.zeros((LEXICON, k), np.float32), 1.0, np.zeros((k, k)))
    if not k:
        return model
    labels = sample["label"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    texts = sample["text"].tolist()

    words = Words(texts)
    counts = np.zeros((LEXICON, k))
    np.add.at(counts, (words.hashes() % LEXICON, labels[words.docs]), 1)
    shares = (counts + 0.1) / (counts.sum(axis=0) + 0.1 * LEXICON)
    seen = counts.sum(axis=1, keepdims=True) > 1  # a word met once would give its own label away
    model.lexicon = (seen * np.clip(np.log(shares / shares.mean(axis=1, keepdims=True)), -3, 3)).astype(np.float32)

    random = np.random.default_rng(seed)
    squares = np.full_like(model.ngrams, 1e-2)
    change_squares = np.full((k, k), 1e-2)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch_runs):
            chosen = order[at:at + batch_runs]
            runs = []
            for i in chosen:
                tokens = texts[i].split()
                start = random.integers(0, max(1, len(tokens) - run_words))
                runs.append(" ".join(tokens[start:start + random.integers(1, run_words + 1)]))
            words = Words(runs)
            if not len(words):
                continue
            wanted = np.eye(k)[labels[chosen][words.docs]]
            text_of = words.docs // runs_per_text
            first = np.diff(text_of, prepend=-1) > 0
            evidence = model.evidence(words)
            forward, backward = forward_backward(evidence, model.transitions, first)
            found = forward * backward
            error = found / found.sum(axis=1, keepdims=True) - wanted
            for buckets in words.ngrams(NGRAMS, BUCKETS):
                spread = np.repeat(error, words.ends - words.starts, axis=0)
                for j in range(k):
                    slope = np.bincount(buckets, spread[:, j], BUCKETS + 1)
                    squares[j] += slope ** 2
                    model.ngrams[j] -= rate * slope / np.sqrt(squares[j])
            model.ngrams[:, BUCKETS] = 0
            # Expected against actual changes between neighbouring words of one text.
            inner = ~first[1:]
            ahead = np.exp(evidence[1:] - evidence[1:].max(axis=1, keepdims=True)) * backward[1:]
            pairs = forward[:-1, :, None] * np.exp(model.transitions) * ahead[:, None, :]
            pairs /= pairs.sum(axis=(1, 2), keepdims=True)
            slope = (pairs[inner].sum(axis=0) - wanted[:-1][inner].T @ wanted[1:][inner])
            change_squares += slope ** 2
            model.transitions -= rate * slope / np.sqrt(change_squares)
    return model


def identify(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """For each text the number of its language (-1: undetermined) and that language's share."""
    result = np.tile([-1.0, 0.0], (len(texts), 1))
    words = Words(texts)
    if not len(words) or not model.languages:
        return result
    first = np.diff(words.docs, prepend=-1) > 0
    shares = label_probabilities(model.evidence(words), model.transitions, first)
    starts = np.flatnonzero(first)
    expected = np.add.reduceat(shares, starts, axis=0)
    expected /= expected.sum(axis=1, keepdims=True)
    result[words.docs[starts], 0] = expected.argmax(axis=1)
    result[words.docs[starts], 1] = np.minimum(1, expected.max(axis=1))
    return result


def language_column(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A struct of the text's ``language`` and ``score`` (the expected share of its words)."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("language STRING, score DOUBLE")
    def language(texts: pd.Series) -> pd.DataFrame:
        found = by_slices(texts.tolist(), lambda part: identify(shared.value, part)).reshape(-1, 2)
        names = np.array([*shared.value.languages, UNDETERMINED], dtype=object)
        return pd.DataFrame({"language": names[found[:, 0].astype(int)], "score": found[:, 1]})

    return language(text)
