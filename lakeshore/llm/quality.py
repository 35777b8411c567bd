"""Quality classifier: supervised subword embeddings averaged per document.

Every word, every pair of neighbouring words and every character n-gram of a word has a hashed,
learned vector.  A document is the average of its vectors, and a softmax over that average gives
the probability of each label.  Vectors and softmax are trained together by stochastic gradient
descent in numpy.

Words are cut at white space and keep case and punctuation, which carry much of the signal.  A pair
of words is hashed by the difference of its hashes, so all repetitions of a word share one vector.

Defined results: a NULL text counts as empty, and an empty text gets the score of the softmax's
bias alone; if the training rows hold fewer than two labels, every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.text import Words, by_slices, printed

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 17
#: Documents that score less are taken for junk.
KEEP_SCORE = 0.3
#: Vectors learn faster than the softmax: each of them gets a small share of a document's error.
VECTOR_PULL = 10.0


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words, word pairs and n-grams, and the number of each one's text."""
    words = Words(texts, printed)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = words.hashes()
    pairs = (hashes[1:] - hashes[:-1]) % BUCKETS
    same_text = words.docs[1:] == words.docs[:-1]
    buckets, docs = [hashes % BUCKETS, pairs[same_text]], [words.docs, words.docs[1:][same_text]]
    doc_of_char = np.repeat(words.docs, words.ends - words.starts)
    for found in words.ngrams(NGRAMS, BUCKETS):
        inside = found < BUCKETS
        buckets.append(found[inside])
        docs.append(doc_of_char[inside])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(docs)


@dataclass
class QualityModel:
    """The trained classifier, reduced to what scoring needs.

    Averaging and the softmax's inner product commute, so each vector is stored as its
    contribution to the log odds of label 1.
    """
    contribution: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability of label 1 for each text."""
        buckets, docs = features(texts)
        total = np.bincount(docs, self.contribution[buckets], len(texts))
        count = np.maximum(1, np.bincount(docs, minlength=len(texts)))
        return 1 / (1 + np.exp(-(total / count + self.bias)))


def train(sample: pd.DataFrame, dimensions: int = 8, steps: int = 300, batch_texts: int = 32,
          rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit vectors and softmax to texts labelled 0 or 1 (columns ``text`` and ``label``).

    Each step sees as many texts of either label, drawn at random, so a rare label counts in full.
    """
    random = np.random.default_rng(seed)
    texts, labels = sample["text"].tolist(), sample["label"].to_numpy(dtype=int)
    of_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, of_label)):
        return QualityModel(np.zeros(BUCKETS), 0.0)
    vectors = random.normal(0, 0.1, (dimensions, BUCKETS)).astype(np.float32)
    softmax, bias = random.normal(0, 0.5, (2, dimensions)), np.zeros(2)
    for step in range(steps):
        chosen = np.concatenate([random.choice(rows, batch_texts // 2) for rows in of_label])
        wanted = np.eye(2)[labels[chosen]]
        buckets, docs = features([texts[i] for i in chosen])
        share = 1 / np.maximum(1, np.bincount(docs, minlength=len(chosen)))
        average = np.stack([np.bincount(docs, v[buckets], len(chosen)) * share for v in vectors], 1)
        odds = np.exp(average @ softmax.T + bias)
        error = odds / odds.sum(axis=1, keepdims=True) - wanted
        now = rate * (1 - step / steps)
        pull = VECTOR_PULL * (error @ softmax) * share[:, None]
        for j, vector in enumerate(vectors):
            vector -= now * np.bincount(buckets, pull[docs, j], BUCKETS)
        softmax -= now * error.T @ average / len(chosen)
        bias -= now * error.mean(axis=0)
    return QualityModel((softmax[1] - softmax[0]) @ vectors, float(bias[1] - bias[0]))


def quality_column(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """The probability, from 0 to 1, that a text is of good quality."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(by_slices(texts.tolist(), shared.value.score))

    return quality(text)
