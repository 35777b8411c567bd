"""Texts as numbered words, and windows of words as numbers, without any hashing.

Words are cut at ASCII white space only.  Equal words of a batch of texts have equal numbers, and so
have equal windows, which makes comparing two windows of any length one integer comparison.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def split_words(text: str | None) -> list[bytes]:
    """The words in UTF-8; NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def join_words(words: list[bytes]) -> str:
    return b" ".join(words).decode("utf-8", "surrogatepass")


def number_words(rows: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word of all ``rows``, and the place where each row begins.

    Every row is followed by one separator with a number of its own, so no window reaches over it
    and still equals another one.
    """
    seen: dict[bytes, int] = {}
    numbers: list[int] = []
    for row in rows:
        numbers.extend([seen.setdefault(word, len(seen)) for word in row])
        numbers.append(-1)
    lengths = np.fromiter(map(len, rows), np.int64, len(rows)) + 1
    ends = np.cumsum(lengths)
    found = np.array(numbers, np.int64)
    found[ends - 1] = len(seen) + np.arange(len(rows))
    return found, ends - lengths


def doubled(names: np.ndarray, width: int) -> np.ndarray:
    """Numbers for the windows of ``2 * width`` words, made from those of ``width`` words."""
    if len(names) <= width:
        return names[:0]
    return pd.factorize(names[:-width] * (names.max() + 1) + names[width:])[0].astype(np.int64)
