"""Texts as numpy arrays: words and hashed character n-grams of many documents at once.

The learned operators read every character of the corpus.  They do it here on code-point arrays
instead of word by word in Python: a batch of documents becomes one array of characters cut into
words, and every character n-gram a bucket number in a table of weights.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np

#: Characters processed at a time; longer texts form a slice of their own.
SLICE_CHARS = 1 << 19
SPACE = 32


@cache
def _lower_case(belongs: Callable[[str], bool]) -> np.ndarray:
    """For each code point its lower case, or 0 where it does not belong to a word."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code in range(sys.maxunicode + 1):
        char = chr(code)
        if belongs(char):
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def letters() -> np.ndarray:
    """Words are runs of letters, in lower case."""
    return _lower_case(str.isalpha)


def letters_and_digits() -> np.ndarray:
    """Words are runs of letters and digits, in lower case."""
    return _lower_case(str.isalnum)


@cache
def printed() -> np.ndarray:
    """Words are cut at white space only and stay as they are."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    table[[code for code in range(sys.maxunicode + 1) if chr(code).isspace()]] = 0
    return table


class Words:
    """The words of a batch of texts.

    ``chars`` holds every word followed by one space, after a leading space.  Word ``i`` owns the
    characters from ``starts[i]`` (the space before it) up to ``ends[i]`` (the space after it), so
    n-grams see where words begin and end.  ``docs[i]`` is the number of its text.  ``alphabet`` says
    which characters form words.
    """

    def __init__(self, texts: list[str], alphabet: Callable[[], np.ndarray] = letters):
        joined = "\n".join(texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = alphabet()[codes]
        inside = codes != 0
        keep = inside.copy()
        keep[1:] |= inside[:-1]  # the first character after a word becomes its space
        kept = codes[keep]
        self.chars = np.concatenate([[SPACE], np.where(kept, kept, SPACE)]).astype(np.uint32)
        self.ends = np.flatnonzero(kept == 0) + 1
        self.starts = np.concatenate([[0], self.ends[:-1]]) if len(self.ends) else self.ends
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.docs = np.searchsorted(text_ends, np.flatnonzero(keep & ~inside), "left")

    def __len__(self) -> int:
        return len(self.ends)

    def hashes(self) -> np.ndarray:
        """A 32-bit hash of every whole word."""
        if not len(self):
            return np.zeros(0, np.uint32)
        lengths = self.ends - self.starts
        place = np.arange(len(self.chars) - 1) - np.repeat(self.starts, lengths)
        terms = self.chars[:-1] * _powers()[place % len(_powers())]
        return _mix(np.add.reduceat(terms, self.starts, dtype=np.uint32))

    def ngrams(self, sizes: tuple[int, ...], buckets: int) -> Iterator[np.ndarray]:
        """For each size the bucket of the n-gram at every character of ``chars[:-1]``.

        Where no n-gram of that size fits into the word and its two spaces, the bucket is
        ``buckets``: weight tables have a last row of zeros for it.
        """
        last = np.repeat(self.ends, self.ends - self.starts)
        place = np.arange(len(last))
        rolling = self.chars[:-1] if len(last) else self.chars[:0]
        for size in range(2, max(sizes) + 1):
            following = np.zeros(len(last), np.uint32)
            following[:max(0, len(self.chars) - size + 1)] = self.chars[size - 1:][:len(last)]
            rolling = rolling * np.uint32(0x01000193) ^ following
            if size in sizes:
                found = (_mix(rolling + np.uint32(size)) % np.uint32(buckets)).astype(np.int32)
                found[place + size - 1 > last] = buckets
                yield found


@cache
def _powers() -> np.ndarray:
    return np.cumprod(np.full(256, 0x9E3779B1, np.uint32), dtype=np.uint32)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread the low bits of 32-bit hashes over all bits."""
    values = (values ^ (values >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return (values ^ (values >> np.uint32(13))) * np.uint32(0xC2B2AE35) >> np.uint32(3)


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[slice]:
    """Runs of consecutive texts of about ``limit`` characters, so memory stays bounded."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def by_slices(texts: list[str | None], score: Callable[[list[str]], np.ndarray],
              limit: int = SLICE_CHARS) -> np.ndarray:
    """Apply ``score`` to runs of texts of bounded size; NULL counts as empty."""
    texts = [t or "" for t in texts]
    parts = [score(texts[s]) for s in slices(texts, limit)]
    return np.concatenate(parts) if parts else np.zeros(0)
