"""Passages that repeat themselves: maximal periodic runs of words.

Every run contains its Lyndon root, the longest Lyndon word at its place under one of the two orders
of the words.  These lengths come from the grouping phase of Baier's suffix sorter: positions are
grouped by their words and the groups taken from the greatest down; each position taken extends the
word of the nearest open position before it, which moves to a group of its own.  When a position is
taken, its longest Lyndon word reaches up to the next open position.  Each root is then extended to
both sides as far as words one period apart agree.

In a run of ``times`` periods every word occurs at least ``times`` times.  Stretches of rarer words are
set aside before, again and again, which leaves little of ordinary prose to search.

Defined results: NULL and empty texts have no runs and collapse to the empty text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeshore.llm.numbered import doubled, join_words, number_words, split_words
from lakeshore.llm.text import slices

#: A run has at least so many periods and so many words.
TIMES, WORDS = 4, 6
RUN = "STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>"


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """Words in the longest Lyndon word that starts at each place, under the order of ``ranks``."""
    n = len(ranks)
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))  # the nearest open places
    members: dict[int, list[int]] = {}
    for place, rank in enumerate(ranks):
        members.setdefault(rank, []).append(place)
    ordered = sorted(members)
    below = dict(zip(ordered, [None, *ordered]))
    above = dict(zip(ordered, [*ordered[1:], None]))
    group, unused = list(ranks), ordered[-1] + 1 if ordered else 0
    lengths = [0] * n
    current = ordered[-1] if ordered else None
    while current is not None:
        extended: dict[int, int] = {}
        for place in members[current]:
            if group[place] != current:
                continue  # moved up since
            before, after = left[place], right[place]
            lengths[place] = after - place
            if after < n:
                left[after] = before
            if before >= 0:
                right[before] = after
                extended[before] = extended.get(before, 0) + 1
        split: dict[tuple[int, int], list[int]] = {}
        for place, copies in extended.items():
            split.setdefault((copies, group[place]), []).append(place)
        # More copies of the greater word make a greater word: those groups end up on top.
        for copies, old in sorted(split, reverse=True):
            new, unused = unused, unused + 1
            members[new] = split[copies, old]
            for place in members[new]:
                group[place] = new
            upper = above[old]
            above[old], below[new], above[new] = new, old, upper
            if upper is not None:
                below[upper] = new
        current = below[current]
    return lengths


def frequent_stretches(words: np.ndarray, times: int, least: int) -> np.ndarray:
    """The places that may lie in a run, in stretches of consecutive places.

    Every word of a stretch occurs in it at least ``times`` times; a stretch has ``least`` words or more.
    """
    places = np.arange(len(words))
    while len(places):
        stretch = np.cumsum(np.diff(places, prepend=-2) != 1)
        word = pd.factorize(stretch * (words.max() + 1) + words[places])[0]
        may = (np.bincount(word)[word] >= times) & (np.bincount(stretch)[stretch] >= least)
        if may.all():
            break
        places = places[may]
    return places


class CommonExtension:
    """How far the words after (or before) two places agree, for many pairs of places at once."""

    def __init__(self, words: np.ndarray, longest: int):
        self.names = [words]
        while 2 ** len(self.names) <= longest:
            self.names.append(doubled(self.names[-1], 2 ** (len(self.names) - 1)))

    def after(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Equal words from ``one`` and ``other`` (the greater places) on."""
        found = np.zeros(len(one), np.int64)
        for level in reversed(range(len(self.names))):
            names = self.names[level]
            inside = np.flatnonzero(other + found < len(names))
            same = inside[names[(one + found)[inside]] == names[(other + found)[inside]]]
            found[same] += 2 ** level
        return found

    def before(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Equal words directly before ``one`` (the lesser places) and ``other``."""
        found = np.zeros(len(one), np.int64)
        for level in reversed(range(len(self.names))):
            names, back = self.names[level], found + 2 ** level
            inside = np.flatnonzero(one >= back)
            same = inside[names[(one - back)[inside]] == names[(other - back)[inside]]]
            found[same] += 2 ** level
        return found


def runs(words: np.ndarray, times: int = TIMES, least: int = WORDS) -> np.ndarray:
    """All runs in numbered words as rows of start, length and period, in that order."""
    places = frequent_stretches(words, times, least)
    cuts = np.flatnonzero(np.diff(places) != 1) + 1
    roots, periods, longest = [], [], 0
    for stretch in np.split(places, cuts) if len(places) else []:
        ranks = words[stretch].tolist()
        longest = max(longest, len(ranks))
        for order in (ranks, [-rank for rank in ranks]):
            roots.append(stretch)
            periods.append(lyndon_lengths(order))
    if not roots:
        return np.zeros((0, 3), np.int64)
    root, period = np.concatenate(roots), np.concatenate(periods)
    # The next period begins inside the text, with the same word.
    again = root + period < len(words)
    root, period = root[again], period[again]
    again = words[root] == words[root + period]
    root, period = root[again], period[again]
    extension = CommonExtension(words, longest)
    start = root - extension.before(root, root + period)
    length = root + period + extension.after(root, root + period) - start
    found = np.stack([start, length, period], axis=1)[length >= np.maximum(least, times * period)]
    return np.unique(found, axis=0)


def collapsed(words: list[bytes], found: np.ndarray) -> str:
    """The words without any that a run contains after its first period, one space between them."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    return join_words([words[place] for place in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def runs_column(text: str, times: int = TIMES, least: int = WORDS) -> Column:
    """``n_words``, the ``runs`` by start and period, and the ``collapsed`` text.

    A run is a stretch of words with smallest period ``period`` that no neighbouring word extends, of
    at least ``least`` words and ``times`` periods; ``start`` counts words from 0.
    """

    @F.pandas_udf(f"n_words BIGINT, runs ARRAY<{RUN}>, collapsed STRING")
    def find(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        counts, lists, short = [], [], []
        for part in slices(texts):
            rows = [split_words(t) for t in texts[part]]
            words, starts = number_words(rows)
            found = runs(words, times, least)
            cuts = np.searchsorted(found[:, 0], np.append(starts, len(words)))
            for row, start, a, b in zip(rows, starts, cuts, cuts[1:]):
                own = found[a:b] - [start, 0, 0]
                counts.append(len(row))
                lists.append([dict(zip(("start", "length", "period"), run)) for run in own.tolist()])
                short.append(collapsed(row, own) if b > a else join_words(row))
        return pd.DataFrame({"n_words": counts, "runs": lists, "collapsed": short})

    return find(text)
