"""BagMinHash: signatures whose agreement estimates the weighted Jaccard similarity of multisets.

A text is the multiset of its word shingles.  Every unit of a shingle's count carries a Poisson
process of points in time, each point assigned to one of the signature's components; a component
holds the time of its first point.  Two texts agree in a component exactly when its first point
belongs to a unit that both have, which happens with probability sum(min) / sum(max).

Counts are discretised into levels (0, 1], (1, 2], (2, 4], (4, 8], ...: one process serves a whole
level, and its points are halved down to the unit they belong to, so a shingle that occurs n times
costs log(n) processes.  Most processes have no point before the last component is filled, so they
are looked at once: the cost is one draw per distinct shingle, whatever the signature's length.
"""

from __future__ import annotations

import numpy as np

from lakeshore.llm.text import Words, letters_and_digits

SHINGLE_WORDS = 5
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Points drawn at a time: few enough for a processor's cache, many enough to outweigh numpy's calls.
DRAWS = 1 << 12


def nth(number: int) -> np.uint64:
    """A fixed random-looking offset for each number."""
    return np.uint64(number * int(GOLDEN) % 2 ** 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sort_each(values: np.ndarray, sizes: np.ndarray) -> None:
    """Sort consecutive runs of ``sizes`` values in place, each by itself."""
    ends = np.cumsum(sizes)
    for start, end in zip((ends - sizes).tolist(), ends.tolist()):
        values[start:end].sort()


def shingles(texts: list[str], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text number, 64-bit hash and count, in that order.

    A text of fewer than ``size`` words, but not none, is one shingle.
    """
    words = Words(texts, letters_and_digits)
    hashes, docs = words.hashes().astype(np.uint64), words.docs
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.diff(docs, prepend=-1))
    length = np.diff(first, append=len(docs))
    rolling = mix(hashes + GOLDEN)
    short, short_length = first[length < size], length[length < size]
    whole = rolling[short]  # texts that end before their first shingle is full
    for step in range(1, size):
        more = short_length > step
        whole[more] = mix(whole[more] * GOLDEN + hashes[short[more] + step])
        rolling = mix(rolling[:-1] * GOLDEN + hashes[step:])
    found = np.zeros_like(hashes)
    found[:len(rolling)] = rolling
    found[short] = whole
    sizes = np.maximum(length - size + 1, 1)
    starts = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
    docs, found = docs[starts], found[starts]
    sort_each(found, sizes)
    new = np.flatnonzero((np.diff(docs, prepend=-1) != 0) | (found != np.roll(found, 1)))
    return docs[new], found[new], np.diff(new, append=len(docs))


def signatures(docs: np.ndarray, hashes: np.ndarray, counts: np.ndarray, texts: int,
               components: int) -> np.ndarray:
    """One row of ``components`` times for each text; infinite for texts without shingles."""
    result = np.full((texts, components), np.inf)
    total = np.bincount(docs, counts, texts)
    horizon = components * (np.log(components) + 3) / np.maximum(total, 1)
    open_texts = total > 0
    while open_texts.any():
        chosen = open_texts[docs]
        _first_points(result, docs[chosen], hashes[chosen], counts[chosen], horizon)
        # A component without a point so far has its first one later: look twice as far.
        open_texts &= np.isinf(result).any(axis=1)
        horizon *= 2
    return result


def _first_points(result: np.ndarray, docs: np.ndarray, hashes: np.ndarray, counts: np.ndarray,
                  horizon: np.ndarray) -> None:
    """Enter all points up to each text's horizon into the signatures."""
    components = result.shape[1]
    first_times = result.reshape(-1)
    low, high = 0, 1  # the level holds the units low + 1 to high
    while len(docs):
        width = high - low
        seeds, of, units = mix(hashes + nth(high)), docs, counts
        times, number = np.zeros(len(of)), 0
        while len(of):
            # One row per process: its next points, several at once where few processes are left.
            steps = min(max(1, DRAWS // len(of)), 256)
            draws = mix(seeds[:, None] + np.arange(number + 1, number + steps + 1).astype(np.uint64) * GOLDEN)
            number += steps
            points = -np.log(((draws >> np.uint64(11)) + 0.5) * 2.0 ** -53) / width
            points[:, 0] += times
            points = np.cumsum(points, axis=1)
            near = points <= horizon[of][:, None]
            found = np.flatnonzero(near)
            process, places, found_times = found // steps, mix(draws.reshape(-1)[found]), points.reshape(-1)[found]
            unit = low + 1 + (places >> np.uint64(32)) % np.uint64(width)
            inside = unit <= units[process]
            component = of[process] * components + (places % np.uint64(components)).astype(np.int64)
            np.minimum.at(first_times, component[inside], found_times[inside])
            more = near[:, -1]
            seeds, of, units, times = seeds[more], of[more], units[more], points[more, -1]
        more = counts > high
        docs, hashes, counts = docs[more], hashes[more], counts[more]
        low, high = high, 2 * high


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each run of ``rows`` components; equal keys mean equal runs."""
    bits = signature.view(np.uint64).reshape(len(signature), -1, rows)
    keys = np.broadcast_to(np.arange(bits.shape[1], dtype=np.uint64), bits.shape[:2])
    for row in range(rows):
        keys = mix(keys * GOLDEN + bits[:, :, row])
    return keys.view(np.int64)
