"""Secret scan: credentials in text, found by pattern and by the names they are assigned to.

Fixed patterns find the usual forms (``password=...``, access key ids, long hexadecimal strings).
Beyond them, a small lexer reads every text as source code or configuration and cuts it into pairs
of a name and an expression: ``name = "literal"``, ``"name": "literal"``, ``name := 'a' + 'b'``,
``name: value``.  Constants are propagated, so in ``x = "..."; db_password = x`` the literal behind
``x`` is scored too.  A literal's score is the sensitivity of the best name it reaches, times how
much the literal looks like a credential rather than a placeholder.

Defined results: a NULL text counts as empty; spans are code-point offsets, end exclusive; a
literal inside a span of a fixed pattern is not reported again.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kind of the spans found through names; the others are the fixed patterns, in output order.
NAMED = "named"
PATTERNS = {
    # pattern, group that must be long enough, its least length
    "assign": (re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+))"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
KINDS = [*PATTERNS, NAMED]

TERM = r"""(?:"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|[A-Za-z0-9_./@$-]++)"""
PAIR = re.compile(rf"""(?<![\w.-])(["']?)([A-Za-z_][\w.-]*+)\1[ \t]*+(?::=|=>|=(?!=)|:(?!//))[ \t]*+({TERM}(?:[ \t]*\+[ \t]*{TERM})*+)""")
TERMS = re.compile(TERM)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

#: How surely a word in a name marks a credential.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7, "secret": 1.0,
    "token": 0.9, "credential": 0.9, "credentials": 0.9, "apikey": 1.0, "key": 0.6, "auth": 0.7,
    "bearer": 0.8, "private": 0.6, "signature": 0.6, "salt": 0.6, "dsn": 0.6,
}
PLACEHOLDER = re.compile(r"(?i)\$|^(?:<.*>|x+|\*+|\.+|none|null|true|false|changeme|example|your.*|.*placeholder.*|todo)$")
#: Literals that score less are not reported.
LEAST_SCORE = 0.4


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


class Term(NamedTuple):
    """A piece of an expression: a quoted literal, or a bare word that may name a constant."""
    value: str
    start: int
    quoted: bool


def pattern_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, group, least) in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                yield Span(kind, match.start(), match.end(), 1.0)


def pairs(text: str) -> Iterator[tuple[str, list[Term]]]:
    """Every name with the terms of the expression assigned to it."""
    if "=" not in text and ":" not in text:
        return
    for match in PAIR.finditer(text):
        terms = []
        for term in TERMS.finditer(text, match.start(3), match.end(3)):
            quoted = term[0][0] in "\"'"
            terms.append(Term(term[0][quoted:len(term[0]) - quoted], term.start() + quoted, quoted))
        yield match[2], terms


def sensitivity(name: str) -> float:
    """From 0 to 1: how surely something of this name is a credential."""
    return max((SENSITIVE.get(part.lower(), 0.0) for part in NAME_PARTS.findall(name)), default=0.0)


def strength(value: str) -> float:
    """From 0 to 1: how much a literal looks like a credential, by its bits of entropy."""
    if len(value) < 6 or " " in value or PLACEHOLDER.search(value):
        return 0.0
    bits = -sum(n * math.log2(n / len(value)) for n in Counter(value).values())
    words_only = value.isalpha() and (value.islower() or value.istitle())
    return min(1.0, bits / 30) * (0.4 if words_only else 1.0)


def named_spans(text: str) -> Iterator[Span]:
    """Literals that reach a sensitive name, directly or through other names."""
    constants: dict[str, list[Term]] = {}  # what each name stands for at this point of the text
    for name, terms in pairs(text):
        resolved = (x for t in terms for x in (constants.get(t.value, [t]) if not t.quoted else [t]))
        constants[name] = literals = list(dict.fromkeys(resolved))
        weight = sensitivity(name)
        if weight and (score := weight * strength("".join(t.value for t in literals))) >= LEAST_SCORE:
            for term in literals:
                if term.value:
                    yield Span(NAMED, term.start, term.start + len(term.value), round(score, 3))


def find_secrets(text: str | None) -> list[Span]:
    """All spans by start, then kind; each named literal once, with its best score."""
    text = text or ""
    known = sorted(pattern_spans(text), key=lambda s: s.start)
    best: dict[tuple[int, int], Span] = {}
    for span in named_spans(text):
        if not any(k.start <= span.start and span.end <= k.end for k in known):
            place = (span.start, span.end)
            best[place] = max(best.get(place, span), span, key=lambda s: s.score)
    return sorted([*known, *best.values()], key=lambda s: (s.start, KINDS.index(s.kind)))


def secrets_column(text: str) -> Column:
    """The secrets of a text as an array of ``kind``, ``start``, ``end`` and ``score``."""

    @F.pandas_udf("array<struct<kind: string, start: bigint, end: bigint, score: double>>")
    def secrets(texts: pd.Series) -> pd.Series:
        return pd.Series([[span._asdict() for span in find_secrets(text)] for text in texts], dtype=object)

    return secrets(text)
