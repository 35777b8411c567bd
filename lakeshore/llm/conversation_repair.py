"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn, or
nothing.  Roles are told apart by their first letter.  The edits, in the order of the turns:

* ``K`` keeps a turn for nothing, ``R`` gives it the role that is due for 3, ``D`` deletes it for 4;
* ``I`` inserts an empty user or assistant turn for 3;
* a turn that is cut off (its last printed character ends no sentence) costs 3 more unless deleted;
* blank turns, and turns whose role and text came before, have to go.

The search is a shortest path over turns and the role that is due.  A path has one integer as its
weight: the cost in the high digits, and below it one digit per edit letter, from the highest place
down, zeros behind the last one.  The least integer is the cheapest repair, and of equally cheap ones
that with the least letters; its low digits spell the edits out.

Two insertions in a row never pay (deleting a turn is cheaper), so there is one at most before each
turn and one at the end.  Then no path's letters are the beginning of another's that has come equally
far, and comparing them early is as good as comparing whole paths.

A path that costs over 7 more than the cheapest has lost: one deletion and one insertion at most take
the cheapest path to wherever the other may go.  Turns stream through in order.  Edits that all open
paths share are settled and written out, so a conversation of any length needs memory only for its
undecided end.

Defined results: a NULL role fits nowhere and a NULL text is blank; turns with a NULL number come
first; turns of one number follow in the order of role and text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COST = {"K": 0, "R": 3, "D": 4, "I": 3}
CUT_OFF_COST = 3
DIGIT = {letter: digit for digit, letter in enumerate("DIKR", 1)}
LETTER = {digit: letter for letter, digit in DIGIT.items()}
BITS = 3
#: What came last: nothing, or a turn with this initial.
STATES = ("", "s", "u", "a")
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
SOUND_ENDS = ("", "a")
#: Paths that cost more than this above the cheapest are given up.
HOPELESS = COST["D"] + COST["I"]
#: Turns that may stay undecided before shared edits are settled.
BLOCK = 128
START = (0, None, None, None)

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
EDIT_COLUMNS = ["conv_id", "turn", "edit", "cost", "fault", "role_before", "role", "text"]
#: Pairs of initials that may follow each other.
SOUND_PAIRS = {"su", "ua", "au"}
SUMMARY = ("gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, "
           "audit STRING, repaired_sha256 STRING")


def _add(weight: int, letter: str, cost: int, width: int) -> int:
    """The path's weight after one more edit; the zeros at the end tell where its letter goes."""
    low = weight & ((1 << BITS * width) - 1)
    place = ((low & -low).bit_length() - 1) // BITS if low else width
    return weight + (cost << BITS * width) + (DIGIT[letter] << BITS * (place - 1))


def _offer(paths: dict[str, int], state: str, weight: int) -> None:
    if state not in paths or weight < paths[state]:
        paths[state] = weight


def _insert(paths: dict[str, int], width: int) -> dict[str, int]:
    """The paths with at most one turn inserted."""
    found = dict(paths)
    for state, weight in paths.items():
        _offer(found, DUE[state], _add(weight, "I", COST["I"], width))
    return found


@lru_cache(1 << 14)
def extend(weights: tuple[int | None, ...], turns: str, width: int) -> tuple[int | None, ...]:
    """The least weight for each of ``STATES`` after some more turns.

    Each turn is one character: the initial of its role, in upper case if it is cut off, ``?`` for
    any other role (``!`` if cut off), or ``-`` if it has to go.
    """
    paths = {state: weight for state, weight in zip(STATES, weights) if weight is not None}
    for turn in turns:
        extra = CUT_OFF_COST if turn in "SUA!" else 0
        initial = turn.lower()
        after: dict[str, int] = {}
        for state, weight in _insert(paths, width).items():
            _offer(after, state, _add(weight, "D", COST["D"], width))
            if turn != "-":
                _offer(after, DUE[state], _add(weight, "R", COST["R"] + extra, width))
                if initial == DUE[state] or (state, initial) == ("", "s"):
                    _offer(after, initial, _add(weight, "K", COST["K"] + extra, width))
        limit = (min(after.values()) >> BITS * width) + HOPELESS + 1 << BITS * width
        paths = {state: weight for state, weight in after.items() if weight < limit}
    return tuple(paths.get(state) for state in STATES)


@lru_cache(1 << 14)
def finish(weights: tuple[int | None, ...], width: int) -> int:
    """The weight of the cheapest path to a sound end."""
    paths = _insert({s: w for s, w in zip(STATES, weights) if w is not None}, width)
    return min(paths[state] for state in SOUND_ENDS if state in paths)


def letters(weight: int, width: int) -> str:
    """The edits in the low digits of a weight."""
    digits = (weight >> BITS * place & (1 << BITS) - 1 for place in reversed(range(width)))
    return "".join(LETTER[digit] for digit in digits if digit)


class Repair:
    """The repair of one conversation, as its turns come in."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.last = ""  # initial of the last turn written out
        self.undecided: list[tuple] = []
        self.read = 0  # of the undecided turns, those already part of the paths
        self.weights, self.width = START, 2 * BLOCK + 1

    def add(self, turn: tuple) -> Iterator[tuple]:
        """Take ``(turn, role, text, fault)`` and yield the edits settled by now."""
        self.undecided.append(turn)
        if len(self.undecided) - self.read == BLOCK:
            self._extend()
            open_paths = [letters(w, self.width) for w in self.weights if w is not None]
            yield from self._settle(commonprefix(open_paths))

    def end(self) -> Iterator[tuple]:
        self._extend()
        yield from self._settle(letters(finish(self.weights, self.width), self.width))

    def _extend(self) -> None:
        turns = "".join(_kind(role, fault) for _, role, _, fault in self.undecided[self.read:])
        needed = 2 * len(self.undecided) + 1
        if needed > self.width:  # little was settled so far: more digits below
            self._shift(needed - self.width, keep_width=False)
        self.weights = extend(self.weights, turns, self.width)
        self.read = len(self.undecided)

    def _shift(self, digits: int, keep_width: bool) -> None:
        """Move all letters up by some digits; those that leave the top are settled."""
        low = (1 << BITS * self.width) - 1
        width = self.width if keep_width else self.width + digits
        fits = (1 << BITS * width) - 1
        self.weights = tuple(
            None if w is None else (w >> BITS * self.width << BITS * width) + ((w & low) << BITS * digits & fits)
            for w in self.weights)
        self.width = width

    def _settle(self, edits: str) -> Iterator[tuple]:
        place = 0
        for edit in edits:
            turn, role, text, fault = (None, None, "", None) if edit == "I" else self.undecided[place]
            place += edit != "I"
            cost = COST[edit] + (CUT_OFF_COST if fault == TRUNCATED and edit != "D" else 0)
            after = role
            if edit in "RI":
                after = ROLES[DUE[self.last]]
            if edit != "D":
                self.last = after[:1]
            yield self.conv_id, turn, edit, cost, fault, role, after, text
        del self.undecided[:place]
        self.read -= place
        self._shift(len(edits), keep_width=True)


def _kind(role: str | None, fault: str | None) -> str:
    if fault in (BLANK, DUPLICATE):
        return "-"
    initial = (role or "")[:1]
    if fault == TRUNCATED:
        return initial.upper() if initial in STATES[1:] else "!"
    return initial if initial in STATES[1:] else "?"


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    repair = None
    for batch in batches:
        rows: list[tuple] = []
        for conv_id, turn, role, text, fault in zip(*(batch[c].tolist() for c in batch.columns)):
            turn, fault = None if pd.isna(turn) else int(turn), fault or None
            if repair is None or conv_id != repair.conv_id:
                if repair:
                    rows.extend(repair.end())
                repair = Repair(conv_id)
            rows.extend(repair.add((turn, role, text, fault)))
        yield _frame(rows, EDIT_COLUMNS)
    if repair:
        yield _frame(list(repair.end()), EDIT_COLUMNS)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns, dtype=object)


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns with their first ``fault``: ``blank``, ``duplicate``, ``truncated`` or NULL."""
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return turns.withColumn("fault", F.when(F.coalesce(end, F.lit("")) == "", BLANK)
                            .when(F.row_number().over(same) > 1, DUPLICATE)
                            .when(~end.isin(".", "!", "?"), TRUNCATED))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """One row per edit, in the order of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A result row holds the ``edit``, its
    ``cost``, the turn's ``fault``, and its role before and after; inserted turns have no number.  The
    repaired conversation is every row but those with edit ``D``.

    A conversation is one sequence, so one task reads it, sorted, a batch at a time.
    """
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text").repartition("conv_id")
    ordered = with_faults(rows).sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInPandas(_edits, f"{_id_column(turns)}, turn BIGINT, edit STRING, cost BIGINT, fault STRING, "
                                       "role_before STRING, role STRING, text STRING")


def _id_column(rows: DataFrame) -> str:
    return f"conv_id {rows.schema['conv_id'].dataType.simpleString()}"


class Summary:
    """What was wrong with one conversation and what its repair did."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.turns, self.first, self.last = 0, None, None  # distinct turn numbers, the least and the greatest
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal, self.before = 0, None
        self.cost, self.audit = 0, []
        self.digest, self.empty = hashlib.sha256(), True

    def add(self, turn: int | None, edit: str, cost: int, fault: str | None, role_before: str | None,
            role: str | None, text: str | None) -> None:
        self.cost += cost
        self.audit.append(edit)
        if edit != "I":
            if turn is not None and turn != self.last:
                self.turns, self.last = self.turns + 1, turn
                self.first = turn if self.first is None else self.first
            if fault:
                self.faults[fault] += 1
            initial = (role_before or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in SOUND_PAIRS
            self.before = initial
        if edit != "D":
            line = f"{role}:{text}" if self.empty else f"\n{role}:{text}"
            self.digest.update(line.encode("utf-8", "surrogatepass"))
            self.empty = False

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit),
                self.digest.hexdigest())


def repair_summaries(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost, the edits and a checksum of the repair.

    ``gaps`` counts missing turn numbers, ``illegal`` the neighbours whose roles cannot follow each
    other before the repair.  ``repaired_sha256`` covers the repaired turns as ``role:text`` lines.
    """
    edits = repaired_turns(turns)
    names = ["conv_id", *(column.split()[0] for column in SUMMARY.split(", "))]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = None
        for batch in batches:
            rows = []
            values = zip(*(batch[c].tolist() for c in EDIT_COLUMNS))
            for conv_id, conversation in groupby(values, lambda edit: edit[0]):
                if summary is None or conv_id != summary.conv_id:
                    if summary:
                        rows.append(summary.row())
                    summary = Summary(conv_id)
                for _, turn, *edit in conversation:
                    summary.add(None if pd.isna(turn) else int(turn), *edit)
            yield _frame(rows, names)
        if summary:
            yield _frame([summary.row()], names)

    return edits.mapInPandas(summarise, f"{_id_column(turns)}, {SUMMARY}")
