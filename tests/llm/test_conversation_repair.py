import hashlib
import random
import re

import pytest

from lakeshore.llm import conversation_repair
from lakeshore.llm.conversation_repair import Repair, repair_summaries, repaired_turns

EDITS = {"K": 0, "R": 3, "D": 4, "I": 3}


def cheapest(turns):
    """All edit sequences of a short conversation, tried one by one: cost, letters, initials."""
    best = None

    def search(place, cost, letters, roles, inserted):
        nonlocal best
        if cost > (best[0] if best else 4 * len(turns)):
            return
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best or (cost, letters, roles), (cost, letters, roles))
        if inserted < 2:
            for role in "ua":
                search(place, cost + 3, letters + "I", roles + role, inserted + 1)
        if place < len(turns):
            initial, fault = turns[place]
            cut = 3 if fault == "truncated" else 0
            search(place + 1, cost + 4, letters + "D", roles, 0)
            if fault not in ("blank", "duplicate"):
                search(place + 1, cost + cut, letters + "K", roles + initial, 0)
                for role in "ua":
                    search(place + 1, cost + cut + 3, letters + "R", roles + role, 0)

    search(0, 0, "", "", 0)
    return best


def repair(turns):
    job = Repair(1)
    edits = [e for i, (role, fault) in enumerate(turns) for e in job.add((i, role, f"text {i}", fault))]
    edits += job.end()
    return (sum(e[3] for e in edits), "".join(e[2] for e in edits),
            "".join((e[6] or "")[:1] for e in edits if e[2] != "D"))


def random_turns(rng, count):
    return [(rng.choice("ssuuuaaax"), rng.choice([None, None, None, "truncated", "blank", "duplicate"]))
            for _ in range(count)]


def test_edits_match_all_sequences():
    rng = random.Random(1)
    for _ in range(150):
        turns = random_turns(rng, rng.randrange(6))
        assert repair(turns) == cheapest(turns), turns


@pytest.mark.parametrize("block", [1, 3])
def test_early_settlement_changes_nothing(monkeypatch, block):
    rng = random.Random(2)
    conversations = [random_turns(rng, 90) for _ in range(20)] + [[("u", None)] * 90, [("x", "truncated")] * 90]
    whole = [repair(turns) for turns in conversations]
    monkeypatch.setattr(conversation_repair, "BLOCK", block)
    assert [repair(turns) for turns in conversations] == whole


def test_undecided_turns_stay_few():
    job, most = Repair(1), 0
    rng = random.Random(3)
    for i, (role, fault) in enumerate(random_turns(rng, 20_000)):
        list(job.add((i, role, "", fault)))
        most = max(most, len(job.undecided))
    assert most <= 2 * conversation_repair.BLOCK


def test_summaries(spark):
    # Chat turns made up for this test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!  \n"),
        (2, 5, "user", "One."), (2, 5, "user", "One."), (2, 9, "assistant", "and so"),
        (3, None, "assistant", "Late."), (3, 1, None, None), (3, 2, "user", "\t "),
        (4, 0, "user", "Why."), (4, 1, "user", "Why not."), (4, 2, "assistant", "\u00a0"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id INT, turn INT, role STRING, text STRING, edit STRING")
    got = {r.conv_id: r for r in repair_summaries(turns).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(got[1]) == (1, 0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hello?\nassistant:Hi!  \n"))
    assert tuple(got[2]) == (2, 3, 0, 1, 1, 1, 7, "KDK", digest("user:One.\nassistant:and so"))
    assert tuple(got[3]) == (3, 0, 2, 0, 0, 2, 11, "IKDD", digest("user:\nassistant:Late."))
    assert tuple(got[4]) == (4, 0, 0, 0, 1, 1, 6, "KIKK",
                             digest("user:Why.\nassistant:\nuser:Why not.\nassistant:\u00a0"))
    repaired = [r for r in repaired_turns(turns).collect() if r.edit != "D"]
    assert [(r.role, r.text) for r in repaired if r.conv_id == 3] == [("user", ""), ("assistant", "Late.")]
    assert repair_summaries(turns.limit(0)).collect() == []


def test_one_long_conversation(spark):
    turns = spark.range(60_000).selectExpr(
        "7L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    (row,) = repair_summaries(turns.union(turns.filter("turn = 30001"))).collect()
    assert (row.cost, row.duplicate, row.illegal, len(row.audit)) == (4, 1, 1, 60_001)
    assert row.audit.index("D") == 30_002
