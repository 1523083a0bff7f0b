"""Conversation repair against a search over all edits.  The turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from fundloom.llm import turn_repair
from fundloom.llm.turn_paths import cheapest_edits

COMPLETE, BEGUN = re.compile(r"(s?(ua)+)?"), re.compile(r"s?(ua)*u?")


def search(codes: str) -> str:
    """The cheapest edits by trying them in the order of cost and letters."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, roles = heapq.heappop(queue)
        if (at, roles[-1:], roles == "") in seen:
            continue
        seen.add((at, roles[-1:], roles == ""))
        if at == len(codes) and COMPLETE.fullmatch(roles):
            return letters
        arcs = [("I", 2, at, "u"), ("I", 2, at, "a")]
        if at < len(codes):
            arcs.append(("D", 3, at + 1, ""))
            if codes[at] != "x":
                late = codes[at].isupper()
                arcs += [("K", late, at + 1, codes[at].lower()), ("R", 2 + late, at + 1, "u"), ("R", 2 + late, at + 1, "a")]
        for letter, more, to, role in arcs:
            if BEGUN.fullmatch(roles + role):
                heapq.heappush(queue, (cost + more, letters + letter, to, roles + role))


def test_edits_are_cheapest_and_least():
    pick = random.Random(1)
    for _ in range(3000):
        codes = "".join(pick.choices("suaoSUAOx", [1, 9, 9, 1, 1, 2, 2, 1, 2], k=pick.randint(0, 12)))
        assert cheapest_edits(codes) == search(codes), codes


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "Hello?"), (2, 0, "user", "Hello?"), (2, 3, "assistant", "I would like"), (2, 5, "tool", " \n"),
    (3, None, None, None),
    (4, None, "user", "No number."), (4, 7, None, "No role."), (4, 8, "assistant", None),
    (None, 1, "assistant", "Nobody asked."),
]


def text_hash(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_repairs(spark):
    table = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn int, role string, text string, cost string")
    found = {r[0]: tuple(r[1:]) for r in turn_repair.repair_conversations(table).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", text_hash("system:Be kind.", "user:Hello?", "assistant:Hi!")),
        2: (3, 1, 1, 1, 2, 7, "KDKD", text_hash("user:Hello?", "assistant:I would like")),
        3: (0, 0, 0, 0, 0, 0, "", text_hash()),
        4: (0, 1, 0, 0, 2, 5, "KRD", text_hash("user:No number.", "assistant:No role.")),
        None: (0, 0, 0, 0, 0, 2, "IK", text_hash("user:", "assistant:Nobody asked.")),
    }
    assert turn_repair.repair_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize("waiting", [1, 7, 10_000])
def test_long_conversations_are_settled_in_parts(monkeypatch, waiting):
    monkeypatch.setattr(turn_repair, "WAITING", waiting)
    pick = random.Random(2)
    turns = [(i, pick.choice(["user", "assistant", "user", "assistant", "tool", "system"]), pick.choice(["a.", "b", ""])) for i in range(500)]
    talk = turn_repair.Conversation(1)
    for turn in turns:
        talk.add(*turn, repeated=False)
    codes = "".join(
        turn_repair.turn_code(role, unusable=not text, truncated=text == "b") for _, role, text in turns
    )
    result = talk.repaired()
    assert result[-2] == cheapest_edits(codes)
    whole = turn_repair.Conversation(1)
    whole.limit = 10_000
    for turn in turns:
        whole.add(*turn, repeated=False)
    assert whole.repaired() == result
