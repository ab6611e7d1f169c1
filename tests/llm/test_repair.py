"""Repaired conversations, with edits compared to those of an exhaustive search. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from apura.llm.repair import CLOSING, chained, conversation_digests, passages, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, plan string"


def cheapest(roles: str, faults: str) -> tuple[int, str]:
    """Cost and least edits by a search over all paths in order of cost, then letters."""
    due = {"": "u", "s": "u", "u": "a", "a": "u"}
    paths, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, role = heapq.heappop(paths)
        if at == len(roles) and role in ("", "a"):
            return cost, edits
        if (at, role) in seen:
            continue
        seen.add((at, role))
        heapq.heappush(paths, (cost + 2, edits + "I", at, due[role]))
        if at < len(roles):
            heapq.heappush(paths, (cost + 3, edits + "D", at + 1, role))
            if faults[at] in "-t":
                more = cost + (faults[at] == "t")
                heapq.heappush(paths, (more + 2, edits + "R", at + 1, due[role]))
                if roles[at] == due[role] or (roles[at] == "s" and role == ""):
                    heapq.heappush(paths, (more, edits + "K", at + 1, roles[at]))


def test_edits_equal_exhaustive_search():
    draw = random.Random(5)
    for _ in range(1500):
        size = draw.randint(0, 10)
        roles, faults = "".join(draw.choices("sua ", [1, 4, 4, 1], k=size)), "".join(draw.choices("-bdt", [6, 1, 1, 2], k=size))
        expected, cut = cheapest(roles, faults), draw.randint(0, size)
        assert chained([passages(roles, faults, True)]) == expected
        assert chained([passages(roles[:cut], faults[:cut], True), passages(roles[cut:], faults[cut:], False)]) == expected
    assert chained([]) == (0, "") and set(CLOSING) == {"", "s", "u", "a"}


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 3, "user", "One."), (2, 5, "user", "Two"), (2, None, "system", "First."), (2, 6, "user", "One."), (2, 7, None, " \t"),
        (3, 1, "user", None), (3, 2, "", ""),
        (4, 1, None, "Who am I?"), (None, 1, "user", "Nowhere."),
        *((5, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 101) if i != 50),
    ]
    report, turns = repair_conversations(spark.createDataFrame([(*r, None) for r in rows], SCHEMA))
    return {r.conv_id: r[1:] for r in report.collect()}, turns


def test_report(repaired):
    report = repaired[0]
    assert report[1] == (0, 0, 0, 0, 0, 0, "KKK")
    # The repeated and the blank turn go, and the cut-off one becomes the assistant's.
    assert report[2] == (1, 1, 1, 1, 3, 9, "KKRDD")
    assert report[3] == (0, 2, 0, 0, 1, 6, "DD")
    assert report[4] == (0, 0, 0, 0, 0, 3, "D")
    assert report[5] == (1, 0, 0, 0, 1, 2, "K" * 49 + "I" + "K" * 50)


def test_turns_and_digests(repaired):
    turns = repaired[1]
    found = [tuple(r) for r in turns.where("conv_id < 5").orderBy("conv_id", "place").collect()]
    assert found == [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Hi."),
        (2, 1, "system", "First."), (2, 2, "user", "One."), (2, 3, "assistant", "Two"),
    ]
    digests = {r.conv_id: r.digest for r in conversation_digests(turns).collect()}
    assert digests[2] == hashlib.sha256(b"system:First.\nuser:One.\nassistant:Two").hexdigest()
    long = [f"{'user' if i % 2 else 'assistant'}:" + (f"Turn {i}." if i != 50 else "") for i in range(1, 101)]
    assert digests[5] == hashlib.sha256("\n".join(long).encode()).hexdigest()


def test_empty_table(spark):
    report, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == conversation_digests(turns).count() == 0
