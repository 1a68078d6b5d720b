"""Conversation repair against an exhaustive search, on small made-up conversations."""

import random
import re

import pytest

from tessera.llm import conversation_repair as repair


def cheapest(turns, fault):
    """Every sequence of edits up to the cost of deleting all turns."""
    found = []

    def extend(i, roles, audit, cost):
        if cost > 4 * len(turns):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit))
        for r in "ua":
            extend(i, roles + r, audit + "I", cost + 3)
        if i < len(turns):
            extend(i + 1, roles, audit + "D", cost + 4)
            if fault[i] in ("", "truncated"):
                more = 3 if fault[i] else 0
                extend(i + 1, roles + turns[i][0][:1], audit + "K", cost + more)
                for r in "ua":
                    extend(i + 1, roles + r, audit + "R", cost + 3 + more)

    extend(0, "", "", 0)
    return min(found)


def test_repairs_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(50):
        turns = [(rng.choice(["system", "user", "assistant", " "]), rng.choice(["Yes.", "No!", "Well", " ", "Why?"])) for _ in range(rng.randrange(4))]
        fault = repair.faults(turns)
        cost, audit = repair.lightest_repair(turns, fault)
        assert (cost, audit) == cheapest(turns, fault)
        done = repair.edited(turns, audit)
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in done))


def test_audits_compare_like_strings():
    rng, nodes = random.Random(3), [repair.Audit()]
    for _ in range(400):
        nodes.append(rng.choice(nodes[-9:]).then(rng.choice("DIKR")))
    for _ in range(3000):
        one, two = rng.choice(nodes), rng.choice(nodes)
        assert (one < two) == (str(one) < str(two)) and (one is two) == (str(one) == str(two))


def test_long_conversation():
    turns = [("user", f"Is it {i}?") for i in range(20_000)]
    cost, audit = repair.lightest_repair(turns, repair.faults(turns))
    assert cost == 30_000 and len(audit) == 20_000 and set(audit) == {"K", "R"}


def test_table_of_turns(spark):
    # Made-up turns with nulls, a repeated row, a gap, and extra columns named like the results.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "It ends he"),
            (2, None, None, "Who?"), (2, None, "user", None), (3, 0, "user", ""), (None, 0, "user", "Hi!"), (None, 1, "assistant", "Hi!")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn int, role string, text string, audit string, cost int")
    got = {r.conv_id: r for r in repair.repair_conversations(turns).collect()}
    assert {i: (r.audit, r.cost, r.gaps, r.blank, r.duplicate, r.truncated, r.illegal) for i, r in got.items()} == {
        1: ("KKDK", 7, 2, 0, 1, 1, 1), 2: ("DD", 8, 0, 1, 0, 0, 1), 3: ("D", 4, 0, 1, 0, 0, 0), None: ("KK", 0, 0, 0, 0, 0, 0)}
    assert [tuple(t) for t in got[1].turns] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "It ends he")]
    assert got[2].turns == []
    assert repair.repair_conversations(turns.limit(0)).count() == 0


@pytest.mark.parametrize("text, fault", [("", "blank"), (" \v\f", "blank"), (" ", "truncated"), ("End. \n", ""), ("End. ", "truncated")])
def test_faults(text, fault):
    assert repair.faults([("user", text)]) == [fault]
