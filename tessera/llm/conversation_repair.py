"""Repair of the turn structure of conversations by Knuth's lightest derivation.

A sound conversation holds an optional system turn and then user and assistant turns in
alternation, ending with the assistant.  An item ``(i, last)`` says that the first ``i``
rows have become such a beginning whose last turn has the initial ``last``.  Keeping,
re-attributing or deleting the next row and inserting an empty turn deduce one item from
another.  An item weighs ``(cost, audit)``, where the audit holds the initials of the
edits so far.  Every deduction makes that greater and keeps the order of two derivations
of one item (at equal cost neither audit begins with the other, as an insertion is never
free), so the agenda may pop the least item first and stop at the first goal.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

#: What each edit costs; a truncated turn that stays costs as much as a repair of its own.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
WHITE_SPACE = " \t\n\v\f\r"
#: Initials of the roles that may follow each initial; "" is the beginning.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}

Turn = tuple[str, str]


class Audit:
    """A string of edit initials, as a node of a tree that shares common beginnings.

    Besides its parent, a node knows one distant ancestor, so that comparing two strings
    takes logarithmic time and a long conversation is repaired in nearly linear time.
    """

    __slots__ = ("letter", "depth", "up", "jump", "longer")

    def __init__(self, up: Audit | None = None, letter: str = ""):
        self.letter, self.longer = letter, {}
        self.up, self.depth = up or self, up.depth + 1 if up else 0
        self.jump = self
        if up:
            far = up.jump
            self.jump = far.jump if up.depth - far.depth == far.depth - far.jump.depth else up

    def then(self, letter: str) -> Audit:
        if letter not in self.longer:
            self.longer[letter] = Audit(self, letter)
        return self.longer[letter]

    def _at(self, depth: int) -> Audit:
        node = self
        while node.depth > depth:
            node = node.jump if node.jump.depth >= depth else node.up
        return node

    def __lt__(self, other: Audit) -> bool:
        depth = min(self.depth, other.depth)
        one, two = self._at(depth), other._at(depth)
        if one is two:
            return self.depth < other.depth
        while one.up is not two.up:
            one, two = (one.jump, two.jump) if one.jump is not two.jump else (one.up, two.up)
        return one.letter < two.letter

    def __str__(self) -> str:
        letters, node = [], self
        while node.depth:
            letters.append(node.letter)
            node = node.up
        return "".join(reversed(letters))


def faults(turns: list[Turn]) -> list[str]:
    """The first fault of each turn: blank, duplicate (said before in the same role),
    truncated (does not end a sentence) or none."""
    seen, found = set(), []
    for turn in turns:
        said = turn[1].strip(WHITE_SPACE)
        found.append("blank" if not said else "duplicate" if turn in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add(turn)
    return found


def _deductions(i: int, last: str, turns: list[Turn], fault: list[str]) -> Iterator[tuple[int, str, int, str]]:
    """What follows from item ``(i, last)``: ``row, last, cost, edit``."""
    made = [r for r in _FOLLOWS[last] if r in _ROLES]
    yield from ((i, r, INSERT, "I") for r in made)
    if i == len(turns):
        return
    yield i + 1, last, DELETE, "D"
    if fault[i] not in ("blank", "duplicate"):
        more = TRUNCATED if fault[i] else 0
        yield from ((i + 1, r, REROLE + more, "R") for r in made)
        initial = turns[i][0][:1]
        if initial and initial in _FOLLOWS[last]:
            yield i + 1, initial, KEEP + more, "K"


def lightest_repair(turns: list[Turn], fault: list[str]) -> tuple[int, str]:
    """Cost and audit of the cheapest edits; of equal ones, the audit that sorts first."""
    agenda, final = [(0, Audit(), (0, ""))], set()
    while True:
        cost, audit, item = heapq.heappop(agenda)
        if item in final:
            continue
        if item[0] == len(turns) and item[1] in ("", "a"):
            return cost, str(audit)
        final.add(item)
        for i, last, more, edit in _deductions(*item, turns, fault):
            if (i, last) not in final:
                heapq.heappush(agenda, (cost + more, audit.then(edit), (i, last)))


def edited(turns: list[Turn], audit: str) -> list[Turn]:
    """The turns after the edits of an audit; the place of a turn decides a role that is made."""
    rows, done, last = iter(turns), [], ""
    for edit in audit:
        role, text = next(rows) if edit != "I" else ("", "")
        if edit != "D":
            if edit != "K":
                role = next(_ROLES[r] for r in _FOLLOWS[last] if r in _ROLES)
            done.append((role, text))
            last = role[0]
    return done


_REPAIRED = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("audit", pa.string()),
                       *((n, pa.int64()) for n in ("cost", "gaps", "blank", "duplicate", "truncated", "illegal"))])


def _repair(rows: list[dict]) -> dict:
    turns = [(r["role"], r["text"]) for r in rows]
    numbers = {r["turn"] for r in rows} - {None}
    fault = faults(turns)
    cost, audit = lightest_repair(turns, fault)
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
    return {"turns": [{"role": r, "text": t} for r, t in edited(turns, audit)], "audit": audit, "cost": cost,
            "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{kind: fault.count(kind) for kind in ("blank", "duplicate", "truncated")},
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs)}


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its id, the repaired ``turns`` (role and text), the ``audit``
    and ``cost`` of the edits, and what was found: ``gaps`` in the turn numbers, ``blank``,
    ``duplicate`` and ``truncated`` turns, and ``illegal`` successions of roles.

    Turns are ordered by number (null first), then role and text; repeated rows are
    duplicates.  Roles are known by their initials s, u and a.  Null roles and texts count
    as one space: such a role fits nowhere, such a text is blank.  Rows without a
    conversation id form one conversation, other columns play no part, and an empty table
    gives an empty one.  The turns of one conversation are held in one task, as they are in
    one row of the result; repairing them takes time in proportion to their number.
    """

    @F.arrow_udf(from_arrow_type(_REPAIRED))
    def repair(conversations: pa.Array) -> pa.Array:
        return pa.array([_repair(said.as_py()) for said in conversations], _REPAIRED)

    said = F.struct(F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit(" ")).alias("role"),
                    F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    grouped = turns.groupBy(F.col(conversation)).agg(F.array_sort(F.collect_list(said)).alias("said"))
    return grouped.select(conversation, repair("said").alias("r")).select(conversation, "r.*")
