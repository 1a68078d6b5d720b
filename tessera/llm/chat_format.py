"""Chat formatting by incremental black-box rendering.

A template is any function from a list of turns to one string.  It is called on each
prefix of a conversation; what a new turn adds to the previous output is that turn's
span.  Two one-character probes in place of the turn's text show where the text itself
lies in the span.  If an output does not begin with the previous one, the template
rewrites history; texts are then located by probing the finished output instead.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructType

from tessera.sources.tables import load

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# What follows the first character of strings that tokenizers treat as control tokens.
_CONTROL = r"(?=\|im_start\|>|\|im_end\|>|s>|/s>|INST\]|/INST\])"
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)


def escape(text: str) -> str:
    """Break up control strings inside a text; ``unescape`` restores it exactly."""
    return re.sub(r"([<\[]\\*)" + _CONTROL, r"\1\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return re.sub(r"([<\[]\\*)\\" + _CONTROL, r"\1", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between markers, its role on the first line."""
    name = lambda role: escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return "".join(f"<|im_start|>{name(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of an output of ``marked_turns``."""
    plain = lambda role: re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
    return [(plain(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _shared(one: str, other: str) -> int:
    """How many leading characters two strings have in common."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _probe(turns: list[Turn], i: int, template: Template, whole: str) -> tuple[int, int]:
    """Bounds of the text of turn ``i`` in ``whole``; empty if the template leaves it out."""
    one, other = (template([*turns[:i], (turns[i][0], probe), *turns[i + 1:]]) for probe in "01")
    start = _shared(one, other)
    if start == len(one):
        return len(whole), len(whole)
    return start, len(whole) - (len(one) - start - 1)


def _added(turns: list[Turn], earlier: list[Turn], template: Template, whole: str) -> list[tuple[int, int, int, int]] | None:
    """What each turn adds to the output of those before it, for which ``earlier`` stands.

    None if an output does not begin with the previous one, or if the additions are not
    what ``whole`` consists of.
    """
    spans, end = [], 0
    for i, turn in enumerate(turns):
        prefix = [*earlier[:i], turn]
        before, now = template(earlier[:i]) if i else "", template(prefix)
        added = now[len(before):]
        if not now.startswith(before) or not whole.startswith(added, end):
            return None
        text = [end + at - len(before) for at in _probe(prefix, i, template, now)]
        spans.append((end, end + len(added), *text))
        end += len(added)
    return spans if end == len(whole) else None


def locate_turns(turns: list[Turn], template: Template) -> tuple[str, list[tuple[int, int, int, int]], bool]:
    """The finished output, ``start, end, text_start, text_end`` of each turn, and whether
    the template rewrites history (then a turn's span is that of its text).

    Prefixes are first rendered with short texts in earlier turns, so that a long
    conversation is not rendered in full for each turn.  If the additions do not make up
    the finished output, they are rendered again with the real texts.
    """
    whole = template(turns)
    for earlier in ([(role, "0") for role, _ in turns], turns):
        spans = _added(turns, earlier, template, whole)
        if spans is not None:
            return whole, spans, False
    return whole, [(*at, *at) for at in (_probe(turns, k, template, whole) for k in range(len(turns)))], True


_SPAN = StructType()
for _name in ("start", "end", "text_start", "text_end"):
    _SPAN = _SPAN.add(_name, LongType())
_FORMATTED = (StructType().add("formatted", StringType()).add("spans", ArrayType(_SPAN))
              .add("rewrites_history", BooleanType()))


def format_conversations(turns: DataFrame, template: Template = marked_turns, conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: ``formatted`` text, ``roles``, ``spans`` of the turns in code
    points, and ``rewrites_history``.

    Turns are ordered by number, then role and text; repeated rows are repeated turns.
    Null roles and texts are empty, and rows without a conversation id form one conversation.
    Each turn renders the markers of all turns before it, but not their texts.
    """

    @F.arrow_udf(_FORMATTED)
    def render(conversations: pa.Array) -> pa.Array:
        rows = []
        for said in conversations:
            whole, spans, rewrites = locate_turns([(t["role"], t["text"]) for t in said.as_py()], template)
            rows.append({"formatted": whole, "rewrites_history": rewrites, "spans": [
                dict(zip(("start", "end", "text_start", "text_end"), span)) for span in spans]})
        span = pa.struct([(n, pa.int64()) for n in ("start", "end", "text_start", "text_end")])
        return pa.array(rows, pa.struct([("formatted", pa.string()), ("spans", pa.list_(span)), ("rewrites_history", pa.bool_())]))

    said = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(conversation)).agg(F.array_sort(F.collect_list(said)).alias("turns"))
    return grouped.select(conversation, F.col("turns.role").alias("roles"), render("turns").alias("r")).select(conversation, "roles", "r.*")


def _digests() -> Callable[[Column, Column, Column], Column]:
    kind = (StructType().add("n_turns", LongType()).add("turns_sha256", StringType()).add("loss_chars", LongType())
            .add("loss_sha256", StringType()))

    @F.arrow_udf(kind)
    def digests(formatted: pa.Array, roles: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for whole, role, span in zip(formatted.to_pylist(), roles.to_pylist(), spans.to_pylist()):
            turns = read_turns(whole)
            loss = "".join(unescape(whole[s["text_start"]:s["text_end"]]) for r, s in zip(role, span) if r == "assistant")
            said = "".join(f"{r}\n{t}\n" for r, t in turns)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest()))
        columns = list(zip(*rows)) or [[], [], [], []]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string()) * 2)], kind.names)

    return digests


def formatted_digests(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: its turns, and the text
    that a model is trained on (everything that the assistant says)."""
    done = format_conversations(turns)
    return done.select("conv_id", _digests()("formatted", "roles", "spans").alias("d"), F.length("formatted").cast("long").alias("formatted_chars"),
                       "rewrites_history").select("conv_id", "d.*", "formatted_chars", "rewrites_history")


def conversation_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """``formatted_digests`` of every conversation."""
    return formatted_digests(load(spark, data_dir, "conversations"))
