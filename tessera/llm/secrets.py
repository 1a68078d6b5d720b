"""Secret scan with an assignment-aware lexer.

Besides fixed patterns (credential assignments, access key ids, long hexadecimal runs),
lines that contain an assignment are lexed into names and literals.  Names that stand for
a literal are followed to later assignments, so ``k = "..."`` and then ``password = k``
marks the literal.  A literal is scored by how sensitive its target names are and by
whether it looks generated; it is reported from ``REPORT`` on.  People choose passwords
and passphrases themselves, so a quoted literal for such a name need not look generated.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from tessera.sources.tables import load

KINDS = ("assign", "access", "hex", "literal")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: Parts of names and how much each says that its value is secret.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.8, "apikey": 1.0,
             "credential": 0.9, "credentials": 0.9, "private": 0.6, "auth": 0.6, "authorization": 0.8, "key": 0.5, "signature": 0.4}
#: Each name above reaches this with a random literal.
REPORT = 1.35
_CHOSEN = re.compile("password|passwd|passphrase|pwd", re.I)
# The credentials that follow an authentication scheme, as in "Bearer ...".
_SCHEME = re.compile(r"""[A-Za-z][\w-]*[\x20\t]+([^\s"',;]+)""", re.A)
# A name, an assignment sign, and a quoted literal, a bare literal or another name.
_PAIR = re.compile(r"""([A-Za-z_][\w.-]{0,80})["']?[\x20\t]*(?::=|=>|[:=])[\x20\t]*(?:"([^"\n]*)"|'([^'\n]*)'|([^\s"',;(){}\[\]]+))""", re.A)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def name_score(name: str) -> float:
    """Sensitivity of a variable, key or field name, from its parts."""
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    pairs = ["".join(p) for p in zip(parts, parts[1:])]
    return sum(SENSITIVE.get(p, 0.0) for p in {*parts, *pairs})


def literal_score(literal: str) -> float:
    """How much a literal looks generated: entropy per character, for 8 characters and more."""
    if len(literal) < 8 or re.search(r"\s", literal):
        return 0.0
    counts = Counter(literal)
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in counts.values())
    capitals = sum(c.isupper() for c in literal) / len(literal)
    return min(1.0, entropy / 4) * (1.0 if re.search(r"[0-9]", literal) or 0.25 <= capitals <= 0.75 else 0.5)


def chosen_password(name: str, literal: str) -> bool:
    """Whether a quoted literal is a password or passphrase: neither masked nor a prompt that asks for one."""
    prompt = re.search(r"\s", literal) and _CHOSEN.search(literal)
    return bool(_CHOSEN.search(name)) and len(literal) >= 8 and len(set(literal)) > 2 and not prompt


def assigned_literals(text: str) -> Iterator[tuple[int, int, float]]:
    """``start, end, score`` of literals that sensitive names receive, directly or through other names."""
    known: dict[str, tuple[int, int, bool]] = {}
    for pair in _PAIR.finditer(text):
        kind = next(k for k in (2, 3, 4) if pair[k] is not None)
        start, end, quoted = *pair.span(kind), kind != 4
        if not quoted and pair[kind] in known:
            start, end, quoted = known[pair[kind]]
        known[pair[1]] = start, end, quoted
        sensitive = name_score(pair[1])
        if not sensitive:
            continue
        if "auth" in pair[1].lower() and (scheme := _SCHEME.match(text, start)):
            start, end = max((start, end), scheme.span(1), key=lambda span: literal_score(text[slice(*span)]))
        value = text[start:end]
        looks = 1.0 if quoted and chosen_password(pair[1], value) else literal_score(value)
        if looks:
            yield start, end, sensitive + looks


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind number, end`` of every secret in a text, in order, in code points."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "=" in text or ":" in text:
        plain = sorted(found)
        for start, end, score in assigned_literals(text):
            if score >= REPORT and not any(a <= start and end <= b for a, _, b in plain):
                found.append((start, 3, end))
    return sorted(set(found))


_SPAN = StructType().add("kind", StringType()).add("start", LongType()).add("end", LongType())


@F.arrow_udf(ArrayType(_SPAN))
def _scan(texts: pa.Array) -> pa.Array:
    rows = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t.as_py() or "")] for t in texts]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))


def find_secrets(docs: DataFrame, text: str = "text", to: str = "secrets") -> DataFrame:
    """``docs`` with column ``to``: kind, start and end (exclusive, in code points) of every
    secret, by start.  Spans of different kinds may overlap.  Null texts have none."""
    return docs.withColumn(to, _scan(F.col(text)))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest of the fixed-pattern spans and all spans of every document."""
    docs = find_secrets(load(spark, data_dir, "documents").select("doc_id", "text"), to="found")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return docs.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                       F.sha2(listed(F.filter("found", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
                       listed(F.col("found")).alias("spans"), count("literal").alias("n_literal"))
