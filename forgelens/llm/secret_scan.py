"""Secrets in texts: fixed patterns, and a lexer that follows what a literal is assigned to.

The patterns find what looks like a secret by itself. The lexer reads the assignments of
source and configuration text as pairs of a name and a literal, carries literals over to
the names that they are passed on to (``a = "x"; password = a``), and scores each literal
by the most sensitive of its names and by how much it looks like a key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from forgelens.llm.rows import identified

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "literal")

# A name, then = or : or :=, => or a type in between (``key: str = ``), and what it is given.
NAME = re.compile(r"(?<![\w$.-])[A-Za-z_$][\w$.-]*+")
GIVEN = re.compile(r"""["'`\]]?[ \t]*+(?::[ \t]*+[A-Za-z_][\w.]*+[ \t]*+=(?!=)|[:=]>|:=|[:=](?![=:/]))[ \t]*+""")
OPERAND = re.compile(
    r"""(?P<prefix>[rbuf]{0,2})(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"|'(?P<single>(?:[^'\\\n]|\\.)*+)'|`(?P<back>[^`\n]*+)`)"""
    r"""|\$\{?(?P<reference>[A-Za-z_]\w*+)\}?|(?P<bare>[^\s"'`,;(){}\[\]<>|&]++)""",
    re.IGNORECASE,
)
PLUS = re.compile(r"[ \t]*+\+\s*+")
PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# How much each part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.7, "secret": 1.0, "token": 0.9, "credential": 0.9,
    "credentials": 0.9, "apikey": 1.0, "private": 0.5, "api": 0.4, "access": 0.4, "auth": 0.5, "signing": 0.5, "encryption": 0.5,
    "key": 0.5, "bearer": 0.8, "authorization": 0.8,
}
# A name that ends like this describes a secret but does not hold it.
DESCRIBING = {
    "length", "count", "size", "limit", "type", "name", "field", "label", "hint", "url", "uri", "path", "file", "header", "prefix",
    "format", "id", "ttl", "expiry", "policy", "regex", "pattern", "placeholder", "help", "message", "column", "index",
}
PLACEHOLDER = re.compile(r"^(?:<.*>|\$\{.*\}|%\(.*\)s|\{\{.*\}\}|x+|\*+|\.+|none|null|true|false)$|example|changeme|change_me|placeholder|your[-_]|dummy|redacted", re.IGNORECASE)


class Span(NamedTuple):
    """A finding: characters ``start`` to ``end`` (exclusive), for literals with their name and score."""

    kind: str
    start: int
    end: int
    name: str | None = None
    score: float | None = None


def sensitivity(name: str) -> float:
    """0 to 1: how surely a value of this name is a secret."""
    parts = [p.lower() for p in PART.findall(name)]
    if not parts or parts[-1] in DESCRIBING:
        return 0.0
    return min(1.0, sum(SENSITIVE.get(p, 0.0) for p in set(parts)))


def secrecy(value: str, quoted: bool) -> float:
    """0 to 1: how much a literal looks like a key and not like a word or a placeholder."""
    if len(value) < 6 or len(set(value)) < 4 or PLACEHOLDER.search(value) or any(c.isspace() for c in value):
        return 0.0
    classes = sum(map(bool, (re.search("[a-z]", value), re.search("[A-Z]", value[1:]), re.search("[0-9]", value), re.search(r"[^A-Za-z0-9.]", value))))
    return min(1.0, len(value) / 8) * (1.0 if classes > 1 else 0.6 if quoted else 0.3)


def assignments(text: str) -> Iterator[tuple[str, list[tuple[str, int, int, bool]], list[str]]]:
    """Each assigned name, the literals given to it as (text, start, end, quoted), and the names passed on to it."""
    end = 0
    for name in NAME.finditer(text):
        if name.start() < end or not (given := GIVEN.match(text, name.end())):
            continue
        literals, names, at = [], [], given.end()
        while operand := OPERAND.match(text, at):
            at = operand.end()
            kind = operand.lastgroup
            value, start = operand[kind], operand.start(kind)
            if kind == "reference":
                names.append(value)
            elif kind == "bare" and NAME.fullmatch(value):
                names.append(value)
                literals.append((value, start, at, False))
            elif kind == "bare":
                value = value.rstrip(".:!?")
                literals.append((value, start, start + len(value), False))
            else:
                literals.append((value, start, start + len(value), True))
            plus = PLUS.match(text, at)
            if not plus:
                break
            at = plus.end()
        # A value can be a name of its own (``a: b = "x"``), so only quoted text is skipped.
        end = at if any(quoted for *_, quoted in literals) else given.end()
        yield name[0], literals, names


def secret_literals(text: str, threshold: float = 0.5) -> list[Span]:
    """Literals whose most sensitive name and own look reach ``threshold`` together.

    A name that was assigned before stands for its latest value. The pairs are read
    backwards, so that each literal meets the most sensitive of the names it ends up in.
    """
    if "=" not in text and ":" not in text:
        return []
    pairs, assigned = [], set()
    for name, literals, names in assignments(text):
        constants = {n for n in names if n in assigned}
        pairs.append((name, [x for x in literals if x[0] not in constants], constants))
        assigned.add(name)
    found: list[Span] = []
    asked: dict[str, tuple[float, str]] = {}
    for name, literals, constants in reversed(pairs):
        use = max((sensitivity(name), name), asked.pop(name, (0.0, "")))
        if use[0] < threshold:
            continue
        for constant in constants:
            asked[constant] = max(use, asked.get(constant, use))
        for value, start, end, quoted in literals:
            if (score := use[0] * secrecy(value, quoted)) >= threshold:
                found.append(Span("literal", start, end, use[1], round(score, 4)))
    return found


def pattern_spans(text: str) -> list[Span]:
    """Assignments of 12 characters or more to a secret's name, access keys of 18 and hexadecimal runs of 16."""
    found = []
    low = text.lower()
    if any(word in low for word in ("passw", "secret", "token", "api")):
        found += [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [Span("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [Span("hex", *m.span()) for m in HEX.finditer(text)]


def secrets_of(text: str) -> list[Span]:
    """All findings in a text by start, then kind."""
    return sorted(pattern_spans(text) + secret_literals(text), key=lambda s: (s.start, KINDS.index(s.kind), s.end))


_SPANS = "array<struct<kind: string, start: int, end: int, name: string, score: double>>"


def found_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``spans`` for every row of ``docs``.

    A span has its ``kind``, ``start`` and ``end`` in characters, and for literals the most
    sensitive ``name`` and the ``score``. NULL and empty texts have no spans. Rows are
    scanned one by one, so repeated rows have the same spans.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("name", pa.string()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in secrets_of(text.as_py() or "")] for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_hash"), pa.array(spans, kind)], ["doc_id", "text_hash", "spans"])

    rows = identified(docs)
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash long, spans {_SPANS}")
