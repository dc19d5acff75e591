"""Find secrets in source code, configuration and prose.

Two readings of a text are joined. Fixed formats (key assignments, cloud access
keys, long hexadecimal strings) are matched anywhere. An assignment-aware lexer
then reads names and literals the way source and configuration files pair them,
follows constants that are passed on by name, and scores each literal by how
sensitive the names it reaches are.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.common import map_texts, read_documents

_ASCII_CASELESS = re.ASCII | re.IGNORECASE
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _ASCII_CASELESS)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_KINDS = ("assign", "access", "hex", "literal")

#: Parts of a name that tell of a secret, with their weight.
SENSITIVE_NAMES = {
    "password": 3.0, "passwd": 3.0, "pwd": 2.5, "passphrase": 3.0, "secret": 3.0, "token": 2.0, "apikey": 3.0,
    "credential": 2.5, "credentials": 2.5, "privatekey": 3.0, "accesskey": 3.0, "authkey": 2.5, "signingkey": 2.5,
    "encryptionkey": 2.5, "bearer": 2.0, "authorization": 2.0, "connectionstring": 2.0,
}
#: Literals that stand for a secret without being one.
PLACEHOLDERS = {"changeme", "password", "secret", "example", "placeholder", "undefined", "yourpassword", "xxxxxxxx", "redacted"}
MIN_SCORE = 3.0
MIN_LITERAL = 8

_NAME_GATE = re.compile("|".join(["passw", "passphrase", "pwd", "secret", "token", "key", "credential", "bearer", "authorization", "connection"]))
_QUOTED = r"""\"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'"""
#: What is given a value: a plain or quoted name, or the last subscript of one, with an optional type; then the sign.
_TARGET = re.compile(
    r"""(?:(?P<q>["']?)(?P<name>[A-Za-z_][\w.-]{0,79})(?P=q)|\[\x20*(?P<s>["'])(?P<key>[^"'\n\]]{1,80})(?P=s)\x20*\])"""
    r"""(?:\x20*:\x20*[A-Za-z_]\w{0,39}(?=\x20*=))?\x20*(?::=|=>|=(?!=)|:)\x20*""", re.ASCII)
#: An XML element that holds nothing but text.
_ELEMENT = re.compile(r"<(?P<name>[A-Za-z_][\w.-]{0,79})>(?P<value>[^<>\n]+)</(?P=name)>", re.ASCII)
#: One part of a value: a quoted literal, or a run of other characters; an opening bracket behind it makes it a call or a lookup.
_PART = re.compile(rf"""(?P<quoted>{_QUOTED})|(?P<bare>[^\s"',;(){{}}\[\]<>]+)(?P<call>[(\[])?""", re.ASCII)
_PLUS = re.compile(r"[ \t]*\+\s*")
#: Names of attributes and fields that hold the name of what the field ``value`` beside them holds.
_NAMING = ("key", "name")


@dataclass
class Assignment:
    """A name and the parts of its value: literals with their place, and names of constants (without end)."""

    name: str
    parts: list[tuple[int, int | None, str]]


def fixed_format_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every match of the three fixed formats, in code points."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return spans


def name_score(name: str) -> float:
    """The weight of the most telling part of a name, read in snake, kebab, dotted and camel case."""
    parts = re.sub(r"([a-z0-9])([A-Z])", r"\1 \2", name).lower().replace("_", " ").replace("-", " ").replace(".", " ").split()
    joined = parts + [a + b for a, b in zip(parts, parts[1:])]
    return max((SENSITIVE_NAMES.get(part, 0.0) for part in joined), default=0.0)


def _literal_score(value: str, name_weight: float) -> float:
    """Between 0 and 2: how little the literal looks like a word, a sentence or a placeholder.

    Only names that surely mean a secret may hold a passphrase of several words.
    """
    if len(value) < MIN_LITERAL or value.lower() in PLACEHOLDERS or value[0] in "$<{%":
        return -math.inf
    if " " in value and (name_weight < 3 or len(value.split()) < 3 or value[0].isupper() or value[-1] in ".:!? " or name_score(value)):
        return -math.inf
    counts = Counter(value)
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in counts.values())
    kinds = any(c.isdigit() for c in value) + any(c.isalpha() for c in value) + any(not c.isalnum() for c in value)
    return min(entropy / 4, 1.0) + (kinds > 1)


def _value(text: str, at: int) -> tuple[list[tuple[int, int | None, str]], int]:
    """The parts joined by ``+`` from ``at`` on, and where they end; no parts if a call or lookup takes part."""
    parts, known = [], True
    while m := _PART.match(text, at):
        at = m.end()
        if m["quoted"] is not None:
            parts.append((m.start() + 1, m.end() - 1, m["quoted"][1:-1]))
        else:
            known &= m["call"] is None
            parts.append((m.start(), None, m["bare"]))
        plus = _PLUS.match(text, at)
        if not plus:
            break
        at = plus.end()
    return (parts if known else []), at


def assignments(text: str) -> list[Assignment]:
    """All pairs of a name and its value, in order, as source code, configuration and markup write them."""
    found, at, last, last_end = [], 0, None, 0
    while m := _TARGET.search(text, at):
        parts, end = _value(text, m.end())
        name = m["name"] or m["key"]
        if last and name.lower() == "value" and last.name.lower() in _NAMING and last.parts and text[last_end : m.start()].strip() in ("", ","):
            name = last.parts[0][2]
        last, last_end = Assignment(name, parts), end
        found.append((m.start(), last))
        # A bare value may itself be the name in a pair, as in URLs and chained assignments.
        at = end if parts and parts[0][1] is not None else m.end()
    found += [(m.start(), Assignment(m["name"], [(*m.span("value"), m["value"])])) for m in _ELEMENT.finditer(text)]
    return [pair for _, pair in sorted(found, key=lambda item: item[0])]


def _literals(pairs: list[Assignment]) -> list[tuple[int, int, str] | None]:
    """The literal that each assignment comes to, with its place, through any chain of constants.

    A name means its last definition before, or else the first one after. A
    joined value has the place of its own literals, from the first to the last.
    """
    places: dict[str, list[int]] = defaultdict(list)
    for i, pair in enumerate(pairs):
        places[pair.name].append(i)

    def definition(name: str, i: int) -> int | None:
        known = places.get(name, [])
        before = bisect_left(known, i)
        return known[before - 1] if before else next((j for j in known if j != i), None)

    come_to: dict[int, tuple[int, int, str] | None] = {}
    for i in range(len(pairs)):
        chain, begun = [i] if i not in come_to else [], set()
        while chain:
            at = chain[-1]
            begun.add(at)
            constants = [definition(value, at) if end is None else None for _, end, value in pairs[at].parts]
            ahead = next((k for k in constants if k is not None and k not in come_to and k not in begun), None)
            if ahead is not None:
                chain.append(ahead)
                continue
            # Constants defined in a circle come to nothing.
            values = [come_to.get(k) if k is not None else (start, end or start + len(value), value)
                      for k, (start, end, value) in zip(constants, pairs[at].parts)]
            own = [value for k, value in zip(constants, values) if k is None] or values[:1]
            come_to[chain.pop()] = (own[0][0], own[-1][1], "".join(value[2] for value in values)) if values and None not in values else None
    return [come_to[i] for i in range(len(pairs))]


def assigned_secrets(text: str) -> list[tuple[int, int, str, float]]:
    """(start, end, name, score) of literals that reach a sensitive name.

    ``KEY = "…"`` scores the literal by the name in ``password = KEY`` too,
    wherever the constant is defined.
    """
    if not _NAME_GATE.search(text.lower()):
        return []
    found: dict[tuple[int, int], tuple[str, float]] = {}
    pairs = assignments(text)
    if not any(name_score(pair.name) for pair in pairs):
        return []
    for pair, literal in zip(pairs, _literals(pairs)):
        weight = name_score(pair.name)
        if weight and literal:
            score = weight + _literal_score(literal[2], weight)
            if score >= MIN_SCORE and score > found.get(literal[:2], ("", 0.0))[1]:
                found[literal[:2]] = (pair.name, score)
    return [(start, end, name, score) for (start, end), (name, score) in found.items()]


def secret_spans(text: str | None) -> list[tuple[str, int, int, str | None, float | None]]:
    """All spans as (kind, start, end, name, score), by start, then kind in the listed order."""
    if not text:
        return []
    spans = [(kind, start, end, None, None) for kind, start, end in fixed_format_spans(text)]
    spans += [("literal", start, end, name, score) for start, end, name, score in assigned_secrets(text)]
    return sorted(spans, key=lambda s: (s[1], _KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``secrets``, an array of kind, start, end, name and score.

    Starts and ends count code points, the end exclusive. Null and empty texts have no secrets. Repeated rows give repeated results.
    """
    fields = ("kind", "start", "end", "name", "score")
    return map_texts(docs, "secrets array<struct<kind:string,start:int,end:int,name:string,score:double>>",
                     lambda texts: [[[dict(zip(fields, span)) for span in secret_spans(text)] for text in texts]])


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts of the fixed formats, a digest of their places, and all places."""
    secrets = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_secrets(read_documents(spark, tables_dir)).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(places(F.filter(secrets, lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        places(secrets).alias("spans"), count("literal").alias("n_literal"))
