"""Secrets in texts: fixed patterns, and literals assigned to sensitive names.

Three patterns are searched everywhere: an assignment to a password-like name
(``assign``), an access key id (``access``) and a long hexadecimal run
(``hex``).  Besides, source and configuration syntax is read as pairs of a name
and a literal: ``name = "value"``, ``"name": "value"``, ``name: value``,
``name := 'a' + 'b'``.  A value that is itself a name stands for the literals
assigned to that name anywhere in the text, over any number of steps.  Each literal is scored by the
names it reaches and by what it looks like, and high scores are ``literal``
spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import text_bytes

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")

KINDS = ("assign", "access", "hex", "literal")

_ASSIGNED_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_HEX_AS_ZERO = bytes(48 if c in b"0123456789abcdef" else 32 for c in range(256))

_OPERATOR = re.compile(r":=|=>|(?<![=!<>:])=(?!=)|:(?![:=/])")
_NAME_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_.-$")
_QUOTED = re.compile(r"""\s*(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|`([^`\n]*)`)""")
_JOINER = re.compile(r"[ \t]*\+")
_BARE = re.compile(r"""[ \t]*((?:->|[^\s"'`,;(){}\[\]<>&|])+)""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")

#: How much a word in a name says that the value is secret.
NAME_WEIGHTS = {
    "password": 4, "passwd": 4, "pwd": 4, "passphrase": 4, "secret": 4, "credential": 4, "credentials": 4,
    "apikey": 4, "token": 3, "private": 2, "access": 2, "api": 2, "auth": 2, "bearer": 2, "key": 2, "signing": 2, "encryption": 2,
}
#: Name words that tell a description of a secret from the secret.
HARMLESS_WORDS = frozenset({"length", "count", "name", "file", "path", "url", "type", "id", "field", "label", "hint", "policy", "max", "min", "expiry"})
#: A literal that as a whole stands for a value given elsewhere; a password may hold any of these signs.
PLACEHOLDER = re.compile(
    r"(?:\$\{[\w.]+\})+|\$[a-z_]\w*(?:(?:\.|->)\w+)*|%\(\w+\)s|<[^<>]+>|[x*._-]+"
    r"|(?:change|your|example|dummy)(?:[_.-]?(?:me|it|this|here|my|api|access|auth|private|secret|key|token|password|passwd|value))*",
    re.IGNORECASE,
)

LEAST_LENGTH = 8
LEAST_SCORE = 5
#: What the value adds to the weight of its name at most.
_MOST_FOR_VALUE = 2

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Spans of the three patterns in code points, end exclusive."""
    raw, found = text_bytes(text), []
    lower = raw.lower()
    if any(word in lower for word in _ASSIGNED_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if b"AKIA" in raw:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    if b"0" * 32 in raw.translate(_HEX_AS_ZERO):
        found += [("hex", *m.span()) for m in HEX.finditer(text) if m.end() - m.start() >= 32]
    return found


def _name_before(text: str, at: int) -> str:
    """The name that ends before the operator at ``at``, without its quotes."""
    end = at
    while end and text[end - 1] in " \t":
        end -= 1
    if end and text[end - 1] in "\"'":
        end -= 1
    start = end
    while start and text[start - 1] in _NAME_PART:
        start -= 1
    return text[start:end]


def assignments(text: str) -> Iterator[tuple[str, list[tuple[int, int]], bool]]:
    """Each assignment as its name, the spans of its literals, and whether its
    value is a bare word, which may name another constant.

    A bare word may hold further operators; its end is looked for only once.
    """
    bare_end = 0
    for operator in _OPERATOR.finditer(text):
        name = _name_before(text, operator.start())
        if not name or name[0].isdigit():
            continue
        spans, at = [], operator.end()
        while quoted := _QUOTED.match(text, at):
            spans.append(quoted.span(quoted.lastindex))
            joiner = _JOINER.match(text, quoted.end())
            if not joiner:
                break
            at = joiner.end()
        if spans:
            yield name, spans, False
        elif operator.end() < bare_end:
            yield name, [(operator.end(), bare_end)], True
        elif bare := _BARE.match(text, operator.end()):
            bare_end = bare.end()
            yield name, [bare.span(1)], True


def name_weight(name: str) -> int:
    """How sensitive a name is, by its words in snake, kebab or camel case."""
    words = [w.lower() for w in _WORD.findall(name)]
    if words and words[-1] in HARMLESS_WORDS:
        return 0
    return sum(NAME_WEIGHTS.get(w, 0) for w in words)


def literal_score(name: str, value: str) -> int:
    """Score of a literal under one of its names; 0 if it can't be a secret.

    A passphrase has spaces, but a text that speaks of passwords is none."""
    if len(value) < LEAST_LENGTH or PLACEHOLDER.fullmatch(value):
        return 0
    if any(c.isspace() for c in value) and not NAME_WEIGHTS.keys().isdisjoint(w.lower() for w in _WORD.findall(value)):
        return 0
    mixed = any(c.isdigit() for c in value) + any(c.isalpha() for c in value) + (not value.isalnum())
    return name_weight(name) and name_weight(name) + (mixed > 1) + (len(value) >= 20)


def literal_spans(text: str) -> set[Span]:
    """Spans of literals that reach a sensitive name."""
    if "=" not in text and ":" not in text:
        return set()
    constants: dict[str, list[tuple[list[tuple[int, int]], bool]]] = {}
    for name, spans, bare in assignments(text):
        constants.setdefault(name, []).append((spans, bare))
    found: set[Span] = set()
    covered: dict[int, int] = {}
    followed: set[str] = set()
    # The most sensitive name that reaches a constant gives it the highest score, so each is followed once.
    sensitive = [name for name in constants if name_weight(name) + _MOST_FOR_VALUE >= LEAST_SCORE]
    for name in sorted(sensitive, key=name_weight, reverse=True):
        reached = [name]
        while reached:
            constant = reached.pop()
            if constant in followed:
                continue
            followed.add(constant)
            for spans, bare in constants[constant]:
                start, end = spans[0]
                if bare and covered.get(end, len(text)) <= start:
                    continue
                value = "".join(text[a:b] for a, b in spans)
                if bare and value in constants:
                    reached.append(value)
                elif literal_score(name, value) >= LEAST_SCORE:
                    found.update(("literal", a, b) for a, b in spans)
                    covered[end] = start
    return found


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All secrets of every text.

    Returns ``doc_id`` and ``secrets``, an array of (kind, start, end) in code
    points by start; it is empty for NULL, empty and harmless texts.  Each row
    is searched by itself, so repeated and NULL ids do no harm; other columns
    are not looked at.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(1):
                text = value.as_py() or ""
                found.append([dict(zip(("kind", "start", "end"), s)) for s in in_order([*base_spans(text), *literal_spans(text)])])
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(item))], ["doc_id", "secrets"])

    documents = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(run, f"doc_id {kind}, secrets array<struct<kind: string, start: long, end: long>>")


def without_secrets(text: str | None, mark: str = "[secret]") -> str | None:
    """The text with every secret replaced by a mark."""
    if text is None:
        return None
    out, at = [], 0
    for _, start, end in in_order([*base_spans(text), *literal_spans(text)]):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with every secret in the text masked."""
    names, at = documents.columns, documents.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([without_secrets(t.as_py()) for t in batch.column(at)], pa.string())
            yield pa.record_batch([*batch.columns[:at], texts, *batch.columns[at + 1 :]], names)

    return documents.mapInArrow(run, documents.schema)


def document_secrets(spark, root: str) -> DataFrame:
    """Secrets per document of the ``documents`` table, as counts and spans."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    count = "size(filter(secrets, s -> s.kind = '{0}')) AS n_{0}"
    joined = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.selectExpr(
        "doc_id",
        *(f"CAST({count.format(kind).replace(' AS ', ' AS LONG) AS ')}" for kind in KINDS[:3]),
        f"sha2({joined.format("filter(secrets, s -> s.kind != 'literal')")}, 256) AS base_sha256",
        f"{joined.format('secrets')} AS spans",
    )
