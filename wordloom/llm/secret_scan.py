"""Finding credentials in texts with one pass of a combined automaton."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .automaton import compile_patterns


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what it looks like, and the least length of the
    match (or of its group ``secret``) that counts. What ``rest`` matches
    right after it belongs to the secret; it may use all of ``re``."""

    kind: str
    pattern: str
    least: int = 1
    ignore_case: bool = False
    secret: int = 0
    rest: str = ""


#: A key up to its END line or, if that is missing, as far as its headers and base64 lines go.
#: Line breaks may also be written as \\n, as in JSON.
KEY_BODY = r"""(?x)
    (?: -?[A-Za-z0-9+/=,:"'\\\s] )*+ -----END\ (?:[A-Z]+\ )*PRIVATE\ KEY-----
    | (?: (?:\s|\\[nrt])* (?:Proc-Type|DEK-Info):\ [A-Za-z0-9,-]+ )*
      (?: (?:\s|\\[nrt])* [A-Za-z0-9+/=]{40,}
        | [\ \t]* (?:[\r\n]|\\[nr]) (?:\s|\\[nrt])* [A-Za-z0-9+/=]++ (?= [\ \t]* (?:[\r\n\\"'`<]|\Z) ) )*
"""

RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
         least=8, ignore_case=True, secret=2),
    Rule("access", "AKIA[A-Z0-9]+", least=16),
    Rule("hex", "[0-9a-f]{8,}", least=32),
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", least=40),
    Rule("google", "AIza[A-Za-z0-9_-]+", least=39),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----", rest=KEY_BODY),
)


class Scanner:
    """Finds the secrets of ``rules`` in UTF-8 texts.

    The automaton reads each byte once; only texts with a match are read
    again to place it. Between two bytes at which no
    pattern has begun lies a stretch that holds whole matches only; in a
    stretch that the automaton accepts, the rule's own expression gives the
    exact spans: leftmost, longest and without overlaps for each rule.
    """

    def __init__(self, rules=RULES):
        self.rules = rules
        self.automaton = compile_patterns([(rule.pattern, rule.ignore_case) for rule in rules])
        self.exact = [re.compile(rule.pattern.encode(), re.IGNORECASE if rule.ignore_case else 0) for rule in rules]
        self.rest = [re.compile(rule.rest.encode()) for rule in rules]

    def stretches(self, data: bytes) -> list[tuple[int, int, int]]:
        """``(start, end, rules)`` of the stretches with a match."""
        moves, accepting, found = self.automaton.moves, self.automaton.accepting, self.automaton.found
        state = start = marks = 0
        stretches = []
        for at, byte in enumerate(data):
            following = moves[state + byte]
            if not following:
                if marks:
                    stretches.append((start, at, marks))
                    marks = 0
            else:
                if not state:
                    start = at
                if following >= accepting:
                    marks |= found[following >> 8]
            state = following
        if marks:
            stretches.append((start, len(data), marks))
        return stretches

    def _end(self, number: int, data: bytes, end: int) -> int:
        rest = self.rest[number].match(data, end)
        return rest.end() if rest else end

    def spans(self, data: bytes) -> list[tuple[int, int, str]]:
        """``(start, end, kind)`` by start, then in the order of the rules; in bytes."""
        spans = []
        for start, end, marks in self.stretches(data):
            for number, rule in enumerate(self.rules):
                if marks >> number & 1:
                    spans += [(m.start(), number, self._end(number, data, m.end())) for m in self.exact[number].finditer(data, start, end)
                              if m.end(rule.secret) - m.start(rule.secret) >= rule.least]
        return [(start, end, self.rules[number].kind) for start, number, end in sorted(spans)]


def _in_characters(data: bytes, spans) -> list[dict]:
    """The spans counted in code points."""
    found, byte, char = [], 0, 0
    for start, end, kind in spans:
        char += len(data[byte:start].decode())
        byte = start
        found.append({"kind": kind, "start": char, "end": char + len(data[start:end].decode())})
    return found


def _redacted(data: bytes, spans) -> str:
    """The text with ``[kind]`` in place of each secret; overlapping ones are
    replaced together and named for the first."""
    pieces, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            pieces += [data[done:start].decode(), f"[{kind}]"]
        done = max(done, end)
    return "".join(pieces + [data[done:].decode()])


def _scanned(docs: DataFrame, rules, added: str, kind: pa.DataType, value) -> DataFrame:
    """``docs`` with ``value(text bytes, spans, text)`` as its last column, ``added``."""
    scanner = Scanner(rules)
    name = added.split()[0]
    carried = docs.withColumn("_scanned", F.col("text")).drop(name)

    def scan(batches):
        suspect = scanner.automaton.tester()
        for batch in batches:
            found = []
            for text in batch.column("_scanned"):
                data = (text.as_py() or "").encode()
                found.append(value(data, scanner.spans(data) if suspect(data) else [], text.as_py()))
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [pa.array(found, kind)],
                                             batch.schema.names[:-1] + [name])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema[:-1]]
    return carried.mapInArrow(scan, ", ".join(columns + [added]))


def find_secrets(docs: DataFrame, rules=RULES) -> DataFrame:
    """``docs`` with the column ``secrets``, an array of ``(kind, start, end)``.

    Offsets count code points; ``end`` is exclusive. The array is ordered by
    start, then by the order of ``rules``. Null and empty texts have none.
    A column ``secrets`` of ``docs`` is replaced; every row is scanned, also
    repeated ones.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    return _scanned(docs, rules, "secrets array<struct<kind:string,start:bigint,end:bigint>>", kind,
                    lambda data, spans, text: _in_characters(data, spans))


def redact_secrets(docs: DataFrame, rules=RULES) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by its kind in brackets.

    Texts without secrets (null and empty ones too) and all other columns
    stay as they are.
    """
    return _scanned(docs, rules, "text string", pa.string(),
                    lambda data, spans, text: _redacted(data, spans) if spans else text).select(*docs.columns)
