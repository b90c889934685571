"""Finding secrets in whole texts, with a trigram index in front of the regular expressions.

For each rule a Boolean trigram query is derived from its expression: every match must hold one of
a few literal strings, hence all trigrams of one of them.  For each batch of texts an inverted index
lists the texts that hold each trigram asked for; intersecting and joining its postings leaves the
texts on which the expression runs.  A rule without such strings runs on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

from shopflow.llm.batches import by_pieces
from shopflow.llm.words import utf8


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    flags: int = re.ASCII


# assigned passwords and keys, access key ids, and long hexadecimal strings
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         8, 2, re.ASCII | re.IGNORECASE),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
)
# further well-known forms: private key headers, repository and chat tokens, signed web tokens
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))


def _literals(tree) -> list[list[str]]:
    """Runs of literal strings that every match holds, each as the list of its alternatives."""
    found, run = [], [""]

    def whole(op, arg) -> list[str] | None:
        """All strings that an element matches, if they are few."""
        if op is ops.LITERAL:
            return [chr(arg)]
        if op is ops.IN and all(o is ops.LITERAL for o, _ in arg) and len(arg) <= 4:
            return [chr(a) for _, a in arg]
        if op is ops.SUBPATTERN:
            return sequence(arg[3])
        if op is ops.BRANCH:
            parts = [sequence(branch) for branch in arg[1]]
            return None if None in parts else [s for part in parts for s in part]
        if op is ops.MAX_REPEAT and arg[1] == 1:
            inner = sequence(arg[2])
            return None if inner is None else inner + [""] * (arg[0] == 0)
        return None

    def sequence(elements) -> list[str] | None:
        strings = [""]
        for op, arg in elements:
            more = whole(op, arg)
            if more is None or len(strings) * len(more) > 64:
                return None
            strings = [s + m for s in strings for m in more]
        return strings

    for op, arg in tree:
        more = whole(op, arg)
        if more is None or len(run) * len(more) > 64:
            found.append(run)
            run = more or [""]
        else:
            run = [s + m for s in run for m in more]
    return [*found, run]


def trigram_query(rule: Rule) -> list[list[frozenset[str]]]:
    """Clauses that a text with a match fulfils: of each, all trigrams of at least one set.

    Trigrams are in lower case.  No clause means that every text may match."""
    clauses = []
    for run in _literals(parser.parse(rule.pattern, rule.flags)):
        if all(len(s) >= 3 and s.isascii() for s in run):
            sets = {frozenset(s.lower()[i:i + 3] for i in range(len(s) - 2)) for s in run}
            clauses.append([s for s in sets if not any(other < s for other in sets)])
    return clauses


class Scanner:
    """Searches batches of texts for the secrets of some rules."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, rule.flags) for rule in rules]
        self.queries = [trigram_query(rule) for rule in rules]
        asked = sorted({t for query in self.queries for clause in query for s in clause for t in s})
        self.number = {t: i for i, t in enumerate(asked)}
        self.codes = np.array([int.from_bytes(t.encode(), "big") for t in asked], np.uint32)

    def postings(self, texts: pa.Array) -> np.ndarray:
        """The inverted index of a batch: a row per trigram, true for the texts that hold it."""
        raw, bounds = utf8(texts)
        held = np.zeros((len(self.codes), len(texts)), bool)
        if len(raw) < 3 or not len(self.codes):
            return held
        lower = _LOWER[raw].astype(np.uint32)
        code = (lower[:-2] << np.uint32(16)) | (lower[1:-1] << np.uint32(8)) | lower[2:]
        wanted = np.zeros(1 << 16, bool)
        wanted[_slot(self.codes)] = True
        at = np.flatnonzero(wanted[_slot(code)])
        rank = np.minimum(np.searchsorted(self.codes, code[at]), len(self.codes) - 1)
        at, rank = at[self.codes[rank] == code[at]], rank[self.codes[rank] == code[at]]
        owner = np.searchsorted(bounds, at, "right") - 1
        within = at + 3 <= bounds[owner + 1]
        held[rank[within], owner[within]] = True
        return held

    def candidates(self, texts: pa.Array) -> list[np.ndarray]:
        """For each rule the places of the texts that may hold a match."""
        held = self.postings(texts)
        out = []
        for query in self.queries:
            may = np.ones(len(texts), bool)
            for clause in query:
                may &= np.any([held[[self.number[t] for t in s]].all(axis=0) for s in clause], axis=0)
            out.append(np.flatnonzero(may))
        return out

    def spans(self, texts: pa.Array) -> pa.Array:
        """Kind, start and end (code points, end exclusive) of each secret, by start, then rule."""
        found: list[list] = [[] for _ in range(len(texts))]
        strings = texts.to_pylist()
        for number, places in enumerate(self.candidates(texts)):
            rule = self.rules[number]
            for i in places:
                for match in self.patterns[number].finditer(strings[i] or ""):
                    if match.end(rule.group) - match.start(rule.group) >= rule.least:
                        found[i].append((match.start(), number, match.end()))
        return pa.array([[(self.rules[n].kind, start, stop) for start, n, stop in sorted(f)] for f in found], _SPANS)


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _slot(code: np.ndarray) -> np.ndarray:
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def find_secrets(text: str | Column, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> Column:
    """Array of ``kind, start, stop`` for the secrets in each whole text; null texts have none.

    Matches of one rule never overlap; those of different rules may."""
    @F.arrow_udf("array<struct<kind: string, start: bigint, stop: bigint>>")
    def secrets(texts: pa.Array) -> pa.Array:
        scanner = Scanner(rules)
        return by_pieces(texts, _SPANS, scanner.spans)
    return secrets(text)
