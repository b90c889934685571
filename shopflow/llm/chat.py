"""Bringing chat records of many layouts into one training format.

A record is a JSON object.  The set of its nested field paths, without those that no mapping reads, is
hashed to a fingerprint, and the fingerprint selects a declarative mapping that says where turns,
roles and texts are.  The canonical
turns are written with a template that marks them with control strings; the same strings inside a
text are escaped, and the characters to learn from (the assistant's texts) are listed as a mask.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, groupby

import pyarrow as pa
from pyspark.sql import Column, functions as F

Turns = list[tuple[str, str]]


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    Either ``turns`` names a list of objects with fields ``role`` and ``text``, or ``fields`` lists pairs of a
    field and the role that its text has, in the order of the turns; neighbours of one role make one
    turn, with a blank line between texts that are not empty.  ``optional`` fields may be absent, and
    ``roles`` renames roles.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    fields: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        """Paths of all fields that this layout reads."""
        return ({self.turns, f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"} if self.turns
                else {field for field, _ in self.fields})

    def fingerprints(self) -> Iterator[str]:
        """Fingerprints of all records of this layout."""
        for count in range(len(self.optional) + 1):
            for absent in combinations(self.optional, count):
                yield _hash(self.paths() - set(absent))

    def read(self, record: dict) -> Turns:
        """Canonical turns; a null role or text is empty."""
        if self.turns:
            found = [(turn[self.role], turn[self.text]) for turn in record[self.turns]]
        else:
            found = []
            for role, texts in groupby((f for f in self.fields if f[0] in record), key=lambda f: f[1]):
                values = [record[field] for field, _ in texts]
                found.append((role, values[0] if len(values) == 1 else "\n\n".join(v for v in values if v)))
        names = dict(self.roles)
        return [(names.get(role or "", role or ""), text or "") for role, text in found]


# layouts of openly published instruction and chat data
LAYOUTS = (
    Layout("messages", "messages", "role", "content"),
    Layout("conversations", "conversations", "from", "value", roles=(("human", "user"), ("gpt", "assistant"))),
    Layout("prompt", fields=(("system", "system"), ("prompt", "user"), ("response", "assistant")), optional=("system",)),
    Layout("instruction", fields=(("instruction", "user"), ("input", "user"), ("output", "assistant")), optional=("input",)),
)


def field_paths(value: object, path: str = "") -> set[str]:
    """Paths of all fields in nested objects and lists, such as ``messages[].role``."""
    if isinstance(value, dict):
        here = [(f"{path}.{key}".lstrip("."), inner) for key, inner in value.items()]
        return {p for p, _ in here}.union(*(field_paths(inner, p) for p, inner in here))
    if isinstance(value, list):
        return set().union(*(field_paths(inner, f"{path}[]") for inner in value))
    return set()


def _hash(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


# how a template opens and closes the turns of a role
TEMPLATE = {"system": ("<<SYS>> ", " <</SYS>>\n"), "user": ("[INST] ", " [/INST]\n"), "assistant": ("[ANS] ", " </s>\n")}
OTHER = ("[ROLE] ", " [/ROLE]\n")  # holds the role's name, a line break and the text
CONTROL = ("<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "[ANS]", "</s>", "[ROLE]", "[/ROLE]")
_CONTROL = re.compile("|".join(map(re.escape, CONTROL)))
_TURN = re.compile(r"(<<SYS>>|\[INST\]|\[ANS\]|\[ROLE\]) (.*?) (?:<</SYS>>|\[/INST\]|</s>|\[/ROLE\])\n", re.DOTALL)
_ROLES = {mark[0].strip(): role for role, mark in TEMPLATE.items()}


def escape(text: str) -> str:
    """Put a backslash into every control string and double the text's own backslashes."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


def _one_line(role: str) -> str:
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], line)


def write_turns(turns: Turns) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the assistant's texts in it, in code points."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        opens, closes = TEMPLATE.get(role, OTHER)
        body = escape(text if role in TEMPLATE else f"{_one_line(role)}\n{text}")
        if role == "assistant":
            mask.append((at + len(opens), at + len(opens) + len(body)))
        parts += [opens, body, closes]
        at += len(opens) + len(body) + len(closes)
    return "".join(parts), mask


def read_turns(formatted: str) -> Turns:
    """The turns of a formatted conversation."""
    turns = []
    for mark, body in _TURN.findall(formatted):
        text = unescape(body)
        if mark in _ROLES:
            turns.append((_ROLES[mark], text))
        else:
            role, text = text.split("\n", 1)
            turns.append((_role(role), text))
    return turns


_FORMATTED = pa.struct([("layout", pa.string()), ("text", pa.string()),
                        ("loss", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))])
_READ = pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                   ("loss_text", pa.string())])


def format_records(record: str | Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """Struct of ``layout``, formatted ``text`` and ``loss`` spans for each JSON record.

    All three are null for a record that is null, no JSON object, or of no known layout, so that
    such records can be counted and kept aside.  Fields that no layout reads, such as an id or a source, do
    not matter; a record with the fields of two layouts is of neither.  Any text may be a role.
    """
    @F.arrow_udf("struct<layout: string, text: string, loss: array<struct<start: bigint, stop: bigint>>>")
    def format_chat(records: pa.Array) -> pa.Array:
        read = set().union(*(layout.paths() for layout in layouts))
        known = {fingerprint: layout for layout in layouts for fingerprint in layout.fingerprints()}
        out = []
        for line in records.to_pylist():
            try:
                value = json.loads(line or "null")
                layout = known.get(_hash(field_paths(value) & read))
                turns = layout.read(value) if layout else None
                if turns is not None and not all(isinstance(x, str) for turn in turns for x in turn):
                    turns = None
            except (ValueError, KeyError, TypeError):
                turns = None
            if turns is None:
                out.append({"layout": None, "text": None, "loss": None})
            else:
                text, mask = write_turns(turns)
                out.append({"layout": layout.name, "text": text, "loss": [{"start": a, "stop": b} for a, b in mask]})
        return pa.array(out, _FORMATTED)
    return format_chat(record)


def parse_formatted(text: str | Column, loss: str | Column) -> Column:
    """Struct read back from formatted conversations: their ``turns`` and the unescaped text under the mask."""
    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, loss_text: string>")
    def parse(texts: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array([{"turns": [{"role": r, "text": t} for r, t in read_turns(text or "")],
                          "loss_text": "".join(unescape(text[m["start"]:m["stop"]]) for m in mask or [])}
                         for text, mask in zip(texts.to_pylist(), masks.to_pylist())], _READ)
    return parse(text, loss)
