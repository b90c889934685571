"""Finding passages of benchmark items in documents by Wu-Manber search over words.

Every run of ``window`` words of an item is a search string; an item with fewer words is one string.
The search looks at blocks of three words.  A shift table says how far the nearest string end can
be from a block, so most of a text is stepped over; where a string may end, the block selects the
strings that share it, and a comparison of all their words decides.  The steps of all places of a
batch of texts are taken together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shopflow.llm.batches import by_pieces
from shopflow.llm.scratch import Scratch
from shopflow.llm.words import mix, words

_HITS = pa.struct([("words", pa.int64()),
                   ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                   ("items", pa.list_(pa.string()))])
_SQL_HITS = "struct<words: bigint, spans: array<struct<start: bigint, stop: bigint>>, items: array<string>>"
_TABLE_BITS = 20


@dataclass
class Strings:
    """Search strings of one length: ``codes`` has a row of word codes for each, in order of
    ``suffix``, the code of its last block; ``item`` is the item each comes from."""

    codes: np.ndarray
    item: np.ndarray
    suffix: np.ndarray = field(init=False)
    shifts: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        length = self.codes.shape[1]
        self.block = min(3, length)
        self.reach = length - self.block
        last = _block(self.codes.T[self.reach:], self.block)
        order = np.argsort(last, kind="stable")
        self.codes, self.item, self.suffix = self.codes[order], self.item[order], last[order]
        self.shifts = np.full(1 << _TABLE_BITS, self.reach + 1, np.uint8)
        for place in range(self.reach + 1):  # the nearest end comes last and stays
            self.shifts[_slot(_block(self.codes.T[place:], self.block))] = self.reach - place

    def find(self, text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start of each occurrence in ``text`` that lies within one of its texts, and its item."""
        limit = len(text) - self.block + 1
        at = np.arange(self.reach, limit, self.reach + 1)
        stop, ends = at + self.reach + 1, []
        while len(at):
            shift = self.shifts[_slot(_block([text[at + i] for i in range(self.block)], self.block))]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = (at < stop) & (at < limit)
            at, stop = at[going], stop[going]
        end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        start = end - self.reach
        owner = np.searchsorted(bounds, start, "right")
        inside = start + self.codes.shape[1] <= bounds[np.minimum(owner, len(bounds) - 1)]
        start, end = start[inside], end[inside]
        block = _block([text[end + i] for i in range(self.block)], self.block)
        low, high = np.searchsorted(self.suffix, block, "left"), np.searchsorted(self.suffix, block, "right")
        count = high - low
        string = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        start = np.repeat(start, count)
        for place in range(self.codes.shape[1]):
            same = text[start + place] == self.codes[string, place]
            start, string = start[same], string[same]
        return start, self.item[string]


def _block(columns, size: int) -> np.ndarray:
    out = columns[0]
    for i in range(1, size):
        out = mix(out) + columns[i]
    return mix(out)


def _slot(block: np.ndarray) -> np.ndarray:
    return (block >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def search_strings(texts: list[str | None], window: int, items: np.ndarray | None = None) -> list[Strings]:
    """The search strings of texts, by length; texts without words have none.

    ``items`` has the number of the item of each text; without it each text is an item.
    """
    items = np.arange(len(texts)) if items is None else items
    found, by_length = words(pa.array(texts, pa.string())), {}
    for i, (low, high) in enumerate(zip(found.bounds[:-1], found.bounds[1:])):
        length = min(window, int(high - low))
        if length:
            rows = np.lib.stride_tricks.sliding_window_view(found.codes[low:high], length)
            by_length.setdefault(length, []).append((rows, np.full(len(rows), items[i])))
    return [Strings(np.concatenate([r for r, _ in parts]), np.concatenate([i for _, i in parts]))
            for _, parts in sorted(by_length.items())]


def _search(texts: pa.Array, strings: list[Strings], names: np.ndarray) -> pa.Array:
    found = words(texts)
    n, total = len(texts), len(found.codes)
    cover, pairs = np.zeros(total + 1, np.int64), []
    for group in strings:
        start, item = group.find(found.codes, found.bounds)
        cover += np.bincount(start, minlength=total + 1)
        cover -= np.bincount(start + group.codes.shape[1], minlength=total + 1)
        owner = np.searchsorted(found.bounds, start, "right") - 1
        pairs.append(owner * len(names) + item)
    hit = np.cumsum(cover)[:total] > 0
    opens, closes = hit.copy(), hit.copy()
    opens[1:] &= ~hit[:-1]
    closes[:-1] &= ~hit[1:]
    edges = found.bounds[1:-1][(found.bounds[1:-1] > 0) & (found.bounds[1:-1] < total)]
    opens[edges], closes[edges - 1] = hit[edges], hit[edges - 1]
    start, stop = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    held = np.searchsorted(start, found.bounds).astype(np.int32)
    base = np.repeat(found.bounds[:-1], np.diff(held))
    pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
    items = np.searchsorted(pairs, np.arange(n + 1) * max(1, len(names))).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(start - base, pa.int64()), pa.array(stop - base, pa.int64())],
                                       fields=list(_HITS.field("spans").type.value_type))
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(found.bounds), pa.int64()), pa.ListArray.from_arrays(pa.array(held), spans),
         pa.ListArray.from_arrays(pa.array(items), pa.array(names[pairs % max(1, len(names))].tolist(), pa.string()))],
        fields=list(_HITS))


def _searcher(strings: list[Strings], names: np.ndarray):
    """Column function from texts to their hits."""
    @F.arrow_udf(_SQL_HITS)
    def search(column: pa.Array) -> pa.Array:
        return by_pieces(column, _HITS, lambda piece: _search(piece, strings, names))
    return search


def _slices(benchmark: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[tuple[list, list]]:
    """Items in lists of about ``limit`` characters; at least one list, maybe empty."""
    names, texts, held = [], [], 0
    for name, text in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        if held and held + len(text or "") > limit:
            yield names, texts
            names, texts, held = [], [], 0
        names.append(name or "")
        texts.append(text)
        held += len(text or "")
    yield names, texts


def find_passages(docs: DataFrame, benchmark: DataFrame, scratch: Scratch, into: str = "hits",
                  text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
                  window: int = 13, slice_chars: int = 2_000_000) -> DataFrame:
    """Add the passages of benchmark items that each whole text of ``docs`` holds.

    The new column ``into`` is a struct: ``words``, the number of words of the text; ``spans``, arrays
    of word ranges inside an occurrence of a search string; ``items``, the ids of the items found.
    Texts that are null or hold no words have none.  Executors hold the search strings of one slice
    of ``slice_chars`` characters; a larger benchmark takes further passes over the documents.
    """
    for i, (names, texts) in enumerate(_slices(benchmark, item_id, item_text, slice_chars)):
        # rows that repeat an id are one item, in one slice as in several
        distinct, items = np.unique(np.array(names, object), return_inverse=True) if names else (np.array([], object), None)
        hits = _searcher(search_strings(texts, window, items), distinct)(text_col)
        if i:
            docs, before = scratch.table(docs, f"pass-{i}"), F.col(into)
            hits = F.struct(before["words"].alias("words"), F.concat(before["spans"], hits["spans"]).alias("spans"),
                            F.array_union(before["items"], hits["items"]).alias("items"))
        docs = docs.withColumn(into, hits)
    return docs


def words_hit(hits: Column) -> Column:
    """Number of words inside any span, counting overlapping spans once."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("reach"))
    return F.aggregate(
        F.array_sort(hits["spans"]), start,
        lambda done, span: F.struct(
            (done["total"] + F.greatest(F.lit(0).cast("long"), span["stop"] - F.greatest(span["start"], done["reach"]))).alias("total"),
            F.greatest(done["reach"], span["stop"]).alias("reach")),
        lambda done: done["total"])


def contaminated(hits: Column, share: int = 20) -> Column:
    """True if at least one in ``share`` words of a text lies in a benchmark passage."""
    return (words_hit(hits) > 0) & (words_hit(hits) * share >= hits["words"])
