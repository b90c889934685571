"""Token ids of a corpus in grammar-compressed binary shards with random access.

Documents are tokenized in the order of their ids and packed into blocks.  Each block is compressed
by Re-Pair: the most frequent pairs of neighbouring ids become new symbols, again and again, until
no pair is frequent.  A block keeps its rules and the expanded length of every symbol, so any range of
ids is decoded by expanding only the symbols that reach into it.

A store is a folder with two Parquet tables.  ``blocks`` has a row per block: its ``shard`` and the
number of ids ``before`` it there, the ids and token counts of its documents, and as little-endian
integers the ``rules`` (pairs of 32-bit symbols, the first for symbol ``base``), the ``lengths`` of the
rules' expansions (32 bits) and the ``symbols`` (``width`` bytes each).  ``shards`` has the number of ids
before each shard.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shopflow.llm.batches import pieces

_BLOCKS = ("shard: int, before: long, tokens: long, base: long, width: int, doc_ids: array<bigint>,"
           " doc_tokens: array<bigint>, rules: binary, lengths: binary, symbols: binary").replace(":", "")


class _Words(dict):
    """Numbers words in the order they are first met."""

    def __missing__(self, word):
        self[word] = number = len(self)
        self.new.append(word)
        return number


# a word that ends in a letter, and marks after it: tokenizers always part the two
_MARKED = re.compile(rb"(.*[a-z])([!#$%&*,.:;?|]+)", re.DOTALL)


class Encoder:
    """Encodes texts with a tokenizer file, each distinct word once.

    The tokenizers meant here ignore case and never join characters across white space or a letter and a
    mark after it, so the ids of a text are those of its words.  The memory of words is bounded and
    starts anew when full.
    """

    def __init__(self, tokenizer: str, end_id: int, most_words: int = 250_000):
        from tokenizers import Tokenizer
        # a model that is read from its text needs no file on the executors
        self.model, self.end_id, self.most_words = Tokenizer.from_str(tokenizer), end_id, most_words
        self.base = max(self.model.get_vocab_size(), end_id + 1)
        ids = lambda *parts: [i for part in parts for i in self.model.encode(part, add_special_tokens=False).ids]
        if ids("One  TWO!") != ids("one", "two", "!"):
            raise ValueError("the tokenizer does not treat words one by one, whatever their case")
        self.special = [token.content.encode().lower() for token in self.model.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        # number 0 is the end of a document
        self.words, self.stems = _Words({None: 0}), _Words()
        self.words.new, self.stems.new, self.stem_ids = [], [], []
        self.ids, self.ends = np.array([self.end_id], np.uint32), np.array([0, 1])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by the end id, and the number of ids of each."""
        if len(self.words) > self.most_words:
            self._forget()
        flat, stops = [], []
        for text in texts:
            if text:
                flat += self._split(text.encode("utf-8", "replace"))
            flat.append(None)
            stops.append(len(flat))
        word = np.fromiter(map(self.words.__getitem__, flat), np.int64, len(flat))
        if self.words.new:
            self._learn()
        first = self.ends[word]
        size = self.ends[word + 1] - first
        total = np.cumsum(size)
        ids = self.ids[np.repeat(first - total + size, size) + np.arange(total[-1])]
        return ids, np.diff(total[np.array(stops, np.int64) - 1], prepend=0)

    def _split(self, text: bytes) -> list[bytes]:
        """The words of a text in lower case, but as written where they hold a special token, whose case matters."""
        lower = text.lower()
        special = [token for token in self.special if token in lower]
        if not special:
            return lower.split()
        return [written if any(token in word for token in special) else word for word, written in zip(lower.split(), text.split())]

    def _learn(self) -> None:
        """Encode new words, and of them each distinct stem once."""
        parts = [found.groups() if (found := _MARKED.fullmatch(word)) else (word,) for word in self.words.new]
        made_of = [[self.stems[part] for part in pair] for pair in parts]
        encoded = self.model.encode_batch_fast([stem.decode() for stem in self.stems.new], add_special_tokens=False)
        self.stem_ids += [array("I", e.ids).tobytes() for e in encoded]
        self.words.new, self.stems.new = [], []
        ids = [self.stem_ids[p[0]] if len(p) == 1 else self.stem_ids[p[0]] + self.stem_ids[p[1]] for p in made_of]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, end_id: int) -> Encoder:
    return Encoder(tokenizer, end_id)


def compress(ids: np.ndarray, base: int, least: int = 32, at_once: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Rules and symbols whose expansion is ``ids``; all ids are below ``base``.

    In each turn the ``at_once`` most frequent pairs that occur ``least`` times or more get a symbol and
    are replaced from left to right.  It ends when no pair is frequent or the symbols run out.
    """
    space = 1 << 16 if base < 60_000 else 1 << 31
    kind = np.uint32 if space == 1 << 16 else np.uint64
    bits, table_bits = space.bit_length() - 1, 18
    symbols, rules = ids.astype(kind), []
    held = base
    while len(symbols) > 1 and held < space:
        pairs = (symbols[:-1] << kind(bits)) | symbols[1:]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(np.append(edges, len(ordered)))
        often = np.flatnonzero(counts >= least)
        often = often[np.argsort(-counts[often], kind="stable")][:min(at_once, space - held)]
        if not len(often):
            break
        chosen = ordered[edges[often]]
        # a small hash table finds the chosen pairs; of two with one slot the more frequent stays
        slots = lambda x: ((x ^ (x >> kind(bits - 3))) * kind(0x9E3779B1) & kind(0xFFFFFFFF)) >> kind(32 - table_bits)
        _, first = np.unique(slots(chosen), return_index=True)
        chosen = chosen[np.sort(first)]
        table = np.full(1 << table_bits, -1, np.int32)
        table[slots(chosen)] = np.arange(len(chosen))
        rank = table[slots(pairs)]
        at = np.flatnonzero(rank >= 0)
        at = at[chosen[rank[at]] == pairs[at]]
        # of overlapping pairs every other one is replaced
        order = np.arange(len(at))
        opens = np.concatenate([[True], np.diff(at) != 1])
        at = at[(order - np.maximum.accumulate(np.where(opens, order, 0))) % 2 == 0]
        symbols[at] = rank[at] + held
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols = symbols[stays]
        rules.append(np.stack([chosen >> kind(bits), chosen & kind(space - 1)], 1).astype(np.uint32))
        held += len(chosen)
    return np.concatenate(rules) if rules else np.zeros((0, 2), np.uint32), symbols.astype(np.uint16 if bits == 16 else np.uint32)


def rule_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """Number of ids that each rule expands to."""
    lengths = []
    for left, right in rules.tolist():
        lengths.append((lengths[left - base] if left >= base else 1) + (lengths[right - base] if right >= base else 1))
    return np.array(lengths, np.uint32)


class Block:
    """One compressed block, for decoding any range of its ids."""

    def __init__(self, base: int, width: int, rules: bytes, lengths: bytes, symbols: bytes):
        self.symbols = np.frombuffer(symbols, f"<u{width}").astype(np.int32)
        self.sizes = np.concatenate([np.ones(base, np.int64), np.frombuffer(lengths, "<u4")])
        self.ends = np.cumsum(self.sizes[self.symbols])
        expanded: list[tuple[int, ...]] = []
        for left, right in np.frombuffer(rules, "<u4").reshape(-1, 2).tolist():
            expanded.append((expanded[left - base] if left >= base else (left,))
                            + (expanded[right - base] if right >= base else (right,)))
        self.ids = np.concatenate([np.arange(base, dtype=np.uint32), np.fromiter(chain.from_iterable(expanded), np.uint32)])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the block."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(self.ends, [start, stop - 1], "right")
        symbols, before = self.symbols[first:last + 1], int(self.ends[first - 1]) if first else 0
        size = self.sizes[symbols]
        shift = self.starts[symbols] - (self.ends[first:last + 1] - size - before)
        ids = self.ids[np.repeat(shift, size) + np.arange(self.ends[last] - before)]
        return ids[start - before:stop - before]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, id_col: str = "doc_id",
                 text_col: str = "text", block_tokens: int = 1 << 20) -> None:
    """Write the token ids of every whole text to a new store at ``path``, in ascending order of ids.

    Each document is closed by ``end_id``.  Null texts are empty.  Rows with a null id come first;
    rows that share an id follow each other in the order of their texts.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encoder, before = _encoder(tokenizer.value, end_id), 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            ids = np.concatenate([x[2] for x in held])
            rules, symbols = compress(ids, encoder.base)
            row = (TaskContext.get().partitionId(), before, len(ids), encoder.base, symbols.itemsize,
                   [i for x in held for i in x[0]], np.concatenate([x[1] for x in held]), rules.astype("<u4").tobytes(),
                   rule_lengths(rules, encoder.base).astype("<u4").tobytes(), symbols.tobytes())
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary()]
            names = [part.split()[0] for part in _BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=names)

        for batch in batches:
            done = 0
            for texts in pieces(batch.column(1)):
                ids, sizes = encoder.encode(texts.to_pylist())
                held.append((batch.column(0).slice(done, len(texts)).to_pylist(), sizes, ids))
                done += len(texts)
                if sum(len(x[2]) for x in held) >= block_tokens:
                    made = block()
                    yield made
                    before, held = before + made.column(2)[0].as_py(), []
        if held:
            yield block()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, _BLOCKS).write.parquet(f"{path}/blocks"))
    spark = docs.sparkSession
    totals = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    totals.select("shard", start.alias("start")).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (the number of ids of all documents before it) and
    ``ids``, its token ids as little-endian unsigned 32-bit integers."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["base"], row["width"], row["rules"], row["lengths"], row["symbols"])
                ends = np.cumsum(np.array(row["doc_tokens"], np.int64))
                starts = ends - np.array(row["doc_tokens"], np.int64)
                ids = block.decode(0, int(row["tokens"])).astype("<u4")
                for low in range(0, len(ends), 1000):
                    part = slice(low, low + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["shard"]] * len(ends[part]), pa.int32()), pa.array(row["doc_ids"][part], pa.int64()),
                         pa.array(row["before"] + starts[part]),
                         pa.array([ids[a:b].tobytes() for a, b in zip(starts[part], ends[part])], pa.binary())],
                        names=["shard", "doc_id", "before", "ids"])

    docs = spark.read.parquet(f"{path}/blocks").mapInArrow(decode, "shard int, doc_id long, before long, ids binary")
    return (docs.join(spark.read.parquet(f"{path}/shards"), "shard")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids"))
