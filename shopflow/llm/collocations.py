"""Phrases whose words keep company more often than chance would have it.

A relation of occurrences, in the order of the texts, is kept as a table for each phrase length.  Joining
neighbouring places of one piece gives the occurrences of the next length; they are counted by phrase,
and only those of frequent phrases stay for the length after that.  Pieces never span two rows, so
the joins run where the rows lie, and only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shopflow.llm.batches import pieces
from shopflow.llm.ranking import first_rows
from shopflow.llm.scratch import Scratch
from shopflow.llm.words import mix, runs, utf8, words

LONGEST = 5
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# the bytes of words, A-Z in lower case; a null character counts as a byte that no text has
_CLASSES = np.arange(256, dtype=np.uint8)
_CLASSES[0x41:0x5B] += 32
_CLASSES[0] = 0xFF
_CLASSES[list(b" \t" + _PIECE_ENDS)] = 0
_ENDS = np.isin(np.arange(256), list(_PIECE_ENDS))
_HELD_WORDS = 2 << 20
_BATCH_ROWS = 1 << 16
_SLOT_BITS = 26


def _slots(codes: np.ndarray, lang: str) -> np.ndarray:
    """A number below ``2 ** _SLOT_BITS`` for each phrase of a language."""
    return (mix(codes ^ np.uint64(crc32(lang.encode()) * 0x9E3779B1)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int32)


def _places(stream: np.ndarray, size: int) -> np.ndarray:
    """Where ``size`` words follow each other; zeros stand between pieces."""
    within = np.concatenate([[0], np.cumsum(stream != 0)])
    return np.flatnonzero(within[size:] - within[:-size] == size) if len(stream) >= size else np.zeros(0, np.int64)


def _streams(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, pa.Array, object]]:
    """The word codes of the texts of each language, a zero before every piece."""
    langs = batch.column(0).dictionary_encode()
    for number, lang in enumerate(langs.dictionary.to_pylist()):
        rows = np.flatnonzero(langs.indices.to_numpy() == number)
        for texts in pieces(batch.column(1).take(pa.array(rows))):
            found = words(texts, _CLASSES)
            piece = np.searchsorted(np.flatnonzero(_ENDS[utf8(texts)[0]]), found.starts)
            opens = np.concatenate([[True], piece[1:] != piece[:-1]])[:len(piece)]
            opens[found.bounds[:-1][found.bounds[:-1] < len(opens)]] = True
            stream = np.zeros(len(piece) + int(opens.sum()), np.uint64)
            stream[np.arange(len(piece)) + np.cumsum(opens)] = found.codes
            yield lang, stream, texts, found


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of occurrences of the words of each piece of a batch."""
    for batch in batches:
        for lang, _, texts, found in _streams(batch):
            codes, first, times = np.unique(found.codes, return_index=True, return_counts=True)
            raw = _CLASSES[utf8(texts)[0]].tobytes()
            text = [raw[a:b].replace(b"\xff", b"\0").decode("utf-8", "replace") for a, b in zip(found.starts[first], found.ends[first])]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(text, pa.string()), pa.array(times, pa.int64())],
                                             names=["lang", "word", "times"])


def _count_phrases(size: int):
    """Number of occurrences of the phrases of ``size`` words in the rows that a task reads."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        words_held = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, parts in held.items():
                stream = np.concatenate(parts)
                places = _places(stream, size)
                codes, first, times = np.unique(runs(stream, size)[places] if len(places) else places.view(np.uint64),
                                                return_index=True, return_counts=True)
                first = places[first]
                # phrases that begin alike stand together, so that the shuffle compresses them well
                order = np.argsort(stream[first])
                first, times = first[order], times[order]
                for low in range(0, len(codes), _BATCH_ROWS):
                    part = slice(low, low + _BATCH_ROWS)
                    phrase = stream[first[part, None] + np.arange(size)].view(np.int64)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(phrase) + 1, dtype=np.int32) * size), pa.array(phrase.ravel()))
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(phrase), pa.string()), lists, pa.array(times[part], pa.int64())],
                                                     names=["lang", "phrase", "times"])

        for batch in batches:
            for lang, codes, places in _unpacked(batch):
                held.setdefault(lang, []).append(codes[places])
                words_held += len(places)
                if words_held >= _HELD_WORDS:
                    yield from counted()
                    held.clear()
                    words_held = 0
        yield from counted()
    return count


_OCCURRENCES = "lang string, codes binary, words binary"


def _packed(lang: str, codes: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row of occurrences: the distinct word codes, and which of them stands at each place (the first is none)."""
    words = places.astype(np.uint16 if len(codes) <= 1 << 16 else np.uint32)
    return pa.RecordBatch.from_arrays([pa.array([lang], pa.string()), pa.array([codes.tobytes()], pa.binary()), pa.array([words.tobytes()], pa.binary())],
                                      names=["lang", "codes", "words"])


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    for lang, codes, words in zip(*batch.columns):
        codes = np.frombuffer(codes.as_buffer(), np.uint64)
        yield lang.as_py(), codes, np.frombuffer(words.as_buffer(), np.uint16 if len(codes) <= 1 << 16 else np.uint32)


def _longer(stream: np.ndarray, size: int, places: np.ndarray) -> np.ndarray:
    """The stretches in which two or more of the phrases of ``size`` words at ``places`` follow each other,
    a zero before each."""
    first = np.flatnonzero(np.diff(places, prepend=-1) != 1)
    count = np.diff(np.append(first, len(places)))
    first, count = places[first[count > 1]], count[count > 1]
    length = count + size
    ends = np.cumsum(length)
    out = stream[np.repeat(first - 1 - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]
    out[ends - length] = 0
    return out


def _frequent_slots(frequent: DataFrame, size: int) -> np.ndarray:
    """One bit for each slot that has a frequent phrase; its size does not depend on the corpus."""
    @F.arrow_udf("int")
    def slot(langs: pa.Array, phrases: pa.Array) -> pa.Array:
        codes = runs(phrases.flatten().to_numpy().view(np.uint64), size)[::size]
        out, langs = np.zeros(len(codes), np.int32), langs.dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            rows = langs.indices.to_numpy() == number
            out[rows] = _slots(codes[rows], lang)
        return pa.array(out)

    bits = (frequent.select(slot("lang", "phrase").alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, slot % 64)")).alias("bits")).toArrow())
    out = np.zeros((1 << _SLOT_BITS) // 64, np.int64)
    out[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return out.view(np.uint8)


def _keep_frequent(rows: DataFrame, frequent: DataFrame, size: int) -> DataFrame:
    """Occurrences of phrases of ``size`` words whose slot is frequent and that have such a neighbour.

    ``rows`` are texts if ``size`` is 1, else occurrences.  A rare phrase may share the slot of a frequent one; its
    longer phrases are rare as well and fall out when they are counted.
    """
    shared = rows.sparkSession.sparkContext.broadcast(_frequent_slots(frequent, size))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            found = ((x[0], *np.unique(x[1], return_inverse=True)) for x in _streams(batch)) if size == 1 else _unpacked(batch)
            for lang, codes, words in found:
                if not len(words):
                    continue
                places = _places(words, size)
                slot = _slots(runs(codes[words], size)[places], lang)
                left = _longer(words, size, places[(bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 > 0])
                if len(left):
                    yield _packed(lang, codes, left)

    return rows.mapInArrow(keep, _OCCURRENCES)


def collocations(docs: DataFrame, scratch: Scratch, text_col: str = "text", lang_col: str = "lang", least: int = 100,
                 most: int = 2000) -> DataFrame:
    """The ``most`` highest-scoring phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``LONGEST`` words of one piece and occurs ``a >= least`` times.  Pieces end at ``.,;:!?`` and
    line breaks, words at blanks and tabs, and A-Z count as lower case.  Cut in two, a phrase scores ``1000 * a * n / (l * r)``,
    rounded down, for parts that occur ``l`` and ``r`` times among ``n`` words; its lowest cut counts, the earliest of equals.
    Phrases that only occur within one longer phrase are left out.  Equal scores rank by occurrences, then by text.
    Null texts are empty and a null language is ``und``; repeated rows count each time.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    spelled = scratch.table(texts.mapInArrow(_count_words, "lang string, word string, times long")
                            .groupBy("lang", "word").agg(F.sum("times").alias("times")), "words")
    totals = scratch.table(spelled.groupBy("lang").agg(F.sum("times").alias("n")), "totals")
    code = F.arrow_udf(lambda texts: pa.array(words(texts, _CLASSES).codes.view(np.int64)), "long")
    spelling = scratch.table(spelled.where(F.col("times") >= least).withColumn("code", code("word")), "frequent-words")
    frequent = counts = spelling.select("lang", F.array("code").alias("phrase"), "times")
    rows = texts
    for size in range(2, LONGEST + 1):
        rows = scratch.table(_keep_frequent(rows, frequent, size - 1), f"occurrences-{size - 1}")
        if size > 2:
            scratch.remove(f"occurrences-{size - 2}")
        frequent = scratch.table(rows.mapInArrow(_count_phrases(size), "lang string, phrase array<long>, times long")
                                 .groupBy("lang", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= least), f"phrases-{size}")
        counts = counts.unionByName(frequent)
    counts = scratch.table(counts, "counts")
    phrases = counts.where(F.size("phrase") > 1)
    within = (counts.where(F.size("phrase") > 2)
              .select("lang", "times", F.explode(F.array(F.expr("slice(phrase, 1, size(phrase) - 1)"), F.expr("slice(phrase, 2, size(phrase) - 1)"))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("times").alias("longer")))
    phrases = (phrases.join(within, ["lang", "phrase"], "left").where("longer IS NULL OR longer < times")
               .select("lang", "phrase", F.col("times").alias("a")))
    part = lambda name, times: counts.select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    scored = (phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("cut"))
              .select("*", F.expr("slice(phrase, 1, cut)").alias("left"), F.expr("slice(phrase, cut + 1, size(phrase) - cut)").alias("right"))
              .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(F.broadcast(totals), "lang")
              .withColumn("top", F.lit(1000).cast("decimal(4,0)") * wide("a") * wide("n")).withColumn("bottom", wide("l") * wide("r"))
              .withColumn("score", F.expr("top div bottom"))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    named = (scored.select("*", F.posexplode("phrase").alias("place", "code")).join(spelling.drop("times"), ["lang", "code"])
             .groupBy("lang", "phrase", "a", "n", "best").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelled")))
    named = scratch.table(named.select("lang", F.array_join("spelled.word", " ").alias("phrase"), "a", "best.l", "best.r", "n", "best.score"), "scored")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return first_rows(named, "lang", order, most, named.count(), "rank").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
