"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Texts are multisets of word shingles.  Every shingle starts a Poisson process whose rate is the
number of times it occurs; each arrival falls on one random register of the signature, and a
register keeps the shingle that reached it first.  Arrivals later than every register's time
change nothing, so the processes stop early.  Two texts agree in a register with the probability
Jaccard similarity of their shingle weights.  A second signature gives every distinct shingle the
weight 1.  Texts that agree in a whole band of registers of either signature are candidates, and a
candidate counts only if the Jaccard similarity of the distinct shingles is high enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from shopflow.llm.batches import by_pieces
from shopflow.llm.components import components
from shopflow.llm.scratch import Scratch
from shopflow.llm.words import mix, runs, words

BANDS, BAND_ROWS = 24, 5
# bands that are searched before the others
_FIRST_BANDS = 4
# between turns groups need not be whole
_ROUNDS = 2
_COUNTERS = 1 << 18
_SLOTS = 1 << 26
_SIGNATURE = pa.struct([("words", pa.int64()), ("copy_a", pa.int64()), ("copy_b", pa.int64()),
                        ("bands", pa.list_(pa.int64())), ("shingles", pa.list_(pa.int32()))])
_SQL_SIGNATURE = ("struct<words: bigint, copy_a: bigint, copy_b: bigint, bands: array<bigint>,"
                  " shingles: array<int>>")
_ODD = np.uint64(0x9E3779B97F4A7C15)


def prob_minhash(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, owners: int,
                 registers: int) -> np.ndarray:
    """Signatures of weighted sets, one row of ``registers`` elements per owner.

    ``owner``, ``element`` and ``weight`` list the members of all sets.  Owners without members
    have zeros.
    """
    first = np.full(owners * registers, np.inf)
    kept = np.zeros(owners * registers, np.uint64)
    state, time = mix(element ^ _ODD), np.zeros(len(element))
    while len(owner):
        state = mix(state + _ODD)
        time = time - np.log((state >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weight
        slot = owner * registers + (mix(state ^ _ODD) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, slot, time)
        won = first[slot] == time
        kept[slot[won]] = element[won]
        active, place = np.unique(owner, return_inverse=True)
        latest = first.reshape(owners, registers)[active].max(axis=1)
        going = time < latest[place]
        owner, element, weight, state, time = (x[going] for x in (owner, element, weight, state, time))
    return kept.reshape(owners, registers)


def _bands(kept: np.ndarray) -> np.ndarray:
    """One key for each band of registers, one row per signature."""
    kept = kept.reshape(len(kept), BANDS, BAND_ROWS)
    band = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(kept), 1))
    for i in range(BAND_ROWS):
        band = mix(band * _ODD + kept[:, :, i])
    return band


def _sign(texts: pa.Array, shingle: int) -> pa.Array:
    found = words(texts)
    n, codes, bounds = len(texts), found.codes, found.bounds
    sizes = np.diff(bounds)
    # the sequence of words as two 64-bit sums: equal for copies
    place = np.arange(len(codes), dtype=np.uint64) - np.repeat(bounds[:-1], sizes).astype(np.uint64)
    spread = mix(codes + place * _ODD)
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x)])
            for x in (spread, mix(spread))]
    copy_a, copy_b = (s[bounds[1:]] - s[bounds[:-1]] for s in sums)
    # shingles: every run of words, or all words of a shorter text
    long = np.maximum(sizes - shingle + 1, 0)
    starts = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(long)[:-1]]), long) + np.arange(long.sum())
    owner, code = [np.repeat(np.arange(n), long)], [runs(codes, shingle)[starts]]
    for size in range(1, shingle):
        short = np.flatnonzero(sizes == size)
        owner.append(short)
        code.append(runs(codes, size)[bounds[short]])
    owner, code = np.concatenate(owner), np.concatenate(code)
    # distinct shingles of each text with their number of occurrences: 40 bits of code suffice
    # within one text, the rest of the key names the text
    key = np.sort((owner.astype(np.uint64) << np.uint64(40)) | (code >> np.uint64(24)))
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    weight = np.diff(np.append(new, len(key))).astype(np.float64)
    owner = (key[new] >> np.uint64(40)).astype(np.int64)
    element = key[new] & np.uint64((1 << 40) - 1)
    # the weights make a difference only to texts that repeat a shingle
    single = prob_minhash(owner, element, np.ones(len(owner)), n, BANDS * BAND_ROWS)
    repeats = np.bincount(owner, weight > 1, minlength=n) > 0
    own, member = np.cumsum(repeats) - 1, repeats[owner]
    weighted = single.copy()
    weighted[repeats] = prob_minhash(own[owner[member]], element[member], weight[member], int(repeats.sum()), BANDS * BAND_ROWS)
    band = np.concatenate([_bands(single), _bands(weighted)], axis=1)
    differs = np.concatenate([np.ones((n, BANDS), bool), band[:, :BANDS] != band[:, BANDS:]], axis=1)
    ends = np.concatenate([[0], np.cumsum(differs.sum(axis=1))]).astype(np.int32)
    held = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(copy_a.view(np.int64)), pa.array(copy_b.view(np.int64)),
         pa.ListArray.from_arrays(pa.array(ends), pa.array(band[differs].view(np.int64))),
         pa.ListArray.from_arrays(pa.array(held), pa.array((element >> np.uint64(8)).astype(np.uint32).view(np.int32)))],
        fields=list(_SIGNATURE))


def signature(text: str | Column, shingle: int = 5) -> Column:
    """Struct of word count, copy key, band keys and distinct shingles of each whole text."""
    @F.arrow_udf(_SQL_SIGNATURE)
    def sign(texts: pa.Array) -> pa.Array:
        return by_pieces(texts, _SIGNATURE, lambda piece: _sign(piece, shingle))
    return sign(text)


def _lists_of(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The shingles of the rows in ``pairs``, and of few others.

    Rows are looked up in a table of bits whose size does not depend on the corpus.  Should pairs ever fill it, more
    lists than needed are returned.
    """
    slot = lambda row: F.xxhash64(row).bitwiseAND(F.lit(_SLOTS - 1))
    found = (pairs.select(F.explode(F.array("row", "centre")).alias("row")).select(slot("row").alias("slot"))
             .groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 AS int))")).alias("bits")).toArrow())
    bits = np.zeros(_SLOTS // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    shared = shingles.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def held(slots: pa.Array) -> pa.Array:
        slots = slots.to_numpy()
        return pa.array((shared.value[slots >> 6] >> (slots & 63)) & 1 > 0)
    return shingles.where(held(slot("row")))


def _alike(pairs: DataFrame, shingles: DataFrame, scratch: Scratch, turn: str, similarity: float) -> DataFrame:
    """Links ``a, b`` between the parts of those ``pairs(row, centre, part, centre_part)`` that are similar enough."""
    # written, so that the joins know how few pairs and lists there are
    pairs = scratch.table(pairs.distinct(), f"pairs-{turn}")
    shingles = scratch.table(_lists_of(pairs, shingles), f"lists-{turn}")
    alike = F.size(F.array_intersect("shingles", "others"))
    links = scratch.table(
        pairs.join(shingles, "row")
        .join(shingles.select(F.col("row").alias("centre"), F.col("shingles").alias("others")), "centre")
        .where(F.least(F.size("shingles"), F.size("others"))
               >= similarity * F.greatest(F.size("shingles"), F.size("others")))
        .where(alike * (1 + similarity) >= similarity * (F.size("shingles") + F.size("others")) - 1e-9)
        .select(F.col("part").alias("a"), F.col("centre_part").alias("b")).distinct(), f"links-{turn}")
    scratch.remove(f"pairs-{turn}")
    scratch.remove(f"lists-{turn}")
    return links


def _rare_first(shingles: str | Column, counts: np.ndarray, similarity: float) -> Column:
    """The shingles of each text, rarest first, as far as a similar text must share one of them."""
    @F.arrow_udf("array<int>")
    def cut(lists: pa.Array) -> pa.Array:
        values, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((values, counts[values & (len(counts) - 1)], owner))
        place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        kept = place <= (1 - similarity) * sizes[owner] + 1e-6
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner[kept], minlength=len(sizes)))])
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values[order][kept]))
    return cut(shingles)


def _rare_pairs(texts: DataFrame, scratch: Scratch, similarity: float) -> DataFrame:
    """Pairs ``row, centre`` of different parts of ``texts(row, part, shingles)``, no similar pair left out.

    Two sets that share ``n`` members share one among the first ``size - n + 1`` members of each,
    in any order common to all sets.  With rare shingles first, texts that have only a frequent
    passage in common do not meet.
    """
    texts = scratch.table(texts.select("row", "part", "shingles"), "left")
    # counts by the last bits of a shingle: any order is right, and this one is small however many texts there are
    found = (texts.select(F.explode("shingles").alias("shingle"))
             .groupBy(F.col("shingle").bitwiseAND(F.lit(_COUNTERS - 1)).alias("counter")).count().toArrow())
    counts = np.zeros(_COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["count"].to_numpy()
    rare = scratch.table(texts.select("row", "part", F.size("shingles").alias("size"),
                                      F.posexplode(_rare_first("shingles", counts, similarity)).alias("place", "shingle")), "rare")
    # one row of every pair lies outside the largest part that holds the shingle, so the rows of a large group do not meet
    largest = (rare.groupBy("shingle", "part").count().groupBy("shingle")
               .agg(F.max_by("part", F.struct("count", "part")).alias("largest"), F.count(F.lit(1)).alias("parts"))
               .where("parts > 1").drop("parts"))
    rare = scratch.table(rare.join(largest, "shingle").withColumn("outside", F.col("part") != F.col("largest")).drop("largest"), "rare-shared")
    # the smaller text of a pair shares at least this part of its own shingles
    least = 2 * similarity / (1 + similarity)
    small = (rare.where(F.col("place") <= (1 - least) * F.col("size") + 1e-6)
             .select("shingle", F.col("row").alias("centre"), F.col("part").alias("centre_part"), F.col("size").alias("centre_size"),
                     F.col("place").alias("centre_place"), F.col("outside").alias("centre_outside")))
    common = similarity / (1 + similarity) * (F.col("size") + F.col("centre_size")) - 1e-6
    met = (rare.where("outside").join(small, "shingle")
           .unionByName(rare.where("NOT outside").join(small.where("centre_outside"), "shingle")))
    return (met.where((F.col("part") != F.col("centre_part")) & (F.col("centre_size") >= similarity * F.col("size") - 1e-6)
                      & (F.struct("centre_size", "centre") < F.struct("size", "row"))
                      & (F.col("place") <= F.col("size") - common) & (F.col("centre_place") <= F.col("centre_size") - common))
            .select("row", "centre", "part", "centre_part"))


def near_duplicates(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = 0.8, shingle: int = 5, row_col: str | None = None) -> DataFrame:
    """Group documents whose word shingles have a Jaccard similarity of ``similarity`` or more.

    Returns ``row, doc_id, class_id, first``, one row per document: ``row`` is the unique
    number in ``row_col``, or a number made while reading if there is none, ``class_id`` is the smallest id of the group
    and ``first`` marks one row of each group.  Groups are joined by chains of similar documents.
    Texts without words, null ones included, are like no other text: each is its own group.
    Texts with the same words are one group, repeated rows and ids included.

    Copies are represented by one row from the start.  Within a bucket of equal bands every
    document is compared with one centre, which then leaves the bucket.  A few bands are searched first and join
    most groups; of all bands only buckets that still hold several groups matter then.  They get new centres until a
    turn links less than one in fifty of its pairs.  By then large groups are whole, and ``_rare_pairs`` finds
    every pair left in buckets of several groups.
    """
    signed = scratch.table(
        docs.select((F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"), F.col(id_col).alias("doc_id"),
                    signature(text_col, shingle).alias("s")).select("row", "doc_id", "s.*"), "signatures")
    keys = ["copy_a", "copy_b", "words"]
    copies = scratch.table(signed.where("words > 0").groupBy(*keys).agg(F.min("row").alias("lead")), "copies")
    leads, shingles = copies.select(F.col("lead").alias("row")), signed.select("row", "shingles")

    def regrouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
        """``rows`` with the group that their part has joined."""
        return (rows.join(groups.withColumnRenamed("node", "part"), "part", "left")
                .withColumn("part", F.coalesce("component", "part")).drop("component"))

    def shared_buckets(members: DataFrame, turn: int) -> DataFrame:
        """The ``members(row, bucket, part)`` of buckets that hold several parts, with a centre for each bucket."""
        centres = (members.withColumn("rank", F.xxhash64(F.lit(turn), "row")).groupBy("bucket")
                   .agg(F.min("part").alias("low"), F.max("part").alias("high"), F.min_by(F.struct("row", "part"), "rank").alias("c"))
                   .where("low < high").select("bucket", F.col("c.row").alias("centre"), F.col("c.part").alias("centre_part")))
        return scratch.table(members.join(centres, "bucket"), f"shared-{turn}")

    met = F.col("part") != F.col("centre_part")
    pair = ["row", "centre", "part", "centre_part"]
    few = signed.select("row", F.slice("bands", 1, _FIRST_BANDS).alias("bands")).join(leads, "row", "left_semi")
    shared = shared_buckets(few.select("row", F.explode("bands").alias("bucket"), F.col("row").alias("part")), 0)
    found = _alike(shared.where(met).select(*pair), shingles, scratch, "0", similarity)
    links, turn = found, 1
    grouped = regrouped(leads.withColumn("part", F.col("row")), components(found, scratch, "groups-0", _ROUNDS))
    members = signed.select("row", "bands").join(grouped, "row").select("row", F.explode("bands").alias("bucket"), "part")
    while True:
        shared = shared_buckets(members, turn)
        scratch.remove(f"shared-{turn - 1}")
        pairs = shared.where(met).select(*pair)
        found = _alike(pairs, shingles, scratch, str(turn), similarity)
        links = links.unionByName(found)
        members = regrouped(shared.where("row <> centre").select("row", "bucket", "part"), components(found, scratch, f"groups-{turn}", _ROUNDS))
        if found.count() * 50 <= pairs.select("row", "centre").distinct().count():
            break
        turn += 1
    several = (members.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"))
               .where("low < high").select("bucket"))
    left = scratch.table(members.join(several, "bucket", "left_semi").select("row", "part").distinct(), "rows-left")
    pairs = _rare_pairs(left.join(shingles, "row"), scratch, similarity)
    links = links.unionByName(_alike(pairs, shingles, scratch, "left", similarity))
    # later links join parts, which are named after one of their rows
    parts = components(links, scratch, "groups").withColumnRenamed("node", "lead")
    rows = signed.select("row", "doc_id", *keys).join(copies, keys, "left").join(parts, "lead", "left")
    rows = scratch.table(rows.select("row", "doc_id", F.coalesce("component", "lead", "row").alias("root")), "rows")
    scratch.remove("signatures")
    groups = rows.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return (rows.join(groups, "root")
            .select("row", "doc_id", "class_id", (F.col("row") == F.col("root")).alias("first")))
