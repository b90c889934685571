"""Mixing the sources of a corpus to target weights, in blocks of equal length.

The documents of a source, in a pseudorandom order, form one stream of words that is cut into
blocks.  Output shards have a fixed number of slots.  How many slots of a shard each source gets is
a multinomial draw, made on the condition that a source's slots over all shards add up to its
target.  The slots of a source walk through a pseudorandom permutation of its blocks, once
for each time that the source is repeated, and a join by block number tells which documents they
hold.  All of it is column expressions, joins and windows over small keys; texts do not move.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from shopflow.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """``documents(row, id, source_no, size, begin)``: the place of each document in its source's
    stream; ``targets(source_no, source, source_size, target, ...)``; ``slots(shard, source_no,
    turn, block, words)``: the blocks taken, where ``words`` is how much of the block's start."""

    documents: DataFrame
    targets: DataFrame
    slots: DataFrame
    block_words: int


def word_count(text: str | Column) -> Column:
    """Words between white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Share the total size among the sources of ``sizes(source, size)``.

    Sources in order of their names, null last, weigh ``weights`` in turn.  No target exceeds
    ``most`` times the source's size; what is left over is shared by weight among the others until
    none is above.  Sorting by size per weight turns the repeated sharing into running sums: the
    limited sources come first, and the level of the others follows from what these leave.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    before = Window.orderBy("ratio", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("ratio", "source_no").rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(1))
    limit = (F.col("source_size") * most).cast("double")
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(named) - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (F.col("source_no") % len(weights) + 1).cast("int")).cast("double"))
            .withColumn("ratio", limit / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("limited", F.col("ratio") < F.col("level"))
            .withColumn("level", F.coalesce(F.max(F.when(~F.col("limited"), F.col("level"))).over(every), F.lit(0.0)))
            .select("source_no", "source", "source_size",
                    F.when(F.col("limited"), limit).otherwise(F.least(limit, F.col("level") * F.col("weight"))).alias("target")))


def permuted(i: Column, n: Column, seed: Column, steps: int = 8) -> Column:
    """Where a pseudorandom permutation of 0 .. n - 1, n < 2^50, puts ``i``.

    The numbers fill a nearly square grid row by row.  In turn, each column is turned by a hash of its
    number and each row by a hash of its own; numbers past the last full row stay.  After each step all
    move on by a hash modulo n, so that others are past that row the next time.  Every step can be
    undone, hence no two numbers meet.
    """
    wide = F.greatest(F.floor(F.sqrt(n)), F.lit(1))
    high = F.floor(n / wide)

    def step(x: Column, number: Column) -> Column:
        row, column = F.floor(x / wide), x % wide
        turned = (F.when(number % 2 == 0, (row + F.pmod(F.xxhash64(seed, number, column), high)) % high * wide + column)
                  .otherwise(row * wide + (column + F.pmod(F.xxhash64(seed, number, row), wide)) % wide))
        return (F.when(x < high * wide, turned).otherwise(x) + F.pmod(F.xxhash64(seed, number), n)) % n
    return F.aggregate(F.array(*map(F.lit, range(steps))), i.cast("long"), step)


def mix_sources(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[int, ...] = (1, 2, 3), most: int = 3,
                block_words: int = 256, shard_slots: int = 1024, seed: int = 7,
                row_col: str | None = None) -> Mix:
    """Plan a mix of ``docs`` whose sources have the sizes of ``source_targets``.

    Reruns over the same rows agree, however the rows are split: documents are ordered by a hash of
    id and text.  ``row_col`` holds a unique number of each row; without it rows are numbered while
    reading.  A null text has no words and is never taken; null
    sources are one source.  The words taken of a source are its target, rounded.
    """
    sizes = scratch.table(
        docs.select((F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"), F.col(id_col).alias("id"),
                    F.xxhash64(F.lit(seed), id_col, text_col).alias("order"), F.col(source_col).alias("source"), word_count(text_col).alias("size")), "sizes")
    targets = scratch.table(source_targets(sizes, weights, most).withColumn(
        "quota", F.least(F.round("target").cast("long"), F.col("source_size") * most)), "targets")
    # running sums over a stream: within chunks of about 2,000 documents, then over the chunks
    chunks = sizes.count() // 2000 + 1
    placed = (sizes.join(targets.select("source_no", "source"), sizes.source.eqNullSafe(targets.source))
              .select("row", "id", "source_no", "size", "order",
                      F.pmod("order", F.lit(chunks)).alias("chunk")))
    inner = Window.partitionBy("source_no", "chunk").orderBy("order", "row")
    outer = Window.partitionBy("source_no").orderBy("chunk")
    heads = (placed.groupBy("source_no", "chunk").agg(F.sum("size").alias("held"))
             .select("source_no", "chunk", (F.sum("held").over(outer) - F.col("held")).alias("head")))
    documents = (placed.withColumn("inner", F.sum("size").over(inner) - F.col("size"))
                 .join(heads, ["source_no", "chunk"])
                 .select("row", "id", "source_no", "size", (F.col("head") + F.col("inner")).alias("begin")))
    return Mix(scratch.table(documents, "documents"), targets,
               scratch.table(_slots(targets, block_words, shard_slots, seed), "slots"), block_words)


def _slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = (targets.where("quota > 0")
               .withColumn("blocks", blocks)
               .withColumn("full", F.floor(F.col("source_size") / block_words))
               .withColumn("turns", F.floor(F.col("quota") / F.col("source_size")))
               .withColumn("rest", F.col("quota") % F.col("source_size"))
               .withColumn("drawn", F.col("turns") * F.col("blocks") + F.ceil(F.col("rest") / block_words)))
    # one ticket for every slot a source must get, dealt to the slots of all shards at random
    every = Window.partitionBy(F.lit(1))
    tickets = (sources.withColumn("first", F.sum("drawn").over(Window.orderBy("source_no")) - F.col("drawn"))
               .withColumn("total", F.sum("drawn").over(every))
               .select("source_no", "first", "total", "drawn",
                       F.explode(F.sequence(F.lit(0).cast("long"), (F.col("drawn") - 1), F.lit(shard_slots).cast("long"))).alias("low"))
               .repartition("source_no", "low")
               .select("source_no", "total", F.explode(F.sequence(
                   F.col("first") + F.col("low"),
                   F.col("first") + F.least(F.col("low") + shard_slots, F.col("drawn")) - 1)).alias("ticket")))
    slot = permuted(F.col("ticket"), F.col("total"), F.lit(seed * 7919).cast("long"))
    draws = tickets.groupBy(F.floor(slot / shard_slots).alias("shard"), "source_no").count()
    index = Window.partitionBy("source_no").orderBy("shard")
    turn = F.floor(F.col("index") / F.col("blocks"))
    place = F.col("index") % F.col("blocks")
    left = F.when(turn < F.col("turns"), F.lit(block_words)).otherwise(
        F.least(F.lit(block_words), F.col("rest") - place * block_words))
    # the last, shorter block of a stream keeps its place, so that a turn is cut exactly
    block = F.when(place < F.col("full"), permuted(
        place, F.greatest(F.col("full"), F.lit(1)), F.xxhash64(F.lit(seed), "source_no", turn))).otherwise(place)
    return (draws.withColumn("until", F.sum("count").over(index))
            .repartition("source_no", "shard")
            .select("shard", "source_no", F.explode(F.sequence(F.col("until") - F.col("count"), F.col("until") - 1)).alias("index"))
            .join(sources.select("source_no", "blocks", "full", "turns", "rest"), "source_no")
            .select("shard", "source_no", turn.alias("turn"), block.alias("block"), left.cast("long").alias("words")))


def _fragments(mix: Mix) -> DataFrame:
    """The part of each document in each block: words ``low`` to ``high`` of the block."""
    size = F.lit(mix.block_words)
    spans = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("begin") / size),
                                                 F.floor((F.col("begin") + F.col("size") - 1) / size)))
    base = F.col("block") * size
    return (mix.documents.select("*", F.explode_outer(spans).alias("block"))
            .withColumn("low", F.greatest(F.col("begin") - base, F.lit(0)))
            .withColumn("high", F.least(F.col("begin") + F.col("size") - base, size)))


def words_taken(mix: Mix) -> DataFrame:
    """One row per document with the words that the mix takes from it, repeats counted.

    Returns ``id, source, size, source_size, target, taken``.
    """
    whole = F.col("words") == mix.block_words
    uses = (mix.slots.groupBy("source_no", "block")
            .agg(F.count(F.when(whole, 1)).alias("whole"), F.sum(F.when(whole, 0).otherwise(F.col("words"))).alias("part")))
    high, low = F.col("high"), F.col("low")
    taken = F.col("whole") * (high - low) + F.greatest(F.lit(0), F.least(high, F.col("part")) - low)
    return (_fragments(mix).join(uses, ["source_no", "block"], "left")
            .groupBy("row", "id", "source_no", "size").agg(F.coalesce(F.sum(taken), F.lit(0)).cast("long").alias("taken"))
            .join(mix.targets, "source_no")
            .select("id", "source", "size", "source_size", "target", "taken"))


def mixed_documents(docs: DataFrame, mix: Mix, text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """The mixed corpus: the rows of ``docs`` with the text that the mix takes.

    A document comes once for every turn of its source that takes any of its words, with its
    whole text where all its blocks are taken and else with the words of those that are.  ``docs``
    must be the rows that the mix was planned on, with the same ``row_col``.  It may be left out only
    for rows that are split alike at every read; those of files are not.
    """
    cut = F.least(F.col("high"), F.col("words"))
    offset = F.col("block") * mix.block_words - F.col("begin")
    taken = (_fragments(mix).join(mix.slots, ["source_no", "block"]).where(cut > F.col("low"))
             .groupBy("row", "turn", "size")
             .agg(F.sort_array(F.collect_list(F.struct((offset + F.col("low")).cast("int").alias("start"),
                                                       (cut - F.col("low")).cast("int").alias("length")))).alias("parts"),
                  F.sum(cut - F.col("low")).alias("taken")))
    names = docs.columns
    row = next(f"row_{i}" for i in range(len(names) + 1) if f"row_{i}" not in names)
    pieces = F.regexp_extract_all(F.col("d.doc")[text_col], F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    joined = F.array_join(F.flatten(F.transform("t.parts", lambda p: F.slice(pieces, p["start"] + 1, p["length"]))), "")
    text = F.when(F.col("t.taken") == F.col("t.size"), F.col("d.doc")[text_col]).otherwise(F.ltrim(joined))
    rows = docs.select((F.col(row_col) if row_col else F.monotonically_increasing_id()).alias(row), F.struct("*").alias("doc"))
    return (rows.alias("d").join(taken.alias("t"), F.col(f"d.{row}") == F.col("t.row"))
            .select(*[(text if n == text_col else F.col("d.doc")[n]).alias(n) for n in names]))
