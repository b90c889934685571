"""The best documents for each of a set of queries, by the words they share (BM25 in whole numbers).

A search goes over blocks of documents with a list of postings for every query word.  The lists of a
query that are short in a block are added up word by word into accumulators.  The accumulators then
count as one more list, with bounds like the long ones, and all of these are read document by document:
ranges of documents whose bounds add up to less than the kth best score so far are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from shopflow.llm.batches import pieces
from shopflow.llm.scratch import Scratch
from shopflow.llm.words import words

_RANGE = 256
_POSTINGS = "size long, terms array<int>, times array<int>"


def _terms(texts: pa.Array) -> pa.Array:
    """The distinct words of each text."""
    found = words(texts)
    lists = [np.unique(found.codes[a:b]).view(np.int64) for a, b in zip(found.bounds[:-1], found.bounds[1:])]
    return pa.array(lists, pa.list_(pa.int64()))


def _query_blocks(queries: DataFrame, id_col: str, text_col: str, at_once: int) -> Iterator[list]:
    """Queries and their words, up to ``at_once`` at a time; rows that share an id are one query."""
    terms = F.arrow_udf(lambda texts: _terms(texts), "array<long>")
    found = (queries.select(F.col(id_col).alias("id"), F.explode(terms(F.col(text_col))).alias("term")).distinct()
             .groupBy("id").agg(F.collect_list("term").alias("terms")))
    block = []
    for row in found.toLocalIterator():
        block.append((row["id"], np.array(row["terms"], np.int64)))
        if len(block) == at_once:
            yield block
            block = []
    if block:
        yield block


def _postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``id``, the number of words of each document that has any, and how often it has each query word."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            done = 0
            for texts in pieces(batch.column(1)):
                found = words(texts)
                codes, sizes = found.codes.view(np.int64), np.diff(found.bounds)
                place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                hit = known[place] == codes
                owner = np.repeat(np.arange(len(texts)), sizes)[hit]
                keys, times = np.unique(owner * len(known) + place[hit], return_counts=True)
                ends = np.searchsorted(keys, np.arange(len(texts) + 1) * len(known)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (keys % len(known), times)]
                out = pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(texts)), pa.array(sizes, pa.int64()), *lists],
                                                 names=["id", "size", "terms", "times"])
                yield out.filter(pc.greater(out.column(1), 0))
                done += len(texts)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(count, f"id {kind}, {_POSTINGS}")


class Block:
    """Postings of a block of documents, numbered in ascending order of their ids.

    ``scores`` hold what a word adds to a document's score.  Words in more than one of ``_RANGE // 4``
    documents have long lists, with the highest score in each range of ``_RANGE`` documents.
    """

    def __init__(self, owner: np.ndarray, term: np.ndarray, scores: np.ndarray, documents: int, terms: int):
        order = np.lexsort((owner, term))
        self.docs, self.scores = owner[order], scores[order]
        self.first = np.searchsorted(term[order], np.arange(terms + 1))
        self.ranges = -(-documents // _RANGE)
        self.long = np.diff(self.first) > documents // (_RANGE // 4)
        self.row = np.cumsum(self.long) - 1
        self.bounds = np.zeros((int(self.long.sum()), self.ranges), np.int64)
        self.cuts = np.zeros((len(self.bounds), self.ranges + 1), np.int64)
        for row, t in enumerate(np.flatnonzero(self.long)):
            low, high = self.first[t], self.first[t + 1]
            place = self.docs[low:high] // _RANGE
            np.maximum.at(self.bounds[row], place, self.scores[low:high])
            self.cuts[row] = low + np.searchsorted(place, np.arange(self.ranges + 1))

    def best(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` highest-scoring documents of ``least`` points or more, equal scores by number."""
        sums = np.zeros(self.ranges * _RANGE, np.int64)
        for t in terms[~self.long[terms]]:
            low, high = self.first[t], self.first[t + 1]
            sums[self.docs[low:high]] += self.scores[low:high]
        rows = self.row[terms[self.long[terms]]]
        bound = sums.reshape(-1, _RANGE).max(axis=1) + self.bounds[rows].sum(axis=0)
        if len(sums) > k:  # the kth sum is already a score that k documents reach
            least = max(least, int(np.partition(sums, -k)[-k]))
        docs, scores, at = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        while True:
            ahead = np.flatnonzero(bound[at:] >= max(least, 1))
            if not len(ahead):
                return docs, scores
            at += int(ahead[0])
            here = sums[at * _RANGE:(at + 1) * _RANGE]
            for row in rows:
                low, high = self.cuts[row, at], self.cuts[row, at + 1]
                here[self.docs[low:high] - at * _RANGE] += self.scores[low:high]
            good = np.flatnonzero(here >= max(least, 1))
            docs, scores = np.concatenate([docs, good + at * _RANGE]), np.concatenate([scores, here[good]])
            if len(docs) > k:
                kept = np.lexsort((docs, -scores))[:k]
                docs, scores = docs[kept], scores[kept]
                least = int(scores[-1])
            at += 1


def _search(postings: DataFrame, queries: list[np.ndarray], weights: np.ndarray, documents: int, total: int, k: int,
            block_docs: int) -> DataFrame:
    shared = postings.sparkSession.sparkContext.broadcast((queries, weights))
    kind = postings.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weight = shared.value
        least = [1] * len(asked)

        def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            table = table.take(pc.sort_indices(table, sort_keys=[("id", "ascending")])).combine_chunks()
            size = table["size"].to_numpy()
            if int(size.max()) * 90 * documents >= 1 << 63:
                size = size.astype(object)
            share = (10 + 90 * size * documents // total).astype(np.int64)
            lists = [table[name].combine_chunks() for name in ("terms", "times")]
            term, times = (x.flatten().to_numpy().astype(np.int64) for x in lists)
            owner = np.repeat(np.arange(len(table)), pc.list_value_length(lists[0]).to_numpy())
            scores = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * share[owner]))
            made, out = Block(owner, term, scores, len(table), len(weight)), []
            for number, terms in enumerate(asked):
                docs, found = made.best(terms, k, least[number])
                if len(docs) == k:
                    least[number] = max(least[number], int(found.min()))
                out.append((np.full(len(docs), number, np.int32), docs, found))
            number, docs, found = (np.concatenate(x) for x in zip(*out))
            return pa.RecordBatch.from_arrays([pa.array(number), table["id"].combine_chunks().take(pa.array(docs)), pa.array(found)],
                                              names=["query", "id", "score"])

        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= block_docs:
                yield block(held)
                held, rows = [], 0
        if rows:
            yield block(held)

    return postings.mapInArrow(search, f"query int, id {kind}, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, scratch: Scratch, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   query_id: str = "item_id", query_text: str = "text", queries_at_once: int = 1000, block_docs: int = 1 << 16) -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``query, rank, id, score``.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower case.  A query counts each
    of its words once.  Documents without words, null texts included, are not counted; scores are above 0.
    Equal scores rank by ascending id, null ids last; repeated rows are documents of their own.  Queries
    without words, or whose words no document has, have no rows.  Rows of ``queries`` with one id are one
    query with the words of all.  The documents are read once for every ``queries_at_once`` queries.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = queries.schema[query_id].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"query {kind}, rank int, id {docs.schema['id'].dataType.simpleString()}, score long")
    for number, block in enumerate(_query_blocks(queries, query_id, query_text, queries_at_once)):
        vocabulary = np.unique(np.concatenate([terms for _, terms in block]))
        postings = scratch.table(_postings(docs, vocabulary), f"postings-{number}")
        documents, total = postings.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
        if not documents:
            break
        held = np.zeros(len(vocabulary), np.int64)  # one row for each word of these queries
        for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            held[row["term"]] = row["count"]
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        asked = [np.searchsorted(vocabulary, terms) for _, terms in block]
        best = _search(postings, asked, weights, documents, total, k, block_docs)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
        names = docs.sparkSession.createDataFrame([(i, name) for i, (name, _) in enumerate(block)], f"query int, name {kind}")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(F.broadcast(names), "query")
        found = found.unionByName(scratch.table(ranked.select(F.col("name").alias("query"), "rank", "id", "score"), f"ranked-{number}"))
    return found
