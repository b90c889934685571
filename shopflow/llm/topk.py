"""Exact nearest vectors by inner product with the threshold algorithm over sorted lists.

Vectors are dealt into blocks of bounded size.  A block has one list per dimension, sorted by the
component.  A search walks down the lists, from the large or the small end as the sign of the
query's component asks, computes the full score of every vector it meets, and stops when the best
score that an unseen vector could still have, the sum over the lists where the walk stands, is below
the k-th best so far.  Blocks are searched apart and their best merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from shopflow.llm.scratch import Scratch


def quantize(vector: str | Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is null or not finite."""
    column = F.col(vector) if isinstance(vector, str) else vector
    good = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(good, F.transform(column, lambda x: F.floor(x.cast("double") * scale)))


def threshold_search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                     k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its place and the ids and scores of its ``k`` best vectors.

    Ties go to the smaller id; a vector with the query's own id is no result.  The queries of a call
    walk down the lists together: a vector that one of them meets is scored for all that are
    still searching, which costs one matrix product and never less is known than alone.
    """
    n, dims = vectors.shape
    # sums below 2^53 are exact in floating point, larger ones need whole numbers
    exact = dims * float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) < 2.0**53
    kind, none = (np.float64, -np.inf) if exact else (np.int64, np.iinfo(np.int64).min + 1)
    data, asked = vectors.astype(kind), queries.astype(kind)
    lists = np.argsort(vectors, axis=0, kind="stable")
    seen, depth, step = np.zeros(n, bool), 0, max(16, k)
    active, best = np.arange(len(queries)), np.zeros((len(queries), 0), kind)
    best_ids = np.zeros((len(queries), 0), np.int64)
    while len(active):
        stop = min(n, depth + step)
        up, down = (asked[active] > 0).any(axis=0), (asked[active] < 0).any(axis=0)
        met = np.concatenate([lists[n - stop:n - depth, up].ravel(), lists[depth:stop, down].ravel()])
        if stop == n:
            met = np.arange(n)  # dimensions that no query asks for may hide vectors
        fresh = np.unique(met[~seen[met]])
        seen[fresh] = True
        scores = asked[active] @ data[fresh].T
        scores[query_ids[active][:, None] == ids[fresh][None, :]] = none
        best, best_ids = _largest(np.concatenate([best, scores], axis=1), np.concatenate(
            [best_ids, np.broadcast_to(ids[fresh], scores.shape)], axis=1), k)
        depth, step = stop, step * 2
        done = np.full(len(active), depth == n)
        if depth < n and best.shape[1] == k:
            high, low = data[lists[n - depth - 1], np.arange(dims)], data[lists[depth], np.arange(dims)]
            done = best[:, -1] > np.maximum(asked[active], 0) @ high + np.minimum(asked[active], 0) @ low
        for row in np.flatnonzero(done):
            real = best[row] > none
            yield int(active[row]), best_ids[row][real], best[row][real]
        active, best, best_ids = active[~done], best[~done], best_ids[~done]


def _largest(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest scores of each row and their ids, in order; ties go to the smaller id."""
    rows, width = scores.shape
    k = min(k, width)
    if not k:
        return scores, ids
    least = np.partition(scores, width - k, axis=1)[:, width - k]
    row, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((ids[row, column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    row, column = row[place < k].reshape(rows, k), column[place < k].reshape(rows, k)
    return scores[row, column], ids[row, column]


def top_k(vectors: DataFrame, queries: DataFrame, scratch: Scratch, k: int = 20, block_rows: int = 4096,
          query_rows: int = 1024) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` and ``queries`` have ``vec_id`` and ``vector``, an array of whole numbers.  Rows with a null
    id or vector take no part; vectors are compared with queries of the same length.  Returns
    ``query_id, rank, vec_id, score`` with ranks from 1.
    """
    def packed(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        """Blocks of vectors: equally long ones, dealt by a hash of their ids."""
        rows = rows.where("vec_id is not null and vector is not null").select(
            "vec_id", "vector", F.size("vector").alias("dims"))
        blocks = max(1, -(-rows.count() // size))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
        return rows.groupBy("dims", block.alias(name)).agg(
            F.collect_list("vec_id").alias(f"{name}_ids"), F.flatten(F.collect_list("vector")).alias(f"{name}_values")), blocks

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, asked = np.asarray(row.rows_ids), np.asarray(row.queries_ids)
                found = threshold_search(np.asarray(row.rows_values).reshape(len(ids), row.dims), ids,
                                         np.asarray(row.queries_values).reshape(len(asked), row.dims), asked, k)
                for place, names, scores in found:
                    yield pd.DataFrame({"query_id": asked[place], "vec_id": names, "score": scores.astype(np.int64)})

    rows, blocks = packed(vectors, block_rows, "rows")
    asked, _ = packed(queries, query_rows, "queries")
    # a copy of every block of queries goes to each block of vectors
    asked = scratch.table(asked, "queries").withColumn("rows", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    # the copies outgrow any one machine, so they are dealt to the blocks and never sent to all; each block is held once
    best = asked.hint("merge").join(rows, ["dims", "rows"]).mapInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
