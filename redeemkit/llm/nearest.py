"""Exact top-k inner products by Fagin's threshold algorithm.

Vectors are compared as integers: each component x counts as floor(256 x).  The
candidates are cut into blocks, and a block keeps one list per dimension, sorted by
component.  A query reads its lists from their best ends in growing steps, scores
every vector it meets, and stops when the k-th score beats the best score that an
unseen vector could still have.  The blocks' top lists are merged.

Queries and candidates both go to tasks in blocks, so no task holds either whole.
Vectors that are null, have no id, or hold a null or non-finite component, take no part;
where lengths differ, missing components count as 0.  Equal rows count once.  Different
vectors under one id are candidates of their own, and as queries each gets its own ranks.
Equal scores go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from redeemkit.sources.staging import materialize

CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 4096
FIRST_DEPTH = 16


def quantised(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector): usable vectors with integer components."""
    number = lambda x: x.cast("double")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(number(x)) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(number(x) * 256))
    return (
        vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
        .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector")).distinct()
    )


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each of ``queries`` its ``k`` best among
    ``candidates``, those of its own id excepted.  Both are (vec_id, embedding)."""
    queries = materialize(quantised(queries), "queries")
    candidates = materialize(quantised(candidates), "candidates")
    rows = -(-candidates.count() // CANDIDATE_BLOCK) or 1
    columns = -(-queries.count() // QUERY_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    blocks = (
        candidates.withColumn("row", own(rows)).withColumn("column", every(columns)).withColumn("query", F.lit(False))
        .withColumn("key", F.lit(0).cast("long"))
        .unionByName(queries.withColumn("key", F.xxhash64("vector")).withColumn("column", own(columns)).withColumn("row", every(rows)).withColumn("query", F.lit(True)))
    )

    def search(table: pa.Table) -> pa.Table:
        is_query = table.column("query").to_numpy()
        ids = table.column("vec_id").to_numpy()
        matrix = _matrix(table.column("vector").combine_chunks())
        labels = list(zip(ids[is_query].tolist(), table.column("key").to_numpy()[is_query].tolist()))
        found = list(top_scores(ids[is_query], matrix[is_query], ids[~is_query], matrix[~is_query], k, labels))
        label, vec, score = zip(*found) if found else ([], [], [])
        query, key = zip(*label) if found else ([], [])
        return pa.table({
            "query_id": pa.array(query, pa.int64()), "key": pa.array(key, pa.int64()),
            "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, pa.int64()),
        })

    best = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    return (
        blocks.groupBy("row", "column").applyInArrow(search, "query_id long, key long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Doubles hold these products exactly, and multiply much faster.
    largest = float(np.abs(out.astype(np.float64)).max(initial=0))
    return out.astype(np.float64) if largest * largest * max(1, out.shape[1]) < 2**53 else out


def top_scores(query_ids, queries, ids, vectors, k, labels=None):
    """Yields (query id, vector id, score) of each query's best in one block; with
    ``labels``, the query's label in place of its id."""
    labels = query_ids.tolist() if labels is None else labels
    total, dims = vectors.shape
    if not total or not len(queries):
        return
    by_id = np.argsort(ids, kind="stable")
    ids, vectors = ids[by_id], vectors[by_id]
    lists = np.argsort(-vectors, axis=0, kind="stable")
    values = np.take_along_axis(vectors, lists, axis=0)
    depths = [FIRST_DEPTH]
    while depths[-1] < total:
        depths.append(min(total, 4 * depths[-1]))
    depths = [min(d, total) for d in depths]
    # The best score of a vector that is below every list's first `depth` places.
    last = np.array(depths) - 1
    bounds = np.maximum(queries, 0) @ values[last].T + np.minimum(queries, 0) @ values[total - 1 - last].T
    for number, (query_id, query) in enumerate(zip(query_ids.tolist(), queries)):
        up, down = np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen = np.zeros(total, bool)
        own, after_own = np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, side="right")
        places, scores = np.empty(0, np.int64), np.empty(0, vectors.dtype)
        read = 0
        for step, depth in enumerate(depths):
            met = seen.copy()
            met[lists[read:depth, up]] = True
            met[lists[total - depth: total - read, down]] = True
            if depth == total:
                met[:] = True
            new = np.flatnonzero(met & ~seen)
            seen, read = met, depth
            if own < after_own:
                new = new[(new < own) | (new >= after_own)]
            places = np.concatenate([places, new])
            scores = np.concatenate([scores, vectors[new] @ query])
            best = np.lexsort((places, -scores))[:k] if len(scores) <= 64 else _best(places, scores, k)
            places, scores = places[best], scores[best]
            # An unseen vector with an equal score could still have a smaller id.
            if len(scores) == k and scores[-1] > bounds[number, step] or seen.all():
                break
        for place, score in zip(places.tolist(), scores.tolist()):
            yield labels[number], int(ids[place]), int(score)


def _best(places: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    near = np.flatnonzero(scores >= least)
    return near[np.lexsort((places[near], -scores[near]))[:k]]
