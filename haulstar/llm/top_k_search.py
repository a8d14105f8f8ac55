"""Exact search for the highest inner products, by blocks of vectors whose score bounds are summed term maxima.

Every vector is a document whose terms are its components. The documents of a
pack are ordered by likeness and cut into ranges of ``BLOCK``. A block keeps
the largest and smallest weight of each term, so the sum of a query's largest
possible term scores bounds the score of every document in it. Each query
takes the blocks by falling bound and scores all their documents, until the
next bound is below its k-th best score. Only blocks that cannot matter are
left out, so the result is exact for any data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstar.llm.packed_vectors import (
    QUERIES_PER_PACK,
    VECTORS_PER_PACK,
    Pack,
    best_of_each,
    pack_vectors,
    search_packs,
)

#: Documents in one block.
BLOCK = 256


def order_by_likeness(pack: Pack) -> Pack:
    """Put documents nearest to the same pivot (every ``BLOCK``-th one) side by side, and add each block's term bounds."""
    matrix = pack["matrix"].astype(np.float32)
    pivots = matrix[::BLOCK]
    nearest = np.concatenate([(matrix[at:at + BLOCK] @ pivots.T).argmax(axis=1) for at in range(0, len(matrix), BLOCK)])
    order = np.argsort(nearest, kind="stable")
    ordered = {name: values[order] for name, values in pack.items()}
    starts = np.arange(0, len(order), BLOCK)
    return ordered | {"highest": np.maximum.reduceat(ordered["matrix"], starts),
                      "lowest": np.minimum.reduceat(ordered["matrix"], starts)}


def _number_type(bound: float) -> type:
    """The fastest number type that holds every whole number up to ``bound``."""
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


def _longest(matrix: np.ndarray) -> float:
    return np.sqrt(np.square(matrix, dtype=np.float64).sum(axis=1)).max(initial=0) * 1.001


def search_blocks(asked: Pack, held: Pack, k: int) -> dict[str, np.ndarray]:
    """The ``k`` best documents of one pack for each query, its own id left out."""
    width = min(asked["matrix"].shape[1], held["matrix"].shape[1])
    queries, documents = asked["matrix"][:, :width], held["matrix"][:, :width]
    # No sum of products, whole or partial, exceeds the product of the two lengths; a bound may add up larger terms.
    exact = _number_type(_longest(queries) * _longest(documents))
    wide = max(_number_type(float(width) * np.abs(queries).max(initial=0) * np.abs(documents).max(initial=0)), np.float64,
               key=[np.float32, np.float64, np.int64].index)
    highest, lowest = (held[side][:, :width].T.astype(wide) for side in ("highest", "lowest"))
    bounds = (np.maximum(queries, 0).astype(wide) @ highest + np.minimum(queries, 0).astype(wide) @ lowest).astype(np.int64)
    queries, documents = queries.astype(exact), documents.astype(exact)
    by_bound = np.argsort(-bounds, axis=1)

    owner, ids, score = (np.zeros(0, np.int64) for _ in range(3))
    kth = np.full(len(queries), np.iinfo(np.int64).min)
    done, step = 0, 1
    while done < bounds.shape[1]:
        turn = by_bound[:, done:done + step]
        query, place = np.nonzero(np.take_along_axis(bounds, turn, axis=1) >= kth[:, None])
        if not len(query):
            break  # bounds only fall from here
        block = turn[query, place]
        found = [(owner, ids, score)]
        for b in np.unique(block):
            who = query[block == b]
            part = slice(b * BLOCK, (b + 1) * BLOCK)
            scores = (queries[who] @ documents[part].T).astype(np.int64)
            row, column = np.nonzero((scores >= kth[who, None]) & (held["id"][part] != asked["id"][who, None]))
            found.append((who[row], held["id"][part][column], scores[row, column]))
        owner, ids, score = (np.concatenate(parts) for parts in zip(*found))
        best = best_of_each(owner, score, ids, k)
        owner, ids, score = owner[best], ids[best], score[best]
        full = np.flatnonzero(np.bincount(owner, minlength=len(queries)) == k)
        kth[full] = score[np.searchsorted(owner, full, side="right") - 1]
        done, step = done + step, 2 * step
    return {"query_id": asked["id"][owner], "vec_id": ids, "score": score}


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` highest inner products among all other rows: query_id, rank, vec_id and score.

    Components count as ``floor(scale * x)``. Ties go to the smaller id. Rows
    without an id or a vector, or with a component that is null or not finite, take
    no part. Shorter vectors are filled up with zeros. A repeated row is found as
    often as it occurs, and asks once. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull())
    asking = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    found = search_packs(pack_vectors(asking, scale, QUERIES_PER_PACK),
                         pack_vectors(rows.select("id", "vector"), scale, VECTORS_PER_PACK, order_by_likeness,
                                      at_least=vectors.sparkSession.sparkContext.defaultParallelism),
                         lambda asked, held: search_blocks(asked, held, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
