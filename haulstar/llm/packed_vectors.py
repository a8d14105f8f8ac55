"""Vectors packed for matrix work: one row per partition that holds all its vectors as one integer matrix.

A search pairs every pack of queries with every pack of vectors. The pairs are
few and large, each is one task, and no row of either side is copied for each
row of the other.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstar.session import ensure_checkpoint_dir

#: Rows in one pack at most, so that a task's memory stays the same on any input.
VECTORS_PER_PACK = 1 << 17
QUERIES_PER_PACK = 1 << 12
#: Scaled components stay below this; the products of up to 511 of them then fit 64 bits.
COMPONENT_LIMIT = 1 << 27

Pack = dict[str, np.ndarray]


def integer_matrix(vectors: pa.ListArray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """``floor(scale * x)`` of all components, and which rows take part.

    Rows that are null, or hold a component that is null, not finite or beyond
    ``COMPONENT_LIMIT``, don't. Shorter vectors are filled up with zeros.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    inside = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(inside.shape)
    matrix[inside] = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    with np.errstate(invalid="ignore", over="ignore"):
        matrix = np.floor(matrix * scale)
        takes_part = (np.abs(matrix) < COMPONENT_LIMIT).all(axis=1) & ~vectors.is_null().to_numpy(zero_copy_only=False)
    return np.where(takes_part[:, None], matrix, 0).astype(np.int32), takes_part


def pack_vectors(rows: DataFrame, scale: float, per_pack: int, arrange: Callable[[Pack], Pack] | None = None,
                 at_least: int = 1) -> DataFrame:
    """All rows (a column ``vector``, else long columns) in packs of about ``per_pack`` rows at most, ``at_least`` so many.

    ``arrange`` may reorder a pack or add to it. The packs are checkpointed, since
    a search reads each of them many times.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    names = [c for c in rows.columns if c != "vector"]
    packs = max(at_least, -(-rows.count() // per_pack))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            table = pa.Table.from_batches(held)
            matrix, takes_part = integer_matrix(table["vector"].combine_chunks(), scale)
            made = {name: table[name].to_numpy()[takes_part] for name in names} | {"matrix": matrix[takes_part]}
            if takes_part.any():
                out = io.BytesIO()
                np.savez(out, **(arrange(made) if arrange else made))
                yield pa.RecordBatch.from_pydict({"pack": [out.getvalue()]})

    return rows.repartition(packs).mapInArrow(pack, "pack binary").checkpoint()


def search_packs(queries: DataFrame, vectors: DataFrame, search: Callable[[Pack, Pack], dict[str, np.ndarray]],
                 schema: str) -> DataFrame:
    """What ``search`` finds for each pack of queries in each pack of vectors; every task reads one of either."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in zip(batch["asked"], batch["held"]):
                asked, held = (dict(np.load(io.BytesIO(pack.as_py()))) for pack in pair)
                yield pa.RecordBatch.from_pydict(search(asked, held))

    asked = queries.select(F.col("pack").alias("asked")).hint("shuffle_replicate_nl")
    return asked.crossJoin(vectors.select(F.col("pack").alias("held"))).mapInArrow(run, schema)


def best_of_each(owner: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of every owner's ``k`` highest scores, ties to smaller ids, ordered by owner and rank."""
    order = np.lexsort((ids, -score, owner))
    new = np.diff(owner[order], prepend=-1) != 0
    places = np.arange(len(order))
    return order[places - np.maximum.accumulate(np.where(new, places, 0)) < k]
