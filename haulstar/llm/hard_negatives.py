"""Hard negatives: rows of another label that score just below an anchor's positives.

Scores are inner products of integers, computed in a residue number system:
both matrices are reduced modulo a few small primes, multiplied in float32 (the
fastest kind of matrix product, exact while sums stay below 2**24), and the
signed scores are put together again by Chinese remaindering. The primes are
as many as the longest vectors need.

The first search finds each anchor's best rows of its own label. The second one
looks, for each of these positives, at the scores within a window below it and
keeps the highest of other labels.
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

#: Components that are multiplied before their sum is reduced, and rows that are scored at once.
_PART, _TILE = 4096, 2048
_NEVER = np.iinfo(np.int64).min


def moduli(width: int, bound: float) -> list[int]:
    """Primes, largest first, whose residues multiply exactly over ``width`` components and tell all scores up to ``bound`` apart."""
    candidate = min(int(2 * ((1 << 24) / max(width, 1)) ** 0.5), 4096) - 4
    primes, product = [], 1
    while product <= 4 * bound:
        if all(candidate % d for d in range(2, int(candidate ** 0.5) + 1)):
            primes.append(candidate)
            product *= candidate
        candidate -= 1
    return primes


def _reduce(numbers: np.ndarray, modulus: int) -> np.ndarray:
    """The remainders nearest to zero."""
    return numbers - modulus * np.rint(numbers / numbers.dtype.type(modulus))


def residues(matrix: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [_reduce(matrix.astype(np.float64), p).astype(np.float32) for p in primes]


def combine(parts: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """The signed numbers that leave the given remainders: digit by digit, each digit worth the primes before it."""
    digits: list[np.ndarray] = []
    for part, prime in zip(parts, primes):
        for digit, earlier in zip(digits, primes):
            part = _reduce((part - digit) * np.float32(_centred_inverse(earlier, prime)), prime)
        digits.append(_reduce(part, prime))
    total, worth = digits[0].astype(np.int64), 1
    for digit, earlier in zip(digits[1:], primes):
        worth *= earlier
        total += digit.astype(np.int64) * np.int64((worth + (1 << 63)) % (1 << 64) - (1 << 63))
    return total


def _centred_inverse(number: int, prime: int) -> int:
    inverse = pow(number, -1, prime)
    return inverse - prime if inverse > prime // 2 else inverse


def exact_scores(asked: list[np.ndarray], held: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of two sides, given by their residues."""
    parts = []
    for a, b, prime in zip(asked, held, primes):
        sums = [_reduce(a[:, at:at + _PART] @ b[:, at:at + _PART].T, prime) for at in range(0, max(a.shape[1], 1), _PART)]
        parts.append(_reduce(np.sum(sums, axis=0, dtype=np.float32), prime))
    return combine(parts, primes)


def _prepare(asked: Pack, held: Pack) -> tuple[list[np.ndarray], list[np.ndarray], list[int]]:
    width = min(asked["matrix"].shape[1], held["matrix"].shape[1])
    sides = [side["matrix"][:, :width] for side in (asked, held)]
    lengths = [np.sqrt(np.square(m, dtype=np.float64).sum(axis=1)).max(initial=0) for m in sides]
    primes = moduli(min(width, _PART), lengths[0] * lengths[1] * 1.001 + 1)
    return residues(sides[0], primes), residues(sides[1], primes), primes


def by_label(pack: Pack) -> Pack:
    order = np.argsort(pack["label"], kind="stable")
    return {name: values[order] for name, values in pack.items()}


def find_positives(asked: Pack, held: Pack, k: int) -> dict[str, np.ndarray]:
    """Each anchor's ``k`` best rows of its own label in one pack; both packs are ordered by label."""
    queries, rows, primes = _prepare(asked, held)
    found = [tuple(np.zeros(0, np.int64) for _ in range(3))]
    for label in np.intersect1d(asked["label"], held["label"]):
        who = slice(*np.searchsorted(asked["label"], [label, label + 1]))
        last = np.searchsorted(held["label"], label, side="right")
        best = found[0]
        for at in range(np.searchsorted(held["label"], label), last, _TILE):
            part = slice(at, min(at + _TILE, last))
            score = exact_scores([q[who] for q in queries], [r[part] for r in rows], primes)
            score[held["id"][part] == asked["id"][who, None]] = _NEVER
            least = np.partition(score, -k, axis=1)[:, -k, None] if score.shape[1] > k else _NEVER
            row, column = np.nonzero((score >= least) & (score > _NEVER))
            best = [np.concatenate(p) for p in zip(best, (row, held["id"][part][column], score[row, column]))]
            top = best_of_each(best[0], best[2], best[1], k)
            best = [values[top] for values in best]
        found.append((best[0] + who.start, best[1], best[2]))
    owner, ids, score = (np.concatenate(parts) for parts in zip(*found))
    return {"anchor_id": asked["id"][owner], "positive_id": ids, "positive_score": score}


def find_negatives(asked: Pack, held: Pack, k: int, low: int, high: int) -> dict[str, np.ndarray]:
    """For every anchor and each of its positives, the ``k`` best rows of other labels within the positive's window."""
    queries, rows, primes = _prepare(asked, held)
    positive_ids, positive_scores = (
        np.stack([asked[name] for name in sorted(asked) if name.startswith(kind)], axis=1) for kind in ("id_", "score_"))
    # low * positive <= 100 * negative <= high * positive, in whole numbers
    floor, ceiling = -(-low * positive_scores // 100), high * positive_scores // 100
    window, ids, score = (np.zeros(0, np.int64) for _ in range(3))
    for at in range(0, len(held["id"]), _TILE):
        part = slice(at, at + _TILE)
        scores = exact_scores(queries, [r[part] for r in rows], primes)
        # Few scores lie within any window of their anchor; only those are compared with each one.
        anchor, column = np.nonzero((scores >= floor.min(axis=1)[:, None]) & (scores <= ceiling.max(axis=1)[:, None])
                                    & (held["label"][part] != asked["label"][:, None]))
        value, found = scores[anchor, column], held["id"][part][column]
        for place in range(floor.shape[1]):
            inside = (value >= floor[anchor, place]) & (value <= ceiling[anchor, place])
            window = np.concatenate([window, anchor[inside] * floor.shape[1] + place])
            ids, score = np.concatenate([ids, found[inside]]), np.concatenate([score, value[inside]])
        best = best_of_each(window, score, ids, k)
        window, ids, score = window[best], ids[best], score[best]
        full = np.flatnonzero(np.bincount(window, minlength=floor.size) == k)
        floor.flat[full] = score[np.searchsorted(window, full, side="right") - 1]
    return {"anchor_id": asked["id"][window // floor.shape[1]], "positive_id": positive_ids.flat[window],
            "positive_score": positive_scores.flat[window], "negative_id": ids, "negative_score": score}


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95, scale: float = 256.0, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """Per anchor and positive: the best rows of other labels that score ``low`` to ``high`` percent of the positive.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Scores are inner products of ``floor(scale * x)``; higher ones
    come first, ties by smaller id. An anchor's positives are its ``positives``
    best other rows of the same label. Labels are whole numbers.

    Rows without an id, label or vector, or with a component that is null or not
    finite, take no part; nor do positives that score below zero, whose window is
    empty. Shorter vectors are filled up with zeros. A repeated row counts as often
    as it occurs, and is one anchor. An empty table gives an empty result.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull())
    anchors = rows.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    held = pack_vectors(rows.select("id", "label", "vector"), scale, VECTORS_PER_PACK, by_label,
                        at_least=vectors.sparkSession.sparkContext.defaultParallelism)

    near = search_packs(pack_vectors(anchors, scale, QUERIES_PER_PACK, by_label), held,
                        lambda a, b: find_positives(a, b, positives), "anchor_id long, positive_id long, positive_score long")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = near.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= positives)

    def at_place(column: str, place: int) -> Column:
        # A missing positive scores -1, which leaves its window empty.
        return F.coalesce(F.max(F.when(F.col("place") == place + 1, F.col(f"positive_{column}"))), F.lit(-1))

    windows = chosen.groupBy(F.col("anchor_id").alias("id")).agg(
        *[at_place(c, place).alias(f"{c}_{place:03d}") for c in ("id", "score") for place in range(positives)])
    asking = anchors.join(windows, "id")
    found = search_packs(pack_vectors(asking, scale, QUERIES_PER_PACK), held,
                         lambda a, b: find_negatives(a, b, negatives, low, high),
                         "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
