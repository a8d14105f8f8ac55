"""Mixing sources to target weights by Pfair scheduling.

Each source's documents form blocks of about ``block_size`` characters. With
weight w, the source's i-th block (from 0) may take a slot from i / w on and
must have one before (i + 1) / w. Giving each slot to the waiting block with
the earliest deadline keeps every source within one block of its target share
at every point. Weights are whole blocks per period, so the plan of one period
repeats and is the only part that is worked out in order; it has one row per
slot of the period. Documents find their block by running sums over hash
ranges of their source. The ranges hold a bounded number of documents at any
corpus size, so a source with a third of all rows is split as finely as others.

Every document comes exactly once. When a source runs out, its slots stay
empty and the others go on in their proportion. Documents of a source are in
random but repeatable order. Null sources count as the source with the empty name; null and
empty texts count as one character. Sources without a weight get the smallest.
"""

from __future__ import annotations

from heapq import heappop, heappush

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 100_000
PERIOD = 1000
#: Default weights are source sizes to this power, which lifts small sources.
SMOOTHING = 0.7
#: Documents of all sources in one hash range, on average; no task sorts more of one source at a time.
RANGE_DOCS = 2000


def quotas(weights: dict[str, float], period: int = PERIOD) -> dict[str, int]:
    """Blocks per period for each source: in proportion to its weight, at least one."""
    total = sum(weights.values()) or 1.0
    return {s: max(1, round(period * w / total)) for s, w in sorted(weights.items())}


def pfair_plan(blocks: dict[str, int]) -> list[tuple[str, int, int]]:
    """(source, block of the period, slot) for one period, earliest deadline first."""
    period = sum(blocks.values())
    released: list[list[tuple[int, str, int]]] = [[] for _ in range(period)]
    for source, n in blocks.items():
        for i in range(n):
            released[i * period // n].append((-(-(i + 1) * period // n), source, i))
    waiting, plan = [], []
    for slot, new in enumerate(released):
        for block in new:
            heappush(waiting, block)
        _, source, i = heappop(waiting)
        plan.append((source, i, slot))
    return plan


def mix_order(docs: DataFrame, weights: dict[str, float] | None = None, block_size: int = BLOCK_CHARS,
              period: int = PERIOD, by_characters: bool = True) -> DataFrame:
    """``docs`` with ``slot``, the place of each document's block in the mix, and ``turn``, its order within.

    ``weights`` gives target shares by source. ``by_characters`` measures
    blocks and shares in characters, else in documents.
    """
    size = F.greatest(F.coalesce(F.char_length("text"), F.lit(0)), F.lit(1)).cast("long") if by_characters else F.lit(1).cast("long")
    own = [c for c in docs.columns if c not in ("slot", "turn")]
    n_ranges = docs.count() // RANGE_DOCS + 1
    keyed = (docs.select(*own, F.coalesce("source", F.lit("")).alias("_source"), size.alias("_size"), F.xxhash64("doc_id").alias("turn"))
             .withColumn("_range", F.pmod("turn", F.lit(n_ranges))))
    ranges = keyed.groupBy("_source", "_range").agg(F.sum("_size").alias("_sum"))
    sizes = {r["_source"]: float(r["n"]) for r in ranges.groupBy("_source").agg(F.sum("_sum").alias("n")).collect()}
    if not sizes:
        return docs.select(*own, F.lit(0).cast("long").alias("slot"), F.lit(0).cast("long").alias("turn"))
    share = quotas({s: (weights.get(s, 0.0) if weights else n ** SMOOTHING) for s, n in sizes.items()}, period)
    plan = docs.sparkSession.createDataFrame(
        [(s, i, slot, share[s]) for s, i, slot in pfair_plan(share)], "_source string, _nth long, _slot long, _share long")

    earlier = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("_source", "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_source", "_range").orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    shares = plan.select("_source", "_share").distinct()
    placed = (keyed.withColumn("_before", F.sum("_size").over(within) - F.col("_size"))
              .join(offsets, ["_source", "_range"]).join(shares, "_source")
              .withColumn("_block", F.floor((F.col("_offset") + F.col("_before")) / F.lit(block_size)))
              .withColumn("_nth", F.col("_block") % F.col("_share")))
    slot = F.floor(F.col("_block") / F.col("_share")) * F.lit(sum(share.values())) + F.col("_slot")
    return placed.join(plan.drop("_share"), ["_source", "_nth"]).select(*own, slot.cast("long").alias("slot"), "turn")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, **options) -> DataFrame:
    """``docs`` in the order of the mix; files written from it follow that order by name and row."""
    return mix_order(docs, weights, **options).orderBy("slot", "turn").select(*docs.columns)
