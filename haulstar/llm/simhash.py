"""Near-duplicate documents by SimHash, linked through a self-join of binary tries.

A fingerprint holds 64 majority bits over the hashes of a text's word
shingles. Documents whose fingerprints differ in at most ``max_bits`` bits
are near copies; groups are what such links connect.

Finding the links: the 64 bits are cut into ``max_bits + 1`` blocks. For any
two fingerprints within the limit there is a rotation of the blocks in which
the first block is equal and the first j blocks hold at most j - 1 differing
bits. So each distinct fingerprint is sent out once per rotation, to the task
of its first block, and every task joins its sorted fingerprints with
themselves as a binary trie: pairs of nodes are walked down together, the
differing bits on the way are added up, and a pair is dropped as soon as it
exceeds what the rotation allows at that depth.

Exact copies share one fingerprint and are joined back at the end, so a group
of copies of any size costs one entry. Tasks return a link to the smallest
member of each local group, never all pairs.

Null texts and texts without words have fingerprint zero and are linked like
any other. Rows that repeat a doc_id get equal results; a null doc_id is
never a component id unless its whole group has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstar.llm.components import connected_components
from haulstar.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
_BITS = 64
_BLOCK = 1 << 16
#: Node pairs with at most so many fingerprint pairs are compared outright.
_COMPARE = 16
_FRONTIER = 1 << 16
#: A-Z in lower case, all six white-space characters as a space.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a whole text over its shingles of ``words`` words, repeats included."""
    data = (text or "").encode("utf-8", "replace").translate(_PLAIN).strip(b" ")
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    if not data:
        return 0
    gaps = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    n = max(1, len(starts) - words + 1)
    starts, ends = starts[:n], ends[-n:]
    ones = np.zeros(_BITS, dtype=np.int64)
    for at in range(0, n, _BLOCK):
        spans = zip(starts[at:at + _BLOCK].tolist(), ends[at:at + _BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(data[s:e], HASH_SEED) for s, e in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _allowed(max_bits: int) -> tuple[list[int], np.ndarray]:
    """Block sizes, and the differing bits allowed after each bit of a rotation (equal for every rotation)."""
    sizes = [_BITS // (max_bits + 1)] * (max_bits + 1)
    allowed = np.minimum(np.arange(_BITS) // sizes[0], max_bits)
    return sizes, allowed


def linked_pairs(values: np.ndarray, max_bits: int, allowed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs of sorted distinct 64-bit ``values`` within ``max_bits``, by trie self-join, in batches.

    A node is the range of values that share a prefix. ``allowed[d]`` bounds
    the differing bits among the first d + 1.
    """
    zero = np.zeros(1, dtype=np.int64)
    stack = [(0, zero, zero + len(values), zero, zero + len(values), zero)]
    while stack:
        depth, a0, a1, b0, b1, errors = stack.pop()
        if len(a0) > _FRONTIER:
            half = len(a0) // 2
            stack += [(depth, *(x[part] for x in (a0, a1, b0, b1, errors))) for part in (slice(half), slice(half, None))]
            continue
        pairs = (a1 - a0) * (b1 - b0)
        small = pairs <= _COMPARE if depth < _BITS else pairs > 0
        if small.any():
            count, width = pairs[small], (b1 - b0)[small]
            nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            width = np.repeat(width, count)
            i, j = np.repeat(a0[small], count) + nth // width, np.repeat(b0[small], count) + nth % width
            near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
            yield i[near], j[near]
        a0, a1, b0, b1, errors = (x[~small] for x in (a0, a1, b0, b1, errors))
        if not len(a0):
            continue
        bit, kept = np.uint64(1 << (_BITS - 1 - depth)), np.uint64((1 << _BITS) - (1 << (_BITS - depth)))
        am = np.searchsorted(values, (values[a0] & kept) | bit)
        bm = np.searchsorted(values, (values[b0] & kept) | bit)
        same = a0 == b0
        children = [
            (a0, am, b0, bm, errors, am > a0), (am, a1, bm, b1, errors, a1 > am),
            (a0, am, bm, b1, errors + 1, am > a0), (am, a1, b0, bm, errors + 1, (a1 > am) & ~same),
        ]
        keep = [(c[5] & (c[3] > c[2]) & (c[4] <= allowed[depth])) for c in children]
        stack.append((depth + 1, *(np.concatenate([c[k][m] for c, m in zip(children, keep)]) for k in range(5))))


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of i and j, in place; a group is named by its smallest position."""
    while len(i):
        a, b = labels[i], labels[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up


def _link_partition(max_bits: int):
    sizes, allowed = _allowed(max_bits)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        turns = table["turn"].to_numpy()
        rotated = table["rotated"].to_numpy().astype(np.int64).view(np.uint64)
        for turn in np.unique(turns):
            values = np.unique(rotated[turns == turn])
            labels = np.arange(len(values))
            for i, j in linked_pairs(values, max_bits, allowed):
                merge_labels(labels, i, j)
            moved = np.flatnonzero(labels != np.arange(len(values)))
            shift = np.uint64(int(turn) * sizes[0])
            back = (values >> shift) | (values << (np.uint64(_BITS) - shift)) if shift else values
            yield pa.RecordBatch.from_arrays(
                [pa.array(back[moved].view(np.int64)), pa.array(back[labels[moved]].view(np.int64))], ["a", "b"])

    return link


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect every two distinct ``fingerprint`` values within ``max_bits`` bits."""
    sizes, _ = _allowed(max_bits)
    value = F.col("fingerprint")
    turned = [F.struct(F.lit(t).alias("turn"), (value if t == 0 else F.shiftleft(value, t * sizes[0]).bitwiseOR(
        F.shiftrightunsigned(value, _BITS - t * sizes[0]))).alias("rotated")) for t in range(max_bits + 1)]
    return (fingerprints.select(F.inline(F.array(*turned)))
            .repartition(F.col("turn"), F.shiftrightunsigned("rotated", _BITS - sizes[0]))
            .mapInArrow(_link_partition(max_bits), "a long, b long"))


def _with_first(docs: DataFrame, order: Column, words: int, max_bits: int) -> DataFrame:
    """``docs`` without its text, with each row's fingerprint and ``first``, the smallest ``order`` in its group."""

    @F.pandas_udf("long")
    def fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([fingerprint(t, words) for t in part], dtype="int64")

    ensure_checkpoint_dir(docs.sparkSession)
    marked = docs.withColumn("fingerprint", fingerprints("text")).drop("text").checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(order).alias("first"))
    groups = connected_components(fingerprint_links(distinct, max_bits))
    members = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first").alias("smallest"))
    named = members.join(smallest, "component").select("fingerprint", F.col("smallest").alias("first"))
    return marked.join(named, "fingerprint")


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id, the smallest doc_id of its group."""
    return _with_first(docs.select("doc_id", "text"), F.col("doc_id"), words, max_bits).select(
        "doc_id", "fingerprint", F.col("first").alias("component_id"))


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group: one with its smallest doc_id, or with none if the whole group has none.

    Rows are told apart by doc_id and text, so different texts may share a
    doc_id. Of rows equal in both, any one stays.
    """
    key = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text")]
    order = F.struct(F.col("_id").isNull().alias("no_id"), "_id", "_text")
    rows = (_with_first(docs.select(*key, "text"), order, words, max_bits)
            .groupBy("_id", "_text").agg(F.max(order == F.col("first")).alias("_stays"), F.count(F.lit(1)).alias("_n"))
            .where("not _stays or _n > 1").select("_id", "_text", "_stays").checkpoint())

    def same(other: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(other["_id"]) & (F.xxhash64(docs["text"]) == other["_text"])

    kept = docs.join(rows, same(rows), "left_anti")
    repeated = rows.where("_stays")
    if repeated.isEmpty():
        return kept
    once = docs.join(repeated, same(repeated), "left_semi").withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"])
    return kept.unionByName(once.select(*docs.columns))
