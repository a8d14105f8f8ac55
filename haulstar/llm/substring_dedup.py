"""Removing passages that repeat across documents, by content-defined chunks.

A gear rolling hash covers the last 16 bytes at the end of each word. A chunk
ends where that hash is the lowest among the nearest word ends, so an insertion
shifts only the chunks it touches, and hardly any chunk gets long. Text that runs
on without white space, as in Chinese or encoded data, can also be cut between
characters, and counts by its length.

Passages are compared by digest over the whole corpus. A passage is a shortest
row of neighbouring chunks that holds ``min_words`` words, counted from its first
chunk on or from its last one back; together these cover every longer copy, and
phrases that come from different places never add up to one. The first occurrence
of a passage, by doc_id and position, stays. Later ones are removed; shorter
repeats are ordinary phrases and stay.

Digests of 96 bits tell passages apart at any size of corpus. They are counted
with partial sums before they move, and met again in a
join that Spark can split, so a passage that a third of all documents share does
no harm. Texts move once.

Null texts stay null. Rows that repeat a doc_id are one document and don't
remove each other. Rows without a doc_id are never changed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A chunk ends at the lowest hash among so many word ends on either side: every 2 * REACH_WORDS + 1 words on average.
REACH_WORDS = 3
MIN_WORDS = 12
_BLOCK = 1 << 20
_WINDOW = 16
#: After so many bytes without white space, characters can end chunks too, and every WORD_BYTES bytes count as a word.
_UNBROKEN = 32
WORD_BYTES = 6
#: A passage's place is its start, shifted by so many bits, plus its length; both are below 2 GB.
_LENGTH_BITS = 31
_GEAR = np.array([int.from_bytes(blake2b(bytes([b]), digest_size=4).digest()) for b in range(256)], dtype=np.uint32)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _inner_ends(part: np.ndarray, following: int, gear: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes lie deep in text without white space, and which of these may end a chunk: about one in a word's length."""
    at = np.arange(len(part))
    unbroken = at - np.maximum.accumulate(np.where(space, at, -1)) > _UNBROKEN
    border = np.append(part[1:], np.uint8(following)) & 0xC0 != 0x80
    return unbroken, unbroken & border & ((gear >> np.uint32(13)) & np.where(part >= 128, np.uint32(1), np.uint32(7)) == 0)


def chunk_ends(data: bytes, reach: int = REACH_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """End positions of the chunks of a UTF-8 text, and the number of words in each."""
    none = np.zeros(0, dtype=np.int64)
    at, hashes, words, deep = [none], [none], [none], [none]
    n_words = n_deep = 0
    codes = np.frombuffer(data, dtype=np.uint8)
    for start in range(0, len(codes), _BLOCK):
        lead = min(start, _UNBROKEN)
        part = codes[start - lead:start + _BLOCK]
        gear, width = _GEAR[part], 1
        while width < _WINDOW:  # doubles the bytes that each sum covers
            gear[width:] = gear[width:] + (gear[:-width] << np.uint32(width))
            width *= 2
        space = _SPACE[part]
        word_ends = space & ~np.append(True, space[:-1])
        word_ends[:lead] = False
        ends = np.flatnonzero(word_ends)
        if np.diff(np.flatnonzero(space), prepend=-1, append=len(part)).max() > _UNBROKEN:
            following = codes[start + _BLOCK] if start + _BLOCK < len(codes) else 0
            unbroken, inner = _inner_ends(part, following, gear, space)
            unbroken[:lead] = inner[:lead] = False
            ends = np.flatnonzero(word_ends | inner)
            words.append(n_words + np.cumsum(word_ends)[ends])
            deep.append(n_deep + np.cumsum(unbroken)[ends])
            n_words, n_deep = n_words + int(word_ends.sum()), n_deep + int(unbroken.sum())
        else:
            words.append(n_words + np.arange(1, len(ends) + 1))
            deep.append(np.full(len(ends), n_deep))
            n_words += len(ends)
        at.append(ends + (start - lead + 1))
        hashes.append(gear[ends].astype(np.int64))
    at, hashes, words, deep = (np.concatenate(x) for x in (at, hashes, words, deep))
    around = np.lib.stride_tricks.sliding_window_view(np.pad(hashes, reach, constant_values=1 << 32), reach).min(axis=1)
    cut = np.flatnonzero((hashes < around[:len(at)]) & (hashes <= around[reach + 1:]))
    ends, words, deep = at[cut], words[cut], deep[cut]
    if len(codes) and (not len(ends) or ends[-1] < len(codes)):
        ends, words, deep = np.append(ends, len(codes)), np.append(words, n_words + (not _SPACE[codes[-1]])), np.append(deep, n_deep)
    return ends, np.diff(words, prepend=0) + np.diff(deep, prepend=0) // WORD_BYTES


def passage_bounds(ends: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the shortest rows of chunks with ``min_words`` words, from each chunk on and back."""
    bounds, total = np.append(0, ends), np.append(0, np.cumsum(words))
    every = np.arange(len(total))
    last = np.searchsorted(total, total + min_words, "left")
    first = np.searchsorted(total, total - min_words, "right") - 1
    on, back = last < len(total), first >= 0
    rows = np.unique(np.append(every[on] * len(total) + last[on], first[back] * len(total) + every[back]))
    return bounds[rows // len(total)], bounds[rows % len(total)]


def passages(docs: DataFrame, reach: int = REACH_WORDS, min_words: int = MIN_WORDS) -> DataFrame:
    """The passages of all documents that are compared: doc_id, place, and a digest in two parts."""
    fields = [("doc_id", pa.int64()), ("place", pa.int64()), ("digest", pa.int64()), ("more", pa.int32())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for row, doc_id in enumerate(ids):
                data = (texts[row].as_py() or "").encode("utf-8", "replace")
                starts, ends = passage_bounds(*chunk_ends(data, reach), min_words)
                digests = b"".join([xxhash.xxh3_128_digest(data[s:e])[:12] for s, e in zip(starts.tolist(), ends.tolist())])
                digest = np.frombuffer(digests, dtype=[("digest", "<i8"), ("more", "<i4")])
                out.append((np.full(len(ends), doc_id), (starts << _LENGTH_BITS) + ends - starts, digest["digest"], digest["more"]))
                size = sum(len(o[0]) for o in out) if row % 256 == 0 else 0
                if size > _BLOCK or row == len(ids) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(c), type=t) for c, (_, t) in zip(zip(*out), fields)], [n for n, _ in fields])
                    out.clear()

    out: list = []
    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(cut, "doc_id long, place long, digest long, more int"))


def _runs(places: Iterable[int]) -> list[tuple[int, int]]:
    """Start and end of each stretch that repeated passages cover."""
    runs: list[list[int]] = []
    for place in sorted(places):
        start = place >> _LENGTH_BITS
        end = start + (place & ((1 << _LENGTH_BITS) - 1))
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [(start, end) for start, end in runs]


def remove_repeated_passages(docs: DataFrame, reach: int = REACH_WORDS, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_removed``, the bytes cut from each."""
    parts = passages(docs, reach, min_words)
    repeated = (parts.groupBy("digest", "more").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "place")).alias("first"))
                .where("n > 1").drop("n"))
    later = (parts.join(repeated, ["digest", "more"]).where(F.struct("doc_id", "place") != F.col("first"))
             .groupBy(F.col("doc_id").alias("_of")).agg(F.collect_list("place").alias("_later")))

    @F.pandas_udf("text string, n_removed long")
    def cleaned(texts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for part, spans in texts:
            rows = []
            for text, later in zip(part, spans):
                runs = [] if text is None or later is None else _runs(map(int, later))
                if runs:
                    data = text.encode("utf-8", "replace")
                    kept = zip([0] + [e for _, e in runs], [s for s, _ in runs] + [len(data)])
                    text = b"".join(data[a:b] for a, b in kept).decode("utf-8", "replace")
                rows.append((text, sum(e - s for s, e in runs)))
            yield pd.DataFrame(rows, columns=["text", "n_removed"])

    # The input's columns travel as one, so their names can't clash with those used here.
    joined = (docs.select(F.struct("*").alias("row")).join(later, F.col("row.doc_id") == F.col("_of"), "left")
              .withColumn("clean", cleaned("row.text", "_later")))
    return joined.select(*[F.col("clean.text").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed"],
                         "clean.n_removed")
