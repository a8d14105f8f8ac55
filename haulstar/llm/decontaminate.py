"""Benchmark decontamination: verbatim benchmark passages found through suffix arrays of the training texts.

Each batch of documents is a shard. Its texts become word numbers, its
suffixes are sorted, and every benchmark suffix is looked up in the sorted
order by binary search, which gives all places where its next ``window``
words occur. Places that follow each other both in the text and in the item join
into the longest verbatim matches.
Suffixes whose first words are in no benchmark item cannot match and are left
out before sorting.

No text moves between machines. The benchmark items go to every executor; their
size is checked first, and larger sets are worked through in blocks, for each of
which the texts are read once.

Null texts have no words and are clean. Items without a word match nothing; an
item shorter than a window is looked up whole. Repeated items and items with
equal ids count once; an item without an id is matched, but not listed. Without
items nothing is contaminated.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 10
#: UTF-8 bytes of benchmark text that are sent to the executors at once.
ITEM_BYTES = 4 << 20
#: Documents are indexed together up to so many words.
_SHARD_WORDS = 1 << 20
#: A-Z in lower case; every ASCII character but digits and letters parts words.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

#: Words of a text, start and end of each unbroken run of words inside matches, and start, end and item ids of each match.
MATCH_TYPE = "n_words long, runs array<array<long>>, spans array<array<long>>, items array<array<string>>"


def split_words(text: str | None) -> list[bytes]:
    """The words of a text as lower-case UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


class PassageIndex:
    """The windows of all benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[list[str], str]], window: int = WINDOW_WORDS):
        """``items`` has each text once, after the sorted ids of all items that have it."""
        self.window = window
        self.ids = [ids for ids, _ in items]
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        for item, (_, text) in enumerate(items):
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                windows.setdefault(tuple(ids[at:at + window]), []).append((item, at))
        self.lengths = [len(w) for w in windows]
        self.places = list(windows.values())
        self.shortest = min(self.lengths, default=window)
        width = 4 * window
        packed = [np.array(w, dtype=">u4").tobytes() for w in windows]
        self.first = np.array([p.ljust(width, b"\0") for p in packed], dtype=f"S{width}")
        self.last = np.array([p.ljust(width, b"\xff") for p in packed], dtype=f"S{width}")

    def search(self, shard: list[np.ndarray]) -> list[tuple[int, list[list[int]], list[list[int]], list[list[str]]]]:
        """The fields of ``MATCH_TYPE`` for each document, given as word numbers with 0 for unknown words."""
        gap = np.zeros(self.window, dtype=np.uint32)
        text = np.concatenate([x for ids in shard for x in (ids, gap)] or [gap])
        starts = np.cumsum([0] + [len(ids) + self.window for ids in shard])
        known = np.append(0, np.cumsum(text > 0))
        places = np.flatnonzero(known[self.shortest:] - known[:-self.shortest] == self.shortest)
        hits: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        cover = np.zeros(len(text) + 1, dtype=np.int64)
        if len(places) and len(self.first):
            padded = np.append(text, gap).astype(">u4")
            suffixes = np.lib.stride_tricks.sliding_window_view(padded, self.window)[places]
            keys = np.ascontiguousarray(suffixes).view(f"S{4 * self.window}").ravel()
            order = np.argsort(keys, kind="stable")
            keys, places = keys[order], places[order]
            low, high = np.searchsorted(keys, self.first, "left"), np.searchsorted(keys, self.last, "right")
            for k in np.flatnonzero(high > low):
                found = places[low[k]:high[k]]
                np.add.at(cover, found, 1)
                np.add.at(cover, found + self.lengths[k], -1)
                for item, offset in self.places[k]:
                    hits.append((np.full(len(found), item), found - offset, found, found + self.lengths[k]))
        hit = np.cumsum(cover[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
        run_at, run_length = edges[::2], edges[1::2] - edges[::2]
        of = np.searchsorted(starts, run_at, "right") - 1
        runs: list[list[list[int]]] = [[] for _ in shard]
        for d, at, end in zip(of.tolist(), (run_at - starts[of]).tolist(), (run_at + run_length - starts[of]).tolist()):
            runs[d].append([at, end])
        spans: list[list[list[int]]] = [[] for _ in shard]
        items: list[list[list[str]]] = [[] for _ in shard]
        for item, at, end in self._matches(hits):
            d = int(np.searchsorted(starts, at, "right")) - 1
            spans[d].append([at - int(starts[d]), end - int(starts[d])])
            items[d].append(self.ids[item])
        return [(len(ids), *found) for ids, *found in zip(shard, runs, spans, items)]

    @staticmethod
    def _matches(hits: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, int]]:
        """Item, start and end of each match: windows of one item that overlap in the text just as in the item."""
        if hits:
            item, shift, at, end = (np.concatenate(part) for part in zip(*hits))
            order = np.lexsort((at, shift, item))
            item, shift, at, end = item[order], shift[order], at[order], end[order]
            new = np.flatnonzero(np.r_[True, (np.diff(item) != 0) | (np.diff(shift) != 0) | (at[1:] > end[:-1])])
            yield from zip(item[new].tolist(), at[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist())

    def number(self, text: str | None) -> np.ndarray:
        words = split_words(text)
        return np.fromiter(map(self.numbers.get, words, repeat(0)), dtype=np.uint32, count=len(words))


def passage_matches(text: Column | str, index: PassageIndex) -> Column:
    """A struct of ``MATCH_TYPE`` for each text."""

    @F.pandas_udf(MATCH_TYPE)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            rows, shard, size = [], [], 0
            for t in part:
                shard.append(index.number(t))
                size += len(shard[-1])
                if size >= _SHARD_WORDS:
                    rows += index.search(shard)
                    shard, size = [], 0
            rows += index.search(shard)
            yield pd.DataFrame(rows, columns=["n_words", "runs", "spans", "items"])

    return search(text)


def _blocks(items: DataFrame, limit: int) -> list[DataFrame]:
    """Distinct texts with the ids of their items, in parts of about ``limit`` bytes of text."""
    texts = items.where("text is not null").groupBy("text").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("ids"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // limit) or 1
    return [texts.where(F.pmod(F.xxhash64("text"), F.lit(n)) == b) if n > 1 else texts for b in range(n)]


def _index(texts: DataFrame, window: int) -> PassageIndex:
    return PassageIndex([tuple(r) for r in texts.select("ids", "text").collect()], window)


def match_report(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, limit: int = ITEM_BYTES) -> DataFrame:
    """Per document: doc_id, n_words, n_hit (words inside matches), longest (words of the longest match), item_ids and matches.

    ``matches`` lists start and end (word numbers) of each verbatim match, and the ids of the items with that text.
    """
    key, found_in = [F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text")], ["runs", "spans", "items"]
    blocks = _blocks(items, limit)
    found = docs.select("doc_id", *key, passage_matches("text", _index(blocks[0], window)).alias("m")).select("doc_id", "_id", "_text", "m.*")
    if len(blocks) > 1:
        # Only documents with matches are stored from further blocks; equal rows match alike and count once.
        more = [docs.select(*key, passage_matches("text", _index(b, window)).alias("m")).where(F.size("m.runs") > 0)
                .select("_id", "_text", F.lit(n).alias("_block"), *[f"m.{c}" for c in found_in])
                .dropDuplicates(["_id", "_text", "_block"]) for n, b in enumerate(blocks[1:])]
        also = reduce(DataFrame.unionByName, more).groupBy("_id", "_text").agg(
            F.collect_list(F.struct(*found_in)).alias("all")).select(
            "_id", "_text", *[F.flatten(F.col("all")[c]).alias(c) for c in found_in])
        same = F.col("f._id").eqNullSafe(F.col("a._id")) & (F.col("f._text") == F.col("a._text"))
        both = [F.when(F.col(f"a.{c}").isNull(), F.col(f"f.{c}")).otherwise(F.concat(f"f.{c}", f"a.{c}")).alias(c) for c in found_in]
        found = found.alias("f").join(also.alias("a"), same, "left").select("f.doc_id", "f.n_words", *both)
    # Runs of different blocks may overlap; each word counts once.
    none = F.lit(0).cast("long")
    covered = F.aggregate(
        F.sort_array("runs"), F.struct(none.alias("hit"), none.alias("end")),
        lambda m, run: F.struct((m["hit"] + F.greatest(run[1] - F.greatest(m["end"], run[0]), none)).alias("hit"),
                                F.greatest(m["end"], run[1]).alias("end")))
    matches = F.sort_array(F.transform("spans", lambda span, i: F.struct(
        span[0].alias("start"), span[1].alias("end"), F.get("items", i).alias("item_ids"))))
    return found.select(
        "doc_id", "n_words", covered["hit"].alias("n_hit"),
        F.coalesce(F.array_max(F.transform("spans", lambda span: span[1] - span[0])), none).alias("longest"),
        F.sort_array(F.array_distinct(F.flatten("items"))).alias("item_ids"), matches.alias("matches"))


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, limit: int = ITEM_BYTES) -> DataFrame:
    """``docs`` without the documents that hold a window of any item, for item sets of any size."""
    for block in _blocks(items, limit):
        docs = docs.where(F.size(passage_matches("text", _index(block, window))["runs"]) == 0)
    return docs
