"""Periodic runs: stretches of text that repeat the same words over and over, found by seeds that grow along diagonals.

In a run of period q every word equals the one q words later. Put against
itself, shifted by q, the text then matches over a long diagonal: its length
less q. Periods are searched in classes. The runs of a class match over k words
at least, k being ``seed_length`` of its smallest period, so each holds a
repeated k-gram. The largest period of the class is k too: then the nearest
earlier occurrence of a run's k-gram lies exactly one period back, and one pair
for each occurrence is enough, however often a phrase is repeated.

A pair is extended to both sides as far as words match. A table of the furthest
word covered for each lag keeps the other seeds of the same run from being
extended again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run holds at least so many words, and its period at least so many times.
MIN_WORDS, MIN_REPEATS = 6, 4
#: Texts are indexed together up to about so many words, so that short texts cost little; a longer text stands alone.
_BATCH_WORDS = 1 << 19
_WORD = re.compile("[^\x20\x09-\x0D]+")

Run = tuple[int, int, int]


def seed_length(period: int) -> int:
    """Words over which the shortest run of this period matches itself, one period shifted."""
    return max(MIN_WORDS, MIN_REPEATS * period) - period


def _digests(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit digest of the ``length`` words from each position on, built from those of half the length."""
    def mix(x: np.ndarray) -> np.ndarray:
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)

    digest, size = mix(words.astype(np.uint64) + np.uint64(1)), 1
    while size < length:
        step = min(size, length - size)
        digest = mix(digest[:-step] + mix(digest[step:]))
        size += step
    return digest


def _nearest_earlier(digest: np.ndarray) -> np.ndarray:
    """Distance from each position to the nearest earlier one with the same digest, 0 if there is none."""
    order = np.argsort(digest, kind="stable")
    same = digest[order[1:]] == digest[order[:-1]]
    lag = np.zeros(len(digest), np.int64)
    lag[order[1:][same]] = np.diff(order)[same]
    return lag


def _matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two stretches share from their start."""
    size, step, longest = 0, 16, min(len(left), len(right))
    while size < longest:
        stop = min(size + step, longest)
        differ = left[size:stop] != right[size:stop]
        if differ.any():
            return size + int(differ.argmax())
        size, step = stop, 2 * step
    return longest


def find_runs(words: np.ndarray, longest_text: int | None = None) -> list[Run]:
    """All runs (start, length, period) of a sequence of word numbers, by start, then period.

    The sequence may hold several texts with a number of its own between each two, which no run can span.
    """
    runs, period = [], 1
    while max(MIN_WORDS, MIN_REPEATS * period) <= (longest_text or len(words)):
        size = seed_length(period)
        lags = _nearest_earlier(_digests(words, size))
        seeds = np.flatnonzero((lags >= period) & (lags <= size))
        covered: dict[int, int] = {}
        for at, lag in zip(seeds.tolist(), lags[seeds].tolist()):
            if at >= covered.get(lag, 0):
                end = at + _matching(words[at:], words[at - lag:])
                start = at - lag - _matching(words[:at][::-1], words[:at - lag][::-1])
                covered[lag] = end
                if end - start >= max(MIN_WORDS, MIN_REPEATS * lag):
                    runs.append((start, end - start, lag))
        period = size + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _batches(texts: pd.Series) -> Iterator[list[list[str]]]:
    held, size = [], 0
    for text in texts:
        words = _WORD.findall(text) if text else []
        if held and size + len(words) > _BATCH_WORDS:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    yield held


def collapse_texts(texts: list[list[str]]) -> Iterator[tuple[int, list[Run], str]]:
    """Number of words, runs and text without repeats, for each text given as its words."""
    lengths = np.array([len(words) for words in texts], np.int64)
    numbers = pd.factorize(np.array(list(chain.from_iterable(texts)), object))[0]
    between = np.cumsum(lengths)
    joined = np.insert(numbers, between, len(numbers) + np.arange(len(texts)))
    begins = between - lengths + np.arange(len(texts))
    runs_of: list[list[Run]] = [[] for _ in texts]
    for start, length, period in find_runs(joined, int(lengths.max(initial=0))):
        text = int(np.searchsorted(begins, start, side="right")) - 1
        runs_of[text].append((start - int(begins[text]), length, period))
    for words, runs in zip(texts, runs_of):
        kept = words
        if runs:
            keep = np.ones(len(words), bool)
            for start, length, period in runs:
                keep[start + period:start + length] = False
            kept = [words[i] for i in np.flatnonzero(keep).tolist()]
        yield len(words), runs, " ".join(kept)


def _collapse(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for series in texts:
        found = chain.from_iterable(collapse_texts(batch) for batch in _batches(series))
        yield pd.DataFrame(found, columns=["n_words", "runs", "collapsed"])


def periodic_runs(text: str) -> Column:
    """A struct of ``n_words``, ``runs`` and ``collapsed``, the text with each run cut to its first period.

    Runs are structs of start (word number from 0), length and period, by start,
    then period. White space parts words, and one space joins those that are
    left. A null or empty text has no words, no runs and an empty ``collapsed``.
    """
    found = F.pandas_udf(_collapse, "n_words long, runs array<array<long>>, collapsed string")(text)
    as_struct = F.transform(found["runs"], lambda run: F.struct(
        *[run[i].alias(name) for i, name in enumerate(("start", "length", "period"))]))
    return F.struct(found["n_words"].alias("n_words"), as_struct.alias("runs"), found["collapsed"].alias("collapsed"))
