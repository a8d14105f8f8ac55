"""Vector searches and periodic runs against brute force, on small rows that hold odd ones too."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulstar.llm.hard_negatives import exact_scores, hard_negatives, moduli, residues
from haulstar.llm.periodic_runs import collapse_texts, periodic_runs
from haulstar.llm.top_k_search import order_by_likeness, search_blocks, top_k

VECTORS = "vec_id long, embedding array<double>, label int, matrix string"


def made_up_vectors(count: int = 120, width: int = 6) -> list[tuple]:
    """Clustered vectors with ties, exact copies and rows that can't take part."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, width))
    rows = [(i, [float(x) for x in np.round(centres[i % 4] + rng.normal(size=width) / 3, 1)], int(rng.integers(3)), "x")
            for i in range(count)]
    return rows + [
        (200, None, 1, "x"), (205, [1.0, None] * 3, 1, "x"), (210, [math.nan] * width, 1, "x"),
        (215, [math.inf] * width, 1, "x"), (220, rows[0][1], None, "x"), (None, rows[0][1], 1, "x"),
        (225, rows[0][1], 0, "x"), (230, rows[0][1], 1, "x"), (235, [1.5, -2.0], 1, None), (240, [], 2, None),
        (245, [300.0] * width, 2, None),
    ]


def whole_numbers(rows: list[tuple], width: int = 6) -> dict[int, tuple[list[int], int | None]]:
    return {i: ([math.floor(256 * x) for x in v] + [0] * (width - len(v)), label) for i, v, label, _ in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}


def ranked(rows: dict, query: int, among: list[int]) -> list[tuple[int, int]]:
    scores = [(sum(a * b for a, b in zip(rows[query][0], rows[i][0])), i) for i in among if i != query]
    return sorted(((i, s) for s, i in scores), key=lambda r: (-r[1], r[0]))


def test_top_k_equals_brute_force(spark):
    rows = made_up_vectors()
    got = top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, k=4)
    known = whole_numbers(rows)
    want = {(q, rank, i, s) for q in known if q % 5 == 0
            for rank, (i, s) in enumerate(ranked(known, q, list(known))[:4], start=1)}
    assert {tuple(r) for r in got.collect()} == want


def test_repeated_vectors_are_found_each_time_but_ask_once(spark):
    rows = [(5, [1.0], 0, "x"), (5, [1.0], 0, "x"), (6, [2.0], 0, "x"), (6, [2.0], 0, "x")]
    got = top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 5, k=3)
    assert sorted(tuple(r) for r in got.collect()) == [(5, 1, 6, 131072), (5, 2, 6, 131072)]


@pytest.mark.parametrize("scale", [1, 3000, 1 << 20])
def test_blocks_are_left_out_only_when_they_cannot_matter(scale):
    rng = np.random.default_rng(9)
    near = rng.integers(-3, 4, size=(3000, 8)) + 40 * np.eye(8, dtype=int)[np.arange(3000) % 8]
    held = order_by_likeness({"id": np.arange(3000), "matrix": (near * scale).astype(np.int32)})
    asked = {"id": np.arange(0, 3000, 100), "matrix": (near[::100] * scale).astype(np.int32)}
    found = search_blocks(asked, held, 5)
    scores = (near[::100] @ near.T) * scale * scale
    want = []
    for row, query in enumerate(asked["id"]):
        order = [i for i in np.lexsort((np.arange(3000), -scores[row])) if i != query][:5]
        want += [(query, i, scores[row, i]) for i in order]
    assert list(zip(*(found[c].tolist() for c in ("query_id", "vec_id", "score")))) == want


@pytest.mark.parametrize("width,largest", [(1, 5), (64, 300), (5000, 1000), (300, (1 << 27) - 1)])
def test_residues_give_exact_scores(width, largest):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-largest, largest + 1, size=(7, width)) for _ in range(2))
    b[0] = a[0]
    primes = moduli(min(width, 4096), np.linalg.norm(a.astype(float), axis=1).max() * np.linalg.norm(b.astype(float), axis=1).max() * 1.01 + 1)
    got = exact_scores(residues(a, primes), residues(b, primes), primes)
    assert got.tolist() == [[sum(x * y for x, y in zip(p, q)) for q in b.tolist()] for p in a.tolist()]


def test_hard_negatives_equal_brute_force(spark):
    rows = made_up_vectors()
    got = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, positives=3, negatives=2)
    known = {i: r for i, r in whole_numbers(rows).items() if r[1] is not None}
    want = set()
    for anchor in (i for i in known if i % 5 == 0):
        own = [i for i in known if known[i][1] == known[anchor][1]]
        other = ranked(known, anchor, [i for i in known if i not in own])
        for positive, p in ranked(known, anchor, own)[:3]:
            window = [(i, s) for i, s in other if 50 * p <= 100 * s <= 95 * p][:2]
            want |= {(anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(window, start=1)}
    assert len(want) > 50
    assert {tuple(r) for r in got.collect()} == want


def test_searches_of_an_empty_table_find_nothing(spark):
    none = spark.createDataFrame([], VECTORS)
    assert top_k(none, F.col("vec_id") % 5 == 0).collect() == []
    assert hard_negatives(none, F.col("vec_id") % 5 == 0).collect() == []


def runs_by_definition(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            run = words[start:at + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                found.append((start, len(run), period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_their_definition():
    rng = random.Random(3)
    texts = []
    for _ in range(800):
        words = [rng.choice("abcde"[:rng.choice([1, 2, 3, 5])]) for _ in range(rng.randrange(90))]
        if words and rng.random() < 0.7:
            first, period = rng.randrange(len(words)), rng.randint(1, 20)
            words = [w if i < first else words[min(first + (i - first) % period, len(words) - 1)] for i, w in enumerate(words)]
        texts.append(words)
    found = list(collapse_texts(texts))
    assert [runs for _, runs, _ in found] == [runs_by_definition(words) for words in texts]
    assert sum(len(runs) for _, runs, _ in found) > 300


def test_periodic_runs_of_odd_texts(spark):
    texts = [None, "", " \t\n", "a", "go " * 6, "go " * 5, "x y z " * 4 + "end", "tick tock\n" * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = docs.select("doc_id", periodic_runs("text").alias("found")).orderBy("doc_id").select("found.*").collect()
    assert [(r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in got] == [
        (0, [], ""), (0, [], ""), (0, [], ""), (1, [], "a"), (6, [(0, 6, 1)], "go"), (5, [], "go go go go go"),
        (13, [(0, 12, 3)], "x y z end"), (400_000, [(0, 400_000, 2)], "tick tock")]
