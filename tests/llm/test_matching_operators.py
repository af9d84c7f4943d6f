"""Clustering, decontamination and resampling, against brute force in plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from fleetstate.llm import centroids, decontamination, resampling


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


# Clustering ------------------------------------------------------------------------------

def brute_clusters(rows, k, rounds, width, scale=1024):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((i for i in kept if i[0] is not None),
                   key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    means = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(means))

    for _ in range(rounds):
        groups = [[] for _ in means]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        means = [[sum(x) // len(g) for x in zip(*g)] if g else m for g, m in zip(groups, means)]
    return sorted(((i, n, d) for i, v in kept for d, n in [nearest(v)]), key=str), means


def clusters_of(spark, rows, **options):
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, id string, v int")
    assigned, means = centroids.cluster(table, **options)
    return sorted((tuple(r) for r in assigned.collect()), key=str), means


def test_clusters_match_brute_force(spark):
    chance = random.Random(3)
    near = [[chance.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [x + chance.gauss(0, 0.1) for x in near[i % 4]]) for i in range(200)]
    rows += [(i, [0.5] * 6) for i in range(200, 290)]                    # equal vectors and ties
    rows += [rows[0], (None, [1.0] * 6), (300, None), (301, [1.0] * 5), (302, [1.0] * 5 + [None]),
             (303, [1.0] * 5 + [math.nan]), (304, [math.inf] + [1.0] * 5), (305, [0.0] * 6)]
    for rounds in (0, 1, 6):
        got = clusters_of(spark, [(i, v, "x", 1) for i, v in rows], k=5, rounds=rounds, width=6)
        assert got == brute_clusters(rows, 5, rounds, 6)


def test_clusters_of_few_rows(spark):
    assert clusters_of(spark, []) == ([], [])
    assert clusters_of(spark, [(7, None, "x", 1)]) == ([], [])
    assert clusters_of(spark, [(7, [0.5, -0.5], "x", 1)] * 2, width=2) == ([(7, 0, 0)] * 2, [[512, -512]] * 2)


def test_bounds_never_exceed_distances():
    chance = np.random.default_rng(0)
    for spread in (1, 1000, 1 << 20):
        points, means, pivots = (chance.integers(-spread, spread, (n, 8)) for n in (500, 6, 5))
        means[0], pivots[1] = pivots[0], pivots[0]
        real = np.stack([centroids.squared(points, c) for c in means], axis=1)
        bounds = centroids.lower_bounds(*(centroids.pivot_distances(x, pivots) for x in (points, means, pivots)))
        assert (bounds <= real).all()
        assert np.allclose(bounds[:, 0], real[:, 0], rtol=1e-9)  # a centroid on a pivot has a tight bound


# Decontamination -------------------------------------------------------------------------

def brute_passages(docs, items, window):
    passages = {}
    for item, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            passages.setdefault(tuple(own[i:i + size]), set()).add(str(item))
    out = []
    for name, text in docs:
        own, hit, found = words(text), set(), set()
        for size in {len(p) for p in passages}:
            for i in range(len(own) - size + 1):
                if here := passages.get(tuple(own[i:i + size])):
                    hit |= set(range(i, i + size))
                    found |= here
        out.append((name, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


def passages_found(spark, docs, items, **options):
    texts = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id bigint, text string, key string, n_words int")
    held = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.find_passages(texts, held, **options).collect()
    return sorted(((*r[:3], list(r[3])) for r in rows), key=str)


@pytest.mark.parametrize("block", [200_000, 40])
def test_passages_match_brute_force(spark, monkeypatch, block):
    """Also where passages are broadcast in several blocks."""
    monkeypatch.setattr(decontamination, "BLOCK_PASSAGES", block)
    chance = random.Random(5)
    draw = lambda n: " ".join(chance.choice(["the", "The", "of", "a", "é", "b2", "Ünd"]) for _ in range(n))
    items = [(i, draw(chance.randrange(1, 25))) for i in range(20)]
    items += [items[0], (90, items[0][1]), (91, ""), (92, None), (93, "Rare, short!"), (94, "of")]
    docs = [(i, draw(chance.randrange(0, 60))) for i in range(60)]
    docs += [(100 + i, f"start {t} -- {t}\n{draw(5)}") for i, t in items if t]
    docs += [(None, items[1][1]), (None, "rare short"), (1, docs[1][1]), (1, items[2][1]), (200, None), (201, "")]
    assert passages_found(spark, docs, items, window=6, shingle=3) == brute_passages(docs, items, 6)


def test_passages_of_empty_tables(spark):
    assert passages_found(spark, [], [(1, "a b")]) == []
    assert passages_found(spark, [(1, "a b")], []) == [(1, 2, 0, [])]


# Resampling ------------------------------------------------------------------------------

def brute_resample(docs, target, longest=1, buckets=50, least=3, percent=30):
    def found(text):
        own = words(text)
        return [zlib.crc32(" ".join(own[i:i + n]).encode()) % buckets
                for n in range(1, longest + 1) for i in range(len(own) - n + 1)]

    s, t = [0] * buckets, [0] * buckets
    for counts, texts in ((s, docs), (t, target)):
        for _, text in texts:
            for b in found(text):
                counts[b] += 1
    gains = [math.floor(1000 * math.log((y + 1) * (sum(s) + buckets) / ((x + 1) * (sum(t) + buckets))))
             for x, y in zip(s, t)]
    rows = []
    for name, text in docs:
        weight = sum(gains[b] for b in found(text))
        h = int(hashlib.sha256(f"2024:{name}".encode()).hexdigest()[:8], 16)
        rows.append([name, len(found(text)), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r, d in zip(rows, docs) if len(words(d[1])) >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_brute_force(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "LAST_KEYS", 3)
    monkeypatch.setattr(resampling, "BLOCK_KEYS", 16)
    monkeypatch.setattr(resampling, "PIECE", 40)
    chance = random.Random(6)
    draw = lambda n: " ".join(chance.choice(["the", "The", "of", "a", "é", "b2", "Ünd", "x-y"]) for _ in range(n))
    docs = [(i, draw(chance.randrange(0, 40))) for i in range(300)] + [(900, None), (901, ""), (902, "!?")]
    target = [(i, draw(30)[:60]) for i in range(5)] + [(9, None)]
    tables = [spark.createDataFrame(docs, "doc_id bigint, text string").withColumns(
                  {"row": resampling.F.lit("x"), "weight": resampling.F.lit("y")}).repartition(5),
              spark.createDataFrame(target, "item_id bigint, text string")]
    got = resampling.resample(*tables, percent=30, least_words=3, longest=longest, buckets=50).collect()
    assert sorted(map(tuple, got), key=str) == brute_resample(docs, target, longest)


def test_resampling_of_odd_tables(spark):
    def drawn(docs, target):
        rows = resampling.resample(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                   spark.createDataFrame(target, "text string"), percent=50, least_words=1).collect()
        return [(r["doc_id"], r["rank"]) for r in sorted(rows, key=lambda r: (r["rank"] is None, r["rank"]))]

    assert drawn([], [("a",)]) == []
    assert [rank for _, rank in drawn([(1, "a b")] * 4, [])] == [1, 2, None, None]     # repeated rows
    assert [rank for _, rank in drawn([(None, "a b"), (None, None)], [("a",)])] == [None, None]
