"""Clustering, the n-gram join and the source comparison against plain loops.

The rows are made up. They hold NULLs, empty, repeated and very long values,
ties, and columns whose names clash with those of the results.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import clustering, divergence, incidence

DOCS = "doc_id long, text string, lang string, source string, component_id string, value string, part int"


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash", 1) for r in rows], DOCS).repartition(3)


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


# ------------------------------------------------------------- clustering


def plain_clusters(rows, k, rounds, seed, dims):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    named = [(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None]
    centroids = [v for _, v in sorted(named)[:k]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (far(v, centroids[c]), c))
    for _ in range(rounds):
        member = [nearest(v) for _, v in kept]
        for c in range(len(centroids)):
            mine = [v for (_, v), m in zip(kept, member) if m == c]
            if mine:
                centroids[c] = [sum(x) // len(mine) for x in zip(*mine)]
    out = [(i, c, far(v, centroids[c])) for i, v in kept for c in [nearest(v)]]
    inertia = Counter()
    for _, c, d in out:
        inertia[c] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, c, d, inertia[c], inertia.total(), digest[c]) for i, c, d in out)


@pytest.mark.parametrize("k, rounds", [(7, 5), (1, 2), (500, 1)])
def test_clusters(spark, tmp_path, k, rounds):
    rng = random.Random(k)
    spots = [[rng.uniform(-1, 1) for _ in range(5)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in rng.choice(spots)]) for i in range(300)]
    rows += [(1000 + i, list(spots[0])) for i in range(30)] + [rows[0], (None, spots[1])]
    rows += [(2000, None), (2001, []), (2002, [0.1] * 4), (2003, [0.1, None, 0.1, 0.1, 0.1]), (2004, [math.nan] + [0.1] * 4), (2005, [math.inf] * 5)]
    vectors = spark.createDataFrame([(*r, 1, "clash") for r in rows], "vec_id long, embedding array<double>, cluster int, block string")
    found = clustering.cluster_vectors(vectors.repartition(3), str(tmp_path / "c"), k, rounds, seed=3, dims=5)
    assert Counter(map(tuple, found.collect())) == plain_clusters(rows, k, rounds, 3, 5)
    assert clustering.cluster_vectors(vectors.limit(0), str(tmp_path / "none"), dims=5).isEmpty()


def test_bounds_hold_and_are_tighter_than_the_drift():
    rng = np.random.default_rng(4)
    for _ in range(50):
        old = rng.normal(size=(6, 3)) * 100
        new = old + rng.normal(size=(6, 3)) * rng.choice([1, 30])
        radius = rng.uniform(0, 60, 6)
        loosened = clustering.loosening(old, new, radius)
        assert (loosened <= np.linalg.norm(new - old, axis=1).max() * (1 + 1e-8) + 1e-5).all()
        for i in range(6):
            step = rng.normal(size=(2000, 3))
            x = old[i] + step / np.linalg.norm(step, axis=1)[:, None] * radius[i] * rng.uniform(0, 1, (2000, 1)) ** (1 / 3)
            nearer = np.linalg.norm(x[:, None] - old[None], axis=2) - np.linalg.norm(x[:, None] - new[None], axis=2)
            assert np.delete(nearer, i, axis=1).max() <= loosened[i]
    still = np.eye(3) * 1000
    assert clustering.loosening(still, still + [[0, 0, 0], [0, 5, 0], [0, 0, 0]], np.ones(3))[0] < 1


# ------------------------------------------------------------- n-gram join


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def plain_components(rows, size, percent):
    sets = {i: shingles(t, size) for i, t, *_ in rows if i is not None}
    part = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]) and part[a] != part[b]:
            low, high = sorted((part[a], part[b]))
            part = {i: low if p == high else p for i, p in part.items()}
    return Counter((i, len(shingles(t, size)), None if i is None else part[i]) for i, t, *_ in rows)


@pytest.mark.parametrize("block, percent", [(250_000, 90), (3_000, 90), (3_000, 80)])
def test_similar_sets(spark, tmp_path, monkeypatch, block, percent):
    monkeypatch.setattr(incidence, "BLOCK_GRAMS", block)
    rng = random.Random(block + percent)
    vocabulary = ["".join(rng.choices("abcdEé", k=rng.randint(1, 6))) for _ in range(500)]
    text = lambda n: rng.choices(vocabulary, k=n)
    texts = [text(rng.randint(1, 120)) for _ in range(40)]
    for length, copies in ((9, 10), (30, 20), (150, 60), (400, 12)):
        base = text(length)
        for _ in range(copies):
            # One edited word changes up to three triples, so most copies lie around the limit.
            edits = rng.randint(0, 1 + length // 25)
            copy = list(base)
            for at in sorted(rng.sample(range(length), min(edits, length)), reverse=True):
                copy[at : at + 1] = rng.choice(([], ["new" + str(rng.random())], [copy[at], "x"]))
            texts.append(copy)
    rows = [(i * 7 % 1009, " ".join(t), "en", None) for i, t in enumerate(texts)]
    rows += [(2000 + i, t, None, "") for i, t in enumerate([None, "", " \n", "One", "one", "a b", "A  b", "same " * 9000, "same " * 20])]
    rows += [(3000, rows[50][1], "", ""), (None, rows[50][1], "", "")]
    found = incidence.similar_sets(table(spark, rows), str(tmp_path / "join"), percent=percent)
    assert Counter(map(tuple, found.collect())) == plain_components(rows, 3, percent)


def test_no_similar_sets_in_nothing(spark, tmp_path):
    assert incidence.similar_sets(table(spark, [(1, None, "", "")]).limit(0), str(tmp_path / "a")).isEmpty()
    apart = incidence.similar_sets(table(spark, [(1, None, "", ""), (2, "a b c d", "", "")]), str(tmp_path / "b"))
    assert sorted(map(tuple, apart.collect())) == [(1, 0, 1), (2, 2, 2)]


# ------------------------------------------------------------- source comparison


def plain_divergence(rows, best):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered(t))) for _, t, lang, source in rows]
    out = []
    for lang in {d[0] for d in docs}:
        mine = [d for d in docs if d[0] == lang]
        frequency = Counter(w for _, _, words in mine for w in set(words))
        terms = [t for t, n in frequency.items() if n >= 3]
        count = {s: Counter() for s in {d[1] for d in mine}}
        for _, source, words in mine:
            count[source].update(w for w in words if frequency[w] >= 3)
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (c.total() + len(terms)) for t in terms}
        p, overall = {s: share(c) for s, c in count.items()}, share(sum(count.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // b
        for s in count:
            pairs = [(sum(f(p[s][t], p[o][t]) for t in terms), o) for o in count if o != s]
            used = [(f(p[s][t], overall[t]), t) for t in terms if count[s][t] and p[s][t] > overall[t]]
            for part, values in (("pair", pairs), ("term", used)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))
                out += [(lang, s, part, item, value, r) for r, (value, item) in enumerate(ranked, 1) if part == "pair" or r <= best]
    return Counter(out)


@pytest.mark.parametrize("small_steps", [False, True])
def test_source_divergence(spark, tmp_path, monkeypatch, small_steps):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abÉé漢Zz", k=rng.randint(1, 4))) for _ in range(300)]
    rows = [
        (i, rng.choice([" ", "1", "-", "\0"]).join(rng.choices(vocabulary[: rng.choice([30, 300])], k=rng.choice([0, 3, 60]))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "ß", None]))
        for i in range(200)
    ]
    # Words that touch across the border of two texts stay apart, and a language may keep no term.
    rows += [(500, "end", "en", "a"), (501, "start" * 3, "en", "a"), (502, None, "fr", "only"), (503, "un", "fr", "other"), rows[3], (504, "Z " * 50_000, "en", "b")]
    if small_steps:
        for name, value in (("TEXT_AT_ONCE", 500), ("SHARD_TERMS", 20), ("COUNTER_BYTES", 2000), ("COMPARED", 100)):
            monkeypatch.setattr(divergence, name, value)
    found = divergence.source_divergence(table(spark, rows), str(tmp_path / "d"), best=20)
    assert Counter(map(tuple, found.collect())) == plain_divergence(rows, 20)
    assert divergence.source_divergence(table(spark, rows[:1]).limit(0), str(tmp_path / "none")).isEmpty()


def test_a_large_vocabulary_is_joined_by_shuffle(spark):
    rows = [(i, t, "en", "a") for i, t in enumerate(["a b a", "b c", "A d"])]
    kept = spark.createDataFrame([("en", "a", 1), ("en", "b", 2), ("de", "c", 3)], "lang string, term string, key long")
    counts = divergence.recount(table(spark, rows).select("lang", "source", "text"), kept, max_broadcast=1)
    assert sorted(map(tuple, counts.collect())) == [("en", "a", "a", 3), ("en", "a", "b", 2)]


def test_perfect_hash_has_no_gaps():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 20_000, dtype=np.uint64))
    hashed = divergence.PerfectHash.of(keys[:10_000])
    assert sorted(hashed.numbers(keys[:10_000])) == list(range(10_000))
    assert (hashed.numbers(keys[10_000:]) < 10_000).all()
