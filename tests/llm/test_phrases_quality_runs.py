"""Phrase mining and periodic runs against plain versions, and the quality classifier on held-out texts.

All texts are made up for the tests.
"""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from msglake.llm import collocations, periodic, quality

RND = random.Random(3)
COMMON = ["New", "York", "the", "of", "city", "a b", "é"]
ODD = [None, "", " \t\n", "...", "one", "x" * 50_000, "a a. a a! a a\na a"]


def _sentences(n):
    return "".join(RND.choice(["new york city", "NEW York", *COMMON]) + RND.choice([" ", " ", " ", "  ", ", ", "\n", "\t"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    found = [_sentences(RND.randrange(1, 60)) for _ in range(150)] + ODD + [_sentences(20_000)]
    return found + found[:20]  # copies


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, (None, "en", "fr")[i % 3], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, count string").repartition(5)


def _phrase_counts(texts):
    counts = defaultdict(Counter)
    for i, text in enumerate(texts):
        own = counts[("und", "en", "fr")[i % 3]]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            own.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    return counts


def test_frequent_phrases_equal_a_plain_count(spark, docs, texts):
    want = {(lang, " ".join(p), len(p), n) for lang, c in _phrase_counts(texts).items() for p, n in c.items() if n >= 40 or not p}
    # Few slots make phrases share them; that starts counts early and must not change any.
    for shards, slots in ((3, 1 << 15), (1, 1 << 20)):
        got = collocations.frequent_phrases(spark, docs, threshold=40, shards=shards, slots=slots).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_collocations_rank_by_their_weakest_cut(spark, docs, texts):
    want = []
    for lang, c in _phrase_counts(texts).items():
        often = {p: a for p, a in c.items() if a >= 40 and len(p) > 1}
        longer = Counter()
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        rows = []
        for p, a in often.items():
            if 100 * longer[p] < 80 * a or not longer[p]:
                score, _, left, right = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        want += [(lang, k + 1, p.decode(), -a, left, right, c[()], -score) for k, (score, a, p, left, right) in enumerate(sorted(rows)[:15])]
    got = collocations.collocations(spark, docs, threshold=40, most=15, slots=1 << 20).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert collocations.collocations(spark, docs.limit(0), slots=1 << 20).count() == 0


def _plain_runs(x):
    found = {}
    for q in range(1, len(x) // 4 + 1):
        i = 0
        while i + q < len(x):
            start = i
            while i + q < len(x) and x[i] == x[i + q]:
                i += 1
            if i > start and i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def _looping(n):
    out = []
    while len(out) < n:
        unit = [RND.choice("abc") for _ in range(RND.choice([1, 2, 3, 5, 9, 17]))]
        out += (unit * 8)[: RND.randrange(1, 8 * len(unit))] + [RND.choice("abcd")] * RND.randrange(3)
    return out[:n]


def test_runs_of_random_sequences_equal_a_plain_search():
    for _ in range(400):
        x = _looping(RND.randrange(150))
        runs = periodic.periodic_runs(np.array([ord(c) for c in x], np.int64))
        assert [(s, e - s, q) for s, e, q in zip(*map(np.ndarray.tolist, runs))] == _plain_runs(x)


def test_run_table(spark):
    texts = [" ".join(_looping(n)) for n in (0, 5, 300, 301)] + [None, "", " ", "spam " * 30_000, "A a " * 9, "b c\x0b" * 4]
    texts += texts[2:4]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("start", F.lit("clash"))
    for r in periodic.find_runs(rows).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = [(0, 30_000, 1)] if r.doc_id == 7 else _plain_runs(words)
        gone = {i for s, k, q in runs for i in range(s + q, s + k)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda x: (-x[1], x[0], x[2])) if runs else (None,) * 3
        assert (r.n_runs, r.start, r.length, r.period, r.collapsed) == (len(runs), *best, kept)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % x for x in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert periodic.find_runs(rows.limit(0)).count() == 0


def test_quality_is_learned_from_the_text_alone(spark):
    good = [" ".join(RND.choices(["the", "river", "was", "cold", "and", "nobody", "swam."], k=RND.randrange(5, 80))) for _ in range(300)]
    bad = [" ".join(w.upper() + "!!" for w in t.split()) if i % 2 else "buy now " * 20 for i, t in enumerate(good)]
    rows = [(i, t) for i, t in enumerate([*good, *bad, None, "", "z" * 100_000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600)] + [(600, None), (601, 1), (9999, 0)], "doc_id long, quality int")
    trees = quality.train(docs, labels.where(~quality.held_out()))
    got = quality.predict(docs, trees).join(labels, "doc_id", "left").withColumn("held_out", quality.held_out()).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in got)
    unseen = [r.predicted == r.quality for r in got if r.held_out and r.doc_id < 600]
    assert len(unseen) > 150 and sum(unseen) >= 0.98 * len(unseen)
    nothing = quality.train(docs, labels.limit(0))
    assert {r.score for r in quality.predict(docs, nothing).collect()} == {0.5}
    assert quality.predict(docs.limit(0), trees).count() == 0


def test_flat_trees_give_each_row_its_own_leaves():
    rng = np.random.default_rng(0)
    x = rng.random((500, 3)).astype(np.float32)
    trees = quality.boosted(x, (x[:, 0] > x[:, 1]).astype(float), trees=9, depth=3)
    for row, score in zip(x, trees.probability(x)):
        total = trees.base
        for t in range(9):
            node = 0
            while node < 7:
                node = 2 * node + 1 + int(row[trees.feature[t, node]] > trees.limit[t, node])
            total += trees.leaf[t, node - 7]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))
