"""Held-out accuracy of the quality classifier, and benchmark overlaps against brute force.

All texts are made up for these tests.
"""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from dealerflow.llm.decontamination import MISMATCHES, WINDOW, Benchmark, contaminated, drop_contaminated
from dealerflow.llm.quality import keep_good, labelled_sample, score_quality, train

SCHEMA = "doc_id long, text string, item_id string, label string"


def test_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    good, bad = [f"good{i}" for i in range(200)], [f"junk{i}" for i in range(30)]
    rows = [(i, " ".join(rng.choices(good + (bad if i % 4 == 0 else []) * 9, k=rng.randrange(5, 80))), "x", "y") for i in range(400)]
    rows += [(900, None, "x", "y"), (901, "", "x", "y"), (902, "good1 " * 20_000, "x", "y"), (None, "good2", "x", "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(400)] + [(None, 1), (5, None), (3, 1)], "doc_id long, quality int")
    weights = train(labelled_sample(docs, labels, labels["doc_id"] < 250))
    scores = {r.doc_id: r for r in score_quality(docs, weights).collect()}
    assert len(scores) == len(rows)
    assert np.mean([scores[i].predicted == (i % 4 != 0) for i in range(250, 400)]) > 0.95
    assert scores[900].score == scores[901].score and all(0 <= r.score <= 1 for r in scores.values())
    kept = keep_good(docs, weights)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in scores.items() if r.predicted}


def test_without_labels_every_text_stays(spark):
    docs = spark.createDataFrame([(1, "a b", "", "")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert keep_good(docs, train(labelled_sample(docs, labels))).count() == 1


@pytest.fixture(scope="module")
def overlapping():
    rng = random.Random(2)
    word = lambda: f"w{rng.randrange(5000)}"
    items = {i: [word() for _ in range(n)] for i, n in enumerate([30, 30, 13, 9, 5, 0, 12, 3])}
    docs = {}
    for i in range(120):
        text = [word() for _ in range(rng.randrange(60))]
        item = items[i % 8]
        a = rng.randrange(max(1, len(item) - 10))
        part = item[a : a + rng.randrange(5, 30)]
        for _ in range(rng.randrange(4)):
            if part:
                part[rng.randrange(len(part))] = word()
        at = rng.randrange(len(text) + 1)
        docs[i] = text[:at] + part + text[at:]
    return items, docs


def test_overlaps_match_brute_force(spark, overlapping):
    items, docs = overlapping
    expected = set()
    for d, text in docs.items():
        for i, item in items.items():
            n = min(WINDOW, len(item))
            for a in range(len(item) - n + 1 if n else 0):
                for b in range(len(text) - n + 1):
                    same = [x == y for x, y in zip(item[a : a + n], text[b : b + n])]
                    if sum(same) >= n - (MISMATCHES if n >= 5 else 0):
                        expected.add((d, i))
    rows = [(d, " ".join(t).upper() if d % 2 else "\n".join(t), "x", "y") for d, t in docs.items()] + [(900, None, "x", "y"), (901, "", "x", "y")]
    table = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()] + [(77, None), (None, "a b")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated(table, benchmark).collect()}
    assert got == expected and len(expected) > 20
    clean = drop_contaminated(table, benchmark)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - {d for d, _ in got}
    assert contaminated(table, benchmark.limit(0)).count() == contaminated(table.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("n", [5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 20])
def test_any_two_words_may_be_substituted(n):
    item = [f"w{i}" for i in range(n)]
    block = Benchmark([1], [" ".join(item)])
    texts = ["before " + " ".join("x" if i in pair else w for i, w in enumerate(item)) + " after" for pair in combinations(range(n), 2)]
    assert block.hits(pa.array(texts))[0].tolist() == list(range(len(texts)))


def test_long_runs_of_few_words_meet_once_for_each_alignment():
    block = Benchmark([1, 2, 3], ["a " * 200, "a b " * 100, "a " * 5])
    rows = list(zip(*block.hits(pa.array(["a " * 100_000, "x " + "b a " * 50_000, "a " * 20]))))
    assert rows == [(0, 1, 200, 0), (0, 3, 5, 0), (1, 2, 200, 2), (1, 3, 3, 2), (2, 1, 20, 0), (2, 3, 5, 0)]


def test_best_alignment_is_found_among_repeated_words():
    rng = random.Random(8)
    some = lambda n: [rng.choice("ab") for _ in range(n)]
    items, texts = [some(rng.choice([13, 20, 30])) for _ in range(6)], [some(60) for _ in range(40)]
    expected = []
    for t, text in enumerate(texts):
        for i, item in enumerate(items):
            best = None
            for shift in range(-len(item), len(text)):
                a, b = max(0, -shift), min(len(item), len(text) - shift)
                same = [item[k] == text[k + shift] for k in range(a, b)]
                good = [k for k in range(len(same) - WINDOW + 1) if sum(same[k : k + WINDOW]) >= WINDOW - MISMATCHES]
                if good:
                    best = max(best or (0, 0), (sum(same), -(a + shift + good[0])))
            if best:
                expected.append((t, i, best[0], -best[1]))
    found = Benchmark(list(range(6)), [" ".join(x) for x in items]).hits(pa.array([" ".join(x) for x in texts]))
    assert list(zip(*(x.tolist() for x in found))) == expected
