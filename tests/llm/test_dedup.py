"""Exact and near duplicates against brute force on small made-up documents."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from dealerflow.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from dealerflow.llm.near_dedup import Similarity, drop_near_duplicates, links, near_duplicates
from dealerflow.llm.words import words_of

SCHEMA = "doc_id long, text string, keep_id string, root string"  # extra columns whose names clash with inner ones


def brute_components(texts, words, percent):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in texts}
    linked = {(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
    for _ in texts:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in texts}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    out = {}
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 120]))
        for _ in range(rng.choice([1, 4, 15])):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            out[len(out)] = rng.choice([" ", "\n"]).join(copy).replace("w1", rng.choice(["w1", "W1"]))
    for odd in (None, "", " \t", "one", "one", "two words", "TWO  words", "x" * 50_000):
        out[len(out)] = odd
    return out


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(spark, texts, words, percent, monkeypatch):
    monkeypatch.setattr("dealerflow.llm.near_dedup.BLOCK_DOCS", 4)  # splits clusters into blocks
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, Similarity(words, percent)).collect()}
    assert got == brute_components(texts, words, percent)


def test_pruning_keeps_pairs_at_the_threshold():
    like = Similarity(3, 85)
    assert 1 - (1 - 0.85**6) ** like.bands >= 0.9999
    assert 0 < like.fewest(16) < like.fewest(96) < 0.85 * 96
    sets = like.shingle_sets(words_of(pa.array(["a b c d e f", "a b c d e f", "q r s t u v"])))
    assert links(like, sets) == [(0, 1)]


def test_exact_copies_match_brute_force(spark, texts):
    rows = [(i, t) for i, t in texts.items()] + [(500, "z" * 300), (501, "z" * 300), (502, "z" * 256), (503, "z" * 5000), (504, "z" * 5000), (505, "z" * 5001), (None, "one"), (None, "no id"), (0, texts[0]), (0, "other")]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(norm(t), []).append(i)
    keep = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = sorted(((i, keep[norm(t)], len(groups[norm(t)]), i == keep[norm(t)], hashlib.sha256(norm(t).encode()).hexdigest()) for i, t in rows), key=str)
    assert sorted(map(tuple, mark_exact_copies(docs).collect()), key=str) == expected
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(norm(r.text) for r in left.collect()) == sorted(norm(t) for i, t in rows if i == keep[norm(t)])


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(none).count() == mark_exact_copies(none).count() == 0
    assert drop_near_duplicates(none).columns == none.columns
