"""Baseline scores against a direct count, and mixed scores on held-out made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealerflow.llm.language_model import ByteCode, score_texts


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + [None]


def test_codes_are_prefix_free_and_short_for_frequent_bytes():
    code = ByteCode(np.arange(256) ** 2)
    assert abs(sum(2.0 ** -code.length) - 1) < 1e-9
    assert code.length[255] < code.length[1]


def test_scores(spark, monkeypatch):
    monkeypatch.setattr("dealerflow.llm.language_model.FREQUENT", 20)  # most words meet their counts in the join
    rng = random.Random(6)
    word = lambda: rng.choice(["the", "The", "anding", "é", f"w{rng.randrange(300)}"])
    texts = {i: " ".join(word() for _ in range(rng.randrange(5, 120))) for i in range(300)}
    texts |= {300: None, 301: "", 302: "the " * 30_000, 303: "".join(rng.choice("qzxjkvbw") for _ in range(400)), 304: texts[7]}
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in texts.items()] + [(7, texts[7], 0.0)], "doc_id long, text string, score double")
    rows = score_texts(docs, F.col("doc_id") < 250).collect()
    assert len(rows) == len(texts) + 1
    counts = Counter(x for i in [*range(250), 7] for x in tokens(texts[i]))
    total = counts.total()
    for r in rows:
        own = tokens(texts[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[x] > 0 for x in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[x] + 1) / (total + len(counts) + 1)) for x in own))
    bits = {r.doc_id: -r.score * math.log2(10) / max(1, len((texts[r.doc_id] or "").encode())) for r in rows}
    assert all(r.n_bytes == len((texts[r.doc_id] or "").encode()) and r.bits_per_byte == pytest.approx(bits[r.doc_id]) for r in rows)
    assert np.mean([bits[i] for i in range(250, 300)]) < 3 < 6 < bits[303]
    assert bits[300] == bits[301] == 0 and bits[302] < 1 and bits[304] == bits[7]


def test_long_contexts_stay_apart_in_many_texts(spark, monkeypatch):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    # Made-up words in which four characters decide the fifth: far more contexts than a small fixed table holds.
    words = ["".join(rng.choice(letters) for _ in range(5)) for _ in range(150_000)]
    texts = [" ".join(words[i::500]) for i in range(500)]
    docs = spark.createDataFrame([(k * 500 + i, t) for k in range(3) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    rows = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") >= 500).collect()}
    bits = [-rows[i] * math.log2(10) / len(texts[i]) for i in range(500)]
    assert np.mean(bits) < 3.3
    monkeypatch.setattr("dealerflow.llm.language_model.FREQUENT_KEYS", 1000)  # most keys meet their probabilities in the join
    assert {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") >= 500).collect()} == pytest.approx(rows)


def test_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row, = score_texts(docs, F.lit(False)).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0) and row.score < 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
