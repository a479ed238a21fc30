"""Held-out accuracy of the toxicity classifier.  All texts are made up for these tests; "vile" stands for an insult."""

import random

import numpy as np
import pytest

from dealerflow.llm import toxicity
from dealerflow.llm.toxicity import flag_toxic, labelled_sample, language_thresholds, score_toxicity, train

SCHEMA = "doc_id long, text string, lang string, label string, score int"


def test_toxicity_of_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MIN_FOR_THRESHOLD", 5)
    rng = random.Random(1)
    toxic = {i: i % 3 == 0 for i in range(900)}
    def text(i):
        words = rng.choices([f"word{chr(97 + k)}" for k in range(26)], k=rng.randrange(3, 200))
        return " ".join(words[:1] + ["VILE,"] * toxic[i] + words[1:])
    rows = [(i, text(i), ["en", "de"][i % 2], "x", 1) for i in toxic]
    rows += [(1000, None, "en", "x", 1), (1001, "", None, "x", 1), (1002, "worda " * 50_000 + "vile", "la", "x", 1), (None, "wordb", "en", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(t)) for i, t in toxic.items()] + [(None, 1), (5, None), (3, 0)], "doc_id long, toxic int")
    labelled = labelled_sample(docs, labels, labels["doc_id"] < 600)
    weights = train(labelled)
    thresholds = language_thresholds(labelled, weights)
    assert {r.lang for r in thresholds.collect()} == {"en", "de"}
    got = {r.doc_id: r for r in flag_toxic(docs, weights, thresholds).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert np.mean([(got[i].score >= 0.5) == toxic[i] for i in range(600, 900)]) > 0.97
    assert np.mean([got[i].toxic == toxic[i] for i in range(600, 900)]) > 0.97
    assert got[1000].score == got[1001].score and not got[1000].toxic and got[1002].toxic
    assert score_toxicity(docs, weights).columns == ["doc_id", "lang", "label", "score"]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b", "en", "", 1)], SCHEMA)
    labelled = labelled_sample(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    weights = train(labelled)
    assert not flag_toxic(docs, weights, language_thresholds(labelled, weights)).first().toxic


def test_every_labelled_text_is_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LEARNER_TEXTS", 2_000)
    rng = random.Random(2)
    marks = ["vile", "vilest", "viler"]  # the last two stand in few texts
    def text(i):
        words = rng.choices([f"word{chr(97 + k)}" for k in range(26)], k=rng.randrange(3, 20))
        return " ".join(words + [marks[0 if i % 100 else 1 + i // 100 % 2]] * (i % 4 == 0))
    docs = spark.createDataFrame([(i, text(i), "en", "x", 1) for i in range(9_000)], SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(9_000)], "doc_id long, toxic int")
    labelled = labelled_sample(docs, labels)
    assert labelled.count() == 9_000
    got = {r.doc_id: r.score >= 0.5 for r in score_toxicity(docs, train(labelled)).collect()}
    assert all(got[i] == (i % 4 == 0) for i in got)


def test_tasks_hand_on_one_change_for_all_their_learners(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "LEARNER_TEXTS", 20)
    monkeypatch.setattr(toxicity, "MOST_PASSES", 0)
    tables = []
    def handed_on(texts, *others, run=toxicity._pass):
        tables.append(texts.rdd.getNumPartitions())
        return run(texts, *others)
    monkeypatch.setattr(toxicity, "_pass", handed_on)
    docs = spark.createDataFrame([(i, f"worda {'vile' * (i % 2)}", "en", "x", 1) for i in range(1_000)], SCHEMA)
    train(labelled_sample(docs, spark.createDataFrame([(i, i % 2) for i in range(1_000)], "doc_id long, toxic int")))
    assert tables == [spark.sparkContext.defaultParallelism]


@pytest.mark.parametrize("marks", [1, 1 << 20])
def test_unlabelled_texts_are_left_out_before_the_join(spark, monkeypatch, marks):
    monkeypatch.setattr(toxicity, "MARKS", marks)
    docs = spark.createDataFrame([(i, f"text {i}", "en", "x", 1) for i in [*range(-500, 500), None, 7]], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(-500, 500, 5)], "doc_id long, toxic int")
    assert sorted(r.doc_id for r in labelled_sample(docs, labels).collect()) == list(range(-500, 500, 5))
    likely = toxicity._likely(docs, labels)
    assert likely.columns == docs.columns and (marks == 1 or likely.count() < 210)
