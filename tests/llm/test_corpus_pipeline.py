"""The corpus pipeline from documents to tokens on small tables.  All texts are made up for this test."""

import os
import random
import tempfile

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="needs the tokenizer files")


def write(spark, documents, labels, benchmark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, label string, component_id long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should(spark):
    rng = random.Random(7)
    good = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    item, base = good(30), good(200)
    texts = {i: good(60) if i % 2 else "junk spam " * 30 + good(5) for i in range(200)}
    texts |= {300: base, 301: base, 302: base + " end", 303: good(20) + " " + item + " " + good(20), 304: good(80)}
    folder = write(spark, [(i, t, "en", "s", "x", 1) for i, t in texts.items()], [(i, i % 2, 0) for i in range(200)], [(1, item)])
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(rows) == {i for i in range(200) if i % 2} | {300, 304}
    assert all(r.text == texts[i] and r.token_ids for i, r in rows.items())


def test_empty_tables(spark):
    assert corpus_pipeline.run(spark, write(spark, [], [], [])).count() == 0
