"""Differences between sources against the SQL that computes them term by term.  All texts are made up for these tests."""

import random

import duckdb
import pytest

from dealerflow.llm import source_divergence
from dealerflow.llm.source_divergence import REFERENCE_SQL, divergence

SCHEMA = "text string, lang string, source string, term string, count long, rest int"


def rows(documents: int, sources: int):
    rng = random.Random(3)
    words = ["Été", "été", "a", "A", "über", "x1y", "naïve-té", "\x00", "漢字", *(chr(97 + i) * (i + 1) for i in range(20))]
    made = [(" ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "de", None]), f"s{min(rng.randrange(sources), rng.randrange(sources))}")
            for _ in range(documents)]
    made += [(None, "en", "only nulls"), ("", None, None), ("a " * 50_000, "en", "s0"), ("rare words here", "la", "one"), ("", "la", "two")]
    return [(*row, "t", 1, 1) for row in made + made[:5]]


@pytest.mark.parametrize("step", [1 << 20, 3])
def test_divergence_equals_sql(spark, monkeypatch, step):
    monkeypatch.setattr(source_divergence, "STEP", step)
    monkeypatch.setattr(source_divergence, "SHARD_ROWS", 20)
    docs = spark.createDataFrame(rows(400, 7), SCHEMA)
    documents = docs.toArrow()
    con = duckdb.connect()
    con.register("documents", documents)
    got = sorted(map(tuple, divergence(docs).collect()))
    assert got == sorted(con.sql(REFERENCE_SQL).fetchall())
    assert {r[4] for r in got if r[0] == "la"} == {0}  # a language without kept terms


def test_no_documents(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).count() == 0
