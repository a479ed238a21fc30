"""Quality classifier: logistic regression over hashed word n-grams, trained with FTRL updates.

A text's features are its words and pairs of neighbouring words, hashed into ``SLOTS`` weights;
pairs of equal words share one weight, so that repetition counts whatever the word.
Training follows the regularised leader (FTRL-proximal): one text at a time, with a learning
rate per weight.  The labelled texts are dealt to ``SHARDS`` learners whose weights are
averaged.  Scoring is one sparse dot product per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.llm.words import slices, words_of

SLOTS = 1 << 18
MAX_LABELLED = 20_000
SHARDS = 4
PASSES = 4
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.01, 0.0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words and word pairs, text by text, and where each text's begin.

    Slot 0 is the constant feature; each text has it once.
    """
    words = words_of(texts)
    pairs, at = words.runs(2)
    pairs[words.hashes[at] == words.hashes[at + 1]] = 0  # one feature for every word that follows itself
    owner = words.doc
    text = np.concatenate([np.arange(len(texts)), owner, owner[at]])
    slot = np.concatenate([np.zeros(len(texts), np.int64), *((1 + h % np.uint64(SLOTS - 1)).astype(np.int64) for h in (words.hashes, pairs))])
    order = np.argsort(text, kind="stable")
    return slot[order], np.searchsorted(text[order], np.arange(len(texts) + 1))


def _dots(weights: np.ndarray, slots: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Dot product of each text; its features share a length of one."""
    return np.add.reduceat(weights[slots], begins[:-1]) / np.sqrt(np.diff(begins))


def _learn(table: pa.Table) -> pa.Table:
    """One learner's weights from its labelled texts (``text``, ``label``)."""
    table = table.sort_by([("order", "ascending")])
    texts = [(slots[a:b], label) for batch in table.to_batches() for part in slices(batch)
             for slots, begins in [_features(part.column("text"))]
             for a, b, label in zip(begins, begins[1:], part.column("label").to_pylist())]
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)
    for _ in range(PASSES):
        for slots, label in texts:
            own, count = np.unique(slots, return_counts=True)
            x = count / np.sqrt(len(slots))
            rate = (BETA + np.sqrt(n[own])) / ALPHA
            w = -np.sign(z[own]) * np.maximum(np.abs(z[own]) - L1, 0) / (rate + L2)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[own] += gradient - (np.sqrt(n[own] + gradient**2) - np.sqrt(n[own])) / ALPHA * w
            n[own] += gradient**2
    w = -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)
    used = np.flatnonzero(w)
    return pa.table({"slot": used, "weight": w[used]})


def train(labelled: DataFrame) -> np.ndarray:
    """Weights learnt from ``labelled`` (``doc_id``, ``text``, ``label`` 0 or 1).

    Reads ``MAX_LABELLED`` texts at most, drawn evenly by a hash of ``doc_id``.
    """
    drawn = labelled.filter("label in (0, 1)").select("text", F.col("label").cast("int").alias("label"), F.xxhash64("doc_id").alias("order"))
    parts = drawn.groupBy(F.pmod("order", F.lit(SHARDS))).applyInArrow(_learn, "slot long, weight double")
    weights = np.zeros(SLOTS)
    for row in parts.groupBy("slot").agg((F.sum("weight") / SHARDS).alias("weight")).collect():  # SLOTS rows at most
        weights[row.slot] = row.weight
    return weights


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """Texts with their quality label: the ``MAX_LABELLED`` labelled documents with the lowest hashes.

    ``usable`` limits which ``doc_id`` may be learnt from.  Ids with several labels get the smallest.
    """
    ids = labels.filter("quality is not null and doc_id is not null")
    ids = (ids if usable is None else ids.filter(usable)).groupBy("doc_id").agg(F.min("quality").alias("label"))
    drawn = ids.orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED)
    return docs.select("doc_id", "text").join(drawn, "doc_id")


def probabilities(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Probability of label 1 for each text; null and empty texts get that of the constant feature."""
    slots, begins = _features(texts)
    return 1 / (1 + np.exp(-_dots(weights, slots, begins)))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) for every row."""
    held = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            p = probabilities(held.value, part.column("text"))
            yield pa.record_batch([part.column("doc_id"), pa.array(p), pa.array((p >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` without the rows scored below 0.5; all columns stay."""
    held = docs.sparkSession.sparkContext.broadcast(weights)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            yield part.filter(pa.array(probabilities(held.value, part.column("text")) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all ``documents``, learnt from ``labels`` outside the held-out third."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = score_quality(docs, train(labelled_sample(docs, labels, _fold(F.col("doc_id")) != 1)))
    return scores.select("doc_id", F.coalesce(_fold(F.col("doc_id")) == 1, F.lit(False)).alias("held_out"), "score", "predicted")
