"""Passages that recur across documents, located with Aho-Corasick automata and removed.

1. From every ``WINDOW`` consecutive words, the phrase of ``PHRASE`` words with the smallest hash is
   noted.  Equal windows note equal phrases, so a passage of ``WINDOW`` words can recur only where a
   noted phrase does.  Phrases noted in several documents are confirmed as recurring.
2. Documents that hold recurring phrases are dealt out with them.  Each slice of documents compiles
   the phrases that concern it into its own automaton and streams its texts through it; so no
   automaton grows with the corpus, and each text is streamed once.
3. Windows around the located phrases are compared across documents by 64-bit hashes.  A document
   loses the words of each window that also starts in a document with a smaller id.

Documents with the same words are settled by a digest first and take part once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut
from dealerflow.llm.words import consecutive, mixed, slices, words_of

WINDOW = 50
PHRASE = 6
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    n = len(x) - width + 1
    blocks = np.full(-(-len(x) // width) * width, _NONE, np.uint64)
    blocks[: len(x)] = x
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


class _Text:
    """One document's words in a form in which phrases can be searched."""

    def __init__(self, joined: bytes, hashes: np.ndarray, lengths: np.ndarray) -> None:
        self.joined, self.hashes = joined, hashes
        self.begins = np.concatenate([[0], np.cumsum(lengths + 1)])
        self.phrases = mixed(consecutive(hashes, PHRASE))
        self.least = sliding_min(self.phrases, WINDOW - PHRASE + 1)

    def noted(self) -> list[str]:
        """The phrases noted for the windows, as text in which each byte is a character."""
        at = np.flatnonzero(np.isin(self.phrases, np.unique(self.least)))
        _, first = np.unique(self.phrases[at], return_index=True)
        return [self.joined[self.begins[p] : self.begins[p + PHRASE] - 1].decode("latin-1") for p in at[first]]

    def windows_at(self, automaton: ahocorasick.Automaton) -> np.ndarray:
        """First words of the windows whose noted phrase the automaton locates."""
        ends = [end - size for end, size in automaton.iter(f" {self.joined.decode('latin-1')} ")]
        located = np.full(len(self.phrases), _NONE, np.uint64)
        words = np.searchsorted(self.begins, np.array(ends, np.int64))
        located[words] = self.phrases[words]
        return np.flatnonzero(sliding_min(located, WINDOW - PHRASE + 1) == self.least)


def _texts(column: pa.Array) -> Iterator[tuple[int, _Text | None]]:
    """Number of words of each document, and its words if they fill a window."""
    words = words_of(column)
    joined = words.joined()
    for i, (a, b) in enumerate(zip(words.first.tolist(), words.first[1:].tolist())):
        yield b - a, _Text(joined[i], words.hashes[a:b], words.end[a:b] - words.start[a:b]) if b - a >= WINDOW else None


def _noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in slices(batch)):
        rows = [(n, hashlib.md5(t.joined).digest() if t else None, t.noted() if t else []) for n, t in _texts(part.column("text"))]
        yield pa.record_batch([part.column("doc_id"), part.column("row"), pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.list_(pa.string()))], ["doc_id", "row", "digest", "phrases"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in slices(batch)):
        automaton = ahocorasick.Automaton()
        for phrase in {p for phrases in part.column("phrases").to_pylist() for p in phrases}:
            automaton.add_word(f" {phrase} ", len(phrase) + 1)
        automaton.make_automaton()
        starts, hashes = [], []
        for _, text in _texts(part.column("text")):
            at = text.windows_at(automaton) if text else np.empty(0, np.int64)
            starts.append(at)
            hashes.append(mixed(consecutive(text.hashes, WINDOW))[at].view(np.int64) if len(at) else at)
        owner = pa.array(np.repeat(np.arange(len(part)), [len(s) for s in starts]))
        yield pa.record_batch(
            [part.column("doc_id").take(owner), part.column("row").take(owner), pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(hashes))],
            ["doc_id", "row", "start", "window"],
        )


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in slices(batch)):
        words = words_of(part.column("text"))
        steps = np.zeros(len(words.hashes) + 1, np.int64)
        for i, (starts, copy) in enumerate(zip(part.column("starts"), part.column("copy").to_pylist())):
            a, b = words.first[i], words.first[i + 1]
            if copy:
                steps[a] += 1
                steps[b] -= 1
            elif starts.is_valid:
                at = a + starts.values.to_numpy()
                np.add.at(steps, at, 1)
                np.add.at(steps, at + WINDOW, -1)
        keep = np.cumsum(steps[:-1]) == 0
        left = words.joined(keep)
        many = np.diff(words.first)
        removed = many - np.diff(np.concatenate([[0], np.cumsum(keep)])[words.first])
        yield pa.record_batch(
            [part.column("doc_id"), pa.array(many), pa.array(removed), pa.array([t.decode() for t in left], pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) without the passages that an earlier document holds.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the words kept, with one space between
    them).  Of ``WINDOW`` consecutive words that recur, the document with the smallest ``doc_id``
    keeps them; repeats within one document stay.  Null texts have no words; rows without
    ``doc_id`` lose nothing and take nothing from others.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("row"))
    noted = cut(rows.filter("doc_id is not null").mapInArrow(_noted, "doc_id long, row long, digest binary, phrases array<string>").filter("digest is not null"))
    firsts = cut(noted.groupBy("digest").agg(F.min("doc_id").alias("first")))
    ranked = noted.join(firsts, "digest")
    copies = ranked.filter("first < doc_id").select("doc_id", "row", F.lit(True).alias("copy")).distinct()
    phrases = ranked.filter("first = doc_id").select("doc_id", "row", F.explode("phrases").alias("phrase"))
    recurring = cut(phrases.groupBy("phrase").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("phrase"))
    wanted = cut(phrases.join(recurring, "phrase").groupBy("doc_id", "row").agg(F.collect_set("phrase").alias("phrases")))
    windows = cut(rows.join(wanted, ["doc_id", "row"]).mapInArrow(_windows, "doc_id long, row long, start int, window long"))
    owners = cut(windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last").drop("last"))
    repeated = windows.join(owners, "window").filter("first < doc_id").groupBy("doc_id", "row").agg(F.collect_set("start").alias("starts"))
    losses = cut(repeated.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("starts", F.lit(None).cast("array<int>"))))
    return rows.join(losses, ["doc_id", "row"], "left").select("doc_id", "text", "starts", F.coalesce("copy", F.lit(False)).alias("copy")).mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, text string"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, and a digest of the words kept, for the folder's ``documents``."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
