"""Benchmark decontamination with spaced seeds.

A seed is a stretch of words of which a mask ignores some, so texts that differ only in
ignored words still share the seed's hash.  Around every seed that a document shares
with a benchmark item, the two are laid side by side; the document is contaminated if some
``WINDOW`` consecutive words of the item (or all of a shorter one) are there with at most
``MISMATCHES`` substituted.  Items of fewer than ``PARTS`` words must be there unchanged.

Whichever words of such an overlap are substituted, a seed remains: ``MASKS`` over ``SPAN`` words, moved along the
``WINDOW``, avoid any two; a shorter item has a mask for each choice of its parts that can stay unchanged.

The benchmark is the query set: its seeds go to the tasks in blocks of bounded size, and each
block meets every document once.  Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.llm.words import Words, mixed, slices, words_of

SPAN = 9
MASKS = ((3, 4, 5, 6, 7, 8), (0, 1, 2, 6, 7, 8), (0, 1, 2, 3, 4, 5), (0, 2, 3, 6, 7, 8))
WINDOW = 13
MISMATCHES = 2
PARTS = MISMATCHES + 3
BLOCK_CHARS = 8 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NO_ITEM_WORD, _NO_TEXT_WORD = np.uint64(1), np.uint64(2)  # stand before the first words of items and texts


def _masks(words: int) -> tuple[tuple[int, ...], ...]:
    """The masks for items of so many words."""
    if words >= WINDOW:
        return MASKS
    if words < PARTS:
        return (tuple(range(words)),)
    parts = np.array_split(np.arange(words), PARTS)
    return tuple(tuple(np.concatenate(kept).tolist()) for kept in combinations(parts, PARTS - MISMATCHES))


def _seeds(hashes: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Seed hash for each word from which the whole mask fits."""
    n = max(len(hashes) - mask[-1], 0)
    out = np.zeros(n, np.uint64)
    for k in mask if n else ():
        out = out * _FACTOR + hashes[k : k + n]
    return mixed(out)


def _pairs(seeds: np.ndarray, before: np.ndarray) -> np.ndarray:
    """One hash for each seed together with the seed one word before it."""
    return mixed(seeds * _FACTOR + before)


class Benchmark:
    """Words and seeds of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]) -> None:
        words = words_of(pa.array(texts, pa.string()), fold_case=True)
        self.ids, self.hashes, self.first = np.array(ids, np.int64), words.hashes, words.first
        self.item = words.doc
        size = np.diff(words.first)
        inside = np.arange(len(self.hashes)) + SPAN <= words.first[1:][self.item]
        self.tables = []
        for n in np.unique(np.minimum(size[size > 0], WINDOW)).tolist():
            at = words.first[:-1][size == n] if n < WINDOW else np.flatnonzero(inside & (size[self.item] >= WINDOW))
            for mask in _masks(n):
                every = _seeds(self.hashes, mask)
                pairs = _pairs(every[at], np.where(at > words.first[self.item[at]], every[at - 1], _NO_ITEM_WORD))
                order = np.lexsort((pairs, every[at]))
                pair, begin, many = np.unique(pairs[order], return_index=True, return_counts=True)
                self.tables.append((mask, every[at][order], at[order], pair, begin, many))

    def _alignments(self, words: Words) -> np.ndarray:
        """Text, item and the distance between their words, for all that share a seed.

        Where the seeds before a shared one are shared as well, the alignment is known from there.  Only the first of
        each such run is taken, so that texts and items that repeat few words don't meet at every pair of places.
        """
        owner, found = words.doc, [np.empty((3, 0), np.int64)]
        for mask, seeds, at, pair, begin, many in self.tables:
            own = _seeds(words.hashes, mask)
            low = np.searchsorted(seeds, own)
            met = np.flatnonzero(seeds[np.minimum(low, len(seeds) - 1)] == own)
            low, high = low[met], np.searchsorted(seeds, own[met], "right")
            known = _pairs(own[met], np.where(met > words.first[owner[met]], own[met - 1], _NO_TEXT_WORD))
            place = np.minimum(np.searchsorted(pair, known), len(pair) - 1)
            run = pair[place] == known
            skip, stop = np.where(run, begin[place], high), np.where(run, begin[place] + many[place], high)
            for a, b in ((low, skip), (stop, high)):
                n = b - a
                text_word, item_word = np.repeat(met, n), at[np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())]
                found.append(np.stack([owner[text_word], self.item[item_word], text_word - item_word]))
        return np.unique(np.concatenate(found, axis=1), axis=1)

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Contaminated texts: number of the text, item id, words of the item that match, first word of the overlap."""
        words = words_of(texts, fold_case=True)
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for text, item, shift in self._alignments(words).T.tolist():
            a = max(self.first[item], words.first[text] - shift)
            b = min(self.first[item + 1], words.first[text + 1] - shift)
            window = min(WINDOW, int(self.first[item + 1] - self.first[item]))
            if (text, item) in found and (int(b - a), -int(a + shift - words.first[text])) <= found[text, item]:
                continue  # even if all words were the same, what is found would be better
            same = self.hashes[a:b] == words.hashes[a + shift : b + shift]
            if len(same) < window:
                continue
            sums = np.concatenate([[0], np.cumsum(same)])
            good = np.flatnonzero(sums[window:] - sums[:-window] >= window - (MISMATCHES if window >= PARTS else 0))
            if len(good):
                best = (int(same.sum()), -int(a + shift + good[0] - words.first[text]))
                found[text, item] = max(found.get((text, item), best), best)
        rows = np.array([(t, self.ids[i], n, -p) for (t, i), (n, p) in sorted(found.items())], np.int64).reshape(-1, 4)
        return tuple(rows.T.copy())


def blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The items (``item_id``, ``text``) in blocks of ``BLOCK_CHARS`` characters; items without id or text match nothing."""
    ids, texts, chars = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").filter("item_id is not null and text is not null").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        chars += len(row[1])
        if chars >= BLOCK_CHARS:
            yield Benchmark(ids, texts)
            ids, texts, chars = [], [], 0
    yield Benchmark(ids, texts)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item that overlap.

    Returns ``doc_id``, ``item_id``, ``matched_words`` and ``first_word`` (0-based, of the overlap
    in the document).  A-Z count as a-z.  Null and empty texts overlap with nothing.
    """
    out = None
    for block in blocks(benchmark):
        held = docs.sparkSession.sparkContext.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for part in (p for batch in batches for p in slices(batch)):
                text, *columns = held.value.hits(part.column("text"))
                yield pa.record_batch([part.column("doc_id").take(pa.array(text)), *map(pa.array, columns)], ["doc_id", "item_id", "matched_words", "first_word"])

        found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, item_id long, matched_words long, first_word long")
        out = found if out is None else out.unionAll(found)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that overlap with a benchmark item; all columns stay."""
    for block in blocks(benchmark):
        held = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for part in (p for batch in batches for p in slices(batch)):
                stay = np.ones(len(part), bool)
                stay[held.value.hits(part.column("text"))[0]] = False
                yield part.filter(pa.array(stay))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the folder that hold passages of its ``benchmark`` items."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
