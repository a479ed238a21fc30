"""Near duplicates: MinHash candidates, sequential Bayesian pruning, exact verification.

1. Every document becomes its set of word shingles, a MinHash signature and the signature's
   bands.  Documents with equal sets continue as one.
2. Documents that share a band with others form candidate clusters.
3. Clusters are compared in blocks of bounded size.  For pairs that share a band, signatures are
   compared batch by batch; a pair goes as soon as the posterior probability that its similarity
   reaches the threshold falls below ``MISS``.  Survivors are verified on their full sets.
4. Verified links join documents to components.

No pairs leave a block, only links that join two so far separate parts of it.  A large cluster
is dealt over many tasks, in which each pair of its blocks meets once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut
from dealerflow.llm.words import Words, consecutive, mixed, slices, words_of
from dealerflow.operators.graph import component_roots

MISS = 1e-4
BAND_ROWS = 6
BATCH = 16
BLOCK_DOCS = 512
BLOCK_CHARS = 4 << 20


@dataclass(frozen=True)
class Similarity:
    """Documents are near duplicates if their sets of ``words``-word shingles overlap by ``percent`` or more.

    The overlap is the size of the intersection in per cent of the union's.
    """

    words: int = 5
    percent: int = 80

    @cached_property
    def bands(self) -> int:
        """Bands enough for a pair at the threshold to share one with probability 1 - ``MISS``."""
        return math.ceil(math.log(MISS) / math.log(1 - (self.percent / 100) ** BAND_ROWS))

    @cached_property
    def factors(self) -> np.ndarray:
        drawn = np.random.default_rng(11).integers(0, 1 << 32, (2, self.bands * BAND_ROWS), dtype=np.uint32)
        return drawn | np.array([[1], [0]], np.uint32)

    def fewest(self, compared: int) -> int:
        """Fewest equal values among ``compared`` that leave a pair a chance of at least ``MISS``.

        The chance is the posterior probability, from a uniform prior, of a similarity at or over
        the threshold.
        """
        t, n = self.percent / 100, compared + 1
        below = 0.0
        for equal in range(compared + 1):
            below += math.comb(n, equal) * t**equal * (1 - t) ** (n - equal)
            if below >= MISS:
                return equal
        return compared

    def shingle_sets(self, words: Words) -> list[np.ndarray]:
        """Each document's distinct shingles; fewer words than a shingle has count as one shingle."""
        hashes, at = words.runs(self.words)
        cuts = np.searchsorted(at, words.first)
        out = []
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            own = words.hashes[words.first[i] : words.first[i + 1]]
            out.append(np.unique(hashes[a:b]) if a < b else mixed(consecutive(own, len(own)) + np.uint64(len(own))) if len(own) else own)
        return out

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        a, b = self.factors
        x = (shingles >> np.uint64(32)).astype(np.uint32)
        return np.min([(x[i : i + 256, None] * a + b).min(0) for i in range(0, len(x), 256)], axis=0)

    def band_keys(self, signature: np.ndarray) -> np.ndarray:
        rows = signature.reshape(-1, self.bands, BAND_ROWS).astype(np.uint64)
        weights = np.multiply.accumulate(np.full(BAND_ROWS, 0x9E3779B97F4A7C15, np.uint64))
        return mixed((rows * weights).sum(2) + np.arange(1, self.bands + 1, dtype=np.uint64))


def sketches(docs: DataFrame, like: Similarity) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit digest of the shingle set (``d1``, ``d2``) and its band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            sets = like.shingle_sets(words_of(batch.column("text"), fold_case=True))
            keys = [like.band_keys(like.signature(s))[0].view(np.int64) if len(s) else None for s in sets]
            digest = np.array([[s.sum(), mixed(s).sum()] for s in sets], np.uint64).reshape(-1, 2).view(np.int64)
            columns = [batch.column("doc_id"), np.array([len(s) for s in sets], np.int64), digest[:, 0].copy(), digest[:, 1].copy()]
            yield pa.record_batch([*map(pa.array, columns), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "d1", "d2", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>")


def overlaps(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Size of the intersection of ``sets[i]`` and ``sets[j]`` for each pair."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros(len(i), np.int64)
    for low in range(0, int(column.max(initial=-1)) + 1, 1 << 14):
        here = (column >= low) & (column < low + (1 << 14))
        bits = np.zeros((len(sets), 1 << 14), bool)
        bits[owner[here], column[here] - low] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        for k in range(0, len(i), 1 << 12):
            pair = slice(k, k + (1 << 12))
            common[pair] += np.bitwise_count(packed[i[pair]] & packed[j[pair]]).sum(1, dtype=np.int64)
    return common


def links(like: Similarity, sets: list[np.ndarray], side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of near duplicates among ``sets`` that suffice to connect all that are linked.

    With ``side``, only pairs on different sides are compared.
    """
    signatures = np.stack([like.signature(s) for s in sets])
    keys = like.band_keys(signatures)
    candidates = np.zeros((len(sets), len(sets)), bool)
    for band in keys.T:
        candidates |= band[:, None] == band
    if side is not None:
        candidates &= side[:, None] != side
    i, j = np.nonzero(np.triu(candidates, 1))
    equal = np.zeros(len(i), np.int64)
    for begin in range(0, signatures.shape[1], BATCH):
        batch = signatures[:, begin : begin + BATCH]
        equal += (batch[i] == batch[j]).sum(1)
        stay = equal >= like.fewest(begin + batch.shape[1])
        i, j, equal = i[stay], j[stay], equal[stay]
    if not len(i):
        return []
    size = np.array([len(s) for s in sets])
    common = overlaps(sets, i, j)
    near = 100 * common >= like.percent * (size[i] + size[j] - common)
    root, out = list(range(len(sets))), []

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    for a, b in zip(i[near].tolist(), j[near].tolist()):
        x, y = top(a), top(b)
        if x != y:
            root[max(x, y)] = min(x, y)
            out.append((a, b))
    return out


def verified_links(members: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """Links (``src``, ``dst``) between near duplicates within each cluster of ``members`` (``node``, ``root``)."""
    text = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    placed = cut(members.join(text.hint("merge"), "node"))  # one plan at every size: its cost then follows the input
    sizes = cut(
        placed.groupBy("root")
        .agg(F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum(F.length("text")) / BLOCK_CHARS)).cast("int").alias("blocks"), F.sum(F.length("text")).alias("chars"))
    )
    # Small clusters share a group, large ones have a group for each pair of blocks.
    shared = 1 + (sizes.agg(F.sum("chars")).first()[0] or 0) // BLOCK_CHARS
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = placed.join(sizes, "root").withColumn("block", block).select(
        "node", "root", "text", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(shared))).otherwise(F.col("root")).alias("place"),
        (F.col("blocks") == 1).alias("small"),
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("root").combine_chunks()
        sets = [s for part in table.to_batches() for piece in slices(part) for s in like.shingle_sets(words_of(piece.column("text"), fold_case=True))]
        node, root, block = (table.column(c).to_numpy() for c in ("node", "root", "block"))
        cuts = np.flatnonzero(np.diff(root, prepend=root[0] - 1, append=root[-1] + 1))
        found = []
        for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
            side = block[a:b] if block[a:b].min() < block[a:b].max() else None
            found += [(node[a + x], node[a + y]) for x, y in links(like, sets[a:b], side)]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"src": pairs[:, 0].copy(), "dst": pairs[:, 1].copy()})

    groups = dealt.groupBy("small", "place", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return groups.applyInArrow(compare, "src long, dst long")


def near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links lead to,
    its own included) and ``kept`` (whether it is that document).  Words are compared with A-Z
    lower-cased.  Null and empty texts have no shingles and are linked with nothing, as are rows
    without ``doc_id``, which stay.  Rows that repeat a ``doc_id`` each get a row.
    """
    rows = cut(sketches(docs, like))
    sets = cut(
        rows.filter("n_shingles > 0 and doc_id is not null").groupBy("d1", "d2")
        .agg(F.min("doc_id").alias("node"), F.min("bands").alias("bands"))
    )
    banded = sets.select("node", F.explode("bands").alias("key"))
    heads = cut(banded.groupBy("key").agg(F.min("node").alias("head"), F.max("node").alias("last")).filter("head < last").drop("last"))
    candidates = component_roots(banded.join(heads, "key").select(F.col("node").alias("src"), F.col("head").alias("dst")))
    members = candidates.union(candidates.select("root", "root").distinct())
    components = component_roots(cut(verified_links(members, docs, like)))
    named = cut(sets.select("d1", "d2", "node").join(components, "node", "left").select("d1", "d2", F.coalesce("root", "node").alias("component")))
    linked = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component"))
    return (
        rows.drop("bands").join(named, ["d1", "d2"], "left")
        .select("doc_id", "n_shingles", F.coalesce(linked, "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document of each component of near duplicates; all columns stay."""
    gone = near_duplicates(docs, like).filter("not kept").select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(gone, docs["doc_id"] == F.col("__id"), "left_anti")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of the folder's ``documents`` that share 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), Similarity(words=3, percent=85))
