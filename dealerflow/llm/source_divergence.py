"""How far the sources of a corpus differ in the words they use, language by language.

A term is a run of letters; a language keeps the terms that enough of its documents hold.  Each
source gets a smoothed share p of every kept term, in whole billionths.  Two sources differ at a term by
``floor((p - q)^2 / (p + q))``, and altogether by the sum over all kept terms.

Most sources lack most terms, so the sum is taken as if no two sources shared a term, which needs
only the number of terms at each share, and is then corrected where they do.  For the corrections,
a language's terms are dealt over shards.  Each shard holds its terms' sources side by side;
every source scatters its terms through that index into one accumulator over its peers (the row-wise
sparse product of Gustavson), so that no pair of a shared term ever leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut
from dealerflow.llm.words import NOT_LETTERS, slices, words_of

MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Sources of terms that one task holds; it takes about 100 bytes for each.
SHARD_ROWS = 500_000
#: Sources of terms that one step of the accumulation looks up.
STEP = 1 << 20

#: The same differences computed term by term (DuckDB), for comparison.
REFERENCE_SQL = Path(__file__).with_suffix(".sql").read_text()

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of the texts, A-Z lower-cased, and the text that each stands in."""
    found = words_of(texts, separators=NOT_LETTERS)
    ends = np.concatenate([[0], np.cumsum(found.end - found.start)]).astype(np.int32)
    letters = _LOWER[found.data[~NOT_LETTERS[found.data]]]
    terms = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return terms.dictionary_encode(), found.doc


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language, source and term of a slice of documents: occurrences and documents."""
    for part in (p for batch in batches for p in slices(batch, limit=8 << 20)):
        terms, doc = _terms(part.column("text"))
        if not len(terms):
            continue
        lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        n = len(terms.dictionary)
        in_doc, count = np.unique(doc * n + terms.indices.to_numpy(), return_counts=True)
        key, at = np.unique(group[in_doc // n] * n + in_doc % n, return_inverse=True)
        occurrences = np.zeros(len(key), np.int64)
        np.add.at(occurrences, at, count)
        yield pa.record_batch([
            lang.dictionary.take(pa.array(key // n // len(source.dictionary))),
            source.dictionary.take(pa.array(key // n % len(source.dictionary))),
            terms.dictionary.take(pa.array(key % n)), pa.array(occurrences), pa.array(np.bincount(at, minlength=len(key))),
        ], ["lang", "source", "term", "count", "documents"])


def _share(count: Column, total: Column, kept: Column) -> Column:
    """``1 + floor(10^9 (count + 2) / (total + 2 kept))``; 1 where no terms are kept."""
    above = F.lit(1_000_000_000).cast("decimal(10,0)") * (count + 2).cast("decimal(20,0)")
    return F.when(kept > 0, F.call_function("div", above, (total + 2 * kept).cast("decimal(20,0)")) + 1).otherwise(1)


def _differ(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _corrections(shard: pa.Table) -> pa.Table:
    """What shared terms of one shard change in the sum for each pair of sources.

    ``shard`` has one row per source of a term: ``lang``, ``term``, ``source``, ``p`` and the share ``rest`` of
    terms that the source lacks.
    """
    sources = pc.unique(shard["source"])
    source = pc.index_in(shard["source"], sources).to_numpy()
    term = pc.index_in(shard["term"], pc.unique(shard["term"])).to_numpy()
    p, rest = shard["p"].to_numpy(), shard["rest"].to_numpy()
    by_term = np.argsort(term, kind="stable")
    begins = np.searchsorted(term[by_term], np.arange(term.max() + 2))
    by_source = np.argsort(source, kind="stable")
    rows, peers, values = [], [], []
    for mine in np.split(by_source, np.flatnonzero(np.diff(source[by_source])) + 1):
        accumulator = np.zeros(len(sources), np.int64)
        met = np.zeros(len(sources), bool)
        widths = begins[term[mine] + 1] - begins[term[mine]]
        for step in np.split(mine, np.flatnonzero(np.diff(np.cumsum(widths) // STEP)) + 1):
            width = begins[term[step] + 1] - begins[term[step]]
            first = np.cumsum(width) - width
            other = by_term[np.arange(width.sum()) + np.repeat(begins[term[step]] - first, width)]
            own = np.repeat(step, width)
            np.add.at(accumulator, source[other], _difference(p[own], p[other]) - _difference(p[own], rest[other])
                      - _difference(rest[own], p[other]) + _difference(rest[own], rest[other]))
            met[source[other]] = True
        met[source[mine[0]]] = False
        found = np.flatnonzero(met)
        rows.append(np.full(len(found), source[mine[0]]))
        peers.append(found)
        values.append(accumulator[found])
    rows, peers = np.concatenate(rows), np.concatenate(peers)
    lang = pa.array([shard["lang"][0].as_py()] * len(rows), pa.string())
    return pa.table({"lang": lang, "source": sources.take(pa.array(rows)), "item": sources.take(pa.array(peers)),
                     "value": np.concatenate(values)})


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language, and the terms that mark each source.

    Reads ``text``, ``lang`` and ``source`` of every row of ``docs``; nulls count as empty, and repeated rows as
    documents of their own.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source of the language (``item``) with the difference to it, 0 if the
      language keeps no terms;
    * part ``term``: the ``top_terms`` terms that the source uses more than its language does, by difference.

    Ranks go from 1 by value descending, then item ascending.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = docs.mapInArrow(_counted, "lang string, source string, term binary, count long, documents long")
    uses = found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    everywhere = Window.partitionBy("lang", "term")
    uses = uses.select("lang", "source", "term", "count", F.sum("count").over(everywhere).alias("in_lang"),
                       F.sum("documents").over(everywhere).alias("documents"))
    uses = cut(uses.filter(F.col("documents") >= min_documents))

    langs = uses.groupBy("lang").agg(F.count_distinct("term").alias("kept"), F.sum("count").alias("lang_total"),
                                     F.count("*").alias("lang_rows"))
    sizes = uses.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("terms"))
    sources = docs.select("lang", "source").distinct().join(langs, "lang", "left").join(sizes, ["lang", "source"], "left").na.fill(0)
    sources = cut(sources.withColumn("rest", _share(F.lit(0).cast("long"), F.col("total"), F.col("kept"))))
    uses = uses.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("count"), F.col("total"), F.col("kept")))

    values = _apart(sources, uses).unionByName(
        uses.select("lang", "term", "source", "p", "rest", F.pmod(F.xxhash64("term"), F.ceil(F.col("lang_rows") / SHARD_ROWS)).alias("shard"))
        .groupBy("lang", "shard").applyInArrow(_corrections, "lang string, source string, item string, value long"))
    pairs = values.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    in_lang = _share(F.col("in_lang"), F.col("lang_total"), F.col("kept"))
    terms = uses.withColumn("q", in_lang).filter("p > q").select(
        "lang", "source", F.col("term").cast("string").alias("item"), _differ(F.col("p"), F.col("q")).alias("value"), F.lit("term").alias("part"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = terms.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(top).select("lang", "source", "part", "item", "value", "rank")


def _apart(sources: DataFrame, uses: DataFrame) -> DataFrame:
    """The difference between every two sources of a language if they shared no term.

    It has three parts: the terms of one, those of the other, and those that both lack.  The first two
    come from the number of a source's terms at each share.
    """
    steps = uses.groupBy("lang", "source", "p").agg(F.count("*").alias("terms"))
    steps = steps.groupBy("lang", "source").agg(F.collect_list(F.struct("p", "terms")).alias("steps"))
    peers = sources.groupBy("lang").agg(F.collect_list(F.struct(F.col("source").alias("item"), "rest", "terms")).alias("peers"))
    each = sources.select("lang", "source", "kept", "terms", "rest").join(steps, ["lang", "source"], "left").join(peers, "lang")
    each = each.withColumn("peer", F.explode("peers")).filter("peer.item <> source")
    none = F.array().cast("array<struct<p:bigint,terms:bigint>>")
    own = F.aggregate(F.coalesce("steps", none), F.lit(0).cast("long"),
                      lambda sum, step: sum + step["terms"] * _differ(step["p"], F.col("peer.rest")))
    neither = (F.col("kept") - F.col("terms") - F.col("peer.terms")) * _differ(F.col("rest"), F.col("peer.rest"))
    return each.select("lang", "source", F.col("peer.item").alias("item"), own.alias("own"), neither.alias("neither")).select("lang", F.inline(F.array(
        F.struct("source", "item", (F.col("own") + F.col("neither")).alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("own").alias("value")))))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of the folder's ``documents`` in each language."""
    return divergence(spark.read.parquet(f"{folder}/documents.parquet"))
