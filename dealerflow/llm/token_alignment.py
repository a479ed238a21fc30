"""Alignment of the tokens of two tokenizers, and how usual each pairing of ids is.

Both tokenizers cut the same bytes, a space and the text, into tokens.  Where both end a token, a group ends; a
token of one is linked to every token of the other that shares a byte with it.

The libraries report spans in characters, which cut most of the text right away.  Several tokens may
share a character: parts of one between byte-level tokens, or single bytes that stand in for a rare one.
Those are cut by the lengths of their decoded bytes.

Neither vocabulary has a token that goes on from a word into the space or punctuation behind it, or over a line's
end (checked when they are read), so texts are aligned word by word, and each worker aligns usual words once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from dealerflow.checkpoint import cut
from dealerflow.llm.bpe import SPACE, byte_symbols
from dealerflow.llm.words import slices

_OTHER_SPACE = SPACE.replace(r"\t-\r ", r"\t\v-\r")
_LETTER = "0-9A-Za-zÀ-ÖØ-öø-ɏ"  # and digits
#: White space, punctuation and letters, in this order.  Other characters, and white space but for plain spaces and
#: line feeds, may share a token with what stands before them, and go on with the word.
WORDS = re.compile(rf"[{SPACE}]*[^{SPACE}{_LETTER}]*[{_LETTER}]*"
                   rf"(?:(?:[{_OTHER_SPACE}][{SPACE}]*|[^{SPACE}{_LETTER}\x00-\x7F])[^{SPACE}{_LETTER}]*[{_LETTER}]*)*(?:\n(?=[^{SPACE}]))?")
#: What no token may hold if words are to be encoded one by one.
_BEYOND = re.compile(rf"[^{SPACE}][ \n]|[{_LETTER}](?![{_LETTER}])[\x00-\x7F]|\n[^{SPACE}]")
KEPT_WORDS = 500_000
LEARNT_AT_ONCE = 5_000
#: Pairings that every worker holds, at 17 bytes each; the counts of rarer ones are joined.
USUAL_PAIRS = 1 << 20
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


def _spread(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``begins[i]``, ``begins[i] + 1``, ... (``counts[i]`` of them) for every ``i``."""
    return np.arange(counts.sum()) + np.repeat(begins - np.cumsum(counts) + counts, counts)


class Tokens:
    """Ids of one tokenizer's tokens, and the byte within its word at which each ends, word after word."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> None:
        self.ids, self.ends, self.counts = (x.astype(np.int32) for x in (ids, ends, counts))

    def followed_by(self, other: Tokens) -> Tokens:
        return Tokens(*(np.concatenate(pair) for pair in zip(vars(self).values(), vars(other).values())))

    def of(self, words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and ends of the tokens of ``words``, which begin at the bytes ``places``."""
        counts = self.counts[words]
        at = _spread((np.cumsum(self.counts) - self.counts)[words], counts)
        return self.ids[at], self.ends[at] + np.repeat(places, counts)


def token_ends(spans: np.ndarray, lengths: np.ndarray, last: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Byte at which each token ends.

    ``spans`` are in characters, and character ``i`` begins at byte ``places[i]``.  A span's end counts if the next
    token begins there or the token is the ``last`` of its word.  Otherwise both share a character, and the
    ``lengths`` of the decoded bytes from the last such end on tell where the token ends.
    """
    begin, stop = spans.T
    whole = last | ((stop > begin) & (np.append(begin[1:], 0) == stop))
    anchor = np.maximum.accumulate(np.where(whole, np.arange(len(spans)), -1))
    ends = np.cumsum(lengths)
    known = np.where(anchor < 0, 0, places[stop[anchor]] - ends[anchor])
    return known + ends


class Places(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


class Aligner:
    """Aligns a byte-level BPE tokenizer (JSON content) with a SentencePiece model (bytes) that puts a space
    before each text."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks fill the cores
        self.a = Tokenizer.from_str(byte_level)
        self.a.no_padding()
        self.a.no_truncation()
        self.a.encode_special_tokens = True
        model = sentencepiece_model_pb2.ModelProto.FromString(pieces)
        model.normalizer_spec.add_dummy_prefix = False  # texts are given with their space
        self.b = SentencePieceProcessor(model_proto=model.SerializeToString())
        byte_of = {c: b for b, c in enumerate(byte_symbols())}
        strings_a = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        strings_b = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = pa.array([bytes(byte_of.get(c, 0) for c in s) for s in strings_a])
        self.bytes_b = pa.array([bytes.fromhex(m[1]) if (m := _BYTE.fullmatch(s)) else s.replace("▁", " ").encode() for s in strings_b])
        special_a = self.a.get_added_tokens_decoder()
        texts = [b for i, b in enumerate(self.bytes_a.to_pylist()) if i not in special_a]
        texts += [b for i, b in enumerate(self.bytes_b.to_pylist()) if not (self.b.is_control(i) or self.b.is_unknown(i))]
        self.by_word = not any(_BEYOND.search(b.decode("utf-8", "ignore")) for b in texts)
        self.written = pa.array([f"{i}{sign}" for i in range(max(len(strings_a), len(strings_b))) for sign in ",|;"])
        none = np.empty(0, np.int64)
        self.place = Places()
        self.tokens_a = self.tokens_b = Tokens(none, none, none)
        self.sizes, self.uses, self.spelled = none, none, np.empty(0, bool)

    def forget(self) -> None:
        """Keep the words that were used most, half of ``KEPT_WORDS`` at most, and none that was used once."""
        kept = np.argsort(-self.uses, kind="stable")[: KEPT_WORDS // 2]
        kept = np.sort(kept[self.uses[kept] > 1])
        wanted = np.zeros(len(self.uses), bool)
        wanted[kept] = True
        self.place = Places(zip(compress(self.place, wanted), range(len(kept))))
        none = np.zeros(len(kept), np.int64)
        self.tokens_a, self.tokens_b = (Tokens(*t.of(kept, none), t.counts[kept]) for t in (self.tokens_a, self.tokens_b))
        self.sizes, self.uses, self.spelled = self.sizes[kept], self.uses[kept] // 2, self.spelled[kept]

    def learn(self, words: list[str]) -> None:
        """Encode words, and keep where their tokens end."""
        first = self.a.encode_batch(words, add_special_tokens=False)
        second = self.b.encode(words, return_type="offset_mapping", num_threads=1)
        a = self._ends(words, [e.ids for e in first], [e.offsets for e in first], self.bytes_a)
        b = self._ends(words, [e["ids"] for e in second], [e["offsets"] for e in second], self.bytes_b)
        self.tokens_a, self.tokens_b = self.tokens_a.followed_by(a[0]), self.tokens_b.followed_by(b[0])
        self.sizes = np.append(self.sizes, [len(w.encode()) for w in words])
        self.spelled = np.append(self.spelled, a[1] & b[1])

    @staticmethod
    def _ends(words: list[str], ids: list, spans: list, decoded: pa.Array) -> tuple[Tokens, np.ndarray]:
        """The words' tokens, and whether their decoded bytes spell each word."""
        counts = np.array([len(x) for x in ids])
        flat = np.fromiter(chain.from_iterable(ids), np.int64, counts.sum())
        tokens = decoded.take(pa.array(flat))
        lengths = np.diff(np.frombuffer(tokens.buffers()[1], np.int32)[: len(flat) + 1])
        characters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        places = np.concatenate([[0], np.cumsum(1 + (characters > 0x7F) + (characters > 0x7FF) + (characters > 0xFFFF))])
        begins = np.cumsum([0, *map(len, words)])
        local = np.fromiter(chain.from_iterable(chain.from_iterable(spans)), np.int64, 2 * len(flat)).reshape(-1, 2)
        last = np.zeros(len(flat), bool)
        last[np.cumsum(counts) - 1] = True
        ends = token_ends(local + np.repeat(begins[:-1], counts)[:, None], lengths, last, places)
        data, cuts = tokens.buffers()[2].to_pybytes(), np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        spelled = [data[x:y] == w.encode() for w, x, y in zip(words, cuts, cuts[1:])]
        return Tokens(flat, ends - np.repeat(places[begins[:-1]], counts), counts), np.array(spelled)

    def align(self, texts: list[str | None]) -> Alignment:
        """All texts' tokens side by side; a text that is empty or that the tokens don't spell has none."""
        words = [(WORDS.findall(" " + t) if self.by_word else [" " + t]) if t else [] for t in texts]
        if len(self.place) > KEPT_WORDS:
            self.forget()
        counts = np.array([len(w) for w in words])
        known = len(self.place)
        word = np.fromiter(map(self.place.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        new = list(islice(reversed(self.place), len(self.place) - known))[::-1]
        for i in range(0, len(new), LEARNT_AT_ONCE):
            self.learn(new[i : i + LEARNT_AT_ONCE])
        self.uses = np.bincount(word, minlength=len(self.place)) + np.append(self.uses, np.zeros(len(new), np.int64))
        text = np.repeat(np.arange(len(texts)), counts)
        right = np.bincount(text[~self.spelled[word]], minlength=len(texts)) == 0
        word, text = word[right[text]], text[right[text]]
        ends = np.cumsum(self.sizes[word])
        size = int(ends[-1]) if len(ends) else 0
        text_ends = np.concatenate([[0], ends])[np.searchsorted(text, np.arange(len(texts)), "right")]
        return Alignment(*self.tokens_a.of(word, ends - self.sizes[word]), *self.tokens_b.of(word, ends - self.sizes[word]), text_ends, size)


class Alignment:
    """Tokens of two tokenizers over the same bytes, those of several texts one after the other.

    ``text_ends``: byte at which each text ends.  Byte ``e`` ends a token of ``a`` if ``e`` is in ``ends_a``.
    """

    def __init__(self, a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray, text_ends: np.ndarray, size: int) -> None:
        at_a, at_b = np.zeros(size + 1, np.int32), np.zeros(size + 1, np.int32)
        at_a[ends_a] = at_b[ends_b] = 1
        self.a, self.b, self.ends_a, self.ends_b, self.both = a, b, ends_a, ends_b, at_a & at_b
        self.before = [np.cumsum(x) - x for x in (at_a, at_b, self.both)]  # ends of a, of b and of groups before each byte
        self.ends = np.flatnonzero(at_a | at_b)
        self.text_ends = text_ends

    def per_text(self, ends: np.ndarray) -> np.ndarray:
        """How many of ``ends`` each text has."""
        return np.diff(np.searchsorted(ends, self.text_ends, "right"), prepend=0)

    def links(self) -> np.ndarray:
        """One link for each end: between the tokens that hold the byte before it."""
        return self.a[self.before[0][self.ends]].astype(np.int64) << 32 | self.b[self.before[1][self.ends]]

    def groups(self, written: pa.Array) -> list[bytes]:
        """The ids of each text's groups in writing; ``written`` has those with each sign behind them."""
        group_a, group_b = self.before[2][self.ends_a], self.before[2][self.ends_b]
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + np.searchsorted(group_b, group_a)] = 3 * self.a + self.both[self.ends_a]
        order[np.arange(len(self.b)) + np.searchsorted(group_a, group_b, "right")] = 3 * self.b + 2 * self.both[self.ends_b]
        text = written.take(pa.array(order))
        if not len(order):
            return [b""] * len(self.text_ends)
        tokens = np.cumsum([0, *(self.per_text(self.ends_a) + self.per_text(self.ends_b))])
        cuts, data = np.frombuffer(text.buffers()[1], np.int32)[tokens].tolist(), text.buffers()[2].to_pybytes()
        return [data[x : max(x, y - 1)] for x, y in zip(cuts, cuts[1:])]


@lru_cache(1)
def loaded(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner in each Python worker."""
    return Aligner(byte_level, pieces)


_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, groups_sha256 string, "
            "links array<long>, times array<int>")


def align_documents(docs: DataFrame, byte_level: str, pieces: str, with_groups: bool = True) -> DataFrame:
    """The aligned tokens of every row of ``docs`` (``doc_id``, ``text``).

    ``byte_level`` and ``pieces`` are the paths of the vocabulary files on the machine that plans the job.  Returns
    ``doc_id``; the numbers of tokens of both (``n_a``, ``n_b``), of groups and of links; ``groups`` as
    ``a1,a2|b1;a3|b2,b3`` (null unless ``with_groups``) and their digest; the distinct ``links`` as ``a << 32 | b``, and
    how many ``times`` each occurs.  A null or empty text, or one that either's tokens don't spell, has no tokens.
    """
    with open(byte_level, encoding="utf-8") as first, open(pieces, "rb") as second:
        files = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))  # a few MB
    names = [field.split()[0] for field in _ALIGNED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = loaded(*files.value)
        for part in (p for batch in batches for p in slices(batch)):
            found = aligner.align(part.column("text").to_pylist())
            groups = found.groups(aligner.written)
            n_links = found.per_text(found.ends)
            pairs, pair = np.unique(found.links(), return_inverse=True)
            width = max(len(pairs), 1)
            each, times = np.unique(np.repeat(np.arange(len(part)), n_links) * width + pair, return_counts=True)
            begins = pa.array(np.searchsorted(each, np.arange(len(part) + 1) * width), pa.int32())
            yield pa.record_batch([
                part.column("doc_id"), *(pa.array(found.per_text(ends)) for ends in (found.ends_a, found.ends_b, np.flatnonzero(found.both), found.ends)),
                pa.array(groups if with_groups else [None] * len(part), pa.binary()).cast(pa.string()),
                pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in groups], pa.string()),
                pa.ListArray.from_arrays(begins, pa.array(pairs[each % width])), pa.ListArray.from_arrays(begins, pa.array(times.astype(np.int32))),
            ], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each linked ``pair`` of ids, the ``documents`` that hold it, and whether none is held by more among the
    pairs of its first id (``best``)."""
    pairs = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    pairs = pairs.withColumn("a", F.shiftright("pair", 32))
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    return pairs.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _usual(counts: DataFrame, limit: int) -> pa.Table:
    """The pairs held by the most documents, ``limit`` at most, ascending."""
    scale = F.floor(F.log2("documents"))
    sizes = sorted(map(tuple, counts.groupBy(scale).count().collect()), reverse=True)  # 64 rows at most
    fitting = [level for (level, _), total in zip(sizes, accumulate(n for _, n in sizes)) if total <= limit]
    return counts.filter(scale >= min(fitting, default=64)).toArrow().sort_by("pair")


def with_pair_counts(aligned: DataFrame, usual_pairs: int = USUAL_PAIRS) -> DataFrame:
    """``aligned`` (of ``align_documents``) with ``count_sum``, the sum over a row's links of the documents that hold
    the linked ids, and ``n_best``, its links whose ids are the first id's most usual pairing.

    Workers hold the ``usual_pairs`` most usual pairs; the others are joined.  ``links`` and ``times`` are dropped.
    """
    aligned = cut(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = cut(pair_counts(aligned))
    table = _usual(counts, usual_pairs)
    held = aligned.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "documents", "best")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = held.value
        for batch in batches:
            links, times = (batch.column(c).flatten().to_numpy() for c in ("links", "times"))
            row = np.repeat(np.arange(len(batch)), batch.column("links").value_lengths().to_numpy())
            at = np.searchsorted(pairs, links)
            known = at < len(pairs)
            known[known] = pairs[at[known]] == links[known]
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], row[known], times[known] * documents[at[known]])
            np.add.at(sums[1], row[known], times[known] * best[at[known]])
            begins = pa.array(np.searchsorted(row[~known], np.arange(len(batch) + 1)), pa.int32())
            rare = [pa.ListArray.from_arrays(begins, pa.array(x[~known])) for x in (links, times)]
            yield pa.record_batch([batch.column("row"), *map(pa.array, sums), *rare], ["row", "count_sum", "n_best", "links", "times"])

    sums = cut(aligned.select("row", "links", "times").mapInArrow(
        look_up, "row long, count_sum long, n_best long, links array<long>, times array<int>"))
    rare = sums.select("row", F.inline(F.arrays_zip(F.col("links").alias("pair"), "times"))).join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("documents")).alias("rare_sum"), F.sum(F.col("times") * F.col("best").cast("int")).alias("rare_best"))
    total = sums.select("row", "count_sum", "n_best").join(rare, "row", "left").select(
        "row", *((F.col(c) + F.coalesce(r, F.lit(0))).alias(c) for c, r in (("count_sum", "rare_sum"), ("n_best", "rare_best"))))
    return aligned.drop("links", "times").join(total, "row").drop("row")


def document_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies align in each of the folder's ``documents``.

    ``tokenizers``: folder with ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``, by default the one that ``TOKENIZER_DIR`` names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_documents(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(tokenizers, "byte_bpe_50k.json"),
                              os.path.join(tokenizers, "piece_bpe_32k.model"), with_groups=False)
    return with_pair_counts(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
