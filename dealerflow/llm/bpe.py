"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is cut into pieces by the vocabulary's pattern; each piece's bytes form a doubly linked
list of symbols.  A priority queue holds the merge ranks of neighbouring symbols; the lowest rank
merges first, the leftmost of equals before the others.  Entries whose symbols have merged with
others meanwhile are stale and skipped.  Decoding concatenates the tokens' strings.

Encoded words are kept in each Python worker, up to ``KEPT_PIECES``; the corpus is read once and
never shuffled.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.llm.words import slices

KEPT_PIECES = 1_000_000
#: Unicode white space, as the vocabulary's pattern means it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Stretches between which the pattern always cuts: a word with the space before it, or white space.
STRETCHES = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, the others for the characters from 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class BytePairs:
    """Encoder and decoder for the content of a tokenizer file (JSON with ``model`` and ``added_tokens``)."""

    def __init__(self, content: str) -> None:
        file = json.loads(content)
        self.symbols = byte_symbols()
        self.byte_of = {c: b for b, c in enumerate(self.symbols)}
        self.ids = file["model"]["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self.added = {t["content"]: t["id"] for t in file["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None
        self.strings = {i: bytes(self.byte_of[c] for c in s) for s, i in self.ids.items() if s not in self.added}
        self.strings |= {i: s.encode() for s, i in self.added.items()}
        self.kept: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: str) -> tuple[int, ...]:
        """Token ids of one piece."""
        symbols: list[str | None] = [self.symbols[b] for b in piece.encode()]
        n = len(symbols)
        before, after, rank_of = list(range(-1, n - 1)), list(range(1, n + 1)), self.ranks.get
        queue = [(rank, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of((a, b))) is not None]
        heapq.heapify(queue)
        while queue:
            _, left, a, b = heapq.heappop(queue)
            right = after[left]
            if symbols[left] != a or right >= n or symbols[right] != b:
                continue
            symbols[left], symbols[right] = a + b, None
            after[left] = follower = after[right]
            if follower < n:
                before[follower] = left
            for i, j in ((before[left], left), (left, follower)):
                if i >= 0 and j < n and (rank := rank_of((symbols[i], symbols[j]))) is not None:
                    heapq.heappush(queue, (rank, i, symbols[i], symbols[j]))
        return tuple(self.ids[s] for s in symbols if s is not None)

    def pieces(self, stretch: str) -> tuple[int, ...]:
        """Token ids of a stretch of text, kept for the next time unless it is long."""
        pieces = PIECES.findall(stretch)
        ids = self.merge(stretch) if len(pieces) == 1 else tuple(i for p in pieces for i in self.kept.get(p) or self.pieces(p))
        if len(stretch) < 64:
            if len(self.kept) >= KEPT_PIECES:
                self.kept.clear()
            self.kept[stretch] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """Token ids of ``text``; strings of added tokens become those tokens."""
        out: list[int] = []
        parts = self.split_added.split(text) if self.split_added and any(s in text for s in self.added) else [text]
        for k, part in enumerate(parts):
            if k % 2:
                out.append(self.added[part])
                continue
            for stretch in STRETCHES.findall(part):
                out += self.kept.get(stretch) or self.pieces(stretch)
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(1)
def loaded(content: str) -> BytePairs:
    """One encoder in each Python worker."""
    return BytePairs(content)


def _each_text(docs: DataFrame, tokenizer: str, schema: str, derive: Callable[[BytePairs, pa.RecordBatch], list]) -> DataFrame:
    """``docs`` through ``derive``, slice by slice.  The vocabulary file, of a few MB, goes to every worker."""
    with open(tokenizer, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            yield pa.record_batch(derive(loaded(content.value), part), names)

    return docs.mapInArrow(run, schema)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every row of ``docs`` (``doc_id``, ``text``); a null text counts as empty.

    ``tokenizer``: path of the tokenizer file on the machine that plans the job.
    """
    def derive(pairs: BytePairs, part: pa.RecordBatch) -> list:
        return [part.column("doc_id"), pa.array([pairs.encode(t or "") for t in part.column("text").to_pylist()], pa.list_(pa.int32()))]

    return _each_text(docs.select(F.col("doc_id").cast("long"), "text"), tokenizer, "doc_id long, token_ids array<int>", derive)


def tokens_and_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``encode_documents`` with ``text``, decoded from the ids."""
    def derive(pairs: BytePairs, part: pa.RecordBatch) -> list:
        ids = [pairs.encode(t or "") for t in part.column("text").to_pylist()]
        return [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(pairs.decode, ids), pa.string())]

    return _each_text(docs.select(F.col("doc_id").cast("long"), "text"), tokenizer, "doc_id long, token_ids array<int>, text string", derive)


def round_trips(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of every text's ids and of the text decoded from them.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256``.  Ids and texts stay in the task.
    """
    def derive(pairs: BytePairs, part: pa.RecordBatch) -> list:
        rows = []
        for text in part.column("text").to_pylist():
            ids = pairs.encode(text or "")
            digests = (hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), pairs.decode(ids)))
            rows.append((len(ids), *digests))
        return [part.column("doc_id"), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate((pa.int64(), pa.string(), pa.string())))]

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _each_text(docs.select(F.col("doc_id").cast("long"), "text"), tokenizer, schema, derive)


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of the folder's ``documents``, by default with the byte-level
    vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trips(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
