"""Words of whole text columns as 64-bit hashes, computed for many documents at once.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return.  A word's hash depends on its bytes alone, so equal words of different documents,
tasks and runs have equal hashes.  Everything works on the bytes of an Arrow column; no Python
object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(SPACES, np.uint8))
#: Every byte but A-Z, a-z and those of characters beyond ASCII.
NOT_LETTERS = ~np.isin(np.arange(256) | 32, np.arange(97, 123)) & (np.arange(256) < 128)
_EXACT = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` (uint64) with every input bit spread over all output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_power_tables = (_powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _power_tables
    if len(_power_tables[0]) < n:
        _power_tables = (_powers(_BASE, 2 * n), _powers(_INVERSE, 2 * n))
    return _power_tables


@dataclass
class Words:
    """Words of several documents, one after the other.

    Document ``i`` has the words ``first[i]:first[i + 1]``; word ``j`` has the bytes
    ``data[start[j]:end[j]]``.  Document ``i``'s text begins at ``begins[i]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray
    begins: np.ndarray

    @property
    def doc(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def joined(self, keep: np.ndarray | None = None) -> list[bytes]:
        """Each document's words, or those where ``keep`` is true, with one space between them."""
        start, end = (self.start, self.end) if keep is None else (self.start[keep], self.end[keep])
        behind = np.minimum(end + 1, self.begins[np.searchsorted(self.begins, start, "right")])  # with one space
        steps = np.zeros(len(self.data) + 1, np.int8)
        steps[start] += 1
        np.subtract.at(steps, behind, 1)
        wanted = np.cumsum(steps[:-1], dtype=np.int8) > 0
        text = np.where(_IS_SPACE[self.data], np.uint8(32), self.data)[wanted].tobytes()
        cuts = np.concatenate([[0], np.cumsum(wanted)])[self.begins].tolist()
        return [text[a:b].rstrip(b" ") for a, b in zip(cuts, cuts[1:])]

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``n`` consecutive words of one document, and the word each starts at."""
        size = len(self.hashes)
        if size < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        at = np.arange(size - n + 1)
        inside = at + n <= np.repeat(self.first[1:], np.diff(self.first))[: size - n + 1]
        return mixed(consecutive(self.hashes, n))[inside], at[inside]


def consecutive(x: np.ndarray, n: int) -> np.ndarray:
    """For each position, a hash of the ``n`` values of ``x`` from there on (doubling the length each step)."""
    out, length, power = x, 1, _BASE
    for bit in bin(n)[3:]:
        out = out[: len(out) - length] * np.uint64(power) + out[length:]
        length, power = 2 * length, power * power % (1 << 64)
        if bit == "1":
            out = out[:-1] * np.uint64(_BASE) + x[length:]
            length, power = length + 1, power * _BASE % (1 << 64)
    return out


def words_of(texts: pa.Array, fold_case: bool = False, separators: np.ndarray = _IS_SPACE) -> Words:
    """The words of a text column; a null text has none.

    ``fold_case`` hashes A-Z as a-z.  ``separators`` tells for each byte whether it ends words.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data, offsets)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    space = separators[data]
    opens, closes = edge[:-1].copy(), edge[1:].copy()
    opens[1:] |= space[:-1]
    closes[:-1] |= space[1:]
    start, end = np.flatnonzero(opens & ~space), np.flatnonzero(closes & ~space) + 1
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * up[: len(data)], out=sums[1:])
    return Words(mixed((sums[end] - sums[start]) * down[start]), np.searchsorted(start, offsets), start, end, data, offsets)


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of about ``limit`` bytes of text, or single rows where a text is longer."""
    ends = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    begin = 0
    while begin < len(ends):
        before = ends[begin - 1] if begin else 0
        stop = max(begin + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(begin, stop - begin)
        begin = stop
