"""Language-model scores by logistic mixing of context models, and a word-frequency baseline.

Every byte is a path through a binary code tree in which frequent bytes lie near the root.  For each
branch, several predictors, one for each number of preceding bytes up to ``ORDERS``, look up how
often training texts went either way in their context.  A gate, the branch's depth, picks the
weights that combine the predictors' log-odds.  The sum over all branches is the text's length in bits.

A byte and the ``ORDERS`` bytes before it decide its probability, so a table with a row for each distinct
combination (key) holds the whole model and grows with the texts.  Keys that share the three nearest
bytes, 65,536 at most, lie in one row of ``contexts``, where all counts of the longer contexts
can be summed up; the counts of shorter contexts go to every task.

The weights minimize the training texts' length, by Newton's method.  Each byte is predicted from
counts that leave it out, as unseen texts are.

The ``FREQUENT_KEYS`` most common keys and the ``FREQUENT`` most common words go to every task; all
others meet their probabilities and counts in a join.  The baseline adds the smoothed log-frequencies of words.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut
from dealerflow.llm.words import slices, words_of

ORDERS = 4
SHARED = 3  # bytes before the last that all keys of a row of contexts share
FREQUENT, FREQUENT_KEYS = 100_000, 1 << 20
GATES = 16
FIRST_WEIGHT, PULL = 0.3, 10.0
MOST_STEPS, CLOSE = 12, 1e-3
_END = np.uint64(1)  # the token that ends each text
_TOKENS_HELD = _KEYS_HELD = 2_000_000
_KEYS_AT_ONCE = 1 << 17
BATCH_BYTES = 2 << 20


class ByteCode:
    """Prefix code of the 256 bytes from their counts: for each byte, the branches it takes."""

    def __init__(self, counts: np.ndarray) -> None:
        queue = [(int(n) + 1, b, (b,)) for b, n in enumerate(counts)]
        heapq.heapify(queue)
        steps: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        for node in range(256, 511):
            (n, _, zeros), (m, _, ones) = heapq.heappop(queue), heapq.heappop(queue)
            for bit, side in enumerate((zeros, ones)):
                for b in side:
                    steps[b].append((node - 256, bit))
            heapq.heappush(queue, (n + m, node, zeros + ones))
        paths = [s[::-1] for s in steps]
        self.length = np.array([len(p) for p in paths])
        self.first = np.concatenate([[0], np.cumsum(self.length)[:-1]])
        self.node = np.array([node for p in paths for node, _ in p], np.int64)
        self.bit = np.array([bit for p in paths for _, bit in p], np.int8)
        self.gate = np.array([min(d, GATES - 1) for p in paths for d in range(len(p))])

    def branches(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The branches of each key's last byte: positions in the code tables, and the number of the key."""
        byte = keys & 255
        length = self.length[byte]
        key = np.repeat(np.arange(len(keys)), length)
        return np.arange(len(key)) + np.repeat(self.first[byte] - np.cumsum(length) + length, length), key


def byte_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of up to 2**24 texts; then, for each key and text that has it: key's number, text, times.

    A key is a byte with the ``ORDERS`` bytes before it, the nearest first.
    """
    texts = column.fill_null("").cast(pa.large_binary())
    begins = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[begins[0] : begins[-1]].astype(np.uint64)
    begins = begins - begins[0]
    keys, length = data << np.uint64(24), np.diff(begins)
    for back in range(1, ORDERS + 1):
        before = np.concatenate([np.zeros(min(back, len(data)), np.uint64), data[:-back]])
        for k in range(back):  # what lies before a text's start counts as zero
            before[begins[:-1][length > k] + k] = 0
        keys |= before << np.uint64(24 + 8 * back)
    keys |= np.repeat(np.arange(len(texts), dtype=np.uint64), length)
    keys.sort()
    runs = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    key, text = keys[runs] >> np.uint64(24), (keys[runs] & np.uint64((1 << 24) - 1)).astype(np.int64)
    new = np.diff(key, prepend=~key[:1]) != 0
    return key[new].astype(np.int64), np.cumsum(new) - 1, text, np.diff(runs, append=len(keys))


def _sides(slots: np.ndarray, bit: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct slots (a context and a node), the number of each given slot, and how often each went either way."""
    distinct, number = np.unique(slots, return_inverse=True)
    return distinct, number, np.bincount(2 * number + bit, n, 2 * len(distinct)).reshape(-1, 2)


def _looked_up(table: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each of ``wanted`` is in the sorted ``table``, and its value or else zero."""
    out = np.zeros((len(wanted), *values.shape[1:]))
    if not len(table):
        return np.zeros(len(wanted), bool), out
    place = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    known = table[place] == wanted
    out[known] = values[place[known]]
    return known, out


class Mixer:
    """Combines the log-odds of all orders; ``keys`` and ``n`` are the counts of all contexts shorter than ``SHARED``."""

    def __init__(self, code: ByteCode, keys: np.ndarray, n: np.ndarray) -> None:
        self.code, self.weights = code, np.full((ORDERS, GATES), FIRST_WEIGHT)
        at, key = code.branches(keys)
        self.short = []
        for order in range(1, SHARED):
            slots, _, both = _sides(self._slots(keys, order, at, key), code.bit[at], n[key])
            self.short.append((slots, both))

    def _slots(self, keys: np.ndarray, order: int, at: np.ndarray, key: np.ndarray) -> np.ndarray:
        return ((keys >> 8) & ((1 << 8 * order) - 1))[key] << 8 | self.code.node[at]

    def _likely(self, keys: np.ndarray, n: np.ndarray, without: int) -> tuple[np.ndarray, ...]:
        """Each branch's log-odds by order, gate, key, bit and probability of a 1.

        ``keys`` are whole rows of contexts, ``n`` their counts.  ``without`` occurrences of the key itself don't count.
        """
        at, key = self.code.branches(keys)
        bit, gate, many = self.code.bit[at], self.code.gate[at], n[key]
        x = np.empty((ORDERS, len(at)))
        for order in range(1, ORDERS + 1):
            slots = self._slots(keys, order, at, key)
            if order < SHARED:
                _, both = _looked_up(*self.short[order - 1], slots)
            else:
                _, number, sums = _sides(slots, bit, many)
                both = sums[number]
            both[np.arange(len(at)), bit] -= np.minimum(many, without)
            x[order - 1] = np.log((both[:, 1] + 0.4) / (both[:, 0] + 0.4))
        mixed = np.clip((x * self.weights[:, gate]).sum(0), -15, 15)
        return x, gate, key, bit, 1 / (1 + np.exp(-mixed))

    def slopes(self, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        """First and second derivatives of the keys' log-probability by the weights, for each gate."""
        x, gate, key, bit, likely = self._likely(keys, n, 1)
        error, bend = n[key] * (bit - likely), n[key] * likely * (1 - likely)
        return np.stack([np.bincount(gate, v, GATES) for v in [*(error * one for one in x), *(bend * one * other for one in x for other in x)]])

    def log10(self, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Log10 probability of each key's last byte after the others."""
        *_, key, bit, likely = self._likely(keys, n, 0)
        return np.bincount(key, np.log10(np.where(bit, likely, 1 - likely)), len(keys))


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (part for batch in batches for part in slices(batch, limit=BATCH_BYTES))


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of tokens (``byte`` false) and of bytes, from time to time."""
    def counted(tokens: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(tokens), return_counts=True)
        return pa.record_batch([pa.array(np.zeros(len(keys), bool)), pa.array(keys.view(np.int64)), pa.array(n)], ["byte", "key", "n"])

    tokens, held, histogram = [], 0, np.zeros(256, np.int64)
    for part in (p for batch in batches for p in slices(batch)):
        words = words_of(part.column("text"), fold_case=True)
        tokens += [words.hashes, np.full(len(part), _END)]
        held += len(words.hashes) + len(part)
        histogram += np.bincount(words.data, minlength=256)
        if held > _TOKENS_HELD:
            yield counted(tokens)
            tokens, held = [], 0
    if tokens:
        yield counted(tokens)
    yield pa.record_batch([pa.array(np.ones(256, bool)), pa.array(np.arange(256)), pa.array(histogram)], ["byte", "key", "n"])


def _key_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each key occurs in all texts (``times``) and in those to learn from (``n``), from time to time."""
    held: list[tuple[np.ndarray, ...]] = []

    def merged() -> tuple[np.ndarray, ...]:
        keys, number = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
        return keys, *(np.bincount(number, np.concatenate([h[k] for h in held]), len(keys)).astype(np.int64) for k in (1, 2))

    for part in _batches(batches):
        keys, number, text, times = byte_keys(part.column("text"))
        learn = part.column("learn").to_numpy(zero_copy_only=False)
        held.append((keys, np.bincount(number, times, len(keys)), np.bincount(number, times * learn[text], len(keys))))
        if sum(len(h[0]) for h in held) > _KEYS_HELD:
            held = [merged()]
            if len(held[0][0]) > _KEYS_HELD // 2:
                yield pa.record_batch([*map(pa.array, held[0])], ["key", "times", "n"])
                held = []
    if held:
        yield pa.record_batch([*map(pa.array, merged())], ["key", "times", "n"])


def _rows_of_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Keys, times and counts of whole rows of contexts, about ``_KEYS_AT_ONCE`` together."""
    for batch in batches:
        rows = batch.column("keys")
        ends, begin = np.cumsum(rows.value_lengths().to_numpy()), 0
        while begin < len(rows):
            stop = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + _KEYS_AT_ONCE, "right")))
            found = rows.slice(begin, stop - begin).flatten()
            yield tuple(column.to_numpy(zero_copy_only=False) for column in found.flatten())
            begin = stop


def _mixer(contexts: DataFrame, code: ByteCode) -> Mixer:
    """The mixer with the weights that suit the training texts best."""
    def shorter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _, n in _rows_of_keys(batches):
            short, number = np.unique(keys[n > 0] & ((1 << 8 * SHARED) - 1), return_inverse=True)
            yield pa.record_batch([pa.array(short), pa.array(np.bincount(number, n[n > 0], len(short)))], ["key", "n"])

    short = contexts.mapInArrow(shorter, "key long, n double").groupBy("key").agg(F.sum("n").alias("n")).toArrow()  # at most 2**24 rows
    mixer = Mixer(code, short["key"].to_numpy(), short["n"].to_numpy())
    for _ in range(MOST_STEPS):
        held = contexts.sparkSession.sparkContext.broadcast(mixer)

        def slopes(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            total = sum((held.value.slopes(keys, n) for keys, _, n in _rows_of_keys(batches)), np.zeros((ORDERS + ORDERS**2, GATES))).ravel()
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["at", "slope"])

        total = np.zeros((ORDERS + ORDERS**2) * GATES)
        for row in contexts.mapInArrow(slopes, "at long, slope double").groupBy("at").agg(F.sum("slope").alias("slope")).collect():
            total[row["at"]] = row.slope
        total = total.reshape(-1, GATES)
        first = total[:ORDERS] - PULL * (mixer.weights - FIRST_WEIGHT)
        second = total[ORDERS:].T.reshape(GATES, ORDERS, ORDERS) + PULL * np.eye(ORDERS)
        step = np.linalg.solve(second, first.T[:, :, None])[:, :, 0].T
        mixer.weights = mixer.weights + np.clip(step, -0.5, 0.5)
        if np.abs(step).max() < CLOSE:
            break
    return mixer


def _key_scores(docs: DataFrame, learn: Column, code: ByteCode) -> DataFrame:
    """Every key of ``docs`` with its log10 probability and the magnitude of its frequency."""
    texts = docs.select("text", F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = texts.mapInArrow(_key_counts, "key long, times long, n long").groupBy("key").agg(F.sum("times").alias("times"), F.sum("n").alias("n"))
    nearest = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    contexts = cut(counts.groupBy(nearest.alias("nearest")).agg(F.collect_list(F.struct("key", "times", "n")).alias("keys")).select("keys"))
    held = docs.sparkSession.sparkContext.broadcast(_mixer(contexts, code))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, times, n in _rows_of_keys(batches):
            yield pa.record_batch([pa.array(keys), pa.array(held.value.log10(keys, n)), pa.array((8 * np.log2(times)).astype(np.int64))], ["key", "log10", "size"])

    return cut(contexts.mapInArrow(score, "key long, log10 double, size long"))


def _least_size(keys: DataFrame) -> int:
    """The least magnitude from which on there are no more than ``FREQUENT_KEYS`` keys."""
    least, many = 8 * 64, 0
    for row in keys.groupBy("size").agg(F.count("*").alias("n")).orderBy(F.desc("size")).collect():
        many += row.n
        if many > FREQUENT_KEYS:
            break
        least = row.size
    return least


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Language-model scores of every row of ``docs`` (``doc_id``, ``text``), learnt from the rows where ``learn`` is true.

    Returns ``doc_id``, ``n_tokens`` (words, A-Z as a-z, and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (sum of log10 of (count + 1) / (tokens + distinct tokens + 1)),
    ``score`` (the mixed model's log10 probability of the text's bytes), ``n_bytes`` and ``bits_per_byte``
    (the same probability as code length, 0 for an empty text).  A null text counts as empty.
    """
    spark = docs.sparkSession
    training = docs.filter(learn).select("text")
    counts = cut(training.mapInArrow(_token_counts, "byte boolean, key long, n long").groupBy("byte", "key").agg(F.sum("n").alias("n")))
    histogram = np.zeros(256, np.int64)
    for row in counts.filter("byte").collect():
        histogram[row.key] = row.n
    tokens = counts.filter("not byte").select(F.col("key").alias("token"), "n")
    total, distinct = tokens.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = tokens.orderBy(F.desc("n"), "token").limit(FREQUENT).toArrow()
    order = np.argsort(top["token"].to_numpy())
    code = ByteCode(histogram)
    keys = _key_scores(docs, learn, code)
    least = _least_size(keys)
    common = keys.filter(F.col("size") >= least).select("key", "log10").toArrow().sort_by("key")
    held = spark.sparkContext.broadcast((common["key"].to_numpy(), common["log10"].to_numpy(), top["token"].to_numpy()[order], top["n"].to_numpy()[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, likely, frequent, n = held.value
        for part in _batches(batches):
            words = words_of(part.column("text"), fold_case=True)
            own, number, text, many = byte_keys(part.column("text"))
            known, log10 = _looked_up(common, likely, own)
            scores = np.bincount(text, log10[number] * many, len(part))
            left = np.flatnonzero(~known[number])
            left = left[np.argsort(text[left], kind="stable")]
            ends = pa.array(np.searchsorted(text[left], np.arange(len(part) + 1)).astype(np.int32))
            rare_keys = [pa.ListArray.from_arrays(ends, pa.array(x[left])) for x in (own[number], many)]
            rows = []
            for log10, a, b in zip(scores.tolist(), words.first.tolist(), words.first[1:].tolist()):
                own = np.append(words.hashes[a:b], _END).view(np.int64)
                place = np.minimum(np.searchsorted(frequent, own), max(len(frequent) - 1, 0))
                known = frequent[place] == own if len(frequent) else np.zeros(len(own), bool)
                rare, times = np.unique(own[~known], return_counts=True)
                rows.append((len(own), int(known.sum()), float(np.log10(n[place[known]] + 1.0).sum()), log10, rare, times))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.record_batch([part.column("doc_id"), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)), *rare_keys, pa.array(np.bincount(text, many, len(part)).astype(np.int64))], names)

    schema = "doc_id long, n_tokens long, n_known long, base double, score double, rare array<long>, times array<long>, rare_keys array<long>, key_times array<long>, n_bytes long"
    names = [column.split()[0] for column in schema.split(", ")]
    scored = cut(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id()))
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("token"), F.col("x.times").alias("times"))
    rare_keys = scored.select("row", F.explode(F.arrays_zip("rare_keys", "key_times")).alias("x")).select("row", F.col("x.rare_keys").alias("key"), F.col("x.key_times").alias("times"))
    more_score = rare_keys.join(keys.filter(F.col("size") < least), "key").groupBy("row").agg(F.sum(F.col("times") * F.col("log10")).alias("more_score"))
    rest = rare.join(tokens, "token").groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_base"))
    share = F.log10(F.lit(float(total + distinct + 1)))
    return scored.join(rest, "row", "left").join(more_score, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("n_tokens") * share).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"), "n_bytes",
    ).withColumn("bits_per_byte", F.when(F.col("n_bytes") > 0, F.col("score") * -math.log2(10) / F.col("n_bytes")).otherwise(0.0))


def _fold(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 7


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the folder's ``documents``, learnt from all but the held-out seventh."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(_fold(F.col("doc_id")) == 2, F.lit(False))
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "n_bytes", "bits_per_byte")
