"""Toxicity classifier: a convolutional network over hashed word embeddings.

A text's words (runs of letters, case ignored) are hashed into ``SLOTS`` embeddings.  Filters spanning one, two
and three neighbouring words slide over the whole text, and each hands on the strongest match that it
finds, so a few words decide wherever they stand in a long text.  A logistic unit turns the
matches into a probability.

The network learns from every labelled text, with numpy.  The texts are dealt to learners, which all start a pass from the same
weights; the mean of their changes makes the weights of the next pass.  A fifth of the texts is left out, and the weights that do
best on those are kept.  The same fifth sets a threshold for each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerflow.checkpoint import cut
from dealerflow.llm.words import NOT_LETTERS, slices, words_of

SLOTS = 1 << 16
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 16
#: Labelled texts of one learner, about.
LEARNER_TEXTS = 4_000
#: Groups of 64 bits that tell which documents may have a label.
MARKS = 1 << 20
#: Weights whose changes are averaged together.
PIECE = 1 << 13
BATCH = 4
MOST_PASSES = 12
#: Words of fewer labelled texts say nothing; else the network would learn single texts by heart.
MIN_TEXTS = 10
#: Passes without a clearly better result after which training ends, and the part by which such a result lowers the loss.
PATIENCE = 2
CLEARLY = 0.01
RATE = 0.1
#: Labelled texts of each kind that a language needs for a threshold of its own.
MIN_FOR_THRESHOLD = 20

Weights = dict[str, np.ndarray]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding of each word, text by text, and where each text's begin."""
    words = words_of(texts, True, NOT_LETTERS)
    return (1 + words.hashes % np.uint64(SLOTS - 1)).astype(np.uint16), words.first


def _spaced(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding of each word with gaps between the texts, where each text's begin and how many it has.

    Behind each text, and for a text without words, stands the embedding 0, which is always zero.
    """
    gap, counts = WIDTHS[-1], np.diff(first)
    places = gap * np.arange(len(counts))
    slots = np.zeros(len(words) + gap * len(counts), np.int64)
    slots[np.arange(len(words)) + np.repeat(places, counts)] = words
    return slots, first[:-1] + places, np.maximum(counts, 1)


def _matches(weights: Weights, slots: np.ndarray) -> list[np.ndarray]:
    """How well each filter of each width fits the words from each place on."""
    words, out = weights["embeddings"][slots], []
    for width in WIDTHS:
        fit = np.tile(weights[f"bias{width}"], (len(slots), 1))
        for step, filters in enumerate(weights[f"filters{width}"]):
            fit[: len(slots) - step] += words[step:] @ filters
        out.append(fit)
    return out


def _strongest(matches: list[np.ndarray], begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    edges = np.column_stack([begins, begins + counts]).ravel()
    return np.hstack([np.maximum.reduceat(fit, edges)[::2] for fit in matches])


def _probability(weights: Weights, strongest: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.maximum(strongest, 0) @ weights["output"] + weights["constant"], -30, 30)))


def probabilities(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic; null and empty texts get that of a text without matches."""
    return _scores(weights, *_spaced(*_words(texts)))


def _scores(weights: Weights, slots: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return _probability(weights, _strongest(_matches(weights, slots), begins, counts)).astype(np.float64)


def _start(random: np.random.Generator) -> Weights:
    weights = {"embeddings": random.normal(0, 0.02, (SLOTS, SIZE)), "output": random.normal(0, 0.1, FILTERS * len(WIDTHS)), "constant": np.full(1, -1.0)}
    weights["embeddings"][0] = 0
    for width in WIDTHS:
        weights[f"filters{width}"] = random.normal(0, (width * SIZE) ** -0.5, (width, SIZE, FILTERS))
        weights[f"bias{width}"] = np.zeros(FILTERS)
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _step(weights: Weights, seen: Weights, slots: np.ndarray, begins: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> None:
    """One update from a few texts; each weight's rate falls with the gradients it has seen."""
    def move(name: str, gradient: np.ndarray, at: np.ndarray | slice = slice(None)) -> None:
        seen[name][at] += gradient**2
        weights[name][at] -= RATE * gradient / np.sqrt(seen[name][at])

    matches = _matches(weights, slots)
    strongest = _strongest(matches, begins, counts)
    error = _probability(weights, strongest) - labels
    back = error[:, None] * weights["output"] * (strongest > 0)
    moved, gradients = [], []
    for k, width in enumerate(WIDTHS):
        part = slice(k * FILTERS, (k + 1) * FILTERS)
        place = np.array([b + matches[k][b : b + n].argmax(0) for b, n in zip(begins, counts)])
        filters = weights[f"filters{width}"].copy()
        change = np.zeros_like(filters)
        for step in range(width):
            here = slots[place + step]
            change[step] = np.einsum("tf,tfs->sf", back[:, part], weights["embeddings"][here])
            moved.append(here.ravel())
            gradients.append((back[:, part, None] * filters[step].T).reshape(-1, SIZE))
        move(f"filters{width}", change)
        move(f"bias{width}", back[:, part].sum(0))
    move("output", error @ np.maximum(strongest, 0))
    move("constant", error.sum(keepdims=True))
    own, at = np.unique(np.concatenate(moved), return_inverse=True)
    total = np.zeros((len(own), SIZE), np.float32)
    np.add.at(total, at, np.concatenate(gradients))
    move("embeddings", total[own > 0], own[own > 0])


def _flat(weights: Weights) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def _shaped(flat: np.ndarray, like: Weights) -> Weights:
    ends = np.cumsum([w.size for w in like.values()])
    return {name: part.reshape(w.shape).copy() for (name, w), part in zip(like.items(), np.split(flat, ends[:-1]))}


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``learner``, ``order`` and ``label`` of each text with the embeddings of its words."""
    for part in (p for batch in batches for p in slices(batch)):
        words, first = _words(part.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(words.view(np.int16)))
        yield part.select(["learner", "order", "label"]).append_column("words", lists)


def _by_learner(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """The texts of each learner, from rows sorted by ``learner``."""
    held, now = [], None
    for batch in batches:
        learners = batch.column("learner").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(learners)) + 1), len(learners)] if len(learners) else []
        for a, b in zip(edges, edges[1:]):
            if held and learners[a] != now:
                yield now, pa.Table.from_batches(held)
                held = []
            now = int(learners[a])
            held.append(batch.slice(a, b - a))
    if held:
        yield now, pa.Table.from_batches(held)


def _batches(texts: pa.Table, size: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Spaced embeddings and labels of every ``size`` texts."""
    texts = texts.combine_chunks()
    out = []
    for part in (texts.slice(i, size).combine_chunks() for i in range(0, len(texts), size)):
        words = part["words"].chunk(0)
        first = words.offsets.to_numpy().astype(np.int64)
        values = words.flatten().to_numpy(zero_copy_only=False).astype(np.int16).view(np.uint16)
        out.append((*_spaced(values, first - first[0]), part["label"].to_numpy().astype(np.float32)))
    return out


def _learn(texts: pa.Table, weights: Weights, seen: Weights, rare: np.ndarray, random: np.random.Generator) -> tuple[float, int]:
    """One pass over a learner's texts, which changes ``weights`` and ``seen``.

    Returns the loss that the weights had before on the texts left out, and the number of these.
    """
    left_out = _left_out(texts["order"].to_numpy())
    loss = 0.0
    for *spaced, labels in _batches(texts.filter(pa.array(left_out)), 64):
        p = _scores(weights, *spaced)
        loss -= np.log(np.clip(np.where(labels == 1, p, 1 - p), 1e-6, None)).sum(dtype=np.float64)
    batches = _batches(texts.filter(pa.array(~left_out)), BATCH)
    for i in random.permutation(len(batches)):
        slots, *others = batches[i]
        _step(weights, seen, np.where(rare[slots], 0, slots), *others)
    return float(loss), int(left_out.sum())


def _mean_change(table: pa.Table) -> pa.Table:
    """The mean change of each weight of a piece over the learners that changed it."""
    table = table.sort_by("learner")
    total, moved = np.zeros(1), np.zeros(1)
    for change, learners in zip(table["change"], table["moved"]):
        total, moved = total + np.frombuffer(change.as_buffer(), np.float32), moved + np.frombuffer(learners.as_buffer(), np.int32)
    mean = (total / np.maximum(moved, 1)).astype(np.float32)
    return pa.table({"piece": table["piece"][:1], "change": pa.array([mean.tobytes()], pa.binary()),
                     "loss": [sum(table["loss"].to_pylist())], "tested": [sum(table["tested"].to_pylist())]})


def _pass(texts: DataFrame, weights: Weights, seen: Weights, rare: np.ndarray, number: int) -> tuple[Weights, Weights, float]:
    """Weights and seen gradients after all learners' pass, and the mean loss before it on the texts left out."""
    held = texts.sparkSession.sparkContext.broadcast((weights, seen, rare))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = np.concatenate([_flat(w) for w in held.value[:2]])
        total, moved = np.zeros(len(before)), np.zeros(len(before), np.int32)
        learner, losses, texts_tested = None, 0.0, 0
        for learner, own in _by_learner(batches):
            now = [{name: w.copy() for name, w in part.items()} for part in held.value[:2]]
            loss, tested = _learn(own.sort_by("order"), *now, held.value[2], np.random.default_rng((1, number, learner)))
            change = np.concatenate([_flat(w) for w in now]) - before
            total, moved, losses, texts_tested = total + change, moved + (change != 0), losses + loss, texts_tested + tested
        if learner is None:
            return
        pieces = [[x[i : i + PIECE].tobytes() for i in range(0, len(x), PIECE)] for x in (total.astype(np.float32), moved)]
        n = len(pieces[0])
        yield pa.record_batch([pa.array(range(n), pa.int32()), pa.array([learner] * n, pa.int32()), *(pa.array(p, pa.binary()) for p in pieces),
                               pa.array([losses] * n), pa.array([texts_tested] * n, pa.int64())], ["piece", "learner", "change", "moved", "loss", "tested"])

    changes = texts.mapInArrow(learn, "piece int, learner int, change binary, moved binary, loss double, tested long")
    rows = changes.groupBy("piece").applyInArrow(_mean_change, "piece int, change binary, loss double, tested long").collect()  # 4 MB
    held.unpersist()
    change = np.concatenate([np.frombuffer(r.change, np.float32) for r in sorted(rows, key=lambda r: r.piece)])
    now = np.split(np.concatenate([_flat(weights), _flat(seen)]) + change, 2)
    return _shaped(now[0], weights), _shaped(now[1], seen), rows[0].loss / max(rows[0].tested, 1)


def _left_out(order):
    """The fifth of the labelled texts that training only looks at."""
    return order % 5 == 0


def train(labelled: DataFrame) -> Weights:
    """Weights learnt from all of ``labelled`` (of ``labelled_sample``).  Without any, no text counts as toxic."""
    weights = _start(np.random.default_rng(1))
    learners = -(-labelled.count() // LEARNER_TEXTS)
    if not learners:
        return {**weights, "constant": np.full(1, -30, np.float32), "output": np.zeros(FILTERS * len(WIDTHS), np.float32)}
    dealt = labelled.select(F.pmod(F.xxhash64("order"), F.lit(learners)).cast("int").alias("learner"), "order", "label", "text")
    spelled = dealt.mapInArrow(_spelled, "learner int, order long, label int, words array<short>")
    tasks = min(learners, labelled.sparkSession.sparkContext.defaultParallelism)  # each hands on one change for all its learners
    texts = spelled.repartition(tasks, "learner").sortWithinPartitions("learner").persist(StorageLevel.DISK_ONLY)
    known = texts.filter(~_left_out(F.col("order"))).select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    rare = np.ones(SLOTS, bool)
    rare[[r.word % SLOTS for r in known.filter(F.col("count") >= MIN_TEXTS).collect()]] = False  # SLOTS rows at most
    weights["embeddings"][rare] = 0
    seen = {name: np.full_like(w, 1e-4) for name, w in weights.items()}
    best, lowest, since = weights, np.inf, 0
    for number in range(MOST_PASSES + 1):
        after, seen, loss = _pass(texts, weights, seen, rare, number)
        if number:
            since = 0 if loss < lowest * (1 - CLEARLY) else since + 1
            if loss < lowest:
                best, lowest = weights, loss
            if since == PATIENCE:
                break
        weights = after
    texts.unpersist()
    return best


def _likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of the rows whose ``doc_id`` isn't in ``ids``, so that their texts needn't be shuffled for a join."""
    bit = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(64 * MARKS))
    marks = ids.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("mark")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
    marked = docs.withColumn("bit", bit).withColumn("mark", F.expr("bit div 64")).join(F.broadcast(marks), "mark")  # MARKS rows at most
    return marked.filter("getbit(bits, int(bit % 64)) = 1").select(*docs.columns)


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> DataFrame:
    """``doc_id``, ``text``, ``lang``, ``label`` and ``order`` (a hash) of every labelled document.

    ``usable`` limits which ``doc_id`` may be learnt from.  Ids with several labels get the greatest.
    """
    ids = labels.filter("toxic in (0, 1) and doc_id is not null")
    ids = (ids if usable is None else ids.filter(usable)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    ids = cut(ids.withColumn("order", F.xxhash64("doc_id")))
    return _likely(docs.select("doc_id", "text", "lang"), ids).join(ids, "doc_id")


def score_toxicity(docs: DataFrame, weights: Weights) -> DataFrame:
    """``docs`` with ``score``, the probability that ``text`` is toxic, in place of ``text``."""
    held = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.drop("score")
    others = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch)):
            yield part.select(others).append_column("score", pa.array(probabilities(held.value, part.column("text"))))

    return docs.mapInArrow(score, docs.drop("text").withColumn("score", F.lit(0.0)).schema)


def language_thresholds(labelled: DataFrame, weights: Weights) -> DataFrame:
    """For each ``lang`` the score from which on texts count as toxic (``threshold``).

    It is the one with the best balance of precision and recall (F1) on the labelled texts that training left out.
    Languages with fewer than ``MIN_FOR_THRESHOLD`` of either label among them have none.
    """
    tested = score_toxicity(labelled.filter(_left_out(F.col("order"))).select("lang", "label", "text"), weights)
    counts = tested.groupBy("lang", "score").agg(F.sum("label").alias("label"), F.count("*").alias("texts"))
    above = Window.partitionBy("lang").orderBy(F.desc("score"))
    toxic = F.sum("label").over(Window.partitionBy("lang"))
    ranked = counts.select("lang", "score", toxic.alias("toxic"), F.sum("texts").over(Window.partitionBy("lang")).alias("n"), (
        2 * F.sum("label").over(above) / (F.sum("texts").over(above) + toxic)).alias("f1"))
    enough = ranked.filter((F.col("toxic") >= MIN_FOR_THRESHOLD) & (F.col("n") - F.col("toxic") >= MIN_FOR_THRESHOLD))
    return enough.groupBy("lang").agg(F.max_by("score", F.struct("f1", "score")).alias("threshold"))


def flag_toxic(docs: DataFrame, weights: Weights, thresholds: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` and ``toxic`` of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``toxic`` tells whether the score reaches its language's threshold, or 0.5 where there is none.
    """
    scored = score_toxicity(docs.select(F.col("doc_id").cast("long"), "text", "lang"), weights)
    reached = F.col("score") >= F.coalesce("threshold", F.lit(0.5))
    return scored.join(F.broadcast(thresholds), "lang", "left").select("doc_id", "score", reached.alias("toxic"))  # a row for each language


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all ``documents``, learnt from ``labels`` outside the held-out fifth.

    ``predicted`` tells whether the score is 0.5 or more, whatever the language, and ``toxic`` whether it reaches the language's threshold.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labelled = cut(labelled_sample(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~_held_out(F.col("doc_id"))))
    weights = train(labelled)
    return flag_toxic(docs, weights, language_thresholds(labelled, weights)).select(
        "doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic")
