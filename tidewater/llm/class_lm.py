"""Class-based bigram language model: exchange clustering of words, then smoothed scores.

A word's probability is that of its class after the previous word's class, times its share of the
class. The most frequent words are put into classes by exchange: in each round a word moves to the
class under which its neighbours are likeliest. Every other word of the corpus then joins the class
that suits its own neighbours best, however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import store
from tidewater.llm.words import hash_words

END = np.int64(0x454E44)  # the token after a text's last word
HEAD_WORDS = 1 << 18      # most frequent words, whose counts go to every task (about 4 MB)
EXCHANGE_WORDS = 1 << 13  # of these, the words whose exchange forms the classes
CLASSES = 64
ROUNDS = 4
PRIOR = 5.0               # weight of a class's overall share in its transitions


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text with END after each, and the texts' bounds."""
    words, first = hash_words(texts)
    n = np.diff(first)
    bounds = first + np.arange(len(first))
    out = np.full(len(words) + len(n), END)
    out[np.arange(len(words)) + np.repeat(np.arange(len(n)), n)] = words.view(np.int64)
    return out, bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word, n = np.unique(tokens(batch["text"])[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], names=["word", "n"])


class Lookup:
    """Number of each word among the most frequent ones, by count; -1 for others."""

    def __init__(self, head: np.ndarray):
        self.order = np.argsort(head)
        self.sorted = head[self.order]

    def __call__(self, words: np.ndarray) -> np.ndarray:
        if not len(self.sorted):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.sorted, words), len(self.sorted) - 1)
        return np.where(self.sorted[at] == words, self.order[at], -1)


def _head(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words and their counts, HEAD_WORDS at most, by falling count.

    A table of how many words have each count gives the least count that fits, so no sort is needed.
    """
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toArrow()
    order = np.argsort(-sizes["n"].to_numpy())
    fits = np.cumsum(sizes["words"].to_numpy()[order]) <= HEAD_WORDS
    least = int(sizes["n"].to_numpy()[order][fits].min()) if fits.any() else np.iinfo(np.int64).max
    head = counts.where(F.col("n") >= least).toArrow()
    words, n = head["word"].to_numpy(), head["n"].to_numpy()
    order = np.lexsort((words, -n))
    return words[order], n[order].astype(np.float64)


def _previous(numbers: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """The number before each token; a text's first token follows an end."""
    before = np.roll(numbers, 1)
    before[bounds[:-1]] = end
    return before


def _count_pairs(lookup: Lookup, m: int, end: int):
    """Neighbouring words by number; all beyond the first ``m`` count as number ``m``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = tokens(batch["text"])
            if not len(words):
                continue
            at = lookup(words)
            at[(at < 0) | (at >= m)] = m
            pair, n = np.unique(_previous(at, bounds, end) * (m + 1) + at, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair // (m + 1)), pa.array(pair % (m + 1)), pa.array(n)],
                                             names=["a", "b", "n"])
    return run


def _neighbour_classes(classes: np.ndarray):
    """How often each word stands before (side 0) and after (side 1) each class."""
    c = int(classes.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * len(classes) * c)
        for batch in batches:
            a, b, n = (batch[k].to_numpy(zero_copy_only=False) for k in ("a", "b", "n"))
            total += np.bincount(a * c + classes[b], n, len(total))
            total += np.bincount((len(classes) + b) * c + classes[a], n, len(total))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell].astype(np.int64))], names=["cell", "n"])
    return run


def _context(pairs: DataFrame, classes: np.ndarray) -> np.ndarray:
    """[side, word, class] counts; their size is set by the model's parameters, not by the corpus."""
    rows = (pairs.mapInArrow(_neighbour_classes(classes), "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(2 * len(classes) * (int(classes.max()) + 1))
    out[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return out.reshape(2, len(classes), -1)


def _class_pairs(after: np.ndarray, classes: np.ndarray) -> np.ndarray:
    out = np.zeros((after.shape[1],) * 2)
    np.add.at(out, classes, after)
    return out


def _gains(table: np.ndarray) -> np.ndarray:
    """[neighbour's class, own class] log likelihoods, for neighbours after a word, then before it."""
    total = np.log(np.maximum(table.sum(axis=0), 1))
    log = np.log(table + 0.1) - total[:, None]
    return np.vstack([log.T, log - total[None, :]])


def exchange(pairs: DataFrame, m: int, end: int, n_classes: int = CLASSES, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Class of each word number, and counts of neighbouring classes.

    The last two classes are fixed: words not placed yet, and the end of a text. Half of the words move in each
    round, so that neighbours don't swap places forever.
    """
    classes = np.arange(m + 1) % n_classes
    classes[m], classes[end] = n_classes, n_classes + 1
    free = classes < n_classes
    for r in range(rounds):
        after, before = _context(pairs, classes)
        table = _class_pairs(after, classes)
        gain = np.hstack([after, before]) @ _gains(table)
        move = free & (np.arange(m + 1) % 2 == r % 2)
        classes = np.where(move, gain[:, :n_classes].argmax(axis=1), classes)
    return classes, _class_pairs(_context(pairs, classes)[0], classes)


def _neighbours(lookup: Lookup, m: int, end: int, classes: np.ndarray):
    """(word, cell) for each neighbour of each word beyond the first ``m``; cells are rows of :func:`_gains`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = tokens(batch["text"])
            at = lookup(words)
            of = classes[np.where((at < 0) | (at >= m), m, at)]
            rare = np.flatnonzero((at < 0) | (at >= m))
            rare = rare[words[rare] != END]
            cells = np.concatenate([of[rare + 1], int(classes.max()) + 1 + _previous(of, bounds, classes[end])[rare]])
            yield pa.RecordBatch.from_arrays([pa.array(np.tile(words[rare], 2)), pa.array(cells)], names=["word", "cell"])
    return run


def _place(gains: np.ndarray, n_classes: int):
    """The class under which each word's neighbours are likeliest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = batch["cells"].flatten()
                first = np.concatenate([[0], np.cumsum(batch["cells"].value_lengths().to_numpy())])[:-1]
                each = gains[cells.field("cell").to_numpy(), :n_classes] * cells.field("n").to_numpy()[:, None]
                yield pa.RecordBatch.from_arrays([batch["word"], pa.array(np.add.reduceat(each, first).argmax(axis=1))],
                                                 names=["word", "class"])
    return run


def _classed(lookup: Lookup, counts: np.ndarray, classes: np.ndarray):
    """Classes of each text's words; words beyond the most frequent are -1 and listed, for a join."""
    logs, base = np.append(np.log10(np.maximum(counts, 1)), 0.0), np.append(np.log10(counts + 0.5), 0.0)
    classes = np.append(classes, -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = tokens(batch["text"])
            if not len(words):
                continue
            at = lookup(words)
            rare = at < 0
            sums = [np.add.reduceat(x, bounds[:-1]) for x in (logs[at], base[at], (~rare).astype(np.int64))]
            cuts = np.concatenate([[0], np.cumsum(rare)])[bounds].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(classes[at].astype(np.int32))),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(words[rare]))],
                names=["doc_id", "held_out", "logs", "base", "known", "classes", "rare"])
    return run


def _sequence(classes: pa.Scalar, placed: pa.Scalar, unseen: int) -> np.ndarray:
    """A text's classes with those of its rare words filled in."""
    of = classes.values.to_numpy().astype(np.int64)
    rare = np.full((of < 0).sum(), unseen)
    if placed.is_valid:
        rare[placed.values.field("at").to_numpy()] = placed.values.field("class").to_numpy()
    of[of < 0] = rare
    return of


def _transitions(c: int):
    """Counts of neighbouring classes in whole texts; a text follows an end, the last class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(c * c, np.int64)
        for batch in batches:
            for row in zip(batch["classes"], batch["placed"]):
                of = _sequence(*row, c - 2)
                total += np.bincount(np.append(c - 1, of[:-1]) * c + of, minlength=c * c)
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], names=["cell", "n"])
    return run


def _score(table: np.ndarray):
    """Sum over each text's known words of the log10 share of the word's class per word in it."""
    c, size, before = len(table), table.sum(axis=0), table.sum(axis=1)
    step = np.log10((table + PRIOR * (size / max(size.sum(), 1))[None, :] + 1e-12) / (before + PRIOR)[:, None])
    step -= np.log10(np.maximum(size, 1))[None, :]
    step[:, c - 2] = 0  # unseen words have a share of their own

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = []
            for row in zip(batch["classes"], batch["placed"]):
                of = _sequence(*row, c - 2)
                steps.append(step[np.append(c - 1, of[:-1]), of].sum())
            yield pa.RecordBatch.from_arrays(
                [*(batch[k] for k in ("doc_id", "held_out", "n_tokens", "n_known", "logs", "base")), pa.array(steps, pa.float64())],
                names=["doc_id", "held_out", "n_tokens", "n_known", "logs", "base", "steps"])
    return run


def class_model_scores(docs: DataFrame, classes: int = CLASSES, rounds: int = ROUNDS) -> DataFrame:
    """log10 probability of every document under a class bigram model and under word counts alone.

    One row per input row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score and
    perplexity (of the class model, per token). Documents whose crc32 of the id modulo 5 is 1 are
    held out from training; a null doc_id trains. A null or empty text is one END. Words are folded
    to lower case for A-Z and told apart by 64-bit hashes. With no training text all words are
    equally unknown.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False)).alias("held_out"))
    train = texts.where("not held_out").select("text")
    counts = store(train.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "counts")
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, head_n = _head(counts)
    # END is as frequent as documents are; it always gets a number among the clustered words.
    least = int(head_n[words != END].min(initial=2.0 ** 62))
    if n and END not in words:
        words, head_n = np.append(words, END), np.append(head_n, counts.where(F.col("word") == int(END)).first()["n"])
    at_end = np.flatnonzero(words == END)
    m = min(EXCHANGE_WORDS, len(words))
    if len(at_end) and at_end[0] >= m:
        words[[m - 1, at_end[0]]], head_n[[m - 1, at_end[0]]] = words[[at_end[0], m - 1]], head_n[[at_end[0], m - 1]]
    end = int(np.flatnonzero(words == END)[0]) if len(at_end) else m
    lookup = Lookup(words)
    schema = "word long, class long"
    c = classes + 2
    if n:
        pairs = store(train.mapInArrow(_count_pairs(lookup, m, end), "a long, b long, n long")
                      .groupBy("a", "b").agg(F.sum("n").alias("n")).repartition("a"), "pairs")
        of, table = exchange(pairs, m, end, classes, rounds)
        cells = (train.mapInArrow(_neighbours(lookup, m, end, of), "word long, cell long")
                 .groupBy("word", "cell").agg(F.count("*").alias("n"))
                 .groupBy("word").agg(F.collect_list(F.struct("cell", "n")).alias("cells")))
        placed = store(cells.mapInArrow(_place(_gains(table), classes), schema).join(counts, "word"), "classes")
        head = np.full(len(words), c - 2)
        head[:m] = of[:m]
        more = placed.where(F.col("n") >= least).toArrow()
        at = lookup(more["word"].to_numpy())
        head[at[at >= 0]] = more["class"].to_numpy()[at >= 0]
    else:
        head, placed = np.zeros(0, np.int64), docs.sparkSession.createDataFrame([], schema + ", n long")
    rows = store(texts.mapInArrow(
        _classed(lookup, head_n, head),
        "doc_id long, held_out boolean, logs double, base double, known long, classes array<int>, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "rows")
    tail = (rows.select("row", F.posexplode("rare").alias("at", "word")).join(placed, "word").groupBy("row")
            .agg(F.collect_list(F.struct("at", "class")).alias("placed"), F.sum(F.log10("n")).alias("more_logs"),
                 F.sum(F.log10(F.col("n") + 0.5)).alias("more_base")))
    found = F.when(F.col("placed").isNull(), 0).otherwise(F.size("placed"))
    rows = store(rows.join(tail, "row", "left").select(
        "doc_id", "held_out", F.size("classes").cast("long").alias("n_tokens"), (F.col("known") + found).alias("n_known"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0))).alias("logs"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) + (F.size("rare") - found) * float(np.log10(0.5))).alias("base"),
        "classes", "placed"), "sequences")
    sums = (rows.where("not held_out").select("classes", "placed").mapInArrow(_transitions(c), "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(c * c)
    table[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    scored = rows.mapInArrow(_score(table.reshape(c, c)), "doc_id long, held_out boolean, n_tokens long, n_known long, "
                             "logs double, base double, steps double")
    # An unseen word has the same share after every class, and known words share the rest.
    every = n + 0.5 * (v + 1)
    seen = float(np.log10((every - 0.5) / every)) if n else 0.0
    score = (F.col("steps") + F.col("logs") + F.col("n_known") * seen
             + (F.col("n_tokens") - F.col("n_known")) * float(np.log10(0.5 / every)))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(every))).alias("base_score"),
        score.alias("score"), F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"))
