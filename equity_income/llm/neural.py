"""Language-model scores of documents: a log-bilinear model of word classes, and word counts within them."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import repeat

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

from equity_income.llm.batches import add_up, count_chunks, map_batches, space_words

#: The end of a text, counted as a token; no word can be a line break.
END = b"\n"
#: Classes of words: the commonest words have one each, all others share those at the end by their last two bytes.
CLASSES, SHARED = 128, 32
#: Words that every task knows.  Rarer ones meet their counts in a join.
COMMON_WORDS = 150_000
#: Different words counted in a task before it passes its counts on.
COUNTED_AT_ONCE = 400_000
WIDTH, NOISE, BATCH, STEPS, RATE = 24, 10, 2048, 600, 0.02


class ClassModel:
    """Log-bilinear model of the next word's class, given the classes of the two words before.

    The vectors of the context classes, one set for each position, are added
    to a predicted vector; its product with a class's own vector, and a bias,
    is the score of that class.
    """

    def __init__(self, counts: np.ndarray, seed: int = 1):
        """Train on ``counts[before last, last, next]`` by noise-contrastive estimation."""
        rng, k = np.random.default_rng(seed), len(counts)
        share = counts.sum(axis=(0, 1)) + 1.0
        noise = share / share.sum()
        self.context = [rng.normal(0, 0.1, (k, WIDTH)) for _ in range(2)]
        self.output, self.bias = rng.normal(0, 0.1, (k, WIDTH)), np.log(noise)
        total = np.cumsum(counts.ravel(), dtype=np.float64)
        if not total[-1]:
            return
        steady = [[np.zeros_like(x) for x in (*self.context, self.output, self.bias)] for _ in range(2)]
        lift, labels = np.log(NOISE * noise), np.eye(1, NOISE + 1)
        for step in range(1, STEPS + 1):
            drawn = np.searchsorted(total, rng.random(BATCH) * total[-1], side="right")
            one, two, true = np.unravel_index(drawn, counts.shape)
            tried = np.column_stack([true, rng.choice(k, (BATCH, NOISE), p=noise)])
            predicted = self.context[0][one] + self.context[1][two]
            vectors = self.output[tried]
            score = np.einsum("bw,bnw->bn", predicted, vectors) + self.bias[tried]
            wrong = (labels - 1 / (1 + np.exp(lift[tried] - score))) / BATCH
            back = np.einsum("bn,bnw->bw", wrong, vectors)
            flat = tried.ravel()
            pull = (wrong[:, :, None] * predicted[:, None]).reshape(-1, WIDTH)
            slopes = (_sums(one, back, k), _sums(two, back, k), _sums(flat, pull, k), np.bincount(flat, wrong.ravel(), k))
            for x, slope, m, v in zip((*self.context, self.output, self.bias), slopes, *steady):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                x += RATE * (1 - step / (STEPS + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def log_probabilities(self) -> np.ndarray:
        """log10 probability of every class after every pair of classes, normalised over the classes."""
        k = len(self.bias)
        table = np.empty((k, k, k), np.float32)
        for one in range(k):
            score = (self.context[0][one] + self.context[1]) @ self.output.T + self.bias
            score -= score.max(axis=1, keepdims=True)
            table[one] = (score - np.log(np.exp(score).sum(axis=1, keepdims=True))) / math.log(10)
        return table


def _sums(rows: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum of ``values`` for each row number."""
    return np.column_stack([np.bincount(rows, column, size) for column in values.T])


class _Classes(dict):
    """Class of a word; a word without one of its own has that of its ending."""

    def __missing__(self, word: bytes) -> int:
        return CLASSES - SHARED + zlib.crc32(word[-2:]) % SHARED


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in the texts, and ``END`` once for each text."""

    def count(batches):
        seen: Counter = Counter()
        for rows in batches:
            for text in rows["text"]:
                seen.update(space_words(text))
            seen[END] += len(rows["text"])
            if len(seen) > COUNTED_AT_ONCE:
                yield {"word": list(seen), "n": list(seen.values())}
                seen.clear()
        yield {"word": list(seen), "n": list(seen.values())}

    return map_batches(documents.select("text"), count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def token_stream(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Tokens of all texts in a row, each after two ends; where each text begins; and which tokens are predicted."""
    words, begins = [], []
    for text in texts:
        begins.append(len(words))
        words += (END, END, *space_words(text), END)
    starts, predicted = np.array(begins, np.int64), np.ones(len(words), bool)
    predicted[starts] = predicted[starts + 1] = False
    return words, starts, predicted


def count_classes(documents: DataFrame, own: dict[bytes, int]) -> np.ndarray:
    """How often each class follows each pair of classes, over all texts; the table's size is fixed."""
    classes = documents.sparkSession.sparkContext.broadcast(own)

    def count(batches):
        known, seen = _Classes(classes.value), np.zeros(CLASSES**3, np.int64)
        for rows in batches:
            words, _, predicted = token_stream(rows["text"])
            at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
            codes = (at[:-2] * CLASSES + at[1:-1]) * CLASSES + at[2:]
            seen += np.bincount(codes[predicted[2:]], minlength=CLASSES**3)
        yield count_chunks(seen.astype(np.int32))

    table = add_up(map_batches(documents.select("text"), count, "chunk int, counts binary"), "i4")
    return table.reshape(CLASSES, CLASSES, CLASSES) if len(table) else np.zeros((CLASSES,) * 3, np.int64)


def common_words(counts: DataFrame) -> list[tuple[bytes, int]]:
    """The most frequent words and their counts, at most about ``COMMON_WORDS`` of them, the commonest first."""
    size = F.floor(F.log2("n") * 8)
    kinds = sorted(((r["size"], r["count"]) for r in counts.groupBy(size.alias("size")).count().collect()), reverse=True)
    least, total = math.inf, 0
    for level, number in kinds:
        total += number
        if total > COMMON_WORDS:
            break
        least = level
    found = counts.where(size >= least).collect() if least < math.inf else []
    return sorted(((bytes(r["word"]), r["n"]) for r in found), key=lambda x: (-x[1], x[0]))


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """log10 probability of every document's ``text`` under a model learned from the rows where ``training`` holds.

    Tokens are words between white space, with A-Z lower-cased, and one end
    for each text.  A token's probability is that of its class after the two
    classes before, from ``ClassModel``, times that of the word within its
    class, from its count with one added; a class keeps one share for all
    unseen words.  ``base_score`` is the sum over plain word frequencies with
    one added.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that
    occur in the training texts), ``train_tokens``, ``base_score``, ``score``.

    Word counts and class counts cover all training texts.  The commonest
    words are known to every task; rarer ones are joined with their counts.
    A null text counts as empty: its end is its only token.  Rows that share
    a ``doc_id`` are scored as one document, with the sums of their texts.
    """
    spark, learned = documents.sparkSession, documents.where(training)
    counts = count_words(learned).persist(StorageLevel.MEMORY_AND_DISK)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = common_words(counts)
    own = {word: i for i, word in enumerate(dict.fromkeys([END, *(w for w, _ in common[: CLASSES - SHARED])][: CLASSES - SHARED]))}
    table = ClassModel(count_classes(learned, own)).log_probabilities()
    # log10 of the words in each shared class, each with one added, and one for all unseen.
    ending = (F.crc32(F.expr("substring(word, -2)")) % SHARED).cast("int")
    within = np.zeros(CLASSES)
    rest = counts.where(~F.col("word").isin([bytearray(w) for w in own])).groupBy(ending.alias("ending")).agg((F.sum("n") + F.count("*")).alias("n"))
    for r in rest.collect():
        within[CLASSES - SHARED + r["ending"]] = math.log10(r["n"] + 1)
    floor = math.log10(tokens + distinct + 1)
    shared = spark.sparkContext.broadcast((own, common, table, within))

    def score(batches):
        own, common, table, within = shared.value
        classes, places = _Classes(own), {w: i for i, (w, _) in enumerate(common)}
        logs = np.append(np.log10(np.array([n for _, n in common], float) + 1), 0.0)
        for rows in batches:
            words, starts, predicted = token_stream(rows["text"])
            at = np.fromiter(map(classes.__getitem__, words), np.int64, len(words))
            place = np.fromiter(map(places.get, words, repeat(-1)), np.int64, len(words))
            log, alone = logs[place], at < CLASSES - SHARED
            score = np.where(alone, 0.0, log - within[at])
            score[2:] += table[at[:-2], at[1:-1], at[2:]]
            sums = [np.add.reduceat(np.where(predicted, x, 0), starts) for x in (np.ones(len(words)), place >= 0, log - floor, score)] if len(starts) else [[]] * 4
            made = {"doc_id": list(rows["doc_id"]), "word": [b" %d" % (d or 0) for d in rows["doc_id"]], "times": [0] * len(starts)}
            made |= {"n_tokens": [int(x) for x in sums[0]], "n_known": [int(x) for x in sums[1]], "base_score": list(sums[2]), "score": list(sums[3])}
            rare = np.flatnonzero(place < 0)
            owners = np.searchsorted(starts, rare, side="right") - 1
            found = Counter(zip(owners.tolist(), map(words.__getitem__, rare.tolist())))
            made["doc_id"] += [rows["doc_id"][i] for i, _ in found]
            made["word"] += [w for _, w in found]
            made["times"] += list(found.values())
            for name in ("n_tokens", "n_known", "base_score", "score"):
                made[name] += [0] * len(found)
            yield made

    parts = map_batches(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), score,
        "doc_id long, word binary, times long, n_tokens long, n_known long, base_score double, score double",
    )
    # A document's own row has a key that is no word, so these rows spread evenly too.
    log = F.coalesce(F.col("times") * F.log10(F.col("n") + 1), F.lit(0.0))
    return (
        parts.join(counts.withColumnRenamed("word", "counted"), F.col("word") == F.col("counted"), "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            F.sum(F.col("base_score") + log).alias("base_score"),
            F.sum(F.col("score") + log).alias("score"),
        )
    )
