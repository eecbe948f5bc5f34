"""Choose documents that resemble a target collection, by importance weights over hashed word runs.

Texts are brought to words with single spaces between them, and an
overlapped regular-expression scan finds every run of words in place; each
run is counted in the bucket its CRC-32 points to.  A bucket that the target
uses more than the corpus raises the weight of documents that hold it.
"""

from __future__ import annotations

import math
import operator
import zlib
from itertools import chain

import numpy as np
import regex
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, functions as F

from equity_income.llm.batches import add_columns, alnum_words, map_batches
from equity_income.session import work_dir
from equity_income.sources.tables import row_positions, write_table


def run_patterns(max_words: int) -> list[regex.Pattern]:
    """Patterns for runs of 1 to ``max_words`` words; each starts at a word's first letter and ends with a whole word."""
    return [regex.compile(rb"(?<![^ ])[^ ]++" + rb" [^ ]++" * more) for more in range(max_words)]


def run_hashes(text: bytes, patterns: list[regex.Pattern]) -> np.ndarray:
    """CRC-32 of every run of words in a text whose words stand one space apart."""
    found = chain.from_iterable(p.finditer(text, overlapped=True) for p in patterns)
    return np.fromiter(map(zlib.crc32, map(operator.methodcaller("group"), found)), np.uint32)


def hashed_runs(texts: DataFrame, max_words: int, buckets: int, keep: list[str]) -> DataFrame:
    """``n_words``, and the buckets of all word runs of ``text`` as packed integers."""
    def prepare():
        patterns = run_patterns(max_words)

        def step(texts: list[str | None]) -> dict[str, list]:
            words = [alnum_words(text) for text in texts]
            runs = [(run_hashes(b" ".join(w), patterns) % buckets).astype(np.uint32).tobytes() for w in words]
            return {"n_words": [len(w) for w in words], "runs": runs}

        return step

    return add_columns(texts, ["text"], prepare, "n_words long, runs binary", keep=keep)


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many runs fall in each bucket; each task adds up its own rows first."""
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for runs in batch["runs"]:
                total += np.bincount(np.frombuffer(runs, np.uint32), minlength=buckets)
        used = np.flatnonzero(total)
        yield {"bucket": used.tolist(), "n": total[used].tolist()}

    counts = np.zeros(buckets, np.int64)
    for bucket, n in map_batches(hashed.select("runs"), count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of the target's share to the corpus's share of each bucket, with one run added to every bucket."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((int(t) + 1) * s_all / ((int(s) + 1) * t_all))) for s, t in zip(corpus, target)], np.int64)


def gumbel_noise(seed: int) -> Column:
    """Thousandfold Gumbel noise that depends only on the seed and the document's id."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample_to_target(documents: DataFrame, target: DataFrame, percent: int = 25, max_words: int = 2, buckets: int = 10_000, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Weight and score of every document, and the rank of those drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn: those with the highest score, which is the mean gain
    of a document's runs plus noise, so that weights act as odds.  Ties go to
    the smaller id.  Null and empty texts have no runs, weigh 0 and are never
    drawn; rows that share an id get the same noise.  An empty target favours
    runs that are rare in the corpus.  Only ``doc_id`` and ``text`` are read.
    """
    spark = documents.sparkSession
    hashed = hashed_runs(documents.select("doc_id", "text"), max_words, buckets, ["doc_id"]).persist(StorageLevel.DISK_ONLY)
    try:
        gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(hashed_runs(target.select("text"), max_words, buckets, []), buckets))

        def weigh():
            def step(packed: list[bytes]) -> dict[str, list]:
                runs = [np.frombuffer(p, np.uint32) for p in packed]
                return {"n_features": [len(r) for r in runs], "weight": [int(gains[r].sum()) // len(r) if len(r) else 0 for r in runs]}

            return step

        weighed = add_columns(hashed, ["runs"], weigh, "n_features long, weight long", keep=["doc_id", "n_words"])
        eligible = F.col("n_words") >= least_words
        scored = weighed.select("doc_id", "n_features", "weight", (F.col("weight") + gumbel_noise(seed)).alias("score"), eligible.alias("eligible"))
        drawn = hashed.where(eligible).count() * percent // 100
        ordered = scored.orderBy(F.col("eligible").desc(), F.col("score").desc(), "doc_id")
        stored = write_table(ordered, work_dir(spark, "resampling"))
    finally:
        hashed.unpersist()
    rank = F.when(F.col("position") <= drawn, F.col("position"))
    return row_positions(stored).select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
