"""Fingerprints of documents as sums of paragraph hashes."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from equity_income.llm.batches import map_batches, space_words

#: 32-bit numbers that tell paragraphs apart, and those that tell how alike texts are.  No text holds enough paragraphs to wrap them.
EXACT, ALIKE = 16, 128
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
#: Documents of neighbouring ids that one task reads in turn.
READ_TOGETHER = 4000
#: Ids of a range that are expected in the sample that sets the limits of ranges.
SAMPLED_OF_RANGE = 8


def fingerprint(text: str | None) -> np.ndarray:
    """Sum of the vectors of all paragraphs of ``text``, modulo 2**32.

    Paragraphs are lines that hold a word.  The vector of a paragraph has
    ``EXACT`` numbers hashed from it as a whole, and ``ALIKE`` numbers in which
    each run of three of its words adds or takes away one.  Sums don't depend
    on order, and a paragraph is added to or taken from a document by adding
    or subtracting its vector.
    """
    exact, words = np.zeros(EXACT, np.uint32), []
    for line in (text or "").split("\n"):
        if found := space_words(line):
            exact += np.frombuffer(hashlib.blake2b(line.encode("utf-8", "surrogatepass"), digest_size=4 * EXACT).digest(), "<u4")
            words += found
            words += (b"", b"")
    if not words:
        return np.zeros(EXACT + ALIKE, np.uint32)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = h[:-2] * _ODD[0] + h[1:-1] * _ODD[1] + h[2:] * _ODD[2]
    mixed = (mixed ^ (mixed >> np.uint64(32)))[h[:-2] != xxhash.xxh3_64_intdigest(b"")] * _ODD[0] >> np.uint64(40)
    sums = np.bincount((mixed % np.uint64(2 * ALIKE)).astype(np.int64), minlength=2 * ALIKE)
    return np.concatenate([exact, (sums[:ALIKE] - sums[ALIKE:]).astype(np.uint32)])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two texts are in their word runs, 0 to 1: the cosine of their sums; 1 for equal fingerprints."""
    if (a == b).all():
        return 1.0
    x, y = (v[EXACT:].astype(np.int32).astype(np.float64) for v in (a, b))
    return float(min(1.0, max(0.0, x @ y / max(np.sqrt((x @ x) * (y @ y)), 1.0))))


def as_string(vector: np.ndarray) -> str:
    return base64.b64encode(vector.astype("<u4").tobytes()).decode()


def with_next(documents: DataFrame) -> DataFrame:
    """Documents in ranges of descending ``doc_id``, each range followed by the first of the next.

    Rows are sorted within their partition by ``range``, ``extra`` and falling
    ``doc_id``; ``extra`` marks the copy of the following document, which after
    the last range is the first document of all.
    """
    ids = documents.select("doc_id")
    ranges, edges = 1, np.zeros(0, np.int64)
    if ids.count() > READ_TOGETHER:
        one_in = max(1, READ_TOGETHER // SAMPLED_OF_RANGE)
        sample = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0).toArrow().column("doc_id").to_numpy()
        edges = np.unique(sample)[SAMPLED_OF_RANGE::SAMPLED_OF_RANGE]
        ranges = len(edges) + 1

    @F.pandas_udf("int")
    def range_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series((len(edges) - np.searchsorted(edges, doc_id.to_numpy(np.int64))).astype(np.int32))

    docs = documents.select("doc_id", "text", range_of("doc_id").alias("range"))
    firsts = sorted((r["range"], r["first"]) for r in docs.groupBy("range").agg(F.max("doc_id").alias("first")).collect())
    follows = [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)]
    # One row for each range.
    heads = F.broadcast(documents.sparkSession.createDataFrame(follows, "head long, before int"))
    extra = docs.join(heads, F.col("doc_id") == F.col("head")).select("doc_id", "text", F.col("before").alias("range"), F.lit(True).alias("extra"))
    return docs.withColumn("extra", F.lit(False)).unionByName(extra).repartition(ranges, "range").sortWithinPartitions("range", "extra", F.desc("doc_id"), "text")


def fingerprint_edits(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of the same text with its last third exchanged.

    The last third (rounded down, in characters) gives way to the first as
    many characters of the next document by falling ``doc_id``, which after
    the last is the first.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    both fingerprints and their likeness, and that to the next document's.
    The edited fingerprint is made from the first by taking out the changed
    paragraphs and adding the new ones.  A null text counts as empty.  Rows
    without ``doc_id`` have no place in the order and are left out; of rows
    with the same one, each is the next of the one before, by text.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")

    def compare(batches):
        last = None
        for rows in batches:
            made = {c: [] for c in ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")}
            for doc_id, text, part, extra in zip(rows["doc_id"], rows["text"], rows["range"], rows["extra"]):
                if last and last[2] != part:
                    last = None
                if extra and not last:
                    continue
                own = fingerprint(text)
                if last:
                    before, old, _, old_id = last
                    kept = len(old) - len(old) // 3
                    changed = old.rfind("\n", 0, kept) + 1
                    edited = old[changed:kept] + text[: len(old) - kept]
                    new = before - fingerprint(old[changed:]) + fingerprint(edited)
                    digest = hashlib.sha256((old[:changed] + edited).encode()).hexdigest()
                    for name, value in zip(made, (old_id, len(old), digest, as_string(before), as_string(new), likeness(before, new), likeness(before, own))):
                        made[name].append(value)
                last = None if extra else (own, text, part, doc_id)
            yield made

    return map_batches(
        with_next(documents), compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
