"""Reports over stored tables: each reads whole tables of a folder and runs one operator on them."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from equity_income.llm.decontamination import find_benchmark_text
from equity_income.llm.fingerprints import fingerprint_edits
from equity_income.llm.languages import identify_language
from equity_income.llm.neighbours import search_neighbours
from equity_income.llm.neural import score_documents
from equity_income.llm.packing import pack_documents
from equity_income.llm.personal_data import find_personal_data
from equity_income.llm.resampling import resample_to_target
from equity_income.llm.similarity import similar_documents
from equity_income.llm.tokens import count_tokens
from equity_income.llm.urls import judge_urls
from equity_income.llm.whitening import whiten

#: Sites to leave out or let in, as action and rule.
SITE_RULES = "VALUES ('block', 'net/'), ('allow', 'example.net/en/'), ('block', 'example.com/de/'), ('allow', 'org/fr/') AS rules(action, rule)"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, spark.sql(f"SELECT * FROM {SITE_RULES}")).select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in how many."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_text(documents, table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits 2048 tokens."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(documents, tokenizer_path("word_bpe_49k.json"), keep=["doc_id"])


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document before and after an exchange of its last third."""
    return fingerprint_edits(table(spark, folder, "documents"))


def fold(folds: int) -> Column:
    """The fold of a document by its id, as reports with held-out documents deal them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang", (fold(5) == 0).alias("held_out"))
    return identify_language(documents, tokenizer_path("piece_bpe_32k.model"), ~F.col("held_out"), keep=["doc_id", "held_out"])


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, learned from six sevenths of them."""
    held_out = fold(7) == 2
    scores = score_documents(table(spark, folder, "documents").select("doc_id", "text"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: plain spans counted by kind, and all spans."""
    found = find_personal_data(table(spark, folder, "documents").select("doc_id", "text"), keep=["doc_id"])
    counts = [F.regexp_count("plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2("plain", 256).alias("base_sha256"), "spans")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return similar_documents(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return search_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles the benchmark, and which quarter of the documents is drawn by that."""
    return resample_to_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its 16 main directions, with equal spread."""
    return whiten(table(spark, folder, "embeddings"))
