"""From raw documents to packed training sequences, one stored step at a time.

Each stage works on all that the one before it kept: it drops documents whose
language can't be told, keeps one of each group of near duplicates, drops
documents that hold benchmark passages, masks personal data, and packs what
is left into sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from equity_income.llm.batches import mark_ids, may_be_marked, text_apart, text_back
from equity_income.llm.decontamination import remove_benchmark_text
from equity_income.llm.languages import UNDETERMINED, identify_language
from equity_income.llm.packing import pack_documents
from equity_income.llm.personal_data import find_personal_data
from equity_income.llm.queries import fold, table, tokenizer_path
from equity_income.llm.similarity import similar_documents
from equity_income.session import work_dir

#: A language less probable than this counts as not told.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a recognised language; texts that are null or have no letter go."""
    apart = text_apart(docs).select("*", "document.doc_id", "document.lang")
    read = identify_language(apart, tokenizer_path("piece_bpe_32k.model"), fold(5) != 0, keep=["text", "document"])
    return read.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select(*text_back(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, the document with the smallest id.  Documents without id stay, and so do all rows of one id."""
    groups = similar_documents(docs)
    copies = groups.where("component_id != doc_id").select(F.col("doc_id").alias("copy_id")).distinct().checkpoint()
    # Only documents that can be copies are moved to be joined; all others stay where they are read.
    marked = may_be_marked(docs, "doc_id", mark_ids(copies))
    doubtful = docs.where(marked)
    return docs.where(~marked).union(doubtful.join(copies, doubtful["doc_id"] == copies["copy_id"], "left_anti"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item."""
    return remove_benchmark_text(docs, table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their text replaced by its kind and ``n_chars`` counted anew."""
    found = find_personal_data(text_apart(docs), mask=True, keep=["document"])
    return found.select(*text_back(docs.columns, "masked_text", n_chars=F.length("masked_text").cast("long")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is stored and read again."""
    docs, folder = table(spark, sf_dir, "documents"), work_dir(spark, "corpus_pipeline", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
