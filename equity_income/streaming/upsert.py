"""Tables that grow by one folder for each micro-batch.

A batch writes only its own folder and never touches what others wrote, so
a stop in the middle of a write loses nothing: the batch is delivered again
and replaces its own folder.  Which rows hold is decided when the table is
read.  ``compact`` copies a long-lived table into a new place as one batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_income.sources.history import BATCH_COLUMN, read_or_empty


def write_batch(path: str, rows: DataFrame, batch_id: int) -> None:
    """Store the rows of one micro-batch, in place of an earlier try of the same batch."""
    rows.hint("rebalance").write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of all batches, with the batch that brought them; empty when there is no batch yet."""
    return read_or_empty(spark, path, T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())]))


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """For each key, the row that the latest batch brought."""
    newest = F.max_by(F.struct(*schema.fieldNames()), F.col(BATCH_COLUMN)).alias("_row")
    return read_batches(spark, path, schema).groupBy(*keys).agg(newest).select("_row.*")


def compact(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], target: str) -> None:
    """Write the latest rows of the table at ``path`` to the new place ``target``, as its first batch."""
    write_batch(target, read_latest(spark, path, schema, keys), 0)
