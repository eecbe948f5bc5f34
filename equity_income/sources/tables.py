"""Readers and writers for the landed, raw and published tables."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_income import schemas
from equity_income.session import run_together


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast a frame to a declared schema, column by column.

    Columns are matched by name; a declared column the frame lacks becomes a
    typed NULL and undeclared columns are dropped.  Casting after the read
    (rather than forcing the schema onto the scan) accepts an all-NULL
    column stored as an integer, money fields stored as bigint and, where a
    time is declared, nanosecond times read as longs.
    """
    present = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif src.dataType == field.dataType:
            out.append(F.col(src.name).alias(field.name))
        elif isinstance(src.dataType, T.LongType) and isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            out.append(nanos_to_time(F.col(src.name), field.dataType).alias(field.name))
        else:
            out.append(F.col(src.name).cast(field.dataType).alias(field.name))
    return df.select(out)


def nanos_to_time(nanos: F.Column, dtype: T.DataType) -> F.Column:
    """A time stored as nanoseconds since the epoch, at microsecond precision.

    Spark refuses nanosecond Parquet timestamps unless
    ``spark.sql.legacy.parquet.nanosAsLong`` is set, and then reads them as
    longs; this turns such a long into an instant (``timestamp``) or a
    wall-clock time (``timestamp_ntz``), flooring to whole microseconds.
    """
    micros = ((nanos - F.pmod(nanos, F.lit(1000))) / F.lit(1000)).cast(T.LongType())
    if isinstance(dtype, T.TimestampType):
        return F.timestamp_micros(micros)
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return F.timestamp_add("MICROSECOND", micros, epoch)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet table in place and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema)


def landed_path(root: str, name: str) -> str:
    """Location of landed table ``name`` under ``root`` (a file or a folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the landed tables with its declared schema."""
    return read_table(spark, landed_path(root, name), schemas.LANDED[name])


def read_universe(spark: SparkSession, path: str) -> DataFrame:
    """Load the curated universe from a header CSV or from Parquet."""
    if path.lower().endswith(".csv"):
        return spark.read.csv(path, header=True, schema=schemas.SECURITIES)
    return read_table(spark, path, schemas.SECURITIES)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as the new version of the table at ``path``, and return it as stored.

    Every version has a folder of its own below ``path``, and the newest
    finished one is the table.  A write that stops half-way therefore leaves
    the earlier version readable, and nothing is ever deleted: remove old
    versions when no reader uses them any more.
    """
    folder = f"{path.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def stored_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished version of the table at ``path``; None when there is none."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/v*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    folders = [status.getPath().getParent() for status in found]
    return max(folders, key=lambda f: f.getName()).toString() if folders else None


def read_stored(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The newest finished version of a table that ``write_table`` stored, conformed to ``schema`` if given."""
    folder = stored_version(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.parquet(folder) if schema is None else read_table(spark, folder, schema)


def publish_views(tables: Mapping[str, DataFrame]) -> None:
    """Make each frame queryable by name in SQL without storing it."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def publish_tables(tables: Mapping[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """Fully rebuild each frame as a stored table under ``target``, and return them as stored.

    The writes are independent and run side by side.  Each table is then
    registered under its name, reading the stored files, so later SQL sees
    the published data and not a recomputation.
    """
    writes = [lambda df=df, path=f"{target.rstrip('/')}/{name}": write_table(df, path) for name, df in tables.items()]
    stored = dict(zip(tables, run_together(writes)))
    publish_views(stored)
    return stored


def open_tables(spark: SparkSession, target: str, names: Iterable[str]) -> None:
    """Make tables stored under ``target`` queryable by name in every session that shares the catalogue.

    With a catalogue that lasts (a metastore), later sessions find the names
    at once; a session with a catalogue of its own calls this first.  Each
    name shows the newest finished version at the time of the call.
    """
    for name in names:
        folder = stored_version(spark, f"{target.rstrip('/')}/{name}")
        if folder is None:
            raise FileNotFoundError(f"no finished table {name} under {target}")
        spark.sql(f"create or replace view `{name}` as select * from parquet.`{folder}`")


def row_positions(stored: DataFrame) -> DataFrame:
    """A stored table with ``position``: each row's number, from 1, in the order in which the table was written.

    A sorted table is written as files that follow one another.  Rows are
    numbered inside each file by the reader, and the files' row counts give
    where each file starts, so no task sees more than its own files.
    """
    part = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast(T.LongType())
    rows = stored.select("*", F.struct(part.alias("part"), F.col("_metadata.file_name")).alias("_file"), F.col("_metadata.row_index").alias("_row"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows")).select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return rows.join(starts, "_file").withColumn("position", F.col("_start") + F.col("_row") + 1).drop("_file", "_row", "_start")
