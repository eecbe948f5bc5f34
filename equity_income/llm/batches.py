"""Arrow batches for Python steps, and the word rules several operators share."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows handled at once in a Python step: bounds memory where texts are long.
ROWS_AT_ONCE = 1024

_FOLD_ALNUM = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)


def space_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased; none for a null text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def alnum_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all non-ASCII characters, with A-Z lower-cased."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD_ALNUM).split() if text else []


def fold_of(doc_id: int, folds: int) -> int:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return zlib.crc32(str(doc_id).encode()) % folds


def map_batches(df: DataFrame, step: Callable[[Iterator[dict[str, list]]], Iterator[dict[str, list]]], schema: str | T.StructType) -> DataFrame:
    """Run ``step`` over each partition as a stream of column lists of at most ``ROWS_AT_ONCE`` rows."""
    out = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(out)

    def run(batches):
        def columns():
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                    yield batch.slice(start, ROWS_AT_ONCE).to_pydict()

        for made in step(columns()):
            yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, out)


def add_columns(df: DataFrame, inputs: list[str], prepare: Callable[[], Callable[..., dict[str, list]]], schema: str, keep: list[str] | None = None) -> DataFrame:
    """``df`` with further columns worked out from ``inputs`` in Python, all else passed on untouched.

    ``keep`` names the columns to pass on; by default all are.

    ``prepare`` runs once in each task and returns a function from the input
    columns, as lists, to the new ones.  A column of ``df`` that has the name
    of a new one is replaced.
    """
    added = T._parse_datatype_string(schema)
    kept = [f for f in df.schema if f.name.lower() not in {a.name.lower() for a in added} and (keep is None or f.name in keep)]
    arrow = to_arrow_schema(added)
    out = T.StructType(kept + list(added))
    # Inputs that are passed on anyway travel once; others have names of their own, so a replaced column can also be an input.
    kept_names = [f.name for f in kept]
    given = [c for c in inputs if c not in kept_names]
    places = [kept_names.index(c) if c in kept_names else len(kept) + given.index(c) for c in inputs]

    def run(batches):
        step = prepare()
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                columns = batch.columns
                made = step(*(columns[i].to_pylist() for i in places))
                yield pa.RecordBatch.from_arrays(
                    columns[: len(kept_names)] + [pa.array(made[f.name], f.type) for f in arrow], names=kept_names + [f.name for f in arrow]
                )

    return df.select(*(df[f"`{n}`"] for n in kept_names), *(df[c].alias(f"__input_{i}") for i, c in enumerate(given))).mapInArrow(run, out)


def text_apart(df: DataFrame) -> DataFrame:
    """``text``, and all other columns as one named ``document``, so that none can clash with those an operator adds."""
    return df.select("text", F.struct(*(df[f"`{c}`"] for c in df.columns if c.lower() != "text")).alias("document"))


def text_back(columns: list[str], text: str = "text", **new: Column) -> list[Column]:
    """The ``columns`` that ``text_apart`` took apart, with the text from column ``text`` and ``new`` ones in place of their own."""
    new = {"text": F.col(text)} | new
    return [new.get(c.lower(), F.col(f"document.`{c}`")).alias(c) for c in columns]


#: Parts into which a table of counts is cut, so that many tasks share the work of adding it up.
CHUNKS = 64


def count_chunks(counts: np.ndarray) -> dict[str, list]:
    """A task's table of counts as rows ``chunk`` and ``counts``."""
    return {"chunk": list(range(CHUNKS)), "counts": [part.tobytes() for part in np.array_split(counts, CHUNKS)]}


#: Tasks whose tables are added up together before all sums meet.
TASKS_TOGETHER = 64


def add_up(chunks: DataFrame, dtype: str, total_dtype: str = "i8") -> np.ndarray:
    """The sum of the tables of all tasks.  Its size is fixed by the tables, not by the input.

    Parts are added as they arrive, first those of ``TASKS_TOGETHER`` tasks
    and then these sums, so memory doesn't grow with the number of tasks.
    Sums beyond what ``total_dtype`` holds stay at its largest number.
    """

    def adder(given: str, made: str):
        def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total, chunk = 0, None
            for some in parts:
                for chunk, part in zip(some["chunk"], some["counts"]):
                    total = total + np.frombuffer(part, given).astype(np.int64)
            yield pd.DataFrame({"chunk": [int(chunk)], "counts": [np.minimum(total, np.iinfo(made).max).astype(made).tobytes()]})

        return add

    group = F.floor(F.spark_partition_id() / TASKS_TOGETHER).alias("group")
    some = chunks.select("chunk", "counts", group).groupBy("chunk", "group").applyInPandas(adder(dtype, "i8"), "chunk int, counts binary")
    rows = some.groupBy("chunk").applyInPandas(adder("i8", total_dtype), "chunk int, counts binary").collect()
    return np.concatenate([np.zeros(0, total_dtype), *(np.frombuffer(r["counts"], total_dtype) for r in sorted(rows))])


#: Places on which marked ids fall.
MARKS = 2**22


def mark_ids(ids: DataFrame) -> np.ndarray:
    """Bits for the places on which the ids fall, the only column of ``ids``.  Its size is fixed, however many there are."""
    name = ids.columns[0]

    def mark(batches):
        marks = np.zeros(MARKS, np.uint8)
        for rows in batches:
            marks[np.array(rows[name], np.int64) % MARKS] = 1
        yield count_chunks(marks)

    marked = np.zeros(MARKS, bool)
    total = add_up(map_batches(ids, mark, "chunk int, counts binary"), "u1", "u1")
    marked[: len(total)] = total > 0
    return np.packbits(marked, bitorder="little")


def may_be_marked(df: DataFrame, name: str, marks: np.ndarray) -> Column:
    """Whether the id in column ``name`` can be one of those that ``marks`` was made of; if not, its row needs no join with them."""
    marks_of = df.sparkSession.sparkContext.broadcast(marks)

    @F.pandas_udf("boolean")
    def look(places: pd.Series) -> pd.Series:
        at = places.to_numpy(np.int64)
        return pd.Series((marks_of.value[at // 8] >> (at % 8) & 1).astype(bool))

    return look(F.coalesce(F.pmod(df[name].cast("long"), F.lit(MARKS)), F.lit(0)))
