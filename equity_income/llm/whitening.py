"""Whiten embeddings: rotate them to independent directions of equal spread.

The scatter and the projection are products of distributed block matrices;
only matrices of the vectors' own width reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, functions as F

from equity_income.llm.vectors import commonest_length, is_complete
from equity_income.session import ensure_checkpoint_dir

#: Rows of one block.
BLOCK_ROWS = 1024
#: Directions that hold a smaller share of the variance than this hold rounding errors only.
NO_VARIANCE = 1e-12


def centred_blocks(rows: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """Rows packed by up to ``BLOCK_ROWS``: their ids, exact deviations, and the centred values of a whole block, padded with zeros.

    The blocks are checkpointed, so their rows stay where they are if a part is worked out again.
    """
    width = len(sums)

    def pack(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                block = np.zeros((BLOCK_ROWS, width))
                block[: len(x)] = (n * x - sums) / n
                yield pa.RecordBatch.from_pydict(
                    {"ids": [batch.column("id").to_pylist()], "deviations": [batch.column("deviation").to_pylist()], "centred": [block.ravel(order="F").tobytes()]}, schema=schema
                )

    schema = pa.schema([("ids", pa.list_(pa.int64())), ("deviations", pa.list_(pa.int64())), ("centred", pa.binary())])
    return rows.mapInArrow(pack, "ids array<long>, deviations array<long>, centred binary").checkpoint()


def block_matrix(numbered, width: int) -> BlockMatrix:
    """A matrix from numbered blocks, one below the other."""
    blocks = numbered.map(lambda b: ((b[1], 0), DenseMatrix(BLOCK_ROWS, width, np.frombuffer(b[0]["centred"]))))
    return BlockMatrix(blocks, BLOCK_ROWS, width)


def gram(tall: BlockMatrix, parts: int) -> np.ndarray:
    """The product of a tall matrix's transpose with itself, added up in ``parts`` tasks."""
    flat = tall.transpose()
    # The middle dimension holds all rows; undivided, one task would receive every block.
    product = flat._java_matrix_wrapper.call("multiply", tall._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, flat.rowsPerBlock, tall.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = 16, steps: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Each vector's values on the ``components`` main directions, scaled to unit variance.

    Values are first put on a grid of ``1 / steps``, as whole numbers moved by
    ``shift``, so that sums are exact.  Mean and directions are those of the
    distinct vectors: copies don't weigh more.  Vectors that are null or hold
    null or non-finite values have no rows, nor have those of another length
    than most.  Repeated rows and ids stay as they are, with one result each.
    Directions without any variance have null in ``whitened``, and so have
    all when there is but one distinct vector.  An empty table gives none.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    out = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    complete = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("v")).where(is_complete("v"))
    width, _ = commonest_length(complete, "v")
    grid = F.transform("v", lambda c: F.floor(c.cast("double") * steps) + F.lit(shift).cast("long"))
    rows = complete.where(F.size("v") == width).select("id", grid.alias("x"))
    if width == 0:
        return spark.createDataFrame([], f"{id_column} long, {out}")
    distinct = rows.select("x").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = distinct.select(F.posexplode("x")).groupBy("pos").agg(F.count("col").alias("n"), F.sum("col").alias("s")).collect()
        n, sums = totals[0]["n"], np.array([t["s"] for t in sorted(totals)], np.int64)
        fit = centred_blocks(distinct.select(F.lit(None).cast("long").alias("id"), "x", F.lit(None).cast("long").alias("deviation")), n, sums)
    finally:
        distinct.unpersist()
    numbered = fit.rdd.zipWithIndex()
    parts = numbered.getNumPartitions()
    fitted = block_matrix(numbered, width)
    covariance = gram(fitted, parts) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    real = int(np.sum(values > NO_VARIANCE * trace)) if trace > 0 else 0
    explained = [float(v) / trace if trace > 0 else None for v in values]

    s = F.lit([int(t) for t in sums])
    off = F.zip_with("x", s, lambda x, total: (x * n - total) * (x * n - total))
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda a, b: a + b)
    packed = centred_blocks(rows.select("id", "x", deviation.alias("deviation")), n, sums).rdd.zipWithIndex()
    ids = packed.map(lambda b: (b[1], b[0]["ids"], b[0]["deviations"])).toDF("block long, ids array<long>, deviations array<long>")
    error = None
    if real:
        scaled = directions[:, :real] / np.sqrt(values[:real])
        projector = BlockMatrix(spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, real, scaled.ravel(order="F")))], 1), width, real)
        error = float(np.abs(gram(fitted.multiply(projector), parts) / n - np.eye(real)).max())
        projected = block_matrix(packed, width).multiply(projector).blocks
        results = projected.map(lambda b: (b[0][0], bytearray(b[1].toArray().tobytes()))).toDF("block long, projected binary")
        ids = ids.join(results, "block")
    else:
        ids = ids.withColumn("projected", F.lit(b""))
    count = len(values)

    def unpack(batches):
        for batch in batches:
            for row in batch.select(["ids", "deviations", "projected"]).to_pylist():
                size = len(row["ids"])
                whitened = np.full((size, count), np.nan)
                whitened[:, :real] = np.frombuffer(row["projected"]).reshape(-1, max(real, 1))[:size, :real] if real else 0
                columns = [
                    pa.array(np.repeat(np.array(row["ids"], object), count), pa.int64()),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * count, n)),
                    pa.array(np.repeat(np.array(row["deviations"], np.int64), count)),
                    pa.array(whitened.ravel(), from_pandas=True),
                    pa.array(explained * size, pa.float64()),
                    pa.array([error] * (size * count), pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return ids.mapInArrow(unpack, f"{id_column} long, {out}")
