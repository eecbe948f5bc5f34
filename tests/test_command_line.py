"""The command-line runner writes a job's result where asked."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from equity_income.__main__ import main


def test_writes_the_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "sectors")
    main(["largest_sectors", sf0001, "--output", out])
    rows = spark.read.parquet(out).collect()
    assert rows and [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == list(range(1, len(rows) + 1))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["top_yield_premiums", sf0001, "--output", out])
    assert spark.read.parquet(out).count() == len(rows)
