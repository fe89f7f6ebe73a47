"""Small helpers shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def with_results(df: DataFrame, row: str, **results: Column) -> DataFrame:
    """The columns of the struct column ``row``, followed by ``results``.

    A result takes the place of an input column with the same name in any case.
    """
    taken = {name.lower() for name in results}
    kept = [f for f in df.schema[row].dataType.names if f.lower() not in taken]
    return df.select(*(F.col(row).getField(f).alias(f) for f in kept), *(c.alias(n) for n, c in results.items()))


def like_input(df: DataFrame, original: DataFrame) -> DataFrame:
    """``df`` with exactly the columns, order and types of ``original``."""
    return df.select(*(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in original.schema.fields))


_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches() -> None:
    """Hand rows to Python workers in batches of at most about 8 MB, unless the session sets a size itself.

    By default only the rows of a batch are counted, and 10,000 texts can take any amount of memory,
    several times over in the executor and in its workers.
    """
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_SETTING, None) in (None, "-1", str(2**31 - 1)):
        spark.conf.set(_BATCH_SETTING, str(8 << 20))


def free_reserves() -> None:
    """Give back to the system what Arrow keeps in reserve.

    Python workers live on from task to task, each with the reserves of its largest batch, beside all others of an executor.
    """
    pa.default_memory_pool().release_unused()
