"""Batches for Python workers are bounded by bytes; a size that the session sets itself stays."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from revmart.llm.rows import bound_batches

SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_long_texts_come_in_small_batches(spark):
    @F.pandas_udf("int")
    def together(texts: pd.Series) -> pd.Series:
        return pd.Series([len(texts)] * len(texts))

    spark.conf.unset(SETTING)
    bound_batches()
    long = spark.range(0, 600, 1, 1).select(F.repeat(F.lit("a"), 100_000).alias("text"))
    assert long.select(together("text").alias("n")).agg(F.max("n")).first()[0] < 200
    spark.conf.set(SETTING, "1000000")
    bound_batches()
    assert spark.conf.get(SETTING) == "1000000"
    spark.conf.unset(SETTING)
