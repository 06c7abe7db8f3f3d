"""Filter rows before a join that would move them for nothing."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20


def sieve(values: DataFrame) -> Callable[[Column], Column]:
    """A test that every one of the values passes, and few others; values has one column of longs.

    It is a Bloom filter of WORDS times 64 bits, so what the driver gathers and broadcasts is 8 MB at
    any size of the data. With very many values more others pass; the join after it decides.
    """
    spark = values.sparkSession
    value = F.xxhash64(values.columns[0])
    rows = values.select(F.pmod(value, F.lit(WORDS)).alias("word"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(value, 32), F.lit(64)).cast("int")).alias("bit")).groupBy("word").agg(
        F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(WORDS, np.int64)
    bits[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    shared = spark.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def passes(hashes: pa.Array) -> pa.Array:
        hashes = hashes.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[hashes % WORDS] >> ((hashes >> 32) % 64) & 1).astype(bool))

    return lambda column: passes(F.xxhash64(column))
