"""Column expressions over arrays within one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once for each row however often use refers to it."""
    return F.transform(F.array(value), use)[0]


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda so_far, n: so_far + n)


def running_totals(numbers: Column) -> Column:
    """At each place the sum up to and with it, from sums of blocks of about the square root of the size."""
    def with_blocks(numbers: Column, width: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / width).cast("int")),
                             lambda b: total(F.slice(numbers, b * width + 1, width)))
        return let(blocks, lambda sums: F.transform(numbers, lambda _, i: (
            total(F.slice(sums, F.lit(1), F.floor(i / width).cast("int")))
            + total(F.slice(numbers, i - i % width + 1, i % width + 1)))))

    return F.when(F.size(numbers) == 0, F.array().cast("array<int>")).otherwise(
        let(numbers, lambda n: let(F.ceil(F.sqrt(F.size(n))).cast("int"), lambda width: with_blocks(n, width))))
