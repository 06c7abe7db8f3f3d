"""Integrity checks of star tables: required columns, unique keys and foreign keys.

Parquet tables accept nulls in required columns and know no keys, so these checks run
before every write. Each returns a small report DataFrame; `assert_*` raise on violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.schemas import FOREIGN_KEYS, NATURAL_KEYS, NULLABLE_COLUMNS, PRIMARY_KEYS, STAR_SCHEMAS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def required_columns(table: str) -> list[str]:
    return [f.name for f in STAR_SCHEMAS[table].fields if (table, f.name) not in NULLABLE_COLUMNS]


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """One row per required column of a table with its null count (NaN is not null)."""
    cols = required_columns(table)
    counted = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stacked = counted.unpivot([], cols, "column_name", "null_count")
    return stacked.select(F.lit(table).alias("table_name"), "column_name", F.col("null_count").cast("long"))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """Null counts of every required column of every given star table."""
    return _union([null_counts(df, name) for name, df in tables.items()])


def repeated_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Distinct non-null values occurring more than once, and the rows beyond the first."""
    groups = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    repeated = groups.where(F.col("_n") > 1)
    return repeated.agg(
        F.count(F.lit(1)).cast("long").alias("repeated_values"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "repeated_values", "surplus_rows")


def unique_columns(table: str) -> list[str]:
    cols = [PRIMARY_KEYS[table]]
    if table in NATURAL_KEYS:
        cols.append(NATURAL_KEYS[table])
    return cols


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeats in the surrogate and natural keys of every given star table."""
    return _union([repeated_values(df, name, col) for name, df in tables.items() for col in unique_columns(name)])


def orphans(child: DataFrame, child_table: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-null key has no parent row, and child rows with a null key."""
    keys = child.select(F.col(column).alias("_k"))
    nulls = keys.where(F.col("_k").isNull()).agg(F.count(F.lit(1)).alias("null_rows"))
    present = keys.where(F.col("_k").isNotNull())
    parents = parent.select(F.col(parent_column).alias("_k"))
    missing = present.join(parents, "_k", "left_anti").agg(F.count(F.lit(1)).alias("orphan_rows"))
    tagged = missing.select(F.lit(0).alias("_side"), "orphan_rows", F.lit(0).cast("long").alias("null_rows")).unionByName(
        nulls.select(F.lit(1).alias("_side"), F.lit(0).cast("long").alias("orphan_rows"), "null_rows")
    )
    return tagged.agg(
        F.sum("orphan_rows").cast("long").alias("orphan_rows"), F.sum("null_rows").cast("long").alias("null_rows")
    ).select(F.lit(child_table).alias("table_name"), F.lit(column).alias("column_name"), "orphan_rows", "null_rows")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphans and nulls in the five foreign keys of the fact tables."""
    frames = [
        orphans(tables[child], child, col, tables[parent], parent_col)
        for child, col, parent, parent_col in FOREIGN_KEYS
        if child in tables and parent in tables
    ]
    return _union(frames)


class ConstraintViolation(RuntimeError):
    """A table breaks a constraint of the star schema; nothing was written."""


def new_row_problems(table: str, new: DataFrame, stored: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """What appending `new` to `stored` would break, one row per failed check (none when clean).

    Checks the new rows only: required values present (one aggregation), surrogate keys
    distinct and above every stored key, natural keys distinct and not stored yet, and
    every foreign key found in its (updated) parent.
    Columns: table_name, check_name, column_name, rows.
    """
    key = PRIMARY_KEYS[table]
    natural = NATURAL_KEYS.get(table)
    cols = required_columns(table)
    # New rows and the stored keys in one pass: the stored maximum comes from the same job.
    is_new = F.col("_new") == 1
    both = new.select(F.lit(1).alias("_new"), *cols).unionByName(
        stored.select(F.lit(0).alias("_new"), key), allowMissingColumns=True)
    stats = [F.count_if(is_new & F.col(c).isNull()).alias(f"null:{c}") for c in cols]
    stats += [F.count_if(is_new & F.col(key).isNotNull()).alias("_rows"),
              F.count_distinct(F.when(is_new, F.col(key))).alias("_keys"),
              F.min(F.when(is_new, F.col(key))).alias("_min"), F.max(F.when(~is_new, F.col(key))).alias("_stored_max")]
    if natural:
        stats.append(F.count_if(is_new & F.col(natural).isNotNull()).alias("_natural_rows"))
        stats.append(F.count_distinct(F.when(is_new, F.col(natural))).alias("_naturals"))
    agg = both.agg(*stats)
    checks = [F.struct(F.lit("not_null").alias("check_name"), F.lit(c).alias("column_name"),
                       F.col(f"null:{c}").cast("long").alias("rows")) for c in cols]
    checks.append(F.struct(F.lit("unique").alias("check_name"), F.lit(key).alias("column_name"),
                           (F.col("_rows") - F.col("_keys")).cast("long").alias("rows")))
    checks.append(F.struct(F.lit("already_stored").alias("check_name"), F.lit(key).alias("column_name"),
                           F.when(F.col("_min") <= F.col("_stored_max"), F.lit(1)).otherwise(F.lit(0))
                           .cast("long").alias("rows")))
    if natural:
        checks.append(F.struct(F.lit("unique").alias("check_name"), F.lit(natural).alias("column_name"),
                               (F.col("_natural_rows") - F.col("_naturals")).cast("long").alias("rows")))
    frames = [agg.select(F.explode(F.array(*checks)).alias("c")).select(
        F.lit(table).alias("table_name"), "c.check_name", "c.column_name", "c.rows")]
    if natural:
        clash = new.select(natural).join(stored.select(natural), natural, "left_semi").agg(F.count(F.lit(1)).alias("n"))
        frames.append(clash.select(F.lit(table).alias("table_name"), F.lit("already_stored").alias("check_name"),
                                   F.lit(natural).alias("column_name"), F.col("n").cast("long").alias("rows")))
    for child, col, parent, parent_col in FOREIGN_KEYS:
        if child == table and parent in parents:
            o = orphans(new, child, col, parents[parent], parent_col)
            frames.append(o.select("table_name", F.lit("foreign_key").alias("check_name"), "column_name",
                                   (F.col("orphan_rows") + F.col("null_rows")).alias("rows")))
    return _union(frames).where(F.col("rows") > 0)


def assert_no_problems(problems: DataFrame) -> None:
    """Raise when a problem report (see new_row_problems) has any row; runs as one job."""
    found = problems.collect()
    if found:
        detail = "; ".join(f"{r.table_name}.{r.column_name}: {r.check_name} ({r.rows} rows)" for r in found)
        raise ConstraintViolation(detail)


def assert_new_rows_valid(table: str, new: DataFrame, stored: DataFrame, parents: dict[str, DataFrame]) -> None:
    """Raise before appending `new` to `stored` when the result would break a constraint."""
    assert_no_problems(new_row_problems(table, new, stored, parents))
