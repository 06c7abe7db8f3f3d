"""Global numbering, prefix sums and ranks without funnelling rows through one task.

A window with no partition clause sends every row to a single task. Instead, rows are
range-partitioned on the ordering, each range is numbered on its own, and a table with
one row per range (so its size is bounded by the partition count) supplies each range's
offset. The ranged rows are stored first, which pins the sampled range bounds and
cuts the lineage, so numbering and offsets see the same partitions even after a retry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import ensure_checkpoint_dir, save_table

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _offsets(per_partition: DataFrame, count_col: str) -> DataFrame:
    # One row per range partition: the window below sees at most num_partitions rows.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return per_partition.select("_pid", F.coalesce(F.sum(count_col).over(before), F.lit(0)).alias("_offset"))


def number_rows(df: DataFrame, order: list[Column | str], key_col: str, start: int = 0,
                num_partitions: int | None = None) -> DataFrame:
    """Add key_col = start + 1, start + 2, ... following `order` over the whole DataFrame.

    The ordering columns must identify rows uniquely, so the numbering is deterministic.
    The ranges are numbered in parallel as described in the module docstring.
    """
    n = _partitions(df, num_partitions)
    ranged = save_table(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id()), "numbered-rows")
    with_pid = ranged.withColumn("_pid", F.shiftright(F.col("_mid"), _ROW_BITS))
    counts = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, "_n")
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    keyed = with_pid.join(F.broadcast(offsets), "_pid")
    key = (F.lit(start).cast("long") + F.col("_offset") + local + F.lit(1)).alias(key_col)
    return keyed.select(*[c for c in df.columns], key)


def prefix_sum(df: DataFrame, order: list[Column | str], weight: str, out_col: str,
               num_partitions: int | None = None) -> DataFrame:
    """Add out_col = total `weight` of the rows strictly before each row in `order`.

    Rows must be unique on the ordering (aggregate ties into one weighted row first).
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    within = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(within), F.lit(0))).checkpoint(eager=True)
    totals = local.groupBy("_pid").agg(F.sum(weight).alias("_n"))
    offsets = _offsets(totals, "_n")
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_local")).alias(out_col))


def global_rank(df: DataFrame, value: str, rank_col: str, descending: bool = True,
                num_partitions: int | None = None) -> DataFrame:
    """rank() over the whole DataFrame: 1 + the number of rows with a strictly better value.

    Equal values share a rank and the next rank skips. Ties are first collapsed into one
    weighted row per distinct value (partial aggregation before the shuffle), so a value
    shared by a large share of the rows costs one row in the ranking step.
    """
    counted = df.groupBy(value).agg(F.count(F.lit(1)).alias("_w"))
    ordering = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    ranked = prefix_sum(counted, [ordering], "_w", "_before", num_partitions)
    ranks = ranked.select(F.col(value).alias("_rank_value"), (F.col("_before") + 1).cast("int").alias(rank_col))
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_rank_value"]))
    return joined.drop("_rank_value")


def previous_in_group(df: DataFrame, group: str, order: list[str], value: str, out_col: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Add out_col = `value` of the row before this one within its group, in `order`; null
    for a group's first row (lag over a window partitioned by the group).

    A window partitioned by the group would put a group holding a large share of the rows
    into one task. Here rows are range-partitioned on (group, order...), so such a group is
    split across ranges; each range takes its lag locally, and a row that opens a range
    looks at the last row of the previous non-empty range, taken from a table with one
    row per range. The ordering must identify rows uniquely.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = _partitions(df, num_partitions)
    keys = [group, *order]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _ROW_BITS))
        .checkpoint(eager=True)
    )
    local = Window.partitionBy("_pid").orderBy("_mid")
    lagged = ranged.withColumn("_prev_group", F.lag(group).over(local)).withColumn(
        "_prev_value", F.lag(value).over(local)
    ).withColumn("_is_first", F.row_number().over(local) == 1)
    last_rows = ranged.groupBy("_pid").agg(
        F.max_by(F.struct(F.col(group).alias("g"), F.col(value).alias("v")), F.col("_mid")).alias("_last")
    )
    # One row per non-empty range: the window sees at most num_partitions rows.
    before = Window.orderBy("_pid")
    carried = last_rows.select("_pid", F.lag("_last").over(before).alias("_carry"))
    joined = lagged.join(F.broadcast(carried), "_pid", "left")
    prev_group = F.when(F.col("_is_first"), F.col("_carry.g")).otherwise(F.col("_prev_group"))
    prev_value = F.when(F.col("_is_first"), F.col("_carry.v")).otherwise(F.col("_prev_value"))
    same = prev_group.isNotNull() & (prev_group == F.col(group))
    return joined.select(*df.columns, F.when(same, prev_value).alias(out_col))
