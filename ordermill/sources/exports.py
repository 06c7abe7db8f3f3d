"""Reading raw order exports.

An export is read by column name: the known columns are cast to their types, text that
spells "no value" becomes null, and columns the cleaning does not know pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ordermill.config import NULL_TOKENS
from ordermill.functions.text import null_if_token
from ordermill.schemas import BOOKKEEPING_TYPES, EXPORT_LINE, EXPORTED_AT, KNOWN_EXPORT_COLUMNS
from ordermill.sources.csv_records import read_csv_records


def normalize_exports(raw: DataFrame, null_tokens=NULL_TOKENS) -> DataFrame:
    """Type the known columns by name, turn null tokens into nulls, keep unknown columns.

    Output order: export_line, exported_at, the known columns in canonical order, then
    unknown columns in their input order. Raises when a known column is missing.
    Rows without an export_line are numbered as they come (see with_source_order).
    """
    present = set(raw.columns)
    missing = [name for name, _ in KNOWN_EXPORT_COLUMNS if name not in present]
    if missing:
        raise ValueError(f"export lacks known columns: {', '.join(missing)}")
    if EXPORT_LINE not in present:
        raw = raw.withColumn(EXPORT_LINE, F.monotonically_increasing_id())
    if EXPORTED_AT not in present:
        raw = raw.withColumn(EXPORTED_AT, F.lit(None).cast(BOOKKEEPING_TYPES[EXPORTED_AT]))
    typed = dict(raw.dtypes)
    known = {name for name, _ in KNOWN_EXPORT_COLUMNS} | {EXPORT_LINE, EXPORTED_AT}

    def typed_col(name, dtype):
        c = F.col(name)
        if typed[name] != dtype.simpleString():
            c = c.try_cast(dtype)
        if isinstance(dtype, StringType):
            c = null_if_token(c, null_tokens)
        return c.alias(name)

    cols = [typed_col(EXPORT_LINE, BOOKKEEPING_TYPES[EXPORT_LINE]),
            typed_col(EXPORTED_AT, BOOKKEEPING_TYPES[EXPORTED_AT])]
    cols += [typed_col(name, dtype) for name, dtype in KNOWN_EXPORT_COLUMNS]
    for name in raw.columns:
        if name in known:
            continue
        c = F.col(name)
        if typed[name] == "string":
            c = null_if_token(c, null_tokens)
        cols.append(c.alias(name))
    return raw.select(*cols)


def with_source_order(raw: DataFrame) -> DataFrame:
    """Number the rows of an export without an export_line as they stand in its files.

    A scan packs pieces of files into partitions by size, so rows are ordered by file path, the
    start of the piece and the row within it. Only the list of pieces is sorted and broadcast.
    """
    if EXPORT_LINE in raw.columns:
        return raw
    piece = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                       F.monotonically_increasing_id().alias("_row"))
    pieces = piece.select("_file", "_start").distinct().withColumn("_piece", F.row_number().over(Window.orderBy("_file", "_start")))
    row_bits = 33  # of the generated id, the rest is the partition
    line = F.shiftleft(F.col("_piece").cast("long"), row_bits) + F.col("_row").bitwiseAND(F.lit((1 << row_bits) - 1))
    return piece.join(F.broadcast(pieces), ["_file", "_start"]).withColumn(EXPORT_LINE, line).drop("_file", "_start", "_row", "_piece")


def read_order_exports(spark: SparkSession, path: str, null_tokens=NULL_TOKENS) -> DataFrame:
    """Read an export stored as Parquet and normalise it (see normalize_exports)."""
    return normalize_exports(with_source_order(spark.read.parquet(path)), null_tokens)


def read_order_exports_csv(spark: SparkSession, path: str, null_tokens=NULL_TOKENS, max_columns: int = 64) -> DataFrame:
    """Read an export that arrives as a folder of CSV files, each with its own header.

    Fields are found by the header of their own file, so files may order columns differently;
    quoted line breaks and doubled quotes are understood and nothing is trimmed. Rows without an
    export_line get their position over all files in the order of their names: 1, 2, and so on.
    Raises when a file lacks a known column or has more than max_columns. Large files are read by
    many tasks (see read_csv_records).
    """
    rows = read_csv_records(spark, path, max_columns)
    place = F.struct("_start", "_at")
    files = rows.where("_at = 0").groupBy("_file").agg(F.min_by("_fields", place).alias("_header"), F.min(place).alias("_header_at"))
    bad = files.where(F.get("_header", F.lit(max_columns)).isNotNull() | (F.size(F.array_except(
        F.array(*(F.lit(name) for name, _ in KNOWN_EXPORT_COLUMNS)), "_header")) > 0)).select("_file").head(5)
    if bad:
        raise ValueError(f"export files lack known columns or have over {max_columns}: {', '.join(f._file for f in bad)}")
    header = [r[0] for r in files.select(F.posexplode("_header").alias("at", "name")).where("name is not null").groupBy(
        "name").agg(F.min("at").alias("at")).orderBy("at", "name").collect()]  # column names, not rows
    # One row for each piece of a file: how many records stand before it, and how many headers up to it.
    by_place = Window.orderBy("_file", "_start")
    pieces = rows.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n")).select(
        "_file", "_start", (F.sum("_n").over(by_place) - F.col("_n")).alias("_before"), F.dense_rank().over(
            Window.orderBy("_file")).alias("_headers"))
    numbered = rows.join(files, "_file").where(place > F.col("_header_at")).join(pieces, ["_file", "_start"])
    fields = [F.get("_fields", F.array_position("_header", F.lit(name)).cast("int") - 1).alias(name) for name in header]
    if EXPORT_LINE not in header:
        fields.append((F.col("_before") + F.col("_at") + 1 - F.col("_headers")).alias(EXPORT_LINE))
    return normalize_exports(numbered.select(*fields), null_tokens)


def ingest_csv_exports(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Load a folder of CSV exports into a typed Parquet table and return it, rows numbered by source_line."""
    rows = read_order_exports_csv(spark, path)
    rows.withColumnRenamed(EXPORT_LINE, "source_line").drop(EXPORTED_AT).write.parquet(table)
    return spark.read.parquet(table)
