"""Reading large CSV files with many tasks, although fields may hold line breaks.

A file is read as lines, in pieces. An odd number of quotes before a piece means that it starts
inside a quoted field, so the pieces' quotes are counted first; then each piece is cut into records
on its own. A record that runs on into later pieces is put together from their parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.session import new_work_dir

PIECE = ["_file", "_start"]
#: A record's place in its piece; the rest of a record that began in an earlier piece comes before all.
REST = -1


def split_records(lines: DataFrame) -> DataFrame:
    """(_file, _start, _at, _cut, _text) from lines (_file, _start, _inside, value) in file order.

    _inside tells whether the line's piece starts in a quoted field, _cut whether the record goes on
    in a later piece. Blank lines between records are left out, as are the CR before their ends.
    """
    rest = REST

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, inside, at, held = None, False, 0, []
        for batch in batches:
            rows = []
            for file, start, starts_inside, line in zip(*(column.to_pylist() for column in batch.columns)):
                if piece != (file, start):
                    if held:
                        rows.append((*piece, at, True, "\n".join(held)))
                    piece, inside, held = (file, start), starts_inside, []
                    at = rest if inside else 0
                held.append(line)
                inside ^= line.count('"') % 2 == 1
                if not inside:
                    text = "\n".join(held)
                    if at != rest:
                        text = text.removesuffix("\r")
                    if text or at == rest:
                        rows.append((file, start, at, False, text))
                        at += 1
                    held = []
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (
                pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.string()))], names=["_file", "_start", "_at", "_cut", "_text"])
        if held:
            yield pa.RecordBatch.from_pylist([{"_file": piece[0], "_start": piece[1], "_at": at, "_cut": True, "_text": "\n".join(held)}])

    return lines.mapInArrow(split, "_file string, _start long, _at long, _cut boolean, _text string")


def joined_records(parts: DataFrame) -> DataFrame:
    """The records that pieces cut, each at the place where it begins. There are at most two parts for each piece."""
    begins = F.when(F.col("_at") != REST, F.struct("_start", "_at"))
    in_file = Window.partitionBy("_file").orderBy("_start", "_at")
    owned = parts.withColumn("_owner", F.last(begins, ignorenulls=True).over(in_file))
    texts = F.transform(F.sort_array(F.collect_list(F.struct("_start", "_at", "_text"))), lambda part: part["_text"])
    return owned.groupBy("_file", "_owner").agg(F.regexp_replace(F.array_join(texts, "\n"), r"\r\z", "").alias("_text")).select(
        "_file", "_owner._start", "_owner._at", "_text")


def read_csv_records(spark: SparkSession, path: str, max_columns: int) -> DataFrame:
    """(_file, _start, _at, _fields) for each record of a folder of CSV files, headers included.

    Records stand in their file in the order of _start and _at, and _at counts from 0 for each
    _start. _fields has max_columns + 1 texts, null beyond the last field and where a field is
    empty. Fields that hold quotes must be quoted and the quotes doubled. The records are stored in
    the shared folder.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"), "value")
    quotes = lines.groupBy(PIECE).agg(F.sum(F.length(F.regexp_replace("value", '[^"]+', ""))).alias("_quotes"))
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    pieces = quotes.select(*PIECE, (F.coalesce(F.sum("_quotes").over(earlier), F.lit(0)) % 2 == 1).alias("_inside"))
    # One row for each piece of a file. The lines must keep their order, so only a broadcast will do.
    records = split_records(lines.join(F.broadcast(pieces), PIECE).select(*PIECE, "_inside", "value"))

    whole = ~F.col("_cut") & (F.col("_at") != REST)
    staged = new_work_dir(spark, "csv-records")
    records.write.parquet(f"{staged}/texts")
    texts = spark.read.parquet(f"{staged}/texts")
    names = [f"c{i}" for i in range(max_columns + 1)]
    parsed = F.from_csv("_text", ", ".join(f"{name} string" for name in names), {
        "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"})
    return texts.where(whole).select(*PIECE, "_at", "_text").union(joined_records(texts.where(~whole))).select(
        *PIECE, "_at", parsed.alias("_parsed")).select(*PIECE, "_at", F.array(*(F.col(f"_parsed.{name}") for name in names)).alias("_fields"))
