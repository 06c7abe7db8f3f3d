"""Shared ground of the text operators: the two columns they read, and Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns id and text alone, so no other column can clash; a null text becomes empty."""
    return docs.select(F.col(f"`{id_col}`").alias("id"),
                       F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))


def document_key(id_col: Column, text: Column) -> Column:
    """Identifies a document by its id and text. As a struct it joins on null ids too, and rows
    that repeat an id with another text stay apart."""
    return F.struct(id_col.alias("id"), F.xxhash64(text).alias("digest"))


def id_type(docs: DataFrame, id_col: str) -> DataType:
    return docs.schema[id_col].dataType


def in_fold(id_col: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of the id as text falls into a fold; a null id is in none."""
    return F.coalesce(F.crc32(id_col.cast("string")) % folds == fold, F.lit(False))


def bounded(batches: Iterator[pa.RecordBatch], max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches of (id, text) so that each holds max_bytes of text, or a single longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset at which each begins (and the last ends)."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    joined = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data else np.zeros(0, np.uint8)
    return joined, offsets - offsets[0]
