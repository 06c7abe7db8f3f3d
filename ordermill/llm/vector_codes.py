"""Compress vectors into one byte for each of their parts, with codebooks trained by Spark jobs (product quantisation).

Distances are whole numbers, so codes don't depend on how Spark splits the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.session import new_work_dir

#: With larger components, squared distances might not fit in a long.
MOST = 1 << 16
STATE = "id {kind}, label {label}, points array<int>, codes binary, distances array<long>"


def is_finite(vector: Column) -> Column:
    """Whether the vector has components, and all are numbers other than NaN and the infinities."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each entry, in whole numbers."""
    return (points ** 2).sum(axis=1)[:, None] - 2 * (points @ entries.T) + (entries ** 2).sum(axis=1)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each point's nearest entries, and its distance."""
    found = distances(points, entries)
    codes = found.argmin(axis=1)
    return codes, found[np.arange(len(points)), codes]


def reassign(points: np.ndarray, codes: np.ndarray, stored: np.ndarray, entries: np.ndarray,
             moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """nearest(points, entries), from the codes and distances before the moved entries changed.

    Where a point's own entry stayed, the others that stayed can't be nearer now: only moved ones
    are compared with the stored distance. Points whose entry moved are compared with all.
    """
    codes, stored = codes.copy(), stored.copy()
    lost = moved[codes]
    if lost.any():
        codes[lost], stored[lost] = nearest(points[lost], entries)
    active = np.flatnonzero(moved)
    kept = np.flatnonzero(~lost)
    if len(active) and len(kept):
        found, least = nearest(points[kept], entries[active])
        found = active[found]
        better = (least < stored[kept]) | ((least == stored[kept]) & (found < codes[kept]))
        codes[kept[better]], stored[kept[better]] = found[better], least[better]
    return codes, stored


def rows_of(lists: pa.Array, count: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(count, -1)


def lists_of(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel(), kind))


def assigned(vectors: DataFrame, schema: str, codebooks: np.ndarray, before: np.ndarray | None, scale: int) -> DataFrame:
    """Every vector with its codes in codebooks (part, entry, component).

    Without codebooks from before, vectors has the raw components; else it is a result for these.
    """
    parts = len(codebooks)
    moved = None if before is None else (codebooks != before).any(axis=2)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            points = rows_of(batch.column(2), n)
            if moved is None:
                points = np.floor(points.astype(np.float64) * scale)
                if np.abs(points).max() >= MOST * scale:
                    raise ValueError(f"components must be smaller than {MOST}")
            points = points.astype(np.int64)
            by_part = points.reshape(n, parts, -1)
            codes, least = np.empty((n, parts), np.uint8), np.empty((n, parts), np.int64)
            if moved is not None:
                old = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(n, parts).astype(np.int64)
                stored = rows_of(batch.column(4), n)
            for part, entries in enumerate(codebooks):
                codes[:, part], least[:, part] = nearest(by_part[:, part], entries) if moved is None else reassign(
                    by_part[:, part], old[:, part], stored[:, part], entries, moved[part])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), lists_of(points, pa.int32()),
                pa.array([row.tobytes() for row in codes], pa.binary()), lists_of(least, pa.int64())],
                names=["id", "label", "points", "codes", "distances"])

    return vectors.mapInArrow(assign, schema)


def centred(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means, rounded down, of the parts assigned to them; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, width + 1), np.int64)  # the last column counts
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            points = rows_of(batch.column(0), n).reshape(n, parts, width)
            codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(n, parts)
            for part in range(parts):
                np.add.at(sums, (part * entries + codes[:, part].astype(np.int64), slice(0, width)), points[:, part])
                sums[part * entries: (part + 1) * entries, width] += np.bincount(codes[:, part], minlength=entries)
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], names=["place", "total"])

    sums = np.zeros(parts * entries * (width + 1), np.int64)
    found = state.select("points", "codes").mapInArrow(add_up, "place long, total long").groupBy("place").agg(
        F.sum("total").alias("total")).toArrow()  # a row for each number in the codebooks at most
    sums[found["place"].to_numpy()] = found["total"].to_numpy()
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), codebooks)


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str | None = None,
                     parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """(id, label, codes, error) for each usable vector, and the codebooks (part, entry, component).

    Components are taken as floor(scale * x). codes has a byte for each part, the place of its
    nearest entry (the first of several), and error is the squared distance to all of them. The
    codebooks start from the vectors with the smallest ids and are centred `rounds` times. Each
    round stores its codes and distances, so the next one compares only what can have changed.

    Vectors that are null or empty, or hold null, NaN or an infinity, have no row; nor have those of
    another length than the one with the smallest id. Repeated rows count each, equal ids are
    ordered by their vectors, a null id comes last. Without usable vectors the result is empty.
    """
    spark = vectors.sparkSession
    if not 0 < entries <= 256:
        raise ValueError("an entry's place must fit in a byte")
    label = F.col(f"`{label_col}`") if label_col else F.lit(None).cast("string")
    usable = vectors.select(F.col(f"`{id_col}`").alias("id"), label.alias("label"), F.col(f"`{vector_col}`").alias("vector")).where(
        is_finite(F.col("vector")))
    by_id = [F.col("id").asc_nulls_last(), F.col("vector")]
    first = usable.orderBy(*by_id).first()
    schema = STATE.format(kind=usable.schema["id"].dataType.simpleString(), label=usable.schema["label"].dataType.simpleString())
    if first is None:
        return spark.createDataFrame([], schema).selectExpr("id", "label", "codes", "0L as error"), np.zeros((parts, 0, 0), np.int64)
    if len(first["vector"]) % parts:
        raise ValueError(f"vectors of {len(first['vector'])} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size("vector") == len(first["vector"]))
    start = np.array([row["vector"] for row in usable.orderBy(*by_id).limit(entries).collect()], np.float64)
    codebooks = np.floor(start * scale).astype(np.int64).reshape(len(start), parts, -1).transpose(1, 0, 2)

    state, before = usable, None
    for left in range(rounds, -1, -1):
        path = new_work_dir(spark, "vector-codes")
        assigned(state, schema, codebooks, before, scale).write.parquet(path)
        state = spark.read.parquet(path)
        if left:
            before, codebooks = codebooks, centred(state, codebooks)
    return state.select("id", "label", "codes", F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b).alias("error")), codebooks


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding's code, its error and that of all embeddings with its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), label_col="label")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        F.col("id").alias("vec_id"), F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
