"""Remove long byte strings that occur more than once anywhere, found by refining suffix buckets.

Every suffix is first in the bucket of its leading q-gram. A bucket is refined by the bucket at a later
offset: what starts alike and goes on alike there is alike over the length of both. Refined buckets
serve the next step again, which doubles the length until it is that of the strings sought.

Only sampled suffixes are compared globally. Of the q-grams within a string of the length sought, the
one with the least hash is its anchor. Equal strings have equal anchors at equal places, so a string
can only repeat where its anchor's bucket has other members, and strings with one anchor are
compared together. What such runs don't settle as a whole is compared string by string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ordermill.llm.rolling import StretchHasher, mixed
from ordermill.llm.sieve import sieve
from ordermill.llm.texts import bounded, id_and_text, id_type, read_documents, utf8_bytes
from ordermill.session import new_work_dir


def gram_buckets(data: np.ndarray, gram: int, hasher: StretchHasher) -> np.ndarray:
    """The bucket of each suffix with at least `gram` bytes."""
    if len(data) < gram:
        return np.zeros(0, np.uint64)
    return hasher.read(data).hash(slice(0, len(data) - gram + 1), slice(gram, len(data) + 1))


def refine(buckets: np.ndarray, depth: int, length: int) -> np.ndarray:
    """Buckets of suffixes alike over `length` bytes, from those alike over `depth`."""
    while depth < length:
        later = min(depth, length - depth)
        buckets = mixed(buckets[: max(0, len(buckets) - later)] * np.uint64(3) + buckets[later:])
        depth += later
    return buckets


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each `width` neighbours: that of the end of one block and the start of the next."""
    count = len(values) - width + 1
    if count <= 0:
        return values[:0]
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1: width - 1 + count])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int, hasher: StretchHasher):
    """Runs of neighbouring strings of `length` bytes with the same anchor.

    Returns for each run the text it is in, the bucket of its anchor, that of the whole run, and the
    offsets in the text at which its first and last string begin.
    """
    grams = gram_buckets(data, gram, hasher)
    strings = refine(grams, gram, length)
    ranked = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)  # the first of equals
    anchor = (sliding_least(ranked, length - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    sizes = np.diff(offsets)
    text = np.flatnonzero(sizes >= length)
    if not len(text):
        return (np.zeros(0, np.int64),) * 5
    count = sizes[text] - length + 1
    before = np.cumsum(count) - count
    at = np.arange(count.sum()) + np.repeat(offsets[text] - before, count)  # where strings begin
    new = np.diff(anchor[at], prepend=-1) != 0
    new[before] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    owner = np.repeat(text, count)[first]
    # A run is shorter than a string, so its first and last string hold all of it.
    whole = mixed(strings[at[first]] * np.uint64(5) + strings[at[last]] + (last - first).astype(np.uint64))
    return owner, grams[anchor[at[first]]].view(np.int64), whole.view(np.int64), at[first] - offsets[owner], at[last] - offsets[owner]


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400,
                          gram: int = 256, with_text: bool = True) -> DataFrame:
    """One row for each row of docs: (id_col, n_bytes, n_removed, n_spans, kept_sha256[, kept]).

    Each byte goes that lies in a string of `length` bytes which also starts elsewhere, in the same
    text or another. kept is what remains, as binary: a cut may split a character. Null and empty
    texts have 0 bytes. A repeated row counts as another text; null ids are kept like others.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs, id_col, text_col).withColumn("digest", F.xxhash64("text"))

    def saved(frame: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    run_schema = StructType([*(StructField(c, LongType()) for c in ("digest", "anchor", "whole")),
                             StructField("first", IntegerType()), StructField("last", IntegerType())])

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = StretchHasher()
        for batch in bounded(batches):
            owner, anchor, whole, first, last = anchored_runs(*utf8_bytes(batch.column(1)), length, gram, hasher)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), pa.array(anchor), pa.array(whole),
                                              pa.array(first, pa.int32()), pa.array(last, pa.int32())], names=run_schema.names)

    sampled = saved(texts.select("digest", "text").mapInArrow(sample, run_schema), "suffix-runs")
    shared = sieve(sampled.groupBy("anchor").count().where("count > 1").select("anchor"))
    runs = saved(sampled.where(shared(F.col("anchor"))), "suffix-shared-runs")
    kinds = saved(runs.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min(F.struct("digest", "first", "last")).alias("one")),
                  "suffix-buckets")
    settled = runs.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"])
    differing = kinds.groupBy("anchor").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a != b")
    # One run stands for its equals: whatever it shares with a different run, they share too.
    unsettled = saved(kinds.join(differing.select("anchor"), "anchor").groupBy(F.col("one.digest").alias("of")).agg(
        F.collect_list(F.struct("one.first", "one.last")).alias("runs")), "suffix-unsettled")
    string_schema = StructType([StructField("digest", LongType()), StructField("string", LongType()), StructField("first", IntegerType())])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = StretchHasher()
        for batch in bounded(batches):
            for row, spans in enumerate(batch.column(2).to_pylist()):
                data, _ = utf8_bytes(batch.column(1).slice(row, 1))
                strings = refine(gram_buckets(data, gram, hasher), gram, length)
                at = np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.full(len(at), row))),
                                                  pa.array(strings[at].view(np.int64)), pa.array(at, pa.int32())], names=string_schema.names)

    sought = texts.where(sieve(unsettled.select("of"))(F.col("digest"))).join(unsettled, F.col("digest") == F.col("of"))
    strings = saved(sought.select("digest", "text", "runs").mapInArrow(single, string_schema), "suffix-strings")
    twice = saved(strings.groupBy("string").count().where("count > 1").select("string"), "suffix-repeated")
    repeated = strings.where(sieve(twice)(F.col("string"))).join(twice, "string")
    spans = saved(settled.select("digest", "first", "last").union(repeated.selectExpr("digest", "first", "first as last")).groupBy(
        F.col("digest").alias("of")).agg(F.collect_set(F.struct("first", "last")).alias("spans")), "suffix-spans")
    copied = texts.groupBy(F.col("digest").alias("copy")).count().where("count > 1").select("copy")
    kept_schema = StructType([StructField(id_col, id_type(docs, id_col)), *(StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                              StructField("kept_sha256", StringType())])
    if with_text:
        kept_schema = kept_schema.add("kept", "binary")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            rows = []
            for row, (size, digest, copied) in enumerate(zip(*(batch.column(i).to_pylist() for i in (2, 3, 5)))):
                data, _ = utf8_bytes(batch.column(1).slice(row, 1))
                n_spans, rest = 0, data
                if copied and size >= length:
                    n_spans, rest = 1, data[:0]
                elif batch.column(4)[row].is_valid:
                    found = batch.column(4)[row].values
                    begins, ends = (np.bincount(found.field(i).to_numpy(zero_copy_only=False) + i * length, minlength=size + 1)
                                    for i in (0, 1))
                    gone = np.cumsum(begins - ends)[:-1] > 0
                    n_spans, rest = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)), data[~gone]
                rest = rest.tobytes()
                rows.append((size, size - len(rest) if n_spans else 0, n_spans, hashlib.sha256(rest).hexdigest() if n_spans else digest,
                             *([rest] if with_text else [])))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names=kept_schema.names)

    # Texts that lose nothing needn't move: their size and digest are enough.
    moved = F.col("text") if with_text else F.when(sieve(spans.select("of"))(F.col("digest")), F.col("text")).otherwise("")
    every = texts.select("id", moved.alias("text"), F.octet_length("text").cast("long").alias("size"), F.sha2("text", 256).alias("sha"), "digest")
    return every.join(spans, F.col("digest") == F.col("of"), "left").join(copied, F.col("digest") == F.col("copy"), "left").select(
        "id", "text", "size", "sha", "spans", F.isnotnull("copy").alias("copied")).mapInArrow(remove, kept_schema)


def documents_without_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without the byte strings that occur more than once."""
    return remove_repeated_bytes(read_documents(spark, tables), with_text=False)
