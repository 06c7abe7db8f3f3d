"""Near-duplicate documents: a similarity join on word n-grams by MinHash banding, verified on full sets."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ordermill.llm.graphs import connected_components
from ordermill.llm.rolling import StretchHasher, mixed, word_hashes
from ordermill.llm.texts import bounded, id_and_text, read_documents
from ordermill.session import new_work_dir

WHITE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def bands_for(threshold: float, recall: float, rows: int) -> int:
    """The fewest bands of so many rows that find a pair at the threshold with this probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))


def shingles(texts: pa.Array, size: int, hasher: StretchHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words of each text, and the offset at which each text's begin.

    Words are lower-cased and end at ASCII white space. A text of fewer words has one run of all.
    """
    words, first = word_hashes(texts, WHITE, hasher)
    counts = np.diff(first)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], runs)
    last = np.repeat(first[1:], runs)
    found = np.zeros(len(at), np.uint64)
    for step in range(size):
        there = at + step < last
        found = mixed(found + np.where(there, words[np.minimum(at + step, max(len(words) - 1, 0))], np.uint64(1)) if len(words) else found)
    return found, begin


def band_hashes(found: np.ndarray, begin: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """texts x bands: hashes of each band's minima; texts without words have none to use."""
    some = np.flatnonzero(np.diff(begin))
    joined = np.zeros((len(some), bands), np.uint64)
    keys = np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 31, (bands, rows, 2), np.uint32) * np.uint32(2) + np.uint32(1)
    low, high = found.astype(np.uint32), (found >> np.uint64(32)).astype(np.uint32)
    for band in range(bands):
        value = np.full(len(some), band, np.uint64)
        for times, plus in keys[band]:
            value = mixed(value + np.minimum.reduceat(low * times ^ high * plus, begin[some]))
        joined[:, band] = value
    return joined


def links_within(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Whether the Jaccard similarity of each two sets is at least the threshold."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column, owner = column[shared[column] > 1], owner[shared[column] > 1]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common, width = np.zeros((len(sets), len(sets)), np.float32), 4096
    starts = np.flatnonzero(np.diff(column, prepend=-1))
    dense = np.cumsum(np.diff(column, prepend=-1) > 0) - 1
    for first in range(0, len(starts), width):
        stop = starts[first + width] if first + width < len(starts) else len(column)
        held = np.zeros((len(sets), width), np.float32)
        held[owner[starts[first]: stop], dense[starts[first]: stop] - first] = 1
        common += held @ held.T
    return common * (1 + threshold) >= threshold * (sizes[:, None] + sizes) - 1e-6


def join_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                         threshold: float = 0.8, recall: float = 0.99, rows: int = 8, block: int = 400) -> DataFrame:
    """One row for each row of docs: (id_col, class_id, n_links).

    n_links counts the other rows whose text has a Jaccard similarity of at least `threshold` on
    runs of `size` words; class_id is the smallest id that can be reached over such links, and the
    row's own id where there is none. Texts without words, null ones too, have no links. Repeated
    rows link to each other like any copies; null ids never name a class with other ids.

    Copies count as one text with a weight. Texts that share a band's minima are candidates, and
    so is all they connect. Within such a group every two texts are compared on their full sets,
    in blocks dealt over the cluster; blocks return sums and a spanning forest instead of pairs.
    """
    spark = docs.sparkSession
    bands = bands_for(threshold, recall, rows)
    texts = id_and_text(docs, id_col, text_col).withColumn("node", F.xxhash64("text"))

    def saved(frame: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = StretchHasher()
        for batch in bounded(batches):
            found, begin = shingles(batch.column(1), size, hasher)
            some = np.flatnonzero(np.diff(begin))
            if len(some):
                hashes = band_hashes(found, begin, bands, rows).view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * bands, hashes.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(some)), lists], names=["node", "bands"])

    signed = saved(texts.select("node", "text").mapInArrow(sign, StructType([
        StructField("node", LongType()), StructField("bands", ArrayType(LongType()))])), "bands")
    banded = signed.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most")
    groups = saved(connected_components(banded.join(shared, "band").select(F.col("node").alias("a"), F.col("least").alias("b"))), "groups")

    copies = saved(texts.groupBy("node").agg(F.min("id").alias("least_id"), F.count("*").alias("copies")), "copies")
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    members = groups.join(blocks, "component").join(copies, "node")
    chosen = texts.join(members.withColumnRenamed("node", "member"), (F.col("node") == F.col("member"))
                        & F.col("id").eqNullSafe(F.col("least_id"))).select("node", "text", "component", "blocks", "copies")

    set_schema = StructType([StructField("node", LongType()), StructField("component", LongType()), StructField("blocks", IntegerType()),
                             StructField("copies", LongType()), StructField("grams", ArrayType(LongType()))])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = StretchHasher()
        for batch in bounded(batches):
            found, begin = shingles(batch.column(1), size, hasher)
            sets = [np.unique(found[a:b]).view(np.int64) for a, b in zip(begin, begin[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array(sets, pa.list_(pa.int64()))], names=set_schema.names)

    own = F.pmod(F.hash("node"), F.col("blocks"))
    dealt = chosen.mapInArrow(gather, set_schema).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        links = links_within([np.asarray(s) for s in table["grams"].to_numpy()], threshold)
        mine = table["own"].to_numpy()
        if table["low"][0].as_py() != table["high"][0].as_py():  # pairs within a block are compared elsewhere
            links &= mine[:, None] != mine
        np.fill_diagonal(links, False)
        root = np.arange(len(nodes))
        while True:
            least = np.minimum(root, np.where(links, root, len(nodes)).min(axis=1, initial=len(nodes)))
            if (least == root).all():
                break
            root = least
        linked = links.any(axis=1)
        return pa.table({"node": nodes[linked], "root": nodes[root][linked],
                         "n": (links @ table["copies"].to_numpy().astype(np.int64))[linked]})

    found = saved(dealt.groupBy("component", "low", "high").applyInArrow(compare, StructType([
        StructField("node", LongType()), StructField("root", LongType()), StructField("n", LongType())])), "links")
    classes = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    least = classes.join(copies, "node").groupBy("component").agg(F.min("least_id").alias("class_id"))
    known = copies.join(links, "node", "left").join(classes, "node", "left").join(least, "component", "left").select(
        F.col("node").alias("known"), F.coalesce("class_id", "least_id").alias("class_id"),
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    worded = F.btrim("text", F.lit(" \t\n\x0b\x0c\r")) != ""
    return texts.select("id", "node", worded.alias("worded")).join(known, F.col("node") == F.col("known")).select(
        F.col("id").alias(id_col), F.when(F.col("worded"), F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        F.when(F.col("worded"), F.col("n_links")).otherwise(0).alias("n_links"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """docs with one document of each class, the one with the smallest id; takes the join's options.

    Of rows that repeat an id and text one stays. Rows with a null id stay unless their class has
    another id.
    """
    classes = join_near_duplicates(docs, id_col, text_col, **options)
    first = classes.where(F.col("class_id").eqNullSafe(F.col(f"`{id_col}`"))).select(F.col("class_id").alias("first_id")).distinct()
    return docs.join(first, docs[id_col].eqNullSafe(first["first_id"]), "left_semi").dropDuplicates([id_col, text_col])


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-duplicates of every document, and with how many others it is linked."""
    return join_near_duplicates(read_documents(spark, tables))
