"""Text quality: histogram gradient-boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from ordermill.llm.texts import bounded, id_and_text, id_type, in_fold, read_documents, utf8_bytes
from ordermill.session import new_work_dir

#: Classes of bytes, whose shares of a text are statistics; each is a string of ASCII characters.
CLASSES = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "space": " \t\r\f\v", "newline": "\n",
    "stop": ".?", "shout": "!", "comma": ",;:", "symbol": "#*$%&|<>{}[]=+~^_/\\@", "other": "\"'()-`",
}
STATISTICS = [*CLASSES, "non_ascii", "log_bytes", "bytes_per_word", "distinct_words", "distinct_lines", "words_per_line"]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of docs: id and STATISTICS of the whole text; a null or empty text has zeros."""
    schema = StructType([StructField("id", id_type(docs, id_col)), *(StructField(s, FloatType()) for s in STATISTICS)])
    kinds = np.zeros(256, np.uint8)
    for kind, characters in enumerate(CLASSES.values(), start=1):
        kinds[list(characters.encode())] = kind
    kinds[128:] = len(CLASSES) + 1

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            data, offsets = utf8_bytes(batch.column(1))
            kind, size = kinds[data], np.maximum(1, np.diff(offsets))
            rows = np.zeros((batch.num_rows, len(STATISTICS)), np.float32)
            for column in range(len(CLASSES) + 1):
                before = np.concatenate([[0], np.cumsum(kind == column + 1)])
                rows[:, column] = np.diff(before[offsets]) / size
            for row, text in zip(rows, batch.column(1).to_pylist()):
                if words := text.split():
                    lines = text.split("\n")
                    row[-4:] = (len(text) / len(words), len(set(words)) / len(words), len(set(lines)) / len(lines),
                                len(words) / len(lines))
            rows[:, -5] = np.log1p(np.diff(offsets))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in rows.T)], names=schema.names)

    return id_and_text(docs, id_col, text_col).mapInArrow(measure, schema)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees as arrays: node i has the children 2i + 1 and 2i + 2."""

    start: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # go right if the statistic is greater
    leaf: np.ndarray  # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities; all rows go down a tree together, one level at a time."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_forest(rows: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 4, bins: int = 64,
               rate: float = 0.2, ridge: float = 1.0, least: int = 5) -> Forest:
    """Boost trees on the logistic loss. A split is sought among the bins' edges, from histograms of
    first and second derivatives. Without labels, every score is a half."""
    mean = (labels.sum() + 1) / (len(labels) + 2)
    inner = 2 ** depth - 1
    forest = Forest(float(np.log(mean / (1 - mean))), np.zeros((trees, inner), np.int64),
                    np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not len(labels):
        return forest
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)])
    total = np.full(len(labels), forest.start)
    for tree in range(trees):
        odds = 1 / (1 + np.exp(-total))
        first, second = labels - odds, odds * (1 - odds)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            here, count = node - (2 ** level - 1), 2 ** level
            best = np.full(count, 1e-6)
            for feature, column in enumerate(binned):
                cell = here * bins + column
                g, h, n = (np.bincount(cell, w, count * bins).reshape(count, bins).cumsum(axis=1) for w in (first, second, None))
                whole = g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain = g ** 2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - whole
                gain[(n < least) | (n[:, -1:] - n < least)] = 0
                gain[:, len(edges[feature]):] = 0
                cut = gain.argmax(axis=1)
                for i in np.flatnonzero(gain[np.arange(count), cut] > best):
                    best[i] = gain[i, cut[i]]
                    forest.feature[tree, count - 1 + i] = feature
                    forest.threshold[tree, count - 1 + i] = edges[feature][cut[i]]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), forest.feature[tree, node]] > forest.threshold[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (first, second))
        forest.leaf[tree] = rate * g / (h + ridge)
        total += forest.leaf[tree, leaf]
    return forest


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_training_docs: int = 200_000) -> DataFrame:
    """One row (id_col, score) for each row of docs; score is the probability of the label 1.

    Learns from docs whose id has a non-null label in labels, about max_training_docs of them at
    most, chosen by a hash. Every row gets a score: empty and null texts by their zero statistics,
    and a half where nothing is labelled. Repeated rows and labels each count.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "document-statistics")
    document_statistics(docs, id_col, text_col).write.parquet(path)  # texts are read once
    statistics = spark.read.parquet(path)
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("double").alias("label")).dropna()
    labelled = statistics.join(known, "id")
    parts = 1 << 20
    share = min(1.0, max_training_docs / max(1, known.count()))
    sample = labelled.where(F.pmod(F.xxhash64("id"), F.lit(parts)) <= int(parts * share)).drop("id").toPandas()
    sample = sample.sort_values(list(sample.columns)).to_numpy(np.float64)
    forest = fit_forest(sample[:, :-1], sample[:, -1])
    schema = StructType([StructField(id_col, id_type(docs, id_col)), StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[1:]], axis=1).astype(np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(forest.score(rows))], names=schema.names)

    return statistics.mapInArrow(score, schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document; labels of a third of them are held out to measure it."""
    held_out = in_fold(F.col("doc_id"), 3, 1)
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out)
    scored = score_quality(read_documents(spark, tables), labels)
    return scored.withColumns({"held_out": held_out, "predicted": (F.col("score") >= 0.5).cast("int")})
