"""Score texts by a bigram model with interpolated modified Kneser-Ney smoothing.

The model is two tables of hashes: how often each pair of neighbouring tokens occurs, and for each
token its count, how many tokens follow it once, twice and more often, and how many precede it. The
tokens of every text are its words and one end; a text begins as if after the end of another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ordermill.llm.hash_tables import BLOCKS, HashTable, Sums, blocks_of, store, worker_folder
from ordermill.llm.rolling import StretchHasher, mixed
from ordermill.llm.texts import bounded, id_and_text, id_type, in_fold, read_documents, utf8_bytes
from ordermill.session import new_work_dir

END = np.uint64(0x5851F42D4C957F2D)
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Text bytes to a part of a table; a part is merged in one task's memory. A process may map some
#: 2**16 files, and each part of the two tables has two.
PART_BYTES = 1 << 25
MOST_BITS = 13
SCORES = ("n_tokens", LongType()), ("n_known", LongType()), ("base_score", DoubleType()), ("score", DoubleType())


def tokens_of(texts: pa.Array, hasher: StretchHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens in a row, A-Z taken as a-z, and where each text's begin."""
    data, offsets = utf8_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = np.concatenate([[False], ~WHITE[data], [False]])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True  # words end with their text
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    first = np.searchsorted(starts, offsets)
    return np.insert(hasher.read(data).hash(starts, ends), first[1:], END), first[:-1] + np.arange(len(texts))


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """Each token's hash with the one before it. An end closes every text, so the first one follows the last."""
    return mixed(np.roll(tokens, 1) * np.uint64(0x9E3779B97F4A7C15) + tokens)


def discounts(counts: np.ndarray) -> np.ndarray:
    """What to take from a count of 0, 1, 2 and more, by how many counts are 1, 2, 3 and 4.

    A corpus too small for the estimate gets the usual constants.
    """
    n = np.asarray(counts, np.float64)
    if (n > 0).all():
        k = np.arange(1, 4)
        found = k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
        if ((found >= 0) & (found <= k)).all():
            return np.append(0, found)
    return np.array([0, 0.5, 1, 1.5])


def discounted(counts: np.ndarray, by: np.ndarray) -> np.ndarray:
    return counts - by[np.minimum(counts, 3).astype(np.int64)]


def count_of_counts(counts: np.ndarray) -> list[int]:
    return [(counts == k).sum() for k in range(1, 5)]


class LanguageModel:
    """A model learned from the column text of a table; every one of its rows counts."""

    def __init__(self, texts: DataFrame) -> None:
        spark = texts.sparkSession
        size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.bits = bits = min((size // PART_BYTES).bit_length(), MOST_BITS)
        folder = new_work_dir(spark, "language-model")

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = StretchHasher()
            pairs = (pairs_of(tokens_of(batch.column(1), hasher)[0]) for batch in bounded(batches))
            yield from blocks_of(((hashes, np.ones((len(hashes), 1))) for hashes in pairs), bits)

        both = texts.select(F.lit(0).alias("id"), "text")
        of_pairs = store(both.mapInArrow(count_pairs, BLOCKS), f"{folder}/pairs", bits, 1, "f4", lambda sums: count_of_counts(sums[:, 0]))
        self.pairs = pairs_folder = worker_folder(spark, f"{folder}/pairs")

        def count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Each of a pair's n occurrences adds 1/n, so a pair counts once."""
            hasher, table = StretchHasher(), HashTable(pairs_folder(), bits, 1, "f4")

            def sums_of(tokens: np.ndarray) -> Sums:
                times = table.find(pairs_of(tokens))[:, 0]
                words, place = np.unique(tokens, return_inverse=True)
                before = np.roll(place, 1)
                sums = [np.bincount(place, minlength=len(words)),
                        *(np.bincount(before, kind / times, len(words)) for kind in (times == 1, times == 2, times > 2)),
                        np.bincount(place, 1 / times, len(words))]
                return words, np.stack(sums, axis=1).astype(np.float64)

            yield from blocks_of((sums_of(tokens_of(batch.column(1), hasher)[0]) for batch in bounded(batches)), bits)

        of_words = store(both.mapInArrow(count_neighbours, BLOCKS), f"{folder}/words", bits, 5, "f8", lambda sums: [
            len(sums), sums[:, 0].sum(), sums[:, 4].sum(), *count_of_counts(sums[:, 4])])
        self.words = worker_folder(spark, f"{folder}/words")
        known, tokens, self.n_pairs, *counts = of_words if len(of_words) else np.zeros(7)
        self.n_words, self.n_tokens = int(known), int(tokens)
        self.of_pairs, self.of_words = discounts(of_pairs if len(of_pairs) else np.zeros(4)), discounts(counts)
        self.spare = self.of_words[1:] @ [counts[0], counts[1], known - counts[0] - counts[1]]

    def log_probabilities(self, times: np.ndarray, words: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after the one before it, from the sums of their pair and of the token."""
        alone = (discounted(words[:, 4], self.of_words) + self.spare / (self.n_words + 1)) / self.n_pairs if self.n_pairs else np.ones(len(words))
        before = np.roll(words, 1, axis=0)
        spare = before[:, 1:4] @ self.of_pairs[1:]
        seen = before[:, 0] > 0
        return np.log10(np.where(seen, (discounted(times, self.of_pairs) + spare * alone) / np.where(seen, before[:, 0], 1), alone))

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(id_col, n_tokens, n_known, base_score, score) for each row of docs.

        score is the log10 probability of the text, base_score that by counts of single tokens with
        one added to each, n_known the tokens that the model has counted. A null or empty text is
        an end alone. Repeated rows get a row each. A model of no texts gives every text probability 1.
        """
        model = self
        schema = StructType([StructField(id_col, id_type(docs, id_col)), *(StructField(*column) for column in SCORES)])

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = StretchHasher()
            pairs, table = HashTable(model.pairs(), model.bits, 1, "f4"), HashTable(model.words(), model.bits, 5, "f8")
            for batch in bounded(batches):
                tokens, starts = tokens_of(batch.column(1), hasher)
                distinct, place = np.unique(tokens, return_inverse=True)
                words = table.find(distinct)[place]
                base = np.log10((words[:, 0] + 1) / (model.n_tokens + model.n_words + 1))
                scores = model.log_probabilities(pairs.find(pairs_of(tokens))[:, 0], words)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(np.diff(np.append(starts, len(tokens)))),
                    *(pa.array(np.add.reduceat(values, starts)) for values in ((words[:, 0] > 0).astype(np.int64), base, scores))],
                    names=schema.names)

        return id_and_text(docs, id_col, text_col).mapInArrow(score, schema)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's probability by a model of all documents but a seventh, which is held out to judge the model by."""
    docs = read_documents(spark, tables)
    held_out = in_fold(F.col("doc_id"), 7, 2)
    model = LanguageModel(id_and_text(docs.where(~held_out)).select("text"))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
