"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from ordermill.llm.texts import bounded, in_fold, read_documents

UNKNOWN = "und"
#: n-grams of one to three characters share this many hashed features.
FEATURES = 1 << 15
#: Odd multipliers that mix the characters of an n-gram.
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # FEATURES x languages, for shares of n-grams (inverse document frequencies multiplied in)
    bias: np.ndarray
    temperature: float


def ngram_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all n-grams of the texts, and the offset at which each text's begin.

    Texts are lower-cased and stand between spaces; n-grams never reach into the next text.
    """
    texts = [f" {text.lower()} " for text in texts]
    lengths = np.array([len(text) for text in texts])
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    features = np.empty((len(chars), 3), np.int32)
    mixed = chars * MIX[0]
    features[:, 0] = (mixed ^ mixed >> np.uint32(15)) >> np.uint32(3) & np.uint32(FEATURES - 1)
    for n in (1, 2):  # where a text ends too soon for a longer n-gram, the shorter one counts again
        longer = mixed[:-1] * MIX[1] + chars[n:] * MIX[2]
        features[: len(longer), n] = (longer ^ longer >> np.uint32(15)) >> np.uint32(7) & np.uint32(FEATURES - 1)
        ends = np.cumsum(lengths)
        for back in range(1, n + 1):
            features[ends - back, n] = features[ends - back, n - 1]
        mixed = longer
    return features.ravel(), np.concatenate([[0], np.cumsum(lengths)]) * 3


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = np.zeros(FEATURES, np.int64), 0
        for batch in bounded(batches):
            features, offsets = ngram_features(batch.column(1).to_pylist())
            for start, stop in zip(offsets, offsets[1:]):
                seen = np.zeros(FEATURES, bool)
                seen[features[start:stop]] = True
                found += seen
            total += batch.num_rows
        kept = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *kept], pa.int32()), pa.array([total, *found[kept]], pa.int64())],
                                         names=["feature", "n"])

    counted = texts.mapInArrow(count, StructType([StructField("feature", IntegerType()), StructField("n", LongType())]))
    frequencies, total = np.zeros(FEATURES), 0
    for feature, n in counted.groupBy("feature").agg(F.sum("n")).collect():  # FEATURES + 1 rows at most
        if feature < 0:
            total = n
        else:
            frequencies[feature] = n
    return frequencies, total


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: np.ndarray, classes: int, idf: np.ndarray, epochs: int = 2,
          rate: float = 0.5, l1: float = 1e-4, l2: float = 1e-4, seed: int = 7) -> tuple[np.ndarray, np.ndarray, float]:
    """Follow the regularised leader over the texts in random order; weights, bias and temperature.

    A feature's value is its share of the text's n-grams in percent, times its inverse document
    frequency. A tenth of the texts is kept out of the training to find the temperature at which the
    probabilities fit best.
    """
    order = np.random.default_rng(seed).permutation(len(texts))
    held, taught = order[: len(texts) // 10], order[len(texts) // 10:]
    z, squares = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def weights(rows: np.ndarray) -> np.ndarray:
        penalised = np.sign(z[rows]) * l1 - z[rows]
        return np.where(np.abs(z[rows]) <= l1, 0, penalised / ((1 + np.sqrt(squares[rows])) / rate + l2))

    def example(text: str) -> tuple[np.ndarray, np.ndarray]:
        rows, counts = np.unique(ngram_features([text])[0], return_counts=True)
        return np.append(rows, FEATURES), np.append(100 * counts / counts.sum() * idf[rows], 1.0)

    for _ in range(epochs):
        for i in taught:
            rows, values = example(texts[i])
            current = weights(rows)
            wrong = softmax(values @ current)
            wrong[labels[i]] -= 1
            gradient = values[:, None] * wrong
            grown = squares[rows] + gradient ** 2
            z[rows] += gradient - (np.sqrt(grown) - np.sqrt(squares[rows])) / rate * current
            squares[rows] = grown
    final = weights(np.arange(FEATURES + 1))
    temperature = 1.0
    if len(held):
        scores = np.array([values @ final[rows] for rows, values in map(example, (texts[i] for i in held))])
        losses = {t: -np.log(softmax(scores / t)[np.arange(len(held)), labels[held]] + 1e-12).mean()
                  for t in np.geomspace(0.25, 10, 60)}
        temperature = float(min(losses, key=losses.get))
    return final[:-1], final[-1], temperature


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  max_training_docs: int = 8000, least_of_each: int = 100) -> LanguageModel | None:
    """Learn from the rows of docs that name a language; None if there are none.

    Document frequencies count every such row. The classifier learns from about max_training_docs
    of them, chosen by a hash of id and text, in one task; of a rare language it takes more than its
    part, about least_of_each rows or all that there are.
    """
    labelled = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"),
                           F.col(f"`{lang_col}`").cast("string").alias("lang")).where("lang is not null")
    frequencies, total = document_frequencies(labelled.select("id", "text"))
    if not total:
        return None
    idf = np.log((1 + total) / (1 + frequencies))
    parts = 1 << 40
    counts = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))  # as few as the model has classes
    part = F.greatest(F.lit(max_training_docs / total), least_of_each / F.col("rows"))
    chosen = labelled.join(F.broadcast(counts), "lang").where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) < parts * part)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, names = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            names += batch.column(1).to_pylist()
        if texts:
            order = sorted(range(len(texts)), key=lambda i: (texts[i], names[i]))  # not as they happen to arrive
            texts, names = [texts[i] for i in order], [names[i] for i in order]
            languages, labels = np.unique(names, return_inverse=True)
            weights, bias, temperature = train(texts, labels, len(languages), idf)
            yield pa.RecordBatch.from_arrays([
                pa.array(["\0".join(languages)]), pa.array([weights.astype("<f4").tobytes()], pa.binary()),
                pa.array([bias.astype("<f8").tobytes()], pa.binary()), pa.array([temperature])], names=model.names)

    model = StructType([StructField("languages", StringType()), StructField("weights", BinaryType()),
                        StructField("bias", BinaryType()), StructField("temperature", DoubleType())])
    for row in chosen.select("text", "lang").repartition(1).mapInArrow(learn, model).collect():
        languages = row.languages.split("\0")
        weights = np.frombuffer(row.weights, "<f4").reshape(FEATURES, len(languages))
        return LanguageModel(languages, (100 * weights * idf[:, None]).astype(np.float32), np.frombuffer(row.bias), row.temperature)
    return None


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """A struct (lang_pred, score) for each text; score is the calibrated probability.

    A text that is null, empty or without any letter is 'und' with score 0, as is every text
    where there was nothing to learn from.
    """
    if model is None:
        return F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for batch in bounded([pa.RecordBatch.from_arrays([texts, texts], names=["id", "text"])]):
            features, offsets = ngram_features(batch.column(1).to_pylist())
            sums = np.stack([np.add.reduceat(weights[features], offsets[:-1], dtype=np.float64) for weights in model.weights.T.copy()], axis=1)
            odds = softmax((sums / np.diff(offsets)[:, None] + model.bias) / model.temperature)
            names += [model.languages[i] for i in odds.argmax(axis=1)]
            scores += odds.max(axis=1).tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    known = F.coalesce(text.cast("string"), F.lit(""))
    predicted = predict(known)
    lettered = known.rlike(r"\p{L}")
    return F.struct(F.when(lettered, predicted["lang_pred"]).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(lettered, predicted["score"]).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a fifth of them is held out of the training to measure it."""
    docs = read_documents(spark, tables)
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*")
