"""Remove passages that other documents repeat: runs of consecutive sentences, hashed and joined globally."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ordermill.llm.sieve import sieve
from ordermill.llm.texts import bounded, id_and_text, id_type, read_documents
from ordermill.session import new_work_dir

MARKS = r".!?\n。！？｡؟۔।॥"
#: A sentence ends with its closing marks or line, and the white space after them.
SENTENCE = re.compile(rf"[^{MARKS}]+[{MARKS}]*\s*|[{MARKS}]+\s*")
END = re.compile(f"[{MARKS}]")
#: Characters of scripts that don't space words; two count as a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
CHARACTER = re.compile(f"[{UNSPACED}]")
WORD = re.compile(rf"\s*(?:[{UNSPACED}]|[^\s{UNSPACED}]+)\s*|\s+")


def count_words(sentence: str) -> int:
    return len(sentence.split()) + (0 if sentence.isascii() else len(CHARACTER.findall(sentence)) // 2)


def parts_of(sentence: str) -> list[str]:
    """The sentence, cut after about every fifth pair of words if it is long.

    The words themselves say where, so a passage has the same parts wherever in a sentence it begins.
    """
    if sentence.count(" ") < 20 and (sentence.isascii() or count_words(sentence) < 20):
        return [sentence]
    parts, begin, before = [], 0, ""
    words = WORD.findall(sentence)
    for i, word in enumerate(words):
        word = word.strip().lower()
        if xxhash.xxh3_64_intdigest(f"{before} {word}") % 5 == 0:
            parts.append("".join(words[begin: i + 1]))
            begin = i + 1
        before = word
    return parts + ["".join(words[begin:])] if begin < len(words) else parts


def split_sentences(text: str) -> list[str]:
    """Sentences and parts of long ones in order; joined they are the text."""
    return [part for sentence in SENTENCE.findall(text) for part in parts_of(sentence)]


def span_hashes(sentences: list[str], run: int, min_words: int, long_run: int) -> Iterator[tuple[int, int, int]]:
    """(hash, first, last) of the shortest runs from and up to each sentence with enough sentences and words, or long_run words."""
    digests = [xxhash.xxh3_128_digest(" ".join(sentence.lower().split())) for sentence in sentences]
    words = [count_words(sentence) for sentence in sentences]
    ends = [END.search(sentence) is not None for sentence in sentences[:-1]] + [True]  # parts make one sentence together
    words, ends = [0, *accumulate(words)], [0, *accumulate(ends)]

    def enough(first: int, last: int) -> bool:
        counted = words[last + 1] - words[first]
        return counted >= long_run or ends[last + 1] - ends[first] >= run and counted >= min_words

    spans, first, last = set(), 0, 0
    for start in range(len(sentences)):
        while last < len(sentences) and not enough(start, last):
            last += 1
        if last == len(sentences):
            break
        spans.add((start, last))
    for end in range(len(sentences)):  # without these, the end of a passage could stay
        while first < end and enough(first + 1, end):
            first += 1
        if enough(first, end):
            spans.add((first, end))
    for first, last in sorted(spans):
        yield xxhash.xxh3_64_intdigest(b"".join(digests[first: last + 1])) - (1 << 63), first, last


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = 3,
                          min_words: int = 12, long_run: int = 30) -> DataFrame:
    """What is left of each document: (id_col, n_removed, text), a row for each row of docs.

    Spans of at least `run` sentences and min_words words, or of long_run words, are compared without
    regard to case and white space. Long sentences are taken in parts, which n_removed counts each.
    Of equal spans the one with the smallest id, and there the earliest, stays; every sentence that
    another covers goes, within a document too. Rows that repeat an id and text are one document and
    get the same row each; a null id is an id like others and comes first. Null texts become empty.
    """
    spark = docs.sparkSession
    read = id_and_text(docs, id_col, text_col).withColumn("digest", F.xxhash64("text"))
    kind = id_type(docs, id_col)
    spans_schema = StructType([StructField("id", kind), StructField("digest", LongType()), StructField("hash", LongType()),
                               StructField("first", IntegerType()), StructField("last", IntegerType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            rows, hashes, firsts, lasts = [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                for value, first, last in span_hashes(split_sentences(text), run, min_words, long_run):
                    rows.append(row)
                    hashes.append(value)
                    firsts.append(first)
                    lasts.append(last)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())), batch.column(2).take(pa.array(rows, pa.int64())),
                pa.array(hashes, pa.int64()), pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())], names=spans_schema.names)

    def stored(rows: DataFrame) -> DataFrame:
        path = new_work_dir(spark, "sentence-spans")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    spans = stored(read.mapInArrow(find, spans_schema))
    # Few spans repeat. Their hashes are counted alone, so the others never move with their places.
    may_repeat = sieve(spans.groupBy("hash").count().where("count > 1").select("hash"))
    spans = spans.where(may_repeat(F.col("hash")))
    place = F.struct("id", "digest", "first")
    repeated = spans.groupBy("hash").agg(F.min(place).alias("kept"), F.max(place).alias("other")).where("kept != other")
    later = spans.join(repeated.select("hash", "kept"), "hash").where(place != F.col("kept"))
    covered = stored(later.groupBy("id", "digest").agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    may_lose = sieve(covered.select("digest"))
    rest_schema = StructType([StructField(id_col, kind), StructField("n_removed", LongType()), StructField("text", StringType())])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            rows = []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                sentences = split_sentences(text)
                gone = {i for span in spans or () for i in range(span["first"], span["last"] + 1)}
                rows.append((len(gone), "".join(s for i, s in enumerate(sentences) if i not in gone)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows))], names=rest_schema.names)

    same = (read["id"].eqNullSafe(covered["id"])) & (read["digest"] == covered["digest"])
    whole = read.where(~may_lose(F.col("digest"))).select(read["id"].alias(id_col), F.lit(0).cast("long").alias("n_removed"), "text")
    return whole.union(read.where(may_lose(F.col("digest"))).join(covered, same, "left").select(
        read["id"], "text", "spans").mapInArrow(remove, rest_schema))


def documents_without_repeated_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Every document, without the passages that it repeats from others."""
    return remove_repeated_spans(read_documents(spark, tables))
