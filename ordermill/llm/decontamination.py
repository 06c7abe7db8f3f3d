"""Find benchmark passages in a corpus: latent semantic retrieval, then a check word by word.

Passages are vectors of inverse word frequencies. A randomised singular value decomposition of all
passages, those of the corpus and of the benchmark, gives the latent space in which windows of each
document are compared with the benchmark by cosine. Items that are made of frequent words alone have
no place in that space; they become candidates where a few of their words follow each other. A
candidate counts if its words follow the benchmark item's in order (the longest common subsequence),
or largely do and give its answer too.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, StructField, StructType

from ordermill.llm.rolling import BASE, StretchHasher, word_hashes
from ordermill.llm.texts import bounded, id_type, read_documents

#: All bytes but letters, digits and those of non-ASCII characters part words.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Windows are two neighbouring blocks of so many words.
BLOCK = 32
#: Words more frequent than this tell nothing about a passage.
TOO_FREQUENT = 1 / 1000
#: A window that has this part of a passage's weight is compared word by word.
CONTAINED = 0.5
#: Rows of the sketch that stands for all passages of the corpus.
SKETCH = 64
#: Items of frequent words are sought by so many words in a row. Shorter ones are no more than a turn of phrase.
STRETCH = 4


class Vocabulary:
    """The benchmark's words. A table by leading bits finds a word's place with two look-ups."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = np.unique(words)
        self.table = np.zeros(1 << 20, np.int32)
        self.rest = {}
        leading = (self.words >> np.uint64(44)).astype(np.int64)
        for place, slot in enumerate(leading):
            if place and leading[place - 1] == slot:  # a slot holds one word, the few others are sought apart
                self.rest[place] = self.words[place]
            else:
                self.table[slot] = place

    def places(self, words: np.ndarray) -> np.ndarray:
        """Each word's place, or the size of the vocabulary for one that isn't in it."""
        found = self.table[(words >> np.uint64(44)).astype(np.int64)]
        found = np.where(self.words[found] == words, found, len(self.words))
        for place, word in self.rest.items():
            found[words == word] = place
        return found


def block_places(texts: pa.Array, vocabulary: Vocabulary, hasher: StretchHasher):
    """Words, their places in the vocabulary, the block each is in, each text's first word, each block's text."""
    words, first = word_hashes(texts, SEPARATORS, hasher)
    counts = np.diff(first)
    blocks = -(-counts // BLOCK)
    begin = np.cumsum(blocks) - blocks
    block = (np.arange(len(words)) - np.repeat(first[:-1], counts)) // BLOCK + np.repeat(begin, counts)
    return words, vocabulary.places(words), block, first, np.repeat(np.arange(len(texts)), blocks)


def stretches(words: np.ndarray) -> np.ndarray:
    """A hash of each STRETCH words in a row, by the place of the first."""
    hashes = np.zeros(max(0, len(words) - STRETCH + 1), np.uint64)
    for i in range(STRETCH):
        hashes = hashes * np.uint64(BASE) + words[i: i + len(hashes)]
    return hashes


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence; bits of one number stand for the places in a."""
    places: dict[int, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every = unmatched = (1 << len(a)) - 1
    for word in b:
        matched = unmatched & places.get(word, 0)
        unmatched = (unmatched + matched | unmatched - matched) & every
    return len(a) - unmatched.bit_count()


def closest(sought: list[int], words: list[int]) -> list[int]:
    """The stretch of words, twice as long as sought, that has most of it in order. Few words are soon found scattered."""
    size = len(sought)
    return max((words[i: i + 2 * size] for i in range(0, max(1, len(words) - size), max(1, size // 2))),
               key=lambda stretch: common_subsequence(sought, stretch))


def answer_in(text: str) -> str:
    """The last sentence; of a single one the last clause, or the last third of its words if that is no real part."""
    sentences = [s for s in re.split(r"(?<=[.!?])\s+|\n", text) if s.strip()]
    if len(sentences) > 1:
        return sentences[-1]
    words, clause = text.split(), re.split(r"[,;:]\s+", text.strip())[-1]
    return clause if 3 <= len(clause.split()) <= len(words) / 2 else " ".join(words[-max(1, len(words) // 3):])


def leak_columns(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", answer_col: str | None = None, least_cosine: float = 0.3,
                 verbatim: float = 0.8, paraphrase: float = 0.6, items_at_once: int = 256) -> Column:
    """For each row of docs an array of the benchmark items in its text: structs (item, cosine, share, answered).

    share is the part of the item's words that the document has in order. From `verbatim` on it
    is enough; from `paraphrase` on the answer must be there too: answer_col, or else the item's last
    sentence, or the end of its only one. Null and empty texts and items match nothing, nor do items of frequent words
    alone that have fewer than STRETCH + 1 of them; longer ones are found with cosine 0. Repeated items each match. The benchmark is read to the driver and taken in blocks of
    items_at_once; for each block one pass over docs finds the latent space, and a second searches.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    answer = F.col(f"`{answer_col}`") if answer_col else F.lit(None)
    items = [row for row in benchmark.select(F.col(f"`{item_col}`"), F.col(f"`{item_text_col}`").cast("string"),
                                             answer.cast("string")).collect() if row[1] and row[1].strip()]
    kind = StructType([StructField("item", id_type(benchmark, item_col)), StructField("cosine", DoubleType()),
                       StructField("share", DoubleType()), StructField("answered", BooleanType())])
    texts = docs.select(F.lit(0).alias("id"), text.alias("text"))
    found = [F.array().cast(ArrayType(kind))]
    for start in range(0, len(items), items_at_once):
        search = searcher(texts, items[start: start + items_at_once], kind, least_cosine, verbatim, paraphrase)
        if search:
            found.append(search(text))
    return F.concat(*found)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", **options) -> DataFrame:
    """One row (id_col, item_col, cosine, share, answered) for each document and benchmark item in it.

    Takes the options of leak_columns. Repeated rows and null ids of documents give rows like others.
    """
    leaks = leak_columns(docs, benchmark, item_col=item_col, **options)
    return docs.select(F.col(f"`{id_col}`").alias("found_in"), F.explode(leaks).alias("leak")).select(
        F.col("found_in").alias(id_col), F.col("leak.item").alias(item_col), "leak.cosine", "leak.share", "leak.answered")


def searcher(texts: DataFrame, items: list, kind: StructType, least_cosine: float, verbatim: float,
             paraphrase: float) -> Callable[[Column], Column] | None:
    """A function that finds the items (id, text, answer) in a column; None if no item can be found."""
    hasher = StretchHasher()
    words, first = word_hashes(pa.array([row[1] for row in items]), SEPARATORS, hasher)
    item_words = [words[a:b].tolist() for a, b in zip(first, first[1:])]
    answers, first_answer = word_hashes(pa.array([row[2] or answer_in(row[1]) for row in items]), SEPARATORS, hasher)
    answer_words = [answers[a:b].tolist() for a, b in zip(first_answer, first_answer[1:])]
    if not len(words):
        return None
    vocabulary = Vocabulary(words)
    size = len(vocabulary.words)

    # One pass counts the words and sketches the row space of all passages: each block of words is added,
    # with a random sign, to one of a few rows. Columns get their words' weights afterwards.
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, sums = StretchHasher(), np.zeros((SKETCH + 1, size + 1))
        for batch in bounded(batches):
            words, place, block, _, text = block_places(batch.column(1), vocabulary, hasher)
            if len(words):
                sums[-1] += np.bincount(place, minlength=size + 1)
                chance = words[np.flatnonzero(np.diff(block, prepend=-1))][block]  # a block's first word decides
                row, sign = (chance % np.uint64(SKETCH)).astype(np.int64), 1.0 - 2 * (chance >> np.uint64(63)).astype(float)
                sums[:-1] += np.bincount(row * (size + 1) + place, sign, SKETCH * (size + 1)).reshape(SKETCH, -1)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], names=["sum"])

    sums = texts.mapInArrow(sketch, StructType([StructField("sum", BinaryType())]))
    sums = sums.rdd.map(lambda row: np.frombuffer(row[0])).treeReduce(np.add, depth=3).reshape(SKETCH + 1, size + 1)
    counts = sums[-1] + np.bincount(vocabulary.places(words), minlength=size + 1)
    share = counts / counts.sum()
    weight = np.where(share[:size] > TOO_FREQUENT, 0, -np.log(np.maximum(share[:size], 1e-300)))
    other = float(weight[weight > 0].mean()) if weight.any() else 1.0  # words that the benchmark lacks weigh as its average
    weights = np.append(weight, other).astype(np.float32)

    # The benchmark's passages, of a window's length at most, as rows of unit length.
    owner = np.repeat(np.arange(len(items)), np.diff(first))
    within = np.arange(len(words)) - first[owner]
    passage = np.unique(owner * (1 << 32) + within // (2 * BLOCK), return_inverse=True)[1]
    item_of = np.zeros(passage.max() + 1, np.int64)
    item_of[passage] = owner
    rows = np.zeros((len(item_of), size), np.float32)
    np.add.at(rows, (passage, vocabulary.places(words)), weights[vocabulary.places(words)])
    told = np.linalg.norm(rows, axis=1) > 0
    rows, item_of = rows[told], item_of[told]
    norms = np.linalg.norm(rows, axis=1)
    rows /= norms[:, None]

    of_stretch: dict[int, list[int]] = {}  # the items of frequent words alone that hold a stretch
    for item in np.setdiff1d(np.arange(len(items)), item_of):
        if len(item_words[item]) > STRETCH:
            for stretch in np.unique(stretches(words[first[item]: first[item + 1]])).tolist():
                of_stretch.setdefault(stretch, []).append(int(item))
    sought_stretches = np.array(sorted(of_stretch), np.uint64)
    if not len(rows) and not of_stretch:
        return None

    # The benchmark weighs ten times the corpus, so that an item which the corpus holds once isn't lost.
    corpus = sums[:-1, :size] * weight
    corpus /= max(1e-9, np.linalg.norm(corpus, 2))
    known = 10 * rows / np.linalg.norm(rows, 2) if len(rows) else rows
    directions = np.linalg.svd(np.concatenate([known, corpus]), full_matrices=False)[2]
    directions = directions[: len(rows) + SKETCH // 2]
    latent = (rows @ directions.T) @ directions  # each passage as the latent space sees it
    latent[np.abs(latent) < 0.05 * np.abs(latent).max(axis=1, keepdims=True, initial=0)] = 0
    word, passage_of = np.nonzero(latent.T)
    strength = latent.T[word, passage_of] * weight[word]
    begins = np.searchsorted(word, np.arange(size + 2))  # of each word's passages; a word not in the vocabulary has none

    def likenesses(place: np.ndarray, block: np.ndarray, blocks: int) -> np.ndarray:
        """blocks x passages: inner products, summed over the few passages that each word belongs to."""
        each = begins[place + 1] - begins[place]
        entry = np.arange(each.sum()) + np.repeat(begins[place] - np.cumsum(each) + each, each)
        return np.bincount(np.repeat(block, each) * len(rows) + passage_of[entry], strength[entry],
                           blocks * len(rows)).reshape(blocks, len(rows))

    def repeated_stretches(words: np.ndarray, block: np.ndarray) -> set[tuple[int, int]]:
        """Blocks and the items of frequent words of which they hold a stretch."""
        hashes = stretches(words) if of_stretch else words[:0]
        return {(int(block[place]), item) for place in np.flatnonzero(np.isin(hashes, sought_stretches))
                for item in of_stretch[int(hashes[place])]}

    def matches(batch: pa.RecordBatch, hasher: StretchHasher) -> list[list[dict]]:
        words, place, block, first, text = block_places(batch.column(1), vocabulary, hasher)
        found: list[dict[int, dict]] = [{} for _ in range(batch.num_rows)]
        likeness = likenesses(place, block, len(text))
        energy = np.bincount(block, weights[place] ** 2, len(text))
        follows = np.flatnonzero(text[1:] == text[:-1])  # a window goes on into its text's next block
        likeness[follows] += likeness[follows + 1]
        energy[follows] += energy[follows + 1]
        cosine = likeness / np.sqrt(np.maximum(energy, 1e-9))[:, None]
        begin = np.searchsorted(text, np.arange(batch.num_rows))  # each text's first block
        # In a window that is much longer than a passage the cosine is small even if all of it is there.
        at, passage = np.nonzero((cosine >= least_cosine) | (likeness >= CONTAINED * norms))
        candidates = [*zip(at.tolist(), item_of[passage].tolist(), cosine[at, passage].tolist()),
                      *((at, item, 0.0) for at, item in sorted(repeated_stretches(words, block)))]
        for at, item, likely in candidates:
            row = int(text[at])
            sought, answer = item_words[item], answer_words[item]
            middle = first[row] + (at - begin[row]) * BLOCK
            near = words[max(first[row], middle - len(sought)): min(first[row + 1], middle + 2 * BLOCK + len(sought))].tolist()
            share = common_subsequence(sought, near) / len(sought)
            if share >= paraphrase and likely < least_cosine:
                near = closest(sought, near)
                share = common_subsequence(sought, near) / len(sought)
            known = found[row].get(item, {"share": 0.0, "cosine": 0.0})
            if share < paraphrase or (share, likely) <= (known["share"], known["cosine"]):
                continue
            answered = common_subsequence(answer, near) >= verbatim * len(answer)
            if share >= verbatim or answered:
                found[row][item] = {"item": items[item][0], "cosine": likely, "share": share, "answered": answered}
        return [list(of_text.values()) for of_text in found]

    @F.arrow_udf(ArrayType(kind))
    def search(column: pa.Array) -> pa.Array:
        hasher, found = StretchHasher(), []
        for batch in bounded([pa.RecordBatch.from_arrays([column, column], names=["id", "text"])]):
            found += matches(batch, hasher)
        return pa.array(found, to_arrow_type(ArrayType(kind)))

    return search


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold which items of the benchmark."""
    return find_leaks(read_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))
