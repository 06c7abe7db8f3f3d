"""Find stretches of a text that repeat a few words over and over, and collapse them to the first repeat.

A run with period q starting at s is a pair of suffixes, at s and s + q, whose common prefix is longer
than the q words between them. Suffixes are united into classes from the longest common prefix down,
so such a pair shows up as neighbours in the class in which they first meet.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from ordermill.llm.rolling import mixed
from ordermill.llm.texts import bounded, id_and_text, id_type

RUN = ("start", "length", "period")


def has_repeated_window(numbers: np.ndarray, width: int) -> bool:
    """Whether any `width` consecutive numbers stand in a second place (or, hardly ever, seem to)."""
    if len(numbers) <= width:
        return False
    values = numbers.astype(np.uint64)
    windows = values[: len(values) - width + 1]
    for i in range(1, width):
        windows = mixed(windows + np.uint64(1)) + values[i: len(values) - width + 1 + i]
    windows = np.sort(windows)
    return bool((windows[1:] == windows[:-1]).any())


def suffix_ranks(numbers: np.ndarray) -> list[np.ndarray]:
    """At place k, the rank of each position by its 2**k numbers from there on; the last array has no ties.

    Each array has one more rank, that of the empty suffix.
    """
    ranks = [np.append(np.unique(numbers, return_inverse=True)[1] + 1, 0)]
    size = len(numbers) + 1
    while ranks[-1].max() < size - 1:
        last, step = ranks[-1], 1 << len(ranks) - 1
        following = np.zeros(size, np.int64)
        following[: size - step] = last[step:]
        ranks.append(np.unique(last * size + following, return_inverse=True)[1])
    return ranks


def common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many numbers the suffixes at a have in common with those at b, which start elsewhere."""
    found = np.zeros(len(a), np.int64)
    end = len(ranks[0]) - 1
    for k in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) + found + (1 << k) <= end
        same = inside & (ranks[k][np.minimum(a + found, end)] == ranks[k][np.minimum(b + found, end)])
        found += same.astype(np.int64) << k
    return found


def find_runs(numbers: np.ndarray, least: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """(start, length, period) of the runs with at least `least` numbers and `repeats` periods, in order.

    repeats is 2 or more.
    """
    shared = min(max(least - period, (repeats - 1) * period) for period in range(1, least + 1))  # by both suffixes of a run
    if not has_repeated_window(numbers, shared):
        return []
    ranks = suffix_ranks(numbers)
    order = np.argsort(ranks[-1])[1:]
    prefixes = common_prefixes(ranks, order[:-1], order[1:])
    pairs = np.flatnonzero(prefixes >= shared)
    pairs = pairs[np.argsort(-prefixes[pairs], kind="stable")]
    runs, classes = [], {}
    for a, b, prefix in zip(order[pairs].tolist(), order[pairs + 1].tolist(), prefixes[pairs].tolist()):
        large, small = classes.setdefault(a, [a]), classes.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        for position in small:
            insort(large, position)
        for position in small:
            at = bisect_left(large, position)
            for other in large[max(at - 1, 0): at] + large[at + 1: at + 2]:
                start, period = min(position, other), abs(position - other)
                if (classes[other] is large and period + prefix >= max(least, repeats * period)
                        and (start == 0 or numbers[start - 1] != numbers[start + period - 1])):
                    runs.append((start, period + prefix, period))
        for position in small:
            classes[position] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def words_to_keep(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which words no run holds after its first period."""
    changes = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        changes[start + period] += 1
        changes[start + length] -= 1
    return np.cumsum(changes[:n]) == 0


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 6, repeats: int = 4) -> DataFrame:
    """(id_col, runs, text) for each row of docs, with each run in text cut down to its first period.

    Words are parted by ASCII white space and compared as they are; text joins those left by single
    spaces. runs lists (start, length, period) in words, by start and then period: every stretch
    with that smallest period that can't be made longer, of at least `least` words and `repeats`
    periods. Null and empty texts have none and leave an empty text; repeated rows get a row each.
    """
    run = StructType([StructField(name, LongType()) for name in RUN])
    schema = StructType([StructField(id_col, id_type(docs, id_col)), StructField("runs", ArrayType(run)), StructField("text", StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            found, texts = [], []
            for text in batch.column(1).to_pylist():
                words = text.encode().split()
                numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
                runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), least, repeats)
                if runs:
                    words = [words[i] for i in np.flatnonzero(words_to_keep(len(words), runs)).tolist()]
                found.append(runs)
                texts.append(b" ".join(words).decode())
            ends = np.cumsum([0, *map(len, found)])
            columns = np.array([run for runs in found for run in runs], np.int64).reshape(-1, len(RUN)).T
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(list(map(pa.array, columns)), RUN))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(texts, pa.string())], names=schema.names)

    return id_and_text(docs, id_col, text_col).mapInArrow(collapse, schema)


def report_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row of docs how many runs its text has, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the one that starts first is named, then the one with the smallest period;
    without runs its columns are null. exponent_milli is its length in thousandths of its period.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *(run[name] for name in RUN)), F.lit("\n")))
    found = collapse_runs(docs, id_col, text_col).withColumn("longest", longest)
    length, start, period = F.col("longest.length"), -F.col("longest.before"), -F.col("longest.shorter")
    return found.select(
        F.col(f"`{id_col}`"), F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
