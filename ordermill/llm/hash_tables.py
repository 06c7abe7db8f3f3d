"""Sums by 64-bit hash, counted in Spark and stored as sorted arrays that workers map into memory.

A table is a folder with two files for each part: the hashes in order, and the sums beside them. The
leading bits of a hash name its part, so a worker reads only the pages that its look-ups touch.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

BLOCKS = "part int, hashes binary, sums binary"
#: A task hands on what it has counted when it holds this many hashes.
HELD = 1 << 21

Sums = tuple[np.ndarray, np.ndarray]


def merged(found: list[Sums]) -> Sums:
    """Each hash once, in order, with its sums (a row for each hash) added up."""
    hashes, sums = (np.concatenate(arrays) for arrays in zip(*found))
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
    return hashes[first], np.add.reduceat(sums[order], first) if len(hashes) else sums


def part_starts(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Where each of the 2**bits parts begins in the ordered hashes, and where the last one ends."""
    if not bits:
        return np.array([0, len(hashes)])
    return np.append(np.searchsorted(hashes, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)), len(hashes))


def blocks_of(found: Iterator[Sums], bits: int) -> Iterator[pa.RecordBatch]:
    """Rows of BLOCKS with all that is found, added up as far as HELD allows."""
    def cut(hashes: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        starts = part_starts(hashes, bits)
        parts = np.flatnonzero(np.diff(starts))
        return pa.RecordBatch.from_arrays([
            pa.array(parts, pa.int32()), pa.array([hashes[starts[p]: starts[p + 1]].tobytes() for p in parts], pa.binary()),
            pa.array([sums[starts[p]: starts[p + 1]].tobytes() for p in parts], pa.binary())], names=["part", "hashes", "sums"])

    held, size = [], 0
    for new in found:
        held.append(merged([new]))
        size += len(held[-1][0])
        if size > HELD:
            held = [merged(held)]
            size = len(held[0][0])
            if size > HELD // 2:
                yield cut(*held[0])
                held, size = [], 0
    if held:
        yield cut(*merged(held))


def store(blocks: DataFrame, folder: str, bits: int, width: int, kind: str, describe: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Write the table with all blocks' sums (width of them for each hash) as numbers of a kind.

    Returns the total of describe(sums) over all parts. A part that a second attempt writes again is the same.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
        for part in sorted({row[0] for row in rows}):
            hashes, sums = merged([(np.frombuffer(h, np.uint64), np.frombuffer(s, np.float64).reshape(-1, width))
                                   for p, h, s in rows if p == part])
            sums = np.rint(sums)
            files, path = FileSystem.from_uri(folder)
            files.create_dir(path)
            for name, values in (("hashes", hashes), ("sums", sums.astype(kind))):
                own = f"{path}/{uuid.uuid4().hex}"
                with files.open_output_stream(own) as out:
                    out.write(np.ascontiguousarray(values).data)
                files.move(own, f"{path}/{part}.{name}")
            totals = np.asarray(describe(sums), np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals), dtype=np.int32)), pa.array(totals)], names=["place", "total"])

    # Each part has a task of its own, so none merges several at once.
    found = blocks.repartitionById(1 << bits, "part").mapInArrow(write, "place int, total double").groupBy("place").sum("total").collect()
    return np.array([total for _, total in sorted(found)])


def worker_folder(spark: SparkSession, folder: str) -> Callable[[], str]:
    """Where a worker finds the folder as files. Storage that isn't mounted there is copied to each executor once."""
    place = urlsplit(folder)
    if place.scheme in ("", "file"):
        return lambda: place.path
    spark.sparkContext.addFile(folder, recursive=True)
    return lambda: SparkFiles.get(os.path.basename(place.path))


class HashTable:
    """Look-ups in a stored table; each worker makes its own."""

    def __init__(self, folder: str, bits: int, width: int, kind: str) -> None:
        self.folder, self.bits, self.width, self.kind = folder, bits, width, kind
        self.parts: dict[int, Sums] = {}

    def part(self, number: int) -> Sums:
        if number not in self.parts:
            path = f"{self.folder}/{number}"
            self.parts[number] = (np.memmap(f"{path}.hashes", np.uint64, "r"), np.memmap(f"{path}.sums", self.kind, "r").reshape(
                -1, self.width)) if os.path.exists(f"{path}.sums") else (np.zeros(0, np.uint64), np.zeros((0, self.width)))
        return self.parts[number]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The sums of each hash, in a row of its own; 0 for those that the table lacks."""
        order = np.argsort(hashes)
        wanted = hashes[order]
        found = np.zeros((len(hashes), self.width))
        starts = part_starts(wanted, self.bits)
        for number in np.flatnonzero(np.diff(starts)).tolist():
            rows = slice(starts[number], starts[number + 1])
            known, sums = self.part(number)
            if len(known):
                at = np.minimum(np.searchsorted(known, wanted[rows]), len(known) - 1)
                same = known[at] == wanted[rows]
                found[order[rows][same]] = sums[at[same]]
        return found
