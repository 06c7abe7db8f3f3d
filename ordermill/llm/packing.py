"""Pack tokenised documents into fixed-length training sequences of balanced attention cost."""

from __future__ import annotations

import heapq
import os
import re
import zlib
from base64 import b64decode
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ordermill.llm.texts import bounded, id_and_text, id_type, read_documents

#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts that only the slower reference encoder takes: special strings, characters whose class may
#: differ between Unicode versions, and runs of white space that exhaust the other's backtracking.
CAREFUL = re.compile(r"<\||[^\x00-ɏ‐-‧€]|\s{2000}")


def load_encoders(vocabulary_path: str, ranks_path: str):
    """The vocabulary's own encoder, and one that gets the same ids from its ranks six times as fast."""
    import tiktoken
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(vocabulary_path)
    exact.no_padding()
    exact.no_truncation()
    ranks = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                             mergeable_ranks={b64decode(token): int(rank) for token, rank in ranks})
    return exact, fast


def encode(text: str, exact, fast) -> list[int]:
    return exact.encode(text, add_special_tokens=False).ids if CAREFUL.search(text) else fast.encode_ordinary(text)


def place(lengths: list[int], capacities: list[int], linear: float, quadratic: float
          ) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (document, start, length, sequence, offset) until every capacity is used up.

    The longest piece left goes to the sequence of the lowest cost that has room; what exceeds its
    room is cut off and goes on as a piece of its own. A piece costs linear * n + quadratic * n * n,
    as attention stays within a document. Needs sum(lengths) >= sum(capacities).
    """
    pieces = [(-length, document, 0) for document, length in enumerate(lengths) if length]
    heapq.heapify(pieces)
    open_sequences = [(0.0, -capacity, sequence) for sequence, capacity in enumerate(capacities)]
    heapq.heapify(open_sequences)
    while open_sequences:
        cost, room, sequence = heapq.heappop(open_sequences)
        length, document, start = heapq.heappop(pieces)
        length, room = -length, -room
        taken = min(length, room)
        yield document, start, taken, sequence, capacities[sequence] - room
        if taken < length:
            heapq.heappush(pieces, (taken - length, document, start + taken))
        if taken < room:
            heapq.heappush(open_sequences, (cost + linear * taken + quadratic * taken * taken, taken - room, sequence))


def pack_documents(docs: DataFrame, vocabulary_path: str, ranks_path: str, id_col: str = "doc_id",
                   text_col: str = "text", sequence_tokens: int = 1024, end_token: int = 0,
                   linear: float = 1.0, quadratic: float = 1 / 1024, group_tokens: int = 1 << 20,
                   with_ids: bool = True) -> DataFrame:
    """One row for each piece of a document: where it starts there, its length and checksum, and its
    sequence and offset there; with_ids adds the token ids themselves.

    Each document is followed by end_token, so a null or empty text is that token alone. Documents
    are packed in groups of about group_tokens within a task, without a shuffle. A group hands on
    what doesn't fill a sequence; a task's last tokens fill sequences of falling powers of two, so
    none needs padding. Repeated rows are packed again; null ids stay null.
    """
    encoders = docs.sparkSession.sparkContext.broadcast(load_encoders(vocabulary_path, ranks_path))
    columns = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([StructField(id_col, id_type(docs, id_col)), *(StructField(c, LongType()) for c in columns),
                         *([StructField("ids", ArrayType(IntegerType()))] if with_ids else [])])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact, fast = encoders.value
        sequences = TaskContext.get().partitionId() << 36  # ids of this task's sequences start here
        held: list[tuple] = []  # (id, token ids left, their start, tokens of the document)

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, sequences
            total = sum(len(tokens) for _, tokens, _, _ in held)
            capacities = [sequence_tokens] * (total // sequence_tokens)
            if last:
                rest = total % sequence_tokens
                capacities += [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
            rows, used = [], [[] for _ in held]
            for document, start, length, sequence, offset in place([len(x[1]) for x in held], capacities, linear, quadratic):
                key, tokens, before, size = held[document]
                ids = tokens[start: start + length]
                rows.append((key, before + start, length, zlib.crc32(ids), size, sequences + sequence, offset, ids))
                used[document].append(start + length)
            sequences += len(capacities)
            # Pieces are cut off from the front, so what is left of a document is its tail.
            held = [(key, tokens[max(ends, default=0):], before + max(ends, default=0), size)
                    for (key, tokens, before, size), ends in zip(held, used) if max(ends, default=0) < len(tokens)]
            for i in range(0, len(rows), 2000):
                key, *numbers, ids = zip(*rows[i: i + 2000])
                arrays = [pa.array(key, key_type), *(pa.array(n, pa.int64()) for n in numbers)]
                if with_ids:
                    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                    arrays.append(pa.ListArray.from_arrays(ends, np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

        waiting, key_type = 0, None
        for batch in bounded(batches):
            key_type = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = np.array([*encode(text, exact, fast), end_token], "<u4")
                held.append((key, tokens, 0, len(tokens)))
                waiting += len(tokens)
            if waiting >= group_tokens:
                yield from packed(last=False)
                waiting = 0
        if held:
            yield from packed(last=True)

    return id_and_text(docs, id_col, text_col).mapInArrow(pack, schema)


def packed_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens."""
    return pack_for_training(read_documents(spark, tables), tokenizers, with_ids=False)


def pack_for_training(docs: DataFrame, tokenizers: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pack with the byte-level vocabulary in the folder tokenizers (or the one TOKENIZER_DIR names)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(docs, os.path.join(folder, "byte_bpe_50k.json"),
                          os.path.join(folder, "byte_bpe_50k.tiktoken"), with_ids=with_ids)
