"""Exact token counts of a SentencePiece model, with huge documents encoded in overlapping chunks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordermill.llm.texts import bounded, id_and_text, id_type, read_documents

SPACE = "▁"


def load_model(path: str):
    """The processor, and every pair of neighbouring characters inside any of its pieces.

    Merging only ever builds pieces of the vocabulary. Where two characters are neighbours in no
    piece, no token spans them, and the tokens on either side don't depend on the other side.
    """
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    return processor, {piece[i: i + 2] for piece in pieces for i in range(len(piece) - 1)}


def count_in_chunks(text: str, encode: Callable[[str], list[int]], joined: set[str],
                    chunk: int, overlap: int) -> int:
    """Count the tokens of a long text chunk by chunk.

    encode gives the character offset at which each token begins. Each chunk overlaps the one
    before. The two are spliced where both begin a token and no token can span; an overlap
    without such a place is doubled, at most up to the whole text.
    """
    symbols = text.replace(" ", SPACE)
    total, start, stop = 0, 0, min(len(text), chunk)
    begins = encode(text[:stop])  # of the tokens from start on, relative to base
    base = 0
    while stop < len(text):
        width = overlap
        while True:
            begin, end = max(start, stop - width), min(len(text), stop - width + max(chunk, 2 * width))
            following = encode(text[begin:end])
            both = {base + b for b in begins} & {begin + b for b in following}
            cut = next((p for p in sorted(both) if max(start, begin) < p < stop
                        and symbols[p - 1: p + 1] not in joined), None)
            if cut is not None:
                total += sum(start <= base + b < cut for b in begins)
                start, base, begins, stop = cut, begin, following, end
                break
            if begin == start:  # nothing to splice at: encode all from the last splice on, and further
                end = min(len(text), end + width)
                base, stop = start, end
                begins = encode(text[start:end])
                if stop == len(text):
                    break
            width *= 2
    return total + sum(base + b >= start for b in begins)


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = 50_000, overlap_chars: int = 500) -> DataFrame:
    """One row (id_col, n_bytes, n_tokens) for each row of docs.

    Counts are those of the model's library for the whole text, without added tokens. Null and
    empty texts have 0. Repeated rows and null ids each give their row. Memory is bounded by one
    text, as texts beyond chunk_chars characters are encoded in chunks.
    """
    model = docs.sparkSession.sparkContext.broadcast(load_model(model_path))  # as large as the model's file
    schema = StructType([StructField(id_col, id_type(docs, id_col)), StructField("n_bytes", LongType()),
                         StructField("n_tokens", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, joined = model.value

        def begins(text: str) -> list[int]:
            return [begin for begin, _ in processor.encode(text, return_type="offset_mapping")["offsets"]]

        for batch in bounded(batches):
            texts = batch.column(1).to_pylist()
            whole = iter(processor.encode([t for t in texts if len(t) <= chunk_chars], num_threads=1, return_type="numpy"))
            counts = [len(next(whole)) if len(t) <= chunk_chars
                      else count_in_chunks(t, begins, joined, chunk_chars, overlap_chars) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())], names=schema.names)

    sized = id_and_text(docs, id_col, text_col).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return sized.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, tables: str, tokenizers: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Token count of every document, and whether it exceeds a model's context of limit tokens."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_documents(spark, tables), os.path.join(folder, "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
