"""Token counts and packed sequences against the tokenizers' own results."""

import os
import random
import zlib

import numpy as np
import pytest

from ordermill.llm.packing import pack_for_training
from ordermill.llm.token_counts import count_tokens
from tests.llm.builders import documents, empty, sentence, with_odd_rows

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabularies")


def texts():
    rng = random.Random(1)
    plain = [" ".join(sentence(rng, 9) for _ in range(rng.randint(1, 60))) for _ in range(20)]
    return plain + ["漢字" * 400, "a" * 3000, " " * 900, "x\n\n  y " * 200, "<s> </s> <|endoftext|> ½ 　 é", "it's 12,5 $"]


def test_chunked_counts_equal_whole_texts(spark):
    import sentencepiece

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    docs = with_odd_rows(spark, documents(spark, texts()))
    expected = sorted((str(r.doc_id), len((r.text or "").encode()), len(model.encode(r.text or ""))) for r in docs.collect())
    for chunk, overlap in ((50_000, 500), (90, 7)):
        got = count_tokens(docs, path, chunk_chars=chunk, overlap_chars=overlap).collect()
        assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == expected


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    docs = with_odd_rows(spark, documents(spark, texts()))
    pieces = pack_for_training(docs).collect()
    found = {r.doc_id: [*model.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    covered, sequences = {}, {}
    for p in pieces:
        ids = found[p.doc_id][p.start: p.start + p.length]
        assert p.ids == ids and p.doc_tokens == len(found[p.doc_id]) and p.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        covered.setdefault(p.doc_id, []).append((p.start, p.start + p.length))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.offset + p.length))
    for doc_id, spans in covered.items():
        if doc_id != 903:  # stands there twice
            assert sorted(spans)[0][0] == 0 and sorted(spans)[-1][1] == len(found[doc_id])
            assert all(a[1] == b[0] for a, b in zip(sorted(spans), sorted(spans)[1:]))
    assert set(covered) == set(found)
    for spans in sequences.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert spans[-1][1] <= 1024 and spans[-1][1].bit_count() == 1  # full, or a power of two
    assert pack_for_training(empty(spark)).count() == 0
