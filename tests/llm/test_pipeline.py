"""The corpus pipeline from documents to packed sequences, with one planted case for each stage."""

import os
import random
import tempfile

import pytest

import corpus_pipeline
from tests.llm.builders import documents, sentence, with_odd_rows

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no vocabularies")


def test_each_stage_decides_on_what_the_earlier_ones_kept(spark, monkeypatch):
    rng = random.Random(12)
    texts = [" ".join(sentence(rng, 12) for _ in range(6)) for _ in range(120)]
    quoted = " ".join(sentence(rng, 9) for _ in range(3))
    texts[100] = texts[7]
    texts[101] = texts[7] + " Changed"
    texts[102] = "12345 67890 " * 20
    texts[103] += " " + quoted
    texts[104] += " Write to somebody@home.example"  # a made-up address
    folder = tempfile.mkdtemp(prefix="corpus-")
    with_odd_rows(spark, documents(spark, texts)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, quoted)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    stored, new_work_dir = {}, corpus_pipeline.new_work_dir
    monkeypatch.setattr(corpus_pipeline, "new_work_dir", lambda session, name: stored.setdefault(name, new_work_dir(session, name)))
    packed = corpus_pipeline.run(spark, folder)
    assert list(stored) == [f"corpus-{name}" for name, _ in corpus_pipeline.STAGES]
    stages = [{r.doc_id: r.text for r in spark.read.parquet(path).collect()} for path in list(stored.values())[:-1]]
    kept = set(range(120)) - {102}
    assert set(stages[0]) & set(range(120)) == kept and not set(stages[0]) & {900, 901, 902}  # no letters, no language
    assert len({7, 100, 101} & set(stages[1])) == 1 and set(stages[1]) >= kept - {7, 100, 101}
    assert set(stages[1]) - set(stages[2]) == {103}
    assert set(stages[3]) == set(stages[2]) and stages[3][104] == texts[104].replace("somebody@home.example", "[email]")
    pieces = packed.collect()
    assert {r.doc_id for r in pieces} == set(stages[3])
    assert all(len(r.ids) == r.length for r in pieces)


def test_documents_without_labels_or_benchmark_items(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([(1, "Only one text", None), (2, None, None)], "doc_id long, text string, lang string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {1}
