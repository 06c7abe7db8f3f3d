"""Near-duplicate classes, repeated byte strings and repeated passages against brute force."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.llm.graphs import connected_components
from ordermill.llm.near_duplicates import bands_for, drop_near_duplicates, join_near_duplicates
from ordermill.llm.repeated_bytes import remove_repeated_bytes
from ordermill.llm.sentence_spans import remove_repeated_spans, split_sentences
from tests.llm.builders import documents, empty, sentence, with_odd_rows


def similar_texts(seed=1):
    """Groups of copies with single changed words, exact copies, and texts of their own."""
    rng = random.Random(seed)
    texts = []
    for group in range(12):
        words = " ".join(sentence(rng, 12) for _ in range(20)).split()
        for copy in range(rng.choice([1, 2, 6])):
            changed = list(words)
            for _ in range(copy % 4 * 3):
                changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    return texts + texts[:3] + ["Too short"] * 2


def xxhash64(spark, text):
    return spark.range(1).select(F.xxhash64(F.lit(text))).first()[0]


def grams(text):
    words = (text or "").lower().split()
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_classes_and_links_equal_all_pairs(spark):
    docs = with_odd_rows(spark, documents(spark, similar_texts()))
    rows = [(r.doc_id, grams(r.text)) for r in docs.collect()]
    links = [[j for j, (_, b) in enumerate(rows) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, (_, a) in enumerate(rows)]
    expected = Counter((doc_id, len(found)) for (doc_id, _), found in zip(rows, links))
    got = join_near_duplicates(docs, block=4).collect()
    assert Counter((r.doc_id, r.n_links) for r in got) == expected
    of = {r.doc_id: r.class_id for r in got}
    for (doc_id, _), found in zip(rows, links):
        assert all(of[rows[j][0]] == of[doc_id] for j in found)
        assert found or of[doc_id] == doc_id
    kept = drop_near_duplicates(docs).collect()
    assert Counter(r.doc_id for r in kept) == Counter({r.class_id for r in got})


def test_bands_reach_the_recall():
    assert 1 - (1 - 0.8 ** 8) ** bands_for(0.8, 0.99, 8) >= 0.99


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (41, 40), (41, 40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(42)}, **{i: 100 for i in range(100, 160)}}


def repeated_texts():
    rng = random.Random(4)
    texts = [" ".join(sentence(rng, 9) for _ in range(rng.randint(1, 12))) for _ in range(25)]
    passage = "ä" + " ".join(sentence(rng, 9) for _ in range(3))
    return texts + [t[:60] + passage + t[60:] for t in texts[:8]] + ["ab" * 400, "x" * 130, texts[0] + texts[0], texts[1]]


@pytest.mark.parametrize("length, gram", [(100, 40), (100, 99)])
def test_removed_bytes_equal_a_count_of_all_strings(spark, length, gram):
    docs = with_odd_rows(spark, documents(spark, repeated_texts()))
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    count = Counter(t[i: i + length] for _, t in texts for i in range(len(t) - length + 1))
    expected = Counter()
    for doc_id, text in texts:
        gone = {k for i in range(len(text) - length + 1) if count[text[i: i + length]] > 1 for k in range(i, i + length)}
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        expected[doc_id, len(text), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest(), kept] += 1
    got = remove_repeated_bytes(docs, length=length, gram=gram).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in got) == expected


def test_later_repeats_of_a_passage_go(spark):
    rng = random.Random(2)
    passage = " ".join(sentence(rng, 17) for _ in range(3))
    own = [" ".join(sentence(rng, 8) for _ in range(5)) for _ in range(6)]
    texts = [f"{a}\n{passage}\n{b}" for a, b in zip(own[:3], own[3:])] + [own[0].split(". ")[0] + ".", sentence(rng, 60)]
    docs = with_odd_rows(spark, documents(spark, [*texts, texts[-1].upper()]))
    rows = remove_repeated_spans(docs).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r.doc_id) for r in docs.collect())
    got = {r.doc_id: r for r in rows}
    assert {i for i, r in got.items() if r.n_removed} == {1, 2, 5}  # the first holder keeps the passage, one long sentence counts as a passage too
    assert passage not in got[1].text and own[1] in got[1].text and own[4] in got[1].text
    assert got[5].text == ""


def test_passages_within_sentences_are_found(spark):
    rng = random.Random(16)
    inner = sentence(rng, 60)[:-1].lower()
    spliced = " ".join(sentence(rng, 18) for _ in range(3))[:-1]
    unspaced = "".join("".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(15)) + "。" for _ in range(4))  # random characters
    texts = [f"{sentence(rng, n)[:-1]} {passage} {sentence(rng, n + 3)}" for passage in (inner, spliced, unspaced) for n in (7, 12)]
    assert {r.doc_id for r in remove_repeated_spans(documents(spark, texts)).where("n_removed > 0").collect()} == {1, 3, 5}


def test_removed_passages_equal_comparing_all_runs(spark):
    """Short sentences, ids that are null or repeated, and texts that stand there twice."""
    rng = random.Random(21)
    pool = [sentence(rng, 5) for _ in range(30)]
    rows = [(rng.choice([None, *range(25)]), " ".join(rng.choices(pool[:6] if i % 4 else pool, k=rng.randint(0, 7)))) for i in range(60)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string").repartition(3)
    first, spans = {}, []
    for doc in sorted({(r[0] is not None, r[0] or 0, xxhash64(spark, r[1]), r[1]) for r in rows}):
        sentences = split_sentences(doc[3])
        for start in range(len(sentences) - 2):
            run = " ".join(s.strip().lower() for s in sentences[start: start + 3])
            spans.append((doc, start, run))
            first.setdefault(run, (doc, start))
    gone = {}
    for doc, start, run in spans:
        if first[run] != (doc, start):
            gone.setdefault(doc[:2] + doc[3:], set()).update(range(start, start + 3))
    expected = []
    for doc_id, text in rows + rows[:5]:
        lost = gone.get((doc_id is not None, doc_id or 0, text), set())
        expected.append((str(doc_id), len(lost), "".join(s for i, s in enumerate(split_sentences(text)) if i not in lost)))
    got = [(str(r.doc_id), r.n_removed, r.text) for r in remove_repeated_spans(docs).collect()]
    assert sum(n > 0 for _, n, _ in got) > 10 and sorted(got) == sorted(expected)


def test_sentences_join_to_the_text():
    for text in ["", " \n", "One. Two!? Three", "a.b\n\n c" + " d" * 50, "..."]:
        assert "".join(split_sentences(text)) == text


def test_empty_tables(spark):
    for operator in (join_near_duplicates, remove_repeated_bytes, remove_repeated_spans, drop_near_duplicates):
        assert operator(empty(spark)).count() == 0
