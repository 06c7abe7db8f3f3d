"""The language model against plain counts with the same smoothing."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.llm import hash_tables
from ordermill.llm.language_model import LanguageModel
from ordermill.llm.texts import id_and_text
from tests.llm.builders import documents, empty, with_odd_rows


def tokens_of(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


def amounts(counts):
    n = [sum(c == k for c in counts) for k in range(1, 5)]
    if all(n):
        y = n[0] / (n[0] + 2 * n[1])
        found = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
        if all(0 <= d <= k for k, d in enumerate(found, 1)):
            return [0, *found]
    return [0, 0.5, 1, 1.5]


class PlainModel:
    def __init__(self, texts):
        self.words = Counter(w for t in texts for w in t)
        self.pairs = Counter(p for t in texts for p in zip([None] + t, t))
        self.before = Counter(b for _, b in self.pairs)
        self.of_pairs, self.of_words = amounts(self.pairs.values()), amounts(self.before.values())

    def probability(self, a, b):
        n = self.before[b]
        spare = sum(self.of_words[min(n, 3)] for n in self.before.values())
        alone = (n - self.of_words[min(n, 3)] + spare / (len(self.words) + 1)) / len(self.pairs)
        if not self.words[a]:
            return alone
        n = self.pairs[a, b]
        spare = sum(self.of_pairs[min(n, 3)] for (first, _), n in self.pairs.items() if first == a)
        return (n - self.of_pairs[min(n, 3)] + spare * alone) / self.words[a]


def skewed_texts(seed, count):
    """Texts of few frequent words and many rare ones."""
    rng = random.Random(seed)
    return [rng.choice(" \n").join(rng.choice(["The", "of", "É", "é", f"w{int(rng.paretovariate(0.6))}"]) for _ in range(rng.randint(1, 60)))
            for _ in range(count)]


@pytest.mark.parametrize("held, part_bytes", [(1 << 21, 1 << 25), (50, 500)])  # the latter: many blocks and parts
def test_scores_equal_plain_counts(spark, monkeypatch, held, part_bytes):
    monkeypatch.setattr(hash_tables, "HELD", held)
    monkeypatch.setattr("ordermill.llm.language_model.PART_BYTES", part_bytes)
    training = with_odd_rows(spark, documents(spark, skewed_texts(3, 150)))
    judged = with_odd_rows(spark, documents(spark, skewed_texts(4, 60)))
    model = LanguageModel(id_and_text(training).select("text"))
    plain = PlainModel([tokens_of(r.text) for r in training.collect()])
    assert (model.n_tokens, model.n_words) == (sum(plain.words.values()), len(plain.words))
    assert sum(plain.probability("the", b) for b in [*plain.words, "never seen"]) == pytest.approx(1)

    def expected(text):
        tokens = tokens_of(text)
        return (len(tokens), sum(t in plain.words for t in tokens),
                sum(math.log10((plain.words[t] + 1) / (model.n_tokens + len(plain.words) + 1)) for t in tokens),
                sum(math.log10(plain.probability(a, b)) for a, b in zip([None] + tokens, tokens)))

    got = sorted(tuple(r)[1:] for r in model.score(judged).collect())
    for row, wanted in zip(got, sorted(expected(r.text) for r in judged.collect()), strict=True):
        assert row == pytest.approx(wanted)


def test_empty_tables(spark):
    model = LanguageModel(empty(spark).select("text"))
    assert [tuple(r)[1:] for r in model.score(documents(spark, ["Some text"])).collect()] == [(3, 0, 0.0, 0.0)]
    assert LanguageModel(documents(spark, ["Some text"]).select("text")).score(empty(spark)).count() == 0


def test_a_text_like_the_corpus_is_likelier_than_its_words_shuffled(spark):
    rng = random.Random(5)
    after = {w: rng.sample(range(300), 3) for w in range(300)}

    def chain():
        words = [rng.randrange(300)]
        while len(words) < 80:
            words.append(rng.choice(after[words[-1]]))
        return words

    model = LanguageModel(documents(spark, [" ".join(map(str, chain())) for _ in range(400)]).select("text"))
    ordered = [chain() for _ in range(50)]
    shuffled = [rng.sample(words, len(words)) for words in ordered]
    scores = {r.doc_id: r.score for r in model.score(documents(spark, [" ".join(map(str, w)) for w in ordered + shuffled])).select(
        F.col("doc_id"), "score").collect()}
    assert all(scores[i] > scores[i + 50] + 20 for i in range(50))
