"""Periodic runs against comparing each text with itself at every distance."""

import random

import numpy as np
import pytest

from ordermill.llm.periodic_runs import collapse_runs, find_runs, report_runs
from tests.llm.builders import documents, empty, with_odd_rows


def plain_runs(words, least, repeats):
    found = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            inside = words[start: end + period]
            if end > start and length >= max(least, repeats * period) and all(inside[p:] != inside[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("least, repeats", [(6, 4), (2, 2), (5, 3)])
def test_runs_equal_all_comparisons(least, repeats):
    rng = random.Random(least)
    for _ in range(1500):
        period, size = rng.randint(1, 7), rng.randint(0, 50)
        block = [rng.randrange(3) for _ in range(period)]
        words = [rng.randrange(3) if rng.random() < 0.05 else block[i % period] for i in range(size)]
        assert find_runs(np.array(words, np.int64), least, repeats) == plain_runs(words, least, repeats), words


def test_long_runs_are_collapsed(spark):
    texts = ["so " * 50_000 + "it\tends", "a b c d e f g", "x " + "1 2 3\n" * 4 + "1 y", "É é É é É é É é"]
    docs = with_odd_rows(spark, documents(spark, texts))
    got = {r.doc_id: ([tuple(run) for run in r.runs], r.text) for r in collapse_runs(docs).collect()}
    assert got[0] == ([(0, 50_000, 1)], "so it ends")
    assert got[1] == ([], "a b c d e f g")
    assert got[2] == ([(1, 13, 3)], "x 1 2 3 y")
    assert got[3] == ([(0, 8, 2)], "É é")
    assert got[900] == got[901] == got[902] == ([], "")
    assert collapse_runs(docs).count() == docs.count() and collapse_runs(empty(spark)).count() == 0


def test_report_names_the_longest_run_that_starts_first(spark):
    row, = report_runs(documents(spark, ["a a a a a a b b b b b b"])).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 6, 1, 6000)
    row, = report_runs(documents(spark, ["nothing"])).collect()
    assert tuple(row)[1:6] == (0, None, None, None, None)
