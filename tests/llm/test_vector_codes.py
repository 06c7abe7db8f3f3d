"""Vector codes against plain Lloyd rounds that compare every part with every entry."""

import math
import random

import numpy as np
import pytest

from ordermill.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label string, points int, codes string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, 1, "x") for i, v, label in rows], SCHEMA).repartition(3)


def plain_codes(rows, parts, entries, rounds):
    rows = sorted((r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: (r[0] is None, r[0], r[1]))
    points = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(np.float64)).astype(np.int64).reshape(len(rows), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        found = ((points[:, :, None] - books) ** 2).sum(axis=-1)
        codes = found.argmin(axis=-1)
        for part in range(parts if left else 0):
            for entry in set(codes[:, part].tolist()):
                own = points[codes[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    return sorted((str(r[0]), str(r[2]), bytes(c.tolist()), e) for r, c, e in zip(rows, codes, found.min(axis=-1).sum(axis=-1).tolist())), books


@pytest.mark.parametrize("rounds", [0, 2, 6])
def test_codes_equal_full_comparisons(spark, rounds):
    rng = random.Random(rounds)
    vectors = [[rng.choice([-1.0, -0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(8)] for _ in range(400)]  # many ties
    rows = [(i, v, "a" if i % 3 else None) for i, v in enumerate(vectors)]
    rows += [(7, vectors[7], None), (7, vectors[8], "b"), (None, vectors[0], "a"), (900, None, "a"), (901, [], "a"),
             (-1, [math.nan] * 8, "a"), (-2, [math.inf] + [0.0] * 7, "a"), (-3, [None] + [0.0] * 7, "a")]
    expected, books = plain_codes(rows, 4, 10, rounds)
    codes, codebooks = compress_vectors(table(spark, rows), label_col="label", parts=4, entries=10, rounds=rounds)
    assert np.array_equal(codebooks, books)
    got = [(str(r.id), str(r.label), bytes(r.codes), r.error) for r in codes.collect()]
    assert sorted(got) == expected


def test_few_and_no_vectors(spark):
    codes, books = compress_vectors(table(spark, [(2, [1.0, 2.0], None), (1, [0.0, 0.0], None), (3, [1.0], None)]), parts=2)
    assert books.shape == (2, 2, 1) and {r.id: bytes(r.codes) for r in codes.collect()} == {1: b"\0\0", 2: b"\1\1"}
    codes, books = compress_vectors(table(spark, [(1, None, None)]))
    assert codes.count() == 0 and books.size == 0 and codes.columns == ["id", "label", "codes", "error"]


def test_vectors_that_cannot_be_coded_are_refused(spark):
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(table(spark, [(1, [1.0, 2.0, 3.0], None)]), parts=2)
