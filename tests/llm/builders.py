"""Small tables of documents. All texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, digest string, spans int, node string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(2, 9))) for _ in range(words)).capitalize() + "."


def documents(spark, texts, langs=None):
    """Documents numbered from 0, with extra columns whose names the operators use inside."""
    rows = [(i, text, langs[i] if langs else "en", "x", None, "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def with_odd_rows(spark, docs):
    """docs and a null text, an empty one, white space, a row without an id and a row that stands there twice."""
    odd = [(900, None), (901, ""), (902, " \n\t"), (None, "No id here. Just text, twice."), (903, "Again."), (903, "Again.")]
    return docs.union(spark.createDataFrame([(i, t, None, None, None, None) for i, t in odd], SCHEMA))


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
