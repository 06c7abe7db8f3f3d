"""Prepare a corpus for training: from raw documents to packed token sequences, stage by stage.

Each stage takes (spark, docs, tables), where tables is the folder with the documents and the
benchmark, and returns a DataFrame. run() stores each result and reads it again for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.decontamination import leak_columns
from ordermill.llm.language_id import UNKNOWN, fit_languages, language_of
from ordermill.llm.near_duplicates import drop_near_duplicates
from ordermill.llm.packing import pack_for_training
from ordermill.llm.personal_data import mask_personal_data
from ordermill.llm.texts import read_documents
from ordermill.session import new_work_dir


def keep_identified(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters, and those more
    likely in none of the languages than in any one, go."""
    model = fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_of(F.col("text"), model)
    return docs.withColumn("_found", found).where((F.col("_found.lang_pred") != UNKNOWN) & (F.col("_found.score") >= 0.5)).drop("_found")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    leaks = leak_columns(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.withColumn("_leaks", F.size(leaks)).where("_leaks = 0").drop("_leaks")


def mask_private(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token sequences of 1024, as pieces of documents with their token ids."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed sequences of all documents in tables that pass every stage."""
    docs = read_documents(spark, tables)
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
