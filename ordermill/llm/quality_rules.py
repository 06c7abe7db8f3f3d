"""Rules on words, lines and symbols, and a likelihood ratio between trusted texts and the whole corpus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.columns import let
from ordermill.llm.texts import id_and_text, read_documents
from ordermill.session import new_work_dir

WHITE = " \t\n\x0b\x0c\r"
#: Hashed n-grams share this many counts.
BUCKETS = 1 << 15
PRIOR = 1000
#: Texts are judged by those of the other folds.
FOLDS = 4
#: So few trusted texts say little about how such texts score.
FEW = 10


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def duplicate_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
    return let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def repeated_words(hashes: Column) -> Column:
    """How many words lie in windows of three words that the text has twice or more."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda value, i: F.struct(value.alias("value"), i.alias("at"))))
        twice = let(placed, lambda p: F.filter(p, lambda x, i: (
            ((i > 0) & (x["value"] == F.get(p, i - 1)["value"])) | F.coalesce(x["value"] == F.get(p, i + 1)["value"], F.lit(False)))))
        return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))

    windows = F.transform(F.slice(hashes, F.lit(3), F.greatest(F.size(hashes) - 2, F.lit(0))),
                          lambda last, i: F.xxhash64(hashes[i], hashes[i + 1], last))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def hashes_of(words: Column) -> Column:
    """Each word's hash; longer n-grams are hashes of these, so no text is hashed twice."""
    return F.transform(words, lambda word: F.xxhash64(word))


def hashed_ngrams(hashes: Column) -> Column:
    """Buckets of all words and all pairs of neighbouring words."""
    return F.concat(F.transform(hashes, lambda word: word.bitwiseAND(BUCKETS - 1)),
                    F.transform(F.slice(hashes, F.lit(2), F.greatest(F.size(hashes) - 1, F.lit(0))),
                                lambda word, i: F.xxhash64(hashes[i], word).bitwiseAND(BUCKETS - 1)))


def fold_of(text: Column) -> Column:
    """Equal texts are in the same fold."""
    return F.pmod(F.xxhash64(text), F.lit(FOLDS)).cast("int")


def log_ratios(texts: DataFrame, trusted: DataFrame) -> list[list[float]]:
    """For each fold and bucket, the log of its share of the trusted texts' n-grams over its share of all.

    Only texts of the other folds count, so no text is judged by itself or its copies. texts has id
    and text, trusted has the ids of the trusted ones. Their share is smoothed by PRIOR n-grams that
    are spread as in all texts, so little evidence gives ratios near 0.
    """
    # There can be as many trusted ids as texts, so neither side is ever broadcast.
    marked = texts.join(trusted.select("id").distinct().withColumn("trusted", F.lit(1)).hint("merge"), "id", "left")
    pairs = marked.select("trusted", (fold_of(F.col("text")) * BUCKETS).alias("offset"), words_of(F.col("text")).alias("words")).select(
        "trusted", "offset", F.inline(F.arrays_zip(F.col("words").alias("word"), F.slice(
            "words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0))).alias("following"))))
    # Plain columns of exploded words run in compiled code; array functions would be interpreted.
    hashed = pairs.select("trusted", "offset", F.xxhash64("word").alias("hash"), F.when(
        F.col("following").isNotNull(), F.xxhash64(F.xxhash64("word"), F.xxhash64("following"))).alias("pair"))
    ngrams = hashed.select("trusted", "offset", F.explode(F.array("hash", "pair")).alias("hash")).where("hash is not null").select(
        "trusted", "offset", F.col("hash").bitwiseAND(BUCKETS - 1).alias("bucket"))
    counts = ngrams.groupBy((F.col("offset") + F.col("bucket")).alias("place")).agg(
        F.count("*").alias("n"), F.count("trusted").alias("of_trusted")).collect()  # FOLDS * BUCKETS rows at most
    inside = np.zeros((2, FOLDS * BUCKETS))
    for place, n, of_trusted in counts:
        inside[:, place] = n, of_trusted
    inside = inside.reshape(2, FOLDS, BUCKETS)
    everything, target = inside.sum(axis=1, keepdims=True) - inside
    share = everything / np.maximum(everything.sum(axis=1, keepdims=True), 1)
    known = np.where(share > 0, share, 1)
    ratios = np.log((target + PRIOR * known) / (target.sum(axis=1, keepdims=True) + PRIOR) / known)
    return np.where(share > 0, ratios, 0).tolist()


def least_ratios(scored: DataFrame, trusted: DataFrame) -> DataFrame:
    """The least log_ratio to keep in each group that has trusted texts, from how those score.

    It lies three times the distance between their quartiles below the lower one. A few texts show
    too little of their spread, so FEW more are assumed to spread as in all groups. With fewer than
    FEW trusted texts in all, there is no limit.
    """
    quartiles = scored.join(trusted, "id", "left_semi").groupBy("group").agg(
        F.count("*").alias("n"), F.percentile_approx("log_ratio", [0.25, 0.75]).alias("q")).select(
        "group", "n", F.col("q")[0].alias("lower"), (F.col("q")[1] - F.col("q")[0]).alias("spread"))
    n, spread = quartiles.agg(F.sum("n"), F.sum(F.col("n") * F.col("spread")) / F.sum("n")).first()
    spread = (F.col("n") * F.col("spread") + FEW * (spread or 0.0)) / (F.col("n") + FEW)
    return quartiles.where(F.lit((n or 0) >= FEW)).select(F.col("group").alias("of_group"), (F.col("lower") - 3 * spread).alias("least"))


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        group_col: str | None = None) -> DataFrame:
    """One row for each row of docs: rule measures, log_ratio for each n-gram, and the verdict kept.

    A text fails the base rules with under 50 words or with over half of its words in repeated
    windows; null and empty texts do. Of the others those go whose mean log ratio is far below that
    of the trusted texts (ids in trusted, null ids ignored) of their group: they are made of what
    trusted texts lack. Groups, such as languages, keep a text from falling because few trusted ones
    are of its kind; a group without any loses none. Repeated rows are judged each.
    """
    group = F.col(f"`{group_col}`") if group_col else F.lit(0)
    ids = trusted.select(F.col(f"`{id_col}`").alias("id"))
    tables = F.array(*(F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
                       for ratios in log_ratios(id_and_text(docs, id_col, text_col), ids)))  # folded to a constant

    def log_ratio(hashes: Column) -> Column:
        return let(F.get(tables, F.col("fold")), lambda table: let(hashed_ngrams(hashes), lambda grams: F.aggregate(
            grams, F.lit(0.0), lambda so_far, bucket: so_far + F.get(table, bucket.cast("int"))) / F.greatest(F.size(grams), F.lit(1))))

    def measure(words: Column) -> Column:
        return let(hashes_of(words), lambda hashes: F.struct(
            F.size(words).cast("long").alias("n_words"), F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(hashes).cast("long").alias("n_repeat_words"), log_ratio(hashes).alias("log_ratio")))

    texts = docs.select(F.col(f"`{id_col}`").alias("id"), group.alias("group"),
                        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    measured = texts.withColumn("fold", fold_of(F.col("text"))).select(
        "id", "group", F.explode(F.array(let(words_of(F.col("text")), measure))).alias("m"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        duplicate_lines(F.col("text")).cast("long").alias("n_dup_lines"))
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    path = new_work_dir(docs.sparkSession, "quality-rules")
    measured.select("id", "group", "m.*", "n_symbols", "n_dup_lines", failed.alias("base_failed")).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)  # texts are measured once: the limits come from the trusted ones' scores
    limits = F.broadcast(least_ratios(scored.where("not base_failed"), ids))  # one row for each group
    return scored.join(limits, F.col("group").eqNullSafe(F.col("of_group")), "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("log_ratio") >= F.col("least"), F.lit(True))).alias("kept"), "log_ratio")


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Rule measures and verdict for every document, with those labelled as good as the trusted texts of their language."""
    trusted = spark.read.parquet(f"{tables}/labels.parquet").where("quality = 1")
    return apply_quality_rules(read_documents(spark, tables), trusted, group_col="lang")
