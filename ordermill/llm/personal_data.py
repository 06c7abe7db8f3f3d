"""Find personal data in texts: exact patterns, and spans that weakly supervised labelers agree on.

Four kinds (email, ip, card, phone) have exact patterns, whose matches are always reported. Further
candidates - phone numbers written otherwise, and credentials - are judged: a pattern, a gazetteer
of telling words and the characters around vote on each. Expectation-maximisation estimates how
reliable each labeler is from their agreement alone, and a logistic classifier learns from the
resulting probabilities. It sees the span's shape too, so it also judges spans on which few vote.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.columns import let, running_totals
from ordermill.llm.texts import read_documents
from ordermill.session import new_work_dir

KINDS = ["email", "ip", "card", "phone"]
#: The patterns that define the kinds, with possessive repeats where backtracking can't help, so that
#: long texts take linear time and no stack. A match starts where the last one ended or a run begins.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a pattern to match at all.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: Further candidates: phone numbers in groups, and long words that mix letters and digits.
CANDIDATES = {
    "phone": r"(?<![0-9])(?:\+?[0-9]{1,3}[ -])?\(?[0-9]{2,4}\)?[ -][0-9]{3,4}[ -][0-9]{3,4}(?![0-9])",
    "credential": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{14,}+",
}
TELLING = {"phone": "phone|tel|mobile|call|fax|whatsapp", "credential": "password|passwd|pwd|secret|token|key|api|auth|bearer"}
HARMLESS = "version|license|licence|isbn|issn|doi|page|section|chapter|order|invoice|sha|md5|commit"
KNOWN = {"phone": r"^(?:\+[0-9]{1,3} )?\([0-9]{3}\) [0-9]{3}-[0-9]{4}$",
         "credential": r"^(?:AKIA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9-]{20,}|xox[abp]-[A-Za-z0-9-]+)$"}
LABELERS = 3


def matches(text: Column, pattern: str) -> Column:
    """All matches, leftmost first, as structs (start, end, value, before); offsets count code points."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)

    def placed(parts: Column) -> Column:
        lengths = F.transform(parts["found"], lambda value, i: F.char_length(F.get(parts["between"], i)) + F.char_length(value))
        return let(running_totals(lengths), lambda ends: F.transform(parts["found"], lambda value, i: F.struct(
            (ends[i] - F.char_length(value)).alias("start"), ends[i].alias("end"), value.alias("value"),
            F.right(F.get(parts["between"], i), F.lit(24)).alias("before"))))

    return let(F.struct(found.alias("found"), between.alias("between")), placed)


NO_MATCHES = "array<struct<start:int,end:int,value:string,before:string>>"


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit counts double, as its digits' sum."""
    counted = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(counted, F.lit(0), lambda so_far, n: so_far + F.coalesce(n, F.lit(0))) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def exact_spans(text: Column, kind: str) -> Column:
    present = F.contains(text, F.lit(SIGNS[kind])) & (text.rlike("[0-9]") if kind != "email" else F.lit(True))
    return F.when(present, F.filter(matches(text, PATTERNS[kind]), lambda m: is_valid(kind, m["value"]))).otherwise(
        F.array().cast(NO_MATCHES))


def evidence(kind: str, m: Column) -> Column:
    """What is known of a candidate, as one number: the labelers' votes, each 0 (against), 1 (none)
    or 2 (for) in base 3, plus 27 times the bits of its shape."""
    before, value = F.lower(m["before"]), m["value"]
    pattern = F.when(value.rlike(KNOWN[kind]), 2).otherwise(1)
    gazetteer = F.when(before.rlike(rf"(?:{TELLING[kind]})[^a-z]*$"), 2).when(before.rlike(rf"(?:{HARMLESS})[^a-z]*$"), 0).otherwise(1)
    context = F.when(before.rlike(r"[=:]\s*[\"']?$"), 2).when(before.rlike(r"[/#.]$"), 0).otherwise(1)
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    shape = [F.length(value) >= 20, digits * 3 >= F.length(value), value.rlike("^[0-9a-f]+$") | value.rlike("^[0-9A-Z]+$"),
             digits.between(9, 15)]
    return pattern + 3 * gazetteer + 9 * context + 27 * sum(s.cast("int") * (1 << i) for i, s in enumerate(shape))


def judged_candidates(text: Column, kind: str) -> Column:
    return F.when(text.rlike("[0-9]"), F.transform(matches(text, CANDIDATES[kind]), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), evidence(kind, m).cast("int").alias("evidence")))).otherwise(
        F.array().cast("array<struct<start:int,end:int,evidence:int>>"))


def votes_of(evidence: int) -> list[int]:
    return [evidence // 3 ** i % 3 for i in range(LABELERS)]


def agree(counts: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """Probability that a candidate with this evidence is personal, by expectation-maximisation.

    Labelers are taken to err independently. They start as right in four of five votes, and none is
    ever taken as surely right or wrong.
    """
    share = 0.5
    odds = [[[0.2, 1.0, 0.8], [0.8, 1.0, 0.2]] for _ in range(LABELERS)]  # by labeler, truth and vote
    believed: dict[int, float] = {}
    for _ in range(rounds):
        for e in counts:
            yes, no = share, 1 - share
            for labeler, vote in enumerate(votes_of(e)):
                yes, no = yes * odds[labeler][0][vote], no * odds[labeler][1][vote]
            believed[e] = yes / (yes + no)
        total = sum(counts.values())
        share = (1 + sum(n * believed[e] for e, n in counts.items())) / (2 + total)
        for labeler in range(LABELERS):
            for truth in (0, 1):
                # Prior votes keep a labeler that never speaks neutral, and one that does better than chance.
                sums = [2.0, 0.0, 8.0] if truth == 0 else [8.0, 0.0, 2.0]
                for e, n in counts.items():
                    sums[votes_of(e)[labeler]] += n * (believed[e] if truth == 0 else 1 - believed[e])
                spoken = sums[0] + sums[2]
                odds[labeler][truth] = [sums[0] / spoken, 1.0, sums[2] / spoken]
    return believed


def features_of(evidence: int) -> list[float]:
    return [1.0, *(v - 1.0 for v in votes_of(evidence)), *(float(evidence // 27 >> bit & 1) for bit in range(4))]


def fit_classifier(counts: dict[int, int], steps: int = 500, rate: float = 1.0, ridge: float = 0.01) -> dict[int, bool]:
    """Verdict for each evidence: a logistic classifier trained on the labelers' joint belief."""
    believed, total = agree(counts), max(1, sum(counts.values()))
    weights = [0.0] * (1 + LABELERS + 4)

    def probability(e: int) -> float:
        return 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, features_of(e)))))

    for _ in range(steps):
        gradient = [ridge * w for w in weights]
        for e, n in counts.items():
            wrong = (probability(e) - believed[e]) * n / total
            gradient = [g + wrong * x for g, x in zip(gradient, features_of(e))]
        weights = [w - rate * g for w, g in zip(weights, gradient)]
    return {e: probability(e) >= 0.5 for e in counts}


def find_personal_data(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row for each row of docs: row, a struct of the columns to keep (all by default), and arrays
    of spans (kind, start, end) in code points, end exclusive.

    An array named by its kind holds the valid matches of an exact pattern. `added` holds candidates
    that the classifier accepts and that overlap none of those. Null and empty texts have no spans;
    repeated rows are searched each.
    """
    spark = docs.sparkSession
    row = F.struct(*(F.col(f"`{c}`") for c in keep or docs.columns)).alias("row")
    text = F.col("searched")

    def plain(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    path = new_work_dir(spark, "personal-data")
    docs.select(row, F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("searched")).select(
        "row", *(plain(exact_spans(text, kind), kind).alias(kind) for kind in KINDS),
        *(judged_candidates(text, kind).alias(f"maybe_{kind}") for kind in CANDIDATES)).write.parquet(path)
    found = spark.read.parquet(path)  # texts are searched once: the classifier learns from all candidates first
    verdicts = {}
    for kind in CANDIDATES:
        seen = found.select(F.explode(f"maybe_{kind}.evidence").alias("evidence")).groupBy("evidence").count()
        counts = {row["evidence"]: row["count"] for row in seen.collect()}  # 27 * 16 rows at most
        verdicts[kind] = [e for e, personal in fit_classifier(counts).items() if personal]
    exact = F.concat(*KINDS)

    def accepted(kind: str) -> Callable[[Column], Column]:
        return lambda m: m["evidence"].isin(verdicts[kind]) & ~F.exists(
            exact, lambda e: (e["start"] < m["end"]) & (m["start"] < e["end"]))

    added = F.concat(*(plain(F.filter(f"maybe_{kind}", accepted(kind)), kind) for kind in CANDIDATES))
    return found.select("row", *KINDS, added.alias("added"))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def in_order(spans: Column) -> Column:
    """Sorted by kind, exact kinds first, then by start."""
    ranked = F.transform(spans, lambda s: F.struct(
        F.coalesce(F.nullif(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]), F.lit(0)), F.lit(99)).alias("rank"),
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.sort_array(ranked)


def documents_with_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_documents(spark, tables), keep=["doc_id"])
    exact = F.concat(*KINDS)
    return found.select("row.doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(listed(exact), 256).alias("base_sha256"), listed(in_order(F.concat(exact, "added"))).alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with each span of personal data replaced by its kind in brackets; all rows and columns stay.

    Of overlapping spans the first names the kind. Null texts stay null.
    """
    found = find_personal_data(docs, text_col)
    text = F.col("row").getField(text_col)
    spans = F.sort_array(F.transform(F.concat(*KINDS, "added"), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def mask(done: Column, span: Column) -> Column:
        until = F.substring(text, done["upto"] + 1, span["start"] - done["upto"])
        return F.when(span["start"] >= done["upto"], F.struct(
            span["end"].alias("upto"), F.concat(done["text"], until, F.lit("["), span["kind"], F.lit("]")).alias("text"))).otherwise(
            F.struct(F.greatest(span["end"], done["upto"]).alias("upto"), done["text"].alias("text")))

    masked = F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, F.struct(F.lit(0).alias("upto"), F.lit("").alias("text")), mask,
        lambda done: F.concat(done["text"], F.substring(text, done["upto"] + 1, F.char_length(text)))))
    return found.select(*((masked if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns))
