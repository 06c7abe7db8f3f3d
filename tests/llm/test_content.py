"""Personal data, quality rules, benchmark leaks and classifiers on small documents."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ordermill.llm.decontamination import common_subsequence, find_leaks
from ordermill.llm.language_id import fit_languages, language_of
from ordermill.llm.personal_data import KINDS, find_personal_data, fit_classifier, mask_personal_data
from ordermill.llm.quality import score_quality
from ordermill.llm.quality_rules import apply_quality_rules
from tests.llm.builders import documents, empty, sentence, with_odd_rows

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    checksum = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
            "card": 13 <= len(digits) <= 19 and checksum % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def test_exact_kinds_equal_plain_patterns(spark):
    rng = random.Random(8)
    parts = ["a.b@c.de", "x@y", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111112", "+1 (555) 010-0000", "+", " ",
             "é", "0", "-", "12", "_c", "\n", "k@l.m.n"]  # made-up addresses and numbers
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(300)] + ["7 " * 20_000, "a." * 20_000 + "@b" + ".c" * 20_000]
    for row in find_personal_data(with_odd_rows(spark, documents(spark, texts))).collect():
        text = row.row.text or ""
        for kind in KINDS:
            expected = [(m.start(), m.end()) for m in re.finditer(PLAIN[kind], text) if is_valid(kind, m.group())]
            assert [(s.start, s.end) for s in row[kind]] == expected, (kind, text[:200])


def test_masking_keeps_rows_and_columns(spark):
    made_up = "Write to é@x me@home.example or +1 (555) 010-0000, password=b7db7aa4a5fcc78305 end"
    docs = with_odd_rows(spark, documents(spark, [made_up] * 3 + ["Version 2.0. Nothing here"]))
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[0] == "Write to é@x [email] or [phone], password=[credential] end"
    assert texts[3] == "Version 2.0. Nothing here" and texts[900] is None


def test_long_credentials_are_masked_whole(spark):
    made_up = "".join(random.Random(2).choices("abcdefghijkmnpqrstuvwxyzABCDEFGH0123456789", k=1000))  # no real token
    masked = mask_personal_data(documents(spark, [f"Use token={made_up} here"] * 3)).collect()
    assert {r.text for r in masked} == {"Use token=[credential] here"}


def test_labelers_that_disagree_are_weighed():
    for_all, against = 2 + 3 * 2 + 9 * 2, 1 + 3 * 0 + 9 * 0
    verdicts = fit_classifier({for_all: 50, against: 50})
    assert verdicts[for_all] and not verdicts[against]
    assert fit_classifier({}) == {}


def test_quality_rules_equal_plain_counts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["a", "b", "c|", "déf", "#x"], k=rng.randint(0, 90))).replace("b a", "b\na") for _ in range(60)]
    docs = with_odd_rows(spark, documents(spark, texts))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for row in apply_quality_rules(docs, docs.where("doc_id < 30")).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)})
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert row.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words))


def test_unlike_texts_are_not_kept(spark):
    rng = random.Random(5)
    vocabulary = [sentence(rng, 1).lower().strip(".") for _ in range(25)]  # so few that the trusted texts hold most pairs
    good = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(60)]
    junk = [" ".join(w.upper() + "!!" for w in rng.choices(vocabulary, k=120)) for _ in range(20)]
    docs = documents(spark, good + junk)
    kept = {r.doc_id for r in apply_quality_rules(docs, docs.where("doc_id < 40")).where("kept").collect()}
    assert kept == set(range(60))


def test_clean_texts_are_kept_where_few_are_trusted(spark):
    rng = random.Random(12)
    common, rare = ([[sentence(rng, 1).lower().strip(".") for _ in range(n)] for _ in range(2)] for n in (40, 3000))
    texts = [" ".join(rng.choices(common[lang], k=80) + rng.choices(rare[lang], k=40)) for lang in [0] * 120 + [1] * 60]
    copied = " ".join(rng.choices(common[0], k=80) + [sentence(rng, 1) for _ in range(40)])
    junk = [" ".join(w.upper() + "!!" for w in rng.choices(common[0], k=120)) for _ in range(20)]
    docs = documents(spark, texts + [copied] * 60 + junk, ["aa"] * 120 + ["bb"] * 60 + ["aa"] * 80)
    trusted = docs.where("doc_id < 50 or doc_id between 120 and 125")  # most of one language, few of the other, no copy
    kept = {r.doc_id for r in apply_quality_rules(docs, trusted, group_col="lang").where("kept").collect()}
    assert kept == set(range(240))


def test_leaks_in_whole_and_in_other_words(spark):
    rng = random.Random(6)
    items = [" ".join(sentence(rng, n // 2) for _ in range(2)) for n in (16, 50, 150)] + [None, ""]
    own = [" ".join(sentence(rng, 12) for _ in range(15)) for _ in range(30)]
    reworded = items[1].split()
    for i in range(0, 24, 4):  # in the question, not in the answer
        reworded[i] = "otherwise"
    texts = own + [own[0] + "\n" + items[0] + "\n" + own[1], own[2] + " " + items[2].upper(), own[3] + " " + " ".join(reworded),
                   own[4] + " " + " ".join(items[1].split()[:20])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = with_odd_rows(spark, documents(spark, texts))
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark, items_at_once=2).collect()}
    assert found == {(30, 0), (31, 2), (32, 1)}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 and find_leaks(empty(spark), benchmark).count() == 0


def test_short_items_are_found_in_long_texts(spark):
    rng = random.Random(14)
    frequent = [sentence(rng, 1).lower().strip(".") for _ in range(20)]
    own = [" ".join(w for _ in range(150) for w in (rng.choice(frequent), sentence(rng, 1))) for _ in range(30)]
    words = [sentence(rng, 1).lower().strip(".") for _ in range(3)]
    item = f"{frequent[0]} {words[0]} {frequent[1]} {words[1]} {words[2]}"
    scattered = own[1].split()
    scattered[100:150:10] = item.split()
    texts = own + [" ".join([*own[0].split()[:145], item, *own[0].split()[145:]]), " ".join(scattered)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [(r.doc_id, r.share) for r in find_leaks(documents(spark, texts), benchmark).collect()] == [(30, 1.0)]


def test_items_of_one_sentence_are_found_reworded(spark):
    rng = random.Random(15)
    items = [sentence(rng, 24), sentence(rng, 18)[:-1] + ", " + sentence(rng, 6).lower()]
    own = [" ".join(sentence(rng, 12) for _ in range(15)) for _ in range(30)]
    reworded = [" ".join("otherwise" if i in (1, 4, 7, 9, 11, 14) else w for i, w in enumerate(item.split())) for item in items]
    texts = own + [f"{own[i]} {text} {own[i + 2]}" for i, text in enumerate(reworded)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), benchmark).collect()} == {(30, 0), (31, 1)}


def test_items_of_frequent_words_are_found(spark):
    rng = random.Random(16)
    frequent = [sentence(rng, 1).lower().strip(".") for _ in range(100)]
    own = [" ".join(rng.choices(frequent, k=300)) for _ in range(30)]
    items = [" ".join(rng.choices(frequent, k=k)) for k in (10, 25, 5, 4)]
    texts = own + [f"{own[i]} {item} {own[i + 4]}" for i, item in enumerate(items[:3])] + [items[0], items[0][:-1]]
    benchmark = spark.createDataFrame([*enumerate(items), (9, "unheard of elsewhere")], "item_id long, text string")
    for sought in (benchmark, benchmark.where("item_id < 4")):  # with and without an item of rare words
        found = {(r.doc_id, r.item_id) for r in find_leaks(with_odd_rows(spark, documents(spark, texts)), sought).collect()}
        assert found == {(30, 0), (31, 1), (32, 2), (33, 0), (34, 0)}


def test_most_reworded_items_are_found(spark):
    rng = random.Random(17)
    common = [sentence(rng, 1).lower().strip(".") for _ in range(300)]
    own = [" ".join(w for _ in range(60) for w in (*rng.choices(common, k=3), sentence(rng, 1))) for _ in range(120)]
    items = [" ".join(rng.choices(common, k=14)) + f" {sentence(rng, 6)} {sentence(rng, 5)}" for _ in range(60)]
    texts = list(own)
    for i, item in enumerate(items):
        words = item.split()
        for place in rng.sample(range(20), 7):  # in the question, not in the answer
            words[place] = rng.choice(common)
        texts.append(f"{own[i]} {' '.join(words)} {own[i + 60]}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), benchmark).collect()}
    planted = {(120 + i, i) for i in range(60)}
    assert found <= planted and len(found) >= 0.9 * len(planted)


def test_common_subsequence():
    assert common_subsequence([1, 2, 3, 4, 2], [2, 9, 3, 2]) == 3 and common_subsequence([1], []) == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    letters = {"aa": "abcdeé ", "bb": "xyzuvw ", "cc": "αβγδε "}
    texts, langs = zip(*(("".join(rng.choices(letters[lang], k=80)), lang) for lang in rng.choices(list(letters), k=300)))
    docs = documents(spark, texts, langs)
    model = fit_languages(docs.where("doc_id % 3 > 0"))
    odd = with_odd_rows(spark, docs).select("doc_id", "lang", language_of(F.col("text"), model).alias("found")).collect()
    held = [r for r in odd if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 3 == 0]
    assert sum(r.found.lang_pred == r.lang for r in held) >= 0.98 * len(held)
    assert all(r.found.lang_pred == "und" and r.found.score == 0 for r in odd if r.doc_id in (900, 901, 902))
    assert fit_languages(empty(spark)) is None


def test_rare_languages_are_learned(spark):
    rng = random.Random(18)
    letters = {"aa": "abcdeé ", "bb": "xyzuvw ", "cc": "αβγδε "}
    langs = ["aa"] * 600 + ["bb"] * 600 + ["cc"] * 12
    docs = documents(spark, ["".join(rng.choices(letters[lang], k=80)) for lang in langs], langs)
    model = fit_languages(docs, max_training_docs=40, least_of_each=10)
    found = docs.select("lang", language_of(F.col("text"), model)["lang_pred"].alias("found")).where("lang = 'cc'").collect()
    assert [r.found for r in found] == ["cc"] * 12


def test_quality_of_held_out_texts(spark):
    rng = random.Random(9)
    good = [" ".join(sentence(rng, 12) for _ in range(6)) for _ in range(150)]
    texts = good + [text.upper().replace(" ", " | ") for text in good]
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3] + [(5, None)], "doc_id long, quality int")
    scores = score_quality(with_odd_rows(spark, documents(spark, texts)), labels).collect()
    assert len(scores) == 306 and all(0 <= r.score <= 1 for r in scores)
    assert all((r.score >= 0.5) == (r.doc_id < 150) for r in scores if r.doc_id is not None and r.doc_id < 300)
    assert {r.score for r in score_quality(documents(spark, texts[:3]), labels.limit(0)).collect()} == {0.5}
