"""Passage dedup, quality rules and decontamination against plain Python versions."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tests.llm.odd_rows import WORDS, no_documents, odd_documents

from rigline.llm import queries
from rigline.llm.decontamination import find_leaks
from rigline.llm.repeated_passages import remove_repeats
from rigline.llm.source_quality import host_rates, judge_documents

SPACE = " \t\n\v\f\r"
WORD = re.compile(r"[^\W_]+")


def repeated_words(texts, min_words=50):
    """Per document of (doc_id, text) pairs, the words in windows of ``min_words`` that occur earlier, without overlap."""
    seen, out = {}, {}
    for doc_id, text in sorted(texts):
        words = WORD.findall((text or "").lower())
        windows = [" ".join(words[i : i + min_words]) for i in range(len(words) - min_words + 1)]
        found = set()
        for i, window in enumerate(windows):
            source, place = seen.setdefault(window, (doc_id, i))
            if source != doc_id or i >= place + min_words:
                found |= set(range(i, i + min_words))
        out[doc_id] = words, found
    return out


def check_places(found, originals):
    for r in found:
        parts, position = [], 0
        for start, end in r.removed:
            parts.append(originals[r.doc_id][position:start])
            position = end
        if r.text is not None:
            assert "".join([*parts, originals[r.doc_id][position:]]) == r.text


def test_repeated_passages(spark, sf01):
    originals = {r.doc_id: r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()}
    found = queries.remove_repeated_passages(spark, sf01).collect()
    check_places(found, originals)
    passages, stretches = repeated_words(originals.items()), repeated_words(originals.items(), 16)
    differing = 0
    for r in found:
        words_before = lambda place, text=originals[r.doc_id]: len(WORD.findall(text[:place].lower()))
        cut = {i for start, end in r.removed for i in range(words_before(start), words_before(end))}
        repeated = passages[r.doc_id][1]
        differing += cut != repeated
        # Passages put together from several earlier ones go too, and up to 15 words may stay at their ends.
        assert cut <= stretches[r.doc_id][1]
        assert len(repeated - cut) <= 15 * len(r.removed)
    assert any(repeats for _, repeats in passages.values())
    assert differing <= 0.01 * len(found)


def test_passages_inside_longer_lines(spark):
    choice = random.Random(5)
    text = lambda n: " ".join(choice.choice(WORDS) for _ in range(n))
    passages = [text(n) for n in (50, 51, 64, 200)]
    short = text(49)
    texts = {}
    for i in range(60):
        parts = [text(choice.randrange(1, 40)), passages[i % 4].title(), text(choice.randrange(1, 40)), f"from{i}", short]
        texts[i] = ", ".join(parts) + f".\nto{i} " + text(5)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in remove_repeats(docs).collect()}
    check_places(found.values(), texts)
    for i, r in found.items():
        assert len(r.removed) == (i >= 4)
        assert short in r.text
        assert (passages[i % 4].title() in r.text) == (i < 4)


def test_repeats_of_odd_rows(spark):
    found = {(r.doc_id, r.text) for r in remove_repeats(odd_documents(spark)).collect()}
    assert (7, "first\nlast") in found
    assert (8, "other\nend") in found
    assert (6, " ".join(WORDS[90:]) + " ") in found
    assert (2, "") in found
    assert {(3, None), (4, ""), (5, " \n\t "), (None, "three short words")} <= found
    assert remove_repeats(no_documents(spark)).count() == 0


def features(text):
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    words = re.findall(f"[^{SPACE}]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(SPACE)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


@pytest.mark.parametrize("source", ["tables", "odd"])
def test_document_features(spark, sf01, source):
    docs = spark.read.parquet(f"{sf01}/documents.parquet") if source == "tables" else odd_documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    if source == "tables":
        texts |= {-1: "a b c d e f g h " * 5, -2: "a " * 30 + "b " * 8, -3: "x\n\nx\n x\nx"}
        docs = docs.select("doc_id", "text", "source").union(
            spark.createDataFrame([(i, texts[i], "src0") for i in (-1, -2, -3)], "doc_id long, text string, source string")
        )
    for r in judge_documents(docs).collect():
        expected = features(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.base_failed and r.kept)


def test_hosts_that_mostly_fail_lose_their_documents(spark):
    good, bad = " ".join(WORDS[:40]), "too short"
    rows = [("spam", bad)] * 60 + [("spam", good)] * 5 + [("small", bad), (None, good), (None, bad)]
    rows += [(f"host{i}", good) for i in range(20) for _ in range(10)]
    docs = spark.createDataFrame([(i, s, t) for i, (s, t) in enumerate(rows)], "doc_id long, source string, text string")
    found = judge_documents(docs)
    kept = {r.source: r.kept for r in found.filter(~F.col("base_failed")).collect()}
    assert kept == {"spam": False, None: True} | {f"host{i}": True for i in range(20)}
    rates = {r.source: r.rate for r in host_rates(found).collect()}
    assert 0.5 < rates["spam"] < 60 / 65
    assert rates["host1"] > 0
    assert judge_documents(no_documents(spark)).count() == 0


def test_one_bad_page_among_many_small_hosts(spark):
    good, bad = " ".join(WORDS[:40]), "too short"
    rows = [(i, bad if i % 20 == 0 else good, f"host{i}") for i in range(2000)]
    rows += [(5000, good, "small"), (5001, bad, "small"), (5002, bad, "small")]
    found = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert found.filter("kept != (not base_failed)").count() == 0


def test_benchmark_leaks(spark, sf01):
    words = lambda text: re.findall(r"[^\W_]+", (text or "").lower())
    grams = lambda w: {tuple(w[i : i + 8]) for i in range(len(w) - 7)}
    items = {r.item_id: grams(words(r.text)) for r in spark.read.parquet(f"{sf01}/benchmark.parquet").collect()}
    expected = set()
    for r in spark.read.parquet(f"{sf01}/documents.parquet").collect():
        found = grams(words(r.text))
        expected |= {(r.doc_id, i) for i, own in items.items() if own and len(own & found) >= 0.5 * len(own)}
    assert expected
    assert {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, sf01).collect()} == expected


def test_changed_questions_are_found(spark):
    question = "A train leaves the old station at {a} km per hour while Anna waits {b} minutes and then drives {a} km to meet {c} there"
    benchmark = spark.createDataFrame([(1, question.format(a=60, b=15, c="Boris")), (2, None), (3, "short"), (3, "short")], "item_id long, text string")
    texts = {
        10: question.format(a=80, b=25, c="Clara"),
        11: "Before. " + question.format(a="3.5", b=7, c="Boris") + " And after.",
        12: " ".join(WORDS[:60]),
        13: None,
        14: "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17 18",
    }
    docs = spark.createDataFrame([(*x, 5) for x in texts.items()] + [(None, "", 5)], "doc_id long, text string, item_id int")
    found = {r.doc_id: (r.item_id, r.changed) for r in find_leaks(docs, benchmark).collect()}
    assert found == {10: (1, 3), 11: (1, 2)}
    assert find_leaks(odd_documents(spark), benchmark).count() == 0
    assert find_leaks(no_documents(spark), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_questions_whose_sentences_start_with_names(spark):
    question = "{a} has 12 red pens and 7 blue ones. {b} takes 3 of them home. {c} finds 5 more at school. How many are there now?"
    item = question.format(a="Mia", b="Tom", c="Ben")
    benchmark = spark.createDataFrame([(1, item), (2, "is there a river that flows through both old towns")], "item_id long, text string")
    texts = {1: question.format(a="Zoe", b="Max", c="Eva"), 2: item.lower(), 3: item, 4: "Is there a river that flows through both old towns?"}
    found = find_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id, r.changed) for r in found.collect()} == {(1, 1, 3), (2, 1, 0), (3, 1, 0), (4, 2, 0)}


def test_copies_in_any_letter_case(spark):
    item = "While Anna and Boris walk from Paris to the lake, Clara buys 12 apples and gives Boris 5 of them. How many stay with Clara?"
    benchmark = spark.createDataFrame([(1, item), (2, "Name the longest river in Asia"), (3, "who was it")], "item_id long, text string")
    prose = " ".join(WORDS[:50])
    texts = [item, item.lower(), item.upper(), item.title(), f"{prose} {item.title()} {prose}", f"{prose} {item.upper()} {prose}", prose]
    rows = [*enumerate(texts), (None, item), (None, prose), (20, "name the LONGEST river in asia?"), (21, "Name the longest river in Africa"), (22, "Who was it")]
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    want = {(i, 1, 0) for i in (*range(6), None)} | {(20, 2, 0), (22, 3, 0)}
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == want
    assert len(found) == len(want)


def test_each_occurrence_of_a_question_is_judged_by_itself(spark):
    question = "A shop sells {} boxes of tea on the first day and then {} boxes of tea on each of the other days"
    benchmark = spark.createDataFrame([(1, question.format(12, 30))], "item_id long, text string")
    sheet = [question.format(i, i + 5) for i in range(40, 60)]
    texts = {1: ". ".join([*sheet, question.format(12, 30)]), 2: ". ".join(sheet)}
    found = find_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.changed) for r in found.collect()} == {(1, 0), (2, 2)}


def test_texts_that_share_an_id_are_told_apart(spark):
    passage, clean = " ".join(WORDS[:60]), " ".join(WORDS[100:200])
    long, short = f"{clean} {passage} {' '.join(WORDS[200:260])}", f"{passage} end"
    for doc_id in (None, 7):
        docs = spark.createDataFrame([(doc_id, long, "a"), (doc_id, short, "b")], "doc_id long, text string, source string")
        found = {r.source: r for r in remove_repeats(docs).collect()}
        assert {r.doc_id for r in found.values()} == {doc_id}
        # The passage stays in one of them, and all other words stay.
        assert sorted(len(r.removed) for r in found.values()) == [0, 1]
        assert found["a"].text in (long, long.replace(f"{passage} ", ""))
        assert found["b"].text in (short, "end")
