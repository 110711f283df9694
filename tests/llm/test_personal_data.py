"""Spans of personal data against plain pattern matching, and words that give a value away.  All data here is made up."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tests.llm.odd_rows import listed, no_documents, odd_documents

from rigline.llm import queries
from rigline.llm.personal_data import KINDS, find_personal_data, find_values, redact, written

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if KINDS[kind] == "ip":
        return all(int(n) <= 255 for n in found.split("."))
    if KINDS[kind] == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return KINDS[kind] == "email" or 10 <= len(digits) <= 15


def expected(text):
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text or "") if valid(k, m[0]))


def test_values_of_odd_strings():
    rng = random.Random(1)
    parts = ["a", "é", "@", "@b.c", ".", "-", " ", "1", "255", "256", "0007", "+", "+49", "(0)", "4111 1111 1111 1111", "12", "_", "%", "\n", "x.y"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 25)))
        assert find_values(text) == expected(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "1 " * 150_000, "a@" * 150_000, "+1" * 150_000):
        find_values(text)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_documents(spark, sf001, scale):
    base = sf001.replace("sf0.001", scale)
    want = []
    for doc_id, text in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect():
        spans = expected(text)
        base_text = ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)
        want.append((doc_id, *[sum(k == i for _, k, _ in spans) for i in range(4)], sha256(base_text.encode()).hexdigest()))
    found = queries.personal_data_spans(spark, base)
    assert listed(found, *found.columns[:-1]) == sorted(want, key=repr)


@pytest.fixture(scope="module")
def letters(spark):
    """An owner's name that stands beside one address in different letters, among texts without either."""
    rng = random.Random(2)
    common = [f"word{i}" for i in range(50)]

    def prose(n):
        return " ".join(rng.choices(common, k=n))

    rows = [(i, prose(200)) for i in range(100)]
    rows += [(100 + i, f"{prose(30)} Zoltana ref77x {prose(2)} kontakt91@mail.example {prose(30)}") for i in range(5)]
    rows += [(110, f"{prose(20)} Zoltana {prose(20)}"), (None, f"{prose(3)} zoltana"), (None, prose(3))]
    # Copies of one letter are no evidence, so the name Brunhild stays.
    rows += [(200 + i, "Brunhild writes from brunnen5@mail.example today") for i in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1))


def test_revealing_words_are_found_everywhere(spark, letters):
    found = find_personal_data(letters)
    texts = {(r.doc_id, r.text) for r in redact(letters.drop("spans"), found).collect()}
    assert len(texts) == 100 + 5 + 3 + 40
    for doc_id, text in texts:
        assert "zoltana" not in text.lower() and "ref77x" not in text and "@" not in text
        if doc_id and 100 <= doc_id < 105:
            assert "[NAME] [NUMBER]" in text and "[EMAIL]" in text
        if doc_id and doc_id >= 200:
            assert text == "Brunhild writes from [EMAIL] today"
        if doc_id is not None and doc_id < 100:
            assert "[" not in text
    original = {(r.doc_id, r.text) for r in letters.filter("doc_id < 100").collect()}
    assert original <= texts


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = find_personal_data(docs)
    assert found.count() == docs.count()
    assert {r[0] for r in found.select(written("spans")).collect()} == {""}
    assert listed(redact(docs, found)) == listed(docs)
    assert find_personal_data(no_documents(spark)).collect() == []
