"""Personal data in texts: values found by their form, and words that give such a value away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form.  A word that keeps appearing beside one of these values and hardly
elsewhere (the owner's name beside an address) tells a reader the value even
after it is blanked out.  How much it tells is estimated from the corpus:

    information of a value        IC = -log2 p(value)
    told by a word near it        PMI = log2 p(value | word) / p(value)

and the word is taken out everywhere if PMI reaches ``DISCLOSED`` of IC.  The
probabilities count occurrences in all texts.  Copies of one text say nothing
new, also if a few words differ, so a word must have met the value in
surroundings that are as varied as ``SUPPORT`` unlike ones.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.llm.shared import id_or_null, plain_id, stored

KINDS = ["email", "ip", "card", "phone", "term"]
DISCLOSED = 0.9
SUPPORT = 3
# Words on each side of a value that count as near it.
NEAR = 10
# Bits of the filter that tells which words are worth an exact look-up: two megabytes, however many words it holds.
FILTER_BITS = 24

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
MAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# These take a whole run of numbers, or of digits, in one match, so that long runs cost no more than their length.
DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
WORD = re.compile(r"[^\W_]{2,}")
NOT_DIGITS = re.compile("[^0-9]+")

FOUND = (
    "doc_id long, text_key long, start array<int>, kind array<int>, end array<int>, "
    "near_value array<string>, near_word array<string>, around array<long>, sketch array<long>"
)

Span = tuple[int, int, int]  # start, place in KINDS, end


def emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for host in MAIL_HOST.finditer(text):
        free = max(free, text.rfind("@", free, host.start()) + 1)  # no address reaches back over an at sign
        local = text[free : host.start()]
        if length := len(local) - len(local.rstrip(LOCAL_PART)):
            free = host.end()
            yield host.start() - length, free


def addresses(text: str) -> Iterator[tuple[int, int]]:
    for run in DOTTED_NUMBERS.finditer(text):
        numbers, start = run[0].split("."), run.start()
        for i in range(0, len(numbers) - 3, 4):
            four = numbers[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(n.lstrip("0")) <= 3 and int(n[-3:]) <= 255 for n in four):
                yield start, end
            start = end + 1


def luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for run in DIGIT_RUN.finditer(text):
        if run.end() - run.start() <= 37 and 14 <= len(digits := NOT_DIGITS.sub("", run[0])) <= 19 and luhn(digits):
            yield run.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for number in PHONE.finditer(text):
        if 10 <= len(NOT_DIGITS.sub("", number[0])) <= 15:
            yield number.span()


FINDERS: list[Callable[[str], Iterator[tuple[int, int]]]] = [emails, addresses, cards, phones]


def find_values(text: str) -> list[Span]:
    """All values of ``text`` by their start; for each kind the leftmost ones that don't overlap."""
    return sorted((start, kind, end) for kind, find in enumerate(FINDERS) for start, end in find(text))


def hidden(text: str, values: list[Span]) -> str:
    """``text`` with blanks in place of ``values``."""
    parts, done = [], 0
    for start, _, end in values:
        parts += [text[done:start], " " * (end - max(start, done))]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def near_values(text: str, values: list[Span]) -> Iterator[tuple[str, str, int, int]]:
    """For every different word near each value, and once without a word: value, word, digest and sketch of the surroundings.

    The sketch is the least hash of their words, which similar surroundings mostly share.
    """
    words = [(m.start(), m[0].lower()) for m in WORD.finditer(hidden(text, values))]
    starts = [s for s, _ in words]
    for start, kind, end in values:
        shown = text[start:end].lower() if kind < 2 else NOT_DIGITS.sub("", text[start:end])
        first = bisect_left(starts, start)
        near = [w for _, w in words[max(0, first - NEAR) : first + NEAR]]
        around = zlib.crc32(" ".join(near).encode())
        sketch = min((zlib.crc32(w.encode()) for w in near), default=0)
        for word in {"", *near}:
            yield f"{KINDS[kind]}:{shown}", word, around, sketch


def _values(texts: DataFrame) -> DataFrame:
    """Values of each text and the words near them."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), 500):
                part, rows = frame.iloc[first : first + 500], []
                for doc_id, key, text in zip(part.doc_id, part.text_key, part.text, strict=True):
                    values = find_values(text)
                    near = list(near_values(text, values)) if values else []
                    rows.append((doc_id, key, *([v[i] for v in values] for i in range(3)), *([n[i] for n in near] for i in range(4))))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")])

    return stored(texts.mapInPandas(find, FOUND), "personal-values")


def word_filter(words: DataFrame) -> np.ndarray:
    """A bit for the slot of each ``word``: a set that may hold more words than these, but misses none."""
    slot = F.shiftright(F.crc32("word"), 32 - FILTER_BITS) + 1  # bitmap positions count from one
    rows = words.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype="uint8")
    for row in rows.collect():  # at most 512 rows of 4 kilobytes
        bits[(row.bucket - 1) * len(row.bits) : row.bucket * len(row.bits)] = np.frombuffer(row.bits, dtype="uint8")
    return bits


def in_filter(word: str, bits: np.ndarray) -> bool:
    slot = zlib.crc32(word.encode()) >> (32 - FILTER_BITS)
    return bool(bits[slot >> 3] >> (slot & 7) & 1)


def _word_counts(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Occurrences outside values of all words that pass the filter, and of any word as an empty one, several rows for each."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counts: Counter[str] = Counter()
            for text in frame.text:
                counts.update(WORD.findall(hidden(text, find_values(text))))
            kept = [("", counts.total()), *((w, n) for w, n in ((w.lower(), n) for w, n in counts.items()) if in_filter(w, wanted))]
            yield pd.DataFrame(kept, columns=["word", "n"])

    return texts.mapInPandas(count, "word string, n long")


def revealing_words(texts: DataFrame, found: DataFrame) -> DataFrame:
    """``word`` and the share of a value's information that it tells, for words that tell too much."""
    near = found.select(F.explode(F.arrays_zip("near_value", "near_word", "around", "sketch")).alias("n")).select("n.*")
    near = near.groupBy("near_value", "near_word", "sketch", "around").agg(F.count("*").alias("n"))
    near = near.groupBy("near_value", "near_word", "sketch").agg(F.sum("n").alias("n"), F.count("*").alias("alike"))
    # As many unlike surroundings of equal weight would meet by chance as often as these do.
    variety = F.pow(F.sum("alike"), 2) / F.sum(F.col("alike") * F.col("alike"))
    near = near.groupBy("near_value", "near_word").agg(F.sum("n").alias("together"), variety.alias("support"))
    near = stored(near.filter((F.col("support") >= SUPPORT) | (F.col("near_word") == "")), "words-near-values")
    values = near.filter("near_word = ''").select("near_value", F.col("together").alias("n_value"))
    pairs = near.filter("near_word != ''").select("near_value", F.col("near_word").alias("word"), "together")
    counts = stored(_word_counts(texts, word_filter(pairs.select("word"))).groupBy("word").agg(F.sum("n").alias("n_word")), "word-counts")
    n_words = counts.filter("word = ''").agg(F.sum("n_word")).first()[0] or 0
    information = F.log2(F.greatest(F.lit(n_words), F.col("n_value") + 1) / F.col("n_value"))
    told = 1 + F.log2(F.least(F.col("together") / F.col("n_word"), F.lit(1.0))) / information
    shares = pairs.join(counts, "word").join(values, "near_value").select("word", told.alias("told"))
    return stored(shares.filter(F.col("told") >= DISCLOSED).groupBy("word").agg(F.max("told").alias("told")), "revealing-words")


def _places(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Spans of ``words`` in each text that holds any."""
    wanted = word_filter(words)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, key, text in zip(frame.doc_id, frame.text_key, frame.text, strict=True):
                passing = {w for w in set(WORD.findall(text)) if in_filter(w.lower(), wanted)}
                if passing:
                    words = WORD.finditer(hidden(text, find_values(text)))
                    rows += [(doc_id, key, m[0].lower(), m.start(), m.end()) for m in words if m[0] in passing]
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "word", "start", "end"])

    places = texts.mapInPandas(find, "doc_id long, text_key long, word string, start int, end int")
    span = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")
    return places.join(words.select("word"), "word").groupBy("doc_id", "text_key").agg(F.collect_set(span).alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each row of ``docs`` (doc_id, text).

    ``values`` and ``spans`` are lists of start, kind (a place in ``KINDS``) and
    end in code points, by start; ``spans`` also holds the revealing words.
    ``text_key`` tells texts with one doc_id, or none, apart.  A null text
    counts as empty and has no spans; repeated rows each get their own.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(plain_id("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    found = _values(texts)
    words = revealing_words(texts, found)
    found = found.select("doc_id", "text_key", F.arrays_zip("start", "kind", "end").alias("values"))
    if words.isEmpty():
        found = found.withColumn("spans", F.col("values"))
    else:
        found = found.join(_places(texts, words), ["doc_id", "text_key"], "left")
        found = found.withColumn("spans", F.sort_array(F.concat("values", F.coalesce("terms", F.array())))).drop("terms")
    return found.withColumn("doc_id", id_or_null("doc_id"))


def written(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s.kind), s.start, s.end)), ",")


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with ``text`` freed of the spans of ``find_personal_data``.

    Values and revealing words give way to what they are in general: [EMAIL],
    [NAME] for a word with a capital letter, [NUMBER] for one with digits;
    other words are removed.  Where spans overlap, the first one counts.
    """
    spans = found.filter(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), "text_key", "spans").dropDuplicates(["_id", "text_key"])

    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, places in zip(texts, spans, strict=True):
            parts, done = [], 0
            for span in places if places is not None else []:
                if span["start"] < done:
                    continue
                word, kind = text[span["start"] : span["end"]], KINDS[span["kind"]]
                if kind == "term":
                    kind = "number" if any(map(str.isdigit, word)) else "name" if word != word.lower() else ""
                parts += [text[done : span["start"]], f"[{kind.upper()}]" if kind else ""]
                done = span["end"]
            out.append("".join([*parts, text[done:]]) if parts else text)
        return pd.Series(out)

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("text_key"))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(replace("text", "spans")).alias("text")
    return docs.join(spans, same, "left").select(*[text if c == "text" else docs[c] for c in docs.columns])
