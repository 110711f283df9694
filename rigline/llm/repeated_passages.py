"""Removal of passages that repeat across documents, by hashing normalised stretches of their paragraphs.

Words are normalised (letters and digits only, lower case).  A passage can be
pasted into the middle of a paragraph, so the units that are hashed aren't
whole lines but stretches of 16 words.  Which stretches count follows from
their own words: of any 16 that start in a row the one with the least hash does,
in every document that holds them.  Of equal stretches anywhere in the corpus
the earliest one stays, by doc_id and place.  Later ones that follow each other
form a passage, whose ends are found by comparing words with the earliest copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigline.llm.near_duplicates import BASE, mix
from rigline.llm.shared import free_name, id_or_null, plain_id, stored

SPAN = 16
# Letters and digits, and all parts of characters beyond ASCII.
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def place_words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each normalised word of ``text``, and where it starts and ends, in code points."""
    # Of all characters only this one grows in lower case.
    raw = np.frombuffer(text.replace("İ", "I").lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = np.flatnonzero(IN_WORD[raw])
    if not len(inside):
        return np.empty(0, dtype=np.uint64), inside, inside
    first = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
    sizes = np.diff(first, append=len(inside))
    place = np.arange(len(inside)) - np.repeat(first, sizes)
    powers = np.cumprod(np.full(sizes.max(), BASE))
    hashes = mix(np.add.reduceat((raw[inside].astype(np.uint64) + np.uint64(1)) * powers[place], first))
    characters = np.cumsum((raw & 0xC0) != 0x80)
    return hashes, characters[inside[first]] - 1, characters[inside[first + sizes - 1]]


def chosen_stretches(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the stretches that stand for a text of at least ``2 * SPAN`` words.

    Where one word goes on for long, all stretches are equal and every eighth is taken.
    """
    hashes = words
    for step in (1, 2, 4, 8):
        hashes = mix(hashes[:-step] * BASE + hashes[step:])
    least = hashes
    for step in (1, 2, 4, 8):
        least = np.minimum(least[:-step], least[step:])
    reach = np.concatenate([np.zeros(SPAN - 1, dtype=np.uint64), least, np.zeros(SPAN - 1, dtype=np.uint64)])
    for step in (1, 2, 4, 8):
        reach = np.maximum(reach[:-step], reach[step:])
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    places = np.flatnonzero((hashes == reach) & (~same | (np.arange(len(hashes)) % 8 == 0)))
    return places, hashes[places].view(np.int64)


def words_around(words: np.ndarray, place: int) -> tuple[bytes, bytes]:
    """The words before a stretch, nearest first, and those after it, as 32-bit hashes."""
    short = words.astype(np.uint32)
    return short[max(0, place - SPAN + 1) : place][::-1].tobytes(), short[place + SPAN : place + 2 * SPAN - 1].tobytes()


def shared_length(own: bytes, other: bytes) -> int:
    """How many words agree from the start."""
    n = min(len(own), len(other)) // 4
    differ = np.flatnonzero(np.frombuffer(own, np.uint32, n) != np.frombuffer(other, np.uint32, n))
    return int(differ[0]) if len(differ) else n


def cut_passages(text: str, runs: list[dict], min_words: int) -> tuple[str, list[dict]]:
    """``text`` without the passages around ``runs`` of repeated stretches, and their places in it.

    A passage goes with what stands between it and the next word; a line that
    goes on before it keeps its end.
    """
    words, starts, ends = place_words(text)
    spans: list[list[int]] = []
    for run in sorted(runs, key=lambda r: r["first"]):
        first = run["first"] - shared_length(words_around(words, run["first"])[0], run["before"])
        last = run["last"] + SPAN + shared_length(words_around(words, run["last"])[1], run["after"])
        if last - first < min_words:
            continue
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(last, spans[-1][1])
        else:
            spans.append([first, last])
    kept, removed, copied = [], [], 0
    for first, last in spans:
        start, stop = int(starts[first]), int(starts[last]) if last < len(words) else len(text)
        line_end = text.find("\n", int(ends[last - 1]), stop)
        if line_end >= 0 and first and "\n" not in text[int(ends[first - 1]) : start]:
            stop = line_end
        kept.append(text[copied:start])
        removed.append({"start": start, "end": stop})
        copied = stop
    return "".join([*kept, text[copied:]]), removed


def _told_apart(docs: DataFrame) -> DataFrame:
    """doc_id, text, ``version`` and the other columns as a struct ``others``.

    ``version`` is a hash of the text where several texts have the same doc_id, or none, and 0 elsewhere.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select(plain_id("doc_id"), "text", F.xxhash64("text").alias("version"), F.struct(F.lit(0).alias("_"), *others).alias("others"))
    shared = rows.groupBy("doc_id").agg(F.min("version").alias("least"), F.max("version").alias("most")).filter("least != most")
    shared = stored(shared.select("doc_id", F.lit(True).alias("shared")), "shared-ids")
    return rows.join(shared, "doc_id", "left").select(
        "doc_id", "text", F.when(F.col("shared"), F.col("version")).otherwise(F.lit(0)).alias("version"), "others"
    )


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Cut passages of ``min_words`` words or more (at least 46) that occur earlier out of ``docs`` (doc_id, text).

    A passage may be put together from several earlier ones; where its end
    also stands in a shorter passage, up to 15 words of it can stay.

    Returns the columns of ``docs``, with the text as it remains, and removed,
    the list of (start, end) places of the cut passages in the original text, in
    code points.  If ``docs`` has a column of that name, the last one is called
    removed_.  Null texts stay null; a null doc_id comes before all others.
    Different texts with one doc_id, or none, are documents of their own.  Rows that
    repeat both are told apart by nothing, so the same passages go from each.
    """
    rows = _told_apart(docs)
    texts = rows.drop("others")

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            parts = []
            for doc_id, version, text in zip(rows.doc_id, rows.version, rows.text, strict=True):
                words = place_words(text)[0]
                if len(words) >= min_words:
                    places, hashes = chosen_stretches(words)
                    parts.append(pd.DataFrame({"doc_id": doc_id, "version": version, "place": places, "stretch": hashes}))
            if parts:
                yield pd.concat(parts)

    stretches = stored(texts.filter("text is not null").mapInPandas(describe, "doc_id long, version long, place int, stretch long"), "stretches")
    spot = F.struct("doc_id", "version", "place")
    repeated = stored(
        stretches.groupBy("stretch").agg(F.min(spot).alias("earliest"), F.max(spot).alias("latest")).filter("earliest < latest"),
        "repeated-stretches",
    )
    by_place = Window.partitionBy("doc_id", "version").orderBy("place")
    at = F.struct("place", F.col("earliest.doc_id").alias("source"), F.col("earliest.version").alias("source_version"), F.col("earliest.place").alias("at"))
    elsewhere = (F.col("doc_id") != F.col("earliest.doc_id")) | (F.col("version") != F.col("earliest.version"))
    runs = stored(
        stretches.join(repeated.select("stretch", "earliest"), "stretch")
        .filter(elsewhere | (F.col("place") >= F.col("earliest.place") + min_words))
        .withColumn("starts", (F.col("place") - F.lag("place", 1, -SPAN - 1).over(by_place) > SPAN).cast("int"))
        .withColumn("run", F.sum("starts").over(by_place))
        .groupBy("doc_id", "version", "run")
        .agg(F.min(at).alias("first"), F.max(at).alias("last"))
        # The ends can add 15 words each.
        .filter(F.col("last.place") - F.col("first.place") + 3 * SPAN - 2 >= min_words),
        "repeated-runs",
    )
    source = ["source", "source_version"]
    ends = runs.select("first.*").union(runs.select("last.*")).groupBy(*source).agg(F.collect_set("at").alias("places"))

    def surround(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            out = []
            for source, version, text, places in zip(rows.source, rows.source_version, rows.text, rows.places, strict=True):
                words = place_words(text)[0]
                out += [(source, version, at, *words_around(words, at)) for at in places]
            yield pd.DataFrame(out, columns=["source", "source_version", "at", "before", "after"])

    around = stored(
        texts.filter("text is not null")
        .withColumnsRenamed({"doc_id": "source", "version": "source_version"})
        .join(ends, source)
        .mapInPandas(surround, "source long, source_version long, at int, before binary, after binary")
        .groupBy(*source, "at")
        .agg(F.min("before").alias("before"), F.min("after").alias("after")),
        "words-around",
    )
    side = lambda end, words: around.select(F.struct(*source, "at").alias(f"{end}_spot"), words)
    passages = (
        runs.select(
            "doc_id",
            "version",
            F.col("first.place").alias("first"),
            F.col("last.place").alias("last"),
            F.struct("first.source", "first.source_version", "first.at").alias("first_spot"),
            F.struct("last.source", "last.source_version", "last.at").alias("last_spot"),
        )
        .join(side("first", "before"), "first_spot")
        .join(side("last", "after"), "last_spot")
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("first", "last", "before", "after")).alias("runs"))
    )

    @F.pandas_udf("text string, removed array<struct<start:int,end:int>>")
    def cut(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = [(t, []) if t is None or r is None else cut_passages(t, list(r), min_words) for t, r in zip(text, runs, strict=True)]
        return pd.DataFrame(out, columns=["text", "removed"])

    # Texts without such a run stay out of Python.
    found = F.col("runs").isNotNull()
    values = {"doc_id": id_or_null("doc_id"), "text": F.when(found, F.col("cut.text")).otherwise(F.col("text")).alias("text")}
    return (
        rows.join(passages, ["doc_id", "version"], "left")
        .withColumn("cut", cut(F.when(found, F.col("text")), "runs"))
        .select(*[values[c] if c in values else F.col("others")[c].alias(c) for c in docs.columns], F.col("cut.removed").alias(free_name(docs, "removed")))
    )
