"""Benchmark decontamination by templates, in DataFrame functions only.

Numbers, names and units become typed placeholders, so that a question with
other values keeps its template.  Windows of the templates are joined by hash.
For documents that share enough of an item's windows, the values behind the
placeholders are compared: in a re-parameterised question each value of the
benchmark stands for one value throughout.  A document can hold a question
several times with other values, so each occurrence is judged by itself.

A capital letter may begin a name or, at the start of a sentence or in a title,
any other word, and a copy can be in lower case or in capitals throughout.
Documents get a placeholder for every capitalised word; items get a template
with placeholders for all of them, one without those at sentence starts, and one
without names.  Documents that hold a row of capitalised words as in a title are
also searched without names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.llm.shared import id_or_null, plain_id, stored, with_window_hashes

# Units that may follow a number.
UNITS = (
    "mm cm m km kg g mg t l ml s ms min h hour hours minute minutes second seconds day days week weeks month months "
    "year years mile miles foot feet inch inches pound pounds ounce ounces dollar dollars cent cents euro euros percent"
)
NUMBER, NAME, UNIT = "0number", "0name", "0unit"
WINDOW = 8
# Items of fewer words than a window, but at least so many, are searched word for word.
SHORTEST = 3
TITLE = r"(?:\p{Lu}\p{Ll}*+[^\p{L}]++){8}"
DOC = ["doc_id", "text_key"]


def raw_words(text: Column, starts: str | None = None) -> Column:
    """Words of letters and digits; decimals stay whole, and a mark ``^`` stands before names.

    All capitalised words count as names.  For words that start a sentence,
    ``starts`` can say otherwise: ``name`` marks them all, ``word`` none.  With
    ``plain`` no word counts as a name.
    """
    text = F.coalesce(text, F.lit(""))
    if starts == "plain":
        named = F.translate(text, "^", " ")
    elif starts == "word":
        named = F.regexp_replace(text, r"(?<=[\p{Ll}0-9],? )(?=\p{Lu}\p{Ll})", "^")
    else:
        named = F.regexp_replace(text, r"(?<![\p{L}0-9^])(?=\p{Lu}\p{Ll})", "^")
    if starts == "name":
        named = F.regexp_replace(named, r"(^|[.!?:\n][^\p{L}0-9^]*)(?=\p{Ll}{2})", "$1^")
    return F.array_remove(F.split(named, r"(?:[^\p{L}0-9^.,]|[.,](?![0-9])|(?<![0-9])[.,])+"), "")


def _templates(rows: DataFrame, key: list[str], starts: str | None = None) -> DataFrame:
    """Add ``words``, their ``template`` (placeholders for numbers, names and units, others in lower case) and its ``windows``."""
    kind = lambda w: F.when(F.substring(w, 1, 1).between("0", "9"), NUMBER).when(w.startswith("^"), NAME).otherwise(F.lower(w))
    unit = lambda w, before: F.when((before == NUMBER) & w.isin(UNITS.split()), UNIT).otherwise(w)
    rows = (
        rows.select(*key, raw_words(F.col("text"), starts).alias("words"))
        .withColumn("template", F.transform("words", kind))
        .withColumn("template", F.zip_with("template", F.concat(F.array(F.lit("")), F.slice("template", F.lit(1), F.greatest(F.size("template") - 1, F.lit(0)))), unit))
    )
    return with_window_hashes(rows, "template", "windows")


def _windows(rows: DataFrame, key: list[str], starts: str | None = None) -> DataFrame:
    """One row per different window of a text: its hash ``window``.

    The outer form of the generator keeps Spark from adding a filter on the
    array's size, for which it would compute the hashes again.
    """
    windows = F.explode_outer(F.array_distinct("windows")).alias("window")
    return _templates(rows, key, starts).select(*key, windows).filter("window is not null")


def _with_values(rows: DataFrame, key: list[str], starts: str | None = None) -> DataFrame:
    """One row per window: ``window``, ``place`` and ``values``, the lower-case words behind its placeholders.

    Values are cut out before the windows become rows, which so never hold all words of a text.
    """

    def values(place: Column) -> Column:
        words, template = (F.slice(c, place + 1, F.lit(WINDOW)) for c in ("words", "template"))
        slots = F.filter(F.arrays_zip(words.alias("w"), template.alias("t")), lambda p: p["t"].isin(NUMBER, NAME, UNIT))
        return F.transform(slots, lambda p: F.lower(F.ltrim(p["w"], F.lit("^"))))

    parts = F.transform("windows", lambda h, i: F.struct(h.alias("window"), i.alias("place"), values(i).alias("values")))
    return _templates(rows, key, starts).select(*key, F.explode_outer(parts).alias("part")).filter("part is not null").select(*key, "part.*")


def _short_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold all words of a short item in a row, in any letter case."""
    words = lambda rows: F.transform(raw_words(rows["text"], "plain"), F.lower)
    items = benchmark.select("item_id", words(benchmark).alias("words")).filter(F.size("words").between(SHORTEST, WINDOW - 1))
    items = stored(items.select("item_id", F.size("words").alias("length"), F.xxhash64("words").alias("window")), "short-items")
    lengths = [r.length for r in items.select("length").distinct().collect()]  # five at most

    def windows(length: int) -> Column:
        return F.transform("words", lambda _, i: F.xxhash64(F.slice("words", i + 1, F.lit(length))))

    parts = F.array_distinct(F.concat(F.array().cast("array<long>"), *map(windows, lengths)))
    texts = docs if lengths else docs.limit(0)
    texts = texts.select(*DOC, words(docs).alias("words")).select(*DOC, F.explode(parts).alias("window"))
    return texts.join(items, "window").select(*DOC, "item_id").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item whose text it holds, also with other numbers, names or units.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Returns
    doc_id, item_id, share (of the item's 8-word template windows found in the
    document, at least ``min_share``), changed (values of the item that only
    occur changed) and text_key (the text's hash, which tells documents with one
    id, or none, apart).  Items of 3 to 7 words count only if all their words
    stand there unchanged; shorter ones and null texts match nothing.  Repeated
    rows count once.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(plain_id("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    benchmark = benchmark.dropDuplicates(["item_id"])
    forms = [_with_values(benchmark, ["item_id"], starts) for starts in ("name", "word", "plain")]
    items = stored(forms[0].union(forms[1]).union(forms[2]).distinct(), "benchmark-windows")
    totals = items.groupBy("item_id").agg(F.countDistinct("place").alias("windows"))
    found = (
        _windows(docs, DOC)
        .union(_windows(docs.filter(F.col("text").rlike(TITLE)), DOC, "plain"))
        .join(items.select("window", "item_id", "place"), "window")
        .groupBy(*DOC, "item_id", "place")
        .agg(F.lit(1).alias("one"))
        .groupBy(*DOC, "item_id")
        .agg(F.count("*").alias("found"))
        .join(totals, "item_id")
        .withColumn("share", F.col("found") / F.col("windows"))
        .filter(F.col("share") >= min_share)
    )
    candidates = stored(found.select(*DOC, "item_id", "share", "windows"), "leak-candidates")
    suspects = docs.join(candidates.select(*DOC).distinct(), DOC, "left_semi").dropDuplicates(DOC)
    matches = stored(
        _with_values(suspects, DOC)
        .union(_with_values(suspects, DOC, "plain"))
        .distinct()
        .join(items.select("item_id", "window", F.col("place").alias("item_place"), F.col("values").alias("item_values")), "window")
        .join(candidates.select(*DOC, "item_id"), [*DOC, "item_id"], "left_semi")
        .select(*DOC, "item_id", "place", "item_place", "values", "item_values"),
        "leak-matches",
    )
    # Inside an occurrence the document's places are the item's, shifted by the same number of words.
    occurrences = matches.groupBy(*DOC, "item_id", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.collect_set("item_place").alias("places"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(F.col("item_values").alias("own"), F.col("values").alias("other"))))).alias("pairs"),
    )
    own = F.transform("pairs", lambda p: p["own"])
    changed = F.array_distinct(F.transform(F.filter("pairs", lambda p: p["own"] != p["other"]), lambda p: p["own"]))
    occurrences = occurrences.withColumn("own", own).withColumn("changed", changed)
    # A value that met one other value only adds one pair.
    steady = F.filter(F.array_distinct("own"), lambda v: F.size(F.array_remove("own", v)) == F.size("own") - 1)
    judged = (
        occurrences.filter(2 * F.size(steady) >= F.size(F.array_distinct("own")))
        .withColumn("same", F.array_except("own", "changed"))
        .groupBy(*DOC, "item_id")
        .agg(*[F.array_distinct(F.flatten(F.collect_set(c))).alias(c) for c in ("places", "changed", "same")])
    )
    changed = F.size(F.array_except("changed", "same")).cast("long").alias("changed")
    judged = judged.select(*DOC, "item_id", changed, F.size("places").alias("n_places"))
    found = candidates.join(judged, [*DOC, "item_id"]).filter(F.col("n_places") >= min_share * F.col("windows"))
    short = _short_leaks(docs, benchmark).withColumn("share", F.lit(1.0)).withColumn("changed", F.lit(0).cast("long"))
    columns = [id_or_null("doc_id"), "item_id", "share", "changed", "text_key"]
    return found.select(*columns).union(short.select(*columns))
