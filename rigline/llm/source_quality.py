"""Quality rules per document and per host, in DataFrame functions only.

Documents fail by their own text.  Hosts are judged by the share of their
documents that fail, shrunk towards the share usual among hosts: a beta prior
is fitted to all hosts, so that a host with few documents is not condemned for
one bad page.  Documents of a host that mostly fails are rejected as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.llm.shared import stored, with_window_hashes

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def with_repeat_words(rows: DataFrame, windows: str, name: str) -> DataFrame:
    """Add ``name``: how many words lie in 8-word windows found twice or more, from the hashes of all ``windows``.

    Equal hashes are neighbours once sorted.  Only texts with a repeated window are sorted.
    """
    repeated = F.size(F.array_distinct(windows)) < F.size(windows)
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn(name, F.when(repeated, placed))
    twins = F.zip_with(name, F.slice(name, 2, 1 << 30), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array()))
    rows = rows.withColumn(name, F.array_sort(F.array_distinct(F.flatten(twins))))
    steps = F.zip_with(name, F.slice(name, 2, 1 << 30), lambda a, b: F.least(F.lit(8), F.coalesce(b - a, F.lit(8))))
    return rows.withColumn(name, F.coalesce(F.aggregate(steps, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"))


def text_features(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, source and the counts that the rules use; a null text has no words.

    n_words; word_chars, the characters in words; n_symbols; n_dup_lines, lines
    with a word that equal an earlier line; n_repeat_words.  text_key, the text's
    hash, tells documents with one id, or none, apart.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.trim(F.translate(line, "\t\n\x0b\x0c\r", "     "))) > 0)
    rows = docs.select("doc_id", "source", text.alias("text")).select(
        "doc_id",
        "source",
        F.xxhash64("text").alias("text_key"),
        F.array_remove(F.split("text", SPACE), "").alias("words"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    rows = with_repeat_words(with_window_hashes(rows, "words", "windows"), "windows", "n_repeat_words")
    return rows.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        "text_key",
    )


def host_rates(judged: DataFrame, most_weight: float = 20.0) -> DataFrame:
    """Per source: documents, failures and the failure rate under a beta prior fitted to all sources by moments.

    Rates of sources with few documents differ by chance alone, so only what
    they differ beyond that tells how far sources really do.  The prior weighs
    as much as 1 to ``most_weight`` documents.
    """
    hosts = stored(
        judged.groupBy("source").agg(F.count("*").alias("documents"), F.sum(F.col("base_failed").cast("long")).alias("failures")),
        "host-failures",
    )
    rate = F.col("failures") / F.col("documents")
    mean, spread, few = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))).first()
    chance = (mean or 0.0) * (1 - (mean or 0.0))  # of one document
    real = spread - chance * few if mean is not None else 0.0
    weight = min(most_weight, max(1.0, chance * (1 - few) / real - 1)) if real > 0 else most_weight
    return hosts.withColumn("rate", (F.col("failures") + weight * (mean or 0.0)) / (F.col("documents") + weight))


def judge_documents(docs: DataFrame, min_words: int = 20, max_repeated: int = 30, max_host_rate: float = 0.5) -> DataFrame:
    """Apply the rules to ``docs`` (doc_id, text, source).

    Returns the counts of ``text_features``, base_failed (fewer than
    ``min_words`` words, or more than ``max_repeated`` percent of them in
    repeated windows) and kept: it did not fail and its source's failure rate
    is at most ``max_host_rate``.  Documents without a source stand for themselves.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = stored(text_features(docs).withColumn("base_failed", failed), "document-rules")
    bad = stored(host_rates(judged).filter(F.col("source").isNotNull() & (F.col("rate") > max_host_rate)).select("source"), "bad-hosts")
    return (
        judged.join(bad.withColumn("host_failed", F.lit(True)), "source", "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("host_failed").isNull())
        .select(*judged.columns, "kept")
    )
