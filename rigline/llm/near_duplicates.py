"""Near-duplicate documents by MinHash bands, odd sketches and a check on whole shingle sets.

1. Each text becomes the set of its 5-word shingles, a MinHash sample of it and
   an odd sketch: a bitmap in which every sampled value flips one bit.  Texts
   with equal sets form a class, and one document stands for it from here on.
2. Samples are cut into bands.  Documents that agree in a band are candidates;
   their connected components are families, outside of which no link exists.
3. Inside a family, sketches that differ in few bits name the likely partners
   of a document, and the whole sets confirm each link.  Large families are
   dealt out as pairs of blocks, so that a task holds two blocks at most.
4. Connected components of the confirmed links are the groups.

With 55 bands of 7 values, a pair at a similarity of 0.8 is no candidate in 3 of
a million cases, and most such documents have more than one way to their group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.llm.components import connected_components
from rigline.llm.shared import id_or_null, maybe_among, plain_id, stored

WIDTH = 5
BANDS, ROWS = 55, 7
SKETCH_BITS = 1024
# Six standard deviations of the sketch's estimate.
DOUBT = 0.15
BLOCK_SHINGLES = 2_000_000

_random = np.random.default_rng(20240301)
FACTORS = _random.integers(1 << 31, size=BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _random.integers(1 << 32, size=BANDS * ROWS, dtype=np.uint32)
BASE = np.uint64(0x9E3779B97F4A7C15)
GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each bit of unsigned 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingles(text: str) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's 5-word shingles.

    Words are what white space (U+0009 to U+000D and U+0020) sets apart, with
    A-Z in lower case.  A text of fewer words is one shingle, an empty one none.
    """
    raw = np.frombuffer(text.strip(" \t\n\v\f\r").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(raw):
        return np.empty(0, dtype=np.uint64)
    gap = GAP[raw]
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    powers = np.cumprod(np.full(place.max() + 1, BASE))
    words = mix(np.add.reduceat(np.where(gap, np.uint64(0), (LOWER[raw] + np.uint64(1)) * powers[place]), starts))
    width = min(WIDTH, len(words))
    out = words[: len(words) - width + 1]
    for i in range(1, width):
        out = mix(out * BASE + words[i : len(words) - width + 1 + i])
    return np.unique(out)


def samples(found: np.ndarray) -> np.ndarray:
    """The MinHash sample of a non-empty shingle set."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), np.iinfo(np.uint32).max, dtype=np.uint32)
    for i in range(0, len(low), 512):
        np.minimum(least, (low[None, i : i + 512] * FACTORS[:, None] + OFFSETS[:, None]).min(axis=1), out=least)
    return least


def band_keys(sample: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in sample.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = mix(keys * BASE + column)
    return keys.view(np.int64)


def odd_sketch(sample: np.ndarray) -> np.ndarray:
    """Parity bitmap of a sample: every (position, value) flips one of its bits."""
    bits = mix(sample.astype(np.uint64) + (np.arange(len(sample), dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) % 2 == 1).view(np.uint64)


def likely(sketch: np.ndarray, others: np.ndarray, similarity: float) -> np.ndarray:
    """Which of the ``others`` may reach ``similarity``, by the bits in which the sketches differ."""
    flips = 2 * len(FACTORS) * (1 - similarity + DOUBT)
    most = SKETCH_BITS * (1 - (1 - 2 / SKETCH_BITS) ** flips) / 2
    return np.bitwise_count(sketch ^ others).sum(axis=1) <= most


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """First member of each set's group, where links are similarities of ``percent`` or more."""
    sketches = np.stack([odd_sketch(samples(s)) for s in sets])
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    names, values = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.full(len(sets), -1)
    marked = np.zeros(len(names), dtype=bool)
    for root in range(len(sets)):
        if group[root] >= 0:
            continue
        group[root] = root
        waiting = [root]
        while waiting:
            one = waiting.pop()
            free = np.flatnonzero(group < 0)
            free = free[likely(sketches[one], sketches[free], percent / 100)]
            if not len(free):
                continue
            own = values[starts[one] : starts[one] + sizes[one]]
            marked[own] = True
            if len(free) * 8 > len(sets):
                common = np.add.reduceat(marked[values], starts, dtype=np.int64)[free]
            else:
                common = np.array([np.count_nonzero(marked[values[starts[i] : starts[i] + sizes[i]]]) for i in free])
            marked[own] = False
            near = free[100 * common >= percent * (sizes[one] + sizes[free] - common)]
            group[near] = root
            waiting += near.tolist()
    return group


def _describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in frames:
        out = []
        for doc_id, text_key, text in zip(rows.doc_id, rows.text_key, rows.text, strict=True):
            found = shingles(text)
            key = [int(mix(found + np.uint64(i)).sum(dtype=np.uint64).view(np.int64)) for i in (1, 2)] if len(found) else [None, None]
            out.append((doc_id, text_key, len(found), *key, band_keys(samples(found)) if len(found) else None))
        frame = pd.DataFrame(out, columns=["doc_id", "text_key", "n_shingles", "key_a", "key_b", "bands"])
        yield frame.astype({"key_a": "Int64", "key_b": "Int64"})


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose shingle sets share ``percent`` of their union or more.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over
    links), kept (the document has that id), text_key (64-bit hash of the text)
    and component_text (text_key of the one document that stands for the group).
    Texts that are null or have no words are linked with nothing.  Different
    texts with one doc_id, or none, are documents of their own; a missing id
    comes before all others.  Rows that repeat both return as often, with the
    same group; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(plain_id("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    described = stored(
        texts.mapInPandas(_describe, "doc_id long, text_key long, n_shingles long, key_a long, key_b long, bands array<long>"),
        "shingle-samples",
    )
    keys = ["key_a", "key_b"]
    classes = stored(
        described.filter("n_shingles > 0")
        .groupBy(*keys)
        .agg(
            F.min("doc_id").alias("first"),
            F.min_by("text_key", "doc_id").alias("first_text"),
            F.first("bands").alias("bands"),
            F.first("n_shingles").alias("n"),
            F.count("*").alias("copies"),
        ),
        "shingle-classes",
    )
    # Classes go by the hash of their shingle set, since several can begin with the same doc_id.
    banded = classes.select(F.col("key_a").alias("node"), F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).filter("n > 1").drop("n"), "bands")
    families = connected_components(
        banded.join(shared, "band").filter("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    )
    members = stored(
        families.join(classes.select(F.col("key_a").alias("node"), "first", "first_text", "n"), "node").withColumnRenamed("component", "family"),
        "families",
    )
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = (
        members.join(blocks, "family")
        .select("node", "first", "first_text", "family", "blocks", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .filter("own != other or blocks = 1")
        .select("node", "first", "first_text", "family", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    )

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        nodes = rows.node.to_numpy()
        return pd.DataFrame({"a": nodes, "b": nodes[linked_groups([shingles(t) for t in rows.text], percent)]})

    # Only families are compared, so few texts have to travel.
    candidates = maybe_among(texts, F.col("text_key"), members, F.col("first_text"))
    links = (
        dealt.join(candidates.withColumnsRenamed({"doc_id": "first", "text_key": "first_text"}), ["first", "first_text"])
        .select("node", "family", "left", "right", "text")
        .groupBy("family", "left", "right")
        .applyInPandas(confirm, "a long, b long")
        .filter("a != b")
    )
    linked = stored(connected_components(links).join(classes.select(F.col("key_a").alias("node"), "first", "first_text"), "node"), "linked-classes")
    heads = linked.groupBy("component").agg(F.min("first").alias("head"), F.min_by("first_text", "first").alias("head_text"))
    groups = linked.join(heads, "component").select("node", "head", "head_text")
    placed = stored(
        classes.join(groups, classes["key_a"] == groups["node"], "left")
        .filter("node is not null or copies > 1")
        .select(*keys, F.coalesce("head", "first").alias("head"), F.coalesce("head_text", "first_text").alias("head_text")),
        "near-duplicate-groups",
    )
    return (
        described.drop("bands")
        .join(placed, keys, "left")
        .withColumn("component_id", F.coalesce("head", "doc_id"))
        .select(
            id_or_null("doc_id"),
            "n_shingles",
            id_or_null("component_id"),
            (F.col("doc_id") == F.col("component_id")).alias("kept"),
            "text_key",
            F.coalesce("head_text", "text_key").alias("component_text"),
        )
    )
