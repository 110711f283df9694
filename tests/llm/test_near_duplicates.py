"""Near-duplicate groups against all pairs of shingle sets."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.odd_rows import listed, no_documents, odd_documents

from rigline.llm import near_duplicates, queries
from rigline.llm.components import connected_components
from rigline.llm.near_duplicates import near_duplicate_groups, shingles
from rigline.llm.shared import maybe_among


def shingle_set(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_all_pairs(texts, percent=85):
    """(doc_id, shingles, component, kept) of (doc_id, text) pairs; ids are distinct."""
    sets = {doc_id: shingle_set(text) for doc_id, text in texts}
    owners = {}
    for doc_id, found in sets.items():
        for shingle in found:
            owners.setdefault(shingle, []).append(doc_id)
    component = {doc_id: doc_id for doc_id in sets}

    def root(x):
        while component[x] != x:
            x = component[x]
        return x

    for doc_id, found in sets.items():
        common = {}
        for shingle in found:
            for other in owners[shingle]:
                common[other] = common.get(other, 0) + 1
        for other, n in common.items():
            if 100 * n >= percent * (len(found) + len(sets[other]) - n):
                a, b = sorted((root(doc_id), root(other)))
                component[b] = a
    return sorted((d, len(s), root(d), root(d) == d) for d, s in sets.items())


def near_copies(rng, n, length=120):
    """Texts around a few originals with up to 8 words changed, many of them close to the threshold."""
    out = []
    for i in range(n):
        words = [f"w{i % 3}x{j}" for j in range(length)]
        for _ in range(rng.randrange(9)):
            words[rng.randrange(length)] = f"new{rng.randrange(1000)}"
        out.append((i + 10, " ".join(words)))
    return out


def test_document_duplicates(spark, sf01):
    texts = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()
    assert listed(queries.document_duplicates(spark, sf01)) == sorted(groups_by_all_pairs(texts), key=repr)


@pytest.mark.parametrize("block", [2_000_000, 3000])
def test_large_family(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    texts = near_copies(random.Random(1), 300)
    found = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert [r[:4] for r in listed(found)] == sorted(groups_by_all_pairs(texts), key=repr)


def test_odd_rows(spark):
    found = {r.doc_id: r for r in near_duplicate_groups(odd_documents(spark)).collect()}
    assert (found[2].component_id, found[2].kept) == (1, False)
    assert all(found[i].component_id == i and found[i].n_shingles == 0 for i in (3, 4, 5))
    assert found[None].n_shingles == 1
    assert found[None].kept
    assert near_duplicate_groups(no_documents(spark)).count() == 0


def test_texts_that_share_an_id_are_linked_by_themselves(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(200)) for x in "abc")
    rows = [(1, a), (5, a + " end"), (5, b), (7, b + " end"), (None, c), (None, c + " end"), (None, "four words of text"), (5, b)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert listed(found, "doc_id", "component_id", "kept") == sorted(
        [(1, 1, True), (5, 1, False), (5, 5, True), (5, 5, True), (7, 5, False), *[(None, None, True)] * 3], key=repr
    )
    assert found.filter("text_key = component_text").count() == 5


@pytest.mark.parametrize("percent", [80, 85])
def test_texts_around_the_threshold(spark, percent):
    rng = random.Random(percent)
    texts = []
    for i in range(600):
        words = [f"w{i // 2}x{j}" for j in range(150)]
        for _ in range(rng.randrange(2, 6) * (i % 2)):
            words[rng.randrange(150)] = "new"
        texts.append((i, " ".join(words)))
    found = near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), percent)
    assert [r[:4] for r in listed(found)] == sorted(groups_by_all_pairs(texts, percent), key=repr)


def test_shingles_are_those_of_the_words():
    assert len(shingles("a b c d e f")) == 2
    assert len(shingles(" A  b\tc\n")) == 1
    assert np.array_equal(shingles(" A  b\tc\n"), shingles("a b c"))
    assert not np.array_equal(shingles("é b c"), shingles("É b c"))
    assert len(shingles("x" * 100_000)) == 1


def test_components_of_random_links(spark):
    rng = random.Random(2)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 460)] + [(500, i) for i in range(501, 600)]
    component = {x: x for link in links for x in link}
    for _ in component:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert listed(found) == sorted(((x, component[x]) for x in linked), key=repr)


def test_few_texts_travel_for_few_candidates(spark):
    rows = spark.range(-20_000, 20_000).withColumn("key", F.xxhash64("id"))
    wanted = rows.filter("id % 40 = 0").select("key").localCheckpoint()
    left = maybe_among(rows, F.col("key"), wanted, F.col("key"))
    assert left.columns == rows.columns
    assert left.filter("id % 40 = 0").count() == 1000
    assert left.count() < 5000
    assert maybe_among(rows, F.col("key"), wanted.limit(0), F.col("key")).count() == 0
