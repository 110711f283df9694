"""Manifests and proofs against a tree hashed level by level in memory."""

from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from tests.llm.odd_rows import listed, no_documents, odd_documents

from rigline.llm import queries
from rigline.llm.merkle import build_manifest, prove, row_digest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return h(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def paths(digests):
    """Last node of a tree, and for each leaf the siblings with their side on every level."""
    places, found = list(range(len(digests))), [[] for _ in digests]
    while len(digests) > 1:
        for i, p in enumerate(places):
            run = digests[p - p % 2 : p - p % 2 + 2]
            found[i].append((p % 2, [d for k, d in enumerate(run) if k != p % 2]))
        places = [p // 2 for p in places]
        digests = [h(*digests[i : i + 2]) for i in range(0, len(digests), 2)]
    return digests[0], found


def expected(docs):
    trees = {}
    for d in docs:
        trees.setdefault(d.lang, []).append((d.doc_id is not None, d.doc_id or 0, leaf(d.doc_id, d.source, d.lang, d.n_chars, d.text), d))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    lower = {lang: paths([x[2] for x in sorted(trees[lang], key=lambda x: x[:3])]) for lang in order}
    root, upper = paths([lower[lang][0] for lang in order])
    out = []
    for place, lang in enumerate(order):
        for (_, _, own, d), path in zip(sorted(trees[lang], key=lambda x: x[:3]), lower[lang][1], strict=True):
            grown = d.doc_id is not None and d.n_chars is not None and crc32(str(d.doc_id).encode()) % 7 == 0
            value, siblings = leaf(d.doc_id, d.source, d.lang, d.n_chars + grown, d.text) if grown else own, []
            for side, others in path + upper[place]:
                siblings += others
                value = h(*others, value) if side else h(value, *others)
            out.append((d.doc_id, own, lower[lang][0], root, h(*siblings), value, value == root))
    return sorted(out, key=repr)


def with_wrong_lengths(docs):
    """About a seventh of the documents claim a length that is one too high."""
    return docs.withColumn("claimed_chars", F.col("n_chars") + F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, 1).otherwise(0))


def test_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    found = listed(queries.document_proofs(with_wrong_lengths(docs)))
    assert found == expected(docs.collect())
    assert 0 < sum(not r[-1] for r in found) < len(found) / 4


@pytest.mark.parametrize("size", [1, 2, 255, 256, 257, 700])
def test_sizes_of_trees(spark, size):
    """Trees that fill a block of leaves, leave one over, or need a second pass; one language holds most rows."""
    rows = [(i, f"text {i}", "a" if i % 50 else None, "s", None if i % 5 else i) for i in range(size)] + [(-1, None, "é", None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert listed(queries.document_proofs(with_wrong_lengths(docs))) == expected(docs.collect())


def with_leaves(docs):
    return docs.withColumn("leaf", row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]))


def test_few_rows_of_a_block(spark):
    """Rows proved without most of their neighbours fetch the nodes that they lack."""
    rows = [(i, f"text {i}", "en", "s", i) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    manifest = build_manifest(with_leaves(docs), "lang", "doc_id")
    wanted = manifest.leaves.filter("doc_id in (0, 1, 77, 300, 599)").withColumn("claimed", F.col("leaf"))
    found = prove(manifest, wanted).select("root", "folded_root", F.size("proof")).collect()
    assert len(found) == 5
    assert all(root == folded for root, folded, _ in found)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    manifest = build_manifest(with_leaves(docs), "lang", "doc_id")
    found = prove(manifest, manifest.leaves.withColumn("claimed", F.col("leaf")))
    want = {(r[0], *r[1:4]) for r in expected(docs.collect())}
    assert {tuple(r) for r in found.select("doc_id", "leaf", "subroot", "root").collect()} == want
    assert found.filter("folded_root = root").count() == docs.count()
    empty = build_manifest(with_leaves(no_documents(spark)), "lang", "doc_id")
    assert prove(empty, empty.leaves.withColumn("claimed", F.col("leaf"))).collect() == []
