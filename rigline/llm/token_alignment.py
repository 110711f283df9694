"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

``A`` is a byte-level tokenizer of the tokenizers library, ``B`` a sentencepiece
model, which puts a blank before each text; ``A`` gets the same blank.  Byte
offsets where tokens of both end cut a text into groups.  Most groups pair one
token with one: there the two lists of token ends agree at a constant index
shift, so a text is walked by jumps that double while the ends agree.  Only
where they stop agreeing are tokens compared one by one, which also gives the
shift from there on.

Texts that are null or empty, and those whose tokens of ``A`` or ``B`` don't
spell them byte for byte, have no tokens: zero counts and an empty digest.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigline.llm.shared import id_or_null, plain_id, stored
from rigline.llm.tokens import OTHER_SPACE, REMEMBERED_UNITS, UNIT, encoder

# Documents are gathered until they hold so many different pairs each; the pairs of such a chunk are looked up at once.
CHUNK_PAIRS = 2_000_000
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
DOCUMENT = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
CHUNKS = (
    "chunk long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups_sha256 array<string>, pairs array<long>, times array<long>, ends binary, places binary, repeats binary"
)
DOCUMENTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class WordEncoder:
    """Ids of whole texts by both tokenizers, each different word encoded once.

    Neither joins a letter to a blank or a line end after it, so a text's ids
    are those of its words in turn.  Words that the pieces of B don't spell
    are remembered with None.
    """

    def __init__(self, path_a: str, path_b: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = encoder(path_a), SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if not self.a.by_word or any("\n" in p or "▁" in p.lstrip("▁") for p in pieces):
            raise ValueError(f"tokens of {path_a} or {path_b} reach across words")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if BYTE_PIECE.fullmatch(p) else p.replace("▁", " ").encode() for p in pieces]
        self.known_a: dict[str, bytes] = {}
        self.known_b: dict[str, bytes | None] = {" ": array("I", [self.b.piece_to_id("▁")]).tobytes()}

    def _learn(self, units: list[str]) -> None:
        self.known_a.update(zip(units, self.a.encode(units), strict=True))
        # B puts a blank before what it encodes; before a line end that is a piece of its own.
        found = self.b.encode([u.removeprefix(" ") for u in units], num_threads=1)
        for unit, ids in zip(units, found, strict=True):
            ids = ids if unit[0] == " " else ids[1:]
            if unit != " ":
                spelt = b"".join([self.bytes_b[i] for i in ids]) == unit.encode()
                self.known_b[unit] = array("I", ids).tobytes() if spelt else None

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Little-endian unsigned 32-bit ids by A and B of a blank and each text; none for texts without tokens."""
        parts = [UNIT.findall(f" {t}") if t else [] for t in texts]
        if len(self.known_a) > REMEMBERED_UNITS:
            self.known_a, self.known_b = {}, {" ": self.known_b[" "]}
        if new := list(set(chain.from_iterable(parts)).difference(self.known_a)):
            self._learn(new)
        all_a, all_b = [], []
        for text, units in zip(texts, parts, strict=True):
            b = [self.known_b[u] for u in units]
            if None in b:
                all_a.append(b"")
                all_b.append(b"")
            else:
                all_a.append(self.a.encode([f" {text}"])[0] if OTHER_SPACE.search(text) else b"".join([self.known_a[u] for u in units]))
                all_b.append(b"".join(b))
        return all_a, all_b


def walk(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Places where tokens of A and B don't pair one to one.

    Both lists of token ends rise to the same last value.  Returns the places
    in A and in B of all links inside irregular groups, and the places of the
    last tokens of these groups.
    """
    links_a: list[int] = []
    links_b: list[int] = []
    last_a: list[int] = []
    last_b: list[int] = []
    i = j = 0
    n = len(ends_a)
    ends_a, ends_b = [*ends_a, -1], [*ends_b, -2]  # stops every stretch
    while True:
        step = 2
        while ends_a[i : i + step] == ends_b[j : j + step]:
            i += step
            j += step
            step += step
        while step > 1:
            step >>= 1
            if ends_a[i : i + step] == ends_b[j : j + step]:
                i += step
                j += step
        if i == n:
            return links_a, links_b, last_a, last_b
        end_a, end_b = ends_a[i], ends_b[j]
        links_a.append(i)
        links_b.append(j)
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = ends_a[i]
            else:
                j += 1
                end_b = ends_b[j]
            links_a.append(i)
            links_b.append(j)
        last_a.append(i)
        last_b.append(j)
        i += 1
        j += 1


class Aligner:
    """Both tokenizers with the lengths of their tokens and the written forms of their ids."""

    def __init__(self, path_a: str, path_b: str):
        self.words = WordEncoder(path_a, path_b)
        vocabulary = self.words.a.tokenizer.get_vocab(with_added_tokens=True)
        self.size_a, self.size_b = max(vocabulary.values()) + 1, len(self.words.bytes_b)
        self.lengths_a = np.zeros(self.size_a, "int64")  # a byte-level token has a letter for each byte
        self.lengths_a[list(vocabulary.values())] = [len(t) for t in vocabulary]
        self.lengths_b = np.array([len(t) for t in self.words.bytes_b])
        # Groups are written a1,a2|b1,b2; so an id is followed by a comma, or by the mark that ends its side.
        self.written = [f"{i}{mark}" for size, end in ((self.size_a, "|"), (self.size_b, ";")) for i in range(size) for mark in (",", end)]

    def align(self, texts: list[str]) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Counts and digest of each text, and for all links the text's number and the code of the id pair.

        The texts are walked as one sequence, which their borders cut anyway.
        """
        ids_a, ids_b = self.words.encode(texts)
        n_a, n_b = (np.array([len(x) // 4 for x in ids]) for ids in (ids_a, ids_b))
        a, b = (np.frombuffer(b"".join(ids), "<u4").astype("int64") for ids in (ids_a, ids_b))
        links_a, links_b, last_a, last_b = walk(self.lengths_a[a].cumsum().tolist(), self.lengths_b[b].cumsum().tolist())

        # Outside irregular groups, tokens pair one to one in their order.
        single_a, single_b = np.ones(len(a), bool), np.ones(len(b), bool)
        single_a[links_a], single_b[links_b] = False, False
        places_a = np.concatenate([np.flatnonzero(single_a), np.array(links_a, "int64")])
        places_b = np.concatenate([np.flatnonzero(single_b), np.array(links_b, "int64")])
        text_of_a = np.repeat(np.arange(len(texts)), n_a)
        single_a[last_a], single_b[last_b] = True, True  # now: ends a group
        n_groups = np.bincount(text_of_a[single_a], minlength=len(texts))

        # Each id of A comes after the ids of B of all earlier groups, each id of B after those of A up to its own group.
        through_a, through_b = np.flatnonzero(single_a) + 1, np.flatnonzero(single_b) + 1
        group_a, group_b = np.cumsum(single_a) - single_a, np.cumsum(single_b) - single_b
        codes = np.empty(len(a) + len(b), "int64")
        codes[np.arange(len(a)) + np.concatenate([[0], through_b])[group_a]] = 2 * a + single_a
        codes[np.arange(len(b)) + through_a[group_b]] = 2 * (self.size_a + b) + single_b
        names, digests, start = list(map(self.written.__getitem__, codes.tolist())), [], 0
        for size in (n_a + n_b).tolist():
            digests.append(sha256("".join(names[start : start + size])[:-1].encode()).hexdigest() if size else "")
            start += size

        linked_text = text_of_a[places_a]
        n_links = np.bincount(linked_text, minlength=len(texts))
        counts = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": np.array(digests, object)}
        return counts, linked_text, a[places_a] * self.size_b + b[places_b]


@lru_cache(maxsize=2)
def aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def vocabulary_size(path_b: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path_b).get_piece_size()


def align_texts(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """Chunks of aligned ``docs`` (doc_id, text), stored: lists with an entry per document, and their links.

    ``pairs`` are the linked id pairs of a chunk (id of A times the size of B's
    vocabulary, plus id of B) and ``times`` their numbers of links.  Each
    document's own pairs are ``places`` in that list up to its entry in
    ``ends``, and ``repeats`` counts their links in the document.
    """

    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, number = aligner(tokenizer_a, tokenizer_b), TaskContext.get().partitionId() << 32
        span = both.size_a * both.size_b

        def chunk(parts: list[tuple]) -> pd.DataFrame:
            counts, sizes, codes, linked = zip(*parts, strict=True)
            pairs, places = np.unique(np.concatenate(codes), return_inverse=True)
            linked, ends = np.concatenate(linked), np.cumsum(np.concatenate(sizes))
            times = np.bincount(places, weights=linked, minlength=len(pairs)).astype("int64")
            lists = {c: [np.concatenate([part[c] for part in counts])] for c in counts[0]}
            packed = {c: [x.astype("<i4").tobytes()] for c, x in (("ends", ends), ("places", places), ("repeats", linked))}
            return pd.DataFrame({"chunk": [number], **lists, "pairs": [pairs], "times": [times], **packed})

        parts, held = [], 0
        for frame in frames:
            for first in range(0, len(frame), 200):
                rows = frame.iloc[first : first + 200]
                counts, text, code = both.align(rows.text.tolist())
                found, linked = np.unique(text * span + code, return_counts=True)
                sizes = np.bincount(found // span, minlength=len(rows))
                parts.append(({"doc_id": rows.doc_id.to_numpy(), **counts}, sizes, found % span, linked))
                held += len(found)
                if held >= CHUNK_PAIRS:
                    yield chunk(parts)
                    number, parts, held = number + 1, [], 0
        if parts:
            yield chunk(parts)

    texts = docs.select(plain_id("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.mapInPandas(align, CHUNKS), "aligned-texts")


def linked_pairs(chunks: DataFrame, size_b: int) -> DataFrame:
    """All linked id pairs of ``align_texts``: id_a, id_b, n_links, and whether no id of A is linked with id_b more often."""
    pairs = chunks.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy("p.pairs").agg(F.sum("p.times").alias("n_links"))
    pairs = pairs.select("pairs", (F.col("pairs") % size_b).alias("id_b"), "n_links")
    most = F.max("n_links").over(Window.partitionBy("id_b"))  # at most one row for each id of A
    return pairs.select(
        "pairs", F.expr(f"pairs div {size_b}").alias("id_a"), "id_b", "n_links", (F.col("n_links") == most).alias("best")
    )


def alignment_counts(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): how its tokens align and how usual its links are in all texts.

    ``n_best`` counts the links whose id pair is the most frequent one of its
    id of B (ties included), ``count_sum`` adds up the frequencies of all links.
    ``groups_sha256`` digests the ids of all groups, as in ``5|7;8,9|1``.
    """
    chunks = align_texts(docs, tokenizer_a, tokenizer_b)
    pairs = linked_pairs(chunks, vocabulary_size(tokenizer_b)).select("pairs", "n_links", "best")
    wanted = chunks.select(F.col("chunk").alias("in_chunk"), F.explode("pairs").alias("pairs")).join(pairs, "pairs")

    def count(chunk: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        row = chunk.iloc[0]
        found = found.sort_values("pairs")  # as in the chunk
        ends, places, repeats = (np.frombuffer(row[c], "<i4") for c in ("ends", "places", "repeats"))
        # Running sums start with a zero, so that documents without links count nothing.
        best, total = (
            np.concatenate([[0], np.cumsum(found[c].to_numpy("int64")[places] * repeats)]) for c in ("best", "n_links")
        )
        starts = np.concatenate([[0], ends[:-1]])
        out = pd.DataFrame({c: row[c] for c in DOCUMENT})
        return out.assign(n_best=best[ends] - best[starts], count_sum=total[ends] - total[starts])

    counted = chunks.drop("pairs", "times").groupBy("chunk").cogroup(wanted.groupBy("in_chunk")).applyInPandas(count, DOCUMENTS)
    return counted.withColumn("doc_id", id_or_null("doc_id"))
