"""Aligned tokens against groups and links found by comparing all byte ranges of a text."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tests.llm.odd_rows import listed, no_documents, odd_documents
from tokenizers import Tokenizer

from rigline.llm import queries
from rigline.llm.token_alignment import alignment_counts, walk
from rigline.llm.tokens import tokenizer_file

PATHS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def tokens():
    """Ids and bytes of all tokens of a text by both tokenizers, encoded whole."""
    a, b = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(c): c for c in printed} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in printed)}

    def both(text):
        ids_a = a.encode(f" {text}", add_special_tokens=False).ids
        ids_b = b.encode(text)
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        whole = f" {text}".encode()
        return (ids_a, bytes_a, ids_b, bytes_b) if text and b"".join(bytes_a) == whole == b"".join(bytes_b) else ([], [], [], [])

    return both


def ranges(parts):
    end = 0
    return [(end, end := end + len(p)) for p in parts]


def expected(rows, tokens):
    found, counts = [], Counter()
    for doc_id, text in rows:
        ids_a, bytes_a, ids_b, bytes_b = tokens(text or "")
        at_a, at_b = ranges(bytes_a), ranges(bytes_b)
        borders = sorted({e for _, e in at_a} & {e for _, e in at_b})
        groups, links, start = [], [], 0
        for border in borders:
            a = [(i, r) for i, r in zip(ids_a, at_a, strict=True) if start <= r[0] < border]
            b = [(i, r) for i, r in zip(ids_b, at_b, strict=True) if start <= r[0] < border]
            groups.append(",".join(str(i) for i, _ in a) + "|" + ",".join(str(i) for i, _ in b))
            links += [(i, j) for i, (s, e) in a for j, (t, f) in b if max(s, t) < min(e, f)]
            start = border
        counts.update(links)
        found.append((doc_id, len(ids_a), len(ids_b), groups, links))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted(
        (
            (
                doc_id, n_a, n_b, len(groups), len(links), sum(counts[p] == most[p[1]] for p in links),
                sum(counts[p] for p in links), sha256(";".join(groups).encode()).hexdigest() if groups else "",
            )
            for doc_id, n_a, n_b, groups, links in found
        ),
        key=repr,
    )


def test_walk_finds_irregular_groups():
    rng = random.Random(5)
    for _ in range(500):
        size = rng.randrange(1, 60)
        a, b = ([*sorted(rng.sample(range(1, size), rng.randrange(size))), size] for _ in range(2))
        links_a, links_b, last_a, last_b = walk(a, b)
        regular = [e for i, e in enumerate(a) if i not in links_a]
        assert regular == [e for i, e in enumerate(b) if i not in links_b]
        assert sorted(regular + [a[i] for i in last_a]) == sorted(set(a) & set(b))
        assert [a[i] for i in last_a] == [b[i] for i in last_b]


def test_odd_texts(spark, tokens):
    """Made-up texts: marks that one tokenizer can't spell, strings of special tokens, unusual white space."""
    rng = random.Random(3)
    parts = ["a", "É", "word", " ", "  ", "\n", "\t", "'s", "12", ",", "🙂", "　", "\x1c", "<|endoftext|>", "<s>", "東", "%%", "▁", "\0"]
    texts = ["", " ", "\n\n", "▁", *["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(300)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert listed(alignment_counts(docs, *PATHS), *COLUMNS) == expected(docs.collect(), tokens)


def test_odd_rows(spark, tokens):
    docs = odd_documents(spark)
    assert listed(alignment_counts(docs, *PATHS), *COLUMNS) == expected(docs.select("doc_id", "text").collect(), tokens)
    assert alignment_counts(no_documents(spark), *PATHS).collect() == []


def test_documents(spark, sf001, tokens):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    short = docs.filter("length(text) < 1200")
    assert listed(alignment_counts(short, *PATHS), *COLUMNS) == expected(short.collect(), tokens)
    assert queries.tokenizer_alignment(spark, sf001).count() == docs.count()
