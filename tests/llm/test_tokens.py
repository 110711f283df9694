"""Token records, packing and totals against ids encoded text by text."""

import io
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.odd_rows import listed, no_documents, odd_documents
from tokenizers import Tokenizer

from rigline.llm import queries
from rigline.llm.packing import SequencePlan, pack_documents
from rigline.llm.shared import work_folder
from rigline.llm.token_records import frame, read_frames, read_token_records, write_token_records
from rigline.llm.token_rollups import commit_batch, token_deltas, token_totals
from rigline.llm.tokens import Encoder, tokenizer_file


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_encoder_equals_tokenizer(encode):
    rng = random.Random(3)
    alphabet = ["a", "É", "word", " ", "  ", "\n", "\t", "'s", "12", ",", ".", "🙂", "　", "\x1c", "<|endoftext|>", "東", "%%"]
    texts = ["", " ", "\n\n", *["".join(rng.choices(alphabet, k=rng.randrange(1, 30))) for _ in range(3000)]]
    found = Encoder(tokenizer_file()).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [encode(t) for t in texts]


def test_record_digests(spark, sf01, encode):
    docs = sorted(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect())
    expected, start = [], 0
    for doc_id, text in docs:
        ids = [*encode(text), 0]
        expected.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(map(tuple, queries.token_record_digests(spark, sf01).collect())) == expected


def test_records_of_odd_rows(spark, encode):
    docs = odd_documents(spark)
    index = write_token_records(docs, work_folder(spark, "records"), tokenizer_file())
    found = listed(read_token_records(spark, index), "doc_id", "ids")
    expected = [(r.doc_id, bytearray(np.array([*encode(r.text), 0], dtype="<u4").tobytes())) for r in docs.collect()]
    assert found == sorted(expected, key=repr)
    assert index.filter("record_bytes <= 0").count() == 0


def test_no_records(spark):
    index = write_token_records(no_documents(spark), work_folder(spark, "records"), tokenizer_file())
    assert read_token_records(spark, index).count() == 0


def test_damaged_records_are_refused():
    data = frame(b"some ids") + frame(b"")
    assert list(read_frames(io.BytesIO(data))) == [b"some ids", b""]
    for broken in (data[:-1], data[:5], data[:14] + b"X" + data[15:], b"\1" + data[1:]):
        with pytest.raises(ValueError, match="damaged"):
            list(read_frames(io.BytesIO(broken)))


def sequences_of(plan, counts):
    """Pieces of each sequence, by the plan's segments."""
    out = {}
    for length, first, each, sequence, offset in sorted(plan.segments, key=lambda s: (s[0], s[1])):
        following = min([s[1] for s in plan.segments if s[0] == length and s[1] > first], default=counts[length])
        for n in range(following - first):
            out.setdefault(sequence + n // each, []).append((offset + n % each * length, length))
    return out


def fewest(lengths, capacity):
    """Fewest sequences for a few pieces, by trying all ways."""
    best = [len(lengths)]

    def put(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(rooms)
            return
        for j in range(len(rooms)):
            if rooms[j] >= lengths[i]:
                put(i + 1, [*rooms[:j], rooms[j] - lengths[i], *rooms[j + 1 :]])
        put(i + 1, [*rooms, capacity - lengths[i]])

    put(0, [])
    return best[0]


def test_plan_is_gapless_and_near_the_fewest():
    rng = random.Random(5)
    extra = 0
    for _ in range(300):
        capacity = rng.choice([10, 16, 25])
        lengths = sorted((rng.randrange(1, capacity + 1) for _ in range(rng.randrange(1, 10))), reverse=True)
        counts = Counter(lengths)
        plan = SequencePlan(counts, capacity)
        found = sequences_of(plan, counts)
        assert sorted((n for row in found.values() for _, n in row), reverse=True) == lengths
        for row in found.values():
            position = 0
            for offset, length in sorted(row):
                assert offset == position
                position += length
            assert position <= capacity
        least = fewest(lengths, capacity)
        assert least <= len(found) <= least + 1
        if not plan.reduced:
            assert len(found) == least  # fixed sets are never a loss
        extra += len(found) - least
    assert extra <= 6


def test_packed_pieces(spark, sf01, encode):
    texts = dict(spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect())
    rows = queries.packed_pieces(spark, sf01).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert by_doc.keys() == texts.keys()
    for doc_id, pieces in by_doc.items():
        ids, position = [*encode(texts[doc_id]), 2], 0
        for n, r in enumerate(sorted(pieces, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, position)
            assert r.ids_crc32 == crc(ids[r.start : r.start + r.length])
            assert r.length == 1024 or n == 0
            position += r.length
        assert position == len(ids)
    for pieces in by_sequence.values():
        position = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == position
            position += r.length
        assert position <= 1024
    assert len(by_sequence) <= 1.005 * sum(r.length for r in rows) / 1024 + 1


def test_packing_odd_rows(spark):
    docs = odd_documents(spark)
    rows = pack_documents(docs, tokenizer_file()).collect()
    assert Counter(r.doc_id for r in rows if r.piece == 0) == Counter(r.doc_id for r in docs.collect())
    assert all(len(r.ids) == 4 * r.length for r in rows)
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows)
    assert pack_documents(no_documents(spark), tokenizer_file()).count() == 0


def test_totals_follow_signed_batches(spark, encode):
    docs, store = odd_documents(spark), work_folder(spark, "totals")
    batches = [
        docs.withColumn("sign", F.lit(1)),
        docs.filter("doc_id = 7").withColumn("sign", F.lit(-1)),
        # A revised text: the old one leaves, the new one arrives.
        docs.filter("doc_id = 1").withColumn("sign", F.explode(F.array(F.lit(-1), F.lit(1)))).withColumn(
            "text", F.when(F.col("sign") == 1, "a new text").otherwise(F.col("text"))
        ),
        docs.filter("source = 'b'").withColumn("sign", F.lit(-1)),
    ]
    for n, changes in enumerate(batches):
        deltas = token_deltas(changes, tokenizer_file(), "v1")
        assert commit_batch(deltas, store, n)
        assert not commit_batch(deltas, store, n)
    expected = {}
    for r in docs.collect():
        if r.doc_id != 7 and r.source != "b":
            text = "a new text" if r.doc_id == 1 else r.text
            n, tokens = expected.get((r.source, r.lang, "v1"), (0, 0))
            expected[r.source, r.lang, "v1"] = (n + 1, tokens + len(encode(text)))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in token_totals(spark, store).collect()} == expected


def test_totals_of_nothing(spark):
    assert token_totals(spark, work_folder(spark, "totals")).count() == 0
    store = work_folder(spark, "totals")
    commit_batch(token_deltas(no_documents(spark).withColumn("sign", F.lit(1)), tokenizer_file(), "v1"), store, 1)
    assert token_totals(spark, store).count() == 0


def test_token_totals_by_source(spark, sf001, encode):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    short = docs.withColumn("text", F.substring("text", 1, 40))
    sign = lambda rows, n: rows.withColumn("sign", F.lit(n))
    odd = F.col("doc_id") % 2 == 1
    # All arrive shortened, odd ones are revised to the whole text, every tenth one leaves.
    tenth = F.col("doc_id") % 10 == 0
    batches = [sign(short, 1), sign(short.filter(odd), -1).union(sign(docs.filter(odd), 1)), sign(short.filter(tenth), -1)]
    expected, n = Counter(), Counter()
    for r in docs.collect():
        if r.doc_id % 10:
            expected[r.source, r.lang] += len(encode(r.text if r.doc_id % 2 else r.text[:40]))
            n[r.source, r.lang] += 1
    found = queries.token_totals_by_source(spark, batches).collect()
    assert {(r.source, r.lang): r.tokens for r in found} == dict(expected)
    assert {(r.source, r.lang): r.documents for r in found} == dict(n)
