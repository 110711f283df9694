"""The stages of the corpus pipeline keep what they should."""

import corpus_pipeline
from pyspark.sql import functions as F
from tests.llm.odd_rows import WORDS, no_documents, odd_documents


def test_stages_keep_clean_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, sf01).checkpoint()
        assert kept.columns == docs.columns, name
        assert 0.6 * before < kept.count() <= before, name
    assert kept.filter(F.length("text") != F.col("n_chars")).count() == 0
    packed = corpus_pipeline.run(spark, sf01)
    assert packed.select("doc_id").distinct().count() == kept.count()


def test_stages_take_odd_and_no_rows(spark, sf001):
    for docs in (odd_documents(spark), no_documents(spark)):
        kept = docs
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, kept, sf001)
            assert kept.columns == docs.columns
            kept = kept.checkpoint()
        corpus_pipeline.pack_sequences(spark, kept, sf001).count()


def test_near_copies_go_from_a_similarity_of_80_percent(spark, sf001):
    # Of 100 shingles each, the second text shares 90 (0.82 of the union) and the third 85 (0.74).
    texts = [WORDS[:104], WORDS[:94] + WORDS[200:210], WORDS[15:104] + WORDS[300:315]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, sf001).collect()} == {0, 2}


def test_texts_without_an_id_are_filtered_too(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").filter("length(text) > 100").first().text
    good = " ".join(WORDS[:60])
    docs = spark.createDataFrame([(None, "two words", "a"), (None, good, "a"), (None, item, "a")], "doc_id long, text string, source string")
    assert {r.text for r in corpus_pipeline.drop_low_quality(spark, docs, sf001).collect()} == {good, item}
    assert {r.text for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, sf001).collect()} == {"two words", good}


def test_one_row_stays_of_a_group(spark, sf001):
    text, other = " ".join(WORDS[:100]), " ".join(WORDS[200:300])
    rows = [(1, text, 5), (1, text, 5), (1, text + " end", 6), (2, text, 7), (None, other, 8), (None, other, 8), (None, other + " end", 9), (3, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001).collect()
    assert sorted((r.doc_id or 0, r.text is None) for r in kept) == [(0, False), (1, False), (3, True)]
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, sf001)
    assert cut.columns == docs.columns
    assert sorted(r.removed for r in cut.collect()) == sorted(r[2] for r in rows)
