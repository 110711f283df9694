"""Page texts, web archives and shards."""

import hashlib
import html
import io
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.llm.odd_rows import no_documents, odd_documents

from rigline.llm import queries
from rigline.llm.html_text import extract_text, main_text
from rigline.llm.shared import work_folder
from rigline.llm.shards import assign_shards, jump_hash
from rigline.llm.warc import parse_record, read_archive, read_archives, warc_record, write_archive, write_archives

PAGES = "page_id long, url string, html string, text int, digest string"


def test_page_texts(spark, sf01):
    """In these pages the article is one element whose only markup is paragraphs, breaks and bold type."""
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    for r in queries.page_texts(spark, sf01).collect():
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub(r"</?(?:p|h1|br)>", " ", article).replace("<b>", "").replace("</b>", "")).split())
        assert (r.text, r.n_chars) == (expected, len(expected))


def test_only_the_article_is_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="blog with-sidebar">
      <header><a href=/>Home</a></header><div id="cookie-notice">We use cookies for a very long list of reasons, as one says.</div>
      <ul class=main-menu><li>One<li>Two</ul><main><h1>A &amp; B</h1><p>First  para<b>graph</b>,
      long enough to be read by anyone at all.<p>No.<ul><li>point one<li>point two</ul><aside>See also</aside>
      <form><label>Mail</label><input></form><table><tr><td>cell<td>next</table><p>Last words of the text, also long.</p></main>
      <section id="comments"><article class="comment"><p>I liked this very much, thanks for all the long text!</p></article></section>
      <div class="adBox">Buy now</div><script>var a = "<p>no</p>";</script><footer>&copy; me</footer></body></html>"""
    expected = "A & B First paragraph, long enough to be read by anyone at all. No. point one point two cell next Last words of the text, also long."
    assert main_text(page) == expected


def test_pages_without_markup_for_the_article():
    page = "<div><a>x</a> <a>y</a></div><div><div><p>One long paragraph of real text stands here.</p><p>Two.</p></div><div><p>A second part with some more text.</p></div></div><div><a>z</a></div>"
    assert main_text(page) == "One long paragraph of real text stands here. Two. A second part with some more text."
    assert main_text("just text") == "just text"
    assert main_text("<nav>menu</nav>") == ""
    assert main_text("<p>cut off <b") == "cut off"


LONG = "This paragraph of the article is long enough to be read by anyone who came for it. " * 6


def test_headlines_and_short_sections_belong_to_the_article():
    body = f"<div class=entry-content><p>{LONG}</p><p>{LONG}</p></div>"
    closing = "<section><h2>In short</h2><ul><li>one</li><li>two</li></ul></section>"
    expected = " ".join(f"Title {LONG} {LONG} In short one two".split())
    for page in (
        f"<article><h1>Title</h1>{body}{closing}</article>",
        f"<main><h1>Title</h1><article>{body}{closing}</article></main>",
        f"<div><a href=/>Home</a></div><main><h1>Title</h1>{body}{closing}</main><div>Imprint</div>",
    ):
        assert main_text(page) == expected
    points = [f"point {i}" for i in range(100)]
    page = f"<div><div><p>{LONG}</p></div><div><ul><li>{'<li>'.join(points)}</ul></div></div>"
    assert main_text(page) == " ".join([*LONG.split(), *points])


def test_names_and_forms_around_the_article_leave_it_in():
    expected = " ".join(f"Title {LONG}".split())
    article = f"<h1>Title</h1><p>{LONG}</p>"
    aside = "<div class=sidebar><p>Buy our new book today.</p></div>"
    comments = f"<div id=comments>{f'<div class=comment><p>{LONG[:200]}</p></div>' * 9}</div>"
    for page in (
        f"<div class=content-sidebar-wrap><main>{article}</main>{aside}</div>",
        f"<div class=content-sidebar-wrap><article>{article}</article>{aside}</div>{comments}",
        f"<div class=elementor-widget-container>{article}</div>{aside}",
        f"<form action=/page><div>{article}</div>{aside}<input></form>",
        f"<article class='post category-promotion'>{article}</article>{comments}",
    ):
        assert main_text(f"<html><body>{page}</body></html>") == expected


def test_names_of_elements_inside_a_line_mean_nothing():
    page = "<p>The <a class=related>minister</a> went to <span id=notice>Rome</span> today.</p>"
    assert main_text(page) == "The minister went to Rome today."


@pytest.mark.parametrize("container", ["<body>{}</body>", "<body><nav><a>Home</a></nav><main>{}</main></body>"])
def test_several_articles_are_all_kept(container):
    articles = [f"<article><h2>Title {i}</h2><p>{f'Sentence {i} of the text. ' * 12}</p></article>" for i in range(4)]
    for n in (1, 2, 3, 4):
        text = main_text(container.format("".join(articles[:n])))
        assert text == " ".join(f"Title {i} {f'Sentence {i} of the text. ' * 12}".strip() for i in range(n))


def test_comment_that_never_ends():
    assert main_text("<p>First part.</p><p>Second.</p><!-- never closed <p>x</p>") == "First part. Second."
    assert main_text('<p>First.</p><script>a = "<!--"</script><p>Second.</p>') == "First. Second."


def test_head_without_an_end_tag():
    for start in ("<body>", "", "<div>"):
        assert main_text(f"<html><head><title>T</title><meta charset=utf-8>{start}<p>{LONG}</p>") == LONG.strip()
    assert main_text(f"<head><title>T</title>{LONG}") == LONG.strip()


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, None, 1, "x"), (None, "u", "", 1, "x"), (2, "u", "<p>" + "long " * 100_000, 1, "x")], PAGES)
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert found == {1: "", None: "", 2: ("long " * 100_000).strip()}
    assert extract_text(pages.limit(0)).count() == 0


def test_archived_pages(spark, sf01):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    latest = {payload: page_id for page_id, payload in sorted(pages.items())}
    found = {r.page_id: tuple(r)[1:] for r in queries.archived_pages(spark, sf01).collect()}
    assert found == {
        i: (len(p), hashlib.sha1(p).hexdigest(), *(("revisit", latest[p]) if len(p) >= 1000 and latest[p] != i else ("response", None)))
        for i, p in pages.items()
    }


def test_equal_pages_are_stored_once(spark):
    large, small = "é" * 500, "x" * 999
    rows = [(1, "http://a", large), (2, None, large), (3, "u\r\nv", large), (4, "u", small), (5, "u", small), (6, "u", None), (None, "u", ""), (7, "u", large + "x"), (7, "u", large + "x")]
    pages = spark.createDataFrame([(*r, 1, "x") for r in rows], PAGES)
    files = write_archives(pages, work_folder(spark, "archives"))
    found = sorted(read_archives(spark, files).collect(), key=repr)
    assert Counter(r.page_id for r in found) == Counter(r[0] for r in rows)
    kinds = {r.page_id: (r.record_type, r.refers_to, r.url, r.payload and r.payload.decode()) for r in found}
    assert kinds[1] == ("revisit", 3, "http://a", None)
    assert kinds[2] == ("revisit", 3, None, None)
    assert kinds[3] == ("response", None, "u v", large)
    assert kinds[4] == ("response", None, "u", small)
    assert {r.payload_bytes for r in found if r.page_id in (1, 2, 3)} == {1000}
    assert read_archives(spark, write_archives(pages.limit(0), work_folder(spark, "archives"))).count() == 0


@pytest.mark.parametrize("n", [1, 500])
def test_archive_round_trip(n):
    payloads = [f"<html>page {i} {'text ' * (i % 50)}</html>".encode() for i in range(n)]
    records = [warc_record(i, "u", p, hashlib.sha1(p).hexdigest(), None, "2024-01-01T00:00:00Z") for i, p in enumerate(payloads)]
    out = io.BytesIO()
    assert write_archive(iter(records), out) == n
    assert [parse_record(r)[-1] for r in read_archive(io.BytesIO(out.getvalue()))] == payloads
    with pytest.raises(ValueError, match="cut"):
        list(read_archive(io.BytesIO(out.getvalue()[:-3])))
    for broken in (records[0][:-1], records[0].replace(b"page", b"PAGE"), b"X" + records[0]):
        with pytest.raises(ValueError, match="damaged"):
            parse_record(broken)


def jump_one(key, shards):
    """The published algorithm for one key."""
    shard, following = -1, 0
    while following < shards:
        shard = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash():
    keys = np.random.default_rng(1).integers(2**64, size=3000, dtype=np.uint64)
    for shards in (1, 2, 40, 1000):
        assert jump_hash(keys, shards).tolist() == [jump_one(int(k), shards) for k in keys]


def test_document_shards(spark, sf01):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    slots = defaultdict(list)
    for r in queries.document_shards(spark, sf01).collect():
        assert (r.size, r.text_crc32, r.law) == (len(texts[r.doc_id]) + 16, zlib.crc32(texts.pop(r.doc_id)), "key")
        assert r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert not texts
    assert len(slots) == 40
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_of_odd_rows(spark):
    rows = assign_shards(odd_documents(spark), "doc_id", 3).collect()
    assert len(rows) == odd_documents(spark).count()
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)
    assert len({r.shard for r in rows if r.doc_id == 2}) == 1
    assert assign_shards(no_documents(spark), "doc_id", 3).count() == 0
    taken = spark.createDataFrame([(1, "x", 5)], "doc_id long, shard string, slot_bucket int")
    assert assign_shards(taken, "doc_id", 1).first().asDict() == {
        "doc_id": 1, "shard": "x", "slot_bucket": 5, "shard_": 0, "slot": 0, "grown_shard": assign_shards(taken, "doc_id", 2).first().shard_
    }
    ids = spark.range(5000).withColumnRenamed("id", "doc_id")
    sizes = [r["count"] for r in assign_shards(ids, "doc_id", 10).groupBy("shard").agg(F.count("*").alias("count")).collect()]
    assert min(sizes) > 400
