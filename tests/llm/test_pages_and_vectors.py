"""Page text, archives, vector search and the whole pipeline, on rows made up for the tests."""

import collections
import gzip
import hashlib
import json

import numpy as np
import pytest

from reelbook.llm import metric_tree, page_text, stages, warc_archive

ARTICLE = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><li>menu</nav>"
           "<div class='ad'>buy</div><article><h1>T &amp; a</h1><p>one\n two<br><b>x</b><p>three"
           "<div class=comments><p>nice</p></div>end</article><footer>&copy; site</footer>")
OPEN = "<body><div>shared words that stand on every page of the site</div><p>only here {} times</p></body>"


def test_main_text_of_pages(spark):
    rows = [(1, "http://a.org/1", ARTICLE, "clash"), (2, "http://a.org/2", OPEN.format(2), "clash"),
            (3, "http://a.org/3", OPEN.format(3), None), (4, "http://b.org/3", OPEN.format(3), None),
            (5, None, None, None), (None, "x", "", None), (6, "bad url", "no markup  at all", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    shared = "shared words that stand on every page of the site\n"
    assert got == {1: "T & a\none two x\nthree\nend", 2: "2 times", 3: "3 times", 4: shared + "only here 3 times",
                   5: "", None: "", 6: "no markup at all"}
    assert page_text.extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("html, text", [
    ("<article><p>a<p class=share>Share this<p>b<p>c</article>", "a b c"),
    ("<article><h2 class='section-header'>a</h2><p class='related-work'>b<p id=share-price>c</article>", "a b c"),
    ("<article><ul><li>a<li class=promo>buy<li>b</ul><p>c</article><p>tail", "a b c"),
    ("<article><div class='share-box'><p>x</p><div>y</div>z</div>a<p class='cookie-notice'>ok</p></article>", "a"),
    ("<article><p>a</p><aside><ul><li>x</li></ul><p>y</aside><p>b</article>", "a b"),
])
def test_left_out_elements_end_where_html_ends_them(html, text):
    assert " ".join(t for place, t in page_text.blocks(html) if place == "main") == text


def test_archives_round_trip(spark, scratch_dir):
    page = "<p>é</p>" * 50
    rows = [(1, "http://a", page), (2, "http://b\r\nc d", page), (3, None, None), (4, "u", "short"), (5, "u", "short"),
            (9, "u", "\r\n\r\nWARC/1.1" * 30), ((1 << 60) + 1, "far from the others", "y" * 99), (1, "http://a", page), (None, "u", "no id"), (7, "u", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folders = [f"{scratch_dir}/{name}" for name in ("one", "two")]
    manifest, again = (warc_archive.write_archives(pages, f, file_bytes=700, shard_bytes=1000) for f in folders)
    got = collections.Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                              for r in warc_archive.read_archives(spark, manifest).collect())
    want = collections.Counter()
    for i, _, html in rows:
        data = (html or "").encode()
        first = 1 if i == 2 else None
        want[i, len(data), hashlib.sha256(data).hexdigest(), "revisit" if first else "response", first] += 1
    assert got == want
    names = [json.loads(line)["file"] for line in open(manifest)]
    assert len(names) > 2 and open(manifest).read() == open(again).read()
    for name in names:  # the same bytes each time, readable by any gzip reader
        data = [open(f"{f}/{name}", "rb").read() for f in folders]
        assert data[0] == data[1] and gzip.decompress(data[0]).startswith(b"WARC/1.1")
    assert warc_archive.read_archives(spark, warc_archive.write_archives(pages.limit(0), f"{scratch_dir}/none")).count() == 0


def test_nearest_vectors_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "PAGE", 8)
    monkeypatch.setattr(metric_tree, "SHARD_ROWS", 100)
    rng = np.random.default_rng(4)
    vectors = {i: [float(x) for x in v] for i, v in enumerate(rng.normal(size=(300, 6)).round(1))}
    vectors |= {300 + i: vectors[5] for i in range(20)}  # ties
    odd = [(900, None), (901, [1.0, None, 0, 0, 0, 0]), (902, [float("nan")] * 6), (None, [1.0] * 6), (903, [])]
    odd = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in odd]
    frame = spark.createDataFrame([*vectors.items(), *odd, (5, vectors[5])], "vec_id long, embedding array<double>")
    got = sorted(map(tuple, metric_tree.top_products(frame, frame.filter("vec_id % 50 = 0 OR vec_id >= 900")).collect()))
    scaled = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    want = []
    for q in range(0, 320, 50):
        best = sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(want)
    assert metric_tree.top_products(frame.limit(0), frame).count() == 0


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_stages_keep_the_columns_of_documents(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for stage in (stages.keep_quality, stages.drop_known_lines, stages.keep_one_of_near_duplicates,
                  stages.drop_repeated_passages):
        kept = stage(spark, docs, tables_dir)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert stages.pack(spark, docs, tables_dir).count() >= docs.count()
