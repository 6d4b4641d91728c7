"""Web pages, archives and vectors, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import time
from collections import Counter

import numpy as np
import pytest

from parity.llm.html_pages import read_page
from parity.llm.main_text import _branches, extract_main_text, page_text, style_tree
from parity.llm.vector_tree import nearest_vectors
from parity.llm.warc import chunked, read_archive, read_records, unchunked, write_archive
from parity.workspace import work_dir


def test_main_text(spark):
    page = ("<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><nav><a href=/>Home</a></nav><div class='cookie-notice'>Ok?</div>"
            "<article><h1>Title &amp; more</h1><p>First <b>bo</b>ld<br>line.<p>Second&nbsp; one<div class=comments><p>Nice!</p></div></article>"
            "<aside>Other</aside><footer>&copy;</footer></body></html>")
    plain = "<div id=content><p>Text {0} of page</p></div><div class=box><ul><li>Same</li></ul></div>"
    rows = [(0, "http://a.example/1", page), (1, None, None), (2, "", ""), (3, "::bad", "no markup < here &lt;b&gt;")]
    rows += [(10 + i, f"https://U@B.example:80/{i}", plain.format(i)) for i in range(12)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert got.columns == ["page_id", "url", "text"]
    texts = {r["page_id"]: r["text"] for r in got.collect()}
    assert texts[0] == "Title & more First bold line. Second one"
    assert (texts[1], texts[2], texts[3]) == ("", "", "no markup < here <b>")
    assert all(texts[10 + i] == f"Text {i} of page" for i in range(12))  # the box is the same on every page of the site


def test_mirrored_articles_stay(spark):
    """Two articles on 40 pages each: marked on pages that differ beside them, and unmarked on equal pages."""
    marked = "<div id=wrap><article><div><p>Text {0}</p><ul><li>Item {0}</li></ul></div></article></div><p>Page {1}</p>"
    rows = [(i, f"http://a.example/{i}", marked.format(i % 2, i)) for i in range(40)]
    rows += [(100 + i, f"http://b.example/{i}", f"<div id=content><p>Text {i % 2}</p></div>") for i in range(40)]
    texts = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert texts == {i: f"Text {i % 2} Item {i % 2}" for i in range(40)} | {100 + i: f"Text {i % 2}" for i in range(40)}


def test_archive_round_trip(spark):
    """Long payloads come back whole from their segments; repeated ones are stored once."""
    long = "".join(f"line {i} é\r\n\r\nWARC/1.1\r\n" for i in range(9000))
    rows = [(1, "http://a/ b\r\n", long), (2, None, None), (3, "u", "short"), (4, "u", "short"), (5, "u", long), (6, "u", "x" * 100), (7, "u", "x" * 100), (7, "u", "x" * 100)]
    path = work_dir(spark, "archive")
    write_archive(spark.createDataFrame(rows, "k bigint, url string, html string"), path, "k", "url", "html")
    assert read_records(spark, path).where("type = 'continuation'").count() > 3
    files = spark.read.text(path)  # revisits name their response by address and date
    assert files.where("value = 'WARC-Refers-To-Target-URI: http://a/%20b%0D%0A'").count() == 1
    assert files.where("value = 'WARC-Refers-To-Date: 1970-01-01T00:00:00Z'").count() == 3
    got = sorted((int(r["key"]), r["type"], r["refers_to"], r["n_bytes"], r["digest"], r["payload"], r["complete"]) for r in read_archive(spark, path).collect())
    first = {5: "1", 7: "6"}
    expected = [(k, "revisit" if k in first else "response", first.get(k), len(p := (html or "").encode()), hashlib.sha256(p).hexdigest(),
                 None if k in first else p, True) for k, _, html in rows]
    assert [tuple(map(str, g)) for g in got] == [tuple(map(str, e)) for e in expected]


@pytest.mark.parametrize("payload", [b"", b"a", b"\r\n0\r\n" * 5000])
def test_chunked_framing(payload):
    assert unchunked(chunked(payload)) == payload


def test_nearest_vectors(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(1500, 16)) * random.uniform(0.5, 2, size=(1500, 1))
    vectors[200:500] = vectors[200]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5020, []), (5040, [0.0] * 16), (5060, [float("nan")] * 16), (5080, [None] * 16), (5100, [1.0]), (None, [1.0] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").repartition(3)
    got: dict[int, list] = {}
    for r in nearest_vectors(frame, frame["vec_id"] % 20 == 0, k=10).orderBy("query", "rank").collect():
        got.setdefault(r["query"], []).append((r["neighbour"], r["score"]))
    hits = 0
    for q in range(0, 1500, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        near = np.lexsort((np.arange(1500), -scores))[:10].tolist()
        hits += len(set(near) & {n for n, _ in got[q]})
        assert len(got[q]) == 10 and all(score == scores[n] for n, score in got[q])
    assert len(got) == 75 and hits >= 0.9 * 750


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id bigint, embedding array<float>")
    asked = nearest_vectors(frame, frame["vec_id"] == 0)
    assert [tuple(r) for r in asked.collect()] == [(0, 1, 1, 0.5), (0, 2, 2, 0.5)]
    assert nearest_vectors(frame.limit(0), frame["vec_id"] == 0).count() == 0


@pytest.mark.parametrize("part", ["<a ", '<a "', "<!", "<div>x", "</p></x>", '<a "x>" ', "<script", "< ", "<b><hr>"])
def test_broken_pages_are_read_in_proportion_to_their_length(part):
    """Tags without an end, open quotes and deep nesting: eight times the page may take some eight times as long, not 64 times."""
    def seconds(n):
        page, times = "<p><div>" + part * n, []
        for _ in range(3):
            began = time.perf_counter()
            read = read_page(page)
            page_text(read, {path for path, _, _ in _branches(read)})
            times.append(time.perf_counter() - began)
        return min(times)
    assert seconds(40_000) < 24 * seconds(5_000) + 0.05


def test_style_tree_equals_a_walk_over_all_pages(spark):
    """Entropies of every branch from nested dictionaries, on pages without telling names."""
    random = np.random.default_rng(2)
    box = "<div class=x1><ul><li>Home<li>News</ul></div>"
    pages = [(f"http://{h}.example/{i}", f"{box}<div class=x2>" + "".join(f"<p>{random.integers(9999)}</p>" if random.random() < 0.7 else "<table><tr><td>7</td></tr></table>" for _ in range(3)) +
              f"</div><section><div>{i % 2}</div></section>") for h in "ab" for i in range(12)]
    seen: dict = {}
    for url, html in dict.fromkeys(pages):
        for path, presentation, content in _branches(read_page(html)):
            for counts, form in zip(seen.setdefault((url[7], path), (Counter(), Counter())), (presentation, content), strict=True):
                counts[form] += 1
    def entropy(counts):
        shares = np.array(list(counts.values())) / sum(counts.values())
        return float(-(shares * np.log(shares)).sum() / np.log(sum(counts.values())))
    frame = spark.createDataFrame(pages + pages[:3], "url string, html string")
    got = {(r["host"][0], r["path"]): (r["pages"], r["presentation"], r["content"]) for r in style_tree(frame).collect()}
    assert got.keys() == seen.keys()
    for key, (presentation, content) in seen.items():
        assert got[key] == pytest.approx((12, entropy(presentation), entropy(content)))
    texts = {r["url"]: r["text"] for r in extract_main_text(frame).collect()}
    assert all("Home" not in t and t for t in texts.values())
