"""Main texts of web pages made up for the test."""

import random

import pytest

from topicpulse.llm import html

SCHEMA = "page_id long, url string, html string, text string, blocks int, version string"
PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">A</a><li>B</ul></nav><div class="cookie-notice">We use cookies<p>OK?</div>
<main><h1>Il gol&nbsp;del   <i>secolo</i></h1><!-- <p>no</p> --><div id="ad-1">Buy</div><p><b>Primo &egrave;<br>qui &lt;b&gt;<p>Secondo<ul><li>uno<li>due</ul>
<form>Name<input name=n></form><section class="comments"><article>I disagree</article></section><p hidden>x</p>fine</main><aside>More</aside><footer>&copy; me</footer>"""


def texts(spark, rows):
    pages = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(3)
    return {r["page_id"]: r["text"] for r in html.main_texts(pages).collect()}


def test_markup_rules_out_everything_but_the_article():
    blocks = html.Blocks(PAGE).blocks
    assert [t for t, kind in blocks if kind == html.ARTICLE] == ["Il gol del secolo", "Primo è qui <b>", "Secondo", "uno", "due", "fine"]
    assert [t for t, kind in blocks if kind == html.OPEN] == []


def test_pages_of_one_host_lose_their_shared_lines(spark):
    """Pages without a marked article; the last of five is compared with its neighbour; other hosts are left alone."""
    page = lambda *lines: "".join(f"<div>{line}</div>" for line in lines)
    rows = [(i, f"https://A.example/{'ab'[i > 2]}/{i}?x", page("Menu", f"text {i}", "Login", "more", f"end {i}", "(c)")) for i in range(1, 6)]
    rows += [(7, "https://b.example/", page("Menu", "alone")), (8, None, page("Menu", "no address")), (9, "not a url", "<p>Menu")]
    got = texts(spark, rows)
    assert got == {**{i: f"text {i}\n\nend {i}" for i in range(1, 6)}, 7: "Menu\n\nalone", 8: "Menu\n\nno address", 9: "Menu"}


def test_copies_of_an_article_stay_whole(spark):
    got = texts(spark, [(i, f"https://a.example/{i}", f"<p>{i}</p><article><h1>Same</h1>text</article>") for i in range(4)])
    assert set(got.values()) == {"Same\n\ntext"}


def test_odd_pages(spark):
    """Null and empty pages, repeated rows, a page broken off within a tag, a very long one, no pages."""
    long = "parola " * 300_000
    rows = [(None, None, None), (1, "https://a.example/1", ""), (2, "https://a.example/2", "<p>a</p><p>b"), (2, "https://a.example/2", "<p>a</p><p>b"),
            (3, "https://c.example/3", "<p>a<div class=\"x"), (4, "https://d.example/", f"<article>{long}</article>")]
    assert texts(spark, rows) == {None: "", 1: "", 2: "a\n\nb", 3: "a", 4: long.strip()}
    assert texts(spark, []) == {}


@pytest.mark.parametrize("bits", [1, 40, 1 << 30])
def test_longest_common_subsequence(monkeypatch, bits):
    monkeypatch.setattr(html, "TABLE_BITS", bits)
    random.seed(2)
    for _ in range(300):
        a, b = ([random.choice("abcd") for _ in range(random.randint(0, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        i, j = html.shared_lines(a, b)
        assert [a[x] for x in i] == [b[x] for x in j] and i == sorted(set(i)) and j == sorted(set(j))
        assert len(i) == best[-1][-1]
