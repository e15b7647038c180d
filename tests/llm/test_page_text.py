"""Main text of pages: by markup, and by comparison within a host. All pages are made up for the test."""

import re

import numpy as np

from compare import data_dir
from toolpath.llm import page_text
from toolpath.llm.page_text import main_text, page_blocks, page_texts, repeated_words

SCHEMA = "page_id long, url string, html string, text string, host string"


def test_given_pages(spark):
    """Every given page has one plain article element, which a pattern can cut out."""
    from html import unescape

    root = data_dir("sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{root}/pages.parquet").collect()}
    rows = page_texts(spark, root).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*?)(</article>|\Z)", pages[r.page_id], re.S)[1]
        pieces = [" ".join(unescape(re.sub(r"<[^>]*>", "", p)).split()) for p in re.split(r"</?(?:p|h1)>", article)]
        assert r.text == "\n".join(p for p in pieces if p)
        assert r.n_chars == len(r.text)


def test_markup_decides():
    page = """<header>Site</header><div id="cookie-notice">Accept</div><main><article><header><h1>Title</h1></header>
      <p class="lead">One &amp; <b>two</b><br>three<p>Four<div class="ad">Buy</div><ul><li>a<li>b</ul>
      <form>Search</form><section class="comments"><p>Nice!</p></section><script>x("</p>")</script>
      Tail &lt;end&gt;</article></main><aside>More</aside><footer>&copy;</footer><a hre"""
    assert page_blocks(page) == (True, ["Title", "One & two three", "Four", "a", "b", "Tail <end>"])
    assert page_blocks("just text") == (False, ["just text"])
    assert page_blocks("<main></main>") == (False, [])


def test_wrappers_around_the_page():
    inner = """<a>Skip</a><div class="menu">Home</div><article><h1>Title</h1><p>Body text<div class="share">Post it</div></article>
      <div class="comments"><article class="comment">Nice!</article></div>"""
    for start, end in (
        ('<div class="site no-sidebar">', "</div>"), ('<div id="has-sidebar">', "</div>"), ('<div class="sidebar page">', "</div>"),
        ('<form id="page" method="post">', "</form>"), ('<form role="form"><div class="related">', "</div></form>"),
    ):
        assert page_blocks(f"<body>{start}{inner}{end}</body>") == (True, ["Title", "Body text"])
        plain = page_blocks(f'<body>{start}<p>Body text</p><nav>Home</nav>{end}</body>')
        assert plain == (False, [] if "related" in start else ["Body text"])
    cards = '<div class="related"><article>Other</article></div>'
    assert page_blocks(f"<article>Long read</article>{cards * 9}") == (True, ["Long read"])
    assert page_blocks(f"<p>Long read</p>{cards}<form>Name</form>") == (False, ["Long read"])
    assert page_blocks("<nav><form><article>Other</article></form></nav>") == (False, [])


def test_content_names_inside_an_article():
    page = """<article><h2 id="market-share">Market share</h2><p>Grew.<h2 id="navigation">Navigation</h2><p>By stars.
      <section id="related-work"><h3 class="comments">Related work</h3><p>None.</section><section id="menu"><p>Soup.</section>
      <div class="share-buttons">Post it</div><ul class="nav"><li>Up</ul><div id="comments">Nice!</div><div class="post social-links-2">X</div></article>"""
    assert page_blocks(page) == (True, ["Market share", "Grew.", "Navigation", "By stars.", "Related work", "None.", "Soup."])


def test_a_teaser_beside_a_long_text():
    post = " ".join(f"word{i}" for i in range(60))
    page = f"<nav>Home</nav><h1>Title</h1><p>{post}</p><article><h2>Next week</h2><p>Another story</p></article>"
    assert page_blocks(page) == (False, ["Title", post, "Next week", "Another story"])
    short = f"<p>A line of the unmarked rest</p><article>{post}</article>" + "<p>Related story</p>" * 50
    assert page_blocks(short) == (True, [post])


def test_very_long_texts(spark):
    words = "long " * 400_000
    pages = spark.createDataFrame([(1, None, f"<article>{words}</article>"), (2, None, f"<p>{words}</p>")], "page_id long, url string, html string")
    assert {r.page_id: r.n_chars for r in main_text(pages).collect()} == {1: len(words) - 1, 2: len(words) - 1}


def test_deeply_nested_markup():
    assert page_blocks("<div>" * 50_000 + "<p>in" + "</b></div>" * 50_000 + "out") == (False, ["in", "out"])


def test_repeated_runs_against_brute_force():
    draw = np.random.default_rng(3)
    for _ in range(50):
        pages = [list(draw.integers(0, 2, draw.integers(1, 40))) for _ in range(5)]
        runs = {}
        for i, p in enumerate(pages):
            for k in range(len(p) - 7):
                runs.setdefault(tuple(p[k : k + 8]), set()).add(i)
        want = []
        for p in pages:
            hit = [False] * len(p)
            for k in range(len(p) - 7):
                if len(runs[tuple(p[k : k + 8])]) >= 3:
                    hit[k : k + 8] = [True] * 8
            want += hit
        got = repeated_words(np.concatenate(pages), np.repeat(np.arange(5), [len(p) for p in pages]))
        assert got.tolist() == want


def test_hosts_without_marked_articles(spark, monkeypatch):
    slogan = "The finest tools for every workshop in town since 1950"
    own = [" ".join(f"word{i}x{j}" for j in range(30)) for i in range(12)]
    html = [f"<p>{slogan}</p><p>{t}</p><div>{slogan}</div>" for t in own]
    rows = [(i, "http://shop.example.com/a", h, "", "") for i, h in enumerate(html)]
    rows += [(100 + i, "http://copy.example.com/", html[0], "", "") for i in range(5)]
    rows += [(200, None, None, "", ""), (201, "", "", "", ""), (None, None, "<p>alone", "", "")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(got[i] == t for i, t in enumerate(own))
    assert all(got[100 + i] == f"{slogan}\n{own[0]}\n{slogan}" for i in range(5))
    assert (got[200], got[201], got[None]) == ("", "", "alone")
    assert main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_boilerplate_on_few_pages_of_a_large_host(spark, monkeypatch):
    """A notice on 10 of 2000 pages goes, wherever these pages are, and equally if one task compares the host."""
    notice = "Orders placed before noon leave our warehouse on the same day"
    own = [" ".join(f"word{i}x{j}" for j in range(30)) for i in range(2000)]
    rows = [(i, "http://shop.example.com/", f"<p>{t}</p>" + f"<p>{notice}</p>" * (i % 200 == 7), "", "") for i, t in enumerate(own)]
    rows += [(3000 + i, "http://other.example.com/", f"<p>{notice}</p><p>{own[i]}</p>", "", "") for i in range(2)]
    pages = spark.createDataFrame(rows, SCHEMA)
    for limit in (200, 5000):
        monkeypatch.setattr(page_text, "SMALL_HOST", limit)
        got = {r.page_id: r.text for r in main_text(pages).collect()}
        assert got == dict(enumerate(own)) | {3000 + i: f"{notice}\n{own[i]}" for i in range(2)}


def test_copies_that_differ_in_a_line(spark, monkeypatch):
    """Copies keep their article and lose the notice that other pages of the host have too."""
    notice = "Orders placed before noon leave our warehouse on the same day"
    prose = lambda i, n: " ".join(f"word{i}x{j}" for j in range(n))
    lines = [["Seen 1 time", "Seen 20 times", "Seen 3 times", "Seen 3 times"],
             [f"This page was last changed by the editors on day {i} of May" for i in range(4)]]
    rows, want = [], {}
    for i in range(40):
        for k in range(4 if i < 2 else 1):
            own = [prose(i, 40), prose(-i - 1, 30), *([lines[i][k]] if i < 2 else [])]
            want[10 * i + k] = "\n".join(own)
            rows.append((10 * i + k, "http://shop.example.com/", "".join(f"<p>{t}</p>" for t in [*own, notice]), "", ""))
    rows += [(1000 + k, "http://copies.example.com/", f"<p>{prose(0, 40)}</p><p>{lines[0][k]}</p>", "", "") for k in range(3)]
    want |= {1000 + k: f"{prose(0, 40)}\n{lines[0][k]}" for k in range(3)}
    for limit in (200, 2):
        monkeypatch.setattr(page_text, "SMALL_HOST", limit)
        got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
        assert got == want


def test_passages_on_a_small_share_of_pages_stay(spark):
    """Three of 1000 articles may quote the same passage."""
    quote = "We hold that every workshop needs a window to the south"
    own = [" ".join(f"word{i}x{j}" for j in range(30)) for i in range(1000)]
    rows = [(i, "http://news.example.com/", f"<p>{t}</p>" + f"<p>{quote}</p>" * (i < 3), "", "") for i, t in enumerate(own)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: t + f"\n{quote}" * (i < 3) for i, t in enumerate(own)}


def test_notices_within_marked_articles(spark, monkeypatch):
    """A notice in most articles of a host goes; a passage that some of them quote stays, and so do copies."""
    notice = "Orders placed before noon leave our warehouse on the same day"
    quote = "We hold that every workshop needs a window to the south"
    own = [" ".join(f"word{i}x{j}" for j in range(30)) for i in range(40)]
    page = lambda i: f"<article><p>{own[i]}</p>" + f"<p>{notice}</p>" * (i % 4 > 0) + f"<p>{quote}</p>" * (i % 4 == 0) + "</article>"
    rows = [(i, "http://shop.example.com/", page(i), "", "") for i in range(40)]
    rows += [(100 + i, "http://copies.example.com/", page(0), "", "") for i in range(20)]
    want = {i: t + f"\n{quote}" * (i % 4 == 0) for i, t in enumerate(own)} | {100 + i: f"{own[0]}\n{quote}" for i in range(20)}
    for limit, words in ((200, 1 << 20), (5, 300)):
        monkeypatch.setattr(page_text, "SMALL_HOST", limit)
        monkeypatch.setattr(page_text, "PART_WORDS", words)
        assert {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()} == want


def test_malformed_addresses(spark):
    urls = ["http://two words.example/a b", "::", "", None, "http://[half", "http://fine.example/"]
    pages = spark.createDataFrame([(i, u, f"<p>Page {i} says this.</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r.page_id: (r.url, r.text) for r in main_text(pages).collect()}
    assert got == {i: (u, f"Page {i} says this.") for i, u in enumerate(urls)}
