import time

import pytest

from userpulse.llm.html_extraction import extract_main_text, read_page

# Pages made up for these tests, in the manner of one site's template.
PAGE = (
    "<html><head><title>T{0}</title><script>var a='<p>no</p>';</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
    "<div class='x'><p>Welcome to our site</p><h1>Title {0}</h1><p>First &amp; <b>bold</b>\n  text {0}<br>goes on<p>Second {0}</div>"
    "<div class='comments'>me too {0}</div><footer>&copy; us</footer></body></html>"
)


def _texts(spark, rows):
    return {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}


def test_template_texts_are_left_out(spark):
    got = _texts(spark, [(i, f"http://a.example/{i}", PAGE.format(i), "old") for i in range(5)] + [(9, "https://b.example", PAGE.format(9), None)])
    assert all(got[i] == f"Title {i}\n\nFirst & bold text {i} goes on\n\nSecond {i}" for i in range(5))
    # One page tells nothing about its host's template.
    assert got[9].startswith("Welcome to our site\n\nTitle 9")


def test_article_is_preferred(spark):
    html = "<div>Around</div><article><header><h1>Head</h1></header><p>Body<p>More</article><div>After</div>"
    assert _texts(spark, [(1, None, html, None)]) == {1: "Head\n\nBody\n\nMore"}


@pytest.mark.parametrize(
    "html",
    [
        "<body class='has-sidebar search'><p>Text</body>",
        "<article class='post comments-open'><p>Text</article>",
        "<div class='post comments-open'><p>Text</div>",
        "<div class='elementor-widget'><div class='elementor-widget-container' data-id='4ad5'>Text</div></div>",
        "<article><h2 id='how-to-share'>Text</h2></article>",
        "<section id='related-work'><h2 id='search'>Text</h2></section>",
        "<article><pre><span class='hljs-comment'>Text</span></pre></article>",
        "<div><pre><span class='token comment'>Text</span></pre></div>",
        "<article><p><a class='popup'>Text</a></article>",
        "<article><div class='has-comments no-ads'>Text</div></article>",
    ],
)
def test_names_that_only_mention_an_aside(html):
    assert [words for _, words in read_page(html)[1]] == ["Text"]


@pytest.mark.parametrize(
    "attributes", ["class=ad", "class='box comment-list'", "id=comment-12", "id='cookie-banner'", "class='site-footer'", "class='post-comments'", "role=navigation", "class='header-top'", "class='reader-comments'", "class='user-comments'", "class=responses", "class=google-ad", "class='inline-advert'"]
)
def test_asides_are_left_out(attributes):
    assert [words for _, words in read_page(f"<div {attributes}><p>Aside</p></div><p>Text")[1]] == ["Text"]
    assert [words for _, words in read_page(f"<article><div {attributes}><p>Aside</p></div><p>Text</article>")[1]] == (["Aside", "Text"] if "header" in attributes else ["Text"])


@pytest.mark.parametrize("piece", ["<a ", "<div>", '<a x="', "<a '", "<!", "</b>", "<p></i>", "<div></b>", "<script "])
def test_malformed_pages_take_little_time(piece):
    began = time.process_time()
    read_page("<p>Text</p>" + piece * (500_000 // len(piece)))
    assert time.process_time() - began < 5


def test_quoted_values_may_hold_tags():
    assert [words for _, words in read_page("<p title='a > b' data-x = \"<i>\">One</p><p class=x>2 < 3</p>")[1]] == ["One", "2 < 3"]


def test_copies_keep_their_text(spark):
    rows = [(i, "http://c.example/", "<article><p>Same text</p></article>", None) for i in range(6)]
    assert set(_texts(spark, rows).values()) == {"Same text"}


# Versions of one article made up for these tests, which differ in one paragraph.
VERSION = "<h1>One title</h1><p>A first paragraph that all versions have.</p><blockquote>A second one that they have.</blockquote><p>Edited {0}</p>"
VERSION_TEXT = "One title\n\nA first paragraph that all versions have.\n\nA second one that they have.\n\nEdited {0}"


def test_versions_of_a_marked_article_keep_what_they_share(spark):
    rows = [(i, "http://d.example/", f"<p>Around</p><article>{VERSION.format(i)}</article>", None) for i in range(4)]
    assert _texts(spark, rows) == {i: VERSION_TEXT.format(i) for i in range(4)}


def test_versions_count_as_one_page(spark):
    html = "<html><body><div><p>Welcome</p>{0}</div></body></html>"
    versions = [(i, "http://e.example/", html.format(VERSION.format(i)), None) for i in range(6)]
    others = [(i, "http://e.example/", html.format(f"<h1>Title {i}</h1><p>Quite another text {i}</p>"), None) for i in range(6, 9)]
    want = {i: VERSION_TEXT.format(i) for i in range(6)} | {i: f"Title {i}\n\nQuite another text {i}" for i in range(6, 9)}
    assert _texts(spark, versions + others) == want
    # Alone they tell nothing about their host's template.
    assert _texts(spark, versions) == {i: "Welcome\n\n" + VERSION_TEXT.format(i) for i in range(6)}


def test_odd_pages(spark):
    pages = {1: None, 2: "", 3: "plain text", 4: "<p>cut &am", 5: "<!-- never closed <p>x", 6: "<p>a</i></div>b</p>c < d", 7: "<script>x", 8: "<span class=ad>buy</span>ok"}
    got = _texts(spark, [(i, "not a url", h, None) for i, h in pages.items()])
    assert {i: got[i] for i in (1, 2, 3, 4, 5, 7)} == {1: "", 2: "", 3: "plain text", 4: "cut &am", 5: "", 7: ""}
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_article_of_the_sample_pages(spark, data_root):
    import re
    from html import unescape

    for r in extract_main_text(spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").withColumnRenamed("url", "link").selectExpr("*", "link as url", "html as page")).collect():
        inner = re.search(r"<article>(.*?)(</article>|$)", r["page"], re.S)[1]
        assert r["text"].split() == unescape(re.sub(r"<[^>]*>", " ", inner)).split()
