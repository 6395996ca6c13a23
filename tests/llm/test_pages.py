"""Articles out of small pages made up for the test."""

from __future__ import annotations

from vigil.llm.pages import extracted

PAGE = """<!DOCTYPE html><html><head><title>T {0}</title><script>var a="</p><article>";</script></head><body>
<nav><ul><li><a href=/>Home {0}</a></ul></nav><div class="top ad">Buy {0}!</div><div class="text"><header><h1>Title&nbsp;{0}</h1></header>
<p>First &amp; <b>best</b><br>line {0}<p>Second
 line &lt;{0}&gt;<ul><li>one<li>two</ul>{1}<div id="comments"><p>I disagree {0}</div></div><form><p>Search</form><!-- {0} --><footer>&copy; {0}</footer></body></html>"""


def test_articles(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(i, "<p>more words" * i)) for i in range(6)]
    rows += [(10, "http://b.example", "<p>just <i>text</i> &amp; more"), (11, None, None), (12, "x", ""), (13, "http://a.example:80/z", "plain < text"), (10, "http://b.example", "<div><div>deep")]
    got = {(r.page_id, r.url): r.text for r in extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(6):
        blocks = ["First & best line " + str(i), f"Second line <{i}>", "one", "two", *["more words"] * i]
        text = got[i, f"https://a.example/{i}"]
        assert text.split("\n\n")[-len(blocks):] == blocks and "disagree" not in text and "Buy" not in text, text
    assert got[11, None] == "" and got[12, "x"] == "" and got[13, "http://a.example:80/z"] == "plain < text"


def test_titles_and_leads_in_elements_of_their_own(spark):
    page = """<html><body><div class="x1"><a href=/{0}>Elsewhere {0}</a></div><article><header><h1><a href="#">Title {0}</a></h1></header>
<div class="lead">Lead {0}</div><div class="entry"><p>Long text {0} of the article<p>and more of it {0}</div><section>Short end {0}</section></article></body></html>"""
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(5)]
    got = {r.page_id: r.text for r in extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\n\nLead {i}\n\nLong text {i} of the article\n\nand more of it {i}\n\nShort end {i}" for i in range(5)}


def test_repeated_text_goes_and_wrappers_stay(spark):
    page = """<html><body><div class="layout has-sidebar"><div class="sidebar"><p>Teaser {0}</div><div class="entry"><p>Read us daily
<h1>Title {0}</h1><p>Text {0} of the article</div></div><div class="x2">All rights reserved by the mill and its many owners</div></body></html>"""
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(12)]
    got = {r.page_id: r.text for r in extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i}\n\nText {i} of the article" for i in range(12)}


def texts_of(spark, pages):
    rows = [(i, f"https://a.example/{i}", html) for i, html in enumerate(pages)]
    return [r.text for r in extracted(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_words_inside_a_block_stay(spark):
    page = """<html><head><title>T</title><body><article><pre>run() <span class="token comment"># keep me</span></pre>
<p>First, <span class="notice">second</span> and <a class="share" href="/x">this link</a>.<p>One sen<script>track("<p>")</script>tence<noscript><p>off</p></noscript> stays whole.</article></body></html>"""
    assert texts_of(spark, [page]) == ["run() # keep me\n\nFirst, second and this link.\n\nOne sentence stays whole."]


def test_templates_of_few_pages(spark):
    page = "<html><body><div class=x1><p>Text {0} of the article, which is long enough</div><div class=x2><p>All rights reserved</div></body></html>"
    for n in (2, 3, 9, 10):
        assert texts_of(spark, [page.format(i) for i in range(n)]) == [f"Text {i} of the article, which is long enough" for i in range(n)]


def test_copies_of_an_article_are_no_template(spark):
    page = "<html><body><div><p>A long text that both of the pages have<p>and more of it<p>Seen {0} times</div></body></html>"
    assert texts_of(spark, [page.format(i) for i in range(2)]) == [f"A long text that both of the pages have\n\nand more of it\n\nSeen {i} times" for i in range(2)]


def test_footers_longer_than_the_article(spark):
    page = "<html><body><div class=ad>Buy the best flour there is</div><article><p>{}</article><footer class=f>Owned by the mill and its many heirs</footer></body></html>"
    assert texts_of(spark, [page.format("Short")]) == ["Short"]


def test_no_pages(spark):
    assert texts_of(spark, []) == []
