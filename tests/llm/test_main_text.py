"""Main texts of made-up pages."""

from __future__ import annotations

import random
import time

from storeledger.llm.main_text import main_text, main_texts

LONG = "This is the first paragraph of a made-up article, and it has a few more words than others."
ARTICLE = f"<h1>A title</h1><p>{LONG}<p>Short &amp; <b>plain</b>.<br>\n Next&nbsp;line</p><ul><li>One<li>Two</ul><blockquote>Quoted</blockquote>"
TEXT = f"A title\n\n{LONG}\n\nShort & plain. Next line\n\nOne\n\nTwo\n\nQuoted"
LINKS = '<ul><li><a href="/a">Home</a><li><a href="/b">News</a><li><a href="/c">All about us</a></ul>'


def test_everything_around_an_article_goes():
    around = [
        "<header><h1>The site</h1></header>", f"<nav>{LINKS}</nav>", f"<aside><p>{LONG}</p></aside>", "<footer>&copy; Some One</footer>",
        f'<div class="cookie-notice"><p>{LONG} {LONG}</p></div>', f'<div id="sidebar">{LONG}</div>', f'<div class="ad">{LONG}</div>',
        f"<form><p>{LONG}</p><input></form>", "<script>var t = '</p><p>text';</script>", "<style>p {}</style>", f"<!-- <p>{LONG}</p> -->",
        f'<section class="comments"><article><p>{LONG}</p></article></section>', f"<div hidden>{LONG}</div>",
    ]
    for part in around:
        for open_, close in (("<article>", "</article>"), ("<main>", "</main>"), ('<div class="text">', "</div>")):
            body = f"{open_}{ARTICLE}{close}"
            assert main_text(f"<html><head><title>A title</title></head><body>{part}{body}</body></html>") == TEXT, part
            assert main_text(f"<body>{body}{part}") == TEXT, part
            assert main_text(f'<body class="no-sidebar"><div>{body}{part}</div>') == TEXT, part


def test_parts_within_an_article_go():
    head = "<header><h1>A title</h1><p>By Some One</p></header>"
    body = f"<article>{head}{ARTICLE[16:]}<div class='share'>Share this</div>{LINKS}<article><p>A reader's view</p></article></article>"
    assert main_text(body) == TEXT


def test_density_tells_menus_from_text_without_names():
    assert main_text(f"<div>{LINKS}</div><div><div>{ARTICLE}</div><div>{LINKS}</div></div>") == TEXT


def test_odd_pages(spark):
    pages = [None, "", " ", "plain text", "<p>1 < 2 &am", "<article></article>", "<p>a<![if x]>b</p>", f"<article><p>{'word ' * 200000}</p></article>"]
    rows = [(k, "u", html, "x") for k, html in enumerate(pages)]
    found = {r.page_id: r for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    texts = ["", "", "", "plain text", "1 < 2 &am", "", "ab", ("word " * 200000).strip()]
    assert [found[k].text for k in range(len(pages))] == texts
    assert all(found[k].n_chars == len(t) for k, t in enumerate(texts))
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_broken_markup_takes_time_in_proportion():
    draw = random.Random(1)
    bits = ["<![foo[ x", "<!", "<!--", "-->", "<p", "<a href='x>", "</", "<script>", "</script>", "&#xD800;", "text ", "<div class=ad>", "</div>", "<article>", "<li>", "<?x ", "<", "\0", "<header>", ">"]
    for _ in range(3000):
        assert isinstance(main_text("".join(draw.choices(bits, k=draw.randint(1, 14)))), str)
    start = time.monotonic()
    for bit in ("<b>", "<div>", "</div>", "<a", "&", "<!--", "<a title='>", "<article>", "<script>"):
        main_text(bit * 50000)
    assert time.monotonic() - start < 60
