"""Main-text extraction: made-up pages in several layouts, cuts against all labellings, odd and long markup."""

from __future__ import annotations

import itertools
import random
import time

import pytest

from tessera.llm.page_text import extract_pages, main_text, minimum_cut

LONG = "The river rose by two metres during the night, and the lower streets of the town were closed until noon."
OTHER = "Volunteers carried sandbags from the old mill to the bridge, where the current was strongest."
ARTICLE = f"<h1>Flood in the valley</h1><p>{LONG}</p><p>So it goes.</p><p>{OTHER}</p>"
TEXT = f"Flood in the valley {LONG} So it goes. {OTHER}"
NAV = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/s'>Sport</a></li></ul>"

# Invented pages; each surrounds the same article with other boilerplate.
LAYOUTS = {
    "semantic": f"<header><a href='/'>Daily Post</a> Your paper since 1901.</header><nav>{NAV}</nav><main><article>{ARTICLE}</article></main>"
                "<aside><h2>Most read</h2><p>Ten ways to cook an egg without a pan, a pot or a stove at home.</p></aside><footer><p>All rights reserved.</p></footer>",
    "named divs": f"<div id='page-header'>Daily Post</div><div class='mainMenu'>{NAV}</div><div class='post-content'>{ARTICLE}</div>"
                  f"<div class='sidebar'><p>{OTHER}</p></div><div id='footer'>Imprint and contact</div>",
    "plain divs": f"<div>{NAV}</div><div>{ARTICLE}</div><div>&copy; 2020 Daily Post</div>",
    "comments": f"<article>{ARTICLE}<section class='comments'><h3>2 comments</h3><article class='comment'><p>{LONG} I saw it myself.</p></article>"
                f"<div><p>{OTHER}</p></div></section></article>",
    "notice and form": f"<div class='cookie-notice'><p>We and our partners use cookies to store information on your device, as our policy explains.</p></div>"
                       f"<article>{ARTICLE}</article><form action='/join'><p>Get our newsletter.</p><label>Email</label><input name='e'><button>Join now</button></form>",
    "advert inside": f"<article><h1>Flood in the valley</h1><p>{LONG}</p><div class='ad'><p>{OTHER} Buy now.</p></div><p>So it goes.</p><p>{OTHER}</p></article>",
    "page in a form": f"<form id='aspnetForm'><div class='main'>{ARTICLE}</div></form>",
    "class on body": f"<body class='has-sidebar comments-open'><div class='content no-ads'>{ARTICLE}</div></body>",
    "unclosed": f"<html><head><title>Flood</title><body><nav>{NAV}</nav><article><h1>Flood in the valley<p><b>{LONG}<p>So it<br>goes.<p>{OTHER}</article><footer>Bye",
    "scripts": f"<script>var a = '</p><p>{LONG}';</script><style>p {{}}</style><!-- <p>{LONG}</p> --><noscript>Turn on scripts.</noscript><article>{ARTICLE}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_only_the_article_is_left(layout):
    assert main_text(LAYOUTS[layout]) == TEXT


def test_references_and_white_space():
    assert main_text("<article><p> a &lt;b&gt; &amp;amp; caf&eacute;\n\t&#228;&nbsp;<i>x</i>y </p><p>z&#0;</p></article>") == "a <b> &amp; café ä xy z�"


def test_pages_without_text():
    for page in (None, "", " \n", "<article></article>", "<nav>Home</nav>", "<!-- open", "<p", "<"):
        assert main_text(page) in ("", "<")


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(5)
    for _ in range(1000):
        n = rng.randint(1, 8)
        scores = [rng.randint(-6, 6) for _ in range(n)]
        ties = [(rng.randrange(n), rng.randrange(n), rng.randint(0, 5)) for _ in range(rng.randint(0, 14))]

        def cost(labels):
            against = sum(abs(s) for s, kept in zip(scores, labels) if (s > 0) != kept)
            return against + sum(c for a, b, c in ties if labels[a] != labels[b]), -sum(labels)

        assert cost(minimum_cut(scores, ties)) == min(map(cost, itertools.product([False, True], repeat=n)))


@pytest.mark.parametrize("part", ["<!--", "<a ", "<![", "&", "<a title=\"", "</", "<div>", "a < b ", "<script>", "<p>Of.", "&#" + "9" * 50])
def test_time_grows_with_the_page(part):
    start = time.perf_counter()
    main_text(part * 100_000)
    assert time.perf_counter() - start < 20


def test_rows_and_columns(spark):
    rows = [(1, None, "x"), (2, f"<article>{ARTICLE}</article>", "y"), (2, f"<article>{ARTICLE}</article>", "y"), (None, "", None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = extract_pages(pages, columns=["page_id", "text"]).collect()
    assert sorted(map(tuple, found), key=str) == [(1, ""), (2, TEXT), (2, TEXT), (None, "")]
    assert extract_pages(pages.limit(0)).columns == ["page_id", "html", "text"]
    assert extract_pages(pages.limit(0)).count() == 0
