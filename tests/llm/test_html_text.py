import pytest

from ledgerlake.llm import html_text

LONG = "This paragraph of the article says something at length, as the texts of articles do."
PAGES = {
    "article between boilerplate": (
        f"<html><head><title>No</title><script>var t='</p>';</script></head><body><nav><a href=/>Menu</a></nav><div class='ad'>Buy &amp; save</div>"
        f"<article><h1>A &lt;title&gt;</h1><p>{LONG}<p>Short.<p><b>Bold</b>ly\n  said</article><footer>&copy; us</footer>",
        f"A <title> {LONG} Short. Boldly said"),
    "divisions without an article": (
        f"<body><div id=header><a href=/a>Home</a> <a href=/b>About us and them</a></div><div class='content'><p>{LONG}</p><p>Yes.</p></div>"
        f"<div class='sidebar'><p>{LONG}</p></div><div id='comments'><p>{LONG}</p></div><form>Send {LONG}</form></body>",
        f"{LONG} Yes."),
    "links only beside the text": (
        f"<body><div><ul>{'<li><a href=x>Some other page of ours</a>' * 8}</ul></div><div><p>{LONG}</p><p>{LONG}</p></div></body>", f"{LONG} {LONG}"),
    "line breaks and cells": (f"<p>{LONG}<br>Next<hr>Last&nbsp;&#233;", f"{LONG} Next Last é"),
    "cut off": (f"<article><p>{LONG}<p>And then <a hre", f"{LONG} And then"),
    "plain text": ("just words", "just words"),
    "menu beside several divisions": (
        f"<div><div>{'<p><a href=x>Some other page</a>' * 4}</div><div><p>{LONG}</div><div><a href=y>Source</a></div><div><p>{LONG}</div></div>",
        f"{LONG} Source {LONG}"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, want = PAGES[name]
    assert html_text.main_text(page) == want


@pytest.mark.parametrize("page, want", [
    (f"<div class='page with-sidebar'><p>{LONG}</p></div>", LONG),
    (f"<div class='no-banner main'><p>{LONG}</p></div>", LONG),
    (f"<article><h2 id='social-life'>Social life</h2><p>{LONG}</p><h2 id='search-for-work'>Search</h2><p>{LONG}</p></article>", f"Social life {LONG} Search {LONG}"),
    (f"<article><section id='legal-history'><p>{LONG}</p></section></article>", LONG),
    (f"<article><p>{LONG}</p><figure><img src=x><figcaption>A caption</figcaption></figure></article>", f"{LONG} A caption"),
    (f"<article><p>{LONG} <span class='ad'>Buy</span><a class='advert' href=x>Now</a><span hidden>not seen</span> end.</p></article>", f"{LONG} end."),
    (f"<article><p>{LONG}</p><pre><span class='comment'># why</span> x = 1</pre></article>", f"{LONG} # why x = 1"),
    (f"<article><p>{LONG}</p><ol class='comment-list'><li>{LONG}</ol><div class='site-footer'>Us</div><div role='search'>Find</div></article>", LONG),
])
def test_names_drop_only_the_parts_they_name(page, want):
    assert html_text.main_text(f"<body><nav>Menu</nav>{page}</body>") == want


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main><div>{}</div></main>", "<div>{}</div>", "{}"])
def test_long_and_short_parts_of_an_article_stay(around):
    menu, foot = "<nav><a href=/>Menu</a></nav>", "<footer>Us</footer>"
    long = "word " * 20_000
    sections = [f"{i} " + "text " * 60 for i in range(50)]
    page = menu + around.format(f"<p>{long}</p>" + "".join(f"<section><p>{s}</p></section>" for s in sections)) + foot
    assert html_text.main_text(page).split() == (long + " ".join(sections)).split()
    paragraphs, cells = [f"{i} " + "text " * 100 for i in range(10)], [f"c{i}" for i in range(40)]
    table = "<table>" + "".join(f"<tr><td>{a}<td><a href=x>{b}</a></tr>" for a, b in zip(cells[::2], cells[1::2])) + "</table>"
    page = menu + around.format("".join(f"<p>{p}</p>" for p in paragraphs) + table) + foot
    assert html_text.main_text(page).split() == " ".join(paragraphs + cells).split()


def test_odd_pages(spark):
    rows = [(1, None, 1), (1, "", 2), (None, "<p></p><!-- <p>no</p> -->", 3), (2, "<p>" + "word " * 50_000, 4), (3, "</p></div><b>x</i>", 5), (3, "<" * 3000, 6)]
    pages = spark.createDataFrame(rows, "page_id long, html string, text int")
    got = [r.text for r in html_text.extract(pages).collect()]
    assert got[:3] == ["", "", ""] and got[3] == " ".join(["word"] * 50_000) and got[4] == "x"
    assert html_text.extract(pages.limit(0)).count() == 0
