"""Main text of made-up pages."""

from __future__ import annotations

import pytest

from loglens.llm.html_text import blocks, extract, main_text

PAGE = """<!DOCTYPE html><html><head><title>T &amp; x</title><style>p{{}}</style><script>var a="</p><p>no";</script></head>
<body class="page ad-free"><header><h2>Site</h2></header><nav><ul><li>Home<li>News</ul></nav><!-- <p>no</p> -->
<div class="cookie-notice">We use cookies, and more, and more, and more.</div>
<div class="post-{n}"><article><header><h1>Title&nbsp;{n}</h1></header><p>One &lt;b&gt;  <b>bold</b>
text<br>after<p>Two &amp;amp; &#233;</p><div class="advert"><p>Buy, buy, buy</p></div><aside>More</aside>
<ul><li>first<li>second</ul><form><p>Name</p><input name=x></form></article>
<section id="comments"><p>Reader one says a lot, a very long comment, longer than all of the article itself, yes, indeed.
</p></section></div><div class="sidebar"><p>Side</p></div><footer>&copy; 2026</footer></body></html>"""
TEXT = "Title {n}\n\nOne <b> bold text after\n\nTwo &amp; é\n\nfirst\n\nsecond"


def test_article_without_the_rest(spark):
    rows = [(i, f"http://www.Example.com/{i}", PAGE.format(n=i), "x") for i in range(20)]
    rows += [(20, None, None, None), (21, "nonsense", "", "x"), (22, "http://b.example.org", "just text", "x"),
             (23, "http://www.example.com/cut", PAGE.format(n=7)[:PAGE.index("Two") + 3], "x"), (0, *rows[0][1:])]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert len(found) == len(rows)
    texts = {r.row.page_id: r.text for r in found}
    assert all(texts[i] == TEXT.format(n=i) for i in range(20))
    assert (texts[20], texts[21], texts[22]) == ("", "", "just text")
    assert texts[23].startswith("Title 7\n\nOne <b> bold")


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "div class=no-sidebar", "div id=sidebarRight",
                                     "div class='nav-left'", "form id=page"])
def test_wrappers_named_after_a_part_keep_their_article(wrapper):
    page = (f"<body><{wrapper}><article><h1>Title</h1><p>A first long paragraph.</p><p>And a second one.</p></article>"
            "<div class=sidebar><p>Aside</p></div><div id=comments><p>" + "A reader's words. " * 20 +
            f"</p></div></{wrapper.split()[0]}></body>")
    assert extract(page, None) == "Title\n\nA first long paragraph.\n\nAnd a second one."


def test_a_notice_stays_out_of_text_without_paragraphs():
    page = "<div class=notice><p>We use cookies.</p></div><div>A text of its own<br>on several lines.</div>"
    assert extract(page, None) == "A text of its own on several lines."


def test_headline_and_lead_before_the_text():
    text = "<p>" + "Many words, one after another. " * 9 + "</p>"
    page = (f"<body><div class=top><p>Site</p></div><div class=post><div class=head><h1>Title</h1></div>"
            f"<div class=lead><p>Lead</p></div><div class=text>{text}{text}</div><div class=more><p>More</p></div></div>")
    assert extract(page, None).split("\n\n")[:2] == ["Title", "Lead"]
    assert "Site" not in extract(page, None) and "More" not in extract(page, None)


@pytest.mark.parametrize("section", ["div class=social-policy", "section id=alert-levels", "div class='search-results'",
                                     "div class='related-work'", "div id=menuPrices"])
def test_sections_about_a_part_of_pages_stay(section):
    page = (f"<article><h1>Title</h1><p>First, a paragraph.</p><{section}><p>Second.</p></{section.split()[0]}>"
            "<div class='social-share-buttons'><p>Share</p></div><div class=newsletter-box>Sign up</div>"
            "<div class='advert-homepage'>Buy</div><p>Third.</p></article>")
    assert extract(page, None) == "Title\n\nFirst, a paragraph.\n\nSecond.\n\nThird."


def test_a_teaser_in_the_hosts_container_is_not_the_text():
    text = "<p>" + "Many words, one after another. " * 9 + "</p>"
    page = f"<body><div class=story><h1>Title</h1>{text}{text}</div><article><p>Teaser.</p></article></body>"
    assert extract(page, "body./article.").startswith("Title\n\nMany words")
    short = f"<body><div class=other>{text}</div><article><p>{'An article of its own. ' * 6}</p></article></body>"
    assert extract(short, "body./article.").startswith("An article of its own.")


def test_unclosed_and_odd_markup():
    assert [t for _, t in blocks("<p>a<p>b < c</p><p title='x>y'>d</p></div><td>e<td>f")] == ["a", "b < c", "d", "e", "f"]
    assert blocks("<script>never closed") == [] and blocks("<p") == []


def test_empty_table(spark):
    assert main_text(spark.createDataFrame([], "url string, html string")).count() == 0
