import re
import time
from html import unescape

import pytest

from retainwise.llm import html_text

AROUND = "<nav><ul><li><a href='/x'>Menu {i}</a></ul></nav>"


def texts(spark, pages):
    rows = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(pages)], "page_id int, url string, html string")
    return [r["text"] for r in sorted(html_text.extracted(rows).collect(), key=lambda r: r["page_id"])]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_articles_are_whole(spark, data_dir, name):
    """These pages have one article each, of headings and paragraphs, so a search for it tells their text."""
    got = {r["page_id"]: r["text"] for r in html_text.pages_text(spark, f"{data_dir}/{name}").collect()}
    for r in spark.read.parquet(f"{data_dir}/{name}/pages.parquet").collect():
        article = re.search("<article>(.*?)(</article>|$)", r["html"] or "", re.S)
        blocks = re.split(r"</?(?:p|h1)>", article[1]) if article else []
        blocks = [" ".join(unescape(re.sub("<[a-z/][^>]*>", " " if "<br>" in b else "", b)).split()) for b in blocks]
        assert got[r["page_id"]] == "\n\n".join(b for b in blocks if b)


def test_everything_around_the_article_goes(spark):
    page = (
        "<html><head><title>T</title></head><body class='nav-open'><header>Site</header>" + AROUND
        + "<div class='cookie-notice'>We use cookies</div><article><header><h1>Head &amp; line</h1></header>"
        "<p>First  <b>bold</b>word<p>Second &lt;p&gt; &eacute;<div class='ad_box'>Buy!</div><form>Name</form>"
        "<table><tr><td>a<td>b</table><pre>x\n  y</pre><script>var t='</p>';</script><!-- c --> tail 1 < 2</article>"
        "<section id=comments><article><p>Nice post</p></article></section><aside>More</aside><footer>(c)</footer></body></html>"
    )
    want = "Head & line\n\nFirst boldword\n\nSecond <p> é\n\na\n\nb\n\nx y\n\ntail 1 < 2"
    assert texts(spark, [("http://a.org/1", page), ("http://a.org/2", None), ("http://a.org/3", ""), (None, page)]) == [want, "", "", want]


def test_hosts_without_an_article_element(spark):
    page = "<div class=top>Daily News</div>" + AROUND + "<div><h2>Title {i}</h2><p>Story {i}</p>{more}</div><div>All rights reserved</div>"
    pages = [("http://b.org/%d" % i, page.format(i=i, more="<p>Extra %d</p>" % i * (i % 3))) for i in range(6)]
    got = texts(spark, pages)
    assert got[0] == "Title 0\n\nStory 0"
    assert got[5] == "Title 5\n\nStory 5\n\nExtra 5\n\nExtra 5"


def test_hosts_where_only_some_pages_have_an_article_element(spark):
    around = "<div class=top>Daily News</div>" + AROUND
    plain = [around + f"<div><h2>Title {i}</h2><p>Story {i}</p></div><div>All rights reserved</div>" for i in range(4)]
    article = around + "<article><h2>Title</h2><p>Story</p></article><div>All rights reserved</div>"
    for host in ("http://b.org/%d", None):
        got = texts(spark, [(host and host % i, page) for i, page in enumerate([article, *plain])])
        assert got == ["Title\n\nStory", *(f"Title {i}\n\nStory {i}" for i in range(4))]


def test_copies_of_a_page_keep_their_text(spark):
    page = "<nav>Menu</nav><div class=ad>Offer {i}</div><h2>Title</h2><p>Story</p><ul><li>Same<li>Same<li>Same</ul>"
    got = texts(spark, [("http://c.org/%d" % (i // 2), page.format(i=i)) for i in range(6)])
    assert got == ["Title\n\nStory\n\nSame\n\nSame\n\nSame"] * 6


def test_wrappers_have_optional_and_repeated_parts():
    pages = ["<h1>A</h1><p>x</p><p>y</p><ul><li>1</ul>", "<h1>A</h1><p>z</p>"]
    first, second = (html_text.wrapper_of(html_text.page_tree(p)) for p in pages)
    own, other = first[2][0][2][0][3], second[2][0][2][0][3]
    assert len({*own, *other}) == 2
    varied = ["p", "+", [["#", "1", None, []]]]
    want = ["html", "1", [["h1", "1", [["#", "1", "A", sorted(own + other)]]], varied, ["ul", "?", [["li", "1", [["#", "1", "1", own]]]]]]]
    assert html_text.joined(first, second) == want
    assert html_text.joined(second, first) == want


@pytest.mark.parametrize(
    "page, want",
    [
        ("<head><title>T</title><meta charset=utf-8><body><article><p>No end of head</article>", "No end of head"),
        ("<head><title>About <!-- and <script></title><article><p>No body</article>", "No body"),
        ("<article><p>a <svg class='x'/>b<p>c <svg><svg/><text>no</text><svg>no</svg>no</svg>d</article>", "a b\n\nc d"),
        ("<article><p>a <button>b<p>c <button>no</button>d<iframe src=x>e<iframe src=http://x/>no</iframe></article>", "a b\n\nc de"),
        ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x{=}1</annotation></math> holds, <math/>too</article>", "So x=1 holds, too"),
        ("<article><p>a<script>no</article>", "a"),
    ],
)
def test_elements_that_are_unclosed_or_close_themselves(page, want):
    tree = html_text.page_tree(page)
    assert html_text.main_text(tree, html_text.wrapper_of(tree)) == want


def test_empty_table_and_broken_markup(spark):
    rows = spark.createDataFrame([], "page_id int, url string, html string")
    assert html_text.extracted(rows).count() == 0
    broken = ["<p", "</p></div>x", "<div class=\"a>b<p>c", "<article><p>open", "<" * 3000, "<div>" * 3000 + "deep", "a<br>b"]
    got = texts(spark, [(f"http://{i}.org", p) for i, p in enumerate(broken)])
    assert got[1] == "x" and got[3] == "open" and got[6] == "a b"


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post category-social'>{text}</article>",
        "<div class='with-sidebar'><article>{text}</article><div class=sidebar>More</div></div>",
        "<form id=form1><main class=search><div class='related header'><article class='post-7 comments-open'>{text}</article></div></main></form>",
        "<div class='with-sidebar'><div>{text}</div><div class=sidebar>More</div></div>",
        "<main><div id='nav-and-content'>{text}</div><div class=share>Share</div></main>",
        "<div>" * 400 + "<article>{text}</article>",
    ],
)
def test_class_words_never_hide_the_main_part(page):
    text = "<div class='entry-header'><h1>Title</h1></div><p>A story of more than a few words.</p><p>Its end.</p>"
    around = "<nav>Home</nav>{}<section id=comments><article>" + "<p>I liked the story very much.</p>" * 9 + "</article></section>"
    tree = html_text.page_tree(around.format(page.format(text=text)))
    got = html_text.main_text(tree, html_text.wrapper_of(tree)).split("\n\n")
    # Outside an article, what is called a header counts as the site's.
    assert got == (["Title"] if "<article" in page or "<main" in page else []) + ["A story of more than a few words.", "Its end."]


def test_other_pages_decide_what_surrounds_a_text_without_an_element(spark):
    page = "<div>Weekly letter</div><div><p>Story {i}</p></div>"
    alone = texts(spark, [("http://d.org/1", page.format(i=1))])
    assert alone == ["Weekly letter\n\nStory 1"]
    assert texts(spark, [(f"http://d.org/{i}", page.format(i=i)) for i in range(4)]) == [f"Story {i}" for i in range(4)]
    other = [("http://d.org/9", "<div>Monthly letter</div><div><p>Story 9</p></div>")]
    assert texts(spark, [(f"http://d.org/{i}", page.format(i=i)) for i in range(4)] + other)[0] == "Weekly letter\n\nStory 0"


def test_pages_of_many_blocks_align_in_time():
    long = ["".join(f"<{'h2' if i % k else 'ul'}>{i}</{'h2' if i % k else 'ul'}><p>{i}</p>" for i in range(10_000)) for k in (3, 5)]
    start = time.process_time()
    trees = [html_text.page_tree(p) for p in long]
    wrapper = html_text.joined(*map(html_text.wrapper_of, trees))
    assert html_text.main_text(trees[0], wrapper).count("\n\n") == 19_999
    assert time.process_time() - start < 30


@pytest.mark.parametrize("n", [2, 400])
def test_long_pages_align_as_short_ones(spark, n):
    story = "<p>Story {i}</p><table><td>Row {i}</table>" * n
    pages = ["<dl><dd>{i}</dl><ol><li>{i}</ol>" * 8 * i + "<h4>Weekly letter</h4>" + story + "<pre>End {i}</pre>" * (i % 2) for i in range(4)]
    got = texts(spark, [(f"http://e.org/{i}", page.format(i=i)) for i, page in enumerate(pages)])
    assert got == ["\n\n".join([str(i)] * 16 * i + [f"Story {i}", f"Row {i}"] * n + [f"End {i}"] * (i % 2)) for i in range(4)]
