"""Tests for frequency-based template detection and browser-like HTML parsing. All pages are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellmeter.llm.html_outline import Outline
from cellmeter.llm.site_templates import extract_main_text
from tests.llm.corpora import prose, collect_tuples

MAIN_TEXT_CASES = {
    "": "",
    "plain &amp; simple&nbsp;&#x41;&#66; &copy &bogus; 1 < 2": "plain & simple AB © &bogus; 1 < 2",
    "<title>T</title><style>p{}</style><p>a<script>var t='</p>'</script>b<!-- <p>no -->": "ab",
    "<P><b>one\n\t<i>t</i>wo<br><p>three</div></span><ul><li>x<li>y</ul>z": "one two\nthree\nx\ny\nz",
    "<header>h</header><nav>n</nav><p>text<aside>s</aside><form><p>f</form><footer>f": "text",
    "<div class='adSlot'>a</div><div id='cookie-notice'>c</div><div class='shadow load'>text</div>": "text",
    "<p hidden>a</p><p>b<span style='display: none'>c<span>d</span>e</span>f<button>g</button>": "bf",
    "<p>teaser<article><header><h1>Title</h1></header><p><a href=x>link</a><footer>f</footer></article>": "Title\nlink",
    "<main><p>text<section id=comments><article>reply</article></section></main><p>legal": "text",
    "<form><div class='sidebar-layout'><article><h1>Title</h1></article></div></form>": "Title",
    "<div class=has-sidebar><div><a href=a>A</a> | <a href=b>B</a></div><p>see <a href=c>C</a></div>": "see C",
    "<table><tr><td class=menu>m<td>one<tr><td>two</table>": "one\ntwo",
    "<![bogus]><?xml?><p title='a>b'>text</p>": "text",
    "<p class=ad>buy<br>now</p><p>a<br>b</p>c": "a\nb\nc",
    "<p>intro<h1>Title</h1><div class=entry-content><p>most of the page</div><p>outro": "Title\nmost of the page",
    "<div class=content>teaser</div><p>the text is elsewhere": "teaser\nthe text is elsewhere",
    "<form><div id=content><h1>Title</h1>text</div></form>": "Title\ntext",
    "a&#" + "1" * 5000 + ";b": "a\ufffdb",
    "<div>" * 20_000 + "deep": "deep",
}


def create_pages_df(spark, rows):
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    return pages_df.withColumns(
        dict.fromkeys(("host", "text", "blocks", "template", "version"), F.lit("own"))
    )


def make_page_html(article):
    """Wrap an article in boilerplate that cannot be identified from its markup alone."""
    return f"<div id=x{len(article)}><p>Welcome<p>Read us daily</div><div>{article}</div><div>All rights reserved</div>"


@pytest.mark.parametrize("html", MAIN_TEXT_CASES, ids=range(len(MAIN_TEXT_CASES)))
def test_identifies_content_blocks_from_markup(html):
    outline = Outline(html)
    content_blocks = [
        block
        for block, is_content in zip(
            outline.blocks, outline.marked_as_content(), strict=True
        )
        if is_content
    ]
    assert "\n".join(content_blocks) == MAIN_TEXT_CASES[html]


@pytest.mark.parametrize("use_markup", [True, False])
def test_removes_only_blocks_repeated_on_most_pages_of_a_host(spark, use_markup):
    articles = [
        prose(page_id, 10) + "<p>A saying" * (page_id < 5) for page_id in range(10)
    ]
    urls = [
        "https://News.example:8080/a",
        "http://user@news.example?b",
        "news.example/c",
    ]
    rows = [
        (page_id, urls[page_id % 3], make_page_html(article))
        for page_id, article in enumerate(articles)
    ]
    pages_df = create_pages_df(
        spark, [*rows, (10, "https://other.example/", make_page_html("Alone"))]
    )
    expected = [
        (page_id, article.replace("<p>", "\n"), 3)
        for page_id, article in enumerate(articles)
    ]
    actual = collect_tuples(
        extract_main_text(pages_df, use_markup=use_markup),
        "page_id",
        "text",
        "template_blocks",
    )
    assert sorted(actual) == [
        *expected,
        (10, "Welcome\nRead us daily\nAlone\nAll rights reserved", 0),
    ]


def test_removes_rotating_boilerplate_without_markup_hints(spark):
    rows = [
        (
            i,
            "http://a.example",
            f"<div>Offer {i % 10}</div><p>{prose(i)}<p>Motto {i % 3}",
        )
        for i in range(40)
    ]
    actual = collect_tuples(
        extract_main_text(create_pages_df(spark, rows)), "page_id", "text"
    )
    assert sorted(actual) == [(i, f"{prose(i)}\nMotto {i % 3}") for i in range(40)]


def test_handles_mirrored_pages_duplicate_rows_nulls_and_long_pages(spark):
    lines = [f"line {number}" for number in range(60_000)]
    cases = [
        (i, "http://a.example", f"<div class=ad>{i}</div><p>Mirrored", "Mirrored")
        for i in range(6)
    ]
    cases += [
        (None, None, f"<p>Hostless<p>{number}", f"Hostless\n{number}")
        for number in range(6)
    ]
    cases += [(7, "http://b.example", "<p>Same row", "Same row")] * 6
    cases += [
        (8, "", None, ""),
        (9, "not a url %", "<p>".join(lines), "\n".join(lines)),
    ]
    actual = collect_tuples(
        extract_main_text(create_pages_df(spark, [case[:3] for case in cases])),
        "page_id",
        "url",
        "text",
    )
    assert Counter(actual) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_handles_empty_input(spark):
    assert extract_main_text(create_pages_df(spark, [])).isEmpty()
