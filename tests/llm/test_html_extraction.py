"""Tests for article extraction from synthetic HTML pages."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm.html_extraction import extract_main_text
from reeltally.llm.html_page import Page
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
MARKUP_FRAGMENTS = '< > </ <! <!-- <![ <? /> p div a script td class = " & &# x ; 9999999999 d800'.split()

BOILERPLATE_PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p {}</style><script>a = "</p><p>x"</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div id="cookieNotice">We use cookies.</div>
<main><article><header><h1>The  title</h1><span>By someone</span></header>
<p>One &amp; <b>t</b>wo&#33;<br>Three&nbsp;<a href="/x">four</a><p><i>Unclosed
<div class="ad">Buy</div><ul><li>First<li>Second</ul><!-- hidden --><p hidden>Secret</p>
<div><a href="/1">Share</a> | <a href="/2">Mail</a> | <a href="/3">Print</a></div>
<form><label>Your name</label><input></form><section class="comments"><article>Nice</article></section>
</article><aside>See also</aside></main><footer>Imprint</footer></body></html>"""

EXTRACTION_CASES = {
    BOILERPLATE_PAGE: "The title\n\nOne & two! Three four\n\nUnclosed\n\nFirst\n\nSecond",
    "<form><div class='sidebar-layout'><h1>Wrapped</h1><p>All in a form.</p></div></form>": "Wrapped\n\nAll in a form.",
    "<article><section><p>A short one.</section><section><p>A much, much, much longer one.</section></article>": (
        "A short one.\n\nA much, much, much longer one."
    ),
    "<table><tr><td>Left<td><p>The story is in a cell.<p>It goes on.<td>Right</table>": (
        "The story is in a cell.\n\nIt goes on."
    ),
    "<div>" * 5_000 + "Deep<script>x()</script>": "Deep",
    "<article>" + "<p>word " * 30_000: "\n\n".join(["word"] * 30_000),
    "Just 1 < 2 <![if x]></b></div>": "Just 1 < 2",
    "<nav>Menu</nav><article></article><footer>Imprint</footer>": "",
    "": "",
    None: "",
}


def run_extraction(spark, rows):
    pages = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, rows).coalesce(2), "text", "path", "site"
    )
    return extract_main_text(pages).drop("path")


def test_extracts_only_article_text_from_single_page(spark):
    rows = [
        (page_id, f"https://host{page_id}.test/", html)
        for page_id, html in enumerate(EXTRACTION_CASES)
    ]
    rows += [
        rows[0],
        (None, None, BOILERPLATE_PAGE),
        (50, "no scheme", BOILERPLATE_PAGE),
    ]
    assert_same_rows(
        run_extraction(spark, rows),
        [(page_id, url, EXTRACTION_CASES[html]) for page_id, url, html in rows],
    )


def test_host_level_voting_corrects_page_level_errors(spark):
    """Class names are non-semantic, and on every fifth page the comments are much longer than the article."""
    rng = random.Random(0)
    articles = [generate_prose(rng) for _ in range(30)]
    templates = [
        '<div class="x1 post-{0}">{1}</div><div class="x2">{2}</div>',
        '<div class="other">{1}</div>',
    ]
    pages = [
        templates[page_id >= 25].format(
            page_id, article, generate_prose(rng, 1 if page_id % 5 else 40)
        )
        for page_id, article in enumerate(articles)
    ]
    rows = [
        (page_id, f"https://one.test/{page_id}", html)
        for page_id, html in enumerate(pages)
    ]
    actual = dict(
        collect_rows(
            run_extraction(spark, [*rows, (99, "https://two.test/", pages[0])]).drop(
                "url"
            )
        )
    )
    assert actual.pop(99) != articles[0]
    assert actual == dict(enumerate(articles))


def test_rare_template_keeps_article_when_majority_path_matches_other_content(spark):
    rng = random.Random(2)
    articles = [generate_prose(rng) for _ in range(6)]
    pages = [f'<div class="k">{article}</div>' for article in articles[:5]]
    pages.append(
        f'<div class="k">{generate_prose(rng, 2)}</div><article><h1>{articles[5]}</h1></article>'
    )
    actual = run_extraction(
        spark,
        [(page_id, "https://one.test/", html) for page_id, html in enumerate(pages)],
    )
    assert_same_rows(actual.drop("url"), enumerate(articles))


def test_excludes_boilerplate_shared_by_all_pages_of_host(spark):
    rng = random.Random(1)
    boilerplate = generate_prose(rng, 30)
    articles = [generate_prose(rng) for _ in range(4)]
    rows = [
        (
            7,
            "https://one.test/",
            f'<div class="k">{article}</div><div class="m">{boilerplate}</div>',
        )
        for article in articles
    ]
    assert_same_rows(
        run_extraction(spark, rows),
        [(7, "https://one.test/", article) for article in articles],
    )


@pytest.mark.parametrize(
    ("urls", "titles"), [("aaa", "TTT"), ("abc", "TTT"), ("abc", "TUV")]
)
def test_duplicate_pages_keep_article_text(spark, urls, titles):
    """Duplicate pages produce the same text as a single copy on another host."""
    article = generate_prose(random.Random(3), 20)
    template = '<div class="wrap"><h1>{}</h1><div class="content">{}</div></div>'
    rows = [
        (7, f"https://one.test/{url}", template.format(title, article))
        for url, title in zip(urls, titles, strict=True)
    ]
    rows.append((8, "https://two.test/", template.format("T", article)))
    assert_same_rows(
        run_extraction(spark, rows),
        [(page_id, url, article) for page_id, url, _ in rows],
    )


def test_keeps_boilerplate_when_page_has_no_other_content(spark):
    rng = random.Random(4)
    boilerplate = generate_prose(rng, 8)
    articles = [*(generate_prose(rng) for _ in range(3)), ""]
    pages = [
        f'<div class="wrap"><h1>T</h1><p>{article}</p><div class="m">{boilerplate}</div></div>'
        for article in articles
    ]
    actual = run_extraction(
        spark,
        [(page_id, "https://one.test/", html) for page_id, html in enumerate(pages)],
    )
    assert_same_rows(
        actual.drop("url"),
        enumerate(f"T\n\n{article or boilerplate}" for article in articles),
    )


def test_voting_and_boilerplate_removal_apply_to_every_host_template(spark):
    rng = random.Random(5)
    expected_by_html = {}
    for template_id in "abcdefghijkl":
        boilerplate = generate_prose(rng, 8)
        for page_index in range(5):
            article = generate_prose(rng)
            comments = generate_prose(rng, 1 if page_index else 40)
            expected_by_html[
                f'<div class="x{template_id}">{article}</div><div class="y{template_id}">{comments}</div>'
            ] = article
            expected_by_html[
                f'<div class="z{template_id}"><h1>T</h1>{article}<div class="m">{boilerplate}</div></div>'
            ] = f"T\n\n{article}"
    actual = run_extraction(
        spark,
        [
            (page_index, "https://one.test/", html)
            for page_index, html in enumerate(expected_by_html)
        ],
    )
    assert_same_rows(actual.drop("url"), enumerate(expected_by_html.values()))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(run_extraction(spark, [])) == []


@settings(max_examples=300)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_parses_malformed_markup(fragments):
    page = Page("".join(fragments))
    assert all(
        block == " ".join(block.split()) for block in page.blocks(page.containers()[0])
    )
