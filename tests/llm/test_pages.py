"""Tests for main text extraction. All pages, including malformed ones, are synthetic."""

import random
from functools import cache

import numpy as np
import pytest

from logloom.llm.markup import parse_outline
from logloom.llm.pages import longest_common_subsequence, extract_main_text
from logloom.session import create_local_df
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import with_clashing_columns


def kept_lines(html):
    outline = parse_outline(html)
    return [
        line for line, keep in zip(outline.lines, outline.rulings) if keep is not False
    ]


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<p>a <b>b</b>c\n d<br>e<p>f &amp;lt; &#x41;&nbsp;g",
            ["a bc d e", "f &lt; A g"],
        ),
        (
            '<script>"</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("<TITLE>no</TITLE><NAV><UL><LI>no</NAV>yes<footer>no", ["yes"]),
        (
            '<div class="has-sidebar"><div id="mainNav">no</div><p class="lead">yes</div>',
            ["yes"],
        ),
        (
            "no<article><header><h1>a</h1>no</header>b<form>no</form><aside>no</article>",
            ["a", "b"],
        ),
        (
            '<article><p>a</article><div id="comments"><article><p>no</article></div>',
            ["a"],
        ),
        (
            '<form><div class="left-sidebar"><article><h1>a</h1>b</article>no',
            ["a", "b"],
        ),
        (
            '<div class="site-header">no<h1><a>no</a></h1></div><div class="c3ad1">a</div>',
            ["a"],
        ),
        ('<div class="post-header"><h1>a</h1>no</div><p>b', ["a", "b"]),
        ("<form><header>no</header><main><p>a</main></form>", ["a"]),
        (
            "<div><a>no</a> | <a>no</a></div><p>see <a>a</a><p hidden>no<p>b",
            ["see a", "b"],
        ),
        ('<ul><li class="ad">no<li>a</ul></div></p><svg/>b<p><a href="cut', ["a", "b"]),
        (
            "<p>&#" + "9" * 5_000 + ";" + "<b>" * 50_000 + "<" * 50_000,
            ["\ufffd" + "<" * 50_000],
        ),
    ],
    ids=range(13),
)
def test_markup_rules_keep_only_content_lines(html, lines):
    assert kept_lines(html) == lines


def test_longest_common_subsequence_matches_reference():
    @cache
    def lcs_length(left, right):
        if not left or not right:
            return 0
        diagonal = lcs_length(left[1:], right[1:]) + (left[0] == right[0])
        return max(diagonal, lcs_length(left[1:], right), lcs_length(left, right[1:]))

    rng = random.Random(1)
    for _ in range(300):
        left, right = (tuple(rng.choices(range(5), k=rng.randrange(14))) for _ in "lr")
        indices = longest_common_subsequence(np.array(left), np.array(right)).tolist()
        assert indices == sorted(set(indices))
        assert (
            lcs_length(tuple(left[i] for i in indices), right)
            == len(indices)
            == lcs_length(left, right)
        )


def make_templated_page(section, *paragraphs):
    """Build a page whose markup does not distinguish boilerplate from article content."""
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<title>{paragraphs[0]}</title><div>Menu of {section}</div>{body}<div>Imprint</div>"


@pytest.mark.usefixtures("small_tasks")
def test_removes_boilerplate_shared_with_nearest_url(spark, configure):
    configure({"spark.sql.shuffle.partitions": "24"})
    make_quote_page = (
        "<article><div>Share this</div><p>{}<p>A quotation</article>".format
    )
    long_page_lines = [f"line {number}" for number in range(30_000)]
    cases = [
        *[
            (f"http://a.test/news/{n}", make_templated_page("news", f"N{n}"), f"N{n}")
            for n in range(30)
        ],
        *[
            (
                "https://A.test:8/shop/1#x",
                make_templated_page("shop", "S", "Imprint"),
                "S\n\nImprint",
            )
        ]
        * 2,
        (
            "http://a.test/shop/2",
            make_templated_page("shop", *long_page_lines),
            "\n\n".join(long_page_lines),
        ),
        (
            "http://alone.test/",
            make_templated_page("news", "X"),
            "Menu of news\n\nX\n\nImprint",
        ),
        *[
            (f"http://copies.test/{n}", "<p>The same story", "The same story")
            for n in range(2)
        ],
        *[
            (f"http://quotes.test/{n}", make_quote_page(n), f"{n}\n\nA quotation")
            for n in range(2)
        ],
        ("http://a.test/zero", None, ""),
        (None, "", ""),
        (None, "<p>no address", "no address"),
    ]
    rows = [(None, url, html) for url, html, _ in cases]
    pages = with_clashing_columns(
        create_local_df(spark, rows, "page_id int, url string, html string")
    )
    extracted = extract_main_text(pages)
    assert "html" not in get_physical_plan(extracted)
    assert_same_rows(extracted, [(None, url, text) for url, _, text in cases])
