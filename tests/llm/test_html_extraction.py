"""Test main text extraction on sample pages and synthetic sites."""

import html
import math
import re
import time

import pytest

from platesift.llm.html_extraction import (
    PruningConfig,
    extract_main_text,
    build_site_style_tree,
)
from platesift.llm.html_tree import parse_page
from platesift.llm.jobs import page_texts
from tests.llm.support import sorted_rows, generate_text, get_table_rows


def pages(spark, rows):
    schema = (
        "page_id long, url string, html string, text string, site string, id string"
    )
    return spark.createDataFrame(
        [(*row, "extra", "extra", "extra") for row in rows], schema
    )


def texts(spark, rows, config=PruningConfig()):
    return sorted_rows(
        extract_main_text(pages(spark, rows), config).select("page_id", "text")
    )


def blocks(markup):
    return [text for _, text in parse_page(markup, "site").blocks]


def test_job_extracts_articles_from_sample_pages(spark, medium_tables):
    expected = []
    for page_id, url, markup in get_table_rows(
        medium_tables, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        parts = (re.sub("<[^>]*>", "", part) for part in re.split("<p>", article))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted_rows(page_texts(spark, medium_tables)) == sorted_rows(expected)


@pytest.mark.parametrize("use_markup", [False, True])
def test_style_tree_removes_boilerplate_without_markup_hints(
    spark, no_broadcasts, use_markup
):
    def make_article(n):
        return [
            f"Title {n}",
            generate_text(n, 20),
            "Method",
            *(generate_text(-n - k, 9) for k in range(1 + n % 3)),
        ]

    def render_page(n):
        title, lead, heading, *paragraphs = make_article(n)
        return (
            f"<div class=a><div>Acme Journal</div><p>Offer number {n % 2}</p></div>"
            f"<div class=b id=post-{n}><h1>{title}</h1><p>{lead}<div class=c>Tell a friend</div>"
            f"<h2>{heading}</h2><p>{'<p>'.join(paragraphs)}</div><p>All rights reserved</p>"
        )

    rows = [(n, f"https://Acme.test:80/{n}", render_page(n)) for n in range(1, 20)]
    rows += [(n, "http://acme.test/copy", render_page(1)) for n in range(100, 140)]
    other_host_row = (99, "https://other.test/", "<p>All rights reserved</p>")
    expected = [(n, "\n".join(make_article(n if n < 100 else 1))) for n, _, _ in rows]
    results = texts(
        spark, [*rows, other_host_row], PruningConfig(use_markup=use_markup)
    )
    assert results == sorted_rows([*expected, (99, "All rights reserved")])


def test_importance_scores_equal_entropy_across_pages(spark):
    rows = [
        (n, "http://a.test", f"<p>same</p>{'<div>own %d</div>' % n * (n % 2 + 1)}")
        for n in range(4)
    ]
    tree_df = build_site_style_tree(pages(spark, rows)).select(
        "pages", "styles", "presentation", "content"
    )
    two_style_entropy = math.log(2, 4)
    assert sorted(tuple(round(n, 9) for n in row) for row in tree_df.collect()) == [
        (4, 1, 0, 0),
        (4, 1, 0, 1),
        (4, 2, two_style_entropy, 1),
    ]


def test_single_page_sites_use_markup_heuristics(spark):
    article = f"<h1>Title</h1><p>{generate_text(0, 30)}</p><p><a href=x>A link</a></p>"
    template = (
        "<header>Site</header><nav>Home</nav><div id=cookie-notice>Accept</div>{}"
        "<aside>More</aside><div class=comments><article><p>First!</article></div>"
        "<ul><li><a href=1>Next</a><li><a href=2>Last</a></ul><form>Name <input></form>"
        "<div style='display: none'>Unseen</div><footer>Legal</footer>"
    )
    bodies = [
        template.format(
            f"<article>{article}<div class='ad-slot'>Buy</div></article><p>Stray</p>"
        ),
        template.format(f"<div class=post>{article}</div>"),
        f"<form><div class='has-sidebar'>{template.format(f'<main>{article}</main>')}</div></form>",
    ]
    rows = [(n, f"http://site{n}.test", body) for n, body in enumerate(bodies)]
    assert texts(spark, rows) == sorted_rows(
        (n, f"Title\n{generate_text(0, 30)}\nA link") for n in range(3)
    )


def test_removes_varying_comments_and_teasers_without_markup_hints(spark):
    def render_page(n):
        comments = "".join(
            f"<div class=k><b>user{n}{k}</b><p>{generate_text(99 * n + k, 25)}</div>"
            for k in range(5)
        )
        return (
            "<div class=w><div class=t><h1>Acme</h1></div>"
            f"<div class=x><div><h1>Title {n}</h1></div>"
            f"<div class=y><p>{generate_text(n, 40)}<ul><li>Point {n}</ul></div></div>"
            f"<div class=z>{comments}</div><div class=r><p>{generate_text(n + 50, 9)}</div>"
            f"<div class=f><p>{generate_text(0, 90)}</div></div>"
        )

    rows = [(n, "http://acme.test", render_page(n)) for n in range(1, 6)]
    assert texts(spark, rows) == sorted_rows(
        (n, f"Title {n}\n{generate_text(n, 40)}\nPoint {n}") for n, _, _ in rows
    )


def test_keeps_article_repeated_on_every_page_of_a_site(spark):
    article = f"<h1>Title</h1><p>{generate_text(0, 30)}</p>"
    rows = [
        (
            10 * site + n,
            f"http://{tag}.test",
            f"<!-- {n} --><nav>Home</nav><{tag}>{article}</{tag}>",
        )
        for site, tag in enumerate(["article", "div"])
        for n in range(5)
    ]
    assert texts(spark, rows) == sorted_rows(
        (n, f"Title\n{generate_text(0, 30)}") for n, _, _ in rows
    )


@pytest.mark.parametrize(
    "markup, expected",
    [
        (
            "<P>a <b>b</B>c\n\t d<p>&lt;e&gt; &amp;amp; &#233;&nbsp;f",
            ["a bc d", "<e> &amp; é f"],
        ),
        ('<script>x="</p><p>no"</script>a<style>p{}</style><!-- <p>no -->b', ["ab"]),
        ('<p title="a > b">1 < 2<br>next</div></p>tail', ["1 < 2", "next", "tail"]),
        ("<title>no</title><svg/>yes<script>never closed <p>no", ["yes"]),
        pytest.param("a&#" + "9" * 5_000 + ";b", ["a\ufffdb"], id="endless reference"),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
    ],
)
def test_parses_malformed_markup(markup, expected):
    assert blocks(markup) == expected


@pytest.mark.parametrize(
    "piece", ["<div>x", "<a href='", "<!--", "<script ", "<", "</p>", "<a b= "]
)
def test_parses_adversarial_markup_in_linear_time(piece):
    start_time = time.process_time()
    blocks(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    rows = [
        (1, None, "<p>no url"),
        (2, "http://a.test", None),
        (3, "", ""),
        (None, "?", "no id"),
    ]
    rows += [(4, "http://a.test", f"<p>{long_text}")] * 2 + [
        (5, None, "<div>" * 5_000 + "deep")
    ]
    assert texts(spark, rows) == sorted_rows(
        [
            (1, "no url"),
            (2, ""),
            (3, ""),
            (None, "no id"),
            (4, long_text),
            (4, long_text),
            (5, "deep"),
        ]
    )


def test_empty_input(spark):
    assert texts(spark, []) == []
