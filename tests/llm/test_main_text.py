from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.html_tokens import TokenKind
from shelfcast.llm.main_text import (
    PRIOR_WEIGHTS,
    max_sum_subarray,
    extract_main_text,
    fit_weights,
    main_text,
)
from tests.llm.corpus import prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# All pages in this file are synthetic test data.
FIRST, SECOND, NOISE = (" ".join(prose(seed, 60).split()) for seed in range(3))
LINKS_HTML = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8))
UNLABELLED_COMMENTS_HTML = (
    f"<div class=x3><div><a href=/>A reader</a></div><p>{NOISE}</p></div>" * 2
)
BODY_HTML = f"<h1>The headline</h1><p>{FIRST}</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_TEXT = f"The headline\n{FIRST}\n{SECOND}\nEnd."


@given(st.lists(st.integers(-5, 5), max_size=30))
def test_max_sum_subarray_matches_brute_force(scores):
    sums = (
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    )
    assert sum(scores[n] for n in max_sum_subarray(scores)) == max(sums)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{BODY_HTML}</article><aside>{NOISE}</aside></main>",
        f"<div id=cookieNotice>{NOISE}</div><div class=text>{BODY_HTML}</div><div class='user-comments'>{NOISE * 9}</div>",
        f"<div><ul>{LINKS_HTML}</ul></div><div><div>{BODY_HTML}</div></div><div>All rights reserved by us</div>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{BODY_HTML}<td><a href=/>Buy our things today</a></table>",
        f"<body class=has-sidebar><form><div class=menu>{LINKS_HTML}</div>{BODY_HTML}<button>Send</button></form>",
        "<article>"
        + BODY_HTML.replace(
            "</p><p>", f"</p><div class=ad>{NOISE}</div><form><p>Sign up</form><p>"
        ),
        f"<div class=x1><p>{NOISE * 9}</div><article>{BODY_HTML}</article>{UNLABELLED_COMMENTS_HTML}",
        f"<div class='page sidebar-left'><div class=x2>{BODY_HTML.replace('p>', 'div>')}</div>{UNLABELLED_COMMENTS_HTML}</div>",
        f"<nav>{LINKS_HTML}</li><div>{BODY_HTML}</div>",
        "<article>"
        + BODY_HTML.replace("<h1>", "<header class=entry-header><h1>").replace(
            "</h1>", "</h1></header>"
        ),
        f"<title>{NOISE}</title><script>if (a<b) x='</p>{NOISE}'</script><!-- <p>{NOISE} -->{BODY_HTML}<p hidden>{NOISE}",
        f"<main><article>{BODY_HTML}</article>"
        + f"<article><h3>Another story</h3><p>{NOISE * 3}</article>" * 2,
        f"<article>{BODY_HTML}<article><p>{NOISE}</article><article><p>{NOISE}</article></article>",
        f"<div><p>{NOISE * 5}</div><div role=main>{BODY_HTML}</div><div><p>{NOISE * 5}</div>",
        f"<div><p>{NOISE * 5}</div><div itemprop=articleBody>{BODY_HTML}</div><div><p>{NOISE * 5}</div>",
        "<header>Site</header><main>"
        + BODY_HTML.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>"),
        f"<main><header><h1>Site</h1></header><div>{BODY_HTML}</div></main>",
        f"<article class='post comments-open'>{BODY_HTML.replace('h1', 'h2')}</article>",
        f"<form><div class=menu>{LINKS_HTML}</div><div>{BODY_HTML.replace('h1', 'h2')}</div></form>",
        f"<div class=content-sidebar-wrap><article>{BODY_HTML}</article></div><div id=comments><p>{NOISE * 9}</div>",
        f"<div class=x1>{BODY_HTML}</div><div class=x2>{UNLABELLED_COMMENTS_HTML * 20}</div>",
        f"<div class=x1>{BODY_HTML}</div><ol>"
        + f"<li><b>A reader</b>, on Monday<p>{NOISE}</p>" * 20,
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("tag", "labels"), [("article", "tag-social"), ("div", "post category-advertising")]
)
def test_topic_classes_do_not_mark_article_as_boilerplate(tag, labels):
    boilerplate = f"<div class=category-menu><p>{NOISE * 9}</div><div id=comments><p>{NOISE * 9}</div>"
    assert (
        extract_main_text(f"<{tag} class='{labels}'>{BODY_HTML}</{tag}>{boilerplate}")
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<h2 id=related-work>Related work</h2>", "\nRelated work"),
        ("<h2 id=comments>Comments</h2>", ""),
        (
            "<pre>x = 1 <span class='token comment'># start</span><button>Copy</button></pre>",
            "\nx = 1 # start",
        ),
        (
            "<p>Run <code>ls <i class=hljs-comment># all</i></code><i class=share> Share</i></p>",
            "\nRun ls # all",
        ),
    ],
)
def test_heading_anchors_and_highlighted_code_are_not_boilerplate(markup, text):
    assert (
        extract_main_text(f"<article>{BODY_HTML}{markup}<p>{FIRST}</p></article>")
        == f"{ARTICLE_TEXT}{text}\n{FIRST}"
    )


@pytest.mark.parametrize(
    ("before", "part"),
    [
        (
            f"<div><h1>The headline</h1><p>{FIRST}</p></div>",
            "<section><h2>Why?</h2><p>{}</p></section>",
        ),
        (
            f"<div><h1>The headline</h1><p>{FIRST}</p>",
            "<div class=question><b>Why?</b><p>{}</p></div>",
        ),
        (
            f"<article><div><h1>The headline</h1><p>{FIRST}</p></div>",
            "<div class=question><b>Why?</b><p>{}</p></div>",
        ),
    ],
)
def test_repeated_article_sections_are_not_treated_as_comment_thread(before, part):
    assert extract_main_text(before + part.format(SECOND) * 4).endswith(
        "\n".join([f"Why?\n{SECOND}"] * 4)
    )


def test_normalizes_entities_whitespace_and_inline_tags():
    page = "<P title='a>b'><a href=x>Caf&eacute;</a>\n &amp;amp; t<b>e</b>a&nbsp;for 1 < 2 &#x1F600;"
    assert (
        extract_main_text(f"<article>{page}<ul><li>one<li>or two</ul>")
        == "Café &amp; tea for 1 < 2 😀\none\nor two"
    )


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<a x='", '<a x=">', "<!--", "<div>", "</p", "<b><p>", "<nav>x", "9"],
)
def test_malformed_html_is_parsed_in_linear_time(unit):
    start_time = time.process_time()
    extract_main_text("&#" + unit * 50_000)
    assert time.process_time() - start_time < 5


def test_weights_fitted_on_labelled_pages_generalize_to_unlabelled_pages(spark):
    def make_page(seed: int, tag: str) -> tuple[str, str]:
        text, boilerplate = (
            " ".join(prose(seed + offset, n_words).split())
            for offset, n_words in ((0, 90), (500, 170))
        )
        return (
            f"<div>{boilerplate}</div><{tag}><p>{text}</p></{tag}><div>{boilerplate}</div>",
            text,
        )

    weights = fit_weights(
        spark.createDataFrame(
            [(n, None, make_page(n, "article")[0]) for n in range(60)], PAGES_SCHEMA
        ),
        40,
    )
    assert all(
        (weight > 0) == (kind <= TokenKind.LINK_WORD)
        for kind, weight in weights.items()
    )
    held_out = [make_page(n, "div") for n in range(100, 120)]
    assert not any(extract_main_text(markup) == text for markup, text in held_out)
    assert all(extract_main_text(markup, weights) == text for markup, text in held_out)


def test_returns_text_for_every_edge_case_page(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", BODY_HTML),
        (4, "u", BODY_HTML),
        (4, "u", BODY_HTML),
    ]
    rows += [
        (5, "u", f"<ul>{LINKS_HTML}</ul>"),
        (6, "u", "bare text"),
        (7, "u", f"<article>{BODY_HTML * 3000}"),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    texts = [
        row[0]
        for row in pages_df.select(main_text("html", fit_weights(pages_df))).collect()
    ]
    assert texts == [
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        "",
        "bare text",
        "\n".join([ARTICLE_TEXT] * 3000),
    ]


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    assert (
        fit_weights(pages_df) == PRIOR_WEIGHTS
        and pages_df.select(main_text("html")).collect() == []
    )


def test_query_extracts_articles_with_or_without_article_tag(
    spark, corpus_dir, corpus_sql
):
    rows_by_page_id = {
        row.page_id: row for row in queries.page_articles(spark, corpus_dir).collect()
    }
    weights = fit_weights(queries.read_table(spark, corpus_dir, "pages"))
    for page_id, url, markup in corpus_sql("SELECT page_id, url, html FROM pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        expected_text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        assert rows_by_page_id.pop(page_id) == (
            page_id,
            url,
            expected_text,
            len(expected_text),
        )
        assert (
            extract_main_text(markup.replace("article>", "div>"), weights)
            == expected_text
        )
    assert not rows_by_page_id
