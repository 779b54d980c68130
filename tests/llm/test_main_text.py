"""Tests for main text extraction. All HTML pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rulewright.llm.extraction.density import composite_density
from rulewright.llm.extraction.main_text import extract_main_text, main_text
from rulewright.sources.tables import create_local_df
from tests.llm.corpora import (
    generate_prose,
    clashing_columns_preserved,
    with_clashing_columns,
)

PARAGRAPHS = [
    generate_prose(1, 60),
    "Short.",
    generate_prose(2, 90),
    generate_prose(3, 40),
]
ARTICLE_BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE = "\n".join(["The headline", *PARAGRAPHS])
HEADLINE = "<h1>The headline</h1>"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS = "".join(
    f"<div><a href=/u>reader {n}</a><p>{generate_prose(n, 70)}</p></div>"
    for n in range(10, 18)
)
NOTE = generate_prose(9, 25)
TAG_SOUP_TOKENS = "<div> </div> <p> <a> </a> <h1> <header> <li> <td> <article> <form> </article> x <".split()

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article><header>{HEADLINE}<p>By someone
        </header>{ARTICLE_BODY}<aside>{NOTE}</aside><footer>{NOTE}</footer></article><section>{COMMENTS}</section></main>""",
    "class names": f"""<div class="page has-sidebar"><div id=cookieNotice>{NOTE}</div>
        <div class="post">{HEADLINE}{ARTICLE_BODY}
        <div class="ad-slot">{NOTE}</div><form><p>{NOTE}</form></div><div class="comments">{COMMENTS}</div></div>""",
    "no hints": f"""<div>{LINKS}</div><div>{NOTE}</div>
        <div><div>{HEADLINE}{ARTICLE_BODY}{LINKS}</div><div>{COMMENTS}</div></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{HEADLINE}{'<br><br>'.join(PARAGRAPHS)}<tr><td>{NOTE}</table>",
    "wrapped in a form": f"<form><div>{LINKS}</div><div>{HEADLINE}{ARTICLE_BODY}</div><div>{NOTE}</div></form>",
    "headline outside": f"<div>{LINKS}</div><div>{HEADLINE}<div>{ARTICLE_BODY}</div></div><div>{NOTE}</div>",
    "split in parts": f"""<div>{LINKS}</div><div>{HEADLINE}<div class=t><p>{PARAGRAPHS[0]}<p>Short.</div>
        <div>{LINKS}</div><div class=t><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div></div><div>{NOTE}</div>""",
    "unlike parts": f"""<div>{LINKS}</div><div>{HEADLINE}<div class=ad3f><p>{PARAGRAPHS[0]}<p>Short.</div>
        <div class=k7><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div></div><div><p>{NOTE}</div>""",
    "lead paragraph": f"<div>{HEADLINE}<p>{PARAGRAPHS[0]}<div><p>{'<p>'.join(PARAGRAPHS[1:])}</div></div><p>{NOTE}",
    "comments inside": f"<article>{HEADLINE}{ARTICLE_BODY}<div><h2>Replies</h2>{COMMENTS}</div><article>{NOTE}</article>",
    "misleading name": f"<div class=sidebar-layout><article>{HEADLINE}{ARTICLE_BODY}</article></div><div>{COMMENTS}</div>",
    "mostly furniture": f"<div><div>{HEADLINE}{ARTICLE_BODY}</div><div id=comments>{COMMENTS * 5}</div></div>",
    "flat": f"<html><head><title>Site</title><body>{LINKS}{HEADLINE}{ARTICLE_BODY}<p hidden>{NOTE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_extracts_content_by_density_without_markup_hints():
    assert main_text(
        f"<div>{LINKS}</div><div>{NOTE}</div><div>{ARTICLE_BODY}</div><div>{NOTE}</div>"
    ) == "\n".join(PARAGRAPHS)


def test_links_and_tags_reduce_density():
    baseline_density = composite_density(1000, 0, 4, 0, 0.2)
    assert (
        baseline_density
        > composite_density(1000, 0, 40, 0, 0.2)
        > composite_density(1000, 900, 40, 30, 0.2)
    )


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x41; \n\t c&#10;d", "a &lt; b éA c d"),
        (
            "<p>un<b>bro</b>ken <a href='x>y'>link</a> 1 < 2<P>next",
            "unbroken link 1 < 2\nnext",
        ),
        (
            '<script>var t="</p>";</script><style>p{}</style><!-- <p>no --><p><b>open<br><p>on',
            "open\non",
        ),
        (
            "<div><h2>Title<p>text<ul><li>one<li>two</ul>tail</div>",
            "Title\ntext\none\ntwo\ntail",
        ),
        (f"<nav>{LINKS}</nav><div>{LINKS}</div><footer>{NOTE}</footer>", ""),
        ("just text", "just text"),
        ("<p>cut off <a href=", "cut off"),
    ],
)
def test_converts_markup_to_plain_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<a ", "<!--", '<p a="', "</i><span>", "&#99999"]
)
def test_pathological_html_does_not_overflow_stack_or_hang(piece):
    assert (
        main_text(f"<article><h1>kept</h1></article>{piece * 30_000}&#{'9' * 5000}")
        == "kept"
    )


@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS)))
@settings(max_examples=500, deadline=None)
def test_malformed_html_yields_trimmed_non_empty_lines(tokens):
    text = main_text("".join(tokens))
    assert not text or all(line == line.strip() != "" for line in text.split("\n"))


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (None, ""),
        (2, LAYOUTS["flat"]),
        (2, LAYOUTS["flat"]),
        (3, f"<div>{ARTICLE_BODY * 3000}</div>"),
    ]
    pages_df = with_clashing_columns(
        create_local_df(spark, rows, "page_id bigint, html string"), "text"
    )
    actual = extract_main_text(pages_df).collect()
    assert [row.text for row in actual] == [
        "",
        "",
        ARTICLE,
        ARTICLE,
        "\n".join(PARAGRAPHS * 3000),
    ] and clashing_columns_preserved(actual)
    assert extract_main_text(pages_df.limit(0)).collect() == []
