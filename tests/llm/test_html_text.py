import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.pages import STYLES, random_page
from tests.llm.texts import prose, with_conflicting_columns
from tests.support import create_df, collect_rows, collect_sorted_rows
from wardstar.llm.corpus import PAGES, read
from wardstar.llm.html_text import (
    content_threshold,
    extract_main_text,
    main_text,
    smooth,
)
from wardstar.llm.jobs import page_texts


def sentence(seed, n_words):
    return " ".join(prose(seed, n_words).split())


# Synthetic pages: the same article in several layouts, surrounded by boilerplate (menus, notices, reader comments).
TITLE = "A short title"
PARAGRAPHS = [sentence(1, 60), "Brief.", sentence(2, 45), sentence(3, 70), "The end."]
ARTICLE = " ".join([TITLE, *PARAGRAPHS])
HEADING = f"<h1>{TITLE}</h1>"
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(7)) + "</ul>"
)
NOTICE, ADVERT = sentence(4, 30), sentence(5, 9)
REPLIES = "".join(
    f'<div><b>reader{n}</b><p>{sentence(10 + n, 35)}</p><a href="#">Reply</a></div>'
    for n in range(9)
)
PAGE_LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article><header>{HEADING}<p>By someone</p></header>{BODY}"
    f"<footer>{ADVERT}</footer></article><section>{REPLIES}</section></main><aside><p>{NOTICE}</aside>",
    "named": f'<div class="page has-sidebar"><div id="topNav">{MENU}</div><div class="post">{HEADING}{BODY}</div>'
    f'<div id="comments">{REPLIES}</div></div><div class="cookie-bar">{NOTICE}</div>',
    "anonymous": f"<div>{MENU}</div><div><p>{NOTICE}</div><div><div>{HEADING}{BODY}</div><div>{REPLIES}</div></div>",
    "replies inside": f"<div>{MENU}</div><div>{HEADING}{BODY}<div><h3>Replies</h3>{REPLIES}</div></div>",
    "title apart": f"<div>{MENU}</div><div>{HEADING}<div>{BODY}</div></div><div>{ADVERT}</div>",
    "sections": f"{MENU}<main>{HEADING}<section>{BODY.replace('Brief.', 'Brief.</section><section>')}</section></main>",
    "pieces": f"{MENU}<div>{HEADING}<div>{BODY.replace('Brief.', 'Brief.</div><div>')}</div>{REPLIES}</div>",
    "nested replies": f'<div id="header"><h1>Site</h1></div><article>{HEADING}{BODY}<article>{NOTICE}</article>',
    "table": f"<table><tr><td>{MENU}<td>{HEADING}{'<br><br>'.join(PARAGRAPHS)}<td><p>{ADVERT}<tr><td>{NOTICE}</table>",
    "divs as paragraphs": f"{MENU}<div>{HEADING}{BODY.replace('p>', 'div>')}</div><div><p>{NOTICE}</div>",
    "wrapped in a form": f"<form>{MENU}<div>{HEADING}{BODY}</div></form><form><label>{NOTICE}</label><input></form>",
    "interrupted": f'<article>{HEADING}<div class="ad">{NOTICE}</div>{BODY}{MENU}<p hidden>{ADVERT}</p></article>',
    "lead and sections": f"{MENU}<main>{HEADING}{BODY.replace('Brief.', 'Brief.<section>')}</section></main>",
    "comments by heading": f"<article>{HEADING}{BODY}<h2>Comments (2)</h2><p>{NOTICE}<h4>Someone</h4><p>{ADVERT}",
    "labelled advert": f"<article>{HEADING}<div><small>Sponsored</small><p>{ADVERT}</div>{BODY}</article>",
    "empty advert": f"<article>{HEADING}<div><div>Advertisement</div>{BODY}</div></article>",
    "qualified names": f'{MENU}<div>{HEADING}<div class="text has-comments tag-social x7ad2">{BODY}</div></div>',
    "flat": f"{MENU}{HEADING}{BODY}{MENU}<div>Imprint</div>",
}


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    head = '<head><title>Tab</title><style>p {}</style><script>var p = "</p>";</script></head>'
    assert (
        extract_main_text(
            f"<!DOCTYPE html><html>{head}<body>{PAGE_LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize("style", STYLES)
def test_extraction_accuracy_on_random_layouts(style):
    pages = [random_page(seed, style) for seed in range(200)]
    assert sum(
        extract_main_text(page) == article for page, article in pages
    ) >= 0.97 * len(pages)


TAGS = "article body div form h1 h2 header li main p section table td".split()
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    '<a href="/">',
    "</a>",
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *HTML_FRAGMENTS,
                *[" Comments ", " Sponsored ", " name ", f" {NOTICE} "] * 4,
            ]
        ),
        max_size=40,
    )
)
def test_tag_soup_yields_subsequence_of_input_words(fragments):
    words = iter(
        " ".join(
            fragment for fragment in fragments if fragment not in HTML_FRAGMENTS
        ).split()
    )
    assert all(word in words for word in extract_main_text("".join(fragments)).split())


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p>caf&eacute; &amp;amp; &#x1F600;\n\t b<b>ol</b>d<br>next",
            "café &amp; 😀 bold next",
        ),
        ("just text", "just text"),
        ("<article><p><b>open<p>tags</i></div> go on", "open tags go on"),
        ("<p>a</p><![odd]><!-- note --><p>b</p>", "a b"),
        (f"<nav>{MENU}</nav><article></article><footer>{NOTICE}</footer>", ""),
        ("<div>" * 5000 + "deep<script>code</script>", "deep"),
    ],
    ids=range(6),
)
def test_handles_html_entities_whitespace_and_malformed_markup(page, text):
    assert extract_main_text(page) == text


def test_smoothing_keeps_short_line_between_long_lines():
    smoothed = smooth(np.array([1, 1, 1, 1, 20, 1, 20, 1, 1, 1, 1.0]), 1)
    assert (smoothed >= content_threshold(smoothed))[[0, 1, 4, 5, 6, 9]].tolist() == [
        0,
        0,
        1,
        1,
        1,
        0,
    ]


def test_handles_edge_case_rows(spark):
    paragraphs = [sentence(seed, 40) for seed in range(2000)]
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>x"),
        (None, "u", "<p>x"),
        (3, "u", "<p>".join(paragraphs)),
    ]
    pages_df = with_conflicting_columns(create_df(spark, PAGES.schema, rows))
    assert collect_sorted_rows(pages_df.select("page_id", main_text())) == [
        (1, ""),
        (2, ""),
        (3, " ".join(paragraphs)),
        *[(None, "x")] * 2,
    ]
    assert PAGES.empty(spark).select(main_text()).collect() == []


def test_sample_page_text_matches_article_element(spark, sample_export):
    html_by_page_id = dict(
        collect_rows(read(spark, sample_export, PAGES), "page_id", "html")
    )
    texts = collect_rows(page_texts(spark, sample_export), "page_id", "text", "n_chars")
    assert len(texts) == len(html_by_page_id)
    for page_id, text, n_chars in texts:
        article = re.search(
            "<article>(.*)</article>", html_by_page_id[page_id], re.DOTALL
        )[1]
        assert text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        ) and n_chars == len(text)
