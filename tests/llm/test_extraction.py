"""Test main-text extraction on hand-written and held-out pages. All pages here are synthetic."""

import html
import itertools
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from staycast.llm import queries
from staycast.llm.dom import Forest
from staycast.llm.extraction import (
    decode_tree,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from staycast.llm.page_layouts import generate_synthetic_pages
from staycast.sources.figures import create_dataframe
from tests.compare import to_sorted_tuples
from tests.llm.corpus import prose

LEAD, SECOND, REMARK = (
    prose(seed, n_words).capitalize() + "."
    for seed, n_words in ((1, 60), (2, 35), (3, 200))
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>Local news</a><li><a href=/about>About us</a></ul>"
STORY_HTML = (
    f"<h1>A quiet day</h1><p>{LEAD}</p><h2>Later</h2><p>Yes.</p><p>{SECOND}</p>"
)
STORY_TEXT = f"A quiet day\n\n{LEAD}\n\nLater\n\nYes.\n\n{SECOND}"

PAGE_LAYOUTS = {
    "semantic": f"""<header><h1>The Paper</h1><nav>{MENU_HTML}</nav></header><main><article>{STORY_HTML}</article>
        <section id="comments"><h3>2 comments</h3><article><p>{REMARK}</p></article></section></main>
        <aside><p>{prose(4, 70)}</p></aside><footer><p>All rights reserved.</p></footer>""",
    "classes": f"""<div class="cookie-notice">We use cookies. <button>OK</button></div><div id="topNav">{MENU_HTML}</div>
        <div class="wrap has-sidebar"><div class="post">{STORY_HTML}</div><div class="sidebar"><p>{REMARK}</p></div></div>
        <div class="site-footer">Imprint</div>""",
    "unmarked": f"<div>{MENU_HTML}</div><div><div>{STORY_HTML}</div><div><h3>More</h3>{MENU_HTML}</div></div><div>(c) The Paper</div>",
    "interrupted": f"""<article>{STORY_HTML.replace('<h2>', f'<div class="ad-slot"><p>{prose(5, 30)}.</p></div><h2>')}
        <form><label>Your address</label><input></form><div class="comments"><p>{REMARK}</p></div></article>""",
    "inside a form": f"<form><nav>{MENU_HTML}</nav><div id=content>{STORY_HTML}</div><footer>Imprint</footer></form>",
    "table": f"<table><tr><td>{MENU_HTML}</td><td>{STORY_HTML}</td></tr><tr><td class=footer>(c) The Paper</td></tr></table>",
    "bare": f"<html><body><nav>{MENU_HTML}</nav>{STORY_HTML}<footer>Imprint</footer></body></html>",
    "fragment": STORY_HTML,
    "unclosed icon": f"<nav>{MENU_HTML}</nav><svg><path d=M0><article>{STORY_HTML}</article>",
    "unclosed list box": f"<form><select><option>Deutsch</form><select><option>English<article>{STORY_HTML}</article>",
    "unclosed video": f"<article>{STORY_HTML.replace('<h2>', '<div><video src=a.mp4><p>No video.</div><h2>')}</article>",
    "misleading section": f"""<nav>{MENU_HTML}</nav>
        <article>{STORY_HTML.replace('<h2>', '<section id="legal-background"><h2>')}</section></article>""",
    "misleading heading": f"<nav>{MENU_HTML}</nav><article>{STORY_HTML.replace('<h2>', '<h2 id=social-impact>')}</article>",
}


def create_pages_df(spark, pages):
    return create_dataframe(spark, pages, "page_id long, html string")


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(create_pages_df(spark, []))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;lt; b&#33; &eacute;&#x1F600;\n\t c&nbsp;</p>", ["a &lt; b! é😀 c"]),
        (
            "<p>un<b>broken<br>line<p>next</b><div>box</div>tail",
            ["unbroken line", "next", "box", "tail"],
        ),
        (
            '<title>x</title><script>var t="</p><p>x";</script><style>p{}</style><!-- <p>x --><p title="a>b">y',
            ["y"],
        ),
        (
            "</div></p><ul><li>one<li>two</ul><svg><title>x</title><path/></svg>1 < 2",
            ["one", "two", "1 < 2"],
        ),
        (f"<p>&#{'9' * 5000};</p>", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=range(5),
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert list(filter(None, Forest.parse([markup]).texts)) == blocks


def test_decode_tree_finds_highest_scoring_consistent_labels():
    forest = Forest.parse(["<div><p>a</p><div><p>b</p>c</div></div>d"])
    labellings = np.array(list(itertools.product((False, True), repeat=len(forest))))
    consistent = labellings[(labellings <= labellings[:, forest.parents]).all(axis=1)]
    for logits in np.random.default_rng(1).normal(size=(100, len(forest))):
        assert np.array_equal(
            decode_tree(forest, logits), consistent[(consistent @ logits).argmax()]
        )


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_hand_written_layout(model, layout):
    assert predict_main_texts(Forest.parse([PAGE_LAYOUTS[layout]]), model) == [
        STORY_TEXT
    ]


@pytest.mark.parametrize(
    "markup",
    [
        "It opened <relative-time>two days ago</relative-time> after a long wait.",
        'It opened two days ago <span class="ad">Buy <span>cheap</span> shoes now</span> after a long wait.',
        "It opened two days ago after a long wait. <button>Subscribe</button>",
        'It opened <a class="related">two days ago</a> after a long wait<span hidden>Sign in</span>.',
    ],
    ids=range(4),
)
def test_keeps_inline_content_and_removes_inline_boilerplate(model, markup):
    (text,) = predict_main_texts(
        Forest.parse(
            [f"<nav>{MENU_HTML}</nav><article>{STORY_HTML}<p>{markup}</p></article>"]
        ),
        model,
    )
    assert text == f"{STORY_TEXT}\n\nIt opened two days ago after a long wait."


def test_exact_match_rate_on_held_out_layouts(model):
    pages, texts = zip(*generate_synthetic_pages(300, seed=5))
    assert (
        np.mean(np.array(predict_main_texts(Forest.parse(pages), model)) == texts)
        > 0.85
    )


_MARKUP_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<a>",
    "<li>",
    "<td>",
    "<h1>",
    "<![",
    "<!--",
    "<script>",
    "&#",
    "<",
    "x ",
]
_MARKUP_FRAGMENTS += [
    "<svg>",
    "<button>",
    "</button>",
    "<i class=ad>",
    "</i>",
    "<x-y>",
    "</x-y>",
]


@settings(max_examples=200, deadline=None)
@given(
    strategies.lists(strategies.sampled_from(_MARKUP_FRAGMENTS), max_size=20).map(
        "".join
    )
)
def test_malformed_html_does_not_affect_next_page(model, markup):
    assert (
        predict_main_texts(Forest.parse([markup, PAGE_LAYOUTS["semantic"]]), model)[1]
        == STORY_TEXT
    )


def test_extraction_handles_edge_case_pages(spark, model):
    paragraphs = [prose(seed, 40) + "." for seed in range(3000)]
    cases = [
        (None, None, ""),
        (1, "", ""),
        (2, f"<nav>{MENU_HTML}</nav><footer>Imprint</footer>", ""),
        (3, PAGE_LAYOUTS["semantic"], STORY_TEXT),
        (3, PAGE_LAYOUTS["semantic"], STORY_TEXT),
        (4, "<div>" * 5000 + f"<article>{STORY_HTML}</article>", STORY_TEXT),
        (5, "<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
    ]
    pages_df = create_pages_df(spark, [case[:2] for case in cases]).withColumn(
        "text", F.lit(0)
    )
    assert to_sorted_tuples(extract_main_text(pages_df, model)) == cases
    assert extract_main_text(create_pages_df(spark, []), model).collect() == []


def test_page_texts_query_returns_article_blocks(spark, medium_dir):
    expected = []
    for page in (
        pq.read_table(f"{medium_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", " ", part)).split())
            for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(queries.page_texts(spark, medium_dir)) == expected
