"""Tests for main text extraction on synthetic page layouts not seen in classifier training."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from daybook.llm import main_text, queries
from daybook.llm.decision_tree import predict
from daybook.llm.html_blocks import extract_text_blocks
from tests.helpers import row_multiset, make_df, values
from tests.llm.texts import collect_by_id, generate_text, with_clashing_columns

BLOCK_CLASSIFIER = main_text.train_block_classifier(main_text.load_labelled_blocks())
FIRST, SECOND, NOISE = (generate_text(random.Random(seed), 45) for seed in range(3))
MENU = (
    "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>Shop</a></ul>"
)
STORY = f"<h1>A title</h1><p>{FIRST}<p>Yes.<p>{SECOND}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>{STORY}
        <aside>{NOISE}</aside><footer>Filed under news</footer></article>
        <section id="comments"><article><p>{NOISE}</p></article></section></main>""",
    "named divs": f"""<body class="has-sidebar"><div class="cookieNotice">{NOISE}</div>
        <div class="content-sidebar-wrap"><div class="post-body">{STORY}
        <span class=ad>Buy</span></div><div id=sidebar><p>{NOISE}</div></div>
        <form><label>Your name</label><button>Go</button></form>""",
    "bare table": f"""<table><tr><td>{MENU}<td>{STORY}<tr><td><a href=#top>Back to top</a>
        <tr><td>All rights reserved</table>""",
    "page in a form": f"<form>Search <article>{STORY}<p hidden>{NOISE}</p></article></form>",
    "never closed": f"<nav>{MENU}</nav><div>{NOISE}</div><article><b>{STORY}<!-- {NOISE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text.extract_texts_from_html([LAYOUTS[layout]], BLOCK_CLASSIFIER) == [
        f"A title {FIRST} Yes. {SECOND}"
    ]


def test_strips_markup_and_decodes_entities_once():
    page = """<TITLE>t</TITLE><script>x = "</p><p>no";</script><style>p{}</style><!-- <p>no -->
        <p title="a > b">un<B>broken</B> 1 < 2<br>&lt;b&gt; &amp;lt; &#x1F600;\t\n&eacute;</p>
        <div>a <a href="/">link here</a><i class="x"""
    actual = [(block.text, block.link_words) for block in extract_text_blocks(page)]
    assert actual == [("unbroken 1 < 2 <b> &lt; 😀 é", 0), ("a link here", 2)]


TOKENS = [
    *"<>/\"'= a&#;",
    "<p>",
    "</p>",
    "<a href>",
    "</a>",
    "<div",
    "</div>",
    "<!--",
    "<nav>",
]
TOKENS += ["9" * 5000]


@given(st.lists(st.sampled_from(TOKENS), max_size=30).map("".join))
def test_malformed_html_yields_whitespace_normalized_text(page):
    [text] = main_text.extract_texts_from_html([page], BLOCK_CLASSIFIER)
    assert text == " ".join(text.split())


def test_classifier_is_accurate_on_held_out_pages():
    blocks = main_text.load_labelled_blocks()
    correct = []
    for page in {row["page"] for row in blocks}:
        tree = main_text.train_block_classifier(
            row for row in blocks if row["page"] != page
        )
        features, labels = main_text.build_training_data(
            row for row in blocks if row["page"] == page
        )
        correct += list(predict(tree, features) == labels)
    assert np.mean(correct) > 0.85


def test_handles_edge_case_rows_and_very_long_page(spark):
    long_page = "<article>" + "<div>word " * 50_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (2, "u", ""),
        (None, "u", MENU),
        (3, "u", long_page),
    ]
    pages_df = with_clashing_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    expected = [(n, url, "") for n, url, _ in rows[:-1]] + [
        (3, "u", " ".join(["word"] * 50_000))
    ]
    assert values(main_text.extract_main_text(pages_df)) == row_multiset(*expected)
    assert main_text.extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_extracts_articles_from_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    actual = collect_by_id(queries.page_texts(spark, data_dir))
    for page in queries.read_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page.page_id] == (page.page_id, page.url, text, len(text))
