"""Test main text extraction on synthetic pages with known article text."""

import html
import re

import numpy as np
from pyspark.sql import functions as F

from recordflow.llm import queries
from recordflow.llm.html_blocks import FEATURES, extract_text_blocks
from recordflow.llm.html_extraction import extract_main_text, fit_block_tree
from recordflow.llm.labelled_pages import generate_labelled_pages
from tests.llm.corpus import data_dir, get_executed_plan, generate_prose, table
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df, collect_rows

FIRST = generate_prose(1, 70)
SECOND = generate_prose(2, 45)
REMARK = generate_prose(3, 150)
MENU = "<ul><li><a href='/'>Home</a><li><a href='/a?x>1'>About us</a></ul>"
BODY = f"<h1>A title</h1><p>{FIRST}<p>Short.</p><h2>More</h2><p>{SECOND}</p>"
ARTICLE = f"A title\n\n{FIRST}\n\nShort.\n\nMore\n\n{SECOND}"

EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    f"<nav>{MENU}</nav><footer>All rights reserved.</footer>": "",
    FIRST: FIRST,
    f"""<HEADER><h1>Site</h1><nav>{MENU}</nav></HEADER><div id=cookieBanner>{SECOND}</div><main>
        <article>{BODY}<div class="ad slot">Buy things now</div><footer>Filed under news</footer>
        <section class="comments"><article><p>{REMARK}</p></article></section></article>
        <aside><p>{REMARK}</p></aside><form><p>Sign up here</p></form></main>""": ARTICLE,
    f"""<body class="has-sidebar"><div class="menu">{MENU}</div><div class="content with-ads">{BODY}
        </div><div class="comment-list"><p>{REMARK}</p></div>
        <div id="footer">Imprint</div>""": ARTICLE,
    f"<div>{MENU}</div><div>{BODY}</div><div>Copyright of somebody</div>": ARTICLE,
    f"<form id=page><nav>{MENU}</nav><div>{BODY}</div></form>": ARTICLE,
    f"<article>{BODY}</article><article><h3><a>Next</a></h3><p>{SECOND}</p></article>": ARTICLE,
    f"<main><h1 id=search-tips>Tips</h1><div class=entry><p>{FIRST}</main>": f"Tips\n\n{FIRST}",
    f"<article><header><h1>A title</h1></header><p>{FIRST}": f"A title\n\n{FIRST}",
    """<article><p> caf&eacute; &amp;amp; <b>bo</b>ld&#33;<br>1 < 2\n\t&#x1F642; <!-- <p>no</p> -->
        <script>let a = "</p>no";</script><style>p {}</style><span hidden>no</span>
        <span class="advert">no</span><button>no</button>&lt;end&gt;<p>cut <a href="x""": (
        "café &amp; bold! 1 < 2 🙂 <end>\n\ncut"
    ),
    f"<article><p>&#{'9' * 5000};</article><!-- unclosed {SECOND}": "�",
    f"<article>{'<div><b>' * 20_000}{f'<p>{SECOND}</i>' * 5000}": "\n\n".join(
        [SECOND] * 5000
    ),
}


def test_extracts_exact_article_text_from_generated_pages(spark):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n\n".join(filter(None, blocks))

    result = queries.page_texts(spark, data_dir("sf0.1"))
    expected = [
        (page.page_id, page.url, extract_article(page.html))
        for page in table("pages", "sf0.1")
    ]
    assert_same_rows(result, [(*row, len(row[2])) for row in expected])
    assert "Exchange" not in get_executed_plan(result)


def test_handles_varied_layouts_malformed_html_duplicates_and_column_collisions(spark):
    pages = create_df(
        spark, [(page,) for page in EXPECTED_TEXT_BY_HTML] * 2, "html string"
    )
    actual = collect_rows(
        extract_main_text(pages.withColumns({"text": F.lit(1), "n_chars": F.lit("x")}))
    )
    assert len(actual) == 2 * len(EXPECTED_TEXT_BY_HTML)
    for row in actual:
        assert (row.text, row.n_chars) == (
            EXPECTED_TEXT_BY_HTML[row.html],
            len(EXPECTED_TEXT_BY_HTML[row.html]),
        )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_block_features_include_neighbour_statistics():
    texts, features = extract_text_blocks(
        "<p><a>a b</a> c d</p><p>e</p><p><a>f g h</a></p>"
    )
    assert texts == ["a b c d", "e", "f g h"]
    assert features[1][:6] == (1, 0, 4, 0.5, 3, 1) and len(features[1]) == len(FEATURES)


def test_exact_match_rate_on_held_out_layouts(spark):
    nested_pages = [
        page
        for n, page in enumerate(generate_labelled_pages(800, seed=1))
        if n % 4 != 3
    ]
    actual = collect_rows(
        extract_main_text(create_df(spark, nested_pages, "html string, truth string"))
    )
    assert np.mean([row.text == row.truth for row in actual]) > 0.9


def test_extracts_flat_pages_using_only_word_and_link_features(spark):
    flat_pages = create_df(
        spark, generate_labelled_pages(800, seed=1)[3::4], "html string, truth string"
    )
    actual = collect_rows(extract_main_text(flat_pages))
    extracted_words = " ".join(row.text for row in actual).split()
    assert not any(re.search("<(div|article|nav)", row.html) for row in actual)
    assert extracted_words.count("content") > 0.97 * sum(
        len(row.truth.split()) for row in actual
    )
    assert extracted_words.count("other") < 0.1 * sum(
        row.html.count("other") for row in actual
    )


def test_block_tree_learns_custom_labels(spark):
    rows = [
        (f"<h1>Title {n}</h1><p>{generate_prose(n, 30 + n)}</p>", f"Title {n}")
        for n in range(30)
    ]
    title_tree = fit_block_tree(
        create_df(spark, [*rows, (None, None)], "html string, text string")
    )
    pages = create_df(spark, [(f"<h1>New one</h1><p>{FIRST}</p>",)], "html string")
    assert extract_main_text(pages, title_tree).first().text == "New one"
