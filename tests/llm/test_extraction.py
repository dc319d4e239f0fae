import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from hoptally.llm.extraction.dom import DomForest
from hoptally.llm.extraction.layouts import generate_example_pages
from hoptally.llm.extraction.model import decode, extract_main_text, fit_extractor
from hoptally.llm.tables import load
from hoptally.sources.tables import literal_table
from tests.llm.support import (
    assert_columns_preserved,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan

TITLE = generate_text(6, "title")
FIRST = generate_text(70, "first")
SECOND = generate_text(45, "second")
OTHER = generate_text(35, "other")
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p>"
NAV_LINKS_HTML = "".join(f"<li><a href='/{n}'>Section {n}</a>" for n in range(5))
# Handwritten layouts, independent of the model's training layouts.
HANDWRITTEN_PAGES = {
    "semantic": (
        f"<header><h1>Site</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}</article>"
        f"<section id='comments'><h2>Comments</h2>{f'<article><p>{OTHER} {OTHER}</p></article>' * 9}</section></main>"
        f"<aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>"
    ),
    "classes": (
        f"<div id='cookieBanner'>{OTHER}<button>OK</button></div><div class='layout with-sidebar'>"
        f"<div class='post'>{ARTICLE_HTML}<div class='share'><a href='#'>Share</a></div></div>"
        f"<div class='sidebar'><h3>About</h3><p>{OTHER}</p></div></div><div class='comment'><p>{OTHER}</p></div>"
    ),
    "inserts": (
        f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p><div class='ad'><p>{OTHER}</p></div><p>Yes.</p>"
        f"<aside>{OTHER}</aside><p>{SECOND}</p><form><p>Get our letter</p><input></form></article>"
    ),
    "no hints": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div><div>{ARTICLE_HTML}</div><div><ul>{NAV_LINKS_HTML}</ul></div></div><div>(c) Us</div>",
    "table": f"<TABLE><TR><TD><UL>{NAV_LINKS_HTML}</UL><TD>{ARTICLE_HTML}<TR><TD colspan=2><a href=/>Home</a> (c) Us</TABLE>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(generate_example_pages(spark))


def extract(spark, extractor, htmls):
    pages_df = literal_table(spark, enumerate(htmls), "page_id BIGINT, html STRING")
    return [
        row.text
        for row in extract_main_text(pages_df, extractor).orderBy("page_id").collect()
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<title>t</title><script>'</p>'</script><STYLE>p{}</STYLE ><!-- <p>c --><p>a<p>b",
            ["a", "b"],
        ),
        (
            "<p title='a>b'> x\n\t<b>y</b>z &amp;lt; &#233;&nbsp;</p>1 < 2<br>3",
            ["x yz &lt; é", "1 < 2", "3"],
        ),
        ("</div><div>a<div>b</div>c<svg/>d<script>never closed", ["a", "b", "cd"]),
        ("<p>cut off <a href='", ["cut off"]),
        pytest.param(f"a&#{'9' * 5000};b", ["a\ufffdb"], id="endless number"),
    ],
)
def test_markup_is_split_into_blocks(html, blocks):
    assert list(filter(None, DomForest([html]).texts)) == blocks


def test_decode_returns_highest_scoring_consistent_mask():
    forest = DomForest(["<div><p>a</p>b</div><ul><li>c<li>d</ul>"])
    is_text = forest.is_kind("text")
    masks = [np.array(mask) for mask in product([False, True], repeat=len(is_text))]
    consistent_masks = [
        mask
        for mask in masks
        if (is_text | (mask == (forest.over_children(mask) > 0))).all()
    ]
    for scores in np.random.default_rng(0).normal(size=(200, len(is_text))):
        assert (
            decode(forest, scores)
            == max(consistent_masks, key=lambda mask: scores[mask].sum())
        ).all()


def test_precision_and_recall_on_held_out_pages(spark, extractor):
    rows = extract_main_text(
        generate_example_pages(spark, 400, seed=1), extractor
    ).collect()
    pairs = [
        (set(row.text.split("\n")), set(row.main_text.split("\n"))) for row in rows
    ]
    n_correct = sum(len(pred & gold) for pred, gold in pairs)
    assert n_correct >= 0.97 * sum(
        len(pred) for pred, _ in pairs
    ) and n_correct >= 0.97 * sum(len(gold) for _, gold in pairs)


def test_extracts_article_from_handwritten_layouts(spark, extractor):
    text_by_layout = dict(
        zip(HANDWRITTEN_PAGES, extract(spark, extractor, HANDWRITTEN_PAGES.values()))
    )
    assert text_by_layout == dict.fromkeys(
        HANDWRITTEN_PAGES, f"{TITLE}\n{FIRST}\nYes.\n{SECOND}"
    )


def test_extracts_exact_article_from_crawled_pages_without_shuffle(
    spark, extractor, medium_tables
):
    extracted_df = extract_main_text(load(spark, medium_tables, "pages"), extractor)
    for row in extracted_df.collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text == "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )
        assert row.n_chars == len(row.text)
    assert "Exchange" not in get_physical_plan(extracted_df)


def test_handles_edge_case_pages(spark, extractor):
    paragraphs = [generate_text(20, n) for n in range(20_000)]
    htmls = [
        None,
        "",
        "<p> </p>",
        FIRST,
        FIRST,
        f"{'<div>' * 5000}<p>{FIRST}",
        f"<article><p>{'<p>'.join(paragraphs)}",
    ]
    assert extract(spark, extractor, htmls) == [
        "",
        "",
        "",
        FIRST,
        FIRST,
        FIRST,
        "\n".join(paragraphs),
    ]
    assert extract(spark, extractor, []) == []
    pages_df = with_clashing_columns(
        literal_table(spark, [(None, ARTICLE_HTML)], "page_id BIGINT, html STRING"),
        "text",
    )
    assert_columns_preserved(extract_main_text(pages_df, extractor))
