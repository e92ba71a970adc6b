"""Tests for main text extraction from HTML. All pages are synthetic."""

import re
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rotunda.llm import jobs
from rotunda.llm.boosting import fit_forest
from rotunda.llm.dom import parse_pages
from rotunda.llm.extraction import (
    decode,
    default_extractor,
    extract_main_text,
    fit_extractor,
    predict_main_texts,
)
from rotunda.llm.layouts import generate_training_pages
from tests.compare import assert_same_rows
from tests.llm.samples import prose, add_conflicting_columns

ONE = prose(1, 60)
TWO = prose(2, 45)
OTHER = prose(3, 70)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><h2>More</h2><p>{TWO}</p><p>End.</p>"
PAGE_LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Site</a></h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>
        {ARTICLE_HTML}<aside><p>{OTHER}</p></aside><footer>Filed under news</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{OTHER}</p></article></section></main>
        <footer><p>{OTHER}</p></footer>""",
    "class_names": f"""<div class="cookie-banner">We use cookies. <button>OK</button></div>
        <div id=menu>{NAV_LINKS_HTML}</div><div class="layout has-sidebar"><div class="postBody">{ARTICLE_HTML}
        <div class="ad-slot">{OTHER}</div><div class="comment"><p>{OTHER}</p></div></div>
        <div class="sidebar"><h3>About</h3><p>{OTHER}</p></div></div>
        <div id="footer">Legal</div>""",
    "no_clues": f"""<div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>
        <div>{NAV_LINKS_HTML}<p>Site, 2020</p></div></div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2><a href=/>Contact</a></table>",
    "in_a_form": f"""<form><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}
        <form><p>Sign up for our letter</p><input></form></article></form>""",
    "nothing_else": ARTICLE_HTML,
    "unclosed_inline": f"""<a name=top><font><nav>{NAV_LINKS_HTML}</nav><article><p><i><a href=/></a></font>
        {ARTICLE_HTML}</article><footer>{OTHER}</footer>""",
}
HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <a> </a> <b <li> <td> <svg> <script> <!-- -->".split()
)
HTML_FRAGMENTS += ["<button>", "</button>", ">", "<", '"', "=", "&am", "é"]


def extract_text_blocks(html: str) -> list[str]:
    return [text for text in parse_pages([html]).text if text]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p><b>a\n <i>b</i>c<br>d<p>e</b></p>f", ["a bc d", "e", "f"]),
        (
            "<p id='1>0'>&lt;b&gt; &amp;amp; &#x1D49C;&nbsp;&copy 1 < 2",
            ["<b> &amp; 𝒜 © 1 < 2"],
        ),
        ("<title>t</title><SCRIPT>a='</p>'</Script >b<!-- <p> -->c<style>p{", ["bc"]),
        (
            "a<div hidden><p>b</div><span style='display: none'>c</span><svg/>d",
            ["a", "d"],
        ),
        (
            "<p class='not hidden'>a<button><div>b</div></button><ul><li>c<li>d</ul><a",
            [*"acd"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["unclosed", "references", "raw_text", "hidden", "cut_off", "long_numbers"],
)
def test_html_parsing_matches_browser_behavior(html, expected):
    assert extract_text_blocks(html) == expected


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join), min_size=1
    )
)
def test_malformed_pages_are_isolated_within_batch(pages):
    model = default_extractor()
    assert predict_main_texts(pages, model) == [
        predict_main_texts([page], model)[0] for page in pages
    ]


@pytest.mark.parametrize("seed", range(20))
def test_decode_finds_optimal_consistent_labeling(seed):
    rng = np.random.default_rng(seed)
    parents = [0, *(int(rng.integers(node)) for node in range(1, 9))]
    log_odds = rng.normal(size=9)

    def is_consistent(keep_mask):
        parents_with_kept_child = {
            parent for node, parent in enumerate(parents) if node and keep_mask[node]
        }
        return all(
            keep_mask[parent] == (parent in parents_with_kept_child)
            for parent in parents
        )

    best_mask = max(
        filter(is_consistent, product([False, True], repeat=9)), key=log_odds.dot
    )
    assert decode(parents, log_odds.tolist()) == list(best_mask)


def test_forest_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 3)).astype(np.float32)
    labels = (features[:, 0] > 0.5) != (features[:, 1] > 0)
    forest = fit_forest(features[:3000], labels[:3000], n_trees=20, depth=3)
    assert np.mean((forest.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.96


def test_exact_match_rate_on_held_out_layouts():
    pages, expected = zip(*generate_training_pages(300, seed=1))
    assert (
        np.mean(
            np.array(predict_main_texts(list(pages), default_extractor())) == expected
        )
        > 0.95
    )


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_handwritten_layouts(layout):
    (text,) = predict_main_texts(
        [f"<html><body>{PAGE_LAYOUTS[layout]}</body></html>"], default_extractor()
    )
    assert text.split("\n\n") == ["Title", ONE, "More", TWO, "End."]


def test_handles_edge_case_pages(spark):
    long_html = (
        f"<nav>{NAV_LINKS_HTML}</nav><article><h1>T</h1>{f'<p>{TWO}' * 5000}</article>"
    )
    nested_html = f"<article>{'<div>' * 5000}<h1>𝒜</h1><p>{ONE}"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (4, long_html),
        (None, nested_html),
        (None, nested_html),
    ]
    pages = add_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, html string")
    )
    expected = [(1, ""), (2, ""), (3, ""), (4, "T" + f"\n\n{TWO}" * 5000)]
    expected += [(None, f"𝒜\n\n{ONE}")] * 2
    extracted_df = extract_main_text(pages.withColumn("text", pages.page_id))
    assert_same_rows(
        extracted_df.select("page_id", "text", "n_chars"),
        [(*p, len(p[1])) for p in expected],
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_fit_extractor_learns_from_custom_examples(spark):
    def make_example(seed):
        return (
            f"<article><p>{prose(seed, 30)}</article><aside>{prose(-seed, 9)}</aside>",
            prose(-seed, 9),
        )

    examples = spark.createDataFrame(
        [make_example(n) for n in range(1, 40)], "html string, text string"
    )
    model = fit_extractor(examples)
    assert predict_main_texts([make_example(99)[0]], model) == [make_example(99)[1]]


def test_job_extracts_article_text_from_each_page(spark, sample_dir):
    def extract_article(html):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.S)[1]
        )
        texts = (
            " ".join(unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
        )
        return "\n\n".join(filter(None, texts))

    pages = jobs.read_corpus_table(spark, sample_dir, "pages").collect()
    expected = [
        (p.page_id, p.url, extract_article(p.html), len(extract_article(p.html)))
        for p in pages
    ]
    assert_same_rows(jobs.page_texts(spark, sample_dir), expected)
