"""Main text extraction from web pages, using gradient-boosted trees over DOM nodes.

The model predicts whether each node contains any main text. Independent predictions could keep a
paragraph inside a rejected sidebar, so each page is decoded jointly: the result is the most likely
labelling in which every kept node's parent is kept and every kept element keeps at least one child.
"""

from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotunda.llm.arrays import concat_ranges, find_runs
from rotunda.llm.boosting import Forest, fit_forest
from rotunda.llm.dom import (
    BOILERPLATE_HINTS,
    HINT_KEYWORDS,
    NODE_KINDS,
    Nodes,
    parse_pages,
)
from rotunda.llm.frames import with_text_annotations
from rotunda.llm.layouts import generate_training_pages

BLOCK_SEPARATOR = "\n\n"


def extract_main_text(pages_df: DataFrame, model: Forest | None = None) -> DataFrame:
    """Add the main ``text`` of each row's full ``html``, and its length ``n_chars`` in code points.

    Character references are decoded, whitespace and line breaks within a block collapse to a single
    space, and blocks are joined in document order with a blank line. A page that is null, empty or
    has no main text yields an empty string, and a node with even odds is dropped. All rows are
    preserved, including duplicates. Existing ``text`` and ``n_chars`` columns are overwritten.
    """
    model = model or default_extractor()

    def extract_batch(html: pa.Array) -> dict:
        texts = predict_main_texts(html.to_pylist(), model)
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_text_annotations(
        pages_df, "html", extract_batch, "text string, n_chars bigint"
    )


def fit_extractor(examples_df: DataFrame, max_rows: int = 2000) -> Forest:
    """Train on at most ``max_rows`` pages that have both ``html`` and the expected ``text``."""
    labelled_df = examples_df.select("html", "text").na.drop()
    return _fit_on_examples(
        labelled_df.orderBy(F.xxhash64("html", "text")).limit(max_rows).collect()
    )


@cache
def default_extractor() -> Forest:
    """Return a model trained on common page layouts, for corpora with no labelled pages."""
    return _fit_on_examples(generate_training_pages(1000))


def predict_main_texts(pages: list[str | None], model: Forest) -> list[str]:
    nodes = parse_pages(pages)
    keep_mask = decode(
        nodes.parent.tolist(), model.log_odds(compute_node_features(nodes)).tolist()
    )
    blocks = [text if keep else "" for text, keep in zip(nodes.text, keep_mask)]
    roots = np.flatnonzero(nodes.kind == 0)
    return [
        BLOCK_SEPARATOR.join(filter(None, blocks[root : nodes.end[root]]))
        for root in roots
    ]


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the consistent keep mask with the highest total log odds. Parents must precede children."""
    scores = list(log_odds)
    best_child = [None] * len(parents)
    for node in reversed(range(len(parents))):
        if best_child[node] is not None:
            scores[node] += min(scores[best_child[node]], 0)
        if (parent := parents[node]) != node:
            scores[parent] += max(scores[node], 0)
            if best_child[parent] is None or scores[node] >= scores[best_child[parent]]:
                best_child[parent] = node
    keep_mask = [False] * len(parents)
    for node, parent in enumerate(parents):
        is_candidate = scores[node] > 0 or best_child[parent] == node
        keep_mask[node] = is_candidate and (parent == node or keep_mask[parent])
    return keep_mask


def compute_node_features(nodes: Nodes) -> np.ndarray:
    """Return one row per node of markup, ancestor, subtree, position and sibling features."""
    subtree_sums = nodes.subtree_sums
    path_sums = nodes.path_sums
    parent = nodes.parent
    is_kind = {name: nodes.kind == kind for kind, name in enumerate(NODE_KINDS)}
    has_hint = {
        name: nodes.hints >> bit & 1 == 1 for bit, name in enumerate(HINT_KEYWORDS)
    }
    root = np.flatnonzero(is_kind["page"])[np.cumsum(is_kind["page"]) - 1]
    own_chars = np.fromiter(map(len, nodes.text), np.int64, len(nodes.text))

    has_role = {
        name: has_hint[name] | is_kind.get(name, False) for name in HINT_KEYWORDS
    }
    is_landmark, n_titles = is_kind["article"] | is_kind["main"], subtree_sums(
        is_kind["title"]
    )
    is_boilerplate = np.any(
        [has_role[name] for name in BOILERPLATE_HINTS if name != "header"], axis=0
    )
    # A node containing <h1> or <main> is a layout wrapper, even if it is marked as boilerplate.
    in_boilerplate = (
        path_sums(is_boilerplate & (n_titles + subtree_sums(is_kind["main"]) == 0)) > 0
    )
    in_header = path_sums(has_role["header"] & (subtree_sums(is_landmark) == 0)) > 0
    is_content = (has_role["article"] | has_role["main"]) & ~in_boilerplate & ~in_header
    is_landmark &= is_content
    markup_features = [
        *is_kind.values(),
        *has_hint.values(),
        is_boilerplate,
        in_boilerplate,
        in_header,
    ]
    markup_features += [
        path_sums(flags)
        for flags in (is_boilerplate, is_content, is_landmark, is_kind["title"])
    ]
    markup_features += [
        path_sums(is_kind[name])
        for name in ("list", "table", "inset", "heading", "paragraph")
    ]

    n_chars = subtree_sums(own_chars)
    n_blocks = subtree_sums(is_kind["text"])
    own_plain_chars = (own_chars - nodes.link_chars) * ~in_boilerplate
    plain_chars = subtree_sums(own_plain_chars)
    link_density = subtree_sums(nodes.link_chars) / (n_chars + 1e-9)
    text_fraction = plain_chars / (plain_chars[root] + 1e-9)
    n_landmarks = subtree_sums(is_landmark)
    n_content = subtree_sums(is_content)
    subtree_features = [
        link_density,
        text_fraction,
        n_chars / (n_blocks + 1e-9),
        plain_chars / (n_chars + 1e-9),
        n_titles,
    ]
    subtree_features += [n_landmarks, n_content, n_blocks, subtree_sums(nodes.controls)]
    subtree_features += [
        values[ancestor]
        for values in subtree_features[:7]
        for ancestor in (parent, parent[parent])
    ]
    subtree_features += [
        n_chars / subtree_sums(nodes.inline_tags + 1),
        n_landmarks[root],
        n_content[root],
    ]

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[root]

    # A page's main container is the innermost one that holds most of its plain text.
    has_most_text = (text_fraction > 0.6) & (n_blocks > 1)
    position_features = [
        path_sums(np.ones(len(parent))),
        path_sums(has_most_text & (subtree_sums(has_most_text) == 1)),
    ]
    position_features += [
        sum_preceding(own_plain_chars) / (plain_chars[root] + 1e-9),
        sum_preceding(is_kind["title"]),
        n_titles[root],
    ]

    by_parent = np.argsort(
        np.where(is_kind["page"], -parent - 1, parent), kind="stable"
    )
    _, group_sizes = find_runs(parent[by_parent], is_kind["page"][by_parent])
    n_before, n_after, prev_sibling, next_sibling = np.empty((4, len(parent)), np.int64)
    n_before[by_parent], n_after[by_parent] = concat_ranges(0, group_sizes), np.repeat(
        group_sizes, group_sizes
    ) - concat_ranges(1, group_sizes)
    prev_sibling[by_parent], next_sibling[by_parent] = np.roll(by_parent, 1), np.roll(
        by_parent, -1
    )
    sibling_features = [n_before, n_after, n_chars / (n_chars[parent] + 1e-9)]
    sibling_features += [
        np.bincount(parent, is_kind["paragraph"])[parent] / (n_before + n_after + 1)
    ]
    for has_sibling, sibling in (
        (n_before > 0, prev_sibling),
        (n_after > 0, next_sibling),
    ):
        sibling_features += [
            np.where(has_sibling, values[sibling], -1)
            for values in (link_density, text_fraction)
        ]
    return np.stack(
        [*markup_features, *subtree_features, *position_features, *sibling_features],
        axis=1,
        dtype=np.float32,
    )


def _fit_on_examples(examples: Iterable[tuple[str, str]]) -> Forest:
    examples = list(examples)
    if not examples:
        raise ValueError("there is no labelled page to learn from")
    nodes = parse_pages([html for html, _ in examples])
    expected_blocks = [set(text.split(BLOCK_SEPARATOR)) - {""} for _, text in examples]
    page_indices = np.cumsum(nodes.kind == 0) - 1
    is_main = np.array(
        [
            text in expected_blocks[page_idx]
            for text, page_idx in zip(nodes.text, page_indices)
        ]
    )
    return fit_forest(compute_node_features(nodes), nodes.subtree_sums(is_main) > 0)
