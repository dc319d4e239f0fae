"""Language-independent DOM node features for the main-text extraction model."""

from __future__ import annotations

import numpy as np

from hoptally.llm.extraction.dom import HINT_KEYWORDS, TAGS_BY_KIND, DomForest

# Sentinel for a distance or ratio that has no reference node.
_ABSENT = 99


def node_features(forest: DomForest) -> np.ndarray:
    """Build the feature matrix, with one row per node and one column per feature."""
    columns = [
        *_element_features(forest),
        *_density_features(forest),
        *_sibling_features(forest),
        *_context_features(forest),
    ]
    return np.array(columns, np.float32).T


def _element_features(forest: DomForest) -> list[np.ndarray]:
    """Encode each node's tag kind, attribute hints and depth. Text nodes use their parent's kind and hints."""
    is_text = forest.is_kind("text")
    element = np.where(is_text, forest.parent, forest.index)
    kind_flags = [
        forest.is_kind(kind)[element] for kind in TAGS_BY_KIND if kind != "text"
    ]
    return [
        is_text,
        *kind_flags,
        *(forest.has_hint(hint)[element] for hint in HINT_KEYWORDS),
        forest.depth,
    ]


def _density_features(forest: DomForest) -> list[np.ndarray]:
    """Compute text length, link density and control density for each subtree and its enclosing elements."""
    chars = forest.below(forest.chars)
    root = forest.roots[forest.page]
    parent = forest.parent
    grandparent = forest.parent[forest.parent]
    link_density = _safe_ratio(forest.below(forest.link_chars), chars)
    control_density = _safe_ratio(100 * forest.below(forest.controls), chars)
    char_offset = np.cumsum(forest.chars) - forest.chars
    return [
        chars,
        _safe_ratio(chars, forest.below(forest.tags + ~forest.is_kind("text"))),
        _safe_ratio(chars, chars[root]),
        _safe_ratio(chars[grandparent], chars[root]),
        _safe_ratio(char_offset - char_offset[root], chars[root]),
        _safe_ratio(forest.below(forest.clutter_chars), chars),
        *(link_density[nodes] for nodes in (forest.index, parent, grandparent)),
        *(control_density[nodes] for nodes in (forest.index, grandparent)),
    ]


def _sibling_features(forest: DomForest) -> list[np.ndarray]:
    element = np.where(forest.is_kind("text"), forest.parent, forest.index)
    parent = forest.parent[element]
    chars = forest.below(forest.chars)
    sibling_count = forest.over_children(chars > 0)[parent]
    return [
        sibling_count,
        _safe_ratio(forest.over_children(_is_paragraph(forest))[parent], sibling_count),
        _safe_ratio(chars[parent], sibling_count),
        _safe_ratio(chars[element], chars[parent]),
    ]


def _context_features(forest: DomForest) -> list[np.ndarray]:
    """Encode the regions each node is in or contains, and its position relative to the title and main container."""
    root = forest.roots[forest.page]
    chars = forest.below(forest.chars)
    is_title = forest.is_kind("title")
    is_article = forest.is_kind("article", "main")
    regions = {
        "furniture": forest.is_kind("furniture"),
        "comment": forest.has_hint("comment"),
        "clutter": forest.has_hint("clutter"),
        "form": forest.is_kind("form"),
        "top": forest.is_kind("header") | forest.has_hint("top"),
    }
    # A region containing both the title and prose is a wrapper with a misleading name, such as "sidebar-left".
    contains_title = (
        forest.below(is_title & (forest.below(forest.link_chars) < chars)) > 0
    )
    prose_chars = (forest.chars - forest.link_chars - forest.clutter_chars).clip(0)
    is_wrapper = (
        contains_title
        & (forest.below(prose_chars) > 0.15 * forest.below(prose_chars)[root])
        & ~regions["top"]
    )
    is_wrapper |= forest.below(forest.is_kind("main")) > 0
    is_boilerplate = np.logical_or.reduce(list(regions.values())) & ~is_wrapper
    boilerplate_depth = forest.above(is_boilerplate)

    article_depth = forest.above(is_article)
    main_node = _find_main_container(
        forest,
        prose_chars * 0.02**boilerplate_depth * (1 + 2 * (article_depth > 0)),
        contains_title,
    )
    contains_main = forest.below(forest.index == main_node) > 0
    common_ancestor = forest.nearest(contains_main)
    title_ancestor = forest.nearest(contains_title)
    boilerplate_ancestor = forest.nearest(is_boilerplate)
    content_ancestor = forest.nearest(is_article | forest.has_hint("content"))
    cumulative_titles = np.cumsum(is_title)
    main_ancestor = forest.nearest(forest.is_kind("article", "cell"))[main_node]
    matches_main = (
        (forest.look == forest.look[main_node])
        & (forest.look > 0)
        & (forest.depth == forest.depth[main_node])
    )

    def distance_to(ancestor: np.ndarray) -> np.ndarray:
        return np.where(
            ancestor == root, _ABSENT, forest.depth - forest.depth[ancestor]
        )

    return [
        *(
            forest.above(region & ~is_wrapper & ~contains_main)
            for region in regions.values()
        ),
        boilerplate_depth - boilerplate_depth[common_ancestor],
        distance_to(boilerplate_ancestor),
        distance_to(content_ancestor),
        article_depth,
        contains_main[content_ancestor] & (content_ancestor != root),
        (main_ancestor != root)
        & (forest.above(forest.index == main_ancestor) == 0)
        & ~contains_main,
        (forest.above(matches_main) > 0) | (common_ancestor == main_node),
        contains_main,
        common_ancestor == main_node,
        forest.depth - forest.depth[common_ancestor],
        forest.depth[main_node] - forest.depth[common_ancestor],
        forest.above(
            forest.is_kind("box")
            & ~contains_main
            & ~matches_main
            & ~_is_paragraph(forest)
        ),
        np.sign(forest.index - main_node),
        _safe_ratio(chars, chars[main_node]),
        boilerplate_depth[main_node],
        forest.above(is_title) + forest.below(is_title) > 0,
        distance_to(title_ancestor),
        title_ancestor == title_ancestor[main_node],
        cumulative_titles - cumulative_titles[root],
        _safe_ratio(forest.below(prose_chars * (boilerplate_depth == 0)), chars),
    ]


def _find_main_container(
    forest: DomForest, prose_chars: np.ndarray, contains_title: np.ndarray
) -> np.ndarray:
    """For each node, return its page's container with the most direct prose, favouring those containing the title."""
    container = forest.nearest(
        ~forest.is_kind("text", "list", "item") & ~_is_paragraph(forest)
    )
    direct_score = np.bincount(
        container, np.sqrt(prose_chars) + prose_chars / 20, len(prose_chars)
    )
    score = (direct_score + forest.over_children(direct_score) / 3) * (
        1 + contains_title * (forest.depth > 0)
    )
    best_nodes = np.flatnonzero(
        score == np.maximum.reduceat(score, forest.roots)[forest.page]
    )
    return best_nodes[np.searchsorted(best_nodes, forest.roots)][forest.page]


def _is_paragraph(forest: DomForest) -> np.ndarray:
    """Flag paragraphs, headings, and the attribute-less wrappers around one text node that some sites use instead."""
    is_text_wrapper = (
        forest.is_kind("box")
        & (forest.look == 0)
        & (forest.below(forest.is_kind("text")) == 1)
    )
    return forest.is_kind("paragraph", "heading", "title") | is_text_wrapper


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
