"""Parse HTML pages into trees of block elements with text leaves. Malformed markup is repaired much as in browsers."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

# HTML tags for each node kind. Unlisted tags are treated as inline, except custom elements (hyphenated names).
TAGS_BY_KIND = {
    "text": "",
    "box": "body div section center details figure hgroup dl table tbody thead tfoot tr",
    "paragraph": "p pre blockquote figcaption caption summary",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol",
    "item": "li dt dd",
    "cell": "td th",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form fieldset",
    "furniture": "nav aside footer menu dialog address",
}

# Keywords in a class, id or role attribute that hint at an element's purpose.
HINT_KEYWORDS = {
    "content": "article articlebody body content entry main post prose story text",
    "top": "head header masthead top topbar",
    "comment": "comment commentlist comments discussion disqus replies reply respond response responses reviews",
    "clutter": (
        "ad ads adsbygoogle adslot advert advertisement advertising alert banner bottom breadcrumb breadcrumbs byline "
        "complementary consent contentinfo cookie cookies copyright crumbs cta disclaimer foot footer gdpr legal login "
        "menu meta modal nav navbar navigation newsletter notice pager pagination paywall popular popup promo rail "
        "recommended related search share sharing side sidebar signup social sponsor sponsored subscribe tags teaser "
        "toolbar trending widget"
    ),
}

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(TAGS_BY_KIND.values()) for tag in tags.split()
}
_HINT_BY_KEYWORD = {
    word: 1 << bit
    for bit, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
_TEXT = list(TAGS_BY_KIND).index("text")
_BOX = list(TAGS_BY_KIND).index("box")
_CLUTTER_BIT = 1 << list(HINT_KEYWORDS).index("clutter")

# End-tag patterns for elements whose content is not rendered as text.
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE)
    for tag in "script style title textarea select noscript template iframe svg object canvas video audio".split()
}
_BREAK_TAGS = {"br", "hr"}
_VOID_TAGS = {"img", "input", "meta", "link", "wbr", "source", "embed", "area", "col"}
_CONTROL_TAGS = {"input", "button", "label", "select", "textarea"}
_HEADING_TAGS = {"h1", *TAGS_BY_KIND["heading"].split()}
# Open elements that each start tag implicitly closes. Any block element also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("p", *_HEADING_TAGS), _HEADING_TAGS),
}

_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAMING_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# In names like "has-comments" or "tag-search", the second word does not describe the element itself.
_QUALIFIER = re.compile(r"\b(?:has|no|with|without|tag|category)[-_][\w-]+")
# Python rejects integer strings with thousands of digits, and such values are not valid code points anyway.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class DomForest:
    """DOM nodes for a batch of pages, stored in document order with one array per property.

    A node's descendants follow it, up to its `end` index (exclusive). A root is its own `parent`. Text leaves
    store their content in `texts` and count their total `chars`, link characters, and characters in controls or
    inline boilerplate. Elements count their own inline `tags` and `controls`. `look` is an ID shared by elements
    with identical attributes, or 0 for no attributes.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        builder = _ForestBuilder()
        for page in pages:
            builder.add_page(page)
        self.texts = builder.texts
        columns = np.array(builder.nodes, np.int64).T
        (
            self.parent,
            self.depth,
            self.kind,
            self.look,
            self.chars,
            self.link_chars,
            self.clutter_chars,
        ) = columns
        self.hints = np.array(builder.hints)[self.look]
        self.index = np.arange(len(self.texts))
        self.end = self.index + 1
        self.end[list(builder.ends)] = list(builder.ends.values())
        self.tags, self.controls = (
            np.bincount(node_ids, minlength=len(self.texts))
            for node_ids in builder.inline
        )
        self.roots = np.flatnonzero(self.depth == 0)
        self.page = np.cumsum(self.depth == 0) - 1

    def is_kind(self, *kinds: str) -> np.ndarray:
        return np.isin(self.kind, [list(TAGS_BY_KIND).index(kind) for kind in kinds])

    def has_hint(self, hint: str) -> np.ndarray:
        return self.hints >> list(HINT_KEYWORDS).index(hint) & 1 == 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def over_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * (self.depth > 0), len(values))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where `mask` is true, falling back to its root."""
        ancestors = np.where(mask, self.index, self.parent)
        while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
            ancestors = next_ancestors
        return ancestors


class _ForestBuilder:
    def __init__(self) -> None:
        self.nodes: list[tuple[int, ...]] = []
        self.texts: list[str] = []
        self.ends: dict[int, int] = {}
        self.inline: tuple[list[int], list[int]] = ([], [])
        self.hints, self._looks = [0], {"": 0}
        self._open: list[tuple[str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = self._clutter_chars = 0
        self._in_link, self._clutter_tag = False, ""

    def add_page(self, html: str) -> None:
        self._in_link, self._clutter_tag = False, ""
        self._start("body", 0)
        pos = int(html.startswith("\ufeff"))
        unclosed_tags = set()
        while match := _MARKUP.search(html, pos):
            if match.start() > pos:
                self._add_text(html[pos : match.start()])
            pos, (closing_slash, tag, attributes) = match.end(), match.groups()
            if tag is None or (tag := tag.lower()) == "body":
                continue
            if closing_slash:
                self._end_tag(tag)
                continue
            self._start_tag(tag, attributes)
            if (
                tag in _NON_RENDERED_END_PATTERNS
                and tag not in unclosed_tags
                and not attributes.endswith("/")
            ):
                if end_match := _NON_RENDERED_END_PATTERNS[tag].search(html, pos):
                    pos = end_match.end()
                elif tag in ("script", "style"):
                    pos = len(html)
                else:
                    unclosed_tags.add(tag)
        self._add_text(html[pos:])
        self._end_tag("body")

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _KIND_BY_TAG or "-" in tag:
            self._end_run()
            self._clutter_tag = ""
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
            self._start(tag, self._look(attributes))
        elif tag in _BREAK_TAGS:
            self._end_run()
        else:
            self.inline[tag in _CONTROL_TAGS].append(self._open[-1][1])
            if tag == "a":
                self._in_link = "href" in attributes.lower()
            elif (
                not self._clutter_tag
                and tag not in _VOID_TAGS
                and tag not in _NON_RENDERED_END_PATTERNS
            ):
                self._clutter_tag = (
                    tag
                    if tag in _CONTROL_TAGS
                    or self.hints[self._look(attributes)] & _CLUTTER_BIT
                    else ""
                )

    def _end_tag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag == self._clutter_tag:
            self._clutter_tag = ""
        elif self._open_tags[tag]:
            self._end_run()
            self._clutter_tag = ""
            while self._close() != tag:
                pass
        elif tag == "p":
            self._end_run()

    def _start(self, tag: str, attributes_id: int) -> None:
        node = len(self.nodes)
        parent = self._open[-1][1] if self._open else node
        self.nodes.append(
            (
                parent,
                len(self._open),
                _KIND_BY_TAG.get(tag, _BOX),
                attributes_id,
                0,
                0,
                0,
            )
        )
        self.texts.append("")
        self._open.append((tag, node))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self.ends[node] = len(self.nodes)
        return tag

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text))
        self._run.append(text)
        if self._in_link:
            self._link_chars += len(text)
        if self._clutter_tag:
            self._clutter_chars += len(text)

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                char_counts = (
                    len(text),
                    min(self._link_chars, len(text)),
                    min(self._clutter_chars, len(text)),
                )
                self.nodes.append(
                    (self._open[-1][1], len(self._open), _TEXT, 0, *char_counts)
                )
                self.texts.append(text)
            self._run, self._link_chars, self._clutter_chars = [], 0, 0

    def _look(self, attributes: str) -> int:
        if attributes not in self._looks:
            self._looks[attributes] = len(self.hints)
            self.hints.append(_parse_hints(attributes))
        return self._looks[attributes]


def _parse_hints(attributes: str) -> int:
    hints = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        if (name := name.lower()) in _NAMING_ATTRIBUTES:
            hints |= sum(
                {
                    _HINT_BY_KEYWORD.get(word.lower(), 0)
                    for word in _NAME_WORD.findall(_QUALIFIER.sub("", value))
                }
            )
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            hints |= _CLUTTER_BIT
    return hints
