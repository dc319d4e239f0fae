"""Synthetic training pages for when no labelled data is available: placeholder text in common page layouts.

Pages range from semantic HTML5, through descriptive class names only, to markup with no hints at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from random import Random
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession

from hoptally.llm.frames import map_partition_rows

# Tags and class names commonly used for each page component.
_PARTS = {
    "top": ("header", "header site-header masthead top-bar"),
    "menu": ("nav", "menu nav main-nav navbar breadcrumbs pagination main-menu"),
    "notice": ("dialog aside div", "cookie-notice consent alert banner modal"),
    "advert": ("aside div div", "ad advert ad-slot sponsored promo in-article-ad"),
    "sidebar": ("aside", "sidebar side-col right-rail widget-area"),
    "related": (
        "aside nav",
        "related related-posts recommended share social tags article-share",
    ),
    "form": ("form", "newsletter search subscribe login"),
    "comments": ("section", "comments comment-list discussion replies post-comments"),
    "comment": ("article li div", "comment reply comment-body"),
    "footer": ("footer", "footer site-footer bottom legal"),
    "byline": ("address footer div", "byline post-meta entry-meta"),
    "heading": ("header", "entry-header post-head title"),
    "main": ("main", "main content main-content page-body"),
    "article": ("article", "post article entry story post-has-comments"),
    "prose": ("section div", "entry-content article-body text prose"),
}
_WRAPPER_NAMES = "page wrapper container row inner grid site page-content sidebar-left nav-closed".split()


def generate_example_pages(
    spark: SparkSession, num_pages: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate `num_pages` rows of `html, main_text`. The output is deterministic for a given seed."""

    def generate_partition(rows: Iterator[dict]) -> Iterator[tuple[str, str]]:
        for generator in (_PageGenerator(f"{seed}/{row['id']}") for row in rows):
            yield generator.page(), "\n".join(generator.main_text)

    return map_partition_rows(
        spark.range(num_pages), generate_partition, "html STRING, main_text STRING"
    )


class _PageGenerator:
    """Generates one synthetic page.

    `semantic` and `named` are the probabilities that a component gets a semantic tag and a descriptive class name.
    """

    def __init__(self, seed: str) -> None:
        self.random = Random(seed)
        self.semantic, self.named = self.random.choice(
            [(1, 1), (1, 0.5), (1, 0), (0.5, 1), (0, 1), (0, 1), (0, 0)]
        )
        self.looks: dict[str, tuple[str, str]] = {}
        self.typical_words = self.random.choice(
            [4, 12, 25, 40, 60, 90] if self.named else [25, 40, 60, 90]
        )
        self.main_text: list[str] = []

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, factory: Callable[[], str], min_count: int, max_count: int) -> str:
        return "".join(
            factory() for _ in range(self.random.randint(min_count, max_count))
        )

    def maybe(self, probability: float, *factories: Callable[[], str]) -> str:
        return "".join(factory() for factory in factories if self.chance(probability))

    def words(self, min_words: int, max_words: int) -> str:
        letters = "".join(self.random.choices(ascii_lowercase, k=9))
        return " ".join(
            letters[: 5 + i * 3 % 5]
            for i in range(self.random.randint(min_words, max_words))
        )

    def part(self, name: str, inner_html: str) -> str:
        tags, classes = (options.split() for options in _PARTS[name])
        if name not in self.looks or name not in ("prose", "comment"):
            tag = self.random.choice(tags) if self.chance(self.semantic) else "div"
            use_descriptive_class = self.chance(self.named) or (
                self.named and tag in ("div", "section")
            )
            self.looks[name] = tag, (
                self.random.choice(classes)
                if use_descriptive_class
                else f"x{self.random.randrange(99)}"
            )
        tag, class_name = self.looks[name]
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def wrapped(self, inner_html: str, probability: float = 0.3) -> str:
        while self.chance(probability):
            inner_html = f"<div>{inner_html}</div>"
        return inner_html

    def link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self.words(1, max_words)}</a>'

    def links(self, max_words: int = 2) -> str:
        if self.chance(0.7):
            return f"<ul>{self.some(lambda: f'<li>{self.link(max_words)}</li>', 1, 6)}</ul>"
        return self.random.choice([" ", " | "]).join(
            self.link(max_words) for _ in range(self.random.randint(2, 6))
        )

    def filler(self, max_words: int = 30) -> str:
        text = self.words(2, max_words) + self.maybe(0.25, lambda: f" {self.link()}")
        return self.random.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}<br>"]
        ).format(text)

    def caption(self) -> str:
        return "<h{0}>{1}</h{0}>".format(self.random.randint(2, 4), self.words(1, 4))

    def button(self) -> str:
        return f"<button>{self.words(1, 2)}</button>"

    def menu(self) -> str:
        return self.part("menu", self.links())

    def top(self) -> str:
        logos = [
            f"<h1>{self.link()}</h1>",
            f"<h1>{self.words(1, 3)}</h1>",
            self.link(),
            self.filler(4),
        ]
        logo = self.random.choice(logos)
        return self.part(
            "top",
            self.wrapped(
                logo + self.maybe(0.4, lambda: self.filler(14), self.menu, self.form)
            ),
        )

    def notice(self) -> str:
        return self.part(
            "notice",
            self.filler(60) + self.maybe(0.6 if self.named else 1, self.button),
        )

    def advert(self) -> str:
        inner_html = (
            self.random.choice([self.words(1, 30), self.filler(50), self.link(12)])
            if self.named
            else self.link(12)
        )
        return self.part("advert", inner_html)

    def related(self) -> str:
        return self.part("related", self.maybe(0.6, self.caption) + self.links(9))

    def form(self) -> str:
        fields = (
            self.some(lambda: f"<p><label>{self.words(1, 3)}</label><input></p>", 0, 2)
            or "<input>"
        )
        return self.part(
            "form", self.maybe(0.5, self.caption, self.filler) + fields + self.button()
        )

    def teaser(self) -> str:
        return self.part("article", f"<h3>{self.link(9)}</h3>{self.filler(40)}")

    def teasers(self) -> str:
        return f"<section>{self.maybe(0.5, self.caption)}{self.some(self.teaser, 2, 4)}</section>"

    def blurb(self) -> str:
        return f"<div>{self.filler(50)}</div>"

    def sidebar(self) -> str:
        factories = [self.related, self.advert, self.form, self.teaser, self.links]
        factories += [
            lambda: self.wrapped(
                self.maybe(0.6, self.caption) + self.filler(80 if self.named else 30)
            )
        ] * 2
        return self.part(
            "sidebar", self.some(lambda: self.random.choice(factories)(), 1, 3)
        )

    def comments(self) -> str:
        def build_comment() -> str:
            author = self.random.choice(
                [self.link(), f"<b>{self.words(1, 2)}</b>", self.filler(4)]
            )
            body = self.some(
                lambda: self.filler(
                    self.random.choice([15, 40, 120] if self.named else [15, 40])
                ),
                1,
                2,
            )
            return self.part(
                "comment",
                author + (self.part("prose", body) if self.chance(0.3) else body),
            )

        thread = (
            self.maybe(0.7, self.caption)
            + self.some(build_comment, 1, 6)
            + self.maybe(0.3, self.form)
        )
        return self.part("comments", thread)

    def footer(self) -> str:
        footer_text = (
            self.words(3, 40) if self.chance(0.3) else self.some(self.filler, 1, 2)
        )
        return self.part(
            "footer", self.wrapped(self.maybe(0.5, self.links) + footer_text)
        )

    def byline(self) -> str:
        return self.part("byline", f"{self.words(1, 4)} {self.link()}")

    def said(self, min_words: int, max_words: int) -> str:
        """Generate a text block and record it in `main_text`. The returned HTML may include a link or emphasis."""
        words = self.words(min_words, max_words).split()
        self.main_text.append(" ".join(words))
        if len(words) > 4 and self.chance(0.3):
            start = self.random.randrange(len(words) - 3)
            tag = self.random.choice(["a", "a", "em"])
            end = start + self.random.randint(1, min(12, len(words) // 2))
            words[start:end] = [f'<{tag} href="/">{" ".join(words[start:end])}</{tag}>']
        return " ".join(words)

    def paragraph(self, template: str) -> str:
        num_words = 1 + int(self.typical_words * self.random.lognormvariate(-0.3, 0.9))
        return template.format(
            self.said(1, 3) if self.chance(0.08) else self.said(num_words, num_words)
        )

    def block(self, template: str) -> str:
        if self.chance(0.72):
            return self.paragraph(template)
        factories = [
            lambda: f"<h2>{self.said(1, 9)}</h2>{self.paragraph(template)}",
            lambda: f"<h3>{self.said(1, 9)}</h3>{self.paragraph(template)}",
            lambda: f"<section><h2>{self.said(1, 9)}</h2>{self.some(lambda: self.paragraph(template), 1, 4)}</section>",
            lambda: f"<ul>{self.some(lambda: f'<li>{self.said(1, 18)}</li>', 2, 4)}</ul>",
            lambda: f"<blockquote>{self.paragraph(self.random.choice(['{}', '<p>{}</p>']))}</blockquote>",
            lambda: self.wrapped(f"<pre>{self.said(2, 30)}</pre>"),
            lambda: f"<figure><img><figcaption>{self.said(2, 15)}</figcaption></figure>",
            lambda: f"<table>{self.some(lambda: f'<tr><td>{self.said(1, 4)}<td>{self.said(1, 8)}', 2, 3)}</table>",
            self.advert,
            self.random.choice([self.related, self.form, self.advert, self.notice]),
        ]
        return self.random.choice(factories)()

    def article(self) -> str:
        title = self.maybe(
            0.9,
            lambda: "<h{0}>{1}</h{0}>".format(
                self.random.choice("1111112"), self.said(1, 14)
            ),
        )
        title += self.maybe(0.2, self.byline)
        if title and self.chance(0.2):
            title = self.part("heading", title)
        template = self.random.choice(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br><br>", "<div><p>{}</p></div>"]
        )

        def build_blocks() -> str:
            return self.paragraph(template) + self.some(
                lambda: self.block(template), 0, self.random.choice([1, 5, 12])
            )

        def build_sections() -> str:
            return self.some(
                lambda: self.part("prose", build_blocks()),
                1,
                self.random.choice([1, 3, 3]),
            )

        body = build_sections() if self.chance(0.4) else build_blocks()
        body += self.maybe(
            0.12, self.byline, self.related, self.form, self.sidebar, self.comments
        )
        if self.chance(0.1):
            return f"<div>{title}{self.part('article', body)}</div>"
        return self.part(
            self.random.choice(["article", "article", "main"]),
            self.wrapped(title + body, 0.15),
        )

    def page(self) -> str:
        if self.chance(0.04):
            minimal_body = self.maybe(0.5, lambda: f"<h1>{self.said(1, 9)}</h1>")
            minimal_body += self.some(
                lambda: self.paragraph(self.random.choice(["<p>{}</p>", "{}<br>"])),
                1,
                4,
            )
            return (
                self.maybe(0.3, self.menu) + minimal_body + self.maybe(0.3, self.footer)
            )
        boilerplate_prob = self.random.choice([0.15, 0.4, 0.6])
        main_column = (
            self.wrapped(self.article()) if self.chance(0.96) or not self.named else ""
        )
        main_column = (
            self.maybe(boilerplate_prob / 2, self.menu, self.advert, self.blurb)
            + main_column
        )
        main_column += self.maybe(boilerplate_prob, self.related, self.comments)
        main_column += self.maybe(
            boilerplate_prob / 3, self.advert, self.form, self.teasers, self.blurb
        )
        if self.chance(0.4):
            main_column = self.part("main", main_column)
        columns = [
            self.maybe(boilerplate_prob / 2, self.sidebar),
            main_column,
            self.maybe(boilerplate_prob, self.sidebar),
        ]
        header_row, footer_row = (
            self.maybe(0.6, lambda: f"<tr><td>{self.words(2, 20)}") for _ in range(2)
        )
        table_layout = f"<table>{header_row}<tr><td>{'<td>'.join(cell or self.words(0, 25) for cell in columns)}{footer_row}</table>"
        content = table_layout if self.chance(0.08) else self.wrapped("".join(columns))
        body = (
            self.maybe(boilerplate_prob, self.notice)
            + self.maybe(0.6, self.top, self.menu)
            + self.maybe(boilerplate_prob, self.advert)
        )
        body += (
            content
            + self.maybe(0.9, self.footer)
            + self.maybe(boilerplate_prob / 2, self.notice)
        )
        if self.chance(0.3):
            body = '<{0} class="{1}">{2}</{0}>'.format(
                self.random.choice(["div"] * 9 + ["form"]),
                self.random.choice(_WRAPPER_NAMES),
                body,
            )
        return f"<html><body>{body}</body></html>"
