"""Generate synthetic pages with known main text, using filler words in random layouts.

The extraction model uses markup and text statistics but no lexical features, so these are enough to bootstrap it.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from riskloom.execution import create_literal_df
from riskloom.llm.page_names import NAME_GROUPS, TOPIC_WORDS

# Candidate HTML tags for each page component.
SEMANTIC_TAGS = {
    "article": ["article", "article", "main"],
    "menu": ["nav"],
    "header": ["header"],
    "footer": ["footer"],
    "sidebar": ["aside"],
    "advert": ["div", "div", "aside"],
    "comments": ["section", "div"],
}
# Page wrapper templates and their sampling weights.
PAGE_WRAPPER_WEIGHTS = {
    "{}": 32,
    "<div>{}</div>": 15,
    '<div class="has-sidebar">{}</div>': 2,
    "<form>{}</form>": 1,
}
BLOCK_KINDS = ["p", "h2", "div", "list", "table", "quote", "lines", "section", "link"]
# Start tag templates for injecting boilerplate into a sentence.
INLINE_BOILERPLATE_TAGS = [
    'span class="{}"',
    'ins class="{}"',
    'a href="/" class="{}"',
    "span hidden",
    'b style="display:none"',
]


def generate_synthetic_pages(spark: SparkSession, seeds: range) -> DataFrame:
    """Generate one page per seed, with its ``html`` and ground-truth main ``text``."""
    return create_literal_df(
        spark, (_Layout(seed).render() for seed in seeds), "html string, text string"
    )


class _Layout:
    """A random page layout whose components are identified by semantic tags, class names, both or neither."""

    def __init__(self, seed: int):
        self.draw = random.Random(seed)
        self.tagged, self.named = self.draw.choice(
            [(1, 1), (1, 1), (0, 1), (0, 1), (1, 0), (0.6, 0.7), (0, 0)]
        )
        self.wordiness = self.draw.choice([8, 25, 60, 60, 120])
        self.usual_block = self.draw.choice(["p", "p", "p", "p", "div", "lines"])
        self.variety = self.draw.choice([0, 0.3, 0.5])
        self.vocabulary = [self.word() for _ in range(200)]
        self.clutter = self.draw.choice([0.3, 1, 1])
        self.is_marked = False
        self.content: list[str] = []

    def render(self) -> tuple[str, str]:
        if self.chance(0.04):
            fragment = (
                self.kept("span", self.prose(1, self.wordiness))
                if self.chance(0.6)
                else self.paragraph()
            )
            return self.draw.choice(
                ["{}", "{}", "<html><body>{}</body></html>"]
            ).format(fragment), "\n".join(self.content)
        top_html = self.some(
            (self.notice, 0.35),
            (self.header, 0.6),
            (self.menu, 0.7),
            (self.advert, 0.45),
        )
        article = self.article() if self.chance(0.96) else ""
        columns = [
            article
            + self.some((self.comments, 0.4), (self.related, 0.25), (self.form, 0.15))
        ]
        columns = [
            self.plain(columns[0]) if self.chance(0.3) else columns[0],
            self.some((self.sidebar, 0.5)),
        ]
        self.draw.shuffle(columns)
        if self.chance(0.1):
            main_html = f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}</tr></table>"
        else:
            main_html = "".join(columns)
            for _ in range(self.draw.choice([0, 0, 1, 2])):
                main_html = (
                    self.part("article", main_html, "main")
                    if self.chance(0.3)
                    else self.plain(main_html)
                )
        body = (
            top_html
            + main_html
            + self.some((self.advert, 0.2), (self.footer, 0.9), (self.notice, 0.15))
        )
        (wrapper,) = self.draw.choices(
            list(PAGE_WRAPPER_WEIGHTS), PAGE_WRAPPER_WEIGHTS.values()
        )
        page = wrapper.format(body)
        return (
            f"<html><body>{page}</body></html>" if self.chance(0.9) else page
        ), "\n".join(self.content)

    def article(self) -> str:
        wrap = self.draw.choices(
            [lambda html: self.part("article", html), self.plain, str], [7, 2, 1]
        )[0]
        self.is_marked = wrap not in (self.plain, str) and 1 in (
            self.tagged,
            self.named,
        )
        headline = (
            self.link(10) if self.is_marked and self.chance(0.15) else self.text(1, 10)
        )
        header = self.kept("h1", headline) if self.chance(0.7) else ""
        if header and self.named == 1 and self.chance(0.3):
            header += self.part("credits", self.text(2, 6, 0))
        if header and self.chance(0.2):
            header = self.part("header", header)
        num_blocks = self.draw.choice([1, 1, 2, 3, 5, 8, 12, 20])
        body = "".join(
            self.paragraph() + (self.insertion() if self.chance(0.12) else "")
            for _ in range(num_blocks)
        )
        if self.chance(0.3):
            body = self.part("article", body, "div")
        return wrap(
            header
            + body
            + self.some((self.footer, 0.1 * self.tagged), (self.comments, 0.15))
        )

    def paragraph(self) -> str:
        kind = (
            self.draw.choice(BLOCK_KINDS)
            if self.chance(self.variety)
            else self.usual_block
        )
        if kind == "list":
            return f"<ul>{self.several(lambda: self.kept('li', self.prose(2, 20)), 2, 6)}</ul>"
        if kind == "table":
            make_row = (
                lambda: f"<tr>{self.several(lambda: self.kept('td', self.text(2, 5, 0.2)), 2, 3)}</tr>"
            )
            return f"<table>{self.several(make_row, 1, 4)}</table>"
        if kind == "quote":
            tag = self.draw.choice(["blockquote", "pre", "figure"])
            return f"<{tag}>{self.kept(self.draw.choice(['p', 'span']), self.prose(4, 40))}</{tag}>"
        if kind == "lines":
            return self.several(
                lambda: self.kept("span", self.prose(2, self.wordiness)) + "<br>", 1, 4
            )
        if kind == "section":
            id_attr = self.topic() * self.is_marked
            return f"<section{id_attr}>{self.subheading()}{self.several(self.paragraph, 1, 3)}</section>"
        if kind == "link":
            return self.kept(
                "p", self.link(12) if self.is_marked else self.prose(2, 12)
            )
        if kind == "h2":
            return self.subheading()
        if self.named and self.chance(0.06):
            return self.interrupted(kind)
        return self.kept(kind, self.prose(1, self.wordiness))

    def subheading(self) -> str:
        inner_html = (
            self.link(8)
            if self.is_marked and self.chance(0.25)
            else self.text(2, 8, 0.3)
        )
        return self.kept(self.draw.choice(["h2", "h3"]), inner_html, self.topic())

    def topic(self) -> str:
        """Randomly return an id attribute that resembles boilerplate but only names a topic, or an empty string."""
        return f' id="{self.draw.choice(sorted(TOPIC_WORDS))}"' * self.chance(0.4)

    def interrupted(self, tag: str) -> str:
        fragments = [
            self.text(1, self.wordiness, 0.3),
            self.text(1, self.wordiness) * self.chance(0.7),
        ]
        self.draw.shuffle(fragments)
        self.content.append(" ".join(fragments).strip())
        return f"<{tag}>{f' {self.intruder()} '.join(fragments)}</{tag}>"

    def intruder(self) -> str:
        class_name = self.draw.choice(
            sorted(set(NAME_GROUPS["advert"].split()) - TOPIC_WORDS)
        )
        start_tag = self.draw.choice(INLINE_BOILERPLATE_TAGS).format(class_name)
        return f"<{start_tag}>{self.text(1, self.draw.choice([4, 30]), 0.4)}</{start_tag.split()[0]}>"

    def insertion(self) -> str:
        """Generate in-article boilerplate. Omit unmarked ads, which look like paragraphs and add no training signal."""
        named_generators = (
            [self.advert, self.advert, self.intruder, self.notice, self.sidebar]
            if self.named == 1
            else []
        )
        return self.draw.choice(
            [
                self.related,
                self.form,
                self.menu,
                *named_generators,
                *[self.aside] * int(self.tagged),
            ]
        )()

    def header(self) -> str:
        title = self.draw.choice(
            [
                f"<h1>{self.link(3)}</h1>",
                f"<div>{self.text(1, 3, 0)}</div>",
                self.link(3),
            ]
        )
        if self.tagged + self.named >= 1 and self.chance(0.4):
            title = f"<h1>{self.text(1, 3, 0)}</h1>"
        return self.part(
            "header",
            title
            + self.some((lambda: f"<p>{self.text(3, 20)}</p>", 0.4), (self.menu, 0.5)),
        )

    def menu(self) -> str:
        if self.chance(0.3):
            return self.part("menu", self.several(lambda: self.link(2) + " | ", 2, 7))
        return self.part("menu", self.link_list(2))

    def related(self) -> str:
        return self.part("sidebar", self.some((self.heading, 0.6)) + self.link_list(9))

    def sidebar(self) -> str:
        make_teaser = lambda: self.plain(
            f"<h4>{self.link(7)}</h4><p>{self.text(5, 40)}</p>"
        )
        make_about = lambda: f"<p>{self.prose(10, 70)}</p>"
        generators = [
            make_teaser,
            make_about,
            self.heading,
            self.related,
            self.advert,
            self.form,
        ]
        return self.part(
            "sidebar", self.several(lambda: self.draw.choice(generators)(), 1, 4)
        )

    def aside(self) -> str:
        return f"<aside>{self.maybe_paragraph(self.prose(5, 50))}</aside>"

    def advert(self) -> str:
        return self.part(
            "advert",
            self.maybe_paragraph(
                self.text(3, 35) + self.some((lambda: self.link(4), 0.4))
            ),
        )

    def notice(self) -> str:
        actions = self.some(
            (lambda: "<button>ok</button>", 0.6), (lambda: self.link(3), 0.4)
        )
        return self.part("notice", self.maybe_paragraph(self.text(8, 60)) + actions)

    def form(self) -> str:
        label = self.maybe_paragraph(f"<label>{self.text(1, 30)}</label>")
        form = f"<form>{self.some((self.heading, 0.3))}{label}<input name=q><button>go</button></form>"
        return self.part("form", form) if self.chance(0.4) else form

    def comments(self) -> str:
        tag = self.draw.choice(
            ["div", "div", "li", "article"] if self.named == 1 else ["div", "li"]
        )
        has_links = self.chance(0.5)
        has_author = self.named < 1 or self.chance(0.6)
        is_named = self.chance(0.5)

        def make_comment() -> str:
            author = (
                f"<div>{self.link(2) if has_links else self.text(1, 4, 0)}</div>"
                * has_author
            )
            body = (
                author
                + self.maybe_paragraph(self.text(3, 90))
                + f"<p>{self.text(3, 60)}</p>" * self.chance(0.3)
            )
            return (
                self.part("comments", body, tag)
                if is_named
                else f"<{tag}>{body}</{tag}>"
            )

        thread = self.several(make_comment, 1, 7)
        if is_named and self.named == 1 and self.chance(0.15):
            return thread
        return self.part(
            "comments",
            self.some((self.heading, 0.6)) + thread + self.some((self.form, 0.3)),
        )

    def footer(self) -> str:
        line = self.maybe_paragraph("&copy; " * self.chance(0.7) + self.text(3, 40))
        return self.part("footer", self.some((lambda: self.link_list(2), 0.3)) + line)

    def part(self, role: str, inner_html: str, tag: str | None = None) -> str:
        tag = tag or (
            self.draw.choice(SEMANTIC_TAGS.get(role, ["div"]))
            if self.chance(self.tagged)
            else "div"
        )
        if self.chance(self.named) and (
            tag in ("div", "section") or role == "comments" or self.chance(0.3)
        ):
            name = self.draw.choice(["", "", "", "site-", "post-"]) + self.draw.choice(
                NAME_GROUPS[role].split()
            )
            tag = (
                "p"
                if role != "article" and "<" not in inner_html and self.chance(0.3)
                else tag
            )
            attribute = (
                "id"
                if TOPIC_WORDS.isdisjoint(name.split("-")) and self.chance(0.3)
                else "class"
            )
            return f'<{tag} {attribute}="{name}">{inner_html}</{tag}>'
        return f"<{tag}>{inner_html}</{tag}>"

    def kept(self, tag: str, inner_html: str, attributes: str = "") -> str:
        self.content.append(re.sub("<[^>]*>", "", inner_html))
        return f"<{tag}{attributes}>{inner_html}</{tag}>"

    def prose(self, min_words: int, max_words: int) -> str:
        text = self.text(min_words, max_words)
        return (
            f"{self.text(2, 9, 0)} {self.link(5)} {text}" if self.chance(0.2) else text
        )

    def text(
        self, min_words: int, max_words: int, period_probability: float = 0.8
    ) -> str:
        words = self.draw.choices(
            self.vocabulary, k=self.draw.randint(min_words, max_words) - 1
        )
        return " ".join([self.word().title(), *words]) + "." * self.chance(
            period_probability
        )

    def word(self) -> str:
        return "".join(
            self.draw.choices(string.ascii_lowercase, k=self.draw.randint(3, 8))
        )

    def heading(self) -> str:
        return f"<h3>{self.text(1, 4, 0.1)}</h3>"

    def link(self, max_words: int) -> str:
        return f'<a href="/">{self.text(1, max_words, 0.2)}</a>'

    def link_list(self, max_words: int) -> str:
        return (
            f"<ul>{self.several(lambda: f'<li>{self.link(max_words)}</li>', 1, 6)}</ul>"
        )

    def plain(self, inner_html: str) -> str:
        return (
            f"<section>{inner_html}</section>"
            if self.chance(0.1)
            else f"<div>{inner_html}</div>"
        )

    def maybe_paragraph(self, inner_html: str) -> str:
        return f"<p>{inner_html}</p>" if self.chance(0.5) else inner_html

    def several(self, generate, min_count: int, max_count: int) -> str:
        return "".join(
            generate() for _ in range(self.draw.randint(min_count, max_count))
        )

    def some(self, *options) -> str:
        return "".join(
            generate()
            for generate, probability in options
            if self.chance(probability ** (1 / self.clutter))
        )

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability
