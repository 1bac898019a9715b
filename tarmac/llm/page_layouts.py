"""Synthetic labelled pages in common layouts, generated from rules and filler text.

A corpus is rarely labelled, and its own markup only provides training data for the layouts it
contains. These pages cover other common cases: with and without semantic tags and class names,
with short articles, and with long comments or adverts inside the article.
"""

import random

from tarmac.llm.page_tree import HINT_WORDS

# The semantic HTML tag for each kind of page section that has one.
_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_ARTICLE_BLOCKS = ["p"] * 12 + "div h2 h3 h4 ul ol table blockquote pre section".split()


def generate_labelled_layouts(
    count: int = 400, seed: int = 0
) -> list[tuple[str, list[str]]]:
    """Generate pages as (HTML, main content text blocks) pairs."""
    return [
        _LayoutGenerator(random.Random(f"{seed}/{index}")).page()
        for index in range(count)
    ]


class _LayoutGenerator:
    def __init__(self, rng: random.Random):
        self._draws = rng
        self._style = rng.choice(["tags", "names", "bare"])
        self._blocks = 0
        self._content: list[str] = []

    def page(self) -> tuple[str, list[str]]:
        return self._note() if self._chance(0.1) else self._site(), self._content

    def _note(self) -> str:
        """Generate a minimal page: little or no unmarked text, plus clearly marked boilerplate."""
        self._style = "tags"
        if self._chance(0.3):
            return self._part(
                self._draws.choice(["menu", "advert", "notice", "footer"])
            )
        tag = self._draws.choice(["p", "p", "div", "h1", "span"])
        count = 1 if tag == "span" else self._size(1, 3)
        text = "".join(f"<{tag}>{self._kept(1, 30)}</{tag}>" for _ in range(count))
        return self._some("menu") + self._maybe_wrapped(text) + self._some("footer")

    def _site(self) -> str:
        top = self._some("notice", "header", "menu", "advert", chance=0.6)
        column = self._some("menu", "advert") + self._article()
        column += (
            self._some("sharing", "advert", "comments", "form")
            + self._unmarked_comments()
        )
        column = self._maybe_wrapped(column) + self._some("other")
        columns = self._draws.sample([column, self._some("sidebar", chance=0.5)], 2)
        if self._chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        bottom = self._some("form", "notice") + self._some("footer", chance=0.9)
        body = self._maybe_wrapped(top + self._maybe_wrapped("".join(columns)) + bottom)
        return f"<form>{body}</form>" if self._chance(0.04) else body

    def _article(self) -> str:
        is_bare = self._style == "bare"
        heading = self._draws.choice(["h1", "h1", "h1", "h2"])
        title = (
            f"<{heading}>{self._kept(1, 10)}</{heading}>" if self._chance(0.8) else ""
        )
        if title and self._chance(0.2):
            title = self._marked("header", title)
        max_words = self._draws.choice([60, 150] if is_bare else [3, 20, 60, 150, 600])
        blocks = [
            self._article_block(max_words)
            for _ in range(self._size(1 + 2 * is_bare, 14))
        ]
        for kind in (
            "advert",
            "sidebar",
            "sharing",
            "form",
            "notice",
            "menu",
            "hidden",
        ):
            index = self._draws.randint(0, len(blocks))
            blocks.insert(index, self._some(kind, chance=0 if is_bare else 0.08))
        body = "".join(blocks)
        body = self._marked("article", body, "div") if self._chance(0.25) else body
        before = self._some("header", chance=0 if is_bare else 0.12)
        after = self._some("footer", "comments", chance=0 if is_bare else 0.12)
        if self._chance(0.1):
            return title + self._marked("article", body, "article")
        return self._marked("article", before + title + body + after, "article")

    def _article_block(self, max_words: int) -> str:
        tag = self._draws.choice(_ARTICLE_BLOCKS)
        if tag in ("ul", "ol"):
            return f"<{tag}>{''.join(f'<li>{self._kept(1, 20)}' for _ in range(3))}</{tag}>"
        if tag == "section":
            return f"<section><h2>{self._kept(1, 8)}</h2>{self._article_block(max_words)}</section>"
        if tag == "table":
            return f"<table><tr><th>{self._kept(1, 3)}<td>{self._kept(1, 9)}</table>"
        text = (
            self._kept(1, 8)
            if tag[0] == "h"
            else self._kept(max_words // 4 + 1, max_words)
        )
        if self._chance(0.2):
            link_end = self._draws.randint(4, 30)
            text = f"<a href=x>{text[:link_end]}</a>{text[link_end:]}"
        short_paragraph = f"<p>{self._kept(1, 4)}</p>" if self._chance(0.15) else ""
        return f"<{tag}>{text}</{tag}>{short_paragraph}"

    def _part(self, kind: str) -> str:
        """Generate a boilerplate section. Without semantic markup, it is short or made of links."""
        max_words = 25 if self._style == "bare" else self._draws.choice([10, 40, 120])
        first = self._text(2, max_words)
        second = self._text(2, max_words)
        body = self._draws.choice([first, f"<p>{first}</p>", f"<p>{first}<p>{second}"])
        if kind == "comments":
            comments = [self._comment(2 * max_words) for _ in range(self._size(1, 8))]
            return self._marked(kind, self._heading() + "".join(comments))
        if kind == "form":
            body += f"<label>{self._text(1, 3)}</label><input><button>{self._text(1, 2)}</button>"
        elif kind in ("menu", "sharing"):
            body = self._links()
        elif kind == "header" and not self._content and self._chance(0.5):
            body = f"<h1>{self._text(1, 4)}</h1>" + self._draws.choice(
                ["", body, self._links()]
            )
        elif self._chance(0.4):
            body = self._heading() + self._draws.choice(["", body]) + self._links()
        if kind == "other":
            return f"<div>{body}</div>"
        return self._marked(kind, body, _SEMANTIC_TAGS.get(kind))

    def _unmarked_comments(self) -> str:
        saved_style, self._style = self._style, "bare"
        comments, self._style = self._some("comments", chance=0.2), saved_style
        return comments

    def _comment(self, max_words: int) -> str:
        """Generate a user comment. Without semantic markup, its structure identifies it."""
        body = f"<p>{self._text(3, max_words)}</p>"
        if self._style != "bare" and self._chance(0.3):
            return body
        name = self._text(1, 2)
        author = self._draws.choice([f"<b>{name}</b>", f"<a href=x>{name}</a> today"])
        reply = f"<a href=x>{self._text(1, 1)}</a>" if self._chance(0.4) else ""
        return self._marked("comments", author + body + reply)

    def _marked(
        self, kind: str, inner_html: str, semantic_tag: str | None = None
    ) -> str:
        if self._style == "tags" and semantic_tag:
            return f"<{semantic_tag}>{inner_html}</{semantic_tag}>"
        tag = self._draws.choice(["div", "div", "div", "section"])
        class_name = (
            self._draws.choice(["", "", "", "post-"]) + HINT_WORDS[kind].split()[0]
        )
        return f"<{tag} class='{'' if self._style == 'bare' else class_name}'>{inner_html}</{tag}>"

    def _maybe_wrapped(self, inner_html: str) -> str:
        if self._chance(0.15):
            return self._marked("article", inner_html, "main")
        return f"<div>{inner_html}</div>" if self._chance(0.2) else inner_html

    def _links(self) -> str:
        max_words = self._draws.choice([2, 2, 9])
        links = [
            f"<a href=x>{self._text(1, max_words)}</a>" for _ in range(self._size(2, 8))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.6)
            else " | ".join(links)
        )

    def _heading(self) -> str:
        tag = self._draws.choice(["h2", "h3", "h4"])
        return f"<{tag}>{self._text(1, 3)}</{tag}>" if self._chance(0.5) else ""

    def _some(self, *kinds: str, chance: float = 0.3) -> str:
        return "".join(self._part(kind) for kind in kinds if self._chance(chance))

    def _kept(self, min_words: int, max_words: int) -> str:
        self._content.append(self._text(min_words, max_words))
        return self._content[-1]

    def _text(self, min_words: int, max_words: int) -> str:
        """Generate filler text, numbered so that every block on a page is unique."""
        self._blocks += 1
        return f"w{self._blocks}" + " words" * (self._size(min_words, max_words) - 1)

    def _size(self, low: int, high: int) -> int:
        return round(low * (high / low) ** self._draws.random())

    def _chance(self, chance: float) -> bool:
        return self._draws.random() < chance
