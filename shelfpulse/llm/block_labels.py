"""Generate training labels for the block labeller from an unlabelled corpus.

Pages with semantic article markup are labelled from that markup. To help the model generalise to
pages without it, their paragraphs are reused in random synthetic layouts. Many of these have no
semantic tags or class names, and their labels are known by construction.
"""

from collections.abc import Sequence
from random import Random

from shelfpulse.llm.html_blocks import (
    BLOCK_TAGS,
    BOILERPLATE_MASK,
    ROLE_WORDS,
    Block,
    parse_blocks,
    role_mask,
)

LabelledPage = tuple[list[Block], list[bool]]

_PLACEHOLDER_TEXT = "Words stand in here for a corpus that has none of its own."
_ESCAPES = str.maketrans({"&": "&amp;", "<": "&lt;"})


def labelled_by_markup(blocks: list[Block]) -> LabelledPage | None:
    """Label the non-boilerplate blocks in the most specific landmark as main content.

    Tries ``article``, then ``main``. Returns None if neither contains such a block.
    """
    for landmark in ("article", "main"):
        labels = [_is_main_content(block, role_mask(landmark)) for block in blocks]
        if any(labels):
            return blocks, labels
    return None


def generate_synthetic_page(paragraphs: Sequence[str], rng: Random) -> LabelledPage:
    """Generate a labelled page, sampling both article and boilerplate text from ``paragraphs``."""
    builder = _PageBuilder(paragraphs or [_PLACEHOLDER_TEXT], rng)
    return parse_blocks(builder.page()), builder.labels


def _is_main_content(block: Block, landmark_mask: int) -> bool:
    roles = block.holder.path_roles
    if block.holder.tag == "h1":
        roles &= ~role_mask("header")
    return bool(roles & landmark_mask) and not roles & BOILERPLATE_MASK


class _PageBuilder:
    """Builds a random HTML page in document order, recording each block's label as it goes."""

    def __init__(self, paragraphs: Sequence[str], rng: Random):
        self.labels: list[bool] = []
        self._paragraphs, self._random = paragraphs, rng
        self._share_marked = rng.choice([0, 0.5, 0.9, 1, 1])
        self._text_tag = rng.choice(["p", "p", "p", "p", "div"])

    def page(self) -> str:
        top = self._some_of(
            self._notice, self._header, self._menu, self._advert, self._sidebar
        )
        if self._chance(0.4):
            middle = (
                self._some_of(self._menu)
                + self._article()
                + self._some_of(self._comments)
            )
            middle = self._part("main", middle + self._some_of(self._sidebar))
        else:
            middle = self._article() + self._some_of(self._comments)
        bottom = self._some_of(self._sidebar, self._form, self._advert, self._notice)
        sections = [top, middle, bottom + (self._footer() if self._chance(0.9) else "")]
        if self._chance(0.1):
            return (
                f"<body><table><tr><td>{'</td><td>'.join(sections)}</td></tr></table>"
            )
        opening_tags = self._random.choice(["<html><body>", "<html><body>", ""])
        return opening_tags + "<div>" * self._random.randrange(3) + "".join(sections)

    def _article(self) -> str:
        html = self._block("h1", self._words(3, 12), True) if self._chance(0.85) else ""
        if html and self._chance(0.15):
            html = self._part(
                "header", html + self._block("p", self._words(2, 6)), marked=True
            )
        for _ in range(self._random.choice([1, 2, 3, 4, 6, 8, 12, 20])):
            html += self._block(self._text_tag, self._paragraph(), True)
            if self._chance(0.2):
                html += self._inset()
        if self._chance(0.15):
            html += self._random.choice([self._comments, self._footer, self._form])(
                marked=True
            )
        if self._chance(0.2):
            html = f"<{(tag := self._random.choice(['div', 'section']))}>{html}</{tag}>"
        return self._part(self._random.choice(["article", "article", "main"]), html)

    def _inset(self) -> str:
        """Generate article content or explicitly marked boilerplate to go between paragraphs."""
        match self._random.randrange(7):
            case 0 | 1:
                return self._block(
                    self._random.choice(["h2", "h3", "h4"]), self._words(2, 8), True
                )
            case 2:
                tag = self._random.choice(["ul", "ol"])
                return f"<{tag}>{self._cells('li')}</{tag}>"
            case 3:
                return f"<table>{'<tbody>' * self._chance(0.5)}<tr>{self._cells('td')}</tr></table>"
            case 4:
                tag = self._random.choice(["blockquote", "pre", "figure", "section"])
                if self._chance(0.5):
                    return self._block(tag, self._paragraph(), True)
                return f"<{tag}>{self._block('p', self._paragraph(), True)}</{tag}>"
            case _:
                boilerplate = [
                    self._advert,
                    self._advert,
                    self._sidebar,
                    self._notice,
                    self._menu,
                ]
                return self._random.choice(boilerplate)(marked=True)

    def _cells(self, tag: str) -> str:
        count = self._random.randint(2, 5)
        return "".join(self._block(tag, self._words(1, 20), True) for _ in range(count))

    def _menu(self, marked: bool = False) -> str:
        return self._part("menu", self._links(1, 2), marked)

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div"])
        site_name = self._block(tag, self._maybe_linked(self._words(1, 3)))
        tagline = self._block("p", self._words(3, 10)) if self._chance(0.5) else ""
        return self._part("header", site_name + tagline + self._some_of(self._menu))

    def _sidebar(self, marked: bool = False) -> str:
        html = self._block(self._random.choice(["h2", "h3", "h4"]), self._words(1, 3))
        html += self._block("p", self._words(8, 60)) if self._chance(0.4) else ""
        return self._part("sidebar", html + self._links(2, 10), marked)

    def _notice(self, marked: bool = False) -> str:
        text = f"{self._words(8, 40)} {self._maybe_linked(self._words(1, 2))}"
        return self._remark("notice", text, marked)

    def _advert(self, marked: bool = False) -> str:
        return self._remark("advert", self._maybe_linked(self._words(3, 25)), marked)

    def _footer(self, marked: bool = False) -> str:
        if self._chance(0.5):
            return self._remark("footer", f"&copy; {self._words(3, 25)}", marked)
        html = self._links(1, 2) + self._block("p", self._words(3, 25))
        return self._part("footer", html, marked)

    def _form(self, marked: bool = False) -> str:
        html = self._block("p", self._words(3, 20)) + self._block(
            "div", self._words(1, 2)
        )
        return self._part("form", html, marked or self._chance(0.8))

    def _comments(self, marked: bool = False) -> str:
        html = self._block("h3", self._words(1, 2)) if self._chance(0.7) else ""
        list_tag, item_tag = self._random.choice(
            [("div", "div"), ("ol", "li"), ("section", "div")]
        )
        marked = marked or self._chance(self._share_marked)
        item_tag = "article" if marked and self._chance(0.3) else item_tag
        entries = ""
        for _ in range(self._random.randint(1, 5)):
            author = self._maybe_linked(self._words(1, 3))
            byline = self._block("div", author) if self._chance(0.8) else ""
            entries += f"<{item_tag}>{byline}{self._block('p', self._words(4, 70))}</{item_tag}>"
        return self._part(
            "comments", f"{html}<{list_tag}>{entries}</{list_tag}>", marked
        )

    def _links(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(2, 7)
        links = [f"<a>{self._words(min_words, max_words)}</a>" for _ in range(count)]
        if self._chance(0.3):
            return self._block("div", " | ".join(links))
        return f"<ul>{''.join(self._block('li', link) for link in links)}</ul>"

    def _remark(self, role: str, text: str, marked: bool) -> str:
        return self._part(
            role, self._block(self._random.choice(["p", "span"]), text), marked
        )

    def _part(self, role: str, html: str, marked: bool = False) -> str:
        if not marked and not self._chance(self._share_marked):
            return f"<div>{html}</div>"
        keywords = ROLE_WORDS[role].split()
        if (tags := [word for word in keywords if word in BLOCK_TAGS]) and self._chance(
            0.5
        ):
            return f"<{(tag := self._random.choice(tags))}>{html}</{tag}>"
        tag = self._random.choice(["div", "div", "section"])
        return f'<{tag} class="{self._random.choice(keywords)}">{html}</{tag}>'

    def _block(self, tag: str, text: str, in_article: bool = False) -> str:
        self.labels.append(in_article)
        return f"<{tag}>{text}</{tag}>"

    def _some_of(self, *builders) -> str:
        selected = [builder for builder in builders if self._chance(0.5)]
        return "".join(
            builder() for builder in self._random.sample(selected, len(selected))
        )

    def _paragraph(self) -> str:
        text = self._random.choice(self._paragraphs).translate(_ESCAPES)
        return f"<a>{self._words(1, 5)}</a> {text}" if self._chance(0.15) else text

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        words = self._random.choice(self._paragraphs).split(maxsplit=count)[:count]
        return " ".join(words).translate(_ESCAPES) + "." * (
            max_words > 15 and self._chance(0.7)
        )

    def _maybe_linked(self, text: str) -> str:
        return f"<a>{text}</a>" if self._chance(0.5) else text

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
