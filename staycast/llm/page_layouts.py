"""Synthetic pages with known main text, used to train the extraction model on layouts a corpus leaves unlabelled.

The words are random; only the markup matters. A page identifies its components with semantic tags, with
descriptive class names, or not at all.
"""

import random
import string
from collections.abc import Callable, Iterator

# Maps each page component to its semantic tag, if any, and the class names that sites commonly give it.
_PAGE_COMPONENTS = {
    "advert": (None, "ad advertisement ad-slot promo sponsored"),
    "article": ("article", "article post entry story content main-content"),
    "body": (None, "article-body entry-content post-text content"),
    "byline": (None, "byline meta post-meta"),
    "comment": ("article", "comment reply item"),
    "comments": (None, "comments comment-list discussion responses"),
    "footer": ("footer", "footer site-footer copyright legal"),
    "form": ("form", "newsletter signup search login"),
    "header": ("header", "header masthead site-header"),
    "links": ("aside", "related share tags social"),
    "main": ("main", "main content container page layout has-sidebar"),
    "menu": ("nav", "menu navbar breadcrumbs main-nav"),
    "notice": (None, "cookie-banner notice consent alert popup"),
    "sidebar": ("aside", "sidebar widget rail trending"),
}
# Boilerplate keywords that also appear in the ids and inline classes of main text.
_MISLEADING_NAMES = (
    "discussion legal notice related responses search share side social tags".split()
)


def generate_synthetic_pages(count: int, seed: int = 11) -> Iterator[tuple[str, str]]:
    """Yield ``(html, main_text)`` pairs. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9)))
        for _ in range(2000)
    ]
    for _ in range(count):
        page = _PageBuilder(rng, words)
        yield page.html(), "\n\n".join(page.main_blocks)


class _PageBuilder:
    def __init__(self, rng: random.Random, words: list[str]):
        self._chance, self._words = rng, words
        self._tagged_share = rng.choice((0, 0, 0.6, 1, 1))
        self._named_share = rng.choice((0, 0.6, 1, 1))
        self._in_cells, self._wraps_blocks = self._sometimes(0.1), self._sometimes(0.12)
        self.main_blocks: list[str] = []

    def html(self) -> str:
        if self._sometimes(0.1):
            fragments = (
                self._article,
                lambda: self._section("p"),
                lambda: self._main("p", self._prose(100)),
            )
            return self._chance.choice(fragments)()
        is_empty = self._named_share == 1 and self._sometimes(0.12)
        column = self._some(0.15, self._menu, self._advert) + (
            "" if is_empty else self._article()
        )
        column += self._some(
            0.35, self._links, self._comments, self._advert, self._form
        )
        columns = [
            self._part("main", column) if self._sometimes(0.5) else column,
            self._some(0.55, self._sidebar),
        ]
        middle = "".join(self._chance.sample(columns, 2))
        middle = self._part("main", middle) if self._sometimes(0.3) else middle
        top = self._some(0.55, self._header, self._menu, self._notice, self._advert)
        bottom = self._some(
            0.15, self._comments, self._notice, self._form
        ) + self._some(0.85, self._footer)
        body = top + middle + bottom
        return self._chance.choices(
            ("{}", "<div>{}</div>", "<form>{}</form>"), (14, 5, 1)
        )[0].format(body)

    def _article(self) -> str:
        title_tag = self._chance.choice(("h1", "h1", "h1", "h1", "h1", "h2", "div"))
        title = self._some(0.9, lambda: self._main(title_tag, self._phrase(12)))
        title += self._some(
            0.2,
            lambda: self._part(
                "byline", self._phrase(3) + " " + self._link(), marked=True
            ),
        )
        title = self._part("header", title) if self._sometimes(0.2) else title
        paragraph_tag = self._chance.choices(("p", "div"), (4, 1))[0]
        if self._sometimes(0.2):
            body = self._several(4, lambda: self._titled_section(paragraph_tag))
        else:
            body = self._several(2, lambda: self._section(paragraph_tag))
        body = self._part("body", body) if self._sometimes(0.3) else body
        trailer = self._some(
            0.15, self._links, self._comments, self._footer, self._form
        )
        # Without a wrapper element, the article is distinguishable from its siblings only if they are all marked.
        if self._named_share == 1 and self._sometimes(0.2):
            return title + body + trailer
        if self._sometimes(0.08):
            return f"<div>{title}{self._part('article', body + trailer)}</div>"
        return self._part("article", title + body + trailer)

    def _titled_section(self, paragraph_tag: str) -> str:
        heading = self._some(
            0.6, lambda: self._main("h2", self._phrase(8), self._link_target())
        )
        inner_html = heading + self._section(paragraph_tag)
        return (
            f"<section{self._link_target()}>{inner_html}</section>"
            if self._sometimes(0.8)
            else inner_html
        )

    def _link_target(self) -> str:
        return self._some(
            0.4,
            lambda: f' id="{self._chance.choice(_MISLEADING_NAMES)}-{self._phrase(1)}x"',
        )

    def _section(self, paragraph_tag: str) -> str:
        blocks = {
            lambda: self._main(paragraph_tag, self._prose(150)): 20,
            lambda: self._main(paragraph_tag, self._phrase(8)): 2,
            lambda: self._main("h2", self._phrase(8), self._link_target()): 3,
            lambda: self._main(
                self._chance.choice(("blockquote", "pre")), self._prose(50)
            ): 1,
            lambda: f"<blockquote>{self._main('p', self._prose(50))}</blockquote>": 1,
            lambda: f"<ul>{self._several(6, lambda: self._main('li', self._phrase(15)))}</ul>": 2,
            lambda: f"<table>{self._several(3, self._table_row)}</table>": 1,
            lambda: f"<figure><img>{self._main('figcaption', self._phrase(12))}</figure>": 1,
            lambda: self._main("span", self._prose(100)) + "<hr>": 1,
            lambda: self._part(
                self._chance.choice(("advert", "notice", "sidebar")),
                self._blurb(),
                marked=True,
            ): 2,
        }
        rest = self._chance.choices(
            list(blocks), list(blocks.values()), k=self._size(12) - 1
        )
        wrapper = (
            self._chance.choice(("<div>{}</div>", "<div><div>{}</div></div>"))
            if self._wraps_blocks
            else "{}"
        )
        return "".join(
            map(
                wrapper.format,
                [
                    self._main(paragraph_tag, self._prose(200)),
                    *(block() for block in rest),
                ],
            )
        )

    def _table_row(self) -> str:
        return f"<tr>{self._several(4, lambda: self._main('td', self._phrase(4)))}</tr>"

    def _main(self, tag: str, text: str, attributes: str = "") -> str:
        """Record and render a main text block, randomly adding a link, emphasis, a misleading class or boilerplate."""
        self.main_blocks.append(text)
        words = text.split()
        if len(words) > 2 and self._sometimes(0.3):
            start = self._chance.randrange(len(words))
            inline_tag = self._chance.choice(("a", "a", "em"))
            end = start + self._size(min(len(words) // 2, 8))
            class_attr = self._some(
                0.15, lambda: f' class="{self._chance.choice(_MISLEADING_NAMES)}"'
            )
            words[start:end] = [
                f"<{inline_tag}{class_attr}>{' '.join(words[start:end])}</{inline_tag}>"
            ]
        if self._sometimes(0.05):
            boilerplate = self._chance.choice(
                ('<span class="ad">{}</span>', "<button>{}</button>")
            )
            words.insert(
                self._chance.randint(0, len(words)),
                boilerplate.format(self._phrase(12).upper()),
            )
        return f"<{tag}{attributes}>{' '.join(words)}</{tag}>"

    def _header(self) -> str:
        tag = self._chance.choice(("h1", "div", "p"))
        name = self._chance.choice((self._link(), self._phrase(4)))
        return self._part(
            "header",
            f"<{tag}>{name}</{tag}>"
            + self._some(0.4, self._menu, self._blurb, self._form),
        )

    def _menu(self) -> str:
        return self._part("menu", self._link_list(3))

    def _links(self) -> str:
        return self._part("links", self._some(0.6, self._heading) + self._link_list(10))

    def _advert(self) -> str:
        return self._part("advert", self._blurb())

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._blurb()
            + self._some(0.6, lambda: f"<button>{self._phrase(2)}</button>"),
        )

    def _form(self) -> str:
        controls = (
            f"<label>{self._phrase(4)}</label><input><button>{self._phrase(2)}</button>"
        )
        return self._part(
            "form", self._some(0.5, self._heading, self._blurb) + controls, marked=True
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            content = self._chance.choice(
                (self._link_list(8), f"<p>{self._prose(90)}</p>")
            )
            content = self._some(0.6, self._heading) + content
            return self._part("article", content) if self._sometimes(0.15) else content

        return self._part("sidebar", self._several(3, build_widget))

    def _comments(self) -> str:
        text_only = self._sometimes(0.3)

        def build_comment() -> str:
            if text_only:
                return f"<p>{self._prose(120)}</p>"
            author = self._some(
                0.7,
                lambda: f"<div>{self._chance.choice((self._link(), self._phrase(4)))}</div>",
            )
            text = f"<p>{self._prose(120)}</p>"
            return self._part(
                "comment",
                author + (self._part("body", text) if self._sometimes(0.2) else text),
            )

        thread = (
            self._some(0.7, self._heading)
            + self._several(7, build_comment)
            + self._some(0.3, self._form)
        )
        return self._part("comments", thread)

    def _footer(self) -> str:
        return self._part("footer", self._some(0.5, self._menu) + self._blurb())

    def _heading(self) -> str:
        return f"<h3>{self._phrase(4)}</h3>"

    def _blurb(self) -> str:
        text = self._prose(self._chance.choice((45, 45, 45, 300))) + self._some(
            0.4, lambda: " " + self._link()
        )
        return f"<p>{text}</p>" if self._sometimes(0.5) else text

    def _link(self, words: int = 3) -> str:
        return f"<a>{self._phrase(words)}</a>"

    def _link_list(self, words: int) -> str:
        links = [self._link(words) for _ in range(self._chance.randint(2, 6))]
        return (
            " | ".join(links)
            if self._sometimes(0.4)
            else "<ul><li>" + "<li>".join(links) + "</ul>"
        )

    def _part(self, component: str, inner_html: str, marked: bool = False) -> str:
        """Render a page component. Set ``marked`` if only its tag or class can distinguish it from the main text."""
        tag, classes = _PAGE_COMPONENTS[component]
        if tag and self._sometimes(self._tagged_share):
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = (
            self._chance.choice(classes.split())
            if marked or self._sometimes(self._named_share)
            else ""
        )
        if class_name and "<" not in inner_html and self._sometimes(0.3):
            return f'<p class="{class_name}">{inner_html}</p>'
        if class_name and not marked and self._sometimes(0.04):
            return f'<div id="{class_name}-{self._phrase(1)}x">{inner_html}</div>'
        if self._in_cells:
            return f'<table><tr><td class="{class_name}">{inner_html}</td></tr></table>'
        return f'<div class="{class_name}">{inner_html}</div>'

    def _phrase(self, max_words: int) -> str:
        return " ".join(self._chance.choices(self._words, k=self._size(max_words)))

    def _prose(self, max_words: int) -> str:
        return max(
            self._phrase(max_words), self._phrase(max_words), key=len
        ) + "." * self._sometimes(0.9)

    def _size(self, max_size: int) -> int:
        """Sample a log-uniform integer from 1 to ``max_size``."""
        return int((max_size + 1) ** self._chance.random())

    def _sometimes(self, probability: float) -> bool:
        return self._chance.random() < probability

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            build()
            for build in self._chance.sample(builders, len(builders))
            if self._sometimes(probability)
        )

    def _several(self, max_count: int, build: Callable[[], str]) -> str:
        return "".join(build() for _ in range(self._chance.randint(1, max_count)))
