"""Synthetic pages labelled with their main text, used to train the default block classifier.

The classifier uses word counts and positions, never the words themselves, so the pages are common
layouts filled with placeholder text. There are four styles: semantic elements, named divs,
anonymous divs, and flat pages, where local word counts and link densities are the only signal.
"""

import random

_DEFAULT_PAGE_COUNT = 1000
_STYLES = ("semantic", "named", "anonymous", "flat")

# Maps each page section to its semantic element and the class used in the named-div style.
_SECTION_MARKUP = {
    "masthead": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ('div class="cookie-notice"', "cookie-notice"),
    "advert": ('div class="advert"', "advert"),
    "article": ("article", "post"),
    "sharing": ("footer", "share"),
    "comments": ('section id="comments"', "comments"),
    "sidebar": ("aside", "sidebar"),
    "signup": ("form", "newsletter"),
    "footer": ("footer", "footer"),
    "stray": ("div", "box"),
}


def generate_labelled_pages(
    count: int = _DEFAULT_PAGE_COUNT, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``count`` synthetic ``(html, text)`` training examples."""
    rng = random.Random(seed)
    return [_Layout(rng, _STYLES[i % len(_STYLES)]).page() for i in range(count)]


class _Layout:
    def __init__(self, rng: random.Random, style: str):
        self._chance = rng
        self._style = style
        self._content = []

    def page(self) -> tuple[str, str]:
        top_sections = [
            self._part("masthead", f"<h2><a>{self._other(1, 3)}</a></h2>", 0.5),
            self._part("menu", self._links(1, 2), 0.9),
            self._part(
                "notice", f"{self._other(6, 30)} <a>{self._other(1, 3)}</a>", 0.3
            ),
            self._part("advert", self._other(2, 20), 0.5),
            self._part("stray", self._other(2, 30), 0.2),
        ]
        comments = (
            self._part(
                "stray",
                f"<p><a>{self._other(1, 2)}</a></p><p>{self._other(3, 50)}</p>",
                1,
            )
            for _ in range(self._chance.randint(1, 4))
        )
        bottom_sections = [
            self._part(
                "comments", f"<h3>{self._other(1, 2)}</h3>{''.join(comments)}", 0.4
            ),
            self._part(
                "sidebar", f"<p>{self._other(2, 40)}</p>{self._links(2, 9)}", 0.5
            ),
            self._part("signup", f"<p>{self._other(3, 15)}</p>", 0.2),
            self._part("stray", self._other(2, 60), 0.2),
            self._part(
                "footer",
                self._other(3, 30) + self._sometimes(self._links(1, 2), 0.5),
                0.9,
            ),
        ]
        article = self._part("article", self._article(), 1)
        return "".join([*top_sections, article, *bottom_sections]), "\n\n".join(
            self._content
        )

    def _article(self) -> str:
        # Without markup hints, the article is only identifiable by having more text than the rest.
        has_hints = self._style in ("semantic", "named")
        blocks = (
            [f"<h1>{self._main(1, 14)}</h1>"] if self._chance.random() < 0.8 else []
        )
        blocks.append(f"<p>{self._main(1 if has_hints else 40, 200)}</p>")
        for kind in self._chance.choices(
            "pppppphlasri", k=self._chance.choice([0, 1, 3, 6, 12])
        ):
            n_link_words = self._chance.choice([0, 0, 0, 1, 3])
            if kind == "p":
                blocks.append(f"<p>{self._main(1, 200, n_link_words)}</p>")
            elif kind == "h":
                blocks.append(f"<h2>{self._main(1, 8)}</h2><p>{self._main(1, 200)}</p>")
            elif kind == "a" and self._style != "flat":
                blocks.append(self._part("advert", self._other(2, 20), 1))
            elif kind == "s":
                blocks.append(self._part("sharing", self._links(1, 2), 1))
            elif kind == "r":
                blocks.append(self._links(2, 9))
            elif kind == "l" and self._style != "flat":
                blocks.append(
                    f"<ul><li>{self._main(1, 15)}<li>{self._main(1, 15)}</ul>"
                )
            elif kind == "i" and has_hints:
                blocks.append(f"<div><p>{self._main(1, 100)}</p></div>")
        return "".join(blocks)

    def _part(self, section: str, inner_html: str, probability: float) -> str:
        element, css_class = _SECTION_MARKUP[section]
        tag = dict(zip(_STYLES, (element, f'div class="{css_class}"', "div", "p")))[
            self._style
        ]
        return self._sometimes(f"<{tag}>{inner_html}</{tag.split()[0]}>", probability)

    def _sometimes(self, markup: str, probability: float) -> str:
        return markup if self._chance.random() < probability else ""

    def _links(self, min_words: int, max_words: int) -> str:
        count = self._chance.randint(2, 7)
        return f"<ul>{''.join(f'<li><a>{self._other(min_words, max_words)}</a>' for _ in range(count))}</ul>"

    def _main(self, min_words: int, max_words: int, n_link_words: int = 0) -> str:
        words = ["content"] * self._length(min_words, max_words)
        self._content.append(" ".join(words))
        return (
            f"<a>{' '.join(words[:n_link_words])}</a> {' '.join(words[n_link_words:])}"
        )

    def _other(self, min_words: int, max_words: int) -> str:
        word_limit = min(max_words, 16) if self._style == "flat" else max_words
        return " ".join(["other"] * self._length(min_words, word_limit))

    def _length(self, min_words: int, max_words: int) -> int:
        return round(min_words * (max_words / min_words) ** self._chance.random())
