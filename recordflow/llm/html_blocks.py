"""Parse HTML into a flat list of text blocks with features for boilerplate detection."""

import html
import re
from collections import Counter
from dataclasses import dataclass

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "marked_as",
    "container_share",
)


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Elements that delimit a block: text elements, and containers that group blocks.
_HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
_TEXT_ELEMENTS = _HEADINGS | _name_set(
    "address blockquote caption dd dl dt figcaption figure hgroup hr legend li ol p pre summary "
    "table tbody td tfoot th thead tr ul"
)
_CONTAINERS = _name_set(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section"
)
_BLOCK_ELEMENTS = _TEXT_ELEMENTS | _CONTAINERS
_VOID_ELEMENTS = _name_set(
    "area base br col embed hr img input link meta source track wbr"
)
_IGNORED_ELEMENTS = _name_set("audio button canvas object select svg template video")
_BOILERPLATE_ELEMENTS = _name_set("aside dialog footer form header menu nav")

# Keywords in a class, id or role attribute that indicate boilerplate or article content.
_BOILERPLATE_HINTS = _name_set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion foot footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply respond search share "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
_ARTICLE_HINTS = _name_set("article articlebody entry post story")
_MAIN_HINTS = _name_set("content main")

# Every branch also accepts end of input, so unclosed markup never causes backtracking.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?![^\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*) (?:>|\Z)
        | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes such as "has-sidebar" or "tag-social" do not indicate the element's own role.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_HINT_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True, eq=False)
class _Element:
    """An open HTML element.

    Tracks its nearest container, nearest boilerplate element (``furniture``) and outermost article.
    """

    name: str
    container: "_Element | None"
    furniture: "_Element | None"
    article: "_Element | None"
    in_main: bool
    linked: bool
    unread: bool
    plain_words: int = 0
    own_words: int = 0
    has_title: bool = False


def extract_text_blocks(page: str) -> tuple[list[str], list[tuple[float, ...]]]:
    """Return the visible, HTML-unescaped text blocks in document order and their ``FEATURES``.

    ``marked_as`` is 1 inside the article, -1 outside it or in boilerplate, and 0 if the markup has
    no hints. ``container_share`` is the fraction of the page's non-link words in the same container.
    """
    texts = []
    counts = []
    densities = []
    elements = []
    for fragments, link_texts, element in _scan_blocks(page):
        if words := "".join(fragments).split():
            texts.append(" ".join(words))
            counts.append(len(words))
            densities.append(min(len(" ".join(link_texts).split()) / len(words), 1.0))
            elements.append(element)

    is_boilerplate = _flag_boilerplate(elements, counts)
    plain_counts = [
        0 if flag else n - n * density
        for n, density, flag in zip(counts, densities, is_boilerplate)
    ]
    for element, count in zip(elements, plain_counts):
        element.container.plain_words += count
    total_plain_words = sum(plain_counts)
    features = zip(
        counts,
        densities,
        [0, *counts],
        [0, *densities],
        [*counts[1:], 0],
        [*densities[1:], 0],
        [element.name in _HEADINGS for element in elements],
        [
            -1 if flag else label
            for flag, label in zip(
                is_boilerplate, _article_membership(elements, plain_counts)
            )
        ],
        [
            element.container.plain_words / max(total_plain_words, 1)
            for element in elements
        ],
    )
    return texts, list(features)


def _article_membership(
    elements: list[_Element], plain_counts: list[float]
) -> list[int]:
    """Label each block as inside the article (1), outside it (-1) or unknown (0).

    If there are several articles, such as teasers, only the longest and the one with the title are
    selected. The main area is used if there is no article, or if it has the title outside of one.
    """
    nonempty = [
        (element, count) for element, count in zip(elements, plain_counts) if count
    ]
    title = next(
        (e for e, _ in nonempty if e.name == "h1" and (e.article or e.in_main)), None
    )
    lengths = Counter()
    for element, count in nonempty:
        if element.article:
            lengths[element.article] += count
    if not lengths and not any(element.in_main for element, _ in nonempty):
        return [0] * len(elements)
    selected = {
        max(lengths, key=lengths.get, default=None),
        title and title.article,
    } - {None}
    include_main = not lengths or title is not None and not title.article
    return [
        1 if e.article in selected or include_main and e.in_main else -1
        for e in elements
    ]


def _flag_boilerplate(elements: list[_Element], counts: list[int]) -> list[bool]:
    """Flag boilerplate blocks, exempting wrappers that contain the title and most of the words."""
    for element, count in zip(elements, counts):
        if element.furniture and element.furniture.name not in (
            "aside",
            "footer",
            "header",
            "nav",
        ):
            element.furniture.own_words += count
            element.furniture.has_title |= element.name == "h1"
    content_words = sum(
        count for element, count in zip(elements, counts) if not element.furniture
    )
    ancestors = (element.furniture for element in elements)
    return [
        bool(e) and not (e.has_title and e.own_words > content_words) for e in ancestors
    ]


def _scan_blocks(page: str):
    """Yield each block's text fragments, the fragments inside links, and its enclosing element."""
    current = _Element("", None, None, None, False, False, False)
    current.container = block = current
    stack = []
    open_counts = Counter()
    fragments = []
    link_texts = []
    parts = _MARKUP.split(page)
    tags = zip([*parts[2::5], "/"], [*parts[3::5], "html"], [*parts[4::5], ""])
    for text, (closing, name, attributes) in zip(parts[::5], tags):
        # Skip boilerplate nested within a block, such as an inline advert.
        if text and not current.unread and current.furniture is block.furniture:
            fragments.append(_unescape_html(text) if "&" in text else text)
            if current.linked:
                link_texts.append(fragments[-1])
        if not name:
            continue
        name = name.lower()
        if name in _BLOCK_ELEMENTS and fragments:
            yield fragments, link_texts, block
            fragments, link_texts = [], []
        closed_tag = name if closing else _implicitly_closed_tag(name, block.name)
        if open_counts[closed_tag]:
            while True:
                popped = current.name
                open_counts[popped] -= 1
                current, block = stack.pop()
                if popped == closed_tag:
                    break
        if name == "br":
            fragments.append(" ")
        elif not (
            closing
            or name in _VOID_ELEMENTS
            or name == "svg"
            and attributes.endswith("/")
        ):
            stack.append((current, block))
            open_counts[name] += 1
            current = _create_element(name, attributes, current)
            if name in _BLOCK_ELEMENTS:
                block = current


def _unescape_html(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Numeric references with thousands of digits exceed Python's integer conversion limit.
        return html.unescape(re.sub(r"&#\d{100,};?", "�", text))


def _implicitly_closed_tag(name: str, block: str) -> str | None:
    """Return the tag implicitly closed by the start tag ``name``, if any."""
    if (
        block == "p"
        and name in _BLOCK_ELEMENTS
        or block == name
        and name in ("li", "td", "dd")
    ):
        return block
    return "a" if name == "a" else None


def _create_element(name: str, attributes: str, parent: _Element) -> _Element:
    is_ignored = parent.unread or name in _IGNORED_ELEMENTS
    in_link = parent.linked or name == "a"
    inherited = parent.container, parent.furniture, parent.article, parent.in_main
    element = _Element(name, *inherited, in_link, is_ignored)
    hints = set()
    if attributes and name not in ("a", "body", "html"):
        attrs = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
        element.unread |= "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )
        if name in _HEADINGS:
            # A heading's id is an anchor derived from its text, not a layout hint.
            attrs.pop("id", None)
        labels = " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        )
        hints = {
            word.lower()
            for word in _HINT_WORD.findall(_DESCRIPTIVE_CLASS.sub("", labels))
        }
    if name in _CONTAINERS:
        element.container = element
        hints.add(name)
        if hints & _ARTICLE_HINTS:
            element.article = parent.article or element
        elif hints & _MAIN_HINTS:
            element.in_main = True
    if hints:
        if element.article:
            # An article's own header contains its title, so it is not boilerplate.
            hints.discard("header")
        if name == "main":
            element.furniture = None
        elif hints & _BOILERPLATE_HINTS or hints & _BOILERPLATE_ELEMENTS:
            element.furniture = element
    return element
