"""Parse HTML into text blocks and their surrounding tags. Malformed markup is tolerated."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories.
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _word_set(
    "iframe noembed noframes noscript script style textarea title"
)
_PARAGRAPH_TAGS = _word_set(
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre summary ul"
)
_CONTAINER_TAGS = _word_set(
    "article aside body center details dialog div fieldset footer form head header html main menu nav section "
    "table tbody td tfoot th thead tr"
)
_BOILERPLATE_TAGS = _word_set(
    "aside audio button canvas dialog footer form header label menu nav object select svg template video"
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
_IMPLICITLY_CLOSED_BY |= {
    "tr": {"tr"},
    "a": {"a"},
    "head": {"body"},
    "p": (_PARAGRAPH_TAGS | _CONTAINER_TAGS) - {"br"},
}

# Keywords in class, id and role attributes that indicate boilerplate.
_BOILERPLATE_KEYWORDS = _word_set(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus foot "
    "footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup "
    "promo related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "topbar"
)
# Class names with these prefixes describe the page or its topic, e.g. "has-sidebar" or "tag-cookies".
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")
# Names that identify the main content container, e.g. "entry-content" or "articleBody".
_MAIN_CONTENT_PATTERN = re.compile(
    r"(?:article|entry|main|page|post|story)[-_]*(?:body|content|text)", re.IGNORECASE
)
# Minimum length of a boilerplate element's own text for it to qualify as a main content wrapper.
_MIN_MAIN_CONTENT_CHARS = 200

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<closing>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<attributes>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>=]++|=)*+)(?:>|\Z)
        |!--(?:-?>|.*?(?:-->|\Z))
        |[!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD_PATTERN = re.compile(
    r"(?<![0-9])(?:[A-Z][a-z]++|(?<![A-Za-z])[a-z]++|[A-Z]++)(?![0-9][0-9a-z])"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+([0-9]{0,8})[0-9]*(?<=[0-9]{9})")


@dataclass(eq=False, slots=True)
class BoilerplateElement:
    """An element whose text is excluded, with its tag offset, enclosing boilerplate element and own text length."""

    position: int
    outer: BoilerplateElement | None
    length: int = 0


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element and the context inherited from its ancestors."""

    name: str
    look: str = ""
    parent: Element | None = None
    container: Element | None = None
    article: Element | None = None
    in_main: bool = False
    in_link: bool = False
    furniture: BoilerplateElement | None = None


@dataclass(slots=True)
class Block:
    """Text between block-level tags. ``leading`` holds the tags since the previous block, ``inner`` those inside it."""

    element: Element
    leading: list[str]
    inner: list[str] = field(default_factory=list)
    text: str = ""
    words: int = 0
    link_words: int = 0

    def continues(self, previous: Block) -> bool:
        """Return whether this block continues ``previous``.

        True if the blocks share a container, are in sibling sections with the same CSS class, or have the same
        tag and are in sibling containers with the same tag and CSS class.
        """
        return (
            self.element.container is previous.element.container
            or self._setting() == previous._setting()
        )

    def _setting(self) -> tuple:
        container = self.element.container
        tag_name = "" if container.name == "section" else self.element.name
        return tag_name, container.name, container.look, container.parent


def parse_blocks(page: str) -> list[Block]:
    """Parse a page into text blocks, decoding character references and collapsing whitespace.

    Text is dropped from scripts, styles, comments, hidden elements and boilerplate (navigation, headers, footers,
    forms and anything marked as an ad, notice or user comment). Each hidden or boilerplate element counts as one tag.

    Boilerplate that contains a headline and more text than the rest of the page is treated as a main content
    wrapper and kept. Headers inside an article or the main landmark are also kept, as are containers marked as both
    boilerplate and main content. Their opening tag is labelled ``doubtful`` so that scoring decides whether to
    include their text.
    """
    parser = _BlockParser(page, wrappers=set())
    wrapper = max(
        parser.with_headline, key=lambda element: element.length, default=None
    )
    if not wrapper or wrapper.length < max(
        _MIN_MAIN_CONTENT_CHARS, sum(len(block.text) for block in parser.blocks)
    ):
        return parser.blocks
    wrappers = set()
    while wrapper:
        wrappers.add(wrapper.position)
        wrapper = wrapper.outer
    return _BlockParser(page, wrappers).blocks


class _BlockParser:
    """Single-pass HTML parser. Tags starting at the offsets in ``wrappers`` are not treated as boilerplate."""

    def __init__(self, page: str, wrappers: set[int]) -> None:
        root = Element("")
        root.container = root
        self.blocks: list[Block] = []
        self.with_headline: list[BoilerplateElement] = []
        self._wrappers = wrappers
        self._top = root
        self._open: Counter[str] = Counter()
        self._block: Block | None = None
        self._pieces: list[str] = []
        self._tags: list[str] = []
        self._read(page)

    def _read(self, page: str) -> None:
        position = 0
        while markup := _MARKUP_PATTERN.search(page, position):
            if markup.start() > position:
                self._add_text(page[position : markup.start()])
            position = markup.end()
            closing, name, attributes = markup.groups()
            if not name:
                continue
            name = name.lower()
            if closing:
                self._close_tag(name)
            elif name not in _RAW_TEXT_TAGS:
                self._open_tag(name, attributes, markup.start())
            elif not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[name].search(page, position).end()
        self._add_text(page[position:])
        self._end_block()

    def _open_tag(self, name: str, attributes: str, position: int) -> None:
        self._close_implied(name)
        parent = self._top
        css_class, landmark, category = _classify_element(
            name, attributes, parent.in_main or parent.article is not None
        )
        element = Element(
            name, css_class, parent, parent.container, parent.article, parent.in_main
        )
        element.in_link = name == "a" or parent.in_link
        if category == "furniture" and position not in self._wrappers:
            element.furniture = BoilerplateElement(position, parent.furniture)
        elif landmark != "main":
            element.furniture = parent.furniture
        if name == "h1" and parent.furniture:
            self.with_headline.append(parent.furniture)
        if name in _CONTAINER_TAGS:
            element.container = element
        if landmark == "main":
            element.in_main = True
        elif landmark and not parent.article:
            element.article = element
        self._add_tag(name, category or name, parent)
        if name not in _VOID_TAGS and not (
            attributes.endswith(('"/', "'/", " /")) or attributes == "/"
        ):
            self._top = element
            self._open[name] += 1

    def _close_tag(self, name: str) -> None:
        element = self._top
        if self._open[name]:
            while element.name != name:
                self._open[element.name] -= 1
                element = element.parent
            self._open[name] -= 1
            self._top = element.parent
        self._add_tag(name, name, element)

    def _add_text(self, text: str) -> None:
        element = self._top
        if element.furniture:
            element.furniture.length += len(text.strip())
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#0\1", text))
        if self._block is None:
            if not text.strip():
                return
            self._block, self._tags = Block(element, self._tags), []
        self._pieces.append(text)
        if element.in_link:
            self._block.link_words += len(text.split())

    def _end_block(self) -> None:
        if block := self._block:
            words = "".join(self._pieces).split()
            block.text, block.words, block.link_words = (
                " ".join(words),
                len(words),
                min(block.link_words, len(words)),
            )
            self.blocks.append(block)
            self._block, self._pieces = None, []

    def _add_tag(self, name: str, label: str, enclosing_element: Element) -> None:
        if enclosing_element.furniture:
            return
        if name in _PARAGRAPH_TAGS or name in _CONTAINER_TAGS:
            self._end_block()
        (self._block.inner if self._block else self._tags).append(label)

    def _close_implied(self, name: str) -> None:
        """Close open elements whose end tag is optional before ``name``."""
        while name in _IMPLICITLY_CLOSED_BY.get(self._top.name, ()):
            self._close_tag(self._top.name)
        if self._open["p"] and name in _IMPLICITLY_CLOSED_BY["p"]:
            self._close_tag("p")


def _classify_element(
    name: str, attributes: str, in_landmark: bool
) -> tuple[str, str, str]:
    """Return an element's CSS class, landmark and category.

    The landmark is ``article``, ``main`` or empty. The category is ``furniture`` (boilerplate), ``doubtful``
    (possible boilerplate) or empty.
    """
    if not attributes and name != "header":
        return (
            "",
            name if name in ("article", "main") else "",
            "furniture" if name in _BOILERPLATE_TAGS else "",
        )
    attrs = {
        key.lower(): "".join(value_groups)
        for key, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    css_class = attrs.get("class", "")
    role = attrs.get("role", "")
    if name in ("html", "body"):
        return css_class, "", ""
    if "main" in (name, role):
        return css_class, "main", ""
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    if is_hidden or (
        name in _BOILERPLATE_TAGS and not (name == "header" and in_landmark)
    ):
        return css_class, "", "furniture"
    # Ignore ids on headings and paragraphs, which are link anchors named after the topic.
    element_id = (
        attrs.get("id", "") if name in _CONTAINER_TAGS or name in ("ul", "ol") else ""
    )
    tokens = f"{css_class} {element_id} {role}".split()
    is_article_body = attrs.get("itemprop") == "articleBody"
    keywords = frozenset().union(*map(_find_boilerplate_keywords, tokens))
    if keywords and not (
        is_article_body
        or any(map(_MAIN_CONTENT_PATTERN.fullmatch, tokens))
        or (in_landmark and keywords == {"header"})
    ):
        return css_class, "", "furniture"
    landmark = "article" if "article" in (name, role) or is_article_body else ""
    return css_class, landmark, "doubtful" if keywords or name == "header" else ""


@lru_cache(maxsize=4096)
def _find_boilerplate_keywords(name: str) -> frozenset[str]:
    if any(f"-{prefix}" in f"-{name}" for prefix in _MODIFIER_PREFIXES):
        return frozenset()
    return _BOILERPLATE_KEYWORDS.intersection(
        map(str.lower, _NAME_WORD_PATTERN.findall(name))
    )
