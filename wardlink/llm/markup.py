"""Parse a web page into elements and text blocks in a single pass, with no slowdown on malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass, field
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN_PATTERN = re.compile(
    r"([^<]++)"
    rf"|<(script|style|title|textarea|iframe|noscript)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?:(?<=/)>|.*?(?:</\2[^>]*+>?|\Z))"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?"
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|(<)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Containers hold paragraphs; block tags also cover the paragraphs, lists and rows themselves. Both end a text block.
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes, in order. Paragraphs are handled separately.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "a": ("a",),
    "option": ("option",),
}
# Formatting tags do not affect the text and are often left unclosed.
_IGNORED_TAGS = frozenset("b big body em font head i s small strong tt u".split())

# Tags and role, class or id keywords that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot "
    "footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related replies reply respond search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Unlike the page header, an article's header contains its headline.
_ARTICLE_BOILERPLATE_WORDS = _BOILERPLATE_WORDS - {"header"}
# Words that only describe position or layout, so "site-footer" and "comments-area" count as full boilerplate matches.
_LAYOUT_WORDS = frozenset(
    "area bar block bottom box container form inner links list main outer page panel post posts primary reader "
    "section site slot top unit user wrap wrapper".split()
)
_CAMEL_CASE_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names that describe a page's state or topic, and so vary between pages with the same template.
_STATE_CLASS_PATTERN = re.compile(
    r"(?:has|is|no|with|tag|category|author|status|lang)[-_].*|odd|even|first|last|active"
)
_SERIAL_NUMBER_PATTERN = re.compile(
    r"(article|entry|item|node|page|post|story)[-_]?\d+|\d{3,}"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

_MENU_MIN_LINKS = 3
_MENU_LINK_DENSITY = 0.8

HEADING_RANKS = {f"h{rank}": rank for rank in range(1, 7)}
NO_HEADING = len(HEADING_RANKS) + 1
_MAIN_CONTENT_TAGS = ("article", "main")


class BoilerplateLevel(IntEnum):
    """Strength of the evidence that an element is boilerplate."""

    NONE = 0
    # Partial name match, as in "header-fixed".
    HINTED = 1
    # Full name match, or a form element.
    NAMED = 2
    # A tag that contains the main content only if it was left unclosed.
    TAGGED = 3
    BARRED = 4


# Content score multiplier per boilerplate level, applied for the element and each of its ancestors.
_CONTENT_SCORE_FACTORS = (1.0, 0.5, 0.1, 0.02, 0.0)
_TAG_BOILERPLATE_LEVELS = dict.fromkeys(_BOILERPLATE_TAGS, BoilerplateLevel.BARRED)
_TAG_BOILERPLATE_LEVELS |= {
    "form": BoilerplateLevel.NAMED,
    "header": BoilerplateLevel.TAGGED,
    "nav": BoilerplateLevel.TAGGED,
}


@dataclass(slots=True, eq=False)
class Element:
    """A parsed HTML element. `step` is its selector: the tag with normalised class names and id.

    The counts and the top heading `rank` are aggregated over the element's subtree, excluding boilerplate.
    """

    tag: str
    step: str
    parent: Element | None
    mark: BoilerplateLevel = BoilerplateLevel.NONE
    is_furniture: bool = False
    has_blocks: bool = False
    own_chars: int = 0
    own_link_chars: int = 0
    links: int = 0
    link_chars: int = 0
    chars: int = 0
    rank: int = NO_HEADING

    @property
    def is_container(self) -> bool:
        """Whether the element is a candidate container for the page's main content."""
        if self.parent is None:
            return True
        # Without a class or id, a nested section counts as a subsection, and a text-only div or td as a paragraph.
        if self.step == "section":
            return self.parent.parent is None
        return self.tag in _CONTAINER_TAGS and (
            self.has_blocks or self.step not in ("div", "td")
        )


@dataclass(slots=True)
class Page:
    """Elements and text blocks in document order. Each block is a (text, link character count, element) tuple."""

    elements: list[Element]
    blocks: list[tuple[str, int, Element]] = field(default_factory=list)
    language: str | None = None


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or an empty string if there is none."""
    host = F.regexp_extract(
        url.cast("string"),
        r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:\s]*)",
        1,
    )
    return F.coalesce(F.lower(F.rtrim(host, F.lit("."))), F.lit(""))


def parse_page(markup: str) -> Page:
    """Parse HTML into a `Page`, decoding character references, collapsing whitespace and skipping scripts and styles."""
    parser = _PageParser()
    for text, _, slash, tag, attributes, bracket in _TOKEN_PATTERN.findall(markup):
        if text or bracket:
            parser.add_text(text or bracket)
        elif slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.end_block()
    _flag_boilerplate(parser.page.elements)
    return parser.page


class _PageParser:
    def __init__(self):
        self.current = Element("body", "body", None)
        self.page = Page([self.current])
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = 0
        self.hiding: Element | None = None

    def add_text(self, text: str) -> None:
        if self.hiding is None:
            self.pieces.append(text := html.unescape(text))
            if self.open_tags["a"]:
                self.link_chars += len(text.strip())

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                link_chars = min(self.link_chars, len(text))
                self.page.blocks.append((text, link_chars, self.current))
                self.current.own_chars += len(text)
                self.current.own_link_chars += link_chars
            self.pieces, self.link_chars = [], 0

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _IGNORED_TAGS:
            return
        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        if tag in ("html", "meta"):
            attributes = {name: value.lower() for name, value in attributes.items()}
            meta_lang = (
                attributes.get("content")
                if attributes.get("http-equiv") == "content-language"
                else None
            )
            self.page.language = (
                self.page.language
                or attributes.get("lang")
                or attributes.get("xml:lang")
                or meta_lang
            )
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
            if tag != "br":
                self.end("p")
        for end_tag in _IMPLIED_END_TAGS.get(tag, ()):
            if self.current.tag == end_tag:
                self.end(end_tag)
        if tag not in _VOID_TAGS and not (tag == "svg" and raw_attrs.endswith("/")):
            self._open(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self.open_tags[tag]:
            element = self.current
            if element.tag in _BLOCK_TAGS:
                self.end_block()
            self.open_tags[element.tag] -= 1
            self.current = element.parent
            if element is self.hiding:
                self.hiding = None
            if element.tag == tag:
                return

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        boilerplate_words = (
            _ARTICLE_BOILERPLATE_WORDS
            if self.open_tags["article"]
            else _BOILERPLATE_WORDS
        )
        is_article_header = tag == "header" and tag not in boilerplate_words
        element = Element(
            tag,
            tag,
            self.current,
            (
                BoilerplateLevel.NONE
                if is_article_header
                else _TAG_BOILERPLATE_LEVELS.get(tag, BoilerplateLevel.NONE)
            ),
        )
        if attributes.keys() - {"href"}:
            self._read_names(element, attributes, boilerplate_words)
        if (
            element.mark
            and tag not in _BLOCK_TAGS
            and "-" not in tag
            and self.hiding is None
        ):
            self.hiding = element
        self.current.has_blocks |= tag in _BLOCK_TAGS
        self.page.elements.append(element)
        self.open_tags[tag] += 1
        self.current = element

    def _read_names(
        self,
        element: Element,
        attributes: dict[str, str],
        boilerplate_words: frozenset[str],
    ) -> None:
        """Set the element's selector and boilerplate level from its attributes.

        Heading ids are ignored because they are anchors generated from the text. The same applies to section ids,
        unless they are a full boilerplate match.
        """
        classes = {
            name
            for name in attributes.get("class", "").split()
            if not _STATE_CLASS_PATTERN.fullmatch(name.lower())
        }
        element_id = attributes.get("id", "")
        in_heading = element.tag in HEADING_RANKS or self.current.tag in HEADING_RANKS
        if (
            in_heading
            or element.tag == "section"
            and _get_boilerplate_level(element_id, boilerplate_words)
            < BoilerplateLevel.NAMED
        ):
            element_id = ""
        selector = ".".join([element.tag, *sorted(classes, key=str.lower)]) + (
            element_id and f"#{element_id}"
        )
        element.step = _SERIAL_NUMBER_PATTERN.sub(r"\1*", selector.lower())
        levels = (
            _get_boilerplate_level(name, boilerplate_words)
            for name in (*classes, element_id, attributes.get("role", ""))
        )
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "").lower()
        )
        element.mark = (
            BoilerplateLevel.BARRED if is_hidden else max(element.mark, *levels)
        )


def _get_boilerplate_level(
    name: str, boilerplate_words: frozenset[str]
) -> BoilerplateLevel:
    """Return the boilerplate level of a class, id or role such as "cookie-banner", "cookieBanner" or "NavBar"."""
    words = {word.lower() for word in _CAMEL_CASE_WORD_PATTERN.findall(name)}
    if name.lower() in boilerplate_words:
        return BoilerplateLevel.NAMED
    if not words & boilerplate_words:
        return BoilerplateLevel.NONE
    return (
        BoilerplateLevel.HINTED
        if words - boilerplate_words - _LAYOUT_WORDS
        else BoilerplateLevel.NAMED
    )


def _flag_boilerplate(elements: list[Element]) -> None:
    """Flag marked elements, link lists and their descendants as boilerplate, except the main content and its ancestors."""
    _aggregate_element_stats(elements)
    ancestor = _find_main_content(elements)
    content_ancestors = set()
    while ancestor is not None:
        content_ancestors.add(ancestor)
        ancestor = ancestor.parent
    if any(node.is_furniture for node in content_ancestors):
        _aggregate_element_stats(elements, content_ancestors)
    for element in elements[1:]:
        element.is_furniture |= element.parent.is_furniture


def _aggregate_element_stats(
    elements: list[Element], content_ancestors: Container[Element] = ()
) -> None:
    for element in elements:
        element.chars, element.link_chars = element.own_chars, element.own_link_chars
        element.links, element.rank = int(element.tag == "a"), HEADING_RANKS.get(
            element.tag, NO_HEADING
        )
    for element in reversed(elements[1:]):
        is_menu = (
            element.links >= _MENU_MIN_LINKS
            and element.link_chars > _MENU_LINK_DENSITY * element.chars
        )
        element.is_furniture = (
            element.mark > 0 or is_menu
        ) and element not in content_ancestors
        if not element.is_furniture:
            parent = element.parent
            parent.links += element.links
            parent.link_chars += element.link_chars
            parent.chars += element.chars
            parent.rank = min(parent.rank, element.rank)


def _find_main_content(elements: list[Element]) -> Element:
    """Return the container that scores highest on non-link text, content tag, headline and boilerplate penalties.

    The score uses the square root of the text length so that long comment threads do not dominate. Each boilerplate
    level must be offset by one positive signal: a main content tag, a headline, or more text than the page has
    outside boilerplate.
    """
    non_boilerplate_chars = elements[0].chars - elements[0].link_chars
    has_content_tag = any(element.tag in _MAIN_CONTENT_TAGS for element in elements)
    scores = {}
    path_states = {None: (1.0, BoilerplateLevel.NONE, False)}
    for element in elements:
        weight, max_level, in_content = path_states[element.parent]
        is_content_tag = element.tag in _MAIN_CONTENT_TAGS
        non_link_chars = element.chars - element.link_chars
        weight = weight * _CONTENT_SCORE_FACTORS[element.mark]
        max_level = max(max_level, element.mark)
        in_content = in_content or is_content_tag
        path_states[element] = weight, max_level, in_content
        if element.is_container:
            num_signals = is_content_tag + (element.rank <= 2)
            has_most_text = non_link_chars > non_boilerplate_chars and (
                in_content or not has_content_tag
            )
            scores[element] = (
                (num_signals + has_most_text >= max_level)
                * weight
                * non_link_chars**0.5
                * 2**num_signals
            )
    return max(scores, key=scores.get)
