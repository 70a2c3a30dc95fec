"""Parse HTML into elements and text blocks in one linear pass, tolerating malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Matches a comment, declaration or tag. Unterminated markup extends to the end of the page.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
ATTRIBUTE = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Element categories from the HTML standard.
VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
INLINE_TAGS = set(
    "a abbr acronym audio b bdi bdo big button canvas cite code data del dfn em font i img input"
    " ins kbd label link mark meta nobr object picture q rp rt ruby s samp select small source"
    " span strike strong sub sup svg template time tt u var video wbr".split()
)
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
PAGE_LEVEL_TAGS = {"html", "head", "body"}

# Tags excluded from text extraction, and the tags, roles and names that indicate boilerplate.
IGNORED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner"
    " breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " dialog disclaimer footer gdpr masthead menu menubar modal nav navbar navigation newsletter"
    " notice pagination popup promo related replies reply respond search share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget".split()
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Prefixes of CSS classes that describe a page's topic or state rather than its layout.
PAGE_SPECIFIC_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")


@dataclass(slots=True)
class Element:
    """An HTML element.

    ``step`` is a selector built from its tag and classes, with page-specific numbers removed.
    ``furniture`` flags boilerplate, and ``unread`` flags hidden or non-text content.
    """

    parent: int
    tag: str
    step: str
    furniture: bool = False
    unread: bool = False


@dataclass(slots=True)
class Block:
    """Text between block-level tags, with its innermost block element and link statistics."""

    element: int
    text: str
    link_chars: int
    n_links: int


class Outline:
    """A page's block-level ``elements`` in document order (root first) and its text ``blocks``.

    Handles unclosed tags, duplicate end tags and arbitrarily deep nesting.
    """

    def __init__(self, page: str):
        self.elements = [Element(-1, "body", "")]
        self.blocks = []
        # Stack of open tags: (name, innermost block element index, whether its text is skipped).
        self._open = [("body", 0, False)]
        self._n_open = Counter()
        self._parts = []
        self._link_chars = 0
        self._n_links = 0
        pos = 0
        while markup := MARKUP.search(page, pos):
            if markup.start() > pos:
                self._text(page[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in PAGE_LEVEL_TAGS:
                continue
            if is_end_tag:
                self._end(tag)
            elif tag in RAW_TEXT_END_PATTERNS:
                pos = (
                    pos
                    if attributes.endswith("/")
                    else RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
                )
            else:
                self._start(tag, attributes)
        self._text(page[pos:])
        self._end_block()

    def _text(self, raw: str) -> None:
        if self._open[-1][2]:
            return
        text = (
            html.unescape(OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        self._parts.append(text)
        if self._n_open["a"]:
            self._link_chars += len(text.strip())
            self._n_links += 1

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag not in INLINE_TAGS
        if is_block and not self._open[-1][2]:
            self._end_block()
        if tag in VOID or tag in IGNORED_TAGS and attributes.endswith("/"):
            return
        if is_block and not self._open[-1][2]:
            while (open_tag := self.elements[self._open[-1][1]].tag) in {
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            }:
                self._end(open_tag)
        _, parent, skip_text = self._open[-1]
        element = _build_element(parent, tag, attributes)
        if tag == "header" and (self._n_open["article"] or self._n_open["main"]):
            element.furniture = False
        if is_block and not skip_text:
            self._open.append((tag, len(self.elements), False))
            self.elements.append(element)
        else:
            is_link_or_code = tag == "a" or self._n_open["pre"] or self._n_open["code"]
            skip_text = (
                skip_text or element.unread or element.furniture and not is_link_or_code
            )
            self._open.append((tag, parent, skip_text))
        self._n_open[tag] += 1

    def _end(self, tag: str) -> None:
        if (
            tag in INLINE_TAGS
            and tag not in IGNORED_TAGS
            and self._closes_no_block(tag)
        ):
            return
        if tag not in INLINE_TAGS and not self._open[-1][2]:
            self._end_block()
        while self._n_open[tag]:
            if self._open[-1][1] != self._open[-2][1]:
                self._end_block()
            closed_tag = self._open.pop()[0]
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                break

    def _closes_no_block(self, tag: str) -> bool:
        """Return whether to ignore an inline end tag, e.g. an unmatched ``</b>`` in a paragraph."""
        return (
            tag != "a"
            and self._open[-1][0] not in INLINE_TAGS
            and not self._open[-1][2]
        )

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                link_chars = min(self._link_chars, len(text))
                self.blocks.append(
                    Block(self._open[-1][1], text, link_chars, self._n_links)
                )
            self._parts, self._link_chars, self._n_links = [], 0, 0


def _build_element(parent: int, tag: str, attributes: str) -> Element:
    element = Element(parent, tag, tag, tag in BOILERPLATE_TAGS, tag in IGNORED_TAGS)
    if not attributes:
        return element
    attr_map = {
        name.lower(): "".join(value) for name, *value in ATTRIBUTE.findall(attributes)
    }
    classes = attr_map.get("class", "").split()
    classes = [name for name in classes if not name.startswith(PAGE_SPECIFIC_PREFIXES)]
    # Ignore heading ids: they are usually slugs of the heading text and do not indicate a role.
    id_tokens = [] if tag in HEADING_TAGS else attr_map.get("id", "").split()
    names = {
        re.sub(r"[0-9/]+", "", name).strip("-_").lower()
        for name in classes or id_tokens
    }
    element.step = ".".join([tag, *sorted(names - {""})])
    words = NAME_WORD.findall(
        " ".join([*classes, *id_tokens, attr_map.get("role", "")])
    )
    element.furniture |= not BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))
    element.unread |= "hidden" in attr_map or bool(
        HIDDEN_STYLE.search(attr_map.get("style", ""))
    )
    return element
