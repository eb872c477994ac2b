"""Parse an HTML page into a tree of block elements and their text."""

import re
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Training label: "true" or "false" marks an element and its subtree as content or non-content.
LABEL_ATTRIBUTE = "data-content"

Kind = IntEnum(
    "Kind",
    "PAGE MAIN ARTICLE BOX TITLE HEADING PARAGRAPH LIST ITEM HEADER FURNITURE FORM INLINE",
    start=0,
)
Cue = IntEnum("Cue", "NONE CONTENT HEADER FURNITURE HIDDEN", start=0)

# Block-level tags by kind. FURNITURE is the boilerplate around an article.
_BLOCK_TAGS = {
    Kind.PAGE: "body head html",
    Kind.MAIN: "main",
    Kind.ARTICLE: "article",
    Kind.BOX: "center details div figure hgroup section",
    Kind.TITLE: "h1",
    Kind.HEADING: "h2 h3 h4 h5 h6",
    Kind.PARAGRAPH: "address blockquote caption figcaption p pre summary",
    Kind.LIST: "dl ol table tbody tfoot thead tr ul",
    Kind.ITEM: "dd dt li td th",
    Kind.HEADER: "header",
    Kind.FURNITURE: "aside dialog footer menu nav",
    Kind.FORM: "fieldset form search",
}
_TAG_TO_KIND = {tag: kind for kind, tags in _BLOCK_TAGS.items() for tag in tags.split()}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    """audio button canvas iframe noscript script select style svg template textarea title
    video""".split()
)
# Start tag -> (open tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
    "body": (["head"], []),
}

# Keywords in an element's class, id or role that indicate its purpose, in order of cue precedence.
CUE_WORDS = {
    Cue.FURNITURE: """ad ads adsense advert advertisement advertising adverts alert aside banner
        breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
        copyright dialog disclaimer discussion foot footer gdpr legal login masthead menu modal nav
        navbar navigation newsletter notice overlay pager pagination popup promo rail recommended
        related replies reply respond responses search share sharing side sidebar signup social
        sponsor sponsored subscribe toolbar topbar trending widget""".split(),
    Cue.HEADER: "head header".split(),
    Cue.CONTENT: "article body content entry main post story text".split(),
}
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Element(NamedTuple):
    parent: int
    depth: int
    kind: int
    cue: int
    is_content: bool


@dataclass(frozen=True)
class Page:
    """A parsed page. Element 0 is the root, and parents precede their children.

    ``chars`` and ``link_chars`` count each element's direct text. ``runs`` holds (element index,
    text) pairs in document order; a block boundary is stored as ``(None, " ")``.
    """

    elements: list[Element]
    chars: list[int]
    link_chars: list[int]
    runs: list[tuple[int | None, str]]

    def text_of(self, keep_mask: list[bool]) -> str:
        fragments = (
            text for element, text in self.runs if element is None or keep_mask[element]
        )
        return " ".join("".join(fragments).split())


def parse_page(html: str) -> Page:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.page


class _OpenTag(NamedTuple):
    """Parser state inside an open tag. ``block`` is the stack index of the nearest block element."""

    tag: str
    element: int
    block: int
    in_link: bool
    is_mute: bool


class _TreeBuilder(HTMLParser):
    """Parser that tolerates missing and unmatched end tags. Inline tags need a cue to be elements."""

    def __init__(self):
        super().__init__()
        self.page = Page([Element(0, 0, Kind.PAGE, Cue.NONE, False)], [0], [0], [])
        self._stack = [_OpenTag("", 0, 0, False, False)]
        self._places = defaultdict(list)

    def handle_starttag(self, tag, attrs):
        kind = _TAG_TO_KIND.get(tag, Kind.INLINE)
        if kind != Kind.INLINE or tag in ("br", "hr"):
            self.page.runs.append((None, " "))
        if tag in _VOID_TAGS:
            return
        self._end_implied(tag, kind)

        _, element, block_index, in_link, skip_text = self._stack[-1]
        attributes = {name: value or "" for name, value in attrs}
        cue = _detect_cue(tag, attributes)
        label = attributes.get(LABEL_ATTRIBUTE)
        if kind != Kind.INLINE or cue:
            parent = self.page.elements[element]
            is_content = label == "true" if label else parent.is_content
            self.page.elements.append(
                Element(element, parent.depth + 1, kind, cue, is_content)
            )
            self.page.chars.append(0)
            self.page.link_chars.append(0)
            element = len(self.page.elements) - 1
        if kind != Kind.INLINE:
            block_index = len(self._stack)
        self._places[tag].append(len(self._stack))
        in_link = in_link or (tag == "a" and "href" in attributes)
        self._stack.append(
            _OpenTag(
                tag, element, block_index, in_link, skip_text or tag in _NON_PROSE_TAGS
            )
        )

    def handle_endtag(self, tag):
        if tag in _TAG_TO_KIND:
            self.page.runs.append((None, " "))
        if self._places[tag]:
            stack_index = self._places[tag][-1]
            is_element = (
                self._stack[stack_index].element != self._stack[stack_index - 1].element
            )
            if (
                is_element
                or tag in _NON_PROSE_TAGS
                or stack_index > self._stack[-1].block
            ):
                self._end_from(stack_index)

    def handle_data(self, data):
        current_tag = self._stack[-1]
        if not current_tag.is_mute:
            n_chars = len(data.strip())
            self.page.runs.append((current_tag.element, data))
            self.page.chars[current_tag.element] += n_chars
            self.page.link_chars[current_tag.element] += n_chars * current_tag.in_link

    def parse_marked_section(self, i, report=1):
        """Parse ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _end_implied(self, tag: str, kind: Kind) -> None:
        current_tag = self._stack[-1]
        if tag == "a":
            self.handle_endtag("a")
        elif (
            kind != Kind.INLINE
            and self._stack[current_tag.block].tag == "p"
            and not current_tag.is_mute
        ):
            self._end_from(current_tag.block)
        if tag in _IMPLIED_END_TAGS:
            close_index, scope_index = map(self._last_open, _IMPLIED_END_TAGS[tag])
            if close_index > scope_index:
                self._end_from(close_index)

    def _last_open(self, tags: list[str]) -> int:
        return max(
            (self._places[tag][-1] for tag in tags if self._places[tag]), default=0
        )

    def _end_from(self, stack_index: int) -> None:
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().tag].pop()


def _detect_cue(tag: str, attributes: dict[str, str]) -> Cue:
    # Class names on these tags describe the overall page layout, e.g. "has-sidebar".
    if tag in ("html", "body"):
        return Cue.NONE
    if "hidden" in attributes or _HIDDEN_STYLE_RE.search(attributes.get("style", "")):
        return Cue.HIDDEN
    names = [attributes[name] for name in ("class", "id", "role") if name in attributes]
    return _detect_cue_from_names(" ".join([*names, tag] if "-" in tag else names))


@lru_cache(4096)
def _detect_cue_from_names(names: str) -> Cue:
    words = {word.lower() for word in _NAME_WORD_RE.findall(names)}
    return next(
        (cue for cue, keywords in CUE_WORDS.items() if words.intersection(keywords)),
        Cue.NONE,
    )
