"""Segment an HTML page into leaf blocks and extract the features used to classify them.

A leaf block is the text between two tags that break the flow of text, such as ``<p>``, ``<div>`` or ``<li>``.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

# HTML element categories.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol option p pre search "
    "section select summary table tbody td textarea tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style svg template title".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Closing one of these tags does not close the block elements opened after it.
_FORMATTING_TAGS = frozenset("a b big code em font i s small span strong u".split())
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in tag names and in role, class and id attributes that commonly indicate an element's role.
CONTENT = "content"
_ROLE_KEYWORDS = {
    CONTENT: "article content entry main post story",
    "advert": "ad ads adsense advert advertisement advertising adverts promo promoted sponsor sponsored",
    "comment": "comment commentlist comments discussion replies reply respond responses",
    "footer": "colophon contentinfo copyright foot footer legal",
    "form": "button fieldset form label login newsletter search select signup subscribe textarea",
    "header": "banner header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "sidebar": "aside complementary rail recommended related side sidebar trending widget",
    "tools": "byline meta share sharing social tags toolbar",
}
_ROLE_BY_KEYWORD = {
    word: role for role, words in _ROLE_KEYWORDS.items() for word in words.split()
}
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
# Python refuses to parse integers with thousands of digits. Eight significant digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SENTENCE_ENDS = tuple('.!?…。"”')
_NOTICE_WORDS = re.compile(
    r"©|\b(?:cookies?|copyright|rights reserved|subscribe|advertisement|sponsored)\b"
)
_NOTICE_CHARS = 300


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: "Element | None"
    purposes: frozenset[str] = frozenset()
    breaks: bool = True
    # The nearest element that breaks the flow of text: this one or an ancestor.
    box: "Element | None" = None
    # Non-link character counts: ``prose`` for the whole subtree, ``near_prose`` for its own and its children's blocks.
    prose: int = 0
    near_prose: int = 0
    n_blocks: int = 0
    has_control: bool = False
    # Features that descendant blocks inherit from this element and its ancestors.
    inherited: frozenset[str] = frozenset()


@dataclass(slots=True)
class Block:
    text: str
    link_share: float
    box: Element


@lru_cache(maxsize=4096)
def _infer_roles(tag: str, names: str) -> frozenset[str]:
    """Infer an element's roles. Any other role overrides content, since ``comment-content`` denotes a comment."""
    if tag in ("html", "body"):
        return frozenset()
    roles = {
        _ROLE_BY_KEYWORD.get(word.lower()) for word in (tag, *_NAME_WORD.findall(names))
    } - {None}
    return frozenset(roles - {CONTENT} or roles)


class _Segmenter(HTMLParser):
    """Builds the element tree without recursion, closing tags as a browser would in common malformed markup."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("", None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0].box = self.elements[0]
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._unshown = 0
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._unshown:
            self.end_block()
            while (
                box := self._current.box
            ).tag == "p" or box.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(box.tag)
        if tag in _FORM_CONTROL_TAGS:
            self._current.box.has_control = True
        if tag == "br":
            self.handle_data(" ")
        if tag == "a":
            self.handle_endtag("a")
        if tag in _VOID_TAGS:
            return

        attrib = {name: value or "" for name, value in attrs}
        roles = _infer_roles(
            tag,
            (
                " ".join(attrib.get(name, "") for name in ("class", "id", "role"))
                if attrib
                else ""
            ),
        )
        if (
            "hidden" in attrib
            or attrib.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attrib.get("style", ""))
        ):
            roles = frozenset({"hidden"})
        breaks_flow = tag in _BLOCK_TAGS or not roles.isdisjoint(("hidden", "advert"))
        element = Element(
            tag,
            self._current,
            roles if breaks_flow or "-" in tag else frozenset(),
            breaks_flow,
        )
        element.box = element if breaks_flow else self._current.box
        if breaks_flow and tag not in _NON_RENDERED_TAGS and not self._unshown:
            self.end_block()
        self.elements.append(element)
        self._current = element
        self._open[tag].append(element)
        self._unshown += tag in _NON_RENDERED_TAGS

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._current.box.tag in _HEADING_TAGS:
            tag = self._current.box.tag
        if tag == "p" and not self._unshown:
            self.end_block()
        stack = self._open[tag]
        if (
            stack
            and tag in _FORMATTING_TAGS
            and stack[-1].box is not self._current.box
            and not stack[-1].breaks
        ):
            stack.pop()
            return
        target_depth = len(stack) - 1
        while len(stack) > target_depth >= 0:
            closed = self._current
            if closed.breaks and not self._unshown:
                self.end_block()
            self._current = closed.parent
            self._unshown -= closed.tag in _NON_RENDERED_TAGS
            if self._open[closed.tag][-1:] == [closed]:
                self._open[closed.tag].pop()

    def handle_data(self, data: str) -> None:
        if not self._unshown:
            self._parts.append(data)
            if self._open["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises an error for most such sections."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        """Finish parsing, discarding any tag or comment truncated by the end of the page."""
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self.end_block()

    def end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(
                        text, min(1.0, self._link_chars / len(text)), self._current.box
                    )
                )
            self._parts, self._link_chars = [], 0


class Page:
    """A fully parsed page: ``blocks`` in document order, with character references decoded and whitespace collapsed."""

    def __init__(self, html: str):
        segmenter = _Segmenter()
        segmenter.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
        segmenter.close()
        self.blocks = segmenter.blocks
        self._elements = segmenter.elements
        self._add_up()
        self._hand_down()

    def _add_up(self) -> None:
        for block in self.blocks:
            non_link_chars = round(len(block.text) * (1 - block.link_share))
            block.box.prose += non_link_chars
            block.box.n_blocks += 1
            block.box.near_prose += non_link_chars
            if block.box.parent:
                block.box.parent.box.near_prose += non_link_chars
        for element in reversed(self._elements[1:]):
            element.parent.prose += element.prose
            element.parent.n_blocks += element.n_blocks

    def _hand_down(self) -> None:
        """Propagate features down the tree: tags, roles, and membership of the headline and densest-text containers."""
        root = self._elements[0]
        h1_indexes = [i for i, block in enumerate(self.blocks) if block.box.tag == "h1"]
        self._headline = max(
            h1_indexes, key=lambda i: (self.blocks[i].link_share < 0.5, i), default=None
        )
        ancestors = (
            self._ancestors(self.blocks[self._headline].box) if h1_indexes else []
        )
        # An element holding the headline and most text is a page wrapper, even if it is a form or named like a sidebar.
        wrappers = {
            element
            for element in ancestors
            if 2 * element.prose > root.prose and element.n_blocks > 2
        }
        boilerplate = set()
        for element in self._elements[1:]:
            if (
                element.parent in boilerplate
                or element not in wrappers
                and element.purposes - {CONTENT}
            ):
                boilerplate.add(element)
        densest = max(
            (el for el in self._elements if el not in boilerplate),
            key=lambda el: el.near_prose,
        )
        h1_section = next(
            (el for el in ancestors if el.n_blocks > 2 and el not in boilerplate), None
        )

        self._aside = boilerplate
        for element in self._elements:
            element.inherited = (
                element.parent.inherited if element.parent else frozenset()
            )
            if (
                element.purposes
                or element is densest
                or element is h1_section
                or element.breaks
                and element.n_blocks > 1
            ):
                prefix = (
                    "frame"
                    if element in wrappers and CONTENT not in element.purposes
                    else "in"
                )
                features = {f"under:{element.tag}"} if prefix == "in" else set()
                features.update(f"{prefix}:{role}" for role in element.purposes)
                features.update(
                    name
                    for name, el in (("in:densest", densest), ("in:titled", h1_section))
                    if element is el
                )
                element.inherited |= features

    @staticmethod
    def _ancestors(element: Element | None) -> list[Element]:
        ancestors = []
        while element:
            ancestors.append(element)
            element = element.parent
        return ancestors

    def marked_as_main(self) -> list[bool]:
        """Return, for each block, whether the markup unambiguously identifies it as main content."""
        return [
            "in:content" in block.box.inherited
            and (block.box not in self._aside or i == self._headline)
            for i, block in enumerate(self.blocks)
        ]

    def features(self) -> list[list[str]]:
        """Return the names of each block's active features."""
        is_main = self.marked_as_main()
        in_article = [
            main and "under:article" in block.box.inherited
            for main, block in zip(is_main, self.blocks)
        ]
        markup = (
            "article" if any(in_article) else "content" if any(is_main) else "plain"
        )
        rows = []
        for i, block in enumerate(self.blocks):
            box, text = block.box, block.text
            fallback_zone = "aside" if box in self._aside else "open"
            zone = (
                "article"
                if in_article[i]
                else "content" if is_main[i] else fallback_zone
            )
            length_bucket = min(7, (text.count(" ") + 1).bit_length())
            headline_offset = (
                "none"
                if self._headline is None
                else max(-2, min(1, i - self._headline))
            )
            container = box.parent.box if box.parent else box
            names = [
                f"tag:{box.tag}",
                f"parent:{container.tag}",
                f"zone:{zone}",
                f"zone:{zone}/{markup}/{'in:content' in box.inherited}/{len(self.blocks) > 2}",
                f"words:{length_bucket}",
                f"links:{round(3 * block.link_share + 0.4)}/{length_bucket > 3}",
                f"sentence:{text.endswith(_SENTENCE_ENDS)}",
                f"headline:{headline_offset}",
                f"place:{zone}/{markup}/{'in:densest' in box.inherited}/{'in:titled' in box.inherited}",
                *box.inherited,
            ]
            if box.has_control or container.has_control:
                names.append("beside:control")
            if len(text) <= _NOTICE_CHARS and _NOTICE_WORDS.search(text.lower()):
                names.append("says:notice")
            if i in (0, len(self.blocks) - 1):
                names.append("last" if i else "first")
            rows.append(names)
        return rows
