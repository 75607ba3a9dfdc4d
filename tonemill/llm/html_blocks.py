"""Split a page's visible text into blocks annotated with their position and role in the DOM.

Only unambiguous markup marks an element as boilerplate: a tag or role that the HTML standard reserves
for it, or a class or id such as ``cookie-notice`` that has no other meaning. An ambiguous name such as
``related-work`` only flags it as suspected boilerplate. An element that contains the page's article is
treated as a wrapper, regardless of its name.
"""

import re
import zlib
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Standard HTML tags and ARIA roles, grouped by how they affect text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option td th tr".split())
_CONTAINER_TAGS = set("article div main section td".split())
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)

# Class and id keywords that indicate boilerplate, user comments and generic layout elements.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsor "
    "sponsored sponsors subscribe widget".split()
)
_COMMENT_WORDS = set("comment comments replies reply".split())
_LAYOUT_WORDS = set(
    "area articles bar block body bottom box buttons container form inline inner item items left links list main "
    "page panel post posts primary reader right section signup site slot stories text thread top unit user wrap "
    "wrapper".split()
)
_PAGE_HEADER_NAMES = ("header", "siteheader", "site-header", "site_header")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# A form with this much text, and more than lies outside it, is a framework's page wrapper, not an input form.
_WRAPPING_FORM_CHARS = 200
_NESTED_WRAPPERS = 8
_TRUNCATED_TAG_PATTERN = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Zone(IntEnum):
    """A block's page region according to the markup. Higher values are more likely to be main content."""

    UNSEEN = 0
    FURNITURE = 1
    UNDECLARED = 2
    MAIN = 3
    ARTICLE = 4


class _NameHint(IntEnum):
    """Classification of a class or id: neutral, suspected boilerplate, boilerplate or user comments."""

    NEUTRAL = 0
    SUSPECT = 1
    FURNITURE = 2
    READERS = 3


class Block(NamedTuple):
    """A block's whitespace-normalized text and its position in the DOM.

    ``slot`` is a hash of the path of tags and classes to the block's container, and is the same on
    all pages that share a template. ``depth`` is that container's nesting depth, and ``common_depth``
    is the number of ancestors shared with the previous block. ``is_suspect`` is set if the class or
    id of an enclosing element suggests boilerplate.
    """

    text: str
    zone: int
    element: str
    slot: int
    depth: int
    common_depth: int
    is_suspect: bool


@dataclass
class _BoilerplateCandidate:
    """A likely boilerplate element, with its sequence number in the page and a summary of its content."""

    number: int
    tag: str
    is_doubtful: bool
    chars: int = 0
    has_article: bool = False
    has_headline: bool = False

    def is_wrapper(self, chars_outside: int) -> bool:
        """Return whether this element wraps the article. Unambiguous boilerplate requires more evidence."""
        signal_count = (
            self.has_article
            + self.has_headline
            + (self.tag == "form" and self.chars >= _WRAPPING_FORM_CHARS)
        )
        return self.chars > chars_outside and signal_count >= 2 - self.is_doubtful


class _Element(NamedTuple):
    """An open element, with its container's slot and depth and its boilerplate ancestors (both may be itself)."""

    tag: str
    zone: Zone = Zone.UNDECLARED
    slot: int = 0
    depth: int = 1
    is_suspect: bool = False
    furniture: tuple[_BoilerplateCandidate, ...] = ()


def split_blocks(html: str | None) -> list[Block]:
    """Return non-empty blocks in document order, with character references decoded. Tolerates malformed HTML."""
    # Browsers treat a marked section as a comment, whereas the standard library's parser may fail on it.
    markup = _TRUNCATED_TAG_PATTERN.sub("", html or "").replace("<![", "<!-[")
    parser = _BlockParser(markup, wrappers=())
    if any(block.zone == Zone.ARTICLE for block in parser.blocks):
        return parser.blocks
    chars_outside = sum(
        len(block.text) for block in parser.blocks if block.zone > Zone.FURNITURE
    )
    wrappers = {
        candidate.number
        for candidate in parser.furniture
        if candidate.is_wrapper(chars_outside)
    }
    return _BlockParser(markup, wrappers).blocks if wrappers else parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self, markup: str, wrappers: Container[int]):
        super().__init__()
        self.blocks: list[Block] = []
        self.furniture: list[_BoilerplateCandidate] = []
        self._wrappers = wrappers
        self._open = [_Element("")]
        self._open_counts = Counter()
        self._parts: list[str] = []
        self._holder = self._open[-1]
        self._element_count = self._link_chars = self._common_depth = (
            self._shallowest
        ) = 0
        self.feed(markup)
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block_boundary = self._break_at(tag)
        if tag in _VOID_TAGS:
            return
        if is_block_boundary:
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        self._element_count += 1
        self._open.append(
            self._element(tag, {name: value or "" for name, value in attrs})
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._break_at(tag)
        # A misnested inline end tag, such as emphasis or a link, must not close blocks opened inside it.
        if tag not in _INLINE_TAGS or self._open[-1].tag in _INLINE_TAGS:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._open[-1].zone != Zone.UNSEEN:
            if not self._parts:
                self._holder, self._common_depth = self._open[-1], self._shallowest
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open_counts["a"] else 0

    def _end_block(self) -> None:
        tag, zone, slot, depth, is_suspect, candidates = self._holder
        if text := " ".join("".join(self._parts).split()):
            if zone < Zone.ARTICLE and 3 * self._link_chars > 2 * len(text):
                zone = Zone.FURNITURE
            self.blocks.append(
                Block(text, int(zone), tag, slot, depth, self._common_depth, is_suspect)
            )
            self._shallowest = len(self._open)
            for candidate in candidates:
                candidate.chars += len(text)
        self._parts, self._link_chars = [], 0

    def _break_at(self, tag: str) -> bool:
        is_block_boundary = (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and self._open[-1].zone != Zone.UNSEEN
        )
        if is_block_boundary and self._parts:
            self._end_block()
        return is_block_boundary

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its descendants."""
        target_count = self._open_counts[tag] - 1
        while 0 <= target_count < self._open_counts[tag]:
            self._open_counts[self._open.pop().tag] -= 1
        self._shallowest = min(self._shallowest, len(self._open))

    def _element(self, tag: str, attrs: dict[str, str]) -> _Element:
        parent_tag, zone, slot, depth, is_suspect, candidates = self._open[-1]
        if (
            zone == Zone.UNSEEN
            or tag in _NON_TEXT_TAGS
            or "hidden" in attrs
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        ):
            return _Element(tag, Zone.UNSEEN)
        if tag in _CONTAINER_TAGS and zone != Zone.ARTICLE:
            slot = zlib.crc32(f"{tag}.{attrs.get('class')}".encode(), slot)
            depth = len(self._open) + 1

        role = attrs.get("role", "").lower()
        is_article = (
            tag == "article" or attrs.get("itemprop", "").lower() == "articlebody"
        )
        for candidate in candidates:
            candidate.has_article |= is_article
            candidate.has_headline |= tag == "h1"
        name_hint = max(
            _classify_names(attrs.get("class", "")),
            _classify_names(attrs.get("id", ""), is_anchor=zone >= Zone.MAIN),
        )
        is_semantic_boilerplate = tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES

        if tag == "main" or role == "main":
            zone, is_suspect = max(zone, Zone.MAIN), False
        elif (
            tag == "h1" and parent_tag == "header" and self._open[-2].zone >= Zone.MAIN
        ):
            zone = self._open[-2].zone
        elif tag in ("html", "body"):
            pass
        elif (
            is_semantic_boilerplate or name_hint >= _NameHint.FURNITURE
        ) and self._element_count not in self._wrappers:
            is_ambiguous = (
                tag == "form"
                or not is_semantic_boilerplate
                and name_hint == _NameHint.FURNITURE
            )
            self.furniture.append(
                _BoilerplateCandidate(
                    self._element_count, tag, is_ambiguous, has_article=is_article
                )
            )
            zone = Zone.UNSEEN if tag in _INLINE_TAGS else Zone.FURNITURE
            candidates = (*candidates, self.furniture[-1])[:_NESTED_WRAPPERS]
        elif is_article and zone != Zone.FURNITURE:
            zone, is_suspect = Zone.ARTICLE, False
        elif name_hint == _NameHint.SUSPECT and tag not in _INLINE_TAGS:
            is_suspect = True
        return _Element(tag, zone, slot, depth, is_suspect, candidates)


def _classify_names(names: str, is_anchor: bool = False) -> _NameHint:
    """Return the strongest hint among the names. Within an article, an id is usually just a heading anchor."""
    hint = _NameHint.NEUTRAL
    for name in names.split():
        words = {
            word.lower() for word in _NAME_WORD_PATTERN.findall(name)
        } - _LAYOUT_WORDS
        matched_words = words & _BOILERPLATE_WORDS | words & _COMMENT_WORDS
        if matched_words == words and words & _COMMENT_WORDS:
            return _NameHint.READERS
        if matched_words or name.lower() in _PAGE_HEADER_NAMES:
            is_unambiguous = matched_words == words or not matched_words
            hint = max(
                hint,
                (
                    _NameHint.FURNITURE
                    if is_unambiguous and not is_anchor
                    else _NameHint.SUSPECT
                ),
            )
    return hint
