"""Parse an HTML page into hashed element subtrees, each covering a range of the page's text."""

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import xxhash

# Matches raw text elements, comments, declarations, or a tag with its attributes.
# Each may be truncated by the end of the page, so matching never needs to backtrack.
MARKUP = re.compile(
    r"""<(?: (script|style|textarea|title) (?=[\s/>]) .*? (?:</\1\s*>|\Z)
           | !(?=--) .*? (?:--!?>|\Z)
           | [!?] [^>]* >?
           | (/?) ([a-z][^\s/>]*) ((?:[^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | =)*) >? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.IGNORECASE)
RELEVANT_ATTRIBUTE = re.compile("class|id|role|style", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. Eight significant digits already exceed
# the Unicode range.
LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Inline elements. All other elements separate blocks of text.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements that cannot have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Tags, ARIA roles and words in class names or ids that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select "
    "svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
# Neutral words that only describe position or presentation. A name with a word in neither set,
# such as "related-work" or "has-sidebar", does not indicate boilerplate.
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons col column container form global icons inline item "
    "items left links list main mobile page panel post posts primary reader right secondary "
    "section signup site slot sticky stories thread top unit user wrap wrapper".split()
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Not boilerplate signals: heading ids repeat the heading text, and class names or ids inside code
# are for syntax highlighting.
HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
CODE = ("pre", "code")
NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
MENU_MIN_LINKS, MENU_LINK_SHARE = 3, 0.8


class TextShareThresholds(NamedTuple):
    """The fraction of a page's non-template text an element needs, with and without the headline."""

    titled: float
    untitled: float


# Thresholds for locating the article in an element marked as boilerplate or content, respectively.
WRAPPER_SHARES = TextShareThresholds(0.5, 0.8)
ARTICLE_SHARES = TextShareThresholds(0.2, 0.5)


@dataclass(slots=True)
class Element:
    """An HTML element spanning the text fragments from ``start`` to ``end`` (exclusive)."""

    tag: str
    start: int
    content: list[str]
    block: str
    in_article: bool = False
    place: int = 0
    is_main: bool = False
    is_furniture: bool = False
    has_headline: bool = False
    has_main_text: bool = False
    end: int = 0
    chars: int = 0
    links: int = 0
    link_chars: int = 0
    digest: int | None = None


class MainText(NamedTuple):
    """Article text, with the character counts removed by template matching and then by markup."""

    text: str
    template_chars: int
    markup_chars: int


class Remainder:
    """A page's text fragments, with each removed fragment replaced by a space."""

    def __init__(self, pieces: list[str]):
        self.pieces = pieces
        self._before = list(accumulate(map(len, map(str.strip, pieces)), initial=0))
        self.size = self._before[-1]

    def size_of(self, element: Element) -> int:
        """Return the number of characters remaining inside an element."""
        return self._before[element.end] - self._before[element.start]

    def without(self, elements: Sequence[Element]) -> "Remainder":
        """Return the text outside all of the given elements."""
        return self._keep(elements, inside=False) if elements else self

    def within(self, elements: Sequence[Element]) -> "Remainder":
        """Return the text inside any of the given elements."""
        return self._keep(elements, inside=True)

    def _keep(self, elements: Sequence[Element], inside: bool) -> "Remainder":
        """Filter the fragments in a single pass, regardless of nesting depth."""
        depth_deltas = [0] * (len(self.pieces) + 1)
        for element in elements:
            depth_deltas[element.start] += 1
            depth_deltas[element.end] -= 1
        depths = zip(self.pieces, accumulate(depth_deltas))
        return Remainder(
            [piece if (depth > 0) == inside else " " for piece, depth in depths]
        )


class Outline:
    """The elements of a page that contain text. Tolerates missing and unmatched end tags."""

    def __init__(self, html: str):
        self.pieces: list[str] = []
        self.elements: list[Element] = []
        self._open = [Element("", 0, [], "")]
        self._open_tags: Counter[str] = Counter()
        self._gap, self._title = "", TITLE.search(html)
        parts = iter(
            [None] * MARKUP.groups
            + MARKUP.split(LONG_CHAR_REFERENCE.sub(r"&#\1", html))
        )
        for _, is_end, tag, attributes, text in zip(*[parts] * (MARKUP.groups + 1)):
            if tag:
                tag = tag.lower()
                if tag not in INLINE_TAGS:
                    self._gap = " "
                if is_end:
                    self._close(tag)
                elif tag not in VOID_TAGS:
                    self._start(tag, attributes)
            if text:
                self._add_text(unescape(text))
        while len(self._open) > 1:
            self._end_element()

    def subtrees(self) -> list[tuple[int, bool, int]]:
        """Return ``(content hash, in_article, DOM path hash)`` for each distinct block."""
        blocks = {e.digest: e for e in self.elements if e.digest is not None}
        return [(digest, e.in_article, e.place) for digest, e in blocks.items()]

    def story(self) -> int:
        """Return a fingerprint of the title, headline and dominant text, ignoring everything else.

        The dominant text is the article's longest fragments that together make up over half of it.
        """
        article = self._by_markup(Remainder(self.pieces))
        headline = article.within([e for e in self.elements if e.tag == "h1"])
        longest_first = sorted(article.pieces, key=_stripped_length, reverse=True)
        n_dominant = (
            bisect_right(
                list(accumulate(map(_stripped_length, longest_first))), article.size / 2
            )
            + 1
        )
        parts = [self._title[1] if self._title else "", "".join(headline.pieces)]
        hash_input = "\0".join(map(str.strip, [*parts, *longest_first[:n_dominant]]))
        return xxhash.xxh3_64_intdigest(hash_input.encode("utf-8", "replace")) >> 1

    def main_text(self, templates: Mapping[int, int] | None = None) -> MainText:
        """Extract the article by removing ``templates``, then boilerplate missed by frequency counts.

        ``templates`` maps a subtree hash to its usual DOM path hash. A subtree at a different path
        is kept if it contains the page's longest text fragment: it is this page's article, which
        other pages only quote.
        """
        page = Remainder(self.pieces)
        matches = (
            [e for e in self.elements if e.digest in templates] if templates else []
        )
        if any(e.place != templates[e.digest] for e in matches):
            sizes = list(map(_stripped_length, self._by_markup(page).pieces))
            longest_index = sizes.index(max(sizes))
            matches = [
                e
                for e in matches
                if e.place == templates[e.digest] or not _contains(e, longest_index)
            ]
        non_template = page.without(matches)
        article = self._by_markup(non_template)
        text = " ".join("".join(article.pieces).split())
        return MainText(
            text, page.size - non_template.size, non_template.size - article.size
        )

    def _by_markup(self, text: Remainder) -> Remainder:
        """Drop marked boilerplate unless it wraps the article, then narrow to the marked content."""
        boilerplate = [e for e in self.elements if e.is_furniture]
        text = text.without([e for e in boilerplate if not _may_wrap_article(e)])
        text = text.without(
            [
                e
                for e in filter(_may_wrap_article, boilerplate)
                if not _wraps_article(e, text)
            ]
        )
        headlines = [e for e in self.elements if e.tag == "h1"]
        text = _narrow_to_article(
            text, [e for e in self.elements if e.is_main], headlines
        )
        return _narrow_to_article(
            text, [e for e in self.elements if e.tag == "article"], headlines
        )

    def _start(self, tag: str, attributes: str) -> None:
        if tag in INLINE_TAGS:
            content = self._open[-1].content
            block = self._open[-1].block
        else:
            while (
                block := self._open[-1].block
            ) == "p" or block in IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
            content, block = [tag], tag
        parent = self._open[-1]
        in_article = parent.in_article or tag == "article"
        path_hash = (
            0
            if in_article
            else (parent.place * 1_000_003 + len(parent.content) + 1) % 2**63
        )
        element = Element(tag, len(self.pieces), content, block, in_article, path_hash)
        if (
            tag in BOILERPLATE_TAGS
            or tag == "main"
            or RELEVANT_ATTRIBUTE.search(attributes)
        ):
            self._read_marks(element, attributes)
        self._open.append(element)
        self._open_tags[tag] += 1
        if attributes.endswith(('"/', "'/", " /")) or attributes == "/":
            self._end_element()

    def _close(self, tag: str) -> None:
        if self._open_tags.get(tag):
            while self._end_element().tag != tag:
                pass

    def _add_text(self, text: str) -> None:
        self.pieces.append(self._gap + text)
        self._gap = ""
        if stripped := text.strip():
            self._open[-1].content.append(stripped)
            self._open[-1].chars += len(stripped)

    def _end_element(self) -> Element:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.chars:
            element.end = len(self.pieces)
            _summarise(element, self._open[-1])
            self.elements.append(element)
        return element

    def _read_marks(self, element: Element, attributes: str) -> None:
        """Flag the element as boilerplate or main content based on its tag and attributes."""
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE.findall(attributes)
        }
        signals = {element.tag} & BOILERPLATE_TAGS | {
            attrs.get("role")
        } & BOILERPLATE_ROLES
        names = attrs.get("class", "").split()
        if element.tag not in HEADINGS:
            names.append(attrs.get("id", ""))
        for name in [] if any(map(self._open_tags.get, CODE)) else names:
            keywords = {word.lower() for word in NAME_WORD.findall(name)} - LAYOUT_WORDS
            if keywords <= BOILERPLATE_WORDS:
                signals |= keywords
        if element.in_article or self._open_tags["main"]:
            # Inside <article> or <main>, a header contains the article's own title.
            signals.discard("header")
        is_hidden = "hidden" in attrs or NOT_DISPLAYED.search(attrs.get("style", ""))
        element.is_furniture = bool(signals or is_hidden) and element.tag not in (
            "html",
            "body",
        )
        element.is_main = "main" in (element.tag, attrs.get("role"))


def _summarise(element: Element, parent: Element) -> None:
    """Hash a closed element, classify it by its content, and propagate its stats to the parent."""
    tag = element.tag
    if tag == "a":
        element.links, element.link_chars = 1, element.chars
    elif tag not in INLINE_TAGS:
        content = "\0".join(element.content).encode("utf-8", "replace")
        element.digest = xxhash.xxh3_64_intdigest(content, element.in_article) >> 1
        parent.content.append(str(element.digest))
    parent.chars += element.chars
    if (
        element.has_main_text
        or element.is_main
        or tag == "article"
        and element.has_headline
    ):
        # A wrapper around the article, such as a form that spans the page, is not boilerplate.
        element.is_furniture, parent.has_main_text = False, True
    elif (
        element.links >= MENU_MIN_LINKS
        and element.link_chars >= MENU_LINK_SHARE * element.chars
    ):
        element.is_furniture = True
    if not element.is_furniture or tag in ("header", "form"):
        parent.has_headline |= element.has_headline or tag == "h1"
    if not (element.is_furniture or element.in_article):
        parent.links += element.links
        parent.link_chars += element.link_chars


def _stripped_length(piece: str) -> int:
    return len(piece.strip())


def _contains(element: Element, piece: int) -> bool:
    return element.start <= piece < element.end


def _may_wrap_article(furniture: Element) -> bool:
    """Return whether a boilerplate element, such as a page-wide form, could contain the article."""
    return furniture.tag == "form" or (
        furniture.has_headline and furniture.tag != "header"
    )


def _wraps_article(furniture: Element, text: Remainder) -> bool:
    threshold = (
        WRAPPER_SHARES.titled if furniture.has_headline else WRAPPER_SHARES.untitled
    )
    return text.size_of(furniture) > threshold * text.size


def _narrow_to_article(
    text: Remainder, containers: list[Element], headlines: list[Element]
) -> Remainder:
    """Return the text of the largest ``containers`` if they hold the article, otherwise all text.

    Teasers are also marked as articles, but hold only a small fraction of the non-template text.
    """
    non_empty = [e for e in containers if text.size_of(e)]
    with_headline = [e for e in non_empty if e.has_headline]
    for candidates in filter(None, [with_headline, non_empty]):
        max_size = max(map(text.size_of, candidates))
        candidate_text = text.within(
            [e for e in candidates if 2 * text.size_of(e) >= max_size]
        )
        has_title = (
            sum(map(candidate_text.size_of, headlines))
            == sum(map(text.size_of, headlines))
            > 0
        )
        threshold = ARTICLE_SHARES.titled if has_title else ARTICLE_SHARES.untitled
        if candidate_text.size > threshold * text.size:
            return candidate_text
    return text
