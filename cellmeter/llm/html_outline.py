"""Parse an HTML page into text blocks and hash each element subtree that contains text."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, pairwise

import xxhash

# Element categories based on the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th tr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that identify the boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Class/id keywords that identify the content container on pages without an article or main element.
CONTENT_WORDS = frozenset("article content entry main post story".split())
_NEGATIONS = frozenset(("has", "no", "with", "without"))
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass
class _Element:
    tag: str
    first_block: int
    role: str | None = None
    hidden: bool = False
    holds_headline: bool = False
    holds_content: bool = False
    digest: xxhash.xxh3_64 = field(default_factory=xxhash.xxh3_64)


class Outline(HTMLParser):
    """HTML parser that collects a page's text ``blocks`` in order and its ``subtrees`` as (hash, tag, start, stop).

    Start and stop index into ``blocks``. A hash covers the element's tag, text and child hashes, but not attributes,
    which often contain unique ids. Malformed markup is handled much like in a browser: unmatched end tags are ignored
    and unclosed elements are closed.
    """

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[str] = []
        self.subtrees: list[tuple[int, str, int, int]] = []
        self._marked: dict[str, list[tuple[int, int]]] = defaultdict(list)
        self._open = [_Element("", 0)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._in_link = self._has_plain_text = False
        # HTMLParser fails on unknown marked sections (which browsers treat as comments) and on huge numeric references.
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.replace("<![", "<!_[")))
        self.close()
        self._end_block()
        while len(self._open) > 1:
            self._close_innermost()

    def marked_as_content(self) -> list[bool]:
        """Return whether each block may be main content, based on the page's markup.

        Boilerplate (the "furniture" role) is always excluded. If any remaining text is inside an article, or failing
        that the main element, only that text is selected. Otherwise, link-only blocks are excluded as navigation. If
        containers with a content class or id then hold most of the remaining text, only those containers and
        headlines are selected.
        """
        candidates = set(range(len(self.blocks))) - self._inside("furniture")
        selected = candidates & self._inside("article") or candidates & self._inside(
            "main"
        )
        if not selected:
            candidates -= self._inside("links")
            container_blocks = candidates & self._inside("named")
            has_most_text = 2 * self._length(container_blocks) > self._length(
                candidates
            )
            selected = (
                container_blocks | (candidates & self._inside("headline"))
                if has_most_text
                else candidates
            )
        return [index in selected for index in range(len(self.blocks))]

    def subtrees_with_boxes(self) -> list[tuple[int, int, int, bool]]:
        """Return each subtree's hash, block range and whether it is a box (a small container outside the article)."""
        offsets = [0, *accumulate(map(len, self.blocks))]
        article_blocks = self._inside("article")

        def is_box(tag: str, start: int, stop: int) -> bool:
            is_small = 3 * (offsets[stop] - offsets[start]) <= offsets[-1]
            return (
                is_small and tag not in PARAGRAPH_TAGS and start not in article_blocks
            )

        return [
            (digest, start, stop, is_box(tag, start, stop))
            for digest, tag, start, stop in self.subtrees
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        style = attributes.get("style", "").replace(" ", "")
        hidden = (
            tag in NON_TEXT_TAGS or "hidden" in attributes or "display:none" in style
        )
        self._in_link |= tag == "a" and "href" in attributes
        if tag in INLINE_TAGS and not hidden and not self._open[-1].hidden:
            return
        if tag not in INLINE_TAGS and tag not in NON_TEXT_TAGS and tag not in VOID_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close_innermost()
        hidden |= self._open[-1].hidden
        if not hidden:
            self._end_block()
        if tag not in VOID_TAGS:
            self._open.append(
                _Element(
                    tag,
                    len(self.blocks),
                    self._role(tag, attributes),
                    hidden,
                    tag == "h1",
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self._pieces.append(data)
            self._has_plain_text |= not self._in_link and any(map(str.isalnum, data))

    def _role(self, tag: str, attributes: dict[str, str]) -> str | None:
        role = attributes.get("role", "")
        for content_role in ("article", "main"):
            if content_role == tag or content_role == role:
                return (
                    "furniture"
                    if "comment" in attributes.get("class", "").split()
                    else content_role
                )
        keywords = set()
        if attributes and tag not in ("html", "body"):
            words = map(
                str.lower,
                _NAME_WORD.findall(
                    f"{attributes.get('class', '')} {attributes.get('id', '')}"
                ),
            )
            keywords = {
                word
                for previous, word in pairwise(["", *words])
                if previous not in _NEGATIONS
            }
        boilerplate_hints = (
            ({tag} & BOILERPLATE_TAGS)
            | ({role} & BOILERPLATE_ROLES)
            | (keywords & BOILERPLATE_WORDS)
        )
        if (
            self._open_tags["article"]
            or self._open_tags["main"]
            or keywords & {"article", "entry", "post"}
        ):
            # An article's own header contains its headline, so it is not boilerplate.
            boilerplate_hints -= {"header"}
        if boilerplate_hints:
            return "furniture"
        if tag == "h1":
            return "headline"
        return (
            "named" if keywords & CONTENT_WORDS and tag not in PARAGRAPH_TAGS else None
        )

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            if not self._has_plain_text and any(map(str.isalnum, text)):
                self._marked["links"].append((len(self.blocks), len(self.blocks) + 1))
            self.blocks.append(text)
            self._open[-1].digest.update(f"{text}\n".encode())
        self._pieces, self._has_plain_text = [], False

    def _close_innermost(self) -> str:
        if not self._open[-1].hidden:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.first_block < len(self.blocks):
            parent = self._open[-1]
            block_range = (element.first_block, len(self.blocks))
            element.digest.update(element.tag.encode())
            parent.digest.update(digest := element.digest.digest())
            self.subtrees.append(
                (int.from_bytes(digest, signed=True), element.tag, *block_range)
            )
            # An ancestor of the main element or of an article with a headline is a layout wrapper, not boilerplate.
            if element.role and not (
                element.role == "furniture" and element.holds_content
            ):
                self._marked[element.role].append(block_range)
            is_content = element.role == "main" or (
                element.role in ("article", "named") and element.holds_headline
            )
            parent.holds_content |= element.holds_content or is_content
            parent.holds_headline |= element.holds_headline
        return element.tag

    def _length(self, block_indices: set[int]) -> int:
        return sum(len(self.blocks[index]) for index in block_indices)

    def _inside(self, role: str) -> set[int]:
        depth_deltas = [0] * (len(self.blocks) + 1)
        for start, stop in self._marked[role]:
            depth_deltas[start] += 1
            depth_deltas[stop] -= 1
        return {index for index, depth in enumerate(accumulate(depth_deltas)) if depth}
