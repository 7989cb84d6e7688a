"""Parse a web page into text blocks annotated with features from their markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their role in a page.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
STRUCTURE_TAGS = frozenset("blockquote dd dt li td th".split())
IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Keywords in a class, id or role that identify article content or boilerplate.
ARTICLE_NAMES = frozenset("article entry post story".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr
    header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies reply share sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
# Shared id for article parts identified only by keyword, such as "post-title" and "post-body".
NAMED_ARTICLE = -1
# Modifier classes such as "has-sidebar" or "tag-cookies" don't identify the element's role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category|layout)[-_]\S+|\b\w+-layout"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True)
class Block:
    """A span of text between block-level tags.

    ``parent`` is the id of the container enclosing the block's element. ``article`` and
    ``furniture`` are the ids of the innermost article and boilerplate elements. Each is 0 if there
    is no such element. A *title* is a top-level heading. ``under_title`` is set if the block follows
    a title within that title's container, and ``structured`` if it is in a list, table or blockquote.
    """

    text: str
    link_density: float
    parent: int
    heading: str
    in_main: bool
    article: int
    under_title: bool
    furniture: int
    structured: bool

    @property
    def is_title(self) -> bool:
        """Whether the block is a top-level heading."""
        return self.heading == "h1"


def parse_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat a malformed marked section as a comment, whereas Python's parser raises.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks


class _Element(NamedTuple):
    """An open element with its own and inherited properties."""

    tag: str = ""
    container: int = 0
    parent: int = 0
    unread: bool = False
    link: bool = False
    heading: str = ""
    main: bool = False
    article: int = 0
    titled: bool = False
    form: bool = False
    furniture: int = 0
    article_header: bool = False
    structured: bool = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._containers = 0
        self._texts: list[str] = []
        self._link_chars = 0
        self._owner: _Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unread:
            self.end_block()
            self._close("p")
        if tag in IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if tag == "h1" and self._open[-1].container:
            self._open[-1] = self._open[-1]._replace(titled=True)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS:
            self._open.append(self._enter(tag, dict(attrs)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if tag in BLOCK_TAGS and not self._open[-1].unread:
            self.end_block()

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unread:
            self._texts.append(data)
            self._link_chars += len(data.strip()) if element.link else 0
            self._owner = self._owner or element

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            element = self._owner
            is_boilerplate = (
                element.form or element.article_header and not element.heading
            )
            block = Block(
                text,
                link_density=self._link_chars / len(text),
                parent=element.parent,
                heading=element.heading,
                in_main=element.main,
                article=element.article,
                under_title=element.titled,
                furniture=element.container if is_boilerplate else element.furniture,
                structured=element.structured,
            )
            self.blocks.append(block)
        self._texts, self._link_chars, self._owner = [], 0, None

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> _Element:
        parent = self._open[-1]
        is_block = tag in BLOCK_TAGS
        keywords = set()
        if attributes and tag not in ("html", "body"):
            # Ignore heading ids, which are anchors generated from the heading text.
            attribute_names = (
                ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
            )
            attribute_text = " ".join(
                attributes.get(name) or "" for name in attribute_names
            )
            words = re.findall(
                r"[A-Z]?[a-z]+|[A-Z]+",
                _DESCRIPTIVE_CLASS_PATTERN.sub("", attribute_text),
            )
            keywords = set(map(str.lower, words))
        boilerplate_markers = keywords & BOILERPLATE_NAMES | {tag} & BOILERPLATE_TAGS
        is_article_header = bool(parent.article) and boilerplate_markers == {"header"}
        is_boilerplate = bool(boilerplate_markers) and not is_article_header
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        is_container = is_block and tag not in ("html", "body")
        self._containers += is_container
        article_id = parent.article or (
            NAMED_ARTICLE if keywords & ARTICLE_NAMES else 0
        )
        inherited_boilerplate_id = (
            0 if "main" in (tag, attributes.get("role")) else parent.furniture
        )
        return _Element(
            tag,
            container=self._containers if is_container else parent.container,
            parent=parent.container if is_block else parent.parent,
            unread=parent.unread
            or tag in IGNORED_TAGS
            or bool(is_hidden)
            or is_boilerplate
            and not is_block,
            link=parent.link or tag == "a" and "href" in attributes,
            heading=tag if tag in HEADING_TAGS else parent.heading,
            main=parent.main or "main" in (tag, *keywords),
            article=self._containers if tag == "article" else article_id,
            titled=parent.titled,
            # Some sites wrap their whole page in one form.
            form=tag == "form" or parent.form and tag not in ("article", "main"),
            furniture=self._containers if is_boilerplate else inherited_boilerplate_id,
            article_header=parent.article_header or is_article_header,
            structured=tag in STRUCTURE_TAGS or parent.structured and tag != "div",
        )
