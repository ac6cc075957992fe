"""Parse an HTML page into a tree of block-level elements and their visible text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags, grouped by their role in text extraction.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADING_TAGS | {
    "p",
    "li",
    "dt",
    "dd",
    "pre",
    "caption",
    "figcaption",
    "summary",
}
PROSE_GROUP_TAGS = {"ul", "ol", "dl", "blockquote", "figure", "hgroup", "details"}
_BLOCK_TAGS = (
    PROSE_TAGS
    | PROSE_GROUP_TAGS
    | set(
        """address article aside center dialog div fieldset footer form header main menu nav section
    table tbody td tfoot th thead tr""".split()
    )
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = set(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_IMPLIED_TAGS = {"html", "head", "body"}
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "tr": _CELL_TAGS | {"tr"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    **dict.fromkeys(HEADING_TAGS | {"p"}, HEADING_TAGS),
}

# Tags, and keywords in a class, id or ARIA role, that identify boilerplate around an article.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"(?<![a-z\d])[a-z]*\d+[a-z][a-z\d]*", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# As in browsers, elements beyond this depth become siblings; their text is kept.
_MAX_DEPTH = 128


@dataclass(eq=False)
class Node:
    """A DOM element. Its text is ``blocks[first:end]``, and ``label`` combines its tag and class."""

    tag: str
    label: str
    first: int
    end: int = 0
    depth: int = 0
    marked_furniture: bool = False
    children: list["Node"] = field(default_factory=list)


class Block(NamedTuple):
    """A run of text delimited by block boundaries or line breaks."""

    text: str
    node: Node
    link_chars: int
    n_links: int


class _OpenElement(NamedTuple):
    tag: str
    node: Node
    is_block: bool
    is_unseen: bool
    in_link: bool


def parse_page(html: str) -> tuple[Node, list[Block]]:
    """Return the root node and text blocks in document order, repairing unclosed and stray tags."""
    builder = _TreeBuilder()
    # Python's parser rejects marked sections that browsers treat as comments.
    builder.feed(html.replace("<![", "<! ["))
    return builder.finish()


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._stack = [
            _OpenElement("body", Node("body", "body", 0), True, False, False)
        ]
        self._deepest_parent = self._stack[0].node
        self._n_open: Counter[str] = Counter()
        self._blocks: list[Block] = []
        self._pieces: list[str] = []
        self._linked: list[str] = []

    def finish(self) -> tuple[Node, list[Block]]:
        # Flush unparsed input as text, unless the page was truncated inside a tag or a comment.
        if not re.match("<[A-Za-z/!]", self.rawdata):
            self.close()
        root = self._stack[0].node
        while self._stack:
            self._pop()
        return root, self._blocks

    def handle_data(self, data: str) -> None:
        current = self._stack[-1]
        if not current.is_unseen:
            self._pieces.append(data)
            if current.in_link:
                self._linked.append(data)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        is_block = tag in _BLOCK_TAGS and not self._in_unseen_content()
        if is_block:
            while (
                open_tag := self._stack[-1].node.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        label, is_boilerplate, is_hidden = _classify_element(tag, attrs)
        parent = self._stack[-1]
        node = parent.node
        if is_block:
            self._end_block()
            node = Node(
                tag, label, len(self._blocks), 0, node.depth + 1, is_boilerplate
            )
            if node.depth <= _MAX_DEPTH:
                self._deepest_parent = parent.node
            self._deepest_parent.children.append(node)
        is_ignored = (
            parent.is_unseen
            or is_hidden
            or tag in _IGNORED_TAGS
            or is_boilerplate
            and not is_block
        )
        in_link = (
            parent.in_link or tag == "a" and any(name == "href" for name, _ in attrs)
        )
        self._stack.append(_OpenElement(tag, node, is_block, is_ignored, in_link))
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        # A stray inline end tag must not close a block element.
        may_close_blocks = tag in _BLOCK_TAGS
        while self._n_open[tag] and (may_close_blocks or not self._stack[-1].is_block):
            if self._pop() == tag:
                break

    def _in_unseen_content(self) -> bool:
        return self._stack[-1].is_unseen and any(
            self._n_open[tag] for tag in _IGNORED_TAGS
        )

    def _pop(self) -> str:
        element = self._stack[-1]
        if element.is_block:
            self._end_block()
            element.node.end = len(self._blocks)
        self._stack.pop()
        self._n_open[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(len(" ".join(" ".join(self._linked).split())), len(text))
            self._blocks.append(
                Block(text, self._stack[-1].node, link_chars, len(self._linked))
            )
        self._pieces, self._linked = [], []


def _classify_element(
    tag: str, attrs: list[tuple[str, str | None]]
) -> tuple[str, bool, bool]:
    """Return ``(label, is_boilerplate, is_hidden)`` for an element."""
    if not attrs:
        return tag, tag in _BOILERPLATE_TAGS, False
    attr_map = {name: value or "" for name, value in attrs}
    # Skip numbered classes, such as post-123, which tend to differ from page to page.
    classes = [
        name
        for name in attr_map.get("class", "").split()
        if not re.search(r"[-_]\d", name)
    ]
    identifiers = " ".join(attr_map.get(name, "") for name in ("class", "id", "role"))
    words = map(str.lower, _NAME_WORD.findall(_GENERATED_NAME.sub("", identifiers)))
    is_boilerplate = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(
        words
    )
    is_hidden = "hidden" in attr_map or bool(
        _HIDDEN_STYLE.search(attr_map.get("style", ""))
    )
    return ".".join([tag, *classes[:1]]), is_boilerplate, is_hidden
