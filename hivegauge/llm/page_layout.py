"""Extract text blocks and candidate article regions from an aligned page."""

from bisect import bisect_left
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from typing import NamedTuple

from hivegauge.llm.dom import (
    HEADING_TAGS,
    PROSE_TAGS,
    PROSE_GROUP_TAGS,
    Block,
    Node,
    parse_page,
)
from hivegauge.llm.tree_matching import Shape, assign_slots

# An element with multiple links and a link density above this threshold is treated as a menu.
_MENU_LINK_SHARE = 0.7
# Weight multiplier for text in an article or main element; also applied right after the headline.
_MARKED_WEIGHT = 4
# Maximum length of a label: a block with no sentence-ending punctuation, such as a name or date.
_LABEL_CHARS = 60

_FLOW_TAGS = PROSE_TAGS | PROSE_GROUP_TAGS
_BODY_TEXT_TAGS = PROSE_TAGS | {"blockquote", "td", "th"}


class SlottedBlock(NamedTuple):
    """A text block with its slot, its region's slot, and the weight it adds to that region.

    ``is_repeat`` is true if the same text appeared in the same slot earlier on the page, and
    ``opens_slot`` if this is the first text in its slot. ``inset`` is the index of the nearest
    enclosing table or blockquote, or -1; elements are indexed in document order.
    """

    text: str
    slot: int
    is_prose: bool
    is_repeat: bool
    region: int
    weight: int
    opens_slot: bool
    inset: int


class Region(NamedTuple):
    """The block range ``[first, end)`` of element ``number``, with its headline index or -1."""

    slot: int
    weight: int
    first: int
    end: int
    headline: int
    number: int


def lay_out(html: str, sample: Shape) -> tuple[list[SlottedBlock], list[Region]]:
    """Return the blocks outside menus and marked boilerplate, and a region for each container."""
    root, blocks = parse_page(html)
    slots = assign_slots(root, sample)
    region_by_node = _assign_regions(root, blocks)
    content_indices = [
        index for index, block in enumerate(blocks) if block.node in region_by_node
    ]
    blocks = [blocks[index] for index in content_indices]
    headlines = [index for index, block in enumerate(blocks) if block.node.tag == "h1"]
    after_headline = (block for first in headlines[-1:] for block in blocks[first:])
    lead_region = next(
        (region_by_node[b.node] for b in after_headline if b.node.tag == "p"), None
    )

    insets = {root: -1}
    for node_index, node in enumerate(region_by_node):
        if node.tag in ("table", "blockquote"):
            insets[node] = node_index
        insets.update(dict.fromkeys(node.children, insets[node]))

    slotted_blocks = []
    weights = Counter()
    region_ends = {}
    texts_by_slot = defaultdict(set)
    for index, (text, node, link_chars, _) in enumerate(blocks):
        region = (
            lead_region if lead_region and node.tag == "h1" else region_by_node[node]
        )
        n_boosts = (region.tag in ("article", "main")) + (region is lead_region)
        weight = (len(text) - link_chars) * _MARKED_WEIGHT**n_boosts
        seen_texts = texts_by_slot[slots[node]]
        block_fields = text, slots[node], node.tag in PROSE_TAGS, text in seen_texts
        slotted_blocks.append(
            SlottedBlock(
                *block_fields, slots[region], weight, not seen_texts, insets[node]
            )
        )
        seen_texts.add(text)
        weights[region] += weight
        region_ends[region] = index + 1

    regions = []
    for node_index, node in enumerate(region_by_node):
        # Exclude unmerged trailing containers, which hold post-article content such as comments.
        first, end = bisect_left(content_indices, node.first), region_ends.get(node)
        end = min(end or len(blocks), bisect_left(content_indices, node.end))
        if node.tag not in PROSE_TAGS and first < end:
            n_headlines = bisect_left(headlines, end)
            headline = headlines[n_headlines - 1] if n_headlines else -1
            regions.append(
                Region(slots[node], weights[node], first, end, headline, node_index)
            )
    return slotted_blocks, regions


def _assign_regions(root: Node, blocks: list[Block]) -> dict[Node, Node]:
    """Map each non-boilerplate node to the root element of its candidate article region.

    This is the enclosing article element, or else the nearest container. Lists, tables within
    prose, text-only divs and repeated sections with the same label do not count as containers.
    Neither does an element that continues a region after its lead with non-comment body text.
    """
    cum_chars, cum_link_chars, cum_links, cum_headlines = (
        list(accumulate(values, initial=0))
        for values in (
            (len(block.text) for block in blocks),
            (block.link_chars for block in blocks),
            (block.n_links for block in blocks),
            (block.node.tag == "h1" for block in blocks),
        )
    )

    def is_boilerplate(node: Node, in_article: bool) -> bool:
        def subtree_sum(prefix_sums: list[int]) -> int:
            return prefix_sums[node.end] - prefix_sums[node.first]

        if node.marked_furniture:
            # A form or a "with-sidebar" wrapper around the whole page is not boilerplate.
            wraps_page = (
                node.end - node.first > 1 and 2 * subtree_sum(cum_chars) > cum_chars[-1]
            )
            return not (subtree_sum(cum_headlines) and (in_article or wraps_page))
        is_menu = subtree_sum(cum_links) > 1 and subtree_sum(
            cum_link_chars
        ) > _MENU_LINK_SHARE * subtree_sum(cum_chars)
        return is_menu and node.tag not in PROSE_TAGS and not subtree_sum(cum_headlines)

    @cache
    def find_comments(node: Node) -> set[Node]:
        """Return comment-like children: repeated records with a byline, or one isolated record."""
        records = [child for child in node.children if _is_record(child, blocks)]
        label_counts = Counter(record.label for record in records)
        is_isolated = node.end - node.first <= 3 and not any(
            c.tag == "p" for c in node.children
        )
        return {
            record
            for record in records
            if label_counts[record.label] > 1 or is_isolated
        }

    @cache
    def classify_content(node: Node) -> tuple[bool, bool]:
        """Return whether an element has non-comment body text, and whether it has comments."""
        child_flags = [
            classify_content(child)
            for child in node.children
            if child not in find_comments(node) and not is_boilerplate(child, False)
        ]
        has_text = node in body_text_nodes or any(text for text, _ in child_flags)
        return has_text, bool(find_comments(node)) or any(
            comments for _, comments in child_flags
        )

    def is_lead(node: Node, region: Node) -> bool:
        if (
            node not in body_text_nodes
            or cum_headlines[region.end] > cum_headlines[node.first]
        ):
            return False
        follows_headline = cum_headlines[node.first] > cum_headlines[region.first]
        return follows_headline or node.tag == "p" and region is not root

    body_text_nodes = {block.node for block in blocks if _is_body_text(block)}
    region_by_node = {root: root}
    regions_after_lead = set()

    def visit(node: Node, region: Node, in_table: bool = False) -> None:
        in_article = region.tag == "article"
        only_headings = in_article and node.tag == "header"
        label_counts = Counter(child.label for child in node.children)
        for child in node.children:
            if (
                is_boilerplate(child, in_article)
                or only_headings
                and child.tag not in HEADING_TAGS
            ):
                continue
            is_repeated_section = label_counts[child.label] > 1 and (
                child.tag == "section" or "." in child.label
            )
            is_text_div = (
                child.tag == "div"
                and not child.children
                and child.end - child.first == 1
            )
            is_table = in_table or child.tag == "table" and "p" in label_counts
            should_merge = (
                child.tag in _FLOW_TAGS
                or is_repeated_section
                or is_text_div
                or is_table
            )
            if region in regions_after_lead and not should_merge:
                should_merge, has_comments = (
                    (False, True)
                    if child in find_comments(node)
                    else classify_content(child)
                )
                if has_comments and not should_merge:
                    regions_after_lead.remove(region)
            elif should_merge and not in_article and is_lead(child, region):
                regions_after_lead.add(region)
            region_by_node[child] = (
                region
                if in_article or should_merge and child.tag != "article"
                else child
            )
            visit(child, region_by_node[child], is_table)

    visit(root, root)
    return region_by_node


def _is_label(block: Block) -> bool:
    return len(block.text) <= _LABEL_CHARS and block.text[-1] not in '.!?…。！？"”'


def _is_body_text(block: Block) -> bool:
    return block.node.tag not in HEADING_TAGS and (
        block.node.tag in _BODY_TEXT_TAGS or not _is_label(block)
    )


def _is_record(node: Node, blocks: list[Block]) -> bool:
    """Return whether an element is body text with a byline (a non-heading label at one end)."""
    if node.tag not in ("article", "div", "li") or node.end - node.first < 2:
        return False
    first = blocks[node.first]
    last = blocks[node.end - 1]
    return any(
        _is_label(byline)
        and byline.node.tag in (node.tag, "div", "p")
        and _is_body_text(body)
        for byline, body in ((first, last), (last, first))
    )
