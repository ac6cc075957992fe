"""Align a page's DOM tree with that of its host's sample page, using simple tree matching.

The algorithm is Yang's, "Identifying syntactic differences between two programs" (1991): two nodes
can match only if their labels and their parents match, and sibling order is preserved. Matched
nodes of different pages get the same *slot*, even where optional elements have shifted them.
"""

from itertools import groupby

from xxhash import xxh3_64_intdigest

from hivegauge.llm.dom import PROSE_TAGS, Node

# A node's label and its children's shapes, with consecutive duplicates collapsed.
Shape = tuple[str, tuple["Shape", ...]]

# Matching cost is the product of the two child counts. Unmatched nodes get a slot by their label.
_SAMPLE_WIDTH = 64


def compute_shapes(root: Node) -> dict[Node, Shape]:
    shapes: dict[Node, Shape] = {}

    def visit(node: Node) -> Shape:
        shapes[node] = node.label, tuple(
            shape for shape, _ in groupby(map(visit, node.children))
        )
        return shapes[node]

    visit(root)
    return shapes


def as_sample(shape: Shape) -> Shape:
    label, children = shape
    return label, tuple(map(as_sample, children[:_SAMPLE_WIDTH]))


def match_trees(left: Shape, right: Shape) -> tuple[int, dict]:
    """Return the maximum number of matched nodes and the corresponding matching.

    The matching maps a child index in ``left`` to (child index in ``right``, subtree matching).
    """
    if left[0] != right[0]:
        return 0, {}
    if not left[1] or not right[1]:
        return 1, {}
    child_matches = [
        [match_trees(child, candidate) for candidate in right[1]] for child in left[1]
    ]
    dp = [[0] * (len(right[1]) + 1) for _ in range(len(left[1]) + 1)]
    for i in reversed(range(len(left[1]))):
        for j in reversed(range(len(right[1]))):
            dp[i][j] = max(
                dp[i + 1][j], dp[i][j + 1], dp[i + 1][j + 1] + child_matches[i][j][0]
            )
    matching, i, j = {}, 0, 0
    while dp[i][j]:
        n_matched, subtree_matching = child_matches[i][j]
        if n_matched and dp[i][j] == dp[i + 1][j + 1] + n_matched:
            matching[i] = j, subtree_matching
            i, j = i + 1, j + 1
        elif dp[i][j] == dp[i + 1][j]:
            i += 1
        else:
            j += 1
    return 1 + dp[0][0], matching


def assign_slots(root: Node, sample: Shape) -> dict[Node, int]:
    """Assign each node a slot id. Prose elements vary in position, so their slots ignore it."""
    shapes, slots = compute_shapes(root), {root: 0}

    def visit(node: Node, matching: dict) -> None:
        for position, (_, run) in enumerate(groupby(node.children, shapes.get)):
            sample_idx, subtree_matching = matching.get(position, (None, {}))
            for child in run:
                path = f"{slots[node]} {child.label} {None if child.tag in PROSE_TAGS else sample_idx}"
                slots[child] = xxh3_64_intdigest(path.encode()) >> 1
                visit(child, subtree_matching)

    visit(root, match_trees(shapes[root], sample)[1])
    return slots
