"""Wrapper induction: infer union-free regular expressions over the tokens of a site's pages.

The method follows Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). Each page starts as a wrapper
that matches only itself. Aligning it with another page generalises it: text becomes a slot,
unmatched nodes become optional, and recurring nodes become a repeated group. A serialised example:

    <nav <li # >+ > <div.notice # >? <article <h1 # > ( <h2 # >? <p # >? )+ >
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import count

from scanroom.llm.markup import CLOSE, TEXT

GROUP = "("

_QUANTIFIERS = {
    (False, False): "",
    (True, False): "?",
    (False, True): "+",
    (True, True): "*",
}

# These elements are matched by name alone. Others must also have the same descendant names.
_ITEM_TAGS = frozenset({"blockquote", "dd", "dl", "figure", "li", "ol", "p", "ul"})

# Above this many distinct sibling keys, collapse the whole list instead of aligning node by node.
_MAX_SIBLINGS = 64


@dataclass(frozen=True, eq=False)
class WrapperNode:
    """An element, `GROUP` or `TEXT` slot. A slot's `members` are the slot IDs merged into it."""

    name: str
    parts: tuple[WrapperNode, ...] = ()
    members: tuple[int, ...] = ()
    is_optional: bool = False
    is_repeated: bool = False

    @cached_property
    def tag(self) -> str:
        """The node name without its labels."""
        return self.name.partition(".")[0]

    @cached_property
    def labels(self) -> frozenset[str]:
        """The tokens from the element's class, id and role attributes."""
        return frozenset(self.name.split(".")[1:])

    @cached_property
    def inner_names(self) -> frozenset[str]:
        """The names of all descendant elements and slots."""
        names = frozenset(part.name for part in self.parts) - {GROUP}
        return names.union(*(part.inner_names for part in self.parts))

    def ungrouped(self) -> tuple[WrapperNode, ...]:
        """Return the children if this node is a group, otherwise a tuple of just this node."""
        return self.parts if self.name == GROUP else (self,)

    def slot_paths(self) -> Iterator[tuple[WrapperNode, ...]]:
        """Yield the path from this node to each slot, in document order."""
        if self.name == TEXT:
            yield (self,)
        for part in self.parts:
            yield from ((self, *path) for path in part.slot_paths())

    def __str__(self) -> str:
        inner = " ".join(map(str, self.parts))
        special_cases = {"": inner, TEXT: TEXT, GROUP: f"( {inner} )"}
        rendered = special_cases.get(self.name, f"<{self.name} {inner} {CLOSE}")
        return rendered + _QUANTIFIERS[self.is_optional, self.is_repeated]


def from_tokens(tokens: Iterable[str], first_slot_id: int = 0) -> WrapperNode:
    """Parse page or wrapper tokens into a tree with an unnamed root, numbering slots in order."""
    slot_ids, stack = count(first_slot_id), [("", [])]
    for token in tokens:
        flags = token[-1] in "?*", token[-1] in "+*"
        if token[0] in "<(":
            stack.append((token.lstrip("<"), []))
        elif token[0] == TEXT:
            stack[-1][1].append(WrapperNode(TEXT, (), (next(slot_ids),), *flags))
        else:
            name, parts = stack.pop()
            stack[-1][1].append(WrapperNode(name, tuple(parts), (), *flags))
    return WrapperNode("", tuple(stack[0][1]))


def collapse_repeats(page: WrapperNode) -> WrapperNode:
    """Recursively collapse repeated siblings so that pages of different lengths share a layout."""
    return (
        replace(
            page,
            parts=_collapse_siblings([collapse_repeats(part) for part in page.parts]),
        )
        if page.parts
        else page
    )


def align(one: WrapperNode, other: WrapperNode) -> WrapperNode:
    """Merge two similar nodes into one that generalises both, keeping their shared labels."""
    if GROUP in (one.name, other.name):
        return replace(
            _build_repeated_node([one, other]),
            is_optional=one.is_optional or other.is_optional,
        )
    parts = []
    for pair in _align_sequences(one.parts, other.parts):
        parts.append(
            align(*pair) if len(pair) == 2 else replace(pair[0], is_optional=True)
        )
    shared_labels = (
        label for label in one.name.split(".")[1:] if label in other.labels
    )
    return WrapperNode(
        ".".join([one.tag, *shared_labels]),
        _collapse_siblings(parts),
        one.members + other.members,
        one.is_optional or other.is_optional,
        one.is_repeated or other.is_repeated,
    )


def _sibling_key(part: WrapperNode) -> Hashable:
    """Return the grouping key used to detect repeated siblings."""
    if part.tag in _ITEM_TAGS:
        return (part.name,)
    return (part.name, *sorted(part.inner_names))


def _collapse_siblings(parts: list[WrapperNode]) -> tuple[WrapperNode, ...]:
    """Collapse the span from each sibling key's first to last occurrence into a repeated node."""
    last_index = {
        _sibling_key(node): i
        for i, part in enumerate(parts)
        for node in part.ungrouped()
    }
    if len(last_index) > _MAX_SIBLINGS:
        return (_build_repeated_node(parts),)
    result, start, end = [], 0, 0
    for i, part in enumerate(parts):
        end = max(end, *(last_index[_sibling_key(node)] for node in part.ungrouped()))
        if i == end:
            result.append(
                _build_repeated_node(parts[start : end + 1]) if start < end else part
            )
            start = i + 1
    return tuple(result)


def _build_repeated_node(siblings: list[WrapperNode]) -> WrapperNode:
    """Build `a+` for one sibling key, or `(a? b?)+` for several, which matches in any order."""
    nodes_by_key: dict[Hashable, list[WrapperNode]] = {}
    for part in siblings:
        for node in part.ungrouped():
            nodes_by_key.setdefault(_sibling_key(node), []).append(node)
    merged = [align_all(nodes_by_key[key]) for key in sorted(nodes_by_key)]
    flags = {
        "is_optional": all(part.is_optional for part in siblings),
        "is_repeated": True,
    }
    if len(merged) == 1:
        return replace(merged[0], **flags)
    return WrapperNode(
        GROUP,
        tuple(replace(node, is_optional=True, is_repeated=False) for node in merged),
        **flags,
    )


def align_all(parts: list[WrapperNode]) -> WrapperNode:
    """Align one or more nodes, using a tree reduction to limit copying of `members`."""
    while len(parts) > 1:
        parts = [
            reduce(align, parts[start : start + 32])
            for start in range(0, len(parts), 32)
        ]
    return parts[0]


def _similarity(one: WrapperNode, other: WrapperNode) -> float:
    """Return a similarity score that is positive if the nodes can be aligned."""
    if GROUP in (one.name, other.name):
        return 3 * len(
            {*map(_sibling_key, one.ungrouped())}
            & {*map(_sibling_key, other.ungrouped())}
        )
    if one.tag != other.tag:
        return 0
    all_names = one.inner_names | other.inner_names
    jaccard = len(one.inner_names & other.inner_names) / max(1, len(all_names))
    if one.name == other.name:
        return 1 + 2 * jaccard
    is_variant = (
        one.labels & other.labels and len(one.inner_names) > 2 and jaccard > 0.5
    )
    return jaccard if is_variant else 0


def _align_sequences(
    left: tuple[WrapperNode, ...], right: tuple[WrapperNode, ...]
) -> Iterator[tuple[WrapperNode, ...]]:
    """Yield matched pairs and unmatched single nodes in order, maximising total similarity."""
    if len(left) == len(right) and all(
        one.name == other.name != GROUP and one.inner_names == other.inner_names
        for one, other in zip(left, right)
    ):
        yield from zip(left, right)
        return
    scores = [[0.0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in reversed(range(len(left))):
        for j in reversed(range(len(right))):
            match_score = _similarity(left[i], right[j]) + scores[i + 1][j + 1]
            scores[i][j] = max(match_score, scores[i + 1][j], scores[i][j + 1])
    i = j = 0
    while i < len(left) or j < len(right):
        can_skip_left = i < len(left) and scores[i][j] == scores[i + 1][j]
        can_skip_right = j < len(right) and scores[i][j] == scores[i][j + 1]
        # On ties, emit unlabelled body text first so labelled blocks aren't collapsed into it.
        if can_skip_left and not (
            can_skip_right and left[i].labels and not right[j].labels
        ):
            yield (left[i],)
            i += 1
        elif can_skip_right:
            yield (right[j],)
            j += 1
        else:
            yield left[i], right[j]
            i, j = i + 1, j + 1
