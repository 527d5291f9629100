"""Select the slots of a site's wrapper that contain the article.

Selection uses per-slot statistics over all of the site's pages. Articles are long and vary between
pages, menus are mostly links, notices recur, and comments are repeated records after the article.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from scanroom.llm.markup import HEADING_TAGS, LINKED, TEXT
from scanroom.llm.wrappers import GROUP, WrapperNode

# Tags and class, id and role keywords that sites use to mark boilerplate.
_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "form", "menu", "nav"})
_COMMENT_LABELS = frozenset(
    {"comment", "comments", "discussion", "replies", "reply", "responses"}
)
_BOILERPLATE_LABELS = _COMMENT_LABELS | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs complementary consent"
    " contentinfo cookie cookies copyright foot footer masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related share sharing sidebar"
    " signup social sponsor sponsored subscribe tags toolbar topbar undisplayed widget".split()
)

# Elements that divide a page into regions. All other elements only format text.
_REGION_TAGS = frozenset({"", "article", "center", "div", "form", "main", "section"})

# A slot counts as template text if its novelty is at most this fraction of the article's.
_TEMPLATE_NOVELTY = 0.55

# Factor by which each positive or negative article signal scales a slot's weight.
_SIGN = 4


@dataclass(frozen=True, eq=False)
class Slot:
    """A slot and its statistics. `novelty` is the fraction of its texts unique to one page."""

    path: tuple[WrapperNode, ...]
    page_share: float
    chars_per_page: float
    link_share: float
    novelty: float

    @cached_property
    def is_furniture(self) -> bool:
        """Whether the markup identifies this slot as boilerplate."""
        in_article = False
        for part in self.path:
            is_header = part.tag == "header" or "header" in part.labels
            if (
                _is_marked_boilerplate(part)
                or is_header
                and not (in_article or self.is_headline)
            ):
                return True
            in_article |= _is_marked_article(part)
        return False

    @cached_property
    def is_headline(self) -> bool:
        """Whether the slot is inside an `h1` element."""
        return any(part.tag == "h1" for part in self.path)

    @cached_property
    def weight(self) -> float:
        """The slot's score as a candidate for the article body."""
        text_score = self.chars_per_page * (1.01 - self.link_share) * self.novelty
        is_marked = any(map(_is_marked_article, self.path))
        return (
            text_score
            * (_SIGN if is_marked else 1)
            / (_SIGN if self.is_in_record else 1)
        )

    @cached_property
    def is_in_record(self) -> bool:
        """Whether any node on the path satisfies `is_record`."""
        return any(map(self.is_record, self.path))

    @cached_property
    def region(self) -> WrapperNode:
        """The element that contains the whole article, assuming this slot is its body."""
        elements = [part for part in self.path[:-1] if part.name != GROUP]
        if articles := [part for part in elements if part.tag == "article"]:
            return articles[-1]
        i = len(elements) - 1
        while i and not self._encloses(elements[i], elements[i - 1]):
            i -= 1
        return elements[i]

    def _encloses(self, part: WrapperNode, parent: WrapperNode) -> bool:
        """Return whether `part` can enclose an article, unlike a paragraph or repeated section."""
        siblings = [member for child in parent.parts for member in child.ungrouped()]
        is_named = part.labels or part.tag == "section"
        has_duplicate_name = (
            is_named and sum(other.name == part.name for other in siblings) > 1
        )
        is_repeated = (
            has_duplicate_name or self.repeats(part)
        ) and "h1" not in _inner_tags(part)
        is_layout_cell = part.tag == "td" and [str(child) for child in part.parts] != [
            TEXT
        ]
        return (part.tag in _REGION_TAGS or is_layout_cell) and not is_repeated

    def repeats(self, part: WrapperNode) -> bool:
        """Return whether a node on the path can repeat consecutively."""
        return (
            part.is_repeated
            or self.path[max(0, self.path.index(part) - 1)].name == GROUP
        )

    def is_record(self, part: WrapperNode) -> bool:
        """Return whether a node on the path is a repeated multi-field record, such as a comment."""
        if part.tag == "li":
            # A named list counts as a list of records even if it has only one item.
            is_named = part.labels or self.path[self.path.index(part) - 1].labels
            fields = [
                path
                for path in part.slot_paths()
                if all(p.tag != "li" for p in path[1:])
            ]
            return bool(is_named or self.repeats(part)) and len(fields) > 1
        is_container = part.tag in ("article", "div")
        return is_container and self.repeats(part) and len(list(part.slot_paths())) > 1


def _inner_tags(part: WrapperNode) -> set[str]:
    return {name.partition(".")[0] for name in part.inner_names}


def _is_marked_article(part: WrapperNode) -> bool:
    return part.tag in ("article", "main") or not part.labels.isdisjoint(
        ("article", "main")
    )


def _is_marked_boilerplate(part: WrapperNode) -> bool:
    """Check for boilerplate markers, except on the article or its ancestors (e.g. `has-sidebar`)."""
    if part.tag not in _BOILERPLATE_TAGS and part.labels.isdisjoint(
        _BOILERPLATE_LABELS
    ):
        return False
    is_comment = not part.labels.isdisjoint(_COMMENT_LABELS)
    article_tags = {"h1", "main"} if is_comment else {"h1", "main", "article"}
    may_wrap = part.tag in _REGION_TAGS and part.labels.isdisjoint(
        ("related", "recommended")
    )
    return not (may_wrap and article_tags & {part.tag, *_inner_tags(part)})


def _find_body_slot(text_slots: list[Slot]) -> Slot:
    """Return the highest-weight slot in the region with the highest total weight.

    Weights are summed by region because an article spans paragraphs, lists and quotes, while all
    its comments may share one slot. A region is boosted for containing the headline, and for
    containing the first paragraph after it. If the page has no `h1`, the first `h2` is the headline.
    """
    headings = [slot for slot in text_slots if slot.is_headline][-1:]
    headings = (
        headings or [slot for slot in text_slots if slot.path[-2].tag == "h2"][:1]
    )
    from_headline = text_slots[text_slots.index(headings[0]) :] if headings else []
    lead_region = next(
        (slot.region for slot in from_headline if slot.path[-2].name == "p"), None
    )
    weights: Counter[WrapperNode] = Counter()
    for slot in text_slots:
        has_headline = any(slot.region in heading.path[1:] for heading in headings)
        n_signals = (
            0 if slot.is_in_record else has_headline + (slot.region is lead_region) / 2
        )
        weights[slot.region] += slot.weight * _SIGN**n_signals
    region = max(weights, key=weights.get)
    return max(
        (slot for slot in text_slots if slot.region is region),
        key=lambda slot: slot.weight,
    )


def select_article_slots(slots: Iterable[Slot], site_novelty: float) -> list[Slot]:
    """Select the headline and article slots from one layout's ordered slots.

    `site_novelty` is the novelty of the site's highest-weight slot. It lowers the template
    threshold when articles themselves are duplicated, e.g. when one is served with different ads.
    """

    def is_template(slot: Slot) -> bool:
        return (
            slot.novelty <= _TEMPLATE_NOVELTY * site_novelty and slot.page_share >= 0.1
        )

    candidates = [slot for slot in slots if not slot.is_furniture]
    content_slots = [slot for slot in candidates if not is_template(slot)]
    text_slots = [
        slot for slot in content_slots if slot.link_share < 0.9 or slot.is_headline
    ]
    if not text_slots:
        return []
    body = _find_body_slot(text_slots)
    depth = body.path.index(body.region) + 1
    body_index = candidates.index(body)
    body_names = {part.name for part in body.path[depth].ungrouped()}

    def is_article_slot(slot: Slot, is_after_body: bool) -> bool:
        branch = slot.path[depth]
        subpath = slot.path[depth:]
        is_plain = not any(part.labels or part.tag in _REGION_TAGS for part in subpath)
        in_body_branch = branch is body.path[depth]
        if (
            slot is body
            or is_plain
            and (in_body_branch or slot.is_headline or body.is_headline)
        ):
            return True
        if is_after_body and not in_body_branch:
            # Without an enclosing `article` tag, a new type of container ends the article.
            is_new_container = (
                branch.tag in _REGION_TAGS and branch.name not in body_names
            )
            if (
                is_new_container
                and body.region.tag != "article"
                or any(map(slot.is_record, subpath))
            ):
                return False
        is_embed = (
            body.path[-2].tag == "p"
            and slot.path[-2].tag == "div"
            and slot.path[-2].labels
        )
        if is_embed and slot.path[-2].inner_names == {TEXT}:
            return False
        return not is_template(slot) and (slot.link_share < 0.7 or slot.is_headline)

    region_slots = [
        slot
        for i, slot in enumerate(candidates)
        if body.region in slot.path and is_article_slot(slot, i > body_index)
    ]
    preceding = [
        slot
        for slot in text_slots[: text_slots.index(body)]
        if body.region not in slot.path
    ]
    return _start_at_headline(region_slots, preceding, body)


def _start_at_headline(
    region_slots: list[Slot], preceding: list[Slot], body: Slot
) -> list[Slot]:
    """Trim or extend `region_slots` to start at the headline, which may be in `preceding`."""
    if inner_indices := [i for i, slot in enumerate(region_slots) if slot.is_headline]:
        # Without an enclosing element, only the headline marks the start of the article.
        return region_slots if body.region.name else region_slots[inner_indices[0] :]
    outer_indices = [i for i, slot in enumerate(preceding) if slot.is_headline]
    if not outer_indices:
        return region_slots
    container = next(
        part for part in preceding[outer_indices[-1]].path if part not in body.path
    )
    has_menu = "nav" in _inner_tags(container) or any(
        n.endswith(f".{LINKED}") for n in container.inner_names
    )
    if has_menu and region_slots[0].path[-2].tag in HEADING_TAGS:
        # The outer headline is the site name, and the article has its own heading.
        return region_slots
    # Include whatever follows the headline in its container, such as a summary.
    return [
        slot for slot in preceding[outer_indices[-1] :] if container in slot.path
    ] + region_slots
