"""Parse HTML into a balanced token stream of block elements and text blocks."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

# Text and closing tokens. An opening token is `<` followed by the tag and its dot-separated labels.
TEXT, CLOSE = "#", ">"

# Label for link-only lists. Prevents navigation menus from aligning with lists in an article.
LINKED = "linked"

HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Elements that start a new text block. Other elements are treated as inline.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary"
    " table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset({"br", "hr", "body", "head", "html"})

# Elements whose content is excluded from the extracted text.
_SKIPPED_TAGS_PATTERN = "audio|button|canvas|iframe|noscript|object|select|svg|template|textarea|title|video"

# Optional end tags: start tag -> (tags it implicitly closes, ancestor tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(("tbody", "tfoot"), ({"thead", "tbody"}, {"table"})),
}

# Elements nested deeper than this still split text blocks, but emit no tag tokens.
_MAX_DEPTH = 48

_ATTRIBUTES_PATTERN = r"""[^>=]*(?:=\s*(?:"[^"]*"|'[^']*'|(?![\s"']))[^>=]*)*"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (script|style)(?=[\s/>]) .*? (?:</\1[^>]*>|\Z)
      | ({_SKIPPED_TAGS_PATTERN})(?=[\s>]) [^>]* (?<!/)> (?:(?!<\2[\s>]).)*? </\2\s*>
      | (/?) ([a-z][^\s/>]*) ({_ATTRIBUTES_PATTERN}|[^>]*) (?:>|\Z)
      | !-- .*? (?:-->|\Z)
      | [!?/] [^>]* (?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_LABEL_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|(\S*))""", re.I
)
_LABEL_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|\shidden(?=[^"']*$|\s*=|\s+[\w-]+=)""", re.I
)


class Page(NamedTuple):
    """A page's tokens, with the text and link character count for each `TEXT` token."""

    tokens: list[str]
    blocks: list[str]
    link_chars: list[int]

    def is_linked_from(self, first_block: int) -> bool:
        """Return whether the link density from `first_block` onward is at least 90%."""
        return sum(self.link_chars[first_block:]) >= 0.9 * sum(
            map(len, self.blocks[first_block:])
        )


def read_page(html: str) -> Page:
    """Parse HTML, tolerating malformed markup and dropping elements without text.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    """
    # Parallel stacks hold each open element's tag and the indices of its first token and block.
    page, open_tags, start_indices = Page([], [], []), [], []
    text_buffer, n_link_chars, in_link = [], 0, False

    def flush_block() -> None:
        nonlocal n_link_chars
        if text := " ".join("".join(text_buffer).split()):
            page.tokens.append(TEXT)
            page.blocks.append(text)
            page.link_chars.append(min(n_link_chars, len(text)))
        text_buffer.clear()
        n_link_chars = 0

    def close_element(tags, boundary_tags=()) -> None:
        for depth in reversed(range(len(open_tags))):
            if open_tags[depth] in boundary_tags:
                return
            if open_tags[depth] in tags:
                return close_to_depth(depth)

    def close_to_depth(depth: int) -> None:
        while len(open_tags) > depth:
            tag, (first_token, first_block) = open_tags.pop(), start_indices.pop()
            if first_block == len(page.blocks):
                page.tokens.pop()
                continue
            page.tokens.append(CLOSE)
            if (
                tag in ("ol", "ul")
                and "li" not in open_tags
                and page.is_linked_from(first_block)
            ):
                page.tokens[first_token] += f".{LINKED}"

    parts = _MARKUP_PATTERN.split(html)
    text_buffer.append(unescape(parts[0]))
    for is_end_tag, tag, attributes, text in zip(
        *(parts[offset::6] for offset in (3, 4, 5, 6))
    ):
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in _BREAK_TAGS:
            flush_block()
        elif tag in _BLOCK_TAGS:
            if text_buffer:
                flush_block()
            if is_end_tag:
                in_link = in_link and tag not in ("p", "li", "td")
                close_element(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
            else:
                if open_tags and open_tags[-1] == "p":
                    close_to_depth(len(open_tags) - 1)
                if tag in _IMPLIED_END_TAGS:
                    close_element(*_IMPLIED_END_TAGS[tag])
                if len(open_tags) < _MAX_DEPTH:
                    open_tags.append(tag)
                    start_indices.append((len(page.tokens), len(page.blocks)))
                    page.tokens.append(
                        f"<{tag}{_extract_labels(attributes) if attributes else ''}"
                    )
        if text:
            text_buffer.append(unescape(text))
            n_link_chars += in_link and len(text_buffer[-1])
    flush_block()
    close_to_depth(0)
    return page


def _extract_labels(attributes: str) -> str:
    """Extract label words from class, id and role, dropping digits as they vary between pages."""
    words = _LABEL_WORD_PATTERN.findall(
        " ".join(map("".join, _LABEL_PATTERN.findall(attributes)))
    )
    if _HIDDEN_PATTERN.search(attributes):
        words.append("undisplayed")
    return "".join(f".{word}" for word in dict.fromkeys(map(str.lower, words)))
