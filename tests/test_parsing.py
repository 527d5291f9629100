"""Property-based tests comparing the review feed and page index parsers with reference implementations."""

from hypothesis import given
from hypothesis import strategies as st

from scanroom.operators.page_index import page_counts
from scanroom.operators.review import parse_feed
from scanroom.vocabulary import DATA
from tests.support.properties import few_examples
from tests.support.rows import listing_row, make_tables, collect_sorted


def lines_strategy(*tokens):
    line = st.lists(st.sampled_from(tokens), max_size=6).map("".join)
    return st.lists(line, min_size=200, max_size=200, unique=True)


def read_feed_line(line):
    fields = [""]
    for character in line.removesuffix(" "):
        if character in " :":
            fields.append("")
        else:
            fields[-1] += character
    return None if fields == [""] else (*(fields + fields[-1:] * 2)[:3], fields[-1])


def read_index_line(line):
    tokens = [token for token in line.replace("\t", " ").split(" ") if token]
    digits = tokens[1].removesuffix("\r") if len(tokens) == 2 else ""
    is_valid_count = digits.isascii() and digits.isdigit() and len(digits) <= 18
    return (tokens[0], int(digits)) if is_valid_count else None


def parse_numbered_lines(parse_line, lines):
    return [
        (number, *parse_line(line))
        for number, line in enumerate(lines, start=1)
        if parse_line(line)
    ]


@few_examples
@given(
    lines=lines_strategy(
        " ", ":", "A", "07", "\t", "\r", "\n", "\N{NO-BREAK SPACE}", "é"
    )
)
def test_parse_feed_matches_reference_parser(spark, lines):
    feed = make_tables(
        spark, review_feed_line=list(enumerate(lines, start=1))
    ).review_feed_line
    assert collect_sorted(parse_feed(feed)) == parse_numbered_lines(
        read_feed_line, lines
    )


@few_examples
@given(
    lines=lines_strategy(
        "1_FORM ", " ", "\t", "\r", "07", "9" * 16, "+", "\N{NEXT LINE}", "٣"
    )
)
def test_page_counts_match_reference_parser(spark, lines):
    index = listing_row(DATA, "B/docinfo.txt", text="\n".join(lines))
    counts = page_counts(make_tables(spark, file_listing=[index]).file_listing)
    assert collect_sorted(counts.drop("batch_name")) == parse_numbered_lines(
        read_index_line, lines
    )
