"""Generate small random tables covering the edge cases that the schemas allow.

Values are drawn from small domains so that ties, duplicates, nulls, dangling foreign keys,
nested batches and boundary values occur frequently.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

from scanroom import vocabulary as words
from tests.support.rows import NOW, TICK

_DAYS_BACK = [
    -1,
    0,
    0,
    1,
    1,
    1,
    2,
    7,
    7,
    15,
    16,
    28,
    29,
    30,
    31,
    31,
    32,
    45,
    46,
    90,
    91,
]
_MINUTES_BACK = [0, 0, 0.01, 100 / 60, 30, 60, 120, 720, -720]
_EXTREME_TIMESTAMPS = [
    datetime(1900, 1, 1),
    datetime(1970, 1, 1) - TICK,
    datetime(9999, 12, 31),
]
_BATCH_NAMES = [
    "ENW_1",
    "ENW_2",
    "ENW_é",
    "SC_",
    "SC_1",
    "NI_1",
    "SCAN",
    "sc_12",
    "EFS_1",
    " NI ",
]
_DOCUMENTS = [
    "1_ENVELOPE",
    "2_FORM",
    "3_FORM",
    "4_COVLETT_2",
    "5_X_ENVELOPE",
    "_",
    ".6_COVLETT",
]
_MARKERS = [
    words.SCANNED_MARKER,
    words.PROCESSED_MARKER,
    words.FAILED_MARKER,
    words.PAGE_INDEX,
]
_MISC_FILE_NAMES = [
    "a.tif",
    "b.tif",
    ".tif",
    "c.TIF",
    "h.pdf",
    ".hidden",
    "50% (x)",
    "two\nlines",
]
_SIZES = [0, 7, 8_500_000, 8_500_001]
_BARCODES = ["1", "2", "30", "01", "X", "x", ""]
_PAGES = ["1.TIF", "2.TIF", ".3.TIF", "4.tif"]
_INDEX_COUNTS = [
    "1",
    "007",
    "150",
    "150\r",
    "2 \t",
    "3\r ",
    "4 \r",
    "+5",
    "6.0",
    "7 8",
    "9" * 19,
]
_SCHEDULE_LINES = ["a", "a", "b", "A", "", " ", "c\r"]


class _RandomDataGenerator(Random):
    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def pick(self, *values):
        return self.maybe(self.choice(values))

    def key(self, count):
        """Return one of `count` ids (some negative), or occasionally a null or unknown id."""
        return self.maybe(self.randrange(-2, count))

    def time(self):
        if self.random() < 0.01:
            return self.choice(_EXTREME_TIMESTAMPS)
        offset = timedelta(
            days=self.choice(_DAYS_BACK), minutes=self.choice(_MINUTES_BACK)
        )
        return NOW - offset + TICK * self.choice([0, 0, 1, -1])

    def text(self, lines, line_limit):
        sampled_lines = self.choices(lines, k=self.randrange(line_limit))
        return self.maybe("\n".join(sampled_lines) + self.choice(["", "\n"]))

    def path(self, *levels):
        return "/".join(map(self.choice, levels[: self.randint(1, len(levels))]))


def generate_edge_case_tables(seed):
    """Return generated rows for every table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return {
        **_generate_entities(rng),
        **_generate_events(rng),
        "file_listing": _generate_listing(rng),
        "review_feed_line": list(
            zip(rng.sample(range(-5, 500), 150), _generate_feed_lines(rng))
        ),
        **_generate_auxiliary_tables(rng),
    }


def _generate_auxiliary_tables(rng):
    def make_metadata_row(row_id):
        forms = (
            f'<form folder="{name}"><barcode> 0{n}</barcode></form>'
            for n, name in sample_docs()
        )
        text = rng.pick(
            f"<batch><scanner>s</scanner>{''.join(forms)}</batch>", "<batch>", ""
        )
        return (
            row_id,
            rng.choice([words.DATA, words.DATA_BACKUP]),
            rng.choice(_BATCH_NAMES),
            text,
        )

    def sample_docs():
        return enumerate(rng.choices(_DOCUMENTS, k=rng.randrange(5)))

    def make_rescan_row(path):
        return words.PRE_OCR, path, "." not in path, rng.choice(_SIZES), rng.time()

    children = [*_DOCUMENTS, *_MISC_FILE_NAMES, words.SCANNED_MARKER]
    rescan_paths = dict.fromkeys(
        rng.path(_BATCH_NAMES, children, children) for _ in range(80)
    )
    return {
        "batch_label": [
            (row_id, rng.pick(*_BARCODES, " 1 ", "1/2")) for row_id in _id_range(80)
        ],
        "form_sorting": [
            (n, rng.pick("A1", " ", "a:b"), rng.maybe(rng.time()))
            for n in _id_range(200)
        ],
        "batch_metadata": list(map(make_metadata_row, _id_range(60))),
        "resubmitted_listing": list(map(make_rescan_row, rescan_paths)),
    }


def _id_range(count):
    return range(-2, count - 2)


def _generate_entities(rng):
    scanners = [
        "scan_sim_1",
        "scan_sim_3",
        "scan_ni",
        "scan_scot",
        "SCAN_NI",
        "scan_ni ",
    ]
    statuses = [*words.CLOSED_FORM_STATUSES * 6, 1, 3, 14, 15, 17, 17]

    def random_ts(days_earlier=0):
        return rng.maybe(rng.time() - timedelta(days=days_earlier))

    def make_batch_row(row_id):
        scan = (
            rng.pick(*_BATCH_NAMES, "", "  "),
            random_ts(),
            rng.pick("ann"),
            rng.pick(*scanners),
        )
        return row_id, *scan, rng.pick(6, 6, 6, 6, 1, 2), random_ts(days_earlier=29)

    def make_form_row(row_id):
        fields = (
            rng.pick(*_BARCODES, " X ", "\tX", "  "),
            random_ts(),
            rng.pick("007", "", "a b"),
        )
        return row_id, rng.key(110), rng.pick(*statuses), rng.key(420), *fields

    def make_linked_record_row(row_id):
        source = rng.choice([*words.LINKED_SOURCES, "other"])
        lock = rng.pick(1, 2, 3), rng.key(80)
        return (
            row_id,
            source,
            rng.key(220),
            rng.key(420),
            *lock,
            random_ts(),
            rng.pick('a,"b"\n', ""),
        )

    return {
        "scan_batch": list(map(make_batch_row, _id_range(90))),
        "envelope": [(row_id, rng.key(90)) for row_id in _id_range(110)],
        "form": list(map(make_form_row, _id_range(220))),
        "covering_letter": [
            (row_id, rng.key(110), rng.key(420)) for row_id in _id_range(60)
        ],
        "linked_record": list(map(make_linked_record_row, _id_range(600))),
        "form_status_type": [
            (code, rng.pick("held", "")) for code in (1, 3, 8, 14, 17)
        ],
        "staff_account": list(
            zip([-1, 0, 1, 2, 88, 126], ["bo", "bo", "Bo ", None, None, "x,é"])
        ),
    }


def _generate_events(rng):
    def make_event(n_entities, *event_types):
        creator = rng.pick(-1, 0, 1, 2, 3, 88, 126, 127)
        return (
            rng.key(n_entities),
            rng.pick(*event_types),
            creator,
            rng.maybe(rng.time()),
        )

    def make_file_event():
        area = rng.choice([*words.WORKING_AREAS, words.DATA, words.LOGS])
        path = rng.path(
            [*_BATCH_NAMES[:5], ".x", words.PAGE_INDEX], [*_MARKERS, "NI_1"], _MARKERS
        )
        event_type = rng.choice(["created", "created", "removed", "removed", "touched"])
        return area, path, event_type, rng.maybe(rng.time())

    events = {
        "form_event": [
            (*make_event(40, 1, 3, 3, 4, 4, 5, 8, 19), rng.time()) for _ in range(1500)
        ],
        "batch_event": [make_event(90, 1, 6, 6) for _ in range(300)],
        "file_event": [make_file_event() for _ in range(2500)],
    }
    return {name: rows + rng.sample(rows, 100) for name, rows in events.items()}


def _generate_paths(rng):
    children = [*_DOCUMENTS, *_MARKERS, *_MISC_FILE_NAMES, "NI_1"]
    top_level_names = [*_BATCH_NAMES, *_MARKERS, "h.pdf", ".hidden", "scan_ENVELOPE"]
    for area in (
        *words.WORKING_AREAS,
        *words.BACKUP_AREAS,
        words.RESCAN,
        words.HEADERS,
    ):
        for _ in range(600 if area == words.PRE_OCR else 150):
            yield area, rng.path(top_level_names, children, children, children)
    for name in rng.sample(_BATCH_NAMES, 6):
        yield words.PRE_OCR, f"{name}/{words.SCANNED_MARKER}"
        yield words.DATA, f"{name}/{words.PAGE_INDEX}"
        for document in rng.sample(_DOCUMENTS, 4):
            nested_path = f"{name}/{document}/{rng.path(_DOCUMENTS, _DOCUMENTS)}"
            for path in (f"{name}/{document}", nested_path, f"{nested_path}/a.tif"):
                yield words.PRE_OCR, path
    items = [
        f"{first}_{second}_c_{kind}"
        for first in "012"
        for second in "1X"
        for kind in ("A1", "")
    ]
    for _ in range(150):
        barcode_path = f"{rng.choice(_BARCODES)}/{rng.choice(_BARCODES)}"
        folder = (
            f"{rng.choice(['v1', 'v2', '.v3'])}/{rng.choice(['day1', 'day1', 'day2'])}"
        )
        yield words.REVIEW_IMAGES, f"{folder}/{barcode_path}/{rng.choice([*_PAGES, 'x/1.TIF'])}"
        yield rng.choice(words.REVIEW_AREAS), rng.path([*items, "plain"], _PAGES)
        yield words.LOGS, rng.path(
            ["monitoring", "log"], ["a.log", "blog", "LOG"], ["log"]
        )
    for _ in range(40):
        yield words.REVIEW_LEDGER, rng.path(_BARCODES, _BARCODES, _BARCODES)
    for owner, n_versions in enumerate([0, 1, 2, 3, 3, 5, 49, 55, 60]):
        for name in [
            "current",
            "bak",
            "old/bak.1",
            *(f"bak.{n}" for n in range(n_versions)),
        ]:
            yield words.SCHEDULES, f"owner{owner}/{name}"


def _generate_listing(rng):
    index_lines = [
        f"{name}{sep}{n}" for name in _DOCUMENTS for sep in " \t" for n in _INDEX_COUNTS
    ]
    index_lines += ["", "2_FORM", *[" 2_FORM 151", "2_FORM 2", "2_FORM 3"] * 8]
    listing = []
    for area, path in dict.fromkeys(_generate_paths(rng)):
        name = path.rpartition("/")[2]
        looks_like_file = "." in name[1:] or name in ("current", "blog", ".tif")
        is_dir = rng.random() < (0.07 if looks_like_file else 0.9)
        text = rng.text(_SCHEDULE_LINES if area == words.SCHEDULES else index_lines, 9)
        listing.append(
            (
                area,
                path,
                is_dir,
                rng.choice(_SIZES),
                _random_mtime(rng, area, path),
                text,
            )
        )
    return listing


def _random_mtime(rng, area, path):
    if area == words.LOGS:
        return rng.time() - timedelta(days=90)
    is_stable = area in words.LOADER_AREAS and path.startswith(("ENW", "SC"))
    return min(rng.time(), NOW - timedelta(seconds=100)) if is_stable else rng.time()


def _generate_feed_lines(rng):
    while True:
        fields = rng.choices([*_BARCODES, "1/2", "X\r", "\t"], k=rng.randrange(7))
        yield rng.maybe(rng.choice(" :").join(fields) + rng.choice(["", " ", "  "]))
