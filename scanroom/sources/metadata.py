"""Parser for the scanner XML files that describe a batch and its forms.

Spark's built-in XML functions either accept malformed XML or fail the job on it. Malformed files
must be quarantined instead, so a strict parser runs in a UDF, one Arrow batch at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_FIELDS = ("scanner", "person")
_FORM_FIELDS = ("folder", "barcode", "company")
METADATA_COLUMNS = [
    "area",
    "batch_name",
    "form_no",
    "readable",
    *_BATCH_FIELDS,
    *_FORM_FIELDS,
]

_FORM_TYPE = pa.struct(dict.fromkeys(_FORM_FIELDS, pa.string()))
_BATCH_TYPE = pa.struct(
    {**dict.fromkeys(_BATCH_FIELDS, pa.string()), "forms": pa.list_(_FORM_TYPE)}
)


def parse_metadata(batch_metadata: DataFrame) -> DataFrame:
    """Parse the latest version of each file into one row per form, numbered from 1 in `form_no`.

    A file is `readable` if it is a single well-formed `batch` element without a DOCTYPE. A file
    that is unreadable or has no forms produces one row with `form_no` 0. `xml_text` is set only for
    unreadable files. Values are trimmed, and are null if missing or empty.
    """

    @F.arrow_udf(from_arrow_type(_BATCH_TYPE))
    def parse(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for xml_texts in arrow_batches:
            yield pa.array(
                [_parse_batch_xml(text.as_py()) for text in xml_texts], _BATCH_TYPE
            )

    latest_ids = batch_metadata.groupBy("area", "batch_name").agg(
        F.max("metadata_id").alias("metadata_id")
    )
    is_readable = F.col("batch").isNotNull()
    return (
        batch_metadata.join(latest_ids, "metadata_id", "left_semi")
        .select("area", "batch_name", "xml_text", parse("xml_text").alias("batch"))
        .select(
            "area",
            "batch_name",
            "batch.*",
            is_readable.alias("readable"),
            F.when(~is_readable, F.col("xml_text")).alias("xml_text"),
        )
        .select("*", F.posexplode_outer("forms").alias("position", "form"))
        .select(
            "*", "form.*", F.coalesce(F.col("position") + 1, F.lit(0)).alias("form_no")
        )
        .select(*METADATA_COLUMNS, "xml_text")
    )


def _parse_batch_xml(text: str | None) -> tuple | None:
    root = _parse_xml_root(text or "")
    if root is None or root.tag != "batch":
        return None
    forms = [
        (
            _strip_or_none(form.get("folder", "")),
            _child_text(form, "barcode"),
            _child_text(form, "company"),
        )
        for form in root.findall("form")
    ]
    return _child_text(root, "scanner"), _child_text(root, "person"), forms


def _parse_xml_root(text: str) -> Element | None:
    """Return the root element, or None if the XML is malformed or has a DOCTYPE.

    A DOCTYPE aborts parsing immediately, so no file can define entities or fetch external resources.
    """

    def reject_doctype(*_: object) -> None:
        raise expat.ExpatError

    parser = expat.ParserCreate()
    builder = TreeBuilder()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler, parser.StartDoctypeDeclHandler = (
        builder.data,
        reject_doctype,
    )
    try:
        parser.Parse(text, True)
    except expat.ExpatError:
        return None
    return builder.close()


def _child_text(parent: Element, tag: str) -> str | None:
    """Return the trimmed text of the first child matching `tag`, excluding nested elements' text."""
    child = parent.find(tag)
    if child is None:
        return None
    return _strip_or_none(
        "".join(filter(None, [child.text, *(nested.tail for nested in child)]))
    )


def _strip_or_none(value: str) -> str | None:
    return value.strip(" \t\r\n") or None
