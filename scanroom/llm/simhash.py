"""Near duplicates by SimHash (Charikar, 2002): documents whose fingerprints differ in few bits.

Documents with one fingerprint are counted as one before any comparison, so a million exact copies
cost no more than a single document.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scanroom.llm import anchors
from scanroom.llm.tasks import map_texts
from scanroom.operators.graphs import connected_components
from scanroom.operators.skew import salted_join
from scanroom.sinks.scratch import materialize, scratch_tables

_HASH_SEED = 42


@dataclass(frozen=True)
class SimHash:
    """What counts as a near duplicate. The last three settings change only the plan."""

    shingle_words: int = 4
    max_distance: int = 4
    n_blocks: int | None = None
    tile_rows: int = anchors.TILE_ROWS
    edges_per_task: int = anchors.EDGES_PER_TASK

    def fingerprint(self, text: Column | str) -> Column:
        """A long whose bits are those set in over half the XXH64 values of the text's shingles.

        Words lie between ASCII white space and have A to Z in lower case. A text of fewer words
        than a shingle is one shingle, and a text without words, or null, has the fingerprint 0.
        """
        return map_texts(text, self._fingerprint, pa.int64())

    def _fingerprint(self, text: bytes) -> int:
        words = text.lower().split()
        shingles = zip(
            *(words[skip:] for skip in range(min(self.shingle_words, len(words))))
        )
        digests = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
        bits = np.unpackbits(np.fromiter(digests, "<u8").view(np.uint8)).reshape(-1, 64)
        is_set = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
        return int.from_bytes(np.packbits(is_set).tobytes(), "little", signed=True)


def find_near_duplicate_groups(
    docs: DataFrame, method: SimHash = SimHash()
) -> DataFrame:
    """Every row's `doc_id`, `fingerprint` and `component_id`, the lowest id that links lead to.

    Links run between texts, so rows that share an id but not a text may be in different groups. A
    row with a null id links like any other; its `component_id` is null only if all its group's ids
    are. Repeated rows each get a row, texts without words are one group, and other columns are
    ignored.
    """
    prints = materialize(
        docs.select("doc_id", method.fingerprint("text").alias("fingerprint"))
    )
    members = materialize(_cluster_fingerprints(prints, F.col("doc_id"), method))
    lowest = members.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = salted_join(members, lowest, ["root"]).select(
        "fingerprint", "component_id"
    )
    labelled = salted_join(prints, labels, ["fingerprint"])
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, method: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row of each group, unchanged: that with the lowest id, a null id last.

    Ties between rows with one id go by a hash of their text and other columns. Texts without words,
    null among them, are one group, and an empty table stays empty.
    """
    row, key = F.col("row"), ["lacks_id", "id", "tie"]
    others = row.withField("text", row["text"].isNull()).cast("string")
    keyed = docs.select(F.struct("*").alias("row")).select(
        row,
        row["doc_id"].isNull().alias("lacks_id"),
        F.coalesce(row["doc_id"], F.lit(0)).alias("id"),
        F.xxhash64(row["text"], others).alias("tie"),
    )
    prints = materialize(
        keyed.select(*key, method.fingerprint(row["text"]).alias("fingerprint"))
    )
    members = _cluster_fingerprints(prints, F.struct(*key), method)
    keepers = (
        members.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    if not prints.groupBy(*key).count().where(F.col("count") > 1).isEmpty():
        # Each task drops its own repeats of a row first, so that they never all meet in one.
        keyed = keyed.dropDuplicates(key)
    # Once written, the keys have a true size. Where it allows a broadcast, no text is shuffled.
    return keyed.join(materialize(keepers), key, "left_semi").select("row.*")


def _cluster_fingerprints(prints: DataFrame, key: Column, method: SimHash) -> DataFrame:
    """Each distinct `fingerprint` with its `first` key, and the `root` that names its group."""
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    if method.n_blocks:
        blocks = anchors.split_into_blocks(method.max_distance, method.n_blocks)
    else:
        blocks = anchors.choose_cheapest_blocks(method.max_distance, distinct.count())
    with scratch_tables(prints.sparkSession) as keep:
        links = anchors.find_spanning_edges(
            distinct, method.max_distance, blocks, keep, method.tile_rows
        )
        edges = anchors.contract_edges(keep(links), method.edges_per_task)
        roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    joined = distinct.join(roots, "fingerprint", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))
