"""Run corpus jobs in a session whose Python workers crash during each task's first attempt.

The crashes are injected for testing. They need a session with task retries, and so a separate process:

    python -m tests.llm.crashing DATA_DIR OUT_DIR
"""

import os
import sys
from pathlib import Path
from uuid import uuid4

from pyspark import TaskContext

from scanroom.llm import batches, packing, queries, tasks, token_files
from scanroom.session import build_session

# Jobs that write their own files, assign row numbers across tasks, or run multiple passes.
JOBS = (queries.stored_token_ids, queries.packed_pieces, queries.near_duplicate_groups)


def make_crashing_chunks(marker_dir: Path):
    """Wrap `chunks` so a task's first attempt writes a marker file and crashes after one chunk."""

    def crashing_chunks(*args, **kwargs):
        for chunk in batches.chunks(*args, **kwargs):
            yield chunk
            if TaskContext.get().attemptNumber() == 0:
                (marker_dir / uuid4().hex).touch()
                os._exit(1)

    marker_dir.mkdir(parents=True)
    return crashing_chunks


def main(data_dir: str, out_dir: Path) -> None:
    settings = {
        "spark.checkpoint.dir": str(out_dir / "shared"),
        "spark.sql.shuffle.partitions": "3",
    }
    spark = build_session("crashing", "local[3,2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    for job in JOBS:
        crashing_chunks = make_crashing_chunks(out_dir / "crashes" / job.__name__)
        packing.chunks = tasks.chunks = token_files.chunks = crashing_chunks
        job(spark, data_dir).write.parquet(str(out_dir / job.__name__))


if __name__ == "__main__":
    main(sys.argv[1], Path(sys.argv[2]))
