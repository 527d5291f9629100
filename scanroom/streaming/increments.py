"""Exactly-once publishing of a stream's micro-batches (increments)."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame

from scanroom.plans.run import Run
from scanroom.sinks.output import Draft, Version

IncrementHandler = Callable[[DataFrame, Draft], None]

_CHECKPOINT = "checkpoint"
_NO_INCREMENT = -1


def consume_stream(
    run: Run,
    job: str,
    stream: DataFrame,
    handler: IncrementHandler,
    mode: str = "append",
) -> Version:
    """Call `handler` with each available micro-batch and a draft of the job's output, then publish.

    The micro-batch ID is published together with its changes, so a micro-batch that Spark replays
    after a restart is not applied twice. `handler` must consume every row of the micro-batch.
    """
    output = run.output(job)

    def process_increment(increment: DataFrame, increment_id: int) -> None:
        nonlocal version
        version = _publish_increment(version, handler, increment, increment_id)

    with run.alerting_on_failure(job):
        version = output.current()
        query = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_increment)
            .option("checkpointLocation", f"{output.path}/{_CHECKPOINT}")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        draft = Draft(version)
        if "increment" in draft.notes:
            return draft.base
        # No data has arrived yet, so publish empty tables that readers can query.
        handler(run.spark.createDataFrame([], stream.schema), draft)
        draft.notes["increment"] = _NO_INCREMENT
        return draft.publish()


def _publish_increment(
    last_version: Version,
    handler: IncrementHandler,
    increment: DataFrame,
    increment_id: int,
) -> Version:
    output = last_version.output
    draft = Draft(last_version)
    last_applied_id = draft.notes.get("increment", _NO_INCREMENT)
    stream_id = json.loads(output.folder.read_text(f"{_CHECKPOINT}/metadata"))["id"]
    if draft.notes.get("stream_id", stream_id) != stream_id or increment_id not in (
        last_applied_id,
        last_applied_id + 1,
    ):
        raise RuntimeError(
            f"the checkpoint in {output.path} doesn't belong to its tables"
        )
    if increment_id == last_applied_id:
        # Consume the replayed micro-batch: Spark commits streaming state only as its rows are read.
        increment.write.format("noop").mode("append").save()
        return last_version
    handler(increment, draft)
    draft.notes.update(increment=increment_id, stream_id=stream_id)
    return draft.publish()
