"""Start and monitor streaming queries.

Every `start_*` function in this package takes `trigger_seconds`: the micro-batch interval, or
`AVAILABLE_NOW` to process all available data and then stop. Each query is named after its table.
"""

import time
from collections.abc import Callable, Iterable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ticklake.session import settings
from ticklake.storage import files
from ticklake.storage.lakehouse import Lakehouse, TableSpec
from ticklake.storage.scratch import make_unique_name
from ticklake.streaming.state import get_or_init_checkpoint_value

AVAILABLE_NOW = None
APPEND, UPDATE = "append", "update"

BatchHandler = Callable[[DataFrame, int], None]
MonitorCallback = Callable[[Sequence[StreamingQuery]], None]

_POLL_SECONDS = 0.1

# On a local or mounted disk, the default checkpoint manager spawns several processes per rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}


def make_append_handler(lake: Lakehouse, table: TableSpec) -> BatchHandler:
    """Return an idempotent handler that appends each micro-batch to `table` once, even on replay.

    Each batch writes one file per date partition and roughly 64 MB, regardless of the task count.
    """
    target_table = lake.by_day(table)
    writer_id = get_or_init_checkpoint_value(
        lake, table, "writer", make_unique_name("stream")
    )
    return lambda batch_df, batch_id: target_table.append(
        batch_df.select(*table.schema.names), writer_id, batch_id
    )


def append_stream(
    df: DataFrame, lake: Lakehouse, table: TableSpec, trigger_seconds: float | None
) -> StreamingQuery:
    """Append a stream to a table with exactly-once semantics."""
    return for_each_batch(
        df, make_append_handler(lake, table), lake, table, trigger_seconds
    )


def for_each_batch(
    df: DataFrame,
    handler: BatchHandler,
    lake: Lakehouse,
    table: TableSpec,
    trigger_seconds: float | None,
    output_mode: str = APPEND,
) -> StreamingQuery:
    """Call `handler` with each micro-batch and its ID. A restart may replay the last batch."""

    def handle_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for the streaming plan. That plan is fixed by now, so re-enable it.
        with settings(batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            handler(batch_df, batch_id)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(handle_with_aqe)
    return _start_query(writer, lake, table, trigger_seconds)


def run_streams(
    query_starters: Iterable[Callable[[], StreamingQuery]],
    monitor: MonitorCallback | None = None,
) -> None:
    """Run queries concurrently until all terminate. On the first failure, stop all and raise it.

    `monitor` is called with the queries on every poll, including once after they have terminated.
    """
    with ExitStack() as stack:
        queries = []
        for start in query_starters:
            queries.append(start())
            stack.callback(queries[-1].stop)
        running = True
        while running:
            time.sleep(_POLL_SECONDS)
            running = any(query.isActive for query in queries)
            for query in queries:
                if error := query.exception():
                    raise error
            if monitor:
                monitor(queries)


def _start_query(
    writer: DataStreamWriter,
    lake: Lakehouse,
    table: TableSpec,
    trigger_seconds: float | None,
) -> StreamingQuery:
    if trigger_seconds is AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(trigger_seconds * 1000)} milliseconds"
        )
    checkpoint = files.qualify_path(lake.spark, lake.checkpoint(table))
    with settings(
        lake.spark, _LOCAL_CHECKPOINT_SETTINGS if checkpoint.startswith("file:") else {}
    ):
        return writer.start(
            queryName=lake.layer_name(table), checkpointLocation=checkpoint
        )
