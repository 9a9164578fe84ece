"""Record streaming query progress metrics in a table, with one row per micro-batch."""

import json
import time
from collections.abc import Sequence
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.clock import MICROS_PER_SECOND
from ticklake.operators.frames import create_small_df
from ticklake.schemas import DATE, DOUBLE, LONG, STRING, TIMESTAMP, schema
from ticklake.storage.lakehouse import Lakehouse, TableSpec
from ticklake.storage.scratch import make_unique_name

TARGET_EVENTS_PER_SECOND = 10_000

PROGRESS = TableSpec(
    "stream_progress",
    "monitoring/stream_progress",
    schema(
        table_name=STRING,
        batch_id=LONG,
        started_at=TIMESTAMP,
        input_rows=LONG,
        duration_ms=LONG,
        delay_seconds=DOUBLE,
        state_rows=LONG,
        state_bytes=LONG,
        late_rows=LONG,
        started_date=DATE,
    ),
    "started_date",
)

_OBSERVATION_NAME = "log"


def observe_messages(messages: DataFrame) -> DataFrame:
    """Report the message count and latest message time as observed metrics in query progress."""
    max_msg_time = F.unix_micros(F.max("msg_time")).alias("newest_micros")
    return messages.observe(
        _OBSERVATION_NAME, F.count("*").alias("messages"), max_msg_time
    )


class ProgressRecorder:
    """A `monitor` callback for `run_streams` that appends query progress to `PROGRESS`.

    `delay_seconds` is the latency from when a batch's latest message reached the log until the
    batch is written; it is null for queries that do not read the log. With `replay`, messages are
    treated as arriving when the recorder was created, since their age does not reflect query
    latency. Spark retains progress for only the last 100 batches, so `every_seconds` must be
    shorter than 100 trigger intervals.
    """

    def __init__(
        self, lake: Lakehouse, every_seconds: float = 60, replay: bool = False
    ):
        self._table = lake.by_day(PROGRESS)
        self._writer = make_unique_name("recorder")
        self._writes = count()
        self._every_seconds = every_seconds
        self._due = time.monotonic() + every_seconds
        self._available_from = time.time() if replay else 0
        self._last_batch: dict[str, int] = {}

    def __call__(self, queries: Sequence[StreamingQuery]) -> None:
        if time.monotonic() < self._due and any(query.isActive for query in queries):
            return
        self._due = time.monotonic() + self._every_seconds
        progress_rows = []
        for query in queries:
            table_name = query.name.rpartition(".")[2]
            for progress in (json.loads(entry.json) for entry in query.recentProgress):
                batch_executed = "addBatch" in progress["durationMs"]
                if batch_executed and progress["batchId"] > self._last_batch.get(
                    table_name, -1
                ):
                    self._last_batch[table_name] = progress["batchId"]
                    progress_rows.append(
                        _build_progress_row(table_name, progress, self._available_from)
                    )
        if progress_rows:
            progress_df = create_small_df(
                self._table.spark, progress_rows, PROGRESS.schema
            )
            self._table.append(progress_df, self._writer, next(self._writes))


def summarize_progress(
    progress: DataFrame, target_throughput: float = TARGET_EVENTS_PER_SECOND
) -> DataFrame:
    """Summarize each query's processing rate vs. target, latency, state size and late rows."""
    throughput = F.try_divide(F.sum("input_rows") * 1000, F.sum("duration_ms"))
    return progress.groupBy("table_name").agg(
        F.count("*").alias("batches"),
        F.sum("input_rows").alias("input_rows"),
        throughput.alias("events_per_second"),
        (throughput >= target_throughput).alias("meets_target"),
        (F.max("duration_ms") / 1000).alias("longest_batch_seconds"),
        F.max("delay_seconds").alias("max_delay_seconds"),
        F.max("state_rows").alias("max_state_rows"),
        F.max("state_bytes").alias("max_state_bytes"),
        F.sum("late_rows").alias("late_rows"),
    )


def _build_progress_row(table_name: str, progress: dict, available_from: float) -> dict:
    started_at = datetime.fromisoformat(progress["timestamp"])
    duration_ms = progress["durationMs"]["triggerExecution"]
    observed_metrics = progress.get("observedMetrics", {}).get(_OBSERVATION_NAME, {})
    delay_seconds = None
    if observed_metrics.get("newest_micros"):
        arrival_time = max(
            observed_metrics["newest_micros"] / MICROS_PER_SECOND, available_from
        )
        delay_seconds = started_at.timestamp() + duration_ms / 1000 - arrival_time
    source_row_count = sum(source["numInputRows"] for source in progress["sources"])
    state_operators = progress["stateOperators"]
    return {
        "table_name": table_name,
        "batch_id": progress["batchId"],
        "started_at": started_at,
        "started_date": started_at.date(),
        "input_rows": observed_metrics.get("messages", source_row_count),
        "duration_ms": duration_ms,
        "delay_seconds": delay_seconds,
        "state_rows": sum(operator["numRowsTotal"] for operator in state_operators),
        "state_bytes": sum(operator["memoryUsedBytes"] for operator in state_operators),
        "late_rows": sum(
            operator["numRowsDroppedByWatermark"] for operator in state_operators
        ),
    }
