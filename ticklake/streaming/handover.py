"""Handover state that lets new streams resume where a rebuild from bronze ended."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.schemas import INT, LONG, TICK, TIMESTAMP, schema
from ticklake.sources.inputs import stream_parquet
from ticklake.storage import files
from ticklake.storage.lakehouse import Lakehouse

PENDING_TICK = schema(TICK, msg_time=TIMESTAMP, msg_partition=INT, msg_offset=LONG)


@dataclass(frozen=True)
class Handover:
    """The end state of a rebuild, saved with the checkpoints because every restart needs it.

    `next_offsets` holds each shard's resume offset, or 0 for a shard absent from bronze.
    `newest_millis` is the maximum rebuilt event time. The `open_ticks` directory holds the rebuilt
    ticks of minutes that are not yet finalized. Streams replay these first to restore their state,
    as if they had never stopped.
    """

    next_offsets: list[int]
    newest_millis: int | None
    open_ticks: str

    @classmethod
    def of(cls, lake: Lakehouse) -> "Handover | None":
        """Load the saved handover, or return None if the lakehouse has not been rebuilt."""
        if not files.exists(
            lake.spark, path := f"{get_handover_path(lake)}/handover.json"
        ):
            return None
        return cls(**json.loads(files.read_text(lake.spark, path)))

    def save(self, lake: Lakehouse) -> None:
        files.write_text(
            lake.spark,
            f"{get_handover_path(lake)}/handover.json",
            json.dumps(asdict(self)),
        )

    def stream_open_ticks(self, lake: Lakehouse) -> DataFrame:
        return stream_parquet(
            lake.spark, f"{get_handover_path(lake)}/{self.open_ticks}", PENDING_TICK
        )

    def watermark(self, watermark_delay: str) -> Column:
        """Return the watermark a stream would have reached, or null if no tick had an event time."""
        max_event_time = F.timestamp_millis(F.lit(self.newest_millis).cast("long"))
        return max_event_time - F.expr(f"INTERVAL {watermark_delay}")


def get_handover_path(lake: Lakehouse) -> str:
    """Return the directory that holds the handover files."""
    return f"{lake.root}/checkpoints/handover"
