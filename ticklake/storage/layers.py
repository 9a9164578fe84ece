"""Register the bronze, silver and gold layers in the Spark catalog."""

from collections.abc import Sequence
from functools import partial

from ticklake.session import run_concurrently
from ticklake.storage.lakehouse import LAYERS, Lakehouse, TableSpec


def register_layers(lake: Lakehouse, layers: Sequence[TableSpec] = LAYERS) -> list[str]:
    """Register the layers as external tables and return their names.

    Safe to rerun; each call picks up new partitions and files.
    """
    lake.create_schema(lake.layer_schema)
    names = [lake.layer_name(layer) for layer in layers]
    jobs = [
        partial(lake.by_day(layer).register, name) for layer, name in zip(layers, names)
    ]
    run_concurrently(lake.spark, jobs)
    return names
