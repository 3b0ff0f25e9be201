"""Build lake layers in order, with checkpoints so that an interrupted run can resume.

Each layer is published as one release. Its checkpoint record, `runs/<run>/<layer>.json`, lists each table's inputs
and row count. The record is published last, so a restarted run skips exactly the completed layers.
"""

from collections.abc import Callable, Mapping
from typing import TypedDict

from creditlake.sources.lake import Lake, Release


class TableRecord(TypedDict):
    inputs: list[str]
    rows: int


def build_layers(
    lake: Lake,
    run: str,
    layers: Mapping[str, Callable[[Release], Mapping[str, TableRecord]]],
    up_to: str,
) -> list[str]:
    """Build this run's pending layers in order through `up_to` (inclusive) and return their names."""
    target_layers = list(layers)[: list(layers).index(up_to) + 1]
    pending_layers = [
        layer
        for layer in target_layers
        if lake.read_record(f"runs/{run}/{layer}") is None
    ]
    for layer in pending_layers:
        with lake.release() as release:
            release.write_record(f"runs/{run}/{layer}", layers[layer](release))
    return pending_layers
