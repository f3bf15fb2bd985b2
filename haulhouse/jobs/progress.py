"""Checkpoints that track which Bronze data an output includes, so the next run reads only new data.

A checkpoint is keyed by the output's data file names, which change on every write. An output written
by another process, or by a run that stopped before saving its checkpoint, therefore has none and is
fully rebuilt from Bronze.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame

from haulhouse.lakehouse import Lakehouse
from haulhouse.run import Run
from haulhouse.sources import folders
from haulhouse.sources.extents import Extent
from haulhouse.sources.feeds import Source


@dataclass(frozen=True)
class Increment:
    """Incremental load inputs: any existing output (`stored`) and the new rows (`arrived`) in the Bronze `extent`."""

    stored: DataFrame | None
    arrived: DataFrame
    extent: Extent
    applied: Extent | None

    @property
    def is_empty(self) -> bool:
        return self.extent == self.applied


def get_increment(
    lake: Lakehouse, run: Run, source: Source, existing_df: DataFrame | None
) -> Increment:
    """Return the increment needed to update an existing output with the `source` rows visible to the run."""
    extent = lake.bronze_extent(source, run)
    applied_extent = (
        None
        if existing_df is None or run.rebuild
        else read_checkpoint(lake, existing_df)
    )
    if applied_extent is None or not extent.includes(applied_extent):
        existing_df = applied_extent = None
    return Increment(
        existing_df,
        lake.read_extent(source, extent, beyond=applied_extent),
        extent,
        applied_extent,
    )


def save_checkpoint(lake: Lakehouse, output_df: DataFrame, extent: Extent) -> None:
    """Record the Bronze extent covered by a newly written output."""
    folders.create_text(lake.spark, _checkpoint_path(lake, output_df), extent.to_json())


def read_checkpoint(lake: Lakehouse, output_df: DataFrame) -> Extent | None:
    path = _checkpoint_path(lake, output_df)
    return (
        Extent.from_json(folders.read_text(lake.spark, path))
        if folders.exists(lake.spark, path)
        else None
    )


def _checkpoint_path(lake: Lakehouse, output_df: DataFrame) -> str:
    file_names = sorted(path.rpartition("/")[2] for path in output_df.inputFiles())
    return f"{lake.control_dir}/progress/{hashlib.sha256('/'.join(file_names).encode()).hexdigest()}.json"
