"""Crash-safe rewrites of datasets that hold the only copy of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from assaylake.sources.lake import Lake
from assaylake.sources.literal import create_local_dataframe

_STAGING_ROOT = "state/rewrites"
_STAGED_MARKER = "_STAGED"


def rewrite(lake: Lake, dataset: str, df: DataFrame) -> None:
    """Overwrite a dataset with rows derived from it, staging them under ``state`` until the overwrite succeeds."""
    staged = lake.replace(_staging_dataset(dataset), df)
    lake.mark(f"{_staging_dataset(dataset)}/{_STAGED_MARKER}")
    lake.replace(dataset, staged)
    _clear_staging(lake, dataset)


def finish_rewrites(lake: Lake) -> None:
    """Complete any interrupted rewrites. Call this before reading the affected datasets."""
    for folder in lake.folders(_STAGING_ROOT):
        dataset = folder.replace("~", "/")
        if lake.exists(f"{_staging_dataset(dataset)}/{_STAGED_MARKER}"):
            if not lake.exists(f"{dataset}/_SUCCESS"):
                lake.replace(dataset, lake.read(_staging_dataset(dataset)))
            _clear_staging(lake, dataset)


def _staging_dataset(dataset: str) -> str:
    return f"{_STAGING_ROOT}/{dataset.replace('/', '~')}/rows"


def _clear_staging(lake: Lake, dataset: str) -> None:
    lake.replace(
        _staging_dataset(dataset),
        create_local_dataframe(lake.spark, [], "nothing string"),
    )
