"""Fault injection helpers that simulate an application crash at a chosen write."""

from __future__ import annotations

from pyspark.sql.functions import expr

from assaylake.sources.lake import Lake


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def inject_crash_on_call(monkeypatch, method_name: str, path_substring: str) -> None:
    """Patch a ``Lake`` method to raise ``SimulatedCrash`` when the path contains ``path_substring``."""
    original = getattr(Lake, method_name)

    def crash_on_matching_path(lake, path, *args, **kwargs):
        if path_substring in path:
            raise SimulatedCrash
        return original(lake, path, *args, **kwargs)

    monkeypatch.setattr(Lake, method_name, crash_on_matching_path)


def inject_failure_during_write(
    monkeypatch, method_name: str, path_prefix: str
) -> None:
    """Fail writes matching ``path_prefix`` with a 'stopped' error mid-write, after the output directory is cleared."""
    original = getattr(Lake, method_name)

    def fail_during_write(lake, path, rows, *args, **kwargs):
        if path.startswith(path_prefix):
            rows = lake.spark.range(1).where(
                expr("raise_error('stopped ' || id) IS NULL")
            )
        return original(lake, path, rows, *args, **kwargs)

    monkeypatch.setattr(Lake, method_name, fail_during_write)
