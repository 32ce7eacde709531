"""Timestamped exports: ``<base>_yyyyMMdd_HHmmss`` outputs, skipped when empty."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from crmlens.functions.text import strip_control_chars_all

STAMP_FORMAT = "%Y%m%d_%H%M%S"


def snapshot_name(base: str, run_at: dt.datetime | None = None) -> str:
    """``base`` followed by the run time as ``_yyyyMMdd_HHmmss``."""
    return f"{base}_{(run_at or dt.datetime.now()).strftime(STAMP_FORMAT)}"


def export_snapshot(
    df: DataFrame,
    base: str,
    run_at: dt.datetime | None = None,
    fmt: str = "parquet",
    clean_text: bool = True,
) -> str | None:
    """Write ``df`` to a new ``<base>_yyyyMMdd_HHmmss`` output and return its path.

    An empty result writes nothing and returns None, so the caller can report
    it.  Text columns lose the characters spreadsheets reject.  Errors of the
    job propagate to the caller.
    """
    if df.isEmpty():
        return None
    out = strip_control_chars_all(df) if clean_text else df
    path = snapshot_name(base, run_at)
    writer = out.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)
    return path
