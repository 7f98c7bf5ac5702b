"""Batch jobs that read from files or a database and write to files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JobResult:
    """A job's output as a typed DataFrame, along with its reported counters."""

    rows: DataFrame
    counters: dict[str, int] = field(default_factory=dict)


def collect_counters(counters_df: DataFrame) -> dict[str, int]:
    """Collect a single-row DataFrame of counts into a dict keyed by uppercase counter name."""
    return {name.upper(): count for name, count in counters_df.first().asDict().items()}
