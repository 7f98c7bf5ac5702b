"""Check that operators return the same results when shuffle output is lost and recomputed."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tests.support import assert_same_rows, to_tuples


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate losing the only worker once per job; yield a live set of the affected job IDs."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    host = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .blockManagerId()
        .host()
    )
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = set()

    def inject_failures() -> None:
        while not stop_event.wait(0.03):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                scheduler.workerRemoved("worker", host, "made up for the test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.line_dedup,
        queries.token_files,
        queries.warc_round_trip,
        queries.simhash_groups,
        queries.benchmark_leaks,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, query):
    small_data_dir = str(Path(data_dir).with_name("sf0.001"))
    expected = to_tuples(query(spark, small_data_dir))
    with losing_shuffle_output(spark) as affected_job_ids:
        assert_same_rows(query(spark, small_data_dir), expected)
    assert expected and affected_job_ids
