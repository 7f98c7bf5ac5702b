"""Tasks that are sized by the memory of their rows. The log is made up for the test."""

from __future__ import annotations

import pyarrow.parquet as pq

from tallyhouse.jobs.log_conversion import run_log_conversion
from tallyhouse.operators import sizing
from tests.support import assert_same_rows, write_files


def test_highly_compressible_log_is_converted_in_small_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "_BYTES_PER_TASK", 100_000)
    record_template = (
        "<Event><System><EventID>{}</EventID></System>" + " " * 2000 + "</Event>"
    )
    inputs = write_files(
        tmp_path / "in", {"log": "".join(map(record_template.format, range(1, 601)))}
    )
    original_settings = spark.conf.getAll

    events_df = run_log_conversion(spark, inputs, f"{tmp_path}/out").rows
    assert_same_rows(
        events_df.select("position", "code"), [(n, str(n)) for n in range(1, 601)]
    )
    assert (
        max(
            pq.read_metadata(part_file).num_rows for part_file in events_df.inputFiles()
        )
        < 450
    )
    assert spark.conf.getAll == original_settings
