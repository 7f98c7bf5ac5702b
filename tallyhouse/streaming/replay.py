"""Replay a static table through a streaming job in its original arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx, size
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions import as_column
from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import new_scratch_path, scratch_scope
from tallyhouse.streaming.runner import run_available_now, read_parquet_stream


def replay(
    df: DataFrame,
    arrival_col: Column | str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Run `job` over `df` in roughly equal-sized batches, in ascending `arrival_col` order.

    Batches are staged in a single parallel write, then moved to the job's input directory one by
    one. The job stops after each batch and resumes from its checkpoint, like a scheduled run.
    """
    if num_batches < 2:
        raise ValueError("a replay needs at least two batches")
    spark, arrival_col = df.sparkSession, as_column(arrival_col)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.agg(percentile_approx(arrival_col, quantiles)).scalar()
    batch_col = size(F.filter("_borders", lambda boundary: boundary < arrival_col))
    batched_df = df.withColumn("_borders", boundaries).select(
        *df.columns, batch_col.alias("batch")
    )

    # AQE cannot coalesce streaming state partitions, so use one partition per core.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with scratch_scope(spark):
        staging_dir = Location(spark, new_scratch_path(spark, "waiting"))
        input_dir = Location(spark, new_scratch_path(spark, "inbox"))
        batched_df.write.partitionBy("batch").parquet(str(staging_dir))
        for batch_id in range(num_batches):
            batch_dir = staging_dir / f"batch={batch_id}"
            if batch_dir.exists():
                batch_dir.move_to(input_dir / str(batch_id))
                run_available_now(
                    spark,
                    job(read_parquet_stream(spark, str(input_dir), df.schema)),
                    shuffle_settings,
                )
