"""Distribution of individual sale amounts: outliers, percentiles and audit samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    xxhash64,
)

from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.quantiles import exact_percentiles
from tallyhouse.operators.ranking import top_n_per_group
from tallyhouse.storage.scratch import materialize

# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
_SKETCH_SIZE = 8192


def find_amount_outliers(sales: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find sales more than `iqr_multiplier` interquartile ranges outside their category's quartiles."""
    sales = materialize(sales.select("delivery_id", "line_no", "category", "amount"))
    quartiles = exact_percentiles(sales, ["category"], "amount", q1=25, q3=75)
    amount = col("amount")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * iqr_multiplier
    return (
        join_aggregate(sales, quartiles, ["category"])
        .filter((amount < q1 - margin) | (amount > q3 + margin))
        .select("delivery_id", "line_no", "category", "amount", "q1", "q3")
    )


def estimate_percentiles(
    sales: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per category using a mergeable KLL sketch of bounded size.

    The sketch stores integer cents rather than doubles, so each estimate is an observed amount.
    """
    cents = (col("amount") * 100).cast("bigint")
    sketches = sales.groupBy("category").agg(
        count("*").alias("n_sales"),
        kll_sketch_agg_bigint(cents, _SKETCH_SIZE).alias("sketch"),
    )

    def percentile(percent: int) -> Column:
        estimate = kll_sketch_get_quantile_bigint("sketch", lit(percent / 100))
        return (
            (estimate.cast("decimal(18,0)") / 100).cast(MONEY_TYPE).alias(f"p{percent}")
        )

    return sketches.select("category", "n_sales", *map(percentile, percents))


def sample_sales_per_shop(
    sales: DataFrame, per_shop: int = 100, seed: int = 0
) -> DataFrame:
    """Sample each shop's sales uniformly; `weight` is the number of sales a row represents.

    Rows are ranked by a seeded hash of `delivery_id` and `line_no`, so the sample is deterministic.
    """
    sales = materialize(sales.select("delivery_id", "line_no", "shop", "amount"))
    sample_key = xxhash64(lit(seed), "delivery_id", "line_no")
    sampled = top_n_per_group(
        sales, ["shop"], [sample_key, "delivery_id", "line_no"], per_shop
    )
    weight = greatest(count("*") / per_shop, lit(1.0)).alias("weight")
    return sampled.join(sales.groupBy("shop").agg(weight), "shop").select(
        "delivery_id", "line_no", "shop", "amount", "weight"
    )
