"""Test sales estimates, samples and models against brute-force results or held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.plans.sales import queries
from tallyhouse.plans.sales.amounts import sample_sales_per_shop, estimate_percentiles
from tallyhouse.plans.sales.forecast import forecast_daily_sales
from tallyhouse.plans.sales.parsing import dated_sales, exact_sales
from tallyhouse.plans.sales.segments import segment_shops
from tallyhouse.sources.tables import read_table
from tests.support import assert_same_rows, run_named_sql, to_tuples

FIRST_DAY = date(2024, 3, 18)


def test_percentiles_are_observed_amounts_within_rank_tolerance(spark, any_dir):
    amounts_by_category = (
        run_named_sql("exact_sales", any_dir).groupby("category").amount.apply(sorted)
    )
    estimates = to_tuples(queries.approx_sale_quantiles(spark, any_dir))
    assert len(estimates) == len(amounts_by_category)
    for category, n_sales, *percentiles in estimates:
        sorted_amounts = amounts_by_category[category]
        assert n_sales == len(sorted_amounts)
        for quantile, amount in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(sorted_amounts, amount) + 1
            max_rank = bisect_right(sorted_amounts, amount)
            tolerance = 0.002 * n_sales + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n_sales <= max_rank + tolerance
            )


def test_percentiles_stay_accurate_when_input_exceeds_sketch_capacity(spark):
    amount = col("id").cast("decimal(18,2)").alias("amount")
    sales_df = spark.range(500_000).select(lit("tea").alias("category"), amount)
    _, _, *percentiles = estimate_percentiles(sales_df).first()
    assert np.allclose(
        np.array(percentiles, float), [250_000, 450_000, 495_000], atol=1000
    )


def test_audit_sample_is_weighted_and_deterministic(spark, any_dir):
    sales_pdf = run_named_sql("exact_sales", any_dir)
    counts_by_shop = sales_pdf.groupby("shop").size()
    sample_df = queries.sales_audit_sample(spark, any_dir)
    sample_pdf = sample_df.toPandas()

    assert len(sample_pdf.merge(sales_pdf)) == len(
        sample_pdf.drop_duplicates(["delivery_id", "line_no"])
    )
    assert sample_pdf.groupby("shop").size().equals(counts_by_shop.clip(upper=100))
    assert np.allclose(sample_pdf.groupby("shop").weight.sum(), counts_by_shop)
    median = sorted(sales_pdf.amount)[len(sales_pdf) // 2]
    share_up_to_median = np.average(
        sample_pdf.amount <= median, weights=sample_pdf.weight
    )
    assert abs(share_up_to_median - (sales_pdf.amount <= median).mean()) < 0.1

    repartitioned_df = read_table(spark, any_dir, "shop_feed_lines").repartition(
        5, "line"
    )
    assert_same_rows(sample_sales_per_shop(exact_sales(repartitioned_df)), sample_df)


def test_segments_have_low_inertia_and_exact_centroid_distances(spark, data_dir):
    sales_pdf = run_named_sql("exact_sales", data_dir)
    counts = pd.crosstab(sales_pdf.shop, sales_pdf.category)
    counts = counts[counts.sum(axis=1) >= 50]
    shares = counts.div(counts.sum(axis=1), axis=0)
    segments_pdf = (
        queries.shop_segments(spark, data_dir).toPandas().set_index("shop").sort_index()
    )

    centroids = shares.groupby(segments_pdf.segment).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert segments_pdf.n_sales.equals(counts.sum(axis=1)) and set(
        segments_pdf.segment
    ) == set(range(5))
    assert np.allclose(
        segments_pdf.distance, distances[range(len(segments_pdf)), segments_pdf.segment]
    )
    assert np.isclose(segments_pdf.distance, distances.min(axis=1)).mean() >= 0.95
    assert (
        segments_pdf.distance.sum()
        <= 0.4 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(("shops", "mixes"), [(1, 1), (4, 4), (6, 1)])
def test_segmentation_with_fewer_distinct_category_mixes_than_segments(
    table, shops, mixes
):
    rows = [
        (f"shop {n}", category)
        for n in range(shops)
        for category in ("all", f"own {n % mixes}")
    ]
    segments_pdf = segment_shops(
        table(rows * 25, "shop string, category string")
    ).toPandas()
    assert (
        len(segments_pdf) == shops
        and segments_pdf.segment.nunique() == mixes
        and (segments_pdf.distance == 0).all()
    )


def test_segmentation_separates_groups_with_high_cardinality_categories(table):
    # Each group has 300 exclusive categories, and each shop adds one more.
    rows = [
        (f"{n % 5} {n}", f"{n % 5} {category}")
        for n in range(30)
        for category in [*range(300), -n]
    ]
    segments_pdf = segment_shops(table(rows, "shop string, category string")).toPandas()
    contingency_table = pd.crosstab(segments_pdf.shop.str[0], segments_pdf.segment)
    assert contingency_table.shape == (5, 5) and (contingency_table.max() == 6).all()
    shares = pd.crosstab(*np.array(rows).T, normalize="index")
    assert (
        segments_pdf.distance.sum()
        <= 0.4 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_segments_are_independent_of_input_order(spark, awkward_dir):
    lines_df = read_table(spark, awkward_dir, "shop_feed_lines")
    results = [
        segment_shops(exact_sales(df), segments=2, min_sales=1, attempts=1)
        for df in (lines_df, lines_df.repartition(5, "line"))
    ]
    assert_same_rows(*results)


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    sales_pdf = run_named_sql("dated_sales", data_dir)
    daily_totals = sales_pdf.groupby(["shop", "sale_date"]).amount.sum().to_dict()
    rows = to_tuples(queries.sales_forecast(spark, data_dir))
    assert len(rows) == 14 * sales_pdf[sales_pdf.sale_date < FIRST_DAY].shop.nunique()

    forecast_error = naive_error = 0
    for shop, day, actual, forecast in rows:
        baseline_day = FIRST_DAY + timedelta(days=(day - FIRST_DAY).days % 7 - 7)
        assert actual == daily_totals.get((shop, day), 0)
        forecast_error += abs(forecast - float(actual))
        naive_error += abs(daily_totals.get((shop, baseline_day), 0) - actual)
    assert forecast_error < naive_error


def test_future_sales_do_not_leak_into_forecast(spark, any_dir):
    sales_df = dated_sales(read_table(spark, any_dir, "shop_feed_lines"))
    history_df = sales_df.where(col("sale_date") < FIRST_DAY)
    forecasts = [
        forecast_daily_sales(df, FIRST_DAY).drop("actual")
        for df in (sales_df, history_df)
    ]
    assert_same_rows(*forecasts)
