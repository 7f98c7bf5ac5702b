"""Sales queries. Each reads its input tables from `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode

from tallyhouse.functions.numbers import MONEY_TYPE
from tallyhouse.operators import maps
from tallyhouse.plans.sales import (
    amounts,
    deliveries,
    loading,
    parsing,
    reports,
    tills,
    totals,
)
from tallyhouse.plans.sales.forecast import forecast_daily_sales
from tallyhouse.plans.sales.parsing import (
    DOUBLE,
    dated_sales,
    exact_sales,
    parse_and_validate_lines,
)
from tallyhouse.plans.sales.segments import segment_shops
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import materialize, new_scratch_path
from tallyhouse.storage.store import open_store


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_feed_lines")


def _read_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "till_summaries")


def split_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each feed line into its four fields, or flag it as malformed."""
    return parsing.split_sales_lines(_read_lines(spark, data_dir)).select(
        "delivery_id",
        "line_no",
        "date_text",
        "shop",
        "category",
        "amount_text",
        "status",
    )


def validate_sale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed line's amount as a double, or its rejection reason."""
    validated = parse_and_validate_lines(_read_lines(spark, data_dir), DOUBLE)
    return validated.select("delivery_id", "line_no", "amount", "status")


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales per shop and category."""
    return totals.select_category_totals(
        totals.aggregate_sales_lines(_read_lines(spark, data_dir))
    )


def sales_exact_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the per-shop report with exact decimal amounts as sorted text, and return it."""
    aggregated = materialize(
        totals.aggregate_sales_lines(_read_lines(spark, data_dir), MONEY_TYPE)
    )
    return totals.write_sales_report(
        aggregated, output or new_scratch_path(spark, "sales-report")
    )


def sales_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted feed lines, and rejected lines by reason."""
    validated = parse_and_validate_lines(_read_lines(spark, data_dir), DOUBLE)
    return totals.count_lines_by_status(
        validated.groupBy("status").agg(count("*").alias("n_lines"))
    )


def sales_rejected_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine rejected lines with their source and reason, and return the quarantine table."""
    store = open_store(spark, root)
    loading.quarantine_rejected_lines(_read_lines(spark, data_dir), store)
    return store.read(loading.QUARANTINE)


def sales_load_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load new deliveries and return the typed sales table, which is partitioned by month."""
    store = open_store(spark, root)
    loading.load_sales(_read_lines(spark, data_dir), store)
    return store.read(loading.SALES).drop("sale_month")


def sales_totals_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert new deliveries and return the stored totals. Resent files supersede earlier versions."""
    store = open_store(spark, root)
    loading.update_totals_by_month(_read_lines(spark, data_dir), store)
    return store.read(loading.TOTALS)


def sales_resent_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each resent file against its previous version."""
    return deliveries.diff_resent_files(_read_lines(spark, data_dir))


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly shop totals that late or corrected files changed after the period close."""
    return deliveries.find_restatements(_read_lines(spark, data_dir))


def sales_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected lines, late-arriving sales and resent files per feed."""
    return deliveries.compute_feed_quality(_read_lines(spark, data_dir))


def sales_monthly_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by shop, category and month, with all subtotals."""
    return reports.build_monthly_cube(dated_sales(_read_lines(spark, data_dir)))


def sales_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's three best-selling categories."""
    return reports.rank_top_categories(exact_sales(_read_lines(spark, data_dir)))


def sales_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's daily sales with a trailing 7-day window and a running total."""
    return reports.compute_daily_trend(dated_sales(_read_lines(spark, data_dir)))


def sales_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth per shop and category."""
    return reports.compute_month_over_month(dated_sales(_read_lines(spark, data_dir)))


def sales_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more consecutive days in which a shop reported no sales."""
    return reports.find_reporting_gaps(dated_sales(_read_lines(spark, data_dir)))


def sales_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier amounts per category, such as those caused by a misplaced decimal separator."""
    return amounts.find_amount_outliers(exact_sales(_read_lines(spark, data_dir)))


def approx_sale_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each category's amounts."""
    return amounts.estimate_percentiles(exact_sales(_read_lines(spark, data_dir)))


def sales_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 100 sales per shop, with sampling weights."""
    return amounts.sample_sales_per_shop(exact_sales(_read_lines(spark, data_dir)))


def shop_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shops into five segments by category mix."""
    return segment_shops(exact_sales(_read_lines(spark, data_dir)))


def sales_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 3, 18)
) -> DataFrame:
    """Forecast two weeks of daily sales per shop, alongside the actuals."""
    return forecast_daily_sales(dated_sales(_read_lines(spark, data_dir)), first_day)


def merge_sum_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each shop's closing totals and explode the resulting map into one row per category."""
    merged = tills.merge_shop_totals(_read_summaries(spark, data_dir))
    return merged.select("shop", explode("totals").alias("category", "total"))


def group_by_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group closing summaries with identical totals, numbering the groups in order of their text."""
    return tills.group_identical_summaries(_read_summaries(spark, data_dir))


def render_sorted_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each closing summary in the sales report format."""
    rendered = maps.render_sorted_map(_read_summaries(spark, data_dir), "totals")
    return rendered.select("summary_id", "shop", "rendered")


def canonical_map_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's distinct closing totals, ignoring the order of map entries."""
    keyed = maps.with_canonical_map_key(_read_summaries(spark, data_dir), "totals")
    return keyed.select("shop", "map_key").distinct()
