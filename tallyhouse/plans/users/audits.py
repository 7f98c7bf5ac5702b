"""User account audits: import reconciliation, username collisions and logon activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    lower,
    min_by,
    stack,
    struct,
    trim,
    when,
    year,
    zeroifnull,
)

from tallyhouse.functions.paths import extract_partition_year
from tallyhouse.operators.ordered import running_sum, with_window_measures
from tallyhouse.plans.logs.events import get_account_logons
from tallyhouse.plans.users.record import YEAR_KEY
from tallyhouse.storage.scratch import materialize


def reconcile_import(accounts: DataFrame, records: DataFrame) -> DataFrame:
    """Return users that differ between the source and the imported (file_path, id, username) records.

    Each gets the most severe `finding` that applies. Records outside a year partition are ignored.
    """
    # Year and username are only compared for users with one record, so any value can be picked.
    imported = (
        records.withColumn("year", extract_partition_year("file_path", YEAR_KEY))
        .dropna(subset=["id", "year"])
        .groupBy("id")
        .agg(
            count("*").alias("copies"),
            F.min("year").alias("imported_year"),
            F.min("username").alias("imported_name"),
        )
    )
    finding = (
        when(col("copies").isNull(), "NOT_IMPORTED")
        .when(col("in_source").isNull(), "NOT_IN_SOURCE")
        .when(col("copies") > 1, "REPEATED")
        .when(~year("regdate").eqNullSafe(col("imported_year")), "WRONG_YEAR")
        .when(~col("username").eqNullSafe(col("imported_name")), "NAME_DIFFERS")
    )
    return (
        accounts.withColumn("in_source", lit(True))
        .join(imported, "id", "full")
        .select("id", finding.alias("finding"), zeroifnull("copies").alias("copies"))
        .dropna(subset="finding")
    )


def find_username_collisions(accounts: DataFrame) -> DataFrame:
    """Return usernames that collide once trimmed and lowercased, with the first user to register."""
    registration_order = struct(col("regdate").isNull(), "regdate", "id")
    return (
        accounts.withColumn("name_key", lower(trim("username")))
        .filter(trim("username") != "")
        .groupBy("name_key")
        .agg(
            count("*").alias("users"),
            count_distinct("username").alias("spellings"),
            min_by("id", registration_order).alias("first_id"),
        )
        .filter(col("users") > 1)
    )


def compute_logon_cohorts(accounts: DataFrame, messages: DataFrame) -> DataFrame:
    """Count active users, dormant users and logons per registration year.

    Both sides are pre-aggregated by username, so neither a high-volume account nor a widely shared
    username causes join fan-out.
    """
    logon_counts = (
        get_account_logons(messages).groupBy("account").agg(count("*").alias("n"))
    )
    group_keys = (lower("username").alias("account"), year("regdate").alias(YEAR_KEY))
    user_count = col("count")
    is_active = col("n").isNotNull()
    return (
        accounts.groupBy(*group_keys)
        .count()
        .join(logon_counts, "account", "left")
        .groupBy(YEAR_KEY)
        .agg(
            F.sum(user_count).alias("users"),
            F.sum(when(is_active, user_count).otherwise(0)).alias("active"),
            F.sum(when(is_active, 0).otherwise(user_count)).alias("dormant"),
            F.sum(user_count * zeroifnull("n")).alias("logons"),
        )
    )


def attribute_logons(history: DataFrame, messages: DataFrame) -> DataFrame:
    """Attribute each logon to the user who had its username at event time.

    `history` is the output of `build_username_history`. `holders` is the number of users who had
    the username, and `id` is set if there was exactly one. Zero means the username was deleted,
    changed or never assigned. Both come from running sums of user counts and IDs, which avoids
    joining each logon to every user of a shared username.
    """
    logons = materialize(
        get_account_logons(messages).groupBy("account", "event_time").count()
    )
    account_history = history.withColumn("account", lower("username"))
    intervals = account_history.join(
        logons.select("account").distinct(), "account", "left_semi"
    )
    boundaries = stack(lit(2), "valid_from", lit(1), "valid_to", lit(-1))
    delta = col("step")
    ownership_changes = (
        intervals.select("account", "id", boundaries.alias("event_time", "step"))
        .filter((delta > 0) | col("event_time").isNotNull())
        .withColumn("id", col("id").cast("decimal(20,0)") * delta)
    )
    running_totals = with_window_measures(
        logons.unionByName(ownership_changes, allowMissingColumns=True),
        keys=["account"],
        order=["event_time", delta.isNull()],
        holders=running_sum(delta),
        id_sum=running_sum("id"),
    )
    attributed_id = when(col("holders") == 1, col("id_sum")).cast("bigint").alias("id")
    return (
        running_totals.filter(delta.isNull())
        .groupBy("account", "holders", attributed_id)
        .agg(
            F.sum("count").alias("logons"),
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
        )
    )
