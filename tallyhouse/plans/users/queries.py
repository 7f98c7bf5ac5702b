"""User account queries over the input tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyhouse.plans.users import audits, changes
from tallyhouse.plans.users.record import (
    USER_AVRO_SCHEMA,
    USER_FIELDS,
    USER_SCHEMA,
    YEAR_KEY,
)
from tallyhouse.sinks.text import sink_text_lines
from tallyhouse.sources import union_inputs as union_all
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import new_scratch_path
from tallyhouse.storage.store import open_store


def _read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_accounts")


def _read_imported_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_avro_rows")


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_changes")


def union_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the source and imported user records, keeping duplicates."""
    tables = (_read_accounts(spark, data_dir), _read_imported_users(spark, data_dir))
    return union_all([table.select(USER_FIELDS) for table in tables])


def users_apply_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the change log into the year-partitioned user table and return the result."""
    store = open_store(spark, root)
    changes.store_users(_read_accounts(spark, data_dir), store)
    changes.apply_changes(_read_changes(spark, data_dir), store)
    return store.read(changes.USERS).drop("regdate")


def users_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's username validity intervals, for attributing historical log entries."""
    return changes.build_username_history(
        _read_accounts(spark, data_dir), _read_changes(spark, data_dir)
    )


def users_logon_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each account's logons to users, and report logons that cannot be attributed."""
    messages = read_table(spark, data_dir, "forwarded_events")
    return audits.attribute_logons(users_name_history(spark, data_dir), messages)


def users_reconcile_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users that differ between the source table and its imports."""
    return audits.reconcile_import(
        _read_accounts(spark, data_dir), _read_imported_users(spark, data_dir)
    )


def users_name_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usernames shared by multiple users."""
    return audits.find_username_collisions(_read_accounts(spark, data_dir))


def users_logon_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and dormant users per registration year."""
    messages = read_table(spark, data_dir, "forwarded_events")
    return audits.compute_logon_cohorts(_read_accounts(spark, data_dir), messages)
