"""Change data capture (CDC) for the user table. Each change is a full row or a delete marker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when, year

from tallyhouse.operators.ordered import (
    next_non_null,
    previous_non_null,
    with_window_measures,
)
from tallyhouse.operators.ranking import latest_per_key, filter_new_or_updated
from tallyhouse.plans.users.record import YEAR_KEY
from tallyhouse.storage.merges import partitions_of
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.store import Append, Replace, Store, Table

_VERSION_COLUMNS = ["changed_at", "change_id"]

USERS = Table(
    "users",
    "id bigint, username string, regdate date, regyear int",
    keys=("id",),
    partition=YEAR_KEY,
    few_partitions=True,
)
APPLIED_CHANGES = Table(
    "applied_changes", "id bigint, changed_at timestamp_ntz, change_id bigint"
)


def _to_users_schema(users: DataFrame) -> DataFrame:
    return users.withColumn(YEAR_KEY, year("regdate")).select(USERS.columns)


def store_users(accounts: DataFrame, store: Store) -> None:
    """Store users partitioned by registration year (null included), unless the table exists."""
    if not store.holds(USERS):
        store.commit(Replace(USERS, _to_users_schema(accounts)))


def apply_changes(changes: DataFrame, store: Store) -> None:
    """Merge inserts, updates and deletes into the stored users in a single commit.

    Only a user's latest change is applied, and only if it is newer than any applied before, so late
    and duplicate changes are safe. Only the affected year partitions are rewritten.
    """
    with scratch_scope(store.spark):
        applied = latest_per_key(store.read(APPLIED_CHANGES), ["id"], _VERSION_COLUMNS)
        latest = latest_per_key(changes, ["id"], _VERSION_COLUMNS)
        pending = materialize(
            filter_new_or_updated(latest, applied, ["id"], _VERSION_COLUMNS)
        )

        superseded = store.read(USERS).join(pending, "id", "left_semi")
        upserts = _to_users_schema(pending.filter(~col("deleted")))
        affected_years = partitions_of(superseded.unionByName(upserts), YEAR_KEY)
        unchanged = store.read(USERS, affected_years).join(pending, "id", "left_anti")
        store.commit(
            Replace(USERS, unchanged.unionByName(upserts), affected_years),
            Append(APPLIED_CHANGES, pending),
        )


def build_username_history(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 username history. A null `valid_from` or `valid_to` is unbounded.

    Most users have no changes, so they get one unbounded interval and skip the sort entirely.
    """
    is_deleted = col("deleted")
    state = struct(
        is_deleted, when(~is_deleted, col("username")).alias("username")
    ).alias("state")
    null_timestamp = lit(None).cast("timestamp_ntz")
    initial = accounts.withColumns(
        {"changed_at": null_timestamp, "deleted": lit(False)}
    )
    deduplicated_changes = latest_per_key(changes, ["id", "changed_at"], ["change_id"])
    columns = ["id", col("changed_at").alias("valid_from"), state]

    changed_ids = changes.select("id").distinct()
    states = initial.join(changed_ids, "id", "left_semi").select(*columns)
    states = states.unionByName(deduplicated_changes.select(*columns))
    transitions = with_window_measures(
        states, ["id"], ["valid_from"], before=previous_non_null("state")
    )
    transitions = transitions.filter(~col("state").eqNullSafe(col("before"))).drop(
        "before"
    )
    intervals = with_window_measures(
        transitions, ["id"], ["valid_from"], valid_to=next_non_null("valid_from")
    )

    unchanged = initial.join(changed_ids, "id", "left_anti").select(*columns)
    return (
        intervals.unionByName(unchanged, allowMissingColumns=True)
        .filter(~col("state.deleted"))
        .select("id", "valid_from", "valid_to", "state.username")
    )
