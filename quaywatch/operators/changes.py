"""Change data capture for shipments: latest updates, table diffs and status history.

Versions are ordered by `changed_at`, then `update_id`. Rows from the initial load have neither
and sort before every update.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, struct, when

from quaywatch.operators.ordered_groups import Groups, apply_per_group
from quaywatch.operators.relational import get_max_row_per_key
from quaywatch.schemas import VERSIONED_SHIPMENTS

VERSION_ORDER = ("changed_at", "update_id")


def get_latest_updates(updates: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the latest update per shipment, unless `target_df` has that version or a newer one.

    Stale and replayed updates are therefore ignored. Only the id and version of previously updated
    rows are read from `target_df`.
    """
    versions = updates.select(*VERSIONED_SHIPMENTS.names)
    latest_df = get_max_row_per_key(versions, ["shipment_id"], VERSION_ORDER)
    existing_df = target_df.filter(isnotnull("changed_at")).select(
        col("shipment_id").alias("held_id"),
        struct(*VERSION_ORDER).alias("held_version"),
    )
    same_shipment = col("shipment_id") == col("held_id")
    is_stale = struct(*VERSION_ORDER) <= col("held_version")
    return latest_df.join(existing_df, same_shipment & is_stale, "left_anti")


def table_diff(new_df: DataFrame, old_df: DataFrame, key: str) -> DataFrame:
    """Return the keys added, removed or changed from `old_df` to `new_df`, with changed columns."""
    value_cols = sorted(name for name in old_df.columns if name != key)
    joined_df = new_df.select(key, struct(*value_cols).alias("new")).join(
        old_df.select(key, struct(*value_cols).alias("old")), key, "full"
    )
    new_row, old_row = col("new"), col("old")
    changed_cols = (
        when(~new_row[name].eqNullSafe(old_row[name]), name) for name in value_cols
    )
    change_type = when(old_row.isNull(), "added").when(new_row.isNull(), "removed")
    return joined_df.filter(~new_row.eqNullSafe(old_row)).select(
        key,
        change_type.otherwise("changed").alias("change_type"),
        when(change_type.isNull(), concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )


def _with_validity_periods(versions: DataFrame, groups: Groups) -> DataFrame:
    order_cols = ["changed_at"]
    deduped_df = get_max_row_per_key(
        groups.gather(versions), ["shipment_id", *order_cols], ["update_id"]
    )
    # The struct distinguishes "no previous version" from "previous version with a null status".
    status = struct("status")
    lagged_df = groups.with_previous(
        deduped_df.drop("update_id"), order_cols, "before", status
    )
    transitions_df = lagged_df.filter(~col("before").eqNullSafe(status)).drop("before")
    numbered_df = groups.with_position(transitions_df, order_cols, "period_number")
    return groups.with_next(numbered_df, order_cols, "valid_to", col("changed_at"))


def status_periods(shipments: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per shipment and contiguous status period."""
    versions = updates.select("shipment_id", "status", *VERSION_ORDER).unionByName(
        shipments.select("shipment_id", "status"), allowMissingColumns=True
    )
    return apply_per_group(versions, ["shipment_id"], _with_validity_periods).select(
        "shipment_id",
        col("period_number").cast("int"),
        "status",
        col("changed_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )
