"""Tag source rows that would fail the star schema's data tests.

Each function adds a `reason` column, as defined in `validation`, which is empty for valid rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from quaywatch.domain import SHIPMENT_STATUSES, STAGES
from quaywatch.operators.skew import dimension_join
from quaywatch.operators.validation import concat_reasons, rule_in_set
from quaywatch.scratch import materialize


def _not_null_rules(*columns: str) -> list[Column]:
    return [when(isnull(name), f"{name} is null") for name in columns]


def _tag_child_rows(
    child_df: DataFrame, key: str, parent_df: DataFrame, rules: list[Column]
) -> DataFrame:
    """Tag rows that violate `rules` or have a null or orphaned foreign key.

    Orphan keys are computed first, so `child_df` is not shuffled as long as there are few of them.
    """
    orphan_keys = (
        child_df.select(key).dropna().distinct().join(parent_df, key, "left_anti")
    )
    orphans = materialize(
        orphan_keys.withColumn("_orphan", lit(f"{key} is on no kept shipment"))
    )
    joined = dimension_join(child_df, orphans, key, "left")
    reason = concat_reasons(*rules, *_not_null_rules(key), col("_orphan"))
    return joined.select(*child_df.columns, reason.alias("reason"))


def tag_shipments(shipments: DataFrame) -> DataFrame:
    """Tag shipments with a null carrier, warehouse or part, or an unknown non-null status."""
    status_rule = rule_in_set("status", col("status"), SHIPMENT_STATUSES)
    not_null_rules = _not_null_rules("carrier_name", "warehouse_id", "part_name")
    return shipments.withColumn("reason", concat_reasons(*not_null_rules, status_rule))


def tag_inventory_snapshots(
    inventory: DataFrame, valid_shipments: DataFrame
) -> DataFrame:
    """Tag snapshots that lack a part, a stock level or a warehouse found in `valid_shipments`."""
    rules = _not_null_rules("part_name", "warehouse_inventory")
    return _tag_child_rows(inventory, "warehouse_id", valid_shipments, rules)


def tag_status_events(events: DataFrame, valid_shipments: DataFrame) -> DataFrame:
    """Tag status events that lack a known stage or a matching shipment in `valid_shipments`."""
    rules = [
        *_not_null_rules("event_status"),
        rule_in_set("event_status", col("event_status"), STAGES),
    ]
    return _tag_child_rows(events, "shipment_id", valid_shipments, rules)
