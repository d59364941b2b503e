"""Stock levels, stockouts and days of cover.

Snapshots are not validated, so most jobs start from `deduplicate_snapshots`: one row per day, part
and warehouse. A window over one stock key is then bounded by the number of days at any volume.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from quaywatch.domain import FORECAST_DAYS
from quaywatch.functions.numeric import percent
from quaywatch.operators.asof import asof_join
from quaywatch.operators.demand import DEMAND, demand_moment_aggregates
from quaywatch.operators.relational import max_subquery
from quaywatch.operators.skew import find_hot_keys
from quaywatch.schemas import INVENTORY, conform_to_schema, cast_to_field

# A stock key identifies one part in one warehouse.
STOCK_KEYS = ("part_name", "warehouse_id")
GRAIN = ("snapshot_date", *STOCK_KEYS)
STOCK_COLUMN = "warehouse_inventory"
UNIT_COST_COLUMN = "inventory_cost_per_unit"


def is_stockout() -> Column:
    """Check whether stock is exactly 0. Null or negative stock is a data error, not a stockout."""
    return col(STOCK_COLUMN).eqNullSafe(0)


def _parse_snapshot_dates(inventory: DataFrame) -> DataFrame:
    """Return distinct dates, raw (`stored`) and parsed (`day`). Both are null if parsing fails."""
    # Without the count, Spark would optimize away the groupBy under a max and parse every row.
    dates = inventory.groupBy("snapshot_date").count().filter(col("count") > 0)
    parsed_date = cast_to_field(dates, INVENTORY["snapshot_date"])
    raw_date = when(parsed_date.isNotNull(), col("snapshot_date"))
    return dates.select(raw_date.alias("stored"), parsed_date.alias("day"))


def _latest_snapshot_date(inventory: DataFrame, plus_days: int = 0) -> Column:
    return max_subquery(_parse_snapshot_dates(inventory), date_add("day", plus_days))


def get_latest_snapshot(inventory: DataFrame) -> DataFrame:
    """Return the rows for the table's latest `snapshot_date`, with that column cast to date.

    ISO date strings sort chronologically. Filtering on the raw value lets the scan skip files for
    other dates.
    """
    latest_date = max_subquery(_parse_snapshot_dates(inventory), "stored")
    snapshot = inventory.filter(col("snapshot_date") == latest_date)
    return snapshot.withColumn("snapshot_date", col("snapshot_date").try_cast("date"))


def stockout_rate_pct(inventory: DataFrame) -> DataFrame:
    """Return the percentage of stockout rows in the latest snapshot, as a single row."""
    rate = percent(count_if(is_stockout()), count("*"))
    return get_latest_snapshot(inventory).agg(rate.alias("stockout_rate_pct"))


def _drop_incomplete_rows(inventory: DataFrame) -> DataFrame:
    part, warehouse = STOCK_KEYS
    return inventory.filter(
        isnotnull(part) & isnotnull(warehouse) & isnotnull(STOCK_COLUMN)
    )


def filter_valid_snapshots(inventory: DataFrame) -> DataFrame:
    """Return typed rows with a non-null date, part, warehouse and stock. Supports streaming."""
    return conform_to_schema(_drop_incomplete_rows(inventory), INVENTORY).filter(
        isnotnull("snapshot_date")
    )


def deduplicate_snapshots(inventory: DataFrame) -> DataFrame:
    """Deduplicate by day and stock key, conservatively keeping the lowest stock level."""
    return (
        filter_valid_snapshots(inventory)
        .groupBy(*GRAIN)
        .agg(F.min(STOCK_COLUMN).alias(STOCK_COLUMN))
    )


def _deduplicate_hot_keys(inventory: DataFrame) -> DataFrame:
    """Return valid snapshots with hot keys deduplicated, to avoid skew when sorting by stock key.

    Other keys keep their few duplicates, which the later sort resolves without an extra shuffle.
    """
    snapshots = filter_valid_snapshots(inventory).select(*GRAIN, STOCK_COLUMN)
    hot_keys = find_hot_keys(_drop_incomplete_rows(inventory), STOCK_KEYS)
    if not hot_keys:
        return snapshots
    regular_rows, hot_rows = hot_keys.split(snapshots)
    return regular_rows.unionByName(deduplicate_snapshots(hot_rows))


def find_grain_conflicts(inventory: DataFrame) -> DataFrame:
    """Find duplicate snapshots per day and stock key, and flag those whose stock levels differ."""
    keyed_rows = conform_to_schema(inventory, INVENTORY).dropna(subset=GRAIN)
    grain_stats = keyed_rows.groupBy(*GRAIN).agg(
        count("*").alias("row_count"),
        F.min(STOCK_COLUMN).alias("min_stock"),
        F.max(STOCK_COLUMN).alias("max_stock"),
    )
    has_conflict = ~col("min_stock").eqNullSafe(col("max_stock"))
    return grain_stats.filter(col("row_count") > 1).withColumn(
        "conflicting", has_conflict
    )


def compute_daily_position(inventory: DataFrame) -> DataFrame:
    """Compute units on hand, stock value and stockout rate per warehouse and day.

    Duplicates resolve to the lowest stock level, valued at the highest unit cost among ties.
    """
    dedup_priority = struct(
        (-col(STOCK_COLUMN).cast("long")).alias("deficit"), UNIT_COST_COLUMN
    )
    deduplicated = (
        filter_valid_snapshots(inventory)
        .groupBy(*GRAIN)
        .agg(
            F.min(STOCK_COLUMN).alias(STOCK_COLUMN),
            F.max(dedup_priority)[UNIT_COST_COLUMN].alias(UNIT_COST_COLUMN),
        )
    )
    return deduplicated.groupBy("snapshot_date", "warehouse_id").agg(
        count("*").alias("parts_counted"),
        F.sum(STOCK_COLUMN).alias("units_on_hand"),
        F.sum(col(STOCK_COLUMN) * col(UNIT_COST_COLUMN)).alias("stock_value"),
        percent(count_if(is_stockout()), count("*")).alias("stockout_rate_pct"),
    )


def forward_fill_inventory(inventory: DataFrame) -> DataFrame:
    """Forward-fill stock levels to one row per stock key and day, from each key's first snapshot."""
    window = Window.partitionBy(*STOCK_KEYS).orderBy(
        "snapshot_date", desc(STOCK_COLUMN)
    )
    with_next_date = _deduplicate_hot_keys(inventory).withColumn(
        "next", lead("snapshot_date").over(window)
    )
    end_date = _latest_snapshot_date(_drop_incomplete_rows(inventory), plus_days=1)
    intervals = with_next_date.withColumn(
        "days", datediff(coalesce("next", end_date), "snapshot_date")
    )
    day_offsets = when(col("days") > 0, sequence(lit(0), col("days") - 1))
    filled = intervals.withColumn("days_since_count", explode(day_offsets))
    day = date_add("snapshot_date", "days_since_count").alias("snapshot_date")
    return filled.select(day, *STOCK_KEYS, STOCK_COLUMN, "days_since_count")


def stockout_spells(inventory: DataFrame, shipments: DataFrame) -> DataFrame:
    """Find periods of consecutive stockout days per stock key, with the orders placed in each."""
    orders = shipments.groupBy(
        col("order_date").alias("snapshot_date"), *STOCK_KEYS
    ).agg(count("*").alias("orders"), F.sum("quantity").alias("quantity"))
    # Filter out positive stock early: it cannot affect whether the daily minimum is 0.
    daily_min = deduplicate_snapshots(inventory.filter(col(STOCK_COLUMN) <= 0))
    stockout_days = daily_min.filter(is_stockout()).join(orders, list(GRAIN), "left")
    # Gaps and islands: date minus row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy(*STOCK_KEYS).orderBy("snapshot_date")
    )
    islands = stockout_days.withColumn("run", unix_date("snapshot_date") - row_number)
    spells = islands.groupBy(*STOCK_KEYS, "run").agg(
        F.min("snapshot_date").alias("start_date"),
        F.max("snapshot_date").alias("end_date"),
        count("*").cast("int").alias("spell_days"),
        zeroifnull(F.sum("orders")).alias("orders_hit"),
        zeroifnull(F.sum("quantity")).alias("quantity_hit"),
    )
    return spells.drop("run")


def _filter_recent_orders(
    shipments: DataFrame, snapshots: DataFrame, lookback_days: int
) -> DataFrame:
    order_date = col("order_date")
    return shipments.filter(
        order_date.between(
            _latest_snapshot_date(snapshots, 1 - lookback_days),
            _latest_snapshot_date(snapshots),
        )
    )


def stockout_risk(
    inventory: DataFrame,
    shipments: DataFrame,
    lookback_days: int = 28,
    horizon: int = FORECAST_DAYS,
) -> DataFrame:
    """Estimate days of cover per part from demand in the `lookback_days` to the latest snapshot."""
    snapshots = _drop_incomplete_rows(inventory)
    stock = (
        deduplicate_snapshots(get_latest_snapshot(snapshots))
        .groupBy("part_name")
        .agg(F.sum(greatest(STOCK_COLUMN, lit(0))).alias("units_on_hand"))
    )
    recent_orders = _filter_recent_orders(shipments, snapshots, lookback_days)
    demand_column = f"demand_{lookback_days}d"
    demand = recent_orders.groupBy("part_name").agg(
        F.sum("quantity").alias(demand_column)
    )

    units = col("units_on_hand")
    total_demand = zeroifnull(demand_column)
    return stock.join(demand, "part_name", "left").select(
        "part_name",
        units,
        total_demand.alias(demand_column),
        try_divide(units * lookback_days, total_demand).alias("days_of_cover"),
        (units * lookback_days < total_demand * horizon).alias("at_risk"),
    )


def reorder_points(
    inventory: DataFrame,
    shipments: DataFrame,
    lead_time_days: int = FORECAST_DAYS,
    service_level: float = 0.95,
    lookback_days: int = 56,
) -> DataFrame:
    """Compute the `reorder_point` and `shortfall` for each stock key in the latest snapshot.

    The reorder point covers demand over `lead_time_days` with probability `service_level`, assuming
    a normal distribution. The mean and variance come from the `lookback_days` up to the snapshot,
    counting days without orders as 0. Negative stock is treated as 0.
    """
    snapshots = _drop_incomplete_rows(inventory)
    recent_orders = _filter_recent_orders(shipments, snapshots, lookback_days)
    daily_demand = recent_orders.groupBy(*STOCK_KEYS, "order_date").agg(
        F.sum("quantity").alias(DEMAND)
    )
    moments = daily_demand.groupBy(*STOCK_KEYS).agg(*demand_moment_aggregates())

    units = zeroifnull("units").cast("double")
    on_hand = greatest(STOCK_COLUMN, lit(0))
    stddev = (
        sqrt(greatest(lookback_days * col("squares") - units * units, lit(0.0)))
        / lookback_days
    )
    safety_stock = NormalDist().inv_cdf(service_level) * lead_time_days**0.5 * stddev
    reorder_point = ceil(lead_time_days * units / lookback_days + safety_stock)
    stock_with_demand = deduplicate_snapshots(get_latest_snapshot(snapshots)).join(
        moments, list(STOCK_KEYS), "left"
    )
    return stock_with_demand.select(
        *STOCK_KEYS,
        on_hand.alias("units_on_hand"),
        (units / lookback_days).alias("daily_demand"),
        safety_stock.alias("safety_stock"),
        reorder_point.alias("reorder_point"),
        greatest(reorder_point - on_hand, lit(0)).alias("shortfall"),
    )


def stock_at_order(shipments: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add the stock level as of each shipment's order date, and whether it covers the quantity."""
    snapshots = _deduplicate_hot_keys(inventory)
    joined = asof_join(
        shipments, snapshots, STOCK_KEYS, "order_date", "snapshot_date", STOCK_COLUMN
    )
    return joined.withColumn("can_fill", col(STOCK_COLUMN) >= col("quantity"))


def find_coverage_gaps(shipments: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find stock keys that appear only in shipments or only in inventory."""
    shipment_keys = shipments.select(*STOCK_KEYS, lit(True).alias("shipped"))
    inventory_keys = inventory.select(*STOCK_KEYS, lit(False).alias("shipped"))
    key_counts = (
        shipment_keys.unionByName(inventory_keys)
        .dropna(subset=STOCK_KEYS)
        .groupBy(*STOCK_KEYS)
        .agg(count_if("shipped").alias("shipments"), count("*").alias("row_count"))
    )
    side = when(col("shipments") == 0, "stocked_only").when(
        col("shipments") == col("row_count"), "shipped_only"
    )
    return key_counts.select(*STOCK_KEYS, side.alias("side"), "row_count").filter(
        isnotnull("side")
    )
