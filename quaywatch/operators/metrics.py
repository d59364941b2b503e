"""Delivery metrics.

`shipments` must have `status`, `cost`, `is_on_time` and `lead_time_days`, as both the staging view
and the shipment fact table do. Every rate is a ratio of additive measures, so subtotals and rolling
windows are computed from pre-aggregated rows without rescanning the shipments.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    greatest,
    grouping_id,
    inline,
    isnotnull,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from quaywatch.domain import DELAYED
from quaywatch.functions.numeric import is_finite, mean_money, percent, rounded_ratio
from quaywatch.operators.inventory import stockout_rate_pct
from quaywatch.operators.ordered_groups import with_median
from quaywatch.operators.relational import max_subquery, union_all
from quaywatch.operators.star import delivery_day, is_delivered
from quaywatch.schemas import HEADLINE_KPIS

OVERALL = "all"


def delivery_flags() -> dict[str, Column]:
    """Return the condition for each delivery count, keyed by output column name."""
    return {
        "delivered_count": is_delivered(),
        "on_time_count": col("is_on_time"),
        "delayed_count": col("status") == DELAYED,
    }


def _shipment_aggregates() -> list[Column]:
    return [
        count("*").alias("shipment_count"),
        *(count_if(flag).alias(name) for name, flag in delivery_flags().items()),
        F.sum("lead_time_days").alias("lead_time_sum"),
        count("lead_time_days").alias("lead_time_count"),
        F.sum("cost").alias("total_cost"),
    ]


def otif_pct() -> Column:
    """Return the on-time percentage of delivered shipments. A null delivery date is not on time."""
    return percent(col("on_time_count"), col("delivered_count")).alias("otif_pct")


def delay_rate_pct() -> Column:
    """Return the percentage of all shipments with status delayed. Late deliveries do not count."""
    return percent(col("delayed_count"), col("shipment_count")).alias("delay_rate_pct")


def avg_lead_time_days() -> Column:
    """Return the average days from order to recorded delivery, regardless of status."""
    mean = rounded_ratio(col("lead_time_sum"), col("lead_time_count"))
    return mean.alias("avg_lead_time_days")


def _compute_headline_kpis(totals: DataFrame, inventory: DataFrame) -> DataFrame:
    stockout_rate = stockout_rate_pct(inventory).scalar().alias("stockout_rate_pct")
    return totals.select(
        otif_pct(), avg_lead_time_days(), delay_rate_pct(), stockout_rate
    )


def headline_kpis(shipments: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the on-time rate, lead time, delay rate and stockout rate as a single row."""
    return _compute_headline_kpis(shipments.agg(*_shipment_aggregates()), inventory)


def carrier_tallies(
    shipments: DataFrame, carrier_col: str = "carrier_name"
) -> DataFrame:
    """Aggregate totals and average cost per carrier, including null so that every row counts."""
    return shipments.groupBy(carrier_col).agg(
        *_shipment_aggregates(), mean_money(col("cost")).alias("avg_cost")
    )


def carrier_figures(carrier_totals: DataFrame) -> DataFrame:
    """Derive on-time rate, mean cost and delay rate per non-null carrier from `carrier_tallies`."""
    known_carriers = carrier_totals.filter(isnotnull("carrier_name"))
    return known_carriers.select(
        "carrier_name", otif_pct(), "avg_cost", delay_rate_pct()
    )


def carrier_scorecard(shipments: DataFrame) -> DataFrame:
    """Return carrier metrics with a `position` that ranks the lowest on-time rate first."""
    rank_window = Window.orderBy(asc_nulls_last("otif_pct"), "carrier_name")
    carrier_metrics = carrier_figures(carrier_tallies(shipments))
    return carrier_metrics.withColumn("position", row_number().over(rank_window))


def kpi_cube(shipments: DataFrame) -> DataFrame:
    """Build a KPI cube over carrier, warehouse and order month.

    Bits 4, 2 and 1 of `rollup_level` are set when the respective dimension is rolled up.
    """
    keys = ["carrier_name", "warehouse_id", "order_month"]
    with_month = shipments.withColumn("order_month", trunc("order_date", "month"))
    base_totals = with_month.groupBy(*keys).agg(*_shipment_aggregates())
    cube = base_totals.cube(*keys).agg(
        grouping_id().cast("int").alias("rollup_level"),
        *(F.sum(name).alias(name) for name in base_totals.columns if name not in keys),
    )
    rates = [otif_pct(), delay_rate_pct(), avg_lead_time_days()]
    return cube.select("rollup_level", *keys, "shipment_count", "total_cost", *rates)


def compute_rolling_otif(shipments: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute the on-time rate over the trailing `window_days` per carrier and delivery day."""
    daily_totals = (
        shipments.filter(is_delivered() & isnotnull("carrier_name"))
        .groupBy("carrier_name", delivery_day().alias("delivery_day"))
        .agg(*_shipment_aggregates())
    )
    rolling_window = (
        Window.partitionBy("carrier_name")
        .orderBy(unix_date("delivery_day"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_totals = daily_totals.withColumns(
        {
            name: F.sum(name).over(rolling_window)
            for name in ("delivered_count", "on_time_count")
        }
    )
    return rolling_totals.select(
        "carrier_name",
        "delivery_day",
        col("delivered_count").alias(f"delivered_{window_days}d"),
        col("on_time_count").alias(f"on_time_{window_days}d"),
        otif_pct(),
    )


def compute_fill_rates(deliveries: DataFrame) -> DataFrame:
    """Compute the on-time, in-full (covered by stock) and on-time-in-full rates per warehouse.

    `deliveries` must have `can_fill`. Deliveries with no inventory snapshot before the order cannot
    be evaluated and are included only in `delivered_count`.
    """
    evaluable = isnotnull("can_fill")
    in_full = col("can_fill")
    on_time = col("is_on_time")

    def conditional_pct(condition: Column, population: Column) -> Column:
        return percent(count_if(condition & population), count_if(population))

    with_warehouse = deliveries.filter(isnotnull("warehouse_id"))
    return with_warehouse.groupBy("warehouse_id").agg(
        count("*").alias("delivered_count"),
        count_if(evaluable).alias("judged_count"),
        conditional_pct(on_time, evaluable).alias("on_time_pct"),
        conditional_pct(in_full, evaluable).alias("in_full_pct"),
        conditional_pct(on_time & in_full, evaluable).alias("on_time_in_full_pct"),
        conditional_pct(on_time, ~in_full).alias("on_time_when_short_pct"),
    )


def _compute_backlog_deltas(shipments: DataFrame) -> DataFrame:
    """Sum backlog deltas per warehouse and day as shipments open, become overdue and close."""
    open_date = col("order_date")
    close_date = delivery_day()
    overdue_date = greatest(open_date, date_add("promised_delivery_date", 1))
    overdue = (close_date.isNull() | (overdue_date < close_date)).cast("int")

    def build_delta(day: Column, open_delta: int, overdue_delta: Column) -> Column:
        return struct(
            day.alias("day"),
            lit(open_delta).alias("open_shipments"),
            (col("quantity").cast("long") * open_delta).alias("open_quantity"),
            overdue_delta.alias("overdue_shipments"),
        )

    events = array(
        build_delta(open_date, 1, lit(0)),
        build_delta(overdue_date, 0, overdue),
        build_delta(close_date, -1, -overdue),
    )
    deltas = shipments.filter(close_date.isNull() | (open_date < close_date)).select(
        "warehouse_id", inline(events)
    )
    sums = (F.sum(name).alias(name) for name in deltas.columns[2:])
    return deltas.groupBy("warehouse_id", "day").agg(*sums)


def compute_open_backlog(shipments: DataFrame) -> DataFrame:
    """Count open shipments, and how many are overdue, per warehouse and day up to the latest order.

    Uses a running sum of deltas, so each shipment produces three rows however long it stays open.
    """
    last_day = max_subquery(shipments, "order_date")
    deltas = _compute_backlog_deltas(shipments).filter(col("day") <= last_day)
    backlog_cols = ["open_shipments", "open_quantity", "overdue_shipments"]
    day_window = Window.partitionBy("warehouse_id").orderBy("day")
    intervals = deltas.select(
        "warehouse_id",
        "day",
        date_sub(lead("day").over(day_window), 1).alias("until"),
        *(F.sum(name).over(day_window).alias(name) for name in backlog_cols),
    )
    days = explode(sequence("day", coalesce("until", "last_day")))
    open_intervals = intervals.filter(col("open_shipments") > 0).withColumn(
        "last_day", last_day
    )
    return open_intervals.select(
        "warehouse_id", days.alias("backlog_date"), *backlog_cols
    )


def cost_outliers(shipments: DataFrame, factor: float = 10) -> DataFrame:
    """Return shipments whose unit cost exceeds `factor` times the median for their part."""
    valid_shipments = shipments.filter(
        isnotnull("part_name") & (col("quantity") > 0) & is_finite(col("cost"))
    )
    unit_cost = (col("cost") / col("quantity")).alias("unit_cost")
    unit_costs = valid_shipments.select(
        "shipment_id", "part_name", "carrier_name", unit_cost
    )
    costs_with_median = with_median(
        unit_costs, "part_name", "unit_cost", "median_unit_cost"
    )
    return costs_with_median.filter(col("unit_cost") > factor * col("median_unit_cost"))


def _unpivot_metrics(
    df: DataFrame, subject: Column, metric_cols: Mapping[str, str]
) -> DataFrame:
    aliased_cols = (col(column).alias(metric) for metric, column in metric_cols.items())
    wide = df.select(subject.alias("subject"), *aliased_cols)
    return wide.unpivot("subject", list(metric_cols), "metric", "metric_value")


def build_metric_table(
    carrier_totals: DataFrame,
    inventory: DataFrame,
    transitions: DataFrame,
    forecast_totals: DataFrame,
) -> DataFrame:
    """Combine all metrics into a long-format table of metric, subject and value.

    `carrier_totals`, from `carrier_tallies`, feeds both the overall and the per-carrier metrics, so
    it should be materialized.
    """
    additive_cols = (
        name for name in carrier_totals.columns if name.endswith(("_count", "_sum"))
    )
    kpis = _compute_headline_kpis(
        carrier_totals.agg(*(F.sum(name).alias(name) for name in additive_cols)),
        inventory,
    )
    carrier_cols = {
        f"carrier_{name}": name for name in ("otif_pct", "avg_cost", "delay_rate_pct")
    }
    metric_dfs = [
        _unpivot_metrics(kpis, lit(OVERALL), {name: name for name in kpis.columns}),
        _unpivot_metrics(
            carrier_figures(carrier_totals), col("carrier_name"), carrier_cols
        ),
        _unpivot_metrics(
            transitions, col("transition"), {"transition_avg_hours": "avg_hours"}
        ),
        _unpivot_metrics(
            forecast_totals, col("part_name"), {"next_7_day_total": "next_7_day_total"}
        ),
    ]
    return union_all(metric_dfs).select("metric", "subject", "metric_value")


def compute_forecast_changes(totals: DataFrame) -> DataFrame:
    """Return each part's forecast change from its `previous_total` as metric table rows."""
    changes = totals.withColumn(
        "change", col("next_7_day_total") - col("previous_total")
    )
    return _unpivot_metrics(changes, col("part_name"), {"forecast_change": "change"})


def extract_forecast_totals(
    metrics: DataFrame, output_col: str = "next_7_day_total"
) -> DataFrame:
    """Extract each part's forecast total from a metric table into `output_col`."""
    totals = metrics.filter(col("metric") == "next_7_day_total")
    return totals.select("subject", "metric_value").toDF("part_name", output_col)


def extract_headline_kpis(metrics: DataFrame) -> DataFrame:
    """Pivot the headline KPIs of a metric table into a single row."""
    value = col("metric_value")
    return metrics.filter(col("subject") == OVERALL).agg(
        *(
            F.max(when(col("metric") == name, value)).alias(name)
            for name in HEADLINE_KPIS.names
        )
    )
