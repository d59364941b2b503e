"""Supply-chain metrics and breakdown reports."""

from pyspark.sql import DataFrame, SparkSession

from quaywatch.operators import demand, metrics
from quaywatch.operators.inventory import STOCK_KEYS, stock_at_order
from quaywatch.operators.star import is_delivered
from quaywatch.plans.lifecycle import status_transition_hours
from quaywatch.plans.star import stg_shipments
from quaywatch.scratch import materialize
from quaywatch.sources.inputs import read_input


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time rate, mean lead time, delay rate and stockout rate in one row."""
    inventory = read_input(spark, data_dir, "inventory_snapshots")
    return metrics.headline_kpis(stg_shipments(spark, data_dir), inventory)


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by ascending on-time rate, with their mean cost and delay rate."""
    return metrics.carrier_scorecard(stg_shipments(spark, data_dir))


def supply_chain_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metrics in long format: overall and per carrier, transition and part."""
    forecast = demand.get_latest_forecast(read_input(spark, data_dir, "past_forecasts"))
    return metrics.build_metric_table(
        materialize(metrics.carrier_tallies(stg_shipments(spark, data_dir))),
        read_input(spark, data_dir, "inventory_snapshots"),
        status_transition_hours(spark, data_dir),
        demand.forecast_totals(forecast),
    )


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute delivery KPIs by carrier, warehouse and month, with all subtotals."""
    return metrics.kpi_cube(stg_shipments(spark, data_dir))


def carrier_rolling_otif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's on-time rate over a rolling four-week window."""
    return metrics.compute_rolling_otif(stg_shipments(spark, data_dir))


def warehouse_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute warehouse fill rates and the effect of stock shortages on the on-time rate.

    The fill rate is the "in full" component of OTIF, which the on-time rate does not capture.
    """
    inventory = read_input(spark, data_dir, "inventory_snapshots")
    deliveries = stg_shipments(spark, data_dir).filter(is_delivered())
    orders = deliveries.select(*STOCK_KEYS, "order_date", "quantity", "is_on_time")
    return metrics.compute_fill_rates(stock_at_order(orders, inventory))


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue shipments per warehouse and day."""
    return metrics.compute_open_backlog(read_input(spark, data_dir, "shipments"))


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shipments billed at over ten times their part's typical unit cost."""
    return metrics.cost_outliers(read_input(spark, data_dir, "shipments"))
