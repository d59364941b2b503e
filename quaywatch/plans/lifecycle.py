"""Jobs on shipment lifecycle stages and transition durations."""

import logging

from pyspark.sql import DataFrame, SparkSession

from quaywatch.operators import lifecycle
from quaywatch.sources.inputs import read_input, read_scans
from quaywatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def stage_milestones(warehouse: Warehouse, shipments: DataFrame) -> int:
    """Overwrite the staged status history with shipment milestones and return the event count."""
    event_count = warehouse.staged_status_history.replace(
        lifecycle.expand_lifecycle(shipments)
    ).count()
    log.info("Staged %d status events", event_count)
    return event_count


def expand_lifecycle(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage four to six milestone events for every loaded shipment."""
    warehouse = Warehouse(spark, out_dir)
    stage_milestones(warehouse, read_input(spark, data_dir, "shipments"))
    return warehouse.staged_status_history.read()


def next_status_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each status event with the next event for the same shipment."""
    return lifecycle.next_event(read_scans(spark, data_dir))


def status_transition_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean duration in hours of each status transition."""
    return lifecycle.compute_transition_hours(read_scans(spark, data_dir))


def approx_transition_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of hours per transition, since the mean hides skew."""
    return lifecycle.compute_transition_percentiles(read_scans(spark, data_dir))


def stage_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stages of each warehouse from slowest to fastest."""
    shipments = read_input(spark, data_dir, "shipments")
    return lifecycle.stage_bottlenecks(read_scans(spark, data_dir), shipments)
