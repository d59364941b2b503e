"""Domain constants and defaults shared by all jobs."""

from datetime import datetime

# Valid shipment statuses.
DELAYED = "delayed"
DELIVERED = "delivered"
IN_TRANSIT = "in_transit"
SHIPMENT_STATUSES = (DELAYED, DELIVERED, IN_TRANSIT)

# Shipment scan stages, in lifecycle order.
STAGES = ("created", "picked", "packed", "shipped", "out_for_delivery", "delivered")

# Types of text report generated by a run.
QUALITY_REPORT = "quality"
METRICS_REPORT = "metrics"

FORECAST_DAYS = 7
SEED = 42

# Default run timestamp (UTC). Results never include wall-clock time, so runs are reproducible.
DEFAULT_RUN_TS = datetime(2024, 4, 29, 6)
