"""Period-over-period drift detection for categorical distributions.

A feed that drops a warehouse, or attributes one carrier's shipments to another, may show no change
in volume, null rates or statuses. Only the distribution of values reveals the problem.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    lag,
    sqrt,
    struct,
    when,
)

from quaywatch.scratch import materialize


def _chi_square_threshold(degrees_of_freedom: Column, significance: float) -> Column:
    """Return an upper bound on the chi-square critical value (Laurent and Massart, 2000)."""
    neg_log_alpha = -log(significance)
    return (
        degrees_of_freedom
        + 2 * sqrt(degrees_of_freedom * neg_log_alpha)
        + 2 * neg_log_alpha
    )


def detect_mix_drift(
    df: DataFrame,
    period_col: str,
    columns: Sequence[str],
    max_moved_share: float = 0.05,
    significance: float = 0.001,
) -> DataFrame:
    """Compare the distribution of each of the string `columns` with that of the previous period.

    `moved_share` is the total variation distance: the fraction of rows that would have to change
    value to restore the previous distribution. A column has `drifted` if this exceeds
    `max_moved_share` and the change is statistically significant. `top_value` is the value whose
    share changed most, by `top_change`; ties go to the smallest value. Null counts as a value and
    sorts first. Rows with a null period are ignored, and the first period produces no output.
    """
    with_period = df.select(col(period_col).alias("counted_in"), *columns).dropna(
        subset="counted_in"
    )
    unpivoted = with_period.unpivot("counted_in", list(columns), "column_name", "value")
    value_counts = materialize(unpivoted.groupBy(*unpivoted.columns).count())

    # The unpartitioned window holds only one row per period, and the broadcast only two.
    period_sizes = value_counts.groupBy("counted_in").agg(
        (F.sum("count") / len(columns)).alias("size")
    )
    current = struct("counted_in", "size")
    previous = lag(current).over(Window.orderBy("counted_in"))
    period_pairs = period_sizes.select(
        current.alias("now"), previous.alias("was")
    ).dropna()
    pair_lookup = period_pairs.withColumn(
        "counted_in", explode(array("now.counted_in", "was.counted_in"))
    )

    # Scaling by both period sizes makes each change in share an integer, so ties are exact.
    is_current = col("counted_in") == col("now.counted_in")
    weight = when(is_current, col("was.size")).otherwise(-col("now.size"))
    value_deltas = (
        value_counts.join(broadcast(pair_lookup), "counted_in")
        .groupBy("now", "was", "column_name", "value")
        .agg(F.sum(col("count") * weight).alias("gap"), F.sum("count").alias("count"))
    )
    delta = col("gap")
    scale = col("now.size") * col("was.size")
    chi_square = F.sum(delta * delta / col("count")) / scale
    drift_stats = value_deltas.groupBy("now", "was", "column_name").agg(
        (F.sum(F.abs(delta)) / (2 * scale)).alias("moved_share"),
        (chi_square > _chi_square_threshold(count("*") - 1, significance)).alias(
            "beyond_chance"
        ),
        F.min(struct(-F.abs(delta), "value", "gap")).alias("top"),
    )
    return drift_stats.select(
        col("now.counted_in").alias(period_col),
        "column_name",
        "moved_share",
        ((col("moved_share") > max_moved_share) & col("beyond_chance")).alias(
            "drifted"
        ),
        col("top.value").alias("top_value"),
        (col("top.gap") / scale).alias("top_change"),
    )
