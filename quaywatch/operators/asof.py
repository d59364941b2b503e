"""As-of join: match each row to the latest observation at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_first, isnull, last, struct

from quaywatch.operators.skew import salt_join_inputs


def asof_join(
    df: DataFrame,
    series_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    series_time_col: str,
    prefer_lowest: str,
) -> DataFrame:
    """Left join each row of `df` to its key's latest `series_df` row at or before `time_col`.

    Adds the non-key columns of `series_df`, or nulls if there is no match. Timestamp ties are
    broken by the lowest `prefer_lowest`. Both sides are unioned and observations are forward-filled
    over a window, so no row pairs are generated. Hot keys in `df` are salted to reduce skew.
    """
    right_df = series_df.dropna(subset=[*keys, series_time_col]).select(
        *keys,
        col(series_time_col).alias("_at"),
        struct(*(name for name in series_df.columns if name not in keys)).alias(
            "_seen"
        ),
    )
    left_df, right_df, join_keys = salt_join_inputs(
        df.withColumn("_at", col(time_col)), right_df, keys
    )

    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    fill_window = (
        Window.partitionBy(*join_keys)
        .orderBy("_at", isnull("_seen"), desc_nulls_first(f"_seen.{prefer_lowest}"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = combined_df.withColumn(
        "_latest", last("_seen", ignorenulls=True).over(fill_window)
    )
    return filled_df.filter(isnull("_seen")).select(*df.columns, "_latest.*")
