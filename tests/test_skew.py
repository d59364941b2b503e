"""Tests that hot keys are detected and spread across partitions without changing results."""

import re
from random import Random
from statistics import median

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    least,
    lit,
    spark_partition_id,
    sqrt,
    when,
)

from quaywatch.operators import lifecycle, skew
from quaywatch.operators.asof import asof_join
from quaywatch.operators.ordered_groups import (
    TASK_ROWS_SETTING,
    Groups,
    SlicedGroups,
    nulls_last,
    apply_per_group,
    with_global_position,
    with_median,
)
from quaywatch.sources.inputs import read_input
from tests.builders import create_df
from tests.comparing import assert_rows_equal, get_physical_plan

ROW_COUNT = 600_000


@pytest.fixture
def lopsided(spark, configure) -> DataFrame:
    """Skewed data in which a third of the rows are identical. Disables AQE and auto-broadcast."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    nullable_id = when(col("id") % 3 > 0, col("id"))
    return spark.range(ROW_COUNT, numPartitions=24).select(
        nullable_id.alias("key"), nullable_id.alias("value")
    )


def get_max_partition_fraction(df: DataFrame) -> float:
    # Hashing every column keeps the optimizer from pruning the work under test.
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [size for _, size, _ in partition_stats_df.collect()]
    assert sum(sizes) == ROW_COUNT
    return max(sizes) / ROW_COUNT


def test_detects_null_hot_key(lopsided):
    assert list(skew.find_hot_keys(lopsided, ["key"]).pieces_by_key) == [(None,)]


def test_small_table_has_no_hot_keys(spark):
    assert not skew.find_hot_keys(
        spark.range(5_000).select(lit(1).alias("key")), ["key"]
    )


def test_hot_key_count_is_bounded(spark, at_scale):
    repeated_keys_df = spark.range(100_000).select(floor(sqrt("id")).alias("key"))
    hot_keys = skew.find_hot_keys(repeated_keys_df, ["key"])
    assert len(hot_keys.pieces_by_key) < 8 * skew.get_shuffle_partitions(spark)


def test_plan_size_is_independent_of_hot_key_count(spark):
    df = spark.range(10).select(col("id").cast("string").alias("key"))

    def get_plan_length(num_keys: int) -> int:
        hot_keys = skew.HotKeys(["key"], {(str(key),): 3 for key in range(num_keys)})
        assert hot_keys.with_every_salt(df).count() == 10 + 2 * min(num_keys, 10)
        return len(re.sub(r"\d+", "", get_physical_plan(hot_keys.with_salt(df))))

    assert get_plan_length(5_000) == get_plan_length(1)


def test_salted_join_preserves_column_pruning(spark, small_dir, at_scale):
    shipments_df = read_input(spark, small_dir, "shipments")
    lookup_df = create_df(spark, "status string, name string", [("delivered", "done")])
    plan = get_physical_plan(
        skew.lookup_join(shipments_df, lookup_df, ["status"]).select("name", "cost")
    )
    assert "_salt" in plan
    assert re.findall(r"ReadSchema: (\S+)", plan) == [
        "struct<cost:double,status:string>"
    ]


def test_flag_duplicates_avoids_full_row_shuffle_for_few_duplicates(spark, small_dir):
    raw_df = read_input(spark, small_dir, "raw_shipments")
    assert "hashpartitioning" not in get_physical_plan(
        skew.flag_duplicates(raw_df, ["shipment_id"], "again")
    )


def test_unsalted_repartition_is_skewed(lopsided):
    assert get_max_partition_fraction(lopsided.repartition("key")) > 0.4


def test_lookup_join_spreads_hot_key_across_partitions(spark, lopsided):
    lookup_df = spark.range(100).select(col("id").alias("key"), lit("x").alias("name"))
    assert (
        get_max_partition_fraction(skew.lookup_join(lopsided, lookup_df, ["key"]))
        < 0.25
    )


def test_flag_duplicates_spreads_hot_key_across_partitions(lopsided):
    flagged_df = skew.flag_duplicates(lopsided, ["key"], "repeated")
    assert get_max_partition_fraction(flagged_df) < 0.25
    assert flagged_df.where("repeated").count() == ROW_COUNT // 3


def test_with_next_spreads_identical_rows_across_partitions(lopsided):
    with_next_df = apply_per_group(
        lopsided,
        ["key"],
        lambda df, groups: groups.with_next(df, ["value"], "next", lit(1)),
    )
    assert get_max_partition_fraction(with_next_df) < 0.25
    assert with_next_df.where(isnotnull("next")).count() == ROW_COUNT // 3 - 1


def test_aqe_does_not_coalesce_hot_key_slices(spark):
    single_key_df = spark.range(ROW_COUNT).select(lit("hot").alias("key"), "id")
    numbered_df = apply_per_group(
        single_key_df,
        ["key"],
        lambda df, groups: groups.with_position(df, ["id"], "place"),
    )
    assert get_max_partition_fraction(numbered_df) < 0.05


@pytest.mark.parametrize("largest_group", [1, 500])
@pytest.mark.parametrize(
    "calculate",
    [
        lifecycle.audit_scans,
        lifecycle.next_event,
        lambda scans_df: with_median(
            scans_df, "shipment_id", "event_sequence", "median"
        ),
    ],
    ids=["audit", "next", "median"],
)
def test_partition_size_stays_bounded_with_many_groups(
    spark, configure, calculate, largest_group
):
    configure({TASK_ROWS_SETTING: "1000", skew.HOT_KEY_ROWS_SETTING: "100"})
    scans_df = spark.range(20_000 + largest_group).select(
        least("id", lit(20_000)).cast("string").alias("shipment_id"),
        lit("created").alias("event_status"),
        lit(None).cast("timestamp_ntz").alias("event_ts"),
        (col("id") % 6).cast("int").alias("event_sequence"),
    )
    result_pdf = calculate(scans_df).withColumn("task", spark_partition_id()).toPandas()
    assert result_pdf.shipment_id.nunique() == 20_001
    assert result_pdf.task.value_counts().max() < 1_300


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, at_scale, how):
    keys = ["hot"] * 60 + [None] * 30 + ["unknown"] * 30 + ["cold", "lost"]
    df = create_df(
        spark, "key string, value int", [(key, n % 7) for n, key in enumerate(keys)]
    )
    lookup_df = create_df(
        spark, "key string, name string", [("hot", "h"), ("cold", "c"), (None, "n")]
    )
    assert_rows_equal(
        skew.dimension_join(df, lookup_df, "key", how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(("limit", "broadcast"), [("1000", True), ("10", False)])
def test_dimension_is_broadcast_only_below_threshold(
    spark, configure, limit, broadcast
):
    configure(
        {
            skew.BROADCAST_BYTES_SETTING: limit,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    joined_df = skew.dimension_join(spark.range(100), spark.range(10), "id", "left")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_sliced_windows_match_unsliced_windows(spark, slices):
    rng = Random(slices)
    rows = [
        (key, sort_key, rng.choice([None, 1, 2]))
        for key, size in {"a": 50, "b": 1, None: 20}.items()
        for sort_key in [None, *range(size - 1)]
    ]

    def apply_windows(groups: Groups) -> DataFrame:
        df = create_df(spark, "key string, place int, value int", rows)
        order_by = nulls_last("place")
        df = groups.with_next(df, order_by, "next", col("value"))
        df = groups.with_previous(df, order_by, "previous", col("value"))
        df = groups.with_position(df, order_by, "position")
        return groups.with_aggregate(df, "total", F.sum("value"))

    assert_rows_equal(
        apply_windows(SlicedGroups(["key"], slices)), apply_windows(Groups(["key"]))
    )


def test_global_positions_follow_sort_order_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    numbered_df = with_global_position(
        spark.range(500).repartition(5), [-col("id")], "position"
    )
    assert_rows_equal(numbered_df, [(n, 500 - n) for n in range(500)])


def test_medians_are_exact_for_hot_and_cold_keys(spark, at_scale):
    rng = Random(3)
    group_sizes = {"even": 300, "odd": 201, "pair": 2, "single": 1}
    values = {
        key: [float(rng.randint(0, 400)) for _ in range(n)]
        for key, n in group_sizes.items()
    }
    rows = [(key, value, n) for key in values for n, value in enumerate(values[key])]
    df = create_df(spark, "key string, value double, n int", rows)
    expected = [(*row, median(values[row[0]])) for row in rows]
    assert_rows_equal(with_median(df, "key", "value", "median"), expected)


def test_asof_join_matches_brute_force_lookup(spark, at_scale):
    rng = Random(5)
    keys = ["hot"] * 8 + ["cold", "unseen", None]
    left_rows = [(rng.choice(keys), rng.randint(0, 30)) for _ in range(200)]
    right_rows = [
        (key, rng.randint(5, 25), n) for n, key in enumerate(["hot", "cold", None] * 15)
    ]

    def find_asof_match(key: str | None, time: int) -> tuple:
        candidates = [
            (ts, level)
            for k, ts, level in right_rows
            if key and k == key and ts <= time
        ]
        return max(candidates, key=lambda row: (row[0], -row[1]), default=(None, None))

    left_df = create_df(spark, "key string, time int", left_rows)
    right_df = create_df(spark, "key string, at int, level int", right_rows)
    joined_df = asof_join(
        left_df, right_df, ["key"], "time", "at", prefer_lowest="level"
    )
    assert_rows_equal(joined_df, [(*row, *find_asof_match(*row)) for row in left_rows])
