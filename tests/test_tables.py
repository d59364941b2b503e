"""Tests for table overwrites, appends, upserts and reads after a failed write."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, raise_error, when

from quaywatch import schemas, scratch
from quaywatch.sources import files
from quaywatch.sources.tables import TableNotReady
from quaywatch.sources.upsert_table import UpsertTable
from quaywatch.sources.warehouse import Warehouse
from tests.builders import day, create_df
from tests.comparing import assert_rows_equal

NAME_AMOUNT_SCHEMA = schemas.build_schema(name=schemas.TEXT, amount=schemas.INT)
WRITE_ERRORS = (PySparkException, Py4JJavaError)


def create_failing_df(spark) -> DataFrame:
    """Return a DataFrame whose last task fails after the other tasks have written their output."""
    amount = when(col("id") == 99, raise_error("stopped midway")).otherwise(1)
    return (
        spark.range(100, numPartitions=4)
        .select("id", amount)
        .toDF(*NAME_AMOUNT_SCHEMA.names)
    )


def test_load_matches_columns_by_name_ignoring_case_and_order(spark, warehouse):
    table = warehouse.table(
        "t",
        schemas.build_schema(
            NAME_AMOUNT_SCHEMA, due=schemas.DATE, absent=schemas.DOUBLE
        ),
    )
    source_schema = "DUE string, extra int, Amount string, name string"
    df = create_df(spark, source_schema, [("2024-01-03", 0, "7", "a")])
    table.load(df)
    assert table.read_as_stored().schema == table.schema
    assert_rows_equal(table.read(), [("a", 7, day(3), None)])


def test_load_preserves_drifted_schema_and_replace_resets_it(spark, warehouse):
    table = warehouse.table("t", NAME_AMOUNT_SCHEMA)
    df = create_df(spark, NAME_AMOUNT_SCHEMA, [("a", 1)])
    table.replace(df, schemas.build_schema(name=schemas.TEXT, pin=schemas.TEXT))
    assert_rows_equal(table.load(df), [("a", None)])
    assert_rows_equal(table.replace(df), [("a", 1)])


def test_reading_partially_written_table_raises(spark, warehouse):
    table = warehouse.table("t", NAME_AMOUNT_SCHEMA)
    with pytest.raises(WRITE_ERRORS):
        table.replace(create_failing_df(spark))
    with pytest.raises(TableNotReady):
        table.read()


def test_failed_replace_preserves_existing_data(spark, warehouse):
    table = warehouse.table("t", NAME_AMOUNT_SCHEMA)
    table.replace(create_df(spark, NAME_AMOUNT_SCHEMA, [("a", 1)]))
    with pytest.raises(WRITE_ERRORS):
        table.replace(create_failing_df(spark))
    assert_rows_equal(table.read(), [("a", 1)])
    assert_rows_equal(
        table.replace(table.read().withColumn("amount", lit(2))), [("a", 2)]
    )


def test_append_with_same_batch_id_overwrites_only_that_batch(spark, warehouse):
    table = warehouse.append_table("t", NAME_AMOUNT_SCHEMA)
    assert table.read().count() == 0
    for batch_id, rows in [
        (1, [("a", 1)]),
        (2, [("b", 2)]),
        (2, [("c", 3)]),
        (3, [("d", 4)]),
        (3, []),
    ]:
        table.append(create_df(spark, NAME_AMOUNT_SCHEMA, rows), batch_id)
    with pytest.raises(WRITE_ERRORS):
        table.append(create_failing_df(spark), 4)
    assert_rows_equal(table.read(), [("a", 1), ("c", 3)])


def test_replace_days_clears_target_partitions_without_new_rows(spark, warehouse):
    schema = schemas.build_schema(on=schemas.DATE, name=schemas.TEXT)
    table = warehouse.dated_table("t", schema, "on")
    dates = [day(1), day(2), day(3)]
    table.replace_days(
        create_df(spark, schema, [(date, "old") for date in dates]), dates
    )
    table.replace_days(create_df(spark, schema, [(day(2), "new")]), [day(2), day(3)])
    assert_rows_equal(table.read(), [(day(1), "old"), (day(2), "new")])


def test_upsert_results_are_unchanged_by_compaction(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), NAME_AMOUNT_SCHEMA, ["name"], max_changes=2
    )
    expected = {}
    for batch_id, keys in enumerate(["abc", ["b", None], "bd", [], [None, "a"], "e"]):
        updates = dict.fromkeys(keys, batch_id)
        table.upsert(
            create_df(spark, NAME_AMOUNT_SCHEMA, list(updates.items())), number=batch_id
        )
        expected |= updates
        assert_rows_equal(table.read(), expected.items())
    assert table.notes() == {"number": 5}
    active_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    unused_dirs = {Path(folder).name for folder in table.unused_folders()}
    assert unused_dirs and len(active_dirs) <= 1 + table.max_changes
    assert (
        unused_dirs
        == {folder.name for folder in (tmp_path / "data").iterdir()} - active_dirs
    )


def test_small_upserts_do_not_rewrite_large_base(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), NAME_AMOUNT_SCHEMA, ["name"], max_changes=2
    )
    table.replace(
        spark.range(20_000).select(col("id").alias("name"), lit(0).alias("amount"))
    )
    base_files = set(table.read().inputFiles())
    for amount in range(5):
        table.upsert(create_df(spark, NAME_AMOUNT_SCHEMA, [("7", amount)]))
    assert base_files < set(table.read().inputFiles())
    assert_rows_equal(table.read().agg(count("*"), F.sum("amount")), [(20_000, 4)])


def test_failed_upsert_preserves_existing_data_and_metadata(spark, warehouse):
    table = warehouse.upsert_table("t", NAME_AMOUNT_SCHEMA, "name")
    table.replace(create_df(spark, NAME_AMOUNT_SCHEMA, [("1", 5)]), load=1)
    with pytest.raises(WRITE_ERRORS):
        table.upsert(create_failing_df(spark), load=2)
    assert_rows_equal(table.read(), [("1", 5)])
    assert table.notes() == {"load": 1}


def test_write_record_rejects_existing_path(spark, tmp_path):
    path = f"{tmp_path}/log/1.json"
    files.write_record(spark, path, {"name": "霧"})
    with pytest.raises(FileExistsError):
        files.write_record(spark, path, {})
    assert files.read_record(spark, path) == {"name": "霧"}
    assert files.list_names(spark, f"{tmp_path}/log") == ["1.json"]


def test_warehouse_root_defaults_to_unique_path_in_scratch_dir(spark):
    first_root = Warehouse(spark).root
    second_root = Warehouse(spark).root
    assert first_root != second_root
    assert Path(first_root).parent == Path(scratch.get_scratch_dir(spark))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))
