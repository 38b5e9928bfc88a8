"""Tests for merge tables, the warehouse and the shared scratch directory."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rainfare.operators.frames import add_up
from rainfare.plans.load import create_view, vw_daily_revenue
from rainfare.schemas import BIGINT, DATE, struct_of
from rainfare.storage.journal import Journal
from rainfare.storage.merge_table import MergeTable
from rainfare.storage.scratch import materialize, get_shared_folder
from rainfare.storage.warehouse import MissingTableError, Warehouse
from tests.rows import create_dataframe, parse_date, to_sorted_tuples

COUNTS_SCHEMA = struct_of(day=DATE, n=BIGINT)
JANUARY = parse_date("2023-01-05")
MARCH = parse_date("2023-03-05")
sum_by_day = partial(add_up, keys=["day"])


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, month_of="day")
    seeded_table.merge(
        create_dataframe(spark, COUNTS_SCHEMA, [(JANUARY, 1), (MARCH, 1), (None, 1)]),
        sum_by_day,
        "feed",
        0,
    )
    return seeded_table


def test_merge_rewrites_only_affected_month_partitions(spark, table):
    snapshot = table.read()
    table.merge(
        create_dataframe(spark, COUNTS_SCHEMA, [(MARCH, 5), (None, 2)]), sum_by_day
    )
    assert to_sorted_tuples(table.read()) == [(None, 3), (JANUARY, 1), (MARCH, 6)]
    (unchanged_file,) = set(snapshot.inputFiles()) & set(table.read().inputFiles())
    assert "2023-01" in unchanged_file
    assert to_sorted_tuples(snapshot) == [(None, 1), (JANUARY, 1), (MARCH, 1)]


def test_batch_merge_is_idempotent_across_runs(spark, table, tmp_path):
    reopened_table = MergeTable(spark, str(tmp_path), COUNTS_SCHEMA, month_of="day")
    changes = create_dataframe(spark, COUNTS_SCHEMA, [(MARCH, 5)])
    assert [
        reopened_table.merge(changes, sum_by_day, "feed", batch_id)
        for batch_id in (0, 1, 1)
    ] == [False, True, False]
    assert (MARCH, 6) in to_sorted_tuples(table.read())


def test_failed_merge_leaves_table_unchanged(spark, table):
    def merge_with_error(existing_rows, changes):
        return sum_by_day(existing_rows, changes).withColumn(
            "n", F.raise_error("lost").cast("long")
        )

    with pytest.raises(Exception, match="lost"):
        table.merge(
            create_dataframe(spark, COUNTS_SCHEMA, [(MARCH, 5)]),
            merge_with_error,
            "feed",
            1,
        )
    assert (MARCH, 1) in to_sorted_tuples(table.read())
    assert not table.has_merged("feed", 1)


def test_unused_folders_lists_superseded_versions(spark, table):
    initial_version_dir = Path(table.read().inputFiles()[0]).parents[1].name
    assert table.unused_folders() == []
    table.merge(table.read(), sum_by_day)
    assert [Path(path).name for path in table.unused_folders()] == [initial_version_dir]


def test_journal_rejects_append_from_stale_writer(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    stale_journal = Journal(spark, str(tmp_path))
    journal.append({"by": "one"})
    with pytest.raises(FileExistsError):
        stale_journal.append({"by": "other"})
    assert stale_journal.latest() == {"by": "one"}


def test_views_and_exports_reflect_replaced_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "replacing")
    warehouse.replace_table("vendor_performance", spark.range(5))
    warehouse.export("vendor_performance")
    schema = "vendorid long, total_trips long, total_revenue double"
    warehouse.replace_table(
        "vendor_performance", create_dataframe(spark, schema, [(1, 1, 1.0)])
    )
    assert to_sorted_tuples(create_view(warehouse, "vw_vendor_summary")) == [
        (1, 1, 1.0)
    ]

    warehouse.replace_table(
        "vendor_performance", create_dataframe(spark, schema, [(2, 2, 2.0)])
    )

    assert to_sorted_tuples(spark.table("replacing.vw_vendor_summary")) == [(2, 2, 2.0)]
    assert to_sorted_tuples(warehouse.export("vendor_performance")) == [(2, 2, 2.0)]
    assert warehouse.contents() == {
        "vendor_performance": "table",
        "vw_vendor_summary": "view",
    }


def test_export_does_not_overwrite_directory_containing_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "careful")
    warehouse.replace_table("numbers", spark.range(3))
    with pytest.raises(FileExistsError, match="holds tables"):
        warehouse.export("numbers", str(tmp_path))
    assert warehouse.table("numbers").count() == 3


def test_export_overwrites_only_previous_exports(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "marking")
    trips_path = f"{tmp_path}/processed/trips"
    warehouse.replace_table("numbers", spark.range(3))
    spark.range(9).write.parquet(trips_path)
    with pytest.raises(FileExistsError, match="not an earlier export"):
        warehouse.export("numbers", trips_path)
    assert spark.read.parquet(trips_path).count() == 9
    assert [
        warehouse.export("numbers", f"{tmp_path}/copy").count() for _ in range(2)
    ] == [3, 3]


def test_warehouses_sharing_a_database_are_isolated_by_directory(spark, tmp_path):
    warehouse_a, warehouse_b = (
        Warehouse(spark, f"{tmp_path}/{name}", "shared") for name in ("o ne", "other")
    )
    warehouse_a.replace_table("numbers", spark.range(3))
    warehouse_a.replace_view("shown", "SELECT * FROM shared.numbers")
    spark.range(2).write.saveAsTable("shared.by_hand")
    spark.range(2).write.saveAsTable("shared.dropped")
    warehouse_a.replace_view("dangling", "SELECT * FROM shared.dropped")
    spark.sql("DROP TABLE shared.dropped")
    for name in ("numbers", "shown"):
        with pytest.raises(MissingTableError, match="another folder"):
            warehouse_b.export(name)
    assert warehouse_b.contents() == {}
    assert warehouse_a.contents() == {
        "by_hand": "table",
        "numbers": "table",
        "shown": "view",
    }

    warehouse_b.replace_table("numbers", spark.range(5))

    assert [
        warehouse.table("numbers").count() for warehouse in (warehouse_a, warehouse_b)
    ] == [3, 5]


def test_table_missing_from_catalog_is_recovered_from_data_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "forgetful")
    with pytest.raises(MissingTableError, match="numbers"):
        warehouse.table("numbers")
    warehouse.replace_table("numbers", spark.range(3))
    spark.sql("DROP TABLE forgetful.numbers")
    assert warehouse.table("numbers").count() == 3


def test_replace_table_rejects_path_traversal_in_table_name(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path)).replace_table("../other", spark.range(1))


def test_daily_revenue_view_is_sorted_by_date_with_nulls_last(spark, odd_dir, tmp_path):
    dates = [
        row.pickup_date
        for row in vw_daily_revenue(spark, odd_dir, str(tmp_path)).collect()
    ]
    assert dates[-1] is None
    assert dates == sorted(dates, key=lambda date: (date is None, date))


def test_materialize_writes_to_shared_directory(spark):
    files = materialize(spark.range(1)).inputFiles()
    assert all(get_shared_folder(spark).removeprefix("file:") in path for path in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
