"""Load the aggregates into warehouse tables, export them and create views over them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.operators.aggregates import (
    AGGREGATES,
    build_aggregates,
    aggregate_by_day_and_borough,
    aggregate_by_vendor,
)
from rainfare.operators.frames import union_all
from rainfare.parallel import run_in_parallel
from rainfare.sources.inputs import open_inputs
from rainfare.storage.scratch import resolve_output_folder
from rainfare.storage.warehouse import Warehouse

# The daily table has one row per date and borough already, so its view needs no grouping.
VIEWS = {
    "vw_daily_revenue": (
        "SELECT pickup_date, pickup_borough, daily_revenue AS total_revenue "
        "FROM {daily_aggregations} ORDER BY pickup_date NULLS LAST"
    ),
    "vw_vendor_summary": "SELECT vendorid, total_trips, total_revenue FROM {vendor_performance}",
}


def create_view(warehouse: Warehouse, name: str) -> DataFrame:
    """Create or replace one of the ``VIEWS`` over its loaded table, and return it."""
    tables = {table: warehouse.qualified(table) for table in AGGREGATES}
    return warehouse.replace_view(name, VIEWS[name].format(**tables))


def load_aggregates(
    warehouse: Warehouse, aggregates: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace and export each aggregate table, create the views and return row and column counts."""

    def load_table(name: str) -> DataFrame:
        table = warehouse.replace_table(name, aggregates[name])
        exported = warehouse.export(name)
        return table.agg(
            F.lit(name).alias("table_name"),
            F.lit(len(table.columns)).alias("column_count"),
            F.count("*").alias("loaded_rows"),
        ).withColumn("exported_rows", exported.agg(F.count("*")).scalar())

    report = union_all(
        run_in_parallel(warehouse.spark, aggregates, load_table).values()
    )
    for view in VIEWS:
        create_view(warehouse, view)
    return report


def load_daily_table(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    """Rebuild the ``daily_aggregations`` table and return its warehouse."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    processed = open_inputs(spark, data_dir).processed_trips
    warehouse.replace_table(
        "daily_aggregations", aggregate_by_day_and_borough(processed)
    )
    return warehouse


def load_analytics_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and export the three aggregates and return row counts. Trips are cleaned only once."""
    aggregates = build_aggregates(open_inputs(spark, data_dir).processed_trips)
    return load_aggregates(
        Warehouse(spark, resolve_output_folder(spark, output_dir)), aggregates
    )


def vw_daily_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the daily table and return a view of revenue by date and borough."""
    return create_view(
        load_daily_table(spark, data_dir, output_dir), "vw_daily_revenue"
    )


def vw_vendor_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the vendor table and return a view of trip counts and revenue by vendor."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    vendor_metrics = aggregate_by_vendor(open_inputs(spark, data_dir).clean_trips)
    warehouse.replace_table("vendor_performance", vendor_metrics)
    return create_view(warehouse, "vw_vendor_summary")
