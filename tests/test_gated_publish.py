"""Test quality gates: threshold boundaries, quarantining and idempotent reruns."""

from rainfare.plans.gated_publish import (
    QualityThresholds,
    PublishedTrips,
    validate_deliveries,
    quality_gated_publish,
)
from rainfare.schemas import TRIPS
from tests.rows import (
    NAN,
    create_dataframe,
    parse_date,
    trip,
    to_sorted_tuples,
    write_tables,
)


def make_monthly_batch(
    month: int, invalid_count: int, missing_count: int
) -> list[dict]:
    """Build 100 rows as duplicate pairs, then inject invalid fares and missing totals."""
    overrides = [{"fare_amount": 0.0}] * invalid_count + [
        {"total_amount": NAN}
    ] * missing_count
    overrides += [{}] * (100 - len(overrides))
    month_start = parse_date(f"2023-0{month}-01")
    return [
        trip(minutes=n // 2, source_month=month_start, **values)
        for n, values in enumerate(overrides)
    ]


TRIP_ROWS = (
    make_monthly_batch(1, 5, 0)
    + make_monthly_batch(2, 6, 2)
    + make_monthly_batch(3, 0, 1)
    + make_monthly_batch(4, 0, 0)
)


def test_publish_quarantines_entire_failed_batches_and_is_idempotent(spark, tmp_path):
    data_dir = write_tables(tmp_path, trips=TRIP_ROWS)
    output_dir = f"{tmp_path}/out"
    for _ in range(2):
        assert to_sorted_tuples(quality_gated_publish(spark, data_dir, output_dir)) == [
            (parse_date("2023-01-01"), 100, 0.0, 95.0, "published", 48, 576.0),
            (parse_date("2023-02-01"), 100, 0.02, 94.0, "held_invalid", 0, 0.0),
            (parse_date("2023-03-01"), 100, 0.01, 100.0, "held_nulls", 0, 0.0),
            (parse_date("2023-04-01"), 100, 0.0, 100.0, "published", 50, 600.0),
        ]
    quarantine_counts = (
        PublishedTrips(spark, output_dir).held().groupBy("status").count()
    )
    assert to_sorted_tuples(quarantine_counts) == [
        ("held_invalid", 100),
        ("held_nulls", 100),
    ]


def test_thresholds_and_checked_columns_are_configurable(spark):
    thresholds = QualityThresholds(min_valid_pct=90, checked_columns=["vendorid"])
    results = validate_deliveries(create_dataframe(spark, TRIPS, TRIP_ROWS), thresholds)
    assert to_sorted_tuples(results, "status") == [("published",)] * 4
