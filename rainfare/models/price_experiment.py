"""Model-free analysis of the booking app's price experiment: sample ratio checks and revenue."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.operators.enrichment import filter_days_with_severity
from rainfare.sources.inputs import open_inputs

ARMS = (0.85, 0.95, 1.0, 1.05, 1.15)


def get_experiment_quotes(
    quotes: DataFrame, weather: DataFrame, arms: Sequence[float] = ARMS
) -> DataFrame:
    """Return deduplicated quotes in the given ``arms`` that have a zone, outcome and severity."""
    valid_quotes = (
        quotes.filter(F.col("multiplier").isin(*arms))
        .select("quote_id", "quoted_at", "pulocationid", "multiplier", "booked")
        .dropna()
        .distinct()
        .withColumns(
            {"pickup_date": F.to_date("quoted_at"), "pickup_hour": F.hour("quoted_at")}
        )
    )
    return filter_days_with_severity(valid_quotes, weather)


def compare_arms(
    quotes: DataFrame, weather: DataFrame, arms: Sequence[float] = ARMS
) -> DataFrame:
    """Compute quotes, bookings and revenue relative to control per severity and multiplier.

    ``imbalance`` is the z-score of the arm's quote count against an even split; a magnitude above
    about 3 indicates faulty randomization or logging. ``revenue_ratio`` compares revenue per quote
    with the control arm (multiplier 1) at the same base fare. It has a standard error where both
    arms have bookings, and is null if the control has none.
    """
    arm_counts = get_experiment_quotes(quotes, weather, arms).groupBy(
        "severity", "multiplier"
    )
    arm_counts = arm_counts.agg(
        F.count("*").alias("quotes"), F.count_if("booked").alias("bookings")
    )
    severity_window = Window.partitionBy("severity")
    is_control = F.col("multiplier") == 1

    def get_control_value(value: Column) -> Column:
        return F.max(F.when(is_control, value)).over(severity_window)

    expected_quotes = F.sum("quotes").over(severity_window) / len(arms)
    booking_rate = F.col("bookings") / F.col("quotes")
    revenue_ratio = F.try_divide(
        F.col("multiplier") * booking_rate, get_control_value(booking_rate)
    )
    relative_variance = F.try_divide(1 - booking_rate, F.col("bookings"))
    standard_error = revenue_ratio * F.sqrt(
        relative_variance + get_control_value(relative_variance)
    )
    return arm_counts.select(
        "*",
        F.try_divide(
            F.col("quotes") - expected_quotes,
            F.sqrt(expected_quotes * (1 - 1 / len(arms))),
        ).alias("imbalance"),
        booking_rate.alias("booking_rate"),
        revenue_ratio.alias("revenue_ratio"),
        F.when(~is_control, standard_error).alias("revenue_ratio_error"),
    )


def price_experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sample imbalance and relative revenue for each tested multiplier by severity."""
    inputs = open_inputs(spark, data_dir)
    return compare_arms(inputs.price_quotes, inputs.weather_days)
