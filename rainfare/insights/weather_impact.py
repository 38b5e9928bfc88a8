"""Impact of precipitation on citywide daily revenue.

These analyses start from ``city_days``, which has one row per date. Their unpartitioned windows
are therefore bounded by the number of dates, not the number of trips.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.clock import dates_between, month_start
from rainfare.functions.numbers import exceeds_with_tolerance, percent, total
from rainfare.functions.severity import LOW, PRICING_BANDS, STANDARD_BANDS
from rainfare.operators.frames import unpivot_by_label
from rainfare.plans.marts import PRICING_RATE
from rainfare.schemas import WEATHER_MEASURES
from rainfare.sources.inputs import open_inputs
from rainfare.storage.scratch import materialize, resolve_output_folder
from rainfare.storage.warehouse import Warehouse

SCORES_TABLE = "weather_impact_scores"


def _over_all_rows(agg_expr: Column) -> Column:
    return agg_expr.over(Window.partitionBy())


def _when_low_severity(col_name: str) -> Column:
    return F.when(F.col("severity") == LOW, F.col(col_name))


def _filter_non_null_precip(city_days: DataFrame) -> DataFrame:
    return city_days.filter(F.col("precip").isNotNull())


def score_days(city_days: DataFrame) -> DataFrame:
    """Score each day's revenue relative to the LOW-day mean; -0.4 means 40% lower."""
    baseline = F.col("base")
    return city_days.withColumn(
        "base", _over_all_rows(F.avg(_when_low_severity("revenue")))
    ).select(
        "pickup_date",
        "trip_count",
        "revenue",
        "precip",
        "severity",
        F.try_divide(F.col("revenue") - baseline, baseline).alias(
            "weather_impact_score"
        ),
    )


def compare_severities(city_days: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute mean daily revenue per severity and its difference from the LOW baseline.

    If ``within`` is given, the comparison is partitioned by those columns.
    """
    severity_stats = (
        _filter_non_null_precip(city_days)
        .groupBy(*within, "severity")
        .agg(
            F.count("*").alias("day_count"), F.avg("revenue").alias("avg_daily_revenue")
        )
    )
    delta = F.col("avg_daily_revenue") - F.col("base")
    baseline_expr = F.max(_when_low_severity("avg_daily_revenue")).over(
        Window.partitionBy(*within)
    )
    return severity_stats.withColumn("base", baseline_expr).select(
        *severity_stats.columns,
        delta.alias("delta_vs_low"),
        percent(delta, F.col("base")).alias("pct_vs_low"),
        (delta * F.col("day_count")).alias("total_delta"),
    )


def correlate_with_weather(city_days: DataFrame) -> DataFrame:
    """Compute the correlation and least-squares fit of daily revenue on each weather measure."""

    def build_regression_exprs(col_name: str) -> dict[str, Column]:
        x = F.col(col_name)
        y = F.when(x.isNotNull(), F.col("revenue"))
        x_varies = F.min(x) < F.max(x)
        y_varies = exceeds_with_tolerance(F.max(y), F.min(y))
        covariance = F.when(
            x_varies, F.when(y_varies, F.covar_pop(x, y)).otherwise(0.0)
        )
        slope = F.try_divide(covariance, F.var_pop(x))
        correlation = F.when(
            y_varies, F.try_divide(covariance, F.stddev_pop(x) * F.stddev_pop(y))
        )
        return {
            "day_count": F.count(x),
            "correlation": correlation,
            "slope": slope,
            "intercept": F.avg(y) - slope * F.avg(x),
            "r_squared": correlation * correlation,
        }

    return city_days.agg(
        unpivot_by_label(
            "variable_name", {c: build_regression_exprs(c) for c in WEATHER_MEASURES}
        )
    )


def place_in_quadrants(city_days: DataFrame) -> DataFrame:
    """Regress revenue on precipitation and return each day's fitted value, residual and quadrant.

    Quadrants are split at mean precipitation and mean revenue.
    """
    precip = F.col("precip")
    revenue = F.col("revenue")
    precip_varies = _over_all_rows(F.min(precip)) < _over_all_rows(F.max(precip))
    slope = F.try_divide(
        _over_all_rows(F.covar_pop(precip, revenue)), _over_all_rows(F.var_pop(precip))
    )
    days_with_stats = _filter_non_null_precip(city_days).withColumns(
        {
            "slope": F.when(precip_varies, slope),
            "mean_precip": _over_all_rows(F.avg(precip)),
            "mean_revenue": _over_all_rows(F.avg(revenue)),
        }
    )
    fitted = F.col("mean_revenue") + F.col("slope") * (precip - F.col("mean_precip"))
    precip_label = F.when(
        exceeds_with_tolerance(precip, F.col("mean_precip")), "wet"
    ).otherwise("dry")
    revenue_label = F.when(
        exceeds_with_tolerance(revenue, F.col("mean_revenue")), "high"
    ).otherwise("low")
    return days_with_stats.select(
        "pickup_date",
        precip,
        revenue,
        fitted.alias("fitted_revenue"),
        (revenue - fitted).alias("residual"),
        F.concat_ws("_", precip_label, revenue_label).alias("quadrant"),
    )


def price_wet_months(
    city_days: DataFrame,
    wet_threshold: float = PRICING_BANDS.medium_above,
    rate: float = PRICING_RATE,
) -> DataFrame:
    """Compute monthly wet-day revenue and the potential uplift from raising prices by ``rate``."""
    is_wet = F.col("precip") > wet_threshold
    return city_days.groupBy(month_start("pickup_date").alias("month_start")).agg(
        F.sum("revenue").alias("revenue"),
        F.count_if(is_wet).alias("wet_days"),
        total("revenue", is_wet).alias("wet_revenue"),
        (total("revenue", is_wet) * rate).alias("pricing_opportunity"),
    )


def trace_wet_spells(
    city_days: DataFrame,
    weather: DataFrame,
    wet_threshold: float = STANDARD_BANDS.medium_above,
) -> DataFrame:
    """Find runs of consecutive wet days, with revenue during, the day before and the day after."""
    row_num = F.row_number().over(Window.orderBy("weather_date"))
    spells = (
        weather.filter(F.col("precip") > wet_threshold)
        .withColumn("spell", F.unix_date("weather_date") - row_num)
        .groupBy("spell")
        .agg(
            F.min("weather_date").alias("start_date"),
            F.max("weather_date").alias("end_date"),
            F.count("*").alias("day_count"),
            F.sum("precip").alias("total_precip"),
        )
        .drop("spell")
    )
    day = F.col("pickup_date")
    day_before = F.date_sub("start_date", 1)
    day_after = F.date_add("end_date", 1)
    in_spell = day.between(F.col("start_date"), F.col("end_date"))
    return (
        spells.withColumn(
            "pickup_date", F.explode(dates_between(day_before, day_after))
        )
        .join(city_days, "pickup_date", "left")
        .groupBy(*spells.columns)
        .agg(
            total("trip_count", in_spell).alias("trip_count"),
            (total("revenue", in_spell) / F.col("day_count")).alias(
                "avg_daily_revenue"
            ),
            total("revenue", day == day_before).alias("revenue_before"),
            total("revenue", day == day_after).alias("revenue_after"),
        )
    )


def bootstrap_loss(
    city_days: DataFrame, num_resamples: int = 10_000, confidence: float = 0.95
) -> DataFrame:
    """Estimate revenue loss on MEDIUM and HIGH days versus LOW days, with a bootstrap interval.

    Days are resampled with replacement within each severity. Selecting them by hash lets the
    resampling run across the cluster and stay deterministic. Draw 0 is the original sample.
    """
    severity_window = Window.partitionBy("severity")
    indexed_days = materialize(
        _filter_non_null_precip(city_days).select(
            "severity",
            (F.row_number().over(severity_window.orderBy("pickup_date")) - 1)
            .cast("long")
            .alias("slot"),
            F.count("*").over(severity_window).alias("day_count"),
            "revenue",
        )
    )
    is_original = F.col("draw") == 0
    sampled_index = F.pmod(F.xxhash64("severity", "draw", "slot"), "day_count")
    means = (
        indexed_days.drop("revenue")
        .repartition(
            city_days.sparkSession.sparkContext.defaultParallelism, "severity", "slot"
        )
        .withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(num_resamples))))
        .withColumn("slot", F.when(is_original, F.col("slot")).otherwise(sampled_index))
        .join(indexed_days.drop("day_count"), ["severity", "slot"])
        .groupBy("draw", "severity", "day_count")
        .agg(F.avg("revenue").alias("revenue"))
    )
    resample_window = Window.partitionBy("draw")
    means_with_baseline = means.withColumns(
        {
            "base": F.max(_when_low_severity("revenue")).over(resample_window),
            "low_day_count": F.max(_when_low_severity("day_count")).over(
                resample_window
            ),
        }
    )
    loss = 100 - percent(F.col("revenue"), F.col("base"))
    tail_prob = (1 - confidence) / 2
    return (
        means_with_baseline.filter(F.col("severity") != LOW)
        .groupBy("severity", "day_count", "low_day_count")
        .agg(
            F.max(F.when(is_original & (F.col("base") > 0), loss)).alias("loss_pct"),
            F.percentile(F.when(~is_original, loss), tail_prob).alias("lower_pct"),
            F.percentile(F.when(~is_original, loss), 1 - tail_prob).alias("upper_pct"),
        )
        .filter(F.col("loss_pct").isNotNull())
    )


def weather_impact_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each day's revenue against the LOW-day mean and overwrite the scores table."""
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir))
    return warehouse.replace_table(
        SCORES_TABLE, score_days(open_inputs(spark, data_dir).city_days)
    )


def severity_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue loss for each precipitation severity."""
    return compare_severities(open_inputs(spark, data_dir).city_days)


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of daily revenue with precipitation and temperature."""
    return correlate_with_weather(open_inputs(spark, data_dir).city_days)


def revenue_fit_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fitted values and quadrants for the revenue-precipitation scatter plot."""
    return place_in_quadrants(open_inputs(spark, data_dir).city_days)


def monthly_pricing_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly uplift from weather-adjusted pricing on days with precipitation > 1 mm."""
    return price_wet_months(open_inputs(spark, data_dir).city_days)


def wet_spell_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue before, during and after each run of consecutive wet days."""
    inputs = open_inputs(spark, data_dir)
    return trace_wet_spells(inputs.city_days, inputs.weather_days)


def weather_loss_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 95% confidence interval for wet-day revenue loss."""
    return bootstrap_loss(open_inputs(spark, data_dir).city_days)
