"""Revenue-maximizing fare multipliers per segment (zone, hour and weather severity).

Demand at multiplier m is modeled as exp(-elasticity * (m - 1)) times baseline demand, so revenue
is maximized at m = 1 / elasticity.

Elasticities are estimated from the booking app's randomized price experiment. Each segment has few
quotes, so the estimate is hierarchical: a citywide elasticity per severity, plus borough, hour,
zone and segment effects. Each level is shrunk according to its between-group variance in excess of
sampling noise. Fares change only in segments where the result is statistically significant; trip
data provides the baseline demand and fare revenue affected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.clock import pickup_date, pickup_hour
from rainfare.models.price_experiment import ARMS, get_experiment_quotes
from rainfare.operators.enrichment import filter_days_with_severity, with_pickup_borough
from rainfare.plans.marts import PRICING_RATE
from rainfare.sources.inputs import open_inputs
from rainfare.storage.scratch import materialize

_SEGMENT_KEYS = ["pulocationid", "pickup_hour", "severity"]
_HIERARCHY_LEVELS = (
    ["pickup_borough", "severity"],
    ["pickup_hour"],
    ["pulocationid"],
    _SEGMENT_KEYS,
)


@dataclass(frozen=True)
class PricingConfig:
    """Elasticity prior, significance threshold and multiplier bounds for the pricing policy."""

    tested_multipliers: tuple[float, ...] = ARMS
    """The experiment arms. Other multipliers were not randomly assigned."""
    prior_elasticity: float = 1.0
    prior_spread: float = 2.0
    min_standard_errors: float = 2.0
    """Fares change only beyond this many standard errors from elasticity 1 (current fare optimal)."""
    min_multiplier: float = 1 - PRICING_RATE
    max_multiplier: float = 1 + PRICING_RATE


def compute_elasticity_stats(
    quotes: DataFrame, weather: DataFrame, terms: PricingConfig = PricingConfig()
) -> DataFrame:
    """Compute the elasticity score (``evidence``) and Fisher ``information`` per segment.

    The more elastic demand is, the further booked multipliers fall below quoted multipliers.
    ``evidence / information`` estimates the elasticity, with a variance of at most
    ``1 / information``. Resent quotes are deduplicated.
    """
    experiment_quotes = get_experiment_quotes(quotes, weather, terms.tested_multipliers)
    booked = F.col("booked").cast("double")
    return experiment_quotes.groupBy(*_SEGMENT_KEYS).agg(
        F.count("*").alias("quotes"),
        (-F.count("*") * F.covar_pop("multiplier", booked)).alias("evidence"),
        (F.sum(booked) * F.var_pop("multiplier")).alias("information"),
    )


def compute_baseline_demand(trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute each segment's ``base_trips`` and ``base_fares``, averaged over days of its severity."""
    daily = trips.groupBy("pulocationid", pickup_hour(), pickup_date()).agg(
        F.count("*").alias("trips"), F.sum("fare_amount").alias("fares")
    )
    daily = materialize(filter_days_with_severity(daily, weather))
    day_counts = daily.groupBy("severity").agg(
        F.count_distinct("pickup_date").alias("days")
    )
    means = [
        (F.sum(name) / F.max("days")).alias(f"base_{name}")
        for name in ("trips", "fares")
    ]
    return (
        daily.dropna(subset="pulocationid")
        .join(day_counts, "severity")
        .groupBy(*_SEGMENT_KEYS)
        .agg(*means)
    )


def _residual_score() -> Column:
    return F.sum(F.col("evidence") - F.col("elasticity") * F.col("information"))


def _estimate_between_group_variance(
    segments: DataFrame, group_keys: list[str]
) -> float:
    """Estimate between-group variance in excess of sampling noise by the method of moments."""
    groups = segments.groupBy(*group_keys).agg(
        _residual_score().alias("left"), F.sum("information").alias("weight")
    )
    residual, weight = F.col("left"), F.col("weight")
    moments = groups.agg(
        *map(F.sum, (residual, weight, residual**2, residual * weight, weight**2))
    ).first()
    residual_sum, weight_sum, residual_sq_sum, product_sum, weight_sq_sum = moments
    if not weight_sum:
        return 0.0
    mean = residual_sum / weight_sum
    observed_sq_sum = residual_sq_sum - 2 * mean * product_sum + mean**2 * weight_sq_sum
    expected_sq_sum = weight_sum - weight_sq_sum / weight_sum
    return max((observed_sq_sum - expected_sq_sum) / weight_sq_sum, 0.0)


def _add_posterior_effects(
    segments: DataFrame, group_keys: list[str], prior_variance: float
) -> DataFrame:
    """Add each group's posterior effect to ``elasticity`` and its posterior variance to ``doubt``."""
    group_window = Window.partitionBy(*group_keys)
    posterior_variance = prior_variance / (
        1 + prior_variance * F.sum("information").over(group_window)
    )
    elasticity = F.col("elasticity") + posterior_variance * _residual_score().over(
        group_window
    )
    return segments.withColumns(
        {"elasticity": elasticity, "doubt": F.col("doubt") + posterior_variance}
    )


def estimate_elasticities(
    baseline_demand: DataFrame,
    elasticity_stats: DataFrame,
    zones: DataFrame,
    terms: PricingConfig = PricingConfig(),
) -> DataFrame:
    """Estimate ``elasticity`` and its standard error per ``compute_baseline_demand`` segment."""
    segments = baseline_demand.join(elasticity_stats, _SEGMENT_KEYS, "full").fillna(
        0, ["quotes", "evidence", "information"]
    )
    initial_values = {"elasticity": F.lit(terms.prior_elasticity), "doubt": F.lit(0.0)}
    segments = with_pickup_borough(segments, zones).withColumns(initial_values)
    segments = materialize(
        _add_posterior_effects(segments, ["severity"], terms.prior_spread**2)
    )
    for group_keys in _HIERARCHY_LEVELS:
        segments = _add_posterior_effects(
            segments, group_keys, _estimate_between_group_variance(segments, group_keys)
        )
    return segments.dropna(subset="base_trips").select(
        *_SEGMENT_KEYS,
        "pickup_borough",
        "base_trips",
        "base_fares",
        "quotes",
        "elasticity",
        F.sqrt("doubt").alias("elasticity_error"),
    )


def optimize_multipliers(
    segments: DataFrame, terms: PricingConfig = PricingConfig()
) -> DataFrame:
    """Add the significance flag ``supported``, the ``multiplier``, and expected trips and fares.

    The multiplier is the optimum within bounds, rounded to two decimals, or 1 if not significant.
    """
    elasticity = F.greatest("elasticity", F.lit(0.0))
    multiplier = F.col("multiplier")
    margin = terms.min_standard_errors * F.col("elasticity_error")
    capped_optimum = F.least(
        F.try_divide(F.lit(1.0), elasticity), F.lit(terms.max_multiplier)
    )
    bounded_optimum = F.round(
        F.greatest(capped_optimum, F.lit(terms.min_multiplier)), 2
    )
    demand_ratio = F.exp(-elasticity * (multiplier - 1))
    return (
        segments.withColumn("supported", F.abs(F.col("elasticity") - 1) > margin)
        .withColumn(
            "multiplier", F.when(F.col("supported"), bounded_optimum).otherwise(1.0)
        )
        .withColumn("expected_trips", F.col("base_trips") * demand_ratio)
        .withColumn("expected_fares", F.col("base_fares") * demand_ratio * multiplier)
    )


def dynamic_pricing_policy(
    spark: SparkSession, data_dir: str, terms: PricingConfig = PricingConfig()
) -> DataFrame:
    """Derive the fare multiplier for each zone, hour and severity from the price experiment."""
    inputs = open_inputs(spark, data_dir)
    baseline_demand = compute_baseline_demand(inputs.clean_trips, inputs.weather_days)
    elasticity_stats = compute_elasticity_stats(
        inputs.price_quotes, inputs.weather_days, terms
    )
    return optimize_multipliers(
        estimate_elasticities(baseline_demand, elasticity_stats, inputs.zones, terms),
        terms,
    )
