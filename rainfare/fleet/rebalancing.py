"""Hourly fleet rebalancing that meets wet-weather demand while minimizing empty miles.

For an average day at each severity, a zone's hourly demand is its pickup count, and its supply is
its dropoff count from the previous hour. Only the deficit is filled, from zones with a surplus.
Spark aggregates these balances from all trips. That leaves one small transportation problem per
severity and hour, each solved exactly in its own task. Problem size is bounded by the number of
zones in the lookup table, not by the number of trips.
"""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.fleet import transport
from rainfare.functions.clock import pickup_date
from rainfare.functions.numbers import is_positive
from rainfare.functions.severity import LOW
from rainfare.operators.enrichment import with_severity, with_zone_columns
from rainfare.schemas import BIGINT, DROPOFF, PICKUP, extend_schema
from rainfare.sources.inputs import open_inputs
from rainfare.storage.scratch import materialize

# Pickle the solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(transport)

SLOT_KEYS = ["severity", "pickup_hour"]
# Integer costs keep the solver's sums exact; costs are capped at the equivalent of a billion miles.
_COST_PER_MILE, _HIGHEST_COST = 1000, 1e12


def fleet_balances(
    clean_trips: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute supply minus demand per wet severity, hour and ``zone``, summed over ``days`` days.

    Each trip is assigned the severity of its pickup date.
    """
    available_hour = F.pmod(F.hour(DROPOFF) + 1, F.lit(24))
    trip_events = F.stack(
        F.lit(2),
        "pulocationid",
        F.hour(PICKUP),
        F.lit(-1),
        "dolocationid",
        available_hour,
        F.lit(1),
    )
    daily_balances = (
        clean_trips.select(
            pickup_date(), trip_events.alias("zone", "pickup_hour", "sign")
        )
        .groupBy("pickup_date", "zone", "pickup_hour")
        .agg(F.sum("sign").alias("balance"))
    )
    wet_balances = materialize(
        with_severity(daily_balances, weather).where(F.col("severity") != LOW)
    )
    day_counts = wet_balances.groupBy("severity").agg(
        F.count_distinct("pickup_date").alias("days")
    )
    return (
        wet_balances.dropna(subset="pickup_hour")
        .join(zones, F.col("zone") == F.col("locationid"), "left_semi")
        .groupBy(*SLOT_KEYS, "zone")
        .agg(F.sum("balance").alias("balance"))
        .join(day_counts, "severity")
    )


def road_miles(distances: DataFrame) -> DataFrame:
    """Return the minimum positive road distance (``miles``) per ``origin`` and ``target``."""
    valid_distances = distances.where(is_positive("road_miles")).groupBy(
        "from_zone", "to_zone"
    )
    return valid_distances.agg(F.min("road_miles")).toDF("origin", "target", "miles")


def plan_moves(balances: DataFrame, road_distances: DataFrame) -> DataFrame:
    """Plan min-cost moves from surplus to deficit zones; a null ``origin`` marks unmet demand."""
    balance = F.col("balance")
    surplus = balances.where(balance > 0).select(*SLOT_KEYS, "zone", balance)
    surplus = surplus.toDF(*SLOT_KEYS, "origin", "spare")
    deficit = balances.where(balance < 0).select(*SLOT_KEYS, "days", "zone", -balance)
    deficit = deficit.toDF(*SLOT_KEYS, "days", "target", "short")
    cost = F.least(F.rint(F.col("miles") * _COST_PER_MILE), F.lit(_HIGHEST_COST))
    candidates = surplus.join(road_distances.withColumn("cost", cost), "origin").join(
        deficit, [*SLOT_KEYS, "target"]
    )
    moves = candidates.groupBy(*SLOT_KEYS).applyInPandas(
        transport.choose_moves, extend_schema(candidates.schema, cab_count=BIGINT)
    )
    moves = materialize(
        moves.select(*SLOT_KEYS, "days", "origin", "target", "cab_count", "miles")
    )
    served_demand = moves.groupBy(*SLOT_KEYS, "target").agg(
        F.sum("cab_count").alias("served")
    )
    shortfall = (F.col("short") - F.coalesce("served", F.lit(0))).alias("cab_count")
    unmet_demand = deficit.join(served_demand, [*SLOT_KEYS, "target"], "left").select(
        *SLOT_KEYS, "days", "target", shortfall
    )
    return moves.unionByName(
        unmet_demand.where(F.col("cab_count") > 0), allowMissingColumns=True
    )


def plan_rebalancing(
    clean_trips: DataFrame, zones: DataFrame, weather: DataFrame, distances: DataFrame
) -> DataFrame:
    """Return average daily cab moves between zones and their mileage, per wet severity and hour.

    ``cab_count`` is a daily average: 0.5 means one cab every other day. Demand that no connected
    surplus zone can cover has a null ``from_zone``; those cabs must start their shift in the zone.
    """
    moves = plan_moves(
        materialize(fleet_balances(clean_trips, zones, weather)), road_miles(distances)
    )
    moves = with_zone_columns(moves, zones, "origin", from_borough="borough")
    moves = with_zone_columns(moves, zones, "target", to_borough="borough")
    avg_cabs = F.col("cab_count") / F.col("days")
    return moves.select(
        *SLOT_KEYS,
        F.col("origin").alias("from_zone"),
        F.col("target").alias("to_zone"),
        "from_borough",
        "to_borough",
        avg_cabs.alias("cab_count"),
        F.col("miles").alias("miles_per_cab"),
        (F.col("miles") * avg_cabs).alias("empty_miles"),
    )


def fleet_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan hourly cab moves that meet wet-weather demand while minimizing empty miles."""
    inputs = open_inputs(spark, data_dir)
    lookups = inputs.zones, inputs.weather_days, inputs.zone_distances
    return plan_rebalancing(inputs.clean_trips, *lookups)
