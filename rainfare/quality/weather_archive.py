"""Audits of the fetched weather archive for missing dates and revised readings.

Readings are first reduced to one row per site and day, so frequently fetched sites do not skew
the results.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.functions.severity import STANDARD_BANDS
from rainfare.operators.weather import FETCH_ORDER, flatten_documents
from rainfare.sources.inputs import open_inputs

_SITE_DAY_KEYS = ("site_id", "weather_date")


def _get_precipitation_readings(docs_df: DataFrame) -> DataFrame:
    return flatten_documents(docs_df).dropna(subset=["weather_date", "precip"])


def find_gaps(docs_df: DataFrame) -> DataFrame:
    """Return the missing date ranges between each site's consecutive precipitation readings."""
    site_dates_df = (
        _get_precipitation_readings(docs_df).select(*_SITE_DAY_KEYS).distinct()
    )
    previous_date = F.lag("weather_date").over(
        Window.partitionBy("site_id").orderBy("weather_date")
    )
    return (
        site_dates_df.withColumn("previous", previous_date)
        .select(
            "site_id",
            F.date_add("previous", 1).alias("first_date"),
            F.date_sub("weather_date", 1).alias("last_date"),
            (F.datediff("weather_date", "previous") - 1).alias("day_count"),
        )
        .filter(F.col("day_count") > 0)
    )


def measure_revisions(docs_df: DataFrame) -> DataFrame:
    """Summarize changes between each day's first and last precipitation readings, per site."""
    reading = F.struct(*FETCH_ORDER, "precip")
    daily_df = (
        _get_precipitation_readings(docs_df)
        .groupBy(*_SITE_DAY_KEYS)
        .agg(
            F.count("*").alias("readings"),
            F.min(reading).precip.alias("first_precip"),
            F.max(reading).precip.alias("last_precip"),
        )
    )
    precip_change = F.abs(F.col("last_precip") - F.col("first_precip"))
    severity_changed = STANDARD_BANDS.grade("first_precip") != STANDARD_BANDS.grade(
        "last_precip"
    )
    return daily_df.groupBy("site_id").agg(
        F.count("*").alias("day_count"),
        F.count_if(F.col("readings") > 1).alias("reread_days"),
        F.count_if(precip_change > 0).alias("revised_days"),
        F.count_if(severity_changed).alias("regraded_days"),
        F.max(precip_change).alias("largest_change"),
    )


def site_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's date ranges that have no precipitation data and need a backfill."""
    return find_gaps(open_inputs(spark, data_dir).weather_docs)


def site_weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often later fetches change a site's daily precipitation and severity."""
    return measure_revisions(open_inputs(spark, data_dir).weather_docs)
