"""Backtesting: evaluate a model on dates held out from training."""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.clock import date_literal
from rainfare.storage.reports import store_report
from rainfare.storage.scratch import materialize, resolve_output_folder


@dataclass(frozen=True)
class TrainTestSplit:
    """A date split: train from ``first_day``, test on ``first_held_out`` through ``last_day``."""

    first_day: dt.date = dt.date(2023, 1, 1)
    first_held_out: dt.date = dt.date(2023, 6, 1)
    last_day: dt.date = dt.date(2023, 6, 30)

    def __post_init__(self) -> None:
        if not self.first_day < self.first_held_out <= self.last_day:
            raise ValueError(
                "both the learning and the held-out period need at least one day"
            )

    @property
    def learning_days(self) -> int:
        """The number of days in the training period."""
        return (self.first_held_out - self.first_day).days

    def covers(self) -> Column:
        """Return whether ``pickup_date`` is in the training or test period."""
        return _pickup_date_between(self.first_day, self.last_day)

    def is_learning(self) -> Column:
        """Return whether ``pickup_date`` is in the training period."""
        return _pickup_date_between(
            self.first_day, self.first_held_out - dt.timedelta(days=1)
        )

    def is_held_out(self) -> Column:
        """Return whether ``pickup_date`` is in the test period."""
        return _pickup_date_between(self.first_held_out, self.last_day)

    def calendar(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``pickup_date`` in the training and test periods."""
        day_offsets = spark.range(
            (self.last_day - self.first_day).days + 1, numPartitions=1
        )
        date_col = F.date_add(date_literal(self.first_day), F.col("id").cast("int"))
        return day_offsets.select(date_col.alias("pickup_date"))


def _pickup_date_between(start_date: dt.date, end_date: dt.date) -> Column:
    return F.col("pickup_date").between(
        date_literal(start_date), date_literal(end_date)
    )


@dataclass(frozen=True)
class BacktestResult:
    """Test set predictions, with the mean errors of the model and of a constant baseline."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None

    def reported(self, name: str, output_dir: str | None) -> DataFrame:
        """Write both error metrics to the report ``name`` and return the predictions."""
        spark = self.predictions.sparkSession
        errors = {
            "model_error": self.model_error,
            "baseline_error": self.baseline_error,
        }
        store_report(spark, resolve_output_folder(spark, output_dir), name, errors)
        return self.predictions


def squared(error: Column) -> Column:
    """Return the squared error loss."""
    return error * error


def evaluate_predictions(
    df: DataFrame,
    actual_col: str,
    predicted_col: str,
    loss: Callable[[Column], Column] = F.abs,
) -> BacktestResult:
    """Compute the mean loss of ``predicted_col`` and of the ``baseline`` column."""
    materialized = materialize(df)
    errors = [
        F.avg(loss(F.col(name) - F.col(actual_col)))
        for name in (predicted_col, "baseline")
    ]
    model_error, baseline_error = materialized.agg(*errors).first()
    return BacktestResult(materialized.drop("baseline"), model_error, baseline_error)
