"""Severity classification of daily precipitation."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW, MEDIUM, HIGH = "LOW", "MEDIUM", "HIGH"
SEVERITIES = (LOW, MEDIUM, HIGH)


@dataclass(frozen=True)
class SeverityBands:
    """Precipitation thresholds (mm) above which a day is classified as MEDIUM or HIGH."""

    medium_above: float
    high_above: float

    def __post_init__(self) -> None:
        if self.medium_above > self.high_above:
            raise ValueError("the MEDIUM threshold must not exceed the HIGH threshold")

    def grade_or_low(self, precip_col: str) -> Column:
        """Classify severity for the marts, defaulting to LOW when precipitation is null."""
        return (
            F.when(F.col(precip_col) > self.high_above, HIGH)
            .when(F.col(precip_col) > self.medium_above, MEDIUM)
            .otherwise(LOW)
        )

    def grade(self, precip_col: str) -> Column:
        """Classify severity for comparisons, returning null when precipitation is null."""
        return F.when(F.col(precip_col).isNotNull(), self.grade_or_low(precip_col))


# Thresholds for the weather mart, and wider bands for the dashboard's pricing mart.
STANDARD_BANDS = SeverityBands(medium_above=0.1, high_above=0.5)
PRICING_BANDS = SeverityBands(medium_above=1.0, high_above=5.0)


def scale_precipitation(precip_col: str, scale_mm: float = 1.0) -> Column:
    """Scale precipitation to a model feature that is 0 when dry or null and saturates at 1."""
    return 1 - F.exp(-F.greatest(F.col(precip_col), F.lit(0.0)) / scale_mm)
