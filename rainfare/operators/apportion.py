"""Proportional allocation of integer units."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def apportion(
    counts: DataFrame,
    keys: Sequence[str],
    member_col: str,
    count_col: str,
    units: int,
    output_col: str,
) -> DataFrame:
    """Allocate ``units`` per key into ``output_col`` using the largest remainder method.

    ``counts`` must have one row per key and member. Remainders are integers, so comparisons are
    exact; ties are broken by ``member_col`` in ascending order.
    """
    group_window = Window.partitionBy(*keys)
    quotas = counts.withColumn("_all", F.sum(count_col).over(group_window)).withColumns(
        {
            "_whole": F.expr(f"`{count_col}` * {units} DIV _all"),
            "_remainder": F.pmod(F.col(count_col) * units, "_all"),
        }
    )
    remainder_rank = F.row_number().over(
        group_window.orderBy(F.desc("_remainder"), member_col)
    )
    gets_extra_unit = remainder_rank <= units - F.sum("_whole").over(group_window)
    return quotas.select(
        *counts.columns,
        (F.col("_whole") + gets_extra_unit.cast("long")).alias(output_col),
    )
