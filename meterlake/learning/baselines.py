"""Time series baselines estimated from each series' own history."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F


def with_trailing_median(
    rows: DataFrame, name: str, column: str, window: WindowSpec, count: int
) -> DataFrame:
    """Add column `name` with the median of `column` over the preceding `count` rows, or null if there are no values.

    Sorting a few lagged values is much cheaper than a windowed percentile, which rebuilds its state for every row.
    """
    sorted_lags = F.col("past")
    non_null_count = F.col("present")
    lagged = rows.withColumns(
        {
            "past": F.sort_array(
                F.array(*(F.lag(column, i + 1).over(window) for i in range(count))),
                asc=False,
            ),
            "present": F.count(column).over(window.rowsBetween(-count, -1)).cast("int"),
        }
    )
    upper, lower = (
        F.get(sorted_lags, F.shiftright(rank, 1))
        for rank in (non_null_count - 1, non_null_count)
    )
    return lagged.withColumn(name, upper / 2 + lower / 2).drop("past", "present")
