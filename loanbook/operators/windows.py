"""Windows over already-aggregated rows (one row per year or per group)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions.scalars import exact_ratio


def period_change(df: DataFrame, order: str, metric: str, by: Sequence[str] = (),
                  previous: str = "previous_year", abs_change: str = "abs_change",
                  pct_change: str = "pct_change", scale: int = 4) -> DataFrame:
    """Previous row's metric in ``order`` (gaps not filled), the absolute change and
    the relative change rounded half up; the first row of each group gets NULLs.
    NULL order values sort first."""
    w = Window.partitionBy(*by).orderBy(F.col(order).asc_nulls_first())
    prev = F.lag(metric).over(w)
    return (df.withColumn(previous, prev)
            .withColumn(abs_change, F.col(metric) - F.col(previous))
            .withColumn(pct_change, exact_ratio(F.col(abs_change), F.col(previous), scale,
                                                num_scale=0, den_scale=0)))


def running_total(df: DataFrame, order: str, metric: str, by: Sequence[str] = (),
                  out: str = "running_total") -> DataFrame:
    """Cumulative sum of ``metric`` in ``order``, NULL order values first."""
    w = (Window.partitionBy(*by).orderBy(F.col(order).asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.sum(metric).over(w))
