"""Percentages and regression metrics as native expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(count: Column, n: Column) -> Column:
    """``count / n * 100`` rounded half-to-even to 2 places; null if ``n`` is 0.

    The multiplications keep the order ``((count / n) * 100) * 100`` before
    rounding to an integer, which is how NumPy rounds to two places
    (1 of 32 gives 3.12, not 3.13).
    """
    return F.rint(F.try_divide(count, n) * 100 * 100) / 100


def regression_metrics(y: Column, p: Column) -> list[Column]:
    """MAE, RMSE and R² over all rows, as aggregate columns.

    R² is 1 - SS_res / SS_tot. With a constant label it is 1.0 when every
    prediction is exact and 0.0 otherwise; with fewer than two rows it is
    null. MAE and RMSE are null without rows.
    """
    err = y - p
    n = F.count(F.lit(1))
    ss_res = F.sum(err * err)
    ss_tot = F.var_pop(y) * n
    r2 = (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(ss_tot == 0, F.when(ss_res == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1 - ss_res / ss_tot)
    )
    return [
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        r2.alias("r2"),
    ]
