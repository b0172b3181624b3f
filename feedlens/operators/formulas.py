"""User-defined metric formulas."""

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from feedlens.functions.measures import pooled_ctr

# A SQL expression over `likes`, `views` and `day_ctr`, or a function of those three columns.
Formula = str | Callable[[Column, Column, Column], Column]


def pandas_formula(
    function: Callable[[pd.Series, pd.Series, pd.Series], pd.Series],
) -> Formula:
    """Wrap a vectorized function, such as one that uses NumPy, as a pandas UDF formula."""

    def evaluate_batch(
        likes: pd.Series, views: pd.Series, day_ctr: pd.Series
    ) -> pd.Series:
        return pd.Series(function(likes, views, day_ctr), dtype="float64")

    return F.pandas_udf(evaluate_batch, DoubleType())


def python_formula(function: Callable[[int, int, float], float | None]) -> Formula:
    """Wrap a scalar function as a Python UDF formula, for logic that columns cannot express.

    The function runs row by row on Arrow batches, so prefer any other kind of formula.
    """

    def evaluate_null_safe(likes, views, day_ctr):
        result = None if day_ctr is None else function(likes, views, day_ctr)
        return None if result is None else float(result)

    return F.udf(evaluate_null_safe, DoubleType(), useArrow=True)


def apply_formula(user_days: DataFrame, formula: Formula) -> DataFrame:
    """Add ``day_ctr``, the pooled CTR of the row's date, and ``metric``, the formula's value.

    The metric is null on dates without views.
    """
    day_ctr = F.col("day_ctr")
    if isinstance(formula, str):
        value = F.expr(formula)
    else:
        value = formula(F.col("likes"), F.col("views"), day_ctr)
    ctr_by_date = user_days.groupBy("event_date").agg(pooled_ctr().alias("day_ctr"))
    return user_days.join(F.broadcast(ctr_by_date), "event_date").withColumn(
        "metric", F.when(day_ctr.isNotNull(), value.cast("double"))
    )
