"""Engagement metrics shared by all reports, dashboards and statistical tests."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def views(where: str = "true") -> Column:
    """Count the rows matching ``where`` whose action is exactly ``view``."""
    return F.expr(f"count_if(action = 'view' AND ({where})) AS views")


def likes(where: str = "true") -> Column:
    """Count the rows matching ``where`` whose action is exactly ``like``."""
    return F.expr(f"count_if(action = 'like' AND ({where})) AS likes")


def sum_or_zero(expr: str, where: str = "true") -> Column:
    """Sum ``expr`` over the rows matching ``where``, returning 0 instead of null if none match."""
    return F.expr(_sum_or_zero_sql(expr, where))


def sum_columns(*names: str, where: str = "true") -> list[Column]:
    """Aggregate each column with `sum_or_zero`, keeping its name."""
    return [F.expr(f"{_sum_or_zero_sql(name, where)} AS {name}") for name in names]


def _sum_or_zero_sql(expr: str, where: str) -> str:
    return f"coalesce(sum(IF({where}, {expr}, 0)), 0)"


def ctr(like_count: str = "likes", view_count: str = "views") -> Column:
    """Return the click-through rate (likes per view), or null if there are no views.

    The rate can exceed 1 when view events are missing.
    """
    return F.expr(f"try_divide({like_count}, {view_count}) AS ctr")


def pooled_ctr(where: str = "true", weight: str = "1") -> Column:
    """Return total ``likes`` divided by total ``views`` over the rows matching ``where``."""
    return ctr(
        _sum_or_zero_sql(f"{weight} * likes", where),
        _sum_or_zero_sql(f"{weight} * views", where),
    )


def change_pct(value: str, baseline: str) -> Column:
    """Return the absolute percent change: null if either is null, else 0 if ``baseline`` is 0."""
    change = f"100 * abs(({value}) - ({baseline}))"
    return F.expr(
        f"nvl2({change}, coalesce(try_divide({change}, {baseline}), 0), NULL)"
    )
