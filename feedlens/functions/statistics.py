"""Sample moments and significance checks on p-values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.arguments import require_fraction

SIGNIFICANCE_LEVEL = 0.05


def moments(value: str, weight: str | None, suffix: str) -> list[Column]:
    """Aggregate the non-null values into ``n_<suffix>``, ``mean_<suffix>`` and ``var_<suffix>``.

    ``weight`` is an integer frequency weight and requires the group mean in a ``centre`` column
    (see `with_group_mean`). The variance is the sample variance: null for fewer than two values,
    and exactly 0 if all values are equal.
    """
    n = f"count({value})"
    mean = f"avg({value})"
    variance = f"var_samp({value})"
    if weight is not None:
        n = f"coalesce(sum(IF(isnull({value}), 0, {weight})), 0)"
        shift = f"try_divide(sum({weight} * ({value} - centre)), {n})"
        sum_squares = (
            f"sum({weight} * pow({value} - centre, 2)) - {n} * pow({shift}, 2)"
        )
        mean = f"try_divide(sum({weight} * {value}), {n})"
        variance = f"greatest({sum_squares}, 0) / ({n} - 1)"
    variance = f"IF({n} < 2, NULL, IF(min({value}) = max({value}), 0, {variance}))"
    agg_exprs = {"n": n, "mean": mean, "var": variance}
    return [F.expr(f"{expr} AS {name}_{suffix}") for name, expr in agg_exprs.items()]


def is_significant(p_value: str, alpha: float) -> Column:
    """Return whether a p-value is below ``alpha``. A null p-value is not significant."""
    require_fraction(alpha=alpha)
    return F.expr(f"coalesce({p_value}, 1)") < alpha


def verdict(alpha: float) -> Column:
    """Classify the treatment effect as higher, lower or none from ``p_greater`` and ``p_less``."""
    return (
        F.when(is_significant("p_greater", alpha), "higher")
        .when(is_significant("p_less", alpha), "lower")
        .otherwise("none")
        .alias("verdict")
    )
