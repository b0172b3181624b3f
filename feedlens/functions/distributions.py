"""Tail probabilities computed with the Commons Math special functions bundled with Spark.

Spark treats ``reflect`` calls as non-deterministic, so select these as columns before
aggregating or joining on them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many degrees of freedom the incomplete beta function loses precision, while the
# normal approximation used instead is accurate to better than 1e-10.
_NORMAL_APPROX_DF = 100_000


def normal_tail(z: str) -> Column:
    """Return P(Z > z) for a standard normal Z."""
    return F.expr(_normal_tail_sql(z))


def chi_square_tail(statistic: str) -> Column:
    """Return P(X > statistic) for a chi-square X with one degree of freedom."""
    return F.expr(f"2 * {_normal_tail_sql(f'sqrt({statistic})')}")


def student_t_two_sided(t: str, df: str) -> Column:
    """Return P(|T| > |t|) for Student's T with ``df`` degrees of freedom."""
    ratio = f"pow({t}, 2) / ({df})"
    exact = _special_function_sql(
        "Beta", "regularizedBeta", f"1 / (1 + {ratio})", f"({df}) / 2", "0.5"
    )
    normal_approx = _normal_tail_sql(f"sqrt((({df}) - 0.5) * log1p({ratio}))")
    return F.expr(f"IF({df} <= {_NORMAL_APPROX_DF}, {exact}, 2 * {normal_approx})")


def log_beta(a: str, b: str) -> Column:
    """Return the natural logarithm of the beta function."""
    return F.expr(_special_function_sql("Beta", "logBeta", a, b))


def _normal_tail_sql(z: str) -> str:
    return f"{_special_function_sql('Erf', 'erfc', f'({z}) / sqrt(2)')} / 2"


def _special_function_sql(class_name: str, method: str, *args: str) -> str:
    """Build the SQL for a Commons Math call that returns null if any argument is null."""
    doubles = [f"double({arg})" for arg in args]
    call = f"reflect('org.apache.commons.math3.special.{class_name}', '{method}', {', '.join(doubles)})"
    return f"IF(isnull({' + '.join(doubles)}), NULL, double({call}))"
