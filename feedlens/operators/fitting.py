"""Maximum-likelihood estimation by hill climbing, evaluated in Spark over the full dataset."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.checkpoints import materialize
from feedlens.operators.frames import broadcast_or_salted_join


def hill_climb(
    trials: DataFrame,
    initial_candidates: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    generate_neighbours: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Maximize log-likelihood per ``exp_group`` until no relative gain exceeds ``tolerance``.

    A candidate is a row of parameters with the previous best log-likelihood in ``to_beat``. Each
    iteration makes one pass over the trials: ``evaluate`` receives them joined to all candidates
    for their arm, and returns one row per candidate with its ``log_likelihood``.
    ``generate_neighbours`` must return at least one candidate no worse than the current best.
    """
    candidates = initial_candidates
    while True:
        candidates = materialize(candidates)
        scores = evaluate(
            broadcast_or_salted_join(
                trials, candidates, ["exp_group"], candidates.count()
            )
        )
        best_agg = F.max(
            F.struct("log_likelihood", *scores.drop("log_likelihood").columns)
        )
        best = materialize(
            scores.groupBy("exp_group").agg(best_agg.alias("best")).select("best.*")
        )
        if best.where(
            f"log_likelihood - to_beat > {tolerance} * abs(log_likelihood)"
        ).isEmpty():
            return best
        candidates = generate_neighbours(
            best.withColumn("to_beat", F.col("log_likelihood"))
        )


def clamp(value: str, lower_bound: float, upper_bound: float) -> Column:
    """Clamp the SQL expression ``value`` to ``[lower_bound, upper_bound]``."""
    return F.expr(
        f"least(greatest({value}, double({lower_bound})), double({upper_bound}))"
    )
