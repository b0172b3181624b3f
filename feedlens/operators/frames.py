"""DataFrame reshaping and join helpers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# With the narrow rows that are broadcast here, this stays under about 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000

_SALT_BUCKETS = 256


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if ``df`` is small enough, otherwise a sort-merge join.

    ``max_rows`` is a known upper bound on the row count of ``df``.
    """
    return df.hint("broadcast" if max_rows <= BROADCAST_ROW_LIMIT else "merge")


def broadcast_or_salted_join(
    df: DataFrame, small: DataFrame, on: Sequence[str], max_rows: int
) -> DataFrame:
    """Join on low-cardinality keys, such as arms, to a table with at most ``max_rows`` rows.

    If that table is too large to broadcast, the join keys are salted to avoid skew.
    """
    if max_rows <= BROADCAST_ROW_LIMIT:
        return df.join(F.broadcast(small), list(on))
    salted = df.withColumn("salt", F.pmod(F.hash("*"), F.lit(_SALT_BUCKETS)))
    replicated = small.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return salted.join(replicated.hint("merge"), [*on, "salt"]).drop("salt")


def join_null_safe(df: DataFrame, per_group: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join to a table with one row per group, treating null join keys as equal."""
    key_aliases = {name: f"group_{name}" for name in by}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    return df.join(per_group.withColumnsRenamed(key_aliases), join_condition).drop(
        *key_aliases.values()
    )


def cross_join_values(
    df: DataFrame, names: str | Sequence[str], rows: Iterable
) -> DataFrame:
    """Cross join ``df`` with a few ``rows`` of literals or expressions, as the columns ``names``.

    If ``names`` is a string, ``rows`` holds single values instead of tuples.
    """
    if isinstance(names, str):
        return cross_join_values(df, [names], [(value,) for value in rows])
    values = [F.lit(value) for row in rows for value in row]
    return df.select(
        "*", F.stack(F.lit(len(values) // len(names)), *values).alias(*names)
    )


def literal_rows(
    spark: SparkSession, names: str | Sequence[str], rows: Iterable
) -> DataFrame:
    """Build a small DataFrame of literals in the JVM, without starting Python workers."""
    return cross_join_values(spark.range(0, 1, numPartitions=1), names, rows).drop("id")


def complete(
    result: DataFrame, expected_keys: DataFrame, zeros: Sequence[str] = ()
) -> DataFrame:
    """Left join ``expected_keys`` to ``result`` and fill nulls in the ``zeros`` columns with 0."""
    completed = expected_keys.join(result, expected_keys.columns, "left")
    return completed.fillna(0, list(zeros)) if zeros else completed


def to_long(df: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Unpivot metric columns into ``(keys, metric, value)`` rows, keeping null values."""
    wide = df.selectExpr(*keys, *(f"double({name}) AS {name}" for name in metrics))
    return wide.unpivot(list(keys), None, "metric", "value")
