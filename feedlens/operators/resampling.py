"""Fixed-size sampling with replacement, and Welch tests on repeated samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.arguments import require_positive
from feedlens.checkpoints import materialize
from feedlens.functions.hashing import random_key
from feedlens.functions.measures import sum_columns
from feedlens.operators.frames import (
    join_null_safe,
    broadcast_if_small,
    cross_join_values,
)
from feedlens.operators.ranking import exclusive_running_sum, with_cumulative_offsets
from feedlens.operators.significance import welch_test

P_VALUE_BINS = 50

_NUMBERING_BUCKETS = 4096


def sample_with_replacement(
    population: DataFrame,
    by: Sequence[str],
    id_columns: Sequence[str],
    *,
    sizes: Sequence[int],
    replicates: int,
    seed: int,
) -> DataFrame:
    """Sample ``sample_size`` rows per group, size and ``replicate``, numbered by ``draw``.

    Sampling probability is proportional to ``weight``. Rows of a group with equal ``id_columns``
    must be interchangeable. ``population`` is read more than once, so materialize it first.

    Each row covers an interval of its group's cumulative weight range, and each draw hashes to a
    position in that range. To turn this range join into an equi-join, the range is split into
    buckets about half as wide as the mean weight, and each row is exploded to those it overlaps.
    """
    require_positive(sample_size=min(sizes), replicates=replicates)
    weight_ranges = materialize(_build_weight_ranges(population, by))
    group_count, row_count, bucket_count = weight_ranges.agg(
        F.count("*"), *sum_columns("members", "strips")
    ).first()
    entries = _assign_range_buckets(
        population, by, id_columns, broadcast_if_small(weight_ranges, group_count)
    )
    draws = _positions(weight_ranges, by, sizes, replicates, seed)
    entry_count = row_count + bucket_count
    draw_count = group_count * replicates * sum(sizes)
    if entry_count <= draw_count:
        entries = broadcast_if_small(entries, entry_count)
    else:
        draws = broadcast_if_small(draws, draw_count)
    return (
        draws.join(entries, "strip")
        .where("position >= offset AND position < offset + weight")
        .drop("strip", "position", "offset", "weight")
    )


def _build_weight_ranges(population: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's weight range and allocate bucket ids that are unique across groups.

    Ids are contiguous within a partition. Usually one partition holds all groups, so Spark can
    look buckets up in a dense array, which is several times faster than hashing.
    """
    partition_start = F.expr("shiftleft(bigint(partition_id), 44)")
    return (
        population.groupBy(*by)
        .agg(F.expr("sum(weight) AS length"), F.expr("count(*) AS members"))
        .selectExpr("*", "greatest(length div (2 * members), 1) AS strip_length")
        .selectExpr("*", "(length - 1) div strip_length + 1 AS strips")
        .withColumn("partition_id", F.spark_partition_id())
        .withColumn(
            "first_strip",
            partition_start + exclusive_running_sum("strips", ["partition_id"], by),
        )
    )


def _assign_range_buckets(
    population: DataFrame,
    by: Sequence[str],
    id_columns: Sequence[str],
    weight_ranges: DataFrame,
) -> DataFrame:
    hash_bucket = F.pmod(F.xxhash64(*id_columns), _NUMBERING_BUCKETS)
    overlapping_buckets = f"sequence({_range_bucket_expr('offset')}, {_range_bucket_expr('offset + weight - 1')})"
    return join_null_safe(
        with_cumulative_offsets(population, by, hash_bucket, id_columns),
        weight_ranges,
        by,
    ).selectExpr(
        *population.drop(*by).columns,
        "offset",
        f"explode({overlapping_buckets}) AS strip",
    )


def _positions(
    weight_ranges: DataFrame,
    by: Sequence[str],
    sizes: Sequence[int],
    replicates: int,
    seed: int,
) -> DataFrame:
    sample_columns = [*by, "sample_size", "replicate"]
    # The input is small before the explode, so repartition explicitly to use every core.
    parallelism = weight_ranges.sparkSession.sparkContext.defaultParallelism
    return (
        cross_join_values(weight_ranges, "sample_size", sizes)
        .selectExpr("*", f"explode(sequence(0L, {replicates - 1:d})) AS replicate")
        .withColumn("sample_key", random_key(seed, *sample_columns))
        .repartition(parallelism, "replicate")
        .selectExpr("*", "explode(sequence(0, sample_size - 1)) AS draw")
        .selectExpr("*", "pmod(xxhash64(sample_key, draw), length) AS position")
        .selectExpr(
            *sample_columns,
            "draw",
            "position",
            f"{_range_bucket_expr('position')} AS strip",
        )
    )


def _range_bucket_expr(position: str) -> str:
    return f"first_strip + ({position}) div strip_length"


def run_resampled_tests(
    samples: DataFrame,
    by: Sequence[str],
    *,
    sizes: Sequence[int],
    replicates: int,
    seed: int,
) -> DataFrame:
    """Run `welch_test` on resampled values per comparison, ``sample_size`` and ``replicate``.

    ``samples`` must be weighted, materialized and free of null values. Comparisons missing a
    control or treatment group produce no rows.
    """
    resampled = sample_with_replacement(
        samples.select(*by, "treated", "value", "weight"),
        [*by, "treated"],
        ["value"],
        sizes=sizes,
        replicates=replicates,
        seed=seed,
    )
    tests = welch_test(resampled, [*by, "sample_size", "replicate"])
    return tests.where("n_control > 0 AND n_treatment > 0")


def p_value_histogram(
    tests: DataFrame, by: Sequence[str], bins: int = P_VALUE_BINS
) -> DataFrame:
    """Count the ``tests`` in each equal-width ``bin`` of ``p_value``, including empty bins.

    A null p-value is treated as 1.
    """
    bin_expr = f"int(least(floor({bins:d} * coalesce(p_value, 1)), {bins - 1})) AS bin"
    return (
        tests.groupBy(*by, F.expr(bin_expr))
        .count()
        .groupBy(*by)
        .agg(F.expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .selectExpr(*by, "bin", "coalesce(try_element_at(counts, bin), 0) AS tests")
    )
