"""Mix sources to target weights by hash-threshold sampling, using only DataFrame functions.

Every document has a deterministic hash. A source that must supply 1.3 times its size is included
once in full, plus one more copy of each document whose hash is below a threshold. The threshold
comes from a histogram of size by hash bucket, in which only the boundary bucket is refined.
Documents are never sorted, and because their hashes do not depend on the budget, the mix for a
smaller budget is a subset of the mix for any larger one.

Window functions run only over histograms and the per-source table, never over documents.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.arguments import require_positive
from feedlens.checkpoints import materialize
from feedlens.llm.words import WORD_PATTERN
from feedlens.operators.frames import join_null_safe, broadcast_if_small

_HASH_BITS = 60
_BUCKET_BITS = 10
_GROUP_KEYS = ["source", "budget"]

WeightFunction = Callable[[Column], Column]


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up each source in ``weights``, falling back to ``default``."""

    def get_weight(source: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(name), weight) for name, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(default))

    return get_weight


def weights_round_robin(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""

    def get_weight(source: Column) -> Column:
        index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.get(F.lit([float(weight) for weight in weights]), index % len(weights))

    return get_weight


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` (word count by default) in a single scan."""
    size = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    return materialize(docs.select("doc_id", "source", size.alias("size")))


def plan_mix(
    sizes: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute the sampling plan for each source and budget.

    ``sizes`` comes from `compute_document_sizes`, and a budget is a multiple of its total size.
    Each budget is allocated by weight. A source is capped at ``max_repeats`` times its size, and
    any shortfall is redistributed to the others. Sources with zero weight or size contribute
    nothing, and null is a regular source. Sampled sizes are within half a document of the target.

    The result has ``source``, ``budget``, ``source_size``, ``target``, the number of full
    ``passes``, and the hash ``threshold`` and ``seed`` of the partial pass.
    """
    require_positive(max_repeats=max_repeats, budgets=min(budgets, default=0))
    plan = materialize(
        _with_full_passes(_allocate_targets(sizes, weight_fn, budgets, max_repeats))
    )
    num_groups = plan.count()
    candidates = sizes.where("size > 0").select(
        "source",
        "size",
        _hash_doc_id(F.col("doc_id"), F.lit(seed)).alias("hash"),
        _explode_budgets(budgets).alias("budget"),
    )
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        plan = materialize(
            _refine_thresholds(plan, _build_hash_histogram(candidates, shift), shift)
        )
        unresolved = plan.where("missing > 0").select(*_GROUP_KEYS, "threshold")
        if unresolved.isEmpty():
            break
        on_boundary = F.shiftright("hash", shift) == F.shiftright("threshold", shift)
        joined = join_null_safe(
            candidates, broadcast_if_small(unresolved, num_groups), _GROUP_KEYS
        )
        candidates = materialize(joined.where(on_boundary).drop("threshold"))
    return plan.drop("missing").withColumn("seed", F.lit(seed))


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``budget``, ``source_size``, ``target`` and each row's number of ``copies`` in the mix.

    Returns one row per document and budget. Within a source, rows with the same ``doc_id``
    (including null) get the same copy count. Sources missing from the plan are dropped.
    """
    rows = docs.select("source", F.struct("*").alias("row"))
    joined = join_null_safe(rows, broadcast_if_small(plan, plan.count()), ["source"])
    in_partial_pass = _hash_doc_id(F.col("row.doc_id"), F.col("seed")) < F.col(
        "threshold"
    )
    copies = (F.col("passes") + in_partial_pass.cast("int")).alias("copies")
    added_cols = ("budget", "source_size", "target", "copies")
    doc_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return joined.select(*doc_cols, "budget", "source_size", "target", copies)


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus: each row of ``docs``, unchanged, repeated as `plan_mix` specifies."""
    plan = plan_mix(
        compute_document_sizes(docs), weight_fn, [budget], max_repeats, seed
    )
    with_copies = with_copy_counts(
        docs.select("doc_id", "source", F.struct("*").alias("doc")), plan
    )
    return with_copies.select(
        "doc", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("doc.*")


def _hash_doc_id(doc_id: Column, seed: Column) -> Column:
    hashed = F.xxhash64(F.lit("mix"), seed.cast("long"), doc_id.cast("long"))
    return F.shiftrightunsigned(hashed, 64 - _HASH_BITS)


def _explode_budgets(budgets: Sequence[float]) -> Column:
    return F.explode(F.lit(sorted({float(budget) for budget in budgets})))


def _allocate_targets(
    sizes: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float],
    max_repeats: int,
) -> DataFrame:
    """Allocate each budget across sources with the water-filling algorithm.

    Sources saturate in order of limit per unit of weight. Each source yields a candidate fill level
    by assuming that all earlier sources are saturated. The true level is the largest candidate.
    """
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight_fn(F.col("source")).cast("double"))
        .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        .withColumn("limit", F.expr(f"IF(weight > 0, source_size * {max_repeats}, 0)"))
        .withColumn("budget", _explode_budgets(budgets))
    )
    by_budget = Window.partitionBy("budget")
    by_saturation = by_budget.orderBy(F.try_divide("limit", "weight"), "source")
    allocated = F.sum("limit").over(by_saturation) - F.col("limit")
    level = F.try_divide(
        F.col("budget") * F.sum("source_size").over(by_budget) - allocated,
        F.sum("weight").over(by_budget)
        - F.sum("weight").over(by_saturation)
        + F.col("weight"),
    )
    target = F.least(F.col("limit"), F.max("level").over(by_budget) * F.col("weight"))
    return sources.withColumn("level", level).select(
        *_GROUP_KEYS, "source_size", target.alias("target")
    )


def _with_full_passes(targets: DataFrame) -> DataFrame:
    return targets.selectExpr(
        "*",
        "int(coalesce(floor(try_divide(target, source_size)), 0)) AS passes",
        "0L AS threshold",
    ).withColumn("missing", F.expr("target - passes * source_size"))


def _build_hash_histogram(candidates: DataFrame, shift: int) -> DataFrame:
    """Sum sizes by group and hash bucket; ``below`` is the cumulative size of lower buckets."""
    running_total = F.sum("size").over(
        Window.partitionBy(*_GROUP_KEYS).orderBy("bucket")
    )
    return (
        candidates.groupBy(*_GROUP_KEYS, F.shiftright("hash", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("size"),
            (F.min("hash") < F.max("hash")).alias("divisible"),
        )
        .withColumn("below", running_total - F.col("size"))
    )


def _refine_thresholds(plan: DataFrame, histogram: DataFrame, shift: int) -> DataFrame:
    """Advance each unresolved threshold to the bucket where cumulative size reaches ``missing``.

    A bucket with a single hash ends the search and is included if that gets closer to the target.
    """
    boundaries = join_null_safe(histogram, plan, _GROUP_KEYS).where(
        "below < missing AND missing <= below + size"
    )
    include_bucket = F.expr("NOT divisible AND 2 * (missing - below) >= size")
    refined = boundaries.withColumns(
        {
            "threshold": F.shiftleft(
                F.col("bucket") + include_bucket.cast("long"), shift
            ),
            "missing": F.expr("IF(divisible, missing - below, 0)"),
        }
    )
    return plan.where("missing <= 0").unionByName(refined.select(plan.columns))
