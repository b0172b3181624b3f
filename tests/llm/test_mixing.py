import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedlens.llm import mixing
from tests.llm.corpora import documents, make_edge_case_rows

SOURCES = ["B", "a", "hot", "tiny", "void", "é", None]
DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_repeats: int
) -> dict:
    """Allocate the budget by weight, redistributing any excess over a source's cap."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            s: max_repeats * sizes[s]
            for s, share in shares.items()
            if share > max_repeats * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_nested_budgets_meet_their_targets_within_half_a_document(spark):
    rng = random.Random(0)
    sources = rng.choices(SOURCES, [20, 20, 100, 1, 1, 10, 10], k=20_000)
    rows = [
        (i, s, 0 if s == "void" else rng.randint(0, 40)) for i, s in enumerate(sources)
    ]
    sizes_df = mixing.compute_document_sizes(
        documents(spark, rows, "doc_id long, source string, n int"), F.col("n")
    )
    budgets = [0.01, 0.4, 1.5, 3.0]
    plan = mixing.plan_mix(
        sizes_df, mixing.weights_round_robin([5, 2, 1]), budgets, max_repeats=2
    )
    mixed_df = mixing.with_copy_counts(sizes_df, plan)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()

    totals = {source: sum(n for _, s, n in rows if s == source) for source in SOURCES}
    mixed_rows = mixed_df.collect()
    previous_copies = Counter()
    for budget in budgets:
        budget_rows = [row for row in mixed_rows if row.budget == budget]
        targets = reference_budget_allocation(
            totals, dict(zip(SOURCES, [5, 2, 1] * 3)), budget, 2
        )
        assert {row.source: row.target for row in budget_rows} == pytest.approx(targets)
        for source, target in targets.items():
            assert (
                abs(
                    sum(r.size * r.copies for r in budget_rows if r.source == source)
                    - target
                )
                <= 20
            )
        copies = Counter({row.doc_id: row.copies for row in budget_rows})
        assert (
            len(budget_rows) == len(rows)
            and previous_copies <= copies
            and max(copies.values()) <= 2
        )
        previous_copies = copies


def test_mix_preserves_edge_case_rows_and_is_independent_of_partitioning(spark):
    rows = [
        (*row, source)
        for row in make_edge_case_rows()
        for source in ("web", None, "unwanted")
    ]
    docs_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    weight_fn = mixing.weights_by_name({"web": 3, None: 1})
    mixed_df = mixing.mix_sources(docs_df, weight_fn, budget=1, max_repeats=2)
    assert mixed_df.columns == docs_df.columns
    expected_copies = {"web": 2, None: 1, "unwanted": 0}
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(
        row for row in rows for _ in range(expected_copies[row[2]])
    )
    short_docs_df = docs_df.where("length(text) < 5000")
    input_dfs = short_docs_df, short_docs_df.repartition(5)
    baseline_rows, repartitioned_rows = (
        mixing.mix_sources(df, weight_fn, 0.3).collect() for df in input_dfs
    )
    assert baseline_rows and Counter(baseline_rows) == Counter(repartitioned_rows)


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts_df = documents(spark, make_edge_case_rows()).select(
        mixing.word_count("text")
    )
    assert [n for (n,) in counts_df.collect()] == [0, 0, 0, 1, 3, 120, 120, 90, 180_000]


def test_empty_input_returns_empty_mix(spark):
    assert mixing.mix_sources(
        documents(spark, [], DOCUMENTS_SCHEMA), mixing.weights_round_robin([1])
    ).isEmpty()
