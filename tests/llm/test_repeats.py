import random
import re
from collections import Counter

import pytest

from feedlens.llm.repeats import find_repeats, remove_repeats, verify_repeat_candidates
from feedlens.llm.suffix_index import SuffixIndex
from tests.llm.corpora import documents, make_edge_case_rows, generate_text

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def extract_substrings(text: bytes, length: int) -> list[bytes]:
    return [text[offset : offset + length] for offset in range(len(text) - length + 1)]


def reference_substring_dedup(rows, length: int) -> list[tuple]:
    """Return each row's ID, removed spans and retained bytes by brute-force substring counting."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(substring)
        for text in texts
        for substring in extract_substrings(text, length)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for offset, substring in enumerate(extract_substrings(text, length)):
            if counts[hash(substring)] > 1:
                duplicate_mask[offset : offset + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    b
                    for b, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def collect_dedup_results(df) -> list[tuple]:
    return [
        (r.doc.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in df.collect()
    ]


def generate_overlapping_texts(count: int, length: int) -> list[tuple[int, str]]:
    """Generate texts with excerpts of a shared source, sized both below and above ``length``."""
    rng = random.Random(length)
    source = generate_text(0, 12 * length)

    def sample_excerpt() -> str:
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(length // 2, 2 * length)]

    return [
        (
            i,
            sample_excerpt()
            + generate_text(i + 1, rng.randrange(40))
            + sample_excerpt(),
        )
        for i in range(count)
    ]


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set(ARROW_BATCH_SIZE_KEY, "23")
    yield
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)


def test_repeats_match_reference_at_default_min_length(spark, tiny_batches):
    exact_text, short_text = (
        generate_text(seed, 200).encode("ascii", "ignore").decode()
        for seed in (-1, -2000)
    )
    edge_cases = [
        *(f"{delimiter}{exact_text[:400]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{short_text[:399]}{delimiter}" for delimiter in "<>"),
        "a" * 400,
        "b" * 401,
        "ab " * 3000,
        "c" * 300_000,
        *(
            f"{generate_text(n, 70)}{'ha ' * n}{generate_text(n % 2, 40)}"
            for n in (134, 270, 283, 284, 285, 600)
        ),
        generate_text(5000, 90) * 2,
        *(
            f"{generate_text(i, i % 9)} {generate_text(6000, 80)} {generate_text(-i, 3)}"
            for i in range(7000, 7060)
        ),
    ]
    duplicate_id_rows = [(800, generate_text(7, 100)), (800, generate_text(8000, 100))]
    rows = [
        *generate_overlapping_texts(60, 400),
        *enumerate(edge_cases, 100),
        *duplicate_id_rows,
        *make_edge_case_rows(),
    ]
    actual = collect_dedup_results(find_repeats(documents(spark, rows)))
    assert Counter(actual) == Counter(reference_substring_dedup(rows, 400))
    spans_by_id = {doc_id: removed for doc_id, removed, _ in actual}
    assert [spans_by_id[i] for i in (100, 102, 104, 105)] == [
        ((1, 401),),
        (),
        (),
        ((0, 401),),
    ]


def test_short_repeats_match_reference_on_binary_alphabet(spark):
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices("a\x00", k=rng.randrange(120)))) for i in range(150)
    ]
    rows += [
        (200 + n, rows[n][1][:20] + "a\x00a"[: n % 3 + 1] * n + "\x00")
        for n in range(60)
    ]
    repeats_df = find_repeats(documents(spark, rows), min_length=17, batches=1)
    assert Counter(collect_dedup_results(repeats_df)) == Counter(
        reference_substring_dedup(rows, 17)
    )


def test_index_merges_equal_sized_levels_and_persists_across_instances(spark, out):
    rows = generate_overlapping_texts(48, 60)
    shared_text = generate_text(99, 30)
    rows[0], rows[1], rows[47] = (
        (0, shared_text),
        (1, f"{shared_text} and on"),
        (47, f"{shared_text} and on"),
    )
    level_sizes = []
    for start, end, batches in [(0, 32, 2), (32, 40, 1), (40, 48, 1)]:
        index = SuffixIndex(spark, out, min_length=60, shards=2)
        candidates_df = index.add(documents(spark, rows[start:end]), batches)
        level_sizes.append([level.batches for level in index.levels])
    assert level_sizes == [[2], [2, 1], [4]]
    actual = collect_dedup_results(
        verify_repeat_candidates(documents(spark, rows), candidates_df, 60)
    )
    assert sorted(actual)[40:] == reference_substring_dedup(rows, 60)[40:]
    with pytest.raises(ValueError, match="another min_length"):
        SuffixIndex(spark, out, min_length=400)


def test_merge_scans_do_not_shuffle(spark, out):
    candidates_df = SuffixIndex(spark, out, 60, shards=2).add(
        documents(spark, generate_overlapping_texts(20, 60)), batches=3
    )
    plan = candidates_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_remove_repeats_respects_utf8_boundaries_and_preserves_other_data(spark):
    passage = "a passage that two texts have in common"
    texts = [
        f"1é{passage}語1",
        f"2ũ{passage}誰2",
        "z" * 50,
        "a text of its own",
        "",
        None,
    ]
    rows = [(i, text, -1) for i, text in enumerate(texts)]
    docs_df = documents(spark, rows, "doc_id long, text string, n_chars long")
    deduplicated_df = remove_repeats(docs_df, min_length=30, batches=1)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(
        deduplicated_df.select("doc_id", "text", "n_chars", "kept").collect()
    ) == [(*row, "x") for row in [(0, "11", 2), (1, "22", 2), *rows[3:]]]


def test_empty_input_returns_no_repeats(spark):
    assert find_repeats(documents(spark, []), batches=2).collect() == []
