import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from feedlens.llm import golay
from feedlens.llm.components import connected_components
from feedlens.llm.simhash import (
    drop_near_duplicates,
    generate_blocking_keys,
    group_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.llm.graphs import find_connected_components


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_groups(
    fingerprints: dict[int, int], max_distance: int = 3
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def generate_bit_flip_masks(num_bits: int, max_flips: int) -> np.ndarray:
    flips = [
        positions
        for count in range(max_flips + 1)
        for positions in combinations(range(num_bits), count)
    ]
    return np.array(
        [sum(1 << bit for bit in positions) for positions in flips], np.uint64
    ).view(np.int64)


def test_golay_code_corrects_up_to_three_bit_errors():
    assert set(golay.indices_within_two(generate_bit_flip_masks(23, 3))[:, 0]) == {0}
    assert set(
        golay.indices_within_two(generate_bit_flip_masks(23, 3) ^ 2**23 - 1)[:, 0]
    ) == {4095}


def test_fingerprints_within_hamming_distance_three_share_a_blocking_key():
    for fingerprint in [0, -1, *np.random.default_rng(0).integers(-(2**63), 2**63, 8)]:
        keys, offsets = generate_blocking_keys(
            fingerprint ^ generate_bit_flip_masks(64, 3)
        )
        assert np.logical_or.reduceat(
            np.isin(keys, keys[: offsets[1]]), offsets[:-1]
        ).all()


def test_unrelated_fingerprints_rarely_share_a_blocking_key():
    keys, _ = generate_blocking_keys(
        np.random.default_rng(0).integers(-(2**63), 2**63, 10_000)
    )
    assert len(keys) - len(np.unique(keys)) < 50


@pytest.mark.parametrize("distance", [1, 3])
def test_groups_match_reference_with_skewed_keys_and_long_chains(spark, distance):
    rng = np.random.default_rng(distance)
    masks = generate_bit_flip_masks(64, 3)
    dense_cluster = (
        0x1234_5678_9ABC_DEF0
        ^ rng.choice(masks[:2081], 250)
        ^ rng.choice(masks[:65], 250)
    )
    chain = np.bitwise_xor.accumulate(rng.choice(masks, 200))
    fingerprints = [*dense_cluster.tolist(), *chain.tolist(), *[-7] * 200]
    rows = list(zip(rng.permutation(len(fingerprints)).tolist(), fingerprints))
    fingerprints_df = documents(spark, rows, "doc_id long, fingerprint long")
    actual = group_fingerprints(fingerprints_df, distance, slice_size=16).collect()
    assert {row.doc_id: row.component_id for row in actual} == reference_simhash_groups(
        dict(rows), distance
    )


def test_connected_components_are_merged_across_tasks(spark):
    nodes = random.Random(0).sample(range(300), 300)
    edges = [*zip(nodes[:39], nodes[1:40]), *((nodes[40], leaf) for leaf in nodes[40:])]
    edges_df = spark.createDataFrame(edges, "node long, root long").repartition(4)
    expected = [
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert sorted(
        connected_components(edges_df, links_per_task=80).collect()
    ) == sorted(expected)


def test_groups_match_reference_for_edge_cases_and_near_duplicates(spark):
    original = generate_text(1, 3000)
    rows = [
        (5, original),
        (3, original + " more"),
        (8, original.replace("k", "K")),
        *make_edge_case_rows(),
    ]
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    expected = {doc_id: reference_simhash(text) for doc_id, text in rows}
    assert len(actual) == len(rows)
    assert {row.doc_id: row.fingerprint % 2**64 for row in actual} == expected
    del expected[None]
    groups = {row.doc_id: row.component_id for row in actual}
    assert groups == reference_simhash_groups(expected) | {None: None}
    assert groups[5] == groups[8] == 3 and groups[902] == 900


def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(spark):
    docs_df = documents(
        spark, [(2, "a b c"), (1, "A b  c"), (1, "A b  c"), (7, None), (None, "z")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        deduplicated_df.select("doc_id", "text", "component_id").collect()
    ) == [
        (1, "A b  c", "x"),
        (7, None, "x"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_max_distance_beyond_blocking_key_guarantee(spark):
    with pytest.raises(ValueError, match="max_distance"):
        near_duplicate_groups(documents(spark, []), max_distance=4)
