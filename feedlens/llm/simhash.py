"""Near-duplicate detection with 64-bit SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint is split into three segments. If two fingerprints are within Hamming distance 3, then
either no segment differs in more than one bit, or one segment is equal and the next differs in at
most two bits. Each case has its own blocking keys of 33 to 36 bits, built from codeword indices
(see `golay`), so near-duplicate fingerprints always share a key and unrelated ones rarely do.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.arguments import require_positive
from feedlens.llm import golay
from feedlens.llm.arrays import Texts, lengths_to_offsets, to_lists
from feedlens.llm.components import connected_components, union_sets
from feedlens.llm.execution import map_texts, checkpoint_and_clean_shuffles

MAX_DISTANCE = 3

_SHINGLE_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_FINGERPRINTS_PER_TASK = 40_000
# (Bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's fingerprint by bitwise majority vote over its shingles' XXH64 hashes.

    The text is split on ASCII whitespace and A-Z is lowercased. A text with too few words forms a
    single shingle. A null or empty text has fingerprint 0, and a tied vote gives a 0 bit.
    """
    require_positive(shingle_words=shingle_words)

    def compute_fingerprints(texts: Texts) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return map_texts(compute_fingerprints, "long", text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return the ``doc_id``, `simhash` ``fingerprint`` and ``component_id`` of each row.

    See `group_fingerprints` for how groups are formed.
    """
    fingerprints = docs.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the `near_duplicate_groups`.

    Identical rows are deduplicated, and rows with a null id are dropped.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.where("doc_id = component_id").select("doc_id")
    return (
        docs.join(canonical_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .to(docs.schema)
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, slice_size: int = 256
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Edges connect fingerprints within Hamming distance ``max_distance``. Fingerprints are
    deduplicated before the search. Those that share a blocking key are split into slices of about
    ``slice_size`` and all pairs of slices are compared, so no edges are lost on hot keys.

    Duplicate rows get the same result. A row with a null id adds no edges; it gets the component of
    the documents with the same fingerprint, or null if there are none.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, not {max_distance}"
        )
    require_positive(slice_size=slice_size)
    fingerprints = checkpoint_and_clean_shuffles(
        fingerprints.select(F.col("doc_id").cast("long"), "fingerprint")
    )
    # Spark would size partitions by these narrow rows, not by the keys that each one explodes into.
    num_partitions = math.ceil(max(1, fingerprints.count()) / _FINGERPRINTS_PER_TASK)
    nodes = (
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).dropna()
    )
    nodes = checkpoint_and_clean_shuffles(nodes.repartition(num_partitions))
    edges = _build_candidate_tiles(nodes, slice_size).mapInArrow(
        lambda batches: _verify_candidates(batches, max_distance),
        "node long, root long",
    )
    components = nodes.join(connected_components(edges), "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    return fingerprints.join(components, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def generate_blocking_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened blocking keys, about 47 per fingerprint, and their list offsets."""
    segments = [fingerprints >> shift & (1 << width) - 1 for shift, width in _SEGMENTS]
    fuzzy_keys = np.zeros((len(fingerprints), 1), np.int64)
    segment_keys = []
    for segment_id, (segment, next_segment) in enumerate(
        zip(segments, np.roll(segments, -1, 0)), 1
    ):
        fuzzy_keys = _append_indices(fuzzy_keys, golay.indices_within_one(segment))
        exact_prefix = (segment_id << 32 | segment)[:, None]
        segment_keys.append(
            _append_indices(exact_prefix, golay.indices_within_two(next_segment))
        )
    keys = np.hstack([fuzzy_keys, *segment_keys])
    return keys[keys >= 0], lengths_to_offsets((keys >= 0).sum(axis=1))


def _append_indices(keys: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Bit-pack every (key, index) pair in each row. The result is negative if either is unused."""
    combined = keys[:, :, None] << golay.INDEX_BITS | indices[:, None, :]
    return combined.reshape(len(keys), keys.shape[1] * indices.shape[1])


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    num_shingles = len(words) - shingle_size + 1 if words else 0
    votes = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        columns = (
            words[start + i : start + i + _SHINGLES_PER_BATCH]
            for i in range(shingle_size)
        )
        shingles = map(b" ".join, zip(*columns))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > num_shingles, bitorder="little"), "little", signed=True
    )


def _build_candidate_tiles(nodes: DataFrame, slice_size: int) -> DataFrame:
    """Build ``members`` lists so that any two fingerprints sharing a key appear together in one."""

    @F.arrow_udf("array<long>")
    def blocking_keys_udf(fingerprints: pa.Array) -> pa.Array:
        return to_lists(*generate_blocking_keys(fingerprints.to_numpy()))

    keyed_nodes = nodes.select(
        "*", F.explode(blocking_keys_udf("fingerprint")).alias("key")
    )
    shared_keys = checkpoint_and_clean_shuffles(
        keyed_nodes.groupBy("key")
        .count()
        .where("count > 1")
        .select("key", F.ceil(F.col("count") / slice_size).alias("slices"))
    )
    return (
        keyed_nodes.join(shared_keys, "key")
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "slices"))
        .withColumn("other", F.explode(F.expr("sequence(0, slices - 1)")))
        .groupBy("key", F.least("own", "other"), F.greatest("own", "other"))
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
        .select("members")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each tile, and emit just enough edges to connect the near-duplicates."""
    for batch in batches:
        tile_sizes = batch["members"].value_lengths().to_numpy()
        ids, fingerprints = (
            field.to_numpy() for field in batch["members"].flatten().flatten()
        )
        nodes, node_indices = np.unique(ids, return_inverse=True)
        roots = np.arange(len(nodes))
        tile_ends = np.repeat(lengths_to_offsets(tile_sizes)[1:], tile_sizes)
        left = np.arange(len(ids))
        for offset in range(1, tile_sizes.max(initial=0)):
            left = left[left + offset < tile_ends[left]]
            differing_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            matches = left[np.bitwise_count(differing_bits) <= max_distance]
            union_sets(roots, node_indices[matches], node_indices[matches + offset])
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
