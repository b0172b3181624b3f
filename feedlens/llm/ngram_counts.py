"""Compute corpus-wide counts of the n-grams ending at each token.

One row per n-gram would shuffle many times the corpus size, so this join uses packed arrays.
Documents are grouped into chunks of about a million tokens. Each chunk sends its distinct n-grams
and their counts to shards partitioned by hash range. Each shard sums the counts and returns the
totals to every chunk in request order. An n-gram is sent once per chunk regardless of its
frequency, and nothing is pruned or broadcast. N-grams are identified by a 62-bit hash.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.arrays import Texts, lengths_to_offsets, is_run_start
from feedlens.llm.execution import (
    checkpoint_and_clean_shuffles,
    use_small_batches,
    to_utf8_bytes,
)
from feedlens.llm.packing import (
    encode_varints,
    encode_delta_varints,
    decode_varints,
    decode_delta_varints,
)
from feedlens.llm.words import WHITESPACE_DELIMITED, Words, extend_ngram_hashes

# Document roles. RETAINED and DELETED form the training set; DELETED is held out against RETAINED.
RETAINED, DELETED, UNSEEN = range(3)

_START = np.uint64(0x5354415254)
_END = np.uint64(0x454E44)
_CHUNK_SCHEMA = "chunk long, role long, doc_ids array<long>, lengths array<long>, words binary, tokens binary"
_RESPONSE_SCHEMA = (
    "shard int, chunk long, training binary, retained binary, new_words long"
)


@dataclass(frozen=True)
class CorpusTotals:
    """The number of documents and tokens that a set of counts was computed from."""

    documents: int
    tokens: int


@dataclass(frozen=True)
class CountedChunk:
    """A chunk of documents and their ``lengths``; ``counts[n - 1]`` has each token's n-gram count."""

    doc_ids: pa.Array
    lengths: np.ndarray
    counts: np.ndarray


class NgramCounts:
    """Counts of all n-grams up to ``order``, prepared for per-token lookup.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. N-grams that
    extend past the start of a document are padded with start tokens.
    """

    def __init__(
        self, docs: DataFrame, role: Column, order: int, chunk_tokens: int, waves: int
    ) -> None:
        spark = docs.sparkSession
        use_small_batches(spark)
        self.order = order
        texts = docs.select(F.col("doc_id").cast("long"), to_utf8_bytes("text"), role)
        self._chunks = checkpoint_and_clean_shuffles(
            texts.toDF("doc_id", "text", "role").mapInArrow(
                lambda batches: _to_chunks(batches, chunk_tokens), _CHUNK_SCHEMA
            )
        )
        lengths = self._chunks.select(
            "chunk", "role", F.explode("lengths").alias("length")
        )
        role_stats = lengths.groupBy("role").agg(
            F.max("chunk"), F.count("*"), F.sum("length")
        )
        sizes = np.zeros((3, 2), np.int64)
        self._splits = 1
        for role_id, max_chunk_id, *size in role_stats.collect():
            sizes[role_id], self._splits = size, max(
                self._splits, (max_chunk_id >> 32) + 1
            )
        self.retained = CorpusTotals(*sizes[RETAINED].tolist())
        self.training = CorpusTotals(*(sizes[RETAINED] + sizes[DELETED]).tolist())

        num_tasks = max(self._splits, spark.sparkContext.defaultParallelism)
        num_shards = num_tasks * max(
            1, math.ceil(sizes[:, 1].sum() / chunk_tokens / waves / num_tasks)
        )
        responses = [
            self._wave(wave, waves, num_shards, num_tasks) for wave in range(waves)
        ]
        self._answers = reduce(DataFrame.union, responses)
        self.vocabulary = self._answers.agg(F.sum("new_words")).first()[0] or 0

    def _wave(
        self, wave: int, waves: int, num_shards: int, num_tasks: int
    ) -> DataFrame:
        """Compute responses for one wave of ``num_shards`` shards, then free the request shuffle."""
        order = self.order
        shard_range = range(wave * num_shards, (wave + 1) * num_shards)
        # Keep the width even so shard-relative hashes preserve the parity bit that marks unigrams.
        shard_width = 2 * (2**62 // (waves * num_shards) + 1)
        requests = self._chunks.mapInArrow(
            lambda batches: _build_shard_requests(
                batches, order, shard_range, shard_width
            ),
            "shard int, chunk long, role long, grams binary, counts binary",
        )
        by_shard = requests.repartitionById(num_tasks, "shard").groupBy("shard")
        return checkpoint_and_clean_shuffles(
            by_shard.applyInArrow(_aggregate_shard_counts, _RESPONSE_SCHEMA)
        )

    def map_all(
        self, func: Callable[[CountedChunk], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every chunk, using counts from the full training set."""
        return self._map(self._chunks, "training", func, schema)

    def map_deleted(
        self, func: Callable[[CountedChunk], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the deleted (held-out) chunks, using counts from the retained set."""
        return self._map(
            self._chunks.where(F.col("role") == DELETED), "retained", func, schema
        )

    def _map(
        self, chunks: DataFrame, counts_col: str, func: Callable, schema: str
    ) -> DataFrame:
        order = self.order

        def apply_with_counts(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("shard")
            lengths, ngrams = _hash_ngrams(rows.slice(0, 1), order)
            totals, _ = decode_varints(rows[counts_col][1:])
            _, inverse = np.unique(ngrams, return_inverse=True)
            counts = totals.view(np.int64)[inverse].reshape(ngrams.shape)
            return func(CountedChunk(rows["doc_ids"][0].values, lengths, counts))

        # Chunk sizes vary, so repartition by original input split to keep tasks balanced.
        responses = self._answers.select("chunk", "shard", counts_col).dropna()
        return (
            chunks.withColumn("shard", F.lit(-1))
            .unionByName(responses, allowMissingColumns=True)
            .withColumn("split", F.shiftright("chunk", 32).cast("int"))
            .repartitionById(self._splits, "split")
            .groupBy("split", "chunk")
            .applyInArrow(apply_with_counts, schema)
        )


def _to_chunks(
    batches: Iterator[pa.RecordBatch], chunk_tokens: int
) -> Iterator[pa.RecordBatch]:
    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, (role, parts) in enumerate(
        _tokenize_into_chunks(batches, chunk_tokens), first_chunk_id
    ):
        doc_ids, lengths, tokens = zip(*parts)
        words, _, inverse, counts = np.unique_all(np.concatenate(tokens))
        # Give frequent words small ids, which encode as single-byte varints.
        by_count = np.argsort(-counts)
        doc_ids = pa.concat_arrays(doc_ids)
        yield pa.record_batch(
            {
                "chunk": [chunk_id],
                "role": [role],
                "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                "lengths": [np.concatenate(lengths)],
                "words": encode_varints(words[by_count]),
                "tokens": encode_varints(np.argsort(by_count)[inverse]),
            }
        )


def _tokenize_into_chunks(
    batches: Iterator[pa.RecordBatch], chunk_tokens: int
) -> Iterator[tuple[int, list]]:
    """Tokenize and buffer documents by role, flushing each buffer when it fills a chunk."""
    buffers: dict[int, list] = {}
    for batch in batches:
        roles = batch["role"].to_numpy()
        for role in np.unique(roles).tolist():
            docs = batch.filter(roles == role)
            words = Words.of(Texts.of(docs["text"]), WHITESPACE_DELIMITED)
            tokens = np.insert(words.hashes(), words.offsets[1:], _END)
            parts = buffers.setdefault(role, [])
            parts.append((docs["doc_id"], np.diff(words.offsets) + 1, tokens))
            if sum(len(tokens) for *_, tokens in parts) >= chunk_tokens:
                yield role, buffers.pop(role)
    yield from buffers.items()


def _hash_ngrams(
    chunk: pa.RecordBatch | pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's document lengths and n-gram hashes by order. Only unigram hashes are odd."""
    lengths = chunk["lengths"][0].values.to_numpy()
    tokens = decode_varints(chunk["words"])[0][decode_varints(chunk["tokens"])[0]]
    ngrams = np.empty((order, len(tokens)), np.uint64)
    ngrams[0] = tokens >> 1 | 1
    for lower_order, higher_order in zip(ngrams, ngrams[1:]):
        contexts = np.roll(lower_order, 1)
        contexts[lengths_to_offsets(lengths)[:-1]] = _START
        higher_order[:] = extend_ngram_hashes(contexts, lower_order) >> 2 << 1
    return lengths, ngrams


def _build_shard_requests(
    batches: Iterator[pa.RecordBatch], order: int, shard_range: range, shard_width: int
) -> Iterator[pa.RecordBatch]:
    """Split each chunk's sorted, distinct n-grams into one request per shard in ``shard_range``."""
    for batch in batches:
        for row in range(len(batch)):
            _, ngrams = _hash_ngrams(batch.slice(row, 1), order)
            ngrams = ngrams[
                (ngrams >= shard_range.start * shard_width)
                & (ngrams < shard_range.stop * shard_width)
            ]
            ngrams, counts = np.unique(ngrams, return_counts=True)
            shard_ids, relative_hashes = np.divmod(ngrams, np.uint64(shard_width))
            starts = np.flatnonzero(is_run_start(shard_ids))
            offsets = np.append(starts, len(ngrams))
            yield pa.record_batch(
                {
                    "shard": shard_ids[starts].astype(np.int32),
                    "chunk": pa.repeat(batch["chunk"][row], len(starts)),
                    "role": pa.repeat(batch["role"][row], len(starts)),
                    "grams": encode_delta_varints(relative_hashes, offsets),
                    "counts": encode_varints(counts, offsets),
                }
            )


def _aggregate_shard_counts(questions: pa.Table) -> pa.Table:
    """Sum one shard's counts. The first response row also holds its training vocabulary size."""
    counts, offsets = decode_varints(questions["counts"])
    ngrams, inverse = np.unique(
        decode_delta_varints(questions["grams"])[0], return_inverse=True
    )
    roles = questions["role"].to_numpy()
    retained, training = (
        np.bincount(inverse, counts * np.repeat(role_mask, np.diff(offsets)))
        for role_mask in (roles == RETAINED, roles != UNSEEN)
    )
    vocab_sizes = np.zeros(len(questions), np.int64)
    vocab_sizes[0] = np.count_nonzero(training[ngrams % 2 == 1])
    return pa.table(
        {
            "shard": questions["shard"],
            "chunk": questions["chunk"],
            "training": encode_varints(training[inverse], offsets),
            "retained": pc.if_else(
                roles == DELETED, encode_varints(retained[inverse], offsets), None
            ),
            "new_words": vocab_sizes,
        }
    )
