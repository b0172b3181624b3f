"""Exact substring deduplication: remove all long repeated passages using a `SuffixIndex`.

The index returns candidate suffixes that share a prefix. The text is read again only for these
candidates, to verify exactly which of the substrings they represent are repeated.

Substrings are grouped into blocks of up to 64 consecutive start offsets, counted back from the
suffix. All substrings in a block contain the same core, which is shuffled as a 128-bit digest, and
differ in how many bytes they include before and after it. Blocks are sorted by core and right
context, and again by core and reversed left context. Two substrings are equal if they fall in the
same run of sufficiently long common prefixes in both sort orders.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.arrays import (
    Texts,
    lengths_to_offsets,
    concat_ranges,
    rows_as_strings,
    rows_to_binary,
    is_run_start,
    to_lists,
)
from feedlens.llm.execution import (
    scratch_folder,
    checkpoint_and_clean_shuffles,
    to_utf8_bytes,
)
from feedlens.llm.suffix_index import SuffixIndex, document_key
from feedlens.llm.words import WHITESPACE_DELIMITED, Words

_DOCUMENT_KEY_COLUMNS = ["doc_id", "checksum"]
_DIGEST_BYTES = 16
_MAX_MARGIN = 63


@dataclass(frozen=True)
class RepeatTolerance:
    """Limits for keeping a maximal repeated span: within both ``max_words`` and ``max_bytes``."""

    max_words: int
    max_bytes: int

    def allows(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a mask of the spans within the limits. Partially covered words count as words."""
        words = Words.of(texts, WHITESPACE_DELIMITED)
        words_before = np.searchsorted(
            words.starts + words.lengths, starts, side="right"
        )
        word_counts = np.searchsorted(words.starts, ends) - words_before
        return (word_counts <= self.max_words) & (ends - starts <= self.max_bytes)


def find_repeats(docs: DataFrame, min_length: int = 400, batches: int = 4) -> DataFrame:
    """Find all bytes covered by a substring of ``min_length`` bytes that occurs more than once.

    All occurrences count, including overlapping ones and those within a single text. Substrings
    never cross text boundaries. The corpus is indexed in the checkpoint folder in ``batches``
    batches, which does not affect the result. See `verify_repeat_candidates` for the output schema.

    Null, empty and short texts have no repeats. Duplicate rows count as repeats of each other, and
    rows are compared by text even if their ids are null or equal.
    """
    return verify_repeat_candidates(
        docs, _find_candidate_suffixes(docs, min_length, batches), min_length
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    batches: int = 4,
    tolerance: RepeatTolerance | None = None,
) -> DataFrame:
    """Remove the spans found by `find_repeats` from ``text``, and update ``n_chars`` if present.

    A character is removed if any of its bytes is. Documents left empty by the removal are dropped,
    and those with no repeat exceeding ``tolerance`` are returned unchanged.
    """
    candidates = _find_candidate_suffixes(docs, min_length, batches)
    repeats = verify_repeat_candidates(
        docs, candidates, min_length, whole_characters=True, tolerance=tolerance
    )
    is_modified = F.size("removed") > 0
    text = F.col("kept").cast("string")
    updates = {"text": text, "n_chars": F.length(text)}
    columns = {name: F.col("doc")[name] for name in docs.columns}
    for name in updates.keys() & columns.keys():
        columns[name] = F.when(is_modified, updates[name]).otherwise(columns[name])
    remaining = repeats.where(~is_modified | (F.length("kept") > 0))
    return remaining.select(*(column.alias(name) for name, column in columns.items()))


def verify_repeat_candidates(
    docs: DataFrame,
    suffixes: DataFrame,
    min_length: int,
    whole_characters: bool = False,
    tolerance: RepeatTolerance | None = None,
) -> DataFrame:
    """Find the exact repeats among the candidate ``suffixes`` returned by `SuffixIndex.add`.

    ``docs`` must also include the documents from earlier batches. Each document is returned as the
    struct ``doc``, with the ``start`` and ``end`` of every maximal ``removed`` span and the
    remaining bytes in ``kept``. A span can start or end inside a multi-byte character unless
    ``whole_characters`` is set, which expands it to character boundaries.
    """
    periodic_spans = suffixes.where("periodic > 0").selectExpr(
        *_DOCUMENT_KEY_COLUMNS, "offset", "offset + periodic"
    )
    spans = (
        _find_repeated_spans(docs, suffixes, min_length)
        .union(periodic_spans)
        .groupBy(_DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )

    @F.arrow_udf("struct<removed: array<struct<start: int, end: int>>, kept: binary>")
    def remove_spans_udf(text_array: pa.Array, span_lists: pa.Array) -> pa.Array:
        return _remove_spans(
            Texts.of(text_array), span_lists, whole_characters, tolerance
        )

    keyed_docs = docs.select(*document_key(), F.struct("*").alias("doc"))
    joined = keyed_docs.join(spans.hint("merge"), _DOCUMENT_KEY_COLUMNS, "left")
    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    result = remove_spans_udf.asNondeterministic()(to_utf8_bytes("doc.text"), "spans")
    return joined.select("doc", result.alias("outcome")).select("doc", "outcome.*")


def _find_candidate_suffixes(
    docs: DataFrame, min_length: int, batches: int
) -> DataFrame:
    """Return the suffixes that share a prefix with another, using a temporary index."""
    with scratch_folder(docs.sparkSession) as folder:
        return checkpoint_and_clean_shuffles(
            SuffixIndex(docs.sparkSession, folder, min_length).add(docs, batches)
        )


def _find_repeated_spans(
    docs: DataFrame, suffixes: DataFrame, min_length: int
) -> DataFrame:
    """Return possibly overlapping ``start``/``end`` spans of the suffixes' repeated substrings."""
    margin = min(_MAX_MARGIN, min_length // 2)
    texts = docs.select(*document_key(), to_utf8_bytes("text").alias("text"))
    suffixes_by_doc = suffixes.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set(F.struct("offset", "first", "last")).alias("suffixes")
    )
    blocks = texts.join(
        suffixes_by_doc.hint("merge"), _DOCUMENT_KEY_COLUMNS
    ).mapInArrow(
        lambda batches: (_build_blocks(batch, min_length, margin) for batch in batches),
        "context binary, doc_id long, checksum int, start int, first byte, last byte",
    )
    # Range-partition on the full sort key to avoid skew when many blocks share a core.
    sort_columns = ["context", "doc_id", "start"]
    spans = checkpoint_and_clean_shuffles(
        blocks.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(
            lambda batches: _compare_blocks(batches, min_length, margin),
            "string binary, doc_id long, checksum int, start int, end int",
        )
    )
    cross_batch_spans = (
        spans.where("string IS NOT NULL")
        .withColumn("batches", F.count("*").over(Window.partitionBy("string")))
        .where("batches > 1")
        .drop("batches")
    )
    return spans.where("string IS NULL").union(cross_batch_spans).drop("string")


def _fields(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten lists of numeric structs into parent list indices, then one array per field."""
    parent_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0)
    )
    return parent_indices, *(field.to_numpy() for field in lists.flatten().flatten())


def _build_blocks(
    batch: pa.RecordBatch, min_length: int, margin: int
) -> pa.RecordBatch:
    """Build one row per block of substrings starting from ``start + first`` to ``start + last``.

    ``context`` concatenates the core digest, the right context and the reversed left context.
    """
    texts = Texts.of(batch["text"])
    doc_indices, offsets, firsts, lasts = _fields(batch["suffixes"])
    min_block, max_block = (
        (offsets - starts) // (margin + 1) for starts in (lasts, firsts)
    )
    block_counts = max_block - min_block + 1
    doc_indices, offsets, firsts, lasts = np.repeat(
        [doc_indices, offsets, firsts, lasts], block_counts, axis=1
    )
    starts = offsets - concat_ranges(min_block, block_counts) * (margin + 1) - margin
    firsts, lasts = np.maximum(firsts - starts, 0), np.minimum(lasts - starts, margin)

    padded = np.pad(texts.data, margin)
    positions = texts.offsets[doc_indices] + starts + margin
    data = padded.tobytes()
    digests = b"".join(
        [
            xxhash.xxh3_128_digest(data[pos + margin : pos + min_length])
            for pos in positions.tolist()
        ]
    )
    windows = sliding_window_view(padded, margin)
    window_offsets = np.arange(margin)
    right_context = windows[positions + min_length] * (window_offsets < lasts[:, None])
    left_context = windows[positions] * (window_offsets >= firsts[:, None])
    cores = np.frombuffer(digests, np.uint8).reshape(-1, _DIGEST_BYTES)
    return pa.record_batch(
        {
            "context": rows_to_binary(
                np.hstack([cores, right_context, left_context[:, ::-1]])
            ),
            "doc_id": batch["doc_id"].take(doc_indices),
            "checksum": batch["checksum"].take(doc_indices),
            "start": starts.astype(np.int32),
            "first": firsts.astype(np.int8),
            "last": lasts.astype(np.int8),
        }
    )


def _compare_blocks(
    batches: Iterator[pa.RecordBatch], min_length: int, margin: int
) -> Iterator[pa.RecordBatch]:
    """Compare sorted blocks and yield the spans covered by their repeated substrings.

    The first and last core of a batch may continue in another batch. Their distinct substrings are
    therefore also emitted individually with a ``string`` key, and count as repeats if another batch
    emits the same key.
    """
    for batch in batches:
        contexts = Texts.of(batch["context"]).data.reshape(len(batch), -1)
        cores, right_context, left_context = np.split(
            contexts, [_DIGEST_BYTES, _DIGEST_BYTES + margin], axis=1
        )
        firsts, lasts = (
            batch[name].to_numpy().astype(np.int64) for name in ("first", "last")
        )
        core_ids = np.cumsum(is_run_start(rows_as_strings(cores)))
        is_boundary = (core_ids == 1) | (core_ids == core_ids[-1])
        is_candidate = is_boundary | (np.bincount(core_ids)[core_ids] > 1)
        sizes = (lasts - firsts + 1) * is_candidate
        rows = np.repeat(np.arange(len(batch)), sizes)
        shifts = concat_ranges(firsts, sizes)

        right_classes = _compute_prefix_classes(np.hstack([cores, right_context]))[
            shifts, rows
        ]
        left_classes = _compute_prefix_classes(np.hstack([cores, left_context]))[
            margin - shifts, rows
        ]
        substring_ids = (shifts * len(batch) + right_classes) * len(
            batch
        ) + left_classes
        _, unique_indices, inverse_indices, counts = np.unique_all(substring_ids)

        repeated = np.flatnonzero(counts[inverse_indices] > 1)
        is_block_start = is_run_start(rows[repeated])
        first_repeat = repeated[is_block_start]
        last_repeat = repeated[np.roll(is_block_start, -1)]
        null_keys = pa.nulls(len(first_repeat), pa.binary())
        yield _build_span_batch(
            batch,
            null_keys,
            rows[first_repeat],
            shifts[first_repeat],
            shifts[last_repeat] + min_length,
        )

        unique_indices = unique_indices[is_boundary[rows[unique_indices]]]
        rows = rows[unique_indices]
        shifts = shifts[unique_indices]
        windows = sliding_window_view(
            np.hstack([left_context[:, ::-1], right_context]), margin, axis=1
        )
        keys = np.column_stack(
            [cores[rows], shifts.astype(np.uint8), windows[rows, shifts]]
        )
        yield _build_span_batch(
            batch, rows_to_binary(keys), rows, shifts, shifts + min_length
        )


def _compute_prefix_classes(contexts: np.ndarray) -> np.ndarray:
    """Return class ids ``[k, i]``, equal for rows that share the core and the next ``k`` bytes."""
    order = np.argsort(rows_as_strings(contexts), kind="stable")
    is_mismatch = np.ones((len(order), contexts.shape[1] + 1), bool)
    is_mismatch[1:, :-1] = contexts[order[1:]] != contexts[order[:-1]]
    lcp_lengths = is_mismatch.argmax(axis=1)
    depths = np.arange(_DIGEST_BYTES, contexts.shape[1] + 1)
    return (np.cumsum(lcp_lengths < depths[:, None], axis=1) - 1)[:, np.argsort(order)]


def _build_span_batch(
    blocks: pa.RecordBatch,
    keys: pa.Array,
    rows: np.ndarray,
    start_offsets: np.ndarray,
    end_offsets: np.ndarray,
) -> pa.RecordBatch:
    block_starts = blocks["start"].to_numpy()[rows]
    return pa.record_batch(
        {
            "string": keys,
            "doc_id": blocks["doc_id"].take(rows),
            "checksum": blocks["checksum"].take(rows),
            "start": (block_starts + start_offsets).astype(np.int32),
            "end": (block_starts + end_offsets).astype(np.int32),
        }
    )


def _remove_spans(
    texts: Texts,
    spans: pa.Array,
    whole_characters: bool,
    tolerance: RepeatTolerance | None,
) -> pa.Array:
    """Merge overlapping or adjacent spans and remove them from each text."""
    doc_indices, starts, ends = _fields(spans)
    order = np.lexsort((starts, doc_indices))
    starts = (texts.offsets[doc_indices] + starts)[order]
    max_ends = np.maximum.accumulate((texts.offsets[doc_indices] + ends)[order])
    if whole_characters:
        is_continuation = np.append(texts.data >> 6 == 0b10, False)
        is_continuation[texts.offsets] = False
        for _ in range(3):
            starts, max_ends = (
                starts - is_continuation[starts],
                max_ends + is_continuation[max_ends],
            )
    is_span_start = is_run_start(doc_indices) | (starts > np.roll(max_ends, 1))
    doc_indices, starts, ends = (
        doc_indices[is_span_start],
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
    )
    if tolerance and len(doc_indices):
        is_removed = ~tolerance.allows(texts, starts, ends)
        doc_indices, starts, ends = (
            doc_indices[is_removed],
            starts[is_removed],
            ends[is_removed],
        )

    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    span_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    cleaned = Texts(
        texts.data[keep_mask],
        texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    local_bounds = [
        (bound - texts.offsets[doc_indices]).astype(np.int32)
        for bound in (starts, ends)
    ]
    removed = to_lists(
        pa.StructArray.from_arrays(local_bounds, ["start", "end"]), span_offsets
    )
    return pa.StructArray.from_arrays(
        [removed, cleaned.to_arrow()], ["removed", "kept"]
    )
