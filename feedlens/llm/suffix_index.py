"""An incremental corpus index built from a logarithmic number of sparse suffix arrays.

Each new batch of documents gets a suffix array, which is merge-joined with every existing level to
find suffixes that share a prefix. It then becomes a level itself, and two levels with the same
number of batches are merged, like a carry in a binary counter (Bentley and Saxe, 1980). After n
batches, both the number of levels and the number of rewrites per suffix are at most log2(n) + 1.

The arrays are sparse: for each window of ``min_length`` bytes they store only the suffix selected
by winnowing (Grabowski and Raniszewski, 2015). The selection depends only on the window's bytes, so
all occurrences of a substring of that length are represented by suffixes with the same prefix.
Arrays are sorted on the first ``depth`` bytes, and `repeats` verifies the resulting candidates.

Each level is a bucketed, sorted Parquet table. All levels use the same bucketing, so joins and
merges run bucket by bucket without a shuffle.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens import files
from feedlens.arguments import require_positive
from feedlens.llm.arrays import (
    Texts,
    rows_as_strings,
    rows_to_binary,
    splitmix64_mix,
    is_run_start,
)
from feedlens.llm.execution import (
    releasing_shuffles,
    get_shuffle_partitions,
    use_small_batches,
    to_utf8_bytes,
)
from feedlens.llm.winnowing import Minima, window_minima
from feedlens.operators.frames import literal_rows

# A suffix represents the substrings of min_length bytes that start at offsets `first` to `last`.
# If it starts a long periodic run, `periodic` is the length of that run.
SUFFIX_COLUMNS = ["doc_id", "checksum", "offset", "first", "last", "periodic"]

_KEY_COLUMNS = ["prefix", "salt"]
_ENTRY_SCHEMA = (
    "prefix binary, salt int, doc_id long, checksum int, offset int, first int, last int,"
    " periodic int, tied boolean"
)


class Level(NamedTuple):
    """Metadata for one suffix array: its folder within the index and its batch count."""

    name: str
    batches: int


def document_key() -> list[Column]:
    """Return the document join key. The checksum distinguishes texts with equal or null ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return [doc_id.alias("doc_id"), F.hash(to_utf8_bytes("text")).alias("checksum")]


class SuffixIndex:
    """A suffix index stored in ``folder``. Loads the existing index, if any, or starts empty.

    ``shards`` is the number of buckets. It defaults to the session's shuffle partition count and is
    fixed once the index is written. `add` commits with a final small manifest write, so a failed
    call is safe to retry. Levels superseded by a merge are not deleted from the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = 400,
        depth: int = 48,
        shards: int | None = None,
    ) -> None:
        require_positive(min_length=min_length, depth=depth)
        self.spark, self.folder = spark, folder
        self.min_length = min_length
        self.depth = min(depth, (min_length + 1) // 2)
        self.shards = shards or get_shuffle_partitions(spark)
        self.levels: list[Level] = []
        self._load()

    def add(self, docs: DataFrame, batches: int = 1) -> DataFrame:
        """Index ``docs`` in ``batches`` equally sized batches, reading the input once.

        Returns the `SUFFIX_COLUMNS` of every new suffix that shares its prefix with another, and of
        all the suffixes it matches. The result may contain duplicates.
        """
        require_positive(batches=batches)
        run_id = uuid.uuid4().hex
        self._write(self._entries(docs, batches), f"{run_id}/new", by=["batch"])
        levels = list(self.levels)
        candidate_dfs = []
        match_dfs = []
        for batch_id in range(batches):
            level = Level(f"{run_id}/new/batch={batch_id}", 1)
            new_df = self._read(level)
            candidate_dfs.append(new_df.where("tied").select(SUFFIX_COLUMNS))
            match_dfs += [
                _merge_scan(new_df, self._read(old_level)) for old_level in levels
            ]
            while levels and levels[-1].batches == level.batches:
                merged_df = self._read(levels.pop()).union(self._read(level))
                level = Level(
                    f"{run_id}/merged-{batch_id}-{2 * level.batches}", 2 * level.batches
                )
                self._write(merged_df, level.name)
            levels.append(level)
        if match_dfs:
            matched_df = reduce(DataFrame.union, match_dfs)
            candidate_dfs.append(matched_df.select(F.inline("suffixes")))
            for old_df in map(self._read, self.levels):
                candidate_dfs.append(
                    old_df.where("tied")
                    .join(matched_df, "prefix", "left_semi")
                    .select(SUFFIX_COLUMNS)
                )
        self._save(levels, run_id)
        return reduce(DataFrame.union, candidate_dfs)

    def _entries(self, docs: DataFrame, batches: int) -> DataFrame:
        use_small_batches(self.spark)
        min_length, depth = self.min_length, self.depth
        batch_id = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
        texts = docs.select(
            *document_key(),
            batch_id.alias("batch"),
            to_utf8_bytes("text").alias("text"),
        )
        return texts.mapInArrow(
            lambda chunks: _build_sorted_suffixes(chunks, min_length, depth),
            f"{_ENTRY_SCHEMA}, batch int",
        )

    def _write(
        self, entries: DataFrame, name: str, by: list[str] | None = None
    ) -> None:
        """Write sorted buckets, with ``tied`` on duplicate keys and ``leads`` on each key's first row."""
        key_window = Window.partitionBy(*(by or []), *_KEY_COLUMNS).orderBy(
            "doc_id", "offset"
        )
        is_first = F.lag("salt").over(key_window).isNull()
        is_last = F.lead("salt").over(key_window).isNull()
        flagged_df = entries.repartition(self.shards, *_KEY_COLUMNS).withColumns(
            {"tied": F.col("tied") | ~(is_first & is_last), "leads": is_first}
        )
        with self._table_name() as table, releasing_shuffles(self.spark):
            writer = flagged_df.write.bucketBy(self.shards, *_KEY_COLUMNS).sortBy(
                *_KEY_COLUMNS
            )
            path = f"{self.folder}/{name}"
            writer.saveAsTable(
                table, "parquet", partitionBy=by, path=path, compression="zstd"
            )

    def _read(self, level: Level) -> DataFrame:
        bucket_key = ", ".join(_KEY_COLUMNS)
        location = f"{self.folder}/{level.name}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_ENTRY_SCHEMA}, leads boolean) USING parquet"
                f" CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {self.shards} BUCKETS"
                f" LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since Spark only supports bucketing for catalog tables.

        The table is dropped on exit, which leaves its files in place.
        """
        name = f"suffixes_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _save(self, levels: list[Level], run_id: str) -> None:
        rows = [(*level, self.min_length, self.depth, self.shards) for level in levels]
        manifest = literal_rows(
            self.spark, [*Level._fields, "min_length", "depth", "shards"], rows
        )
        total_batches = sum(level.batches for level in levels)
        manifest.write.parquet(f"{self.folder}/manifests/{total_batches:09}-{run_id}")
        self.levels = levels

    def _load(self) -> None:
        for name in reversed(files.list_dir(self.spark, f"{self.folder}/manifests")):
            path = f"{self.folder}/manifests/{name}"
            if files.exists(self.spark, f"{path}/_SUCCESS"):
                rows = (
                    self.spark.read.parquet(path).orderBy(F.desc("batches")).collect()
                )
                if (rows[0].min_length, rows[0].depth) != (self.min_length, self.depth):
                    raise ValueError(
                        f"{self.folder} was built with another min_length or depth"
                    )
                self.shards = rows[0].shards
                self.levels = [Level(row.name, row.batches) for row in rows]
                return


def _merge_scan(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return each ``prefix`` found in both arrays, with its first suffix from each in ``suffixes``."""
    new_df, old_df = (
        df.where("leads AND salt = 0").select(
            *_KEY_COLUMNS, F.struct(*SUFFIX_COLUMNS).alias(name)
        )
        for df, name in ((new_df, "new"), (old_df, "old"))
    )
    suffixes = F.array("new", "old").alias("suffixes")
    return new_df.join(old_df.hint("merge"), _KEY_COLUMNS).select("prefix", suffixes)


def _build_sorted_suffixes(
    chunks: Iterator[pa.RecordBatch], min_length: int, depth: int
) -> Iterator[pa.RecordBatch]:
    """Select suffixes by winnowing and sort them within each chunk of documents.

    When suffixes in a chunk share a prefix, only one is needed to match the rest of the corpus. The
    others are salted to avoid skew, so even a passage that occurs in a third of all documents is
    spread across all buckets.
    """
    for chunk in chunks:
        texts = Texts.of(chunk["text"])
        minima = window_minima(texts, depth, min_length - depth + 1)
        if not len(minima.positions):
            continue
        prefixes = sliding_window_view(texts.data, depth)[minima.positions]
        periodic_lengths, keep_indices = _prune_periodic_suffixes(
            minima, prefixes, min_length
        )
        order = keep_indices[
            np.argsort(rows_as_strings(prefixes[keep_indices]), kind="stable")
        ]
        prefixes, doc_indices = prefixes[order], minima.owners[order]
        is_first = is_run_start(rows_as_strings(prefixes))
        salts = (splitmix64_mix(minima.positions[order].astype(np.uint64)) >> 34) + 1
        positions = (minima.positions, minima.first_windows, minima.last_windows)
        offset, first, last = (
            np.int32(pos[order] - texts.offsets[doc_indices]) for pos in positions
        )
        yield pa.record_batch(
            {
                "prefix": rows_to_binary(prefixes),
                "salt": np.where(is_first, 0, salts).astype(np.int32),
                "doc_id": chunk["doc_id"].take(doc_indices),
                "checksum": chunk["checksum"].take(doc_indices),
                "offset": offset,
                "first": first,
                "last": last,
                "periodic": periodic_lengths[order].astype(np.int32),
                "tied": ~(is_first & np.append(is_first[1:], True)),
                "batch": chunk["batch"].take(doc_indices),
            }
        )


def _prune_periodic_suffixes(
    minima: Minima, prefixes: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's ``periodic`` length and the indices of the suffixes to keep.

    In periodic text such as "ha ha ha", winnowing selects a suffix in every period, and equal
    prefixes overlap by half or more. A long periodic run is repeated throughout, and every substring
    in its middle also occurs at its start, so only the suffixes near its ends are kept.
    """
    positions = minima.positions
    depth = prefixes.shape[1]
    is_start = is_run_start(rows_as_strings(prefixes)) | is_run_start(minima.owners)
    is_start[1:] |= 2 * np.diff(positions) > depth
    run_ids = np.cumsum(is_start) - 1
    dist_to_start = positions - positions[is_start][run_ids]
    dist_to_end = positions[np.roll(is_start, -1)][run_ids] - positions
    periodic_lengths = np.where(
        is_start & (dist_to_end > 2 * min_length), dist_to_end + depth, 0
    )
    return periodic_lengths, np.flatnonzero(
        np.minimum(dist_to_start, dist_to_end) <= min_length
    )
