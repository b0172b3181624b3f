"""An incremental aggregate table that merges each batch exactly once, including late events."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens import files
from feedlens.operators.frames import broadcast_if_small
from feedlens.session import run_concurrently
from feedlens.sinks.dated_table import DatedTable, collect_distinct_dates
from feedlens.sinks.handover import Handover

# Compact a date partition of the members table once this many batches have appended files to it.
MAX_APPENDS = 16

_STAGED = "staged "
_PUBLISHED = "published"
_COMPACTS = "compacts"
_APPENDED = "_APPENDED"


@dataclass(frozen=True)
class Rollup:
    """An aggregate table with one row per ``keys``, the first of which is ``event_date``.

    Each batch supplies increments. ``fold`` combines them with the stored rows for the same keys
    and returns the updated rows. Other rows in those partitions are copied, and other partitions
    are untouched. For the distinct counts named in ``counters``, members already counted are kept
    in a side table and only new ones are added, so nothing is double-counted.

    Set ``small_keys`` if a key usually has few members, such as posts per user-day. The lookup then
    shuffles all members of the affected keys instead of scanning the batch twice more to prefilter.

    All changes from a batch are staged before any are published, so an interrupted merge either has
    no effect or can be completed by `resume`. History is kept in files rather than in Spark's state
    store, so events can arrive arbitrarily late without growing executor state.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    fold: Callable[[DataFrame], DataFrame]
    counters: Sequence[str] = ()
    small_keys: bool = False

    @property
    def table(self) -> DatedTable:
        return DatedTable(self.spark, self.path, "event_date")

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the stored rows for ``dates``, or for all dates if omitted."""
        return self.table.read(self.schema, dates)

    def resume(self) -> str | None:
        """Complete any interrupted merge and return the name of the last merged batch."""
        step = self._staged_rows.newest_step()
        if step < 0:
            return None
        markers = self._staged_rows.notes(step)
        if _PUBLISHED not in markers:
            self._publish(step)
        return next(
            marker.removeprefix(_STAGED)
            for marker in markers
            if marker.startswith(_STAGED)
        )

    def merge(
        self, batch_name: str, increments: DataFrame, members: DataFrame | None = None
    ) -> None:
        """Merge one batch. Call `resume` first. ``increments`` is scanned several times.

        ``members`` holds the key columns, a ``counter`` name and an integer ``member``. Each of its
        keys must also appear in ``increments``. It is scanned once for new dates; for existing
        dates, it is scanned once with ``small_keys`` or three times without.
        """
        counts_by_date = dict(increments.groupBy("event_date").count().collect())
        if not counts_by_date:
            return
        step = self._staged_rows.newest_step() + 1
        keys = list(self.keys)
        stored_dates = set(counts_by_date).intersection(self.table.dates())
        changed_keys = broadcast_if_small(
            _filter_by_dates(increments, stored_dates).select(keys),
            sum(map(counts_by_date.get, stored_dates)),
        )
        if self.counters:
            count_exprs = [
                F.count_if(F.col("counter") == name).alias(name)
                for name in self.counters
            ]
            new_members = self._stage_members(
                members, changed_keys, set(counts_by_date), step
            )
            new_member_counts = new_members.groupBy(keys).agg(*count_exprs)
            increments = increments.unionByName(
                new_member_counts, allowMissingColumns=True
            )
        stored_df = self.read(stored_dates)
        matched_df = stored_df.join(changed_keys, keys, "left_semi")
        merged_df = self.fold(
            matched_df.unionByName(increments, allowMissingColumns=True)
        )
        self._staged_rows.leave(
            stored_df.join(changed_keys, keys, "left_anti").unionByName(merged_df), step
        )
        self._staged_rows.note(step, _STAGED + batch_name)
        self._publish(step)

    def merge_batch(
        self, batch_id: int, increments: DataFrame, members: DataFrame | None = None
    ) -> None:
        """Merge a micro-batch idempotently, skipping it if an earlier attempt already merged it."""
        last_batch_id = int(self.resume() or -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.path} is ahead of its stream, whose checkpoint was lost"
            )
        if batch_id > last_batch_id:
            self.merge(str(batch_id), increments, members)

    @property
    def _members(self) -> DatedTable:
        return DatedTable(self.spark, f"{self.path}_members", "event_date")

    @property
    def _member_schema(self) -> StructType:
        key_schema = StructType([self.schema[name] for name in self.keys])
        return key_schema.add("counter", "string").add("member", "long")

    @property
    def _staged_rows(self) -> Handover:
        return Handover(self.spark, f"{self.path}_staging/rows")

    @property
    def _staged_members(self) -> Handover:
        return Handover(self.spark, f"{self.path}_staging/members")

    def _stage_members(
        self, members: DataFrame, changed_keys: DataFrame, dates: set[date], step: int
    ) -> DataFrame:
        """Stage and return the new members. Partitions due for compaction are staged in full."""
        columns = self._member_schema.names
        stored_dates = dates.intersection(self._members.dates())
        # New dates have no stored members yet, so they need no lookup.
        new_members = _filter_by_dates(members, dates - stored_dates).select(columns)
        if stored_dates:
            incoming_df = _filter_by_dates(members, stored_dates).select(columns)
            stored_df = self._members.read(self._member_schema, stored_dates)
            seen_df = stored_df.join(changed_keys, list(self.keys), "semi")
            if not self.small_keys:
                seen_df = seen_df.join(
                    broadcast_if_small(incoming_df, incoming_df.count()),
                    columns,
                    "semi",
                )
            new_members = new_members.unionByName(
                incoming_df.join(seen_df, columns, "left_anti")
            )
        dates_to_compact = [
            day for day in stored_dates if self._appends(day) >= MAX_APPENDS
        ]
        deduplicated_df = new_members.distinct().withColumn("is_new", F.lit(True))
        output_df = deduplicated_df.unionByName(
            self._members.read(self._member_schema, dates_to_compact),
            allowMissingColumns=True,
        )
        output_df = output_df.withColumn(
            "is_whole", F.col("event_date").isin(dates_to_compact)
        )
        staged_df = self._staged_members.leave(output_df, step)
        if dates_to_compact:
            self._staged_members.note(step, _COMPACTS)
        return staged_df.where("is_new")

    def _member_files(self, day: date) -> list[str]:
        return files.list_dir(self.spark, self._members.folder(day))

    def _appends(self, day: date) -> int:
        return sum(name.startswith(_APPENDED) for name in self._member_files(day))

    def _publish(self, step: int) -> None:
        writes = [
            lambda: self.table.replace_dates(self._staged_rows.read(self.schema, step))
        ]
        if self.counters:
            writes.append(lambda: self._publish_members(step))
        run_concurrently(self.spark, *writes)
        self._staged_rows.note(step, _PUBLISHED)

    def _publish_members(self, step: int) -> None:
        """Publish staged members. They only serve lookups, so duplicates from a retry are safe."""
        staged_df = self._staged_members.read(
            self._member_schema.add("is_whole", "boolean"), step
        )
        if _COMPACTS in self._staged_members.notes(step):
            self._members.replace_dates(staged_df.where("is_whole").drop("is_whole"))
        affected_dates = collect_distinct_dates(
            self._staged_rows.read(self.schema, step), "event_date"
        )
        old_files = {day: self._member_files(day) for day in affected_dates}
        self._members.append(staged_df.where("NOT is_whole").drop("is_whole"))
        for day, file_names in old_files.items():
            if self._member_files(day) != file_names:
                files.touch(
                    self.spark, f"{self._members.folder(day)}/{_APPENDED}_{step}"
                )


def _filter_by_dates(df: DataFrame, dates: Iterable[date]) -> DataFrame:
    return df.where(F.col("event_date").isin(*dates))
