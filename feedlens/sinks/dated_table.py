"""Date-partitioned Parquet tables that support appends and upserts."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens import files
from feedlens.checkpoints import materialize
from feedlens.sinks.datasets import (
    create_empty_df,
    create_partitioned_writer,
    replace_partitions,
)


@dataclass(frozen=True)
class DatedTable:
    """A Parquet table partitioned by ``date_column``.

    Each operation accesses only the partitions it needs, regardless of how much history the table
    holds. Concurrent writers are not supported. Input DataFrames may be evaluated more than once,
    so materialize expensive ones first. See `create_partitioned_writer` for ``small``.
    """

    spark: SparkSession
    path: str
    date_column: str
    small: bool = False

    def dates(self) -> list[date]:
        """List the existing partition dates in ascending order."""
        prefix = f"{self.date_column}="
        return [
            date.fromisoformat(name.removeprefix(prefix))
            for name in files.list_dir(self.spark, self.path)
            if name.startswith(prefix)
        ]

    def folder(self, day: date) -> str:
        """Return the partition directory for ``day``."""
        return f"{self.path}/{self.date_column}={day}"

    def read(
        self, schema: StructType, dates: Iterable[date] | None = None
    ) -> DataFrame:
        """Read the partitions for ``dates`` (default: all). The result is empty if none exist."""
        existing_dates = self.dates()
        selected_dates = (
            existing_dates
            if dates is None
            else sorted(set(dates).intersection(existing_dates))
        )
        if not selected_dates:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, selected_dates)).select(schema.names)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without deduplicating against existing rows."""
        create_partitioned_writer(df, [self.date_column], self.small).mode(
            "append"
        ).parquet(self.path)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append the rows whose ``keys`` do not exist yet, leaving existing rows unchanged."""
        if self.dates():
            new_df = df.join(self._same_dates_as(df), list(keys), "left_anti")
            df = new_df.select(df.columns)
        self.append(df)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows with new ``keys`` and replace existing rows with matching ``keys``.

        Unchanged partitions are not rewritten.
        """
        if self.dates():
            existing_df = self._same_dates_as(df)
            merged_df = df.unionByName(existing_df.join(df, list(keys), "left_anti"))
            changed_dates = (
                df.exceptAll(existing_df).select(self.date_column).distinct()
            )
            changed_df = merged_df.join(
                F.broadcast(changed_dates), self.date_column, "left_semi"
            )
            df = materialize(changed_df)
        self.replace_dates(df)

    def replace_dates(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``."""
        replace_partitions(df, self.path, self.date_column, small=self.small)

    def _same_dates_as(self, df: DataFrame) -> DataFrame:
        return self.read(df.schema, collect_distinct_dates(df, self.date_column))


def collect_distinct_dates(df: DataFrame, date_column: str) -> list[date]:
    """Return the distinct dates in a column in ascending order.

    Dates have low cardinality, so they are safe to collect to the driver.
    """
    return sorted(day for (day,) in df.select(date_column).distinct().collect())
