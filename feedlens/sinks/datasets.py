"""Dataset writers for full overwrites, partition overwrites and idempotent appends."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens import files
from feedlens.session import run_concurrently


class DatasetPartition(NamedTuple):
    """A dataset partition, stored in ``<column>=<name>``, that a run overwrites in full."""

    column: str
    name: str


# The only partition of a dataset that retains no history.
CURRENT_PARTITION = DatasetPartition("edition", "current")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it can be eliminated."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).limit(0)


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet dataset, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def replace_dataset(
    df: DataFrame, path: str, edition: DatasetPartition = CURRENT_PARTITION
) -> DataFrame:
    """Overwrite the ``edition`` partition of the Parquet dataset at ``path`` and read it back."""
    return _overwrite_dataset_partition(df, path, edition, "parquet")


def overwrite_datasets(
    datasets: Mapping[str, DataFrame],
    output_dir: str,
    edition: DatasetPartition = CURRENT_PARTITION,
) -> dict[str, DataFrame]:
    """Concurrently overwrite the ``edition`` partition of each named dataset and read it back."""
    spark = next(iter(datasets.values())).sparkSession
    writes = [
        partial(replace_dataset, df, f"{output_dir}/{name}", edition)
        for name, df in datasets.items()
    ]
    return dict(zip(datasets, run_concurrently(spark, *writes)))


def _overwrite_dataset_partition(
    df: DataFrame,
    path: str,
    edition: DatasetPartition,
    file_format: str,
    **options: bool,
) -> DataFrame:
    """Replace one partition using dynamic partition overwrite and read it back.

    Spark stages the new files and commits them only after all tasks succeed. A static overwrite
    would delete the existing data first, so a failed write would lose it.
    """
    spark = df.sparkSession
    partition_dir = f"{path}/{edition.column}={edition.name}"
    old_files = files.list_dir(spark, partition_dir)
    df.withColumn(edition.column, F.lit(edition.name)).write.save(
        path,
        file_format,
        "overwrite",
        edition.column,
        partitionOverwriteMode="dynamic",
        **options,
    )
    if files.list_dir(spark, partition_dir) == old_files:
        # Dynamic overwrite is a no-op for empty input, so write the empty partition explicitly.
        create_empty_df(spark, df.schema).write.save(
            partition_dir, file_format, "overwrite", **options
        )
    return spark.read.load(partition_dir, file_format, df.schema, **options)


def create_partitioned_writer(
    df: DataFrame, columns: Sequence[str], small: bool
) -> DataFrameWriter:
    """Create a writer that partitions ``df`` by ``columns``.

    Set ``small`` to write one file per partition, but only if partition size is bounded regardless
    of input size, as in a top-k ranking. Otherwise Spark rebalances large partitions across as
    many tasks as needed.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = (
        df.repartition(parallelism, *columns)
        if small
        else df.hint("rebalance", *columns)
    )
    return repartitioned_df.write.partitionBy(*columns)


def replace_partitions(
    df: DataFrame, path: str, *columns: str, small: bool = False
) -> None:
    """Overwrite the partitions present in ``df``, leaving all others unchanged."""
    writer = create_partitioned_writer(df, columns, small).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)


def append_new_rows(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append rows to an unpartitioned dataset, skipping those whose ``keys`` already exist."""
    new_df = df.join(
        read_dataset(df.sparkSession, path, df.schema), list(keys), "left_anti"
    )
    new_df.hint("rebalance").write.mode("append").parquet(path)


def replace_ranking_csv(
    ranking: DataFrame, path: str, edition: DatasetPartition = CURRENT_PARTITION
) -> DataFrame:
    """Overwrite a partition with a top-k ranking as one CSV file, with a header and sorted by rank.

    Returns the rows read back from that file.
    """
    sorted_df = ranking.repartition(1).sortWithinPartitions("rank")
    return _overwrite_dataset_partition(sorted_df, path, edition, "csv", header=True)
