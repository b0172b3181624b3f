"""Tables partitioned by experiment. Runs overwrite planned experiments and retain finished ones."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens import files
from feedlens.checkpoints import materialize
from feedlens.operators.frames import literal_rows
from feedlens.sinks.datasets import create_empty_df, read_dataset, replace_partitions

# The partition value Spark writes for an empty string and reads back as null.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def overwrite_experiments(
    df: DataFrame, planned_df: DataFrame, path: str, small: bool = False
) -> None:
    """Overwrite the partitions of the planned experiments, clearing any with no rows in ``df``."""
    spark = df.sparkSession
    existing_partitions = _list_experiment_partitions(spark, path)
    if existing_partitions:
        df = materialize(df)
    replace_partitions(df, path, "experiment", small=small)
    if existing_partitions:
        empty_experiments = planned_df.subtract(df.select("experiment").distinct())
        stale_partitions = literal_rows(
            spark, ["experiment", "folder"], existing_partitions
        ).join(empty_experiments, "experiment")
        empty_df = create_empty_df(spark, df.drop("experiment").schema)
        for _, dir_name in stale_partitions.collect():
            empty_df.write.parquet(f"{path}/{dir_name}", mode="overwrite")


def read_experiments(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all experiments, or return an empty DataFrame if the table does not exist yet."""
    return read_dataset(spark, path, schema).fillna({"experiment": ""})


def _list_experiment_partitions(
    spark: SparkSession, path: str
) -> list[tuple[str, str]]:
    """List (experiment name, partition directory) pairs without reading any data files."""
    prefix = "experiment="
    dir_names = [
        name for name in files.list_dir(spark, path) if name.startswith(prefix)
    ]
    experiments = [unquote(dir_name.removeprefix(prefix)) for dir_name in dir_names]
    return [
        ("" if name == _HIVE_DEFAULT_PARTITION else name, dir_name)
        for name, dir_name in zip(experiments, dir_names)
    ]
