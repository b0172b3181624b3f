"""Helpers for sending text batches to Python workers and managing intermediate results."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.checkpoints import checkpoint_dir, materialize
from feedlens.llm.arrays import Texts
from feedlens.session import is_single_machine

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("binary"), F.lit(b""))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    Spark's default suits narrow rows. With documents it uses hundreds of megabytes of off-heap
    memory per core. The setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 << 20))


def map_texts(
    kernel: Callable[[Texts], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF. It must return one value per text."""
    use_small_batches(SparkSession.active())

    @F.arrow_udf(return_type)
    def kernel_udf(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in Texts.of(column).slabs()])

    return kernel_udf(to_utf8_bytes(text))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the ``with`` block completes.

    Otherwise they remain until the next garbage collection and accumulate across operator steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df.select("*"))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared checkpoint directory and delete it on exit."""
    path = f"{checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, defaulting to the core count on a single machine."""
    config_key = "spark.sql.shuffle.partitions"
    if is_single_machine(spark) and spark.conf.get(config_key, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(config_key))
