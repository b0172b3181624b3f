"""Batch and streaming readers for the Parquet tables in a data directory.

Spark returns nulls for a column that is missing from a file, so one renamed column could produce a
report full of zeros. These readers instead declare a sentinel as each column's default. Executors
fill it in when a file's footer lacks the column, and reading it fails the job. Columns that a job
does not use are pruned along with their checks.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedlens import files
from feedlens.periods import Period
from feedlens.sources.schemas import (
    FEED,
    MESSAGES,
    SchemaError,
    Table,
    check_schema,
    get_accepted_column_names,
)

log = logging.getLogger(__name__)

MAX_BYTES_PER_BATCH = 2**38

# Sentinel value, by data type, that marks a column as missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372019674906621L",
    "int": "-2147470303",
    "string": "'absent-column-6f1c0b7e'",
    "date": "DATE '0001-02-03'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0001-02-03 04:05:06.070809'",
}
_MISSING_COLUMN_ERROR = " is missing from the file "
_TYPE_MISMATCH_ERROR = "PARQUET_COLUMN_DATA_TYPE_MISMATCH"


def read_feed(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read feed events, optionally filtered to ``period``."""
    return read_table(spark, data_dir, FEED, period)


def read_messages(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Read messages, optionally filtered to ``period``."""
    return read_table(spark, data_dir, MESSAGES, period)


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    period: Period | None = None,
    where: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read a table with its declared schema, failing on missing columns or type mismatches.

    ``where`` holds single-column predicates, which are pushed down to the scan before the checks.

    If the table is partitioned by ``event_date``, like the event archive, only the partitions for
    ``period`` are read. Large tables should be partitioned: Spark 4.1 pushes the ``time`` filter
    down to the Parquet reader, but the reader does not skip row groups for TIMESTAMP_NTZ columns.
    """
    path = table.path(data_dir)
    df = spark.read.schema(_build_read_schema(spark, path, table)).parquet(path)
    predicates = dict(where or {})
    if period is not None:
        predicates["time"] = period.holds("time")
        if "event_date" in df.columns:
            df = df.where(period.touches("event_date"))
        else:
            _warn_of_full_scan(path)
    for name, predicate in predicates.items():
        field = table.schema[name]
        df = df.where(predicate | _is_column_missing(name, field)).where(
            _resolve_column(field).isNotNull()
        )
    return df.select(
        [_resolve_column(field).alias(field.name) for field in table.schema]
    )


def read_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table as a stream, where each micro-batch picks up newly added files.

    A backlog is processed in batches of bounded size, oldest files first.
    """
    path = table.path(data_dir)
    reader = spark.readStream.schema(_build_read_schema(spark, path, table))
    if files.is_file(spark, path):
        # File streams require a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{table.name}}}.parquet"
    df = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path)
    return df.select(
        [_resolve_column(field).alias(field.name) for field in table.schema]
    )


def require_columns(
    spark: SparkSession, data_dir: str, table: Table, columns: Sequence[str]
) -> None:
    """Eagerly scan ``columns`` in every file, raising `SchemaError` on a schema mismatch."""
    try:
        read_table(spark, data_dir, table).select(*columns).write.save(
            None, "noop", "append"
        )
    except Exception as error:
        if is_schema_failure(error):
            raise SchemaError(str(error)) from error
        raise


def is_schema_failure(error: Exception) -> bool:
    """Return whether ``error`` is a missing column or type mismatch, which is not retryable."""
    return (
        isinstance(error, SchemaError)
        or _MISSING_COLUMN_ERROR in str(error)
        or _TYPE_MISMATCH_ERROR in str(error)
    )


def _build_read_schema(spark: SparkSession, path: str, table: Table) -> StructType:
    """Build a schema of the declared columns and their aliases, after a cheap check of one file."""
    stored_schema = _read_file_schema(spark, path) or table.schema
    expected_fields = [
        f
        for f in table.schema
        if f.name in stored_schema.names or f.name not in table.optional
    ]
    check_schema(stored_schema, StructType(expected_fields), path)
    return StructType(
        [
            StructField(
                name,
                field.dataType,
                metadata={"EXISTS_DEFAULT": _get_missing_sentinel(field)},
            )
            for field in table.schema
            for name in get_accepted_column_names(field.name)
        ]
    )


def _read_file_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema of one file at ``path``, or None if the directory is empty."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def _get_missing_sentinel(field: StructField) -> str:
    return _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]


def _is_column_missing(name: str, field: StructField) -> Column:
    return F.expr(f"{name} = {_get_missing_sentinel(field)}")


def _resolve_column(field: StructField) -> Column:
    """Resolve a column to the first accepted name in the row's file, failing if there is none."""
    sql_expr = (
        f"raise_error('{field.name}{_MISSING_COLUMN_ERROR}' || _metadata.file_path)"
    )
    for name in reversed(get_accepted_column_names(field.name)):
        sql_expr = f"IF({name} = {_get_missing_sentinel(field)}, {sql_expr}, {name})"
    return F.expr(sql_expr)


@cache
def _warn_of_full_scan(path: str) -> None:
    log.warning(
        "%s is not split by event_date, so reading a period scans all of it", path
    )
